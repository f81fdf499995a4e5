"""Count word pieces in linear time, without building the pieces.

Greedy longest-match tokenization may look at a character many times.  Here the vocabulary
is a trie with failure links: where no longer piece matches, a node's link leads to what is
left after its longest pieces are taken off, and the node knows how many those are.  Each
character is then read once, and only numbers are added up.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kervan.llm.common import Memo, map_text

WORD_START = "▁"
_MEMO = 200_000
_UNKNOWN = 1 << 40  # added to a memo entry's count to mark an unknown word


class PieceCounter:
    """Counts the pieces of a word; pieces that begin a word start with ``WORD_START``."""

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for char in piece:
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            whole[node] = node != 0
        self.link = [-1] * len(self.children)  # -1: the rest cannot be matched
        self.taken = [0] * len(self.children)
        level = [0]
        while level:
            level = [self._link(node, char, child, whole.get(child)) for node in level for char, child in self.children[node].items()]

    def _link(self, node: int, char: str, child: int, whole: bool | None) -> int:
        if whole:
            self.link[child], self.taken[child] = 0, 1
            return child
        at, taken = self.link[node], self.taken[node]
        while at >= 0 and char not in self.children[at]:
            at, taken = self.link[at], taken + self.taken[at]
        self.link[child], self.taken[child] = (self.children[at][char] if at >= 0 else -1), taken
        return child

    def count(self, word: str) -> int:
        """Pieces of ``word``; 0 if its characters can't all be covered."""
        node, n = 0, 0
        for char in WORD_START + word:
            while char not in self.children[node]:
                n += self.taken[node]
                node = self.link[node]
                if node < 0:
                    return 0
            node = self.children[node][char]
        while node:
            n += self.taken[node]
            node = self.link[node]
            if node < 0:
                return 0
        return n


@lru_cache(maxsize=1)
def _memo(pieces: tuple[str, ...]) -> Memo:
    """Counts by word, for all tasks of a worker process."""
    count = PieceCounter(pieces).count
    return Memo(lambda word: count(word) or _UNKNOWN + 1, _MEMO)


def model_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.vocab_size()) if not any(f(i) for f in special)]


def count_pieces(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_words, n_tokens, n_unknown) for each row of ``docs``.

    Words are separated by white space.  A word that the vocabulary can't cover counts as
    one unknown token.  Null and empty texts have none.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(pieces))  # bounded by the vocabulary
    schema = docs.select(F.col(id_col), *[F.lit(0).cast("bigint").alias(c) for c in ("n_words", "n_tokens", "n_unknown")]).schema
    names, types = schema.names, [to_arrow_type(f.dataType) for f in schema]

    def counted(columns: list) -> pa.RecordBatch:
        count = _memo(vocabulary.value).__getitem__
        rows = []
        for key, text in zip(*columns):
            words = (text or "").split()
            unknown, tokens = divmod(sum(map(count, words)), _UNKNOWN)
            rows.append((key, len(words), tokens, unknown))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return map_text(docs.select(id_col, text_col), counted, schema)
