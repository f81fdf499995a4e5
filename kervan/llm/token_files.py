"""Store token ids in compact binary segments and read them back.

Ids are cut into blocks of 128.  A block keeps its least id and the differences from it,
packed at the width that 90 percent of them need.  The few wider ones keep their low bits
there and their high bits in an exception list.  An index holds the start of every block,
so one block can be read without the others.

Layout of a segment, little-endian: number of ids (u32); start of each block (u32); blocks.
A block: least id (u32), width (u8), number of exceptions (u8), packed low bits (16 bytes
for each bit of width), places of the exceptions (u8 each), their high bits (u32 each).
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BLOCK = 128
COMMON = 0.9  # share of a block's values that the packed width must hold
SEGMENT_IDS = 1 << 17  # a segment ends with the document that reaches this many ids

_HEAD = 6


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def pack(ids: np.ndarray) -> bytes:
    """A segment holding ``ids`` (each below 2**32)."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if n else 0, np.int64)
    values[:n] = ids
    values = values.reshape(-1, BLOCK)
    least = values.min(axis=1, initial=1 << 32)
    rest = values - least[:, None]
    needed = _bits(rest)
    widths = np.sort(needed, axis=1)[:, int(COMMON * BLOCK)] if blocks else np.zeros(0, np.int64)
    row, place = np.nonzero(needed > widths[:, None])
    exceptions = np.bincount(row, minlength=blocks)
    starts = np.cumsum(np.r_[4 + 4 * blocks, _HEAD + 16 * widths + 5 * exceptions])
    out = np.zeros(starts[-1], np.uint8)

    def put(at: np.ndarray, numbers: np.ndarray, size: int) -> None:
        out[at[:, None] + np.arange(size)] = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]

    put(np.zeros(1, np.int64), np.array([n]), 4)
    starts = starts[:-1]
    put(4 + 4 * np.arange(blocks), starts, 4)
    put(starts, least, 4)
    put(starts + 4, widths, 1)
    put(starts + 5, exceptions, 1)
    for width in np.unique(widths[widths > 0]):
        some = np.flatnonzero(widths == width)
        bits = (rest[some, :, None] >> np.arange(width) & 1).astype(np.uint8)
        packed = np.packbits(bits.reshape(len(some), -1), axis=1, bitorder="little")
        out[starts[some, None] + _HEAD + np.arange(16 * width)] = packed
    rank = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
    lists = (starts + _HEAD + 16 * widths)[row]
    put(lists + rank, place, 1)
    put(lists + exceptions[row] + 4 * rank, rest[row, place] >> widths[row], 4)
    return out.tobytes()


def unpack(segment: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids (uint32) of a segment, or of the blocks from ``first_block`` to before ``last_block``."""
    raw = np.frombuffer(segment, np.uint8)

    def get(at: np.ndarray, size: int) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, :size] = raw[at[:, None] + np.arange(size)]
        return wide.view("<i8")[:, 0]

    n = int(get(np.zeros(1, np.int64), 4)[0])
    last_block = min(-(-n // BLOCK), last_block if last_block is not None else n)
    starts = get(4 + 4 * np.arange(first_block, last_block), 4)
    least, widths, exceptions = get(starts, 4), get(starts + 4, 1), get(starts + 5, 1)
    values = np.repeat(least[:, None], BLOCK, axis=1)
    for width in np.unique(widths[widths > 0]):
        some = np.flatnonzero(widths == width)
        packed = raw[starts[some, None] + _HEAD + np.arange(16 * width)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(some), BLOCK, width)
        values[some] += bits @ (1 << np.arange(width))
    row = np.repeat(np.arange(len(starts)), exceptions)
    rank = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
    lists = (starts + _HEAD + 16 * widths)[row]
    values[row, get(lists + rank, 1)] += get(lists + exceptions[row] + 4 * rank, 4) << widths[row]
    return values.reshape(-1)[: n - first_block * BLOCK].astype("<u4")


def _byte_characters() -> dict[str, str]:
    """The characters that stand for bytes in a byte-level vocabulary, where they aren't the byte's own in
    Latin-1: those from 256 on, for the bytes without a printable one."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {chr(byte): chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in shown)}


class WordEncoder:
    """Ids of whole texts by a tokenizer, remembering those of each word.

    A byte-level tokenizer first splits a text into words and encodes each on its own, so a word's
    ids never change.  ``_SPLIT`` is the split of the ``_BYTE_LEVEL`` settings, written for ``re``, and its
    words go straight to the tokenizer's merges.  Texts with characters outside ``_PLAIN``, which ``re``
    may class differently, go to the tokenizer whole.  So do those with an added token such as
    <|endoftext|>, which it gives its own id, and all texts if the tokenizer has other settings.
    """

    _LETTERS = "A-Za-zªºÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ"  # all that ``_PLAIN`` has
    _SPLIT = re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\t\n\r 0-9{_LETTERS}]+|\s+(?!\S)|\s+")
    # ASCII, Latin letters and marks without superscripts and fractions, Greek, Cyrillic, punctuation
    _PLAIN = re.compile("[\t\n\r -~\xa1-\xb1\xb4\xb6-\xb8\xba\xbb\xbf-ɏΑ-ΡΣ-ωЀ-ҁ‐-‧‰-⁞€]*")
    _BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    _MEMO = 400_000
    _MEMO_CHARACTERS = 10_000_000
    _CHARACTERS = _byte_characters()

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.by_words = self._splits_by_words(json.loads(tokenizer))
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def _splits_by_words(self, settings: dict) -> bool:
        split = settings.get("pre_tokenizer") or {}
        steps = ("normalizer", "truncation", "padding", "post_processor")
        return self._BYTE_LEVEL.items() <= split.items() and not any(settings.get(s) for s in steps)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """``words`` hold no zero character; it parts them while all are rewritten at once."""
        rewritten = "\0".join(words).encode().decode("latin-1")
        for byte, sign in self._CHARACTERS.items():
            rewritten = rewritten.replace(byte, sign)
        merge = self.merges.tokenize
        return [array("I", [t.id for t in merge(w)]).tobytes() for w in rewritten.split(self._CHARACTERS["\0"])]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > self._MEMO or self.held > self._MEMO_CHARACTERS:  # forget what wasn't used since the last time
            self.older, self.known, self.held = self.known, {}, 0
        new = words.difference(self.known)
        self.held += sum(map(len, new))
        again = new.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        if new := list(new - again):
            self.known.update(zip(new, self._encode_words(new)))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        plain = [self.by_words and self._PLAIN.fullmatch(t) is not None and not any(a in t for a in self.added) for t in texts]
        words = [self._SPLIT.findall(t) if p else () for t, p in zip(texts, plain)]
        self._learn(set().union(*words))
        others = iter(self._encode([t for t, p in zip(texts, plain) if not p]))
        ids = [b"".join(map(self.known.__getitem__, w)) if p else next(others) for w, p in zip(words, plain)]
        return [np.frombuffer(i, "<u4") for i in ids]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One for each worker process, which runs many tasks."""
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all ids below ``path`` in ascending order of ``id_col``.

    The segments are values in Parquet files, so any store that Spark writes to can hold
    them and a failed task leaves nothing behind.  Each row has a segment, its place (``part``,
    ``first``: ids before it in the part), and its documents' ids and numbers of tokens.
    Null and empty texts hold the end id alone; a null document id comes first.  Documents with the
    same id follow each other by a hash of their texts, so many of them share no single task.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())  # as large as the file
    order = ["id", F.xxhash64("text")]
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = ordered.schema["id"].dataType.simpleString()
    arrow = to_arrow_type(ordered.schema["id"].dataType)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        keys, lists, size = [], [], 0

        def segment() -> pa.RecordBatch:
            columns = ([part], pa.int32()), ([first], pa.int64()), ([keys], pa.list_(arrow)), ([[len(x) for x in lists]], pa.list_(pa.int32())), ([pack(np.concatenate(lists))], pa.binary())
            return pa.record_batch([pa.array(*c) for c in columns], ["part", "first", "ids", "lengths", "segment"])

        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                some = batch.slice(start, 200)
                for key, ids in zip(some.column(0).to_pylist(), encode([t or "" for t in some.column(1).to_pylist()])):
                    keys.append(key)
                    lists.append(np.append(ids, np.uint32(end_id)))
                    size += len(ids) + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        first += size
                        keys, lists, size = [], [], 0
        if keys:
            yield segment()

    ordered.mapInArrow(segments, f"part int, first bigint, ids array<{kind}>, lengths array<int>, segment binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of ``write_token_files``: (``id_col``, start, tokens).

    ``start`` counts the ids of all documents before it; ``tokens`` are its ids with the end
    id, as little-endian unsigned 32-bit numbers.
    """
    stored = spark.read.parquet(path)
    # One row for each part that was written, however many documents it has.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = stored.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    placed = placed.select((F.col("before") + F.col("first")).alias("first"), "ids", "lengths", "segment")
    schema = f"`{id_col}` {stored.schema['ids'].dataType.elementType.simpleString()}, start bigint, tokens binary"
    names = [id_col, "start", "tokens"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, ids, lengths, segment = [batch.column(i)[row] for i in range(4)]
                ends = np.cumsum(lengths.values.to_numpy(), dtype=np.int64)
                starts = np.r_[0, ends[:-1]]
                tokens = unpack(segment.as_py())
                yield pa.record_batch([ids.values, pa.array(starts + first.as_py()), pa.array([tokens[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], names)

    return placed.mapInArrow(documents, schema)
