"""Encode text with a SentencePiece merge (BPE) model, with seeded dropout, and decode it.

Merging starts from single characters.  An agenda holds the possible merges, best first.
With dropout each merge taken from it is skipped with a given probability, so a text gets
other, less common segmentations, which makes a model robust.  Each occurrence of a word is
segmented anew.  The random bits that decide come from the seed, the document's key and the
word's place: the result is the same on any cluster and after any failure.  Every
segmentation decodes to the same text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kervan.llm.common import Memo

SPACE = "▁"
_MEMO = 100_000  # short words; as many again may wait to be forgotten
_SHORT = 48
_BITS = 32  # merges of a word that are decided at once; longer words get their own
_AT_ONCE = 200_000  # words that are merged together
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# No piece has a space after another character, so merges never leave such a chunk.
_BY_SPACE = re.compile(" *[^ ]+| +")
# Nor these, if no piece joins a letter to another sign: words without their punctuation repeat more.
_BY_LETTERS = re.compile(f" *(?:[{_LETTERS}]+|[^ {_LETTERS}]+)| +")
_JOINED = re.compile(f"[{_LETTERS}][^ {_LETTERS}]|[^ {_LETTERS}][{_LETTERS}]")


class MergeModel:
    """Pieces and merge order of a model with byte pieces for unknown characters."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        special = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        names = [sp.id_to_piece(i) for i in range(sp.vocab_size())]
        self.ids = {p: i for i, p in enumerate(names) if not any(f(i) for f in special)}
        self.order = {p: n for n, p in enumerate(sorted(self.ids, key=lambda p: (-sp.get_score(self.ids[p]), self.ids[p])))}
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(names) if sp.is_byte(i)}
        self.surfaces = [p.replace(SPACE, " ").encode() if p in self.ids else b"" for p in names]
        for value, i in self.byte_ids.items():
            self.surfaces[i] = bytes([value])
        self.spelled = pa.array(self.surfaces, pa.large_binary())
        # For many words at once: the piece of each character, and the place in the merge order of each pair of
        # pieces that can merge, by a key of both.
        single = {ord(p.replace(SPACE, " ")): i for p, i in self.ids.items() if len(p) == 1}
        self.of_character = np.full(0x110000, -1, np.int32)
        self.of_character[list(single)] = list(single.values())
        self.in_order = np.array([self.ids[p] for p in self.order], np.int32)
        splits = ((self.ids.get(p[:k]), self.ids.get(p[k:]), n) for p, n in self.order.items() for k in range(1, len(p)))
        pairs = np.array([(a * len(names) + b, n) for a, b, n in splits if a is not None and b is not None] or [(-1, 0)], np.int64)
        self.pair, self.pair_order = np.ascontiguousarray(pairs[np.argsort(pairs[:, 0])].T)
        joined = any(_JOINED.search(p.replace(SPACE, " ")) for p in self.ids)
        self.chunks = (_BY_SPACE if joined else _BY_LETTERS).findall
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte pieces, so unknown characters would be lost")

    def merge(self, chunk: str, skipped: Collection[int] = ()) -> list[int]:
        """Ids of ``chunk``; of the merges taken from the agenda, those numbered in ``skipped`` are left out."""
        if len(chunk) <= _SHORT and SPACE not in chunk:
            return self._ids(self._merge_short(list(chunk.replace(" ", SPACE)), skipped))
        parts: list[str | None] = [SPACE if c == " " else c for c in chunk]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        order, agenda, taken = self.order, [], -1
        literal = {i for i, c in enumerate(chunk) if c == SPACE} if SPACE in chunk else ()

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and i not in literal and after[i] not in literal:
                merged = parts[i] + parts[after[i]]
                if merged in order:
                    heapq.heappush(agenda, (order[merged], i, after[i], after[after[i]], merged))

        for i in range(len(parts) - 1):
            offer(i)
        while agenda:
            _, i, j, end, merged = heapq.heappop(agenda)
            if parts[i] is None or after[i] != j or after[j] != end:
                continue  # a part was merged otherwise meanwhile
            taken += 1
            if taken in skipped:
                continue
            parts[i], parts[j] = merged, None
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        out = []
        for i, part in enumerate(parts):
            if part is not None:
                known = None if i in literal else self.ids.get(part)
                out += [known] if known is not None else [self.byte_ids[b] for b in part.encode(errors="replace")]
        return out

    def _merge_short(self, parts: list[str], skipped: Collection[int]) -> list[str]:
        """The same merges in the same order; for few parts a plain list is the fastest agenda."""
        rank_of, none = self.order.get, len(self.order)
        taken = -1
        agenda = [rank_of(a + b, none) for a, b in zip(parts, parts[1:])]
        while agenda and (rank := min(agenda)) < none:
            k = agenda.index(rank)
            taken += 1
            if taken in skipped:
                agenda[k] = none
                continue
            parts[k] += parts[k + 1]
            del parts[k + 1], agenda[k]
            if k:
                agenda[k - 1] = rank_of(parts[k - 1] + parts[k], none)
            if k < len(agenda):
                agenda[k] = rank_of(parts[k] + parts[k + 1], none)
        return parts

    def _offers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places in the merge order, or its length for pieces that don't merge.  -1 stands for no piece."""
        key = left.astype(np.int64) * len(self.surfaces) + right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where((self.pair[at] == key) & (left >= 0) & (right >= 0), self.pair_order[at], len(self.order)).astype(np.int32)

    def merge_many(self, words: list[str], skipped: np.ndarray) -> list[bytes | None]:
        """``merge`` for many short words, one merge of each at a time: ids as 32-bit numbers.

        Bit i of a word's ``skipped`` leaves out merge i.  None stands for words that need ``merge`` itself: those
        with a character that has no piece, or a literal sign of the model's for spaces.
        """
        out: list[bytes | None] = [None] * len(words)
        if not words:
            return out
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        pieces = self.of_character[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        known = np.minimum.reduceat(pieces, starts) >= 0
        for least, most in pairwise((0, 4, 6, 8, 11, 16, 28, 1000)):  # words of like length together
            rows = np.flatnonzero(known & (sizes > least) & (sizes <= most))
            if len(rows):
                columns = np.arange(sizes[rows].max())
                parts = np.where(columns < sizes[rows, None], pieces[np.minimum(starts[rows, None] + columns, len(pieces) - 1)], -1)
                for row, ids in self._merged(rows, parts, skipped[rows]):
                    out[row] = ids
        return out

    def _merged(self, rows: np.ndarray, parts: np.ndarray, skipped: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Merge the pieces in each row of ``parts`` until none are left to merge."""
        none, columns = len(self.order), np.arange(parts.shape[1])
        end = lambda a, fill: np.c_[a[:, 1:], np.full(len(a), fill, a.dtype)]
        offers = np.c_[self._offers(parts[:, :-1], parts[:, 1:]), np.full(len(parts), none, np.int32)]
        taken = 0
        while len(rows):
            best = offers.argmin(axis=1)
            rank = offers[np.arange(len(rows)), best]
            merging = rank < none
            if 4 * merging.sum() <= 3 * len(rows):  # some words are complete
                ids = parts[~merging]
                held = ids >= 0
                ends, data = np.cumsum(held.sum(axis=1) * 4).tolist(), ids[held].astype("<i4").tobytes()
                yield from zip(rows[~merging].tolist(), [data[a:b] for a, b in pairwise([0, *ends])])
                rows, parts, offers, skipped, best, rank = (a[merging] for a in (rows, parts, offers, skipped, best, rank))
                merging = np.ones(len(rows), bool)
            skips = merging & (skipped >> min(taken, 62) & 1 > 0)
            taken += 1
            offers[skips, best[skips]] = none
            at = np.flatnonzero(merging & ~skips)
            k = best[at]
            place = np.full(len(rows), len(columns))
            place[at] = k
            parts = np.where(columns > place[:, None], end(parts, -1), parts)
            parts[at, k] = self.in_order[rank[at]]
            offers = np.where(columns >= place[:, None], end(offers, none), offers)
            inner = k < len(columns) - 1
            offers[at[inner], k[inner]] = self._offers(parts[at[inner], k[inner]], parts[at[inner], k[inner] + 1])
            later = k > 0
            offers[at[later], k[later] - 1] = self._offers(parts[at[later], k[later] - 1], parts[at[later], k[later]])

    def _ids(self, parts: list[str]) -> list[int]:
        ids = [self.ids.get(p) for p in parts]
        if None not in ids:
            return ids
        return [i for p, known in zip(parts, ids) for i in ([known] if known is not None else [self.byte_ids[b] for b in p.encode(errors="replace")])]

    def decode(self, lists: pa.ListArray) -> list[str | None]:
        """The text of each list of ids.  All pieces are put together at once."""
        pieces = self.spelled.take(lists.values)
        starts, data = np.frombuffer(pieces.buffers()[1], np.int64), memoryview(pieces.buffers()[2] or b"")
        ends = starts[lists.offsets.to_numpy()].tolist() if len(pieces) else [0] * (len(lists) + 1)
        texts = (str(data[a:b], "utf-8", "replace")[1:] for a, b in pairwise(ends))
        return [text if valid else None for text, valid in zip(texts, lists.is_valid().to_pylist())]


@lru_cache(maxsize=1)
def _model(model: bytes) -> MergeModel:
    return MergeModel(model)


class Segmenter:
    """Encodes texts with dropout, remembering the ids of short words that skip no merge."""

    def __init__(self, model: bytes, dropout: float):
        self.model, self.limit = _model(model), int(dropout * (1 << 32))
        self.known = Memo(self._packed, _MEMO)

    def _packed(self, word: str, skipped: Collection[int] = ()) -> bytes:
        """Ids as 32-bit numbers."""
        return np.array(self.model.merge(word, skipped), "<i4").tobytes()

    def __call__(self, texts: Iterable[str | None], keys: Iterable[int]) -> Iterator[bytes]:
        """Packed ids of each text; its key (from 0) decides which merges its words skip.  Words of several
        texts are merged together."""
        words: list[str] = []
        bits: list[np.ndarray] = []
        ready: dict[int, bytes] = {}
        ends = [0]

        def finished() -> Iterator[bytes]:
            skips = np.concatenate(bits) if bits else np.empty(0, np.int64)
            parts = [self._encoded(words, skips, ready, at, min(at + _AT_ONCE, len(words))) for at in range(0, len(words), _AT_ONCE)]
            packed = [ids for part in parts for ids in part]
            for start, end in pairwise(ends):
                yield b"".join(packed[start:end])

        for text, key in zip(texts, keys):
            chunks = self.model.chunks(" " + text) if text else []
            if chunks:
                bits.append(self._skips(chunks, np.random.PCG64(key), ready, len(words)))
            words += chunks
            ends.append(len(words))
            if len(words) >= _AT_ONCE:
                yield from finished()
                words.clear(), bits.clear(), ready.clear()
                ends = [0]
        yield from finished()

    def _draw(self, source: np.random.PCG64, n: int) -> np.ndarray:
        """Whether each of ``n`` merges (an even number) is skipped."""
        return source.random_raw(n // 2).astype("<u8", copy=False).view("<u4") < self.limit

    def _skips(self, chunks: list[str], source: np.random.PCG64, ready: dict[int, bytes], place: int) -> np.ndarray:
        """The merges that each of a text's words skips, as bits.  Words with more merges than bits are
        put into ``ready`` at once, by their place after the ``place`` words before."""
        if not self.limit:
            return np.zeros(len(chunks), np.int64)
        bits = np.packbits(self._draw(source, len(chunks) * _BITS), bitorder="little").view("<u4").astype(np.int64)
        # n characters have at most n - 1 merges that aren't skipped; later bits don't matter.
        merges = np.fromiter(map(len, chunks), np.int64, len(chunks)) - 1
        used = merges
        while True:
            mattering = bits & (1 << np.minimum(used, _BITS)) - 1
            more = merges + np.bitwise_count(mattering)
            if (more == used).all():
                break
            used = more
        for i in np.flatnonzero(used > _BITS).tolist():
            ready[place + i] = self._packed(chunks[i], set(np.flatnonzero(self._draw(source, 4 * len(chunks[i]))).tolist()))
        return mattering

    def _encoded(self, words: list[str], bits: np.ndarray, ready: dict[int, bytes], start: int, end: int) -> list[bytes]:
        """Packed ids of the words from ``start`` to ``end``."""
        part = words[start:end]
        out: list[bytes | None] = list(map(self.known.get, part))
        varied = np.flatnonzero(bits[start:end]).tolist()
        for i, ids in zip(varied, self.model.merge_many([part[i] for i in varied], bits[start:end][varied])):
            out[i] = ids if ids is not None else self._packed(part[i], [n for n in range(_BITS) if bits[start + i] >> n & 1])
        for i, ids in ready.items():
            if start <= i < end:
                out[i - start] = ids
        missing = [i for i, ids in enumerate(out) if ids is None]
        new = [w for w in {part[i] for i in missing} if len(w) <= _SHORT and w not in self.known.older]
        merged = zip(new, self.model.merge_many(new, np.zeros(len(new), np.int64)))
        self.known.learn({w: ids for w, ids in merged if ids is not None})
        for i in missing:
            out[i] = self.known[part[i]] if len(part[i]) <= _SHORT else self._packed(part[i])
        return out


@lru_cache(maxsize=1)
def _segmenter(model: bytes, dropout: float) -> Segmenter:
    """One for all tasks of a worker process."""
    return Segmenter(model, dropout)


def read_model(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode(spark: SparkSession, model: bytes, text: Column | str, key: Column | str, dropout: float = 0.1, seed: int = 0) -> Column:
    """Piece ids of the whole ``text`` as array<int>; null gives null, empty text no ids.

    With ``dropout`` 0 the ids are the library's own.  Under one ``seed``, ``key``
    decides how each occurrence of a word is segmented.  It should differ between all rows, such as
    the document's id with the epoch.
    """
    shared = spark.sparkContext.broadcast(model)  # as large as the model file

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array, keys: pa.Array) -> pa.Array:
        segment = _segmenter(shared.value, dropout)
        packed = list(segment((t.as_py() for t in texts), (k.as_py() % (1 << 64) for k in keys)))
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
        return pa.ListArray.from_arrays(pa.array(ends), values, mask=texts.is_null())

    return ids(text, F.xxhash64(F.lit(seed), key))


def decode(spark: SparkSession, model: bytes, ids: Column | str) -> Column:
    """The text that ``ids`` stand for; null gives null."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        decoder = _model(shared.value)
        return pa.array(decoder.decode(lists), pa.string())

    return texts(ids)
