"""Near-duplicate documents by SimHash, with candidate keys from the binary Golay code.

A document's fingerprint has 64 bits; near copies differ in few of them.  Comparing all
fingerprints is not possible, so those that may be within three bits must share a key.
The bits are cut into three segments.  Three errors leave at least two segments with one
error each at most, so a key is made from every pair of segments.  Within a segment the
perfect Golay code (23, 12) maps each value to its nearest codeword, one of 4,096.  Two
values that differ in one bit have unequal parity: a value of even parity gives its own
codeword only, one of odd parity also those of all values one bit away, so they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kervan.llm.common import BROADCAST_ROWS
from kervan.llm.components import connected_components
from kervan.session import cut_lineage

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # polynomial of the Golay code
MAX_DISTANCE = 3

_SHINGLES_AT_ONCE = 50_000
_SMALL_RUN = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the whole text: a bit is set if it is set in over half of the hashes
    (XXH64, seed 42) of all runs of ``shingle`` words.  A shorter text is one run; a text
    without words, or null, has fingerprint 0."""
    words = (text or "").encode(errors="replace").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _SHINGLES_AT_ONCE):
        part = words[start : start + _SHINGLES_AT_ONCE + shingle - 1]
        runs = zip(*[part[i:] for i in range(shingle)]) if len(words) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """``fingerprint`` of ``text`` as a bigint holding its 64 bits."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return prints(text)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 23-bit value modulo the generator, and the error (at most three
    bits) that each remainder stands for."""
    remainders = np.zeros(1 << 23, np.int16)
    for bit in range(23):
        value = 1 << bit
        for shift in range(bit - 11, -1, -1):
            if value >> (shift + 11) & 1:
                value ^= GENERATOR << shift
        remainders[1 << bit : 2 << bit] = remainders[: 1 << bit] ^ value
    bits = [0, *(1 << i for i in range(23))]
    errors = np.zeros(1 << 11, np.int32)
    for a in bits:
        for b in bits:
            for c in bits:
                errors[remainders[a ^ b ^ c]] = a ^ b ^ c
    return remainders, errors


def nearest_codeword(values: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each 23-bit value."""
    remainders, errors = _tables()
    return (values ^ errors[remainders[values]]) >> 11


def segment_indices(values: np.ndarray, width: int) -> np.ndarray:
    """Codeword indices of each value, a row of up to six with -1 in empty places.  Rows of
    values that are equal or differ in one bit share an index."""
    near = values[:, None] ^ np.array([0, *(1 << i for i in range(width))])
    found = nearest_codeword(near)
    even = np.bitwise_count(values) % 2 == 0
    found[even] = found[even, :1]
    found = -np.sort(-found, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :6]


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints (uint64): positions in ``prints`` and keys, about 30 for each."""
    indices = [segment_indices((prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64), width) for at, width in SEGMENTS]
    rows, keys = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        left, right = indices[a][:, :, None], indices[b][:, None, :]
        row, *place = np.nonzero((left >= 0) & (right >= 0))
        rows.append(row)
        keys.append((pair << 24) | (indices[a][row, place[0]] << 12) | indices[b][row, place[1]])
    return np.concatenate(rows), np.concatenate(keys)


def _forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is linked in ``prints``: one fewer than the members of each
    component, found by taking away at once all that is near a member."""
    links, left = [], prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= distance
            if near.any():
                links += [(root, x) for x in left[near]]
                queue += list(left[near])
                left = left[~near]
    return links


def _linked_runs(keys: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    pairs = []
    for at in np.flatnonzero(sizes > _SMALL_RUN):
        pairs += _forest(prints[starts[at] : starts[at] + sizes[at]], distance)
    a, b = [np.array([p[i] for p in pairs], np.uint64) for i in (0, 1)]
    small = np.repeat(sizes <= _SMALL_RUN, sizes)
    keys, prints = keys[small], prints[small]
    for step in range(1, _SMALL_RUN):
        near = (keys[step:] == keys[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance)
        a, b = np.r_[a, prints[:-step][near]], np.r_[b, prints[step:][near]]
    return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has one bigint column of different values.  Only fingerprints travel, 12
    bytes a key.  A key shared by many gives as many links as it has members, not all pairs.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the candidate keys find distances up to {MAX_DISTANCE}, not {distance}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            rows, keys = candidate_keys(values)
            yield pa.record_batch([pa.array(keys.astype(np.int32)), pa.array(values[rows].view(np.int64))], ["key", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int32), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last run may go on
            yield _linked_runs(keys[:whole], values[:whole], distance)
            keys, values = keys[whole:], values[whole:]
        yield _linked_runs(keys, values, distance)

    spread = prints.mapInArrow(keyed, "key int, print bigint").repartition("key").sortWithinPartitions("key")
    return spread.mapInArrow(linked, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (``id_col``, fingerprint, component_id), one row for each row of ``docs``;
    ``component_id`` is the least id of the group.  Texts without words, null included,
    have fingerprint 0 and form one group.  Rows with a repeated id are kept; a null id
    gets the group's least id that isn't null.
    """
    prints = cut_lineage(docs.select(F.col(id_col), simhash(text_col, shingle).alias("fingerprint")))
    return _with_least(prints, F.col(id_col), distance).select(id_col, "fingerprint", F.col("least").alias("component_id"))


def _with_least(prints: DataFrame, value: Column, distance: int) -> DataFrame:
    """``prints`` with the ``least`` value in the group of each row's ``fingerprint``."""
    first = cut_lineage(prints.groupBy("fingerprint").agg(F.min(value).alias("first")))
    roots = cut_lineage(connected_components(link_fingerprints(first.select("fingerprint"), distance)))
    members = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(F.min("first").alias("least"))
    return prints.join(members.join(groups, "root").select("fingerprint", "least"), "fingerprint")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the least id.

    Ids may be null, which come last, or repeated: a row is known by its id and a hash of its
    text.  Of rows that are equal in both, any one stays.
    """
    digest = F.xxhash64(text_col)
    prints = cut_lineage(docs.select(F.col(id_col).alias("__id"), digest.alias("__text"), simhash(text_col, shingle).alias("fingerprint")))
    row = F.struct(F.col("__id").isNull().alias("last"), "__id", "__text")
    rows = cut_lineage(_with_least(prints, row, distance).select("__id", "__text", row.eqNullSafe(F.col("least")).alias("first")))
    copies = rows.filter(~F.col("first")).select("__id", "__text").distinct()
    if copies.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    keyed = docs.withColumn("__digest", digest)
    kept = keyed.join(copies, keyed[id_col].eqNullSafe(copies["__id"]) & (keyed["__digest"] == copies["__text"]), "left_anti")
    repeated = rows.filter("first").groupBy("__id", "__text").count().filter("count > 1")
    return (kept if repeated.isEmpty() else kept.dropDuplicates([id_col, "__digest"])).drop("__digest")
