"""How the sources of each language differ in their words.

Each word kept in a language is a row of the numbers of times that its sources use it.  Sorted, these rows form a
frequent-pattern tree: a node is one source's count, its path holds the counts of the sources before it, and its
multiplicity says how many words share that path.  Two sources differ by a base value for words that neither uses,
which the tree's nodes correct: once for every count of one source, and once for every node and each of its
ancestors.  So many rare words with the same few counts cost no more than one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kervan.llm.common import join_small, split_words
from kervan.session import cut_lineage

HELD = 200_000  # entries that a task sums up before it passes them on
SCALE = 10**9  # probabilities are whole parts of this

# ASCII letters in lower case and bytes of other letters stay; all else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents with it, by language and source, summed up in parts."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in groups.items():
            terms = pa.array(list(uses), pa.binary()).cast(pa.string())
            same = [pa.array([name] * len(uses), pa.string()) for name in (lang, source)]
            numbers = [pa.array(list(uses.values()), pa.int64()), pa.array([docs[t] for t in uses], pa.int64())]
            yield pa.record_batch([*same, terms, *numbers], ["lang", "source", "term", "uses", "docs"])
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            uses, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            before, seen = len(uses), set()
            for words in split_words(text.translate(LETTERS)):
                uses.update(words)
                seen.update(words)
            docs.update(seen)
            held += len(uses) - before
            if held > HELD:
                yield from passed_on()
                held = 0
    yield from passed_on()


def term_rows(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, row) for each term in at least ``min_docs`` documents of a language; ``row`` lists
    (source, uses) by source, without the sources that don't use it."""
    counted = docs.mapInArrow(_count, "lang string, source string, term string, uses bigint, docs bigint")
    # Dealt by term first, both groupings work where the rows are.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    rows = by_source.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "uses"))).alias("row"), F.sum("docs").alias("docs"))
    return rows.filter(F.col("docs") >= min_docs).drop("docs")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert sorted rows (lang, row, terms) into the tree and list how many terms each node, and each node with each
    ancestor, stands for.  Sorted rows complete one branch after another, so only the newest path is held."""
    found: Counter = Counter()
    path: list[list] = []  # source, uses and terms of each node, from the root
    at = None

    def leave(depth: int) -> None:
        while len(path) > depth:
            source, uses, terms = path.pop()
            found[at, source, uses, None, 0] += terms
            for above, above_uses, _ in path:
                found[at, above, above_uses, source, uses] += terms

    def passed_on() -> pa.RecordBatch:
        columns = [*zip(*found), found.values()] if found else [[]] * 6
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        out = pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], ["lang", "source", "uses", "other", "other_uses", "terms"])
        found.clear()
        return out

    for batch in batches:
        for lang, row, terms in zip(*(c.to_pylist() for c in batch.columns)):
            row = [(cell["source"], cell["uses"]) for cell in row]
            shared = 0
            if lang == at:
                while shared < min(len(path), len(row)) and (path[shared][0], path[shared][1]) == row[shared]:
                    shared += 1
            leave(shared)
            at = lang
            for node in path:
                node[2] += terms
            path.extend([source, uses, terms] for source, uses in row[shared:])
            if len(found) > HELD:
                yield passed_on()
    leave(0)
    yield passed_on()


def _share(uses: Column | int, total: str, kept: str = "kept") -> Column:
    """Smoothed probability of a term with ``uses`` among ``total`` uses of ``kept`` terms, exact in whole parts."""
    uses = F.lit(uses) if isinstance(uses, int) else uses
    parts = F.lit(SCALE).cast("decimal(10,0)") * (uses.cast("decimal(19,0)") + 2)
    return F.call_function("div", parts, F.nullif(F.col(total).cast("decimal(19,0)") + 2 * F.col(kept), F.lit(0))) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(values: DataFrame, best: int | None = None) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = values.withColumn("rank", place)
    return ranked if best is None else ranked.filter(F.col("rank") <= best)


def source_divergence(docs: DataFrame, min_docs: int = 10, best: int = 10) -> DataFrame:
    """Compare each source with the others of its language, and find the words that mark it.

    ``docs`` has text, lang and source; nulls count as empty and other columns are ignored.  Returns (lang, source, part,
    item, value, rank).  Part ``pair`` has a row for every other source of the language, farthest first; part
    ``term`` the ``best`` terms that the source uses more than its language does.  ``value`` is the triangular discrimination of
    smoothed probabilities, in whole parts of a billion, rounded down for each term.  Terms in fewer than ``min_docs``
    documents of a language aren't kept.  Repeated rows count each time; ties go to the item first in byte order;
    an empty table gives no rows.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = cut_lineage(term_rows(named.select("lang", "source", F.col("text").cast("binary")), min_docs))
    cells = rows.select("lang", "term", F.aggregate("row", F.lit(0).cast("bigint"), lambda n, c: n + c["uses"]).alias("lang_uses"), F.explode("row").alias("cell"))
    cells = cells.select("lang", "term", "lang_uses", "cell.*")

    kept = rows.groupBy("lang").agg(F.count("*").alias("kept"))
    used = cells.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = named.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0, ["total", "kept"])
    sources = cut_lineage(sources.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))))

    marks = join_small(cells, sources, ["lang", "source"]).withColumns({"p": _share(F.col("uses"), "total"), "q": _share(F.col("lang_uses"), "lang_total")})
    marks = marks.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))

    # The value is the same both ways, so each pair is computed once, with the source first in order as ``source``.
    other = sources.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total"))
    pairs = cut_lineage(sources.join(other, "lang").filter("source < other").select("lang", "source", "other", "total", "other_total", "kept"))
    sorted_rows = rows.groupBy("lang", "row").agg(F.count("*").alias("terms")).repartitionByRange("lang", "row").sortWithinPartitions("lang", "row")
    nodes = sorted_rows.mapInArrow(_walk, "lang string, source string, uses bigint, other string, other_uses bigint, terms bigint")
    nodes = cut_lineage(nodes.groupBy("lang", "source", "uses", "other", "other_uses").agg(F.sum("terms").alias("terms")))

    gap = lambda a, b: _gap(_share(a, "total"), _share(b, "other_total"))
    uses, other_uses = F.col("uses"), F.col("other_uses")
    both = join_small(nodes.filter("other is not null"), pairs, ["lang", "source", "other"])
    both = both.withColumn("value", F.col("terms") * (gap(uses, other_uses) - gap(uses, 0) - gap(0, other_uses) + gap(0, 0)))
    single = nodes.filter("other is null").drop("other", "other_uses")
    first = single.join(pairs, ["lang", "source"]).withColumn("value", F.col("terms") * (gap(uses, 0) - gap(0, 0)))
    second = single.withColumnRenamed("source", "other").join(pairs, ["lang", "other"]).withColumn("value", F.col("terms") * (gap(0, uses) - gap(0, 0)))
    neither = pairs.withColumn("value", F.coalesce(F.col("kept") * gap(0, 0), F.lit(0)))
    ends = ["lang", "source", "other", "value"]
    values = neither.select(ends).union(both.select(ends)).union(first.select(ends)).union(second.select(ends)).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pair = lambda source, item: values.select("lang", F.col(source).alias("source"), F.lit("pair").alias("part"), F.col(item).alias("item"), "value")
    return _ranked(pair("source", "other").union(pair("other", "source"))).union(_ranked(marks, best))
