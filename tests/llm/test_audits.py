"""Source divergence, filter interactions and the permutation index against plain Python."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from kervan.llm import divergence, filter_audit, permutation_index

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, lang string, source string, kept int, term string"


def corpus(seed, n=400):
    """Made-up texts of a few words that sources use unevenly, with nulls, empty texts and repeated rows."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("Straße", "öl", "cat", "Dog", "ÉTÉ") for b in "abcdefghij"] + ["a#b", "50%", "NATO", "x"]
    rows = []
    for i in range(n):
        source = rng.choice([None, "s1", "s2", "s3", "s3", "s3"])
        size = rng.choice([0, 3, 30, 250, 400])
        text = " ".join(rng.choices(words[len(source or "") * 3 :], k=size)) + rng.choice(["", " ", "\n\t"])
        rows.append((i, rng.choice([text, text, text, None, "same text"]), rng.choice(["en", "en", "de", None]), source, 1, "t"))
    rows.append((n, "alone", "xx", "s1", 1, "t"))
    return rows + rows[:5]


def plain_divergence(rows, min_docs, best):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in WORD.findall(text or "")]
        groups.add((lang, source))
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        total = sum((uses[g] for g in groups if g[0] == lang), Counter())

        def share(counts):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (n + 2 * len(kept)) for t in kept}

        p = share(uses[lang, source])
        gap = lambda q, t: (p[t] - q[t]) ** 2 // (p[t] + q[t])
        pairs = [(sum(gap(share(uses[lang, o]), t) for t in kept), o) for at, o in groups if at == lang and o != source]
        q = share(total)
        terms = [(gap(q, t), t) for t in kept if uses[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            ranked = sorted(items, key=lambda item: (-item[0], item[1].encode()))
            out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked) if part == "pair" or i < best}
    return out


@pytest.mark.parametrize("min_docs", [1, 10, 10_000])
def test_divergence_matches_plain_python(spark, min_docs, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 50)
    rows = corpus(min_docs)
    found = divergence.source_divergence(spark.createDataFrame(rows, DOCS), min_docs).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_divergence(rows, min_docs, 10)


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def plain_audit(rows, labels):
    failed = {}
    for i, (doc, text, _, source, *_) in enumerate(rows):
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        tests = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search("[#$%&*|]", text)),
            any(other[0] < doc and (other[1] or "") == text for other in rows),
        ]
        failed[i] = {f for f, fails in zip("ABCDE", tests) if fails}
    good, toxic = ({d for d, *flags in labels if flags[k] == 1} for k in (0, 1))
    out, shapley = {}, Counter()
    for part in {r[3] or "" for r in rows}:
        here = [(r[0], failed[i]) for i, r in enumerate(rows) if (r[3] or "") == part]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                earlier = set(order[: step - 1])
                removed = [d for d, f in here if name in f and not f & earlier]
                shapley[part, name] += len(removed)
                out[part, "".join(order), step] = (
                    sum(not f & (earlier | {name}) for _, f in here),
                    len(removed),
                    sum(name in f and bool(f & earlier) for _, f in here),
                    sum(f == {name} for _, f in here),
                    sum(d in good for d in removed),
                    sum(d in toxic for d in removed),
                )
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_filter_interactions_match_plain_python(spark):
    rows = corpus(3)
    labels = [(i, random.Random(i).choice([0, 1, None]), i % 5 // 4) for i in range(0, 300, 2)] + [(None, 1, 1)]
    found = filter_audit.filter_interactions(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_audit(rows, labels)


def test_matrix_holds_every_word(spark):
    rows = corpus(4, 60)
    docs = spark.createDataFrame(rows, DOCS).select("doc_id", "source", "text")
    matrix, dictionary = filter_audit.document_term_matrix(docs)
    entries = dictionary.collect()
    assert len({r["code"] for r in entries}) == len({r["word"] for r in entries}) == len({(r["code"], r["word"]) for r in entries})
    words = {(r["shard"], r["column"]): r["word"] for r in entries}
    found = Counter()
    for shard in matrix.collect():
        for i, doc in enumerate(shard["docs"]):
            cells = slice(shard["starts"][i], shard["starts"][i + 1])
            assert shard["sums"][i] == sum(shard["counts"][cells])
            found[doc["doc_id"], frozenset(zip((words[shard["shard"], c] for c in shard["columns"][cells]), shard["counts"][cells]))] += 1
    assert found == Counter((r[0], frozenset(Counter((r[1] or "").split()).items())) for r in rows)


def test_filter_interactions_of_an_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.filter_interactions(spark.createDataFrame([], DOCS), labels).collect() == []


def exact_neighbours(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = sorted((i for i in range(len(ids)) if ids[i] != ids[query]), key=lambda i: (-round(scores[i], 9), ids[i]))
    return [int(ids[i]) for i in order[:k]]


def test_permutation_index_finds_nine_in_ten(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK", 1500)
    monkeypatch.setattr(permutation_index, "QUERIES", 40)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6000, 24)) * rng.uniform(0.5, 2, size=(6000, 1))
    vectors[1000:3000] = vectors[7]  # a third of the rows hold one vector
    ids = rng.permutation(6000)
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in permutation_index.search(df, df.filter("vec_id % 50 = 0"), k=20).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    queries = [i for i in range(6000) if ids[i] % 50 == 0]
    assert set(found) == {int(ids[q]) for q in queries}
    hits = 0
    for q in queries:
        rows = found[int(ids[q])]
        assert [r[0] for r in rows] == list(range(1, 21))
        assert all(abs(score - vectors[q] @ vectors[np.flatnonzero(ids == i)[0]]) < 1e-9 for _, i, score in rows)
        hits += len({r[1] for r in rows} & set(exact_neighbours(ids, vectors, q, 20)))
    assert hits / (20 * len(queries)) > 0.9


def test_permutation_index_on_odd_rows(spark):
    nan, schema = float("nan"), "vec_id bigint, embedding array<float>"
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [0.5, 0.0]), (3, [2.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [None, 1.0]), (8, [0.0, 0.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, schema)
    found = [tuple(r) for r in permutation_index.search(df, df.filter("vec_id in (2, 3, 4, 8)"), k=3).collect()]
    assert sorted(found) == sorted([(2, 1, 3, 2.0), (2, 2, 1, 1.0), (2, 1, 3, 1.0), (2, 2, 1, 0.5), (3, 1, 1, 2.0), (3, 2, 2, 2.0), (3, 3, 2, 1.0)])
    assert permutation_index.search(df.limit(0), df).collect() == []
    assert permutation_index.search(df, df.limit(0)).collect() == []
