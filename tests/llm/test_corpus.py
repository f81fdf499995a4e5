"""Operators over whole corpora against brute force: near duplicates, mixing, shards, search."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kervan.llm import mixing, sharding, simhash, topk
from kervan.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_values_within_three_bits_share_a_key():
    rng = random.Random(2)
    a = np.array([rng.getrandbits(64) for _ in range(3000)], np.uint64)
    b = np.array([int(x) ^ sum(1 << p for p in rng.sample(range(64), rng.randint(0, 3))) for x in a], np.uint64)
    keys = []
    for prints in (a, b):
        found = defaultdict(set)
        for row, key in zip(*simhash.candidate_keys(prints)):
            found[row].add(int(key))
        keys.append(found)
    assert all(keys[0][i] & keys[1][i] for i in range(len(a)))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(500)]
    base = [rng.choices(words, k=200) for _ in range(20)]
    texts = [None, "", " \n", "One", "one", "one two", "ONE  two"]
    for text in base:
        for _ in range(8):
            copy = list(text)
            copy[rng.randrange(200)] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[:50]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint bigint")
    prints = [plain_fingerprint(t) for t in texts]
    want = roots(range(len(texts)), [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3])
    rows = simhash.near_duplicates(df).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == want
    assert sorted(r.doc_id for r in simhash.keep_one_each(df).collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_repeated_and_null_ids_leave_one_row(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "x y z")], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in simhash.keep_one_each(df).collect()) == [1, 2]


def test_unrelated_texts_with_null_or_repeated_ids_stay(spark):
    rows = [(1, "a b c d"), (None, "a b c d"), (None, "k l m n"), (None, "p q r s"), (None, "p q r s"), (None, None), (7, "e f g h"), (7, "t u v w"), (8, "t u v w")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in simhash.keep_one_each(df).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[3], rows[5], rows[6], rows[7]], key=str)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (200, 150)]
    want = roots({n for x in links for n in x}, links)
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == sorted(want.items())


def plain_shares(tree, budget):
    """Give ``budget`` to {name: (weight, tokens held or subtree)}, shortages to siblings first."""
    held = lambda t: t if isinstance(t, (int, float)) else sum(held(x) for _, x in t.values())
    out, left, budget_left = {}, dict(tree), budget
    while left:
        unit = budget_left / sum(w for w, _ in left.values())
        short = [n for n, (w, t) in left.items() if held(t) <= unit * w]
        if not short:
            out |= {n: unit * w for n, (w, _) in left.items()}
            break
        for n in short:
            out[n] = held(left.pop(n)[1])
            budget_left -= out[n]
    return {(n, *p): v for n, given in out.items() for p, v in ([((), given)] if isinstance(tree[n][1], (int, float)) else plain_shares(tree[n][1], given).items())}


def test_budgets_fill_siblings_before_ancestors(spark):
    rows = [("a", "x", 100.0), ("a", "y", 1000.0), ("b", "x", 50.0), ("b", "z", 60.0), ("c", None, 5000.0)]
    leaves = spark.createDataFrame(rows, "top string, leaf string, tokens double")
    weights = {("a",): 3.0, ("a", "x"): 4.0, ("b", "z"): 2.0}
    tree = {"a": (3, {"x": (4, 200), "y": (1, 2000)}), "b": (1, {"x": (1, 100), "z": (2, 120)}), "c": (1, {None: (1, 10000)})}
    for budget in (100, 1000, 3000, 9000, 99999):
        got = mixing.share_budget(leaves, ["top", "leaf"], weights, budget, epochs=2).collect()
        assert {(r.top, r.leaf): pytest.approx(r.target) for r in got} == plain_shares(tree, budget)


def test_mix_takes_whole_epochs_and_a_beginning(spark):
    rows = [(i, "big" if i % 3 else "small", "x" * (i % 40)) for i in range(600)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, copies string")
    size = F.lit(10)
    mix = lambda seed: mixing.mix_sources(docs, {"source": F.col("source")}, {("small",): 2.0}, size, budget=4500, epochs=2, seed=seed).collect()
    got = mix(0)
    total = Counter()
    for r in got:
        total[r.source] += 10 * r.copies
    # The null source holds 10 and gives them twice; the others share 4480 as 2 to 1.
    assert total == {"small": 2990, "big": 1500, None: 20}
    assert {r.copies for r in got if r.source == "small"} <= {1, 2}
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix(0)), key=str) != sorted(map(tuple, mix(1)), key=str)
    assert mixing.mix_sources(docs.limit(0), {"source": F.col("source")}, {}, size).count() == 0


def test_null_and_repeated_ids_keep_the_budget(spark):
    rows = [(None if i % 3 == 0 else i // 2, f"text {i}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for seed in range(4):
        got = mixing.mix_sources(docs, {"all": F.lit("a")}, {}, F.lit(10), budget=3000, epochs=2, seed=seed, id_cols=("doc_id", "text"))
        assert sum(10 * r.copies for r in got.collect()) == 3000


def test_tokens_are_counted(spark):
    texts = [None, "", "Two words.", "été 12345 a-b", "x\n\t y"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(mixing.count_tokens("t")).collect()
    assert [r[0] for r in got] == [1, 1, 4, 7, 3]


def test_shards_are_even_gapless_and_move_little(spark):
    for n in (0, 5, 1003):
        df = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("old").alias("shard"))
        rows = sharding.assign_shards(df, "doc_id", 8).collect()
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        counts = [len(slots[s]) for s in range(8)]
        assert len(rows) == n and max(counts) - min(counts) <= 1
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    before = {r.doc_id: r.shard for r in rows}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(spark.range(1003).withColumnRenamed("id", "doc_id"), "doc_id", 9).collect()}
    assert np.mean([before[i] != after[i] for i in before]) < 0.35  # dealing them out anew would move 8 in 9
    same = spark.createDataFrame([(None, "t")] * 40, "doc_id bigint, text string")
    assert Counter(r.shard for r in sharding.assign_shards(same, "doc_id", 8).collect()) == dict.fromkeys(range(8), 5)


@pytest.mark.parametrize("hot", [0, 300])
def test_search_matches_brute_force(spark, hot):
    rng = np.random.default_rng(4)
    data = rng.integers(-20, 20, (400, 6)).astype(float)
    data[:hot] = data[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, v array<double>")
    got = defaultdict(list)
    for r in topk.search(vectors, vectors.filter("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 400, 50):
        scores = data @ data[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert got.pop(q) == [(i, scores[i]) for i in best]
    assert not got
    assert topk.search(vectors.limit(3), vectors.limit(1), k=5).count() == 2
    assert topk.search(vectors.limit(0), vectors, k=5).count() == 0


def test_repeated_query_ids_each_get_their_results(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [5.0, 1.0]), (3, [1.0, 7.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, v array<double>")
    got = [tuple(r) for r in topk.search(vectors, vectors.filter("vec_id = 1"), k=2).collect()]
    assert sorted(got) == sorted([(1, 1, 2, 5.0), (1, 2, 3, 1.0), (1, 1, 3, 7.0), (1, 2, 2, 1.0)])
