"""Tokenization operators against the tokenizer libraries and plain greedy matching."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kervan.llm import merge_dropout as M
from kervan.llm import token_files as T
from kervan.llm.wordpiece import PieceCounter, count_pieces, model_pieces

TEXTS = ["The quick brown fox, don't!", "", None, "  two  spaces \n\tand lines\n", "x" * 5000, "日本語 ½ ² テスト", "▁ ▁x", "<s> <|endoftext|> é́", " ", "a\x1cb\x85c", "naïve Ωmega Привет 123", "x1.y,\nZ  (a)b²c ß!?  9é", "one <|endoftext|>two"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_piece_counts_equal_greedy_matching(spark):
    pieces = ["▁a", "▁ab", "b", "bc", "cd", "▁abcde", "c", "d", "▁"]

    def greedy(word):
        n, rest = 0, "▁" + word
        while rest:
            size = max((len(p) for p in pieces if rest.startswith(p)), default=0)
            if not size:
                return 0
            n, rest = n + 1, rest[size:]
        return n

    words = ["".join(c) for n in range(1, 7) for c in np.array(np.meshgrid(*[list("abcde")] * n)).reshape(n, -1).T[:400]]
    counter = PieceCounter(pieces)
    assert [counter.count(w) for w in words] == [greedy(w) for w in words]
    rows = count_pieces(table(spark, ["ab abcd e", None, ""]), pieces).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(0, 3, greedy("ab") + greedy("abcd") + 1, 1), (1, 0, 0, 0), (2, 0, 0, 0)]


def test_merging_without_dropout_is_the_librarys_and_with_it_lossless(spark):
    from sentencepiece import SentencePieceProcessor

    model_file = path("piece_bpe_32k.model")
    model, library = M.read_model(model_file), SentencePieceProcessor(model_file=model_file)
    df = table(spark, TEXTS).withColumn("plain", M.encode(spark, model, "text", "doc_id", dropout=0.0))
    for r in df.collect():
        if r.text is not None and "▁" not in r.text:  # the library turns this sign into a space
            assert r.plain == library.encode(r.text)
    varied = table(spark, TEXTS).withColumn("ids", M.encode(spark, model, "text", "doc_id", dropout=0.3, seed=4))
    rows = varied.withColumn("back", M.decode(spark, model, "ids")).collect()
    assert [r.back for r in rows] == [r.text for r in rows]
    again = table(spark, TEXTS).select(M.encode(spark, model, "text", "doc_id", dropout=0.3, seed=4).alias("ids")).collect()
    other = table(spark, TEXTS).select(M.encode(spark, model, "text", "doc_id", dropout=0.3, seed=5).alias("ids")).collect()
    assert [r.ids for r in again] == [r.ids for r in rows] != [r.ids for r in other]


def test_each_occurrence_of_a_word_is_segmented_anew(spark):
    model = M.read_model(path("piece_bpe_32k.model"))
    text = " ".join(["international"] * 3000)
    df = spark.createDataFrame([(1, 1, text), (1, 2, text), (2, 1, text)], "doc_id bigint, epoch int, text string")
    rows = df.select(M.encode(spark, model, "text", F.struct("doc_id", "epoch"), dropout=0.3).alias("ids")).collect()
    assert len({tuple(r.ids) for r in rows}) == 3
    merges = M.MergeModel(model)
    words = [[]]
    for i in rows[0].ids:
        if merges.surfaces[i].startswith(b" ") and words[-1]:
            words.append([])
        words[-1].append(i)
    assert len(words) == 3000 and len(set(map(tuple, words))) > 50
    whole, rng = merges.merge(" international"), np.random.default_rng(1)
    drawn = [merges.merge(" international", set(np.flatnonzero(rng.random(60) < 0.3))) for _ in range(3000)]
    assert abs(words.count(whole) - drawn.count(whole)) < 200 and abs(sum(map(len, words)) - sum(map(len, drawn))) < 600


def test_both_agendas_merge_alike(monkeypatch):
    model = M.MergeModel(M.read_model(path("piece_bpe_32k.model")))
    words = [w for t in TEXTS if t for w in model.chunks(t)] + [" internationalization", " theretheretherethere", "aaaaaaaaaaaa"]
    merged = lambda: [model.merge(w, set(np.flatnonzero(np.random.default_rng(key).random(4 * len(w)) < p))) for w in words for p in (0.0, 0.2, 0.5) for key in range(5)]
    short = merged()
    monkeypatch.setattr(M, "_SHORT", 0)
    assert merged() == short


def test_many_words_merge_as_one_by_one():
    model = M.MergeModel(M.read_model(path("piece_bpe_32k.model")))
    words = [w for t in TEXTS if t for w in model.chunks(" " + t) if len(w) < 30] + [" internationalization", "aaaaaaaaaaaa", " q", "é", " qzxjkvbnqw"]
    words, rng = words * 40, np.random.default_rng(7)
    skipped = np.packbits(rng.random((len(words), 32)) < rng.choice([0, 0.1, 0.6], (len(words), 1)), bitorder="little").view("<u4").astype(np.int64)
    got = model.merge_many(words, skipped)
    assert sum(ids is not None for ids in got) > len(words) / 2 and model.merge_many([], skipped[:0]) == []
    for word, bits, ids in zip(words, skipped.tolist(), got):
        if ids is not None:
            assert np.frombuffer(ids, "<i4").tolist() == model.merge(word, {i for i in range(32) if bits >> i & 1})


@pytest.mark.parametrize("high", [1, 2, 300, 50257, 2**32 - 1])
@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 3000])
def test_packed_ids_come_back(n, high):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, high, n, dtype=np.uint64).astype(np.uint32)
    ids[rng.integers(0, max(n, 1), n // 20)] = high - 1
    packed = T.pack(ids)
    assert (T.unpack(packed) == ids).all() and len(T.unpack(packed)) == n
    assert (T.unpack(packed, 1, 2) == ids[128:256]).all()


def test_token_files_hold_the_tokenizers_ids_in_order(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    folder = tempfile.mkdtemp(prefix="kervan-tokens-") + "/files"
    T.write_token_files(table(spark, TEXTS).orderBy(F.desc("doc_id")), folder, path("byte_bpe_50k.json"), 2)
    rows = T.read_token_files(spark, folder).withColumn("crc", F.crc32("tokens")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, bytes(row.tokens), row.crc) == (start, ids.tobytes(), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert 50256 in np.frombuffer(rows[-1].tokens, "<u4")  # the added token's own id


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="kervan-tokens-") + "/files"
    T.write_token_files(table(spark, []), folder, path("byte_bpe_50k.json"), 2)
    assert T.read_token_files(spark, folder).count() == 0
    assert count_pieces(table(spark, []), model_pieces(path("piece_bpe_32k.model"))).count() == 0


def test_other_tokenizers_encode_whole_texts():
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(path(name), encoding="utf-8") as f:
            encoder = T.WordEncoder(f.read())
        texts = [t for t in TEXTS if t]
        library = Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)
        assert [ids.tolist() for ids in encoder(texts)] == [e.ids for e in library]


def test_documents_with_one_id_are_split_between_tasks(spark):
    texts = [f"text {i}" for i in range(400)]
    df = spark.createDataFrame([(None, t) for t in texts], "doc_id bigint, text string").repartition(8)
    folder = tempfile.mkdtemp(prefix="kervan-tokens-") + "/files"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join so few rows
    try:
        T.write_token_files(df, folder, path("byte_bpe_50k.json"), 2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(folder).select("part").distinct().count() > 4
    rows = T.read_token_files(spark, folder).orderBy("start").collect()
    assert len(rows) == 400 and all(a.start + len(a.tokens) // 4 == b.start for a, b in zip(rows, rows[1:]))
