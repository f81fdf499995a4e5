"""The operators applied to whole tables: ``documents`` (doc_id, text, lang, source, n_chars)
and ``embeddings`` (vec_id, embedding).  Every job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kervan.functions.json import evaluate_once
from kervan.llm import divergence, filter_audit, license_scan, merge_dropout, mixing, permutation_index, quality, secret_scan, sharding, simhash, token_files, topk, wordpiece
from kervan.session import new_work_dir, read_table

END_OF_DOCUMENT = 2  # id after each document in token files
DROPOUT = 0.1
EPOCHS = 2

# The general crawl (src0) against the selected sources, then languages within each.
MIX_WEIGHTS = {
    ("crawl",): 0.4,
    ("selected",): 0.6,
    **{(domain, lang): weight for domain in ("crawl", "selected") for lang, weight in {"en": 5.0, "de": 1.5, "fr": 1.5, "es": 1.0}.items()},
}


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by shape, all spans as text, and a digest of the known shapes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secret_scan.find_secrets("text").alias("found"))
    docs, found = evaluate_once(docs, ["found"]), F.col("found")
    known = F.filter(found, lambda s: s["kind"] != "novel")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [of_kind(kind) for kind in secret_scan.KINDS]
    return docs.select("doc_id", *counts[:3], F.sha2(listed(known), 256).alias("base_sha256"), listed(found).alias("spans"), counts[3])


LICENSE_PHRASES = ["gnu general public license", "apache license", "cc by", "mit license"]


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in each document: places of the four common phrases, and the labels of all rules."""
    docs = license_scan.detect_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    docs = evaluate_once(docs.select("doc_id", "n_words", "licenses"), ["licenses"])
    phrases = F.filter("licenses", lambda m: (m["form"] == "mention") & m["name"].isin(LICENSE_PHRASES))
    docs = evaluate_once(docs.withColumn("phrases", phrases), ["phrases"])
    kept = F.filter("licenses", lambda m: m["kept"])
    labels = lambda found: F.transform(found, lambda m: m["label"])
    text = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    places = F.transform("phrases", lambda m: m["first"].cast("long"))
    return docs.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        text(labels(F.col("phrases"))).alias("base_labels"),
        text(F.concat(labels(F.col("phrases")), labels(kept))).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda m: m["confidence"])), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality.rate_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")).drop("text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of each document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document under the 32k piece vocabulary."""
    return wordpiece.count_pieces(read_table(spark, tables_dir, "documents"), wordpiece.model_pieces(_tokenizer("piece_bpe_32k.model")))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the production weights, with ``copies``."""
    levels: dict[str, Column] = {"domain": F.when(F.col("source") == "src0", "crawl").otherwise("selected"), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels, MIX_WEIGHTS, mixing.count_tokens("text"), epochs=EPOCHS, id_cols=("doc_id", "text"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that the mix takes, and how often."""
    docs = read_table(spark, tables_dir, "documents")
    return mixed(docs).select("doc_id", "lang", "source", mixing.count_tokens("text").alias("n_tokens"), "copies")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back and describe each document's."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_OF_DOCUMENT)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of eight, with equal numbers of documents, and its place there."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(docs, "doc_id", shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by integer inner product, for every fiftieth vector."""
    rows = read_table(spark, tables_dir, "embeddings").filter(topk.usable("embedding"))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("vector"))
    found = topk.search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def pieces_with_dropout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of each document with merge dropout, and whether they decode to its text."""
    model = merge_dropout.read_model(_tokenizer("piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents")
    coded = docs.select("doc_id", "text", merge_dropout.encode(spark, model, "text", "doc_id", DROPOUT).alias("ids"))
    coded = evaluate_once(coded, ["ids"])
    lossless = merge_dropout.decode(spark, model, "ids").eqNullSafe(F.col("text"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), lossless.alias("lossless"), "ids")


def source_word_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark each source."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def filter_order_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes at each place of every order, by source."""
    return filter_audit.filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty nearest vectors by inner product, for every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return permutation_index.search(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
