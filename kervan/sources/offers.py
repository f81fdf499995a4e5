"""The producer's offer file (one JSON object per line) and JSON publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kervan.functions import json as J
from kervan.sources.topic_log import append_records

OFFER_FIELDS = {"id": "integer", "product": "string", "description": "string", "price": "integer", "kdv": "number"}


def parse_offer_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Parse each line (surrounding white space ignored) as one JSON object with the
    declared offer fields.  ``bad`` is true for empty lines, lines that are not one
    complete object, and objects with a declared field of the wrong type; a bad
    line's fields are all null.  Missing or null fields are null; other fields are
    ignored."""
    trimmed = lines.withColumn("__text", F.regexp_replace(F.col(text), r"^\s+|\s+$", ""))
    doc = J.with_parsed(trimmed, "__text", "__doc")
    doc = doc.withColumns({f"__{c}": J.field(F.col("__doc"), f"$.{c}") for c in OFFER_FIELDS})
    ok = J.text_is_object("__text", "__doc")
    for c, kind in OFFER_FIELDS.items():
        v = F.col(f"__{c}")
        fits = {"integer": J.is_integer(v), "string": J.is_string(v), "number": J.is_number(v)}[kind]
        ok = ok & (J.is_absent(v) | fits)
    typed = {
        "id": J.as_long(F.col("__id")),
        "product": J.as_string(F.col("__product")),
        "description": J.as_string(F.col("__description")),
        "price": J.as_long(F.col("__price")),
        "kdv": J.as_double(F.col("__kdv")),
    }
    out = doc.select(
        "line_no",
        *[F.when(ok, expr).alias(c) for c, expr in typed.items()],
        (~ok).alias("bad"),
        F.col(text).alias("line"),
    )
    return J.evaluate_once(out, [*typed, "bad"])


def publish_json(
    rows: DataFrame,
    topic_dir: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "market.offers.priced",
) -> None:
    """Publish rows as topic records without a key: the value is the UTF-8 JSON object
    of the offer fields (nulls written as null) plus ``timestamp_column`` = ``sent_at``.

    ``id`` must count the rows from 0.  With ``bootstrap_servers`` the records go to Kafka's
    ``topic``; otherwise they are appended to the stored topic at ``topic_dir``."""
    value = F.to_json(
        F.struct(
            "id", "product", "description", "price", "kdv", F.col("sent_at").alias("timestamp_column")
        ),
        {"ignoreNullFields": "false"},
    )
    records = rows.select("id", F.lit(None).cast("string").alias("key"), value.alias("value"))
    if bootstrap_servers:
        (
            records.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if topic_dir is None:
        raise ValueError("give a stored topic folder or Kafka bootstrap servers")
    append_records(records, topic_dir, topic, number="id")
