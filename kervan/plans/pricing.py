"""Priced-offer feed jobs: decode, price with VAT, window, drop late rows, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kervan.functions import json as J
from kervan.functions import scalars as S
from kervan.operators import windows as W
from kervan.operators.scan import Running, running
from kervan.plans import tables
from kervan.sources.topics import RECORD_ID

FEED_FIELDS = ["id", "product", "description", "price", "kdv"]
EXPORT_COLUMNS = ["id", "product", "description", "price", "kdv", "price_with_kdv"]
ARRIVAL_ORDER = ["arrival", "partition", "offset"]
QUANTILE_ACCURACY = 10_000


def open_feed(records: DataFrame) -> DataFrame:
    """Decode feed records under the declared offer schema, with a reject ``reason``.

    Declared fields: id (integer), product and description (text), price (integer,
    or a string of digits), kdv (number) and timestamp_column ('yyyy-MM-dd
    HH:mm:ss' with an optional fraction, UTC).  Missing or null fields are allowed.
    ``invalid_json``: value null or not a JSON object; ``bad_value``: a present field
    of the wrong type.
    """
    doc = J.with_parsed(records, "value", "__doc")
    doc = doc.withColumns({f"__{c}": J.field(F.col("__doc"), f"$.{c}") for c in [*FEED_FIELDS, "timestamp_column"]})
    price_text = J.as_string(F.col("__price"))
    ts_text = J.as_string(F.col("__timestamp_column"))
    digits = F.coalesce(price_text.rlike(S.DIGITS_PATTERN), F.lit(False))
    decoded = doc.withColumns(
        {
            "arrival": F.col("timestamp"),
            "id": J.as_long(F.col("__id")),
            "product": F.try_variant_get(F.col("__product"), "$", "string"),
            "description": F.try_variant_get(F.col("__description"), "$", "string"),
            "price": F.when(J.is_integer(F.col("__price")), J.as_long(F.col("__price"))).when(
                digits, price_text.try_cast("bigint")
            ),
            "kdv": J.as_double(F.col("__kdv")),
            "event_time": S.parse_wire_time(ts_text),
        }
    )

    def present(c: str):
        return ~J.is_absent(F.col(f"__{c}"))

    bad = (
        (present("id") & F.col("id").isNull())
        | (present("price") & F.col("price").isNull())
        | (present("kdv") & F.col("kdv").isNull())
        | (present("timestamp_column") & F.col("event_time").isNull())
    )
    reason = F.when(~J.text_is_object("value", "__doc"), F.lit("invalid_json")).when(bad, F.lit("bad_value"))
    out = decoded.withColumn("reason", reason).select(
        *RECORD_ID, "arrival", "id", "product", "description", "price", "kdv", "event_time", "reason"
    )
    return J.evaluate_once(out, ["id", "product", "description", "price", "kdv", "event_time", "reason"])


def decode_feed(records: DataFrame) -> DataFrame:
    """One typed row per distinct feed record that decodes (resends keep their rows)."""
    return open_feed(records).filter(F.col("reason").isNull()).drop("reason").distinct()


def reject_feed(records: DataFrame) -> DataFrame:
    return open_feed(records).filter(F.col("reason").isNotNull()).select(*RECORD_ID, "reason").distinct()


def priced(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("price_with_kdv", S.gross_price(F.col("price"), F.col("kdv")))


def windowed(decoded: DataFrame) -> DataFrame:
    """Decoded rows with an event time, priced and assigned to their window."""
    return W.assign_tumbling(priced(decoded), "event_time")


def with_lateness(decoded: DataFrame) -> DataFrame:
    return W.with_watermark(windowed(decoded), "event_time", ARRIVAL_ORDER)


def arrival_lateness(decoded: DataFrame) -> DataFrame:
    """``with_lateness`` for reports: only record ids, times and the window are scanned."""
    times = decoded.select(*RECORD_ID, "arrival", "event_time")
    return W.with_watermark(W.assign_tumbling(times, "event_time"), "event_time", ARRIVAL_ORDER)


def export_rows(decoded: DataFrame) -> DataFrame:
    """What the windowed export emits: distinct non-late rows per window."""
    kept = with_lateness(decoded).filter(~F.col("late"))
    return W.distinct_per_window(kept, EXPORT_COLUMNS)


# ------------------------------------------------------------------ jobs


def decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_feed(tables.price_feed(spark, tables_dir))


def decode_price_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed priced-offer records with their event time."""
    return decoded_feed(spark, tables_dir)


def reject_bad_price_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records that do not decode under the declared schema, with a reason."""
    return reject_feed(tables.price_feed(spark, tables_dir))


def gross_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VAT-inclusive price of every decoded record."""
    return priced(decoded_feed(spark, tables_dir)).select(*RECORD_ID, "id", "price", "kdv", "price_with_kdv")


def assign_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-minute tumbling window of every decoded record with an event time."""
    return W.assign_tumbling(decoded_feed(spark, tables_dir), "event_time").select(
        *RECORD_ID, "event_time", "window_start", "window_end"
    )


def window_distinct_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch export: distinct gross-priced rows per window, nothing dropped as late."""
    return W.distinct_per_window(windowed(decoded_feed(spark, tables_dir)), EXPORT_COLUMNS)


def window_export_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windowed export's rows computed as one batch (the stream's result)."""
    return export_rows(decoded_feed(spark, tables_dir))


def late_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the export drops because their window had closed when they arrived."""
    return (
        arrival_lateness(decoded_feed(spark, tables_dir))
        .filter("late")
        .select(*RECORD_ID, "event_time", "window_start", "watermark")
    )


def late_rows_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records per window and how far past the window end the watermark was."""
    late = arrival_lateness(decoded_feed(spark, tables_dir)).filter("late")
    delay = F.floor((F.unix_micros("watermark") - F.unix_micros("window_end")) / 1_000_000)
    return late.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("late_records"), F.max(delay).cast("bigint").alias("max_delay_seconds")
    )


def window_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rows per window and product, with summed VAT-inclusive price."""
    rows = window_export_batch(spark, tables_dir)
    return rows.groupBy("window_start", "product").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price_with_kdv").alias("priced_rows"),
        F.sum("price_with_kdv").alias("gross_total"),
    )


def approx_gross_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p90 of the VAT-inclusive price per product."""
    rows = window_export_batch(spark, tables_dir).filter(F.col("price_with_kdv").isNotNull())
    q = F.percentile_approx("price_with_kdv", [0.5, 0.9], QUANTILE_ACCURACY)
    per = rows.groupBy("product").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return per.select("product", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def product_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and full hour: the exact median VAT-inclusive price of the 24 hours before it, and its ratio to
    the median a day earlier.  Spellings that differ only in case or surrounding white space are one product.

    Rows are first counted by product, hour and price.  The median is then found by running counts in order of price,
    which split a product with very many offers over several tasks.
    """
    rows = window_export_batch(spark, tables_dir).filter("product IS NOT NULL AND price_with_kdv IS NOT NULL")
    counted = rows.groupBy(
        F.upper(S.trim_white_space(F.col("product"))).alias("product"), F.date_trunc("hour", "window_start").alias("hour"), F.col("price_with_kdv").alias("price")
    ).agg(F.count(F.lit(1)).alias("n"))
    hours = F.expr("sequence(hour + interval 1 hour, hour + interval 24 hours, interval 1 hour)")
    daily = counted.select("product", F.explode(hours).alias("index_time"), "price", "n").groupBy("product", "index_time", "price").agg(F.sum("n").alias("n"))
    scans = [Running("below", "sum", F.col("n")), Running("above", "sum", F.col("n"), backward=True)]
    scanned = running(daily, keys=["product", "index_time"], order=["price"], aggregates=scans, dense=True)
    below, above = F.coalesce("below", F.lit(0)), F.coalesce("above", F.lit(0))
    offers = below + F.col("n") + above
    # Positions count from 0; an odd number of offers has one middle, which both stand for.
    holds = lambda place: (below <= place) & (place < below + F.col("n"))
    lower, upper = F.floor((offers - 1) / 2), F.floor(offers / 2)
    middle = scanned.select(
        "product", "index_time", offers.alias("offers"), F.when(holds(lower), F.col("price")).alias("lower"), F.when(holds(upper), F.col("price")).alias("upper")
    ).filter("lower IS NOT NULL OR upper IS NOT NULL")
    index = middle.groupBy("product", "index_time").agg(F.max("offers").alias("offers"), ((F.max("lower") + F.max("upper")) / 2).alias("median_price"))
    earlier = index.select("product", (F.col("index_time") + F.expr("interval 24 hours")).alias("index_time"), F.col("median_price").alias("earlier"))
    ratio = F.when(F.col("earlier") != 0, F.col("median_price") / F.col("earlier"))
    return index.join(earlier, ["product", "index_time"], "left").select("product", "index_time", "offers", "median_price", ratio.alias("day_ratio"))


def price_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed values delivered by two or more distinct records."""
    rec = tables.price_feed(spark, tables_dir).filter(F.col("value").isNotNull())
    per = rec.groupBy("value").agg(
        F.count_distinct(*RECORD_ID).alias("copies"),
        F.count(F.lit(1)).alias("reads"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    return per.filter(F.col("copies") >= 2)


def format_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times rendered in the feed's wire format."""
    d = decoded_feed(spark, tables_dir).filter(F.col("event_time").isNotNull())
    return d.select(*RECORD_ID, S.format_wire_time(F.col("event_time")).alias("event_text"))


def watermark_by_arrival_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark and number of closed windows at the end of every arrival minute.

    All tables here are per minute or per window, so their size follows the length
    of the feed in time, not its volume; the ordered passes over them are small.
    """
    rows = W.assign_tumbling(decoded_feed(spark, tables_dir), "event_time").withColumn(
        "minute", F.date_trunc("minute", "arrival")
    )
    per_minute = rows.groupBy("minute").agg(F.max("event_time").alias("max_event"))
    by_minute = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    minutes = per_minute.select(
        "minute",
        (F.max("max_event").over(by_minute) - F.expr(f"INTERVAL {W.DELAY_SECONDS} SECONDS")).alias("watermark"),
    )
    wins = rows.groupBy("window_start", "window_end").agg(F.min("minute").alias("first_minute"))
    # Earliest minute whose watermark reaches each window end: merge both tables in
    # key order (windows before minutes on ties) and look at the following minutes.
    merged = minutes.select(
        F.col("watermark").alias("k"), F.lit(1).alias("kind"), F.col("minute").alias("m"),
        F.lit(None).cast("timestamp").alias("first_minute"),
    ).unionByName(
        wins.select(
            F.col("window_end").alias("k"), F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("m"),
            "first_minute",
        )
    )
    after = Window.orderBy(F.desc("k"), F.desc("kind"), F.desc("m")).rowsBetween(Window.unboundedPreceding, -1)
    reach = merged.withColumn("reach_minute", F.min("m").over(after)).filter(F.col("kind") == 0)
    closes = reach.select(F.greatest("first_minute", "reach_minute").alias("close_minute")).filter(
        F.col("reach_minute").isNotNull()
    )
    closed_per_minute = closes.groupBy(F.col("close_minute").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    j = minutes.join(closed_per_minute, "minute", "left")
    return j.select(
        F.col("minute").alias("arrival_minute"),
        "watermark",
        F.coalesce(F.sum("n").over(by_minute), F.lit(0)).cast("bigint").alias("closed_windows"),
    )
