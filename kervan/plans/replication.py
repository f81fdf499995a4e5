"""Listing replication jobs: decode the change topic, fold it and apply it.

Every job reads the change topic and/or the starting replica from ``tables_dir``.
The replica produced here is the batch form of the streaming replication job in
``kervan.streaming.replicate``; both use the same fold and apply operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kervan.functions import scalars as S
from kervan.operators import changes as C
from kervan.operators.asof import join_as_of
from kervan.operators.scan import Running, running
from kervan.plans import tables
from kervan.session import new_work_dir

SPEC = C.LISTING_IMAGE
LISTING_COLUMNS = SPEC.columns
VALUE_COLUMNS = SPEC.values


# ---------------------------------------------------------------- decoding


def decoded_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per listings change (per lsn)."""
    return C.decode_changes(tables.listing_changes(spark, tables_dir))


def usable_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable delivery of a listings change, redeliveries included.

    The fold is "max by lsn", so repeated deliveries of a change do not alter a
    replica; feeding deliveries straight into it skips the per-lsn shuffle that
    ``decoded_changes`` needs for one-row-per-change reports.
    """
    return C.usable_records(tables.listing_changes(spark, tables_dir)).select(*C.change_columns())


def decode_change_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns per usable listings change: lsn, id, op, commit time, after image."""
    return decoded_changes(spark, tables_dir)


def reject_bad_change_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined listings records with the first reason that applies."""
    return C.reject_changes(tables.listing_changes(spark, tables_dir))


def change_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica action each decoded change requests."""
    d = decoded_changes(spark, tables_dir)
    return d.select("lsn", "id", "op", C.action_of(F.col("op")).alias("action"))


def net_changes_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net action and final image per listing, equal to a serial replay."""
    net = C.fold_changes(decoded_changes(spark, tables_dir))
    return net.select("id", "action", "last_lsn", "n_changes", *VALUE_COLUMNS)


# ---------------------------------------------------------------- replicas


def build_replica(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The replica after applying decoded ``changes`` to ``snapshot``."""
    return C.apply_net_changes(snapshot.select(*LISTING_COLUMNS), C.fold_changes(changes))


def replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the replication job: the replica after the whole change log."""
    return build_replica(tables.listing_snapshot(spark, tables_dir), usable_changes(spark, tables_dir))


def replicate_listings_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replica(spark, tables_dir)


def replicate_listings_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica as the original per-message consumer leaves it.

    That consumer skips every change without an after image before looking at the
    op (so deletes never apply) and ignores snapshot reads; inserts and updates then
    apply in log order.  Serially applying only c and u changes is exactly the fold
    of those changes, so the same operators give it.
    """
    d = usable_changes(spark, tables_dir).filter(F.col("op").isin("c", "u"))
    replica = build_replica(tables.listing_snapshot(spark, tables_dir), d)
    path = f"{new_work_dir(spark, 'replicate_listings_literal')}/replica"
    replica.write.parquet(path)
    return spark.read.schema(replica.schema).parquet(path)


def upsert_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert or overwrite rows from the latest c / r change per id."""
    d = usable_changes(spark, tables_dir).filter(F.col("op").isin("c", "r"))
    return C.upsert_rows(tables.listing_snapshot(spark, tables_dir), C.latest_per_key(d))


def update_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite existing rows from the latest u change per id; never insert."""
    d = usable_changes(spark, tables_dir).filter(F.col("op") == "u")
    return C.update_rows(tables.listing_snapshot(spark, tables_dir), C.latest_per_key(d))


def delete_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove rows named by delete changes."""
    d = usable_changes(spark, tables_dir).filter(F.col("op") == "d")
    return C.delete_rows(tables.listing_snapshot(spark, tables_dir), d.select("id").distinct())


def replica_as_of_time(
    spark: SparkSession, tables_dir: str, as_of: str = "2026-03-05 12:00:00"
) -> DataFrame:
    """The replica as it stood at ``as_of`` (UTC): only changes committed by then."""
    d = usable_changes(spark, tables_dir).filter(F.col("commit_time") <= F.to_timestamp(F.lit(as_of)))
    return build_replica(tables.listing_snapshot(spark, tables_dir), d)


# ---------------------------------------------------------------- capture


def capture_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events from comparing the starting replica with the final source table."""
    return C.capture_changes(tables.listing_snapshot(spark, tables_dir), tables.listing_source(spark, tables_dir))


def snapshot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-read events for the whole source table."""
    return C.snapshot_events(tables.listing_source(spark, tables_dir))


def compare_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Per id where ``actual`` and ``expected`` disagree: status and differing columns.

    'missing' = only in expected, 'extra' = only in actual, 'changed' = some value
    column differs (nulls equal, text and timestamps exact).
    """
    a = actual.select(*LISTING_COLUMNS).alias("a")
    e = expected.select(*LISTING_COLUMNS).alias("e")
    j = a.join(e, F.col("a.id") == F.col("e.id"), "full_outer")
    in_a = F.col("a.id").isNotNull()
    in_e = F.col("e.id").isNotNull()
    diffs = F.filter(
        F.array(
            *[
                F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"e.{c}")), F.lit(c))
                for c in VALUE_COLUMNS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(in_e & ~in_a, F.lit("missing"))
        .when(in_a & ~in_e, F.lit("extra"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    return (
        j.select(
            F.coalesce(F.col("a.id"), F.col("e.id")).alias("id"),
            status.alias("status"),
            F.when(in_a & in_e, diffs).otherwise(F.array().cast("array<string>")).alias("diff_columns"),
        )
        .filter(F.col("status").isNotNull())
    )


def capture_apply_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids where applying the captured events to the old snapshot misses the new one
    (empty when capture and apply are correct)."""
    old = tables.listing_snapshot(spark, tables_dir)
    new = tables.listing_source(spark, tables_dir)
    rebuilt = C.apply_events(old, C.capture_changes(old, new))
    return compare_tables(rebuilt, new).select("id", "status")


def replica_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings where the applied replica and the source table disagree."""
    return compare_tables(replica(spark, tables_dir), tables.listing_source(spark, tables_dir))


OUTCOMES = ["inserted", "updated", "deleted", "unchanged", "ignored"]


def applied_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listings one replication run inserted, updated, deleted, left
    unchanged, or received changes for without ever holding a row."""
    before = tables.listing_snapshot(spark, tables_dir).select(*LISTING_COLUMNS).alias("b")
    changes = usable_changes(spark, tables_dir)
    after = build_replica(before, changes).alias("a")
    touched = changes.select("id").distinct().alias("t")
    ba = before.join(after, F.col("b.id") == F.col("a.id"), "full_outer").select(
        F.coalesce(F.col("b.id"), F.col("a.id")).alias("id"),
        F.col("b.id").isNotNull().alias("in_before"),
        F.col("a.id").isNotNull().alias("in_after"),
        C.rows_differ("b", "a", VALUE_COLUMNS).alias("differs"),
    )
    ids = ba.join(touched, "id", "full_outer")
    outcome = (
        F.when(F.coalesce(~F.col("in_before"), F.lit(True)) & F.coalesce(F.col("in_after"), F.lit(False)), "inserted")
        .when(F.col("in_before") & ~F.col("in_after"), "deleted")
        .when(F.col("in_before") & F.col("in_after") & F.col("differs"), "updated")
        .when(F.col("in_before") & F.col("in_after"), "unchanged")
        .otherwise("ignored")
    )
    counts = ids.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("ids"))
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return names.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("ids")
    )


def listings_per_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings and their price range per seller (exact seller text)."""
    return replica(spark, tables_dir).groupBy("seller").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def seller_inventory_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that each seller gained and lost on each day (UTC), and how many were live at its end.

    A listing's changes are first reduced to one row a day.  Newest change and newest non-update up to a day's end
    then give its row at that midnight, as they do for the whole log, so the windows below hold at most one row a day.
    """
    d = usable_changes(spark, tables_dir).withColumn("day", F.to_date("commit_time"))
    per_day = d.groupBy("id", "day").agg(
        F.max(F.struct("lsn", "seller")).alias("last"), F.max(F.when(F.col("op") != "u", F.struct("lsn", "op"))).alias("anchor")
    )
    start = tables.listing_snapshot(spark, tables_dir).select("id", F.struct("seller").alias("start"))
    days = Window.partitionBy("id").orderBy("day")
    last, anchor = [F.max(c).over(days.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("last", "anchor")]
    state = per_day.select("id", "day", last, anchor, F.row_number().over(days).alias("n")).join(start, "id", "left")
    live = F.when(F.col("anchor").isNull(), F.col("start").isNotNull()).otherwise(F.col("anchor.op").isin("c", "r"))
    # A listing without a row is null; one without a seller is a struct that holds null.
    state = state.withColumn("after", F.when(live, F.struct("last.seller")))
    state = state.withColumn("before", F.when(F.col("n") == 1, F.col("start")).otherwise(F.lag("after").over(days)))
    moved = state.filter(~F.col("before").eqNullSafe(F.col("after")))
    gained = moved.filter("after IS NOT NULL").select("day", "after.seller", F.lit(1).alias("gained"), F.lit(0).alias("lost"))
    lost = moved.filter("before IS NOT NULL").select("day", "before.seller", F.lit(0).alias("gained"), F.lit(1).alias("lost"))
    held = start.select(F.lit(None).cast("date").alias("day"), "start.seller", F.lit(1).alias("gained"), F.lit(0).alias("lost"))
    ledger = held.unionByName(gained).unionByName(lost).groupBy("day", "seller").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
    so_far = Window.partitionBy("seller").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return ledger.withColumn("live", F.sum(F.col("gained") - F.col("lost")).over(so_far)).filter("day IS NOT NULL").select("day", "seller", "gained", "lost", "live")


def seller_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller names stored in several spellings differing only in case or white space."""
    snap = tables.listing_snapshot(spark, tables_dir).filter(F.col("seller").isNotNull())
    per_spelling = snap.groupBy("seller").agg(F.count(F.lit(1)).alias("n"))
    normal = F.lower(S.trim_white_space(F.col("seller")))
    return (
        per_spelling.groupBy(normal.alias("normal"))
        .agg(F.array_sort(F.collect_list("seller")).alias("variants"), F.sum("n").alias("listings"))
        .filter(F.size("variants") >= 2)
    )


# ---------------------------------------------------------------- log order


def _with_snapshot_flag(spark: SparkSession, tables_dir: str, changes: DataFrame) -> DataFrame:
    snap_ids = tables.listing_snapshot(spark, tables_dir).select("id", F.lit(True).alias("in_snapshot"))
    return changes.join(snap_ids, "id", "left").withColumn(
        "in_snapshot", F.coalesce(F.col("in_snapshot"), F.lit(False))
    )


def _exists_before(anchor: str = "anchor_before") -> F.Column:
    """Whether the row exists just before a change, from the last earlier non-update."""
    return F.when(F.col(anchor).isNull(), F.col("in_snapshot")).otherwise(
        F.col(f"{anchor}.op").isin("c", "r")
    )


def _replay_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change (without its image) with, per id in lsn order, the last earlier
    non-update change and the next change's commit time."""
    narrow = decoded_changes(spark, tables_dir).select("lsn", "id", "op", "commit_time")
    d = _with_snapshot_flag(spark, tables_dir, narrow)
    return running(
        d,
        keys=["id"],
        order=["lsn"],
        aggregates=[
            Running("anchor_before", "max", F.when(F.col("op") != "u", F.struct("lsn", "op"))),
            Running("next_change", "min", F.struct("lsn", "commit_time"), backward=True),
        ],
    )


def lost_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates that hit no existing row when the log is applied in lsn order."""
    p = _replay_positions(spark, tables_dir)
    return p.filter((F.col("op") == "u") & ~_exists_before()).select("lsn", "id", "commit_time")


def listing_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every listing with its validity interval (type-2 history).

    Version 0 is the starting replica row; each change that sets the row (c, r, or u
    on an existing row) opens the next version, which ends at the next change of
    that listing (after a set the row exists, so any next change sets or removes).
    """
    p = _replay_positions(spark, tables_dir)
    sets = F.col("op").isin("c", "r") | ((F.col("op") == "u") & _exists_before())
    flagged = p.withColumn("sets", sets)
    numbered = running(
        flagged,
        keys=["id"],
        order=["lsn"],
        aggregates=[Running("version", "sum", F.col("sets").cast("int"), inclusive=True)],
    )
    images = decoded_changes(spark, tables_dir).select("lsn", *VALUE_COLUMNS)
    versions = numbered.filter("sets").join(images, "lsn").select(
        "id",
        F.col("version").cast("int").alias("version"),
        F.col("commit_time").alias("valid_from"),
        F.col("next_change.commit_time").alias("valid_to"),
        F.col("next_change").isNull().alias("is_current"),
        *VALUE_COLUMNS,
    )
    # The scanned changes are already materialised: take each id's first change there
    # instead of decoding the log again.
    first_change = numbered.groupBy("id").agg(F.min(F.struct("lsn", "commit_time")).alias("first"))
    base = (
        tables.listing_snapshot(spark, tables_dir)
        .join(first_change, "id", "left")
        .select(
            "id",
            F.lit(0).alias("version"),
            F.lit(None).cast("timestamp").alias("valid_from"),
            F.col("first.commit_time").alias("valid_to"),
            F.col("first").isNull().alias("is_current"),
            *VALUE_COLUMNS,
        )
    )
    return base.unionByName(versions)


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes between consecutive, contiguous versions of each listing."""
    h = listing_history_scd2(spark, tables_dir)
    cur = h.alias("v")
    prev = h.select(
        "id",
        (F.col("version") + 1).alias("version"),
        F.col("valid_to").alias("prev_valid_to"),
        F.col("price").alias("old_price"),
    ).alias("p")
    j = cur.join(prev, ["id", "version"])
    ratio = F.when(
        F.col("old_price").isNotNull() & F.col("price").isNotNull() & (F.col("old_price") != 0),
        (F.col("price").cast("double") - F.col("old_price").cast("double")) / F.col("old_price").cast("double"),
    )
    return j.filter(
        (F.col("prev_valid_to") == F.col("valid_from")) & ~F.col("old_price").eqNullSafe(F.col("price"))
    ).select(
        "id",
        "version",
        F.col("valid_from").alias("changed_at"),
        "old_price",
        F.col("price").alias("new_price"),
        ratio.alias("change_ratio"),
    )


def replica_by_hourly_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the log as successive hourly batches and track the replica's size.

    Each id's state after batch h is the input of batch h + 1: a batch with a c / r
    anchor makes the row exist, a d anchor removes it, and updates-only keep the
    previous existence.  Existence changes per (id, hour) add up to the row count.
    Per id the carried state spans at most one row per hour, so the per-id window is
    bounded by the length of the log in hours, not by the number of changes.
    """
    d = decoded_changes(spark, tables_dir).withColumn("hour", F.date_trunc("hour", "commit_time"))
    per_hour = d.groupBy("id", "hour").agg(
        F.max(F.when(F.col("op") != "u", F.struct("lsn", "op"))).alias("anchor")
    )
    per_hour = _with_snapshot_flag(spark, tables_dir, per_hour)
    w = Window.partitionBy("id").orderBy("hour")
    last_anchor = F.max("anchor").over(w.rowsBetween(Window.unboundedPreceding, 0))
    state = per_hour.withColumn(
        "exists_after",
        F.when(last_anchor.isNull(), F.col("in_snapshot")).otherwise(last_anchor.getField("op").isin("c", "r")),
    ).withColumn("exists_before", F.lag("exists_after", 1).over(w))
    delta = state.select(
        "hour",
        (
            F.col("exists_after").cast("int")
            - F.coalesce(F.col("exists_before"), F.col("in_snapshot")).cast("int")
        ).alias("delta"),
    )
    changes_per_hour = d.groupBy("hour").agg(F.count(F.lit(1)).alias("changes"))
    deltas = delta.groupBy("hour").agg(F.sum("delta").alias("delta"))
    start = tables.listing_snapshot(spark, tables_dir).agg(
        F.lit(None).cast("timestamp").alias("hour"), F.count(F.lit(1)).alias("delta")
    )
    # The hourly table has one row per hour of log: tiny, so one ordered pass is fine.
    timeline = deltas.unionByName(start)
    sized = timeline.withColumn(
        "rows",
        F.sum("delta").over(Window.orderBy(F.col("hour").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        sized.filter(F.col("hour").isNotNull())
        .join(changes_per_hour, "hour")
        .select("hour", F.col("changes").cast("bigint"), F.col("rows").cast("bigint"))
    )


def change_chain_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing changes that don't follow from the change before them: others between the two are missing from the log."""
    return C.chain_breaks(tables.listing_changes(spark, tables_dir), tables.listing_snapshot(spark, tables_dir))


# ---------------------------------------------------------------- favorites


def favorites_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the favorites replica (starts empty)."""
    spec = C.FAVORITE_IMAGE
    d = C.usable_records(tables.listing_changes(spark, tables_dir), C.FAVORITES_TOPIC, spec).select(
        *C.change_columns(spec)
    )
    empty = spark.createDataFrame([], spec.spark_schema)
    return C.apply_net_changes(empty, C.fold_changes(d, spec), spec)


def favorites_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current favorites per current listing (0 when none)."""
    fav = favorites_replica(spark, tables_dir).groupBy("listing_id").agg(F.count(F.lit(1)).alias("favorites"))
    lst = replica(spark, tables_dir).select("id")
    return lst.join(fav.withColumnRenamed("listing_id", "id"), "id", "left").select(
        "id", F.coalesce(F.col("favorites"), F.lit(0)).cast("bigint").alias("favorites")
    )


def favorites_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current favorites whose listing is absent from the listing replica: the
    referential drift between the two replicas (deleted or never-captured listings)."""
    fav = favorites_replica(spark, tables_dir)
    listings = replica(spark, tables_dir).select(F.col("id").alias("listing_id"))
    return fav.join(listings, "listing_id", "left_anti").select("id", "listing_id", "member_ref", "created_at")


def favorite_price_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current favorites whose listing is cheaper now than when the member saved it."""
    saved = favorites_replica(spark, tables_dir).select("id", "listing_id", "member_ref", F.col("created_at").cast("timestamp").alias("saved_at"))
    history = listing_history_scd2(spark, tables_dir).select(F.col("id").alias("listing_id"), "version", "valid_from", "valid_to", "is_current", "price")
    priced = join_as_of(saved, history, key="listing_id", at="saved_at", since="valid_from", number="version")
    was_valid = F.col("valid.valid_to").isNull() | (F.col("valid.valid_to") > F.col("saved_at"))
    old, new = F.col("valid.price"), F.col("newest.price")
    ratio = F.when(old != 0, (old.cast("double") - new.cast("double")) / old.cast("double"))
    return priced.filter(F.col("valid").isNotNull() & was_valid & F.col("newest.is_current") & (new < old)).select(
        F.col("id").alias("favorite_id"), "member_ref", "listing_id", old.alias("saved_price"), new.alias("current_price"), ratio.alias("drop_ratio")
    )
