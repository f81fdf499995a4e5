"""Change-capture envelopes: decode, quarantine, fold and apply to a keyed replica.

A change record's value is a JSON envelope ``{"payload": {"before", "after",
"source": {"db", "table", "ts_ms", "lsn"}, "op", "ts_ms"}}`` with full row images.
``lsn`` orders all changes of the captured database.

The core idea is that applying a key's changes one by one in log order has a closed
form that needs no loop (``fold_changes``): take the last change's image and the op
of the last change that is *not* an update (the anchor).  Both are "max by lsn", an
associative and duplicate-insensitive aggregate, so Spark can combine it map-side
(hot keys collapse before the shuffle) and the result does not depend on how the
log is split into batches or how often a record was delivered.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kervan.functions import json as J
from kervan.functions import scalars as S
from kervan.operators.scan import Running, running

LISTINGS_TOPIC = "mkt.shop.listings"
FAVORITES_TOPIC = "mkt.shop.favorites"

OPS = ("c", "u", "d", "r")


@dataclass(frozen=True)
class ImageSpec:
    """Columns of a captured table's row image and how each JSON field is typed.

    ``kinds`` maps column -> one of 'long' (JSON integer), 'string' (text, kept
    exactly), 'int' (loosely typed number coerced to INT) or 'iso_z' (creation-time
    text parsed to TIMESTAMP_NTZ).  ``required`` columns make an insert / update
    unusable when they are null after typing (besides the key, which is always
    required).
    """

    key: str
    kinds: dict[str, str]
    required: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def values(self) -> list[str]:
        return [c for c in self.kinds if c != self.key]

    @property
    def spark_schema(self) -> T.StructType:
        types = {
            "long": T.LongType(),
            "string": T.StringType(),
            "int": T.IntegerType(),
            "iso_z": T.TimestampNTZType(),
        }
        return T.StructType([T.StructField(c, types[k]) for c, k in self.kinds.items()])


LISTING_IMAGE = ImageSpec(
    key="id",
    kinds={
        "id": "long",
        "title": "string",
        "description": "string",
        "price": "int",
        "seller": "string",
        "created_at": "iso_z",
    },
    required=("price", "created_at"),
)

FAVORITE_IMAGE = ImageSpec(
    key="id",
    kinds={"id": "long", "listing_id": "long", "member_ref": "string", "created_at": "iso_z"},
)


def _typed(v: Column, how: str) -> Column:
    if how == "long":
        return J.as_long(v)
    if how == "string":
        return F.try_variant_get(v, "$", "string")
    if how == "int":
        return S.coerce_int(v)
    if how == "iso_z":
        return S.parse_iso_z(J.as_string(v))
    raise ValueError(how)


def open_envelopes(records: DataFrame, spec: ImageSpec = LISTING_IMAGE, with_before: bool = False) -> DataFrame:
    """Parse each record's value once and expose the envelope parts.

    Adds ``op``, ``lsn``, ``commit_time``, the typed key column, the typed image
    columns (from ``after``; null for deletes) and ``reason``: why the record cannot
    be applied, or null.  Reasons, first that applies: ``invalid_json`` (not a JSON
    object), ``no_payload`` (missing, null or empty), ``unknown_op``, ``no_image``
    (the image the op needs is null or has no fields) and ``bad_value`` (no integer
    key, no lsn, or a required field that does not type).

    ``with_before`` also adds ``before``: the value columns of the before image, or null
    if it is missing or has no fields.
    """
    # Each stage refers to the previous stage's columns, so the JSON text is parsed
    # once per record and every field access is a lookup in the parsed VARIANT.
    opened = J.with_parsed(records, "value", "__doc")
    opened = opened.withColumn("__payload", J.field(F.col("__doc"), "$.payload"))
    opened = opened.withColumns(
        {
            "op": F.try_variant_get(F.col("__payload"), "$.op", "string"),
            "__before": J.field(F.col("__payload"), "$.before"),
            "__after": J.field(F.col("__payload"), "$.after"),
            "__lsn": J.field(F.col("__payload"), "$.source.lsn"),
            "__ts_ms": J.field(F.col("__payload"), "$.source.ts_ms"),
        }
    )
    is_delete = F.coalesce(F.col("op") == "d", F.lit(False))
    opened = opened.withColumn("__image", F.when(is_delete, F.col("__before")).otherwise(F.col("__after")))
    key_field = J.field(F.col("__image"), f"$.{spec.key}")
    opened = opened.withColumns(
        {
            spec.key: J.as_long(key_field),
            "lsn": J.as_long(F.col("__lsn")),
            "commit_time": F.timestamp_millis(J.as_long(F.col("__ts_ms"))),
            # An image with a key field has fields; only otherwise walk the object.
            "__image_ok": F.when(key_field.isNotNull(), F.lit(True)).otherwise(J.has_fields(F.col("__image"))),
        }
    )
    typed = {
        c: F.when(~is_delete, _typed(J.field(F.col("__after"), f"$.{c}"), how))
        for c, how in spec.kinds.items()
        if c != spec.key
    }
    opened = opened.withColumns(typed)

    # An empty payload has none of the envelope fields; only then ask for its kind.
    no_envelope_fields = (
        F.col("op").isNull()
        & F.col("__before").isNull()
        & F.col("__after").isNull()
        & F.col("__lsn").isNull()
        & F.col("__ts_ms").isNull()
    )
    payload_empty = F.when(no_envelope_fields, J.kind(F.col("__payload")) == "OBJECT<>").otherwise(F.lit(False))
    missing_required = F.lit(False)
    for c in spec.required:
        missing_required = missing_required | F.col(c).isNull()
    bad_value = (
        F.col(spec.key).isNull()
        | F.col("lsn").isNull()
        | (~is_delete & missing_required)
    )
    reason = (
        F.when(~J.text_is_object("value", "__doc"), F.lit("invalid_json"))
        .when(J.is_absent(F.col("__payload")) | F.coalesce(payload_empty, F.lit(False)), F.lit("no_payload"))
        .when(~F.coalesce(F.col("op").isin(*OPS), F.lit(False)), F.lit("unknown_op"))
        .when(~F.col("__image_ok"), F.lit("no_image"))
        .when(bad_value, F.lit("bad_value"))
    )
    if with_before:
        fields = [_typed(J.field(F.col("__before"), f"$.{c}"), spec.kinds[c]).alias(c) for c in spec.values]
        opened = opened.withColumn("before", F.when(J.has_fields("__before"), F.struct(*fields)))
    opened = opened.withColumn("reason", reason).drop("__image_ok", "__image", "__before", "__lsn", "__ts_ms")
    derived = [spec.key, "op", "lsn", "commit_time", *typed, "reason", "__after", *(["before"] if with_before else [])]
    return J.evaluate_once(opened.drop("__doc", "__payload"), derived)


def reject_changes(records: DataFrame, topic: str = LISTINGS_TOPIC, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Quarantine: one row per distinct record of ``topic`` that cannot be applied,
    with the first reason.  Tombstones (null values) are skipped, not rejected."""
    opened = open_envelopes(records.filter((F.col("topic") == topic) & F.col("value").isNotNull()), spec)
    return (
        opened.filter(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason")
        .distinct()
    )


def usable_records(records: DataFrame, topic: str = LISTINGS_TOPIC, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Every delivered record of ``topic`` that decodes, still one row per delivery
    (copies and redeliveries included), with the decoded change columns."""
    opened = open_envelopes(records.filter((F.col("topic") == topic) & F.col("value").isNotNull()), spec)
    return opened.filter(F.col("reason").isNull()).drop("reason")


def change_columns(spec: ImageSpec = LISTING_IMAGE) -> list[str]:
    return ["lsn", spec.key, "op", "commit_time", *spec.values]


def decode_changes(records: DataFrame, topic: str = LISTINGS_TOPIC, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """One typed row per change (per lsn) of ``topic``: redeliveries and repeated reads
    of a change carry the same lsn and collapse to one row."""
    return usable_records(records, topic, spec).select(*change_columns(spec)).dropDuplicates(["lsn"])


def action_of(op: Column) -> Column:
    """The replica action a change requests: c, r -> upsert; u -> update; d -> delete."""
    return (
        F.when(op.isin("c", "r"), F.lit("upsert"))
        .when(op == "u", F.lit("update"))
        .when(op == "d", F.lit("delete"))
    )


def partial_fold(changes: DataFrame, spec: ImageSpec = LISTING_IMAGE, seq: str = "lsn", by: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable per-key summary of a set of changes, also split ``by`` other columns.

    ``last``: (seq, image) of the key's newest change; ``anchor``: (seq, op) of its
    newest non-update change.  Both are maxima, so summaries of any split of the
    log merge exactly (``merge_partials``), in any order and any number of times.
    """
    return changes.groupBy(spec.key, *by).agg(
        F.max(F.struct(F.col(seq).alias("seq"), *[F.col(c) for c in spec.values])).alias("last"),
        F.max(F.when(F.col("op") != "u", F.struct(F.col(seq).alias("seq"), F.col("op")))).alias("anchor"),
        F.count(F.lit(1)).alias("n_changes"),
    )


def merge_partials(partials: DataFrame, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Merge summaries written by different batches into one per key."""
    return partials.groupBy(spec.key).agg(
        F.max("last").alias("last"), F.max("anchor").alias("anchor"), F.sum("n_changes").alias("n_changes")
    )


def net_from_partial(partial: DataFrame, spec: ImageSpec = LISTING_IMAGE, seq: str = "lsn") -> DataFrame:
    """Net action and image per key from a (merged) summary."""
    anchor_op = F.col("anchor.op")
    action = (
        F.when(anchor_op.isin("c", "r"), F.lit("upsert"))
        .when(anchor_op == "d", F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return partial.select(
        spec.key,
        action.alias("action"),
        F.col("anchor.seq").alias(f"anchor_{seq}"),
        F.col("last.seq").alias(f"last_{seq}"),
        "n_changes",
        *[F.when(action != "delete", F.col(f"last.{c}")).alias(c) for c in spec.values],
    )


def fold_changes(changes: DataFrame, spec: ImageSpec = LISTING_IMAGE, seq: str = "lsn") -> DataFrame:
    """Net effect per key of applying its changes one by one in ``seq`` order.

    anchor = op of the key's last non-update change; image = after-image of its last
    change.  action is 'upsert' for anchor c / r, 'delete' for d and 'update' when
    the key only has updates (which apply only if the key already exists).
    Output: key, action, anchor_<seq>, last_<seq>, n_changes and the image columns
    (null for deletes).  Duplicate rows of one change do not change the result,
    except n_changes, which counts rows: pass one row per change.
    """
    return net_from_partial(partial_fold(changes, spec, seq), spec, seq)


def apply_net_changes(replica: DataFrame, net: DataFrame, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Apply folded changes to a replica: one full outer join on the key.

    upsert -> the image; delete -> no row; update -> the image only where the key
    exists in ``replica``; keys without changes keep their row.
    """
    k = spec.key
    r = replica.select(k, *spec.values, F.lit(True).alias("__present"))
    n = net.select(k, "action", *[F.col(c).alias(f"__new_{c}") for c in spec.values])
    j = r.join(n, on=k, how="full_outer")
    present = F.col("__present").isNotNull()
    keep = (
        (F.col("action").isNull() & present)
        | (F.col("action") == "upsert")
        | ((F.col("action") == "update") & present)
    )
    return j.filter(keep).select(
        k,
        *[
            F.when(F.col("action").isNull(), F.col(c)).otherwise(F.col(f"__new_{c}")).alias(c)
            for c in spec.values
        ],
    )


def latest_per_key(changes: DataFrame, spec: ImageSpec = LISTING_IMAGE, seq: str = "lsn") -> DataFrame:
    """The change with the largest ``seq`` per key (image columns)."""
    last = F.max(F.struct(F.col(seq), *[F.col(c) for c in spec.values])).alias("__last")
    return changes.groupBy(spec.key).agg(last).select(
        spec.key, *[F.col(f"__last.{c}").alias(c) for c in spec.values]
    )


def upsert_rows(replica: DataFrame, rows: DataFrame, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Insert rows, or overwrite every non-key column (nulls included) of existing ones."""
    cols = spec.columns
    kept = replica.select(*cols).join(rows.select(spec.key), spec.key, "left_anti")
    return kept.unionByName(rows.select(*cols))


def update_rows(replica: DataFrame, rows: DataFrame, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Overwrite every non-key column of existing rows; never insert.  A null in the
    new row overwrites too."""
    new = rows.select(spec.key, *[F.col(c).alias(f"__new_{c}") for c in spec.values], F.lit(True).alias("__hit"))
    j = replica.select(*spec.columns).join(new, spec.key, "left")
    return j.select(
        spec.key,
        *[F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in spec.values],
    )


def delete_rows(replica: DataFrame, keys: DataFrame, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Remove rows whose key is listed; absent keys are a no-op."""
    return replica.select(*spec.columns).join(keys.select(spec.key), spec.key, "left_anti")


def row_struct(prefix: str | None, spec: ImageSpec) -> Column:
    cols = [F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in spec.columns]
    return F.struct(*cols)


def rows_differ(left: str, right: str, columns: list[str]) -> Column:
    """True where any column differs; nulls compare equal to nulls."""
    diff = F.lit(False)
    for c in columns:
        diff = diff | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return diff


def capture_changes(old: DataFrame, new: DataFrame, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Change events with full before / after images from two snapshots of a table.

    'c' for keys only in ``new``, 'd' for keys only in ``old``, 'u' where any column
    differs.  Equal rows give no event; intermediate versions are not visible.
    """
    k = spec.key
    o = old.select(*spec.columns).alias("o")
    n = new.select(*spec.columns).alias("n")
    j = o.join(n, F.col(f"o.{k}") == F.col(f"n.{k}"), "full_outer")
    in_old = F.col(f"o.{k}").isNotNull()
    in_new = F.col(f"n.{k}").isNotNull()
    op = (
        F.when(in_new & ~in_old, F.lit("c"))
        .when(in_old & ~in_new, F.lit("d"))
        .when(rows_differ("o", "n", spec.values), F.lit("u"))
    )
    return (
        j.select(
            F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k),
            op.alias("op"),
            F.when(in_old, row_struct("o", spec)).alias("before"),
            F.when(in_new, row_struct("n", spec)).alias("after"),
        )
        .filter(F.col("op").isNotNull())
    )


def snapshot_events(table: DataFrame, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Initial snapshot-read events ('r') for every row, to bootstrap a replica."""
    return table.select(
        spec.key,
        F.lit("r").alias("op"),
        F.lit(None).cast(spec.spark_schema).alias("before"),
        row_struct(None, spec).alias("after"),
    )


def apply_events(replica: DataFrame, events: DataFrame, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Apply at most one full-image event per key (c / r insert, u overwrite, d remove)."""
    net = events.select(
        spec.key,
        action_of(F.col("op")).alias("action"),
        *[F.col(f"after.{c}").alias(c) for c in spec.values],
    )
    return apply_net_changes(replica, net, spec)


def _exact_values(columns: dict[str, Column], spec: ImageSpec) -> Column:
    """A row's values to compare: texts by their SHA-256 digests, so that long ones aren't carried along."""
    return F.struct(*[(F.sha2(columns[c], 256) if spec.kinds[c] == "string" else columns[c]).alias(c) for c in spec.values])


def chain_breaks(records: DataFrame, replica: DataFrame, topic: str = LISTINGS_TOPIC, spec: ImageSpec = LISTING_IMAGE) -> DataFrame:
    """Changes whose before image disagrees with the state that the key's previous change left.

    A complete log is a chain: each change starts from where the one before it ended, the first from the key's row in
    ``replica``.  A break means that changes between the two never arrived.  Snapshot reads (``r``) have no before image and
    aren't checked.  Returns (lsn, key, op, previous_lsn, status, diff_columns).  ``status`` is 'no_row' if only the
    before image has a row, 'unexpected_row' if only the state has one, and 'changed' if they differ in ``diff_columns``.

    The previous change is found by a running maximum that splits a hot key over several tasks, and only a
    key's first change is joined with the replica.
    """
    opened = open_envelopes(records.filter((F.col("topic") == topic) & F.col("value").isNotNull()), spec, with_before=True)
    before = F.when(F.col("before").isNotNull(), _exact_values({c: F.col("before")[c] for c in spec.values}, spec))
    after = F.when(F.col("op") != "d", _exact_values({c: F.col(c) for c in spec.values}, spec))
    changes = opened.filter(F.col("reason").isNull()).select("lsn", spec.key, "op", before.alias("before"), after.alias("after"))
    latest = Running("previous", "max", F.struct("lsn", "after"))
    linked = running(changes.dropDuplicates(["lsn"]), keys=[spec.key], order=["lsn"], aggregates=[latest]).drop("after")

    held = replica.select(spec.key, _exact_values({c: F.col(c) for c in spec.values}, spec).alias("state"))
    first = linked.filter(F.col("previous").isNull()).join(held, spec.key, "left")
    rest = linked.filter(F.col("previous").isNotNull()).withColumn("state", F.col("previous.after"))
    both = first.unionByName(rest).filter(F.col("op") != "r")
    differing = F.array_compact(F.array(*[F.when(~F.col("before")[c].eqNullSafe(F.col("state")[c]), F.lit(c)) for c in spec.values]))
    status = (
        F.when(F.col("before").isNotNull() & F.col("state").isNull(), F.lit("no_row"))
        .when(F.col("before").isNull() & F.col("state").isNotNull(), F.lit("unexpected_row"))
        .when(F.col("before").isNotNull() & (F.size(differing) > 0), F.lit("changed"))
    )
    found = both.withColumns({"status": status, "diff_columns": differing}).filter(F.col("status").isNotNull())
    named = F.when(F.col("status") == "changed", F.col("diff_columns")).otherwise(F.array().cast("array<string>"))
    return found.select("lsn", spec.key, "op", F.col("previous.lsn").alias("previous_lsn"), "status", named.alias("diff_columns"))
