"""Inspect JSON text without a fixed schema, using Spark's VARIANT type.

Change envelopes and feed records are dirty: a field can be missing, JSON null, a
number, a numeric string or an object.  Parsing once into a VARIANT (``try_parse_json``)
keeps all of that visible, so validation can tell "missing" from "null" from "wrong
type" with plain column expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "end of text"

# What stands before a number (whole strings are passed over), and the number.  All repetitions are
# possessive, so long texts need neither backtracking nor stack.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column | str) -> Column:
    """JSON text -> VARIANT; null unless the whole text is one valid JSON value.

    The parser stops after the first value and ignores the rest.  So the text is read as the first of two
    array elements: the second is found in its place only if nothing else follows the text.
    """
    text = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.get(F.transform(F.array(pair), lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant"))), F.lit(0))


def parse_as_written(text: Column | str) -> Column:
    """JSON text -> VARIANT in which each number is a string that holds it as written.

    VARIANT keeps a number's value, not its text: 12.50 becomes 12.5.  Null where no number in ``text``
    can differ from the text of its value, which saves the second parse.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"[0-9][.eE]|-0|[0-9]{19}"), parse(F.regexp_replace(text, _NUMBER, '$1"$2"')))


def with_parsed(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the VARIANT of JSON column ``text``, parsed exactly once per row.

    The parse is produced by a one-element ``explode``.  Filters on fields derived
    from it cannot be pushed below a generator, so the optimizer never copies the
    parse into a filter condition (it would otherwise run once per reference).

    Spark takes parsed rows for many times smaller than they are, and would send whole tables of them to
    every machine through the driver.  So joins with them, or with their aggregates, are merge joins.
    """
    return df.withColumn(out, F.explode(F.array(parse(F.col(text))))).hint("merge")


def evaluate_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pin ``columns`` as computed values.

    Filters on derived columns are normally pushed down and the derivation copied
    into the filter; for JSON decoding that doubles the work.  Passing the columns
    through a one-row ``inline`` makes them generator outputs, which later filters
    cannot be pushed below.
    """
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def field(doc: Column | str, path: str) -> Column:
    """Sub-document at a JSON path as VARIANT; SQL null when the path is absent."""
    return F.try_variant_get(doc, path, "variant")


def kind(v: Column | str) -> Column:
    """Type of a VARIANT value: 'OBJECT<...>', 'ARRAY<...>', 'BIGINT', 'DECIMAL(p,s)',
    'DOUBLE', 'STRING', 'BOOLEAN' or 'VOID' for JSON null; SQL null when absent."""
    return F.schema_of_variant(v)


def text_is_object(text: Column | str, parsed: Column | str) -> Column:
    """True when JSON ``text`` parsed (``parsed`` not null) and is an object.

    Looks at the first non-blank character instead of walking the parsed value."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))


def is_absent(v: Column | str) -> Column:
    """True for a missing path or a JSON null."""
    v = F.col(v) if isinstance(v, str) else v
    return v.isNull() | F.is_variant_null(v)


def is_object(v: Column | str) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT<"), F.lit(False))


def has_fields(v: Column | str) -> Column:
    """True for a JSON object with at least one field."""
    k = kind(v)
    return F.coalesce(k.startswith("OBJECT<") & (k != "OBJECT<>"), F.lit(False))


def is_null_or_missing(v: Column | str) -> Column:
    return F.coalesce(kind(v) == "VOID", F.lit(True))


def is_integer(v: Column | str) -> Column:
    return F.coalesce(kind(v).isin(*INTEGER_KINDS), F.lit(False))


def is_number(v: Column | str) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL"), F.lit(False))


def is_string(v: Column | str) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def as_string(v: Column | str) -> Column:
    """The text of a JSON string value (other kinds give null)."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_long(v: Column | str) -> Column:
    """A JSON integer as BIGINT (other kinds, and integers beyond 64 bits, give null)."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_double(v: Column | str) -> Column:
    """A JSON number as DOUBLE (other kinds give null)."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def literal_text(v: Column | str) -> Column:
    """The JSON literal of a value: strings keep their quotes, JSON null is 'null'."""
    return F.to_json(v)


def field_names(v: Column | str) -> Column:
    """Field names of a JSON object, as an array of strings (null for non-objects)."""
    return F.when(is_object(v), F.json_object_keys(F.to_json(v)))
