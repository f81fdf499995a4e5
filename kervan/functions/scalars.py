"""Scalar coercions and time formats used by the decoders and the export.

All are built-in column expressions, so they run vectorised in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kervan.functions import json as J

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Text layout of creation times in change images: whole seconds, UTC, literal Z.
ISO_Z_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
ISO_Z_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Event-time layout of the price feed: whole seconds with an optional fraction.
WIRE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A decimal number in text: optional sign, digits with an optional fraction, and
# surrounding white space.
NUMERIC_TEXT_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def truncate_text_to_long(text: Column) -> Column:
    """Numeric text -> BIGINT, truncating the fraction toward zero; null if not numeric
    or beyond 64 bits."""
    sign = F.regexp_extract(text, r"^\s*([+-]?)", 1)
    digits = F.regexp_extract(text, r"^\s*[+-]?(\d*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(text.rlike(NUMERIC_TEXT_PATTERN), whole.try_cast("bigint"))


def to_int32(value: Column) -> Column:
    """BIGINT -> INT when it fits the 32-bit signed range, else null."""
    return F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))


def coerce_int(v: Column) -> Column:
    """A loosely typed JSON value (VARIANT) -> INT.

    JSON integers stay as they are, numbers with a fraction are truncated toward
    zero, and strings holding an optionally signed decimal number (white space
    around it allowed) are read the same way.  Values outside the 32-bit range,
    null, booleans and other strings give null.
    """
    k = J.kind(v)
    as_long = (
        F.when(J.is_integer(v), F.try_variant_get(v, "$", "bigint"))
        .when(k.startswith("DECIMAL"), truncate_text_to_long(F.try_variant_get(v, "$", "string")))
        .when(k.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when(J.is_string(v), truncate_text_to_long(F.try_variant_get(v, "$", "string")))
    )
    return to_int32(as_long)


def parse_iso_z(text: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' -> TIMESTAMP_NTZ holding the UTC wall clock.

    Anything else (fractions, other layouts, impossible dates) gives null.  The
    session zone must be UTC (see ``kervan.session.use_utc``).
    """
    parsed = F.try_to_timestamp(text, F.lit(ISO_Z_FORMAT))
    return F.when(text.rlike(ISO_Z_PATTERN), parsed.cast("timestamp_ntz"))


def parse_wire_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fraction]' in UTC -> TIMESTAMP; other layouts give null."""
    return F.when(text.rlike(WIRE_TIME_PATTERN), text.try_cast("timestamp"))


def format_wire_time(ts: Column) -> Column:
    """TIMESTAMP -> 'yyyy-MM-dd HH:mm:ss' in the session zone, fractions dropped."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


def gross_price(price: Column, rate: Column) -> Column:
    """VAT-inclusive price ``price * (1 + rate)`` in double precision, never rounded."""
    return price.cast("double") * (F.lit(1.0) + rate)


def tumble_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    size = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def trim_white_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
