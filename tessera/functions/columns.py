"""Column expressions shared by the jobs. All are native Spark expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Midnight of 1970-01-01 as a zone-less timestamp; timestamp_ntz arithmetic is anchored here.
EPOCH_NTZ = "1970-01-01 00:00:00"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86400 * MICROS_PER_SECOND

# Tokens: maximal runs of letters, digits and apostrophes, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}']+"
# ISO 8601 times: date, time, then the offset's sign, hours and minutes (or Z, or nothing).
ISO_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$"
# Words: maximal runs of characters that are not Unicode white space.
WORD_PATTERN = r"(?U)\S+"
# Whole-text blank test (Unicode white space only, or empty).
BLANK_PATTERN = r"(?U)^\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: _dt.datetime | str) -> Column:
    """A timestamp_ntz literal that does not depend on the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz.

    Built from the value's own calendar fields, so no session time zone (and no
    daylight-saving shift) takes part."""
    c = col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)  # decimal seconds with microseconds
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(c).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(c).cast("long") * F.lit(MICROS_PER_MINUTE)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def iso_time(text: str | Column) -> Column:
    """ISO 8601 text as a timestamp_ntz in UTC; times without offset are UTC already.

    Seconds and their fraction may be missing. Null stays null; other text that is not such a
    time fails the query."""
    c = col(text)
    pattern = F.lit(ISO_TIME_PATTERN)
    local = F.concat_ws(" ", F.regexp_extract(c, ISO_TIME_PATTERN, 1), F.regexp_extract(c, ISO_TIME_PATTERN, 2))
    hours, minutes = (F.coalesce(F.regexp_extract(c, ISO_TIME_PATTERN, i).try_cast("int"), F.lit(0)) for i in (4, 5))
    offset = F.when(F.regexp_extract(c, ISO_TIME_PATTERN, 3) == "-", -1).otherwise(1) * (hours * 60 + minutes)
    utc = F.timestamp_add("MINUTE", -offset, local.try_cast("timestamp_ntz"))
    parsed = F.when(F.regexp_like(c, pattern), utc)
    return F.when(c.isNotNull(), F.coalesce(parsed, F.raise_error(F.concat(F.lit("Not an ISO 8601 time: "), c)).cast("timestamp_ntz")))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def div_toward_zero(value: Column, unit: int) -> Column:
    """Integer quotient of a long by a positive constant, rounded toward zero."""
    v = value.cast("long")
    return ((v - v % F.lit(unit)) / F.lit(unit)).cast("long")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, rounded toward zero."""
    return div_toward_zero(micros_between(start, end), MICROS_PER_DAY)


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from start to end, rounded toward zero."""
    return div_toward_zero(micros_between(start, end), MICROS_PER_HOUR)


def epoch_seconds_to_ntz(seconds: str | Column) -> Column:
    """Seconds since 1970-01-01T00:00:00 UTC as a zone-less timestamp."""
    return F.timestamp_add("SECOND", col(seconds), ntz_literal(EPOCH_NTZ))


def md5_hex(c: str | Column) -> Column:
    """Lower-case hexadecimal MD5 of the UTF-8 text of a value."""
    return F.md5(col(c).cast("string"))


def surrogate_id(c: str | Column, length: int = 12) -> Column:
    """Surrogate user key: the first `length` hex digits of the MD5 of the value as text."""
    return F.substring(md5_hex(c), 1, length)


def md5_mod(c: str | Column, modulus: str | Column) -> Column:
    """MD5 of the UTF-8 text read as an unsigned 128-bit integer, modulo `modulus`.

    Horner's rule over eight 16-bit digits keeps every intermediate below
    modulus * 2**16, which fits a signed long for any modulus below 2**47.
    """
    h = md5_hex(c)
    m = col(modulus).cast("long")
    acc = F.lit(0).cast("long")
    for i in range(8):
        digit = F.conv(F.substring(h, 4 * i + 1, 4), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(65536) + digit, m)
    return acc


def unit_uniform(seed: int | str, purpose: str, key: str | Column) -> Column:
    """Uniform number in [0, 1) from seed, purpose and key: first 13 hex digits of
    md5('seed:purpose:key') read as an integer, divided by 2**52."""
    h = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), col(key).cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("long") / F.lit(float(2**52))


def tokens(text: str | Column) -> Column:
    """Lower-cased text split into maximal runs of letters, digits and apostrophes."""
    return F.regexp_extract_all(F.lower(F.coalesce(col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def word_count(text: str | Column) -> Column:
    """Maximal runs of non-white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_blank(text: str | Column) -> Column:
    return F.coalesce(col(text).rlike(BLANK_PATTERN), F.lit(True))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def clip01(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))
