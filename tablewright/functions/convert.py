"""Conversions between text and numbers or dates.

Each conversion returns null for invalid input, regardless of the session's ANSI, locale or
time zone settings. A cell is therefore malformed if it is non-null but converts to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import trim_text

MONEY = "decimal(18,2)"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Validate the raw text before casting: a regex fails at the first invalid character, whereas a
# failed cast is slow. Spark's casts are also more lenient than these patterns.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *\z"
_GROUPED_DIGITS_PATTERN = r"\p{Zs}*+[0-9][0-9\p{Zs}]*+"
_DECIMAL_PATTERN = (
    rf"\A\p{{Zs}}*+[+-]?{_GROUPED_DIGITS_PATTERN}(\.{_GROUPED_DIGITS_PATTERN})?\z"
)
_DATE_PATTERN = r"\A *+[0-9][0-9]?\.[0-9][0-9]?\.(?!0000)[0-9]{4} *\z"


def _if_matches(text: Column | str, pattern: str, value: Column) -> Column:
    return F.when(F.rlike(text, F.lit(pattern)), value)


def to_int(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return _if_matches(text, _INTEGER_PATTERN, trim_text(text).try_cast("int"))


def to_bigint(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _if_matches(text, _INTEGER_PATTERN, trim_text(text).try_cast("bigint"))


def to_quantity(text: Column | str) -> Column:
    """Parse like ``to_int``, but treat a blank string as 0."""
    return F.when(trim_text(text) == "", 0).otherwise(to_int(text))


def to_decimal(text: Column | str) -> Column:
    """Parse an amount such as ``2 350`` or ``99.90`` to two decimal places, rounding half away from zero."""
    return _if_matches(
        text, _DECIMAL_PATTERN, F.regexp_replace(text, r"\p{Zs}", "").try_cast(MONEY)
    )


def to_date(text: Column | str) -> Column:
    """Parse a valid Gregorian date in day.month.year format with a four-digit year."""
    trimmed = trim_text(text)
    day = F.substring_index(trimmed, ".", 1)
    year = F.substring_index(trimmed, ".", -1)
    month = F.substring_index(F.substring_index(trimmed, ".", 2), ".", -1)
    return _if_matches(
        text, _DATE_PATTERN, F.concat_ws("-", year, month, day).try_cast("date")
    )


CONVERTERS = {
    "int": to_int,
    "bigint": to_bigint,
    "decimal": to_decimal,
    "date": to_date,
}


def format_date(date: Column | str) -> Column:
    """Format a date as ``dd.MM.yyyy``, matching the source spreadsheets."""
    return F.date_format(date, "dd.MM.yyyy")


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` if it is null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("unknown"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )
