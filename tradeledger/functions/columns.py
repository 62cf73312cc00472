"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
ALLOCATION = "decimal(24,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Round to cents, half up, as DECIMAL(18,2)."""
    return F.round(col(c), 2).cast(MONEY)


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def wall_clock_time(c: str | Column) -> Column:
    """Broker time text as a wall-clock TIMESTAMP_NTZ: the first 19 characters,
    any zone offset ignored, so '2024-04-19T23:30:00-0500' stays on the 19th."""
    return F.substring(col(c), 1, 19).try_cast("timestamp_ntz")


def wall_clock_date(c: str | Column) -> Column:
    """The first 10 characters of broker time text as a DATE, offset ignored."""
    return F.substring(col(c), 1, 10).try_cast("date")


def utc_wall_clock(c: str | Column) -> Column:
    """An instant as its UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    seconds = F.unix_micros(col(c).cast("timestamp")) / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def utc_day(c: str | Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(c))


def account_number_value(c: str | Column) -> Column:
    """Broker account number text as an integer: a run of ASCII digits after
    trimming white space, leading zeros ignored; anything else is NULL."""
    trimmed = strip_ws(c)
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))


def legacy_expiry(symbol: str | Column) -> Column:
    """Expiry of a legacy option symbol such as 'QRV_041924P55': the six
    characters after the first '_' read as MMddyy. Two-digit years 69-99 are
    1969-1999 and 00-68 are 2000-2068. NULL when missing or not a date."""
    s = col(symbol)
    pos = F.instr(s, "_")
    six = F.substring(s, pos + 1, 6)
    yy = F.substring(six, 5, 2)
    century = F.when(yy.try_cast("int") >= 69, F.lit("19")).otherwise(F.lit("20"))
    iso = F.concat(century, yy, F.lit("-"), F.substring(six, 1, 2), F.lit("-"), F.substring(six, 3, 2))
    return F.when((pos > 0) & six.rlike(r"^[0-9]{6}$"), F.try_to_date(iso, "yyyy-MM-dd"))


def comma_amount(c: str | Column) -> Column:
    """Money as text with thousands separators and two places, half up:
    '1,234.50', '-0.07'."""
    return F.format_number(F.round(col(c), 2), 2)


def dollars(c: str | Column) -> Column:
    """'$' followed by the value rounded to two places, '' for NULL: '$-1.30'."""
    return F.coalesce(F.concat(F.lit("$"), F.round(col(c), 2).cast(MONEY).cast("string")), F.lit(""))


def double_text(c: str | Column) -> Column:
    """A double in shortest decimal form with at least one fractional digit
    ('5135.0', '39.51')."""
    return col(c).cast("string")


def percent_text(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half up to one decimal, then '%': '7.3%'. NULL when d is 0."""
    ratio = F.try_divide(F.lit(100).cast("decimal(38,0)") * numerator.cast("decimal(20,0)"), denominator)
    return F.concat(F.round(ratio, 1).cast("decimal(30,1)").cast("string"), F.lit("%"))
