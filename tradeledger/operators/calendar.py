"""Market calendar: holidays from rules and the date dimension.

Holiday rules are a fixed date (month, day) or the nth weekday of a month
(Monday 0; nth -1 is the last). A fixed-date holiday on a Saturday is also
observed the Friday before, on a Sunday the Monday after. The calendar has one
row per day with calendar parts and market-open flags. Both tables are bounded
by their date span, not by the data, so they are safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2000, 1, 1)
DEFAULT_END = dt.date(2100, 12, 31)


def _date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def us_holidays(
    rules: DataFrame, start: dt.date | str = DEFAULT_START, end: dt.date | str = DEFAULT_END
) -> DataFrame:
    """One row per holiday date in [start, end]: date, name, observed."""
    start, end = _date(start), _date(end)
    # One year either side, so New Year observed on December 31 is found.
    per_year = rules.withColumn(
        "year", F.explode(F.sequence(F.lit(start.year - 1), F.lit(end.year + 1)))
    ).filter(F.col("first_year").isNull() | (F.col("year") >= F.col("first_year")))

    fixed = per_year.filter(F.col("day").isNotNull() & F.col("weekday").isNull()).select(
        "name",
        F.try_to_date(
            F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day")),
            "yyyy-MM-dd",
        ).alias("date"),
    ).filter(F.col("date").isNotNull())

    first_of_month = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    first_hit = F.date_add(
        first_of_month, ((F.col("weekday") - F.weekday(first_of_month) + 7) % 7).cast("int")
    )
    last_of_month = F.last_day(first_of_month)
    last_hit = F.date_sub(
        last_of_month, ((F.weekday(last_of_month) - F.col("weekday") + 7) % 7).cast("int")
    )
    nth_date = F.when(F.col("nth") == -1, last_hit).otherwise(
        F.date_add(first_hit, (7 * (F.col("nth") - 1)).cast("int"))
    )
    floating = (
        per_year.filter(F.col("weekday").isNotNull() & F.col("nth").isNotNull())
        .select("name", nth_date.alias("date"), F.col("month"))
        .filter(F.month("date") == F.col("month"))
        .drop("month")
    )

    dow = F.weekday(F.col("date"))
    substitutes = fixed.select(
        "name",
        F.when(dow == 5, F.date_sub("date", 1)).when(dow == 6, F.date_add("date", 1)).alias("date"),
    ).filter(F.col("date").isNotNull())

    every = (
        fixed.withColumn("observed", F.lit(False))
        .unionByName(floating.withColumn("observed", F.lit(False)))
        .unionByName(substitutes.withColumn("observed", F.lit(True)))
        .filter(F.col("date").between(F.lit(start), F.lit(end)))
    )
    # One row per date: an actual holiday beats a substitute day.
    first = every.groupBy("date").agg(F.min(F.struct("observed", "name")).alias("_h"))
    return first.select("date", F.col("_h.name").alias("name"), F.col("_h.observed").alias("observed"))


def build_calendar(
    spark: SparkSession,
    as_of: dt.date | str,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """The date dimension from start to end inclusive.

    ``holidays`` is a DataFrame with a ``date`` column (for example
    ``us_holidays`` or an exchange calendar); without it no day is a holiday.
    """
    as_of, start, end = _date(as_of), _date(start), _date(end)
    n_days = (end - start).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    if holidays is not None:
        marks = F.broadcast(holidays.select("date").distinct().withColumn("_holiday", F.lit(True)))
        days = days.join(marks, "date", "left")
    else:
        days = days.withColumn("_holiday", F.lit(False))
    d = F.col("date")
    weekday = F.weekday(d)
    is_weekday = weekday < 5
    is_holiday = F.coalesce(F.col("_holiday"), F.lit(False))
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("short_month_name"),
        F.dayofmonth(d).alias("day"),
        # Sunday-based week of the year; days before the first Sunday are week 0.
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week"),
        weekday.alias("weekday"),
        F.date_format(d, "EEEE").alias("day_name"),
        is_weekday.alias("is_weekday"),
        is_holiday.alias("is_holiday"),
        (F.year(d) == as_of.year).alias("is_current_year"),
        ((F.year(d) == as_of.year) & (F.month(d) == as_of.month)).alias("is_current_month"),
        (is_weekday & ~is_holiday).alias("is_market_open"),
    )
