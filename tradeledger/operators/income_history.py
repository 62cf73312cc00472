"""Monthly income kept up to date, load by load.

Each load adds a small table of parts: its income per report month and
position. Reports and restatements come from the stored parts alone, so a new
load never reads the ledger's earlier rows again, however old the dates of its
own transactions are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import MONEY, utc_day
from tradeledger.operators.reports import DEFAULT_EXCLUDED, income_rows, income_value


def load_months(winners: DataFrame) -> DataFrame:
    """First day of the UTC month in which each transaction's record landed."""
    return winners.select(
        "account_id", F.col("activityId").alias("transaction_id"), F.trunc(utc_day("landed_at"), "month").alias("load_month")
    )


def income_parts(
    view: DataFrame, loaded: DataFrame, calendar: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED
) -> DataFrame:
    """Income per load month, report month and position, from ledger view rows.

    ``loaded`` names the load month of each transaction (see ``load_months``).
    Transactions without a position share one part.
    """
    rows = income_rows(view, calendar, excluded).join(loaded, ["account_id", "transaction_id"])
    return rows.groupBy("load_month", "year", "month", "position_id").agg(
        F.sum(income_value()).cast("decimal(38,6)").alias("income")
    )


def income_restatements(parts: DataFrame) -> DataFrame:
    """Figures of the monthly income report that each load month added or changed.

    A position counts in a report month from its first load on. The before
    columns are NULL when a report month first appears.
    """
    report_month = ["year", "month"]
    earlier = Window.partitionBy(*report_month, "position_id").orderBy("load_month")
    first = F.col("position_id").isNotNull() & (F.row_number().over(earlier) == 1)
    loads = parts.withColumn("first", first).groupBy("load_month", *report_month).agg(
        F.sum("income").alias("income"), F.count_if(F.col("first")).alias("trades")
    )
    # One row per load month and report month from here on.
    by_load = Window.partitionBy(*report_month).orderBy("load_month")
    published = loads.select(
        "load_month",
        *report_month,
        F.round(F.sum("income").over(by_load), 2).cast(MONEY).alias("income_after"),
        F.sum("trades").over(by_load).alias("trades_after"),
        (F.row_number().over(by_load) == 1).alias("added"),
    ).withColumns({f"{c}_before": F.lag(f"{c}_after").over(by_load) for c in ("income", "trades")})
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in ("income", "trades")]
    return published.filter(F.col("added") | ~(same[0] & same[1])).select(
        "load_month", *report_month, "income_before", "income_after", "trades_before", "trades_after"
    )


def updated_reports(restatements: DataFrame) -> DataFrame:
    """The whole report (year, month, income, trades) as of every load month that changed it."""
    # One date per month of loading.
    months = sorted(r.load_month for r in restatements.select("load_month").distinct().collect())
    replaced = F.lead("load_month").over(Window.partitionBy("year", "month").orderBy("load_month"))
    shown = F.filter(
        F.array(*map(F.lit, months)).cast("array<date>"),
        lambda m: (m >= F.col("load_month")) & (F.col("replaced").isNull() | (m < F.col("replaced"))),
    )
    return restatements.withColumn("replaced", replaced).select(
        F.explode(shown).alias("load_month"), "year", "month", F.col("income_after").alias("income"), F.col("trades_after").alias("trades")
    )
