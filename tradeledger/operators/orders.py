"""Broker orders: typed headers, unnested legs and status-driven upserts.

An order is seen in many pulls as its status and fill change. The stored
order is replaced, with all its legs, only when its status text changes; a
further partial fill with the same status is skipped. Keys always include the
account: (account_id, order_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import money, utc_day, wall_clock_date, wall_clock_time
from tradeledger.operators.common import first_per_key
from tradeledger.sources.accounts import attach_account

ORDER_KEY = ("account_id", "order_id")
SUMMARY_COLUMNS = ("account_id", "order_id", "pulled_at", "status", "filled_quantity", "close_time", "leg_count")


def order_pulls(raw: DataFrame, amap: DataFrame) -> DataFrame:
    """Distinct pulls (exact copies once) with their resolved account_id and
    ``order_id``; pulls of unresolved accounts are left out."""
    return resolved_pulls(raw.dropDuplicates(["orderId", "pulled_at"]), amap)


def resolved_pulls(raw: DataFrame, amap: DataFrame) -> DataFrame:
    """``order_pulls`` with exact copies kept, for steps that take one pull per key anyway."""
    return attach_account(raw, "accountNumber", amap).withColumn("order_id", F.col("orderId"))


def order_headers(pulls: DataFrame) -> DataFrame:
    """One typed ledger order header per pull, with its leg count."""
    return pulls.select(
        "account_id",
        "order_id",
        "pulled_at",
        wall_clock_time("enteredTime").alias("entered_time"),
        wall_clock_time("closeTime").alias("close_time"),
        wall_clock_time("cancelTime").alias("cancel_time"),
        F.col("orderType").alias("order_type"),
        money("quantity").alias("quantity"),
        money("filledQuantity").alias("filled_quantity"),
        money("remainingQuantity").alias("remaining_quantity"),
        F.col("requestedDestination").alias("requested_destination"),
        F.col("orderStrategyType").alias("order_strategy_type"),
        "status",
        money("price").alias("price"),
        F.col("orderDuration").alias("order_duration"),
        F.col("orderClass").alias("order_class"),
        F.coalesce(F.size("orderLegCollection"), F.lit(0)).cast("int").alias("leg_count"),
    )


def option_strike(symbol: F.Column, exact: bool = False) -> F.Column:
    """Strike from an option symbol's last eight digits (strike x 1000).

    The default reads the first six of them and divides by 10, which drops
    the last two digits ('...P00002250' gives 2.20); ``exact`` divides all
    eight by 1000 (2.25).
    """
    if exact:
        return F.round(F.substring(symbol, -8, 8).try_cast("decimal(20,0)") / 1000, 2)
    return F.substring(symbol, -8, 6).try_cast("decimal(20,0)") / 10


def order_legs(pulls: DataFrame, exact_strike: bool = False) -> DataFrame:
    """One row per leg of each pull; pulls without legs give none."""
    leg = F.col("leg")
    inst = leg["instrument"]
    first_deliverable = F.get(inst["optionDeliverables"], 0)
    return pulls.select(
        "account_id", "order_id", "pulled_at", F.explode("orderLegCollection").alias("leg")
    ).select(
        "account_id",
        "order_id",
        "pulled_at",
        leg["legId"].alias("order_item_id"),
        leg["orderLegType"].alias("order_leg_type"),
        leg["instruction"].alias("instruction"),
        money(leg["quantity"]).alias("quantity"),
        inst["assetType"].alias("asset_type"),
        inst["symbol"].alias("symbol"),
        inst["description"].alias("description"),
        inst["cusip"].alias("cusip"),
        inst["putCall"].alias("put_call"),
        inst["underlyingSymbol"].alias("underlying"),
        wall_clock_date(inst["maturityDate"]).alias("maturity_date"),
        F.when(inst["assetType"] == "OPTION", money(option_strike(inst["symbol"], exact_strike))).alias(
            "strike_price"
        ),
        F.coalesce(first_deliverable["deliverableUnits"].try_cast("int"), F.lit(1)).alias("multiplier"),
    )


def latest_pulls(pulls: DataFrame) -> DataFrame:
    """The latest pull per (account_id, order_id)."""
    return first_per_key(pulls, ORDER_KEY, [F.col("pulled_at").desc()])


def split_at(pulls: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(stored, incoming): latest pull per key before, and at or after, cutoff."""
    at = F.lit(cutoff)
    return latest_pulls(pulls.filter(F.col("pulled_at") < at)), latest_pulls(
        pulls.filter(F.col("pulled_at") >= at)
    )


def classify_order_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per incoming key: 'new' when not stored, 'skipped' when the status text
    is unchanged, else 'updated'."""
    known = stored.select(*ORDER_KEY, F.col("status").alias("stored_status"), F.lit(True).alias("_known"))
    return incoming.select(*ORDER_KEY, F.col("status").alias("incoming_status")).join(
        known, list(ORDER_KEY), "left"
    ).select(
        *ORDER_KEY,
        "stored_status",
        "incoming_status",
        F.when(F.col("_known").isNull(), F.lit("new"))
        .when(F.col("stored_status").eqNullSafe(F.col("incoming_status")), F.lit("skipped"))
        .otherwise(F.lit("updated"))
        .alias("change"),
    )


def upsert_orders(
    stored_headers: DataFrame,
    stored_legs: DataFrame,
    incoming_pulls: DataFrame,
    exact_strike: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply incoming pulls to stored orders.

    New and updated keys take the latest incoming pull; updated orders lose
    all their old legs. Returns (headers, legs, changes); the inputs are not
    modified.
    """
    incoming = latest_pulls(incoming_pulls)
    changes = classify_order_changes(stored_headers, incoming)
    replace = changes.filter(F.col("change") != "skipped").select(*ORDER_KEY)
    taken = incoming.join(replace, list(ORDER_KEY), "left_semi")
    headers = stored_headers.join(replace, list(ORDER_KEY), "left_anti").unionByName(
        order_headers(taken), allowMissingColumns=True
    )
    legs = stored_legs.join(replace, list(ORDER_KEY), "left_anti").unionByName(
        order_legs(taken, exact_strike), allowMissingColumns=True
    )
    return headers, legs, changes


def refresh_orders(pulls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold all pulls, one batch per UTC day in day order, into final order rows.

    Within a day the latest pull per key wins. Across days a winner replaces
    the stored order only when its status differs, so the final row of a key
    is the earliest winner of its last run of equal statuses. Returns
    (chosen pulls, per-day counts of new, updated and skipped orders). Exact
    copies of pulls change neither.
    """
    # One shuffle by order key serves both windows below (per key and day,
    # then per key), since a partitioning on a subset of the keys satisfies both.
    day_winners = first_per_key(
        pulls.withColumn("_day", utc_day("pulled_at")).repartition(*ORDER_KEY),
        [*ORDER_KEY, "_day"],
        [F.col("pulled_at").desc()],
    )
    by_day = Window.partitionBy(*ORDER_KEY).orderBy("_day")
    marked = day_winners.withColumn("_prev_status", F.lag("status").over(by_day)).withColumn(
        "_first", F.row_number().over(by_day) == 1
    ).withColumn(
        "_change",
        F.when(F.col("_first"), F.lit("new"))
        .when(F.col("_prev_status").eqNullSafe(F.col("status")), F.lit("skipped"))
        .otherwise(F.lit("updated")),
    )
    chosen = first_per_key(
        marked.filter(F.col("_change") != "skipped"), ORDER_KEY, [F.col("_day").desc()]
    ).drop("_day", "_prev_status", "_first", "_change")
    counts = marked.groupBy(F.col("_day").alias("day")).agg(
        F.count_if(F.col("_change") == "new").alias("new_orders"),
        F.count_if(F.col("_change") == "updated").alias("updated_orders"),
        F.count_if(F.col("_change") == "skipped").alias("skipped_orders"),
    )
    return chosen, counts


def order_summary(headers: DataFrame) -> DataFrame:
    """The upsert summary columns of order headers."""
    return headers.select(*SUMMARY_COLUMNS)
