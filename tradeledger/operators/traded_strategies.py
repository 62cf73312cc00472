"""The option strategy behind each opening order in the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions import MONEY

SHARES_PER_CONTRACT = 100
_SIDES = {"BUY": "bought", "SELL": "sold"}


def _agree(name: str) -> Column:
    """Whether a group's non-NULL values are all equal."""
    return F.coalesce(F.min(name) == F.max(name), F.lit(True))


def _opening_orders(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """One row per opening order with its count of legs and the strike and number of each kind of leg."""
    opening = items.filter((F.col("position_effect") == "OPENING") & (F.col("quantity") > 0)).join(
        transactions.select("account_id", "transaction_id", "order_id", "date"), ["account_id", "transaction_id"]
    )
    # Transactions without an order stand alone.
    order = ["account_id", "order_id", "alone"]
    value = F.col("amount") * F.col("quantity")
    legs = (
        opening.withColumn("alone", F.when(F.col("order_id").isNull(), F.col("transaction_id")))
        .groupBy(*order, "transaction", "asset_type", "strike_price")
        .agg(
            F.min("transaction_id").alias("transaction_id"),
            F.min("date").alias("date"),
            F.sum("quantity").alias("quantity"),
            F.sum(F.when(F.col("transaction") == "SELL", value).otherwise(-value)).alias("credit"),
            F.bool_or(F.col("amount").isNull()).alias("unpriced"),
            *(part for c in ("underlying", "expiration_date") for part in (F.min(c).alias(f"{c}_low"), F.max(c).alias(f"{c}_high"))),
        )
    )

    def alike(name: str) -> Column:
        return F.coalesce(F.min(f"{name}_low") == F.max(f"{name}_high"), F.lit(True))

    kinds = []
    for option in ("CALL", "PUT"):
        for side, name in _SIDES.items():
            of_kind = (F.col("asset_type") == option) & (F.col("transaction") == side)
            kinds.append(F.count_if(of_kind).alias(f"{option.lower()}s_{name}"))
            kinds.append(F.max(F.when(of_kind, F.col("strike_price"))).alias(f"{option.lower()}_{name}"))
    return legs.groupBy(*order).agg(
        F.min("transaction_id").alias("transaction_id"),
        F.min("date").alias("date"),
        F.count(F.lit(1)).alias("legs"),
        F.max("quantity").alias("quantity"),
        (_agree("quantity") & alike("underlying") & alike("expiration_date")).alias("uniform"),
        F.sum("credit").cast("decimal(28,4)").alias("credit"),
        F.bool_or("unpriced").alias("unpriced"),
        *kinds,
    )


def _only(*kinds: str) -> Column:
    """Whether an order has one leg of each of these kinds and no other."""
    return reduce(Column.__and__, [F.col(k) == 1 for k in kinds], F.col("legs") == len(kinds))


def traded_strategies(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Strategy, maximum profit and maximum loss of every opening order.

    ``items`` are option legs of the ledger. Legs that differ in underlying,
    expiry or quantity, or fit no known strategy, make a ``custom`` one.
    Spreads, condors and butterflies have a bounded result: what was received
    for them, and that minus the width of the wider spread. For other kinds,
    or where a price is missing, both are NULL.
    """
    call_spread, put_spread = F.col("call_bought") > F.col("call_sold"), F.col("put_bought") < F.col("put_sold")
    both = _only("calls_bought", "calls_sold", "puts_bought", "puts_sold") & call_spread & put_spread
    straddle = (_only("calls_bought", "puts_bought") & (F.col("call_bought") == F.col("put_bought"))) | (
        _only("calls_sold", "puts_sold") & (F.col("call_sold") == F.col("put_sold"))
    )
    kind = (
        F.when(~F.col("uniform"), "custom")
        .when(F.col("legs") == 1, "single")
        .when(straddle, "straddle")
        .when(_only("calls_bought", "calls_sold") & call_spread, "bear_call_spread")
        .when(_only("puts_bought", "puts_sold") & put_spread, "bull_put_spread")
        .when(both & (F.col("put_sold") < F.col("call_sold")), "iron_condor")
        .when(both & (F.col("put_sold") == F.col("call_sold")), "iron_butterfly")
        .otherwise("custom")
    )
    width = F.greatest(F.col("call_bought") - F.col("call_sold"), F.col("put_sold") - F.col("put_bought"))
    bounded = ~F.col("kind").isin("custom", "single", "straddle") & ~F.col("unpriced")
    profit = F.col("credit") * SHARES_PER_CONTRACT
    at_risk = F.col("quantity").cast("decimal(14,2)") * width.cast("decimal(14,2)") * SHARES_PER_CONTRACT
    return _opening_orders(transactions, items).withColumn("kind", kind).select(
        "account_id",
        "transaction_id",
        "order_id",
        "date",
        "legs",
        "kind",
        F.when(bounded, F.round(profit, 2)).cast(MONEY).alias("max_profit"),
        F.when(bounded, F.round(profit - at_risk, 2)).cast(MONEY).alias("max_loss"),
    )
