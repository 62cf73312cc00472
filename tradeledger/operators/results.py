"""Results of trading: what each journal trade and strategy earned, realised
gains by first in first out, account values over time, and holdings checked
against the broker's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import MONEY, money
from tradeledger.operators.common import running_totals
from tradeledger.session import shared

LEG_ORDER = ("date", "transaction_id", "ordinal")
DEPOSIT_TYPES = ("ACH_RECEIPT", "ACH_DISBURSEMENT", "WIRE_IN", "JOURNAL")


def _percent(part: Column, whole: Column) -> Column:
    return F.round(F.try_divide(part * 100, whole), 2)


def journal_trade_results(trades: DataFrame, transactions: DataFrame) -> DataFrame:
    """Net amount of every journal trade against its target, stop and margin.

    ``transactions`` are headers with the ``trade_id`` they are assigned to.
    Trades without transactions stay, with a net amount of 0.
    """
    assigned = transactions.filter(F.col("trade_id").isNotNull())
    sums = assigned.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("_net"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    net, margin = F.col("_net"), F.col("max_margin")
    return trades.join(sums, "trade_id", "left").select(
        "trade_id",
        "user_id",
        "strategy_id",
        "status",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(net, F.lit(0)).cast(MONEY).alias("net_amount"),
        "first_date",
        "last_date",
        F.when(margin > 0, _percent(net, margin)).cast(MONEY).alias("return_on_margin"),
        (net >= F.col("profit_target")).alias("target_reached"),
        (net <= F.col("stop_loss_target")).alias("stop_reached"),
    )


def strategy_scorecard(results: DataFrame, strategies: DataFrame) -> DataFrame:
    """Closed trades, winners and total result of every strategy.

    ``results`` are rows of ``journal_trade_results``. Trades of no known
    strategy are summed in one row without id and name.
    """
    closed = results.filter((F.col("status") == "Closed") & (F.col("transactions") > 0))
    sums = closed.groupBy(F.col("strategy_id").alias("_strategy")).agg(
        F.count(F.lit(1)).alias("_trades"),
        F.count_if(F.col("net_amount") > 0).alias("_winners"),
        F.sum("net_amount").alias("_net"),
        F.min("net_amount").alias("worst"),
    )
    named = strategies.select("strategy_id", "name")
    matched = named.join(sums, F.col("strategy_id") == F.col("_strategy"), "full")
    trades, winners = (F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in ("_trades", "_winners"))
    return matched.groupBy("strategy_id", "name").agg(
        trades.alias("trades"),
        winners.alias("winners"),
        F.round(F.try_divide(winners.cast("decimal(18,0)") * 100, trades.cast("decimal(18,0)")), 2)
        .cast("decimal(5,2)")
        .alias("win_rate"),
        F.coalesce(F.sum("_net"), F.lit(0)).cast(MONEY).alias("net_amount"),
        F.min("worst").alias("worst_result"),
    )


def reconcile_positions(
    transactions: DataFrame, items: DataFrame, positions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Symbols whose traded quantity differs from the broker's latest holdings.

    ``positions`` are ledger positions with the latest flag, ``snapshots`` the
    resolved snapshots they came from. Trades count up to the day of the
    account's newest applicable snapshot.
    """
    newest = snapshots.filter("applicable").groupBy("account_id").agg(F.to_date(F.max("date")).alias("snapshot_date"))
    signed = F.when(F.col("transaction") == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))
    zero = F.lit(0).cast(MONEY)
    dated = transactions.select("account_id", "transaction_id", "date").join(newest, "account_id")
    traded = (
        items.filter(F.col("transaction").isin("BUY", "SELL") & F.col("symbol").isNotNull())
        .join(dated, ["account_id", "transaction_id"])
        .filter(F.col("date") <= F.col("snapshot_date"))
        .select("account_id", "symbol", F.coalesce(signed, zero).alias("ledger"), zero.alias("broker"))
    )
    held = F.coalesce("long_quantity", zero) - F.coalesce("short_quantity", zero)
    holdings = positions.filter((F.col("latest") == "Y") & F.col("symbol").isNotNull()).select(
        "account_id", "symbol", zero.alias("ledger"), held.alias("broker")
    )
    totals = traded.unionByName(holdings).groupBy("account_id", "symbol").agg(
        F.sum("ledger").cast(MONEY).alias("ledger_quantity"), F.sum("broker").cast(MONEY).alias("broker_quantity")
    )
    return totals.filter("ledger_quantity != broker_quantity").join(newest, "account_id").select(
        "account_id",
        "symbol",
        "snapshot_date",
        "ledger_quantity",
        "broker_quantity",
        (F.col("broker_quantity") - F.col("ledger_quantity")).cast(MONEY).alias("difference"),
    )


def realized_gains(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Gain of every closed quantity, first in first out, long and short alike.

    The n-th unit bought of a symbol always meets the n-th unit sold, whichever
    came first. So the ends of both sides' running totals cut the units into
    stretches, and each stretch pairs one buying with one selling leg; the
    earlier one opened. A stretch finds its legs by number: one more than the
    legs of that side that ended before it. All totals run across range
    partitions, so one symbol's legs may span any number of tasks.
    """
    symbol = ["account_id", "symbol"]
    legs = items.filter(
        F.col("transaction").isin("BUY", "SELL") & F.col("symbol").isNotNull() & (F.col("quantity") > 0)
    ).join(transactions.select("account_id", "transaction_id", "date"), ["account_id", "transaction_id"])
    numbered = shared(
        running_totals(
            legs.select(*symbol, "transaction", *LEG_ORDER, "quantity", "extended_amount"),
            LEG_ORDER,
            {"end": F.col("quantity"), "number": F.lit(1).cast("bigint")},
            within=[*symbol, "transaction"],
        )
    )
    ends = numbered.groupBy(*symbol, "end").agg(
        F.count_if(F.col("transaction") == "BUY").alias("buys"), F.count_if(F.col("transaction") == "SELL").alias("sells")
    )
    passed = running_totals(ends, ["end"], {"all_buys": F.col("buys"), "all_sells": F.col("sells")}, within=symbol)
    stretches = passed.select(
        *symbol, (F.col("all_buys") - F.col("buys") + 1).alias("buy"), (F.col("all_sells") - F.col("sells") + 1).alias("sell")
    )

    def side(transaction: str, number: str, name: str) -> DataFrame:
        leg = F.struct(*LEG_ORDER, "quantity", "extended_amount", "end")
        return numbered.filter(F.col("transaction") == transaction).select(*symbol, F.col("number").alias(number), leg.alias(name))

    # A leg meets many stretches only if as many small legs stand against it.
    matched = stretches.join(side("BUY", "buy", "bought"), [*symbol, "buy"]).join(side("SELL", "sell", "sold"), [*symbol, "sell"])
    end = F.least("bought.end", "sold.end")
    start = F.greatest(*(F.col(f"{s}.end") - F.col(f"{s}.quantity") for s in ("bought", "sold")))
    pairs = matched.select(*symbol, "bought", "sold", (end - start).cast(MONEY).alias("quantity"))

    def share(side: str) -> Column:
        # These precisions leave the quotient 14 decimal places.
        amount = (F.col(f"{side}.extended_amount") * F.col("quantity")).cast("decimal(26,4)")
        return amount / F.col(f"{side}.quantity").cast("decimal(14,2)")

    ordered = pairs.withColumns({"opened": F.least("bought", "sold"), "closed": F.greatest("bought", "sold")})
    return ordered.select(
        *symbol,
        F.col("opened.transaction_id").alias("open_transaction_id"),
        F.col("opened.ordinal").alias("open_ordinal"),
        F.col("closed.transaction_id").alias("close_transaction_id"),
        F.col("closed.ordinal").alias("close_ordinal"),
        F.col("opened.date").alias("open_date"),
        F.col("closed.date").alias("close_date"),
        "quantity",
        F.round(share("bought") + share("sold"), 6).cast("decimal(24,6)").alias("gain"),
    )


def account_value_history(accounts: DataFrame, transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Cash, market value of holdings and deposits at the time of every snapshot.

    An account's balance is its cash after all its transactions; earlier cash
    leaves out what was dated later. ``snapshots`` are resolved snapshots. The
    running totals hold one row per account and day, so they stay small for a
    busy account too.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    values = F.transform(F.col("positions"), lambda p: F.coalesce(money(p["marketValue"]), F.lit(0).cast(MONEY)))
    held = snapshots.filter("applicable").select(
        "account_id",
        "date",
        F.to_date("date").alias("day"),
        F.coalesce(F.aggregate(values, zero, lambda total, v: (total + v).cast("decimal(28,2)")), zero).alias("market_value"),
    )
    deposit = F.when(F.col("type").isin(*DEPOSIT_TYPES), F.col("amount"))
    moved = transactions.filter("date is not null").select(
        "account_id", F.col("date").alias("day"), F.col("amount").alias("amount"), deposit.alias("deposit")
    )
    # Days of snapshots take part, so that each finds its own totals.
    missing = F.lit(None).cast(MONEY)
    days = moved.unionByName(held.select("account_id", "day", missing.alias("amount"), missing.alias("deposit")))
    daily = days.groupBy("account_id", "day").agg(*(F.coalesce(F.sum(c), zero).alias(c) for c in ("amount", "deposit")))
    account = Window.partitionBy("account_id")
    so_far = account.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select(
        "account_id",
        "day",
        (F.sum("amount").over(account) - F.sum("amount").over(so_far)).alias("later"),
        F.sum("deposit").over(so_far).alias("deposits"),
    ).join(accounts.select("account_id", "balance"), "account_id")
    cash = F.col("balance") - F.col("later")
    return held.join(totals, ["account_id", "day"]).select(
        "account_id",
        "date",
        cash.cast(MONEY).alias("cash"),
        F.col("market_value").cast(MONEY).alias("market_value"),
        (cash + F.col("market_value")).cast(MONEY).alias("account_value"),
        F.col("deposits").cast(MONEY).alias("deposits"),
    )
