"""The ledger view and the reports over it.

``transaction_view`` allocates each transaction's commission and fees to its
legs by quantity. The reports (monthly income, lifetime profit and loss, days
in trade, trading days, market days and trader status) are aggregates over the
view or over trade legs, written so every large input is aggregated before it
is joined and every small dimension is broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import ALLOCATION, MONEY, comma_amount, percent_text
from tradeledger.operators.common import spread_null_key

VIEW_ACTIONS = ("BUY", "SELL", "INTEREST", "DIVIDEND")
LEG_ACTIONS = ("BUY", "SELL")
DEFAULT_EXCLUDED = ("SPX", "SPXW", "VIX")
INCOME_ASSET_TYPES = ("CURRENCY", "CALL", "PUT")

VIEW_COLUMNS = (
    "account_id",
    "date",
    "month",
    "year",
    "transaction_id",
    "position_id",
    "trade_id",
    "order_id",
    "order_date",
    "description",
    "quantity",
    "symbol",
    "underlying",
    "amount",
    "commission",
    "fees",
    "transaction",
    "asset_type",
    "expiration_date",
    "strike_price",
    "extended_amount",
)


def _allocate(total: Column, quantity: Column, total_quantity: Column) -> Column:
    """Minus ``total`` times the row's share of quantity; multiply first,
    divide last, six places half up; 0 when the total quantity is 0."""
    total = F.coalesce(total, F.lit(0))
    share = -(total.cast("decimal(28,2)") * quantity.cast("decimal(18,2)")) / total_quantity.cast(
        "decimal(28,2)"
    )
    return (
        F.when(total_quantity.isNull() | (total_quantity == 0), F.lit(0))
        .otherwise(F.round(share, 6))
        .cast(ALLOCATION)
    )


def _with_order_dates(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Headers with ``order_date``. They are joined before the items (several
    rows per transaction) meet them, so items are shuffled once."""
    order_dates = orders.select(
        F.col("account_id").alias("_o_account"),
        F.col("order_id").alias("_o_order"),
        F.col("close_time").alias("order_date"),
    )
    keyed = headers.withColumn("_order_key", spread_null_key(F.col("order_id"), F.col("transaction_id")))
    return keyed.join(
        order_dates,
        (keyed["account_id"] == order_dates["_o_account"])
        & (keyed["_order_key"] == order_dates["_o_order"])
        & keyed["order_id"].isNotNull(),
        "left",
    ).drop("_order_key", "_o_account", "_o_order")


def transaction_view(
    accounts: DataFrame, transactions: DataFrame, items: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """One row per BUY, SELL, INTEREST or DIVIDEND item with allocated fees.

    Fee totals are windowed over all items of a transaction before fee rows
    are dropped; the window and the header join share one hash partitioning
    on (account_id, transaction_id), so the items are shuffled once. Without
    ``orders`` order_date is NULL.
    """
    per_txn = Window.partitionBy("account_id", "transaction_id")
    desc = F.col("description")
    totals = items.withColumns(
        {
            "_q": F.sum("quantity").over(per_txn),
            "_c": F.sum(F.when(desc == "COMMISSION", F.col("amount"))).over(per_txn),
            "_o": F.sum(
                F.when((F.col("transaction") == "FEE") & (desc != "COMMISSION"), F.col("amount"))
            ).over(per_txn),
        }
    ).filter(F.col("transaction").isin(*VIEW_ACTIONS))
    headers = transactions.select(
        "account_id",
        "transaction_id",
        "date",
        "position_id",
        "trade_id",
        "order_id",
        F.col("description").alias("_header_description"),
    )
    dated = headers.withColumn("order_date", F.lit(None)) if orders is None else _with_order_dates(headers, orders)
    with_orders = totals.join(dated, ["account_id", "transaction_id"], "inner").join(
        accounts.select("account_id").distinct(), "account_id", "left_semi"
    )
    return with_orders.select(
        "account_id",
        "date",
        F.date_format("date", "MMM").alias("month"),
        F.year("date").alias("year"),
        "transaction_id",
        "position_id",
        "trade_id",
        "order_id",
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        F.coalesce(F.col("description"), F.col("_header_description")).alias("description"),
        "quantity",
        F.coalesce(F.col("symbol"), F.lit("")).alias("symbol"),
        F.coalesce(F.col("underlying"), F.lit("")).alias("underlying"),
        "amount",
        _allocate(F.col("_c"), F.col("quantity"), F.col("_q")).alias("commission"),
        _allocate(F.col("_o"), F.col("quantity"), F.col("_q")).alias("fees"),
        "transaction",
        "asset_type",
        "expiration_date",
        "strike_price",
        "extended_amount",
    )


def _calendar_dates(calendar: DataFrame) -> DataFrame:
    # The calendar has one row per day of a parameter-bounded span (36,890 rows
    # for 2000-2100), so broadcasting it is safe at any data size.
    return F.broadcast(calendar.select("date"))


def income_rows(view: DataFrame, calendar: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """Ledger view rows that count as income: premium, dividends and interest."""
    return view.join(_calendar_dates(calendar), "date", "left_semi").filter(
        F.col("asset_type").isin(*INCOME_ASSET_TYPES)
        & ~F.col("underlying").isin(*excluded)
        & ~F.col("symbol").startswith("/")
    )


def income_value(net_of_fees: bool = False) -> Column:
    """A row's income after its commission and fees, as they stand or as absolute values."""
    if net_of_fees:
        return F.col("extended_amount") - F.abs("commission") - F.abs("fees")
    return F.col("extended_amount") - F.col("commission") - F.col("fees")


def monthly_income(
    view: DataFrame,
    calendar: DataFrame,
    excluded: Sequence[str] = DEFAULT_EXCLUDED,
    net_of_fees: bool = False,
) -> DataFrame:
    """Per (year, month): income from premium, dividends and interest net of
    allocated fees, and the number of distinct positions traded.

    By default income is ``extended_amount - commission - fees`` as the columns
    stand; ``net_of_fees`` subtracts their absolute values instead.
    """
    rows = income_rows(view, calendar, excluded)
    return (
        rows.groupBy("year", F.month("date").alias("_month_no"), "month")
        .agg(F.sum(income_value(net_of_fees)).alias("_income"), F.count_distinct("position_id").alias("trades"))
        .orderBy("year", "_month_no")
        .select("year", "month", comma_amount("_income").alias("income"), "trades")
    )


def lifetime_pnl(view: DataFrame, positions: DataFrame, corrected: bool = False) -> DataFrame:
    """Traded cash plus the market value of the latest holdings, per account
    and underlying.

    By default each cash total is joined to every matching holding, so it
    repeats once per holding, and funds never match held equity. ``corrected`` sums holdings first
    and treats funds as equity.
    """
    if corrected:
        view = view.withColumn("asset_type", _fund_as_equity(F.col("asset_type")))
        positions = positions.withColumn("asset_type", _fund_as_equity(F.col("asset_type")))
    keys = ["account_id", "underlying", "asset_type"]
    cash = view.groupBy(*keys).agg(F.sum("extended_amount").alias("_cash"))
    holdings = positions.filter(F.col("latest") == "Y").select(*keys, "market_value")
    if corrected:
        holdings = holdings.groupBy(*keys).agg(F.sum("market_value").alias("market_value"))
    joined = cash.join(holdings, keys, "left")
    return joined.groupBy("account_id", "underlying").agg(
        (F.sum("_cash") + F.coalesce(F.sum("market_value"), F.lit(0))).cast(MONEY).alias("pnl")
    )


def _fund_as_equity(c: Column) -> Column:
    return F.when(c == "COLLECTIVE_INVESTMENT", F.lit("EQUITY")).otherwise(c)


def trade_legs(accounts: DataFrame, transactions: DataFrame, items: DataFrame) -> DataFrame:
    """BUY and SELL items of TRADE transactions in known accounts, with the
    header date and position and the account's name and type."""
    headers = transactions.filter(F.col("type") == "TRADE").select(
        "account_id", "transaction_id", "date", "position_id"
    )
    legs = items.filter(F.col("transaction").isin(*LEG_ACTIONS)).select(
        "account_id", "transaction_id", "ordinal", "symbol", "transaction"
    )
    names = accounts.select(
        "account_id", F.col("name").alias("account"), F.col("type").alias("account_type")
    )
    return legs.join(headers, ["account_id", "transaction_id"]).join(names, "account_id")


def _in_years(date: Column, years: Iterable[int]) -> Column:
    years = sorted(set(int(y) for y in years))
    # A date range reaches the Parquet scan as a pushed filter; year(date) IN
    # (...) alone would not.
    lo = F.lit(dt.date(years[0], 1, 1))
    hi = F.lit(dt.date(years[-1], 12, 31))
    return date.between(lo, hi) & F.year(date).isin(years)


def days_in_trade(legs: DataFrame, years: Iterable[int] = (2023, 2024)) -> DataFrame:
    """Per (year, account name): legs in multi-leg positions and the mean days
    from a position's first to its last leg."""
    per_position = (
        legs.filter(_in_years(F.col("date"), years))
        .groupBy(F.year("date").alias("year"), "position_id", "account")
        .agg(
            F.count(F.lit(1)).alias("_legs"),
            F.datediff(F.max("date"), F.min("date")).alias("_days"),
        )
        .filter(F.col("_legs") > 1)
    )
    return per_position.groupBy("year", "account").agg(
        F.sum("_legs").cast("bigint").alias("transactions"),
        F.avg("_days").cast("double").alias("avg_days"),
    )


def trading_days_by_year(
    legs: DataFrame, years: Iterable[int] = (2023, 2024), account_ids: Iterable[int] = (1, 2, 3)
) -> DataFrame:
    """Per year: distinct dates with a trade leg across the chosen accounts."""
    return (
        legs.filter(_in_years(F.col("date"), years) & F.col("account_id").isin(list(account_ids)))
        .groupBy(F.year("date").alias("year"))
        .agg(F.count_distinct("date").alias("trading_days"))
    )


def market_days(calendar: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per year with open days: days_total and days_completed up to as_of."""
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return (
        calendar.filter(F.col("is_market_open"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("days_total"),
            F.count_if(F.col("date") <= F.lit(as_of)).alias("days_completed"),
        )
    )


def trader_status(
    legs: DataFrame,
    calendar: DataFrame,
    as_of: dt.date | str,
    target: float | str | Decimal = "0.75",
    account_type: str = "TAXABLE",
) -> DataFrame:
    """Per account of ``account_type``: progress this year towards trading on
    ``target`` of market days."""
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    target_dec = Decimal(str(target))
    year = as_of.year
    days = F.broadcast(market_days(calendar, as_of).filter(F.col("year") == year))
    per_account = (
        legs.filter(
            (F.col("account_type") == account_type) & _in_years(F.col("date"), [year])
        )
        .groupBy("account_id", "account", F.year("date").alias("year"))
        .agg(
            F.count_distinct("date").alias("_d"),
            F.count_distinct(F.struct("date", "symbol", "transaction")).alias("_n"),
            F.max("date").alias("last_trade"),
        )
    )
    # Keyed by the legs' year (all in the year of as_of), so this is a keyed
    # broadcast join with the one-row market-day counts, not a cross join.
    j = per_account.join(days, "year", "left")
    done = F.coalesce(F.col("days_completed"), F.lit(0))
    total = F.coalesce(F.col("days_total"), F.lit(0))
    target_days = F.ceil(F.lit(target_dec) * total).cast("bigint")
    safe_done = F.when(done > 0, done)
    return j.select(
        F.col("year").cast("int").alias("year"),
        F.col("account_id").cast("bigint").alias("account_id"),
        "account",
        done.cast("bigint").alias("market_days_completed"),
        (total - done).cast("bigint").alias("market_days_left"),
        F.col("_d").cast("bigint").alias("days_with_trade"),
        F.when(done > 0, percent_text(F.col("_d"), safe_done)).alias("trading_ratio_ytd"),
        F.when(total > 0, percent_text(F.col("_d"), F.when(total > 0, total))).alias("trading_ratio"),
        F.col("_n").cast("bigint").alias("transactions"),
        F.round(F.try_divide(F.col("_n").cast("decimal(20,0)"), safe_done), 2)
        .cast(MONEY)
        .alias("avg_daily_transactions"),
        "last_trade",
        F.lit(f"{(target_dec * 100).normalize():f}%").alias("target_trading_ratio"),
        target_days.alias("target_trading_days"),
        ((total - done) - (target_days - F.col("_d"))).cast("bigint").alias("days_allowed_with_no_trade"),
    )
