"""Jobs: each takes a session and a folder of landed tables and returns a DataFrame.

These are the entry points a scheduler runs. Every job reads the whole input
tables of the folder (one ``<name>.parquet`` per table) and builds what it
needs from them with the operators; jobs that persist ledger tables write them
into a fresh workspace below the session's ``spark.checkpoint.dir`` and return
the stored result read back. Parameters default to the ledger's reporting
settings and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators import calendar as cal
from tradeledger.operators import income_history as hist
from tradeledger.operators import integrity as integ
from tradeledger.operators import journal as jr
from tradeledger.operators import options as opt
from tradeledger.operators import orders as ords
from tradeledger.operators import positions as pos
from tradeledger.operators import reports as rep
from tradeledger.operators import results as res
from tradeledger.operators import securities as sec
from tradeledger.operators import traded_strategies as strat
from tradeledger.operators import transactions as txn
from tradeledger.plans.ledger import (
    DEFAULT_AS_OF,
    DEFAULT_CUTOFF,
    LedgerSources,
    load_transactions as load_transactions_into,
    publish_market_calendar as publish_calendar_into,
    refresh_orders_into,
    refresh_positions_into,
)
from tradeledger.session import cut_lineage, new_workspace
from tradeledger.sources.ledger_store import append_report, ledger_path
from tradeledger.sources import (
    read_instruments as read_instruments_op,
    read_ledger_table,
    read_position_snapshots as read_position_snapshots_op,
    read_transaction_files as read_transaction_files_op,
    select_orders as select_orders_op,
    select_transactions as select_transactions_op,
    write_ledger_table as write_ledger_table_op,
)

FILES_PER_DAY = 4
REQUEST_AS_OF = dt.datetime(2024, 6, 28, 16, 0, 0)


def _sources(spark: SparkSession, tables_dir: str) -> LedgerSources:
    return LedgerSources(spark, tables_dir)


# ------------------------------------------------------------------ calendar


def us_holidays(spark: SparkSession, tables_dir: str, start=cal.DEFAULT_START, end=cal.DEFAULT_END) -> DataFrame:
    """US federal holidays and observed days from the holiday rules."""
    return _sources(spark, tables_dir).holidays(start, end)


def build_calendar(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, start=cal.DEFAULT_START, end=cal.DEFAULT_END
) -> DataFrame:
    """The date dimension with holidays and market-open flags."""
    return _sources(spark, tables_dir).calendar(as_of, start, end)


def publish_market_calendar(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the calendar table and return it read back."""
    root = new_workspace(spark, "calendar")
    return publish_calendar_into(_sources(spark, tables_dir), root, as_of)


def market_days(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per year: open market days in total and up to as_of."""
    src = _sources(spark, tables_dir)
    return rep.market_days(src.calendar(DEFAULT_AS_OF), as_of)


# ---------------------------------------------------------------- sources


def read_transaction_files(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Accepted records of landed transaction files; skipped ones are reported."""
    src = _sources(spark, tables_dir)
    append_report(src.read_rejects, "rejects", reports or new_workspace(spark, "files"))
    return read_transaction_files_op(src.table("txn_payloads"))


def resolve_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked account numbers matched to ledger accounts."""
    return _sources(spark, tables_dir).resolved_accounts


def select_transactions(
    spark: SparkSession,
    tables_dir: str,
    as_of=REQUEST_AS_OF,
    days: int = 7,
    start=None,
    end=None,
    accounts: Iterable[int] | None = None,
) -> DataFrame:
    """Trade and income records in a trade-date window."""
    src = _sources(spark, tables_dir)
    return select_transactions_op(src.records, as_of, days, start, end, accounts)


def select_orders(
    spark: SparkSession,
    tables_dir: str,
    as_of=REQUEST_AS_OF,
    days: int = 7,
    start=None,
    end=None,
    status: str | None = None,
    max_results: int | None = None,
    accounts: Iterable[str] | None = None,
) -> DataFrame:
    """Order pulls entered in a window, of all accounts or the given account numbers."""
    raw = _sources(spark, tables_dir).table("order_payloads")
    return select_orders_op(raw, as_of, days, start, end, status, max_results, accounts)


def read_position_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed account snapshot."""
    return read_position_snapshots_op(_sources(spark, tables_dir).table("position_payloads"))


def read_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first instrument of each lookup response."""
    return read_instruments_op(_sources(spark, tables_dir).table("instrument_payloads"))


def write_ledger_table(spark: SparkSession, tables_dir: str, name: str = "trades") -> DataFrame:
    """Cast journal entries to the trades schema with defaults, save and load back."""
    root = new_workspace(spark, "ledger")
    return write_ledger_table_op(_sources(spark, tables_dir).table("journal_trades"), name, root)


# ----------------------------------------------------------- transactions


def new_transactions(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Incoming records (landed at or after cutoff) whose key is not stored."""
    records = _sources(spark, tables_dir).records
    at = F.lit(cutoff)
    stored = records.filter(F.col("landed_at") < at).select("account_id", "activityId")
    incoming = records.filter(F.col("landed_at") >= at)
    return txn.new_transactions(incoming, stored).select("account_id", "activityId", "source_file", "record_no")


def transaction_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger transaction rows, one per account and transaction id."""
    return _sources(spark, tables_dir).headers


def transaction_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ledger item rows of the winning records."""
    return _sources(spark, tables_dir).items


def _items_of(spark: SparkSession, tables_dir: str, loader: str, with_symbols: bool = False) -> DataFrame:
    src = _sources(spark, tables_dir)
    records = txn.with_income_symbols(src.winners, src.securities) if with_symbols else src.winners
    return txn.transaction_items(records, only=[loader])


def income_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INTEREST and DIVIDEND rows of dividend or interest transactions."""
    return _items_of(spark, tables_dir, "income", with_symbols=True)


def fee_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FEE rows of trade transactions."""
    return _items_of(spark, tables_dir, "fee")


def option_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option legs."""
    return _items_of(spark, tables_dir, "option")


def future_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Future legs."""
    return _items_of(spark, tables_dir, "future")


def equity_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equity and fund legs."""
    return _items_of(spark, tables_dir, "equity")


def fixed_income_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bond legs."""
    return _items_of(spark, tables_dir, "fixed_income")


def resolve_income_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol of every income item."""
    src = _sources(spark, tables_dir)
    return txn.resolve_income_symbols(src.winners, src.securities)


def fee_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: quantity, commission and other fees."""
    # Totals do not depend on income symbols, so items are built without them.
    return txn.fee_totals(txn.transaction_items(_sources(spark, tables_dir).winners))


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch load of all transaction files into a new ledger; the stored
    transactions table."""
    root = new_workspace(spark, "ledger")
    return load_transactions_into(_sources(spark, tables_dir), root)["transactions"]


def load_summary(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Counts for the run loading everything at or after cutoff onto a ledger
    holding everything before it."""
    src = _sources(spark, tables_dir)
    incoming = F.col("landed_at") >= F.lit(cutoff)
    landed = src.table("txn_payloads").filter(incoming).select("source_file").distinct()
    per_key = src.records.groupBy("account_id", "activityId").agg(
        F.count_if(incoming).alias("records"), F.bool_or(~incoming).alias("stored")
    )
    read = src.records.filter(incoming).select("source_file").distinct()
    changes = ords.classify_order_changes(*ords.split_at(src.order_pulls, cutoff))
    snaps = src.snapshots.filter((F.col("snapshot_at") >= F.lit(cutoff)) & F.col("applicable"))

    def change(kind: str) -> Column:
        return F.count_if(F.col("change") == kind)

    is_new = ~F.col("stored") & (F.col("records") > 0)
    counts = [
        landed.agg(F.count(F.lit(1)).alias("files")),
        read.agg(F.count(F.lit(1)).alias("files_read")),
        per_key.agg(F.count_if(is_new).alias("new_transactions"), F.coalesce(F.sum("records"), F.lit(0)).alias("records")),
        changes.agg(*(change(kind).alias(f"{kind}_orders") for kind in ("new", "updated", "skipped"))),
        snaps.agg(F.coalesce(F.sum("holdings"), F.lit(0)).cast("bigint").alias("positions")),
    ]
    # One row each, with columns of its own.
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return merged.agg(*(F.max(c).alias(c) for c in merged.columns)).select(
        "files_read",
        (F.col("files") - F.col("files_read")).alias("files_skipped"),
        "new_transactions",
        (F.col("records") - F.col("new_transactions")).alias("skipped_transactions"),
        "new_orders",
        "updated_orders",
        "skipped_orders",
        "positions",
    )


# ------------------------------------------------------------------ orders


def classify_order_changes(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Incoming orders marked new, updated or skipped against stored ones."""
    stored, incoming = ords.split_at(_sources(spark, tables_dir).order_pulls, cutoff)
    return ords.classify_order_changes(stored, incoming)


def order_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ledger order header of every pull."""
    return ords.order_headers(_sources(spark, tables_dir).order_pulls).drop("leg_count")


def order_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of every pull, strike read from the first six of the symbol's eight strike digits."""
    return ords.order_legs(_sources(spark, tables_dir).order_pulls)


def order_legs_exact_strike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of every pull, strike read from all eight digits."""
    return ords.order_legs(_sources(spark, tables_dir).order_pulls, exact_strike=True)


def upsert_orders(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Apply incoming orders to the stored ones; write both tables."""
    src = _sources(spark, tables_dir)
    stored_pulls = src.order_pulls.filter(F.col("pulled_at") < F.lit(cutoff))
    incoming = src.order_pulls.filter(F.col("pulled_at") >= F.lit(cutoff))
    stored_latest = ords.latest_pulls(stored_pulls)
    headers, legs, _ = ords.upsert_orders(
        ords.order_headers(stored_latest), ords.order_legs(stored_latest), incoming
    )
    root = new_workspace(spark, "orders")
    headers = headers.transform(cut_lineage)
    write_ledger_table_op(headers, "broker_orders", root)
    write_ledger_table_op(legs, "order_items", root)
    return ords.order_summary(headers)


def refresh_orders(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily refresh of all order pulls into the order and leg tables, with counts per day."""
    root = root or new_workspace(spark, "orders")
    out = refresh_orders_into(_sources(spark, tables_dir), root)
    return ords.order_summary(ords.order_headers(out["chosen"]))


# --------------------------------------------------------------- positions


def position_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ledger row per holding of every snapshot."""
    return _sources(spark, tables_dir).position_rows


def apply_position_snapshots(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """History before cutoff plus the snapshots after it, newest flagged."""
    before, after = pos.split_snapshots(_sources(spark, tables_dir).snapshots, cutoff)
    history, _ = pos.refresh_positions(before)
    return pos.apply_position_snapshots(history, after)


def refresh_positions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all snapshots into the positions table; ignored ones are reported."""
    root = root or new_workspace(spark, "positions")
    return refresh_positions_into(_sources(spark, tables_dir), root)["positions"]


def security_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct instruments to look up."""
    return _sources(spark, tables_dir).lookup_keys


def upsert_securities(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Securities table from all instrument lookups; each lookup is reported as created or exists."""
    securities, outcomes = sec.upsert_securities(None, _sources(spark, tables_dir).instruments)
    append_report(outcomes, "security_outcomes", reports or new_workspace(spark, "securities"))
    return securities


def refresh_securities(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Securities from the needed lookups; writes the securities table and the keys without a response."""
    src = _sources(spark, tables_dir)
    root = root or new_workspace(spark, "ledger")
    append_report(src.missing_securities, "missing_securities", root)
    return write_ledger_table_op(src.securities, "securities", root)


# ----------------------------------------------------------------- reports


def _view(src: LedgerSources, order_dates: bool = False) -> DataFrame:
    src.store_winners()
    orders = src.orders if order_dates else None
    return rep.transaction_view(src.table("ledger_accounts"), src.headers, src.items, orders)


def transaction_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fee-allocating ledger view."""
    return _view(_sources(spark, tables_dir), order_dates=True)


def monthly_income(spark: SparkSession, tables_dir: str, excluded: Sequence[str] = rep.DEFAULT_EXCLUDED) -> DataFrame:
    """Monthly income: premium, dividends and interest minus allocated fees as stored."""
    src = _sources(spark, tables_dir)
    return rep.monthly_income(_view(src), src.calendar(), excluded)


def monthly_income_net_of_fees(
    spark: SparkSession, tables_dir: str, excluded: Sequence[str] = rep.DEFAULT_EXCLUDED
) -> DataFrame:
    """Monthly income subtracting absolute commissions and fees."""
    src = _sources(spark, tables_dir)
    return rep.monthly_income(_view(src), src.calendar(), excluded, net_of_fees=True)


def income_restatements(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Figures of the monthly income report added or changed by each month's loads.

    Stores the loads' income parts and, for every load month that changed the
    report, the updated report in a folder of its own.
    """
    src = _sources(spark, tables_dir)
    root = root or new_workspace(spark, "income")
    parts = hist.income_parts(_view(src), hist.load_months(src.winners), src.calendar())
    parts.repartition("load_month", F.pmod(F.xxhash64("position_id"), F.lit(FILES_PER_DAY))).write.partitionBy("load_month").parquet(f"{root}/income_parts")
    stored = spark.read.schema(parts.schema).parquet(f"{root}/income_parts")
    restated = hist.income_restatements(stored).transform(cut_lineage)
    hist.updated_reports(restated).repartition("load_month").write.partitionBy("load_month").parquet(f"{root}/monthly_income")
    return restated


def _stored_ledger(spark: SparkSession, tables_dir: str, positions: bool = False, calendar: bool = True) -> dict:
    src = _sources(spark, tables_dir)
    root = new_workspace(spark, "ledger")
    if positions:
        src.store_snapshots()
    loaded = load_transactions_into(src, root)
    orders = refresh_orders_into(src, root)["broker_orders"]
    out = {
        "root": root,
        "transactions": loaded["transactions"],
        "transaction_items": loaded["transaction_items"],
        "broker_orders": orders,
        "accounts": src.table("ledger_accounts"),
    }
    if calendar:
        out["calendar"] = publish_calendar_into(src, root)
    if positions:
        out["positions"] = refresh_positions_into(src, root)["positions"]
    out["view"] = rep.transaction_view(
        out["accounts"], out["transactions"], out["transaction_items"], out["broker_orders"]
    )
    return out


def monthly_income_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income from a ledger loaded from the landed files."""
    ledger = _stored_ledger(spark, tables_dir)
    return rep.monthly_income(ledger["view"], ledger["calendar"])


def lifetime_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime P/L per account and underlying, each cash total joined to every matching holding."""
    src = _sources(spark, tables_dir)
    return rep.lifetime_pnl(_view(src), src.positions)


def lifetime_pnl_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime P/L counting each cash total once, funds as equity."""
    src = _sources(spark, tables_dir)
    return rep.lifetime_pnl(_view(src), src.positions, corrected=True)


def lifetime_pnl_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime P/L from a ledger loaded from the landed files."""
    ledger = _stored_ledger(spark, tables_dir, positions=True, calendar=False)
    return rep.lifetime_pnl(ledger["view"], ledger["positions"])


# Trade legs come only from these loaders; they need no income symbols, so
# the security lookups are not computed for leg reports.
LEG_LOADERS = ("option", "future", "equity", "fixed_income")


def _legs(src: LedgerSources) -> DataFrame:
    legs = txn.transaction_items(src.winners, only=LEG_LOADERS)
    return rep.trade_legs(src.table("ledger_accounts"), src.headers, legs)


def days_in_trade(spark: SparkSession, tables_dir: str, years: Iterable[int] = (2023, 2024)) -> DataFrame:
    """Legs in multi-leg positions and mean days in trade per year and account."""
    return rep.days_in_trade(_legs(_sources(spark, tables_dir)), years)


def trading_days_by_year(
    spark: SparkSession,
    tables_dir: str,
    years: Iterable[int] = (2023, 2024),
    account_ids: Iterable[int] = (1, 2, 3),
) -> DataFrame:
    """Distinct trading dates per year across chosen accounts."""
    return rep.trading_days_by_year(_legs(_sources(spark, tables_dir)), years, account_ids)


def trader_status(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, target="0.75", account_type: str = "TAXABLE"
) -> DataFrame:
    """Progress towards trader tax status per taxable account."""
    src = _sources(spark, tables_dir)
    return rep.trader_status(_legs(src), src.calendar(as_of), as_of, target, account_type)


def trader_status_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trader status from a ledger loaded from the landed files."""
    src = _sources(spark, tables_dir)
    root = new_workspace(spark, "ledger")
    loaded = load_transactions_into(src, root)
    calendar = publish_calendar_into(src, root)
    legs = rep.trade_legs(src.table("ledger_accounts"), loaded["transactions"], loaded["transaction_items"])
    return rep.trader_status(legs, calendar, DEFAULT_AS_OF)


# ----------------------------------------------------------------- journal


def add_trades(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Number unnumbered journal entries in one batch; rejected ones are reported."""
    existing, incoming = jr.split_journal(_sources(spark, tables_dir).table("journal_trades"))
    trades, rejected = jr.add_trades(existing, incoming)
    append_report(rejected, "rejected_trades", reports or new_workspace(spark, "journal"))
    return trades.select(*jr.TRADE_SUMMARY)


def journal_add_trades(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Number unnumbered journal entries in daily batches; write the trades table and the rejected entries."""
    existing, incoming = jr.split_journal(_sources(spark, tables_dir).table("journal_trades"))
    trades, rejected = jr.add_trades_by_day(existing, incoming)
    root = root or new_workspace(spark, "journal")
    append_report(rejected, "rejected_trades", root)
    # One write with a folder per batch day: each day's appended entries. A day
    # is spread over a few tasks by trade, so it gives a few files.
    spread = F.pmod(F.xxhash64("trade_id"), F.lit(FILES_PER_DAY))
    trades.repartition("batch_day", spread).write.partitionBy("batch_day").parquet(f"{root}/trades")
    stored = spark.read.parquet(f"{root}/trades")
    return stored.select(*jr.TRADE_SUMMARY)


def assign_transactions(spark: SparkSession, tables_dir: str, reports: str | None = None) -> DataFrame:
    """Apply all assignments as one batch; rejected ones are reported."""
    src = _sources(spark, tables_dir)
    updated, rejected = jr.assign_transactions(src.headers, src.table("trade_assignments"), src.table("journal_trades"))
    append_report(rejected, "rejected_assignments", reports or new_workspace(spark, "journal"))
    return updated.select("account_id", "transaction_id", "trade_id")


def _assigned(src: LedgerSources) -> tuple[DataFrame, DataFrame]:
    return jr.assign_transactions(
        src.headers, src.table("trade_assignments"), src.table("journal_trades"), batch="assigned_at"
    )


def journal_assign_transactions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply assignment batches in time order; write the transactions table and the rejected assignments."""
    updated, rejected = _assigned(_sources(spark, tables_dir))
    root = root or new_workspace(spark, "journal")
    append_report(rejected, "rejected_assignments", root)
    return write_ledger_table_op(updated, "transactions", root).select("account_id", "transaction_id", "trade_id")


def journal_trade_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result of every journal trade from its assigned transactions."""
    src = _sources(spark, tables_dir)
    return res.journal_trade_results(src.table("journal_trades"), _assigned(src)[0])


def strategy_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed trades, winners and total result of every strategy."""
    strategies = _sources(spark, tables_dir).table("journal_strategies")
    return res.strategy_scorecard(journal_trade_results(spark, tables_dir), strategies)


def realized_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain of every closed quantity, first in first out."""
    src = _sources(spark, tables_dir)
    return res.realized_gains(src.headers, txn.transaction_items(src.winners, only=LEG_LOADERS))


def account_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash, holdings and deposits of each account at every position snapshot."""
    src = _sources(spark, tables_dir)
    return res.account_value_history(src.table("ledger_accounts"), src.headers, src.snapshots)


def traded_strategies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option strategy, maximum profit and maximum loss of every opening order."""
    src = _sources(spark, tables_dir)
    return strat.traded_strategies(src.headers, txn.transaction_items(src.winners, only=["option"]))


def journal_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal trade, or need of a new entry, for each position's unassigned transactions."""
    src = _sources(spark, tables_dir)
    return jr.journal_suggestions(_assigned(src)[0], txn.transaction_items(src.winners, only=LEG_LOADERS))


def reconcile_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose traded quantity differs from the broker's latest holdings."""
    src = _sources(spark, tables_dir)
    legs = txn.transaction_items(src.winners, only=LEG_LOADERS)
    return res.reconcile_positions(src.headers, legs, src.positions, src.snapshots)


def _unassigned(src: LedgerSources, account_id: int, search: str | None) -> DataFrame:
    return jr.unassigned_rows(_view(src), _assigned(src)[0], account_id, search)


def unassigned_transactions(
    spark: SparkSession,
    tables_dir: str,
    account_id: int = 1,
    search: str | None = "put",
    offset: int = 20,
    limit: int | None = 50,
    order_by: str = "transaction_id",
    descending: bool = True,
) -> DataFrame:
    """One page of an account's unassigned ledger rows, sorted by a column of choice."""
    src = _sources(spark, tables_dir)
    return jr.unassigned_page(_unassigned(src, account_id, search), offset, limit, order_by, descending)


def unassigned_transactions_display(
    spark: SparkSession, tables_dir: str, account_id: int = 1, search: str | None = None, offset: int = 20, limit: int | None = 50
) -> DataFrame:
    """One display-formatted page of an account's unassigned ledger rows."""
    src = _sources(spark, tables_dir)
    return jr.display_unassigned(jr.unassigned_page(_unassigned(src, account_id, search), offset, limit))


def unassigned_total(spark: SparkSession, tables_dir: str, account_id: int = 1, search: str | None = None) -> DataFrame:
    """Total and count of an account's unassigned rows."""
    return jr.unassigned_total(_unassigned(_sources(spark, tables_dir), account_id, search))


def list_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger accounts to choose from."""
    return jr.list_accounts(_sources(spark, tables_dir).table("ledger_accounts"))


def open_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal trades still open."""
    return jr.open_trades(_sources(spark, tables_dir).table("journal_trades"))


# --------------------------------------------------------------- integrity


def _caller_tables(src: LedgerSources) -> dict[str, DataFrame]:
    return {
        "brokers": src.table("brokerages"),
        "users": src.table("holders"),
        "accounts": src.table("ledger_accounts"),
        "trades": src.table("journal_trades"),
    }


_CALLER_KEYS = {"brokers": ("broker_id",), "users": ("user_id",), "accounts": ("account_id",), "trades": ("trade_id",)}
_CALLER_REQUIRED = {
    "trades": ("strategy_id", "user_id", "account_id", "open_date", "close_date", "type", "status", "amount", "description"),
    "accounts": ("user_id", "broker_id", "name", "type", "balance"),
}
_CALLER_PARENTS = (
    ("accounts", ("user_id",), "users", ("user_id",), "restrict"),
    ("accounts", ("broker_id",), "brokers", ("broker_id",), "restrict"),
    ("trades", ("account_id",), "accounts", ("account_id",), "cascade"),
    ("trades", ("user_id",), "users", ("user_id",), "cascade"),
)
_INPUT_NAMES = {"brokers": "brokerages", "users": "holders", "accounts": "ledger_accounts", "trades": "journal_trades"}


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken key, required-column and parent rules of the caller-filled tables."""
    src = _sources(spark, tables_dir)
    found = integ.constraint_violations(
        _caller_tables(src), _CALLER_KEYS, _CALLER_REQUIRED, _CALLER_PARENTS
    )
    name = F.col("table_name")
    for ours, theirs in _INPUT_NAMES.items():
        name = F.when(F.col("table_name") == ours, F.lit(theirs)).otherwise(name)
    return found.withColumn("table_name", name)


def ledger_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule of the ledger schema over a fully loaded ledger."""
    ledger = _stored_ledger(spark, tables_dir, positions=True)
    src = _sources(spark, tables_dir)
    root = ledger["root"]
    tables = {
        **_caller_tables(src),
        "transactions": ledger["transactions"],
        "transaction_items": ledger["transaction_items"],
        "broker_orders": ledger["broker_orders"],
        "order_items": read_ledger_table(spark, "order_items", root),
        "positions": ledger["positions"],
        "calendar": ledger["calendar"],
        "securities": read_ledger_table(spark, "securities", root),
    }
    return integ.constraint_violations(tables)


def cascade_delete(spark: SparkSession, tables_dir: str, types: Sequence[str] = ("JOURNAL", "ACH_DISBURSEMENT")) -> DataFrame:
    """Delete transactions of the given types with their items; write the next tables."""
    src = _sources(spark, tables_dir)
    src.store_winners()
    headers = src.headers.transform(cut_lineage)
    items = src.items.transform(cut_lineage)
    keys = headers.filter(F.col("type").isin(*types)).select("account_id", "transaction_id")
    next_tables, summary, _ = integ.cascade_delete(
        {"transactions": headers, "transaction_items": items}, "transactions", keys
    )
    root = new_workspace(spark, "ledger")
    for name, df in next_tables.items():
        write_ledger_table_op(df, name, root)
    return summary


def delete_accounts_cascade(spark: SparkSession, tables_dir: str, modulus: int = 50, remainder: int = 7) -> DataFrame:
    """Delete accounts (ids with id % modulus == remainder) and their dependants
    unless they have orders; write the next tables."""
    src = _sources(spark, tables_dir)
    src.store_winners()
    accounts = src.table("ledger_accounts")
    requested = accounts.filter(F.col("account_id") % modulus == remainder).select("account_id")
    orders = src.orders.select("account_id").distinct()
    next_tables, outcome = integ.delete_accounts_cascade(
        accounts,
        src.table("journal_trades"),
        src.headers,
        src.items,
        src.positions,
        orders,
        requested,
    )
    outcome = outcome.transform(cut_lineage)
    root = new_workspace(spark, "ledger")
    for name, df in next_tables.items():
        if name == "trades":
            # The journal keeps its own columns, and NULL numbers of entries still to be numbered.
            df.write.parquet(ledger_path(root, name))
        else:
            write_ledger_table_op(df, name, root)
    return outcome


# ----------------------------------------------------------------- options


def _strategies(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    src = _sources(spark, tables_dir)
    return src.table("strategy_legs").dropDuplicates(["strategy_key", "leg_no"]), src.table("option_strategies")


def leg_payoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long payoff of each leg at every grid price."""
    return opt.leg_payoffs(*_strategies(spark, tables_dir))


def payoff_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strategy payoff at expiry over its grid."""
    return opt.payoff_curves(*_strategies(spark, tables_dir))


def vertical_spread_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bear call and bull put spread metrics."""
    return opt.vertical_spread_metrics(*_strategies(spark, tables_dir)).drop("_scale")


def iron_condor_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iron condor metrics."""
    return opt.iron_condor_metrics(*_strategies(spark, tables_dir))


def iron_butterfly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iron butterfly metrics."""
    return opt.iron_butterfly_metrics(*_strategies(spark, tables_dir))


def black_scholes_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Black-Scholes value of every leg."""
    return opt.black_scholes_prices(*_strategies(spark, tables_dir))


def option_quote_greeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implied volatility and greeks of every leg from its quoted premium."""
    return opt.option_quote_greeks(*_strategies(spark, tables_dir))


def t0_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's model P/L of every strategy over its grid."""
    return opt.t0_lines(*_strategies(spark, tables_dir))


def strategy_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk summary of every strategy."""
    return opt.strategy_risk_report(*_strategies(spark, tables_dir))


def strategy_payoff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payoff diagram points of every strategy."""
    return opt.strategy_payoff_report(*_strategies(spark, tables_dir))
