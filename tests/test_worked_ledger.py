"""A small ledger with answers worked out by hand: fee allocation, monthly
income, lifetime P/L, days in trade, trading days, market days, trader
status and the unassigned total."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeledger.operators import calendar as cal
from tradeledger.operators import journal as jr
from tradeledger.operators import orders as ords
from tradeledger.operators import positions as pos
from tradeledger.operators import reports as rep
from tradeledger.operators import transactions as txn
from tradeledger.schemas import HOLIDAY_RULES, ORDER_PAYLOAD
from tradeledger.sources import account_map, attach_account, read_transaction_records, resolve_accounts

from builders import (
    accounts_frame, cash, fee, instrument, item, linked_frame, record, snapshot_frame, txn_frame,
)

AS_OF = dt.date(2024, 2, 29)

# US federal holiday rules: fixed dates, then nth weekday (Monday 0, -1 last).
HOLIDAY_RULE_ROWS = [
    (1, "New Year's Day", 1, 1, None, None, None),
    (2, "Juneteenth", 6, 19, None, None, 2021),
    (3, "Independence Day", 7, 4, None, None, None),
    (4, "Veterans Day", 11, 11, None, None, None),
    (5, "Christmas Day", 12, 25, None, None, None),
    (6, "Martin Luther King Jr. Day", 1, None, 0, 3, None),
    (7, "Washington's Birthday", 2, None, 0, 3, None),
    (8, "Memorial Day", 5, None, 0, -1, None),
    (9, "Labor Day", 9, None, 0, 1, None),
    (10, "Columbus Day", 10, None, 0, 2, None),
    (11, "Thanksgiving Day", 11, None, 3, 4, None),
]


def put(symbol_strike):
    return instrument("OPTION", f"XYZ   240315P{symbol_strike:08d}", put_call="PUT",
                      strike=symbol_strike / 1000, underlying="XYZ", expiration="2024-03-15T00:00:00+0000")


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        record("a.json", 0, 101, "2024-01-10T15:00:00+0000", "TRADE", [
            item(put(95000), amount=-2, price=1.5, cost=300),
            item(put(90000), amount=1, price=0.5, cost=-50),
            fee(1.95, "COMMISSION"),
            fee(0.06, "OPT_REG_FEE"),
        ], position_id=9001, order_id=1),
        record("a.json", 1, 102, "2024-01-19T15:00:00+0000", "TRADE", [
            item(put(95000), amount=1, price=0.4, cost=-40),
            fee(0.65, "COMMISSION"),
        ], position_id=9001, order_id=2),
        record("a.json", 2, 103, "2024-01-31T15:00:00+0000", "DIVIDEND_OR_INTEREST", [cash(25)],
               description="QUALIFIED DIVIDEND~XYZ"),
        record("a.json", 3, 104, "2024-02-15T15:00:00+0000", "DIVIDEND_OR_INTEREST", [cash(1.10)],
               description="BANK INT 011624"),
        record("a.json", 4, 105, "2024-02-16T15:00:00+0000", "TRADE", [
            item(instrument("OPTION", "SPXW  240216C05000000", put_call="CALL", strike=5000,
                            underlying="SPXW", expiration="2024-02-16T00:00:00+0000"),
                 amount=-1, price=5, cost=500),
        ], position_id=9002, order_id=3),
    ]
    raw = txn_frame(spark, rows)
    accounts = accounts_frame(spark, [(1, 1, 10000001, "Trading", "TAXABLE")])
    amap = account_map(resolve_accounts(linked_frame(spark, ["10000001"]), accounts))
    records = attach_account(read_transaction_records(raw)[0], "file_account_number", amap)
    winners = txn.winning_records(records)
    securities = spark.createDataFrame([], "symbol string, description string, exchange string, asset_type string")
    headers = txn.transaction_headers(winners)
    items = txn.transaction_items(txn.with_income_symbols(winners, securities))
    orders = ords.order_headers(
        ords.order_pulls(spark.createDataFrame([], ORDER_PAYLOAD), amap)
    )
    view = rep.transaction_view(accounts, headers, items, orders)
    snaps = pos.resolved_snapshots(
        snapshot_frame(spark, [(dt.datetime(2024, 2, 28, 21, tzinfo=dt.timezone.utc), "10000001", [
            {**_holding("PUT", -30)}, {**_holding("PUT", 5)},
        ])]),
        amap,
    )
    positions, _ = pos.refresh_positions(snaps)
    rules = spark.createDataFrame(HOLIDAY_RULE_ROWS, HOLIDAY_RULES)
    calendar = cal.build_calendar(spark, AS_OF, holidays=cal.us_holidays(rules))
    legs = rep.trade_legs(accounts, headers, items)
    return dict(items=items, view=view, positions=positions, calendar=calendar, legs=legs, headers=headers)


def _holding(put_call, mv):
    from builders import holding

    return holding(put_call, "XYZ   240315P00095000", "XYZ", mv, short=1, long=0)


def test_items_and_allocation(ledger):
    assert ledger["items"].count() == 9
    rows = {
        (r.transaction_id, r.quantity): (r.commission, r.fees)
        for r in ledger["view"].collect()
    }
    assert len(ledger["view"].collect()) == 6
    assert rows[(101, Decimal("2.00"))] == (Decimal("-1.300000"), Decimal("-0.040000"))
    assert rows[(101, Decimal("1.00"))] == (Decimal("-0.650000"), Decimal("-0.020000"))
    assert rows[(102, Decimal("1.00"))] == (Decimal("-0.650000"), Decimal("0.000000"))


def test_monthly_income(ledger):
    got = [tuple(r) for r in rep.monthly_income(ledger["view"], ledger["calendar"]).collect()]
    assert got == [(2024, "Jan", "237.66", 1), (2024, "Feb", "1.10", 0)]
    net = rep.monthly_income(ledger["view"], ledger["calendar"], net_of_fees=True).collect()
    assert net[0].income == "232.34"


def test_lifetime_pnl(ledger):
    got = {r.underlying: r.pnl for r in rep.lifetime_pnl(ledger["view"], ledger["positions"]).collect()}
    assert got == {"XYZ": Decimal("420.00"), "SPXW": Decimal("500.00"), "": Decimal("1.10")}
    fixed = {r.underlying: r.pnl for r in rep.lifetime_pnl(ledger["view"], ledger["positions"], corrected=True).collect()}
    assert fixed["XYZ"] == Decimal("210.00")


def test_days_and_trading_days(ledger):
    got = rep.days_in_trade(ledger["legs"]).collect()
    assert [(r.year, r.account, r.transactions, r.avg_days) for r in got] == [(2024, "Trading", 3, 9.0)]
    days = rep.trading_days_by_year(ledger["legs"]).collect()
    assert [(r.year, r.trading_days) for r in days] == [(2024, 3)]


def test_market_days(ledger):
    got = rep.market_days(ledger["calendar"], AS_OF).filter(F.col("year") == 2024).collect()
    assert [(r.days_total, r.days_completed) for r in got] == [(251, 41)]


def test_trader_status(ledger):
    (r,) = rep.trader_status(ledger["legs"], ledger["calendar"], AS_OF).collect()
    assert r.market_days_left == 210
    assert r.days_with_trade == 3
    assert r.trading_ratio_ytd == "7.3%"
    assert r.trading_ratio == "1.2%"
    assert r.transactions == 4
    assert r.avg_daily_transactions == Decimal("0.10")
    assert r.last_trade == dt.date(2024, 2, 16)
    assert r.target_trading_ratio == "75%"
    assert r.target_trading_days == 189
    assert r.days_allowed_with_no_trade == 24


def test_unassigned_total(ledger):
    assigned = ledger["headers"].select("account_id", "transaction_id", "trade_id")
    rows = jr.unassigned_rows(ledger["view"].withColumn("account_id", F.col("account_id")), assigned, 1)
    (t,) = jr.unassigned_total(rows).collect()
    assert t.total == Decimal("736.10")
    assert t.row_count == 6
