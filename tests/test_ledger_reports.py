"""Account values, suggested journal trades, traded strategies and income restatements.

All trades, prices and amounts are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import accounts_frame, holding, linked_frame, snapshot_frame
from tradeledger.operators import income_history, journal, positions, reports, results, traded_strategies
from tradeledger.plans.ledger import LedgerSources
from tradeledger.session import cut_lineage
from tradeledger.sources import account_map, resolve_accounts

DAY = [dt.date(2024, 1, d) for d in range(1, 20)]
HEADER = "account_id long, transaction_id long, date date, type string, amount decimal(18,2), position_id long, trade_id long, order_id long"


def _headers(spark, rows):
    """rows: (transaction_id, day number, type, amount, position_id, trade_id, order_id), all of account 1."""
    return spark.createDataFrame([(1, t, DAY[d], kind, Decimal(a), *rest) for t, d, kind, a, *rest in rows], HEADER)


def test_account_values_at_every_snapshot(spark):
    accounts = accounts_frame(spark, [(1, 1, 10000001, "Trading", "TAXABLE"), (2, 1, 10000002, "New", "IRA")])
    accounts = accounts.withColumn("balance", F.lit(1000).cast("decimal(18,2)"))
    amap = account_map(resolve_accounts(linked_frame(spark, ["10000001", "10000002"]), accounts))

    def at(day, hour):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    held = [holding("PUT", "A", "A", -50), holding("CALL", "B", "B", 80), holding("CALL", "C", "C", None)]
    raw = snapshot_frame(
        spark,
        [(at(3, 9), "10000001", held), (at(3, 9), "10000001", held), (at(3, 17), "10000001", []), (at(9, 9), "10000001", None),
         (at(4, 9), "10000002", held)],
    )
    rows = [(1, 0, "WIRE_IN", 500), (2, 2, "TRADE", -30), (3, 2, "JOURNAL", 7), (4, 5, "ACH_DISBURSEMENT", -100), (5, 6, "TRADE", 10)]
    headers = _headers(spark, [(*r, None, None, None) for r in rows])
    found = results.account_value_history(accounts, headers, positions.resolved_snapshots(raw, amap)).collect()
    assert sorted((r.account_id, r.date.day, r.date.hour, *map(int, (r.cash, r.market_value, r.account_value, r.deposits))) for r in found) == [
        (1, 3, 9, 1090, 30, 1120, 507),  # 100 paid out and 10 earned later
        (1, 3, 17, 1090, 0, 1090, 507),
        (1, 9, 9, 1000, 0, 1000, 407),
        (2, 4, 9, 1000, 30, 1030, 0),
    ]


def test_unassigned_transactions_get_the_trade_of_their_position(spark):
    rows = [
        (1, 1, "TRADE", -10, 51, 900, None), (2, 3, "TRADE", 15, 51, None, None), (3, 4, "TRADE", 1, 51, None, None),  # one trade
        (4, 2, "TRADE", 5, 52, None, None),  # none yet, still open
        (5, 1, "TRADE", 1, 53, 900, None), (6, 1, "TRADE", 1, 53, 901, None), (7, 1, "TRADE", 1, 53, None, None),  # two trades
        (8, 1, "TRADE", 1, 54, 900, None), (9, 1, "TRADE", 1, None, None, None),  # nothing to suggest
    ]
    legs = [(1, "BUY", "Q", 2), (2, "SELL", "Q", 2), (4, "BUY", "Q", 1), (4, "SELL", "q", 1), (7, "BUY", None, None)]
    items = spark.createDataFrame(
        [(1, t, side, s, None if q is None else Decimal(q)) for t, side, s, q in legs],
        "account_id long, transaction_id long, transaction string, symbol string, quantity decimal(18,2)",
    )
    found = journal.journal_suggestions(_headers(spark, rows), items).collect()
    assert {tuple(r)[1:] for r in found} == {
        (51, 1, 900, "Closed", 2, DAY[3], DAY[4], Decimal(16)),
        (52, 0, None, "Open", 1, DAY[2], DAY[2], Decimal(5)),
        (53, 2, None, "Closed", 1, DAY[1], DAY[1], Decimal(1)),
    }


# Legs as (side, type, strike, price); each order has two contracts of every leg.
ORDERS = {
    "single": ([("BUY", "CALL", 50, 1)], None, None),
    "straddle": ([("SELL", "CALL", 50, 1), ("SELL", "PUT", 50, 1)], None, None),
    "bear_call_spread": ([("SELL", "CALL", 50, 3), ("BUY", "CALL", 55, 1)], 400, -600),
    "bull_put_spread": ([("SELL", "PUT", 50, 3), ("BUY", "PUT", 45, 2)], 200, -800),
    "iron_condor": ([("SELL", "PUT", 50, 3), ("BUY", "PUT", 45, 2), ("SELL", "CALL", 60, 3), ("BUY", "CALL", 70, 1)], 600, -1400),
    "iron_butterfly": ([("SELL", "PUT", 50, 3), ("BUY", "PUT", 45, 2), ("SELL", "CALL", 50, 3), ("BUY", "CALL", 55, None)], None, None),
    "custom": ([("SELL", "CALL", 55, 3), ("BUY", "CALL", 50, 1)], None, None),
}
LEG = (
    "account_id long, transaction_id long, transaction string, asset_type string, strike_price decimal(18,2), amount decimal(18,2), "
    "quantity decimal(18,2), underlying string, expiration_date date, position_effect string"
)


def _option_legs(spark, rows):
    """rows: (transaction_id, side, type, strike, price, quantity, underlying, effect)."""
    data = [(1, t, s, k, Decimal(x), None if p is None else Decimal(p), Decimal(q), u, DAY[9], e) for t, s, k, x, p, q, u, e in rows]
    return spark.createDataFrame(data, LEG)


def test_opening_orders_are_recognised_by_their_legs(spark):
    headers, legs = [], []
    for number, (wanted, _, _) in enumerate(ORDERS.values(), 1):
        # Every leg fills in two transactions of the same order.
        for fill in range(2):
            headers.append((number * 10 + fill, number, "TRADE", 0, None, None, number))
            legs += [(number * 10 + fill, *leg, 1, "Q", "OPENING") for leg in wanted]
    found = {r.kind: r for r in traded_strategies.traded_strategies(_headers(spark, headers), _option_legs(spark, legs)).collect()}
    assert {k: (r.legs, r.max_profit, r.max_loss) for k, r in found.items()} == {k: (len(w), p, q) for k, (w, p, q) in ORDERS.items()}
    assert (found["single"].transaction_id, found["single"].order_id, found["single"].date) == (10, 1, DAY[1])


def test_unlike_legs_are_custom_and_orderless_transactions_stand_alone(spark):
    headers = [(t, 1, "TRADE", 0, None, None, order) for t, order in [(1, 7), (2, 8), (3, None), (4, None), (5, None)]]
    legs = [
        (1, "SELL", "CALL", 50, 3, 2, "Q", "OPENING"), (1, "BUY", "CALL", 55, 3, 1, "Q", "OPENING"),  # other quantity
        (2, "SELL", "CALL", 50, 3, 1, "Q", "OPENING"), (2, "BUY", "CALL", 55, 3, 1, "R", "OPENING"),  # other underlying
        (3, "SELL", "CALL", 50, 3, 1, "Q", "OPENING"), (4, "BUY", "CALL", 55, 3, 1, None, "OPENING"),
        (5, "BUY", "CALL", 55, 3, 1, "Q", "CLOSING"),
    ]
    found = traded_strategies.traded_strategies(_headers(spark, headers), _option_legs(spark, legs)).collect()
    assert {(r.transaction_id, r.kind) for r in found} == {(1, "custom"), (2, "custom"), (3, "single"), (4, "single")}


PARTS = "load_month date, year int, month string, position_id long, income decimal(38,6)"


def test_income_is_restated_when_late_files_change_it(spark):
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    parts = [
        (jan, 2024, "Jan", 5, Decimal("10.004")), (jan, 2024, "Jan", None, Decimal(1)),
        (feb, 2024, "Jan", 5, Decimal(-3)), (feb, 2024, "Feb", 5, Decimal(2)),
        (mar, 2024, "Jan", None, Decimal("0.0001")), (mar, 2024, "Feb", 6, Decimal(0)),
    ]
    found = income_history.income_restatements(spark.createDataFrame(parts, PARTS))
    assert {(r.load_month, r.month, *tuple(r)[3:]) for r in found.collect()} == {
        (jan, "Jan", None, Decimal("11.00"), None, 1),
        (feb, "Jan", Decimal("11.00"), Decimal("8.00"), 1, 1),
        (feb, "Feb", None, Decimal("2.00"), None, 1),
        (mar, "Feb", Decimal("2.00"), Decimal("2.00"), 1, 2),
    }
    reported = {(r.load_month, r.month, r.income, r.trades) for r in income_history.updated_reports(found).collect()}
    assert reported == {(jan, "Jan", 11, 1), (feb, "Jan", 8, 1), (feb, "Feb", 2, 1), (mar, "Jan", 8, 1), (mar, "Feb", 2, 2)}
    nothing = income_history.income_restatements(spark.createDataFrame([], PARTS))
    assert income_history.updated_reports(nothing).count() == 0


@pytest.mark.parametrize("load_month", [dt.date(2023, 6, 1), dt.date(2025, 3, 1)])
def test_updated_income_report_equals_a_full_recomputation(spark, data_dir, load_month):
    src = LedgerSources(spark, f"{data_dir}/sf0.001")
    view = cut_lineage(reports.transaction_view(src.table("ledger_accounts"), src.headers, src.items))
    loaded = cut_lineage(income_history.load_months(src.winners))
    history = income_history.income_restatements(income_history.income_parts(view, loaded, src.calendar()))
    report = income_history.updated_reports(history).filter(F.col("load_month") == load_month).collect()
    so_far = view.join(loaded.filter(F.col("load_month") <= load_month), ["account_id", "transaction_id"], "left_semi")
    full = reports.monthly_income(so_far, src.calendar()).collect()
    assert full and {(r.year, r.month, f"{r.income:,}", r.trades) for r in report} == {tuple(r) for r in full}
