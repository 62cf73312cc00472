"""Trade results, scorecard, realised gains and reconciliation, worked by hand.

All trades and amounts are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

from tradeledger.operators import results

DAY = [dt.date(2024, 1, d) for d in range(1, 20)]


def _headers(spark, rows):
    """rows: (transaction_id, day number, trade_id, amount), all of account 1."""
    data = [(1, t, DAY[d], trade, Decimal(a)) for t, d, trade, a in rows]
    return spark.createDataFrame(
        data, "account_id long, transaction_id long, date date, trade_id long, amount decimal(18,2)"
    )


def _legs(spark, rows):
    """rows: (transaction_id, ordinal, side, symbol, quantity, extended amount)."""
    data = [(1, t, o, s, y, Decimal(q), None if e is None else Decimal(e)) for t, o, s, y, q, e in rows]
    schema = "account_id long, transaction_id long, ordinal int, transaction string, symbol string"
    return spark.createDataFrame(data, f"{schema}, quantity decimal(18,2), extended_amount decimal(18,2)")


def _gains(spark, headers, legs):
    rows = results.realized_gains(_headers(spark, headers), _legs(spark, legs)).collect()
    return sorted((r.symbol, r.open_transaction_id, r.close_transaction_id, r.quantity, r.gain) for r in rows)


def test_gains_close_oldest_first_and_turn_short(spark):
    headers = [(i, i, None, 0) for i in range(1, 6)]
    legs = [
        (1, 0, "BUY", "Q", 10, -100), (2, 0, "SELL", "Q", 4, 60), (3, 0, "BUY", "Q", 2, -30),
        (4, 0, "SELL", "Q", 11, 220), (5, 0, "BUY", "Q", 3, -45), (5, 1, "BUY", "q", 3, -45),
    ]
    assert _gains(spark, headers, legs) == [
        ("Q", 1, 2, 4, 20),  # 60 - 40
        ("Q", 1, 4, 6, 60),  # 120 - 60
        ("Q", 3, 4, 2, 10),  # 40 - 30
        ("Q", 4, 5, 3, 15),  # sold short for 60, bought back for 45
    ]


def test_gain_of_a_leg_without_amount_is_unknown(spark):
    headers = [(1, 1, None, 0), (2, 1, None, 0)]
    assert _gains(spark, headers, [(1, 0, "SELL", "Q", 1, None), (2, 0, "BUY", "Q", 1, -5)]) == [("Q", 1, 2, 1, None)]


def test_gains_of_one_busy_symbol_equal_a_queue_of_open_legs(spark):
    draw = random.Random(4)
    legs = [(i // 3, i % 3, draw.choice(["BUY", "SELL"]), "Q", draw.randint(1, 9), draw.randint(-99, 99)) for i in range(600)]
    headers = [(t, t % 18, None, 0) for t in range(200)]
    waiting, expected = [], []
    for t, o, side, _, quantity, amount in sorted(legs, key=lambda leg: (leg[0] % 18, leg[0], leg[1])):
        left = quantity
        while left and waiting and waiting[0][0] != side:
            other = waiting[0]
            closed = min(left, other[1])
            expected.append((other[2], t, closed, round(closed * (other[3] / other[4] + amount / quantity), 4)))
            left, other[1] = left - closed, other[1] - closed
            if not other[1]:
                waiting.pop(0)
        if left:
            waiting.append([side, left, t, amount, quantity])
    found = [(o, c, q, round(float(g), 4)) for _, o, c, q, g in _gains(spark, headers, legs)]
    assert len(found) == len(expected)
    for a, b in zip(sorted(found), sorted(expected), strict=True):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) < 0.001


def test_trade_results_and_scorecard(spark):
    schema = (
        "trade_id long, user_id long, strategy_id long, status string, max_margin decimal(18,2), "
        "profit_target decimal(18,2), stop_loss_target decimal(18,2)"
    )
    rows = [(1, 7, "Closed", 300), (2, 7, "Closed", 0), (3, 99, "Closed", 50), (4, 8, "Open", 50), (5, 7, "Closed", 50)]
    trades = spark.createDataFrame(
        [(t, 1, s, status, Decimal(m), Decimal(100), Decimal(-50)) for t, s, status, m in rows], schema
    )
    headers = _headers(spark, [(1, 1, 1, 120), (2, 3, 1, -20), (3, 2, 2, -50), (4, 2, 3, 10), (5, 2, 4, 10), (6, 2, None, 9)])
    found = results.journal_trade_results(trades, headers)
    by_trade = {r.trade_id: tuple(r)[4:] for r in found.collect()}
    assert by_trade[1] == (2, 100, DAY[1], DAY[3], Decimal("33.33"), True, False)
    assert by_trade[2] == (1, -50, DAY[2], DAY[2], None, False, True)
    assert by_trade[5] == (0, 0, None, None, None, None, None)

    strategies = spark.createDataFrame([(7, "Wheel"), (8, "Wheel")], "strategy_id long, name string")
    card = {r.strategy_id: tuple(r)[1:] for r in results.strategy_scorecard(found, strategies).collect()}
    assert card == {
        7: ("Wheel", 2, 1, 50, 50, -50),
        8: ("Wheel", 0, 0, None, 0, None),
        None: (None, 1, 1, 100, 10, 10),
    }


def test_reconciliation_counts_trades_up_to_the_snapshot(spark):
    headers = _headers(spark, [(1, 1, None, 0), (2, 2, None, 0), (3, 9, None, 0)])
    legs = _legs(spark, [(1, 0, "BUY", "A", 5, 0), (2, 0, "SELL", "A", 5, 0), (1, 1, "BUY", "B", 3, 0), (3, 0, "BUY", "C", 1, 0), (1, 2, "BUY", "D", 2, 0)])
    snapshots = spark.createDataFrame([(1, dt.datetime(2024, 1, 6), True), (1, dt.datetime(2024, 1, 15), False)], "account_id long, date timestamp_ntz, applicable boolean")
    held = [("B", 0, 4, "Y"), ("D", 0, 2, "Y"), ("E", 1, 0, "Y"), ("F", 0, 1, "N")]
    positions = spark.createDataFrame(
        [(1, s, Decimal(short), Decimal(long), latest) for s, short, long, latest in held],
        "account_id long, symbol string, short_quantity decimal(18,2), long_quantity decimal(18,2), latest string",
    )
    rows = results.reconcile_positions(headers, legs, positions, snapshots).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [("B", DAY[5], 3, 4, 1), ("E", DAY[5], 0, -1, -1)]
