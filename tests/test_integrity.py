"""Planted rule violations are found, and cascades leave no orphans."""

from decimal import Decimal

from tradeledger.operators import integrity as integ
from tradeledger.schemas import LEDGER_TABLES


def _tables(spark):
    brokers = spark.createDataFrame([(1, "B1"), (1, "B1 again")], LEDGER_TABLES["brokers"])
    users = spark.createDataFrame(
        [(10, "A", "B", "a@x", None, "1", "st", "c", "s", "00001", "US")], LEDGER_TABLES["users"]
    )
    accounts = spark.createDataFrame(
        [
            (100, 10, 1, 1, "ok", "TAXABLE", Decimal("1.00")),
            (101, 99, 2, 1, "no user", "IRA", Decimal("1.00")),
            (102, 10, 3, 7, None, "IRA", Decimal("1.00")),
        ],
        LEDGER_TABLES["accounts"],
    )
    return {"brokers": brokers, "users": users, "accounts": accounts}


def test_planted_violations(spark):
    got = {tuple(r) for r in integ.constraint_violations(_tables(spark)).collect()}
    assert got == {
        ("brokers", "duplicate_key", "broker_id", "1"),
        ("accounts", "missing_parent", "user_id", "101"),
        ("accounts", "missing_parent", "broker_id", "102"),
        ("accounts", "null_required", "name", "102"),
    }


def test_cascade_removes_dependants_and_respects_restrictions(spark):
    accounts = spark.createDataFrame(
        [(1, 10, 1, 1, "a", "TAXABLE", Decimal("0")), (2, 10, 2, 1, "b", "IRA", Decimal("0"))],
        LEDGER_TABLES["accounts"],
    )
    transactions = spark.createDataFrame(
        [(5, 1, None, None, "TRADE", "VALID", None, None, Decimal("1"), None),
         (6, 2, None, None, "TRADE", "VALID", None, None, Decimal("1"), None)],
        LEDGER_TABLES["transactions"],
    )
    items = spark.createDataFrame(
        [(1, 5, 0, "fee", "CURRENCY", "FEE", None, None, None, None, None, None, None, None, None),
         (1, 5, 1, "fee", "CURRENCY", "FEE", None, None, None, None, None, None, None, None, None),
         (2, 6, 0, "fee", "CURRENCY", "FEE", None, None, None, None, None, None, None, None, None)],
        LEDGER_TABLES["transaction_items"],
    )
    orders = spark.createDataFrame(
        [(2, 77, None, None, None, None, None, None, None, None, None, None, "FILLED", None, None, None)],
        LEDGER_TABLES["broker_orders"],
    )
    tables = {"accounts": accounts, "transactions": transactions, "transaction_items": items, "broker_orders": orders}
    keys = accounts.select("account_id")
    next_tables, summary, refused = integ.cascade_delete(tables, "accounts", keys)
    assert [r.account_id for r in refused.collect()] == [2]
    removed = {r.table_name: r.rows_removed for r in summary.collect()}
    assert removed == {"accounts": 1, "transactions": 1, "transaction_items": 2}
    left_items = next_tables["transaction_items"].join(
        next_tables["transactions"], ["account_id", "transaction_id"], "left_anti"
    )
    assert left_items.count() == 0
    assert {r.account_id for r in next_tables["accounts"].collect()} == {2}


def test_a_user_may_not_name_two_strategies_alike(spark):
    strategies = spark.createDataFrame(
        [(1, 10, "Wheel"), (2, 10, "Wheel"), (3, 11, "Wheel"), (4, 10, None), (5, 10, None)], "strategy_id bigint, user_id bigint, name string"
    )
    found = integ.constraint_violations({"strategies": strategies}, required={})
    assert [tuple(r) for r in found.collect()] == [("strategies", "duplicate_key", "user_id,name", "10,Wheel")]
