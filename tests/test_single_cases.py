"""Single cases of the loaders, order parsing, calendar and account matching."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradeledger.operators import calendar as cal
from tradeledger.operators import orders as ords
from tradeledger.operators import transactions as txn
from tradeledger.schemas import ORDER_PAYLOAD
from tradeledger.sources import (
    accepted_rows,
    account_map,
    attach_account,
    read_transaction_records,
    record_keys,
    resolve_accounts,
    whole_records,
)
from tradeledger.sources.selection import select_orders

from builders import accounts_frame, cash, instrument, item, linked_frame, record, txn_frame

from test_worked_ledger import HOLIDAY_RULE_ROWS


def _items(spark, rows, securities=None):
    raw = txn_frame(spark, rows)
    accounts = accounts_frame(spark, [(1, 1, 10000001, "Trading", "TAXABLE")])
    amap = account_map(resolve_accounts(linked_frame(spark, ["10000001"]), accounts))
    records = attach_account(read_transaction_records(raw)[0], "file_account_number", amap)
    winners = txn.winning_records(records)
    if securities is None:
        securities = spark.createDataFrame([], "symbol string, description string, exchange string, asset_type string")
    return txn.transaction_items(txn.with_income_symbols(winners, securities)), txn.transaction_headers(winners)


def test_income_classification_and_symbols(spark):
    securities = spark.createDataFrame(
        [("ABCD", "Abcd Holdings Inc", "NYSE", "EQUITY")], "symbol string, description string, exchange string, asset_type string"
    )
    rows = [
        record("f.json", 0, 1, "2024-01-02T10:00:00+0000", "DIVIDEND_OR_INTEREST", [cash(1)], description="SCHWAB1 INT 0101"),
        record("f.json", 1, 2, "2024-01-02T10:00:00+0000", "DIVIDEND_OR_INTEREST", [cash(1)], description="Margin Interest Adjustment"),
        record("f.json", 2, 3, "2024-01-02T10:00:00+0000", "DIVIDEND_OR_INTEREST", [cash(1)], description="Foreign Tax Withheld~ ABC ~x"),
        record("f.json", 3, 4, "2024-01-02T10:00:00+0000", "DIVIDEND_OR_INTEREST", [cash(1)], description="ABCD HOLDINGS INC  "),
        record("f.json", 4, 5, "2024-01-02T10:00:00+0000", "DIVIDEND_OR_INTEREST", [cash(1)], description=None),
        record("f.json", 5, 6, "2024-01-02T10:00:00+0000", "DIVIDEND_OR_INTEREST", [cash(1)], description="DIVIDENDE ÉTRANGÈRE~X"),
    ]
    items, _ = _items(spark, rows, securities)
    got = {r.transaction_id: (r.transaction, r.symbol) for r in items.collect()}
    assert got[1] == ("DIVIDEND", None)
    assert got[2] == ("INTEREST", None)
    assert got[3] == ("DIVIDEND", "ABC")
    assert got[4] == ("DIVIDEND", "ABCD")
    assert got[5] == ("DIVIDEND", None)
    assert got[6] == ("DIVIDEND", None)


def test_legs_expiry_quantity_and_bonds(spark):
    disabled = instrument("OPTION", "NFLX_041924P550", put_call="PUT", strike=550, underlying="NFLX",
                          expiration="2024-04-19T00:00:00+0000", status="DISABLED")
    no_expiry = instrument("OPTION", "NFLX_041924P550", put_call="PUT", strike=550, underlying="NFLX", status="DISABLED")
    old = instrument("OPTION", "QRV_041999P55", put_call="PUT", strike=55, underlying="QRV",
                     expiration="1999-04-19T00:00:00+0000", status="DISABLED")
    bond = instrument("FIXED_INCOME", "912828XX", description="T-NOTE", maturity="2030-05-15T00:00:00+0000", multiplier=10)
    rows = [
        record("g.json", 0, 10, "2024-04-19T23:30:00-0500", "TRADE", [
            item(disabled, amount=1, price=2, cost=-200),
            item(no_expiry, amount=-1, price=2, cost=200),
            item(instrument("EQUITY", "XYZ"), amount=0, price=10, cost=0),
            item(instrument("EQUITY", "XYZ"), amount=0.125, price=10, cost=-1.25),
            item(bond, amount=5, price=99.5, cost=-4975),
            item(old, amount=1, price=1, cost=-100),
        ]),
    ]
    items, headers = _items(spark, rows)
    (h,) = headers.collect()
    assert h.date == dt.date(2024, 4, 19)
    by_ord = {r.ordinal: r for r in items.collect()}
    assert by_ord[0].expiration_date == dt.date(2024, 4, 19) and by_ord[0].asset_type == "PUT"
    assert by_ord[1].expiration_date is None and by_ord[1].transaction == "SELL"
    assert by_ord[2].transaction == "SELL" and by_ord[2].quantity == Decimal("0.00")
    assert by_ord[3].quantity == Decimal("0.13") and by_ord[3].underlying == "XYZ"
    assert by_ord[4].amount == Decimal("995.00") and by_ord[4].expiration_date == dt.date(2030, 5, 15)
    assert by_ord[5].expiration_date == dt.date(1999, 4, 19)


def test_dividend_with_equity_item_gives_two_rows(spark):
    rows = [record("h.json", 0, 20, "2024-01-02T10:00:00+0000", "DIVIDEND_OR_INTEREST",
                   [item(instrument("EQUITY", "JSA"), amount=2, price=7, cost=0)], description="ORDINARY DIVIDEND~ JSA ~")]
    items, _ = _items(spark, rows)
    assert sorted(r.loader for r in items.collect()) == ["equity", "income"]


def test_file_rules(spark):
    rows = [
        record("a.json", 0, 1, "2024-01-02T10:00:00+0000", "TRADE", [cash(1)]),
        record("a.json", 1, 2, "2024-01-02T10:00:00+0000", "TRADE", [cash(1)], account=None),
        record("b.JSON", 0, 3, "2024-01-02T10:00:00+0000", "TRADE", [cash(1)]),
        record("c.json.tmp", 0, 4, "2024-01-02T10:00:00+0000", "TRADE", [cash(1)]),
        record("d.json", 0, 5, "2024-01-02T10:00:00+0000", "TRADE", [cash(1)], account=None),
        record("d.json", 1, 6, "2024-01-02T10:00:00+0000", "TRADE", [cash(1)]),
    ]
    accepted, rejects = read_transaction_records(txn_frame(spark, rows + rows[:1]))
    assert sorted(r.activityId for r in accepted.collect()) == [1, 2]
    assert {r.source_file: r.reason for r in rejects.collect()} == {
        "b.JSON": "not json", "c.json.tmp": "not json", "d.json": "no account number",
    }


def test_chosen_records_regain_their_columns(spark):
    rows = [
        record("a.json", 0, 1, "2024-01-02T10:00:00+0000", "TRADE", [cash(1)], description="first"),
        record("a.json", None, 2, "2024-01-02T10:00:00+0000", "TRADE", [cash(2), cash(3)], landed_at=None),
        record("a.json", 1, 1, "2024-01-02T10:00:00+0000", "TRADE", [cash(4)], description="again"),
        record("a.json", 2, 5, "2024-01-02T10:00:00+0000", "TRADE", None),
    ]
    raw = txn_frame(spark, rows + rows[:2])
    whole = whole_records(accepted_rows(record_keys(raw)), raw)
    got = sorted((r.activityId, r.description, r.record_no, r.landed_at is None, r.item_count) for r in whole.collect())
    assert got == [(1, "again", 1, False, 1), (1, "first", 0, False, 1), (2, None, None, True, 2)]


def test_account_matching(spark):
    accounts = accounts_frame(spark, [(1, 1, 10000001, "A", "TAXABLE"), (2, 1, 10000002, "B", "IRA"), (3, 1, 10000002, "C", "IRA")])
    linked = linked_frame(spark, ["010000001", "10000002 ", "XX-10000003", "99999999"])
    got = {r.account_number: (r.number, r.account_id, r.matched) for r in resolve_accounts(linked, accounts).collect()}
    assert got["010000001"] == (10000001, 1, True)
    assert got["10000002 "] == (10000002, 2, True)
    assert got["XX-10000003"] == (None, None, False)
    assert got["99999999"] == (99999999, None, False)


def _pull(order_id, status, pulled_at, symbol="XYZ   240315P00002250", account="10000001"):
    leg = {"legId": 1, "orderLegType": "OPTION", "instruction": "SELL_TO_OPEN", "quantity": Decimal(1),
           "instrument": {"assetType": "OPTION", "symbol": symbol, "description": None, "cusip": None,
                          "putCall": "PUT", "underlyingSymbol": "XYZ", "maturityDate": "2024-03-15T00:00:00.000+0000",
                          "optionDeliverables": None}}
    return {"pulled_at": pulled_at, "orderId": order_id, "accountNumber": account, "status": status,
            "enteredTime": "2024-03-01T10:00:00+0000", "cancelTime": None, "closeTime": None, "orderType": "LIMIT",
            "quantity": Decimal(1), "filledQuantity": Decimal(0), "remainingQuantity": None,
            "requestedDestination": None, "orderStrategyType": None, "price": Decimal("1.25"),
            "orderDuration": None, "orderClass": None, "orderLegCollection": [leg]}


def test_order_strikes_and_changes(spark):
    utc = dt.timezone.utc
    t0, t1 = dt.datetime(2024, 3, 1, tzinfo=utc), dt.datetime(2024, 3, 2, tzinfo=utc)
    raw = spark.createDataFrame([
        _pull(1, "WORKING", t0), _pull(2, "WORKING", t0),
        _pull(1, "WORKING", t1), _pull(2, "FILLED", t1), _pull(3, "QUEUED", t1),
    ], ORDER_PAYLOAD)
    accounts = accounts_frame(spark, [(1, 1, 10000001, "Trading", "TAXABLE")])
    amap = account_map(resolve_accounts(linked_frame(spark, ["10000001"]), accounts))
    pulls = ords.order_pulls(raw, amap)
    legs = ords.order_legs(pulls).collect()
    assert {r.strike_price for r in legs} == {Decimal("2.20")}
    exact = ords.order_legs(pulls, exact_strike=True).collect()
    assert {r.strike_price for r in exact} == {Decimal("2.25")}
    stored, incoming = ords.split_at(pulls, t1)
    changes = {r.order_id: r.change for r in ords.classify_order_changes(stored, incoming).collect()}
    assert changes == {1: "skipped", 2: "updated", 3: "new"}
    chosen, _ = ords.refresh_orders(pulls)
    final = {r.order_id: (r.status, r.pulled_at) for r in chosen.collect()}
    assert final[1] == ("WORKING", t0.replace(tzinfo=None))
    assert final[2] == ("FILLED", t1.replace(tzinfo=None))
    with_copies = ords.refresh_orders(ords.resolved_pulls(raw.unionAll(raw), amap))
    for once, twice in zip(ords.refresh_orders(pulls), with_copies):
        assert sorted(map(str, once.collect())) == sorted(map(str, twice.select(*once.columns).collect()))
    capped = select_orders(raw, dt.datetime(2024, 3, 2), max_results=2).collect()
    assert len(capped) == 2


def test_calendar_cases(spark):
    rules = spark.createDataFrame(HOLIDAY_RULE_ROWS, "rule_id bigint, name string, month int, day int, weekday int, nth int, first_year int")
    calendar = cal.build_calendar(spark, "2024-06-28", holidays=cal.us_holidays(rules))
    assert calendar.count() == 36890
    got = {r.date: r for r in calendar.filter(F.col("date").isin(
        dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 3, 29), dt.date(2024, 10, 14), dt.date(2021, 12, 31)
    )).collect()}
    assert (got[dt.date(2024, 1, 6)].week, got[dt.date(2024, 1, 6)].weekday) == (0, 5)
    assert (got[dt.date(2024, 1, 7)].week, got[dt.date(2024, 1, 7)].weekday) == (1, 6)
    assert got[dt.date(2024, 3, 29)].is_market_open
    assert not got[dt.date(2024, 10, 14)].is_market_open
    assert not got[dt.date(2021, 12, 31)].is_market_open
    assert calendar.filter((F.col("year") == 2024) & F.col("is_market_open")).count() == 251


def test_numbering_within_a_hot_group(spark):
    """Per-group numbering against a brute-force count, one group holding a third of the rows."""
    from collections import defaultdict

    from tradeledger.operators.common import number_rows

    df = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 40).alias("user_id"),
        F.col("id").alias("trade_id"),
    )
    by_user = defaultdict(list)
    for r in number_rows(df, [F.col("trade_id")], "n", within=["user_id"]).collect():
        by_user[r.user_id].append((r.trade_id, r.n))
    for rows in by_user.values():
        assert [n for _, n in sorted(rows)] == list(range(1, len(rows) + 1))
    assert len(by_user[1]) > 2000


def test_spread_join_matches_every_row_of_a_key_that_holds_most_rows(spark):
    from tradeledger.operators.common import spread_join

    rows = spark.createDataFrame([(None if i % 50 == 0 else i if i % 3 == 0 else -1, i) for i in range(3000)], "k long, v long")
    table = spark.createDataFrame([(k, k * 2) for k in range(-1, 3000, 2)], "k long, twice long")
    for how in ("inner", "left"):
        found = spread_join(rows, table, ["k"], F.col("v"), how)
        assert found.columns == ["k", "v", "twice"]
        wanted = rows.join(table, ["k"], how)
        assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
