"""Choosing orders of an account, and sorting the list of unassigned transactions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradeledger.operators import journal
from tradeledger.sources.selection import select_orders


def test_orders_by_window_account_status_and_newest(spark):
    pulled = dt.datetime(2024, 6, 28, tzinfo=dt.timezone.utc)
    rows = [  # made-up orders
        (1, pulled, "A", "FILLED", "2024-06-21T16:00:00+0000"),  # first moment of the window
        (2, pulled, "A", "FILLED", "2024-06-21T15:59:59+0000"),  # just before it
        (3, pulled, "A", "FILLED", "2024-06-25T10:00:00+0000"),
        (3, pulled, "A", "FILLED", "2024-06-25T10:00:00+0000"),  # a copy
        (4, pulled, "A", "CANCELED", "2024-06-26T10:00:00+0000"),
        (5, pulled, "B", "FILLED", "2024-06-28T16:00:00+0000"),  # last moment
        (6, pulled, None, "FILLED", "2024-06-27T10:00:00+0000"),
    ]
    raw = spark.createDataFrame(rows, "orderId bigint, pulled_at timestamp, accountNumber string, status string, enteredTime string")

    def chosen(**choice):
        return sorted(r["orderId"] for r in select_orders(raw, "2024-06-28T16:00:00", **choice).collect())

    assert chosen() == [1, 3, 4, 5, 6]
    assert chosen(accounts=["A"]) == [1, 3, 4]
    assert chosen(accounts=["A", "B"], status="FILLED") == [1, 3, 5]
    assert chosen(accounts=["A"], max_results=2) == [3, 4]
    assert chosen(start="2024-06-26", end="2024-06-27") == [4]


def test_unassigned_list_is_sorted_by_the_chosen_column(spark):
    columns = journal.UNASSIGNED_COLUMNS
    rows = spark.createDataFrame([(1, 5), (2, None), (3, 9), (4, 5)], "transaction_id bigint, quantity int")
    rows = rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in columns))

    def page(**choice):
        return [r["transaction_id"] for r in journal.unassigned_page(rows, **choice).orderBy("row_no").collect()]

    assert page() == page(limit=9) == [4, 3, 2, 1]
    assert page(order_by="quantity", limit=3) == [2, 3, 1]
    assert page(order_by="quantity", descending=False, offset=1) == [1, 4, 3]
    with pytest.raises(ValueError, match="cannot order by"):
        page(order_by="balance")
