"""Time-window selections over landed payloads: the table form of the broker's
transaction and order requests.

A window runs from ``start`` to ``end`` inclusive on wall-clock times. By
default it is the ``days`` before ``as_of``; an explicit date means that day
at midnight.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import wall_clock_time

TRANSACTION_TYPES = ("TRADE", "DIVIDEND_OR_INTEREST")


def _as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime(value.year, value.month, value.day)


def request_window(
    as_of: dt.datetime | str,
    days: int = 7,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> tuple[dt.datetime, dt.datetime]:
    """The (start, end) wall-clock bounds of a request."""
    as_of_dt = _as_datetime(as_of)
    lo = _as_datetime(start) if start is not None else as_of_dt - dt.timedelta(days=days)
    hi = _as_datetime(end) if end is not None else as_of_dt
    return lo, hi


def _ntz(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def select_transactions(
    records: DataFrame,
    as_of: dt.datetime | str,
    days: int = 7,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    accounts: Iterable[int] | None = None,
) -> DataFrame:
    """Trade and income records of chosen accounts inside a trade-date window.

    ``records`` are accepted transaction records with ``account_id``.
    """
    lo, hi = request_window(as_of, days, start, end)
    out = records.withColumn("trade_time", wall_clock_time("tradeDate")).filter(
        F.col("type").isin(*TRANSACTION_TYPES) & F.col("trade_time").between(_ntz(lo), _ntz(hi))
    )
    if accounts is not None:
        out = out.filter(F.col("account_id").isin(list(accounts)))
    return out.select("source_file", "record_no", "account_id", "activityId", "type", "trade_time")


def select_orders(
    raw: DataFrame,
    as_of: dt.datetime | str,
    days: int = 7,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    status: str | None = None,
    max_results: int | None = None,
    accounts: Iterable[str] | None = None,
) -> DataFrame:
    """Order pulls entered inside a window, optionally by status and account
    number, and capped per account to the newest ``max_results``."""
    lo, hi = request_window(as_of, days, start, end)
    out = (
        raw.withColumn("entered_time", wall_clock_time("enteredTime"))
        .filter(F.col("entered_time").between(_ntz(lo), _ntz(hi)))
    )
    if status is not None:
        out = out.filter(F.col("status") == F.lit(status))
    if accounts is not None:
        out = out.filter(F.col("accountNumber").isin(list(accounts)))
    # Copies are equal, so they can go after the filters, which keeps the shuffle small.
    out = out.dropDuplicates(["orderId", "pulled_at"])
    if max_results is not None:
        # row_number <= n is planned as a per-partition limit before the
        # shuffle, so a hot account ships at most n rows per task.
        newest = Window.partitionBy("accountNumber").orderBy(
            F.col("entered_time").desc(), F.col("orderId").desc(), F.col("pulled_at").desc()
        )
        out = out.withColumn("_rank", F.row_number().over(newest)).filter(
            F.col("_rank") <= max_results
        )
    return out.select("orderId", "pulled_at", "accountNumber", "status", "entered_time")
