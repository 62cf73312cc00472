"""Trade journal: numbering entries, assigning transactions to trades and the
unassigned-transactions list the journal page pages through.

Batches that arrive over time (entries by day, assignments by time) are
folded in closed form: the numbering after a sequence of batches is the
numbering of one batch ordered by (batch, key), and the assignment a
transaction ends with is its accepted assignment from the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions import dollars, utc_day
from tradeledger.operators.common import number_rows

TRADE_SUMMARY = ("trade_id", "user_id", "user_trade_id", "strategy_id", "status")
ASSIGNMENT_KEY = ("account_id", "transaction_id")

UNASSIGNED_COLUMNS = (
    "transaction_id",
    "date",
    "order_id",
    "description",
    "quantity",
    "symbol",
    "underlying",
    "commission",
    "fees",
    "transaction",
    "asset_type",
    "expiration_date",
    "strike_price",
    "extended_amount",
)
SEARCHED_COLUMNS = ("description", "symbol", "underlying", "transaction", "asset_type")


def _number_entries(existing: DataFrame, accepted: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number accepted entries per user after the user's highest number.

    The per-user position comes from a range-partitioned numbering, so a user
    with a large share of the entries is numbered by many tasks."""
    top = existing.groupBy("user_id").agg(F.max("user_trade_id").alias("_top"))
    numbered = number_rows(accepted, order, "_pos", within=["user_id"])
    return (
        numbered.join(top, "user_id", "left")
        .withColumn("user_trade_id", (F.coalesce(F.col("_top"), F.lit(0)) + F.col("_pos")).cast("int"))
        .drop("_top", "_pos")
    )


def add_trades(existing: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append incoming journal entries numbered per user after the user's
    highest number; entries without a strategy are rejected.

    Returns (trades, rejected)."""
    rejected = incoming.filter(F.col("strategy_id").isNull()).withColumn(
        "reason", F.lit("strategy_id is required")
    )
    accepted = incoming.filter(F.col("strategy_id").isNotNull())
    numbered = _number_entries(existing, accepted, [F.col("trade_id")])
    return existing.unionByName(numbered.select(*existing.columns)), rejected


def add_trades_by_day(existing: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``add_trades`` applied to one batch per UTC day of ``entered_at``, in
    day order; each batch's numbers follow what the journal then holds."""
    rejected = incoming.filter(F.col("strategy_id").isNull()).withColumn(
        "reason", F.lit("strategy_id is required")
    )
    accepted = incoming.filter(F.col("strategy_id").isNotNull()).withColumn(
        "batch_day", utc_day("entered_at")
    )
    numbered = _number_entries(existing, accepted, [F.col("batch_day"), F.col("trade_id")])
    existing_days = existing.withColumn("batch_day", F.lit(None).cast("date"))
    return existing_days.unionByName(numbered.select(*existing_days.columns)), rejected


def split_journal(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(numbered entries, entries awaiting a number)."""
    return trades.filter(F.col("user_trade_id").isNotNull()), trades.filter(
        F.col("user_trade_id").isNull()
    )


def _screen_assignments(
    transactions: DataFrame, assignments: DataFrame, trades: DataFrame, batch: str | None
) -> tuple[DataFrame, DataFrame]:
    batch_cols = [batch] if batch else []
    distinct = assignments.select(*batch_cols, "trade_id", *ASSIGNMENT_KEY).distinct()
    per_txn = distinct.groupBy(*batch_cols, *ASSIGNMENT_KEY).agg(
        F.count_distinct("trade_id").alias("_n_trades")
    )
    known_trades = trades.select("trade_id").distinct().withColumn("_trade_known", F.lit(True))
    known_txns = transactions.select(*ASSIGNMENT_KEY).distinct().withColumn("_txn_known", F.lit(True))
    screened = (
        distinct.join(per_txn, [*batch_cols, *ASSIGNMENT_KEY], "left")
        .join(known_trades, "trade_id", "left")
        .join(known_txns, list(ASSIGNMENT_KEY), "left")
        .withColumn(
            "reason",
            F.when(F.col("_trade_known").isNull(), F.lit("unknown trade"))
            .when(F.col("_txn_known").isNull(), F.lit("unknown transaction"))
            .when(F.col("_n_trades") > 1, F.lit("conflicting trades")),
        )
    )
    accepted = screened.filter(F.col("reason").isNull()).select(*batch_cols, "trade_id", *ASSIGNMENT_KEY)
    rejected = screened.filter(F.col("reason").isNotNull()).select(
        *batch_cols, "trade_id", *ASSIGNMENT_KEY, "reason"
    )
    return accepted, rejected


def assign_transactions(
    transactions: DataFrame,
    assignments: DataFrame,
    trades: DataFrame,
    batch: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Set ``trade_id`` on assigned transactions.

    An assignment is rejected for an unknown trade, an unknown transaction, or
    when its batch gives the transaction two or more trades. With ``batch``
    (a column of ``assignments``) batches apply in that column's order and a
    later accepted assignment replaces an earlier one; without it all rows
    are one batch. Returns (transactions, rejected assignments).
    """
    accepted, rejected = _screen_assignments(transactions, assignments, trades, batch)
    if batch:
        accepted = (
            accepted.withColumn("_rn", F.row_number().over(
                Window.partitionBy(*ASSIGNMENT_KEY).orderBy(F.col(batch).desc())
            ))
            .filter(F.col("_rn") == 1)
            .drop("_rn", batch)
        )
    updated = transactions.join(
        accepted.withColumnRenamed("trade_id", "_new_trade"), list(ASSIGNMENT_KEY), "left"
    ).withColumn("trade_id", F.coalesce(F.col("_new_trade"), F.col("trade_id")))
    return updated.select(*transactions.columns), rejected


def unassigned_rows(
    view: DataFrame, assigned: DataFrame, account_id: int | None = None, search: str | None = None
) -> DataFrame:
    """View rows whose transaction has no trade, for one account, matching
    ``search`` case-insensitively in the text columns."""
    trade_ids = assigned.select(*ASSIGNMENT_KEY, F.col("trade_id").alias("_assigned"))
    rows = view.join(trade_ids, list(ASSIGNMENT_KEY), "left").filter(F.col("_assigned").isNull())
    if account_id is not None:
        rows = rows.filter(F.col("account_id") == F.lit(account_id))
    if search:
        needle = F.lit(search.lower())
        hit = F.lit(False)
        for c in SEARCHED_COLUMNS:
            hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
        rows = rows.filter(hit)
    return rows.select(*UNASSIGNED_COLUMNS)


def _unassigned_order(order_by: str, descending: bool) -> list[Column]:
    if order_by not in UNASSIGNED_COLUMNS:
        raise ValueError(f"cannot order by {order_by}; choose one of {', '.join(UNASSIGNED_COLUMNS)}")
    first = F.col(order_by)
    return [first.desc_nulls_first() if descending else first.asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in UNASSIGNED_COLUMNS if c != order_by
    ]


def unassigned_page(
    rows: DataFrame, offset: int = 0, limit: int | None = None, order_by: str = "transaction_id", descending: bool = True
) -> DataFrame:
    """Rows ordered as the journal page asks (``order_by``, then the other
    columns ascending), numbered from 1 before paging, then paged.

    With a limit only the top ``offset + limit`` rows are kept, a distributed
    top-k; without one every row is numbered by a range-partitioned sort.
    """
    order = _unassigned_order(order_by, descending)
    if limit is not None:
        top = rows.orderBy(*order).limit(offset + limit)
        # At most offset + limit rows remain, so one ordered window is cheap.
        numbered = top.withColumn(
            "row_no", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("bigint")
        )
    else:
        numbered = number_rows(rows, order, "row_no")
    return numbered.filter(F.col("row_no") > offset).select("row_no", *UNASSIGNED_COLUMNS)


def display_unassigned(page: DataFrame) -> DataFrame:
    """The page as display text: ISO dates, whole quantities, '$' amounts and
    '' for NULL."""

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return page.select(
        "row_no",
        text(F.col("transaction_id")).alias("transaction_id"),
        text(F.date_format("date", "yyyy-MM-dd")).alias("date"),
        text(F.col("order_id")).alias("order_id"),
        text(F.col("description")).alias("description"),
        text(F.col("quantity").cast("bigint")).alias("quantity"),
        text(F.col("symbol")).alias("symbol"),
        text(F.col("underlying")).alias("underlying"),
        dollars("commission").alias("commission"),
        dollars("fees").alias("fees"),
        text(F.col("transaction")).alias("transaction"),
        text(F.col("asset_type")).alias("asset_type"),
        text(F.date_format("expiration_date", "yyyy-MM-dd")).alias("expiration_date"),
        dollars("strike_price").alias("strike_price"),
        dollars("extended_amount").alias("extended_amount"),
    )


def unassigned_total(rows: DataFrame) -> DataFrame:
    """Sum of extended_amount (0 when none) and count of the rows, before paging."""
    return rows.agg(
        F.coalesce(F.sum("extended_amount"), F.lit(0)).cast("decimal(18,2)").alias("total"),
        F.count(F.lit(1)).alias("row_count"),
    )


def list_accounts(accounts: DataFrame) -> DataFrame:
    """account_id and name of every ledger account."""
    return accounts.select("account_id", "name")


def open_trades(trades: DataFrame) -> DataFrame:
    """Journal trades whose status is exactly 'Open'."""
    return trades.filter(F.col("status") == "Open").select(
        "trade_id",
        "user_id",
        "account_id",
        "user_trade_id",
        "type",
        "open_date",
        "close_date",
        "description",
    )


def journal_suggestions(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """The journal trade for each position's unassigned transactions.

    ``transactions`` are headers with the ``trade_id`` they are assigned to. A
    position whose other transactions belong to one trade suggests that trade;
    with none it needs a new entry, with several the user decides. It is closed
    when as much was sold as bought of every symbol.
    """
    position = ["account_id", "position_id"]
    of_positions = transactions.filter(F.col("position_id").isNotNull())
    unassigned = F.col("trade_id").isNull()
    sums = of_positions.groupBy(*position).agg(
        F.count_distinct("trade_id").alias("trades"),
        F.min("trade_id").alias("_trade"),
        F.count_if(unassigned).alias("transactions"),
        F.min(F.when(unassigned, F.col("date"))).alias("open_date"),
        F.max(F.when(unassigned, F.col("date"))).alias("close_date"),
        F.coalesce(F.sum(F.when(unassigned, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )
    quantity = F.coalesce("quantity", F.lit(0))
    still_held = (
        items.filter(F.col("transaction").isin("BUY", "SELL"))
        .join(of_positions.select(*position, "transaction_id"), ["account_id", "transaction_id"])
        .groupBy(*position, "symbol")
        .agg(F.sum(F.when(F.col("transaction") == "BUY", quantity).otherwise(-quantity)).alias("_held"))
        .filter("_held != 0")
        .select(*position)
        .distinct()
        .withColumn("_open", F.lit(True))
    )
    return sums.filter("transactions > 0").join(still_held, position, "left").select(
        *position,
        "trades",
        F.when(F.col("trades") == 1, F.col("_trade")).alias("trade_id"),
        F.when(F.col("_open"), "Open").otherwise("Closed").alias("status"),
        "transactions",
        "open_date",
        "close_date",
        "amount",
    )
