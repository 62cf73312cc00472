"""Building the ledger from landed payloads.

``LedgerSources`` reads the landed payloads and caller-filled tables of one folder and
derives the lazy DataFrames every job starts from (resolved accounts,
accepted records, winning records, order pulls, snapshots, securities).
The ``load_*``/``refresh_*``/``publish_*`` functions persist ledger tables
under a ledger root and return them read back, so later steps start from
stored data rather than from a long lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators import calendar as cal
from tradeledger.operators import orders as ords
from tradeledger.operators import positions as pos
from tradeledger.operators import securities as sec
from tradeledger.operators import transactions as txn
from tradeledger.session import shared, written
from tradeledger.sources.ledger_store import append_report
from tradeledger.sources import (
    accepted_rows,
    account_map,
    append_ledger_table,
    attach_account,
    read_input,
    read_instruments,
    read_ledger_table,
    read_transaction_records,
    record_keys,
    rejected_rows,
    resolve_accounts,
    unresolved_rows,
    whole_records,
    write_ledger_table,
)

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.date(2024, 6, 28)
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=UTC)


@dataclass
class LedgerSources:
    """The landed payloads and caller-filled tables of one folder."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_input(self.spark, self.base, name)
        return self._cache[name]

    def release(self) -> None:
        """Drop the frames this instance keeps for reuse (see ``shared``)."""
        for name in ("winners", "snapshots", "order_pulls", "securities"):
            frame = self.__dict__.get(name)
            if frame is not None:
                frame.unpersist()

    # ------------------------------------------------------------ accounts
    @cached_property
    def resolved_accounts(self) -> DataFrame:
        return resolve_accounts(self.table("linked_accounts"), self.table("ledger_accounts"))

    @cached_property
    def account_map(self) -> DataFrame:
        """Stored, so that Spark sees how small it is and joins payloads to it without
        sorting them by account, where one account may hold any share of the rows."""
        return written(account_map(self.resolved_accounts), "accounts")

    # -------------------------------------------------------- transactions
    @cached_property
    def _read(self) -> tuple[DataFrame, DataFrame]:
        return read_transaction_records(self.table("txn_payloads"))

    @property
    def accepted_records(self) -> DataFrame:
        return self._read[0]

    @property
    def read_rejects(self) -> DataFrame:
        return self._read[1]

    @cached_property
    def records(self) -> DataFrame:
        """Accepted records whose file account resolves, with account_id."""
        return attach_account(self.accepted_records, "file_account_number", self.account_map)

    @cached_property
    def unknown_account_records(self) -> DataFrame:
        return unresolved_rows(self.accepted_records, "file_account_number", self.account_map)

    @cached_property
    def record_keys(self) -> DataFrame:
        return record_keys(self.table("txn_payloads"))

    @cached_property
    def winners(self) -> DataFrame:
        return self._winners()

    def _winners(self, stored: DataFrame | None = None) -> DataFrame:
        """Winning records; with the keys of ``stored`` transactions also whether each is one (``_stored``)."""
        keyed = attach_account(accepted_rows(self.record_keys), "file_account_number", self.account_map)
        chosen = txn.winning_records(keyed)
        if stored is not None:
            known = stored.select("account_id", F.col("transaction_id").alias("activityId")).distinct()
            chosen = chosen.join(known.withColumn("_known", F.lit(True)), list(txn.TRANSACTION_KEY), "left")
            chosen = chosen.withColumn("_stored", F.col("_known").isNotNull()).drop("_known")
        return whole_records(chosen, self.table("txn_payloads"))

    def store_winners(self) -> None:
        """Store the winning records, for a job whose headers, items and securities all
        start from them; call it before these are taken."""
        self.winners = written(self.winners, "records")

    @cached_property
    def headers(self) -> DataFrame:
        return txn.transaction_headers(self.winners)

    @cached_property
    def equity_items(self) -> DataFrame:
        return txn.transaction_items(self.winners, only=["equity"])

    @cached_property
    def items(self) -> DataFrame:
        return txn.transaction_items(txn.with_income_symbols(self.winners, self.securities))

    # ------------------------------------------------------------ positions
    @cached_property
    def snapshots(self) -> DataFrame:
        return pos.resolved_snapshots(self.table("position_payloads"), self.account_map)

    def store_snapshots(self) -> None:
        """Store the distinct snapshots, for a job whose securities and positions both start
        from them; call it before these are taken."""
        self.snapshots = written(self.snapshots, "snapshots")

    @cached_property
    def position_rows(self) -> DataFrame:
        return pos.position_rows(self.snapshots)

    @cached_property
    def positions(self) -> DataFrame:
        return pos.refresh_positions(self.snapshots)[0]

    # ----------------------------------------------------------- securities
    @cached_property
    def instruments(self) -> DataFrame:
        return read_instruments(self.table("instrument_payloads"))

    @cached_property
    def lookup_keys(self) -> DataFrame:
        return sec.security_lookup_keys(self.equity_items, self.position_rows)

    @cached_property
    def _securities(self) -> tuple[DataFrame, DataFrame]:
        return sec.refresh_securities(self.lookup_keys, self.instruments)

    @cached_property
    def securities(self) -> DataFrame:
        return shared(self._securities[0])

    @property
    def missing_securities(self) -> DataFrame:
        """Needed lookup keys without a response."""
        return self._securities[1]

    # --------------------------------------------------------------- orders
    @cached_property
    def order_pulls(self) -> DataFrame:
        return ords.order_pulls(self.table("order_payloads"), self.account_map)

    @cached_property
    def refreshed_orders(self) -> tuple[DataFrame, DataFrame]:
        """Chosen pulls and counts per day of the daily refresh (see ``ords.refresh_orders``)."""
        return ords.refresh_orders(ords.resolved_pulls(self.table("order_payloads"), self.account_map))

    @property
    def orders(self) -> DataFrame:
        """Final order headers of the daily refresh."""
        return ords.order_headers(self.refreshed_orders[0])

    # ------------------------------------------------------------- calendar
    def holidays(self, start=cal.DEFAULT_START, end=cal.DEFAULT_END) -> DataFrame:
        return cal.us_holidays(self.table("holiday_rules"), start, end)

    def calendar(self, as_of=DEFAULT_AS_OF, start=cal.DEFAULT_START, end=cal.DEFAULT_END) -> DataFrame:
        return cal.build_calendar(self.spark, as_of, start, end, self.holidays(start, end))


# -------------------------------------------------------------------- loads


def stored_near(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose transaction ids lie in stretches that ``records`` touch.

    Brokers number transactions roughly by time, and each load stores its rows
    sorted by id. So the scan skips most files of earlier loads, and a small
    batch reads little of a large ledger. At most 65 stretches are gathered.
    """
    ids = records.select(F.col("activityId").alias("id"))
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return stored.limit(0)
    width = (high - low) // 64 + 1
    stretches = ids.groupBy(F.floor((F.col("id") - low) / width)).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    touched = (F.col("transaction_id").between(r.first, r.last) for r in stretches.select("first", "last").collect())
    return stored.filter(reduce(Column.__or__, touched))


def new_batch_records(raw: DataFrame, amap: DataFrame, root: str) -> DataFrame:
    """The batch's records that are new to the ledger at ``root``, first per
    key, materialised so later writes cannot change them."""
    return _new_records(raw, record_keys(raw), amap, root)


def _new_records(raw: DataFrame, keys: DataFrame, amap: DataFrame, root: str) -> DataFrame:
    accepted = accepted_rows(keys)
    records = attach_account(accepted, "file_account_number", amap)
    stored = stored_near(read_ledger_table(raw.sparkSession, "transactions", root), accepted)
    fresh = txn.new_transactions(records, stored.select("account_id", "transaction_id"))
    return written(whole_records(fresh, raw), "records")


def append_new_items(fresh: DataFrame, securities: DataFrame, root: str) -> None:
    """Append the items of new records not already stored (by item key).

    New records have stored items only after a load that was stopped before its
    headers were written. Those items' keys are stored first, so that Spark sees
    how few they are and leaves the new items, which are many, where they are.
    """
    stored = stored_near(read_ledger_table(fresh.sparkSession, "transaction_items", root), fresh)
    key = list(txn.ITEM_COLUMNS[:4])
    new_keys = fresh.select("account_id", F.col("activityId").alias("transaction_id"))
    left_behind = written(stored.select(*key).join(new_keys, ["account_id", "transaction_id"], "left_semi"), "stored-items")
    items = txn.transaction_items(txn.with_income_symbols(fresh, securities)).join(left_behind, key, "left_anti")
    append_ledger_table(items.sortWithinPartitions("transaction_id"), "transaction_items", root)


def append_new_headers(fresh: DataFrame, root: str) -> None:
    """Append the headers of new records, which are those whose header is not stored."""
    headers = txn.transaction_headers(fresh)
    append_ledger_table(headers.sortWithinPartitions("transaction_id"), "transactions", root)


def append_rejects(keys: DataFrame, amap: DataFrame, root: str) -> None:
    """Record skipped files, unknown accounts and incomplete records with a
    reason; those already recorded are not added again."""
    unknown = unresolved_rows(accepted_rows(keys), "file_account_number", amap)
    rows = rejected_rows(keys).unionByName(
        unknown.select("source_file", "record_no", "landed_at", F.lit("unknown account").alias("reason"))
    )
    _append_unseen(rows, ["source_file", "record_no", "reason"], "rejects", root)


def append_load_counts(keys: DataFrame, amap: DataFrame, fresh: DataFrame, root: str, load_id: str) -> None:
    """Record one load's files read and skipped and its new and known
    transactions, once for each ``load_id``."""
    records = attach_account(accepted_rows(keys), "file_account_number", amap)
    read = records.agg(F.count_distinct("source_file").alias("files_read"), F.count(F.lit(1)).alias("records"))
    landed = keys.agg(F.count_distinct("source_file").alias("files"))
    new = fresh.agg(F.count(F.lit(1)).alias("new_transactions"))
    # One row each.
    counts = read.crossJoin(landed).crossJoin(new).select(
        "files_read",
        (F.col("files") - F.col("files_read")).alias("files_skipped"),
        "new_transactions",
        (F.col("records") - F.col("new_transactions")).alias("skipped_transactions"),
        F.lit(load_id).alias("load_id"),
    )
    _append_unseen(counts, ["load_id"], "loads", root)


def _append_unseen(rows: DataFrame, key: list[str], name: str, root: str) -> None:
    """Append to report ``_<name>`` the rows whose key it lacks; NULLs are equal."""
    path = f"{root.rstrip('/')}/_{name}"
    # An empty write creates the table for a first load.
    rows.limit(0).write.mode("append").parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path).alias("stored")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in key]
    rows.alias("new").join(stored, same, "left_anti").write.mode("append").parquet(path)


def load_transaction_batch(
    raw: DataFrame, amap: DataFrame, securities: DataFrame, root: str, load_id: str | None = None
) -> DataFrame:
    """Load one batch of landed transaction rows onto the ledger at ``root``.

    Records are new if their header is not stored. Their items are written
    before their headers and anti-joined against the stored items, so replaying
    a batch after a failure between the two writes adds no duplicates. Transactions already stored are skipped: the stored row
    always wins. A replay passes the same ``load_id``, under which the batch's
    counts are stored once. Returns the batch's new records.
    """
    # New records, rejects and counts all start from here.
    keys = shared(record_keys(raw))
    fresh = _new_records(raw, keys, amap, root)
    _append_load(keys, fresh, amap, securities, root, load_id)
    keys.unpersist()
    return fresh


def _append_load(
    keys: DataFrame, fresh: DataFrame, amap: DataFrame, securities: DataFrame, root: str, load_id: str | None = None
) -> None:
    append_new_items(fresh, securities, root)
    append_new_headers(fresh, root)
    append_rejects(keys, amap, root)
    append_load_counts(keys, amap, fresh, root, load_id or uuid.uuid4().hex)


def load_securities(sources: LedgerSources, root: str) -> DataFrame:
    """Write the securities table from the needed lookups and read it back."""
    return write_ledger_table(sources.securities, "securities", root)


def load_transactions(sources: LedgerSources, root: str) -> dict[str, DataFrame]:
    """Batch load of all landed transaction files onto the ledger at ``root``.

    Securities are loaded first so income symbols resolve. They and the load
    start from the same winning records, which are stored once. Returns the
    stored transactions, items, securities and rejects, read back.
    """
    spark = sources.spark
    keys = sources.record_keys = shared(sources.record_keys)
    stored = stored_near(read_ledger_table(spark, "transactions", root), accepted_rows(keys))
    winners = written(sources._winners(stored), "records")
    sources.winners = winners.drop("_stored")
    securities = load_securities(sources, root)
    fresh = winners.filter(~F.col("_stored")).drop("_stored")
    _append_load(keys, fresh, sources.account_map, securities, root)
    keys.unpersist()
    return {
        "transactions": read_ledger_table(spark, "transactions", root),
        "transaction_items": read_ledger_table(spark, "transaction_items", root),
        "securities": securities,
        "rejects": spark.read.parquet(f"{root.rstrip('/')}/_rejects"),
    }


def refresh_orders_into(sources: LedgerSources, root: str) -> dict[str, DataFrame]:
    """Fold all order pulls into the order and leg tables at ``root``."""
    chosen, counts = sources.refreshed_orders
    # Both writes read the chosen pulls; neither depends on the other's output.
    chosen = shared(chosen)
    headers = write_ledger_table(ords.order_headers(chosen), "broker_orders", root)
    legs = write_ledger_table(ords.order_legs(chosen), "order_items", root)
    append_report(counts, "order_counts", root)
    return {"broker_orders": headers, "order_items": legs, "batch_counts": counts, "chosen": chosen}


def refresh_positions_into(sources: LedgerSources, root: str) -> dict[str, DataFrame]:
    """Load all applicable snapshots into the positions table at ``root``."""
    rows, ignored = pos.refresh_positions(sources.snapshots)
    append_report(ignored, "ignored_snapshots", root)
    return {"positions": write_ledger_table(rows, "positions", root), "ignored": ignored}


def publish_market_calendar(
    sources: LedgerSources, root: str, as_of=DEFAULT_AS_OF, start=cal.DEFAULT_START, end=cal.DEFAULT_END
) -> DataFrame:
    """Write the calendar table from the holiday rules and read it back."""
    return write_ledger_table(sources.calendar(as_of, start, end), "calendar", root)
