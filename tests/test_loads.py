"""Loading is idempotent and independent of batching."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tradeledger.plans.ledger import (
    LedgerSources,
    load_securities,
    load_transaction_batch,
    load_transactions,
)
from tradeledger.sources import read_ledger_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return LedgerSources(spark, f"{data_dir}/sf0.001")


def test_reload_adds_nothing(spark, src):
    root = tempfile.mkdtemp(prefix="ledger-test-")
    first = load_transactions(src, root)
    n_txn, n_items = first["transactions"].count(), first["transaction_items"].count()
    n_rejects = first["rejects"].count()
    assert n_txn == src.headers.count()
    again = load_transactions(src, root)
    assert again["transactions"].count() == n_txn
    assert again["transaction_items"].count() == n_items
    assert again["rejects"].count() == n_rejects > 0


def _reads(df, table):
    return table in df._jdf.queryExecution().executedPlan().toString()


def test_load_sorts_out_landed_records_once(spark, data_dir):
    sources = LedgerSources(spark, f"{data_dir}/sf0.001")
    load_transactions(sources, tempfile.mkdtemp(prefix="ledger-test-"))
    # Securities and later steps start from the records that the load stored.
    assert not _reads(sources.equity_items, "txn_payloads")


def test_two_batches_equal_one(spark, src):
    whole = tempfile.mkdtemp(prefix="ledger-test-")
    load_transactions(src, whole)
    split = tempfile.mkdtemp(prefix="ledger-test-")
    securities = load_securities(src, split)
    raw = src.table("txn_payloads")
    cut = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    load_transaction_batch(raw.filter(F.col("landed_at") < F.lit(cut)), src.account_map, securities, split)
    load_transaction_batch(raw.filter(F.col("landed_at") >= F.lit(cut)), src.account_map, securities, split)
    for table in ("transactions", "transaction_items"):
        assert _rows(read_ledger_table(spark, table, split)) == _rows(read_ledger_table(spark, table, whole))


def test_replay_after_items_write(spark, src):
    """A batch replayed after a stop between the items and headers writes."""
    from tradeledger.plans.ledger import append_new_items, new_batch_records

    whole = tempfile.mkdtemp(prefix="ledger-test-")
    load_transactions(src, whole)
    root = tempfile.mkdtemp(prefix="ledger-test-")
    securities = load_securities(src, root)
    raw = src.table("txn_payloads")
    append_new_items(new_batch_records(raw, src.account_map, root), securities, root)
    load_transaction_batch(raw, src.account_map, securities, root)
    for table in ("transactions", "transaction_items"):
        assert _rows(read_ledger_table(spark, table, root)) == _rows(read_ledger_table(spark, table, whole))


def test_new_rows_are_not_moved_to_find_stored_ones(spark, src, monkeypatch):
    """However large the ledger, new items and headers go straight to their tables."""
    from tradeledger.plans import ledger

    root = tempfile.mkdtemp(prefix="ledger-test-")
    securities = load_securities(src, root)
    raw = src.table("txn_payloads")
    cut = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    load_transaction_batch(raw.filter(F.col("landed_at") < cut), src.account_map, securities, root)
    plans = {}

    def append(df, name, root):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(ledger, "append_ledger_table", append)
    # So small a limit that a stored table counts as large, and a table of a few keys does not.
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")
    try:
        load_transaction_batch(raw.filter(F.col("landed_at") >= cut), src.account_map, securities, root)
    finally:
        spark.conf.set(name, before)
    assert set(plans) == {"transaction_items", "transactions"}
    assert "Join" not in plans["transactions"]
    # Only income records meet a large table, that of the securities.
    assert "[account_id" not in "".join(line for line in plans["transaction_items"].splitlines() if "SortMergeJoin" in line)


def test_deleting_accounts_keeps_unnumbered_journal_entries(spark, data_dir, monkeypatch):
    from tradeledger.plans import jobs

    root = tempfile.mkdtemp(prefix="ledger-test-")
    monkeypatch.setattr(jobs, "new_workspace", lambda spark, name: root)
    jobs.delete_accounts_cascade(spark, f"{data_dir}/sf0.001").count()
    kept = spark.read.parquet(f"{root}/trades")
    before = spark.read.parquet(f"{data_dir}/sf0.001/journal_trades.parquet").join(kept.select("trade_id"), "trade_id", "left_semi")
    columns = ["trade_id", "user_trade_id", "entered_at"]
    assert _rows(kept.select(columns)) == _rows(before.select(columns))
