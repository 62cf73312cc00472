"""Position snapshots: one ledger row per holding, newest snapshot flagged.

Every snapshot is kept as history. ``latest = 'Y'`` marks the rows of each
account's newest applicable snapshot only, so a holding missing from it drops
out and an empty newest snapshot leaves the account without current holdings.
A snapshot whose first holding lacks ``shortQuantity`` is malformed and is
ignored entirely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions import money, utc_wall_clock, wall_clock_time
from tradeledger.sources.accounts import attach_account
from tradeledger.sources.snapshots import distinct_snapshots

POSITION_COLUMNS = (
    "account_id",
    "date",
    "ordinal",
    "asset_type",
    "short_quantity",
    "long_quantity",
    "average_price",
    "market_value",
    "net_change",
    "cusip",
    "symbol",
    "underlying",
    "description",
    "maturity_date",
    "latest",
)


def resolved_snapshots(raw: DataFrame, amap: DataFrame) -> DataFrame:
    """Distinct snapshots of resolved accounts with their header facts:
    account_id, snapshot_at, date (UTC wall clock to the second), holdings,
    first_has_short, applicable and the holdings array."""
    snaps = attach_account(distinct_snapshots(raw), F.col("securitiesAccount.accountNumber"), amap)
    positions = F.col("securitiesAccount.positions")
    holdings = F.coalesce(F.size(positions), F.lit(0))
    first_has_short = F.when(holdings > 0, F.get(positions, 0)["shortQuantity"].isNotNull())
    return snaps.select(
        "account_id",
        "snapshot_at",
        utc_wall_clock(F.date_trunc("second", "snapshot_at")).alias("date"),
        holdings.cast("int").alias("holdings"),
        first_has_short.alias("first_has_short"),
        ((holdings == 0) | first_has_short).alias("applicable"),
        positions.alias("positions"),
    )


def position_rows(snapshots: DataFrame, latest: str = "Y") -> DataFrame:
    """One ledger row per holding of the given resolved snapshots."""
    p = F.col("p")
    inst = p["instrument"]
    kind = F.coalesce(inst["putCall"], inst["assetType"])
    return snapshots.select(
        "account_id", "date", F.posexplode("positions").alias("ordinal", "p")
    ).select(
        "account_id",
        "date",
        "ordinal",
        F.when(kind == "COLLECTIVE_INVESTMENT", F.lit("EQUITY")).otherwise(kind).alias("asset_type"),
        money(p["shortQuantity"]).alias("short_quantity"),
        money(p["longQuantity"]).alias("long_quantity"),
        money(p["averagePrice"]).alias("average_price"),
        money(p["marketValue"]).alias("market_value"),
        money(F.coalesce(inst["netChange"], F.lit(0).cast("decimal(20,8)"))).alias("net_change"),
        inst["cusip"].alias("cusip"),
        inst["symbol"].alias("symbol"),
        F.coalesce(inst["underlyingSymbol"], inst["symbol"]).alias("underlying"),
        inst["description"].alias("description"),
        wall_clock_time(inst["maturityDate"]).alias("maturity_date"),
        F.lit(latest).alias("latest"),
    )


def _flag_newest(rows: DataFrame, newest: DataFrame) -> DataFrame:
    """Set latest on rows of accounts listed in ``newest`` (account_id,
    _newest); other accounts keep their flags."""
    j = rows.join(newest, "account_id", "left")
    flag = (
        F.when(F.col("_newest").isNull(), F.col("latest"))
        .when(F.col("date") == F.col("_newest"), F.lit("Y"))
        .otherwise(F.lit("N"))
    )
    return j.withColumn("latest", flag).select(*POSITION_COLUMNS)


def apply_position_snapshots(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append applicable incoming snapshots to the position history and move
    the latest flag to each account's newest snapshot.

    ``incoming`` are resolved snapshots (see ``resolved_snapshots``). The
    newest time comes from snapshot headers, so an empty newest snapshot
    clears the account's flags.
    """
    applicable = incoming.filter(F.col("applicable"))
    newest_incoming = applicable.groupBy("account_id").agg(F.max("date").alias("_in_newest"))
    newest_history = history.groupBy("account_id").agg(F.max("date").alias("_hist_newest"))
    newest = newest_incoming.join(newest_history, "account_id", "left").select(
        "account_id", F.greatest("_in_newest", "_hist_newest").alias("_newest")
    )
    rows = history.select(*POSITION_COLUMNS).unionByName(position_rows(applicable))
    return _flag_newest(rows, newest)


def refresh_positions(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All applicable snapshots as position rows, newest per account flagged.

    Returns (positions, ignored snapshots with reason)."""
    applicable = snapshots.filter(F.col("applicable"))
    newest = applicable.groupBy("account_id").agg(F.max("date").alias("_newest"))
    rows = _flag_newest(position_rows(applicable, latest="N"), newest)
    ignored = snapshots.filter(~F.col("applicable")).select(
        "account_id", "snapshot_at", F.lit("first holding has no shortQuantity").alias("reason")
    )
    return rows, ignored


def split_snapshots(snapshots: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(before, at or after) cutoff by snapshot time."""
    at = F.lit(cutoff)
    return snapshots.filter(F.col("snapshot_at") < at), snapshots.filter(F.col("snapshot_at") >= at)
