"""Landed position documents and instrument lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_snapshots(raw: DataFrame) -> DataFrame:
    """Position documents with exact copies removed.

    An account never has two snapshots at the same instant, so the account
    text and the snapshot time identify a document.
    """
    return raw.withColumn("_acct_text", F.col("securitiesAccount.accountNumber")).dropDuplicates(
        ["_acct_text", "snapshot_at"]
    ).drop("_acct_text")


def snapshot_headers(raw: DataFrame) -> DataFrame:
    """One row per snapshot: account_number, snapshot_at (to the second),
    holdings and first_has_short (NULL when there are no holdings)."""
    positions = F.col("securitiesAccount.positions")
    holdings = F.coalesce(F.size(positions), F.lit(0))
    return distinct_snapshots(raw).select(
        F.col("securitiesAccount.accountNumber").alias("account_number"),
        F.date_trunc("second", "snapshot_at").alias("snapshot_at"),
        holdings.cast("int").alias("holdings"),
        F.when(holdings > 0, F.get(positions, 0)["shortQuantity"].isNotNull()).alias(
            "first_has_short"
        ),
    )


def read_position_snapshots(raw: DataFrame) -> DataFrame:
    """Landed position documents, one row per account snapshot."""
    return snapshot_headers(raw)


def read_instruments(raw: DataFrame) -> DataFrame:
    """The first instrument of each lookup response; empty responses dropped."""
    first = F.get(F.col("instruments"), 0)
    return raw.filter(F.coalesce(F.size("instruments"), F.lit(0)) > 0).select(
        "lookup_key",
        "fetched_at",
        first["symbol"].alias("symbol"),
        first["description"].alias("description"),
        first["exchange"].alias("exchange"),
        first["assetType"].alias("asset_type"),
    )
