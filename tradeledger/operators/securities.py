"""Securities: instruments looked up for equity legs and holdings.

The securities table resolves dividend descriptions to symbols, so it keeps
one symbol per description: per description (lower case, trailing spaces
removed) the lowest symbol wins, and a symbol that wins several descriptions
keeps only the smallest. A known symbol offered with a new description is
rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.operators.common import first_per_key
from tradeledger.operators.transactions import description_key

SECURITY_COLUMNS = ("symbol", "description", "exchange", "asset_type")


def security_lookup_keys(equity_items: DataFrame, positions: DataFrame) -> DataFrame:
    """Distinct (key_type, lookup_key): traded equities and funds by symbol,
    equity holdings by CUSIP, else symbol."""
    traded = equity_items.select(F.lit("symbol").alias("key_type"), F.col("symbol").alias("lookup_key"))
    held = positions.filter(F.col("asset_type") == "EQUITY").select(
        F.when(F.col("cusip").isNotNull(), F.lit("cusip")).otherwise(F.lit("symbol")).alias("key_type"),
        F.coalesce(F.col("cusip"), F.col("symbol")).alias("lookup_key"),
    )
    return traded.unionByName(held).filter(F.col("lookup_key").isNotNull()).distinct()


def upsert_securities(
    existing: DataFrame | None, instruments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Insert instruments whose description is not yet stored.

    ``instruments`` are rows of ``read_instruments``. Returns (securities,
    report) where the report marks each usable input row 'created' when its
    (symbol, description) entered the table and 'exists' otherwise.
    """
    rows = instruments.filter(F.col("symbol").isNotNull() & F.col("description").isNotNull()).withColumn(
        "_key", description_key(F.col("description"))
    )
    candidates = rows
    if existing is not None:
        known = existing.select(description_key(F.col("description")).alias("_key"))
        candidates = candidates.join(known, "_key", "left_anti").join(
            existing.select("symbol"), "symbol", "left_anti"
        )
    by_key = candidates.groupBy("_key").agg(F.min("symbol").alias("symbol"))
    by_symbol = by_key.groupBy("symbol").agg(F.min("_key").alias("_key"))
    kept = candidates.join(by_symbol, ["symbol", "_key"], "left_semi")
    created = first_per_key(kept, ["symbol"], ["fetched_at", "description", "exchange", "asset_type"]).select(
        *SECURITY_COLUMNS
    )
    table = created if existing is None else existing.select(*SECURITY_COLUMNS).unionByName(created)
    report = rows.join(
        by_symbol.withColumn("_created", F.lit(True)), ["symbol", "_key"], "left"
    ).select(
        "lookup_key",
        "fetched_at",
        "symbol",
        "description",
        F.when(F.col("_created"), F.lit("created")).otherwise(F.lit("exists")).alias("outcome"),
    )
    return table, report


def refresh_securities(keys: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Securities from the lookup responses of the needed keys.

    Returns (securities, keys with no response)."""
    wanted = keys.select("lookup_key").distinct()
    used = instruments.join(wanted, "lookup_key", "left_semi")
    securities, _ = upsert_securities(None, used)
    missing = keys.join(instruments.select("lookup_key").distinct(), "lookup_key", "left_anti")
    return securities, missing
