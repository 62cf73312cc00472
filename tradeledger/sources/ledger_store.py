"""Saving and loading ledger tables.

A ledger is a folder with one Parquet table per ledger table. Rows are cast
to the table's schema and missing columns get their defaults, so every writer
produces the same layout. Tables are append-only: loaders compute the rows to
add and ``append_ledger_table`` writes them, which keeps reruns idempotent
when the caller anti-joins first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.schemas import LEDGER_DEFAULTS, LEDGER_TABLES, ledger_schema


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast rows to a ledger schema, filling defaults and NULL for missing columns."""
    schema = ledger_schema(name)
    defaults = LEDGER_DEFAULTS.get(name, {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in present else F.lit(None)
        if field.name in defaults:
            value = F.coalesce(value, F.lit(defaults[field.name]))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def ledger_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_ledger_table(df: DataFrame, name: str, root: str, mode: str = "overwrite") -> DataFrame:
    """Write rows as ledger table ``name`` under ``root`` and load them back."""
    if name not in LEDGER_TABLES:
        raise ValueError(f"unknown ledger table {name!r}")
    conform(df, name).write.mode(mode).parquet(ledger_path(root, name))
    return read_ledger_table(df.sparkSession, name, root)


def append_ledger_table(df: DataFrame, name: str, root: str) -> None:
    """Append rows to ledger table ``name`` under ``root``."""
    conform(df, name).write.mode("append").parquet(ledger_path(root, name))


def append_report(df: DataFrame, name: str, root: str) -> None:
    """Append what a job counted, skipped or rejected to table ``_<name>`` under ``root``."""
    df.write.mode("append").parquet(ledger_path(root, f"_{name}"))


def read_ledger_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Load ledger table ``name``; an absent table reads as empty."""
    path = ledger_path(root, name)
    schema = ledger_schema(name)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
