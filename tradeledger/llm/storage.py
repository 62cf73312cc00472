"""Written intermediate tables, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.session import written

__all__ = ["unused_name", "written"]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as ``df`` needs to keep its own columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
