"""Split documents into shards that are equal in bytes, words and rows at once.

Copies of one text stay together. Large groups of copies are packed as they
are; the many small ones are first gathered by hash into bundles, so the packing
decides over a bounded number of units however large the table is. Units are
placed from large to small, each on the shard whose free space points most in
its direction: the largest dot product of the unit's sizes and the shard's
residual capacity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.storage import written

SHARDS = 16
BUNDLES = 16_384  # units for the small groups
LARGE_SHARE = 1 / 1024  # of all bytes or rows; larger groups are units of their own
_SIZES = ("size", "words", "rows")


def sized_documents(docs: DataFrame) -> DataFrame:
    """Size of every document: UTF-8 bytes plus one, words, and its text's hashes. NULL texts have no bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.size(F.split(text, r"\s+")).cast("bigint").alias("words"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )


def pack_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document.

    ``docs`` needs doc_id and text. Returns one row per input row: doc_id, size,
    text_crc32, shard (from 0) and slot (from 0, without gaps in a shard).
    Equal texts share a shard, except a group larger than a shard, which is
    divided by a hash of its ids. NULL texts count as empty; an empty table
    gives an empty result.
    """
    sized = written(sized_documents(docs), "sizes")
    total = sized.agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")).first()
    if not total["rows"]:
        return sized.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))

    # Large groups are fewer than 2 / LARGE_SHARE; each is numbered in parts as small as a bundle.
    share = F.greatest(F.sum("size") / F.lit(total["size"]), F.count(F.lit(1)) / F.lit(total["rows"]))
    large = sized.groupBy("group").agg(share.alias("share")).filter(F.col("share") > LARGE_SHARE)
    large = large.select("group", F.ceil(F.col("share") * BUNDLES).alias("parts"))
    placed = sized.join(F.broadcast(large), "group", "left").withColumns(
        {
            "unit": F.when(F.col("parts").isNull(), F.pmod("group", F.lit(BUNDLES))).otherwise(F.col("group")),
            "part": F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts"), F.lit(-1)),
        }
    )
    cells = placed.groupBy("unit", "part").agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows"))
    # Fewer than 4 * BUNDLES rows of numbers.
    plan = _plan(cells.toPandas(), shards)
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, "unit long, part long, shard int, before long"))
    inside = F.row_number().over(Window.partitionBy("unit", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    return placed.withColumn("inside", inside).join(plan, ["unit", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).alias("slot")
    )


def _plan(cells: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Shard of every cell and the number of rows before it in that shard."""
    cells = cells.sort_values(["unit", "part"], ignore_index=True)
    sizes = cells[list(_SIZES)].to_numpy(np.float64)
    sizes /= sizes.sum(axis=0)
    whole = pd.Series(sizes.max(axis=1)).groupby(cells["unit"]).transform("sum")
    # A group that exceeds a shard is packed part by part.
    single = (whole > 1 / shards).to_numpy()
    units = pd.factorize(pd.Series(np.where(single, cells.index, -1)).astype(str) + "/" + cells["unit"].astype(str))[0]
    packed = np.zeros((units.max() + 1, sizes.shape[1]))
    np.add.at(packed, units, sizes)
    cells["shard"] = place_units(packed, shards)[units]
    cells["before"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    return cells[["unit", "part", "shard", "before"]]


def place_units(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard for every unit, by the largest dot product with residual capacity."""
    free = np.full((shards, sizes.shape[1]), 1 / shards)
    shard = np.zeros(len(sizes), dtype=np.int64)
    for unit in np.argsort(-sizes.max(axis=1), kind="stable"):
        best = int((free @ sizes[unit]).argmax())
        shard[unit] = best
        free[best] -= sizes[unit]
    return shard
