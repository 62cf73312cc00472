"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type; direction, repeats, NULL
    ends and self-links do not matter. Returns (node, component) for each node
    that has a link to another one.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then hands its smaller
    neighbours (and itself) on likewise. Each step is an aggregate and a join, so no
    neighbourhood is ever gathered in one place, and the number of rounds
    grows with the logarithm of the component size.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = written(
        links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    seen = None
    while (now := _signature(stars)) != seen:
        seen = now
        stars = written(_small_star(_large_star(stars)), "links")
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    lowest = both.groupBy("node").agg(F.min("other").alias("best"))
    lowest = lowest.select("node", F.least("node", "best").alias("low"))
    return both.filter(F.col("other") > F.col("node")).join(lowest, "node").select(F.col("other").alias("high"), "low")


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("high").agg(F.min("low").alias("best"))
    handed = links.join(lowest, "high").filter("low != best").select(F.col("low").alias("high"), F.col("best").alias("low"))
    return handed.union(lowest).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    )
