"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key under a total order.

    Written as ``row_number() = 1`` so Spark plans a per-partition group limit
    before the shuffle: repeated keys are thinned map-side and a hot key ships
    one row per task, not all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def spread_null_key(key: Column, spread: Column) -> Column:
    """A join key whose NULLs are spread over distinct negative values.

    In an outer join Spark hashes every NULL key to one partition; replacing
    them by negative values derived from ``spread`` keeps those rows evenly spread. Join on this
    together with ``key IS NOT NULL`` so the substitutes never match.
    """
    return F.coalesce(key, F.lit(-1) - F.pmod(F.xxhash64(spread), F.lit(1 << 40)))


def running_totals(
    df: DataFrame, order: Sequence[Column | str], totals: Mapping[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add running totals in a total order, restarting for each ``within``
    group, without moving a whole group to one task.

    ``totals`` maps new column names to the values to add up; a row's own value
    counts. Rows are range-partitioned on (group, order) and checkpointed, so
    partition ids are stable and a large group spans many partitions. Each
    partition adds up its own rows; a small table of sums per (partition,
    group) gives every partition what its group's earlier partitions hold.
    Rows with a NULL in ``within`` are left out.
    """
    from tradeledger.session import cut_lineage

    names, keys = list(totals), [F.col(c) for c in within]
    ranged = cut_lineage(
        df.withColumns(dict(totals)).repartitionByRange(*keys, *order).withColumn("_pid", F.spark_partition_id())
    )
    so_far = Window.partitionBy("_pid", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = ranged.groupBy("_pid", *within).agg(*(F.sum(n).alias(n) for n in names))
    group = list(within) if within else [F.lit(0)]
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_pid", *within, *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_before_{n}") for n in names))
    # One row per (partition, group): bounded by partitions plus groups.
    local = ranged.select("*", *(F.sum(n).over(so_far).alias(f"_local_{n}") for n in names))
    return (
        local.join(before, ["_pid", *within])
        .withColumns({n: F.col(f"_local_{n}") + F.col(f"_before_{n}") for n in names})
        .drop("_pid", *(f"_{part}_{n}" for part in ("local", "before") for n in names))
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str = "row_no", within: Sequence[str] = ()
) -> DataFrame:
    """Number rows 1..n in a total order, restarting for each ``within`` group,
    without moving a whole group to one task (see ``running_totals``)."""
    return running_totals(df, order, {name: F.lit(1).cast("bigint")}, within)


HOT_SHARE = 1000
_HOT_PARTS = 64


def spread_join(rows: DataFrame, table: DataFrame, keys: Sequence[str], spread: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per key, where one key may hold
    any share of ``rows``.

    Keys with more than a thousandth of all rows number under a thousand, so
    their list is safe to broadcast. Their rows are dealt over 64 parts by
    ``spread``, a column that differs between them, and the table's row is
    repeated for each part. ``rows`` is read twice; pass a stored frame.
    """
    least = rows.count() // HOT_SHARE
    hot = rows.groupBy(*keys).count().filter(F.col("count") > least).select(*keys, F.lit(True).alias("_hot"))
    part = F.pmod(F.xxhash64(spread), F.lit(_HOT_PARTS)).cast("int")
    missing = F.greatest(*(F.col(k).isNull() for k in keys), F.lit(False))
    dealt = rows.join(F.broadcast(hot), list(keys), "left").withColumn(
        "_part", F.when(F.col("_hot") | missing, part).otherwise(0)
    )
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(_HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = table.join(F.broadcast(hot), list(keys), "left").withColumn("_part", F.explode(parts))
    return dealt.drop("_hot").join(repeated.drop("_hot"), [*keys, "_part"], how).drop("_part")
