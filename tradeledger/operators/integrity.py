"""Ledger integrity: key, required-column and parent rules, and cascading deletes.

Parquet enforces no constraints, so the rules a database would enforce are
checked as jobs: every broken rule becomes a row, and deletes compute the
next version of each table with dependants removed (or refused where the
schema restricts them). Inputs are never modified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.schemas import LEDGER_KEYS, LEDGER_PARENTS, LEDGER_REQUIRED, LEDGER_UNIQUE

Parent = tuple[str, tuple[str, ...], str, tuple[str, ...], str]

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key")


def _key_text(cols: Sequence[str]) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def _violation(df: DataFrame, table: str, rule: str, column: str | Column, key: Sequence[str]) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        (F.lit(column) if isinstance(column, str) else column).alias("column_name"),
        _key_text(key).alias("row_key"),
    )


def constraint_violations(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]] = LEDGER_KEYS,
    required: Mapping[str, Sequence[str]] = LEDGER_REQUIRED,
    parents: Sequence[Parent] = LEDGER_PARENTS,
    unique: Sequence[tuple[str, Sequence[str]]] = LEDGER_UNIQUE,
) -> DataFrame:
    """One row per broken rule and offending key: duplicate primary or other
    unique keys, NULLs in required columns and references to missing parents.
    A key with a NULL is no duplicate, and a NULL reference is not a missing
    parent. Only tables present in ``tables`` are checked."""
    parts: list[DataFrame] = []
    for name, key in [*keys.items(), *unique]:
        if name not in tables:
            continue
        df = tables[name]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        dup = df.filter(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        parts.append(_violation(dup, name, "duplicate_key", ",".join(key), key))
    for name, cols in required.items():
        if name not in tables:
            continue
        df = tables[name]
        key = keys.get(name, ())
        if cols:
            # One pass over the table checks all its columns.
            missing = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in cols)))
            nulls = df.select("*", F.explode(missing).alias("_missing"))
            parts.append(_violation(nulls, name, "null_required", F.col("_missing"), key))
    for child, ccols, parent, pcols, _ in parents:
        if child not in tables or parent not in tables:
            continue
        cdf = tables[child]
        refs = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ccols])
        pkeys = tables[parent].select(*[F.col(p).alias(c) for c, p in zip(ccols, pcols)]).distinct()
        orphans = cdf.filter(refs).join(pkeys, list(ccols), "left_anti")
        parts.append(_violation(orphans, child, "missing_parent", ",".join(ccols), keys.get(child, ccols)))
    if not parts:
        raise ValueError("no tables to check")
    return reduce(DataFrame.unionByName, parts).distinct()


def cascade_delete(
    tables: Mapping[str, DataFrame],
    table: str,
    keys: DataFrame,
    table_keys: Mapping[str, Sequence[str]] = LEDGER_KEYS,
    parents: Sequence[Parent] = LEDGER_PARENTS,
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Delete rows of ``table`` named by ``keys`` with their dependants.

    A key whose row has dependants under a restricting rule is refused.
    Cascading rules are followed through the schema graph (for example
    account -> transactions -> transaction items). Returns (next version of
    every changed table, one row per table reached with rows_removed, refused
    keys).
    """
    key_cols = list(table_keys[table])
    doomed: dict[str, DataFrame] = {table: keys.select(*key_cols).distinct()}
    refused = None
    for child, ccols, parent, pcols, action in parents:
        if parent != table or action != "restrict" or child not in tables:
            continue
        refs = tables[child].select(*[F.col(c).alias(p) for c, p in zip(ccols, pcols)]).distinct()
        blocked = doomed[table].join(refs, list(pcols), "left_semi")
        refused = blocked if refused is None else refused.unionByName(blocked)
    if refused is not None:
        doomed[table] = doomed[table].join(refused, key_cols, "left_anti")
    order = [table]
    frontier = [table]
    while frontier:
        parent_name = frontier.pop(0)
        for child, ccols, parent, pcols, action in parents:
            if parent != parent_name or action != "cascade" or child not in tables or child in doomed:
                continue
            parent_keys = doomed[parent_name].select(*[F.col(p).alias(c) for c, p in zip(ccols, pcols)])
            doomed[child] = tables[child].join(parent_keys.distinct(), list(ccols), "left_semi").select(
                *table_keys[child]
            ).distinct()
            order.append(child)
            frontier.append(child)
    next_tables: dict[str, DataFrame] = {}
    counts = []
    for name in order:
        k = list(table_keys[name])
        current = tables[name]
        next_tables[name] = current.join(doomed[name], k, "left_anti")
        removed = current.join(doomed[name], k, "left_semi").agg(F.count(F.lit(1)).alias("rows_removed"))
        counts.append(removed.select(F.lit(name).alias("table_name"), "rows_removed"))
    summary = reduce(DataFrame.unionByName, counts)
    if refused is None:
        refused = doomed[table].limit(0)
    return next_tables, summary, refused


def delete_accounts_cascade(
    accounts: DataFrame,
    trades: DataFrame,
    transactions: DataFrame,
    items: DataFrame,
    positions: DataFrame,
    orders: DataFrame,
    account_ids: DataFrame,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the accounts in ``account_ids`` (a DataFrame of account_id)
    with their trades, transactions, items and positions, unless the account
    has orders. Returns (next tables, one outcome row per requested account)."""
    requested = account_ids.select("account_id").distinct()
    blocked = requested.join(orders.select("account_id").distinct(), "account_id", "left_semi")
    doomed = requested.join(blocked, "account_id", "left_anti")

    def removed(df: DataFrame, name: str) -> DataFrame:
        return (
            df.join(doomed, "account_id", "left_semi")
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias(name))
        )

    outcome = (
        requested.join(blocked.withColumn("_blocked", F.lit(True)), "account_id", "left")
        .join(removed(trades, "trades_removed"), "account_id", "left")
        .join(removed(transactions, "transactions_removed"), "account_id", "left")
        .join(removed(items, "items_removed"), "account_id", "left")
        .join(removed(positions, "positions_removed"), "account_id", "left")
        .select(
            "account_id",
            F.when(F.col("_blocked"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("trades_removed", "transactions_removed", "items_removed", "positions_removed")
            ],
        )
    )
    # Items hang off transactions by (account_id, transaction_id); removing by
    # account covers them, so no orphan item remains.
    next_tables = {
        "accounts": accounts.join(doomed, "account_id", "left_anti"),
        "trades": trades.join(doomed, "account_id", "left_anti"),
        "transactions": transactions.join(doomed, "account_id", "left_anti"),
        "transaction_items": items.join(doomed, "account_id", "left_anti"),
        "positions": positions.join(doomed, "account_id", "left_anti"),
    }
    return next_tables, outcome


def row_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one table has more often than the other, as one row of counts.

    Compares the columns of ``left``; NULLs are equal and repeated rows count
    each time. Returns left_rows, right_rows, missing_rows (in ``left`` only)
    and extra_rows (in ``right`` only).
    """
    both = left.withColumn("_left", F.lit(1)).unionByName(right.select(*left.columns).withColumn("_left", F.lit(0)))
    counts = both.groupBy(*left.columns).agg(F.sum("_left").alias("_l"), F.sum(1 - F.col("_left")).alias("_r"))
    zero = F.lit(0)
    totals = {
        "left_rows": F.col("_l"),
        "right_rows": F.col("_r"),
        "missing_rows": F.greatest(F.col("_l") - F.col("_r"), zero),
        "extra_rows": F.greatest(F.col("_r") - F.col("_l"), zero),
    }
    return counts.agg(*(F.coalesce(F.sum(v), zero).alias(n) for n, v in totals.items()))
