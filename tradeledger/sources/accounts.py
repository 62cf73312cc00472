"""Resolving broker account numbers to ledger accounts.

The broker lists linked account numbers as text (with stray zeros, spaces or
prefixes). A number resolves when it converts to an integer that some ledger
account carries; every other job resolves account text through that same
map, so an account that is not linked never loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions import account_number_value


def resolve_accounts(linked: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per linked account: account_number, hash_value, number,
    account_id (lowest ledger account with that number) and matched."""
    by_number = (
        accounts.filter(F.col("account_number").isNotNull())
        .groupBy(F.col("account_number").alias("_ledger_number"))
        .agg(F.min("account_id").alias("account_id"))
    )
    parsed = linked.select(
        "account_number", "hash_value", account_number_value("account_number").alias("number")
    )
    return parsed.join(by_number, parsed["number"] == by_number["_ledger_number"], "left").select(
        "account_number",
        "hash_value",
        "number",
        "account_id",
        F.col("account_id").isNotNull().alias("matched"),
    )


def unmatched_accounts(resolved: DataFrame) -> DataFrame:
    """Linked numbers that match no ledger account."""
    return resolved.filter(~F.col("matched")).select("account_number", "hash_value", "number")


def account_map(resolved: DataFrame) -> DataFrame:
    """(number, account_id) for every matched linked number; the map other
    jobs resolve account text through. Small: one row per linked account."""
    return resolved.filter(F.col("matched")).select("number", "account_id").distinct()


def attach_account(df: DataFrame, account_text: str | Column, amap: DataFrame) -> DataFrame:
    """Inner-join rows to their ledger account_id through the account map;
    rows whose account text does not resolve are dropped."""
    keyed = df.withColumn("_account_number_value", account_number_value(account_text))
    return keyed.join(
        amap.withColumnRenamed("number", "_account_number_value"), "_account_number_value", "inner"
    ).drop("_account_number_value")


def unresolved_rows(df: DataFrame, account_text: str | Column, amap: DataFrame) -> DataFrame:
    """Rows whose account text does not resolve (the complement of attach_account)."""
    keyed = df.withColumn("_account_number_value", account_number_value(account_text))
    return keyed.join(
        amap.withColumnRenamed("number", "_account_number_value"), "_account_number_value", "left_anti"
    ).drop("_account_number_value")
