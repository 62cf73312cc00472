"""Landed transaction files: one row per record, with the file's account.

A transaction file is a JSON array of broker records. Only the first record
names the account reliably, so its ``accountNumber`` applies to the whole file.
Files that are not top-level ``*.json`` names, or whose first record has no
account, are rejected whole with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REQUIRED_RECORD_FIELDS = ("activityId", "tradeDate", "type", "status", "netAmount", "transferItems")

ACCEPTED_COLUMNS = (
    "source_file",
    "record_no",
    "landed_at",
    "file_account_number",
    "activityId",
    "type",
    "status",
    "tradeDate",
    "netAmount",
    "orderId",
    "positionId",
    "description",
    "item_count",
)


# Of one landing of a record, of which there may be exact copies.
LANDING_KEY = ("source_file", "record_no", "landed_at", "activityId")


def record_keys(raw: DataFrame) -> DataFrame:
    """Records as ``with_file_account`` prepares them, with only what decides which of them count.

    Sorting out files, copies and repeated transactions moves every record
    between tasks several times; these rows are small. ``whole_records`` adds
    the rest to those that were chosen.
    """
    return _tagged(raw.select(*LANDING_KEY, "accountNumber", (~_missing_required()).alias("_complete")))


def whole_records(chosen: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows of ``record_keys`` with the other columns of their landed record."""
    # NULLs would not join, so each part of the key is joined as a value and a flag.
    parts = {"_no": F.coalesce("record_no", F.lit(0)), "_no_unknown": F.col("record_no").isNull()}
    parts |= {"_at": F.coalesce(F.unix_micros("landed_at"), F.lit(0)), "_at_unknown": F.col("landed_at").isNull()}
    key = ["source_file", "activityId", *parts]
    landed = raw.filter(~_missing_required()).withColumns({**parts, "item_count": F.size("transferItems")})
    joined = chosen.drop("accountNumber", "_complete", "_is_json").withColumns(parts).join(
        landed.drop("record_no", "landed_at", "accountNumber"), key
    )
    # The join leaves exact copies in one task, so removing them moves no rows.
    return joined.dropDuplicates(key).drop(*parts)


def with_file_account(raw: DataFrame) -> DataFrame:
    """Records with their file's account number, exact copies removed."""
    return _tagged(raw.withColumn("_complete", ~_missing_required()))


def _tagged(raw: DataFrame) -> DataFrame:
    """Add the file's account number and remove exact copies.

    Both steps need the rows of a file together, so they share one shuffle
    by source_file: the per-file window comes first and the copy removal
    (clustered by source_file, record_no) reuses its partitioning.
    """
    per_file = Window.partitionBy("source_file")
    per_record = Window.partitionBy("source_file", "record_no").orderBy("landed_at")
    return (
        raw.withColumn(
            "file_account_number",
            F.max(F.when(F.col("record_no") == 0, F.col("accountNumber"))).over(per_file),
        )
        .withColumn("_copy", F.row_number().over(per_record))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
        .withColumn("_is_json", F.col("source_file").endswith(".json"))
    )


def _missing_required() -> Column:
    cond = F.lit(False)
    for name in REQUIRED_RECORD_FIELDS:
        cond = cond | F.col(name).isNull()
    return cond


def read_transaction_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed transaction rows into accepted records and rejects.

    Returns ``(accepted, rejects)``. ``accepted`` has the columns of
    ``ACCEPTED_COLUMNS`` plus ``transferItems``; one row per record of a read
    file, the record's own ``accountNumber`` replaced by the file's.
    ``rejects`` has one row per skipped file (``record_no`` NULL) or rejected
    record, with ``reason``.
    """
    return split_records(with_file_account(raw))


def _file_ok() -> Column:
    return F.col("_is_json") & F.col("file_account_number").isNotNull()


def split_records(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejects of rows that ``with_file_account`` prepared."""
    accepted = accepted_rows(tagged).withColumn("item_count", F.size("transferItems"))
    return accepted.select(*ACCEPTED_COLUMNS, "transferItems"), rejected_rows(tagged)


def accepted_rows(tagged: DataFrame) -> DataFrame:
    """Complete records of files that are read."""
    return tagged.filter(_file_ok() & F.col("_complete"))


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Skipped files and incomplete records, with a reason."""
    skipped_files = (
        tagged.filter(~_file_ok())
        .groupBy("source_file")
        .agg(F.max("_is_json").alias("_is_json"), F.min("landed_at").alias("landed_at"), F.max("record_no").alias("last"))
        .select(
            "source_file",
            F.lit(None).cast("int").alias("record_no"),
            "landed_at",
            F.when(~F.col("_is_json"), F.lit("not json"))
            .when(F.col("last").isNull(), F.lit("no readable record"))
            .otherwise(F.lit("no account number"))
            .alias("reason"),
        )
    )
    bad_records = tagged.filter(_file_ok() & ~F.col("_complete")).select(
        "source_file", "record_no", "landed_at", F.lit("missing required field").alias("reason")
    )
    return skipped_files.unionByName(bad_records)


def read_transaction_files(raw: DataFrame) -> DataFrame:
    """Accepted records of landed transaction files, without the item lists."""
    accepted, _ = read_transaction_records(raw)
    return accepted.select(*ACCEPTED_COLUMNS)
