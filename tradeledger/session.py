"""Session helpers: a sensible local session and a shared work folder.

Jobs that persist ledger tables or cut lineage write below the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder, so unit tests and laptops work
without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app_name: str = "tradeledger", cores: str = "*", **conf: str) -> SparkSession:
    """Build or reuse a local session with the settings the library is tested with."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**_LOCAL_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. A local session without it
    gets a fresh temporary folder; a cluster session without it is an error,
    since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
        else:
            if not (sc.master or "").startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder before running ledger jobs"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeledger-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and read it back.

    Later steps start from the stored files, so a lost executor costs only the
    tasks it was running, and a frame used twice is computed once.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, Spark's own default where none is set."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from it.

    The frame is persisted first so the checkpoint write reads the computed
    blocks instead of running the plan a second time. Used before writes that
    must not see each other's output and where a long lineage would make
    recovery from a lost executor replay too much work.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def shared(df):
    """Keep ``df`` for reuse by several branches of one job.

    Persisted lazily (memory, spilling to disk): the first action computes it
    once and later branches read the stored blocks. Blocks lost with an
    executor are recomputed from lineage.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
