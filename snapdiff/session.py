"""Session settings and small planning helpers shared by every job."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only when a count proves it holds at most this
# many rows; beyond it the join is left to a shuffle (and AQE's skew handling).
BROADCAST_MAX_ROWS = 1_000_000

# Lines that one task parses and combines: what it holds of them stays small however
# large the splits of the input are.
TASK_ROWS = 250_000


def use_utc(spark: SparkSession) -> None:
    """All timestamps of this domain are UTC: months, days and calendar
    arithmetic are evaluated in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def configure(spark: SparkSession) -> SparkSession:
    """Recommended settings: UTC, adaptive execution with partition coalescing
    and skew-join splitting."""
    use_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir
    or the context's checkpoint directory).  When only the setting is present,
    the context is pointed at it so DataFrame.checkpoint() can use it."""
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None and conf:
        sc.setCheckpointDir(conf)
    root = conf or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/snapdiff/{purpose}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: int | None = None) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    bound, when given, is a known upper limit of df's rows (such as the row
    count of the table it derives from, read from file metadata); otherwise
    df itself is counted, reading at most max_rows + 1 rows."""
    n = bound if bound is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, rows: int = 0, by: Sequence[str] = ()) -> DataFrame:
    """Spread rows over all task slots, and over more tasks of about TASK_ROWS when
    there are up to `rows` of them, before CPU-heavy per-row work.  Inputs with
    enough splits are left as they are.  `by` names columns that tell rows apart:
    spreading by their hash needs no sort, as going round does."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks, *by)
    return df
