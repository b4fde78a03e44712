"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.window import Window

from snapdiff.sources.storage import Storage

#: New input that one micro-batch takes up.  A batch has a fixed cost, so many small part
#: files share one, while a long backlog still arrives in pieces of bounded size.
BATCH_BYTES = 512 * 1024 * 1024


def stream_reader(spark: SparkSession, schema: str, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """Reader of a table's part files: up to BATCH_BYTES a batch, or a number of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch to <path>/batch_id=<n>; a replay of the same batch
    replaces its own folder only."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")


def run_available(query_builder, spark: SparkSession) -> None:
    """Start a streaming query with an availableNow trigger and wait for it."""
    q = query_builder.trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def latest_per_key(df: DataFrame, keys, order: str = "batch_id") -> DataFrame:
    """The row of the highest batch per key (the current upserted state)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", order)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders of an output (empty when no batch wrote yet)."""
    if not Storage(spark).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id=*")


def latest_batch(spark: SparkSession, path: str) -> int | None:
    """The highest batch id that an output has a folder for."""
    names = Storage(spark).names(path)
    return max((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), default=None)
