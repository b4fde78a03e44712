"""Run-ledger state and running delta counts maintained from streams.

Both are streaming aggregations in update mode: Spark's checkpointed state
store keeps one row per key, and every micro-batch upserts the keys it touched
into a state table (one folder per batch; the current state of a key is its
row of the latest batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators import ledger as L
from snapdiff.session import new_work_dir
from snapdiff.sources.tables import COMPARISON_RUNS_SCHEMA, DELTA_ROWS_SCHEMA, stream_path
from snapdiff.streaming.common import latest_per_key, read_batches, run_available, stream_reader, write_batch

STATE_COLUMNS = [
    "run_index", "run_name", "processing_started_at", "processing_duration_ms", "old_row_count", "new_row_count",
]


def start_run_state(spark: SparkSession, base: str, out_dir: str, max_files_per_trigger: int | None = None):
    runs = stream_reader(spark, COMPARISON_RUNS_SCHEMA, max_files_per_trigger)
    parts = L.state_parts(runs.parquet(stream_path(base, "comparison_runs")), STATE_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(L.finish_state(batch, STATE_COLUMNS), f"{out_dir}/state", batch_id)

    return (
        parts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{out_dir}/_checkpoint")
    )


STATE_SCHEMA = (
    "id STRING, run_index BIGINT, run_name STRING, processing_started_at TIMESTAMP, processing_duration_ms BIGINT, "
    "old_row_count BIGINT, new_row_count BIGINT, last_recorded_at TIMESTAMP, batch_id BIGINT"
)
COUNTS_SCHEMA = "comparison_id STRING, added BIGINT, removed BIGINT, modified BIGINT, batch_id BIGINT"


def current_run_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{out_dir}/state", STATE_SCHEMA), ["id"])


def stream_run_ledger_state(
    spark: SparkSession, base: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current state of every run, maintained from the ledger read as a stream."""
    out_dir = out_dir or new_work_dir(spark, "run-state")
    run_available(start_run_state(spark, base, out_dir, max_files_per_trigger), spark)
    return current_run_state(spark, out_dir).select("id", *STATE_COLUMNS, "last_recorded_at")


def start_delta_counts(spark: SparkSession, base: str, out_dir: str, max_files_per_trigger: int | None = None):
    rows = stream_reader(spark, DELTA_ROWS_SCHEMA, max_files_per_trigger)
    counts = L.delta_type_counts(rows.parquet(stream_path(base, "delta_rows")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/counts", batch_id)

    return counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{out_dir}/_checkpoint")


def stream_delta_counts(
    spark: SparkSession, base: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running added, removed and modified counts per run from the delta stream."""
    out_dir = out_dir or new_work_dir(spark, "delta-counts")
    run_available(start_delta_counts(spark, base, out_dir, max_files_per_trigger), spark)
    cur = latest_per_key(read_batches(spark, f"{out_dir}/counts", COUNTS_SCHEMA), ["comparison_id"])
    return cur.select("comparison_id", *[F.col(c).cast("bigint").alias(c) for c in ("added", "removed", "modified")])
