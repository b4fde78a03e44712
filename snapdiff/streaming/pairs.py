"""Pairing and reconciliation of files as they arrive.

landed_files is read as a stream.  Each micro-batch pairs the files that are
waiting (arrived earlier, not yet paired) together with the new arrivals,
skipping pairs in the processed ledger, reconciles the accepted pairs in one
job and writes, under its batch id: the delta rows, the pairs it recorded and
the files still waiting.  A replayed batch overwrites its own folders, and the
ledger it reads excludes its own output, so recording is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.delta import KEY, delta_maps
from snapdiff.plans.context import Context
from snapdiff.plans.pairing import accepted_pairs
from snapdiff.plans.reconcile import _landing_rows, usable_pairs
from snapdiff.session import checkpoint_root, new_work_dir
from snapdiff.sources.tables import LANDED_FILES_SCHEMA, stream_path
from snapdiff.streaming.common import read_batches, run_available, stream_reader, write_batch

LEDGER_SCHEMA = "scheduled_id BIGINT, old_filename STRING, new_filename STRING, batch_id BIGINT"
DELTA_SCHEMA = (
    "scheduled_id BIGINT, old_relative STRING, new_relative STRING, score BIGINT, composite_primary_key STRING, "
    "change_type STRING, old_data MAP<STRING,STRING>, new_data MAP<STRING,STRING>, "
    "changed_fields MAP<STRING,STRUCT<old:STRING,new:STRING>>, batch_id BIGINT"
)


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    return read_batches(spark, path, schema).where(F.col("batch_id") < batch_id)


def start_pair_reconcile(spark: SparkSession, base: str, out_dir: str, max_files_per_trigger: int | None = None):
    checkpoint_root(spark)
    arrivals = stream_reader(spark, LANDED_FILES_SCHEMA, max_files_per_trigger).parquet(stream_path(base, "landed_files"))
    files_schema = LANDED_FILES_SCHEMA + ", batch_id BIGINT"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ctx = Context(spark, base)  # lines and layouts as they are now
        waiting = _earlier(spark, f"{out_dir}/waiting", batch_id, files_schema)
        if batch_id > 0:
            waiting = waiting.where(F.col("batch_id") == batch_id - 1)
        files = batch.unionByName(waiting.drop("batch_id")).dropDuplicates(["file_id"]).checkpoint(eager=True)
        recorded = _earlier(spark, f"{out_dir}/ledger", batch_id, LEDGER_SCHEMA).drop("batch_id")
        ledger = ctx.t.processed_pairs.select("scheduled_id", "old_filename", "new_filename").unionByName(recorded)
        pairs = accepted_pairs(ctx.t, files, ledger).checkpoint(eager=True)
        rows = _landing_rows(ctx, pairs, files)
        write_batch(
            rows.select("scheduled_id", "old_relative", "new_relative", "score", KEY, "change_type", *delta_maps(rows, ctx.plan)),
            f"{out_dir}/delta", batch_id,
        )
        # Pairs that lack a layout were not compared: they are not recorded, and wait.
        pairs = usable_pairs(ctx, pairs, files).select(*pairs.columns).checkpoint(eager=True)
        write_batch(
            pairs.select("scheduled_id", F.col("old_relative").alias("old_filename"), F.col("new_relative").alias("new_filename")),
            f"{out_dir}/ledger", batch_id,
        )
        paired = pairs.select("scheduled_id", F.lit("old").alias("side"), F.col("old_relative").alias("relative")).unionByName(
            pairs.select("scheduled_id", F.lit("new").alias("side"), F.col("new_relative").alias("relative"))
        ).withColumnRenamed("scheduled_id", "schedule_id")
        write_batch(files.join(paired, ["schedule_id", "side", "relative"], "left_anti"), f"{out_dir}/waiting", batch_id)

    return arrivals.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")


def stream_pair_reconcile(
    spark: SparkSession, base: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Delta rows of every pair formed while files arrive, with the pair."""
    out_dir = out_dir or new_work_dir(spark, "pair-stream")
    run_available(start_pair_reconcile(spark, base, out_dir, max_files_per_trigger), spark)
    return read_batches(spark, f"{out_dir}/delta", DELTA_SCHEMA).drop("batch_id")
