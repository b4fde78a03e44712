"""Incremental ingest: landed lines read as a stream are framed and parsed by
their file's layout; accepted records go to the source-row table, rejected
ones to a quarantine, each exactly once.

Lines may come before their file is listed or before its layout is in the catalog.
They wait in a pending table, written once.  Each batch also notes the files it knew, so
a later one takes up the lines of just those files that have become known since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.records import frame_records, rejected
from snapdiff.plans.context import Context
from snapdiff.operators.landing import file_layouts
from snapdiff.session import broadcast_if_small, new_work_dir
from snapdiff.sources.tables import LANDED_LINES_SCHEMA, stream_path
from snapdiff.streaming.common import latest_batch, read_batches, run_available, stream_reader, write_batch

PENDING_SCHEMA = "file_id BIGINT, line_no BIGINT, record BINARY, batch_id BIGINT"
KNOWN_SCHEMA = "file_id BIGINT, batch_id BIGINT"

#: Lines of one file that are parsed and stored together.
BLOCK_LINES = 100_000


def listed_files(ctx: Context) -> DataFrame:
    """The layout of each file that can be parsed now."""
    files = file_layouts(ctx.t.landed_files, ctx.t.schedules, ctx.plan).select("file_id", "layout_idx")
    return broadcast_if_small(files, bound=ctx.files_bound)


def source_rows(ctx: Context, parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("error").isNull())
    return ok.select("file_id", "line_no", "composite_primary_key", ctx.plan.layout_map().alias("data"))


def pending_lines(spark: SparkSession, out_dir: str, files: DataFrame, batch_id: int) -> DataFrame:
    """Lines of earlier batches that a batch takes up: their file is among its files and
    was unknown to every batch since they came."""
    pending = read_batches(spark, f"{out_dir}/pending", PENDING_SCHEMA).where(F.col("batch_id") < batch_id)
    known = read_batches(spark, f"{out_dir}/known", KNOWN_SCHEMA).where(F.col("batch_id") < batch_id)
    last = known.groupBy("file_id").agg(F.max("batch_id").alias("last"))
    since = files.select("file_id").join(last, "file_id", "left").where(F.col("last").isNull() | (F.col("last") < batch_id - 1))
    if since.isEmpty():
        return pending.where("false").drop("batch_id")
    # Before the first note of known files, each batch wrote all waiting lines anew.
    first = known.agg(F.min("batch_id")).first()[0]
    pending = pending.where(F.col("batch_id") >= (batch_id if first is None else first) - 1)
    return pending.join(since, "file_id").where("last IS NULL OR last < batch_id").drop("last", "batch_id")


def start_ingest(
    spark: SparkSession,
    base: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
):
    """Build the ingest stream: source rows under out_dir/source (partitioned
    by file), rejects under out_dir/quarantine, progress in out_dir/_checkpoint.

    archive_dir, when given, moves each landed-lines part file there after it
    is ingested (the file source's cleanSource=archive)."""
    reader = stream_reader(spark, LANDED_LINES_SCHEMA, max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    lines = frame_records(reader.parquet(stream_path(base, "landed_lines")))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ctx = Context(spark, base)  # files and layouts as they are now
        files = listed_files(ctx)
        # A block of lines stays together, so a file's folder gets few part files.
        blocks = [F.col("file_id"), F.floor(F.col("line_no") / BLOCK_LINES)]
        here = batch.repartition(*blocks).persist()
        late = pending_lines(spark, out_dir, files, batch_id).repartition(*blocks)
        parsed = ctx.plan.parse(here.unionByName(late).join(files, "file_id")).persist()
        try:
            write_batch(source_rows(ctx, parsed), f"{out_dir}/source", batch_id, partition_by=("file_id",))
            write_batch(rejected(parsed).drop("layout_idx"), f"{out_dir}/quarantine", batch_id)
            write_batch(here.join(files, "file_id", "left_anti"), f"{out_dir}/pending", batch_id)
            write_batch(files.select("file_id"), f"{out_dir}/known", batch_id)
        finally:
            parsed.unpersist()
            here.unpersist()

    return lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")


def directory_ingest_stream(
    spark: SparkSession, base: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the ingest over everything landed so far and return the source rows,
    with those of pending lines whose file has been listed since the last batch."""
    out_dir = out_dir or new_work_dir(spark, "ingest")
    run_available(start_ingest(spark, base, out_dir, max_files_per_trigger), spark)
    src = read_batches(
        spark, f"{out_dir}/source",
        "line_no BIGINT, composite_primary_key STRING, data MAP<STRING,STRING>, batch_id BIGINT, file_id BIGINT",
    )
    ctx = Context(spark, base)
    files, done = listed_files(ctx), latest_batch(spark, f"{out_dir}/pending")
    late = pending_lines(spark, out_dir, files, 0 if done is None else done + 1)
    since = source_rows(ctx, ctx.plan.parse(late.join(files, "file_id")))
    return src.select(*since.columns).unionByName(since)
