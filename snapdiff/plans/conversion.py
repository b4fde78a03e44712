"""Old snapshots rewritten in the layout that replaced theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.conversion import write_in_layout
from snapdiff.operators.records import reject_message
from snapdiff.plans.context import Context
from snapdiff.session import new_work_dir


def convert_old_files(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite every schedule's old files in its new layout, so that old snapshots can be
    read and compared like new ones.  Returns one row per accepted record: its file and
    line, whether it fits the new layout, and the new record.

    Below out_dir (default: a new folder below the checkpoint folder) it writes
      records/     that result, with the error of records that did not parse
      files/       the converted files as text, one folder file_id=<id> each; the parts of
                   a large file follow each other by name
      quarantine/  file and line of records that did not parse or do not fit, with the error"""
    ctx, out = Context(spark, base), out_dir or new_work_dir(spark, "converted")
    usable = [F.col(f"{s}_layout_id").isin(list(ctx.layouts)) for s in ("old", "new")]
    targets = ctx.t.schedules.where(usable[0] & usable[1]).select(F.col("id").alias("schedule_id"), "new_layout_id")
    files = ctx.file_layouts().where("side = 'old'").join(F.broadcast(targets), "schedule_id")
    parsed = ctx.parsed(files=files, carry=("new_layout_id",))
    wanted = {r.new_layout_id for r in targets.select("new_layout_id").distinct().collect()}
    converted = write_in_layout(parsed, ctx.plan, [l for l in ctx.plan.layouts if l.id in wanted], "new_layout_id")
    message = reject_message(F.col("error.error"), F.col("error.field"), F.col("error.field_end"))
    ok = F.col("error").isNull()
    converted.select(
        "file_id", "line_no", F.when(ok, F.col("fits")).alias("fits"), F.when(ok, F.col("record")).alias("record"), message.alias("error")
    ).write.parquet(f"{out}/records")
    rows = spark.read.parquet(f"{out}/records")

    # Ranges of file and line: a file of any size is written by as many tasks as it needs.
    lines = rows.where("fits").select("file_id", "line_no", F.col("record").cast("string").alias("value"))
    lines = lines.repartitionByRange("file_id", "line_no").sortWithinPartitions("file_id", "line_no")
    lines.select("file_id", "value").write.option("lineSep", "\n").partitionBy("file_id").text(f"{out}/files")
    bad = rows.where("fits IS NULL OR NOT fits").select("file_id", "line_no", F.coalesce("error", F.lit("does not fit the new layout")).alias("error"))
    bad.write.parquet(f"{out}/quarantine")
    return rows.where("error IS NULL").select("file_id", "line_no", "fits", "record")
