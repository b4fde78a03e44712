"""Landed files and their layouts: which layout parses each file, and the
parsed records of a set of files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.operators.records import ParsePlan, frame_records
from snapdiff.session import broadcast_if_small, spread


def file_layouts(files: DataFrame, schedules: DataFrame, plan: ParsePlan, schedules_bound: int | None = None) -> DataFrame:
    """Distinct files with their schedule's layout for their side (old_layout_id
    or new_layout_id); files whose schedule or layout is unknown drop out."""
    sched = schedules.select(
        F.col("id").alias("schedule_id"), "old_layout_id", "new_layout_id"
    )
    layout_id = F.when(F.col("side") == "old", F.col("old_layout_id")).when(
        F.col("side") == "new", F.col("new_layout_id")
    )
    return (
        files.dropDuplicates(["file_id"])
        .join(broadcast_if_small(sched, bound=schedules_bound), "schedule_id")
        .withColumn("layout_id", layout_id)
        .withColumn("layout_idx", plan.layout_index(F.col("layout_id")))
        .where(F.col("layout_idx").isNotNull())
        .drop("old_layout_id", "new_layout_id")
    )


def parse_files(
    lines: DataFrame,
    tagged_files: DataFrame,
    plan: ParsePlan,
    carry: Sequence[str] = (),
    file_ids: Sequence[int] | None = None,
    raw: bool = False,
    tags_bound: int | None = None,
    lines_bound: int = 0,
) -> DataFrame:
    """Frame and parse the lines of the files in tagged_files (file_id,
    layout_idx and the carry columns).  Explicit file_ids are pushed to the
    scan as a filter.  tags_bound is a known upper limit of tagged_files'
    rows (one row per file, and at most two per file when files are tagged
    by pair side), lines_bound one of the lines, where known."""
    if file_ids is not None:
        lines = lines.where(F.col("file_id").isin(list(file_ids)))
    # The lines of a few named files go round, so the scan needs no line numbers.
    recs = spread(frame_records(lines), lines_bound, by=["file_id", "line_no"] if file_ids is None else [])
    tags = tagged_files.select("file_id", "layout_idx", *carry)
    recs = recs.join(broadcast_if_small(tags, bound=None if tags_bound is None else 2 * tags_bound), "file_id")
    return plan.parse(recs, raw=raw)
