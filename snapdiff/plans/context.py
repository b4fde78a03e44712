"""Shared planning context of a job: the tables, the usable layouts and the
parse plan built from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.landing import file_layouts, parse_files
from snapdiff.operators.layouts import collect_layouts
from snapdiff.operators.records import ParsePlan
from snapdiff.sources.tables import Landing


class Context:
    def __init__(self, spark: SparkSession, base: str | Landing):
        self.spark = spark
        self.t = base if isinstance(base, Landing) else Landing(spark, base)

    @cached_property
    def layouts(self):
        """Usable layouts that some schedule refers to."""
        used = self.t.schedules.select(F.explode(F.array("old_layout_id", "new_layout_id")).alias("id"))
        return collect_layouts(self.t.layouts.join(used, "id", "left_semi"))

    @cached_property
    def plan(self) -> ParsePlan:
        return ParsePlan(self.layouts.values())

    @cached_property
    def files_bound(self) -> int:
        """Rows of landed_files: an upper bound of every per-file table."""
        return self.t.landed_files.count()

    @cached_property
    def schedules_bound(self) -> int:
        """Rows of schedules."""
        return self.t.schedules.count()

    def file_layouts(self, files: DataFrame | None = None) -> DataFrame:
        """Distinct files with a usable layout: file_id, schedule_id, side, path,
        relative, filename, modified_at, layout_id, layout_idx."""
        return file_layouts(
            self.t.landed_files if files is None else files, self.t.schedules, self.plan, schedules_bound=self.schedules_bound
        )

    def parsed(self, file_ids=None, raw: bool = False, files: DataFrame | None = None, carry=(), span=None) -> DataFrame:
        """Parsed records (accepted and rejected) of the files with a usable layout.
        span is the smallest and largest file_id that `files` holds, where known."""
        tagged = self.file_layouts() if files is None else files
        if file_ids is not None:
            tagged = tagged.where(F.col("file_id").isin(list(file_ids)))
        lines = self.t.landed_lines
        if span is not None:
            lines = lines.where(F.col("file_id").between(*span))
        return parse_files(
            lines, tagged, self.plan, carry=carry, file_ids=file_ids, raw=raw, tags_bound=self.files_bound,
            lines_bound=self.t.lines_bound,
        )
