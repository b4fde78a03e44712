"""Recorded work below one folder: runs, their differences, and what schedules did.

A job adds to a table one part for each of its steps.  A part is written aside and then
renamed, so readers see all of it or nothing.  A part that exists is never made again: a
job that was stopped does its steps anew and goes on where it left off.

  cycles/           the schedules that were due at a time
  planned_pairs/    file pairs that a cycle compares, each with its run
  comparison_runs/  states of runs: created, row counts, duration
  delta_rows/       differences as stored JSON text, by comparison_id and change_type
  quarantine/       rejected records and repeated keys with file, line and error
  processed_pairs/  pairs whose files are both in the archive
  schedule_states/  schedules after a cycle
  claims/           names that one writer alone could take"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapdiff.sources.storage import Storage
from snapdiff.sources.tables import COMPARISON_RUNS_SCHEMA, DELTA_ROWS_SCHEMA

TABLES = {
    "cycles": "scheduled_id bigint, now timestamp",
    "planned_pairs": "pair_key bigint, scheduled_id bigint, step int, old_relative string, new_relative string, score bigint, "
    "old_filename string, new_filename string, old_path string, new_path string, old_file_id bigint, new_file_id bigint, "
    "old_layout_id string, new_layout_id string, old_date_of_download timestamp, new_date_of_download timestamp, "
    "id string, run_index bigint, run_name string, processing_started_at timestamp, error string",
    "comparison_runs": COMPARISON_RUNS_SCHEMA,
    "delta_rows": DELTA_ROWS_SCHEMA,
    "quarantine": "comparison_id string, path string, line_no bigint, error string, field string, message string",
    "processed_pairs": "scheduled_id bigint, comparison_id string, old_filename string, new_filename string, processed_at timestamp",
    "schedule_states": "id bigint, run_at timestamp, status string, last_run_at timestamp, error_message string, recorded_at timestamp",
}
#: Run indexes that one claim covers.
BLOCK = 100


class Store:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.storage = spark, folder.rstrip("/"), Storage(spark)

    def parts(self, table: str) -> set[str]:
        return {n.removeprefix("part=") for n in self.storage.names(f"{self.folder}/{table}") if n.startswith("part=")}

    def add(self, table: str, part: str, rows: Callable[[], DataFrame], by: Sequence[str] = ()) -> DataFrame:
        """Make and write a part unless it exists, and read it back."""
        target = f"{self.folder}/{table}/part={part}"
        if not self.storage.exists(target):
            aside = f"{self.folder}/_staged/{uuid.uuid4().hex}"
            rows().select(*self._columns(table)).write.partitionBy(*by).parquet(aside)
            if not self.storage.rename(aside, target) and not self.storage.exists(target):
                raise OSError(f"cannot publish {target}")
        return self.read(table, part)

    def read(self, table: str, part: str | None = None) -> DataFrame:
        """A table or one of its parts; no rows where there is none yet."""
        found = self.parts(table)
        if not found or part and part not in found:
            return self.spark.createDataFrame([], TABLES[table])
        folder = f"{self.folder}/{table}" + (f"/part={part}" if part else "")
        return self.spark.read.schema(TABLES[table]).parquet(folder).select(*self._columns(table))

    def _columns(self, table: str) -> list[str]:
        return [c.split()[0] for c in TABLES[table].split(", ")]

    def claim_indexes(self, count: int, above: int = 0) -> list[int]:
        """The first indexes of blocks that hold `count` run indexes, all of them greater
        than `above` and any index claimed before.  Writers that claim at the same time get
        different blocks."""
        taken = [int(n) for n in self.storage.names(f"{self.folder}/claims") if n.isdigit()]
        block, found = max([above // BLOCK, *taken]), []
        while len(found) * BLOCK < count:
            block += 1
            if self.storage.claim(f"{self.folder}/claims/{block}"):
                found.append(block * BLOCK + 1)
        return found
