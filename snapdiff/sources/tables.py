"""The landing-zone tables, read as Parquet from one base folder.

Table names: layouts, schedules, landed_files, landed_lines, comparison_runs,
delta_rows, processed_pairs, header_samples.  Each lives at
<base>/<name>.parquet (a file or a folder of parts)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from snapdiff.session import use_utc

LANDED_LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, value BINARY"
LANDED_FILES_SCHEMA = (
    "file_id BIGINT, schedule_id BIGINT, side STRING, path STRING, relative STRING, "
    "filename STRING, modified_at TIMESTAMP, downloaded_at TIMESTAMP"
)
COMPARISON_RUNS_SCHEMA = (
    "id STRING, run_index BIGINT, run_name STRING, old_layout_id STRING, "
    "new_layout_id STRING, old_date_of_download TIMESTAMP, new_date_of_download TIMESTAMP, "
    "old_origin_file_name STRING, new_origin_file_name STRING, "
    "processing_started_at TIMESTAMP, processing_duration_ms BIGINT, old_row_count BIGINT, "
    "new_row_count BIGINT, recorded_at TIMESTAMP"
)
LAYOUTS_SCHEMA = (
    "id STRING, name STRING, "
    "fields ARRAY<STRUCT<name: STRING, start: INT, end: INT, is_primary_key: BOOLEAN>>, created_at TIMESTAMP"
)
SCHEDULES_SCHEMA = (
    "id BIGINT, name STRING, frequency STRING, run_at TIMESTAMP, old_path STRING, new_path STRING, "
    "old_layout_id STRING, new_layout_id STRING, archive_path STRING, status STRING, created_at TIMESTAMP, "
    "last_run_at TIMESTAMP, error_message STRING"
)
PROCESSED_PAIRS_SCHEMA = (
    "id BIGINT, scheduled_id BIGINT, comparison_id STRING, old_filename STRING, new_filename STRING, "
    "processed_at TIMESTAMP"
)
HEADER_SAMPLES_SCHEMA = "sample_id BIGINT, header STRING"
DELTA_ROWS_SCHEMA = (
    "id BIGINT, comparison_id STRING, composite_primary_key STRING, change_type STRING, "
    "old_data STRING, new_data STRING, changed_fields STRING"
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """Path pattern for reading a table as a file stream (the stream source needs
    a pattern or folder; the pattern matches the table's file or folder)."""
    return f"{base.rstrip('/')}/{name}.parq[u]et"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table with its declared schema (no schema inference pass)."""
    use_utc(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(base, name))


SCHEMAS = {
    "layouts": LAYOUTS_SCHEMA,
    "schedules": SCHEDULES_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
    "comparison_runs": COMPARISON_RUNS_SCHEMA,
    "delta_rows": DELTA_ROWS_SCHEMA,
    "processed_pairs": PROCESSED_PAIRS_SCHEMA,
    "header_samples": HEADER_SAMPLES_SCHEMA,
}


class Landing:
    """Lazy accessors for the tables under one base folder; those given take their place."""

    def __init__(self, spark: SparkSession, base: str, **given: DataFrame):
        self.spark = spark
        self.base = base
        self.given = frozenset(given)
        self._cache: dict[str, DataFrame] = given

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Rows of landed lines with line_no as a number."""
        return rows

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def layouts(self) -> DataFrame:
        return self.table("layouts")

    @property
    def schedules(self) -> DataFrame:
        return self.table("schedules")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def files(self) -> DataFrame:
        """landed_files with repeated listings removed (copies share file_id)."""
        return self.landed_files.dropDuplicates(["file_id"])

    @property
    def landed_lines(self) -> DataFrame:
        return self.table("landed_lines")

    @cached_property
    def lines_bound(self) -> int:
        """Rows of landed_lines, from the metadata of the stored table; 0 if other lines
        were given in its place, as counting those would read them."""
        return 0 if "landed_lines" in self.given else self.landed_lines.count()

    @property
    def comparison_runs(self) -> DataFrame:
        return self.table("comparison_runs")

    @property
    def delta_rows(self) -> DataFrame:
        return self.table("delta_rows")

    @property
    def processed_pairs(self) -> DataFrame:
        return self.table("processed_pairs")

    @property
    def header_samples(self) -> DataFrame:
        return self.table("header_samples")


def landing(spark: SparkSession, base: str) -> Landing:
    return Landing(spark, base)
