"""Files found in real directories, as the tables of a landing zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.session import broadcast_if_small, new_work_dir
from snapdiff.sources.storage import HIDDEN, Storage
from snapdiff.sources.tables import LANDED_FILES_SCHEMA, Landing


def listed_files(spark: SparkSession, roots: list[tuple[int, str, str]]) -> tuple[DataFrame, dict[int, str]]:
    """The files below roots, given by schedule, side and folder, as rows of landed_files;
    and for schedules with a root that cannot be listed, why."""
    storage, rows, errors = Storage(spark), [], {}
    for schedule, side, root in roots:
        try:
            found = storage.tree(root)
        except Exception as e:
            errors.setdefault(schedule, f"cannot list {root}: {str(e).splitlines()[0]}")
            continue
        for path, relative, _, modified in found:
            at = dt.datetime.fromtimestamp(modified / 1000, dt.timezone.utc)
            rows.append((len(rows) + 1, schedule, side, path, relative, relative.rsplit("/", 1)[-1], at, None))
    return spark.createDataFrame(rows, LANDED_FILES_SCHEMA), errors


class Directories(Landing):
    """Tables whose lines are read from the files that landed_files lists.

    While Spark reads, a line's place is its block in the file and its place in the scan,
    as files are read in blocks side by side; `numbered` turns that into a line number.
    Spark hides files whose names start with '_' or '.', so those are read from copies."""

    #: Not known without reading the files.
    lines_bound = 0

    @property
    def landed_lines(self) -> DataFrame:
        if "landed_lines" not in self._cache:
            self._cache["landed_lines"] = self._read()
        return self._cache["landed_lines"]

    def _read(self) -> DataFrame:
        storage, places = Storage(self.spark), []
        for file_id, path in self.landed_files.select("file_id", "path").distinct().collect():
            if path.rsplit("/", 1)[-1].startswith(HIDDEN):
                copy = f"{new_work_dir(self.spark, 'hidden')}/{file_id}"
                storage.copy(path, copy)
                path = copy
            places.append((file_id, path, storage.url(path)))
        schema = "file_id bigint, line_no struct<block: bigint, place: bigint>, value binary"
        if not places:
            return self.spark.createDataFrame([], schema)
        lines = self.spark.read.option("lineSep", "\n").text([path for _, path, _ in places]).select(
            F.col("_metadata.file_path").alias("url"),
            F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")).alias("line_no"),
            F.col("value").cast("binary").alias("value"),
        )
        ids = self.spark.createDataFrame([(i, url) for i, _, url in places], "file_id bigint, url string")
        return lines.join(broadcast_if_small(ids, bound=len(places)), "url").select("file_id", "line_no", "value")

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Rows with file_id and line_no, the latter as the number of the line in its file,
        from 1.  Lines are counted by block; only the counts meet the rows."""
        blocks = self.landed_lines.groupBy("file_id", F.col("line_no.block").alias("block")).agg(F.count("*").alias("n"), F.min("line_no.place").alias("first"))
        earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.select("file_id", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
        found = rows.withColumn("block", F.col("line_no.block")).join(blocks, ["file_id", "block"])
        return found.withColumn("line_no", F.col("line_no.place") + F.col("shift")).select(*rows.columns)
