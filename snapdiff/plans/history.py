"""Jobs over the whole history of runs: the net change of many runs, and their expiry."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.delta import CHANGED_FIELDS_TYPE, KEY
from snapdiff.operators.ledger import latest_state
from snapdiff.session import broadcast_if_small, new_work_dir
from snapdiff.sources.storage import Storage
from snapdiff.sources.tables import Landing

#: Tables that refer to runs, each with its column that holds the run's id.
RUN_TABLES = {"comparison_runs": "id", "delta_rows": "comparison_id", "processed_pairs": "comparison_id"}
EXPIRED_SCHEMA = "id string, run_index bigint, processing_started_at timestamp, ledger_rows bigint, delta_rows bigint, processed_pairs bigint"


def net_changes(spark: SparkSession, base: str | Landing, since: dt.datetime | None = None) -> DataFrame:
    """The stored differences of all runs that started at or after `since` (default: all
    runs), squashed into one change per record: its data before the first of them against
    its data after the last.  A consumer who missed runs catches up in one step.

    A record that ends as it began gives no row.  Only the first and the last difference
    of a record leave each task, so a record that changes in every run costs no more than
    any other."""
    t = base if isinstance(base, Landing) else Landing(spark, base)
    runs = latest_state(t.comparison_runs, ["new_layout_id", "run_index", "processing_started_at"])
    if since is not None:
        runs = runs.where(F.col("processing_started_at") >= F.lit(since))
    runs = broadcast_if_small(runs.withColumnRenamed("id", "comparison_id"), bound=t.comparison_runs.count())
    place = F.struct("processing_started_at", "run_index", "id")
    squashed = t.delta_rows.join(runs, "comparison_id").groupBy("new_layout_id", KEY).agg(
        F.min_by("old_data", place).alias("old_data"), F.max_by("new_data", place).alias("new_data"), F.count("*").alias("delta_rows")
    )
    decoded = squashed.withColumns({c: F.from_json(c, "map<string,string>") for c in ("old_data", "new_data")})
    # A change of each field that either side has, less those with equal values.
    fields = "array_union(map_keys(old_data), map_keys(new_data))"
    sides = f"transform({fields}, f -> named_struct('old', try_element_at(old_data, f), 'new', try_element_at(new_data, f)))"
    # A field that only one side has differs even where its value is null.
    same = "v.old <=> v.new AND map_contains_key(old_data, f) = map_contains_key(new_data, f)"
    changed = decoded.withColumn("changed_fields", F.expr(f"map_filter(map_from_arrays({fields}, {sides}), (f, v) -> NOT ({same}))"))
    kind = F.expr("CASE WHEN old_data IS NULL THEN 'added' WHEN new_data IS NULL THEN 'removed' ELSE 'modified' END")
    return changed.where("(old_data IS NULL) != (new_data IS NULL) OR size(changed_fields) > 0").select(
        "new_layout_id", KEY, kind.alias("change_type"), "old_data", "new_data",
        F.coalesce("changed_fields", F.expr(f"CAST(map() AS {CHANGED_FIELDS_TYPE})")).alias("changed_fields"), "delta_rows",
    )


class History:
    """Versions of the tables that refer to runs, below one folder.

    A version holds all of them and appears at once, so no reader meets differences of a
    run that is gone.  The first version is made from the tables given.  Older versions
    stay until whoever owns the folder removes them."""

    def __init__(self, spark: SparkSession, first: Landing, folder: str):
        self.spark, self.first, self.folder, self.storage = spark, first, folder.rstrip("/"), Storage(spark)

    def version(self) -> int:
        return max((int(n.removeprefix("version=")) for n in self.storage.names(self.folder) if n.startswith("version=")), default=0)

    def path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def tables(self) -> Landing:
        version = self.version()
        if not version:
            return self.first
        return Landing(self.spark, self.path(version))

    def publish(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write tables aside and make them the given version, if nobody else has."""
        aside = f"{self.folder}/_staged/{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{aside}/{name}.parquet")
        if not self.storage.rename(aside, self.path(version)):
            raise OSError(f"another writer made {self.path(version)}")


def expire_runs(spark: SparkSession, base: str | Landing, out_dir: str | None = None, cutoff: dt.datetime | None = None, days: int = 365) -> DataFrame:
    """Delete the runs that started before `cutoff` (default: `days` days before the latest
    start) with their ledger rows, differences and processed pairs, and return one row per
    deleted run with the rows that went from each table.

    The tables without these rows become the next version below out_dir (default: a new
    folder below the checkpoint folder).  A job that stops leaves the version before it as
    it was, and the next one does the whole deletion.  Where nothing expires, no version
    is made.  Each table is filtered where it lies, without a shuffle."""
    history = History(spark, base if isinstance(base, Landing) else Landing(spark, base), out_dir or new_work_dir(spark, "history"))
    t, version = history.tables(), history.version() + 1
    if cutoff is None:
        latest = t.comparison_runs.agg(F.unix_micros(F.max("processing_started_at"))).first()[0]
        before = F.timestamp_micros(F.lit(latest).cast("bigint") - days * 86_400_000_000)
    else:
        before = F.lit(cutoff)
    states = latest_state(t.comparison_runs, ["run_index", "processing_started_at"]).drop("last_recorded_at")
    expired = states.where(F.col("processing_started_at") < before).checkpoint()
    if expired.isEmpty():
        return spark.createDataFrame([], EXPIRED_SCHEMA)
    gone = broadcast_if_small(expired.select(F.col("id").alias("gone")))
    kept, report = {}, expired
    for name, run in RUN_TABLES.items():
        rows, count = t.table(name), "ledger_rows" if name == "comparison_runs" else name
        kept[name] = rows.join(gone, F.col(run) == F.col("gone"), "left_anti")
        counts = rows.join(gone, F.col(run) == F.col("gone"), "left_semi").groupBy(F.col(run).alias("id")).agg(F.count("*").alias(count))
        report = report.join(counts, "id", "left").na.fill(0, [count])
    history.publish(version, {**kept, "expired_runs": report})
    return spark.read.schema(EXPIRED_SCHEMA).parquet(f"{history.path(version)}/expired_runs.parquet")
