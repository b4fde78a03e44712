"""Run-ledger jobs: current states, history, per-run delta counts, labels,
summaries and consistency checks over stored differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.operators import ledger as L
from snapdiff.session import broadcast_if_small
from snapdiff.sources.tables import Landing

CHANGED_FIELDS_TYPE = "map<string,struct<old:string,new:string>>"


def run_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """One current row per run, as if its updates had been applied in place."""
    return L.latest_state(Landing(spark, base).comparison_runs)


def run_delta_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored differences per run by change type, zero for runs without any."""
    t = Landing(spark, base)
    runs = t.comparison_runs.select("id").distinct()
    out = L.with_counts(runs, L.delta_type_counts(t.delta_rows))
    return out.select("id", "added", "removed", "modified", (F.col("added") + F.col("removed") + F.col("modified")).alias("total"))


def duration_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each run's processing time as a short label."""
    s = run_latest_state(spark, base)
    return s.select("id", "processing_duration_ms", L.duration_label(F.col("processing_duration_ms")).alias("label"))


def next_run_at(spark: SparkSession, base: str) -> DataFrame:
    """Next run time and status of each schedule after a successful cycle."""
    s = Landing(spark, base).schedules
    return s.select(
        "id", "frequency", "run_at",
        L.next_run(F.col("run_at"), F.col("frequency")).alias("next_run_at"),
        F.when(F.col("frequency") == "one_time", "completed").otherwise("pending").alias("next_status"),
    )


def unfinished_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs that never recorded a duration, with the stage they reached."""
    s = run_latest_state(spark, base).where(F.col("processing_duration_ms").isNull())
    stage = F.when(F.col("old_row_count").isNotNull() & F.col("new_row_count").isNotNull(), "loaded").otherwise("created")
    return s.select("id", "run_index", "run_name", "processing_started_at", stage.alias("stage"), "last_recorded_at")


def run_count_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Finished counts against stored differences: old - removed + added = new."""
    t = Landing(spark, base)
    s = L.latest_state(t.comparison_runs).where(F.col("old_row_count").isNotNull() & F.col("new_row_count").isNotNull())
    s = L.with_counts(s.select("id", "old_row_count", "new_row_count"), L.delta_type_counts(t.delta_rows))
    expected = F.col("old_row_count") - F.col("removed") + F.col("added")
    return s.select(
        "id", "old_row_count", "new_row_count", "added", "removed", "modified",
        expected.alias("expected_new_rows"), (expected == F.col("new_row_count")).alias("consistent"),
    )


def _runs_for_delta(t: Landing, cols) -> DataFrame:
    """Run states (only the needed columns), broadcast when proven small so
    the skewed delta rows never shuffle by run."""
    runs = t.comparison_runs
    return broadcast_if_small(
        L.latest_state(runs).select(F.col("id").alias("comparison_id"), *cols), bound=runs.count()
    )


def field_change_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Per old layout and field, modified records that changed it and runs."""
    t = Landing(spark, base)
    d = t.delta_rows.where("change_type = 'modified'").join(_runs_for_delta(t, ["old_layout_id"]), "comparison_id")
    fields = F.map_keys(F.from_json("changed_fields", CHANGED_FIELDS_TYPE))
    return (
        d.select("old_layout_id", "comparison_id", F.explode(fields).alias("field"))
        .groupBy("old_layout_id", "field")
        .agg(F.count(F.lit(1)).alias("modified_records"), F.count_distinct("comparison_id").alias("runs"))
    )


def key_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Each record key across stored runs: runs and change counts, first and
    last run start."""
    t = Landing(spark, base)
    d = t.delta_rows.join(_runs_for_delta(t, ["old_layout_id", "processing_started_at"]), "comparison_id")
    return d.groupBy("old_layout_id", "composite_primary_key").agg(
        F.count_distinct("comparison_id").alias("runs"),
        *[F.count_if(F.col("change_type") == c).alias(c) for c in ("modified", "added", "removed")],
        F.min("processing_started_at").alias("first_run_at"),
        F.max("processing_started_at").alias("last_run_at"),
    )


def monthly_change_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC month of run start: runs, finished runs, total duration and
    delta rows by change type."""
    t = Landing(spark, base)
    s = L.latest_state(t.comparison_runs)
    s = L.with_counts(s.select("id", "processing_started_at", "processing_duration_ms"), L.delta_type_counts(t.delta_rows))
    return s.groupBy(F.date_format("processing_started_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("processing_duration_ms").alias("finished"),
        F.coalesce(F.sum("processing_duration_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms"),
        F.sum("added").cast("bigint").alias("added"),
        F.sum("removed").cast("bigint").alias("removed"),
        F.sum("modified").cast("bigint").alias("modified"),
    )


def run_history(spark: SparkSession, base: str) -> DataFrame:
    """Every run with layout names, counts and duration, newest first."""
    t = Landing(spark, base)
    s = L.latest_state(t.comparison_runs)
    lay = broadcast_if_small(t.layouts.select("id", "name"), bound=t.layouts.count())
    s = (
        s.join(lay.select(F.col("id").alias("old_layout_id"), F.col("name").alias("old_layout_name")), "old_layout_id")
        .join(lay.select(F.col("id").alias("new_layout_id"), F.col("name").alias("new_layout_name")), "new_layout_id")
    )
    s = L.with_counts(s, L.delta_type_counts(t.delta_rows))
    return s.select(
        "id", "run_index", "run_name", "processing_started_at", "processing_duration_ms", "old_layout_name",
        "new_layout_name", "old_date_of_download", "new_date_of_download", "old_origin_file_name",
        "new_origin_file_name", "old_row_count", "new_row_count", "added", "removed", "modified",
    ).orderBy(F.col("processing_started_at").desc_nulls_last(), F.col("run_index").desc_nulls_last())


def comparison_summary(spark: SparkSession, base: str) -> DataFrame:
    """Five labelled summary rows per run."""
    t = Landing(spark, base)
    s = L.with_counts(
        L.latest_state(t.comparison_runs).select("id", "old_row_count", "new_row_count"), L.delta_type_counts(t.delta_rows)
    )
    return s.select(
        "id",
        F.expr(
            "stack(5, 1, 'Old file rows', old_row_count, 2, 'New file rows', new_row_count, "
            "3, 'Deleted', removed, 4, 'Changed', modified, 5, 'Added', added) AS (ordinal, label, value)"
        ),
    ).select("id", F.col("ordinal").cast("int"), "label", F.col("value").cast("bigint"))


def _decoded(d: DataFrame) -> DataFrame:
    return d.select(
        "id", "comparison_id", "composite_primary_key", "change_type",
        F.from_json("old_data", "map<string,string>").alias("old_data"),
        F.from_json("new_data", "map<string,string>").alias("new_data"),
        F.from_json("changed_fields", CHANGED_FIELDS_TYPE).alias("changed_fields"),
    )


def run_delta_review(spark: SparkSession, base: str, comparison_id: str | None = None) -> DataFrame:
    """The stored differences of one run in insertion order, decoded.  Default
    run: the one with most delta rows (ties: smaller id)."""
    d = Landing(spark, base).delta_rows
    if comparison_id is None:
        pick = (
            d.groupBy("comparison_id").count()
            .orderBy(F.col("count").desc(), F.col("comparison_id").asc())
            .limit(1)
            .select("comparison_id")
        )
    else:
        pick = None
    own = d.where(F.col("comparison_id") == comparison_id) if pick is None else d.join(F.broadcast(pick), "comparison_id")
    return _decoded(own).select(
        "id", "composite_primary_key", "change_type", "old_data", "new_data", "changed_fields"
    ).orderBy("id")


def record_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each record over all runs, with the time it was valid.  An
    added or modified difference opens a version; the record's next one closes it."""
    t = Landing(spark, base)
    runs = L.latest_state(t.comparison_runs).select(F.col("id").alias("comparison_id"), "new_layout_id", "run_index", "processing_started_at")
    changes = _decoded(t.delta_rows).withColumnRenamed("id", "delta_id").join(runs, "comparison_id")
    record = Window.partitionBy("new_layout_id", "composite_primary_key").orderBy("processing_started_at", "run_index", "delta_id")
    opens = F.col("change_type").isin("added", "modified")
    return (
        changes.withColumn("valid_to", F.lead("processing_started_at").over(record))
        .withColumn("version", F.count(F.when(opens, 1)).over(record))
        .where(opens)
        .select(
            "delta_id", "new_layout_id", "composite_primary_key", "version", "change_type",
            F.col("new_data").alias("data"), F.col("processing_started_at").alias("valid_from"), "valid_to",
        )
    )


def delta_long_form(spark: SparkSession, base: str) -> DataFrame:
    """One row per stored difference and field, as a reviewer reads them."""
    d = _decoded(Landing(spark, base).delta_rows)
    empty = F.create_map().cast("map<string,string>")
    o = F.coalesce(F.col("old_data"), empty)
    n = F.coalesce(F.col("new_data"), empty)
    all_fields = F.array_union(F.map_keys(o), F.map_keys(n))
    from_changes = F.transform(
        F.map_entries(F.col("changed_fields")),
        lambda e: F.struct(e["key"].alias("field"), e["value"]["old"].alias("old_value"), e["value"]["new"].alias("new_value")),
    )
    from_data = F.transform(
        all_fields, lambda k: F.struct(k.alias("field"), F.try_element_at(o, k).alias("old_value"), F.try_element_at(n, k).alias("new_value"))
    )
    rows = F.when(F.size(F.coalesce(F.col("changed_fields"), F.create_map().cast(CHANGED_FIELDS_TYPE))) > 0, from_changes).otherwise(from_data)
    return d.select(
        F.col("id").alias("delta_id"), "comparison_id", "composite_primary_key", "change_type", F.explode(rows).alias("r")
    ).select("delta_id", "comparison_id", "composite_primary_key", "change_type", "r.field", "r.old_value", "r.new_value")


# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# run-ledger queries return; tests compare the Spark jobs with it.
_STATE_CTE = """
state AS (
  SELECT id,
    arg_max(run_index, recorded_at) FILTER (WHERE run_index IS NOT NULL) AS run_index,
    arg_max(run_name, recorded_at) FILTER (WHERE run_name IS NOT NULL) AS run_name,
    arg_max(old_layout_id, recorded_at) FILTER (WHERE old_layout_id IS NOT NULL) AS old_layout_id,
    arg_max(new_layout_id, recorded_at) FILTER (WHERE new_layout_id IS NOT NULL) AS new_layout_id,
    arg_max(old_date_of_download, recorded_at) FILTER (WHERE old_date_of_download IS NOT NULL) AS old_date_of_download,
    arg_max(new_date_of_download, recorded_at) FILTER (WHERE new_date_of_download IS NOT NULL) AS new_date_of_download,
    arg_max(old_origin_file_name, recorded_at) FILTER (WHERE old_origin_file_name IS NOT NULL) AS old_origin_file_name,
    arg_max(new_origin_file_name, recorded_at) FILTER (WHERE new_origin_file_name IS NOT NULL) AS new_origin_file_name,
    arg_max(processing_started_at, recorded_at) FILTER (WHERE processing_started_at IS NOT NULL) AS processing_started_at,
    arg_max(processing_duration_ms, recorded_at) FILTER (WHERE processing_duration_ms IS NOT NULL) AS processing_duration_ms,
    arg_max(old_row_count, recorded_at) FILTER (WHERE old_row_count IS NOT NULL) AS old_row_count,
    arg_max(new_row_count, recorded_at) FILTER (WHERE new_row_count IS NOT NULL) AS new_row_count,
    max(recorded_at) AS last_recorded_at
  FROM comparison_runs GROUP BY id
),
counts AS (
  SELECT comparison_id,
    count(*) FILTER (WHERE change_type = 'added') AS added,
    count(*) FILTER (WHERE change_type = 'removed') AS removed,
    count(*) FILTER (WHERE change_type = 'modified') AS modified
  FROM delta_rows GROUP BY comparison_id
)"""

RUN_LATEST_STATE_SQL = f"WITH {_STATE_CTE} SELECT * FROM state"

RUN_DELTA_COUNTS_SQL = f"""WITH {_STATE_CTE}
SELECT s.id, coalesce(c.added, 0) AS added, coalesce(c.removed, 0) AS removed, coalesce(c.modified, 0) AS modified,
       coalesce(c.added, 0) + coalesce(c.removed, 0) + coalesce(c.modified, 0) AS total
FROM state s LEFT JOIN counts c ON c.comparison_id = s.id"""

DURATION_LABELS_SQL = f"""WITH {_STATE_CTE},
d AS (SELECT id, processing_duration_ms, floor(processing_duration_ms / 1000)::BIGINT AS s FROM state)
SELECT id, processing_duration_ms,
  CASE WHEN processing_duration_ms IS NULL THEN '\u2014'
       WHEN floor(s / 3600) > 0 THEN printf('%dh %dm %ds', floor(s / 3600)::BIGINT, floor((s % 3600) / 60)::BIGINT, s % 60)
       ELSE printf('%dm %ds', floor((s % 3600) / 60)::BIGINT, s % 60) END AS label
FROM d"""

UNFINISHED_RUNS_SQL = f"""WITH {_STATE_CTE}
SELECT id, run_index, run_name, processing_started_at,
  CASE WHEN old_row_count IS NOT NULL AND new_row_count IS NOT NULL THEN 'loaded' ELSE 'created' END AS stage,
  last_recorded_at
FROM state WHERE processing_duration_ms IS NULL"""

RUN_COUNT_CONSISTENCY_SQL = f"""WITH {_STATE_CTE}
SELECT s.id, old_row_count, new_row_count, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed,
  coalesce(modified, 0) AS modified, old_row_count - coalesce(removed, 0) + coalesce(added, 0) AS expected_new_rows,
  old_row_count - coalesce(removed, 0) + coalesce(added, 0) = new_row_count AS consistent
FROM state s LEFT JOIN counts c ON c.comparison_id = s.id
WHERE old_row_count IS NOT NULL AND new_row_count IS NOT NULL"""

MONTHLY_CHANGE_VOLUME_SQL = f"""WITH {_STATE_CTE}
SELECT strftime(processing_started_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS runs,
  count(processing_duration_ms) AS finished, coalesce(sum(processing_duration_ms), 0)::BIGINT AS total_duration_ms,
  sum(coalesce(added, 0))::BIGINT AS added, sum(coalesce(removed, 0))::BIGINT AS removed,
  sum(coalesce(modified, 0))::BIGINT AS modified
FROM state s LEFT JOIN counts c ON c.comparison_id = s.id GROUP BY 1"""

RUN_HISTORY_SQL = f"""WITH {_STATE_CTE}
SELECT s.id, run_index, run_name, processing_started_at, processing_duration_ms, lo.name AS old_layout_name,
  ln.name AS new_layout_name, old_date_of_download, new_date_of_download, old_origin_file_name,
  new_origin_file_name, old_row_count, new_row_count, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed,
  coalesce(modified, 0) AS modified
FROM state s JOIN layouts lo ON lo.id = s.old_layout_id JOIN layouts ln ON ln.id = s.new_layout_id
LEFT JOIN counts c ON c.comparison_id = s.id
ORDER BY processing_started_at DESC, run_index DESC"""

COMPARISON_SUMMARY_SQL = f"""WITH {_STATE_CTE},
j AS (SELECT s.id, old_row_count, new_row_count, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed,
             coalesce(modified, 0) AS modified FROM state s LEFT JOIN counts c ON c.comparison_id = s.id)
SELECT id, 1 AS ordinal, 'Old file rows' AS label, old_row_count AS value FROM j
UNION ALL SELECT id, 2, 'New file rows', new_row_count FROM j
UNION ALL SELECT id, 3, 'Deleted', removed FROM j
UNION ALL SELECT id, 4, 'Changed', modified FROM j
UNION ALL SELECT id, 5, 'Added', added FROM j"""

FIELD_CHANGE_FREQUENCY_SQL = f"""WITH {_STATE_CTE},
m AS (SELECT s.old_layout_id, d.comparison_id, unnest(json_keys(d.changed_fields::JSON)) AS field
      FROM delta_rows d JOIN state s ON s.id = d.comparison_id WHERE d.change_type = 'modified')
SELECT old_layout_id, field, count(*) AS modified_records, count(DISTINCT comparison_id) AS runs
FROM m GROUP BY 1, 2"""

KEY_CHANGE_HISTORY_SQL = f"""WITH {_STATE_CTE}
SELECT s.old_layout_id, d.composite_primary_key, count(DISTINCT d.comparison_id) AS runs,
  count(*) FILTER (WHERE change_type = 'modified') AS modified, count(*) FILTER (WHERE change_type = 'added') AS added,
  count(*) FILTER (WHERE change_type = 'removed') AS removed, min(s.processing_started_at) AS first_run_at,
  max(s.processing_started_at) AS last_run_at
FROM delta_rows d JOIN state s ON s.id = d.comparison_id GROUP BY 1, 2"""

NEXT_RUN_AT_SQL = """
SELECT id, frequency, run_at,
  CASE frequency WHEN 'daily' THEN run_at + INTERVAL 1 DAY WHEN 'weekly' THEN run_at + INTERVAL 7 DAY
                 WHEN 'monthly' THEN run_at + INTERVAL 1 MONTH ELSE run_at END AS next_run_at,
  CASE WHEN frequency = 'one_time' THEN 'completed' ELSE 'pending' END AS next_status
FROM schedules"""


def run_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Per finished run: records loaded (old + new rows) per second of
    processing, to size schedules and spot slow comparisons.  Runs with a
    zero duration get a null rate."""
    s = L.latest_state(Landing(spark, base).comparison_runs).where(
        "processing_duration_ms IS NOT NULL AND old_row_count IS NOT NULL AND new_row_count IS NOT NULL"
    )
    return s.selectExpr(
        "id", "run_name", "processing_started_at", "processing_duration_ms",
        "old_row_count + new_row_count AS rows_loaded",
        "CASE WHEN processing_duration_ms > 0 THEN (old_row_count + new_row_count) * 1000.0D / processing_duration_ms END AS rows_per_second",
    )
