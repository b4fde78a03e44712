"""Integrity checks over the catalog and the ledgers: references that do not
resolve, values outside their domains, run names as admitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.text import unicode_trim

FREQUENCIES = ("one_time", "daily", "weekly", "monthly")
STATUSES = ("pending", "running", "completed", "failed")
CHANGE_TYPES = ("modified", "added", "removed")


def missing_layout_refs(layouts: DataFrame, schedules: DataFrame, runs: DataFrame) -> DataFrame:
    """(source, owner_id, role, layout_id) for layout ids not in the catalog."""
    refs = None
    for source, df, owner in (("schedules", schedules, F.col("id").cast("string")), ("comparison_runs", runs, F.col("id"))):
        for role in ("old", "new"):
            r = df.select(
                F.lit(source).alias("source"), owner.alias("owner_id"), F.lit(role).alias("role"),
                F.col(f"{role}_layout_id").alias("layout_id"),
            )
            refs = r if refs is None else refs.unionByName(r)
    refs = refs.where(F.col("layout_id").isNotNull())  # a run that found no layout refers to none
    known = layouts.select(F.col("id").alias("layout_id"))
    return refs.join(known, "layout_id", "left_anti").select("source", "owner_id", "role", "layout_id").distinct()


def domain_violations(schedules: DataFrame, runs: DataFrame, delta_rows: DataFrame) -> DataFrame:
    """(table_name, column_name, row_id, value) of values outside their domain."""
    def bad(df, table, column, row_id, pred):
        return df.where(pred).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            row_id.cast("string").alias("row_id"), F.col(column).cast("string").alias("value"),
        )

    parts = [
        bad(schedules, "schedules", "frequency", F.col("id"), ~F.coalesce(F.col("frequency").isin(*FREQUENCIES), F.lit(False))),
        bad(schedules, "schedules", "status", F.col("id"), ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))),
        bad(delta_rows, "delta_rows", "change_type", F.col("id"), ~F.coalesce(F.col("change_type").isin(*CHANGE_TYPES), F.lit(False))),
    ]
    for c in ("processing_duration_ms", "old_row_count", "new_row_count"):
        parts.append(bad(runs, "comparison_runs", c, F.col("id"), F.col(c) < 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def unknown_ledger_refs(delta_rows: DataFrame, processed: DataFrame, runs: DataFrame, schedules: DataFrame) -> DataFrame:
    """(source, row_id, problem): delta rows and processed pairs of unknown runs,
    processed pairs of unknown schedules."""
    run_ids = runs.select(F.col("id").alias("comparison_id")).distinct()
    sched_ids = schedules.select(F.col("id").alias("scheduled_id"))
    d = delta_rows.join(run_ids, "comparison_id", "left_anti").select(
        F.lit("delta_rows").alias("source"), F.col("id").alias("row_id"), F.lit("unknown_run").alias("problem")
    )
    p1 = processed.join(run_ids, "comparison_id", "left_anti").select(
        F.lit("processed_pairs").alias("source"), F.col("id").alias("row_id"), F.lit("unknown_run").alias("problem")
    )
    p2 = processed.join(sched_ids, "scheduled_id", "left_anti").select(
        F.lit("processed_pairs").alias("source"), F.col("id").alias("row_id"), F.lit("unknown_schedule").alias("problem")
    )
    return d.unionByName(p1).unionByName(p2).distinct()


def admitted_run_names(runs: DataFrame) -> DataFrame:
    """Distinct (id, run_name) with the trimmed name, valid and changed flags."""
    r = runs.select("id", "run_name").distinct()
    trimmed = unicode_trim(F.col("run_name"))
    return r.select(
        "id", "run_name", trimmed.alias("trimmed"), (F.length(trimmed) > 0).alias("valid"),
        (trimmed != F.col("run_name")).alias("changed"),
    )
