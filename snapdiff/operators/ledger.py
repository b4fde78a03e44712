"""The append-only run ledger folded into current run states.

A run writes a created state, then its row counts, then its duration; the
current state takes, per column, the value of the most recently recorded row
in which that column is set.  This is an associative fold (max of
(recorded_at, value) per column), so it is one partial aggregation, and the
same fold merges a stored state with new ledger rows in streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = [
    "run_index",
    "run_name",
    "old_layout_id",
    "new_layout_id",
    "old_date_of_download",
    "new_date_of_download",
    "old_origin_file_name",
    "new_origin_file_name",
    "processing_started_at",
    "processing_duration_ms",
    "old_row_count",
    "new_row_count",
]


def _latest_sql(col: str, ts: str) -> str:
    return f"max(CASE WHEN `{col}` IS NOT NULL THEN named_struct('t', `{ts}`, 'v', `{col}`) END)"


def latest_state(runs: DataFrame, columns: Sequence[str] = RUN_COLUMNS, ts: str = "recorded_at") -> DataFrame:
    """One row per run id: each column's latest non-null value by recorded_at,
    plus last_recorded_at.  Exact repeats do not change a max, so they need no
    separate de-duplication."""
    aggs = [F.expr(f"{_latest_sql(c, ts)}.v AS `{c}`") for c in columns]
    return runs.groupBy("id").agg(*aggs, F.expr(f"max(`{ts}`) AS last_recorded_at"))


def state_parts(runs: DataFrame, columns: Sequence[str] = RUN_COLUMNS, ts: str = "recorded_at") -> DataFrame:
    """Mergeable fold state per run id: for each column a struct (t, v) of its
    latest non-null value, plus last_recorded_at."""
    aggs = [F.expr(f"{_latest_sql(c, ts)} AS `{c}`") for c in columns]
    return runs.groupBy("id").agg(*aggs, F.expr(f"max(`{ts}`) AS last_recorded_at"))


def merge_state_parts(parts: DataFrame, columns: Sequence[str] = RUN_COLUMNS) -> DataFrame:
    """Merge several fold states of the same runs (max of each (t, v))."""
    return parts.groupBy("id").agg(
        *[F.expr(f"max(`{c}`) AS `{c}`") for c in columns], F.expr("max(last_recorded_at) AS last_recorded_at")
    )


def finish_state(parts: DataFrame, columns: Sequence[str] = RUN_COLUMNS) -> DataFrame:
    """Plain state columns from a fold state."""
    return parts.selectExpr("id", *[f"`{c}`.v AS `{c}`" for c in columns], "last_recorded_at")


def delta_type_counts(delta_rows: DataFrame, key: str = "comparison_id") -> DataFrame:
    """added, removed, modified per run, aggregated before any join so runs
    holding most of the rows are reduced map-side."""
    return delta_rows.groupBy(key).agg(
        *[F.expr(f"count_if(change_type = '{t}') AS {t}") for t in ("added", "removed", "modified")]
    )


def with_counts(runs: DataFrame, counts: DataFrame, key: str = "id", counts_key: str = "comparison_id") -> DataFrame:
    """Left join of per-run counts with zero for runs without delta rows."""
    c = counts.withColumnRenamed(counts_key, key)
    out = runs.join(c, key, "left")
    keep = [f"`{x}`" for x in out.columns if x not in ("added", "removed", "modified")]
    return out.selectExpr(*keep, *[f"coalesce({t}, 0L) AS {t}" for t in ("added", "removed", "modified")])


def duration_label(ms: Column) -> Column:
    """'<h>h <m>m <s>s' when at least an hour, else '<m>m <s>s'; an em dash for null."""
    s = F.floor(ms / 1000)
    h = F.floor(s / 3600)
    m = F.floor((s % 3600) / 60)
    r = s % 60
    return (
        F.when(ms.isNull(), F.lit("\u2014"))
        .when(h > 0, F.format_string("%dh %dm %ds", h, m, r))
        .otherwise(F.format_string("%dm %ds", m, r))
    )


def next_run(run_at: Column, frequency: Column) -> Column:
    """run_at rolled forward one period: daily +1 day, weekly +7 days, monthly
    +1 calendar month (day clamped to the month's end, time kept); otherwise
    unchanged."""
    return (
        F.when(frequency == "daily", run_at + F.expr("INTERVAL 1 DAY"))
        .when(frequency == "weekly", run_at + F.expr("INTERVAL 7 DAYS"))
        .when(frequency == "monthly", run_at + F.expr("INTERVAL 1 MONTH"))
        .otherwise(run_at)
    )
