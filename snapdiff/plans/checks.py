"""Integrity-check jobs over the catalog, schedules and ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators import checks as C
from snapdiff.sources.tables import Landing


def layout_references(spark: SparkSession, base: str) -> DataFrame:
    """Schedules and runs referring to a layout id missing from the catalog."""
    t = Landing(spark, base)
    return C.missing_layout_refs(t.layouts, t.schedules, t.comparison_runs)


def domain_checks(spark: SparkSession, base: str) -> DataFrame:
    """Frequencies, statuses, change types and counts outside their domains."""
    t = Landing(spark, base)
    return C.domain_violations(t.schedules, t.comparison_runs, t.delta_rows)


def run_name_validation(spark: SparkSession, base: str) -> DataFrame:
    """Run names checked the way a new run is admitted."""
    return C.admitted_run_names(Landing(spark, base).comparison_runs)


def ledger_references(spark: SparkSession, base: str) -> DataFrame:
    """Delta rows and processed pairs pointing to unknown runs or schedules."""
    t = Landing(spark, base)
    return C.unknown_ledger_refs(t.delta_rows, t.processed_pairs, t.comparison_runs, t.schedules)


# Expected-result SQL (DuckDB) for the integrity checks.
LAYOUT_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'schedules' AS source, id::VARCHAR AS owner_id, 'old' AS role, old_layout_id AS layout_id FROM schedules
  UNION ALL SELECT 'schedules', id::VARCHAR, 'new', new_layout_id FROM schedules
  UNION ALL SELECT 'comparison_runs', id, 'old', old_layout_id FROM comparison_runs
  UNION ALL SELECT 'comparison_runs', id, 'new', new_layout_id FROM comparison_runs)
SELECT DISTINCT source, owner_id, role, layout_id FROM refs
WHERE layout_id IS NOT NULL AND layout_id NOT IN (SELECT id FROM layouts)"""

DOMAIN_CHECKS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'schedules' AS table_name, 'frequency' AS column_name, id::VARCHAR AS row_id, frequency AS value
    FROM schedules WHERE frequency IS NULL OR frequency NOT IN ('one_time', 'daily', 'weekly', 'monthly')
  UNION ALL SELECT 'schedules', 'status', id::VARCHAR, status
    FROM schedules WHERE status IS NULL OR status NOT IN ('pending', 'running', 'completed', 'failed')
  UNION ALL SELECT 'delta_rows', 'change_type', id::VARCHAR, change_type
    FROM delta_rows WHERE change_type IS NULL OR change_type NOT IN ('modified', 'added', 'removed')
  UNION ALL SELECT 'comparison_runs', 'processing_duration_ms', id, processing_duration_ms::VARCHAR
    FROM comparison_runs WHERE processing_duration_ms < 0
  UNION ALL SELECT 'comparison_runs', 'old_row_count', id, old_row_count::VARCHAR FROM comparison_runs WHERE old_row_count < 0
  UNION ALL SELECT 'comparison_runs', 'new_row_count', id, new_row_count::VARCHAR FROM comparison_runs WHERE new_row_count < 0)"""

LEDGER_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'delta_rows' AS source, id AS row_id, 'unknown_run' AS problem FROM delta_rows
    WHERE comparison_id NOT IN (SELECT id FROM comparison_runs)
  UNION ALL SELECT 'processed_pairs', id, 'unknown_run' FROM processed_pairs
    WHERE comparison_id NOT IN (SELECT id FROM comparison_runs)
  UNION ALL SELECT 'processed_pairs', id, 'unknown_schedule' FROM processed_pairs
    WHERE scheduled_id NOT IN (SELECT id FROM schedules))"""
