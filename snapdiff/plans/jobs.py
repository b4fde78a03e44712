"""Jobs that keep tables: parsed source rows, and the current state of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdiff.operators.delta import KEY
from snapdiff.operators.ledger import finish_state, merge_state_parts, state_parts
from snapdiff.plans.context import Context
from snapdiff.session import checkpoint_root
from snapdiff.sources.storage import Storage


def write_source_rows(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Parse every landed record once and keep the result: accepted records
    under out_dir/source_rows (partitioned by file_id), rejected ones under
    out_dir/quarantine_rows with their error.  Returns the two row counts."""
    checkpoint_root(spark)
    ctx = Context(spark, base)
    parsed = ctx.parsed().checkpoint(eager=True)
    ok = parsed.where("error IS NULL").select("file_id", "line_no", KEY, ctx.plan.layout_map().alias("data"))
    ok.write.mode("overwrite").partitionBy("file_id").parquet(f"{out_dir}/source_rows")
    bad = parsed.where("error IS NOT NULL").selectExpr(
        "file_id", "line_no", "error.error AS error", "error.field AS field", "error.field_end AS field_end", "record"
    )
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine_rows")
    n = parsed.selectExpr("count_if(error IS NULL) AS accepted", "count_if(error IS NOT NULL) AS rejected").first()
    return n.asDict()


def upsert_run_state(spark: SparkSession, ledger_rows: DataFrame, state_dir: str) -> DataFrame:
    """Apply new run-ledger rows to the run-state table kept under state_dir.

    The table is versioned (state_dir/version=<n>); an upsert folds the latest
    version's per-column (recorded_at, value) states with the new rows and
    writes the next version, so readers never see a half-written table and a
    failed upsert leaves the previous version current."""
    versions = [int(n.split("=")[1]) for n in Storage(spark).names(state_dir) if n.startswith("version=")]
    version = max(versions, default=0)
    current = spark.read.parquet(f"{state_dir}/version={version}") if versions else None
    parts = state_parts(ledger_rows)
    if current is not None:
        parts = merge_state_parts(current.unionByName(parts))
    parts.write.parquet(f"{state_dir}/version={version + 1}")
    return finish_state(spark.read.parquet(f"{state_dir}/version={version + 1}"))
