"""Comparison of file pairs as recorded runs.

All pairs of a call are compared in one job.  Their runs are planned first, so that ids,
indexes and names stay the same when a stopped job is started again."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.text import UNICODE_WHITE_SPACE
from snapdiff.operators.delta import CHANGE_TYPE_SQL, KEY, delta_json, side_counts
from snapdiff.operators.layouts import Layout
from snapdiff.operators.pairing import common_chunks, run_name
from snapdiff.operators.records import accepted, reject_message
from snapdiff.plans.context import Context
from snapdiff.plans.pairing import accepted_pairs, with_file_names
from snapdiff.plans.store import BLOCK, TABLES, Store
from snapdiff.session import broadcast_if_small, new_work_dir, spread
from snapdiff.sources.directories import Directories
from snapdiff.sources.tables import COMPARISON_RUNS_SCHEMA, LANDED_FILES_SCHEMA, LAYOUTS_SCHEMA, SCHEDULES_SCHEMA, Landing

RUN_COLUMNS = [c.split()[0] for c in COMPARISON_RUNS_SCHEMA.split(", ")]
#: Stored order of a run's differences.
CHANGE_ORDER = "array_position(array('modified', 'removed', 'added'), change_type)"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def planned_runs(ctx: Context, store: Store, pairs: DataFrame, started: dt.datetime, above: int = 0) -> DataFrame:
    """Accepted pairs of known schedules with the run that will compare each: a new id, an
    index that no other writer gets, greater than `above` and growing with the pairing
    step, and the name.  A file without a download date counts as fetched now."""
    schedules = ctx.t.schedules.select(F.col("id").alias("scheduled_id"), "old_layout_id", "new_layout_id")
    named = spread(with_file_names(ctx.t, pairs).join(schedules, "scheduled_id").checkpoint())
    offsets, total = [], 0
    for schedule, n in named.groupBy("scheduled_id").agg(F.max("step")).orderBy("scheduled_id").collect():
        offsets.append((schedule, total))
        total += n
    place = F.col("before") + F.col("step") - 1
    firsts = F.array(*map(F.lit, store.claim_indexes(total, above) or [0])).cast("array<bigint>")
    dates = {f"{s}_date_of_download": F.coalesce(f"{s}_downloaded_at", F.lit(started)) for s in ("old", "new")}
    return named.join(F.broadcast(ctx.spark.createDataFrame(offsets, "scheduled_id bigint, before bigint")), "scheduled_id").withColumns({
        "pair_key": F.col("old_file_id"),
        "id": F.expr("uuid()"),
        "run_index": F.get(firsts, (place / BLOCK).cast("int")) + place % BLOCK,
        "run_name": run_name(F.col("scheduled_id"), common_chunks(F.col("old_filename"), F.col("new_filename"))),
        "processing_started_at": F.lit(started),
        "error": F.lit(None).cast("string"),
        **dates,
    })


def run_states(planned: DataFrame, recorded_at: dt.datetime, counts: DataFrame | None = None, duration: bool = False) -> DataFrame:
    """A ledger state of each planned run; counts hold id, old_row_count and new_row_count."""
    runs = planned.withColumnsRenamed({"old_filename": "old_origin_file_name", "new_filename": "new_origin_file_name"})
    if counts is None:
        counts = planned.select("id", F.lit(None).cast("bigint").alias("old_row_count"), F.lit(None).cast("bigint").alias("new_row_count"))
    ms = F.greatest(F.lit(0), F.unix_millis(F.lit(recorded_at)) - F.unix_millis("processing_started_at"))
    return runs.join(counts, "id").withColumns({
        "recorded_at": F.lit(recorded_at), "processing_duration_ms": ms if duration else F.lit(None).cast("bigint"),
    }).select(*RUN_COLUMNS)


def compared_keys(ctx: Context, tags: DataFrame) -> DataFrame:
    """Every key of the pairs with its records on each side and its change, written once;
    values are kept for changed keys only."""
    counts = side_counts(accepted(ctx.parsed(files=tags, carry=("pair_key", "side"))), ["pair_key"]).selectExpr("*", f"{CHANGE_TYPE_SQL} AS change_type")
    vals = [F.when(F.col("change_type").isNotNull(), F.col(c)).alias(c) for c in ("old_vals", "new_vals")]
    folder = new_work_dir(ctx.spark, "compared")
    counts.select("pair_key", KEY, "o_n", "n_n", "change_type", *vals).write.parquet(folder)
    return ctx.spark.read.parquet(folder)


def bad_records(ctx: Context, tags: DataFrame, compared: DataFrame, planned: DataFrame) -> DataFrame:
    """Rejected records and those whose key repeats in their file, with file and line."""
    sides = F.array(*(F.when(F.col(n) > 1, F.lit(s)) for s, n in (("old", "o_n"), ("new", "n_n"))))
    repeated = compared.where("o_n > 1 OR n_n > 1").select("pair_key", KEY, F.explode(F.array_compact(sides)).alias("side"), F.lit(True).alias("repeated"))
    parsed = ctx.parsed(files=tags, carry=("pair_key", "side")).withColumn(KEY, F.when(F.col("error").isNull(), F.col(KEY)))
    rows = parsed.join(broadcast_if_small(repeated), ["pair_key", "side", KEY], "left").where("error IS NOT NULL OR repeated")
    message = reject_message(F.col("error.error"), F.col("error.field"), F.col("error.field_end"))
    found = ctx.t.numbered(rows.select(
        "file_id", "line_no", "pair_key", F.coalesce("error.error", F.lit("duplicate_key")).alias("error"), F.col("error.field").alias("field"),
        F.coalesce(message, F.concat(F.lit("duplicate key "), KEY)).alias("message"),
    ))
    paths = ctx.t.files.select("file_id", "path")
    found = found.join(planned.select("pair_key", F.col("id").alias("comparison_id")), "pair_key").join(paths, "file_id")
    return found.repartition("comparison_id")  # or each task would write a file for each run


def in_stored_order(ctx: Context, delta: DataFrame, planned: DataFrame) -> DataFrame:
    """Differences with ids that grow by run, change and key.  They start at the smallest
    run index times 2**33, which leaves room for any number of rows below the next claim."""
    first = planned.agg(F.min("run_index")).first()[0] or 0
    ordered = delta.orderBy("run_index", F.expr(CHANGE_ORDER), KEY).withColumn("place", F.monotonically_increasing_id())
    folder = new_work_dir(ctx.spark, "ordered")
    ordered.write.parquet(folder)
    rows = ctx.spark.read.parquet(folder).withColumn("task", F.shiftright("place", 33))
    tasks = rows.groupBy("task").agg(F.count("*").alias("n"), F.min("place").alias("first"))  # one row per task
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(F.broadcast(tasks), "task").withColumn("id", F.lit(first << 33) + F.col("place") + F.col("shift"))


def record_runs(ctx: Context, store: Store, part: str, planned: DataFrame, strict: bool = False) -> dict[int, str]:
    """Compare planned pairs and record what was found: the created states first, then bad
    records, differences and row counts.

    strict=True leaves out the schedules with a rejected record or a repeated key.  Returns
    for each of them the message of the first one."""
    planned = planned.where("error IS NULL")
    store.add("comparison_runs", f"{part}-created", lambda: run_states(planned, planned.agg(F.max("processing_started_at")).first()[0] or utc_now()))
    steps = {"quarantine": part, "delta_rows": part, "comparison_runs": f"{part}-counted"}
    if any(p not in store.parts(t) for t, p in steps.items()):
        fits = ctx.plan.layout_index
        tags = planned.select("pair_key", F.inline(F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"{s}_file_id").alias("file_id"), fits(F.col(f"{s}_layout_id")).alias("layout_idx")) for s in ("old", "new")))))
        compared = compared_keys(ctx, tags)
        quarantine = store.add("quarantine", part, lambda: bad_records(ctx, tags, compared, planned), by=["comparison_id"])
    else:
        quarantine = store.read("quarantine", part)
    failed = {}
    if strict:
        first = F.min_by("message", F.struct("step", "path", "line_no"))
        failed = dict(quarantine.join(planned.withColumnRenamed("id", "comparison_id"), "comparison_id").groupBy("scheduled_id").agg(first).collect())
        planned = planned.where(~F.col("scheduled_id").isin(list(failed)))
        if failed and planned.isEmpty():
            return failed
    runs = planned.select("pair_key", "run_index", F.col("id").alias("comparison_id"))

    def delta():
        changed = compared.where("change_type IS NOT NULL").join(runs, "pair_key")
        ordered = in_stored_order(ctx, changed.select("run_index", "comparison_id", KEY, "change_type", "old_vals", "new_vals"), planned)
        return ordered.select("id", "comparison_id", KEY, "change_type", *delta_json(ordered, ctx.plan))  # text is made once, after the sort

    def counted():
        rows = compared.groupBy("pair_key").agg(F.sum("o_n").alias("old_row_count"), F.sum("n_n").alias("new_row_count"))
        rows = planned.select("id", "pair_key").join(rows, "pair_key", "left").na.fill(0, ["old_row_count", "new_row_count"])
        return run_states(planned, utc_now(), rows.drop("pair_key"))

    store.add("delta_rows", part, delta, by=["comparison_id", "change_type"])
    store.add("comparison_runs", f"{part}-counted", counted)
    return failed


def finish_runs(store: Store, part: str, planned: DataFrame) -> None:
    """Record how long the runs with row counts took."""
    counts = store.read("comparison_runs", f"{part}-counted").select("id", "old_row_count", "new_row_count")
    store.add("comparison_runs", f"{part}-finished", lambda: run_states(planned, utc_now(), counts, duration=True))


class LoadError(RuntimeError):
    """A file has no usable layout, or a record was refused in strict mode."""


def compare_files(spark: SparkSession, base: str | Landing, old_file_id: int, new_file_id: int, out_dir: str, run_name: str = "comparison", strict: bool = False) -> dict:
    """Compare two landed files, or one with itself, as one recorded run below out_dir.

    strict=True fails on the first rejected record or repeated key, before any difference
    is stored.  Returns id, old_rows, new_rows, added, removed and modified."""
    name = run_name.strip(UNICODE_WHITE_SPACE)
    if not name:
        raise ValueError("run name is required")
    ctx, store = Context(spark, base), Store(spark, out_dir)
    files = {f.file_id: f for f in ctx.file_layouts().where(F.col("file_id").isin(old_file_id, new_file_id)).collect()}
    if not {old_file_id, new_file_id} <= set(files):
        raise LoadError("both files need a usable layout")
    index, started = store.claim_indexes(1)[0], utc_now()
    run = dict(pair_key=0, scheduled_id=0, step=1, id=str(uuid.uuid4()), run_index=index, run_name=name, processing_started_at=started)
    for side, file in (("old", files[old_file_id]), ("new", files[new_file_id])):
        run |= {f"{side}_{c}": file[c] for c in ("file_id", "relative", "filename", "path", "layout_id")}
        run[f"{side}_date_of_download"] = file.downloaded_at
    part = f"pair-{index}"
    row = [tuple(run.get(c.split()[0]) for c in TABLES["planned_pairs"].split(", "))]
    planned = store.add("planned_pairs", part, lambda: spark.createDataFrame(row, TABLES["planned_pairs"]))
    for message in record_runs(ctx, store, part, planned, strict).values():
        raise LoadError(message)
    finish_runs(store, part, planned)
    rows = store.read("comparison_runs", f"{part}-finished").first()
    changes = dict(store.read("delta_rows", part).groupBy("change_type").count().collect())
    return dict(id=run["id"], old_rows=rows.old_row_count, new_rows=rows.new_row_count, **{t: changes.get(t, 0) for t in ("added", "removed", "modified")})


def compare_paths(
    spark: SparkSession, old_path: str, new_path: str, old_layout: Layout, new_layout: Layout, out_dir: str, run_name: str = "comparison", strict: bool = False
) -> dict:
    """Compare two files on storage under their layouts as one recorded run; see
    `compare_files`."""
    if old_layout.id == new_layout.id and old_layout != new_layout:
        raise ValueError("two different layouts need different ids")
    now = utc_now()
    layouts = [(l.id, l.name, [(f.name, f.start, f.end, f.is_primary_key) for f in l.fields], now) for l in {l.id: l for l in (old_layout, new_layout)}.values()]
    schedule = (0, "", "one_time", now, "", "", old_layout.id, new_layout.id, "", "running", now, None, None)
    files = [(i, 0, side, path, path, path.rsplit("/", 1)[-1], now, now) for i, side, path in ((1, "old", old_path), (2, "new", new_path))]
    tables = Directories(
        spark, "", layouts=spark.createDataFrame(layouts, LAYOUTS_SCHEMA), schedules=spark.createDataFrame([schedule], SCHEDULES_SCHEMA),
        landed_files=spark.createDataFrame(files, LANDED_FILES_SCHEMA),
    )
    return compare_files(spark, tables, 1, 2, out_dir, run_name, strict)


def record_landing_zone(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Compare every pending file pair whose schedule has two valid layouts, and record
    each comparison as a run below out_dir.  Returns one row per run with what it found."""
    ctx, store = Context(spark, base), Store(spark, out_dir)
    above = ctx.t.comparison_runs.agg(F.max("run_index")).first()[0] or 0
    usable = [F.col(f"{s}_layout_id").isin(list(ctx.layouts)) for s in ("old", "new")]
    part = f"zone-{store.claim_indexes(1)[0]}"
    planned = store.add("planned_pairs", part, lambda: planned_runs(ctx, store, accepted_pairs(ctx.t), utc_now(), above).where(usable[0] & usable[1]))
    record_runs(ctx, store, part, planned)
    finish_runs(store, part, planned)
    changes = store.read("delta_rows", part).groupBy(F.col("comparison_id").alias("id")).agg(*(F.count_if(F.col("change_type") == t).alias(t) for t in ("added", "removed", "modified")))
    runs = store.read("comparison_runs", f"{part}-finished").join(planned.select("id", "scheduled_id", "old_relative", "new_relative"), "id")
    return runs.join(changes, "id", "left").na.fill(0, ["added", "removed", "modified"]).select(
        "id", "run_index", "scheduled_id", "old_relative", "new_relative", "run_name", "old_layout_id", "new_layout_id",
        "old_origin_file_name", "new_origin_file_name", "old_row_count", "new_row_count", "added", "removed", "modified",
    )


def landing_zone_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every pending file pair compared and recorded as a run, in a new folder below the
    checkpoint folder."""
    return record_landing_zone(spark, base, new_work_dir(spark, "runs"))
