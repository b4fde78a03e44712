"""Reconciliation jobs: one file pair, a cross-layout pair, every pending pair
of the landing zone in one job, and the summaries built on them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.sqltext import lit_sql
from snapdiff.operators.delta import KEY, classify, delta_json, delta_maps, side_counts
from snapdiff.operators.records import accepted
from snapdiff.plans.context import Context
from snapdiff.plans.pairing import with_file_names, accepted_pairs
from snapdiff.session import broadcast_if_small

def _pair_side_counts(ctx: Context, old_file_id: int, new_file_id: int, extra=()) -> DataFrame:
    """side_counts of two files read in one filtered scan.  The layouts of the
    two requested files are looked up first (two rows); if either file has no
    usable layout nothing is compared."""
    fl = ctx.file_layouts().where(F.col("file_id").isin(old_file_id, new_file_id)).select("file_id", "layout_idx")
    found = {r["file_id"]: r["layout_idx"] for r in fl.collect()}
    rows = []
    if old_file_id in found and new_file_id in found:
        # One tag per side, so a file compared with itself counts on both sides.
        rows = [(old_file_id, found[old_file_id], "old"), (new_file_id, found[new_file_id], "new")]
    tags = ctx.spark.createDataFrame(rows, "file_id bigint, layout_idx int, side string")
    parsed = accepted(ctx.parsed(file_ids=[old_file_id, new_file_id], files=tags, carry=("side",), raw="raw" in extra))
    return side_counts(parsed, [], extra=extra)


def pair_delta(ctx: Context, old_file_id: int, new_file_id: int) -> DataFrame:
    return classify(_pair_side_counts(ctx, old_file_id, new_file_id))


def reconcile_pair(spark: SparkSession, base: str, old_file_id: int = 1, new_file_id: int = 2) -> DataFrame:
    """Added, removed and modified records of two landed files, with maps."""
    ctx = Context(spark, base)
    d = pair_delta(ctx, old_file_id, new_file_id)
    return d.select(KEY, "change_type", *delta_maps(d, ctx.plan))


def reconcile_file_pair(spark: SparkSession, base: str, old_file_id: int = 1, new_file_id: int = 2) -> DataFrame:
    """Delta of an old and a new landed file under their layouts."""
    return reconcile_pair(spark, base, old_file_id, new_file_id)


def _first_files_of(ctx: Context, schedule_id: int) -> tuple[int, int]:
    """Smallest old and smallest new file id of a schedule."""
    r = (
        ctx.t.landed_files.where(F.col("schedule_id") == schedule_id)
        .agg(
            F.min(F.when(F.col("side") == "old", F.col("file_id"))).alias("o"),
            F.min(F.when(F.col("side") == "new", F.col("file_id"))).alias("n"),
        )
        .first()
    )
    return r["o"], r["n"]


def reconcile_cross_layout(
    spark: SparkSession, base: str, schedule_id: int = 102, old_file_id: int | None = None, new_file_id: int | None = None
) -> DataFrame:
    """Delta of an old and a new file written under two different layouts;
    fields match by name.  Defaults to the first old and first new file (by
    file id) of the schedule."""
    ctx = Context(spark, base)
    if old_file_id is None or new_file_id is None:
        o, n = _first_files_of(ctx, schedule_id)
        old_file_id = old_file_id if old_file_id is not None else o
        new_file_id = new_file_id if new_file_id is not None else n
    if old_file_id is None or new_file_id is None:
        return reconcile_pair(spark, base, -1, -1)
    return reconcile_pair(spark, base, old_file_id, new_file_id)


def delta_counts(spark: SparkSession, base: str, old_file_id: int = 1, new_file_id: int = 2) -> DataFrame:
    """One row: accepted rows per side and added, removed, modified counts."""
    ctx = Context(spark, base)
    c = _pair_side_counts(ctx, old_file_id, new_file_id)
    ok = (F.col("o_n") <= 1) & (F.col("n_n") <= 1)
    return c.agg(
        F.coalesce(F.sum("o_n"), F.lit(0)).cast("bigint").alias("old_rows"),
        F.coalesce(F.sum("n_n"), F.lit(0)).cast("bigint").alias("new_rows"),
        F.count_if(ok & (F.col("o_n") == 0)).alias("added"),
        F.count_if(ok & (F.col("n_n") == 0)).alias("removed"),
        F.count_if(ok & (F.col("o_n") == 1) & (F.col("n_n") == 1) & ~F.col("old_vals").eqNullSafe(F.col("new_vals"))).alias("modified"),
    )


def delta_json_export(spark: SparkSession, base: str, old_file_id: int = 1, new_file_id: int = 2) -> DataFrame:
    """A file pair's delta with JSON text payloads in the stored delta form."""
    ctx = Context(spark, base)
    d = pair_delta(ctx, old_file_id, new_file_id)
    return d.select(KEY, "change_type", *delta_json(d, ctx.plan))


def formatting_only_changes(spark: SparkSession, base: str, old_file_id: int = 1, new_file_id: int = 2) -> DataFrame:
    """Keys whose trimmed values are all equal while some untrimmed slice
    differs (re-aligned numbers and the like); fields in old-layout order."""
    ctx = Context(spark, base)
    c = _pair_side_counts(ctx, old_file_id, new_file_id, extra=("raw", "layout_idx"))
    same = c.where(
        (F.col("o_n") == 1) & (F.col("n_n") == 1) & F.col("old_vals").eqNullSafe(F.col("new_vals"))
    )
    plan = ctx.plan
    branches = []
    for i, layout in enumerate(plan.layouts):
        items = ", ".join(
            f"CASE WHEN NOT (old_raw[{plan.position[f.name]}] <=> new_raw[{plan.position[f.name]}]) THEN {lit_sql(f.name)} END"
            for f in layout.fields
        )
        branches.append(f"WHEN old_layout_idx = {i} THEN filter(array({items}), _x -> _x IS NOT NULL)")
    fields = F.expr("CASE " + " ".join(branches) + " END") if branches else F.expr("CAST(array() AS ARRAY<STRING>)")
    return same.select(KEY, fields.alias("fields")).where(F.size("fields") > 0)


def usable_pairs(ctx: Context, pairs: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Accepted pairs whose two files have a usable layout, with names, file
    ids and pair_key (the old file id: a file is in at most one pair)."""
    named = with_file_names(ctx.t if files is None else files, pairs)
    fl = ctx.file_layouts(files).select("file_id")
    return (
        named.join(fl.withColumnRenamed("file_id", "old_file_id"), "old_file_id", "left_semi")
        .join(fl.withColumnRenamed("file_id", "new_file_id"), "new_file_id", "left_semi")
        .withColumn("pair_key", F.col("old_file_id"))
    )


def parsed_pairs(ctx: Context, usable: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Accepted records of both files of every usable pair, tagged with
    pair_key and side; one scan of the lines, narrowed to the pairs' file ids when
    only some files are asked for."""
    fl = ctx.file_layouts(files).select("file_id", "layout_idx")
    tags = (
        usable.select(F.col("old_file_id").alias("file_id"), "pair_key", F.lit("old").alias("side"))
        .unionByName(usable.select(F.col("new_file_id").alias("file_id"), "pair_key", F.lit("new").alias("side")))
        .join(fl, "file_id")
    )
    span = None
    if files is not None:
        span = usable.agg(F.min(F.least("old_file_id", "new_file_id")), F.max(F.greatest("old_file_id", "new_file_id"))).first()
    return accepted(ctx.parsed(files=tags, carry=("pair_key", "side"), span=span))


def landing_zone_delta(ctx: Context, pairs: DataFrame | None = None, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(usable pairs, delta keyed by pair_key) for accepted pairs (default: the
    greedy pairing of the landed files); one scan and one aggregation."""
    if pairs is None:
        pairs = accepted_pairs(ctx.t, files)
    usable = usable_pairs(ctx, pairs, files)
    return usable, classify(side_counts(parsed_pairs(ctx, usable, files), ["pair_key"]))


def _landing_rows(ctx: Context, pairs: DataFrame | None = None, files: DataFrame | None = None) -> DataFrame:
    usable, delta = landing_zone_delta(ctx, pairs, files)
    info = broadcast_if_small(
        usable.select("pair_key", "scheduled_id", "old_relative", "new_relative", "score"), bound=ctx.files_bound
    )
    return delta.join(info, "pair_key")


def reconcile_landing_zone(spark: SparkSession, base: str) -> DataFrame:
    """Every pending pair of every schedule reconciled in one job, the pair in
    the key."""
    ctx = Context(spark, base)
    d = _landing_rows(ctx)
    return d.select("scheduled_id", "old_relative", "new_relative", "score", KEY, "change_type", *delta_maps(d, ctx.plan))


def reconcile_scheduled_directories(spark: SparkSession, base: str, schedule_id: int = 101) -> DataFrame:
    """The rows of one schedule's cycle: its accepted pairs reconciled."""
    ctx = Context(spark, base)
    files = ctx.t.landed_files.where(F.col("schedule_id") == schedule_id)
    d = _landing_rows(ctx, files=files)
    return d.select("old_relative", "new_relative", "score", KEY, "change_type", *delta_maps(d, ctx.plan))


def changed_field_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per schedule and field, modified records that changed it and the number
    of file pairs among them."""
    ctx = Context(spark, base)
    d = _landing_rows(ctx).where("change_type = 'modified'")
    names = ctx.plan.names_column()
    changed = F.filter(
        F.arrays_zip(names.alias("n"), F.col("old_vals").alias("o"), F.col("new_vals").alias("v")),
        lambda e: ~e["o"].eqNullSafe(e["v"]),
    )
    return (
        d.select("scheduled_id", "pair_key", F.explode(F.transform(changed, lambda e: e["n"])).alias("field"))
        .groupBy("scheduled_id", "field")
        .agg(F.count(F.lit(1)).alias("modified_records"), F.count_distinct("pair_key").alias("pairs"))
    )


def feed_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per schedule and delivery day (UTC date of the new file), accepted pairs
    and their added, removed and modified records."""
    ctx = Context(spark, base)
    pairs = accepted_pairs(ctx.t)
    usable, delta = landing_zone_delta(ctx, pairs)
    counts = delta.groupBy("pair_key").agg(
        *[F.count_if(F.col("change_type") == t).alias(t) for t in ("added", "removed", "modified")]
    )
    per_pair = with_file_names(ctx.t, pairs).withColumn("pair_key", F.col("old_file_id")).join(counts, "pair_key", "left")
    return per_pair.groupBy("scheduled_id", F.to_date("new_modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.coalesce(F.sum(t), F.lit(0)).cast("bigint").alias(t) for t in ("added", "removed", "modified")],
    )


def snapshot_size_drift(spark: SparkSession, base: str) -> DataFrame:
    """Accepted record counts of each paired old and new file and their ratio."""
    ctx = Context(spark, base)
    pairs = with_file_names(ctx.t, accepted_pairs(ctx.t))
    ids = pairs.select(F.col("old_file_id").alias("file_id")).unionByName(pairs.select(F.col("new_file_id").alias("file_id")))
    fl = ctx.file_layouts().join(ids, "file_id", "left_semi")
    rows = accepted(ctx.parsed(files=fl)).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    o = rows.select(F.col("file_id").alias("old_file_id"), F.col("n").alias("old_rows"))
    n = rows.select(F.col("file_id").alias("new_file_id"), F.col("n").alias("new_rows"))
    out = pairs.join(o, "old_file_id", "left").join(n, "new_file_id", "left")
    old_rows = F.coalesce(F.col("old_rows"), F.lit(0)).cast("bigint")
    new_rows = F.coalesce(F.col("new_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "scheduled_id", "old_relative", "new_relative", old_rows.alias("old_rows"), new_rows.alias("new_rows"),
        F.when(old_rows > 0, new_rows.cast("double") / old_rows).alias("ratio"),
    )


# A hash of an array skips nulls, so each value is marked: a renamed field differs.
VALUE_HASH = "xxhash64(transform(vals, v -> coalesce(concat('=', v), '')))"


def approx_delta_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted pair, added, removed and modified counts computed on keys
    and 64-bit value hashes only (late materialisation): the delta itself and
    its payloads are never built.  Exact up to hash collisions.  Pairs whose
    files have no usable layout count zero."""
    ctx = Context(spark, base)
    pairs = accepted_pairs(ctx.t)
    usable = usable_pairs(ctx, pairs)
    parsed = parsed_pairs(ctx, usable).withColumn("vals", F.expr(VALUE_HASH))
    c = side_counts(parsed, ["pair_key"])
    ok = "o_n <= 1 AND n_n <= 1"
    counts = c.groupBy("pair_key").agg(
        F.expr(f"count_if({ok} AND o_n = 0) AS added"),
        F.expr(f"count_if({ok} AND n_n = 0) AS removed"),
        F.expr(f"count_if({ok} AND o_n = 1 AND n_n = 1 AND old_vals != new_vals) AS modified"),
    )
    keyed = usable.select("scheduled_id", "old_relative", "pair_key").join(counts, "pair_key")
    return pairs.join(keyed, ["scheduled_id", "old_relative"], "left").selectExpr(
        "scheduled_id", "old_relative", "new_relative",
        *[f"coalesce({t}, 0L) AS {t}" for t in ("added", "removed", "modified")],
    )


def reconcile_records(old_records: DataFrame, new_records: DataFrame, old_layout, new_layout) -> DataFrame:
    """Delta of two record sets (binary column record) under their own layouts:
    composite_primary_key, change_type, old_data, new_data, changed_fields.
    Rejected records and keys repeated on a side take no part."""
    from snapdiff.operators.records import ParsePlan

    # Told apart by side: the two layouts may share a name or an id.
    plan = ParsePlan([replace(old_layout.validated(), id="old"), replace(new_layout.validated(), id="new")])
    o = old_records.select("record", F.lit(plan.index["old"]).alias("layout_idx"), F.lit("old").alias("side"))
    n = new_records.select("record", F.lit(plan.index["new"]).alias("layout_idx"), F.lit("new").alias("side"))
    parsed = accepted(plan.parse(o.unionByName(n)))
    d = classify(side_counts(parsed, []))
    return d.select(KEY, "change_type", *delta_maps(d, plan))


def reconcile_paths(spark: SparkSession, old_path: str, new_path: str, old_layout, new_layout) -> DataFrame:
    """Delta of two fixed-width text files (or folders of them) read from storage."""
    from snapdiff.sources.files import read_records

    return reconcile_records(read_records(spark, old_path), read_records(spark, new_path), old_layout, new_layout)
