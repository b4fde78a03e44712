"""Checks of file pairs by their content: partners by shared keys, and control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.sqltext import lit_sql
from snapdiff.functions.text import KEY_SEPARATOR
from snapdiff.operators.delta import KEY, side_counts
from snapdiff.operators.records import accepted
from snapdiff.plans.context import Context
from snapdiff.plans.pairing import GROUP, accepted_pairs, listed_paths
from snapdiff.plans.reconcile import parsed_pairs, usable_pairs
from snapdiff.session import broadcast_if_small

#: A number is 1 to 18 ASCII digits, with or without a minus.
NUMBER = "^-?[0-9]{1,18}$"


def layout_pairs(ctx: Context) -> DataFrame:
    """Schedules whose two layouts are usable, with the field names that both have."""
    usable = ctx.t.layouts.where(F.col("id").isin(list(ctx.layouts)))
    sides = [usable.select(F.col("id").alias(f"{s}_layout_id"), F.col("fields.name").alias(f"{s}_fields")) for s in ("old", "new")]
    schedules = ctx.t.schedules.select(F.col("id").alias("scheduled_id"), "old_layout_id", "new_layout_id")
    both = schedules.join(sides[0], "old_layout_id").join(sides[1], "new_layout_id")
    return both.select("scheduled_id", F.array_intersect("old_fields", "new_fields").alias("fields"))


def shared_keys(keys: DataFrame) -> DataFrame:
    """How many keys each old and new file of a schedule share: scheduled_id, old_file_id,
    new_file_id, shared.  `keys` holds scheduled_id, side, file_id and the key; repeated
    keys of a file count once.

    The snapshots of a feed hold nearly the same keys, day after day.  So keys are first
    grouped by the files that hold them, and pairs of files are made once for each such
    set of files instead of once for each key."""
    files = [F.expr(f"sort_array(collect_set(CASE WHEN side = '{s}' THEN file_id END)) AS {s}_files") for s in ("old", "new")]
    holders = keys.groupBy(*GROUP, KEY).agg(*files).where("size(old_files) > 0 AND size(new_files) > 0")
    sets = holders.groupBy(*GROUP, "old_files", "new_files").agg(F.count("*").alias("n"))
    pairs = sets.select(*GROUP, "n", "new_files", F.explode("old_files").alias("old_file_id"))
    pairs = pairs.select(*GROUP, "n", "old_file_id", F.explode("new_files").alias("new_file_id"))
    return pairs.groupBy(*GROUP, "old_file_id", "new_file_id").agg(F.sum("n").alias("shared"))


def content_partners(spark: SparkSession, base: str) -> DataFrame:
    """Each old file with the new file that shares the most record keys with it, beside the
    partner that its name suggests: where the two differ, the names may have misled the
    pairing.  Keys whose values are all empty don't count.  Ties go to the smaller path."""
    ctx = Context(spark, base)
    files = listed_paths(ctx.t).join(layout_pairs(ctx).select(*GROUP), GROUP, "left_semi").select(*GROUP, "side", "relative", "file_id").checkpoint()
    tags = ctx.file_layouts().select("file_id", "layout_idx").join(files.select(*GROUP, "side", "file_id"), "file_id")
    blank = " ".join(f"WHEN {i} THEN {lit_sql(KEY_SEPARATOR * (len(l.key_fields) - 1))}" for i, l in enumerate(ctx.plan.layouts))
    keys = accepted(ctx.parsed(files=tags, carry=(*GROUP, "side"))).where(F.expr(f"{KEY} != CASE layout_idx {blank} END" if blank else "false"))
    shared = shared_keys(keys.select(*GROUP, "side", "file_id", KEY))

    old, new = (files.where(F.col("side") == s).select(*GROUP, F.col("relative").alias(f"{s}_relative"), F.col("file_id").alias(f"{s}_file_id")) for s in ("old", "new"))
    shared = shared.join(old, [*GROUP, "old_file_id"]).join(new, [*GROUP, "new_file_id"]).select(*GROUP, "old_relative", "new_relative", "shared").checkpoint()
    best = shared.groupBy(*GROUP, "old_relative").agg(F.min(F.struct((-F.col("shared")).alias("fewer"), "new_relative")).alias("best"))
    best = best.select(*GROUP, "old_relative", F.col("best.new_relative").alias("best_relative"), (-F.col("best.fewer")).alias("best_shared"))
    named = accepted_pairs(ctx.t).join(shared, [*GROUP, "old_relative", "new_relative"], "left")
    named = named.select(*GROUP, "old_relative", F.col("new_relative").alias("named_relative"), F.col("shared").alias("named_shared"))
    return old.join(best, [*GROUP, "old_relative"], "left").join(named, [*GROUP, "old_relative"], "left").na.fill(0, ["best_shared", "named_shared"]).select(
        *GROUP, "old_relative", "best_relative", "best_shared", "named_relative", "named_shared"
    )


def pair_control_totals(spark: SparkSession, base: str) -> DataFrame:
    """Control totals of every pending file pair and numeric field that both its layouts
    have: old_total - removed_total + added_total + changed_total = new_total.

    Records whose key repeats on a side take no part, as in the comparison.  Values that
    are no whole numbers count as 0 and are counted in not_numbers; a field without any
    number gives no row."""
    ctx = Context(spark, base)
    usable = usable_pairs(ctx, accepted_pairs(ctx.t)).checkpoint()
    keys = side_counts(parsed_pairs(ctx, usable), ["pair_key"]).where("o_n <= 1 AND n_n <= 1")
    fields = f"transform({ctx.plan.names_sql()}, (f, i) -> named_struct('field', f, 'o', old_vals[i], 'n', new_vals[i]))"
    values = keys.select("pair_key", "o_n", "n_n", F.expr(f"inline({fields})"))
    values = values.selectExpr(
        "pair_key", "field", "o_n", "n_n",
        *(f"coalesce({v} RLIKE '{NUMBER}', false) AS {v}_is" for v in "on"),
        *(f"CAST(CASE WHEN {v} RLIKE '{NUMBER}' THEN {v} ELSE '0' END AS DECIMAL(28, 0)) AS {v}" for v in "on"),
    )
    total = lambda what, when="true": F.expr(f"CAST(coalesce(sum(CASE WHEN {when} THEN {what} END), 0) AS DECIMAL(38, 0))")
    totals = values.groupBy("pair_key", "field").agg(
        total("o").alias("old_total"), total("o", "n_n = 0").alias("removed_total"), total("n", "o_n = 0").alias("added_total"),
        total("n - o", "o_n = 1 AND n_n = 1").alias("changed_total"), total("n").alias("new_total"),
        F.expr("count_if(o_n = 1 AND NOT o_is) + count_if(n_n = 1 AND NOT n_is) AS not_numbers"), F.expr("bool_or(o_is OR n_is) AS numeric"),
    )
    pairs = usable.join(layout_pairs(ctx), GROUP).select("pair_key", *GROUP, "old_relative", "new_relative", F.explode("fields").alias("field"))
    return totals.where("numeric").join(broadcast_if_small(pairs), ["pair_key", "field"]).select(
        *GROUP, "old_relative", "new_relative", "field", "old_total", "removed_total", "added_total", "changed_total", "new_total", "not_numbers"
    )
