"""Reconciliation of two keyed record sets.

Both sides are tagged and aggregated together by (group, key): per side the
number of records holding the key and, when there is one, its values.  This is
a single map-side combined aggregation (one scan, one exchange) instead of a
join of two pre-aggregated sides, and repeated keys collapse before the
shuffle, so a key held by a third of all rows costs no more than any other.
Keys held by several records of a side are excluded from the comparison.
Values travel as arrays aligned with the plan's field names, so records of two
different layouts compare field by name; maps are built only for output rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.jsontext import json_object_sql, quote_or_null_sql, quote_sql, stored_key_order

KEY = "composite_primary_key"
CHANGE_TYPES = ("modified", "removed", "added")
CHANGED_FIELDS_TYPE = "map<string,struct<old:string,new:string>>"


def side_counts(tagged: DataFrame, by: Sequence[str], side: str = "side", extra: Sequence[str] = ()) -> DataFrame:
    """One row per (by, key) of records tagged 'old' or 'new' in the side column:
    o_n, n_n (records per side) and old_vals/new_vals (plus old_/new_ extra
    columns) taken from a record of each side."""
    aggs = [f"count_if(`{side}` = 'old') AS o_n", f"count_if(`{side}` = 'new') AS n_n"]
    for c, out in (("vals", "vals"), *[(c, c) for c in extra]):
        aggs += [
            f"first(CASE WHEN `{side}` = 'old' THEN `{c}` END, true) AS old_{out}",
            f"first(CASE WHEN `{side}` = 'new' THEN `{c}` END, true) AS new_{out}",
        ]
    return tagged.groupBy(*by, KEY).agg(*[F.expr(a) for a in aggs])


#: The change of a key, from side_counts; null if it is unchanged or repeated on a side.
CHANGE_TYPE_SQL = (
    "CASE WHEN o_n > 1 OR n_n > 1 THEN CAST(NULL AS STRING) WHEN o_n = 0 THEN 'added' "
    "WHEN n_n = 0 THEN 'removed' WHEN NOT (old_vals <=> new_vals) THEN 'modified' END"
)


def classify(counts: DataFrame) -> DataFrame:
    """Delta rows from side_counts: change_type added / removed / modified;
    unchanged keys and keys repeated on a side drop out."""
    return counts.selectExpr("*", f"{CHANGE_TYPE_SQL} AS change_type").where("change_type IS NOT NULL")


def reconcile(old_parsed: DataFrame, new_parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Delta of two parsed, accepted record sets: by + key, change_type,
    old_vals, new_vals."""
    cols = [*by, KEY, "vals"]
    tagged = old_parsed.select(*cols, F.lit("old").alias("side")).unionByName(
        new_parsed.select(*cols, F.lit("new").alias("side"))
    )
    return classify(side_counts(tagged, by))


def changed_map_sql(names_sql: str, old_vals: str = "old_vals", new_vals: str = "new_vals", change_type: str = "change_type") -> str:
    """SQL: field -> {old, new} for each field whose values differ (absent side
    null); an empty map unless the row is modified."""
    pairs = f"zip_with({old_vals}, {new_vals}, (_a, _b) -> named_struct('old', _a, 'new', _b))"
    diff = f"map_filter(map_from_arrays({names_sql}, {pairs}), (_k, _v) -> NOT (_v.old <=> _v.new))"
    return f"CASE WHEN {change_type} = 'modified' THEN {diff} ELSE cast(map() AS {CHANGED_FIELDS_TYPE}) END"


def delta_maps(delta: DataFrame, plan) -> list[Column]:
    """Output columns old_data, new_data, changed_fields as maps."""
    names = plan.names_sql()
    data = lambda v: f"map_filter(map_from_arrays({names}, {v}), (_k, _v) -> _v IS NOT NULL)"
    return [
        F.expr(f"CASE WHEN old_vals IS NOT NULL THEN {data('old_vals')} END AS old_data"),
        F.expr(f"CASE WHEN new_vals IS NOT NULL THEN {data('new_vals')} END AS new_data"),
        F.expr(f"{changed_map_sql(names)} AS changed_fields"),
    ]


def delta_json(delta: DataFrame, plan) -> list[Column]:
    """Output columns old_data, new_data, changed_fields as stored JSON text:
    keys by byte length then bytes, ', ' and ': ' separators, {} when empty."""
    order = stored_key_order(plan.names)

    def value(side: str, name: str) -> str:
        return f"{side}[{plan.position[name]}]"

    def side(vals: str) -> Column:
        obj = json_object_sql([(name, quote_sql(value(vals, name))) for name in order], compact=False)
        return F.expr(f"CASE WHEN {vals} IS NOT NULL THEN {obj} END")

    changed = []
    for name in order:
        ov, nv = value("old_vals", name), value("new_vals", name)
        body = (
            f"CASE WHEN NOT ({ov} <=> {nv}) THEN concat('{{\"new\": ', {quote_or_null_sql(nv)}, "
            f"', \"old\": ', {quote_or_null_sql(ov)}, '}}') END"
        )
        changed.append((name, body))
    changed_text = F.expr(
        f"CASE WHEN change_type = 'modified' THEN {json_object_sql(changed, compact=False)} ELSE '{{}}' END"
    )
    return [side("old_vals").alias("old_data"), side("new_vals").alias("new_data"), changed_text.alias("changed_fields")]
