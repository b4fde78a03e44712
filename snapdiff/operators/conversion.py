"""Records written in another layout: the reverse of parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.sqltext import ident, lit_sql
from snapdiff.operators.layouts import Layout
from snapdiff.operators.records import ParsePlan


def record_sql(plan: ParsePlan, layout: Layout, vals: str = "vals") -> tuple[str, str]:
    """SQL of the record that holds the values in a layout's byte ranges, and of whether
    it can hold them: each value fits its range, and fields that share bytes agree on them.

    Fields are laid down from left to right; of one that begins inside an earlier field,
    only the rest is added, and the whole field is then compared with what it should be."""
    pieces, fits, shared, end = [], [], [], 0
    for f in sorted(layout.fields, key=lambda f: (f.start, f.end)):
        size = f.end - f.start + 1
        value = f"CAST(coalesce({vals}[{plan.position[f.name]}], '') AS BINARY)"
        padded = f"rpad({value}, {size}, X'20')"
        fits.append(f"octet_length({value}) <= {size}")
        if f.start > end + 1:
            pieces.append(f"CAST(space({f.start - end - 1}) AS BINARY)")
        if f.start > end:
            pieces.append(padded)
        else:
            shared.append((f.start, size, padded))
            if f.end > end:
                pieces.append(f"substring({padded}, {end - f.start + 2}, {f.end - end})")
        end = max(end, f.end)
    record = f"concat({', '.join(pieces)})"
    fits += [f"substring({record}, {start}, {size}) = {padded}" for start, size, padded in shared]
    return record, " AND ".join(fits)


def write_in_layout(parsed: DataFrame, plan: ParsePlan, layouts: Iterable[Layout], layout_id: str) -> DataFrame:
    """Parsed records with `record` written in the layout that layout_id names, and `fits`:
    false, with a null record, where a value is too long or fields that overlap disagree.
    No value is cut.  Fields that the parsed record lacks hold spaces."""
    records, tests = [], []
    for layout in layouts:
        record, fits = record_sql(plan, layout)
        tests.append(f"WHEN {ident(layout_id)} = {lit_sql(layout.id)} THEN {fits}")
        records.append(f"WHEN {ident(layout_id)} = {lit_sql(layout.id)} THEN {record}")
    if not records:
        return parsed.where("false").withColumns({"fits": F.lit(True), "record": F.lit(None).cast("binary")})
    return parsed.withColumn("fits", F.expr(f"CASE {' '.join(tests)} END")).withColumn("record", F.expr(f"CASE WHEN fits THEN CASE {' '.join(records)} END END"))
