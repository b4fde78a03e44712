"""Framing and parsing of fixed-width records.

Framing turns raw lines into records (one trailing CR removed, empty records
dropped, blank ones kept).  Parsing slices each record by the byte ranges of its
file's layout.  All layouts of a job are known when it is planned, so the parse
is a single projection: a constant holds the fields of every layout, and the layout
index picks those to slice.  Its expressions stay short however many layouts there are,
as code too long for the JVM to compile runs several times slower.  Error, key and values
are columns of their own, so a job computes those that it uses.  No shuffle, no Python."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.sqltext import array_sql, ident, lit_sql
from snapdiff.functions.text import KEY_SEPARATOR, UNICODE_WHITE_SPACE, strip_one_cr
from snapdiff.operators.layouts import Field, Layout

ERROR_TYPE = T.StructType(
    [
        T.StructField("error", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("field_end", T.IntegerType()),
    ]
)
SHORT = "short"
INVALID_UTF8 = "invalid_utf8"
INVALID_UTF8_MESSAGE = "fixed-width input must be UTF-8"
WS_SQL = lit_sql(UNICODE_WHITE_SPACE)
#: Type of a field's place in a record.
SLOT = "struct<name: string, start: int, end: int>"


def frame_records(lines: DataFrame, value_col: str = "value", keep: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Records of raw lines: one trailing CR byte removed; empty records dropped."""
    rec = strip_one_cr(F.col(value_col))
    return lines.select(*keep, rec.alias("record")).where(F.octet_length("record") > 0)


def reject_message(error: Column, field: Column, field_end: Column) -> Column:
    return F.when(
        error == SHORT,
        F.concat(F.lit("line is shorter than '"), field, F.lit("' ending at position "), field_end.cast("string")),
    ).when(error == INVALID_UTF8, F.lit(INVALID_UTF8_MESSAGE))


class ParsePlan:
    """Parse projections for a set of layouts.

    names is the union of the layouts' field names (ordered by UTF-8 bytes);
    a parsed record carries its values in an array aligned with names, null
    where its layout has no such field.  Aligned arrays compare field by name
    across layouts without building maps until the output."""

    def __init__(self, layouts: Iterable[Layout]):
        self.layouts: list[Layout] = sorted({l.id: l for l in layouts}.values(), key=lambda l: l.id)
        self.index = {l.id: i for i, l in enumerate(self.layouts)}
        names = {f.name for l in self.layouts for f in l.fields}
        self.names: list[str] = sorted(names, key=lambda n: n.encode("utf-8"))
        self.position = {n: i for i, n in enumerate(self.names)}

    def layout_index(self, layout_id: Column) -> Column:
        """Index of a layout id in this plan; null for unknown layouts."""
        if not self.index:
            return F.lit(None).cast("int")
        return _case_on(layout_id, self.index)

    def names_sql(self) -> str:
        return array_sql([lit_sql(n) for n in self.names])

    def names_column(self) -> Column:
        return F.expr(self.names_sql())

    def _slots(self, fields: Callable[[Layout], Iterable[Field | None]], layout_idx: str) -> str:
        """SQL: name, start and end of fields of the record's layout, taken from a constant."""
        slot = lambda f: f"named_struct('name', {lit_sql(f.name)}, 'start', {f.start}, 'end', {f.end})" if f else f"CAST(NULL AS {SLOT})"
        return f"get(array({', '.join(array_sql([slot(f) for f in fields(l)], SLOT) for l in self.layouts)}), {layout_idx})"

    def parse(self, records: DataFrame, layout_idx: str = "layout_idx", record: str = "record", raw: bool = False) -> DataFrame:
        """Add error (struct error/field/field_end, null when accepted),
        composite_primary_key and vals (and raw untrimmed slices if asked)."""
        if not self.layouts:
            # No usable layout: no record can be parsed, the columns stay null.
            null = lambda kind, name: F.lit(None).cast(kind).alias(name)
            slices = [null("array<string>", name) for name in ("vals", "raw")[: 1 + raw]]
            return records.select(*records.columns, null(ERROR_TYPE, "error"), null("string", "composite_primary_key"), *slices)
        rec, idx = ident(record), ident(layout_idx)
        named = {l.id: {f.name: f for f in l.fields} for l in self.layouts}
        aligned = self._slots(lambda l: [named[l.id].get(n) for n in self.names], idx)
        text = f"cast(substring({rec}, f.start, f.end - f.start + 1) as string)"
        # Printable ASCII is valid UTF-8 wherever it is cut, and has only spaces to trim.
        plain = f"NOT (cast({rec} as string) RLIKE '[^ -~]')"

        def trimmed(slots: str) -> str:
            # Elsewhere spaces go first with the byte-level trim; the set trim then looks
            # at one character per end instead of every padding byte.
            return f"CASE WHEN {plain} THEN transform({slots}, f -> trim({text})) ELSE transform({slots}, f -> btrim(trim({text}), {WS_SQL})) END"

        ends = ", ".join(str(max(f.end for f in l.fields)) for l in self.layouts)
        kind = f"CASE WHEN octet_length({rec}) < f.end THEN '{SHORT}' WHEN NOT is_valid_utf8({text}) THEN '{INVALID_UTF8}' END"
        errors = f"transform({self._slots(lambda l: l.fields, idx)}, f -> named_struct('error', {kind}, 'field', f.name, 'field_end', f.end))"
        error = f"CASE WHEN octet_length({rec}) < get(array({ends}), {idx}) OR NOT {plain} THEN get(filter({errors}, e -> e.error IS NOT NULL), 0) END"
        key = f"concat_ws({lit_sql(KEY_SEPARATOR)}, {trimmed(self._slots(lambda l: l.key_fields, idx))})"
        columns = [
            F.expr(error).cast(ERROR_TYPE).alias("error"),
            F.expr(f"CASE WHEN {idx} IS NOT NULL THEN {key} END").alias("composite_primary_key"),
            F.expr(trimmed(aligned)).alias("vals"),
        ]
        if raw:
            columns.append(F.expr(f"transform({aligned}, f -> {text})").alias("raw"))
        return records.select(*records.columns, *columns)

    def data_map(self, vals: Column) -> Column:
        """Field name -> value map of the fields a record's layout has (any
        layout: entries with a null value are left out)."""
        return F.map_filter(F.map_from_arrays(self.names_column(), vals), lambda k, v: v.isNotNull())

    def layout_map(self, vals: str = "vals", layout_idx: str = "layout_idx") -> Column:
        """Field name -> value map built from the record's own layout: one
        plain map() per layout, no lambda."""
        branches = []
        for i, layout in enumerate(self.layouts):
            entries = ", ".join(f"{lit_sql(f.name)}, {ident(vals)}[{self.position[f.name]}]" for f in layout.fields)
            branches.append(f"WHEN {ident(layout_idx)} = {i} THEN map({entries})")
        if not branches:
            return F.expr("CAST(NULL AS MAP<STRING, STRING>)")
        return F.expr("CASE " + " ".join(branches) + " END")

    def value(self, vals: Column, name: str) -> Column:
        return vals[self.position[name]]


def _case_on(key: Column, mapping: dict) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected records with error kind, field, field end and message."""
    return parsed.where(F.col("error").isNotNull()).select(
        *[c for c in parsed.columns if c not in ("error", "composite_primary_key", "vals", "raw")],
        F.col("error.error").alias("error"),
        F.col("error.field").alias("field"),
        F.col("error.field_end").alias("field_end"),
        reject_message(F.col("error.error"), F.col("error.field"), F.col("error.field_end")).alias("message"),
    )


def parse_with(records: DataFrame, layout: Layout, record: str = "record", raw: bool = False) -> tuple[DataFrame, ParsePlan]:
    """Parse records that all follow one layout (records from any source with a
    binary record column); returns the parsed rows and the plan used."""
    plan = ParsePlan([layout.validated()])
    return plan.parse(records.withColumn("layout_idx", F.lit(0)), record=record, raw=raw), plan
