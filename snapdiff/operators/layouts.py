"""Layouts: named lists of 1-based inclusive byte ranges, some marked as key.

A layout is small configuration known when a job is planned, so the parse of a
layout becomes one projection of built-in expressions.  Validation exists twice
with the same rules: as a column expression over a layouts table and as a method
for layouts built in Python."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.functions.text import UNICODE_WHITE_SPACE, unicode_trim

# Error messages of layout validation, in the order the rules are checked.
ERR_NO_FIELDS = "a layout needs at least one field"
ERR_NO_KEY = "select at least one primary-key field"
ERR_BAD_FIELD = "each field needs a name and valid 1-based start/end positions"
ERR_DUP_FIELD = "field names must be unique"
ERR_NO_NAME = "layout name is required"

FIELD_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("is_primary_key", T.BooleanType()),
    ]
)
LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("fields", T.ArrayType(FIELD_TYPE)),
        T.StructField("created_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    end: int
    is_primary_key: bool = False


@dataclass(frozen=True)
class Layout:
    id: str
    name: str
    fields: tuple[Field, ...]

    @property
    def key_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.is_primary_key)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def error(self) -> str | None:
        """First broken validation rule, or None when the layout is valid."""
        if not self.fields:
            return ERR_NO_FIELDS
        if not any(f.is_primary_key for f in self.fields):
            return ERR_NO_KEY
        seen: set[str] = set()
        for f in self.fields:
            trimmed = (f.name or "").strip(UNICODE_WHITE_SPACE)
            if (
                not trimmed
                or f.start is None
                or f.end is None
                or f.start < 1
                or f.end < f.start
            ):
                return ERR_BAD_FIELD
            if trimmed in seen:
                return ERR_DUP_FIELD
            seen.add(trimmed)
        if not (self.name or "").strip(UNICODE_WHITE_SPACE):
            return ERR_NO_NAME
        return None

    def validated(self) -> "Layout":
        err = self.error()
        if err:
            raise ValueError(f"layout {self.name!r}: {err}")
        return self

    @staticmethod
    def of(name: str, fields, id: str | None = None) -> "Layout":
        """Build from (name, start, end[, is_primary_key]) tuples."""
        return Layout(id or name, name, tuple(Field(*f) for f in fields))


def layout_error(fields: Column, name: Column) -> Column:
    """First broken validation rule of a layouts row, null when valid."""
    ws = F.lit(UNICODE_WHITE_SPACE)
    per_field = F.transform(
        fields,
        lambda f, i: F.when(
            (F.length(F.btrim(f["name"], ws)) == 0)
            | f["name"].isNull()
            | f["start"].isNull()
            | f["end"].isNull()
            | (f["start"] < 1)
            | (f["end"] < f["start"]),
            F.lit(ERR_BAD_FIELD),
        ).when(
            F.exists(
                F.slice(fields, F.lit(1), i),
                lambda g: F.btrim(g["name"], ws) == F.btrim(f["name"], ws),
            ),
            F.lit(ERR_DUP_FIELD),
        ),
    )
    first_field_error = F.element_at(F.filter(per_field, lambda e: e.isNotNull()), 1)
    return (
        F.when(F.coalesce(F.size(fields), F.lit(0)) <= 0, F.lit(ERR_NO_FIELDS))
        .when(~F.exists(fields, lambda f: F.coalesce(f["is_primary_key"], F.lit(False))), F.lit(ERR_NO_KEY))
        .when(F.size(F.filter(per_field, lambda e: e.isNotNull())) > 0, first_field_error)
        .when(F.length(unicode_trim(F.coalesce(name, F.lit("")))) == 0, F.lit(ERR_NO_NAME))
    )


def validate_layouts(layouts: DataFrame) -> DataFrame:
    """One row per layouts row: id, name, valid, error (first broken rule)."""
    err = layout_error(F.col("fields"), F.col("name"))
    return layouts.select(
        "id", "name", err.isNull().alias("valid"), err.alias("error")
    )


def accepted_catalog(layouts: DataFrame) -> DataFrame:
    """Valid layouts, one per trimmed name (earliest created_at, then smaller
    id), with the name stored trimmed and fields kept as submitted."""
    from pyspark.sql.window import Window

    valid = layouts.where(layout_error(F.col("fields"), F.col("name")).isNull())
    w = Window.partitionBy(unicode_trim(F.col("name"))).orderBy(
        F.col("created_at").asc(), F.col("id").asc()
    )
    return (
        valid.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("id", unicode_trim(F.col("name")).alias("name"), "fields", "created_at")
    )


def name_conflicts(layouts: DataFrame) -> DataFrame:
    """Trimmed layout names held by two or more layouts, with their ids."""
    return (
        layouts.groupBy(unicode_trim(F.col("name")).alias("name"))
        .agg(F.count("*").alias("layouts"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where("layouts > 1")
    )


def collect_layouts(layouts: DataFrame) -> dict[str, Layout]:
    """Valid layouts of a catalog, keyed by id, for planning parse projections.

    A layout that fails validation is not usable, as when it is fetched for a
    run.  The layouts are configuration that plans a parse, and are validated with Layout.error (the
    same rules as layout_error)."""
    rows = layouts.select("id", "name", "fields").collect()
    out = {}
    for r in rows:
        fields = tuple(
            Field(f["name"], f["start"], f["end"], bool(f["is_primary_key"])) for f in (r["fields"] or [])
        )
        layout = Layout(r["id"], r["name"], fields)
        if layout.error() is None:
            out[r["id"]] = layout
    return out


def layout_field_diff(schedules: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per schedule, one row per field name (exact) of its old or new layout:
    positions and key flags of both sides and a status old_only / new_only /
    same / moved."""
    def exploded(side: str) -> DataFrame:
        lay = layouts.select(
            F.col("id").alias(f"{side}_layout_id"),
            F.explode("fields").alias("f"),
        ).select(
            f"{side}_layout_id",
            F.col("f.name").alias("field"),
            F.col("f.start").alias(f"{side}_start"),
            F.col("f.end").alias(f"{side}_end"),
            F.col("f.is_primary_key").alias(f"{side}_key"),
        )
        return lay

    present = (
        schedules.select(F.col("id").alias("scheduled_id"), "old_layout_id", "new_layout_id")
        .join(layouts.select(F.col("id").alias("old_layout_id")), "old_layout_id", "left_semi")
        .join(layouts.select(F.col("id").alias("new_layout_id")), "new_layout_id", "left_semi")
    )
    old = present.join(exploded("old"), "old_layout_id").drop("new_layout_id", "old_layout_id")
    new = present.join(exploded("new"), "new_layout_id").drop("new_layout_id", "old_layout_id")
    j = old.join(new, ["scheduled_id", "field"], "full_outer")
    status = (
        F.when(F.col("new_start").isNull() & F.col("new_end").isNull() & F.col("new_key").isNull(), "old_only")
        .when(F.col("old_start").isNull() & F.col("old_end").isNull() & F.col("old_key").isNull(), "new_only")
        .when((F.col("old_start") == F.col("new_start")) & (F.col("old_end") == F.col("new_end")), "same")
        .otherwise("moved")
    )
    return j.select(
        "scheduled_id", "field", "old_start", "old_end", "old_key", "new_start", "new_end", "new_key",
        status.alias("status"),
        F.coalesce(F.col("old_key") != F.col("new_key"), F.lit(False)).alias("key_changed"),
    )


# Characters treated as blanks when a layout is proposed from a header line:
# tab, line feed, vertical tab, form feed, carriage return, space, no-break
# space, ogham space mark, U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space and the
# zero width no-break space (byte order mark).
HEADER_BLANKS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def infer_fields_from_header(headers: DataFrame, id_col: str = "sample_id", text_col: str = "header") -> DataFrame:
    """Propose fields from a header line: each run of non-blank characters with
    the blanks after it becomes one field.

    Only the first line counts: the text up to the first LF, less one CR right before
    it.  Without an LF the whole text counts, with any CR at its end.
    Positions are 1-based UTF-16 code units; keys are all false."""
    from snapdiff.functions.text import utf16_length

    blank = "[" + "".join("\\x{%04x}" % ord(c) for c in HEADER_BLANKS) + "]"
    nonblank = "[^" + blank[1:]
    text = F.col(text_col)
    line = F.when(text.contains("\n"), F.regexp_extract(text, "^([^\\n]*?)\\r?\\n", 1)).otherwise(text)
    tokens = F.regexp_extract_all(line, F.lit(f"{nonblank}+{blank}*"), 0)
    lead = utf16_length(F.regexp_extract(line, f"^{blank}*", 0))
    lens = F.transform(tokens, lambda t: utf16_length(t))
    starts = F.transform(
        lens,
        lambda _, i: lead + F.aggregate(F.slice(lens, F.lit(1), i), F.lit(0), lambda a, x: a + x) + 1,
    )
    fields = F.arrays_zip(
        F.transform(tokens, lambda t: F.regexp_extract(t, f"^{nonblank}+", 0)).alias("name"),
        starts.alias("start"),
        F.zip_with(starts, lens, lambda s, n: s + n - 1).alias("end"),
    )
    return headers.select(
        F.col(id_col), F.posexplode(fields).alias("pos", "f")
    ).select(
        F.col(id_col),
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("f.name").alias("name"),
        F.col("f.start").cast("int").alias("start"),
        F.col("f.end").cast("int").alias("end"),
        F.lit(False).alias("is_primary_key"),
    )
