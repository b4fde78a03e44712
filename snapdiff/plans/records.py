"""Record-level jobs: framing, parsing, rejects, fingerprints, duplicate keys
and per-file load counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.fingerprint import xxh3_hex
from snapdiff.functions.jsontext import json_object_sql, quote_sql
from snapdiff.operators.layouts import accepted_catalog, collect_layouts
from snapdiff.operators.records import ParsePlan, accepted, frame_records as frame, rejected
from snapdiff.functions.text import strip_one_cr
from snapdiff.plans.context import Context
from snapdiff.session import broadcast_if_small, spread
from snapdiff.sources.tables import Landing


def frame_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw landed lines as records: one trailing CR removed, empty ones dropped."""
    return frame(Landing(spark, base).landed_lines)


def parse_records(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted record parsed by its file's layout: key and field map."""
    ctx = Context(spark, base)
    p = accepted(ctx.parsed())
    return p.select("file_id", "line_no", "composite_primary_key", ctx.plan.layout_map().alias("data"))


def record_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records that cannot be parsed: too short for a field or not UTF-8."""
    ctx = Context(spark, base)
    return rejected(ctx.parsed()).select("file_id", "line_no", "error", "field", "field_end", "message", "record")


def payload_column(plan, vals: str = "vals") -> F.Column:
    """Canonical JSON payload: keys ascending by UTF-8 bytes, no spaces."""
    entries = [(name, quote_sql(f"{vals}[{plan.position[name]}]")) for name in plan.names]
    return F.expr(json_object_sql(entries, compact=True))


def row_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Canonical JSON payload and XXH3-64 fingerprint of each accepted record."""
    ctx = Context(spark, base)
    p = accepted(ctx.parsed()).select(
        "file_id", "line_no", "composite_primary_key", payload_column(ctx.plan).alias("payload")
    )
    return p.withColumn("fingerprint", xxh3_hex(F.col("payload")))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys held by two or more accepted records of a file, with the number of
    records and of distinct field maps among them."""
    ctx = Context(spark, base)
    per_payload = accepted(ctx.parsed()).groupBy("file_id", "composite_primary_key", "vals").count()
    return (
        per_payload.groupBy("file_id", "composite_primary_key")
        .agg(F.sum("count").alias("records"), F.count(F.lit(1)).alias("distinct_payloads"))
        .where(F.col("records") > 1)
    )


def load_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per file with a usable layout: lines, records, rejected, accepted and
    records whose key is duplicated.  One scan of the lines; two aggregations."""
    ctx = Context(spark, base)
    files = ctx.file_layouts()
    lines = ctx.t.landed_lines
    # Parse every line; empty records are flagged instead of dropped so the
    # same scan also counts lines.
    recs = lines.select("file_id", "line_no", strip_one_cr(F.col("value")).alias("record"))
    recs = spread(recs, ctx.t.lines_bound, by=["file_id", "line_no"]).join(
        broadcast_if_small(files.select("file_id", "layout_idx"), bound=ctx.files_bound), "file_id"
    )
    p = ctx.plan.parse(recs).withColumn("is_record", F.octet_length("record") > 0)
    ok = F.col("is_record") & F.col("error").isNull()
    per_key = p.groupBy("file_id", F.when(ok, F.col("composite_primary_key")).alias("k")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_record")).alias("records"),
        F.count_if(F.col("is_record") & F.col("error").isNotNull()).alias("rejected"),
        F.count_if(ok).alias("accepted"),
    )
    per_file = per_key.groupBy("file_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("records").alias("records"),
        F.sum("rejected").alias("rejected"),
        F.sum("accepted").alias("accepted"),
        F.sum(F.when(F.col("k").isNotNull() & (F.col("accepted") > 1), F.col("accepted")).otherwise(0)).alias(
            "duplicate_key_records"
        ),
    )
    zero = F.lit(0).cast("bigint")
    return files.select("file_id").join(per_file, "file_id", "left").select(
        "file_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("lines", "records", "rejected", "accepted", "duplicate_key_records")],
    )


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records per schedule, side and error, with the first rejected
    line of the lowest file."""
    ctx = Context(spark, base)
    r = rejected(ctx.parsed(carry=("schedule_id", "side")))
    first = F.min(F.struct("file_id", "line_no"))
    return (
        r.groupBy(F.col("schedule_id").alias("scheduled_id"), "side", "error")
        .agg(F.count(F.lit(1)).alias("rejected"), F.count_distinct("file_id").alias("files"), first.alias("first"))
        .select("scheduled_id", "side", "error", "rejected", "files",
                F.col("first.file_id").alias("first_file_id"), F.col("first.line_no").alias("first_line"))
    )


def approx_distinct_keys(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per file (HyperLogLog++, relative standard
    deviation rsd), merged map-side, so hot keys and big files cost no more
    than a partial aggregate."""
    ctx = Context(spark, base)
    return accepted(ctx.parsed()).groupBy("file_id").agg(
        F.approx_count_distinct("composite_primary_key", rsd).alias("distinct_keys")
    )


def record_length_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per file with a usable layout: framed records by length against the
    layout's record width (the largest field end): shorter, exact, longer,
    and the shortest and longest record.  A feed that changed its width shows
    up as many shorter or longer records."""
    ctx = Context(spark, base)
    files = ctx.file_layouts().select("file_id", "layout_idx")
    width = " ".join(f"WHEN layout_idx = {i} THEN {max(f.end for f in l.fields)}" for i, l in enumerate(ctx.plan.layouts))
    recs = frame(ctx.t.landed_lines).join(broadcast_if_small(files, bound=ctx.files_bound), "file_id")
    width_sql = f"CASE {width} END" if width else "CAST(NULL AS INT)"
    return (
        recs.selectExpr("file_id", "octet_length(record) AS n", f"{width_sql} AS width")
        .groupBy("file_id")
        .agg(
            F.expr("count(1) AS records"),
            F.expr("count_if(n < width) AS shorter"),
            F.expr("count_if(n = width) AS exact"),
            F.expr("count_if(n > width) AS longer"),
            F.expr("first(width) AS width"),
            F.expr("min(n) AS min_length"),
            F.expr("max(n) AS max_length"),
        )
    )


def key_separator_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Accepted records whose key field values contain the key separator
    U+001F: their composite keys are ambiguous and may equal another record's."""
    ctx = Context(spark, base)
    # A key of k fields holds k - 1 separators; any more come from the values.
    seps = " ".join(f"WHEN layout_idx = {i} THEN {len(l.key_fields) - 1}" for i, l in enumerate(ctx.plan.layouts))
    found = "length(composite_primary_key) - length(replace(composite_primary_key, char(31), ''))"
    return (
        accepted(ctx.parsed())
        .select("file_id", "line_no", "composite_primary_key", "layout_idx")
        .where(F.expr(f"{found} > CASE {seps} END" if seps else "false"))
        .select("file_id", "line_no", "composite_primary_key")
    )


def field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per file and field of its layout: accepted records, blank and distinct values,
    the longest value in bytes and how many fill the field's whole range.  Shows which
    fields can serve as keys and which arrive empty or cut.  Equal values are counted
    before they are compared, so a value that most records hold costs one row."""
    ctx = Context(spark, base)
    widths = [(i, f.name, f.end - f.start + 1) for i, layout in enumerate(ctx.plan.layouts) for f in layout.fields]
    values = accepted(ctx.parsed()).select("file_id", "layout_idx", F.explode(ctx.plan.layout_map()).alias("field", "value"))
    counted = values.groupBy("file_id", "layout_idx", "field", "value").agg(F.count("*").alias("n"))
    ranges = spark.createDataFrame(widths, "layout_idx int, field string, width int")
    total = lambda test: F.expr(f"sum(if({test}, n, 0L))")
    return counted.join(ranges, ["layout_idx", "field"]).groupBy("file_id", "field").agg(
        F.sum("n").alias("records"),
        total("value = ''").alias("blank"),
        F.count("*").alias("distinct_values"),
        F.max(F.octet_length("value")).cast("bigint").alias("max_bytes"),
        total("octet_length(value) = width").alias("full_width"),
    )


def layout_fit(spark: SparkSession, base: str) -> DataFrame:
    """How well each catalog layout fits each landed file, whatever layout its schedule
    names: records, those that parse, those exactly as long as the layout, and distinct
    keys.  Finds the layout of a feed whose schedule names a wrong or missing one."""
    t = Landing(spark, base)
    plan = ParsePlan(collect_layouts(accepted_catalog(t.layouts)).values())
    ends = [(i, layout.id, max(f.end for f in layout.fields)) for i, layout in enumerate(plan.layouts)]
    every = F.explode(F.array(*[F.lit(i) for i, _, _ in ends]).cast("array<int>")).alias("layout_idx")
    widths = F.array(*[F.lit(width) for _, _, width in ends]).cast("array<int>")
    layouts = spark.createDataFrame(ends, "layout_idx int, layout_id string, width int")
    files = t.files.select("file_id", every)
    known = spread(frame(t.landed_lines), t.lines_bound, by=["file_id", "line_no"]).select("file_id", "record", every)
    parsed = plan.parse(known).withColumn("ok", F.col("error").isNull())
    # Equal keys meet first, so distinct keys are a count of rows.
    exact = F.col("ok") & (F.octet_length("record") == F.get(widths, F.col("layout_idx")))
    by_key = parsed.groupBy("file_id", "layout_idx", "ok", F.expr("if(ok, composite_primary_key, NULL) AS key"))
    by_key = by_key.agg(F.count("*").alias("n"), F.count_if(exact).alias("exact"))
    found = by_key.groupBy("file_id", "layout_idx").agg(
        F.sum("n").alias("records"), F.expr("sum(if(ok, n, 0L)) AS accepted"), F.sum("exact").alias("exact_width"),
        F.count_if("ok").alias("distinct_keys"),
    )
    numbers = ["records", "accepted", "exact_width", "distinct_keys"]
    out = files.join(found, ["file_id", "layout_idx"], "left").na.fill(0, numbers).join(layouts, "layout_idx")
    return out.select("file_id", "layout_id", *numbers)
