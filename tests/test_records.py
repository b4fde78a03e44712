import re
from collections import Counter

from pyspark.sql import functions as F

from snapdiff.operators.layouts import Layout
from snapdiff.operators.records import ParsePlan, accepted, frame_records, rejected
from snapdiff.plans import reconcile, records as R
from tests.bruteforce import frame, parse_record, parsed_lines, table

# Made-up framing sample: CRLF, a lone CR inside a record, an empty line, an
# invalid byte and a final line without terminator.
FRAMING = [b"01ALICE123\r", b"02B\rOB 456", b"", b"03\xffXX  789", b"04 caf\xc3\xa9 1", b"\r", b"   ", b"x\r\r"]


def _lines(spark, values, file_id=1):
    return spark.createDataFrame([(file_id, i + 1, bytearray(v)) for i, v in enumerate(values)], "file_id bigint, line_no bigint, value binary")


def test_framing_strips_one_cr_and_drops_empty(spark):
    got = [(r["line_no"], bytes(r["record"])) for r in frame_records(_lines(spark, FRAMING)).orderBy("line_no").collect()]
    assert got == [(i + 1, frame(v)) for i, v in enumerate(FRAMING) if frame(v) is not None]
    assert got[-2:] == [(7, b"   "), (8, b"x\r")]


def test_golden_composite_key(spark):
    plan = ParsePlan([Layout.of("t", [("branch", 1, 2, True), ("name", 3, 7, False), ("account", 8, 10, True)])])
    recs = frame_records(_lines(spark, [b"01ALICE123"])).withColumn("layout_idx", F.lit(0))
    row = plan.parse(recs).select("error", "composite_primary_key", plan.data_map(F.col("vals")).alias("data")).first()
    assert row["error"] is None
    assert row["composite_primary_key"] == "01\x1f123"
    assert row["data"] == {"branch": "01", "name": "ALICE", "account": "123"}


def test_short_and_utf8_rules(spark):
    plan = ParsePlan([Layout.of("t", [("id", 1, 2, True), ("mid", 3, 5, False), ("tail", 6, 9, False)])])
    values = [b"01\xffab1234", b"01abc12", b"01ab\xc3\xa9xyz", b"01ab\xc3", b"01abcdef\xff"]
    recs = frame_records(_lines(spark, values)).withColumn("layout_idx", F.lit(0))
    got = {r["line_no"]: (r["error"], r["field"], r["field_end"], r["message"]) for r in rejected(plan.parse(recs)).collect()}
    assert got[1] == ("invalid_utf8", "mid", 5, "fixed-width input must be UTF-8")
    assert got[2] == ("short", "tail", 9, "line is shorter than 'tail' ending at position 9")
    # A field cutting a two-byte character is invalid, even though the line is
    # valid UTF-8: bytes 3-5 end in the first byte of a two-byte character.
    assert got[3] == ("invalid_utf8", "mid", 5, "fixed-width input must be UTF-8")
    fields = [dict(name=f.name, start=f.start, end=f.end, is_primary_key=f.is_primary_key) for f in plan.layouts[0].fields]
    for i, v in enumerate(values):
        res = parse_record(v, fields)
        assert (got[i + 1][:3] if i + 1 in got else "ok") == (res if res[0] != "ok" else "ok")



def test_parse_matches_brute_force(spark, sf001):
    want_ok, want_bad = {}, {}
    for fid, ln, res in parsed_lines(sf001):
        if res[0] == "ok":
            want_ok[(fid, ln)] = (res[1], res[2])
        else:
            want_bad[(fid, ln)] = res
    got_ok = {(r["file_id"], r["line_no"]): (r["composite_primary_key"], r["data"]) for r in R.parse_records(spark, sf001).collect()}
    assert got_ok == want_ok
    got_bad = {(r["file_id"], r["line_no"]): (r["error"], r["field"], r["field_end"]) for r in R.record_rejects(spark, sf001).collect()}
    assert got_bad == want_bad


def test_parse_on_odd_tables(spark, odd):
    want = {(fid, ln): res for fid, ln, res in parsed_lines(odd)}
    got_ok = {(r["file_id"], r["line_no"]): (r["composite_primary_key"], r["data"]) for r in R.parse_records(spark, odd).collect()}
    assert got_ok == {k: (v[1], v[2]) for k, v in want.items() if v[0] == "ok"}
    assert R.record_rejects(spark, odd).count() == sum(1 for v in want.values() if v[0] != "ok")


def test_load_counts_and_duplicates(spark, sf001):
    per_file = Counter()
    recs, rej, keys = Counter(), Counter(), Counter()
    for r in table(sf001, "landed_lines"):
        per_file[r["file_id"]] += 1
    for fid, ln, res in parsed_lines(sf001):
        recs[fid] += 1
        if res[0] == "ok":
            keys[(fid, res[1])] += 1
        else:
            rej[fid] += 1
    got = {r["file_id"]: r for r in R.load_row_counts(spark, sf001).collect()}
    for fid, r in got.items():
        assert r["lines"] == per_file[fid]
        assert r["records"] == recs[fid]
        assert r["rejected"] == rej[fid]
        assert r["accepted"] == recs[fid] - rej[fid]
        assert r["duplicate_key_records"] == sum(n for (f, k), n in keys.items() if f == fid and n > 1)
        assert r["lines"] >= r["records"] == r["accepted"] + r["rejected"]
    dups = {(r["file_id"], r["composite_primary_key"]): r["records"] for r in R.duplicate_keys(spark, sf001).collect()}
    assert dups == {k: n for k, n in keys.items() if n > 1}


def test_fingerprints_are_stable_across_files(spark, sf001):
    rows = R.row_fingerprints(spark, sf001).collect()
    by_payload = {}
    for r in rows:
        by_payload.setdefault(r["payload"], set()).add(r["fingerprint"])
    assert all(len(v) == 1 for v in by_payload.values())
    import json
    import xxhash

    r = rows[0]
    data = json.loads(r["payload"])
    assert list(data) == sorted(data, key=lambda k: k.encode())
    assert r["payload"] == json.dumps(data, ensure_ascii=False, separators=(",", ":"))
    assert r["fingerprint"] == xxhash.xxh3_64_hexdigest(r["payload"].encode())


def test_approx_distinct_keys_within_bound(spark, sf01):
    exact = {r["file_id"]: r["n"] for r in R.parse_records(spark, sf01).groupBy("file_id").agg(F.count_distinct("composite_primary_key").alias("n")).collect()}
    est = {r["file_id"]: r["distinct_keys"] for r in R.approx_distinct_keys(spark, sf01).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_record_length_profile_brute_force(spark, sf001):
    from tests.bruteforce import file_layouts

    fl = file_layouts(sf001)
    want = {}
    for r in table(sf001, "landed_lines"):
        if r["file_id"] not in fl:
            continue
        rec = frame(bytes(r["value"]))
        if rec is None:
            continue
        w = max(f["end"] for f in fl[r["file_id"]])
        c = want.setdefault(r["file_id"], [0, 0, 0, 0])
        c[0] += 1
        c[1 if len(rec) < w else 2 if len(rec) == w else 3] += 1
    got = {r["file_id"]: [r["records"], r["shorter"], r["exact"], r["longer"]] for r in R.record_length_profile(spark, sf001).collect()}
    assert got == want


def test_key_separator_collisions(spark):
    import datetime as dt
    import tempfile

    from snapdiff.sources import tables as T

    base = tempfile.mkdtemp(prefix="snapdiff-landing-")
    now = dt.datetime(2026, 1, 1)
    fields = [dict(name="a", start=1, end=3, is_primary_key=True), dict(name="b", start=4, end=6, is_primary_key=True), dict(name="v", start=7, end=8, is_primary_key=False)]
    spark.createDataFrame([("L", "lay", fields, now)], T.LAYOUTS_SCHEMA).write.parquet(f"{base}/layouts.parquet")
    spark.createDataFrame(
        [(1, "s", "daily", now, "/o", "/n", "L", "L", "/a", "pending", now, None, None)], T.SCHEDULES_SCHEMA
    ).write.parquet(f"{base}/schedules.parquet")
    spark.createDataFrame([(7, 1, "old", "/o/f", "f", "f", now, None)], T.LANDED_FILES_SCHEMA).write.parquet(f"{base}/landed_files.parquet")
    # Made-up records: line 2 has the key separator inside its first key field.
    lines = [b"abcdefxx", b"a\x1fcdefxx", b"abcde\x1fxx", b"abcdefx\x1f"]
    spark.createDataFrame([(7, i + 1, bytearray(v)) for i, v in enumerate(lines)], T.LANDED_LINES_SCHEMA).write.parquet(
        f"{base}/landed_lines.parquet"
    )
    got = sorted(r["line_no"] for r in R.key_separator_collisions(spark, base).collect())
    assert got == [2, 3]


def test_parse_with_one_layout(spark):
    from snapdiff.operators.layouts import Layout
    from snapdiff.operators.records import parse_with

    recs = frame_records(_lines(spark, [b"01ALICE123", b"02BOB  456"]))
    parsed, plan = parse_with(recs, Layout.of("t", [("branch", 1, 2, True), ("name", 3, 7, False), ("account", 8, 10, True)]))
    got = {r["composite_primary_key"]: r["data"] for r in parsed.select("composite_primary_key", plan.layout_map().alias("data")).collect()}
    assert got == {"01\x1f123": {"branch": "01", "name": "ALICE", "account": "123"}, "02\x1f456": {"branch": "02", "name": "BOB", "account": "456"}}


def test_field_profile_matches_plain_counts(spark, sf001):
    from tests.bruteforce import file_layouts

    widths = {i: {f["name"]: f["end"] - f["start"] + 1 for f in fields} for i, fields in file_layouts(sf001).items()}
    values = {}
    for file_id, _, (kind, *found) in parsed_lines(sf001):
        if kind == "ok":
            for name, value in found[1].items():
                values.setdefault((file_id, name), []).append(value)
    want = {
        (i, name): (len(v), v.count(""), len(set(v)), max(len(x.encode()) for x in v), sum(len(x.encode()) == widths[i][name] for x in v))
        for (i, name), v in values.items()
    }
    assert {(r[0], r[1]): tuple(r[2:]) for r in R.field_profile(spark, sf001).collect()} == want


def test_a_task_parses_a_bounded_number_of_lines(spark, sf001, monkeypatch, capsys):
    monkeypatch.setattr("snapdiff.session.TASK_ROWS", 100)
    lines = spark.read.parquet(f"{sf001}/landed_lines.parquet").count()
    tasks = -(-lines // 100)
    assert tasks > spark.sparkContext.defaultParallelism
    for query in (R.duplicate_keys, R.load_row_counts, R.layout_fit, reconcile.formatting_only_changes):
        query(spark, sf001).explain()
        assert re.search(rf"\b{tasks}\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_accepting_a_record_does_not_slice_its_values(spark, capsys):
    plan = ParsePlan([Layout.of(name, [("id", 1, 2, True), ("tail", 3, end, False)]) for name, end in (("s", 5), ("t", 9))])
    parsed = accepted(plan.parse(frame_records(_lines(spark, FRAMING)).withColumn("layout_idx", (F.col("line_no") % 2).cast("int"))))
    parsed.explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    filters = [line for line in optimized.splitlines() if re.match(r"\W*Filter ", line)]
    assert filters and not any("trim(" in line for line in filters)


def test_white_space_is_trimmed_beside_plain_text(spark):
    plan = ParsePlan([Layout.of("t", [("id", 1, 4, True), ("tail", 5, 9, False)])])
    records = [b" 01    ab", b"\t02 \x0bab\r ", b"03\xc2\xa0 x\xe3\x80\x80", b"04 \x1fa b\x00c", b"05 \xc3\xa9 abc"]
    rows = plan.parse(frame_records(_lines(spark, records)).withColumn("layout_idx", F.lit(0))).orderBy("line_no").collect()
    assert [r.composite_primary_key for r in rows] == ["01", "02", "03", "04 \x1f", rows[4].composite_primary_key]
    assert [r.vals[1] for r in rows[:4]] == ["ab", "ab", "x", "a b\x00c"]
    assert [r.error and r.error.error for r in rows] == [None, None, None, None, "invalid_utf8"]
