"""Old records written in new layouts.  All records here are made up."""

import os

from pyspark.sql import functions as F

from snapdiff.operators.conversion import write_in_layout
from snapdiff.operators.layouts import Layout
from snapdiff.operators.records import ParsePlan
from snapdiff.plans import conversion
from snapdiff.sources.files import read_records
from tests.bruteforce import file_layouts, layout_error, parse_record, parsed_lines, table


def _convert(spark, old, new, records):
    plan = ParsePlan([old, new])
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, record binary")
    parsed = plan.parse(rows.withColumns({"layout_idx": F.lit(plan.index[old.id]), "to": F.lit(new.id)}))
    return [(r.fits, None if r.record is None else bytes(r.record)) for r in write_in_layout(parsed, plan, [new], "to").orderBy("i").collect()]


def test_values_move_and_are_never_cut(spark):
    old = Layout.of("old", [("id", 1, 3, True), ("name", 4, 9), ("gone", 10, 10)])
    new = Layout.of("new", [("name", 6, 9), ("id", 2, 4, True), ("it's new", 11, 12)])
    got = _convert(spark, old, new, ["001abc   x".encode(), "002abcde x".encode(), "3  éé  x".encode(), b"          "])
    assert got == [(True, b" 001 abc    "), (False, None), (True, " 3   éé   ".encode()), (True, b" " * 12)]


def test_fields_that_overlap_must_agree(spark):
    old = Layout.of("old", [("id", 1, 4, True), ("head", 5, 6), ("tail", 7, 8)])
    new = Layout.of("new", [("id", 1, 4, True), ("head", 1, 2), ("tail", 4, 5)])
    got = _convert(spark, old, new, [b"abcdabde", b"abcdxbde", b"abcdabxe", b"abc ab e"])
    assert got == [(True, b"abcde"), (False, None), (False, None), (False, None)]
    lacking = Layout.of("lacking", [("id", 1, 4, True), ("other", 3, 4)])
    assert _convert(spark, old, lacking, [b"abcdabde", b"ab  abde"]) == [(False, None), (True, b"ab  ")]


def test_converted_files_hold_the_old_values(spark, odd, tmp_path):
    layouts = {l["id"]: l["fields"] for l in table(odd, "layouts") if layout_error(l["fields"], l["name"]) is None}
    schedules = {s["id"]: s for s in table(odd, "schedules") if {s["old_layout_id"], s["new_layout_id"]} <= set(layouts)}
    targets = {f["file_id"]: layouts[schedules[f["schedule_id"]]["new_layout_id"]] for f in table(odd, "landed_files") if f["side"] == "old" and f["schedule_id"] in schedules}
    known = file_layouts(odd)
    old = {(i, n): r for i, n, r in parsed_lines(odd) if i in targets and i in known}
    got = {(r.file_id, r.line_no): r for r in conversion.convert_old_files(spark, odd, f"{tmp_path}/out").collect()}
    assert set(got) == {place for place, r in old.items() if r[0] == "ok"}
    for (file_id, line), r in got.items():
        fields, data = targets[file_id], old[file_id, line][2]
        assert r.fits == all(len(data.get(f["name"], "").encode()) <= f["end"] - f["start"] + 1 for f in fields)
        if r.fits:
            assert len(r.record) == max(f["end"] for f in fields)
            assert parse_record(bytes(r.record), fields)[2] == {f["name"]: data.get(f["name"], "") for f in fields}
    # Files hold their records in line order, and quarantine the rest.
    for file_id in {i for i, _ in got}:
        folder = f"{tmp_path}/out/files/file_id={file_id}"
        text = b"".join(open(f"{folder}/{n}", "rb").read() for n in sorted(os.listdir(folder)) if n.startswith("part-"))
        want = [bytes(r.record) for (i, _), r in sorted(got.items()) if i == file_id and r.fits]
        assert text.split(b"\n")[:-1] == want
        assert read_records(spark, folder).count() == len(want)
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {(r.file_id, r.line_no) for r in bad} == {p for p in old if p not in got or not got[p].fits} and all(r.error for r in bad)
