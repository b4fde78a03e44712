import os
import tempfile

import pytest
from pyspark.sql import functions as F

from snapdiff.plans import comparisons, jobs, reconcile
from snapdiff.sources.files import list_files, read_records
from snapdiff.sources.storage import Storage


def test_compare_files_writes_run_delta_and_quarantine(spark, sf001):
    out = tempfile.mkdtemp(prefix="snapdiff-job-")
    r = comparisons.compare_files(spark, sf001, 1, 2, out, run_name=" check ")
    want = reconcile.delta_counts(spark, sf001).first().asDict()
    assert {k: r[k] for k in want} == want
    d = spark.read.parquet(f"{out}/delta_rows")
    assert d.count() == want["added"] + want["removed"] + want["modified"]
    assert d.select("id").distinct().count() == d.count()
    states = spark.read.parquet(f"{out}/comparison_runs").orderBy("recorded_at").collect()
    assert [s["run_name"] for s in states] == ["check"] * 3
    assert states[0]["old_row_count"] is None and states[1]["old_row_count"] == want["old_rows"]
    assert states[2]["processing_duration_ms"] >= 0
    # Stored rows come back through the readers of the stored delta.
    review = d.where(F.col("change_type") == "modified").orderBy("id").first()
    assert review["changed_fields"].startswith("{")


def test_strict_mode_fails_on_bad_records(spark, sf001):
    out = tempfile.mkdtemp(prefix="snapdiff-job-")
    with pytest.raises(comparisons.LoadError):
        comparisons.compare_files(spark, sf001, 1, 2, out, strict=True)
    assert spark.read.parquet(f"{out}/comparison_runs").count() == 1
    assert not os.path.exists(f"{out}/delta_rows")


def test_move_file_and_listing(spark):
    root = tempfile.mkdtemp(prefix="snapdiff-files-")
    os.makedirs(f"{root}/in/sub")
    # Made-up file contents for the test.
    with open(f"{root}/in/sub/a.dat", "wb") as f:
        f.write(b"01ALICE123\r\n02B\rOB 456\n\n03\xffXX  789\n04 caf\xc3\xa9 1")
    listed = [(r["relative"], r["filename"]) for r in list_files(spark, f"{root}/in").collect()]
    assert listed == [("sub/a.dat", "a.dat")]
    recs = [bytes(r["record"]) for r in read_records(spark, f"{root}/in", recursive=True).collect()]
    assert recs == [b"01ALICE123", b"02B\rOB 456", b"03\xffXX  789", b"04 caf\xc3\xa9 1"]
    assert Storage(spark).rename(f"{root}/in/sub/a.dat", f"{root}/archive/matching/old/sub/a.dat")
    assert os.path.exists(f"{root}/archive/matching/old/sub/a.dat")
    assert not os.path.exists(f"{root}/in/sub/a.dat")


def test_upsert_run_state_equals_whole_fold(spark, sf01):
    from snapdiff.operators.ledger import latest_state

    runs = spark.read.parquet(f"{sf01}/comparison_runs.parquet")
    a, b = runs.randomSplit([0.6, 0.4], seed=11)
    state_dir = tempfile.mkdtemp(prefix="snapdiff-state-") + "/runs"
    jobs.upsert_run_state(spark, a, state_dir)
    got = jobs.upsert_run_state(spark, b, state_dir)
    want = latest_state(runs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_write_source_rows(spark, sf001):
    out = tempfile.mkdtemp(prefix="snapdiff-src-")
    n = jobs.write_source_rows(spark, sf001, out)
    assert spark.read.parquet(f"{out}/source_rows").count() == n["accepted"]
    assert spark.read.parquet(f"{out}/quarantine_rows").count() == n["rejected"]


def test_hot_duplicated_key_is_excluded(spark):
    from snapdiff.operators.delta import reconcile
    from snapdiff.operators.layouts import Layout
    from snapdiff.operators.records import ParsePlan, accepted, frame_records

    plan = ParsePlan([Layout.of("t", [("k", 1, 3, True), ("v", 4, 6, False)])])
    # Made-up snapshots: one key repeated in a third of the old rows.
    old = [b"HOT%03d" % i for i in range(300)] + [b"%03d%03d" % (i, i) for i in range(600)]
    new = [b"%03d%03d" % (i, i + (i % 7 == 0)) for i in range(600)] + [b"HOT001"]

    def parsed(values):
        lines = spark.createDataFrame([(1, i, bytearray(v)) for i, v in enumerate(values)], "file_id bigint, line_no bigint, value binary")
        return accepted(plan.parse(frame_records(lines).withColumn("layout_idx", F.lit(0))))

    d = {r["composite_primary_key"]: r["change_type"] for r in reconcile(parsed(old), parsed(new)).collect()}
    assert "HOT" not in d
    assert d == {"%03d" % i: "modified" for i in range(600) if i % 7 == 0}


def test_blank_run_name_is_refused_before_writing(spark, sf001):
    out = tempfile.mkdtemp(prefix="snapdiff-job-")
    with pytest.raises(ValueError):
        comparisons.compare_files(spark, sf001, 1, 2, out, run_name=" \u3000\t")
    assert not os.path.exists(f"{out}/comparison_runs")


def test_listing_of_a_root_with_a_scheme(spark):
    root = tempfile.mkdtemp()
    os.makedirs(f"{root}/sub")
    with open(f"{root}/sub/a.txt", "w") as f:
        f.write("x")
    assert [r["relative"] for r in list_files(spark, f"file://{root}").collect()] == ["sub/a.txt"]


def test_a_file_compared_with_itself_has_no_changes(spark, sf001):
    r = comparisons.compare_files(spark, sf001, 1, 1, tempfile.mkdtemp(prefix="snapdiff-job-"))
    assert r["old_rows"] == r["new_rows"] > 0 and r["added"] == r["removed"] == r["modified"] == 0


def test_two_paths_are_compared_as_a_recorded_run(spark):
    from snapdiff.operators.layouts import Layout

    # Made-up files under two layouts that order their fields differently.
    root = tempfile.mkdtemp(prefix="snapdiff-paths-")
    for name, data in (("old.dat", b"001aaa\n002bbb\n\n3\n"), ("new.dat", b"aaa001\nccc003\n")):
        with open(f"{root}/{name}", "wb") as f:
            f.write(data)
    v1 = Layout.of("v1", [("id", 1, 3, True), ("v", 4, 6, False)])
    v2 = Layout.of("v2", [("v", 1, 3, False), ("id", 4, 6, True)])
    r = comparisons.compare_paths(spark, f"{root}/old.dat", f"{root}/new.dat", v1, v2, f"{root}/out", run_name="moved fields")
    assert [r[k] for k in ("old_rows", "new_rows", "added", "removed", "modified")] == [2, 2, 1, 1, 0]
    last = spark.read.parquet(f"{root}/out/comparison_runs").where("processing_duration_ms IS NOT NULL").first()
    assert (last.id, last.run_name, last.old_origin_file_name, last.old_layout_id, last.new_layout_id) == (r["id"], "moved fields", "old.dat", "v1", "v2")
    assert spark.read.parquet(f"{root}/out/quarantine").select("line_no", "error").collect() == [(4, "short")]
