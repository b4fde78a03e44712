import tempfile

from pyspark.sql import functions as F

from snapdiff.plans import records, reconcile, runs
from snapdiff.streaming import ingest, ledger, pairs


def _norm(df):
    return sorted(
        (tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in df.collect()), key=repr
    )


def test_ingest_equals_batch_parse_and_survives_restart(spark, sf001):
    out = tempfile.mkdtemp(prefix="snapdiff-stream-")
    first = ingest.directory_ingest_stream(spark, sf001, out_dir=out)
    want = records.parse_records(spark, sf001)
    cols = ["file_id", "line_no", "composite_primary_key", "data"]
    assert _norm(first.select(*cols)) == _norm(want.select(*cols))
    # A restart over the same checkpoint finds nothing new and repeats nothing.
    again = ingest.directory_ingest_stream(spark, sf001, out_dir=out)
    assert again.count() == want.count()


def test_run_state_stream_equals_batch_fold(spark, sf01):
    got = ledger.stream_run_ledger_state(spark, sf01)
    want = runs.run_latest_state(spark, sf01).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_delta_count_stream(spark, sf01):
    got = ledger.stream_delta_counts(spark, sf01)
    d = spark.read.parquet(f"{sf01}/delta_rows.parquet")
    want = d.groupBy("comparison_id").agg(*[F.count_if(F.col("change_type") == t).alias(t) for t in ("added", "removed", "modified")])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_pair_stream_equals_one_job(spark, sf001):
    got = pairs.stream_pair_reconcile(spark, sf001)
    want = reconcile.reconcile_landing_zone(spark, sf001)
    key = ["scheduled_id", "old_relative", "new_relative", "composite_primary_key", "change_type"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def _landing_copy(spark, src, parts):
    """A copy of the tables under a new folder; the tables named in parts are
    written as several part files (one per filter), so a stream sees them
    arrive one micro-batch at a time."""
    import os

    base = tempfile.mkdtemp(prefix="snapdiff-landing-")
    for name in ("layouts", "schedules", "landed_files", "landed_lines", "comparison_runs", "delta_rows", "processed_pairs", "header_samples"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name in parts:
            os.makedirs(f"{base}/{name}.parquet")
            for i, cond in enumerate(parts[name]):
                df.where(cond).coalesce(1).write.parquet(f"{base}/{name}.parquet/_tmp{i}")
                f = [x for x in os.listdir(f"{base}/{name}.parquet/_tmp{i}") if x.endswith(".parquet")][0]
                os.rename(f"{base}/{name}.parquet/_tmp{i}/{f}", f"{base}/{name}.parquet/part-{i}.parquet")
        else:
            df.write.parquet(f"{base}/{name}.parquet")
    return base


def test_ingest_over_several_batches_and_a_restart(spark, sf001):
    import os
    import shutil

    base = _landing_copy(spark, sf001, {"landed_lines": ["file_id % 3 = 0", "file_id % 3 = 1"]})
    out = tempfile.mkdtemp(prefix="snapdiff-stream-")
    first = ingest.directory_ingest_stream(spark, base, out_dir=out, max_files_per_trigger=1).count()
    # Lines of the remaining files land later; the restarted stream takes
    # exactly those.
    late = tempfile.mkdtemp(prefix="snapdiff-late-")
    spark.read.parquet(f"{sf001}/landed_lines.parquet").where("file_id % 3 = 2").coalesce(1).write.parquet(late + "/x")
    f = [x for x in os.listdir(late + "/x") if x.endswith(".parquet")][0]
    shutil.copy(f"{late}/x/{f}", f"{base}/landed_lines.parquet/part-9.parquet")
    got = ingest.directory_ingest_stream(spark, base, out_dir=out, max_files_per_trigger=1)
    want = records.parse_records(spark, sf001)
    cols = ["file_id", "line_no", "composite_primary_key", "data"]
    assert first < want.count()
    assert _norm(got.select(*cols)) == _norm(want.select(*cols))


def test_pair_stream_with_new_files_arriving_later(spark, sf001):
    base = _landing_copy(spark, sf001, {"landed_files": ["side = 'old'", "side = 'new'"]})
    got = pairs.stream_pair_reconcile(spark, base, max_files_per_trigger=1)
    want = reconcile.reconcile_landing_zone(spark, sf001)
    key = ["scheduled_id", "old_relative", "new_relative", "composite_primary_key", "change_type"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def test_ledger_streams_resume_without_repeating(spark, sf001):
    out_state = tempfile.mkdtemp(prefix="snapdiff-state-")
    out_counts = tempfile.mkdtemp(prefix="snapdiff-counts-")
    first_state = ledger.stream_run_ledger_state(spark, sf001, out_dir=out_state)
    first_counts = ledger.stream_delta_counts(spark, sf001, out_dir=out_counts)
    a, b = sorted(map(tuple, first_state.collect()), key=repr), sorted(map(tuple, first_counts.collect()), key=repr)
    again_state = ledger.stream_run_ledger_state(spark, sf001, out_dir=out_state)
    again_counts = ledger.stream_delta_counts(spark, sf001, out_dir=out_counts)
    assert sorted(map(tuple, again_state.collect()), key=repr) == a
    assert sorted(map(tuple, again_counts.collect()), key=repr) == b


def test_lines_wait_for_their_file_and_layout(spark, sf001):
    import os

    base = _landing_copy(spark, sf001, {"landed_files": ["file_id % 2 = 0"], "layouts": ["name NOT LIKE 'positions%'"]})
    out = tempfile.mkdtemp(prefix="snapdiff-stream-")
    first = ingest.directory_ingest_stream(spark, base, out_dir=out).count()
    for name, late in (("landed_files", "file_id % 2 = 1"), ("layouts", "name LIKE 'positions%'")):
        folder = tempfile.mkdtemp(prefix="snapdiff-late-")
        spark.read.parquet(f"{sf001}/{name}.parquet").where(late).coalesce(1).write.parquet(f"{folder}/x")
        part = next(f for f in os.listdir(f"{folder}/x") if f.endswith(".parquet"))
        os.link(f"{folder}/x/{part}", f"{base}/{name}.parquet/part-late.parquet")
    got, want = ingest.directory_ingest_stream(spark, base, out_dir=out), records.parse_records(spark, sf001)
    cols = ["file_id", "line_no", "composite_primary_key", "data"]
    assert first < want.count()
    assert _norm(got.select(*cols)) == _norm(want.select(*cols))


def test_pairs_without_a_layout_are_not_recorded(spark, sf001):
    out = tempfile.mkdtemp(prefix="snapdiff-stream-")
    pairs.stream_pair_reconcile(spark, sf001, out_dir=out)
    known = spark.read.parquet(f"{sf001}/layouts.parquet").select("id")
    schedules = spark.read.parquet(f"{sf001}/schedules.parquet")
    broken = schedules.join(known.withColumnRenamed("id", "new_layout_id"), "new_layout_id", "left_anti").select("id")
    broken = broken.union(schedules.join(known.withColumnRenamed("id", "old_layout_id"), "old_layout_id", "left_anti").select("id"))
    recorded = spark.read.parquet(f"{out}/ledger")
    assert broken.count() and recorded.count()
    assert recorded.join(broken, recorded.scheduled_id == broken.id, "left_semi").count() == 0


def _batches(out):
    import os

    return sorted(n for n in os.listdir(out) if n.startswith("batch_id="))


def test_small_part_files_share_a_batch(spark, sf001):
    thirds = lambda c: [f"pmod(hash({c}), 3) = {i}" for i in range(3)]
    base = _landing_copy(spark, sf001, {
        "landed_lines": thirds("line_no"), "landed_files": thirds("file_id"),
        "comparison_runs": thirds("recorded_at"), "delta_rows": thirds("id"),
    })
    runs_of = {
        "source": ingest.directory_ingest_stream, "state": ledger.stream_run_ledger_state,
        "counts": ledger.stream_delta_counts, "delta": pairs.stream_pair_reconcile,
    }
    for table, run in runs_of.items():
        one, each = (tempfile.mkdtemp(prefix="snapdiff-stream-") for _ in range(2))
        got = _norm(run(spark, base, out_dir=one))
        assert _batches(f"{one}/{table}") == ["batch_id=0"]
        if table != "delta":  # the pairs formed depend on the order of arrival
            assert got == _norm(run(spark, base, out_dir=each, max_files_per_trigger=1))
            assert len(_batches(f"{each}/{table}")) == 3


def test_waiting_lines_are_stored_once(spark, sf001):
    base = _landing_copy(spark, sf001, {"landed_lines": ["line_no % 2 = 0", "line_no % 2 = 1"], "landed_files": ["file_id % 2 = 0"]})
    out = tempfile.mkdtemp(prefix="snapdiff-stream-")
    ingest.directory_ingest_stream(spark, base, out_dir=out, max_files_per_trigger=1)
    waiting = spark.read.parquet(f"{out}/pending")
    assert waiting.select("batch_id").distinct().count() == 2
    assert waiting.count() == waiting.select("file_id", "line_no").distinct().count()
