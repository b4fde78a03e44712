import datetime as dt

from pyspark.sql import functions as F

from snapdiff.operators import ledger as L
from snapdiff.plans import runs
from snapdiff.sources.tables import COMPARISON_RUNS_SCHEMA
from tests.bruteforce import table


def _fold(rows):
    state = {}
    for r in sorted(rows, key=lambda r: r["recorded_at"]):
        s = state.setdefault(r["id"], {})
        for c in L.RUN_COLUMNS:
            if r[c] is not None:
                s[c] = r[c]
        s["last_recorded_at"] = r["recorded_at"]
    return state


def test_latest_state_is_the_in_place_fold(spark, odd):
    want = _fold(table(odd, "comparison_runs"))
    got = {r["id"]: r.asDict() for r in runs.run_latest_state(spark, odd).collect()}
    assert set(got) == set(want)
    for k, s in want.items():
        for c in L.RUN_COLUMNS:
            v = s.get(c)
            if isinstance(v, dt.datetime):
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            assert got[k][c] == v, (k, c)


def test_fold_merges_partial_states(spark, sf01):
    df = spark.read.parquet(f"{sf01}/comparison_runs.parquet")
    a, b = df.randomSplit([0.5, 0.5], seed=3)
    merged = L.finish_state(L.merge_state_parts(L.state_parts(a).unionByName(L.state_parts(b))))
    whole = L.latest_state(df)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_duration_labels_and_next_run(spark):
    df = spark.createDataFrame([(None,), (0,), (59_999,), (3_723_000,), (86_400_000,)], "ms bigint")
    got = [r[0] for r in df.select(L.duration_label(F.col("ms"))).collect()]
    assert got == ["\u2014", "0m 0s", "0m 59s", "1h 2m 3s", "24h 0m 0s"]
    t = spark.createDataFrame(
        [(dt.datetime(2025, 1, 31, 6, 30), f) for f in ("daily", "weekly", "monthly", "one_time")], "run_at timestamp, f string"
    )
    got = [r[0] for r in t.select(L.next_run(F.col("run_at"), F.col("f"))).collect()]
    assert got == [dt.datetime(2025, 2, 1, 6, 30), dt.datetime(2025, 2, 7, 6, 30), dt.datetime(2025, 2, 28, 6, 30), dt.datetime(2025, 1, 31, 6, 30)]


def test_long_form_covers_every_field(spark, sf01):
    import json

    want = 0
    for d in table(sf01, "delta_rows"):
        ch = json.loads(d["changed_fields"])
        if ch:
            want += len(ch)
        else:
            want += len(set(json.loads(d["old_data"] or "{}")) | set(json.loads(d["new_data"] or "{}")))
    assert runs.delta_long_form(spark, sf01).count() == want


def test_run_throughput(spark, sf01):
    got = {r["id"]: r for r in runs.run_throughput(spark, sf01).collect()}
    state = {r["id"]: r for r in runs.run_latest_state(spark, sf01).collect()}
    for k, r in got.items():
        s = state[k]
        assert r["rows_loaded"] == s["old_row_count"] + s["new_row_count"]
        if s["processing_duration_ms"]:
            assert abs(r["rows_per_second"] - r["rows_loaded"] * 1000 / s["processing_duration_ms"]) < 1e-6
    assert set(got) == {k for k, s in state.items() if s["processing_duration_ms"] is not None and s["old_row_count"] is not None and s["new_row_count"] is not None}


def test_waiting_landed_files(spark, sf01):
    from snapdiff.plans.pairing import waiting_landed_files

    last = {s["id"]: s["last_run_at"] for s in table(sf01, "schedules") if s["last_run_at"] is not None}
    want = {f["file_id"] for f in table(sf01, "landed_files") if f["schedule_id"] in last and f["modified_at"] < last[f["schedule_id"]]}
    got = waiting_landed_files(spark, sf01).collect()
    assert {r["file_id"] for r in got} == want
    assert all(r["waited_days"] > 0 for r in got)


def test_record_versions_follow_each_other(spark, odd):
    import json

    ledger = {r["id"]: r for r in runs.run_latest_state(spark, odd).collect()}
    deltas = [r for r in spark.read.parquet(f"{odd}/delta_rows.parquet").collect() if r["comparison_id"] in ledger]
    by_record = {}
    for d in deltas:
        run = ledger[d["comparison_id"]]
        by_record.setdefault((run["new_layout_id"], d["composite_primary_key"]), []).append((run["processing_started_at"], run["run_index"], d["id"], d))
    want = []
    for (layout, key), rows in by_record.items():
        rows.sort(key=lambda r: r[:3])
        n = 0
        for i, (start, _, delta_id, d) in enumerate(rows):
            if d["change_type"] != "removed":
                n += 1
                data = None if d["new_data"] is None else json.loads(d["new_data"])
                want.append((delta_id, layout, key, n, d["change_type"], data, start, rows[i + 1][0] if i + 1 < len(rows) else None))
    assert sorted(map(tuple, runs.record_versions(spark, odd).collect()), key=repr) == sorted(want, key=repr)
