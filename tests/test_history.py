import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snapdiff.plans import history, runs
from snapdiff.sources.tables import COMPARISON_RUNS_SCHEMA, DELTA_ROWS_SCHEMA, Landing
from tests.bruteforce import table


def _squash(ledger, deltas, since=None):
    """The rules of net changes in plain Python."""
    records = {}
    for d in deltas:
        run = ledger.get(d["comparison_id"])
        if run is not None and (since is None or run["processing_started_at"] >= since):
            records.setdefault((run["new_layout_id"], d["composite_primary_key"]), []).append(((run["processing_started_at"], run["run_index"], d["id"]), d))
    load = lambda text: None if text is None else json.loads(text)
    out = {}
    for record, rows in records.items():
        rows.sort(key=lambda r: r[0])
        old, new = load(rows[0][1]["old_data"]), load(rows[-1][1]["new_data"])
        if old != new:
            kind = "added" if old is None else "removed" if new is None else "modified"
            names = set(old) | set(new) if kind == "modified" else ()
            changed = {n: (old.get(n), new.get(n)) for n in names if old.get(n) != new.get(n)}
            out[record] = (kind, old, new, changed, len(rows))
    return out


def _net(rows):
    return {(r.new_layout_id, r.composite_primary_key): (r.change_type, r.old_data, r.new_data, {k: tuple(v) for k, v in r.changed_fields.items()}, r.delta_rows) for r in rows.collect()}


def test_net_changes_equal_replayed_differences(spark, odd):
    ledger = {r.id: r.asDict() for r in runs.run_latest_state(spark, odd).collect()}
    deltas = table(odd, "delta_rows")
    assert _net(history.net_changes(spark, odd)) == _squash(ledger, deltas)
    since = sorted(r["processing_started_at"] for r in ledger.values())[len(ledger) // 2]
    assert _net(history.net_changes(spark, odd, since)) == _squash(ledger, deltas, since)


def test_changes_that_cancel_out_give_no_row(spark):
    start = dt.datetime(2026, 1, 1)
    ledger = [(f"r{i}", i, "run", "L", "L", None, None, None, None, start + dt.timedelta(i), None, None, None, start) for i in range(3)]
    rows = [
        # Stored in another order than the runs started.
        (1, "r2", "back", "modified", '{"a": "2"}', '{"a": "1"}'), (2, "r0", "back", "modified", '{"a": "1"}', '{"a": "2"}'),
        (3, "r0", "brief", "added", None, '{"a": "1"}'), (4, "r1", "brief", "removed", '{"a": "1"}', None),
        (5, "r0", "again", "removed", '{"a": "1", "b": ""}', None), (6, "r2", "again", "added", None, '{"a": "1"}'),
        (7, "other", "again", "modified", "{}", "{}"),
    ]
    tables = Landing(
        spark, "", comparison_runs=spark.createDataFrame(ledger, COMPARISON_RUNS_SCHEMA), delta_rows=spark.createDataFrame([(*r, "{}") for r in rows], DELTA_ROWS_SCHEMA)
    )
    assert _net(history.net_changes(spark, tables)) == {("L", "again"): ("modified", {"a": "1", "b": ""}, {"a": "1"}, {"b": ("", None)}, 2)}


def _content(tables):
    return {name: sorted(map(repr, tables.table(name).collect())) for name in history.RUN_TABLES}


def test_expired_runs_leave_all_tables(spark, odd, tmp_path):
    out, first = f"{tmp_path}/history", Landing(spark, odd)
    ledger = runs.run_latest_state(spark, odd).collect()
    cutoff = sorted(r.processing_started_at for r in ledger)[len(ledger) // 2]
    want = {r.id for r in ledger if r.processing_started_at < cutoff}
    got = {r.id: r for r in history.expire_runs(spark, odd, out, cutoff).collect()}
    assert set(got) == want
    kept = history.History(spark, first, out).tables()
    for name, column in history.RUN_TABLES.items():
        before = first.table(name)
        rest = before.where(~F.coalesce(F.col(column).isin(list(want)), F.lit(False)))
        assert _content(kept)[name] == sorted(map(repr, rest.collect()))
        counted = "ledger_rows" if name == "comparison_runs" else name
        assert sum(r[counted] for r in got.values()) == before.count() - rest.count() > 0
    # Again with the same cutoff: nothing goes, and no version is made.
    assert history.expire_runs(spark, odd, out, cutoff).collect() == []
    assert history.History(spark, first, out).version() == 1


def test_a_stopped_deletion_is_done_by_the_next_run(spark, odd, tmp_path, monkeypatch):
    out, first = f"{tmp_path}/history", Landing(spark, odd)
    with monkeypatch.context() as m:
        m.setattr(history.Storage, "rename", lambda *_: False)
        with pytest.raises(OSError):
            history.expire_runs(spark, odd, out)
    assert _content(history.History(spark, first, out).tables()) == _content(first)
    latest = max(r.processing_started_at for r in runs.run_latest_state(spark, odd).collect())
    got = history.expire_runs(spark, odd, out).collect()
    assert got and all(r.processing_started_at < latest - dt.timedelta(365) for r in got)
