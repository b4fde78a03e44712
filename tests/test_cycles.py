"""Scheduled cycles over real directories.  All files and schedules are made up here."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from snapdiff.plans import comparisons, cycles
from snapdiff.plans.store import Store
from snapdiff.sources import tables as T
from snapdiff.sources.storage import Storage

NOW = dt.datetime(2026, 1, 31, 12)
FIELDS = [dict(name="id", start=1, end=3, is_primary_key=True), dict(name="v", start=4, end=6, is_primary_key=False)]
NO_KEY = [dict(name="id", start=1, end=3, is_primary_key=False)]


class Zone:
    """Schedules over folders of their own, with a folder for what cycles record."""

    def __init__(self, spark, root, schedules):
        self.spark, self.root, self.out = spark, str(root), f"{root}/out"
        rows = []
        for i, (frequency, run_at, layout) in schedules.items():
            for side in ("old", "new"):
                os.makedirs(f"{self.root}/{i}/{side}")
            rows.append((i, f"s{i}", frequency, run_at, f"{root}/{i}/old", f"{root}/{i}/new", "L", layout, f"{root}/{i}/archive", "pending", NOW, None, None))
        empty = lambda schema: spark.createDataFrame([], schema)
        self.tables = T.Landing(
            spark, "", schedules=spark.createDataFrame(rows, T.SCHEDULES_SCHEMA),
            layouts=spark.createDataFrame([("L", "lay", FIELDS, NOW), ("K", "no key", NO_KEY, NOW)], T.LAYOUTS_SCHEMA),
            processed_pairs=empty(T.PROCESSED_PAIRS_SCHEMA), comparison_runs=empty(T.COMPARISON_RUNS_SCHEMA),
        )

    def write(self, path, data):
        os.makedirs(os.path.dirname(f"{self.root}/{path}"), exist_ok=True)
        with open(f"{self.root}/{path}", "wb") as f:
            f.write(data)

    def files(self, folder=""):
        return {os.path.relpath(os.path.join(d, n), self.root) for d, _, names in os.walk(f"{self.root}/{folder}") for n in names}

    def run(self, now=NOW, **options):
        return {r.scheduled_id: r for r in cycles.run_due_schedules(self.spark, self.tables, self.out, now, **options).collect()}

    def stored(self, table):
        return Store(self.spark, self.out).read(table)


def test_a_cycle_from_listing_to_archive(spark, tmp_path):
    zone = Zone(spark, tmp_path, {1: ("daily", NOW - dt.timedelta(days=3), "L"), 2: ("one_time", NOW, "K"), 3: ("monthly", NOW, "L"), 4: ("weekly", NOW + dt.timedelta(1), "L")})
    zone.write("1/old/d/ACC_1.dat", b"001aaa\r\n\n002bbb\n9\n004ddd\n005x\xff\xff\n")
    zone.write("1/new/d/acc_1.txt", b"001aaa\n002bbc\n003ccc\n004ddd\n004eee")
    zone.write("1/old/_HIDDEN #%41.zip7", b"007ggg\n")
    zone.write("1/new/.hidden #%41.zip7", b"007ggh\n")
    zone.write("2/old/a", b"001aaa\n")
    zone.write("2/new/a", b"001aaa\n")
    os.rmdir(f"{zone.root}/3/new")
    got = zone.run()
    assert (got[1].status, got[1].pairs, got[1].changes, got[1].quarantined) == ("pending", 2, 3, 4)
    assert got[1].run_at == NOW + dt.timedelta(days=1) and got[1].last_run_at == NOW
    assert (got[2].status, got[2].run_at, got[2].last_run_at, got[2].pairs) == ("failed", NOW, None, 0)
    assert got[2].error_message == "select at least one primary-key field"
    assert got[3].status == "failed" and "cannot list" in got[3].error_message
    assert (got[4].status, got[4].pairs) == ("pending", 0)

    assert zone.files("1") == {"1/archive/matching/" + p for p in ("old/d/ACC_1.dat", "new/d/acc_1.txt", "old/_HIDDEN #%41.zip7", "new/.hidden #%41.zip7")}
    assert zone.files("2") == {"2/old/a", "2/new/a"}
    bad = {(os.path.basename(r.path), r.line_no, r.error) for r in zone.stored("quarantine").collect()}
    assert bad == {("ACC_1.dat", 4, "short"), ("ACC_1.dat", 6, "invalid_utf8"), ("acc_1.txt", 4, "duplicate_key"), ("acc_1.txt", 5, "duplicate_key")}
    delta = zone.stored("delta_rows").orderBy("id").collect()
    assert [(r.composite_primary_key, r.change_type) for r in delta if r.composite_primary_key != "007"] == [("002", "modified"), ("003", "added")]
    states = zone.stored("comparison_runs").orderBy("recorded_at").collect()
    for run in {r.id for r in states}:
        own = [(r.old_row_count is not None, r.processing_duration_ms is not None) for r in states if r.id == run]
        assert own == [(False, False), (True, False), (True, True)]
    assert {r.comparison_id for r in delta} == {r.id for r in states}
    assert {(r.old_filename, r.new_filename) for r in zone.stored("processed_pairs").collect()} == {("d/ACC_1.dat", "d/acc_1.txt"), ("_HIDDEN #%41.zip7", ".hidden #%41.zip7")}

    before = zone.files()
    again = zone.run()
    assert zone.files() == before and all(r.pairs == r.changes == r.quarantined == 0 for r in again.values())
    assert {i: r[:5] for i, r in again.items()} == {i: r[:5] for i, r in got.items()}


def test_strict_mode_and_a_failed_move(spark, tmp_path):
    zone = Zone(spark, tmp_path, {i: ("weekly", NOW, "L") for i in (1, 2, 3)})
    for i, data in {1: b"001aaa\n2\n", 2: b"001aaa\n", 3: b"001aaa\n"}.items():
        zone.write(f"{i}/old/a", data)
        zone.write(f"{i}/new/a", b"001bbb\n")
    zone.write("3/archive/matching/new", b"a file where the archive needs a folder")
    got = zone.run(strict=True)
    assert (got[1].status, got[1].error_message, got[1].pairs) == ("failed", "line is shorter than 'id' ending at position 3", 0)
    assert (got[2].status, got[2].pairs, got[2].changes) == ("pending", 1, 1)
    assert (got[3].status, got[3].pairs, got[3].changes) == ("pending", 0, 0)
    assert zone.files("1") == {"1/old/a", "1/new/a"}
    assert zone.files("3") == {"3/old/a", "3/new/a", "3/archive/matching/new"}
    assert [r.scheduled_id for r in zone.stored("processed_pairs").collect()] == [2]


class Stopped(BaseException):
    """Ends a cycle like a killed process."""


@pytest.mark.parametrize("step", ["delta_rows", "between moves", "processed_pairs"])
def test_a_stopped_cycle_is_finished_once(spark, tmp_path, monkeypatch, step):
    zone = Zone(spark, tmp_path, {1: ("daily", NOW, "L")})
    zone.write("1/old/a", b"001aaa\n")
    zone.write("1/new/a", b"001bbb\n")
    add, move = Store.add, cycles.archive_file

    def stopped_add(self, table, part, rows, by=()):
        if table == step:
            rows()
            raise Stopped
        return add(self, table, part, rows, by)

    def stopped_move(storage, source, target, mark):
        if step == "between moves" and "/new/" in source:
            raise Stopped
        return move(storage, source, target, mark)

    monkeypatch.setattr(Store, "add", stopped_add)
    monkeypatch.setattr(cycles, "archive_file", stopped_move)
    with pytest.raises(Stopped):
        zone.run()
    monkeypatch.undo()
    assert len(zone.files("1")) == 2 and zone.stored("processed_pairs").count() == 0
    planned = {r.id for r in zone.stored("comparison_runs").collect()}
    got = zone.run()
    assert (got[1].status, got[1].pairs, got[1].changes) == ("pending", 1, 1)
    assert zone.files("1") == {"1/archive/matching/old/a", "1/archive/matching/new/a"}
    assert [r.comparison_id for r in zone.stored("delta_rows").collect()] == list(planned)
    assert zone.stored("comparison_runs").count() == 3


def test_archive_on_another_file_system(spark, tmp_path):
    class Far(Storage):
        def rename(self, source, target):
            return "/far/" not in source + target and super().rename(source, target)

    storage = Far(spark)
    for name in ("in/a", "far/old/a"):
        os.makedirs(os.path.dirname(tmp_path / name))
        (tmp_path / name).write_text(name)
    undo = cycles.archive_file(storage, f"{tmp_path}/in/a", f"{tmp_path}/far/old/a", "7")
    assert (tmp_path / "far/old/a").read_text() == "far/old/a" and (tmp_path / "far/old/a.7").read_text() == "in/a"
    assert not (tmp_path / "in/a").exists()
    undo()
    assert (tmp_path / "in/a").read_text() == "in/a"


def test_writers_at_once_get_different_indexes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        found = sum(pool.map(lambda _: store.claim_indexes(150, above=420), range(12)), [])
    assert len(set(found)) == 24 and min(found) > 420


def test_landing_zone_is_recorded_as_runs(spark, sf001):
    from snapdiff.plans import reconcile

    runs = comparisons.landing_zone_runs(spark, sf001).collect()
    delta = reconcile.reconcile_landing_zone(spark, sf001).groupBy("scheduled_id", "old_relative", "change_type").count().collect()
    found = {(r.scheduled_id, r.old_relative, t): r[t] for r in runs for t in ("added", "removed", "modified") if r[t]}
    assert found == {tuple(r[:3]): r[3] for r in delta}
    indexes = [r.run_index for r in runs]
    assert len(set(indexes)) == len(runs) and min(indexes) > spark.read.parquet(f"{sf001}/comparison_runs.parquet").agg({"run_index": "max"}).first()[0]


def test_bad_records_of_a_run_share_a_file(spark, tmp_path):
    layouts = spark.createDataFrame([("L", "lay", FIELDS, NOW)], T.LAYOUTS_SCHEMA)
    schedule = (1, "s", "daily", NOW, "/old", "/new", "L", "L", "/archive", "pending", NOW, None, None)
    files = [(i, 1, side, f"/{side}/a.dat", "a.dat", "a.dat", NOW, NOW) for i, side in ((1, "old"), (2, "new"))]
    lines = [(i, n, bytearray(b"short"[: n % 5 + 1])) for i in (1, 2) for n in range(1, 101)]
    tables = T.Landing(
        spark, "", layouts=layouts, schedules=spark.createDataFrame([schedule], T.SCHEDULES_SCHEMA), landed_files=spark.createDataFrame(files, T.LANDED_FILES_SCHEMA),
        landed_lines=spark.createDataFrame(lines, T.LANDED_LINES_SCHEMA), processed_pairs=spark.createDataFrame([], T.PROCESSED_PAIRS_SCHEMA),
        comparison_runs=spark.createDataFrame([], T.COMPARISON_RUNS_SCHEMA),
    )
    assert comparisons.record_landing_zone(spark, tables, str(tmp_path)).count() == 1
    assert Store(spark, str(tmp_path)).read("quarantine").count() == len(lines)
    assert len(list(tmp_path.glob("quarantine/part=*/comparison_id=*/*.parquet"))) == 1
