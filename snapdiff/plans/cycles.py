"""Scheduled reconciliation of real directories.

A cycle takes all schedules that are due.  It lists their directories, pairs the files by
name, compares all pairs in one job, moves both files of each pair to the archive and only
then records the pair.  Each step is stored once (see `store`), so a cycle that was stopped
is finished by the next call, with the runs it had planned."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators.layouts import validate_layouts
from snapdiff.operators.ledger import next_run
from snapdiff.plans.comparisons import finish_runs, planned_runs, record_runs, utc_now
from snapdiff.plans.context import Context
from snapdiff.plans.pairing import accepted_pairs
from snapdiff.plans.store import Store
from snapdiff.session import checkpoint_root, use_utc
from snapdiff.sources.directories import Directories, listed_files
from snapdiff.sources.storage import Storage
from snapdiff.sources.tables import LANDED_FILES_SCHEMA, Landing

#: Pairs that move to the archive at a time; a move is a call to the file system.
MOVERS = 16


def archive_file(storage: Storage, source: str, target: str, mark: str) -> Callable[[], None]:
    """Move a file to the archive and return what undoes it.

    A target that an earlier file holds gets `mark` at its end.  Where the archive lies on
    another file system, the file is copied, and the original set aside in the folder
    '<its folder>.archived', as this library deletes no file that it did not write.  A file
    that is gone but has its place in the archive was moved before a restart."""
    marked = f"{target}.{mark}"
    if not storage.exists(source):
        if not storage.exists(marked) and not storage.exists(target):
            raise FileNotFoundError(source)
        there = marked if storage.exists(marked) else target
        return lambda: storage.rename(there, source)
    if storage.exists(target):
        target = marked
    if storage.rename(source, target):
        return lambda: storage.rename(target, source)
    storage.copy(source, target)
    folder, name = source.rsplit("/", 1)
    aside = f"{folder}.archived/{name}.{mark}"
    if not storage.rename(source, aside):
        raise OSError(f"cannot set {source} aside")
    return lambda: storage.rename(aside, source)


def archive_pair(storage: Storage, pair: Row) -> bool:
    """Move both files of a pair below '<archive>/matching'.  If one does not move, the
    other goes back to its place."""
    undo = []
    for side in ("old", "new"):
        target = f"{pair.archive_path}/matching/{side}/{pair[f'{side}_relative']}"
        try:
            undo.append(archive_file(storage, pair[f"{side}_path"], target, str(pair.run_index)))
        except Exception:  # whatever the file system reports, the pair stays for a later cycle
            for back in undo:
                back()
            return False
    return True


def current_schedules(tables: Landing, store: Store) -> DataFrame:
    """The schedules as their last cycle left them."""
    state = F.struct("run_at", "status", "last_run_at", "error_message")
    last = store.read("schedule_states").groupBy("id").agg(F.max_by(state, "recorded_at").alias("last"))
    given = tables.schedules.join(last, "id", "left")
    fields = ("run_at", "status", "last_run_at", "error_message")
    return given.withColumns({c: F.when(F.col("last").isNull(), F.col(c)).otherwise(F.col(f"last.{c}")) for c in fields}).drop("last")


def layout_problem(schedules: DataFrame, layouts: DataFrame) -> DataFrame:
    """scheduled_id and error: why a schedule's old, else its new, layout cannot be used."""
    checked = validate_layouts(layouts).select(F.col("id").alias("layout_id"), F.struct("error").alias("found"))
    named = schedules.select(F.col("id").alias("scheduled_id"), "old_layout_id", "new_layout_id")
    for side in ("old", "new"):
        named = named.join(checked.withColumnsRenamed({"layout_id": f"{side}_layout_id", "found": side}), f"{side}_layout_id", "left")
    why = [F.when(F.col(s).isNull(), "layout not found").otherwise(F.col(f"{s}.error")) for s in ("old", "new")]
    return named.select("scheduled_id", F.coalesce(*why).alias("problem"))


def rolled(run_at, frequency, now):
    """The next run after now: one period on, and further while that is still due."""
    missed = F.sequence(F.lit(1), F.greatest(F.lit(1), F.datediff(now, run_at) + 1))
    known = frequency.isin("daily", "weekly", "monthly")
    return F.when(known, F.aggregate(missed, run_at, lambda at, _: F.when(at <= now, next_run(at, frequency)).otherwise(at))).otherwise(run_at)


def run_cycle(spark: SparkSession, tables: Landing, store: Store, part: str, strict: bool) -> None:
    """Do or finish the cycle whose due schedules are stored under this name."""
    due = store.read("cycles", part)
    now = due.first().now
    schedules = current_schedules(tables, store).join(due.select(F.col("scheduled_id").alias("id")), "id", "left_semi").checkpoint()
    unlisted: dict[int, str] = {}

    def plan() -> DataFrame:
        roots = [(s.id, side, s[f"{side}_path"]) for s in schedules.orderBy("id").collect() for side in ("old", "new")]
        files, errors = listed_files(spark, roots)
        unlisted.update(errors)
        files = files.where(~F.col("schedule_id").isin(list(errors)))
        found = Directories(spark, "", schedules=schedules, layouts=tables.layouts, landed_files=files)
        keys = ("scheduled_id", "old_filename", "new_filename")
        ledger = tables.processed_pairs.select(*keys).unionByName(store.read("processed_pairs").select(*keys))
        above = tables.comparison_runs.agg(F.max("run_index")).first()[0] or 0
        runs = planned_runs(Context(spark, found), store, accepted_pairs(found, ledger=ledger), utc_now(), above)
        return runs.join(layout_problem(schedules, tables.layouts), "scheduled_id").withColumn("error", F.col("problem"))

    planned = store.add("planned_pairs", part, plan)
    failed = dict(planned.where("error IS NOT NULL").select("scheduled_id", "error").distinct().collect()) | unlisted
    usable = planned.where("error IS NULL")
    sides = F.array(*(F.struct(F.lit(s).alias("side"), *(F.col(f"{s}_{c}").alias(c) for c in ("file_id", "path", "relative", "filename"))) for s in ("old", "new")))
    files = usable.select(F.col("scheduled_id").alias("schedule_id"), F.inline(sides), F.col("processing_started_at").alias("modified_at"), F.lit(None).cast("timestamp").alias("downloaded_at"))
    columns = [c.split()[0] for c in LANDED_FILES_SCHEMA.split(", ")]
    compared = Directories(spark, "", schedules=schedules, layouts=tables.layouts, landed_files=files.select(*columns))
    failed |= record_runs(Context(spark, compared), store, part, planned, strict)
    done = usable.where(~F.col("scheduled_id").isin(list(failed)))

    def archived() -> DataFrame:
        storage = Storage(spark)
        pairs = done.join(schedules.select(F.col("id").alias("scheduled_id"), "archive_path"), "scheduled_id").collect()
        with ThreadPoolExecutor(MOVERS) as pool:
            moved = [p.id for p, ok in zip(pairs, pool.map(lambda p: archive_pair(storage, p), pairs)) if ok]
        both = done.join(spark.createDataFrame([(i,) for i in moved], "id string"), "id", "left_semi")
        return both.select("scheduled_id", F.col("id").alias("comparison_id"), F.col("old_relative").alias("old_filename"), F.col("new_relative").alias("new_filename"), F.lit(utc_now()).alias("processed_at"))

    store.add("processed_pairs", part, archived)
    finish_runs(store, part, done)

    def states() -> DataFrame:
        errors = spark.createDataFrame(list(failed.items()), "id bigint, failure string")
        state = schedules.join(errors, "id", "left")
        bad, at = F.col("failure").isNotNull(), F.lit(now)
        status = F.when(bad, "failed").when(F.col("frequency") == "one_time", "completed").otherwise("pending")
        return state.select(
            "id", F.when(bad, F.col("run_at")).otherwise(rolled(F.col("run_at"), F.col("frequency"), at)).alias("run_at"), status.alias("status"),
            F.when(bad, F.col("last_run_at")).otherwise(at).alias("last_run_at"), F.col("failure").alias("error_message"), F.lit(utc_now()).alias("recorded_at"),
        )

    store.add("schedule_states", part, states)


def run_due_schedules(spark: SparkSession, tables: Landing, out_dir: str, now: dt.datetime, strict: bool = False) -> DataFrame:
    """Run every schedule that is pending and due at `now`, and return the state of all.

    Results go below out_dir.  `tables` give the schedules, layouts, earlier runs and
    processed pairs; what earlier cycles stored below out_dir comes on top of them.
    Rejected records and repeated keys are quarantined; with strict=True the first one fails
    its schedule.  A schedule that fails keeps its times and does not stop the others.

    Returns scheduled_id, status, run_at, last_run_at, error_message, and the work of this
    call: pairs recorded, their changes, and the quarantined records of their files.  A
    second call with the same `now` finds nothing due and changes nothing."""
    use_utc(spark)
    checkpoint_root(spark)
    store = Store(spark, out_dir)
    parts = sorted(store.parts("cycles") - store.parts("schedule_states"))
    for part in parts:
        run_cycle(spark, tables, store, part, strict)
    due = current_schedules(tables, store).where((F.col("status") == "pending") & (F.col("run_at") <= F.lit(now)))
    due = due.select(F.col("id").alias("scheduled_id"), F.lit(now).alias("now"))
    if not due.isEmpty():
        part = f"cycle-{store.claim_indexes(1)[0]:012d}"
        store.add("cycles", part, lambda: due)
        run_cycle(spark, tables, store, part, strict)
        parts.append(part)
    return _report(current_schedules(tables, store), store, parts)


def _report(schedules: DataFrame, store: Store, parts: Iterable[str]) -> DataFrame:
    found = schedules.select(F.col("id").alias("scheduled_id"), "status", "run_at", "last_run_at", "error_message")
    recorded = {"pairs": None, "changes": "delta_rows", "quarantined": "quarantine"}
    total = None
    for part in parts:
        runs = store.read("processed_pairs", part).select("scheduled_id", "comparison_id")
        for name, table in recorded.items():
            rows = runs if table is None else store.read(table, part).join(runs, "comparison_id")
            counted = rows.groupBy("scheduled_id").agg(F.count("*").alias("n")).withColumn("of", F.lit(name))
            total = counted if total is None else total.unionByName(counted)
    if total is None:
        return found.withColumns({name: F.lit(0).cast("bigint") for name in recorded})
    work = total.groupBy("scheduled_id").agg(*(F.sum(F.when(F.col("of") == name, F.col("n")).otherwise(0)).alias(name) for name in recorded))
    return found.join(work, "scheduled_id", "left").na.fill(0, list(recorded))
