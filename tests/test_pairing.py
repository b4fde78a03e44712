import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from snapdiff.operators import pairing
from snapdiff.operators.pairing import common_blocks, greedy_pairs, match_by_name, resemblance_scores, run_name
from snapdiff.plans import pairing as PL
from tests.bruteforce import byte_score, greedy, table


def test_chunks_example():
    blocks = common_blocks(b"ABC_DEF_001.dat", b"ABC_DEF_002.dat")
    assert blocks == [b"ABC_DEF_00", b".dat"]


def test_run_name_example(spark):
    df = spark.createDataFrame([(42, ["ABC_DEF_00", ".dat"]), (7, ["x" * 120]), (1, ["a\U0001f4b3b", "-"])], "id bigint, chunks array<string>")
    got = [r[0] for r in df.select(run_name(F.col("id"), F.col("chunks"))).collect()]
    assert got[0] == "scheduled_42_ABC_DEF_00_dat"
    assert len(got[1]) == 100
    assert got[2] == "scheduled_1_a_b_"


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=12), st.text(max_size=12))
def test_block_lengths_equal_byte_bag_score(a, b):
    blocks = common_blocks(a.encode(), b.encode())
    assert sum(len(x) for x in blocks) == byte_score(a, b)


def test_scores_match_brute_force(spark, sf01):
    files = {}
    for f in table(sf01, "landed_files"):
        files[f["file_id"]] = f
    want = {}
    for o in files.values():
        for n in files.values():
            if o["schedule_id"] == n["schedule_id"] and o["side"] == "old" and n["side"] == "new":
                s = byte_score(o["filename"], n["filename"])
                if s > 0:
                    want[(o["schedule_id"], o["relative"], n["relative"])] = s
    got = {(r["scheduled_id"], r["old_relative"], r["new_relative"]): r["score"] for r in PL.filename_resemblance_scores(spark, sf01).collect()}
    assert got == want


def test_a_path_listed_twice_scores_once(spark, sf001, monkeypatch):
    # Made up: one path under two file_ids.
    files = [(i, 101, side, f"/{side}/x.dat", "x.dat", "x.dat") for i, side in enumerate(("old", "old", "new"))]
    listed = spark.createDataFrame(files, "file_id bigint, schedule_id bigint, side string, path string, relative string, filename string")
    monkeypatch.setattr(PL.Landing, "files", listed.withColumn("modified_at", F.current_timestamp()))
    assert [r["score"] for r in PL.filename_resemblance_scores(spark, sf001).collect()] == [5]


def test_greedy_rounds_equal_sequential_greedy(spark):
    rng = random.Random(7)
    rows, want = [], {}
    for g in range(12):
        pairs = {}
        for i in range(rng.randint(0, 7)):
            for j in range(rng.randint(0, 7)):
                if rng.random() < 0.7:
                    pairs[(f"o{i}", f"n{j}")] = rng.randint(1, 4)
        rows += [(g, l, r, s) for (l, r), s in pairs.items()]
        want[g] = greedy(pairs)
    df = spark.createDataFrame(rows, "g int, l string, r string, s bigint")
    got = {}
    for r in greedy_pairs(df, ["g"], "l", "r", "s").orderBy("g", "step").collect():
        got.setdefault(r["g"], []).append((r["l"], r["r"], r["s"]))
    assert {g: v for g, v in got.items()} == {g: v for g, v in want.items() if v}


@pytest.mark.parametrize("in_task, edges", [(0, 0), (0, 1 << 20), (20, 10), (1 << 20, 0)])
def test_equal_names_pair_as_greedy_would(spark, monkeypatch, in_task, edges):
    monkeypatch.setattr(pairing, "PAIRS_IN_TASK", in_task)
    monkeypatch.setattr(pairing, "EDGES_IN_TASK", edges)
    # Made-up names: many equal ones in different folders, some with the same letters.
    rng = random.Random(12)
    rows, barred, want = {"old": [], "new": []}, [], {}
    for g in range(10):
        files = {s: {f"{rng.randint(0, 99):02}/{s}{i}": rng.choice(["ab", "ba", "abc", "ac", "b"]) for i in range(rng.randint(0, 9))} for s in rows}
        for s in rows:
            rows[s] += [(g, rel, name) for rel, name in files[s].items()]
        pairs = {(o, n): byte_score(a, b) for o, a in files["old"].items() for n, b in files["new"].items() if byte_score(a, b)}
        out = rng.sample(sorted(pairs), min(len(pairs), rng.randint(0, 6)))
        barred += [(g, *p) for p in out]
        want[g] = greedy({p: v for p, v in pairs.items() if p not in out})
    old, new = (spark.createDataFrame(r, "g int, relative string, filename string") for r in rows.values())
    exclude = spark.createDataFrame(barred, "g int, old_relative string, new_relative string")
    got = {}
    for r in match_by_name(old, new, ["g"], exclude=exclude).orderBy("g", "step").collect():
        got.setdefault(r["g"], []).append((r["old_relative"], r["new_relative"], r["score"]))
    assert got == {g: v for g, v in want.items() if v}


def test_thousands_of_equal_names_take_few_rounds(spark, monkeypatch):
    rounds, plain = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a, **k: rounds.append(1) or plain(self, *a, **k))
    files = spark.range(2000).selectExpr("format_string('%04d/acct.dat', id) AS relative", "'acct.dat' AS filename")
    got = match_by_name(files, files)
    assert got.count() == 2000 and got.where("old_relative != new_relative").count() == 0
    assert len(rounds) <= 4


def test_rounds_do_not_grow_with_equal_names(spark, monkeypatch):
    monkeypatch.setattr(pairing, "PAIRS_IN_TASK", 0)
    rounds, plain = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a, **k: rounds.append(1) or plain(self, *a, **k))
    needed = []
    for n in (20, 1000):
        files = spark.range(n).selectExpr("format_string('%04d/acct.dat', id) AS relative", "'acct.dat' AS filename")
        rounds.clear()
        assert match_by_name(files, files).where("old_relative = new_relative").count() == n
        needed.append(len(rounds))
    assert needed[0] == needed[1]


def test_pairing_matches_sequential_greedy(spark, sf01):
    files = [f for f in table(sf01, "landed_files")]
    done = {(p["scheduled_id"], p["old_filename"], p["new_filename"]) for p in table(sf01, "processed_pairs")}
    by_sched = {}
    for o in {f["file_id"]: f for f in files}.values():
        by_sched.setdefault(o["schedule_id"], []).append(o)
    want = []
    for sid, fs in by_sched.items():
        pairs = {}
        for o in fs:
            for n in fs:
                if o["side"] == "old" and n["side"] == "new" and (sid, o["relative"], n["relative"]) not in done:
                    s = byte_score(o["filename"], n["filename"])
                    if s > 0:
                        pairs[(o["relative"], n["relative"])] = s
        want += [(sid, i + 1, l, r, s) for i, (l, r, s) in enumerate(greedy(pairs))]
    got = [tuple(r) for r in PL.filename_pairing(spark, sf01).collect()]
    assert sorted(got) == sorted(want)


def test_unpaired_and_no_resemblance(spark, sf01):
    lonely = {(r["scheduled_id"], r["side"], r["relative"]) for r in PL.no_resemblance_files(spark, sf01).collect()}
    unpaired = {(r["scheduled_id"], r["side"], r["relative"]): r["reason"] for r in PL.unpaired_files(spark, sf01).collect()}
    for k in lonely:
        assert unpaired[k] == "no_resemblance"
    pairs = PL.filename_pairing(spark, sf01).collect()
    paired = {(p["scheduled_id"], "old", p["old_relative"]) for p in pairs} | {(p["scheduled_id"], "new", p["new_relative"]) for p in pairs}
    files = {(f["schedule_id"], f["side"], f["relative"]) for f in table(sf01, "landed_files")}
    assert set(unpaired) == files - paired


def test_ledger_merge_is_idempotent(spark, sf01):
    from snapdiff.sources.tables import Landing

    t = Landing(spark, sf01)
    pairs = PL.accepted_pairs(t)
    once = PL.merged_ledger(t.processed_pairs, pairs, t.schedules)
    again = PL.merged_ledger(once.select("scheduled_id", "old_filename", "new_filename"), pairs, t.schedules)
    assert again.where("is_new").count() == 0
    assert once.count() == once.select("scheduled_id", "old_filename", "new_filename").distinct().count()


@pytest.mark.parametrize("in_task", [0, pairing.PAIRS_IN_TASK])
def test_candidates_hold_every_best_pair(spark, sf01, monkeypatch, in_task):
    monkeypatch.setattr(pairing, "PAIRS_IN_TASK", in_task)
    done = {(p["scheduled_id"], p["old_filename"], p["new_filename"]) for p in table(sf01, "processed_pairs")}
    exact = {(r["scheduled_id"], r["old_relative"], r["new_relative"]): r["score"] for r in PL.filename_resemblance_scores(spark, sf01).collect()}
    exact = {k: v for k, v in exact.items() if k not in done}
    cand = {(r["scheduled_id"], r["old_relative"], r["new_relative"]): r["score"] for r in PL.approx_pair_candidates(spark, sf01, max_block_pairs=4).collect()}
    assert all(exact[k] == v for k, v in cand.items())
    for end in (1, 2):
        files = {(k[0], k[end]) for k in exact}
        best = {f: min((-v, k[3 - end]) for k, v in exact.items() if (k[0], k[end]) == f) for f in files}
        assert all((s, *((f, p) if end == 1 else (p, f))) in cand for (s, f), (_, p) in best.items())


def test_short_tokens_form_blocks(spark, sf001, monkeypatch):
    # Made-up names: the best partners share a short token, poor ones a long token.
    names = [("old", "k7-rates.dat"), ("old", "taser"), ("new", "k7_taser.tad"), ("new", "rates")]
    files = [(i, 101, side, f"/{side}/{name}", name, name) for i, (side, name) in enumerate(names)]
    listed = spark.createDataFrame(files, "file_id bigint, schedule_id bigint, side string, path string, relative string, filename string")
    monkeypatch.setattr(PL.Landing, "files", listed.withColumn("modified_at", F.current_timestamp()))
    got = {(r["old_relative"], r["new_relative"]): r["score"] for r in PL.approx_pair_candidates(spark, sf001).collect()}
    assert got == {("k7-rates.dat", "k7_taser.tad"): 11, ("k7-rates.dat", "rates"): 5, ("taser", "k7_taser.tad"): 5}


def test_blocking_prunes_large_schedules(spark, sf001):
    import datetime as dt
    import tempfile

    from snapdiff.sources import tables as T

    base = tempfile.mkdtemp(prefix="snapdiff-landing-")
    for name in ("layouts", "schedules", "processed_pairs", "landed_lines"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    now = dt.datetime(2026, 1, 1)
    rng = random.Random(5)
    rows = []
    # Made-up listing: 200 accounts per side, old names upper case with one
    # date, new names lower case with the next date and another extension.
    ids = rng.sample(range(1000, 9999), 200)
    for i, acct in enumerate(ids):
        rows.append((i + 1, 101, "old", f"/o/ACCT_{acct}_20261130.dat", f"ACCT_{acct}_20261130.dat", f"ACCT_{acct}_20261130.dat", now, None))
        rows.append((1000 + i, 101, "new", f"/n/acct_{acct}_20261201.txt", f"acct_{acct}_20261201.txt", f"acct_{acct}_20261201.txt", now, None))
    spark.createDataFrame(rows, T.LANDED_FILES_SCHEMA).write.parquet(f"{base}/landed_files.parquet")
    cand = PL.approx_pair_candidates(spark, base).where("scheduled_id = 101")
    n = cand.count()
    assert n < 200 * 200 / 10
    assert cand.select("old_relative").distinct().count() == 200
    from snapdiff.operators.pairing import greedy_pairs

    blocked = {(r["old_relative"], r["new_relative"]) for r in greedy_pairs(cand.where("via = 'block'"), ["scheduled_id"], "old_relative", "new_relative").collect()}
    # Pairing over the blocked candidates finds every account's counterpart;
    # byte counts alone confuse accounts whose digits are permutations.
    assert len(blocked) == 200
    assert all(o.split("_")[1] == n.split("_")[1] for o, n in blocked)
