import json

import pytest
from pyspark.sql import functions as F

from snapdiff.plans import reconcile as RC
from tests.bruteforce import delta, parsed_lines, table, WHITE_SPACE


def _side(base, file_id):
    return [(res[1], res[2]) for fid, ln, res in parsed_lines(base) if fid == file_id and res[0] == "ok"]


def _got(df):
    out = {}
    for r in df.collect():
        ch = {k: (v["old"], v["new"]) for k, v in (r["changed_fields"] or {}).items()}
        out[r["composite_primary_key"]] = (r["change_type"], r["old_data"], r["new_data"], ch)
    return out


@pytest.mark.parametrize("pair", [(1, 2), (2, 1), (1, 1)])
def test_file_pair_matches_brute_force(spark, sf001, pair):
    o, n = pair
    want = delta(_side(sf001, o), _side(sf001, n))
    got = _got(RC.reconcile_file_pair(spark, sf001, o, n))
    assert got == want
    if o == n:
        assert got == {}


def test_swapping_sides_swaps_added_and_removed(spark, sf001):
    a = {k: v[0] for k, v in _got(RC.reconcile_file_pair(spark, sf001, 1, 2)).items()}
    b = {k: v[0] for k, v in _got(RC.reconcile_file_pair(spark, sf001, 2, 1)).items()}
    flip = {"added": "removed", "removed": "added", "modified": "modified"}
    assert b == {k: flip[v] for k, v in a.items()}


def test_cross_layout_pair(spark, sf01):
    files = [f for f in table(sf01, "landed_files") if f["schedule_id"] == 102]
    o = min(f["file_id"] for f in files if f["side"] == "old")
    n = min(f["file_id"] for f in files if f["side"] == "new")
    want = delta(_side(sf01, o), _side(sf01, n))
    got = _got(RC.reconcile_cross_layout(spark, sf01))
    assert got == want
    # The new layout adds a field, so every matched key is modified.
    assert all(v[0] == "modified" and "email" in v[3] for v in got.values() if v[1] and v[2])


def test_delta_counts_law(spark, sf001):
    r = RC.delta_counts(spark, sf001).first()
    old, new = _side(sf001, 1), _side(sf001, 2)
    want = delta(old, new)
    assert r["old_rows"] == len(old) and r["new_rows"] == len(new)
    for t in ("added", "removed", "modified"):
        assert r[t] == sum(1 for v in want.values() if v[0] == t)


def test_json_export_decodes_to_the_maps(spark, sf001):
    maps = _got(RC.reconcile_file_pair(spark, sf001))
    for r in RC.delta_json_export(spark, sf001).collect():
        ct, od, nd, ch = maps[r["composite_primary_key"]]
        assert r["change_type"] == ct
        for text, want in ((r["old_data"], od), (r["new_data"], nd)):
            if want is None:
                assert text is None
                continue
            assert json.loads(text) == want
            keys = list(json.loads(text))
            assert keys == sorted(keys, key=lambda k: (len(k.encode()), k.encode()))
            assert text == "{" + ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {json.dumps(v, ensure_ascii=False)}" for k, v in json.loads(text).items()) + "}"
        cf = json.loads(r["changed_fields"])
        assert {k: (v["old"], v["new"]) for k, v in cf.items()} == ch
        if not ch:
            assert r["changed_fields"] == "{}"


def test_formatting_only_changes_brute_force(spark, sf001):
    from collections import Counter

    from tests.bruteforce import file_layouts, frame, parse_record

    fl = file_layouts(sf001)
    sides = {}
    for fid in (1, 2):
        rows = []
        for r in table(sf001, "landed_lines"):
            if r["file_id"] != fid:
                continue
            rec = frame(bytes(r["value"]))
            if rec is None:
                continue
            res = parse_record(rec, fl[fid])
            if res[0] == "ok":
                raw = {f["name"]: rec[f["start"] - 1 : f["end"]] for f in fl[fid]}
                rows.append((res[1], res[2], raw))
        c = Counter(k for k, _, _ in rows)
        sides[fid] = {k: (d, raw) for k, d, raw in rows if c[k] == 1}
    want = {}
    for k in set(sides[1]) & set(sides[2]):
        (d1, r1), (d2, r2) = sides[1][k], sides[2][k]
        if d1 == d2:
            diff = [f["name"] for f in fl[1] if r1[f["name"]] != r2.get(f["name"])]
            if diff:
                want[k] = diff
    got = {r["composite_primary_key"]: r["fields"] for r in RC.formatting_only_changes(spark, sf001).collect()}
    assert got == want


def test_approx_delta_counts_equal_exact_counts(spark, sf001):
    from snapdiff.plans import pairing

    exact = {}
    for r in RC.reconcile_landing_zone(spark, sf001).collect():
        c = exact.setdefault((r["scheduled_id"], r["old_relative"]), {"added": 0, "removed": 0, "modified": 0})
        c[r["change_type"]] += 1
    got = {(r["scheduled_id"], r["old_relative"]): {t: r[t] for t in ("added", "removed", "modified")} for r in RC.approx_delta_counts(spark, sf001).collect()}
    pairs = {(r["scheduled_id"], r["old_relative"]) for r in pairing.filename_pairing(spark, sf001).collect()}
    assert set(got) == pairs
    for k, v in got.items():
        assert v == exact.get(k, {"added": 0, "removed": 0, "modified": 0})


def test_reconcile_paths_across_layouts(spark):
    import os
    import tempfile

    from snapdiff.operators.layouts import Layout

    v1 = Layout.of("v1", [("id", 1, 3, True), ("name", 4, 8, False), ("bal", 9, 12, False), ("nation", 13, 14, False)], id="v1")
    v2 = Layout.of("v2", [("name", 1, 5, False), ("id", 6, 8, True), ("bal", 9, 12, False), ("region", 13, 15, False)], id="v2")
    v2_same = Layout.of("v2b", [("name", 1, 5, False), ("id", 6, 8, True), ("bal", 9, 12, False), ("nation", 13, 14, False)], id="v2b")
    d = tempfile.mkdtemp(prefix="snapdiff-paths-")
    # Made-up snapshot files: two layouts of the same records, CRLF endings on
    # the new side, one record only on each side and one changed balance.
    with open(f"{d}/old.dat", "wb") as f:
        f.write(b"001alice  10DE\n002bob    20FR\n003carol  30IT\n")
    with open(f"{d}/new.dat", "wb") as f:
        f.write(b"alice001  10EUR\r\nbob  002  25EUR\r\ndave 004  40EUR\r\n")
    with open(f"{d}/new_same.dat", "wb") as f:
        f.write(b"alice001  10DE\nbob  002  20FR\ncarol003  30IT\n")
    got = {r["composite_primary_key"]: (r["change_type"], dict(r["changed_fields"])) for r in RC.reconcile_paths(spark, f"{d}/old.dat", f"{d}/new.dat", v1, v2).collect()}
    assert got["003"][0] == "removed" and got["004"][0] == "added"
    # Fields present in one layout only always differ.
    assert set(got["001"][1]) == {"nation", "region"}
    assert set(got["002"][1]) == {"nation", "region", "bal"}
    # Moving byte ranges without renaming changes nothing.
    assert RC.reconcile_paths(spark, f"{d}/old.dat", f"{d}/new_same.dat", v1, v2_same).count() == 0
    assert os.path.exists(f"{d}/old.dat")


def test_match_by_name_with_min_score_and_exclusions(spark):
    from snapdiff.operators.pairing import match_by_name

    old = spark.createDataFrame([("g", "ABC_DEF_001.dat"), ("g", "XYZ.csv"), ("g", "~~~~")], "g string, relative string").withColumn("filename", F.col("relative"))
    new = spark.createDataFrame([("g", "ABC_DEF_002.dat"), ("g", "xyz.CSV")], "g string, relative string").withColumn("filename", F.col("relative"))
    got = [(r["old_relative"], r["new_relative"]) for r in match_by_name(old, new, ["g"]).orderBy("step").collect()]
    assert got[0] == ("ABC_DEF_001.dat", "ABC_DEF_002.dat")
    excl = spark.createDataFrame([("g", "ABC_DEF_001.dat", "ABC_DEF_002.dat")], "g string, old_relative string, new_relative string")
    got = [(r["old_relative"], r["new_relative"]) for r in match_by_name(old, new, ["g"], exclude=excl, min_score=5).collect()]
    assert ("ABC_DEF_001.dat", "ABC_DEF_002.dat") not in got


def test_file_against_itself_counts_both_sides(spark, sf001):
    r = RC.delta_counts(spark, sf001, 1, 1).first()
    assert r["old_rows"] == r["new_rows"] == len(_side(sf001, 1))
    assert r["added"] == r["removed"] == r["modified"] == 0


def test_landing_zone_equals_each_pair_alone(spark, sf001):
    from snapdiff.plans import pairing
    from snapdiff.sources.tables import Landing

    t = Landing(spark, sf001)
    pairs = pairing.with_file_names(t, pairing.accepted_pairs(t)).collect()
    whole = {}
    for r in RC.reconcile_landing_zone(spark, sf001).collect():
        whole.setdefault((r["scheduled_id"], r["old_relative"]), set()).add((r["composite_primary_key"], r["change_type"]))
    assert pairs
    for p in pairs:
        alone = {(r["composite_primary_key"], r["change_type"]) for r in RC.reconcile_file_pair(spark, sf001, p["old_file_id"], p["new_file_id"]).collect()}
        assert whole.get((p["scheduled_id"], p["old_relative"]), set()) == alone


def test_layouts_that_share_a_name_keep_their_own_positions(spark):
    from snapdiff.operators.layouts import Field, Layout

    old = Layout("acct", "acct", (Field("id", 1, 2, True), Field("name", 3, 5, False)))
    new = Layout("acct", "acct", (Field("name", 1, 3, False), Field("id", 4, 5, True)))
    a = spark.createDataFrame([(bytearray(b"01ann"),), (bytearray(b"02bob"),)], "record binary")
    b = spark.createDataFrame([(bytearray(b"ann01"),), (bytearray(b"bib02"),)], "record binary")
    got = [(r["composite_primary_key"], r["change_type"]) for r in RC.reconcile_records(a, b, old, new).collect()]
    assert got == [("02", "modified")]


def test_renamed_fields_count_as_modified(spark):
    """Value hashes tell a null from no value, so equal values of a renamed field differ."""
    df = spark.sql("SELECT array('x', null) AS vals UNION ALL SELECT array(null, 'x')")
    assert df.selectExpr(RC.VALUE_HASH).distinct().count() == 2


def test_match_by_name_without_a_group(spark):
    from snapdiff.operators.pairing import match_by_name

    old = spark.createDataFrame([("a/acct.dat", "acct.dat"), ("a/pos.txt", "pos.txt")], "relative string, filename string")
    new = spark.createDataFrame([("b/POS.txt", "pos_2.txt"), ("b/acct", "acct_2.dat")], "relative string, filename string")
    got = {(r["old_relative"], r["new_relative"]) for r in match_by_name(old, new).collect()}
    assert got == {("a/acct.dat", "b/acct"), ("a/pos.txt", "b/POS.txt")}
