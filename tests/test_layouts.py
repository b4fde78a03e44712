import pytest
from pyspark.sql import functions as F

from snapdiff.operators import layouts as LY
from snapdiff.operators.layouts import Field, Layout
from snapdiff.sources.tables import LAYOUTS_SCHEMA
from tests.bruteforce import layout_error, table


def _row(id, name, fields):
    return (id, name, [dict(name=n, start=s, end=e, is_primary_key=k) for n, s, e, k in fields], None)


BUILT = [
    _row("ok", "valid", [("id", 1, 8, True), ("x", 9, 10, False)]),
    _row("nofields", "n", []),
    _row("nokey", "n", [("a", 1, 2, False)]),
    _row("blank", "n", [("id", 1, 2, True), ("  ", 3, 4, False)]),
    _row("zero", "n", [("id", 0, 2, True)]),
    _row("reverse", "n", [("id", 1, 2, True), ("x", 9, 3, False)]),
    _row("dup", "n", [("id", 1, 2, True), ("x", 3, 4, False), (" x\u3000", 5, 6, False)]),
    _row("noname", "\u00a0 ", [("id", 1, 2, True)]),
    _row("dupfirst", "n", [("id", 1, 2, True), ("id", 0, 1, False)]),
]


def test_validation_expression_matches_python_rules(spark):
    df = spark.createDataFrame(BUILT, LAYOUTS_SCHEMA)
    got = {r["id"]: r["error"] for r in LY.validate_layouts(df).collect()}
    want = {r[0]: layout_error(r[2], r[1]) for r in BUILT}
    assert got == want
    assert got["ok"] is None and got["dupfirst"] == LY.ERR_BAD_FIELD


def test_validation_on_catalog(spark, sf01):
    got = {r["id"]: (r["valid"], r["error"]) for r in LY.validate_layouts(spark.read.parquet(f"{sf01}/layouts.parquet")).collect()}
    for l in table(sf01, "layouts"):
        err = layout_error(l["fields"], l["name"])
        assert got[l["id"]] == (err is None, err)


def test_key_required_and_python_layout():
    with pytest.raises(ValueError):
        Layout.of("no key", [("value", 1, 2, False)]).validated()
    assert Layout.of("x", [("a", 1, 2, True)]).error() is None


def test_header_inference_example(spark):
    df = spark.createDataFrame(
        [(1, "  Customer ID    Full Name  Bal  "), (2, ""), (3, "   "), (4, "id  name\r\nsecond"), (5, "a\U0001f4b3 b")],
        "sample_id bigint, header string",
    )
    rows = [tuple(r) for r in LY.infer_fields_from_header(df).orderBy("sample_id", "ordinal").collect()]
    assert rows[:5] == [
        (1, 1, "Customer", 3, 11, False),
        (1, 2, "ID", 12, 17, False),
        (1, 3, "Full", 18, 22, False),
        (1, 4, "Name", 23, 28, False),
        (1, 5, "Bal", 29, 33, False),
    ]
    assert rows[5:] == [(4, 1, "id", 1, 4, False), (4, 2, "name", 5, 8, False), (5, 1, "a\U0001f4b3", 1, 4, False), (5, 2, "b", 5, 5, False)]


def test_accepted_catalog_keeps_earliest_per_trimmed_name(spark, sf01):
    cat = LY.accepted_catalog(spark.read.parquet(f"{sf01}/layouts.parquet"))
    names = [r["name"] for r in cat.collect()]
    assert len(names) == len(set(names))
    assert all(n == n.strip() for n in names)


# Blank characters of header lines (the JavaScript whitespace class).
HEADER_BLANK = {chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF]} | {
    chr(c) for c in range(0x2000, 0x200B)
}


def _infer(text):
    line, end, _ = text.partition("\n")
    if end and line.endswith("\r"):
        line = line[:-1]
    units = []  # (char, utf16 position of its first unit)
    pos = 1
    for ch in line:
        units.append((ch, pos))
        pos += 2 if ord(ch) > 0xFFFF else 1
    out, i = [], 0
    while i < len(units):
        if units[i][0] in HEADER_BLANK:
            i += 1
            continue
        j = i
        while j < len(units) and units[j][0] not in HEADER_BLANK:
            j += 1
        k = j
        while k < len(units) and units[k][0] in HEADER_BLANK:
            k += 1
        last = units[k - 1]
        end = last[1] + (1 if ord(last[0]) > 0xFFFF else 0)
        out.append(("".join(c for c, _ in units[i:j]), units[i][1], end))
        i = k
    return out


def test_header_inference_matches_rules_on_samples(spark, sf01):
    want = []
    for r in table(sf01, "header_samples"):
        want += [(r["sample_id"], n + 1, name, s, e, False) for n, (name, s, e) in enumerate(_infer(r["header"]))]
    got = [tuple(r) for r in LY.infer_fields_from_header(spark.read.parquet(f"{sf01}/header_samples.parquet")).collect()]
    assert sorted(got) == sorted(want)


def test_layout_field_diff_brute_force(spark, sf01):
    lays = {l["id"]: l for l in table(sf01, "layouts")}
    want = set()
    for s in table(sf01, "schedules"):
        if s["old_layout_id"] not in lays or s["new_layout_id"] not in lays:
            continue
        o = {f["name"]: f for f in lays[s["old_layout_id"]]["fields"]}
        n = {f["name"]: f for f in lays[s["new_layout_id"]]["fields"]}
        for name in set(o) | set(n):
            a, b = o.get(name), n.get(name)
            status = "old_only" if b is None else "new_only" if a is None else "same" if (a["start"], a["end"]) == (b["start"], b["end"]) else "moved"
            want.add((
                s["id"], name,
                a and a["start"], a and a["end"], a and a["is_primary_key"],
                b and b["start"], b and b["end"], b and b["is_primary_key"],
                status, bool(a and b and a["is_primary_key"] != b["is_primary_key"]),
            ))
    got = {tuple(r) for r in LY.layout_field_diff(spark.read.parquet(f"{sf01}/schedules.parquet"), spark.read.parquet(f"{sf01}/layouts.parquet")).collect()}
    assert got == want


def test_accepted_catalog_brute_force(spark, sf01):
    from tests.bruteforce import WHITE_SPACE

    best = {}
    for l in table(sf01, "layouts"):
        if layout_error(l["fields"], l["name"]) is None:
            name = l["name"].strip(WHITE_SPACE)
            cur = best.get(name)
            if cur is None or (l["created_at"], l["id"]) < (cur["created_at"], cur["id"]):
                best[name] = l
    got = {r["id"]: r["name"] for r in LY.accepted_catalog(spark.read.parquet(f"{sf01}/layouts.parquet")).collect()}
    assert got == {l["id"]: n for n, l in best.items()}


def test_run_name_admission(spark, odd):
    from snapdiff.plans.checks import run_name_validation
    from tests.bruteforce import WHITE_SPACE

    want = set()
    for r in table(odd, "comparison_runs"):
        t = r["run_name"].strip(WHITE_SPACE)
        want.add((r["id"], r["run_name"], t, t != "", t != r["run_name"]))
    assert {tuple(r) for r in run_name_validation(spark, odd).collect()} == want


def test_only_one_carriage_return_before_the_line_end_is_dropped(spark):
    texts = ["ID NAME\r", "ID NAME\r\nx", "ID NAME\r\r\nx", "\r\n", "ID"]
    df = spark.createDataFrame(list(enumerate(texts)), "sample_id int, header string")
    ends = {r["sample_id"]: r["end"] for r in LY.infer_fields_from_header(df).orderBy("ordinal").collect()}
    assert ends == {0: 8, 1: 7, 2: 8, 4: 2}
