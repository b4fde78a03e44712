from collections import Counter, defaultdict
from decimal import Decimal

from snapdiff.plans import controls, pairing
from tests.bruteforce import file_layouts, parsed_lines, table


def _paths(base):
    """(schedule, side, relative) -> file_id of what landed there last."""
    last = {}
    for f in table(base, "landed_files"):
        place = (f["schedule_id"], f["side"], f["relative"])
        last[place] = max(last.get(place, (f["modified_at"], -f["file_id"])), (f["modified_at"], -f["file_id"]))
    return {place: -i for place, (_, i) in last.items()}


def _records(base):
    """file_id -> (key, data) of its accepted records."""
    found = defaultdict(list)
    for file_id, _, result in parsed_lines(base):
        if result[0] == "ok":
            found[file_id].append(result[1:])
    return found


def _both_layouts(base):
    known = {l["id"] for l in table(base, "layouts")}
    return {s["id"] for s in table(base, "schedules") if {s["old_layout_id"], s["new_layout_id"]} <= known}


def test_content_partners_equal_a_count_of_common_keys(spark, odd):
    paths, usable = _paths(odd), _both_layouts(odd)
    keys = {i: {k for k, _ in rows if k.strip("\x1f")} for i, rows in _records(odd).items()}
    named = {(r.scheduled_id, r.old_relative): r.new_relative for r in pairing.filename_pairing(spark, odd).collect()}
    want = set()
    for (schedule, side, old), file_id in paths.items():
        if side != "old" or schedule not in usable:
            continue
        shared = {new: len(keys.get(file_id, set()) & keys.get(i, set())) for (s, e, new), i in paths.items() if (s, e) == (schedule, "new")}
        best = min((-n, new.encode(), new) for new, n in [*shared.items(), ("", 0)])
        partner = named.get((schedule, old))
        want.add((schedule, old, best[2] or None, -best[0], partner, shared.get(partner, 0)))
    assert {tuple(r) for r in controls.content_partners(spark, odd).collect()} == want


def test_keys_are_counted_per_set_of_files(spark):
    rows = [(1, side, f, k) for k in "abc" for side, f in (("old", 1), ("old", 2), ("new", 3), ("new", 4))]
    rows += [(1, "old", 1, "d"), (1, "old", 1, "d"), (1, "new", 3, "d"), (1, "old", 5, "e"), (2, "old", 6, "a"), (2, "new", 7, "a")]
    got = controls.shared_keys(spark.createDataFrame(rows, "scheduled_id int, side string, file_id int, composite_primary_key string")).collect()
    assert {tuple(r) for r in got} == {(1, 1, 3, 4), (1, 1, 4, 3), (1, 2, 3, 3), (1, 2, 4, 3), (2, 6, 7, 1)}


def _number(text):
    digits = (text or "").removeprefix("-")
    return int(text) if 1 <= len(digits) <= 18 and set(digits) <= set("0123456789") else None


def test_control_totals_equal_sums_over_the_files(spark, odd):
    paths, records, layouts = _paths(odd), _records(odd), file_layouts(odd)
    want = {}
    for p in pairing.filename_pairing(spark, odd).collect():
        old, new = (paths[p.scheduled_id, s, r] for s, r in (("old", p.old_relative), ("new", p.new_relative)))
        if old not in layouts or new not in layouts:
            continue
        counts = [Counter(k for k, _ in records[f]) for f in (old, new)]
        once = [{k: d for k, d in records[f] if max(c[k] for c in counts) == 1} for f in (old, new)]
        for field in {f["name"] for f in layouts[old]} & {f["name"] for f in layouts[new]}:
            o, n = ({k: _number(d[field]) for k, d in side.items()} for side in once)
            values = [*o.values(), *n.values()]
            if all(v is None for v in values):
                continue
            total = lambda side, when: sum(v or 0 for k, v in side.items() if when(k))
            want[p.scheduled_id, p.old_relative, p.new_relative, field] = (
                total(o, lambda k: True), total(o, lambda k: k not in n), total(n, lambda k: k not in o),
                total(n, lambda k: k in o) - total(o, lambda k: k in n), total(n, lambda k: True), values.count(None),
            )
    got = {tuple(r[:4]): tuple(r[4:]) for r in controls.pair_control_totals(spark, odd).collect()}
    assert got == want and want
    assert all(isinstance(v, Decimal) and o - r + a + c == v for o, r, a, c, v, _ in got.values())
