"""Plain-Python statements of the rules, used as brute-force checks."""

from __future__ import annotations

import duckdb

# Code points with the Unicode White_Space property, spelled out.
WHITE_SPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def table(base: str, name: str) -> list[dict]:
    con = duckdb.connect()
    rel = con.execute(f"select * from read_parquet('{base}/{name}.parquet')")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def layout_error(fields, name):
    if not fields:
        return "a layout needs at least one field"
    if not any(f["is_primary_key"] for f in fields):
        return "select at least one primary-key field"
    seen = set()
    for f in fields:
        t = (f["name"] or "").strip(WHITE_SPACE)
        if not t or f["start"] is None or f["end"] is None or f["start"] < 1 or f["end"] < f["start"]:
            return "each field needs a name and valid 1-based start/end positions"
        if t in seen:
            return "field names must be unique"
        seen.add(t)
    if not (name or "").strip(WHITE_SPACE):
        return "layout name is required"
    return None


def parse_record(record: bytes, fields):
    """('ok', key, data) or ('short'|'invalid_utf8', field, end)."""
    for f in fields:
        if len(record) < f["end"]:
            return ("short", f["name"], f["end"])
        try:
            record[f["start"] - 1 : f["end"]].decode("utf-8")
        except UnicodeDecodeError:
            return ("invalid_utf8", f["name"], f["end"])
    data = {f["name"]: record[f["start"] - 1 : f["end"]].decode("utf-8").strip(WHITE_SPACE) for f in fields}
    key = "\u001f".join(data[f["name"]] for f in fields if f["is_primary_key"])
    return ("ok", key, data)


def frame(value: bytes):
    rec = value[:-1] if value.endswith(b"\r") else value
    return rec if rec else None


def file_layouts(base: str) -> dict[int, list]:
    """file_id -> fields of its usable layout."""
    layouts = {l["id"]: l for l in table(base, "layouts") if layout_error(l["fields"], l["name"]) is None}
    scheds = {s["id"]: s for s in table(base, "schedules")}
    out = {}
    for f in table(base, "landed_files"):
        s = scheds.get(f["schedule_id"])
        if s is None:
            continue
        lid = s["old_layout_id"] if f["side"] == "old" else s["new_layout_id"] if f["side"] == "new" else None
        if lid in layouts:
            out[f["file_id"]] = layouts[lid]["fields"]
    return out


def parsed_lines(base: str):
    """(file_id, line_no, result) for every framed record of a file with a layout."""
    fl = file_layouts(base)
    for r in table(base, "landed_lines"):
        if r["file_id"] not in fl:
            continue
        rec = frame(bytes(r["value"]))
        if rec is None:
            continue
        yield r["file_id"], r["line_no"], parse_record(rec, fl[r["file_id"]])


def delta(old: list[tuple[str, dict]], new: list[tuple[str, dict]]):
    """{key: (change_type, old_data, new_data, changed)} by the comparison rules."""
    from collections import Counter

    co, cn = Counter(k for k, _ in old), Counter(k for k, _ in new)
    od = {k: d for k, d in old if co[k] == 1}
    nd = {k: d for k, d in new if cn[k] == 1}
    out = {}
    for k in set(co) | set(cn):
        if co[k] > 1 or cn[k] > 1:
            continue
        if k not in od:
            out[k] = ("added", None, nd[k], {})
        elif k not in nd:
            out[k] = ("removed", od[k], None, {})
        elif od[k] != nd[k]:
            ch = {}
            for name in set(od[k]) | set(nd[k]):
                a, b = od[k].get(name), nd[k].get(name)
                if a != b:
                    ch[name] = (a, b)
            out[k] = ("modified", od[k], nd[k], ch)
    return out


def greedy(pairs: dict[tuple[str, str], int]):
    """Sequential greedy one-to-one matching: highest score, then smaller left,
    then smaller right (strings compared by UTF-8 bytes)."""
    order = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode()))
    used_l, used_r, out = set(), set(), []
    for (l, r), s in order:
        if s > 0 and l not in used_l and r not in used_r:
            used_l.add(l)
            used_r.add(r)
            out.append((l, r, s))
    return out


def byte_score(a: str, b: str) -> int:
    from collections import Counter

    ca, cb = Counter(a.encode()), Counter(b.encode())
    return sum(min(ca[x], cb[x]) for x in ca)
