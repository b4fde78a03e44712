"""Removal of byte strings that occur more than once, by sorted suffixes.

Every repeated string of `length` bytes holds a seed (see `blocks.Anchors`) at the
same place as its copies, so only the suffixes that start at repeated seeds are
sorted.  Tasks sort their suffixes and write them front-coded: the number of
leading bytes shared with the suffix before, and the rest.  The runs of all tasks
that share a seed's hash meet in one partition, where a loser tree merges them.
Its nodes keep how much of a suffix is known to equal the last one taken, so a
comparison starts behind that prefix and mostly compares two numbers.  The shared
prefixes of the merged order then tell which strings are equal."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapdiff.llm import blocks

#: Share of a string's length that its seed has.
SEED_SHARE = 4

#: A fixed random number for each byte.
BYTES = np.random.default_rng(0).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

RUN_COLUMNS = "part int, shared binary, rest_length binary, rest binary, before_length binary, before binary, row_id binary, place binary, last binary"
SPAN_COLUMNS = "home int, row_id binary, start binary, stop binary"
RESULT = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _numbered(table) -> Iterator[tuple]:
    for row_id, text in zip(table.column("row_id").to_pylist(), table.column("text").to_pylist()):
        data = text.encode()
        yield row_id, data, BYTES[np.frombuffer(data, np.uint8)]


def all_seeds(length: int, parts: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, symbols, starts in blocks.chunks(_numbered(batch)):
                anchors = blocks.Anchors(symbols, starts, length, length // SEED_SHARE)
                yield blocks.ask(anchors, np.array([r[0] for r in rows]), starts, parts)

    return seeds


def shared_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """How many leading bytes are equal, the first `start` being known to be."""
    end = min(len(a), len(b))
    if a[start:end] == b[start:end]:
        return end
    x = int.from_bytes(a[start:end], "little") ^ int.from_bytes(b[start:end], "little")
    return start + ((x & -x).bit_length() - 1) // 8


def front_code(sorted_suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix with the suffix before, and what follows it, of each suffix."""
    shared = [0, *map(shared_prefix, sorted_suffixes, sorted_suffixes[1:])][: len(sorted_suffixes)]
    return shared, [s[n:] for s, n in zip(sorted_suffixes, shared)]


def front_decode(shared: list[int], rest: list[bytes]) -> list[bytes]:
    suffix, out = b"", []
    for n, tail in zip(shared, rest):
        suffix = suffix[:n] + tail
        out.append(suffix)
    return out


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of (shared prefixes, suffixes): the (run, index) of each
    suffix in order, and its shared prefix with the one before.

    A loser tree: each inner node holds the run that lost there.  `known[r]` is the
    prefix that run r's head shares with the suffix taken last.  Of two heads the
    one that shares more is smaller; only equal numbers need bytes compared, from
    there on."""
    width = 1
    while width < len(runs):
        width *= 2
    at = [0] * width
    known = [0] * width
    heads: list[bytes | None] = [run[1][0] if run[1] else None for run in runs] + [None] * (width - len(runs))

    def loses(a: int, b: int) -> bool:
        """Whether head a comes after head b; notes what the later shares with the sooner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return x is None
        if known[a] != known[b]:
            return known[a] < known[b]
        n = shared_prefix(x, y, known[a])
        later = x[n : n + 1] > y[n : n + 1]
        known[a if later else b] = n
        return later

    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if loses(a, b) else (a, b)
    best, order, shared = winners[1], [], []
    while heads[best] is not None:
        order.append((best, at[best]))
        shared.append(known[best])
        at[best] += 1
        lengths, suffixes = runs[best]
        if at[best] < len(suffixes):
            heads[best], known[best] = suffixes[at[best]], lengths[at[best]]
        else:
            heads[best] = None
        node = (best + width) // 2
        while node:
            if loses(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2
    return order, shared


def _lengths(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, items), np.int32, len(items))


def sorted_runs(length: int, parts: int):
    """Front-coded runs of the suffixes that start at repeated seeds, a run for each
    partition.  With each suffix go the bytes before it that its strings cover.

    Of suffixes that are equal here, with the bytes before them, one goes on as
    witness.  The spans of all of them are known to repeat and go to the partitions
    of their rows as runs without suffixes, so common passages burden no single
    partition."""

    def runs(docs: pa.Table, found: pa.Table) -> pa.Table:
        places, out = blocks.by_row(found, place=np.int32), []
        for rows, symbols, starts in blocks.chunks(r for r in _numbered(docs) if r[0] in places):
            anchors = blocks.Anchors(symbols, starts, length, length // SEED_SHARE)
            live = np.isin(anchors.places, np.concatenate([places[r[0]][0] + starts[i] for i, r in enumerate(rows)]))
            last = anchors.windows[np.append(anchors.first[1:], len(anchors.windows)) - 1][live]
            first, place, owner = anchors.windows[anchors.first][live], anchors.places[live], anchors.owners[live]
            part = (anchors.hashes[live] % np.uint64(parts)).astype(np.int64)
            text = b"".join(r[1] for r in rows)
            suffixes = [text[a:b] for a, b in zip(place.tolist(), (last + length).tolist())]
            before = [text[a:b] for a, b in zip(first.tolist(), place.tolist())]
            row_ids = np.array([r[0] for r in rows])
            by_part: dict[int, list[int]] = {}
            witness: dict[tuple[bytes, bytes], int] = {}
            known = set()
            for i, p in enumerate(part.tolist()):
                one = witness.setdefault((before[i], suffixes[i]), i)
                if one == i:
                    by_part.setdefault(p, []).append(i)
                else:
                    known |= {i, one}
            if known:
                pick = np.array(sorted(known))
                offset, rows_known = starts[owner[pick]], row_ids[owner[pick]]
                spans = blocks.pack(rows_known % parts, row_id=rows_known, place=(first[pick] - offset).astype(np.int32), last=(last[pick] - offset + length).astype(np.int32))
                out += [(p, b"", b"", b"", b"", b"", *facts) for p, *facts in zip(*(c.to_pylist() for c in spans.columns))]
            for p, own in by_part.items():
                own.sort(key=suffixes.__getitem__)
                shared, rest = front_code([suffixes[i] for i in own])
                lefts, pick = [before[i] for i in own], np.array(own)
                offset = starts[owner[pick]]
                out.append((
                    p, np.array(shared, np.int32).tobytes(), _lengths(rest).tobytes(), b"".join(rest), _lengths(lefts).tobytes(), b"".join(lefts),
                    row_ids[owner[pick]].tobytes(), (place[pick] - offset).astype(np.int32).tobytes(), (last[pick] - offset).astype(np.int32).tobytes(),
                ))
        names = [c.split()[0] for c in RUN_COLUMNS.split(", ")]
        return pa.table([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*out) if out else [()] * len(names))], names)

    return runs


def _split(data: bytes, lengths: np.ndarray) -> list[bytes]:
    ends = np.cumsum(lengths).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def repeated_strings(length: int, parts: int):
    """Merge the runs of a partition and return the spans that repeated strings
    cover, packed by the partitions of their rows."""

    def spans(table: pa.Table) -> pa.Table:
        runs, facts, known = [], [], []
        for run in table.to_pylist():
            if not run["shared"]:
                known.append([np.frombuffer(run[c], t) for c, t in (("row_id", np.int64), ("place", np.int32), ("last", np.int32))])
                continue
            shared = np.frombuffer(run["shared"], np.int32).tolist()
            runs.append((shared, front_decode(shared, _split(run["rest"], np.frombuffer(run["rest_length"], np.int32)))))
            facts.append([np.frombuffer(run[c], t) for c, t in (("before_length", np.int32), ("row_id", np.int64), ("place", np.int32), ("last", np.int32))])
        found = [*known, *_merged_spans(runs, facts, b"".join(table["before"].to_pylist()), length)]
        rows, start, stop = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        packed = blocks.pack(rows % parts, row_id=rows, start=start.astype(np.int32), stop=stop.astype(np.int32))
        return pa.Table.from_batches([packed]).rename_columns(["home", "row_id", "start", "stop"])

    return spans


def _merged_spans(runs: list, facts: list, left: bytes, length: int) -> Iterator[tuple]:
    """(row ids, starts, stops) of the spans that repeated strings of merged runs cover."""
    if runs:
        order, shared = merge_runs(runs)
        base = np.cumsum([0, *(len(f[0]) for f in facts)])
        at = np.fromiter((base[r] + i for r, i in order), np.int64, len(order))
        before, row_id, place, last = (np.concatenate(c) for c in zip(*facts))
        left_end = np.cumsum(before)[at]
        before, row_id, place, last = before[at], row_id[at], place[at], last[at]
        for i, far, near in equal_strings(np.array(shared), np.frombuffer(left, np.uint8), left_end, before, last - place, length):
            yield row_id[i], place[i] - far, place[i] - near + length


def equal_strings(shared, left, left_end, before, ahead, length) -> Iterator[tuple[np.ndarray, int | np.ndarray, int]]:
    """Of sorted suffixes, the strings of `length` bytes around their starts that
    occur more than once, as (suffixes, furthest start before them, nearest).

    A string that starts n bytes before its suffix is another's equal if the n
    bytes are equal and the suffixes share the other length - n: a shared prefix
    shorter than that parts two classes of suffixes."""
    hashes = np.zeros(len(shared), np.uint64)
    since = np.full(len(shared), -1)  # where a row of repeated strings began
    least = max(0, -int(ahead.max(initial=0)))
    for n in range(int(before.max(initial=0)) + 2):
        reaches = before >= n
        if n:
            byte = left[np.where(reaches, left_end - n, 0)] if len(left) else np.zeros(len(shared), np.uint8)
            hashes = blocks.mix(hashes * blocks.MULTIPLIER + BYTES[byte])
        again = np.zeros(len(shared), bool)
        if n >= least:
            own = np.flatnonzero(reaches & (-ahead <= n))
            key = blocks.mix(np.cumsum(shared < length - n).astype(np.uint64)[own] * blocks.MULTIPLIER) ^ hashes[own]
            order = np.argsort(key)
            same = key[order][1:] == key[order][:-1]
            again[own[order[1:][same]]] = True
            again[own[order[:-1][same]]] = True
        ended = np.flatnonzero(~again & (since >= 0))
        if len(ended):
            yield ended, n - 1, since[ended]
        since = np.where(again, np.where(since < 0, n, since), -1)


def without():
    """Function that takes the covered spans out of each text."""

    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        spans, out = blocks.by_row(found, start=np.int32, stop=np.int32), []
        for row_id, doc_id, text in zip(*(docs[c].to_pylist() for c in ("row_id", "doc_id", "text"))):
            data, kept, removed, count, end = text.encode(), [], 0, 0, 0
            for start, stop in _united(*spans[row_id]) if row_id in spans else ():
                kept.append(data[end:start])
                removed, count, end = removed + stop - start, count + 1, stop
            left = b"".join([*kept, data[end:]])
            out.append((doc_id, left, len(data), removed, count, hashlib.sha256(left).hexdigest()))
        names = [c.split()[0] for c in RESULT.split(", ")]
        types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * len(types), types)], names)

    return cut


def _united(start: np.ndarray, stop: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans joined, in order."""
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.concatenate(([True], start[1:] > stop[:-1]))
    return list(zip(start[new].tolist(), stop[np.append(np.flatnonzero(new)[1:], len(start)) - 1].tolist()))


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Take out each byte covered by a string of `length` bytes that also starts
    anywhere else, in the same text or another.  Texts are UTF-8 bytes, strings
    never cross texts, and are compared as they stand in the input.

    Returns doc_id, kept (the remaining bytes, which may cut a character), n_bytes,
    n_removed, n_spans (maximal removed spans) and kept_sha256.

    A null text counts as empty.  A repeated row is one more place where its
    strings start.  Texts shorter than `length` stay whole.  Other columns are
    ignored, and an empty table gives no rows."""
    parts = blocks.part_count(docs)
    rows = blocks.identified(docs, parts)
    homes = blocks.gathered(rows, "home", parts)
    seeds = rows.select("row_id", "text").mapInArrow(all_seeds(length, parts), blocks.SEED_COLUMNS)
    found = blocks.repeated_seeds(seeds, parts)
    runs = homes.cogroup(blocks.gathered(found, "home", parts)).applyInArrow(sorted_runs(length, parts), RUN_COLUMNS)
    spans = blocks.gathered(runs, "part", parts).applyInArrow(repeated_strings(length, parts), SPAN_COLUMNS)
    return homes.cogroup(blocks.gathered(spans, "home", parts)).applyInArrow(without(), RESULT)
