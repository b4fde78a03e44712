"""Exchange of numpy columns between Spark tasks.

Repeated-text detection looks at many small facts (a hash and a position per
window).  As single rows they would cost more than the text itself, so a task
packs the facts bound for one partition into one row of binary columns.  Spark
still partitions, shuffles, spills and retries them like any other rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

#: Symbols (words or bytes) that are hashed together; bounds a task's memory.
CHUNK = 1 << 21

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def part_count(df: DataFrame) -> int:
    """Partitions for the exchanges of a job over df: in proportion to its scan,
    so the share of one partition stays the same at every input size."""
    conf = df.sparkSession.conf
    return max(int(conf.get("spark.sql.shuffle.partitions")), 2 * df.rdd.getNumPartitions())


def gathered(rows: DataFrame, column: str, parts: int) -> GroupedData:
    """Rows grouped by a column of numbers below `parts`, with a task for each number, so
    that a task's share does not grow with the input."""
    return rows.repartitionById(parts, F.col(column)).groupBy(column)


def identified(docs: DataFrame, parts: int, *carried: Column) -> DataFrame:
    """doc_id, text (null: empty), a row id that tells apart rows of one doc_id
    with different texts, and the partition where facts about the row meet it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    row = docs.select("doc_id", text.alias("text"), *carried).withColumn("row_id", F.xxhash64("doc_id", "text"))
    return row.withColumn("home", F.expr(f"cast(pmod(row_id, {parts}) as int)"))


def pack(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per partition, each column's values as bytes in their order."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))) if len(part) else np.zeros(0, int)
    arrays = [pa.array(part[starts].astype(np.int32))]
    for values in columns.values():
        data = np.ascontiguousarray(values[order])
        ends = (np.append(starts, len(part)) * data.itemsize).astype(np.int32)
        arrays.append(pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]))
    return pa.RecordBatch.from_arrays(arrays, names=["part", *columns])


def unpack(table: pa.Table, **types) -> list[np.ndarray]:
    """The columns of packed rows, each joined into one array."""
    return [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in types.items()]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * MULTIPLIER
    return h ^ (h >> np.uint64(29))


def halvings(length: int) -> list[int]:
    """Window lengths from 1 up to length, each at most twice the one before."""
    found = [length]
    while found[-1] > 1:
        found.append((found[-1] + 1) // 2)
    return found[::-1]


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` symbols, made by joining two overlapping
    windows of about half the length."""
    have, h = 1, symbols
    for want in halvings(length)[1:]:
        step = want - have
        h = mix(h[:-step] + (h[step:] ^ np.uint64(want)) * MULTIPLIER) if len(h) > step else h[:0]
        have = want
    return h


def lowest(h: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` hashes the place of its smallest, the leftmost of
    equals.  Equal runs choose the same place, wherever they stand."""
    place = np.uint64((1 << 31) - 1)  # Spark's strings are shorter
    v = (h & ~place) | np.arange(len(h), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        v = np.minimum(v[:-step], v[step:]) if len(v) > step else v[:0]
        span += step
    return (v & place).astype(np.int64)


def chunks(rows: Iterator[tuple], size: int = CHUNK) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Rows that end in an array of symbols, gathered to about `size` symbols:
    (the rows, their symbols joined, the rows' starts and the end)."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[-1])
        if total >= size:
            yield _joined(held)
            held, total = [], 0
    if held:
        yield _joined(held)


def _joined(rows: list) -> tuple[list, np.ndarray, np.ndarray]:
    starts = np.concatenate(([0], np.cumsum([len(r[-1]) for r in rows])))
    return rows, np.concatenate([r[-1] for r in rows]), starts


class Anchors:
    """The seeds of a chunk's windows.  A seed is the window's part of `seed`
    symbols with the smallest hash, so equal windows have equal seeds at the same
    place, and neighbours mostly share one."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, window: int, seed: int):
        hashes = window_hashes(symbols, seed)
        chosen = lowest(hashes, window - seed + 1)
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(chosen)]
        #: Starts of windows that lie within one row, with the place of each seed.
        self.windows = np.flatnonzero(np.arange(len(chosen)) + window <= starts[1:][owner])
        self.seeds = chosen[self.windows]
        new = np.concatenate(([True], self.seeds[1:] != self.seeds[:-1])) if len(self.seeds) else np.zeros(0, bool)
        #: The first window of each seed; the places, owners and hashes of the seeds.
        self.first = np.flatnonzero(new)
        self.places = self.seeds[self.first]
        self.owners = owner[self.windows[self.first]]
        self.hashes = hashes[self.places]


SEED_COLUMNS = "part int, key binary, row_id binary, place binary, known binary"
FOUND_COLUMNS = "home int, row_id binary, place binary"


def ask(anchors: Anchors, row_ids: np.ndarray, starts: np.ndarray, parts: int) -> pa.RecordBatch:
    """A chunk's seeds, each sent to the partition of its hash.  Of a seed found
    more than once here, one goes there as witness; the others are known to be
    repeated and go to the partitions of their rows, so that a seed which a third
    of all rows hold burdens no single partition."""
    key, rows = anchors.hashes, row_ids[anchors.owners]
    _, first, inverse, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    known = count[inverse] > 1
    witness = np.zeros(len(key), bool)
    witness[first] = True
    part = np.where(known & ~witness, rows % parts, (key % np.uint64(parts)).astype(np.int64))
    return pack(
        part, key=(key >> np.uint64(32)).astype(np.uint32), row_id=rows,
        place=(anchors.places - starts[anchors.owners]).astype(np.int32), known=known,
    )


def answer(parts: int):
    """Function of one partition's seeds that returns the repeated ones, packed by
    the partitions of their rows."""

    def repeated(table: pa.Table) -> pa.Table:
        key, row_id, place, known = unpack(table, key=np.uint32, row_id=np.int64, place=np.int32, known=np.bool_)
        _, inverse, count = np.unique(key, return_inverse=True, return_counts=True)
        keep = known | (count[inverse] > 1)
        found = pack(row_id[keep] % parts, row_id=row_id[keep], place=place[keep])
        return pa.Table.from_batches([found]).rename_columns(["home", "row_id", "place"])

    return repeated


def repeated_seeds(seeds: DataFrame, parts: int) -> DataFrame:
    """Of packed seeds those that occur at least twice (a shortened hash may add a
    few others), packed by the home partition of their rows."""
    return gathered(seeds, "part", parts).applyInArrow(answer(parts), FOUND_COLUMNS)


def by_row(table: pa.Table, **types) -> dict[int, tuple[np.ndarray, ...]]:
    """Packed facts about rows: row id to the row's values of each column."""
    if not table.num_rows:
        return {}
    rows, *values = unpack(table, row_id=np.int64, **types)
    order = np.argsort(rows, kind="stable")
    rows, values = rows[order], [v[order] for v in values]
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1]))) if len(rows) else []
    ends = np.append(starts[1:], len(rows)) if len(rows) else []
    return {int(rows[a]): tuple(v[a:b] for v in values) for a, b in zip(starts, ends)}
