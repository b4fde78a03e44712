"""Compression of vectors to one small number per part, by codebooks learned from all
rows.

Everything is counted in whole numbers, so the result does not depend on how Spark
divides the rows.  The products of vectors with codebook entries come from float64
matrix multiplication: whole numbers are split into limbs so short that every sum of
limb products stays below 2**53, where float64 is exact, and the products are put
together again as 64-bit integers.  Tasks keep only sums by entry; the driver holds
the codebooks, which have a fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.tables import written
from snapdiff.session import broadcast_if_small

#: Vectors whose distances to a codebook are held at a time.
ROWS = 4096


@dataclass(frozen=True)
class Codes:
    """Coded rows, and the codebooks: an array by part, entry and place in the part."""

    rows: DataFrame
    codebooks: np.ndarray


def limbs(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Numbers of `width` bits, lowest first, that make up the values; the last ones
    carry the signs."""
    found = []
    while int(np.abs(values).max(initial=0)) >> width:
        found.append((values & ((1 << width) - 1)).astype(np.float64))
        values = values >> width
    return [*found, values.astype(np.float64)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T of 64-bit integers, exact where the result fits 64 bits."""
    width = (52 - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, width)):
        for j, y in enumerate(limbs(b, width)):
            out += (x @ y.T).astype(np.int64) << width * (i + j)
    return out


def nearest(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row its nearest entry, the first of equals, and the squared distance."""
    entry, error = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    for start in range(0, len(values), ROWS):
        rows = values[start : start + ROWS]
        apart = (book * book).sum(1) - 2 * products(rows, book)
        best = apart.argmin(1)
        entry[start : start + ROWS] = best
        error[start : start + ROWS] = apart[np.arange(len(rows)), best] + (rows * rows).sum(1)
    return entry, error


def whole_numbers(vectors: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors count, and floor(scale * x) of their components."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False)
    values = np.zeros((len(vectors), dims))
    values[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)  # null: NaN
    kept = vectors.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(values).all(1)
    values = np.floor(scale * values[kept])
    limit = 2**30 / dims**0.5
    if np.abs(values).max(initial=0) >= limit:
        raise ValueError(f"a component reaches {limit / scale:.0f}, so squared distances may not fit 64 bits")
    return kept, values.astype(np.int64)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, keep: tuple[str, ...] = ()) -> Codes:
    """Code each vector by the nearest codebook entry of each of its equal parts.

    Components become floor(scale * x).  A part's codebook starts as that part of the
    rows with the smallest vec_ids.  In each round every part goes to its nearest entry
    (the first of equals), and entries move to the rounded-down mean of their parts;
    unused ones stay.

    The rows hold vec_id, the columns named in `keep`, codes (array<int>) and error, the
    squared distance summed over the parts.  Vectors that are null or hold null or
    non-finite components are left out.  Shorter vectors count as filled up with zeros,
    to a length that the parts divide.  Repeated rows are coded alike; among equal
    vec_ids the smaller vector starts a codebook, and null ones come last.  A component
    too large for exact distances in 64 bits (beyond 100,000 at 64 dimensions) raises an
    error.  Other columns are ignored, and an empty table gives no rows and empty
    codebooks."""
    source = vectors.select("vec_id", "embedding", *keep)
    longest = source.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-max(longest, 1) // parts)
    dims = width * parts

    def mapped(make: Callable[[Iterator], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def counted():
                for batch in batches:
                    kept, values = whole_numbers(batch["embedding"], dims, scale)
                    yield batch.filter(pa.array(kept)), values.reshape(-1, parts, width)

            yield from make(counted())

        return source.mapInArrow(run, schema)

    def plain(batches):
        for batch, values in batches:
            yield pa.RecordBatch.from_arrays([batch["vec_id"].cast(pa.int64()), pa.array(values.reshape(-1, dims).tolist(), pa.list_(pa.int64()))], ["vec_id", "vector"])

    first = mapped(plain, "vec_id bigint, vector array<bigint>").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    for _ in range(rounds if first else 0):
        sums = mapped(totals(books), "part int, entry int, n bigint, sums array<bigint>")
        columns = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
        books = books.copy()
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *columns).collect():
            books[part, entry] = np.array(total) // n

    def coded(batches):
        for batch, values in batches:
            found = [nearest(values[:, p], book) for p, book in enumerate(books)] if len(values) else []
            codes = np.stack([entry for entry, _ in found], 1) if found else np.zeros((0, parts), np.int64)
            error = sum((e for _, e in found), np.zeros(len(values), np.int64))
            codes = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * parts, codes.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", *keep)), codes, pa.array(error)], ["vec_id", *keep, "codes", "error"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.drop("embedding").schema)
    return Codes(mapped(coded, f"{kept}, codes array<int>, error bigint"), books)


def totals(books: np.ndarray) -> Callable[[Iterator], Iterator[pa.RecordBatch]]:
    """Function of a task's vectors that counts and sums them by their nearest entries."""

    def run(batches):
        count, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for _, values in batches:
            for p, book in enumerate(books):
                entry, _ = nearest(values[:, p], book)
                order = np.argsort(entry, kind="stable")
                used, starts = np.unique(entry[order], return_index=True)
                if len(used):
                    sums[p, used] += np.add.reduceat(values[order, p], starts)
                    count[p] += np.bincount(entry, minlength=len(book))
        part, entry = np.nonzero(count)
        columns = [part.astype(np.int32), entry.astype(np.int32), count[part, entry]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    return run


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """Coded rows with group_error, the error of all rows that are equal in a column,
    nulls together: it tells which groups the codebooks fit badly.  The rows are written
    first, so that they are coded once."""
    rows = written(coded, "codes")
    sums = rows.groupBy(F.col(group).alias("of_group")).agg(F.sum("error").alias("group_error"))
    return rows.join(broadcast_if_small(sums), F.col(group).eqNullSafe(F.col("of_group")), "left").drop("of_group")
