"""Exact top-k search by inner product over a bit-sliced index.

Components are quantised to integers.  For a block of rows, slice j of a component
is a bitmap with bit j of each row's value.  A query's scores for the whole block
come from adding these slices, weighted by the query's bits, with bitmap arithmetic:
three bitmaps of one weight become a sum and a carry.  The result is sliced too, so
the best rows are picked from the most significant slice downward.  What ties at the
border is settled by row id."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block of the index, components in a block, and the fewest queries for which a
#: block is copied to one more task, where there are more tasks than blocks.
BLOCK, COMPONENTS, QUERIES = 1 << 16, 1 << 22, 256
INDEX = "block bigint, ids binary, slices binary, least binary, bits int, dims int"
FOUND = "query_id bigint, vec_id bigint, score bigint"


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Rows of integers, shorter ones filled up with zeros."""
    values = lists.combine_chunks()
    lengths = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(lengths), max(1, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
    return out


def sliced(table: pa.Table) -> pa.Table:
    """The index of one block: its row ids in order, and for each component the least
    value and the slices of what exceeds it."""
    table = table.sort_by("vec_id")
    values = matrix(table["vector"])
    least = values.min(axis=0)
    above = (values - least).T
    bits = max(1, int(above.max()).bit_length())
    slices = np.zeros((len(above), bits, -(-above.shape[1] // 64) * 8), np.uint8)
    for j in range(bits):
        plane = np.packbits((above >> j & 1).astype(np.uint8), axis=1, bitorder="little")
        slices[:, j, : plane.shape[1]] = plane
    row = (table["block"][0].as_py(), table["vec_id"].to_numpy().tobytes(), slices.tobytes(), least.tobytes(), bits, len(least))
    return pa.table([[v] for v in row], schema=pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("slices", pa.binary()), ("least", pa.binary()), ("bits", pa.int32()), ("dims", pa.int32())]))


def total(maps: dict[int, list[np.ndarray]]) -> list[np.ndarray | None]:
    """Slices of the sum of bitmaps, given by the power of two each stands for."""
    out, weight = [], 0
    while maps:
        held = maps.pop(weight, [])
        while len(held) > 1:
            a, b = held.pop(), held.pop()
            either = a ^ b
            carry = a & b
            if held:
                c = held.pop()
                carry |= either & c
                either ^= c
            held.insert(0, either)
            maps.setdefault(weight + 1, []).append(carry)
        out.append(held[0] if held else None)
        weight += 1
    return out


def best(slices: list[np.ndarray | None], rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the k rows with the highest sums, the first of equals; `rows` is the
    bitmap of those that count."""
    chosen, open_rows = np.zeros_like(rows), rows
    for plane in reversed(slices):
        if plane is None:
            continue
        high = open_rows & plane
        n = int(np.bitwise_count(chosen | high).sum())
        if n > k:
            open_rows = high
        else:
            chosen, open_rows = chosen | high, open_rows & ~plane
            if n == k:
                return _places(chosen)
    sure = _places(chosen)
    return np.concatenate([sure, _places(open_rows)[: k - len(sure)]])


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def search_block(ids: np.ndarray, slices: np.ndarray, least: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row ids and scores of a block's best rows for one query, leaving out its own."""
    dims, bits = min(len(query), len(least)), slices.shape[1]
    maps: dict[int, list[np.ndarray]] = defaultdict(list)
    base = 0
    for planes, low, weight in zip(slices[:dims], least[:dims].tolist(), query[:dims].tolist()):
        base += weight * low
        if weight < 0:  # count down from the highest value instead
            planes, base, weight = ~planes, base + weight * ((1 << bits) - 1), -weight
        for shift in range(weight.bit_length()):
            if weight >> shift & 1:
                for j, plane in enumerate(planes):
                    maps[j + shift].append(plane)
    sums = total(dict(maps))
    inside = np.zeros(slices.shape[2] * 64, np.uint8)
    inside[: len(ids)] = ids != query_id
    places = best(sums, np.packbits(inside, bitorder="little").view(np.uint64), k)
    scores = np.full(len(places), base, np.int64)
    for j, plane in enumerate(sums):
        if plane is not None:
            scores += (plane[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << j
    return ids[places], scores


def searched(k: int):
    """Function that finds each query's best rows of a block.  A task's rows come in order
    of their meeting, each block right before the queries that meet it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = None, ()
        for batch in batches:
            out = [[np.zeros(0, np.int64)] * 3]
            for i, (meeting, query_id) in enumerate(zip(batch["meeting"].to_pylist(), batch["query_id"].to_pylist())):
                if query_id is None:
                    ids, slices, least = (np.frombuffer(batch[c][i].as_py(), t) for c, t in (("ids", np.int64), ("slices", np.uint64), ("least", np.int64)))
                    held, block = meeting, (ids, slices.reshape(batch["dims"][i].as_py(), batch["bits"][i].as_py(), -1), least)
                elif meeting == held:  # else no row fell into that block
                    query = batch["vector"][i].values.to_numpy()
                    found, scores = search_block(*block, query_id, query, k)
                    out.append((np.full(len(found), query_id), found, scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return search


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of each component, without rows that are null or hold
    a null or a component that is not finite.  Of rows with one vec_id the least stays."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as bigint))")
    rows = vectors.select("vec_id", "embedding").where("vec_id is not null").where(finite)
    return rows.select(F.col("vec_id").cast("long"), whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k(vectors: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """For each row whose vec_id is divisible by `every`, the k other rows with the
    highest inner product of components quantised to floor(scale * x).

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id,
    and a small table gives all its rows.

    Vectors that are null or hold null or non-finite components take no part.  Of
    repeated vec_ids one row counts.  A shorter vector counts as filled up with
    zeros.  Components must stay below 2**20 in size for sums to fit 64 bits.  Other
    columns are ignored, and an empty table gives no rows."""
    rows = quantised(vectors, scale)
    n = vectors.count()  # from file metadata where there is any
    longest = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)
    blocks = n // max(1, min(BLOCK, COMPONENTS // longest)) + 1
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = max(1, min(tasks // blocks, n // (every * QUERIES) + 1))
    index = rows.withColumn("block", F.expr(f"pmod(xxhash64(vec_id), {blocks})")).groupBy("block").applyInArrow(sliced, INDEX)
    # The stated queries against all rows: each query goes to every block, and a block
    # moves once, or to a few tasks where there are more of these than blocks.
    index = index.withColumn("meeting", F.explode(F.expr(f"transform(sequence(0, {copies - 1}), c -> block * {copies} + c)")))
    queries = rows.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("query_id"), "vector",
        F.explode(F.expr(f"transform(sequence(0, {blocks - 1}), b -> b * {copies} + pmod(xxhash64(vec_id), {copies}))")).alias("meeting"),
    )
    met = index.drop("block").unionByName(queries, allowMissingColumns=True)
    met = met.repartitionById(min(blocks * copies, 10_000), F.col("meeting").cast("int")).sortWithinPartitions("meeting", F.asc_nulls_first("query_id"))
    found = met.mapInArrow(searched(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
