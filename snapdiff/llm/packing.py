"""Packing of documents into training sequences of a fixed length.

How full the sequences get depends only on how many pieces there are of each
length, a table of at most as many rows as a sequence has tokens.  Bin completion
works on that table: around the longest piece left it tries the fillings that no
other filling beats, for as many sequences at once as the counts allow.  Best-fit
decreasing gives the first solution; branches that waste more than a better one
could are cut.  Spark then deals the pieces out to the planned places by their rank
among those of their length, so no task ever holds more than its share."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.llm.tokens import encode, word_ids
from snapdiff.session import checkpoint_root

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Pieces of one length that are ranked together.
LANE = 50_000
#: Sets of equal sequences that the search may try before it settles for the best so far.
NODES = 5_000
#: Sets of pieces that are looked at around one longest piece.
STEPS = 300
#: Fillings of one longest piece that are tried.
WIDTH = 4

#: Documents whose pieces a task hands on together.
ROWS = 500

Plan = list[tuple[tuple[int, ...], int]]  # lengths in a sequence, number of such sequences


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing, with equal sequences kept as one entry."""
    rooms: list[Plan] = [[] for _ in range(capacity + 1)]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = next((r for r in range(length, capacity) if rooms[r]), None)
            if room is None:
                each = capacity // length
                filled = (left // each, (length,) * each) if left >= each else (1, (length,) * left)
                rooms[capacity - length * len(filled[1])].append((filled[1], filled[0]))
                left -= filled[0] * len(filled[1])
                continue
            held, times = rooms[room].pop()
            used = min(times, left)
            if times > used:
                rooms[room].append((held, times - used))
            rooms[room - length].append(((*held, length), used))
            left -= used
    return [entry for room in rooms for entry in room]


def fillings(counts: dict[int, int], room: int, waste: int, steps: int = STEPS) -> Iterator[tuple[int, tuple[int, ...]]]:
    """(waste, lengths) that fill `room` up to at most `waste`, the fullest first.

    A filling is left out when another is at least as good: one piece in the place of
    several with the same total, or one more piece that still fits."""
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)

    def sums(target: int, largest: int, chosen: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        nonlocal steps
        steps -= 1
        if not target:
            yield chosen
        elif counts.get(target, 0) > chosen.count(target):
            if target <= largest:
                yield (*chosen, target)
        else:
            for size in sizes:
                if steps < 0:
                    return
                if size <= min(largest, target - sizes[-1]) and counts[size] > chosen.count(size):
                    yield from sums(target - size, size, (*chosen, size))

    for left in range(min(waste, room) + 1):
        for chosen in sums(room - left, room, ()):
            if not any(s <= left and counts[s] > chosen.count(s) for s in sizes):
                yield left, chosen
        if steps < 0:
            break
    else:
        return
    chosen = ()  # the search took too long: the longest that fits, again and again
    for size in sizes:
        more = min(counts[size], room // size)
        chosen, room = chosen + (size,) * more, room - size * more
    if room <= waste:
        yield room, chosen


def fewest_possible(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can beat.  Pieces longer than
    capacity - k share a sequence with none of at least k; those over half the
    capacity not with each other; the rest fills what room these leave."""
    number = np.array([counts.get(s, 0) for s in range(capacity + 1)])
    pieces, tokens = np.cumsum(number), np.cumsum(number * np.arange(capacity + 1))
    half, best = capacity // 2, 0
    for k in range(half + 1):
        alone = pieces[-1] - pieces[capacity - k]
        large = pieces[capacity - k] - pieces[half]
        room = large * capacity - (tokens[capacity - k] - tokens[half])
        small = tokens[half] - (tokens[k - 1] if k else 0)
        best = max(best, int(alone + large + max(0, -((room - small) // capacity))))
    return best


def complete(counts: dict[int, int], capacity: int, nodes: int = NODES) -> Plan:
    """Sequences for `counts` pieces of each length, by bin completion."""
    total = sum(s * n for s, n in counts.items())
    least = fewest_possible(counts, capacity)
    best = best_fit(counts, capacity)
    size = sum(times for _, times in best)  # of the best so far
    left = {s: n for s, n in counts.items() if n}
    path: list[tuple[Iterator, int, tuple[int, ...], int]] = []
    spare = (size - 1) * capacity - total  # what a better solution may waste

    def branch() -> Iterator[tuple[int, tuple[int, ...]]]:
        longest = max(left)
        left[longest] -= 1
        options = list(islice(fillings(left, capacity - longest, spare), WIDTH))
        left[longest] += 1
        return iter([(waste, (longest, *filling)) for waste, filling in options])

    options = branch() if left and size > least else None
    while options and size > least and nodes:
        nodes -= 1
        waste, held = next(options, (0, ()))
        if held and waste <= spare:
            need = {s: held.count(s) for s in held}
            times = min(min(left[s] // n for s, n in need.items()), spare // waste if waste else capacity * total)
            for s, n in need.items():
                left[s] -= n * times
                if not left[s]:
                    del left[s]
            spare -= waste * times
            path.append((options, waste, held, times))
            if left:
                options = branch()
                continue
            best = [(held, times) for _, _, held, times in path]
            better = sum(times for _, times in best)
            spare -= (size - better) * capacity
            size = better
        if not path:
            break
        options, waste, held, times = path.pop()
        spare += waste * times
        for s in held:
            left[s] = left.get(s, 0) + times
    return best


def pieces(docs: DataFrame, path: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """The tokens of each document, cut where they are longer than a sequence; the
    first piece takes what is left over."""
    columns = PIECES + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):  # ids take more room than their text
                part, out = batch.slice(first, ROWS), []
                texts = (t.as_py() or "" for t in part["text"])
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(texts, path, end_id)):
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    for i, (a, b) in enumerate(zip([0, *ends], ends)):
                        data = ids[a:b].tobytes()
                        out.append((doc_id, i, a, b - a, zlib.crc32(data), data)[: len(names)])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
        word_ids(path).forget()

    names = [c.split()[0] for c in columns.split(", ")]
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)


def placed(items: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to items that have a `length` of 1 to `capacity`.
    Items are read more than once and must not change between reads."""
    spark = items.sparkSession
    counts = {r["length"]: r["n"] for r in items.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, sequence, taken = [], 0, dict.fromkeys(counts, 0)
    for held, times in complete(counts, capacity):
        offset = 0
        for length in held:
            slots.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    # At most a few thousand rows: each set of equal sequences uses up a length.
    plan = spark.createDataFrame(slots, "slot_length bigint, first bigint, stop bigint, shift bigint, offset bigint")
    lanes = max(1, sum(counts.values()) // LANE)
    laned = items.withColumn("lane", F.expr(f"pmod(xxhash64(doc_id, piece), {lanes})"))
    before = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    begins = laned.groupBy("length", "lane").agg(F.count("*").alias("n")).withColumn("begin", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy("length", "lane").orderBy("doc_id", "piece"))
    ranked = laned.withColumn("rank", within - 1).join(begins, ["length", "lane"]).withColumn("rank", F.col("rank") + F.col("begin"))
    here = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop"))
    return ranked.join(F.broadcast(plan), here).select(*items.columns, (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack the tokens of all documents, each with end_id behind it, into as few
    sequences of at most `capacity` tokens as the search finds.

    Returns a row per piece: doc_id, piece (from 0), start (its document's tokens
    before it), length, ids_crc32 (of its ids as little-endian 32-bit integers),
    sequence_id and offset (its place there; pieces leave no gaps); and with_ids=True its
    ids, which `joined_sequences` puts together.

    A null or empty text is one token long.  Repeated rows are packed each time.
    Other columns are ignored, and an empty table gives no rows."""
    checkpoint_root(docs.sparkSession)
    return placed(pieces(docs, tokenizer_file, capacity, end_id, with_ids).checkpoint(), capacity)


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of documents packed with their ids: sequence_id, doc_ids of
    its pieces in order, and ids (little-endian 32-bit integers).  A sequence has at most
    as many pieces as tokens.  An empty table gives no rows."""
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("held.ids", F.lit(b""), lambda whole, ids: F.concat(whole, ids))
    return packed.groupBy("sequence_id").agg(held.alias("held")).select("sequence_id", F.col("held.doc_id").alias("doc_ids"), joined.alias("ids"))
