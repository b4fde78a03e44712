"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by the generalised
pigeonhole principle.  The 64 bits are split into groups of correlated bits, and
each group i gets a threshold t_i, with sum(t_i) = distance - groups + 1.  Two
fingerprints within the distance then differ in at most t_i bits of some group, so
it is enough to look each one up by its group values and their neighbours.  A
dynamic program picks the thresholds, -1 leaving a group out, by the candidates
that the bit counts of the whole corpus let expect."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.components import components
from snapdiff.session import checkpoint_root

BITS = 64
SEED = 42
#: Fingerprints in one bucket up to which all are compared with each other.
#: Larger buckets are linked through common neighbours, which costs each
#: fingerprint about as many rows.
CROWD = BITS


def fingerprint(text: str | None, words: int = 3) -> int:
    """Bits set in over half the XXH64 hashes of the text's word shingles, letters
    A-Z lower-cased.  A shorter text is one shingle; without words it is 0."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, starts = b" ".join(found), np.cumsum([0] + [len(w) + 1 for w in found])
    width = min(words, len(found))
    spans = zip(starts[: len(found) - width + 1].tolist(), (starts[width:] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        counts += np.unpackbits(hashes[part : part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and its fingerprint as a signed long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id bigint, print bigint")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits set, for each two bits; the last row and
    column stand for a bit that is always set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = np.ascontiguousarray(batch["print"].to_numpy(zero_copy_only=False))
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = np.hstack([bits, np.ones((len(bits), 1), np.uint8)]).astype(np.float64)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    cells = prints.select("print").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros((BITS + 1) ** 2)
    for cell, n in cells.collect():
        out[cell] = n
    return out.reshape(BITS + 1, BITS + 1)


def joint(counts: np.ndarray, a: int, b: int) -> np.ndarray:
    """Shares of fingerprints by their values of two bits."""
    n = max(counts[-1, -1], 1)
    both, one, other = counts[a, b] / n, counts[a, -1] / n, counts[b, -1] / n
    return np.array([[1 - one - other + both, other - both], [one - both, both]])


def correlated_groups(counts: np.ndarray, groups: int) -> list[list[int]]:
    """The bits in groups of about equal size, each grown by the bit that is most
    correlated with those it has."""
    n = max(counts[-1, -1], 1)
    share = counts[:BITS, -1] / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(counts[:BITS, :BITS] / n - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, out = list(range(BITS)), []
    for size in (BITS // groups + (i < BITS % groups) for i in range(groups)):
        own = [max(left, key=lambda b: related[b, left].sum())]
        left.remove(own[0])
        while len(own) < size:
            own.append(max(left, key=lambda b: related[b, own].sum()))
            left.remove(own[-1])
        out.append(own)
    return out


def differing(counts: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """Chance that two fingerprints differ in 0, 1, ... `most` bits of a group, each
    bit depending on the one before."""
    chance = np.zeros((2, most + 2))  # by whether the last bit differs, and how many do
    first = joint(counts, group[0], group[0]).diagonal()
    chance[0, 0], chance[1, 1] = (first**2).sum(), 2 * first[0] * first[1]
    for a, b in zip(group, group[1:]):
        p = joint(counts, a, b)
        step = np.array([
            [(p**2).sum(), 2 * (p[:, 0] * p[:, 1]).sum()],
            [2 * (p[0] * p[1]).sum(), 2 * (p[0, 0] * p[1, 1] + p[0, 1] * p[1, 0])],
        ])
        step /= np.maximum(step.sum(axis=1, keepdims=True), 1e-300)
        stay, move = step.T @ chance
        chance = np.array([stay, np.concatenate(([0], move[:-1]))])
    return chance.sum(axis=0)[: most + 1]


def thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one a group and at least -1, that sum to `total`;
    costs[i][t + 1] is the cost of threshold t in group i."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for so_far, (spent, chosen) in best.items():
            for t, c in enumerate(cost, -1):
                if so_far + t not in step or spent + c < step[so_far + t][0]:
                    step[so_far + t] = (spent + c, [*chosen, t])
        best = step
    return best[total]


def plan(counts: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each group to look up, for the number of groups that
    costs least: a row for each value looked up and one for each candidate pair."""
    n, plans = counts[-1, -1], []
    for groups in range(1, 2 * distance + 3):
        split = correlated_groups(counts, groups)
        costs = []
        for group in split:
            chance = np.cumsum(differing(counts, group, distance))
            probes = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
            costs.append([0.0, *(n * probes + n * n / 2 * chance)])
        cost, chosen = thresholds(costs, distance - groups + 1)
        plans.append((cost, [(sum(1 << b for b in g), t) for g, t in zip(split, chosen) if t >= 0]))
    return min(plans)[1]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def flips(mask: int, most: int, least: int = 0) -> list[int]:
    """Values with `least` to `most` bits, all of them in the mask."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [signed(sum(c)) for n in range(least, most + 1) for c in combinations(bits, n)]


def _array(values: list[int]):
    return F.lit(np.array(values, np.int64))


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most `distance` bits apart that
    join exactly those that all such pairs would join."""
    lookups = None
    for i, (mask, t) in enumerate(plan(bit_counts(prints), distance)):
        probe = F.explode(_array(flips(mask, t))) if t else F.lit(0).cast("long")
        one = prints.select(F.lit(i).alias("group"), "print", probe.alias("flip"))
        one = one.select("group", F.col("print").bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.col("flip")).alias("value"), "print", (F.col("flip") == 0).alias("own"))
        lookups = one if lookups is None else lookups.union(one)
    sizes = lookups.groupBy("group", "value").agg(F.count("*").alias("size")).where("size > 1")
    held = lookups.join(sizes, ["group", "value"]).checkpoint()
    few, many = held.where(F.col("size") <= CROWD), held.where(F.col("size") > CROWD)
    a, b = few.where("own").alias("a"), few.alias("b")
    close = F.expr(f"a.print < b.print and bit_count(a.print ^ b.print) <= {distance}")
    pairs = a.join(b, [F.col("a.group") == F.col("b.group"), F.col("a.value") == F.col("b.value"), close])
    pairs = pairs.select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))
    return pairs.union(crowd_links(many.select("print").distinct(), distance)).distinct()


def crowd_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links of fingerprints that have many neighbours, without comparing them pair
    by pair.  Two are within the distance if and only if some value is at most half
    the distance from one and the rest from the other, so each value's fingerprints
    are linked to the least of the nearer ones.  A value has a bounded number."""
    half = distance // 2
    near = prints.select("print", F.explode(_array(flips((1 << BITS) - 1, half))).alias("flip"), F.lit(True).alias("near"))
    if distance % 2:
        near = near.union(prints.select("print", F.explode(_array(flips((1 << BITS) - 1, half + 1, half + 1))), F.lit(False)))
    around = near.groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("value")).agg(
        F.collect_list("print").alias("all"), F.min(F.when(F.col("near"), F.col("print"))).alias("a")
    )
    return around.where(F.col("a").isNotNull() & (F.size("all") > 1)).select("a", F.explode("all").alias("b")).where("a != b")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most `distance` bits,
    directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached.

    Texts that are null or have no words have fingerprint zero, and are linked like
    any other.  A repeated doc_id gives a row each time.  A null doc_id keeps its
    row and never names a component unless it stands alone.  Other columns are
    ignored, and an empty table gives no rows."""
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, words).checkpoint()
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = components(near_links(prints.select("print"), distance))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(first, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
