"""Pairing of old and new snapshot files by filename resemblance.

Resemblance of two names is the sum over byte values of the smaller count in
each name, which equals the total length of the common blocks found by
repeatedly masking the longest shared block.

One-to-one pairing is the greedy matching by descending score (ties: smaller
old, then smaller new).  A group of files that a count proves small is scored and
matched by one task.  Larger groups are matched from the highest score downward:
names that share at least so many bytes also share one of their rarest ones, so a
join on those finds them without scoring all pairs, and files that found their
partner drop out before the score falls.  Names with equal byte counts score alike,
so they form a class that is scored once, and a folder of equal names takes one
round, not one for each file.  Both ways give the same pairs."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from snapdiff.session import checkpoint_root


def byte_counts(files: DataFrame, group: Sequence[str], ident: str, name: str) -> DataFrame:
    """(group, ident, byte, m): how often each byte value occurs in the UTF-8
    encoding of name."""
    b = F.col("_b")
    n = F.octet_length(b)
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return (
        files.select(*group, ident, F.encode(F.col(name), "UTF-8").alias("_b"))
        .select(*group, ident, F.explode(F.transform(positions, lambda i: F.substring(b, i, 1))).alias("byte"))
        .groupBy(*group, ident, "byte")
        .agg(F.count(F.lit(1)).alias("m"))
    )


def byte_class(name: Column) -> Column:
    """The bytes of a name in ascending order, as hex: equal for names that score alike."""
    return F.array_join(F.array_sort(F.regexp_extract_all(F.hex(F.encode(name, "UTF-8")), F.lit(".."), 0)), "")


def resemblance_scores(
    old: DataFrame, new: DataFrame, group: Sequence[str], ident: str = "relative", name: str = "filename"
) -> DataFrame:
    """(group, old_<ident>, new_<ident>, score) for every pair with score > 0."""
    o = byte_counts(old, group, ident, name).withColumnRenamed(ident, f"old_{ident}").withColumnRenamed("m", "m_old")
    n = byte_counts(new, group, ident, name).withColumnRenamed(ident, f"new_{ident}").withColumnRenamed("m", "m_new")
    return (
        o.join(n, [*group, "byte"])
        .groupBy(*group, f"old_{ident}", f"new_{ident}")
        .agg(F.sum(F.least("m_old", "m_new")).cast("bigint").alias("score"))
    )


def files_without_resemblance(files: DataFrame, group: Sequence[str], ident: str, name: str, side: str = "side") -> DataFrame:
    """Files whose name shares no byte with any name on the other side of their
    group (every file when the other side is empty)."""
    bags = byte_counts(files, [*group, side], ident, name)
    other = bags.select(*group, F.when(F.col(side) == "old", "new").otherwise("old").alias(side), "byte").distinct()
    touching = bags.join(other, [*group, side, "byte"], "left_semi").select(*group, side, ident).distinct()
    return files.join(touching, [*group, side, ident], "left_anti")


def match_classes(members: DataFrame, edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Greedy one-to-one matching of items that score alike by class.

    members: group, side ('old' or 'new'), class, item.  edges: group, old_class,
    new_class, score.  Returns group, old_item, new_item, score and step, the
    acceptance order within the group (from 1).  The pairs found so far are
    checkpointed once a round, so a lost executor recomputes at most one round."""
    checkpoint_root(members.sparkSession)
    group = list(group)
    members, edges = members.checkpoint(), edges.checkpoint()
    sizes = members.groupBy(*group).agg(F.least(F.count_if(F.col("side") == "old"), F.count_if(F.col("side") == "new")).alias("n"))
    most = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pairs, found = None, 0

    def named(df: DataFrame, side: str, **columns: str) -> DataFrame:
        return df.where(F.col("side") == side).drop("side").withColumnsRenamed({c: f"{side}_{n}" for c, n in columns.items()})

    while True:
        left = members
        if pairs is not None:
            taken = [pairs.select(*group, F.lit(s).alias("side"), F.col(f"{s}_item").alias("item")) for s in ("old", "new")]
            left = members.join(taken[0].unionByName(taken[1]), [*group, "side", "item"], "left_anti")
        heads = left.groupBy(*group, "side", "class").agg(F.min("item").alias("head"))
        open_edges = edges
        for side in ("old", "new"):
            open_edges = open_edges.join(named(heads, side, **{"class": "class", "head": "head"}), [*group, f"{side}_class"])
        best = open_edges
        for side, other in (("old", "new"), ("new", "old")):
            choice = Window.partitionBy(*group, f"{side}_class").orderBy(F.desc("score"), f"{other}_head")
            rival = F.when(F.lead("score").over(choice) == F.col("score"), F.lead(f"{other}_head").over(choice))
            best = best.withColumns({f"{side}_choice": F.row_number().over(choice), f"{other}_rival": rival})
        best = best.where("old_choice = 1 AND new_choice = 1").select(*group, "old_class", "new_class", "score", "old_rival", "new_rival")
        # Files of both classes in order, up to the rival; those at the same place pair up.
        sides = [F.struct(F.lit(s).alias("side"), F.col(f"{s}_class").alias("class"), F.col(f"{s}_rival").alias("rival")) for s in ("old", "new")]
        turn = best.select(*group, "old_class", "score", F.inline(F.array(*sides)))
        place = F.row_number().over(Window.partitionBy(*group, "side", "class").orderBy("item"))
        placed = left.join(turn, [*group, "side", "class"]).where("rival IS NULL OR item < rival").withColumn("place", place)
        ends = [F.max(F.when(F.col("side") == s, F.col("item"))).alias(f"{s}_item") for s in ("old", "new")]
        new_pairs = placed.groupBy(*group, "old_class", "place", "score").agg(*ends).where("old_item IS NOT NULL AND new_item IS NOT NULL")
        new_pairs = new_pairs.select(*group, "old_item", "new_item", "score")
        pairs = (new_pairs if pairs is None else pairs.unionByName(new_pairs)).checkpoint()
        total = pairs.count()
        if total in (found, most):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), "old_item", "new_item")
            return pairs.withColumn("step", F.row_number().over(order))
        found = total


def greedy_pairs(candidates: DataFrame, group: Sequence[str], left: str, right: str, score: str = "score") -> DataFrame:
    """Greedy one-to-one matching of given candidate pairs, by descending score and
    then ascending left and right: group, left, right, score and step."""
    items = [candidates.select(*group, F.lit(side).alias("side"), F.col(c).alias("class")).distinct() for side, c in (("old", left), ("new", right))]
    members = items[0].unionByName(items[1]).withColumn("item", F.col("class"))
    edges = candidates.select(*group, F.col(left).alias("old_class"), F.col(right).alias("new_class"), F.col(score).alias("score"))
    found = match_classes(members, edges, group)
    return found.withColumnsRenamed({"old_item": left, "new_item": right, "score": score})


def common_blocks(a: bytes, b: bytes) -> list[bytes]:
    """Blocks shared by two byte strings: repeatedly the longest block present
    unmasked in both (ties: smallest start in a, then in b), masked in both
    afterwards; returned in order of their start in a."""
    ma = [False] * len(a)
    mb = [False] * len(b)
    blocks: list[tuple[int, bytes]] = []
    while True:
        best_len, best_i, best_j = 0, 0, 0
        prev = [0] * (len(b) + 1)
        for i in range(len(a)):
            cur = [0] * (len(b) + 1)
            if not ma[i]:
                ai = a[i]
                for j in range(len(b)):
                    if not mb[j] and b[j] == ai:
                        length = prev[j] + 1
                        cur[j + 1] = length
                        si, sj = i - length + 1, j - length + 1
                        if length > best_len or (length == best_len and (si, sj) < (best_i, best_j)):
                            best_len, best_i, best_j = length, si, sj
            prev = cur
        if best_len == 0:
            break
        for k in range(best_len):
            ma[best_i + k] = True
            mb[best_j + k] = True
        blocks.append((best_i, a[best_i : best_i + best_len]))
    return [blk for _, blk in sorted(blocks)]


@pandas_udf(T.ArrayType(T.StringType()))
def _chunks(old: pd.Series, new: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(old, new):
        if a is None or b is None:
            out.append(None)
        else:
            blocks = common_blocks(a.encode("utf-8"), b.encode("utf-8"))
            out.append([blk.decode("utf-8", errors="replace") for blk in blocks])
    return pd.Series(out)


def common_chunks(old_name: Column, new_name: Column) -> Column:
    """Shared blocks of two names in order of their start in the old name,
    each decoded as UTF-8 with invalid sequences replaced.  Meant for accepted
    pairs only: it is a per-row Python helper."""
    return _chunks(old_name, new_name)


def run_name(schedule_id: Column, chunks: Column) -> Column:
    """'scheduled_<id>_<chunks joined>' with every character other than an ASCII
    letter or digit replaced by '_', cut to 100 characters."""
    body = F.regexp_replace(F.array_join(chunks, ""), "[^0-9A-Za-z]", "_")
    return F.substring(F.concat(F.lit("scheduled_"), schedule_id.cast("string"), F.lit("_"), body), 1, 100)


#: Old times new files of a group that one task scores and matches.
PAIRS_IN_TASK = 1 << 24
#: Scored pairs of classes that one task matches.
EDGES_IN_TASK = 1 << 21


def greedy_in_task(scores: np.ndarray, at_least: int) -> Iterator[tuple[int, int]]:
    """Places of the pairs that greedy matching accepts, in its order."""
    order = np.argsort(-scores, axis=None, kind="stable")
    free = [np.ones(n, bool) for n in scores.shape]
    left = min(scores.shape)
    for start in range(0, order.size, 1 << 16):
        places = np.unravel_index(order[start : start + (1 << 16)], scores.shape)
        still = free[0][places[0]] & free[1][places[1]]
        for old, new in zip(places[0][still], places[1][still]):
            if not left or scores[old, new] < at_least:
                return
            if free[0][old] and free[1][new]:
                free[0][old] = free[1][new] = False
                left -= 1
                yield old, new


def scored_in_task(table: pa.Table) -> tuple[list[str], list[str], np.ndarray]:
    """Old and new items of one group in the order of their bytes, and the scores of
    their names; pairs that may not be formed score 0.  Rows hold side, item and name; of
    side 'barred', an old and a new item."""
    rows: dict[str, list[tuple[str, str]]] = {"old": [], "new": [], "barred": []}
    for side, item, name in zip(*(table[c].to_pylist() for c in ("side", "item", "name"))):
        rows[side].append((item, name))
    sides = [sorted(rows[s], key=lambda r: r[0].encode()) for s in ("old", "new")]
    counts = [np.array([np.bincount(np.frombuffer(name.encode(), np.uint8), minlength=256) for _, name in side], np.int32).reshape(-1, 256) for side in sides]
    scores = np.array([np.minimum(one, counts[1]).sum(1) for one in counts[0]], np.int32).reshape(len(sides[0]), len(sides[1]))
    places = [{item: i for i, (item, _) in enumerate(side)} for side in sides]
    for old, new in rows["barred"]:
        if old in places[0] and new in places[1]:
            scores[places[0][old], places[1][new]] = 0
    return *([item for item, _ in side] for side in sides), scores


def by_group(rows: DataFrame, group: Sequence[str], choose) -> DataFrame:
    """One task per group: group, old_item, new_item, score and step of the pairs that
    `choose` takes from its scores."""
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*group).schema]

    def found(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        old, new, scores = scored_in_task(table)
        pairs = list(choose(scores))
        columns = [pa.array([k.as_py()] * len(pairs), k.type) for k in key]
        columns += [pa.array([old[a] for a, _ in pairs], pa.string()), pa.array([new[b] for _, b in pairs], pa.string())]
        columns += [pa.array([int(scores[p]) for p in pairs], pa.int64()), pa.array(range(1, len(pairs) + 1), pa.int32())]
        return pa.Table.from_arrays(columns, [*group, "old_item", "new_item", "score", "step"])

    schema = ", ".join([*types, "old_item string, new_item string, score bigint, step int"])
    return rows.groupBy(*group).applyInArrow(found, schema)


def numbered_bytes(name: Column) -> Column:
    """The bytes of a name, each with the number of its occurrence, so two names share as
    many of them as they score."""
    found = F.array_sort(F.regexp_extract_all(F.hex(F.encode(name, "UTF-8")), F.lit(".."), 0))
    return F.transform(found, lambda b, i: F.concat(b, (i - F.array_position(found, b)).cast("string")))


def rare_first(classes: DataFrame, group: Sequence[str]) -> DataFrame:
    """group, side, class and its numbered bytes, the rarest in the group first."""
    each = classes.select(*group, "side", "class", F.explode(numbered_bytes(F.col("name"))).alias("byte"))
    common = each.groupBy(*group, "byte").agg(F.count("*").alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("n", "byte")))["byte"]
    return each.join(common, [*group, "byte"]).groupBy(*group, "side", "class").agg(ordered.alias("bytes"))


def pairs_scoring(old: DataFrame, new: DataFrame, group: Sequence[str], at_least: int) -> DataFrame:
    """group, old_class, new_class and score of all pairs that score at least so much.
    Such names share one of their rarest bytes: all but the last at_least - 1."""
    sides = []
    for side, rows in (("old", old), ("new", new)):
        rows = rows.where(F.size("bytes") >= at_least).withColumn("rare", F.slice("bytes", F.lit(1), F.size("bytes") - at_least + 1))
        sides.append(rows.select(*group, F.col("class").alias(f"{side}_class"), F.col("bytes").alias(f"{side}_bytes"), F.col("rare").alias(f"{side}_rare"), F.explode("rare").alias("byte")))
    met = sides[0].join(sides[1], [*group, "byte"]).where(F.col("byte") == F.array_intersect("old_rare", "new_rare")[0])  # once per pair
    return met.select(*group, "old_class", "new_class", F.size(F.array_intersect("old_bytes", "new_bytes")).cast("bigint").alias("score")).where(F.col("score") >= at_least)


def falling_scores(top: int, lowest: int) -> Iterator[int]:
    """Scores from the highest downward, in steps that grow."""
    step = 1
    while top > lowest:
        yield top
        top, step = top - max(step, top // 20), min(2 * step, 8)
    yield lowest


def in_classes(files: DataFrame, barred: DataFrame, group: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Files with the class of their name, the bytes of each class, and barred pairs of
    classes.  A file that may not meet some other one is a class of its own."""
    ends = [barred.select(*group, F.lit(s).alias("side"), F.col(f"{s}_item").alias("item")) for s in ("old", "new")]
    single = ends[0].unionByName(ends[1]).distinct().withColumn("single", F.lit(True))
    own = F.when(F.col("single"), F.concat(byte_class(F.col("name")), F.lit("/"), "item")).otherwise(byte_class(F.col("name")))
    files = files.join(single, [*group, "side", "item"], "left").withColumn("class", own).drop("single").checkpoint()
    names = rare_first(files.groupBy(*group, "side", "class").agg(F.min("name").alias("name")), group).checkpoint()
    for s in ("old", "new"):
        barred = barred.join(files.where(F.col("side") == s).select(*group, F.col("item").alias(f"{s}_item"), F.col("class").alias(f"{s}_class")), [*group, f"{s}_item"])
    return files.select(*group, "side", "class", "item"), names, barred.select(*group, "old_class", "new_class")


def shortest_side(names: DataFrame) -> int:
    """The highest score that any pair can have."""
    return names.groupBy("side").agg(F.max(F.size("bytes")).alias("n")).agg(F.min("n")).first()[0] or 0


def greedy_classes(members: pa.Table, edges: pa.Table) -> Iterator[tuple[str, str, int]]:
    """The pairs that greedy matching accepts among items of scored pairs of classes.  Of an
    edge only the first free items of its classes can be next, so it waits under them."""
    free: dict[tuple[str, str], list[str]] = {}
    for side, name, item in zip(*(members[c].to_pylist() for c in ("side", "class", "item"))):
        free.setdefault((side, name), []).append(item)
    for items in free.values():
        items.sort(key=str.encode, reverse=True)

    def waiting(score: int, old: str, new: str) -> tuple | None:
        ends = free.get(("old", old)), free.get(("new", new))
        return (-score, ends[0][-1].encode(), ends[1][-1].encode(), old, new) if all(ends) else None

    queue = [w for e in zip(*(edges[c].to_pylist() for c in ("score", "old_class", "new_class"))) if (w := waiting(*e))]
    heapq.heapify(queue)
    while queue:
        first = queue[0]
        score, _, _, old, new = first
        now = waiting(-score, old, new)
        if now == first:
            yield free["old", old].pop(), free["new", new].pop(), -score
            now = waiting(-score, old, new)
        if now:
            heapq.heapreplace(queue, now)
        else:
            heapq.heappop(queue)


def match_few(members: DataFrame, edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """What match_classes finds, by one task for each group; for edges of a checked number."""
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.select(*group).schema)

    def found(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = list(greedy_classes(left, right)) if right.num_rows else []
        columns = [pa.array([k.as_py()] * len(pairs), k.type) for k in key]
        kinds = (pa.string(), pa.string(), pa.int64())
        columns += [pa.array([p[i] for p in pairs], kind) for i, kind in enumerate(kinds)]
        return pa.Table.from_arrays(columns, [*group, "old_item", "new_item", "score"])

    used = [edges.select(*group, F.lit(s).alias("side"), F.col(f"{s}_class").alias("class")) for s in ("old", "new")]
    members = members.join(used[0].unionByName(used[1]).distinct(), [*group, "side", "class"], "left_semi")
    members = members.toDF(*members.columns)  # columns of their own, as both sides come from the edges
    return members.groupBy(*group).cogroup(edges.groupBy(*group)).applyInArrow(found, f"{types}, old_item string, new_item string, score bigint")


def match_large(files: DataFrame, barred: DataFrame, group: Sequence[str], min_score: int) -> DataFrame:
    """Greedy matching of groups of any size: group, old_item, new_item and score.  Files
    hold group, side, item and name; barred group, old_item and new_item."""
    left, names, barred = in_classes(files, barred, group)
    found = left.selectExpr(*group, "item old_item", "item new_item", "0L score").limit(0)
    for score in falling_scores(shortest_side(names), min_score):
        open_names = names.join(left.select(*group, "side", "class").distinct(), [*group, "side", "class"], "left_semi")
        edges = pairs_scoring(open_names.where("side = 'old'"), open_names.where("side = 'new'"), group, score)
        edges = edges.join(barred, [*group, "old_class", "new_class"], "left_anti").checkpoint()
        n = edges.count()
        if not n:
            continue
        pairs = match_few(left, edges, group).checkpoint() if n <= EDGES_IN_TASK else match_classes(left, edges, group).drop("step")
        found = found.unionByName(pairs)
        taken = [pairs.select(*group, F.lit(s).alias("side"), F.col(f"{s}_item").alias("item")) for s in ("old", "new")]
        left = left.join(taken[0].unionByName(taken[1]), [*group, "side", "item"], "left_anti").checkpoint()
        if left.select("side").distinct().count() < 2:
            break
    return found


def best_in_task(scores: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places of each item's best partner on the other side, the first of equals."""
    if scores.size:
        pairs = {*enumerate(scores.argmax(1).tolist()), *((old, new) for new, old in enumerate(scores.argmax(0).tolist()))}
        yield from sorted(p for p in pairs if scores[p])


def best_large(files: DataFrame, barred: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each item's best partner in groups of any size."""
    files, names, barred = in_classes(files, barred, group)
    heads = files.groupBy(*group, "side", "class").agg(F.min("item").alias("head"))
    ends = {s: heads.where(F.col("side") == s).select(*group, F.col("class").alias(f"{s}_class"), F.col("head").alias(f"{s}_head")) for s in ("old", "new")}
    left, found = names, []
    for score in falling_scores(shortest_side(names), 1):
        for side, other in (("old", "new"), ("new", "old")):
            sides = {side: left.where(F.col("side") == side), other: names.where(F.col("side") == other)}
            edges = pairs_scoring(sides["old"], sides["new"], group, score).join(barred, [*group, "old_class", "new_class"], "left_anti")
            best = F.min_by(F.struct(F.col(f"{other}_head").alias(f"{other}_item"), "score"), F.struct(-F.col("score"), f"{other}_head")).alias("best")
            chosen = edges.join(ends[other], [*group, f"{other}_class"]).groupBy(*group, F.col(f"{side}_class").alias("class")).agg(best)
            found.append(chosen.select(*group, F.lit(side).alias("side"), "class", "best.score", F.col(f"best.{other}_item").alias("partner")).checkpoint())
        left = left.join(found[-2].unionByName(found[-1]), [*group, "side", "class"], "left_anti").checkpoint()
        if left.isEmpty():
            break
    pairs = None
    for chosen in found:
        more = files.join(chosen, [*group, "side", "class"])
        ends = [F.when(F.col("side") == s, F.col("item")).otherwise(F.col("partner")).alias(f"{s}_item") for s in ("old", "new")]
        more = more.select(*group, *ends, "score")
        pairs = more if pairs is None else pairs.unionByName(more)
    return pairs.distinct()


def _by_size(old, new, group, ident, name, exclude, in_task, large) -> DataFrame:
    """Pairs of small groups, each chosen in one task, and those of large ones."""
    group = list(group)
    key = group or ["whole"]
    sides = [files.select(*group, F.lit(side).alias("side"), F.col(ident).alias("item"), F.col(name).alias("name")) for side, files in (("old", old), ("new", new))]
    files = sides[0].unionByName(sides[1])
    barred = files.select(*group, F.col("item").alias("old_item"), F.col("item").alias("new_item")).limit(0)
    if exclude is not None:
        barred = exclude.select(*group, F.col(f"old_{ident}").alias("old_item"), F.col(f"new_{ident}").alias("new_item"))
        barred = barred.join(sides[0].withColumnRenamed("item", "old_item"), [*group, "old_item"], "left_semi")
    if not group:
        files, barred = (df.withColumn("whole", F.lit(0)) for df in (files, barred))
    pairs = F.count_if(F.col("side") == "old") * F.count_if(F.col("side") == "new")
    sizes = files.groupBy(*key).agg((pairs > PAIRS_IN_TASK).alias("large"))
    found = None
    if sizes.agg(F.coalesce(F.bool_or("large"), F.lit(False))).first()[0]:
        big = sizes.where("large").select(*key)
        found = large(files.join(big, key, "left_semi"), barred.join(big, key, "left_semi"), key)
        found = found.withColumn("step", F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "old_item", "new_item")))
        files, barred = (df.join(big, key, "left_anti") for df in (files, barred))
    rows = files.unionByName(barred.select(*key, F.lit("barred").alias("side"), F.col("old_item").alias("item"), F.col("new_item").alias("name")))
    small = by_group(rows, key, in_task)
    found = small if found is None else small.unionByName(found)
    return found.select(*group, F.col("old_item").alias(f"old_{ident}"), F.col("new_item").alias(f"new_{ident}"), "score", "step")


def match_by_name(
    old: DataFrame,
    new: DataFrame,
    group: Sequence[str] = (),
    ident: str = "relative",
    name: str = "filename",
    exclude: DataFrame | None = None,
    min_score: int = 1,
) -> DataFrame:
    """One-to-one pairing of two sets of names by greedy best resemblance:
    group, old_<ident>, new_<ident>, score, step.  exclude holds
    (group, old_<ident>, new_<ident>) pairs that may not be formed; min_score
    drops weak candidates (1 keeps every pair sharing a byte)."""
    return _by_size(old, new, group, ident, name, exclude, lambda s: greedy_in_task(s, min_score), lambda *found: match_large(*found, min_score))


def best_partners(
    old: DataFrame, new: DataFrame, group: Sequence[str] = (), ident: str = "relative", name: str = "filename", exclude: DataFrame | None = None
) -> DataFrame:
    """For each old and each new name the one on the other side that resembles it most
    (ties: the smaller one): group, old_<ident>, new_<ident> and score, each pair once."""
    return _by_size(old, new, group, ident, name, exclude, best_in_task, best_large).drop("step")
