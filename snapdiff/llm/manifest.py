"""A Merkle manifest of a table: one digest for the whole of it, and for each row a proof
that leads from its own digest to that one.

Rows are ranked within their group by a sort that Spark spreads over all partitions.
Nodes are labelled by nested intervals: each carries the ranks [low, high) of the leaves
it covers.  The nodes of one level find their parents by the bucket that the parent's
width makes of `low`, and the parent's interval must hold theirs; a parent's other
children are those whose interval is not the node's own.  No join or group has more than
`width` rows for one parent, so a source with a third of all rows is no burden."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.llm.tables import written

#: A proof: for each level the joined digests before and after the node in its run.
STEPS = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, null as '-'."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def proof_digest(steps: Column) -> Column:
    """Digest of a proof's sibling digests, from the leaf upward and from left to right."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def folded(leaf: Column, steps: Column) -> Column:
    """The digest of the whole table that follows from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda d, s: digest(F.concat(s["before"], d, s["after"])))


def ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows as leaves: `low` is a row's place from 0 in its group, `high` the next one and
    `size` the rows of the group.  A partition of the sorted rows counts on from the
    groups' rows in earlier ones."""
    places = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    places = written(places.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "sorted")
    counts = places.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    whole = Window.partitionBy("group")
    earlier = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("group", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    leaves = places.join(counts, ["group", "part"]).withColumn("low", F.col("place") + F.col("shift"))
    return leaves.withColumn("high", F.col("low") + 1).drop("part", "place", "shift")


def tree_levels(leaves: DataFrame, width: int) -> list[DataFrame]:
    """The nodes of all groups' trees by level, leaves first.  A group has nodes up to the
    level at which one covers all its leaves."""
    levels, span = [leaves], 1
    most = leaves.agg(F.max("size")).first()[0] or 0
    while span < most:
        several, span = F.col("size") > span, span * width
        children = F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children")
        parents = levels[-1].where(several).groupBy("group", "size", F.expr(f"low div {span}L").alias("bucket")).agg(children)
        low, high = F.col("children")[0]["low"], F.element_at("children", -1)["high"]
        joined = digest(F.array_join("children.digest", ""))
        levels.append(written(parents.select("group", "size", low.alias("low"), high.alias("high"), joined.alias("digest"), "children"), "nodes"))
    return levels


def tops(levels: list[DataFrame], width: int) -> DataFrame:
    """The group and digest of each node that covers its whole group."""
    found = [nodes.where(F.col("size") <= width**i).select("group", "digest") for i, nodes in enumerate(levels)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def with_proofs(levels: list[DataFrame], width: int, above: DataFrame) -> DataFrame:
    """The leaves with the steps from each one upward.  `above` holds for each group the
    steps from its top node, and columns that all its leaves get."""
    parents, given = None, [c for c in above.columns if c not in ("group", "steps")]
    for i in reversed(range(len(levels))):
        nodes = levels[i]
        found = nodes.where(F.col("size") <= width**i).join(above, "group").select(*nodes.columns, *given, "steps")
        if parents is not None:
            up = parents.select("group", F.col("low").alias("from"), F.col("high").alias("to"), F.col("children").alias("family"), *given, F.col("steps").alias("higher"))
            bucket = f"div {width ** (i + 1)}L as bucket"
            inside = nodes.where(F.col("size") > width**i).selectExpr("*", f"low {bucket}").join(up.selectExpr("*", f"`from` {bucket}"), ["group", "bucket"])
            inside = inside.where("low >= `from` and high <= to")
            side = "array_join(filter(family, c -> {}).digest, '')"
            step = F.struct(F.expr(side.format("c.high <= low")).alias("before"), F.expr(side.format("c.low >= high")).alias("after"))
            found = found.unionByName(inside.select(*nodes.columns, *given, F.concat(F.array(step), "higher").alias("steps")))
        parents = found
    return parents


def build_manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[str] = (), width: int = 16) -> DataFrame:
    """Digests and proofs of all rows.

    A leaf is the digest of a row's `columns`.  In each group the leaves stand in the order
    of one column; every `width` consecutive nodes become the digest of their joined
    digests, the last run with fewer, until one node is left: the subroot.  The subroots,
    ordered by the text of their group, lead to the root in the same way.

    Returns the columns named in `keep`, then leaf, subroot, root and steps (see `folded`
    and `proof_digest`).  Nulls come first among groups and in the order, and have a form
    of their own in digests.  Rows equal in the ordering column go by their digests, and
    repeated rows are leaves like any other.  Texts of any length are digested whole.
    Other columns may have any name.  An empty table gives no rows."""
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(
        named.alias("group"), F.col(f"`{order}`").alias("order"), row_digest(*(F.col(f"`{c}`") for c in columns)).alias("digest"),
        F.struct(F.lit(0).alias("leaf"), *(F.col(f"`{c}`") for c in keep)).alias("row"),
    )
    levels = tree_levels(ranked(written(leaves, "leaves"), ["order", "digest"]), width)
    subroots = tops(levels, width).select(F.lit("").alias("group"), F.col("group").alias("of"), "digest")
    upper = tree_levels(ranked(written(subroots, "subroots"), ["of"]), width)
    root = tops(upper, width).select("group", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))
    above = with_proofs(upper, width, root).select(F.col("of").alias("group"), F.col("digest").alias("subroot"), "root", "steps")
    return with_proofs(levels, width, written(above, "tops")).select(*(F.col("row")[c].alias(c) for c in keep), F.col("digest").alias("leaf"), "subroot", "root", "steps")
