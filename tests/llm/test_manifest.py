"""Table manifests against a plain tree of digests."""

import hashlib
import random

from pyspark.sql import functions as F

from snapdiff.llm import manifest
from tests.llm.texts import SCHEMA, corpus, rows

COLUMNS = ("doc_id", "source", "text")


def H(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests, width):
    """The top digest, and for each leaf its siblings by level: (before, after)."""
    steps, place = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, p in enumerate(place):
            start = p // width * width
            steps[i].append(("".join(digests[start:p]), "".join(digests[p + 1 : start + width])))
            place[i] = p // width
        digests = [H(*digests[i : i + width]) for i in range(0, len(digests), width)]
    return digests[0], steps


def plain_manifest(data, width):
    """{row: (leaf, subroot, root, steps)} for rows of doc_id, source and text."""
    groups = {}
    for row in data:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        found[name] = ordered, *tree([leaf(r) for r in ordered], width)
    root, upper = tree([found[n][1] for n in names], width)
    return [
        (leaf(r), found[n][1], root, s + above)
        for n, above in zip(names, upper)
        for r, s in zip(found[n][0], found[n][2])
    ]


def test_manifest_equals_a_plain_tree(spark):
    r = random.Random(3)
    texts = corpus(2)
    # Made-up rows: one source holds most of them, others one; ids repeat or are missing.
    data = [(r.choice([i, i, i, 7, None]), r.choice(["hot"] * 9 + ["é", "Z", "a", "", None]), t) for i, t in enumerate(texts * 3)]
    data += [(i, f"single {i}", "x") for i in range(12)] + [data[0]] * 5
    df = spark.createDataFrame([(*d, "n") for d in data], "doc_id bigint, source string, text string, digest string").repartition(7)
    for width in (3, 16):
        got = manifest.build_manifest(df, COLUMNS, "source", "doc_id", keep=("doc_id",), width=width)
        got = got.withColumns({"again": manifest.folded(F.col("leaf"), F.col("steps")), "proof": manifest.proof_digest(F.col("steps"))}).collect()
        want = plain_manifest(data, width)
        assert sorted((g.leaf, g.subroot, g.root, [tuple(s) for s in g.steps]) for g in got) == sorted(want)
        assert all(g.again == g.root and g.proof == H(*(b + a for b, a in g.steps)) for g in got)


def test_changed_rows_do_not_fold_to_the_root(spark):
    df = spark.createDataFrame(rows(corpus(5)), SCHEMA)
    changed = df.withColumn("now", manifest.row_digest(F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!"))))
    found = manifest.build_manifest(changed, COLUMNS, "source", "doc_id", keep=("text", "now"))
    found = found.withColumn("same", manifest.folded(F.col("now"), F.col("steps")) == F.col("root"))
    assert {(r.text is None, r.same) for r in found.collect()} == {(True, True), (False, False)}


def test_tables_without_rows_or_with_one(spark):
    one = spark.createDataFrame([(None,) * 8], SCHEMA)
    got = manifest.build_manifest(one, COLUMNS, "source", "doc_id", keep=("doc_id",)).collect()
    assert [(g.doc_id, g.leaf, g.subroot, g.root, g.steps) for g in got] == [(None, H("---"), H("---"), H("---"), [])]
    assert manifest.build_manifest(one.limit(0), COLUMNS, "source", "doc_id").count() == 0
