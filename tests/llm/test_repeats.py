"""Repeated passages and strings against plain rules over small texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from snapdiff.llm import passages, suffixes
from tests.llm.texts import SCHEMA, corpus, rows


def cut_passages(docs, window):
    """doc_id, words, removed words and digest by looking at every window."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in docs]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    for i, w in words:
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(k, k + window)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        yield i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def cut_strings(docs, length):
    data = [(i, (t or "").encode()) for i, t, *_ in docs]
    count = Counter(d[k : k + length] for _, d in data for k in range(len(d) - length + 1))
    for i, d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if count[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(x for x, g in zip(d, gone) if not g)
        yield i, len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("window", [13, 30, 3])
def test_passages_of_earlier_documents_are_removed(spark, window):
    docs = rows(corpus())
    random.Random(0).shuffle(docs)
    df = spark.createDataFrame(docs, SCHEMA).repartition(5)
    got = passages.remove_repeated_passages(df, window).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(cut_passages(docs, window))


@pytest.mark.parametrize("length", [200, 40])
def test_repeated_strings_are_removed(spark, length, monkeypatch):
    docs = rows(corpus(2))
    df = spark.createDataFrame(docs, SCHEMA).repartition(5)
    got = suffixes.remove_repeated_strings(df, length).drop("kept").collect()
    assert sorted(map(tuple, got)) == sorted(cut_strings(docs, length))


def test_repeated_rows_and_reused_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = [*rows([text, text]), *rows([text]), *rows(["other " + text, "short"])]
    df = spark.createDataFrame(docs, SCHEMA)
    got = passages.remove_repeated_passages(df).select("doc_id", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(0, 60, 0), (0, 60, 0), (0, 61, 0), (1, 1, 0), (1, 60, 60)]
    assert sorted(map(tuple, suffixes.remove_repeated_strings(df).drop("kept").collect())) == sorted(cut_strings(docs, 200))


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeated_passages(df).count() == 0
    assert suffixes.remove_repeated_strings(df).count() == 0


def test_merge_keeps_order_and_shared_prefixes():
    r = random.Random(3)
    runs = [sorted(bytes(r.choice(b"ab") for _ in range(r.randint(0, 9))) for _ in range(r.randint(0, 20))) for _ in range(7)]
    coded = [suffixes.front_code(run) for run in runs]
    assert [suffixes.front_decode(*c) for c in coded] == runs
    order, shared = suffixes.merge_runs([(c[0], run) for c, run in zip(coded, runs)])
    merged = [runs[a][b] for a, b in order]
    assert merged == sorted(x for run in runs for x in run)
    assert shared[1:] == [suffixes.shared_prefix(a, b) for a, b in zip(merged, merged[1:])]
