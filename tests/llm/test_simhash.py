import random
import re

import pytest
import xxhash

from snapdiff.llm import simhash
from snapdiff.llm.components import components
from tests.llm.texts import SCHEMA, corpus, rows


def plain_fingerprint(text, k=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(items, linked):
    """Smallest reachable id of each (id, value)."""
    root = {i: i for i, _ in items}
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in items:
        for j, b in items:
            if i < j and linked(a, b) and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in root}


def test_documents_are_grouped_as_by_comparing_all(spark):
    docs = rows([*corpus(5), "A b C d", "a B c D", "É x y z"])
    got = simhash.near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()
    prints = {r[0]: plain_fingerprint(r[1]) for r in docs}
    want = groups(list(prints.items()), lambda a, b: (a ^ b).bit_count() <= 2)
    assert sorted(map(tuple, got)) == sorted((i, f"{p:016x}", want[i]) for i, p in prints.items())


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_all_close_fingerprints(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "CROWD", 8)
    r = random.Random(distance)
    centres = [r.getrandbits(64) for _ in range(30)]
    values = set(centres)
    for _ in range(400):  # one crowded centre, others with a few neighbours
        centre = centres[0] if r.random() < 0.5 else r.choice(centres)
        values.add(centre ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 5))))
    items = [(simhash.signed(v), v) for v in values]
    df = spark.createDataFrame([(i,) for i, _ in items], "print bigint")
    found = {r.node: r.root for r in components(simhash.near_links(df, distance)).collect()}
    want = groups(items, lambda a, b: (a ^ b).bit_count() <= distance)
    assert {i: found.get(i, i) for i, _ in items} == want


def test_components_of_a_long_chain(spark):
    nodes = list(range(300))
    random.Random(0).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (1000, 1001), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{n: 0 for n in nodes}, 1000: 1000, 1001: 1000}


def test_thresholds_take_the_cheapest_sum():
    assert simhash.thresholds([[0, 5, 9], [0, 1, 2], [0, 1, 50]], 0) == (3.0, [-1, 1, 0])


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
