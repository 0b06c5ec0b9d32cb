"""Fingerprints and components against brute force."""

import random

import pytest
import xxhash

from hubsat.llm.components import connected_components
from hubsat.llm.simhash import BKTree, fingerprint, link_fingerprints, simhash_groups


def groups_of(values, near):
    """Smallest member of each value's component, by comparing all pairs."""
    above = {v: v for v in values}

    def root(v):
        while above[v] != v:
            v = above[v]
        return v

    for a in values:
        for b in values:
            if near(a, b):
                low, high = sorted((root(a), root(b)))
                above[high] = low
    return {v: root(v) for v in values}


def test_fingerprint_by_definition():
    text = "The the quick\tBROWN fox é the quick brown"
    words = [w.translate(str.maketrans("TBROWN", "tbrown")) for w in text.split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % 2**64 == bits
    assert fingerprint("one Two") % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_tree_finds_all_within_radius():
    draw = random.Random(1)
    values = {draw.getrandbits(12) for _ in range(500)}
    tree = BKTree()
    for value in values:
        tree.add(value)
    for probe in range(0, 4096, 97):
        assert sorted(tree.near(probe, 3)) == sorted(v for v in values if (v ^ probe).bit_count() <= 3)


@pytest.mark.parametrize("limit", [4096, 4])
def test_links_connect_near_values(spark, limit):
    draw = random.Random(2)
    values = {draw.getrandbits(63) for _ in range(60)}
    for _ in range(200):
        value = draw.choice(sorted(values))
        for _ in range(draw.randint(1, 5)):
            value ^= 1 << draw.randrange(63)
        values.add(value)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in link_fingerprints(table, 3, limit).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    linked = set(links) | {(b, a) for a, b in links}
    assert groups_of(values, lambda a, b: (a, b) in linked) == groups_of(values, lambda a, b: (a ^ b).bit_count() <= 3)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 130)} | {300: 300, 301: 300}


def test_groups_of_documents(make_docs):
    long_text = " ".join(f"word{n}" for n in range(3000))
    rows = sorted(simhash_groups(make_docs([None, long_text, "", long_text + " end", "a b c", " ", "A B C", "x y z"])).collect())
    assert [r.component_id for r in rows] == [0, 1, 0, 1, 4, 0, 4, 7]
    assert simhash_groups(make_docs([])).count() == 0
