"""The trie against a plain build over made-up chat turns, with gaps, ties, NULLs and conversations without turns."""

import hashlib
import random

import pytest

from hubsat.llm.prefix_trie import prefix_trie


def plain(rows, without_turns=()):
    talks = {c: [] for c in without_turns}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    members, ends = {}, {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {node: 0 for node in members}
    sums = {node: [0, 0] for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        saved = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            sums[node[:depth]][0] += not children[node]
            sums[node[:depth]][1] += saved
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], *sums[node],
         hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
        for node, convs in members.items()
    )


def made_up(seed):
    """Conversations that copy each other's beginnings, some of them far longer than a block."""
    rng, talks = random.Random(seed), []
    for _ in range(150):
        start = rng.choice(talks)[:rng.randint(0, 40)] if talks and rng.random() < 0.8 else []
        talks.append(start + [(rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", "é?", None, ""])) for _ in range(rng.choice([0, 1, 3, 9, 30]))])
    return [(9000 * (n % 3) + n, 3 * place or None, *turn) for n, talk in enumerate(talks) for place, turn in enumerate(talk)], [9000 * (n % 3) + n for n in range(150)]


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_a_plain_build(spark, seed):
    rows, ids = made_up(seed)
    if seed == 2:
        rows, ids = rows + [(None, 1, "user", "lost")] + [(-5, None, "user", "same time")] * 3 + rows[:1], ids + [-5, None]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = prefix_trie(turns, known).na.fill({"parent_conv_id": -1}).collect()
    assert sorted(map(tuple, found)) == plain(rows, [i for i in ids if i is not None])


def test_few_or_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    none = spark.createDataFrame([], schema)
    assert prefix_trie(none).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()] == [(3, 0, None, 2, 0, 1, 0)]
