"""Targets and positions of the source mixture, and balance and stability of shards."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hubsat.llm.mixture import in_training_order, mix_sources
from hubsat.llm.sharding import lookup_table, place_in_shards


def targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Share by weight, cut at the caps and share the rest again until nobody is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[n % 3] for n, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        out |= {s: repeats * sizes[s] if s in full else level * weight[s] for s in full or open_}
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def test_mix_meets_targets_and_orders_documents(make_docs):
    texts = [(" ".join(["w"] * (n % 7 + 1)), ["big", "Small", "ä", None, "z"][min(4, n % 9)]) for n in range(900)] + [(None, "big"), ("", "empty"), (" ", None)]
    docs = make_docs(texts)
    rows = {r.doc_id: r for r in mix_sources(docs).collect()}
    sizes = Counter()
    for n, (text, source) in enumerate(texts):
        assert rows[n].size == len((text or "").split())
        sizes[source] += rows[n].size
    for source, target in targets(sizes).items():
        own = [rows[n] for n, t in enumerate(texts) if t[1] == source]
        assert {r.target for r in own} == {own[0].target} and own[0].target == pytest.approx(target) and {r.source_size for r in own} == {sizes[source]}
        assert abs(sum(r.taken for r in own) - target) <= 7 / 2 and all(r.taken <= 2 * r.size for r in own)
    assert all(0 <= p <= 1 for r in rows.values() for p in r.positions)
    order = [r.doc_id for r in in_training_order(docs, mix_sources(docs)).collect()]
    assert order == [n for _, n in sorted((p, n) for n, r in rows.items() for p in r.positions)]
    assert mix_sources(docs.limit(0)).count() == 0


def test_table_is_balanced_and_stable():
    names = [f"s{n}" for n in range(10)]
    before, after = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    assert set(Counter(before).values()) <= {100, 101}
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.15 * 1009
    with pytest.raises(ValueError):
        lookup_table(names, 1000)


def test_rows_are_placed_by_key(make_docs):
    docs = make_docs(["a"] * 500).withColumn("slot", F.lit("clash")).withColumn("doc_id", F.when(F.col("doc_id") < 400, F.col("doc_id") % 200))
    rows = place_in_shards(docs, ["x", "y", "z"], null_key=["text"]).collect()
    assert len(rows) == 500 and len({(r.doc_id, r.shard) for r in rows}) == 201 and {r.shard for r in rows} == {"x", "y", "z"}
