"""Recall against brute force, exact scores, ties and unusable vectors."""

import heapq

import numpy as np
from pyspark.sql import functions as F

from hubsat.llm import vector_search
from hubsat.llm.vector_search import Best, Tree, _few_copies, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)].astype(np.float32)
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, leaf_rows=50).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = 0
    for query, rows in found.groupby("query_id"):
        assert rows.sort_values("rank").score.is_monotonic_decreasing and list(sorted(rows["rank"])) == list(range(1, 11))
        np.testing.assert_allclose(rows.score, exact[query][rows.vec_id], rtol=1e-12)
        hits += len(set(rows.vec_id) & set(np.argsort(-exact[query])[:10]))
    assert hits >= 0.9 * len(found) and found.query_id.nunique() == 150


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(n, [1.0, 2.0]) for n in range(30)] + [(40, None), (60, [0.0, 0.0]), (80, [float("nan"), 1.0]), (81, [float("inf"), 1.0]), (82, [None, 1.0]), (83, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, n, 5.0) for n in (1, 2, 3, 4, 5)] + [(20, n, 5.0) for n in (0, 1, 2, 3, 4)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert nearest_neighbours(spark.createDataFrame(rows[:2], SCHEMA), F.lit(True)).count() == 2


def test_walk_opens_the_most_promising_node_next():
    rng = np.random.default_rng(5)
    tree = Tree.fit(rng.normal(size=(2000, 6)), 20)
    queries = rng.normal(size=(20, 6))
    for query, order in zip(queries, tree.order(queries)):
        waiting, found = [(0.0, 0)], []
        while waiting:
            _, node = heapq.heappop(waiting)
            found += [tree.leaf[node]] if tree.leaf[node] >= 0 else []
            for child in tree.children[node]:
                heapq.heappush(waiting, (-float(tree.centres[child] @ query), int(child)))
        assert order.tolist() == found


def test_best_rows_equal_brute_force_with_copies_and_outliers():
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(5000, 8))
    rows[1000:3000] = rows[0]
    rows[3000:3010] *= 1e12
    rows[3010:3500] *= 1e-12
    ids = rng.permutation(5000) // 2
    queries = np.concatenate([rows[:1], -rows[3000:3001], rng.normal(size=(600, 8))])
    query_ids = np.concatenate([ids[:1], ids[3000:3001], np.arange(600) * 4 + 10_000])
    best, kept = Best(query_ids, queries, 5), _few_copies(ids, rows, 5)
    for at in range(0, len(kept), 700):
        best.add(np.arange(len(queries)), ids[kept[at : at + 700]], rows[kept[at : at + 700]])
    found = list(zip(*(column.tolist() for column in best.rows())))
    exact = np.add.accumulate(rows[None] * queries[:, None], axis=2)[:, :, -1]
    wanted = []
    for own, scores in zip(query_ids, exact):
        order = [n for n in np.lexsort((ids, -scores)) if ids[n] != own][:5]
        wanted += [(own, ids[n], scores[n]) for n in order]
    assert sorted(found) == sorted(wanted)


def test_vectors_travel_once_however_many_queries_there_are(spark, monkeypatch):
    sent = []

    def spy(filed, asked, k, query_parts, row_parts):
        sent.append(query_parts)
        return search(filed, asked, k, query_parts, row_parts)

    search = vector_search._search
    monkeypatch.setattr(vector_search, "_search", spy)
    table = spark.range(6000).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).cast("array<float>").alias("embedding"))
    found = nearest_neighbours(table, F.lit(True), k=3)
    assert found.count() == 18_000 and sent == [1]
