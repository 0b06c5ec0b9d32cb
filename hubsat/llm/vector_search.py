"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and holds centres only, so its size is
bounded too. Every vector is filed under one leaf. A query walks the tree best bin
first: of all open nodes the most promising one comes next, which gives
the leaves in the order worth visiting. How many leaves a query visits is
calibrated: a few queries are also answered exactly over all vectors, and the
number of visits is widened until enough of their true neighbours are reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubsat.sources.sinks import stored

#: Bytes of vectors, and of queries, that a task compares with each other at most.
SHELF_BYTES = 32 << 20
#: A shelf isn't cut smaller than this to keep more cores busy.
LEAST_ROWS = 4096


@dataclass
class Tree:
    """Centres of the nodes; ``children`` of a leaf are empty and ``leaf`` numbers it."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_rows: int, branches: int = 8, seed: int = 7) -> Tree:
        """Split the sample by k-means until at most ``leaf_rows`` of it share a leaf."""
        tree, rng = cls(), np.random.default_rng(seed)
        centre = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
        tree._add(centre, sample, leaf_rows, branches, rng)
        return tree

    def _add(self, centre: np.ndarray, rows: np.ndarray, leaf_rows: int, branches: int, rng) -> int:
        number = len(self.centres)
        self.centres.append(centre)
        self.children.append(np.empty(0, dtype=int))
        self.leaf.append(-1)
        parts = _k_means(rows, branches, rng) if len(rows) > leaf_rows else []
        if len(parts) > 1:
            self.children[number] = np.array([self._add(c, part, leaf_rows, branches, rng) for c, part in parts])
        else:  # small enough, or all rows alike
            self.leaf[number] = self.leaves
            self.leaves += 1
        return number

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, found by following the nearest centre down."""
        out, queue = np.empty(len(rows), dtype=np.int32), [(0, np.arange(len(rows)))]
        while queue:
            node, members = queue.pop()
            children = self.children[node]
            if not len(children):
                out[members] = self.leaf[node]
                continue
            nearest = _nearest(rows[members], np.array([self.centres[c] for c in children]))
            queue += [(c, part) for k, c in enumerate(children) if len(part := members[nearest == k])]
        return out

    def order(self, queries: np.ndarray) -> np.ndarray:
        """All leaves for each query, in the order in which a walk that always opens the most promising node next meets them.

        Of two leaves, the walk meets the one first whose least promising node
        below their common ancestor is the better one. So leaves are sorted by
        the worst node on their path from the top, then from the next level, and so on.
        """
        cost = -(queries @ np.array(self.centres).T)
        paths = self._paths()
        worst = np.where(paths >= 0, cost[:, paths], -np.inf)
        worst = np.maximum.accumulate(worst[:, :, ::-1], axis=2)[:, :, ::-1]
        return np.lexsort(np.moveaxis(worst, 2, 0)[::-1], axis=-1)

    def _paths(self) -> np.ndarray:
        """The nodes below the root on the way to each leaf, filled up with -1."""
        found, open_nodes = {}, [(0, [])]
        while open_nodes:
            node, path = open_nodes.pop()
            if self.leaf[node] >= 0:
                found[self.leaf[node]] = path
            open_nodes += [(int(child), [*path, int(child)]) for child in self.children[node]]
        depth = max(1, *map(len, found.values())) if found else 1
        return np.array([found[leaf] + [-1] * (depth - len(found[leaf])) for leaf in range(self.leaves)])

    def visits(self, queries: np.ndarray, leaves: int, rows: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Whether each query visits each leaf: the first ``leaves`` of its order; more if they hold under ``least`` of the ``rows``."""
        order = self.order(queries)
        before = np.cumsum(rows[order], axis=1) - rows[order]
        chosen = np.empty(order.shape, dtype=bool)
        np.put_along_axis(chosen, order, (np.arange(order.shape[1]) < leaves) | (before < least[:, None]), axis=1)
        return chosen


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def _k_means(rows: np.ndarray, k: int, rng, rounds: int = 10) -> list[tuple[np.ndarray, np.ndarray]]:
    centres = np.unique(rows[rng.choice(len(rows), min(len(rows), 4 * k), replace=False)], axis=0)
    centres = centres[rng.permutation(len(centres))[:k]]
    for _ in range(rounds):
        nearest = _nearest(rows, centres)
        centres = np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    nearest = _nearest(rows, centres)
    return [(c, rows[nearest == i]) for i, c in enumerate(centres) if (nearest == i).any()]


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not NULL, not all zero, every component finite."""
    limit = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype or values.dtype, copy=False).reshape(len(column), -1)


def _exact(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products row by row, summed from the first component to the last, so that equal vectors score equally."""
    components = np.ascontiguousarray((rows * queries).T)
    total = np.zeros(len(rows))
    for products in components:
        total += products
    return total


def _best(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[pa.Array]:
    """Query id, row id and exact score of each query's ``k`` best rows, ties to the smaller id; never its own row.

    A matrix product picks the candidates with a little slack; only they are summed exactly.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for begin in range(0, len(queries) if len(rows) else 0, 256):
        own, block = query_ids[begin : begin + 256], queries[begin : begin + 256]
        rough = block @ rows.T
        rough[own[:, None] == ids] = -np.inf
        floor = np.partition(rough, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(own), -np.inf)
        query, near = np.nonzero((rough >= (floor - 1e-9 * np.abs(np.nan_to_num(floor, neginf=0)))[:, None]) & (rough > -np.inf))
        exact = _exact(rows[near], block[query])
        order = np.lexsort((ids[near], -exact, query))
        query, near, exact = query[order], near[order], exact[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((own[query[top]], ids[near[top]], exact[top]))
    return [pa.array(np.concatenate(column)) for column in zip(*found)]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.95,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    leaf_rows: int = 1000,
    sample_rows: int = 50_000,
    calibration_queries: int = 200,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` marks.

    Returns ``query_id, rank, vec_id, score``, best first, ties to the smaller
    id. All rows are candidates, save those with the query's own id; a query
    gets fewer than ``k`` rows only if there aren't as many candidates. An id
    that marks several rows asks once, with the least of its vectors. Vectors
    that are NULL or zero, or hold NULL or non-finite components, take no part,
    nor do those whose length isn't the commonest. Repeated vectors are all
    kept. Other columns are ignored. An empty table gives an empty result.

    ``sample_rows`` bounds the sample on which the tree is fitted and
    ``calibration_queries`` the queries that are also answered exactly;
    ``recall`` is the share of true neighbours that visits must reach there.
    """
    spark = vectors.sparkSession
    single = vectors.schema[vector].dataType == T.ArrayType(T.FloatType(), vectors.schema[vector].dataType.containsNull)
    kind = "array<float>" if single else "array<double>"  # single precision is kept as it is: half the bytes to store and move
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast(kind).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    ).where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total = sizes[0]
    rows = rows.where(F.size("vector") == length)

    mixed = F.xxhash64("vec_id")
    chosen = rows.select("vector").where(F.lit(total <= sample_rows) | (F.pmod(mixed, F.lit(total)) < sample_rows)).limit(2 * sample_rows)
    tree = spark.sparkContext.broadcast(Tree.fit(_matrix(chosen.toArrow()["vector"]), max(2, leaf_rows * min(total, sample_rows) // total)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.value.assign(_matrix(batch.column(1))), pa.int32())], [*batch.schema.names, "leaf"])

    filed = stored(rows.mapInArrow(file, f"vec_id long, vector {kind}, is_query boolean, leaf int"), "vectors")
    held = np.zeros(tree.value.leaves, dtype=np.int64)
    for leaf, count in filed.groupBy("leaf").count().collect():  # a row for each leaf of the bounded tree
        held[leaf] = count
    queries = stored(filed.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"), F.count("*").alias("copies")), "queries")
    visits = _calibrate(filed, queries, tree, k, recall, calibration_queries)

    most = max(1, SHELF_BYTES // (length * (4 if single else 8)))
    shelf_rows = min(most, max(LEAST_ROWS, -(-total // spark.sparkContext.defaultParallelism)))
    shelf_of = ((np.cumsum(held) - held) // shelf_rows).astype(np.int32)
    names, first = np.unique(shelf_of, return_index=True)
    parts = np.maximum(1, -(-np.add.reduceat(held, first) // most)).astype(np.int32)  # more than one where a leaf is larger than a shelf

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every shelf with leaves that it visits; these are marked by bits."""
        for batch in (b.slice(at, 256) for b in batches for at in range(0, len(b), 256)):
            chosen = tree.value.visits(_matrix(batch.column(1)), visits, held, k + batch.column(2).to_numpy())
            for shelf, begin, end in zip(names, first, [*first[1:], len(held)]):
                asking = np.flatnonzero(chosen[:, begin:end].any(axis=1))
                marks = [row.tobytes() for row in np.packbits(chosen[asking, begin:end], axis=1)]
                taken = batch.take(pa.array(asking))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns[:2], pa.array(np.full(len(asking), shelf, np.int32)), pa.array(marks, pa.binary())], ["query_id", "vector", "shelf", "leaves"]
                )

    asked = queries.mapInArrow(walk, f"query_id long, vector {kind}, shelf int, leaves binary")
    number = np.arange(len(held), dtype=np.int32)
    place = number - first[np.searchsorted(names, shelf_of)].astype(np.int32)  # within the shelf
    leaves = spark.createDataFrame(pa.table({"leaf": number, "shelf": shelf_of, "place": place}))
    shelves = spark.createDataFrame(pa.table({"shelf": names, "row_parts": parts}))
    filed = filed.join(F.broadcast(leaves), "leaf").join(F.broadcast(shelves), "shelf")
    return _merge(_search(filed, asked.join(F.broadcast(shelves), "shelf"), k, -(-queries.count() // most), int(parts.sum())), k)


def _calibrate(filed: DataFrame, asked: DataFrame, tree, k: int, recall: float, most: int) -> int:
    """The number of leaf visits, widened by an eighth at a time, that reaches the wanted recall."""
    sample = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("vec_id", "vector").toArrow()
    if not len(sample):
        return 1
    query_ids, queries = sample["vec_id"].to_numpy(), _matrix(sample["vector"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaf = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            of = dict(zip(ids.tolist(), leaf.tolist()))
            query, near, score = _best(ids, _matrix(batch.column(1)), query_ids, queries, k)
            yield pa.RecordBatch.from_arrays([query, near, score, pa.array([of[i] for i in near.to_pylist()], pa.int32())], ["query_id", "vec_id", "score", "leaf"])

    exact = filed.select("vec_id", "vector", "leaf").mapInArrow(scan, "query_id long, vec_id long, score double, leaf int")
    leaf_of: dict[int, list[int]] = {}
    for row in _merge(exact, k, "leaf").select("query_id", "leaf").collect():  # calibration_queries * k rows
        leaf_of.setdefault(row[0], []).append(row[1])
    needed = []
    for own, order in zip(query_ids.tolist(), tree.value.order(queries)):
        place = np.argsort(order) + 1
        needed += [place[leaf] for leaf in leaf_of.get(own, [])]
    visits = 1
    while visits < tree.value.leaves and np.mean(np.array(needed or [1]) <= visits) < recall:
        visits = min(visits + 1 + visits // 8, tree.value.leaves)
    return visits


def _search(filed: DataFrame, asked: DataFrame, k: int, query_parts: int, row_parts: int) -> DataFrame:
    """Compare each query with the vectors of the leaves that it visits; each shelf gives its best ``k``.

    A shelf's vectors and its queries are both cut into parts of bounded size,
    and every pair of parts is a task of its own, also if one leaf holds a
    third of all rows. The parts are large, so a vector travels once for each
    ``query_parts``, and a query once for each of the ``row_parts`` of all shelves.
    """
    # dealt by place in the tables, so that repeated ids are spread as well
    own, every = (lambda n: F.pmod(F.monotonically_increasing_id(), n).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), n - 1)))
    cell, parts = ["shelf", "row_part", "query_part"], F.lit(max(1, query_parts))
    left = filed.select("shelf", own(F.col("row_parts")).alias("row_part"), every(parts).alias("query_part"), "vec_id", "vector", "place")
    right = asked.select("shelf", every(F.col("row_parts")).alias("row_part"), own(parts).alias("query_part"), "query_id", "vector", "leaves")
    tasks = 4 * row_parts * max(1, query_parts)  # given, as tasks with few bytes but much work are not to be joined
    left, right = left.repartition(tasks, *cell), right.repartition(tasks, *cell)

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, vectors, place = rows["vec_id"].to_numpy(), _matrix(rows["vector"], None), rows["place"].to_numpy()
        query_ids, asking = queries["query_id"].to_numpy(), _matrix(queries["vector"], None)
        marks = np.frombuffer(b"".join(queries["leaves"].to_pylist()), np.uint8).reshape(len(query_ids), -1)
        kept = _few_copies(ids, vectors, k)
        kept = kept[np.argsort(place[kept], kind="stable")]
        leaves, begin = np.unique(place[kept], return_index=True)
        best = Best(query_ids, asking, k)
        for leaf, start, end in zip(leaves, begin, [*begin[1:], len(kept)]):
            here = np.flatnonzero(marks[:, leaf >> 3] >> (7 - (leaf & 7)) & 1)
            for at in range(start, end, 4096):
                members = kept[at : min(end, at + 4096)]
                best.add(here, ids[members], vectors[members])
        return pa.Table.from_arrays([pa.array(column) for column in best.rows()], ["query_id", "vec_id", "score"])

    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, "query_id long, vec_id long, score double")


def _few_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the rows that can be among any query's best ``k``: of equal vectors those with the least ids.

    A query never finds rows with its own id, so ``2 * k`` copies are kept, of which at most ``k`` share an id.
    """
    if not len(ids):
        return np.arange(0)
    vectors = np.ascontiguousarray(vectors + 0)  # -0.0 becomes 0.0
    _, same = np.unique(vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel(), return_inverse=True)

    def first(places: np.ndarray, most: int, *groups: np.ndarray) -> np.ndarray:
        new = np.any([np.diff(group[places], prepend=-1) != 0 for group in groups], axis=0)
        new[0] = True
        begin = np.flatnonzero(new)
        return places[np.arange(len(places)) - begin[np.cumsum(new) - 1] < most]

    return first(first(np.lexsort((ids, same)), k, same, ids), 2 * k, same)


class Best:
    """The best ``k`` rows of many queries, while rows are added.

    Products in single precision, with their rounding error added, rule out
    nearly all rows: those below the ``k``-th best score that a query has
    already. Only the others are summed exactly.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = query_ids, queries, k
        self.scale = np.abs(queries).max(axis=1, initial=0).astype(np.float64)
        # the last component meets the rounding error of each row
        self.rough = np.column_stack([queries / self.scale[:, None], np.ones(len(queries))]).astype(np.float32)
        self.floor = np.full(len(queries), -np.inf)
        self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.new: list[tuple[np.ndarray, ...]] = []
        self.waiting = self.added = self.merged = 0

    def add(self, asking: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Rows that the queries at the places ``asking`` are to be compared with."""
        scale, width = float(np.abs(rows).max(initial=0)), rows.shape[1]
        scaled = rows / scale
        error = 4 * (width + 4) * np.finfo(np.float32).eps * np.sqrt(width) * np.linalg.norm(scaled, axis=1) + 1e-30
        rough_rows = np.column_stack([scaled, error]).astype(np.float32).T
        for begin in range(0, len(asking), 512):
            block = asking[begin : begin + 512]
            rough = self.rough[block] @ rough_rows
            floor = (self.floor[block] / self.scale[block] / scale).astype(np.float32)
            floor -= np.abs(np.nan_to_num(floor, neginf=0)) * np.float32(1e-6)
            query, near = np.divmod(np.flatnonzero(rough >= floor[:, None]), rough.shape[1])
            many = np.flatnonzero(np.bincount(query, minlength=len(block)) > 4 * self.k)
            if len(many):  # the best of these rows alone rule out the others; up to k may have the query's own id
                floor[many] = np.maximum(floor[many], np.partition(rough[many], -2 * self.k, axis=1)[:, -2 * self.k] - 2 * error.max().astype(np.float32))
                query, near = np.divmod(np.flatnonzero(rough >= floor[:, None]), rough.shape[1])
            query = block[query]
            other = self.ids[query] != ids[near]
            query, near = query[other], near[other]
            for at in range(0, len(query), 65_536):
                some, rows_at = query[at : at + 65_536], near[at : at + 65_536]
                self.new.append((some, ids[rows_at], _exact(rows[rows_at].astype(np.float64), self.queries[some].astype(np.float64))))
            self.waiting += len(query)
            if self.waiting > 2_000_000:
                self._merge()
        self.added += len(ids)
        if self.added >= 2 * self.merged:
            self._merge()

    def _merge(self) -> None:
        query, near, score = (np.concatenate(column) for column in zip(self.best, *self.new))
        order = np.lexsort((near, -score, query))
        ranked = query[order]
        rank = np.arange(len(order)) - np.searchsorted(ranked, ranked)
        last = order[rank == self.k - 1]
        self.floor[query[last]] = score[last]
        order = order[rank < self.k]
        self.best, self.new, self.waiting, self.merged = (query[order], near[order], score[order]), [], 0, self.added

    def rows(self) -> tuple[np.ndarray, ...]:
        """Query id, row id and exact score of the best rows, ties to the smaller id."""
        self._merge()
        query, near, score = self.best
        return self.ids[query], near, score


def _merge(found: DataFrame, k: int, *more: str) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", *more)
