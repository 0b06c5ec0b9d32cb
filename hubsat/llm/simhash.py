"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

Fingerprints within a few bits of each other agree exactly on most parts of a
fixed split into blocks. Each choice of agreeing blocks makes a shard key, so
every linked pair meets in some shard, and the shards are spread over the tasks.
A shard's fingerprints are searched with a BK-tree, whose children are keyed by
their Hamming distance to the parent: a search follows only the edges within the
allowed distance of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubsat.llm.common import Texts, with_text_columns
from hubsat.llm.components import connected_components
from hubsat.sources.sinks import stored

SEED = 42
#: Distinct fingerprints that a shard's tree holds on average, if they are spread evenly.
SHARD_SIZE = 256
#: A shard with more fingerprints than this is dealt again by finer keys.
SHARD_LIMIT = 4096
#: Shingles that are hashed at a time.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes; 0 without words."""
    parts = (text or "").encode().lower().split()  # bytes: only A-Z is lowered, only ASCII blanks split
    if not parts:
        return 0
    count, ones, digest = max(1, len(parts) - words + 1), np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for begin in range(0, count, BLOCK):
        hashes = [digest(b" ".join(parts[i : i + words]), SEED) for i in range(begin, min(begin + BLOCK, count))]
        ones += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


class BKTree:
    """Distinct 64-bit values, searched by Hamming distance; the children of a node are keyed by their distance to it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None
        self.size = 0

    def add(self, value: int) -> None:
        self.size += 1
        if self.root is None:
            self.root = (value, {})
            return
        at, children = self.root
        while (distance := (at ^ value).bit_count()) in children:
            at, children = children[distance]
        children[distance] = (value, {})

    def near(self, value: int, radius: int) -> Iterator[int]:
        queue = [self.root] if self.root else []
        while queue:
            at, children = queue.pop()
            distance = (at ^ value).bit_count()
            if distance <= radius:
                yield at
            if len(children) <= 2 * radius:
                queue += [c for edge, c in children.items() if abs(edge - distance) <= radius]
            else:
                queue += [children[edge] for edge in range(distance - radius, distance + radius + 1) if edge in children]


class _Shard:
    """One shard's tree, and which of its values are linked so far."""

    def __init__(self) -> None:
        self.tree, self.above = BKTree(), {}

    def _root(self, value: int) -> int:
        while (up := self.above[value]) != value:
            self.above[value] = value = self.above[up]
        return value

    def add(self, value: int, radius: int) -> Iterator[tuple[int, int]]:
        """Add a value; yields the links that join groups not joined before, so n values give under n links."""
        self.above[value] = value
        for other in self.tree.near(value, radius):
            if (a := self._root(other)) != (b := self._root(value)):
                self.above[a] = b
                yield value, other
        self.tree.add(value)


def _split(values: int, bits: int) -> tuple[int, int]:
    """Into how many blocks to split fingerprints, and how many agreeing bits make a key, for shards of about SHARD_SIZE."""
    width, blocks = ceil(log2(max(values / SHARD_SIZE, 1))), bits + 1
    while (blocks - bits) * (64 // blocks) < width:
        blocks += 1
    return blocks, width


def _shard_keys(value: Column, blocks: int, width: int, bits: int) -> Column:
    """A key of up to ``width`` bits for each choice of blocks that may agree; two values within ``bits`` share one at least."""
    edges = [64 * n // blocks for n in range(blocks + 1)]
    chosen = [[bit for b in some for bit in range(edges[b], edges[b + 1])] for some in combinations(range(blocks), blocks - bits)]
    masks = [sum(1 << bit for bit in places[:width]) for places in chosen]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(n), value.bitwiseAND(F.lit(m).cast("long"))) for n, m in enumerate(signed)))


def _links(values: DataFrame, blocks: int, width: int, bits: int, limit: int | None) -> DataFrame:
    """Links between values of a shard; those of a shard over ``limit`` come out with no partner."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, shard = None, 0, None
        for batch in batches:
            keys, found = batch.column(0).to_numpy(), ([], [])
            alike = keys[1:] == keys[:-1]
            # a value alone in its shard has no partner; the last of a batch may go on in the next
            busy = np.flatnonzero(np.concatenate([[True], alike]) | np.concatenate([alike, [True]]))
            for at, value in zip(keys[busy].tolist(), batch.column(1).to_numpy()[busy].view(np.uint64).tolist()):
                if at != key:
                    key, first, shard = at, value, None
                    continue
                if shard is None:
                    shard = _Shard()
                    list(shard.add(first, bits))
                if limit and shard.tree.size >= limit:
                    if shard.tree.size == limit:
                        found[0].extend(shard.above)
                        found[1].extend([None] * limit)
                        shard.tree.size += 1
                    found[0].append(value)
                    found[1].append(None)
                    continue
                for a, b in shard.add(value, bits):
                    found[0].append(a)
                    found[1].append(b)
            columns = [pa.array(c, pa.uint64()).view(pa.int64()) for c in found]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    keyed = values.select(F.explode(_shard_keys(F.col("fingerprint"), blocks, width, bits)).alias("shard"), "fingerprint")
    return keyed.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(search, "a long, b long")


def link_fingerprints(values: DataFrame, bits: int = 3, limit: int = SHARD_LIMIT) -> DataFrame:
    """Enough links (``a, b``) between distinct ``fingerprint`` values to connect all that are within ``bits``.

    The number of values decides how many bits must agree for two to meet in a
    shard. Shards that are large all the same are dealt again by more and smaller
    blocks, of which more must agree, until they are small; nothing is dropped.
    """
    found, (blocks, width) = None, _split(values.count(), bits)
    while True:
        last = blocks > 3 * bits
        links = stored(_links(values, blocks, width, bits, None if last else limit), "links")
        found = links.where(F.col("b").isNotNull()) if found is None else found.union(links.where(F.col("b").isNotNull()))
        values = links.where(F.col("b").isNull()).select(F.col("a").alias("fingerprint")).distinct()
        if last or values.isEmpty():
            return found
        blocks, width = blocks + bits, 64


def simhash_groups(docs: DataFrame, words: int = 3, bits: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and
    a component holds all documents that links connect; its id is the smallest
    key in it. NULL, empty and blank texts have fingerprint 0 and are linked like
    others. Copies share a fingerprint and enter the search once. Repeated rows
    each get a row; rows with a NULL key belong to a component but don't name it.
    Whole texts are read. An empty table gives an empty result.
    """
    marked = with_text_columns(
        docs.select(key, text), "fingerprint long", lambda: lambda texts: [_fingerprints(texts, words)], text, keep=[key]
    )
    marked = stored(marked, "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct")
    roots = stored(connected_components(link_fingerprints(distinct.select("fingerprint"), bits)), "roots")
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    names = members.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(members.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")


def _fingerprints(texts: Texts, words: int) -> list[int]:
    return [fingerprint(t, words) for t in texts]
