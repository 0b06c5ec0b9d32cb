"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree for each group (such as a source), and the
groups' roots are the leaves of a tree on top. A level is built by a self-join:
every node sends its digest to the computed places of its siblings, a node joins
what has come to its own place, and the nodes in slot zero emit the parents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubsat.llm.common import with_positions
from hubsat.sources.sinks import stored

FANOUT = 16
PROOF = "array<struct<before: binary, after: binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, in lowercase hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each is its length in UTF-8 bytes, a colon and its text, or a dash for NULL."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(part, values))


def _digits(value: Column) -> Column:
    return F.lower(F.hex(value))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with the siblings of its proof; it equals the dataset's unless something differs."""
    return F.aggregate(proof, leaf, lambda own, level: digest(_digits(level["before"]), own, _digits(level["after"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: _digits(F.concat(level["before"], level["after"]))), ""), 256)


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each node with its siblings' digests ``before`` and ``after`` it, joined at computed places.

    A sibling's place differs from the node's in its slot alone. Digests are
    gathered by receiver, at most ``fanout`` - 1 for each.
    """
    run = F.col("place") - F.col("place") % fanout
    others = F.filter(F.sequence(run, F.least(run + fanout, F.col("nodes")) - 1), lambda place: place != F.col("place"))
    sent = nodes.select("tree", F.explode(others).alias("to"), F.col("place").alias("from"), "hash")

    def side(condition: str, name: str) -> Column:
        return F.expr(f"listagg(CASE WHEN {condition} THEN hash END) WITHIN GROUP (ORDER BY from)").alias(name)

    received = sent.groupBy("tree", F.col("to").alias("place")).agg(side("from < to", "before"), side("from > to", "after"))
    empty = F.lit(b"")
    joined = nodes.join(received, ["tree", "place"], "left")
    return joined.withColumns({side: F.coalesce(side, empty) for side in ("before", "after")})


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees that ``nodes`` are the leaves of, with siblings, and the roots.

    ``nodes`` has ``tree, place, nodes`` (how many the tree has on this level)
    and ``hash``. Roots come as ``tree, hash, height``. There are as many levels
    as the largest tree needs.
    """
    largest, levels, roots = nodes.agg(F.max("nodes")).first()[0] or 0, [], []
    while True:
        roots.append(nodes.where("nodes = 1").select("tree", "hash", F.lit(len(levels)).alias("height")))
        if largest <= 1:
            return levels, reduce(DataFrame.unionByName, roots)
        levels.append(stored(_with_siblings(nodes.where("nodes > 1"), fanout), "level"))
        parent = digest(_digits(F.col("hash")), _digits(F.col("after")))
        nodes = levels[-1].where(F.col("place") % fanout == 0).select(
            "tree", (F.col("place") / fanout).cast("long").alias("place"), F.ceil(F.col("nodes") / fanout).alias("nodes"), F.unhex(parent).alias("hash")
        )
        largest = -(-largest // fanout)


def _proofs(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """Hand the proofs of ``roots`` down to the leaves, level by level.

    ``roots`` has ``tree, height, proof``; its other columns are passed on.
    """
    passed = [c for c in roots.columns if c not in ("tree", "height")]
    above = None
    for height in reversed(range(len(levels))):
        tops = roots.where(F.col("height") == height + 1).select("tree", F.lit(0).cast("long").alias("parent"), *passed)
        parents = tops if above is None else tops.unionByName(above.select("tree", F.col("place").alias("parent"), *passed))
        parents = parents.withColumnRenamed("proof", "rest")
        level = levels[height].withColumn("parent", (F.col("place") / fanout).cast("long"))
        own = F.array(F.struct("before", "after"))
        above = level.join(parents, ["tree", "parent"]).drop("parent").withColumn("proof", F.concat(own, "rest").cast(PROOF))
    lone = leaves.where("nodes = 1").join(roots.drop("height"), "tree")
    carried = [c for c in leaves.columns if c not in passed]
    lone = lone.select(*carried, *passed)
    return lone if above is None else lone.unionByName(above.select(*carried, *passed))


def prove_rows(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """Add to every row the root of its group, ``subroot``, the dataset's ``root``, and its ``proof``.

    ``leaf`` names a column made by :func:`leaf_digest`. A group's rows are its
    tree's leaves in the order of ``order``, then of their digests; NULLs come
    first, also among groups. Every run of ``fanout`` nodes becomes one parent;
    the last run may be shorter. A tree of one leaf is that leaf. ``proof``
    lists the siblings' digests before and after the row's branch, from the leaf
    up to the root. Equal rows are leaves of their own. An empty table stays
    empty. Existing columns with the names of the new ones are replaced.

    No task holds a group or its tree, only runs of ``fanout`` nodes.
    """
    new = ("subroot", "root", "proof")
    kept = [c for c in rows.columns if c.lower() not in new]
    packed = rows.select(F.struct(*kept).alias("row"), F.col(group).cast("string").alias("group"), F.col(order).alias("order"), F.unhex(leaf).alias("hash"))
    leaves = with_positions(packed, ["group"], ["order", "hash"], "place")
    groups = with_positions(leaves.groupBy("group").agg(F.count("*").alias("nodes")), [], ["group"], "tree")
    leaves = leaves.join(groups, leaves["group"].eqNullSafe(groups["group"])).select("tree", "place", "nodes", "hash", "row")
    levels, subroots = _grow(leaves, fanout)

    subroots = stored(subroots, "subroots")
    count = groups.count()
    upper = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("nodes"), "hash")
    upper_levels, top = _grow(upper, fanout)
    top = top.select("tree", "height", F.array().cast(PROOF).alias("proof"), F.lower(F.hex("hash")).alias("root"))
    proven = _proofs(upper, upper_levels, top, fanout).select(F.col("place").alias("tree"), "proof", "root")
    subroots = subroots.join(proven, "tree").select("tree", "height", "proof", F.lower(F.hex("hash")).alias("subroot"), "root")

    found = _proofs(leaves, levels, subroots, fanout)
    return found.select("row.*", *new)
