"""Trie of the turns that conversations begin with, to see what a shared prompt cache would save.

Turns are hashed in blocks of fixed length. Conversations are grouped by their
successive blocks first, so that all which share a block are one row from then
on. Turn boundaries are merged only inside blocks that have siblings, since a
block without any has the same members at each of its turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsat.llm.common import with_positions
from hubsat.sources.sinks import stored

#: Turns in a block, and blocks whose digests one task adds up at a time.
BLOCK, STRETCH = 8, 4096
#: Conversation ids are joined to text in ranges of this many bits, so that no task gathers all that end alike.
ENDS_BITS = 12
NODE = ["depth", "a", "b"]


def _signed_turns(turns: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """Depth, size and digest of each turn; ``a`` and ``b`` are 128 bits over its depth and contents."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    hashed = turns.select(
        F.col(conversation).cast("long").alias("conversation"), F.col(order).alias("order"),
        F.xxhash64(*said).alias("x"), F.xxhash64(F.lit(1), *said).alias("y"), F.octet_length(said[1]).cast("long").alias("size"),
    )
    placed = with_positions(hashed, ["conversation"], ["order", "x", "y"], "place")
    return placed.select(
        "conversation", (F.col("place") + 1).alias("depth"), "size",
        F.xxhash64("place", "x", "y").alias("a"), F.xxhash64("y", "place", "x").alias("b"),
    )


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's blocks with the digest of all turns before them.

    A prefix's digest is the exclusive or of its turns', so those of long
    conversations are added up in stretches.
    """
    block = ((F.col("depth") - 1) / BLOCK).cast("long").alias("block")
    blocks = stored(turns.groupBy("conversation", block).agg(
        F.array_sort(F.collect_list(F.struct("depth", "a", "b", "size"))).alias("turns"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    ).withColumn("stretch", (F.col("block") / STRETCH).cast("long")), "blocks")

    def earlier(of: list[str], order: str) -> list[Column]:
        before = Window.partitionBy(*of).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.bit_xor(c).over(before), F.lit(0).cast("long")) for c in "ab"]

    whole = blocks.groupBy("conversation", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    far = whole.select("conversation", "stretch", *(c.alias(f"far_{n}") for n, c in zip("ab", earlier(["conversation"], "stretch"))))
    near = blocks.select("*", *(c.alias(f"near_{n}") for n, c in zip("ab", earlier(["conversation", "stretch"], "block"))))
    joined = near.join(far, ["conversation", "stretch"])
    before = {f"before_{n}": F.col(f"near_{n}").bitwiseXOR(F.col(f"far_{n}")) for n in "ab"}
    return joined.withColumns(before).select("conversation", "block", "turns", "before_a", "before_b", *(F.col(n).bitwiseXOR(F.col(f"before_{n}")).alias(n) for n in "ab"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row per distinct prefix: its digest and its parent's, size of the last turn, members and the smallest of them."""
    groups = stored(blocks.groupBy("block", "before_a", "before_b", "a", "b").agg(
        F.count("*").alias("members"), F.min("conversation").alias("owner"), F.first("turns").alias("turns")
    ), "groups")
    alone = groups.groupBy("block", "before_a", "before_b").agg(F.count("*").alias("siblings"), F.min("a").alias("a"), F.min("b").alias("b"))
    alone = alone.where("siblings = 1").select("block", "a", "b", F.lit(True).alias("alone"))

    def upto(name: str, place: Column) -> Column:
        return F.aggregate(F.slice("turns", F.lit(1), place), F.col(f"before_{name}"), lambda sofar, turn: sofar.bitwiseXOR(turn[name]))

    place = F.col("at").cast("int")
    turns = groups.join(alone, ["block", "a", "b"], "left").select(
        "members", "owner", "alone", "turns", "before_a", "before_b", F.posexplode("turns").alias("at", "turn")
    ).select(
        F.col("turn.depth").alias("depth"), upto("a", place + 1).alias("a"), upto("b", place + 1).alias("b"),
        upto("a", place).alias("up_a"), upto("b", place).alias("up_b"), F.col("turn.size").alias("size"), "members", "owner", "alone",
    )
    merged = turns.where("alone is null").groupBy(*NODE, "up_a", "up_b", "size").agg(F.sum("members").alias("members"), F.min("owner").alias("owner"))
    return merged.unionByName(turns.where("alone").select(merged.columns))


def _summed_below(nodes: DataFrame) -> DataFrame:
    """Add ``n_leaves`` and ``saved`` over each node's subtree.

    In each step a node passes its sums to the ancestor twice as far up as in
    the step before, so a conversation of n turns takes log2(n) steps.
    """
    far, deepest = 1, nodes.agg(F.max("depth")).first()[0]
    while far <= deepest:
        passed = nodes.where(F.col("depth") >= far).groupBy((F.col("depth") - far).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        next_up = nodes.where(F.col("depth") >= far).select((F.col("depth") + far).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("up_a").alias("next_a"), F.col("up_b").alias("next_b"))
        both = nodes.join(passed, NODE, "left")
        far *= 2
        if far <= deepest:
            both = both.join(next_up, ["depth", "up_a", "up_b"], "left").drop("up_a", "up_b").withColumnsRenamed({"next_a": "up_a", "next_b": "up_b"})
        nodes = stored(both.select(
            *NODE, "up_a", "up_b", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"), (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")
        ), "sums")
    return nodes.drop("up_a", "up_b")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted parts joined by commas; only the digest so far is held."""
    import hashlib

    node = state = None
    done: list[tuple] = []
    names = [*NODE, "ends_sha256"]
    for batch in batches:
        for *at, _, part in zip(*(column.to_pylist() for column in batch.columns)):
            if at != node:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = at, hashlib.sha256(part.encode())
            else:
                state.update(b"," + part.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
            done = []
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], names=names)


def _ends(lasts: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node, in numeric order."""
    chunks = lasts.groupBy(*NODE, F.shiftright("conversation", ENDS_BITS).alias("range")).agg(F.array_sort(F.collect_list("conversation")).alias("ids"))
    chunks = chunks.select(*NODE, "range", F.array_join("ids", ",").alias("ids"))
    return chunks.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation begins with, the empty one included.

    Returns ``conv_id``, the smallest conversation that begins so, and ``depth``,
    the number of turns, which identify the node together; ``parent_conv_id``;
    ``n_convs``, the conversations that begin so; ``n_children``; ``n_leaves``,
    the nodes without children in the subtree; ``saved_tokens``, the UTF-8 bytes
    of text that the subtree's members share with another one, each turn counted once
    for every member but one; and ``ends_sha256``, a digest of the ids of the
    conversations that end here.

    Turns are ordered by ``order``, NULL first, then by a hash of their
    contents; numbers may have gaps and ties. NULL roles and texts are empty. Conversation
    ids are whole numbers; rows without one are left out. ``conversations`` may
    hold ids without turns in the same column; they begin and end with the empty
    sequence. Without conversations there are no rows.
    """
    turns = turns.where(F.col(conversation).isNotNull())
    known = turns if conversations is None else conversations.where(F.col(conversation).isNotNull())
    signed = _signed_turns(turns, conversation, order, role, text)
    blocks = stored(_blocks(signed), "prefixes")
    ids = [known.select(F.col(conversation).cast("long").alias("conversation")), blocks.select("conversation")]
    everyone = stored(ids[0].unionByName(ids[1]).distinct(), "conversations")

    nothing = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "size")]
    root = everyone.agg(F.count("*").alias("members"), F.min("conversation").alias("owner")).where("members > 0").select(*nothing, "members", "owner")
    nodes = stored(_nodes(blocks).unionByName(root), "nodes")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    own = nodes.select(*NODE, "up_a", "up_b", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("members") - 1) * F.col("size")).alias("saved"))
    if nodes.isEmpty():
        sums = own.drop("up_a", "up_b")
    else:
        sums = _summed_below(own)

    last = blocks.groupBy("conversation").agg(F.max(F.struct(F.col("block"), F.element_at("turns", -1)["depth"].alias("depth"), "a", "b")).alias("last"))
    lasts = everyone.join(last, "conversation", "left").select("conversation", *(F.coalesce(f"last.{c}", F.lit(0).cast("long")).alias(c) for c in NODE))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("owner").alias("parent"))
    found = nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(sums, NODE).join(_ends(lasts), NODE, "left")
    return found.select(
        F.col("owner").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("members").alias("n_convs"), "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
