"""Spread documents over shards through a lookup table that changes little when shards come or go."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_table(shards: Sequence[str], slots: int = 65_537) -> list[int]:
    """The shard (by its place in ``shards``) that owns each of a prime number of slots.

    Every shard prefers the slots in an order of its own, drawn from its name,
    and the shards take turns claiming the first one still free. Each thus gets
    an equal share, give or take one slot, and most slots keep their owner when
    the list of shards changes.
    """
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must have different names and be no more than the slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime, so that every step visits all of them")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8]) % slots for d in digests]
    step = [int.from_bytes(d[8:16]) % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def place_in_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = 65_537, null_key: Sequence[str] = ()) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name of ``shards``) to every row.

    A row's slot is a hash of its key; its shard stands in the broadcast table,
    whose size is ``slots`` whatever the number of rows, so nothing is shuffled.
    Rows with equal keys share a shard. Rows without a key are placed by a hash
    of the columns in ``null_key``; if none are given they share one slot.
    Existing columns named ``slot`` or ``shard`` are replaced.
    """
    names = F.split(F.lit("\n".join(shards)), "\n")
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    table = docs.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    table = table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    hashed = F.xxhash64(key)
    if null_key:
        hashed = F.when(F.col(key).isNull(), F.xxhash64(*null_key)).otherwise(hashed)
    rows = docs.drop("slot", "shard").withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), "slot").select(*(c for c in rows.columns if c != "slot"), "slot", "shard")
