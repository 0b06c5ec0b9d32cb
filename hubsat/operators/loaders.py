"""Insert-only vault loaders.

Each loader takes a staged DataFrame (one or several batches, told apart by
their load time) and, optionally, the rows already stored in the target. It
returns **only the rows to insert**. ``existing=None`` means a first load.
Loading several batches at once gives the same rows as loading them one
after another, so the same code serves daily loads and backfills.

Scale notes: hubs, links and tracking rows are grouped aggregates, so Spark
combines repeated keys on the map side before the shuffle and a hot key
never lands whole in one task. Satellites first drop repeated
(key, load time, digest) tuples with a partial aggregate, then compare
successive versions in a window partitioned by the hash key, which only
holds each key's distinct versions. New-key detection is a ``left_anti``
join, which Spark can run as a sort-merge join of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsat.functions.hashing import constant_digest, hash_key, link_hash_key, link_hash_key_of
from hubsat.operators.current import latest_single
from hubsat.operators.staging import all_keys_present
from hubsat.operators.util import broadcast_if_bounded

FIRST_SEEN = "first_seen_ts"


def _first_seen(stage: DataFrame, nk_cols: Sequence[str], ts: str) -> DataFrame:
    """Earliest load time of every key whose parts are all present."""
    return (
        stage.where(all_keys_present(nk_cols))
        .groupBy(*nk_cols)
        .agg(F.min(ts).alias(ts))
    )


def hub_load(
    stage: DataFrame,
    nk_cols: Sequence[str],
    hk: str,
    nk_names: Sequence[str] | None = None,
    *,
    ts: str = "load_ts",
    rsrc: str | None = None,
    existing: DataFrame | None = None,
    parts: int | None = None,
) -> DataFrame:
    """One row per natural key not yet in the hub, stamped with its first load.

    The hash key is computed after grouping, once per distinct key rather than
    once per staged row. With ``parts`` the rows come dealt by hash key into that
    many partitions, of which only natural keys are shuffled. Output: hk, natural
    key, ts, [rsrc], first_seen_ts.
    """
    nk_names = list(nk_names or nk_cols)
    keys = _first_seen(stage, nk_cols, ts)
    if parts:
        keys = keys.repartition(parts, hash_key(keys, nk_cols))
    keys = keys.select("*", hash_key(keys, nk_cols).alias(hk))
    out = keys.select(
        hk,
        *[F.col(c).alias(n) for c, n in zip(nk_cols, nk_names)],
        ts,
        *([F.lit(rsrc).alias("rsrc")] if rsrc is not None else []),
        F.col(ts).alias(FIRST_SEEN),
    )
    if existing is not None:
        out = out.join(existing.select(hk), hk, "left_anti")
    return out


def link_load(
    stage: DataFrame,
    nk_cols: Sequence[str],
    parents: Sequence[tuple[str, Sequence[str]]],
    link_hk: str,
    nk_names: Sequence[str] | None = None,
    *,
    ts: str = "load_ts",
    rsrc: str | None = None,
    existing: DataFrame | None = None,
    parts: int | None = None,
) -> DataFrame:
    """One row per relationship not yet in the link; every natural key must be present.

    ``parents`` lists each parent's hash key name and the natural key columns it
    digests; the link key digests the parents' hash keys in that order. ``parts``
    deals the rows by link key, as in :func:`hub_load`. Output: link hk, parent
    hks, natural keys, ts, [rsrc], first_seen_ts.
    """
    nk_names = list(nk_names or nk_cols)
    pairs = _first_seen(stage, nk_cols, ts)
    if parts:
        pairs = pairs.repartition(parts, link_hash_key_of(pairs, [cols for _, cols in parents]))
    pairs = pairs.select("*", *[hash_key(pairs, cols).alias(name) for name, cols in parents],
                         link_hash_key_of(pairs, [cols for _, cols in parents]).alias(link_hk))
    out = pairs.select(
        link_hk,
        *[p[0] for p in parents],
        *[F.col(c).alias(n) for c, n in zip(nk_cols, nk_names)],
        ts,
        *([F.lit(rsrc).alias("rsrc")] if rsrc is not None else []),
        F.col(ts).alias(FIRST_SEEN),
    )
    if existing is not None:
        out = out.join(existing.select(link_hk), link_hk, "left_anti")
    return out


def link_lookup_load(
    stage: DataFrame,
    nk_col: str,
    lookup_col: str,
    hub: DataFrame,
    hub_nk: str,
    hub_hk: str,
    hk: str,
    link_hk: str,
    *,
    ts: str = "load_ts",
    hub_first_seen: str = FIRST_SEEN,
    out_ts: str = "load_date",
    source: str | None = None,
    out_nk_names: tuple[str, str] | None = None,
    existing: DataFrame | None = None,
    hub_broadcast_rows: int = 100_000,
) -> DataFrame:
    """Relationship whose second parent is looked up in its hub by natural key.

    A staged pair counts from the first load at which the looked-up key is
    already in the hub; pairs whose key is NULL or unknown to the hub are
    dropped. The staged rows are reduced to distinct (pair, load) tuples
    before the lookup join, and the hub is broadcast only when a bounded count
    proves it small.
    """
    a_name, b_name = out_nk_names or (nk_col, lookup_col)
    pairs = (
        stage.where(F.col(nk_col).isNotNull() & F.col(lookup_col).isNotNull())
        .select(nk_col, lookup_col, ts)
        .distinct()
    )
    lookup = hub.select(
        F.col(hub_nk).alias("_hub_nk"),
        F.col(hub_hk).alias(hub_hk),
        F.col(hub_first_seen).alias("_hub_first_seen"),
    )
    lookup = broadcast_if_bounded(lookup, hub_broadcast_rows)
    joined = pairs.join(
        lookup,
        (F.col(lookup_col) == F.col("_hub_nk")) & (F.col("_hub_first_seen") <= F.col(ts)),
        "inner",
    )
    firsts = joined.groupBy(nk_col, lookup_col, hub_hk).agg(F.min(ts).alias(out_ts))
    firsts = firsts.select("*", hash_key(firsts, [nk_col]).alias(hk))
    firsts = firsts.select("*", link_hash_key(firsts, [hk, hub_hk]).alias(link_hk))
    out = firsts.select(
        link_hk,
        hk,
        hub_hk,
        F.col(nk_col).alias(a_name),
        F.col(lookup_col).alias(b_name),
        out_ts,
        *([F.lit(source).alias("source")] if source is not None else []),
    )
    if existing is not None:
        out = out.join(existing.select(link_hk), link_hk, "left_anti")
    return out


def satellite_load(
    stage: DataFrame,
    hk: str,
    diff: str,
    columns: Sequence[str],
    *,
    ts: str = "load_ts",
    existing: DataFrame | None = None,
    one_per_load: bool = False,
) -> DataFrame:
    """New versions of a parent's payload.

    Repeats of (key, load time, digest) are dropped. Staged rows no later
    than the key's newest stored load time are dropped, so a replayed or
    re-run batch inserts nothing. The rest are ordered per key by (load time,
    digest) and a row is kept when its digest differs from its predecessor's;
    the first row's predecessor is the newest stored version. Comparing with
    the newest version only makes A, B, A three versions.

    With ``one_per_load`` a key that comes with several payloads in one load
    keeps the one with the least digest, chosen before versions are compared.

    Only the key, digest and load time of stored rows are read.
    """
    # The payload is a function of (key, load time, digest), so a distinct over
    # the selected columns drops exactly the repeated tuples, as a hash
    # aggregate with map-side combine.
    rows = stage.select(*columns).distinct()
    order = Window.partitionBy(hk).orderBy(F.col(ts), F.col(diff))
    if one_per_load:  # the same partitioning and order serve both windows
        before = F.lag(ts).over(order)
        rows = rows.withColumn("_first", before.isNull() | (before != F.col(ts))).where("_first").drop("_first")
    prev: Column = F.lag(diff).over(order)
    if existing is not None:
        stored = latest_single(existing.select(hk, diff, ts), hk, ts, diff).select(
            hk, F.col(diff).alias("_stored_diff"), F.col(ts).alias("_stored_ts")
        )
        rows = rows.join(stored, hk, "left").where(
            F.col("_stored_ts").isNull() | (F.col(ts) > F.col("_stored_ts"))
        )
        prev = F.coalesce(prev, F.col("_stored_diff"))
    rows = rows.withColumn("_prev_diff", prev)
    changed = F.col("_prev_diff").isNull() | (F.col(diff) != F.col("_prev_diff"))
    return rows.where(changed).select(*columns)


def _digests_per_load(rows: DataFrame, hk: str, diff: str, ts: str) -> DataFrame:
    """How many digests each key has in each load, with the hashes of the first and the last."""
    return rows.select(hk, ts, diff).distinct().groupBy(hk, ts).agg(
        F.count("*").alias("_digests"), F.xxhash64(F.min(diff)).alias("_first"), F.xxhash64(F.max(diff)).alias("_last")
    )


def _newest_digest(loads: DataFrame, hk: str, ts: str) -> DataFrame:
    """(hk, ts, _newest): the hash of the one digest stored last before each load, NULL if there is none or several.

    A load with one digest makes it the newest. Of two digests, one of which is
    the newest, the other one is stored and becomes the newest. Exclusive or
    turns each of a pair into the other, so a running total of the pairs follows
    any number of such changes. Every other load stores several digests.
    """
    order = Window.partitionBy(hk).orderBy(ts)
    digests, first, last = F.col("_digests"), F.col("_first"), F.col("_last")
    changes = F.bit_xor(F.when(digests == 2, first.bitwiseXOR(last))).over(order)
    followed = (
        loads.withColumn("_changes", F.coalesce(changes, F.lit(0)))
        .withColumn("_base", F.last(F.when(digests == 1, first.bitwiseXOR(F.col("_changes"))), ignorenulls=True).over(order))
        .withColumn("_after", F.col("_base").bitwiseXOR(F.col("_changes")))
        .withColumn("_before", F.lag("_after").over(order))
    )
    swapped = (digests == 2) & F.coalesce(F.col("_before").isin(first, last), F.lit(False))
    single = F.last(F.when(digests == 1, True).when(~swapped, False), ignorenulls=True).over(order)
    return followed.withColumn("_single", single).select(
        hk, ts, F.lag(F.when(F.col("_single"), F.col("_after"))).over(order).alias("_newest")
    )


def status_load(
    stage: DataFrame,
    hk: str,
    diff: str,
    columns: Sequence[str],
    *,
    ts: str = "load_ts",
    stored_diff: str | None = None,
    stored_ts: str | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Status rows: every staged row whose digest differs from the newest stored one.

    Repeats are kept. A batch inserts the digests that the newest stored load
    lacks, and what it inserts becomes the newest stored load. A key without a
    single newest digest inserts all rows of its next batch: one that is new, or
    one whose newest stored load holds several digests.

    Rows that are already stored are then taken off by count, so a replay
    inserts nothing, and a load that stopped anywhere is completed by running
    it again. ``stored_diff`` and ``stored_ts`` name the digest and load time
    columns in ``existing`` when they differ from the staged names. Digests are
    never NULL.
    """
    loads = _digests_per_load(stage, hk, diff, ts)
    if existing is not None:
        stored = existing.select(hk, F.col(stored_diff or diff).alias(diff), F.col(stored_ts or ts).alias(ts))
        earlier = stored.join(stage.groupBy(hk).agg(F.min(ts).alias("_from")), hk).where(F.col(ts) < F.col("_from"))
        before = _digests_per_load(earlier, hk, diff, ts)
        newest = before.groupBy(hk).agg(F.max(F.struct(*(c for c in before.columns if c != hk))).alias("_load"))
        loads = loads.unionByName(newest.select(hk, "_load.*"))
    newest = _newest_digest(loads, hk, ts)

    rows = stage.groupBy(*dict.fromkeys([*columns, hk, ts, diff])).agg(F.count("*").alias("_rows")).join(newest, [hk, ts])
    rows = rows.where(F.col("_newest").isNull() | (F.col("_newest") != F.xxhash64(diff)))
    if existing is not None:
        have = stored.groupBy(hk, ts, diff).agg(F.count("*").alias("_have"))
        rows = rows.join(have, [hk, ts, diff], "left").withColumn("_rows", F.col("_rows") - F.coalesce("_have", F.lit(0)))
    missing = rows.where(F.col("_rows") > 0).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
    return missing.select(*columns)


EXISTENCE_LABEL = "RTS_CUSTOMER_EXISTENCE"


def tracking_load(
    stage: DataFrame,
    nk_cols: Sequence[str],
    hk: str,
    *,
    ts: str = "load_ts",
    existing: DataFrame | None = None,
    existing_ts: str = "load_date",
    source: str | None = None,
    label: str = EXISTENCE_LABEL,
) -> DataFrame:
    """One row per key present in each batch, as proof of presence.

    Stored (key, load date) pairs are skipped, so a replayed batch adds
    nothing. Output: natural keys, hk, existence_hashdiff, load_ts, load_date,
    [source].
    """
    seen = (
        stage.where(all_keys_present(nk_cols))
        .select(*nk_cols, ts)
        .distinct()
    )
    seen = seen.select("*", hash_key(seen, nk_cols).alias(hk))
    out = seen.select(
        *nk_cols,
        hk,
        constant_digest(label).alias("existence_hashdiff"),
        F.col(ts).alias("load_ts"),
        F.col(ts).alias("load_date"),
        *([F.lit(source).alias("source")] if source is not None else []),
    )
    if existing is not None:
        stored = existing.select(hk, F.col(existing_ts).alias("load_date"))
        out = out.join(stored, [hk, "load_date"], "left_anti")
    return out
