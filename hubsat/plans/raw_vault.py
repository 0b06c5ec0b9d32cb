"""Stages and raw-vault datasets of the order warehouse.

``raw_vault_rows(name, stage, existing)`` returns what a load inserts into one
incremental dataset (or the whole content of a rebuilt one). With every
batch staged and no stored rows it returns the dataset's full content, which
equals loading the batches one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsat.functions.hashing import hash_key, hashdiff, link_hash_key_of
from hubsat.operators import loaders
from hubsat.operators.staging import LOAD_TS, RSRC, add_hashes, stamp_metadata, valid_keys
from hubsat.plans.model import (
    ANY_KEY,
    HUBS,
    LINK_CUSTOMER_NATION,
    LINKS,
    PRESENT_KEY,
    SAT_CUSTOMER_STATUS,
    SAT_CUSTOMER_TRACKING,
    SATS,
    STAGES,
    SatSpec,
    StageSpec,
)
from hubsat.sources.feeds import newest_batch
from hubsat.sources.schemas import FEEDS, SNAPSHOT_TS

StageLookup = Callable[[str], DataFrame]


def stage_feed(feed_df: DataFrame, spec: StageSpec) -> DataFrame:
    """Stage a feed: declared columns, load time = snapshot time, source label, digests."""
    feed = FEEDS[spec.feed]
    return with_digests(stamp_metadata(feed_df, feed.columns, F.col(SNAPSHOT_TS), spec.rsrc), spec)


def without_digests(stage: DataFrame, spec: StageSpec) -> DataFrame:
    """What a stage's digests are made of, and its load metadata."""
    return stage.select(*FEEDS[spec.feed].columns, LOAD_TS, RSRC)


def with_digests(rows: DataFrame, spec: StageSpec, key: str | None = None, parts: int = 0) -> DataFrame:
    """Add a stage's digests; with a ``key``, deal the rows by that hash key into ``parts`` partitions first.

    Digests are as long as many a row and hardly compress, so they are better
    made after a shuffle than sent through it. The key is made straight from the
    columns that deal the rows, by which Spark knows how they lie.
    """
    if key is None:
        return add_hashes(rows, spec.hash_keys, spec.link_keys, spec.diff)
    natural, links = dict(spec.hash_keys), dict(spec.link_keys)
    by = link_hash_key_of(rows, [natural[hk] for hk in links[key]]) if key in links else hash_key(rows, natural[key])
    rows = rows.drop(RSRC).repartition(parts, by).select("*", F.lit(spec.rsrc).alias(RSRC), by.alias(key))
    return add_hashes(rows, [k for k in spec.hash_keys if k[0] != key], [k for k in spec.link_keys if k[0] != key], spec.diff)


def as_stored(name: str, rows: DataFrame) -> DataFrame:
    """A link or rebuilt satellite without the digests that :func:`as_read` makes of its other columns."""
    if name in LINKS:
        return rows.drop(*(hk for hk, _ in LINKS[name].parents))
    return rows.drop(SATS[name].diff) if name in SATS and SATS[name].rebuilt else rows


def as_read(name: str, rows: DataFrame) -> DataFrame:
    """What :func:`as_stored` was given; tables stored with these digests are read alike."""
    rows = as_stored(name, rows)
    if name in LINKS:
        spec = LINKS[name]
        natural = dict(zip(spec.nk_cols, spec.nk_names))
        parents = [hash_key(rows, [natural[c] for c in cols]).alias(hk) for hk, cols in spec.parents]
        return rows.select(spec.hk, *parents, *(c for c in rows.columns if c != spec.hk))
    if name in SATS and SATS[name].rebuilt:
        return rows.select("*", hashdiff(rows, SATS[name].payload).alias(SATS[name].diff)).select(*SATS[name].columns)
    return rows


def valid_key_view(stage: DataFrame, spec: StageSpec) -> DataFrame:
    return valid_keys(stage, spec.valid_key, spec.valid_placeholder)


def _existing(existing: Mapping[str, DataFrame] | None, name: str) -> DataFrame | None:
    if existing is None:
        return None
    return existing.get(name)


def hub_rows(name: str, stage: StageLookup, existing=None, parts: int | None = None) -> DataFrame:
    spec = HUBS[name]
    if spec.rebuilt:
        # The line-item hub is rebuilt from the newest batch with a text key.
        rows = loaders.hub_load(newest_batch(stage(spec.stage), "load_ts"), spec.nk_cols, spec.hk,
                                rsrc=spec.rsrc, parts=parts)
        return rows.select(
            spec.hk,
            F.concat_ws("-", *[F.col(c).cast("string") for c in spec.nk_cols]).alias(spec.nk_name),
            "load_ts", "rsrc", "first_seen_ts",
        )
    return loaders.hub_load(stage(spec.stage), spec.nk_cols, spec.hk, [spec.nk_name],
                            rsrc=spec.rsrc, existing=_existing(existing, name), parts=parts)


def link_rows(name: str, stage: StageLookup, existing=None, hub_nation: DataFrame | None = None,
              parts: int | None = None) -> DataFrame:
    if name == LINK_CUSTOMER_NATION:
        return loaders.link_lookup_load(
            stage("stage_customer"), "c_custkey", "c_nationkey", hub_nation,
            hub_nk="nation_nk", hub_hk="nation_hk", hk="customer_hk",
            link_hk="customer_nation_pk", source="CUSTOMER_SOURCE",
            out_nk_names=("customer_nk", "nation_nk"),
            existing=_existing(existing, name),
        )
    spec = LINKS[name]
    return loaders.link_load(stage(spec.stage), spec.nk_cols, spec.parents, spec.hk, spec.nk_names,
                             rsrc=spec.rsrc, existing=_existing(existing, name), parts=parts)


def keyed_rows(rows: DataFrame, spec: SatSpec) -> DataFrame:
    """The staged rows whose key a satellite accepts."""
    if spec.key_filter == ANY_KEY:
        return rows.where(F.col(spec.hk).isNotNull())
    return valid_keys(rows, spec.key_cols[0], None if spec.key_filter == PRESENT_KEY else -1)


def sat_rows(name: str, stage: StageLookup, existing=None, parts: int | None = None) -> DataFrame:
    if name == SAT_CUSTOMER_STATUS:
        return status_rows(stage, existing, parts)
    if name == SAT_CUSTOMER_TRACKING:
        return loaders.tracking_load(stage("stage_customer"), ["c_custkey"], "customer_hk",
                                     source="CUSTOMER_SOURCE",
                                     existing=_existing(existing, name))
    spec = SATS[name]
    rows = stage(spec.stage)
    if spec.rebuilt:
        rows = newest_batch(rows, "load_ts")  # before keys are judged, so that an older batch never stands in
    rows = keyed_rows(rows, spec)
    if parts:
        rows = with_digests(without_digests(rows, STAGES[spec.stage]), STAGES[spec.stage], spec.hk, parts)
    if spec.rebuilt:
        # No history: every distinct payload of each key in the newest batch.
        return rows.select(*spec.columns).distinct()
    return loaders.satellite_load(rows, spec.hk, spec.diff, spec.columns,
                                  existing=_existing(existing, name), one_per_load=spec.one_per_load)


def status_rows(stage: StageLookup, existing=None, parts: int | None = None) -> DataFrame:
    rows = stage("stage_customer").where(F.col("c_custkey").isNotNull())
    if parts:  # a payload is longer than its digest, which is shuffled as bytes
        by = hash_key(rows, ["c_custkey"])
        rows = rows.select("c_custkey", "c_mktsegment", "load_ts", F.unhex("customer_hashdiff").alias("_digest")).repartition(parts, by)
        rows = rows.select("*", by.alias("customer_hk"), F.lower(F.hex("_digest")).alias("customer_hashdiff")).drop("_digest")
    cols = ["c_custkey", "customer_hk", "customer_hashdiff", "c_mktsegment", "load_ts"]
    inserted = loaders.status_load(
        rows, "customer_hk", "customer_hashdiff", cols,
        stored_diff="customer_status_hashdiff", stored_ts="load_date",
        existing=_existing(existing, SAT_CUSTOMER_STATUS),
    )
    return inserted.select(
        "c_custkey",
        "customer_hk",
        F.col("customer_hashdiff").alias("customer_status_hashdiff"),
        F.col("c_mktsegment").alias("customer_status_code"),
        F.col("load_ts").alias("status_effective_date"),
        F.col("load_ts").alias("load_date"),
        F.lit("CUSTOMER_SOURCE").alias("source"),
    )


def raw_vault_rows(name: str, stage: StageLookup, existing=None,
                   hub_nation: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Rows one load writes into a raw-vault dataset.

    With ``parts`` hubs, links and versioned or rebuilt satellites come dealt by
    hash key into that many partitions, after a shuffle without digests.
    """
    if name in HUBS:
        return hub_rows(name, stage, existing, parts)
    if name in LINKS or name == LINK_CUSTOMER_NATION:
        return link_rows(name, stage, existing, hub_nation, parts)
    return sat_rows(name, stage, existing, parts)


__all__ = [
    "STAGES",
    "as_read",
    "as_stored",
    "raw_vault_rows",
    "stage_feed",
    "valid_key_view",
    "with_digests",
    "without_digests",
]
