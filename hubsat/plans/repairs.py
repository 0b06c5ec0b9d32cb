"""Repairs of a stored vault: late and corrected deliveries, refreshed datasets, and proof against the source."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubsat.functions.dates import timestamp_array, timestamp_ntz_lit
from hubsat.operators.current import PRESENT, SOFT_DELETED
from hubsat.operators.loaders import FIRST_SEEN
from hubsat.operators.quality import union_all
from hubsat.operators.staging import any_key_present
from hubsat.plans import marts
from hubsat.plans.model import (
    INCREMENTAL,
    LINK_CUSTOMER_NATION,
    LINKS,
    SAT_CUSTOMER_STATUS,
    SAT_CUSTOMER_TRACKING,
    SATS,
    STAGE_OF_FEED,
    STAGES,
    SatSpec,
    natural_keys,
)
from hubsat.plans.raw_vault import keyed_rows, stage_feed
from hubsat.plans.runner import VaultStore, all_batch_times
from hubsat.sources.feeds import batch_times, newest_batch, only_batch
from hubsat.sources.schemas import FEEDS, LANDED_TS, SNAPSHOT_TS
from hubsat.sources.sinks import stored

# ------------------------------------------------------- corrected stock

STOCK = FEEDS["partsupp"]


def stock_deliveries(feed: DataFrame) -> DataFrame:
    """Per part, supplier and snapshot the payload landed ``first`` and the ``valid`` one, landed last."""
    landed = F.struct(LANDED_TS, F.struct(*STOCK.payload).alias("payload"))
    ends = feed.where(any_key_present(STOCK.keys)).groupBy(*STOCK.keys, SNAPSHOT_TS).agg(F.min(landed).alias("_first"), F.max(landed).alias("_last"))
    later = F.col(f"_last.{LANDED_TS}") > F.col(f"_first.{LANDED_TS}")
    return ends.select(
        *STOCK.keys, SNAPSHOT_TS, F.col("_first.payload").alias("first"),
        F.when(later, F.col("_last.payload")).otherwise(F.col("_first.payload")).alias("valid"),
    )


def correct_stock(store: VaultStore, feed: DataFrame) -> DataFrame:
    """Store the first delivery of every snapshot, merge the later corrections, and list what they changed.

    A correction can make the versions after it appear or vanish, so all
    versions of a corrected link are derived again from its valid rows.
    """
    spec, deliveries = STAGES["stage_partsupp"], stored(stock_deliveries(feed), "deliveries")

    def staged(rows: DataFrame, payload: str) -> DataFrame:
        return stage_feed(rows.select(*STOCK.keys, SNAPSHOT_TS, f"{payload}.*"), spec)

    changed = deliveries.where(~F.col("first").eqNullSafe(F.col("valid")))
    store.load_history(["link_sat_partsupp"], lambda _: staged(deliveries, "first"))
    store.reload_keys(["link_sat_partsupp"], lambda _: staged(deliveries, "valid"), "link_part_supplier_hk", staged(changed, "valid"))
    sides = [F.col(f"{side}.{c}").alias(c.replace("ps_", prefix)) for c in STOCK.payload for prefix, side in (("old_", "first"), ("new_", "valid"))]
    return changed.select(*STOCK.keys, F.col(SNAPSHOT_TS).alias("load_ts"), *sides)


# -------------------------------------------------------- late customers

CUSTOMER_TABLES = ("hub_customer", "sat_customer", SAT_CUSTOMER_TRACKING)
PLACE_TABLES = ("hub_nation", "hub_region", "link_nation_region", "sat_nation", "sat_region")


def repair_late_customers(store: VaultStore, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Load each snapshot without the rows that landed after the next one, add those, and list corrected statuses.

    ``feeds`` has customers, nations and regions. Customers with a late row are
    loaded again from all their rows; then the dimension is rebuilt.
    """
    calendar = timestamp_array(batch_times(feeds["customer"]))
    following = F.get(calendar, F.array_position(calendar, F.col(SNAPSHOT_TS)).cast("int"))
    on_time = F.coalesce(F.col(LANDED_TS) < following, F.lit(True))
    rows = feeds["customer"].where(F.col("c_custkey").isNotNull())
    tables = {STAGE_OF_FEED[n]: stage_feed(feeds[n], STAGES[STAGE_OF_FEED[n]]) for n in ("nation", "region")}

    def staged(customers: DataFrame) -> DataFrame:
        return stage_feed(customers, STAGES["stage_customer"])

    store.load_history(CUSTOMER_TABLES + PLACE_TABLES, (tables | {"stage_customer": staged(rows.where(on_time))}).__getitem__)
    store.reload_keys(CUSTOMER_TABLES, lambda _: staged(rows), "customer_hk", staged(rows.where(~on_time)))
    store.replace("dim_customer", marts.dim_customer(store.table))

    seen = rows.groupBy("c_custkey").agg(  # sets of load times, one for each load at most
        F.collect_set(SNAPSHOT_TS).alias("_all"), F.collect_set(F.when(on_time, F.col(SNAPSHOT_TS))).alias("_on_time")
    )

    def status(times: str):
        earlier = F.exists(times, lambda t: t < F.col("load_ts"))
        return F.when(F.array_contains(times, F.col("load_ts")), PRESENT).when(earlier, SOFT_DELETED)

    loads = seen.where(F.size("_all") > F.size("_on_time")).withColumn("load_ts", F.explode(calendar))
    found = loads.select("c_custkey", "load_ts", status("_on_time").alias("reported_status"), status("_all").alias("corrected_status"))
    return found.where(~F.col("reported_status").eqNullSafe(F.col("corrected_status")))


# ------------------------------------------------------ one dataset anew

def refresh_changes(store: VaultStore, feeds: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Refresh one dataset from the newest snapshot; list members of the dimensions whose number of rows changes."""

    def members(column: str) -> DataFrame:
        rows = union_all(
            store.table(dimension).select(F.lit(dimension).alias("dataset"), F.col(key).cast("long").alias("natural_key"))
            for dimension, key in (("dim_customer", "customer_nk"), ("dim_supplier", "supplier_nk"))
        )
        return rows.groupBy("dataset", "natural_key").agg(F.count("*").alias(column))

    before = stored(members("rows_before"), "members")
    store.refresh(feeds, [name])
    both = before.join(members("rows_after"), ["dataset", "natural_key"], "full").fillna(0, ["rows_before", "rows_after"])
    return both.where("rows_before <> rows_after")


# --------------------------------------------------- vault against source

RECONCILED = ("sat_region", "sat_nation", "sat_customer", "sat_supplier", "sat_part", "sat_partsupp", "sat_order")


def _reconcile(satellite: DataFrame, feed: DataFrame, spec: SatSpec) -> DataFrame:
    """Keys per snapshot, those that the satellite lacks, and those for which it holds other payloads.

    Each stored version is spread over the snapshots from its load to the key's
    next one. Source and vault rows then meet in counts by key and payload
    digest, so neither a join nor a whole payload is shuffled.
    """
    times = batch_times(feed)
    calendar, keys = timestamp_array(times), list(spec.key_cols)
    digest = F.sha2(F.to_json(F.struct(*spec.payload)), 256).alias("_payload")

    source = keyed_rows(stage_feed(feed, STAGES[spec.stage]), spec).select(*keys, F.col("load_ts").alias(SNAPSHOT_TS), digest, F.lit(1).alias("_source"), F.lit(0).alias("_vault"))
    versions = satellite.select(*keys, F.array_position(calendar, F.col("load_ts")).cast("int").alias("_at"), digest)
    later = Window.partitionBy(*keys).orderBy("_at").rangeBetween(1, Window.unboundedFollowing)
    until = F.coalesce(F.min("_at").over(later), F.lit(len(times) + 1))
    held = versions.withColumn("_until", until).select(
        *keys, F.explode(F.slice(calendar, F.col("_at"), F.col("_until") - F.col("_at"))).alias(SNAPSHOT_TS), "_payload", F.lit(0).alias("_source"), F.lit(1).alias("_vault")
    )
    payloads = source.unionByName(held).groupBy(*keys, SNAPSHOT_TS, "_payload").agg(F.max("_source").alias("_source"), F.max("_vault").alias("_vault"))
    by_key = payloads.groupBy(*keys, SNAPSHOT_TS).agg(
        F.max("_source").alias("_source"), F.max("_vault").alias("_vault"), F.max(F.col("_source") * F.col("_vault")).alias("_both")
    )
    return by_key.groupBy(SNAPSHOT_TS).agg(
        F.sum("_source").alias("keys"), F.count_if(F.expr("_source = 1 AND _vault = 0")).alias("missing_keys"), F.count_if(F.expr("_source = 1 AND _vault = 1 AND _both = 0")).alias("differing_keys")
    )


def reconcile_with_source(store: VaultStore, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Whether the stored satellites reproduce every snapshot: per feed and snapshot, keys missing or differing."""
    return union_all(
        _reconcile(store.table(name), feeds[feed], SATS[name]).select(F.lit(FEEDS[feed].table).alias("table_name"), SNAPSHOT_TS, "keys", "missing_keys", "differing_keys")
        for name in RECONCILED
        for feed in [STAGES[SATS[name].stage].feed]
    )


def load_satellites(store: VaultStore, feeds: Mapping[str, DataFrame]) -> None:
    """Load the reconciled satellites batch by batch."""
    for batch_ts in all_batch_times(feeds):
        store.stage_batch({n: only_batch(df, batch_ts) for n, df in feeds.items()})
        store.load_incremental(RECONCILED)


# ------------------------------------------------------ a load withdrawn

SIGHTINGS = tuple(name for name in INCREMENTAL if name.startswith("hub_") or name in LINKS)


def withdraw_load(store: VaultStore, feeds: Mapping[str, DataFrame], moment: dt.datetime) -> DataFrame:
    """Take one load out of a vault as if its snapshot had never come; list keys whose first sighting changes.

    Only keys with a row of that load can change: they are loaded again from the
    other snapshots in ``feeds``. All tables are published at once, and a second
    run changes nothing.
    """
    others = {n: df.where(F.col(SNAPSHOT_TS) != timestamp_ntz_lit(moment)) for n, df in feeds.items()}
    staged = {spec.name: stage_feed(others[spec.feed], spec) for spec in STAGES.values()}

    def sightings(source: VaultStore) -> DataFrame:
        return union_all(
            source.table(name).select(F.lit(name).alias("dataset"), F.concat_ws("-", *(F.col(c).cast("string") for c in natural_keys(name))).alias("natural_key"), FIRST_SEEN)
            for name in SIGHTINGS
        )

    before = stored(sightings(store).where(F.col(FIRST_SEEN) == timestamp_ntz_lit(moment)).withColumnRenamed(FIRST_SEEN, "old_first_seen_ts"), "withdrawn")
    draft = store.draft()
    draft.reload_loads([n for n in INCREMENTAL if n != LINK_CUSTOMER_NATION], staged.__getitem__, moment)
    draft.renew(LINK_CUSTOMER_NATION, staged.__getitem__)  # a nation seen later moves all its customers' links
    draft.stage_batch({n: newest_batch(df) for n, df in others.items()})
    draft.rebuild()
    store.publish(draft)
    after = sightings(store).withColumnRenamed(FIRST_SEEN, "new_first_seen_ts")
    return before.join(after, ["dataset", "natural_key"], "left")


# ------------------------------------------------------ customers erased

def erase_left_customers(store: VaultStore) -> DataFrame:
    """Erase the personal data of customers whom the newest load lacks; list them with the orders that stay.

    Their rows leave the stage, the satellites and what is built on them. Hubs,
    links, tracking and orders keep theirs. Old loads that are run again don't
    bring the data back, but a later one that has the customer does. Parts that
    are no longer read stay in the vault's folder until its owner removes them.
    """
    left = store.table("bdv_customer_actual").where(F.col("customer_status") == SOFT_DELETED)
    left = stored(left.select("customer_hk", F.col("customer_nk").alias("c_custkey"), F.col("last_seen_date").alias("last_seen_ts")), "erased")
    newest = store.table(SAT_CUSTOMER_TRACKING).agg(F.max("load_date")).scalar()
    draft = store.draft()
    draft.remember_erased(left.select("customer_hk", newest.alias("erased_until")))
    draft.replace("stage_customer", store.table("stage_customer").join(left, "customer_hk", "left_anti"), "load_ts")
    draft.drop_keys(["sat_customer", SAT_CUSTOMER_STATUS], "customer_hk", left)
    if store.read("dim_customer") is not None:
        draft.rebuild()
    store.publish(draft)
    orders = store.table("link_customer_order").groupBy(F.col("customer_nk").alias("c_custkey")).agg(F.count("*").alias("orders_kept"))
    return left.join(orders, "c_custkey", "left").select("c_custkey", "last_seen_ts", F.coalesce("orders_kept", F.lit(0)).alias("orders_kept"))
