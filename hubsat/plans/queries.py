"""Ready-made jobs over a folder of source feeds.

Each function takes a Spark session and the folder holding the eight
``*_snapshots`` Parquet feeds, and returns a lazy DataFrame. Vault datasets
are computed over every batch at once (equal to loading the batches one after
another); scenario jobs (``vault_*``, ``batch_replay_noop``) run real loads
into a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubsat.operators import history, quality
from hubsat.plans import checks, marts, monitoring, repairs, sales
from hubsat.plans.customer_history import dim_customer_history as customer_history
from hubsat.plans.model import (
    INCREMENTAL,
    LINK_CUSTOMER_NATION,
    LINK_CUSTOMER_NATION_PARENTS,
    LINKS,
    VAULT_AND_MARTS,
    catalog,
    natural_keys,
    report_sort_key,
)
from hubsat.plans.runner import VaultStore, all_batch_times, counts_frame
from hubsat.plans.vault import LazyVault
from hubsat.sources.feeds import batch_times, only_batch, read_feed, read_feeds
from hubsat.sources.schemas import FEED_ORDER, FEEDS

AS_OF_DEFAULT = dt.datetime(2026, 1, 6, 12, 0)


def _vault(spark: SparkSession, source_dir: str) -> LazyVault:
    return LazyVault.from_source(spark, source_dir)


def dataset(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any dataset of the warehouse by name, over every batch of the feeds."""
    return _vault(spark, source_dir).table(name)


# ------------------------------------------------------------------ stages

def stage_customer(spark, source_dir): return dataset(spark, source_dir, "stage_customer")
def stage_orders(spark, source_dir): return dataset(spark, source_dir, "stage_orders")
def stage_lineitem(spark, source_dir): return dataset(spark, source_dir, "stage_lineitem")
def stage_part(spark, source_dir): return dataset(spark, source_dir, "stage_part")
def stage_supplier(spark, source_dir): return dataset(spark, source_dir, "stage_supplier")
def stage_partsupp(spark, source_dir): return dataset(spark, source_dir, "stage_partsupp")
def stage_nation(spark, source_dir): return dataset(spark, source_dir, "stage_nation")
def stage_region(spark, source_dir): return dataset(spark, source_dir, "stage_region")


# ------------------------------------------------------ valid-key views
# Stage rows whose first key is present and (except nation and region) not
# the -1 placeholder: the input of the standard satellites.

def stg_customer_valid_keys(spark, source_dir): return dataset(spark, source_dir, "stg_customer_valid_keys")
def stg_orders_valid_keys(spark, source_dir): return dataset(spark, source_dir, "stg_orders_valid_keys")
def stg_lineitem_valid_keys(spark, source_dir): return dataset(spark, source_dir, "stg_lineitem_valid_keys")
def stg_part_valid_keys(spark, source_dir): return dataset(spark, source_dir, "stg_part_valid_keys")
def stg_supplier_valid_keys(spark, source_dir): return dataset(spark, source_dir, "stg_supplier_valid_keys")
def stg_partsupp_valid_keys(spark, source_dir): return dataset(spark, source_dir, "stg_partsupp_valid_keys")
def stg_nation_valid_keys(spark, source_dir): return dataset(spark, source_dir, "stg_nation_valid_keys")
def stg_region_valid_keys(spark, source_dir): return dataset(spark, source_dir, "stg_region_valid_keys")


# -------------------------------------------------------------------- hubs

def hub_customer(spark, source_dir): return dataset(spark, source_dir, "hub_customer")
def hub_order(spark, source_dir): return dataset(spark, source_dir, "hub_order")
def hub_part(spark, source_dir): return dataset(spark, source_dir, "hub_part")
def hub_supplier(spark, source_dir): return dataset(spark, source_dir, "hub_supplier")
def hub_nation(spark, source_dir): return dataset(spark, source_dir, "hub_nation")
def hub_region(spark, source_dir): return dataset(spark, source_dir, "hub_region")
def hub_lineitem(spark, source_dir): return dataset(spark, source_dir, "hub_lineitem")


# ------------------------------------------------------------------- links

def link_customer_order(spark, source_dir): return dataset(spark, source_dir, "link_customer_order")
def link_order_lineitem(spark, source_dir): return dataset(spark, source_dir, "link_order_lineitem")
def link_part_supplier(spark, source_dir): return dataset(spark, source_dir, "link_part_supplier")
def link_nation_region(spark, source_dir): return dataset(spark, source_dir, "link_nation_region")
def link_customer_nation(spark, source_dir): return dataset(spark, source_dir, "link_customer_nation")


# -------------------------------------------------------------- satellites

def sat_customer(spark, source_dir): return dataset(spark, source_dir, "sat_customer")
def sat_order(spark, source_dir): return dataset(spark, source_dir, "sat_order")
def sat_part(spark, source_dir): return dataset(spark, source_dir, "sat_part")
def sat_supplier(spark, source_dir): return dataset(spark, source_dir, "sat_supplier")
def sat_partsupp(spark, source_dir): return dataset(spark, source_dir, "sat_partsupp")
def sat_nation(spark, source_dir): return dataset(spark, source_dir, "sat_nation")
def sat_region(spark, source_dir): return dataset(spark, source_dir, "sat_region")
def link_sat_partsupp(spark, source_dir): return dataset(spark, source_dir, "link_sat_partsupp")
def sat_lineitem_details(spark, source_dir): return dataset(spark, source_dir, "sat_lineitem_details")
def sat_customer_status(spark, source_dir): return dataset(spark, source_dir, "sat_customer_status")
def sat_customer_tracking(spark, source_dir): return dataset(spark, source_dir, "sat_customer_tracking")


# ----------------------------------------------------------- current views

def bdv_customer_actual(spark, source_dir): return dataset(spark, source_dir, "bdv_customer_actual")
def bdv_order_actual(spark, source_dir): return dataset(spark, source_dir, "bdv_order_actual")
def bdv_lineitem_actual(spark, source_dir): return dataset(spark, source_dir, "bdv_lineitem_actual")
def bdv_part_actual(spark, source_dir): return dataset(spark, source_dir, "bdv_part_actual")
def bdv_supplier_actual(spark, source_dir): return dataset(spark, source_dir, "bdv_supplier_actual")
def bdv_partsupp_actual(spark, source_dir): return dataset(spark, source_dir, "bdv_partsupp_actual")
def bdv_nation_region_actual(spark, source_dir): return dataset(spark, source_dir, "bdv_nation_region_actual")


# ------------------------------------------------------------------- marts

def dim_customer(spark, source_dir): return dataset(spark, source_dir, "dim_customer")
def dim_supplier(spark, source_dir): return dataset(spark, source_dir, "dim_supplier")
def dim_part(spark, source_dir): return dataset(spark, source_dir, "dim_part")
def fact_lineitem(spark, source_dir): return dataset(spark, source_dir, "fact_lineitem")
def fact_line_item_summary(spark, source_dir): return dataset(spark, source_dir, "fact_line_item_summary")


def dim_date(spark, source_dir):
    """The calendar that keys the fact's dates, stored anew; the newest order snapshot says which month is current."""
    newest = read_feed(spark, source_dir, "orders").agg(F.max("snapshot_ts")).first()[0]
    store = VaultStore.fresh(spark, "calendar")
    store.replace("dim_date", marts.dim_date(spark, today=newest.date() if newest else dt.date.min))
    return store.table("dim_date").orderBy("date_key")


# ------------------------------------------------------------------ checks

def check_unique_keys(spark, source_dir):
    """Repeated values in the columns the marts declare unique."""
    marts = checks.stored_marts(spark, _vault(spark, source_dir).table)
    return quality.unique_report([(ds, col, marts(ds)) for ds, col in checks.UNIQUE_COLUMNS])


def check_not_null(spark, source_dir):
    """NULL counts of the columns the marts declare not null."""
    v = _vault(spark, source_dir)
    return quality.union_all(quality.null_counts(v.table(ds), ds, cols) for ds, cols in checks.NOT_NULL_COLUMNS)


def check_discount_bounds(spark, source_dir):
    return quality.check_discount_bounds(dataset(spark, source_dir, "fact_lineitem"))


def check_has_customer(spark, source_dir):
    v = _vault(spark, source_dir)
    return quality.check_has_customer(v.table("fact_lineitem"), v.table("dim_customer"))


def quality_test_run(spark, source_dir):
    """Failing-row counts of every column and custom test on the marts, each built once."""
    return checks.test_results(checks.stored_marts(spark, _vault(spark, source_dir).table))


def row_count_report(spark, source_dir):
    """Row count of every dataset a run materializes, in report order."""
    v = _vault(spark, source_dir)
    ordered = sorted(catalog(), key=report_sort_key)
    frames = [
        quality.row_count(v.table(ds.name), ds.name).select(
            F.lit(ds.layer).alias("layer"), "dataset",
            F.lit(ds.materialization).alias("materialization"),
            "row_count", F.lit(i + 1).alias("report_order"),
        )
        for i, ds in enumerate(ordered)
    ]
    return quality.union_all(frames)


HASHED_KEYS = (
    ("hub_customer", "customer_hk", ("customer_nk",)),
    ("hub_order", "order_hk", ("order_nk",)),
    ("hub_part", "part_hk", ("part_nk",)),
    ("hub_supplier", "supplier_hk", ("supplier_nk",)),
    ("hub_nation", "nation_hk", ("nation_nk",)),
    ("hub_region", "region_hk", ("region_nk",)),
    ("hub_lineitem", "lineitem_hk", ("lineitem_nk",)),
    ("link_customer_order", "link_customer_order_hk", ("customer_nk", "order_nk")),
    ("link_order_lineitem", "link_order_lineitem_hk", ("l_orderkey", "l_linenumber")),
    ("link_part_supplier", "link_part_supplier_hk", ("part_nk", "supplier_nk")),
    ("link_nation_region", "link_nation_region_hk", ("nation_nk", "region_nk")),
    ("link_customer_nation", "customer_nation_pk", ("customer_nk", "nation_nk")),
)


def hash_collision_check(spark, source_dir):
    """Digests standing for several natural keys and keys with several digests."""
    v = _vault(spark, source_dir)
    return quality.union_all(
        quality.hash_collisions(ds, v.table(ds), hk, nks) for ds, hk, nks in HASHED_KEYS
    )


def link_orphan_check(spark, source_dir):
    """Link rows per parent column whose parent digest is missing from its hub."""
    v = _vault(spark, source_dir)
    pairs = [(name, spec.parent_hubs) for name, spec in LINKS.items()]
    pairs.append((LINK_CUSTOMER_NATION, LINK_CUSTOMER_NATION_PARENTS))
    return quality.union_all(
        quality.orphan_count(link, v.table(link), col, v.table(hub), col)
        for link, parents in pairs
        for col, hub in parents
    )


# --------------------------------------------------------------- profiling


# ----------------------------------------------------------------- history

def dim_customer_history(spark, source_dir):
    """Each customer's attributes, nation and region, with the period in which they held."""
    return customer_history(_vault(spark, source_dir).feed)


def customer_change_events(spark, source_dir):
    """NEW, CHANGED, DELETED and RETURNED events of each customer between snapshots."""
    stage = dataset(spark, source_dir, "stage_customer")
    events = history.change_events(stage, "c_custkey", "customer_hashdiff")
    return events.select("c_custkey", "event_ts", "event", "payloads")


def customer_as_of(spark, source_dir, as_of: dt.datetime = AS_OF_DEFAULT):
    """Every customer's status and attributes as the vault knew them at ``as_of``."""
    v = _vault(spark, source_dir)
    payload = ["c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment",
               "c_comment"]
    state = history.as_of_state(
        v.table("sat_customer").select("customer_hk", "c_custkey", "customer_hashdiff",
                                       "load_ts", *payload),
        v.table("sat_customer_tracking"), "customer_hk", as_of, ["c_custkey", *payload],
        diff="customer_hashdiff",
    )
    return state.select(F.col("c_custkey").alias("customer_nk"), "customer_status",
                        "last_seen_date", *payload)


def pit_customer(spark, source_dir):
    """Per customer and batch, the newest satellite load times at or before it."""
    v = _vault(spark, source_dir)
    times = batch_times(read_feed(spark, source_dir, "customer"))
    return history.point_in_time(
        v.table("hub_customer"), "customer_hk", times,
        [("sat_customer_load_ts", v.table("sat_customer"), "load_ts"),
         ("sat_customer_status_load_date", v.table("sat_customer_status"), "load_date")],
        nk="customer_nk",
    )


def pit_order(spark, source_dir):
    """Per order and batch, the newest order-satellite load time at or before it."""
    v = _vault(spark, source_dir)
    times = batch_times(read_feed(spark, source_dir, "orders"))
    return history.point_in_time(
        v.table("hub_order"), "order_hk", times,
        [("sat_order_load_ts", v.table("sat_order"), "load_ts")],
        nk="order_nk",
    )


# -------------------------------------------------------- stored scenarios

def vault_backfill(spark, source_dir):
    """Load every batch, oldest first, into an empty vault; row count per dataset."""
    feeds = read_feeds(spark, source_dir)
    store = VaultStore.fresh(spark, "backfill")
    store.backfill(feeds, all_batch_times(feeds))
    return counts_frame(spark, store.row_counts(VAULT_AND_MARTS))


def vault_batch_load(spark, source_dir):
    """Rows the newest batch inserts into each incremental dataset of a vault
    that holds all earlier batches."""
    feeds = read_feeds(spark, source_dir)
    times = all_batch_times(feeds)
    store = VaultStore.fresh(spark, "batch-load")
    store.backfill(feeds, times[:-1])
    before = store.row_counts(INCREMENTAL)
    store.load_batch(feeds, times[-1])
    after = store.row_counts(INCREMENTAL)
    return counts_frame(spark, {n: after[n] - before[n] for n in INCREMENTAL}, "inserted_rows")


def batch_replay_noop(spark, source_dir):
    """Rows a second load of the newest batch inserts: zero everywhere."""
    feeds = read_feeds(spark, source_dir)
    times = all_batch_times(feeds)
    store = VaultStore.fresh(spark, "replay")
    store.backfill(feeds, times)
    before = store.row_counts(INCREMENTAL)
    store.load_batch(feeds, times[-1])
    after = store.row_counts(INCREMENTAL)
    return counts_frame(spark, {n: after[n] - before[n] for n in INCREMENTAL}, "inserted_rows")


def vault_full_refresh(spark, source_dir):
    """Rebuild the vault from each feed's newest batch alone; row count per dataset."""
    feeds = read_feeds(spark, source_dir)
    store = VaultStore.fresh(spark, "full-refresh")
    store.full_refresh(feeds)
    return counts_frame(spark, store.row_counts(VAULT_AND_MARTS))


def dataset_full_refresh(spark, source_dir, name: str = "link_nation_region"):
    """Refresh one dataset of a full vault from the newest snapshot; dimension members whose row count changes."""
    feeds = read_feeds(spark, source_dir)
    store = VaultStore.fresh(spark, "refresh")
    store.backfill(feeds, all_batch_times(feeds))
    return repairs.refresh_changes(store, feeds, name)


def late_customer_repair(spark, source_dir):
    """Customers' presence statuses that rows landing after their day's load correct, once those are loaded too."""
    feeds = read_feeds(spark, source_dir, ["customer", "nation", "region"])
    return repairs.repair_late_customers(VaultStore.fresh(spark, "late-rows"), feeds)


def partsupp_corrections(spark, source_dir):
    """Stock levels, costs and comments that a later delivery of the same snapshot corrects in the stored vault."""
    return repairs.correct_stock(VaultStore.fresh(spark, "corrections"), read_feed(spark, source_dir, "partsupp"))


def vault_source_reconciliation(spark, source_dir):
    """Per feed and snapshot, keys that the stored satellites miss or hold with other payloads: zero if all is well."""
    feeds = read_feeds(spark, source_dir, [n for n in FEEDS if n != "lineitem"])
    store = VaultStore.fresh(spark, "reconciliation")
    repairs.load_satellites(store, feeds)
    return repairs.reconcile_with_source(store, feeds)


def _load_with_audits(spark, source_dir, label):
    """A vault loaded batch by batch, with marts rebuilt and audited after each load."""
    feeds = read_feeds(spark, source_dir)
    store = VaultStore.fresh(spark, label)
    for batch_ts in all_batch_times(feeds):
        store.load_batch(feeds, batch_ts)
    return store


def row_count_log(spark, source_dir):
    """Row count of every dataset after each load, and its change since the load before."""
    counts = _load_with_audits(spark, source_dir, "count-log").table("audit_row_counts")
    loads = Window.partitionBy("dataset").orderBy("load_ts")
    return counts.withColumn("change", F.col("row_count") - F.lag("row_count").over(loads))


def stored_test_failures(spark, source_dir):
    """Every failing row of the marts, by natural key, after each load."""
    return _load_with_audits(spark, source_dir, "test-log").table("audit_failing_rows")


# ----------------------------------------------------------------- reports

def sat_customer_status_open_keys(spark, source_dir):
    """Customers for whom one load stored several status digests, so that later rows depend on their order."""
    loads = sat_customer_status(spark, source_dir).groupBy("c_custkey", "customer_hk", "load_date").agg(
        F.count_distinct("customer_status_hashdiff").alias("digests")
    )
    first = loads.where("digests > 1").groupBy("c_custkey", "customer_hk").agg(F.min(F.struct("load_date", "digests")).alias("_first"))
    return first.select("c_custkey", "customer_hk", F.col("_first.load_date").alias("open_after"), "_first.digests")


def sales_by_region_month(spark, source_dir):
    """Current sales by customer region and order month, each line item counted once."""
    return sales.sales_by_region_month(_vault(spark, source_dir).feed)


def fact_lineitem_at_order_date(spark, source_dir):
    """Sales of each line with the customer's segment, nation and region as they were on the order date."""
    return sales.sales_at_order_date(_vault(spark, source_dir).feed)


def supplier_delivery_record(spark, source_dir):
    """Lines received, late and overdue per supplier, and the mean delay."""
    return sales.supplier_delivery_record(_vault(spark, source_dir).feed)


# -------------------------------------------------------------- monitoring

def customer_retention(spark, source_dir):
    """Customers kept, regained, lost and gained between any two loads."""
    return monitoring.retention(read_feed(spark, source_dir, "customer"), "c_custkey")


def distinct_keys_over_loads(spark, source_dir):
    """Estimated distinct natural keys of every feed over any range of loads."""
    return monitoring.distinct_over_loads(monitoring.key_summaries(read_feeds(spark, source_dir)))


def value_drift(spark, source_dir):
    """Quantiles of the feeds' numeric columns per load, and whether they have moved since the load before."""
    return monitoring.value_shifts(monitoring.value_summaries(read_feeds(spark, source_dir, monitoring.NUMERIC)))


# ------------------------------------------------------------- maintenance

def vault_compaction(spark, source_dir, files: int = 25):
    """Compact a vault whose loads have left ``files`` small files each: keys and data files per table."""
    feeds = read_feeds(spark, source_dir)
    store = VaultStore.fresh(spark, "compaction")
    store.buckets = files
    for batch_ts in all_batch_times(feeds):
        store.load_batch(feeds, batch_ts, rebuild=False)

    def data_files() -> dict[str, int]:
        return {name: sum(count for _, count in store.tables.sizes(name)) for name in INCREMENTAL}

    before = data_files()
    store.compact()
    after = data_files()
    return quality.union_all(
        store.table(name).select(*natural_keys(name)).distinct().agg(F.count("*").alias("keys")).select(
            F.lit(name).alias("dataset"), "keys", F.lit(before[name]).cast("long").alias("files_before"), F.lit(after[name]).cast("long").alias("files_after")
        )
        for name in INCREMENTAL
    )


def load_withdrawal(spark, source_dir, moment: dt.datetime | None = None):
    """Withdraw a past load, the second-newest by default, from a full vault: keys whose first sighting changes."""
    feeds = read_feeds(spark, source_dir)
    times = all_batch_times(feeds)
    store = VaultStore.fresh(spark, "withdrawal")
    store.backfill(feeds, times)
    return repairs.withdraw_load(store, feeds, moment or times[-2])


def customer_erasure(spark, source_dir):
    """Erase the data of customers who have left from a stored vault; when they were last seen, and the orders that stay."""
    feeds = read_feeds(spark, source_dir, ["customer", "orders"])
    store = VaultStore.fresh(spark, "erasure")
    for batch_ts in all_batch_times(feeds):
        store.stage_batch({n: only_batch(df, batch_ts) for n, df in feeds.items()})
        store.load_incremental(["hub_customer", "sat_customer", "sat_customer_status", "sat_customer_tracking", "link_customer_order"])
    return repairs.erase_left_customers(store)
