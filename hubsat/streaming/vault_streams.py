"""Vault tables maintained from feeds read as streams.

Rows land late and out of order: a row belongs to the batch of its
``snapshot_ts`` however late it lands. Each stream therefore writes, for every
micro-batch, the facts that the vault's batch operators need, keyed by the
batch the row belongs to:

* customer feed: the distinct (key, batch, digest) versions with their
  payload. Hub, satellite and tracking rows are all derived from this one
  committed log, so they stay in step;
* order feed: each order key's earliest batch; line-item feed: each
  (order, line) pair's earliest batch.

The tables are then computed by the same insert-only operators as batch
loads, so the result does not depend on micro-batch sizes, arrival order or
restarts. No row is ever dropped for lateness, and no stream keeps state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hubsat.operators import loaders
from hubsat.operators.staging import valid_keys
from hubsat.plans.model import HUBS, LINKS, SATS, STAGES
from hubsat.plans.raw_vault import stage_feed
from hubsat.streaming.feeds import batch_folder_writer, read_emitted, read_feed_stream

CUSTOMER_STAGE = STAGES["stage_customer"]
CUSTOMER_PAYLOAD = list(CUSTOMER_STAGE.diff[1])


def _start(
    df: DataFrame, reduce: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(batch_folder_writer(out_dir, reduce))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------ customers

def start_customer_vault(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream the customer feed into a log of its versions (one row per key, batch, digest and micro-batch)."""
    staged = stage_feed(read_feed_stream(spark, landing_dir, "customer", max_files_per_trigger),
                        CUSTOMER_STAGE)
    versions = staged.where(F.col("c_custkey").isNotNull()).select(
        "c_custkey", "load_ts", "customer_hashdiff", "customer_hk", *CUSTOMER_PAYLOAD
    )
    return _start(versions, DataFrame.distinct, os.path.join(out_dir, "customer_versions"),
                  os.path.join(checkpoint_dir, "customer_versions"), available_now)


def customer_vault_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """hub_customer, sat_customer and sat_customer_tracking from the streamed versions."""
    versions = read_emitted(spark, os.path.join(out_dir, "customer_versions"))
    versions = versions.dropDuplicates(["c_custkey", "load_ts", "customer_hashdiff"]).withColumn(
        "rsrc", F.lit(CUSTOMER_STAGE.rsrc)
    )
    hub = HUBS["hub_customer"]
    sat = SATS["sat_customer"]
    return {
        "hub_customer": loaders.hub_load(versions, hub.nk_cols, hub.hk, [hub.nk_name]),
        "sat_customer": loaders.satellite_load(valid_keys(versions, "c_custkey", -1), sat.hk,
                                               sat.diff, sat.columns),
        "sat_customer_tracking": loaders.tracking_load(versions, ["c_custkey"], "customer_hk",
                                                       source=CUSTOMER_STAGE.rsrc),
    }


# ------------------------------------------------- orders and line items

def start_order_lineitem_links(
    spark: SparkSession, order_landing: str, lineitem_landing: str, out_dir: str,
    checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> list[StreamingQuery]:
    """Stream order keys and (order, line) pairs with their earliest batch."""
    orders = read_feed_stream(spark, order_landing, "orders", max_files_per_trigger)
    order_keys = orders.where(F.col("o_orderkey").isNotNull()).select("o_orderkey", "snapshot_ts")
    lines = read_feed_stream(spark, lineitem_landing, "lineitem", max_files_per_trigger)
    line_pairs = lines.where(F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull()).select(
        "l_orderkey", "l_linenumber", "snapshot_ts"
    )

    def first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns[:-1]).agg(F.min("snapshot_ts").alias("load_ts"))

    return [
        _start(order_keys, first_seen, os.path.join(out_dir, "order_keys"),
               os.path.join(checkpoint_dir, "order_keys"), available_now),
        _start(line_pairs, first_seen, os.path.join(out_dir, "line_pairs"),
               os.path.join(checkpoint_dir, "line_pairs"), available_now),
    ]


def order_lineitem_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """hub_order and link_order_lineitem from the streamed first sightings."""
    hub = HUBS["hub_order"]
    link = LINKS["link_order_lineitem"]
    order_keys = read_emitted(spark, os.path.join(out_dir, "order_keys"))
    line_pairs = read_emitted(spark, os.path.join(out_dir, "line_pairs"))
    return {
        "hub_order": loaders.hub_load(order_keys, hub.nk_cols, hub.hk, [hub.nk_name],
                                      rsrc=hub.rsrc),
        "link_order_lineitem": loaders.link_load(line_pairs, link.nk_cols, link.parents, link.hk,
                                                 link.nk_names, rsrc=link.rsrc),
    }
