"""Customer dimension with history, straight from the snapshots."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsat.functions.hashing import hash_key
from hubsat.operators.history import validity_periods
from hubsat.operators.staging import valid_keys
from hubsat.sources.feeds import batch_times
from hubsat.sources.schemas import SNAPSHOT_TS

ATTRIBUTES = {
    "customer_name": "c_name", "customer_address": "c_address", "customer_phone": "c_phone",
    "customer_account_balance": "c_acctbal", "customer_market_segment": "c_mktsegment",
}


def dim_customer_history(feed: Callable[[str], DataFrame]) -> DataFrame:
    """Each customer's attributes, nation and region, with the period in which they held.

    Nation and region are those that the customer's own snapshot gives. Nations
    and regions are first reduced to one row per snapshot, so that repeated
    deliveries don't multiply customers.
    """

    def one(name: str, key: str, *columns: str) -> DataFrame:
        rows = feed(name).where(F.col(key).isNotNull())
        return rows.groupBy(key, SNAPSHOT_TS).agg(F.min(F.struct(*columns)).alias("_row")).select(key, SNAPSHOT_TS, "_row.*")

    regions = one("region", "r_regionkey", "r_name").select(F.col("r_regionkey").alias("n_regionkey"), SNAPSHOT_TS, F.col("r_name").alias("region_name"))
    places = one("nation", "n_nationkey", "n_name", "n_regionkey").join(regions, ["n_regionkey", SNAPSHOT_TS], "left")
    places = places.select(F.col("n_nationkey").alias("c_nationkey"), SNAPSHOT_TS, F.col("n_name").alias("nation_name"), "region_name")
    customers = valid_keys(feed("customer"), "c_custkey").join(places, ["c_nationkey", SNAPSHOT_TS], "left")
    named = customers.select("c_custkey", SNAPSHOT_TS, *(F.col(c).alias(n) for n, c in ATTRIBUTES.items()), "nation_name", "region_name")
    periods = validity_periods(named, "c_custkey", [*ATTRIBUTES, "nation_name", "region_name"], batch_times(feed("customer")))
    return periods.select(
        hash_key(periods, ["c_custkey"]).alias("customer_hk"), F.col("c_custkey").alias("customer_nk"),
        "valid_from", "valid_to", "is_current", *ATTRIBUTES, "nation_name", "region_name",
    )
