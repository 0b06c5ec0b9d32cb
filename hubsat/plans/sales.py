"""Sales reports straight from the newest snapshots, with every key counted once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsat.operators.staging import all_keys_present
from hubsat.plans.customer_history import dim_customer_history
from hubsat.sources.feeds import newest_batch
from hubsat.sources.schemas import FEEDS, LANDED_TS, SNAPSHOT_TS


def last_landed(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key, the last landed; keys with a NULL part drop out.

    If several landed last, each column takes its greatest value that isn't
    NULL. Both steps are partial aggregates, so repeated keys don't gather.
    """
    landed = rows.where(all_keys_present(keys)).groupBy(*keys, LANDED_TS).agg(*(F.max(c).alias(c) for c in values))
    last = landed.groupBy(*keys).agg(F.max_by(F.struct(*values), LANDED_TS).alias("_last"))
    return last.select(*keys, "_last.*")


def newest_rows(feed: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One row per natural key of the newest snapshot."""
    keys = list(FEEDS[name].keys)
    return last_landed(newest_batch(feed), keys, [c for c in columns if c not in keys])


def sales_by_region_month(feed: Callable[[str], DataFrame]) -> DataFrame:
    """Lines, net price and sales amount by the customer's region and the order's month.

    The region is that of the customer's nation now, so a nation that moved
    counts once. It is NULL where the order's customer, the nation or the region
    is unknown. Lines without an order drop out.
    """

    def rows(name: str, *columns: str) -> DataFrame:
        return newest_rows(feed(name), name, list(columns))

    places = rows("nation", "n_regionkey").join(rows("region", "r_name"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    homes = rows("customer", "c_nationkey").join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left").select("c_custkey", "r_name")
    orders = rows("orders", "o_custkey", "o_orderdate").where("o_orderkey <> -1").join(homes, F.col("o_custkey") == F.col("c_custkey"), "left")
    lines = rows("lineitem", "l_extendedprice", "l_discount", "l_tax").join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    net = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))
    return lines.groupBy(F.col("r_name").alias("region_name"), F.trunc("o_orderdate", "month").alias("order_month")).agg(
        F.count("*").alias("line_items"),
        F.sum(net).cast("decimal(38,4)").alias("net_price"),
        F.sum(net * (F.lit(1) + F.col("l_tax"))).cast("decimal(38,6)").alias("sales_amount"),
    )


def sales_at_order_date(feed: Callable[[str], DataFrame]) -> DataFrame:
    """Each line with the customer's segment, nation and region as they were on the order date.

    Lines take the customer's period that holds the midnight ending the order
    date, or the first one if that comes later. Periods are looked up once per
    customer and date, so the orders of a large customer meet them only after
    they have been reduced to days, and are spread over these days again.
    """

    def per_snapshot(name: str) -> DataFrame:
        return last_landed(feed(name), [*FEEDS[name].keys, SNAPSHOT_TS], [c for c in FEEDS[name].payload])

    periods = dim_customer_history(per_snapshot).select(
        "customer_nk", F.col("valid_from").alias("customer_valid_from"), "valid_to", "customer_market_segment", "nation_name", "region_name"
    )
    first = periods.groupBy("customer_nk").agg(F.min("customer_valid_from").alias("first"))
    periods = periods.join(first, "customer_nk")

    orders = newest_rows(feed("orders"), "orders", ["o_custkey", "o_orderdate"]).where("o_orderkey <> -1")
    days = orders.select("o_custkey", "o_orderdate").where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL").distinct()
    midnight = F.date_add("o_orderdate", 1).cast("timestamp_ntz")
    begun = (F.col("customer_valid_from") <= midnight) | (F.col("customer_valid_from") == F.col("first"))
    held = begun & (F.col("valid_to").isNull() | (F.col("valid_to") > midnight))
    known = days.join(periods, (F.col("o_custkey") == F.col("customer_nk")) & held).drop("customer_nk", "valid_to", "first")
    orders = orders.join(known, ["o_custkey", "o_orderdate"], "left")

    lines = newest_rows(feed("lineitem"), "lineitem", ["l_extendedprice", "l_discount", "l_tax"])
    sales = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount")) * (F.lit(1) + F.col("l_tax"))
    return lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select(
        "l_orderkey", "l_linenumber", "o_orderdate", F.col("o_custkey").alias("customer_nk"), "customer_valid_from",
        "customer_market_segment", "nation_name", "region_name", sales.cast("decimal(38,6)").alias("sales_amount"),
    )


def supplier_delivery_record(feed: Callable[[str], DataFrame]) -> DataFrame:
    """How punctually each supplier delivers, as of the day of the newest snapshot.

    A line counts as received from its receipt date on, late if that is after the
    commit date, and overdue if it was due but isn't received. Lines are counted
    before they meet the suppliers, so a large supplier is one row by then.
    """
    today = feed("lineitem").agg(F.max(SNAPSHOT_TS).cast("date")).scalar()
    lines = newest_rows(feed("lineitem"), "lineitem", ["l_suppkey", "l_receiptdate", "l_commitdate"]).where("l_orderkey <> -1 AND l_suppkey IS NOT NULL")
    received = F.coalesce(F.col("l_receiptdate") <= F.col("today"), F.lit(False))
    delay = F.date_diff("l_receiptdate", "l_commitdate")
    counts = lines.withColumn("today", today).groupBy("l_suppkey").agg(
        F.count("*").alias("line_items"), F.count_if(received).alias("received_lines"), F.count_if(received & (delay > 0)).alias("late_lines"),
        F.count_if(~received & (F.col("l_commitdate") < F.col("today"))).alias("overdue_lines"), F.avg(F.when(received, delay)).alias("mean_delay_days"),
    )
    names = newest_rows(feed("supplier"), "supplier", ["s_name"])
    return counts.join(names, F.col("l_suppkey") == F.col("s_suppkey"), "left").select(
        "l_suppkey", F.col("s_name").alias("supplier_name"), *counts.columns[1:]
    )
