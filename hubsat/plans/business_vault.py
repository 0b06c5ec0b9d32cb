"""Current-state views over the raw vault.

Each function takes ``table``, a lookup from dataset name to DataFrame, so
the same plans run over lazily built history or over stored vault tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsat.operators.current import current_view, latest_single, latest_with_ties, presence_status
from hubsat.operators.util import broadcast_if_bounded
from hubsat.plans.model import SATS

TableLookup = Callable[[str], DataFrame]

# Geography is small by nature; it is broadcast only below this many rows.
GEOGRAPHY_BROADCAST_ROWS = 100_000


def _payload(sat: str) -> list[str]:
    return list(SATS[sat].payload)


def _hub_with_newest(table: TableLookup, hub: str, sat: str, hk: str, nk: str) -> DataFrame:
    """Hub keys left-joined to every satellite row at the key's newest load time."""
    newest = latest_with_ties(table(sat), hk).select(
        hk, *_payload(sat), F.col(hk).alias("_sat_hk"), F.col("load_ts").alias("_sat_ts")
    )
    return current_view(table(hub).select(hk, nk), newest, hk)


def bdv_order_actual(table: TableLookup) -> DataFrame:
    rows = _hub_with_newest(table, "hub_order", "sat_order", "order_hk", "order_nk")
    return rows.select("order_hk", "order_nk", *_payload("sat_order"),
                       F.col("_sat_ts").alias("satellite_load_ts"))


def bdv_part_actual(table: TableLookup) -> DataFrame:
    rows = _hub_with_newest(table, "hub_part", "sat_part", "part_hk", "part_nk")
    return rows.select("part_hk", "part_nk", *_payload("sat_part"),
                       F.col("_sat_hk").alias("satellite_hk"))


def bdv_supplier_actual(table: TableLookup) -> DataFrame:
    rows = _hub_with_newest(table, "hub_supplier", "sat_supplier", "supplier_hk", "supplier_nk")
    return rows.select("supplier_hk", "supplier_nk", *_payload("sat_supplier"),
                       F.col("_sat_hk").alias("satellite_hk"))


def split_line_key(nk: str) -> tuple:
    """Order and line numbers read back from ``<order>-<line>``, signs kept.

    The split is at the dash that follows a digit, so ``-1-2`` gives -1 and 2.
    """
    pattern = r"^(-?\d+)-(-?\d+)$"
    order = F.regexp_extract(F.col(nk), pattern, 1)
    line = F.regexp_extract(F.col(nk), pattern, 2)
    return (
        F.when(order != "", order).cast("bigint").alias("l_orderkey"),
        F.when(line != "", line).cast("int").alias("l_linenumber"),
    )


def bdv_lineitem_actual(table: TableLookup) -> DataFrame:
    sat = "sat_lineitem_details"
    newest = latest_with_ties(table(sat), "lineitem_hk").select(
        "lineitem_hk", *_payload(sat), F.col("load_ts").alias("satellite_load_ts")
    )
    rows = current_view(table("hub_lineitem").select("lineitem_hk", "lineitem_nk"), newest, "lineitem_hk")
    order_key, line_number = split_line_key("lineitem_nk")
    return rows.select(
        "lineitem_hk", "lineitem_nk", order_key, "l_partkey", "l_suppkey", line_number,
        "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_linestatus",
        "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipinstruct", "l_shipmode",
        "l_comment", "satellite_load_ts",
    )


def bdv_partsupp_actual(table: TableLookup, to_count: bool = False) -> DataFrame:
    """Current stock of every link whose part and supplier are in their hubs.

    ``to_count`` joins the newest rows first. Then a count shuffles natural keys
    alone, while a reader of all columns would shuffle the payload too.
    """
    hk = "link_part_supplier_hk"
    newest = latest_with_ties(table("link_sat_partsupp"), hk).select(
        hk, "ps_availqty", "ps_supplycost", "ps_comment", F.col("load_ts").alias("satellite_load_ts")
    )
    # natural keys meet here, as hash keys would be most of what is shuffled
    link = table("link_part_supplier").select(hk, "part_nk", "supplier_nk")
    parts = table("hub_part").select("part_hk", "part_nk")
    suppliers = table("hub_supplier").select("supplier_hk", "supplier_nk")
    if to_count:
        rows = link.join(newest, hk, "left").join(parts, "part_nk").join(suppliers, "supplier_nk")
    else:
        rows = link.join(parts, "part_nk").join(suppliers, "supplier_nk").join(newest, hk, "left")
    return rows.select(hk, "part_hk", "part_nk", "supplier_hk", "supplier_nk",
                       "ps_availqty", "ps_supplycost", "ps_comment", "satellite_load_ts")


def bdv_nation_region_actual(table: TableLookup) -> DataFrame:
    nation_names = latest_with_ties(table("sat_nation"), "nation_hk").select(
        "nation_hk", F.col("n_name").alias("nation_name"), F.col("n_comment").alias("nation_comment")
    )
    region_names = latest_with_ties(table("sat_region"), "region_hk").select(
        "region_hk", F.col("r_name").alias("region_name"), F.col("r_comment").alias("region_comment")
    )
    rows = (
        table("hub_nation").select("nation_hk", "nation_nk")
        .join(table("link_nation_region").select("nation_hk", "region_hk", "region_nk"), "nation_hk")
        .join(nation_names, "nation_hk", "left")
        .join(region_names, "region_hk", "left")
    )
    return rows.select("nation_hk", "nation_nk", "nation_name", "nation_comment",
                       "region_hk", "region_nk", "region_name", "region_comment")


def bdv_customer_actual(table: TableLookup) -> DataFrame:
    """Newest customer version (one row per key) with presence from tracking."""
    sat = "sat_customer"
    newest = latest_single(table(sat), "customer_hk", "load_ts", "customer_hashdiff").select(
        "customer_hk", F.col("load_ts").alias("attribute_load_ts"), *_payload(sat)
    )
    status = presence_status(table("sat_customer_tracking"), "customer_hk")
    rows = (
        table("hub_customer").select("customer_hk", "customer_nk")
        .join(newest, "customer_hk")
        .join(status, "customer_hk", "left")
    )
    return rows.select(
        "customer_hk", "customer_nk", "customer_status", "last_seen_date", "previous_load_date",
        "attribute_load_ts", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
        "c_mktsegment", "c_comment",
    )


GEOGRAPHY = "_geography"


def geography(table: TableLookup) -> DataFrame:
    """Nation and region names keyed by nation number, broadcast when proven small.

    Lookups that memoize datasets serve this under ``GEOGRAPHY``, so the size
    check runs once per run.
    """
    geo = table("bdv_nation_region_actual").select(
        F.col("nation_nk").alias("_nation_nk"), "nation_name", "region_name"
    )
    return broadcast_if_bounded(geo, GEOGRAPHY_BROADCAST_ROWS)


BUILDERS: dict[str, Callable[[TableLookup], DataFrame]] = {
    "bdv_customer_actual": bdv_customer_actual,
    "bdv_order_actual": bdv_order_actual,
    "bdv_lineitem_actual": bdv_lineitem_actual,
    "bdv_part_actual": bdv_part_actual,
    "bdv_supplier_actual": bdv_supplier_actual,
    "bdv_partsupp_actual": bdv_partsupp_actual,
    "bdv_nation_region_actual": bdv_nation_region_actual,
}
