"""Star schema over the current views: dimensions, calendar and facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hubsat.functions.dates import (
    DEFAULT_CALENDAR_DAYS,
    DEFAULT_CALENDAR_START,
    calendar_key,
    date_key,
    iso_day_of_week,
)
from hubsat.functions.hashing import hash_key
from hubsat.operators.current import PRESENT, key_lookup
from hubsat.operators.util import broadcast_if_bounded
from hubsat.plans.business_vault import GEOGRAPHY, TableLookup, geography
from hubsat.sources.sinks import stored

AMOUNT = DecimalType(38, 6)
#: Keys that a lookup treats apart are broadcast up to this number.
EXCEPTIONS_BROADCAST_ROWS = 1_000_000
FACT_DIMENSIONS = ("supplier", "part", "customer")


def _geography(table: TableLookup) -> DataFrame:
    try:
        return table(GEOGRAPHY)
    except KeyError:
        return geography(table)


def dim_customer(table: TableLookup) -> DataFrame:
    """Present customers with nation and region names; a nation linked to two regions gives two rows."""
    rows = table("bdv_customer_actual").where(F.col("customer_status") == PRESENT)
    rows = rows.join(_geography(table), F.col("c_nationkey") == F.col("_nation_nk"), "left")
    return rows.select(
        "customer_hk", "customer_nk",
        F.col("c_name").alias("customer_name"),
        F.col("c_address").alias("customer_address"),
        F.col("c_phone").alias("customer_phone"),
        F.col("c_acctbal").alias("customer_account_balance"),
        F.col("c_mktsegment").alias("customer_market_segment"),
        F.col("c_comment").alias("customer_comment"),
        "nation_name", "region_name",
    )


def dim_supplier(table: TableLookup) -> DataFrame:
    rows = table("bdv_supplier_actual")
    rows = rows.join(_geography(table), F.col("s_nationkey") == F.col("_nation_nk"), "left")
    return rows.select(
        "supplier_hk", "supplier_nk",
        F.col("s_name").alias("supplier_name"),
        F.col("s_address").alias("supplier_address"),
        F.col("s_phone").alias("supplier_phone"),
        F.col("s_acctbal").alias("supplier_account_balance"),
        F.col("s_comment").alias("supplier_comment"),
        "nation_name", "region_name",
    )


def dim_part(table: TableLookup) -> DataFrame:
    return table("bdv_part_actual").select(
        "part_hk", "part_nk",
        F.col("p_name").alias("part_name"),
        F.col("p_mfgr").alias("part_manufacturer"),
        F.col("p_brand").alias("part_brand"),
        F.col("p_type").alias("part_type"),
        F.col("p_size").alias("part_size"),
        F.col("p_container").alias("part_container"),
        F.col("p_retailprice").alias("part_retail_price"),
        F.col("p_comment").alias("part_comment"),
    )


def dim_date(
    spark: SparkSession,
    start: dt.date = DEFAULT_CALENDAR_START,
    days: int = DEFAULT_CALENDAR_DAYS,
    today: dt.date | None = None,
) -> DataFrame:
    """Generated calendar of ``days`` days from ``start``, sorted by key.

    Weekdays are numbered Monday 1 to Sunday 7, so the weekend is 6 and 7.
    ``today`` decides ``is_current_month``; it defaults to the session's date.
    """
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    now = F.lit(today) if today is not None else F.current_date()
    base = spark.range(days).select(day.alias("date_day"))
    d = F.col("date_day")
    return base.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter_of_year"),
        F.month(d).alias("month_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_day_of_week(d).alias("day_of_week_num"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayname(d).alias("day_name"),
        F.monthname(d).alias("month_name"),
        iso_day_of_week(d).isin(6, 7).alias("is_weekend"),
        ((F.year(d) == F.year(now)) & (F.month(d) == F.month(now))).alias("is_current_month"),
    ).orderBy("date_key")


def exception_lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, take: str) -> DataFrame:
    """What ``key_lookup`` gives for a dimension's own natural key, mostly without a shuffle of the facts.

    A key with one dimension row stands for itself. The others, which match no
    row or several, are found from the distinct keys and stored first; usually
    they are few, and are broadcast.
    """
    side = dim.select(F.col(dim_key).alias("_match"))
    single = side.groupBy("_match").agg(F.count("*").alias("_rows")).where("_rows = 1")
    keys = facts.select(F.col(fact_key).alias("_key")).where("_key IS NOT NULL").distinct()
    others = keys.join(single, F.col("_key") == F.col("_match"), "left_anti").join(side, F.col("_key") == F.col("_match"), "left")
    others = broadcast_if_bounded(stored(others, "exceptions"), EXCEPTIONS_BROADCAST_ROWS)
    found = F.when(F.col("_key").isNull(), F.col(fact_key)).otherwise(F.col("_match"))
    return facts.join(others, F.col(fact_key) == F.col("_key"), "left").withColumn(take, found).drop("_key", "_match")


def fact_rows(
    table: TableLookup,
    start: dt.date = DEFAULT_CALENDAR_START,
    days: int = DEFAULT_CALENDAR_DAYS,
    lookup: Callable[[DataFrame, DataFrame, str, str, str], DataFrame] = key_lookup,
) -> DataFrame:
    """Current lines joined to their orders, with dimension keys, date keys and amounts.

    The customer lookup is joined to the orders before they meet the lines
    (orders are a fraction of the lines, and the lookup only needs the order's
    customer), so the line rows are shuffled for the order join and for the
    supplier and part lookups only. Lookups take the dimensions' natural keys,
    of which :func:`with_hash_keys` makes the hash keys, since digests would be
    most of what is shuffled and stored. Date keys are computed from the calendar's
    range instead of three joins with it. Lookups that match several dimension
    rows multiply the line, as a join does. Over stored tables, which are cheap
    to read twice, :func:`exception_lookup` can take the place of the joins with
    suppliers and parts.
    """
    orders = key_lookup(
        table("bdv_order_actual").select("order_nk", "o_custkey", "o_orderdate"),
        table("dim_customer"), "o_custkey", "customer_nk", "customer_nk",
    )
    rows = lookup(table("bdv_lineitem_actual"), table("dim_supplier"), "l_suppkey", "supplier_nk", "supplier_nk")
    rows = lookup(rows, table("dim_part"), "l_partkey", "part_nk", "part_nk")
    rows = rows.join(orders, F.col("l_orderkey") == F.col("order_nk"), "inner")
    net = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))
    return rows.select(
        calendar_key(F.col("o_orderdate"), start, days).alias("order_date_key"),
        *[f"{dim}_nk" for dim in FACT_DIMENSIONS],
        calendar_key(F.col("l_shipdate"), start, days).alias("ship_date_key"),
        calendar_key(F.col("l_commitdate"), start, days).alias("commit_date_key"),
        "l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice",
        "l_discount", "l_tax",
        net.cast(AMOUNT).alias("net_price"),
        (net * (F.lit(1) + F.col("l_tax"))).cast(AMOUNT).alias("sales_amount"),
        "l_returnflag", "l_linestatus", "l_shipinstruct", "l_shipmode",
    )


def with_hash_keys(facts: DataFrame) -> DataFrame:
    """The fact with the hash keys of its dimensions and lines in place of the dimensions' natural keys."""
    dims = {f"{dim}_nk": hash_key(facts, [f"{dim}_nk"]).alias(f"{dim}_hk") for dim in FACT_DIMENSIONS}
    line = {"l_orderkey": hash_key(facts, ["l_orderkey", "l_linenumber"]).alias("lineitem_hk")}
    return facts.select(*(made for c in facts.columns for made in ([dims[c]] if c in dims else [line[c], c] if c in line else [c])))


def fact_lineitem(
    table: TableLookup, start: dt.date = DEFAULT_CALENDAR_START, days: int = DEFAULT_CALENDAR_DAYS,
) -> DataFrame:
    """The line-item fact: :func:`fact_rows` with hash keys."""
    return with_hash_keys(fact_rows(table, start, days))


def _mean(col: str):
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def fact_line_item_summary(table: TableLookup) -> DataFrame:
    """Pricing summary by return flag and line status over all current lines.

    Sums stay exact decimals; means are the double of the exact sum over the
    count of non-NULL values. Spark aggregates partially on each partition, so
    only one row per group and partition is shuffled.
    """
    lines = table("bdv_lineitem_actual")
    gross = F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))
    net = gross * (F.lit(1) + F.col("l_tax"))
    return (
        lines.groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").cast(DecimalType(22, 2)).alias("total_quantity_shipped"),
            F.sum("l_extendedprice").cast(DecimalType(22, 2)).alias("total_base_price"),
            F.sum(gross).cast(DecimalType(38, 4)).alias("total_gross_sales"),
            F.sum(net).cast(DecimalType(38, 6)).alias("total_net_sales"),
            _mean("l_quantity").alias("avg_quantity_per_line"),
            _mean("l_extendedprice").alias("avg_extended_price"),
            _mean("l_discount").alias("avg_discount_rate"),
            F.count(F.lit(1)).alias("line_item_count"),
        )
        .orderBy(F.col("l_returnflag").asc_nulls_first(), F.col("l_linestatus").asc_nulls_first())
    )


MART_BUILDERS: dict[str, Callable[[TableLookup], DataFrame]] = {
    "dim_customer": dim_customer,
    "dim_supplier": dim_supplier,
    "dim_part": dim_part,
    "fact_lineitem": fact_lineitem,
    "fact_line_item_summary": fact_line_item_summary,
}
