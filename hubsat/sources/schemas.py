"""Declared schemas of the eight source feeds.

Each feed holds repeated full snapshots of one source table. Besides the
business columns every feed carries ``snapshot_ts`` (the batch the row belongs
to) and ``landed_ts`` (when it reached the landing area), both timestamps
without a zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)

SNAPSHOT_TS = "snapshot_ts"
LANDED_TS = "landed_ts"
METADATA_FIELDS = (
    StructField(SNAPSHOT_TS, TimestampNTZType(), False),
    StructField(LANDED_TS, TimestampNTZType(), False),
)


@dataclass(frozen=True)
class Feed:
    """One source feed: its business columns and natural key."""

    name: str
    table: str
    schema: StructType
    keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def payload(self) -> list[str]:
        """Every business column that is not part of the natural key."""
        return [c for c in self.columns if c not in self.keys]

    @property
    def full_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + list(METADATA_FIELDS))


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S = StringType()
FEEDS: dict[str, Feed] = {
    "region": Feed(
        "region",
        "region_snapshots",
        _schema(("r_regionkey", IntegerType()), ("r_name", S), ("r_comment", S)),
        ("r_regionkey",),
    ),
    "nation": Feed(
        "nation",
        "nation_snapshots",
        _schema(
            ("n_nationkey", IntegerType()),
            ("n_name", S),
            ("n_regionkey", IntegerType()),
            ("n_comment", S),
        ),
        ("n_nationkey",),
    ),
    "customer": Feed(
        "customer",
        "customer_snapshots",
        _schema(
            ("c_custkey", LongType()),
            ("c_name", S),
            ("c_address", S),
            ("c_nationkey", IntegerType()),
            ("c_phone", S),
            ("c_acctbal", MONEY),
            ("c_mktsegment", S),
            ("c_comment", S),
        ),
        ("c_custkey",),
    ),
    "supplier": Feed(
        "supplier",
        "supplier_snapshots",
        _schema(
            ("s_suppkey", LongType()),
            ("s_name", S),
            ("s_address", S),
            ("s_nationkey", IntegerType()),
            ("s_phone", S),
            ("s_acctbal", MONEY),
            ("s_comment", S),
        ),
        ("s_suppkey",),
    ),
    "part": Feed(
        "part",
        "part_snapshots",
        _schema(
            ("p_partkey", LongType()),
            ("p_name", S),
            ("p_mfgr", S),
            ("p_brand", S),
            ("p_type", S),
            ("p_size", IntegerType()),
            ("p_container", S),
            ("p_retailprice", MONEY),
            ("p_comment", S),
        ),
        ("p_partkey",),
    ),
    "partsupp": Feed(
        "partsupp",
        "partsupp_snapshots",
        _schema(
            ("ps_partkey", LongType()),
            ("ps_suppkey", LongType()),
            ("ps_availqty", IntegerType()),
            ("ps_supplycost", MONEY),
            ("ps_comment", S),
        ),
        ("ps_partkey", "ps_suppkey"),
    ),
    "orders": Feed(
        "orders",
        "order_snapshots",
        _schema(
            ("o_orderkey", LongType()),
            ("o_custkey", LongType()),
            ("o_orderstatus", S),
            ("o_totalprice", MONEY),
            ("o_orderdate", DateType()),
            ("o_orderpriority", S),
            ("o_clerk", S),
            ("o_shippriority", IntegerType()),
            ("o_comment", S),
        ),
        ("o_orderkey",),
    ),
    "lineitem": Feed(
        "lineitem",
        "lineitem_snapshots",
        _schema(
            ("l_orderkey", LongType()),
            ("l_partkey", LongType()),
            ("l_suppkey", LongType()),
            ("l_linenumber", IntegerType()),
            ("l_quantity", MONEY),
            ("l_extendedprice", MONEY),
            ("l_discount", MONEY),
            ("l_tax", MONEY),
            ("l_returnflag", S),
            ("l_linestatus", S),
            ("l_shipdate", DateType()),
            ("l_commitdate", DateType()),
            ("l_receiptdate", DateType()),
            ("l_shipinstruct", S),
            ("l_shipmode", S),
            ("l_comment", S),
        ),
        ("l_orderkey", "l_linenumber"),
    ),
}

# Order in which profiling reports list the feeds.
FEED_ORDER = ("region", "nation", "customer", "supplier", "part", "partsupp", "orders", "lineitem")
