"""Data-quality checks and row-count audits.

A check returns its offending rows as a DataFrame; empty means pass. Reports
stay distributed: counts are aggregates, unions of one-row aggregates, never
loops over collected rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(cols: Sequence[str]) -> Column:
    """Key values as text in decimal, joined by ``|``."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def null_counts(df: DataFrame, dataset: str, cols: Sequence[str]) -> DataFrame:
    """(dataset, column_name, null_rows) for several columns in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    entries = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(c).alias("column_name"),
            F.col(c).cast("long").alias("null_rows"),
        )
        for c in cols
    ]
    return counts.select(F.explode(F.array(*entries)).alias("_r")).select("_r.*")


def check_discount_bounds(
    fact: DataFrame, lo: Decimal = Decimal("0.00"), hi: Decimal = Decimal("0.10")
) -> DataFrame:
    """Fact rows whose discount lies outside [lo, hi]; both bounds and NULL pass."""
    d = F.col("l_discount")
    return fact.where((d < F.lit(lo)) | (d > F.lit(hi))).select(
        "lineitem_hk", "l_orderkey", "l_linenumber", "l_discount"
    )


def check_has_customer(fact: DataFrame, dim: DataFrame, strict: bool = False) -> DataFrame:
    """Fact rows without a customer.

    By default a row fails when its customer key is NULL *and* absent from the
    dimension, which only ever finds NULL keys. ``strict`` also reports keys
    that no dimension row carries.
    """
    if strict:
        missing = fact.join(dim.select("customer_hk"), "customer_hk", "left_anti")
    else:  # a NULL key equals none, so there is nothing to look up
        missing = fact.where(F.col("customer_hk").isNull())
    return missing.select("lineitem_hk", "l_orderkey", "l_linenumber")


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("dataset"), "row_count"
    )


def unique_report(checks: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """(dataset, column_name, value, occurrences) for every repeated value."""
    frames = [
        check_unique(df, col).select(
            F.lit(ds).alias("dataset"),
            F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"),
            "occurrences",
        )
        for ds, col, df in checks
    ]
    return _union(frames)


def hash_collisions(dataset: str, df: DataFrame, hk: str, nk_cols: Sequence[str]) -> DataFrame:
    """Digests standing for several natural keys, and natural keys with several digests."""
    pairs = df.select(hk, key_text(nk_cols).alias("_nk")).distinct()
    by_digest = (
        pairs.groupBy(hk).agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
        .select(F.lit(dataset).alias("dataset"), F.col(hk).alias("hash_key"), "variants")
    )
    by_key = (
        pairs.groupBy("_nk").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)
        .select(F.lit(dataset).alias("dataset"), F.col("_nk").alias("hash_key"), "variants")
    )
    return by_digest.unionByName(by_key)


def orphan_count(dataset: str, link: DataFrame, parent_col: str, hub: DataFrame, hub_hk: str) -> DataFrame:
    """Number of link rows whose parent digest is absent from the hub."""
    orphans = link.select(F.col(parent_col).alias("_parent")).join(
        hub.select(F.col(hub_hk).alias("_parent")), "_parent", "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
        F.lit(dataset).alias("dataset"), F.lit(parent_col).alias("parent_column"), "orphan_rows"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return _union(frames)
