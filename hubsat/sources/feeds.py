"""Reading source feeds with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubsat.functions.dates import timestamp_ntz_lit
from hubsat.sources.schemas import FEEDS, LANDED_TS, SNAPSHOT_TS, Feed


class MissingColumnError(ValueError):
    """A feed lacks a column its declaration requires."""


def feed_path(source_dir: str, feed: Feed) -> str:
    return os.path.join(source_dir, f"{feed.table}.parquet")


def conform(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep the declared columns, cast to their declared types, in declared order.

    Undeclared columns are ignored; a missing declared column fails. Only the
    schema is inspected, so this costs no data scan, and the projection lets
    Catalyst prune unused columns from the file scan.
    """
    expected = feed.full_schema
    present = set(df.columns)
    missing = [f.name for f in expected.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{feed.table} lacks declared columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in expected.fields])


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One feed, every snapshot, with its declared schema."""
    feed = FEEDS[name]
    return conform(spark.read.parquet(feed_path(source_dir, feed)), feed)


def read_feeds(
    spark: SparkSession, source_dir: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    return {n: read_feed(spark, source_dir, n) for n in (names or FEEDS)}


def batch_times(feed_df: DataFrame) -> list:
    """The distinct snapshot times of a feed, oldest first.

    Only the handful of batch times reach the driver; the aggregate runs on
    the executors with partial aggregation.
    """
    rows = feed_df.select(SNAPSHOT_TS).distinct().orderBy(SNAPSHOT_TS).collect()
    return [r[0] for r in rows]


def only_batch(feed_df: DataFrame, batch_ts) -> DataFrame:
    """Rows of one snapshot; the predicate reaches the Parquet scan."""
    return feed_df.where(F.col(SNAPSHOT_TS) == timestamp_ntz_lit(batch_ts))


def newest_batch(feed_df: DataFrame, ts: str = SNAPSHOT_TS) -> DataFrame:
    """Rows of the greatest batch time; the greatest time is a scalar subquery."""
    return feed_df.where(F.col(ts) == feed_df.agg(F.max(ts)).scalar())


__all__ = [
    "LANDED_TS",
    "SNAPSHOT_TS",
    "MissingColumnError",
    "batch_times",
    "conform",
    "feed_path",
    "newest_batch",
    "only_batch",
    "read_feed",
    "read_feeds",
]
