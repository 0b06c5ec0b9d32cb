"""Sinks: views, replaced tables, insert-only appends and upserts on Parquet folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it."""
    df.createOrReplaceTempView(name)
    return df


def sink_table(df: DataFrame, path: str, sort_within: list[str] | None = None) -> None:
    """Replace a table's contents, optionally sorted within each file."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("overwrite").parquet(path)


def sink_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows. Spark's commit protocol keeps unfinished task files hidden
    from readers; the vault loaders make re-runs insert nothing twice."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if partition_by and read_table(df.sparkSession, path) is None:
        # no rows, so no partition was made: keep the schema in an empty one
        empty = "/".join(f"{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by)
        df.limit(0).drop(*partition_by).write.mode("append").parquet(os.path.join(path, empty))


def sink_merge(df: DataFrame, path: str, key: list[str], partition_by: str, removed: DataFrame | None = None) -> None:
    """Upsert into a partitioned table: stored rows that share their ``key`` with ``df`` give way to its rows.

    ``removed`` names the keys that give way when they are more than those of
    ``df``. Keys are never NULL. Only partitions that lose or gain rows are
    rewritten; they are merged in a folder of their own first, so that no file
    is read while it is replaced.
    """
    spark, stored_rows = df.sparkSession, read_table(df.sparkSession, path)
    if stored_rows is None:
        sink_append(df, path, [partition_by])
        return
    keys = (df if removed is None else removed).select(*key).distinct()
    leaving = stored_rows.join(keys, key, "left_semi").select(partition_by)
    touched = [row[0] for row in leaving.union(df.select(partition_by)).distinct().collect()]
    merged = stored_rows.where(F.col(partition_by).isin(touched)).join(keys, key, "left_anti").unionByName(df)
    fresh = stored(merged, "merge")
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    for value in set(touched) - {row[0] for row in fresh.select(partition_by).distinct().collect()}:
        fresh.limit(0).drop(partition_by).write.mode("overwrite").parquet(os.path.join(path, f"{partition_by}={value}"))


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None when nothing has been written there yet.

    Only a missing folder, or one without a data file, counts as that; a table
    that can't be read raises its error, so no load starts over from nothing.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a new temporary folder, since
    there every task runs on this machine; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"hubsat-{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint root and read it back.

    This cuts the lineage, so that steps which read the frame several times
    don't compute it again, and a lost executor costs only a reread.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
