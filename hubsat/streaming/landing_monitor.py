"""Feed arrival monitor: rows, late rows and landing times per table and snapshot.

The eight feed streams are projected to (table, snapshot, landing time) and
unioned into one stream. Each micro-batch is counted on its own by table,
snapshot and landing time, so the stream keeps no state.

The final report joins those counts with each table's next batch time; no
row is ever dropped for lateness.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hubsat.operators.profiling import late_flag, with_next_batch
from hubsat.operators.quality import union_all
from hubsat.sources.schemas import FEEDS
from hubsat.streaming.feeds import batch_folder_writer, read_emitted, read_feed_stream


def start_landing_monitor(
    spark: SparkSession, landing_dirs: Mapping[str, str], out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream every feed's landing folder into arrival counts."""
    arrivals = union_all(
        read_feed_stream(spark, path, name, max_files_per_trigger).select(
            F.lit(FEEDS[name].table).alias("table_name"), "snapshot_ts", "landed_ts"
        )
        for name, path in landing_dirs.items()
    )

    def count(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("rows"))

    writer = (
        arrivals.writeStream.foreachBatch(batch_folder_writer(os.path.join(out_dir, "arrivals"), count))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "arrivals"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landing_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows, late rows and first and last landing per table and snapshot."""
    counts = read_emitted(spark, os.path.join(out_dir, "arrivals"))
    return (
        with_next_batch(counts, "snapshot_ts", by=["table_name"])
        .groupBy("table_name", "snapshot_ts")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum(F.when(late_flag(F.col("landed_ts"), F.col("_next_ts")), F.col("rows"))
                  .otherwise(0)).cast("long").alias("late_rows"),
            F.min("landed_ts").alias("first_landed_ts"),
            F.max("landed_ts").alias("last_landed_ts"),
        )
    )
