"""Feeds read as streams, and an idempotent per-micro-batch sink.

Landing folders receive Parquet files as rows land. A stream reads them with
the feed's declared schema. Each micro-batch is reduced on its own and written
by ``foreachBatch`` into a sub-folder named for its id, which is replaced if
Spark runs the micro-batch again after a failure, so restarts neither lose nor
repeat rows. Streams keep no state; readers combine the micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hubsat.sources.feeds import conform
from hubsat.sources.schemas import FEEDS
from hubsat.sources.sinks import read_table

BATCH_ID = "batch_id"


def read_feed_stream(
    spark: SparkSession, landing_dir: str, feed_name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A feed's landing folder as a stream with the feed's declared schema."""
    feed = FEEDS[feed_name]
    reader = spark.readStream.schema(feed.full_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(landing_dir), feed)


def batch_folder_writer(out_dir: str, reduce: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing what ``reduce`` makes of each micro-batch to its own folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        reduce(df).write.mode("overwrite").parquet(os.path.join(out_dir, f"{BATCH_ID}={batch_id}"))

    return write


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait until every stream has consumed what is available, then raise its error if any."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def read_emitted(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every row emitted so far, without the micro-batch id."""
    df = read_table(spark, out_dir)
    return None if df is None else df.drop(BATCH_ID)
