"""What loads bring over time, from small summaries kept per load: presence bitmaps, distinct keys and value distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsat.functions.dates import timestamp_array
from hubsat.operators.quality import union_all
from hubsat.operators.staging import all_keys_present
from hubsat.sources.feeds import batch_times
from hubsat.sources.schemas import FEEDS, SNAPSHOT_TS
from hubsat.sources.sinks import stored

#: Bytes of one bitmap: 32,768 keys.
BITMAP_BYTES = 4096
#: Size of the key sketches; the usual error is 0.8%.
KEY_BITS = 14
#: Size of the value sketches, and the steps at which two distributions are compared; shares are within 1%.
VALUE_ITEMS, STEPS = 800, 200

NUMERIC = {
    "customer": ("c_acctbal",), "supplier": ("s_acctbal",), "part": ("p_size", "p_retailprice"), "partsupp": ("ps_availqty", "ps_supplycost"),
    "orders": ("o_totalprice",), "lineitem": ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
}


def _ranges(per_load: DataFrame, *same: str) -> DataFrame:
    """Every range of loads, as the summaries of its first load and of its last: ``from_ts, to_ts, first, last``."""
    first = per_load.select(*same, F.col(SNAPSHOT_TS).alias("from_ts"), F.col("summary").alias("first"))
    last = per_load.select(*same, F.col(SNAPSHOT_TS).alias("to_ts"), F.col("summary").alias("last"))
    return first.join(last, list(same)).where("from_ts <= to_ts")


def retention(feed: DataFrame, key: str) -> DataFrame:
    """Keys kept, regained, lost and gained between any two loads.

    Each load is a set of bitmaps with one bit per key, so a range of loads costs
    one bit per key and load, however many rows a load has. ``kept`` keys are in
    all loads of the range; ``regained`` ones were missing in between.
    """
    held = feed.where(F.col(key).isNotNull()).groupBy(SNAPSHOT_TS, F.bitmap_bucket_number(key).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits")
    )
    held = stored(held, "bitmaps")
    grid = held.select("bucket").distinct().select("bucket", F.explode(timestamp_array(batch_times(feed))).alias(SNAPSHOT_TS))
    none = F.unhex(F.lit("00" * BITMAP_BYTES))
    per_load = stored(grid.join(held, ["bucket", SNAPSHOT_TS], "left").select("bucket", SNAPSHOT_TS, F.coalesce("bits", none).alias("summary")), "presence")

    so_far = Window.partitionBy("bucket", "from_ts").orderBy("to_ts").rowsBetween(Window.unboundedPreceding, 0)
    ranges = _ranges(per_load, "bucket").withColumn("kept", F.bitmap_count(F.bitmap_and_agg("last").over(so_far))).where("from_ts < to_ts")
    both = ranges.select("bucket", "from_ts", "to_ts", "kept", F.bitmap_count("first").alias("before"), F.bitmap_count("last").alias("after"), F.explode(F.array("first", "last")).alias("bits"))
    both = both.groupBy("bucket", "from_ts", "to_ts", "kept", "before", "after").agg(F.bitmap_count(F.bitmap_and_agg("bits")).alias("both"))
    return both.groupBy("from_ts", "to_ts").agg(
        F.sum("kept").alias("kept"), F.sum(F.col("both") - F.col("kept")).alias("regained"),
        F.sum(F.col("before") - F.col("both")).alias("lost"), F.sum(F.col("after") - F.col("both")).alias("gained"),
    )


def key_summaries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One sketch of the distinct natural keys per feed and load, stored; a new load only adds its own."""

    def one(name: str) -> DataFrame:
        keys = feeds[name].select(SNAPSHOT_TS, F.when(all_keys_present(FEEDS[name].keys), F.concat_ws("|", *FEEDS[name].keys)).alias("key"))
        return keys.groupBy(SNAPSHOT_TS).agg(F.hll_sketch_agg("key", KEY_BITS).alias("summary")).select(F.lit(FEEDS[name].table).alias("table_name"), SNAPSHOT_TS, "summary")

    return stored(union_all(map(one, feeds)), "key-sketches")


def distinct_over_loads(summaries: DataFrame) -> DataFrame:
    """Estimated distinct keys over every range of loads, from the summaries alone."""
    so_far = Window.partitionBy("table_name", "from_ts").orderBy("to_ts").rowsBetween(Window.unboundedPreceding, 0)
    count = F.hll_sketch_estimate(F.hll_union_agg("last").over(so_far))
    return _ranges(summaries, "table_name").select("table_name", "from_ts", "to_ts", count.cast("double").alias("approx_keys"))


def value_summaries(feeds: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = NUMERIC) -> DataFrame:
    """Exact number and a sketch of the values per numeric column and load, stored."""

    def one(name: str) -> DataFrame:
        per_load = feeds[name].groupBy(SNAPSHOT_TS).agg(*(
            F.struct(F.lit(c).alias("column_name"), F.count(c).alias("value_rows"), F.kll_sketch_agg_double(F.col(c).cast("double"), VALUE_ITEMS).alias("summary")).alias(c)
            for c in columns[name]
        ))
        return per_load.select(F.lit(FEEDS[name].table).alias("table_name"), SNAPSHOT_TS, F.explode(F.array(*columns[name])).alias("column")).select("table_name", SNAPSHOT_TS, "column.*")

    return stored(union_all(one(name) for name in columns), "value-sketches")


def value_shifts(summaries: DataFrame, most: float = 0.1) -> DataFrame:
    """Quantiles of each column and load, and how far its distribution has moved since the load before.

    ``shift`` is the greatest difference between the shares of values up to any
    number. It is looked for at the quantiles of both loads.
    """
    loads = Window.partitionBy("table_name", "column_name").orderBy(SNAPSHOT_TS)
    both = summaries.withColumns({
        "summary": F.when(F.col("value_rows") > 0, F.col("summary")), "earlier": F.lag(F.when(F.col("value_rows") > 0, F.col("summary"))).over(loads),
    })
    ranks = F.array(*(F.lit(n / STEPS) for n in range(STEPS + 1)))
    sides = [F.kll_sketch_get_quantile_double(side, ranks) for side in ("summary", "earlier")]

    def share(places: Column, value: Column) -> Column:
        """The part of the steps whose quantile is at most the value."""
        return F.size(F.filter(F.slice(places, 2, STEPS), lambda place: place <= value)) / STEPS

    both = both.select("*", sides[0].alias("now"), sides[1].alias("then"))
    shift = F.array_max(F.transform(F.concat("now", "then"), lambda value: F.abs(share(F.col("now"), value) - share(F.col("then"), value))))
    known = both.withColumn("shift", F.when(F.col("summary").isNotNull() & F.col("earlier").isNotNull(), shift))
    return known.select(
        "table_name", "column_name", SNAPSHOT_TS, "value_rows",
        *(F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))),
        "shift", (F.col("shift") > most).alias("drifted"),
    )
