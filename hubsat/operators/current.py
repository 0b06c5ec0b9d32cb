"""Current state from insert-only history: newest versions and presence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRESENT = "PRESENT"
SOFT_DELETED = "SOFT DELETED"


def latest_with_ties(sat: DataFrame, hk: str, ts: str = "load_ts") -> DataFrame:
    """Every row at each key's greatest load time; tied rows are all kept.

    ``rank() == 1`` lets Spark plan a per-partition group limit before the
    shuffle, so only each key's newest rows cross the network.
    """
    order = Window.partitionBy(hk).orderBy(F.col(ts).desc())
    return (
        sat.where(F.col(ts).isNotNull())
        .withColumn("_rank", F.rank().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def latest_single(sat: DataFrame, hk: str, ts: str = "load_ts", tiebreak: str | None = None) -> DataFrame:
    """Exactly one newest row per key; the greatest ``tiebreak`` wins a tie."""
    order_cols = [F.col(ts).desc()]
    if tiebreak is not None:
        order_cols.append(F.col(tiebreak).desc())
    order = Window.partitionBy(hk).orderBy(*order_cols)
    return (
        sat.withColumn("_row", F.row_number().over(order))
        .where(F.col("_row") == 1)
        .drop("_row")
    )


def presence_status(tracking: DataFrame, hk: str, load_date: str = "load_date") -> DataFrame:
    """Last and previous sighting of every tracked key, and its status.

    ``PRESENT`` when the key was seen in the newest load of all, else
    ``SOFT DELETED``. The two newest sightings per key come from a top-2
    window; the newest load of all is a scalar subquery, computed once.
    """
    order = Window.partitionBy(hk).orderBy(F.col(load_date).desc())
    top2 = (
        tracking.select(hk, load_date)
        .withColumn("_row", F.row_number().over(order))
        .where(F.col("_row") <= 2)
    )
    per_key = top2.groupBy(hk).agg(
        F.max(load_date).alias("last_seen_date"),
        F.max(F.when(F.col("_row") == 2, F.col(load_date))).alias("previous_load_date"),
    )
    newest = tracking.agg(F.max(load_date)).scalar()
    status = per_key.select(
        hk,
        F.when(F.col("last_seen_date") == newest, F.lit(PRESENT))
        .otherwise(F.lit(SOFT_DELETED))
        .alias("customer_status"),
        "last_seen_date",
        "previous_load_date",
    )
    return status


def current_view(parent: DataFrame, latest: DataFrame, hk: str, how: str = "left") -> DataFrame:
    """Parent rows with their current attributes; missing versions give NULLs.

    ``latest`` is already partitioned by the hash key (it comes out of a
    window over it), so only the parent side is shuffled for the join.
    """
    return parent.join(latest, hk, how)


def key_lookup(
    facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, take: str | list[str],
) -> DataFrame:
    """Swap a natural key for a dimension's key: a left join, NULL when absent.

    One row per match, so a dimension that repeats a natural key multiplies
    the fact rows, as a join does. Only the join key and the taken columns of
    the dimension are read, and Spark sizes the join at runtime (adaptive
    execution broadcasts a dimension that turns out small and splits skewed
    partitions of a hot key).
    """
    taken = [take] if isinstance(take, str) else list(take)
    side = dim.select(F.col(dim_key).alias(f"_lookup_{dim_key}"), *taken)
    joined = facts.join(side, F.col(fact_key) == F.col(f"_lookup_{dim_key}"), "left")
    return joined.drop(f"_lookup_{dim_key}")
