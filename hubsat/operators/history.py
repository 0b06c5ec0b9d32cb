"""History questions over the vault: change events, as-of state, point-in-time rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubsat.functions.dates import timestamp_array, timestamp_ntz_lit
from hubsat.operators.current import PRESENT, SOFT_DELETED, latest_single
from hubsat.operators.profiling import with_next_batch

NEW = "NEW"
CHANGED = "CHANGED"
DELETED = "DELETED"
RETURNED = "RETURNED"


def change_events(stage: DataFrame, key: str, diff: str, ts: str = "load_ts") -> DataFrame:
    """Snapshot-to-snapshot events per key: NEW, CHANGED, DELETED, RETURNED.

    ``diff`` is the payload digest, equal exactly when payloads are equal.
    Two payload sets are equal when both have the size of their intersection;
    the intersection is an equi-join of each (key, batch, digest) with the
    same key and digest one batch earlier, so no set is ever collected.
    """
    versions = stage.where(F.col(key).isNotNull()).select(key, ts, diff).distinct()
    present = versions.groupBy(key, ts).agg(F.count(F.lit(1)).alias("payloads"))
    present = with_next_batch(present, ts, times_from=stage).withColumnRenamed("_next_ts", "_next")
    first = present.groupBy(key).agg(F.min(ts).alias("_first"))
    # Payloads shared with the previous batch: this batch's digest joined to
    # the same key and digest at the batch before it.
    earlier = with_next_batch(versions, ts, times_from=stage).select(
        key, diff, F.col("_next_ts").alias(ts)
    )
    common = versions.join(earlier, [key, ts, diff]).groupBy(key, ts).agg(
        F.count(F.lit(1)).alias("_common")
    )
    prev = present.select(key, F.col("_next").alias(ts), F.col("payloads").alias("_prev_payloads"))
    now = (
        present.join(first, key)
        .join(prev, [key, ts], "left")
        .join(common, [key, ts], "left")
    )
    unchanged = (
        (F.col("payloads") == F.col("_prev_payloads"))
        & (F.col("payloads") == F.coalesce(F.col("_common"), F.lit(0)))
    )
    event = (
        F.when(F.col(ts) == F.col("_first"), F.lit(NEW))
        .when(F.col("_prev_payloads").isNull(), F.lit(RETURNED))
        .when(~unchanged, F.lit(CHANGED))
    )
    arrivals = now.select(key, F.col(ts).alias("event_ts"), event.alias("event"),
                          F.col("payloads").cast("long"))
    deletions = (
        present.where(F.col("_next").isNotNull())
        .select(key, F.col("_next").alias(ts))
        .join(present.select(key, ts), [key, ts], "left_anti")
        .select(key, F.col(ts).alias("event_ts"), F.lit(DELETED).alias("event"),
                F.lit(0).cast("long").alias("payloads"))
    )
    return arrivals.where(F.col("event").isNotNull()).unionByName(deletions)


def as_of_state(
    sat: DataFrame,
    tracking: DataFrame,
    hk: str,
    as_of: dt.datetime,
    payload: Sequence[str],
    *,
    ts: str = "load_ts",
    load_date: str = "load_date",
    diff: str | None = None,
) -> DataFrame:
    """Each key's newest version and presence as the vault knew them at ``as_of``.

    Only rows stored at or before ``as_of`` count; the predicate is on the
    stored load time, so stored tables partitioned by load time are pruned.
    """
    cutoff = timestamp_ntz_lit(as_of)
    versions = latest_single(sat.where(F.col(ts) <= cutoff), hk, ts, diff).select(hk, *payload)
    seen = tracking.where(F.col(load_date) <= cutoff)
    last = seen.groupBy(hk).agg(F.max(load_date).alias("last_seen_date"))
    newest = seen.agg(F.max(load_date)).scalar()
    status = last.select(
        hk,
        F.when(F.col("last_seen_date") == newest, F.lit(PRESENT))
        .otherwise(F.lit(SOFT_DELETED)).alias("customer_status"),
        "last_seen_date",
    )
    return versions.join(status, hk, "left")


def point_in_time(
    hub: DataFrame,
    hk: str,
    batch_times: Sequence[dt.datetime],
    satellites: Sequence[tuple[str, DataFrame, str]],
    *,
    first_seen: str = "first_seen_ts",
    nk: str | None = None,
) -> DataFrame:
    """One row per hub key and batch time from its first sighting on, with the
    newest load time of each satellite at or before that batch.

    ``satellites`` lists (output column, satellite, its load-time column). The
    as-of lookup is a window over the key's own rows: batch rows and satellite
    rows are unioned, ordered by time (satellite rows first on ties), and each
    batch row carries forward the last satellite time seen. No range join and
    no cross join: the batch rows come from exploding the load calendar, which
    has one entry per load.
    """
    times = F.array(*[timestamp_ntz_lit(t) for t in sorted(batch_times)])
    keys = [hk] + ([nk] if nk else [])
    grid = hub.select(*keys, F.explode(F.filter(times, lambda t: t >= F.col(first_seen))).alias("_t"))
    parts = [grid.select(hk, *([nk] if nk else []), "_t", F.lit(1).alias("_kind"),
                         *[F.lit(None).cast("timestamp_ntz").alias(name) for name, _, _ in satellites])]
    for name, sat, col in satellites:
        parts.append(
            sat.select(hk, *([F.lit(None).cast(hub.schema[nk].dataType).alias(nk)] if nk else []),
                       F.col(col).alias("_t"), F.lit(0).alias("_kind"),
                       *[(F.col(col) if other == name else F.lit(None).cast("timestamp_ntz")).alias(other)
                         for other, _, _ in satellites])
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    order = Window.partitionBy(hk).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.select(
        hk, *([nk] if nk else []), "_t", "_kind",
        *[F.last(name, ignorenulls=True).over(order).alias(name) for name, _, _ in satellites],
    )
    return carried.where(F.col("_kind") == 1).select(
        hk, *([nk] if nk else []), F.col("_t").alias("snapshot_ts"), *[n for n, _, _ in satellites]
    )


def validity_periods(rows: DataFrame, key: str, record: Sequence[str], times: Sequence[dt.datetime], ts: str = "snapshot_ts") -> DataFrame:
    """Periods in which each key's record held: the longest runs of successive snapshots with equal records.

    Returns ``key, valid_from, valid_to, is_current`` and the record. A snapshot
    that lacks the key ends a run. NULL equals NULL. A key with several records
    in one snapshot keeps the least, so its periods never overlap. ``times``
    lists all snapshots.
    """
    calendar = timestamp_array(times)
    one = rows.groupBy(key, ts).agg(F.min(F.struct(*record)).alias("_record"))
    one = one.withColumn("_at", F.array_position(calendar, F.col(ts)).cast("int"))
    order = Window.partitionBy(key).orderBy("_at")
    goes_on = (F.lag("_at").over(order) == F.col("_at") - 1) & F.lag("_record").over(order).eqNullSafe(F.col("_record"))
    marked = one.withColumn("_starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    runs = marked.withColumn("_run", F.sum("_starts").over(order)).groupBy(key, "_run").agg(
        F.min(ts).alias("valid_from"), F.max("_at").alias("_last"), F.min("_record").alias("_record")
    )
    valid_to = F.get(calendar, F.col("_last"))  # the place counts from 1, so this is the snapshot after the run
    return runs.select(key, "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), "_record.*")
