"""Summaries per load, and sales at the order date, against plain counts."""

from __future__ import annotations

import bisect
import datetime as dt
from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from hubsat.plans import monitoring, queries
from tests.conftest import data_dir, duckdb_connection

DAYS = [dt.datetime(2026, 3, n, 1) for n in range(1, 5)]


def test_retention_counts_gaps(spark):
    """Keys over three bitmaps; each text tells the loads that hold the key."""
    held = {-1: "1111", 0: "1010", 5: "1001", 40_000: "0110", 40_001: "1100", 90_000: "0001"}
    rows = [(key, day) for key, loads in held.items() for day, there in zip(DAYS, loads) if there == "1"] * 2 + [(None, DAYS[0])]
    found = {(r.from_ts, r.to_ts): tuple(r)[2:] for r in monitoring.retention(spark.createDataFrame(rows, "k long, snapshot_ts timestamp_ntz"), "k").collect()}
    expected = {}
    for a in range(4):
        for b in range(a + 1, 4):
            inside = [loads[a:b + 1] for loads in held.values()]
            expected[DAYS[a], DAYS[b]] = tuple(sum(map(test, inside)) for test in (
                lambda s: "0" not in s, lambda s: s[0] == s[-1] == "1" and "0" in s, lambda s: s[0] > s[-1], lambda s: s[0] < s[-1]))
    assert found == expected


def test_distinct_keys_are_close_for_every_range(spark):
    source = data_dir("sf0.1")
    con, found = duckdb_connection(source), {tuple(r)[:3]: r.approx_keys for r in queries.distinct_keys_over_loads(spark, source).collect()}
    times = sorted({ts for _, ts, _ in found})
    assert len(found) == 8 * 10
    for table, keys in (("order_snapshots", "o_orderkey"), ("partsupp_snapshots", "ps_partkey || '|' || ps_suppkey"), ("region_snapshots", "r_regionkey")):
        for first, last in combinations_with_replacement(times, 2):
            exact = con.execute(f"SELECT count(DISTINCT {keys}) FROM {table} WHERE snapshot_ts BETWEEN ? AND ?", [first, last]).fetchone()[0]
            assert abs(found[table, first, last] - exact) <= 0.05 * exact, (table, first, last)


def test_planted_shifts_are_found(spark):
    """The second load repeats the first, the third is in another unit, the fourth has no values."""
    values = [[float(n % 50) for n in range(5000)], [float(n % 50) for n in range(5000)], [100.0 + n % 50 for n in range(5000)], [None] * 5]
    rows = [(v, day) for day, column in zip(DAYS, values) for v in column]
    feed = spark.createDataFrame(rows, "s_acctbal double, snapshot_ts timestamp_ntz")
    found = monitoring.value_shifts(monitoring.value_summaries({"supplier": feed}, {"supplier": ["s_acctbal"]})).orderBy("snapshot_ts").collect()
    assert [r.value_rows for r in found] == [5000, 5000, 5000, 0] and [r.drifted for r in found] == [None, False, True, None]
    assert found[2]["shift"] == 1 and found[1]["shift"] <= 0.02 and found[3].p50 is None and abs(found[0].p50 - 24.5) <= 1.5


def test_drift_equals_exact_shares(spark):
    source = data_dir("sf0.01")
    con = duckdb_connection(source)
    for r in queries.value_drift(spark, source).where("shift IS NOT NULL").collect():
        series = [[float(v) for v, in con.execute(f"SELECT {r.column_name} FROM {r.table_name} WHERE snapshot_ts = ? AND {r.column_name} IS NOT NULL ORDER BY 1", [ts]).fetchall()]
                  for ts in (r.snapshot_ts, r.snapshot_ts - dt.timedelta(days=1))]
        exact = max(abs(bisect.bisect_right(series[0], v) / len(series[0]) - bisect.bisect_right(series[1], v) / len(series[1])) for v in {*series[0], *series[1]})
        assert abs(exact - r["shift"]) <= 0.02, (r.table_name, r.column_name)


def test_each_line_takes_the_period_of_its_order_date(spark):
    source = data_dir("sf0.001")
    found = queries.fact_lineitem_at_order_date(spark, source).collect()
    assert len(found) == queries.sales_by_region_month(spark, source).agg(F.sum("line_items")).first()[0]
    assert len({(r.l_orderkey, r.l_linenumber) for r in found}) == len(found)
    periods = {}
    for p in queries.dim_customer_history(spark, source).collect():
        periods.setdefault(p.customer_nk, []).append((p.valid_from, p.valid_to))
    for r in found:
        known = sorted(periods.get(r.customer_nk, []), key=lambda p: p[0])
        expected = None
        if known and r.o_orderdate:
            midnight = dt.datetime.combine(r.o_orderdate, dt.time()) + dt.timedelta(days=1)
            at = max(midnight, known[0][0])
            expected = next((a for a, b in known if a <= at and (b is None or at < b)), None)
        assert r.customer_valid_from == expected, r
