"""Stored loads with empty feeds, unreadable tables, stopped runs and planted faults; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from hubsat.operators.loaders import satellite_load, status_load
from hubsat.plans import checks, queries
from hubsat.plans.runner import VaultStore
from hubsat.sources.schemas import FEED_ORDER, FEEDS
from hubsat.sources.sinks import read_table, sink_append
from tests.conftest import data_dir, duckdb_connection

STAGED = "hk string, diff string, load_ts int"


def status(spark, rows, existing=()):
    stored = spark.createDataFrame(list(existing), STAGED) if existing else None
    return [tuple(r) for r in status_load(spark.createDataFrame(rows, STAGED), "hk", "diff", ["hk", "diff", "load_ts"], existing=stored).collect()]


def test_status_rows_alternate_without_loss(spark):
    batches = [[("k", "A", 1)], [("k", "A", 2), ("k", "B", 2)], [("k", "A", 3), ("k", "B", 3)], [("k", "B", 4)]]
    expected = [("k", "A", 1), ("k", "B", 2), ("k", "A", 3), ("k", "B", 4)]
    assert sorted(status(spark, sum(batches, [])), key=lambda r: r[2]) == expected
    stored = []
    for batch in batches:
        stored += status(spark, batch, stored)
    assert stored == expected


def test_status_rows_of_many_digests(spark):
    """All loads at once, one load at a time, and the rule in plain Python agree on random digests of made-up keys."""
    draw = random.Random(7)
    batches = [
        [(key, draw.choice("ABCD"), ts) for key in "klmnopqrst" for _ in range(draw.choice([0, 1, 1, 2, 2, 3]))] for ts in range(1, 13)
    ]
    expected, newest = [], {}
    for batch in batches:
        inserted = [r for r in batch if newest.get(r[0]) != {r[1]}]
        newest |= {key: {d for k, d, _ in inserted if k == key} for key in {r[0] for r in inserted}}
        expected += inserted
    assert Counter(status(spark, sum(batches, []))) == Counter(expected)
    stored = []
    for batch in batches:
        stored += status(spark, batch, stored)
    assert Counter(stored) == Counter(expected)


def test_status_load_is_completed_by_count(spark):
    batch = [("k", "B", 2), ("k", "B", 2), ("new", "C", 2)]
    before = [("k", "A", 1)]
    assert Counter(status(spark, batch, before)) == Counter(batch)
    for part in ([batch[0]], [batch[2]], batch[:2], batch):
        assert Counter(status(spark, batch, before + part)) == Counter(batch) - Counter(part)


def test_one_version_per_load(spark):
    rows = spark.createDataFrame([("k", "B", 1), ("k", "A", 1), ("k", "A", 2), ("k", "B", 3), ("k", "C", 3)], STAGED)
    found = satellite_load(rows, "hk", "diff", ["hk", "diff", "load_ts"], one_per_load=True).collect()
    assert sorted((r.load_ts, r.diff) for r in found) == [(1, "A"), (3, "B")]


def test_load_with_customers_only(spark):
    monday = dt.datetime(2026, 3, 2, 1)
    feeds = {n: spark.createDataFrame([], FEEDS[n].full_schema) for n in FEED_ORDER}
    customer = (5, "Name", "Street", 3, "555", Decimal(1), "RETAIL", "made up", monday, monday)
    feeds["customer"] = spark.createDataFrame([customer], FEEDS["customer"].full_schema)
    store = VaultStore.fresh(spark, "empty")
    for _ in range(2):
        store.load_batch(feeds, monday)
        assert store.row_counts(["hub_customer", "sat_customer", "hub_nation", "fact_lineitem"]) == {
            "hub_customer": 1, "sat_customer": 1, "hub_nation": 0, "fact_lineitem": 0,
        }
    log = store.read("audit_row_counts").where("dataset = 'hub_customer'").collect()
    assert [(r.load_ts, r.row_count) for r in log] == [(monday, 1)] * 2
    assert store.read("audit_tests").count() == 30 and store.read("audit_failing_rows").count() == 0


def test_unreadable_table_stops_the_load(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_table(spark, path) is None
    sink_append(spark.createDataFrame([], "a int, day date"), path, ["day"])
    assert read_table(spark, path).count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="(?i)footer|parquet|read"):
        read_table(spark, str(broken)).count()


def test_planted_faults_are_found(spark):
    tables = {
        "dim_customer": spark.createDataFrame([("a", 1, "x"), ("a", 2, None), (None, 2, "y")], "customer_hk string, customer_nk long, customer_name string"),
        "dim_supplier": spark.createDataFrame([("s", 1), ("s", 2), ("s", 2)], "supplier_hk string, supplier_nk long"),
        "dim_part": spark.createDataFrame([(None, 4), (None, 4)], "part_hk string, part_nk long"),
        "dim_date": spark.createDataFrame([(20260101,)], "date_key int"),
        "fact_lineitem": spark.createDataFrame(
            [("l", 1, 1, Decimal("0.11"), "a"), ("l", 1, 2, Decimal("0.10"), None), (None, 2, 1, None, "zz")],
            "lineitem_hk string, l_orderkey long, l_linenumber int, l_discount decimal(12,2), customer_hk string"),
    }
    found = {tuple(r)[:3]: r.failing_rows for r in checks.test_results(tables.__getitem__).collect()}
    failing = {
        ("unique", "dim_customer", "customer_hk"): 1, ("unique", "dim_customer", "customer_nk"): 1, ("unique", "dim_supplier", "supplier_hk"): 1,
        ("unique", "fact_lineitem", "lineitem_hk"): 1, ("not_null", "dim_customer", "customer_hk"): 1, ("not_null", "dim_customer", "customer_name"): 1,
        ("not_null", "dim_part", "part_hk"): 2, ("not_null", "fact_lineitem", "lineitem_hk"): 1,
        ("discount_bounds", "fact_lineitem", "l_discount"): 1, ("has_customer", "fact_lineitem", "customer_hk"): 1,
    }
    assert len(found) == 15 and {k: n for k, n in found.items() if n} == failing
    rows = {tuple(r)[1:4]: r.failing_rows for r in checks.failing_rows(tables.__getitem__).collect() if r.test_name == "unique"}
    assert rows == {
        ("dim_customer", "customer_hk", "1"): 1, ("dim_customer", "customer_hk", "2"): 1, ("dim_customer", "customer_nk", "2"): 2,
        ("dim_supplier", "supplier_hk", "1"): 1, ("dim_supplier", "supplier_hk", "2"): 2,
        ("fact_lineitem", "lineitem_hk", "1-1"): 1, ("fact_lineitem", "lineitem_hk", "1-2"): 1,
    }
    others = {tuple(r)[:4]: r.failing_rows for r in checks.failing_rows(tables.__getitem__).collect() if r.test_name != "unique"}
    assert others == {
        ("not_null", "dim_customer", "customer_hk", "2"): 1, ("not_null", "dim_customer", "customer_name", "2"): 1,
        ("not_null", "dim_part", "part_hk", "4"): 2, ("not_null", "fact_lineitem", "lineitem_hk", "2-1"): 1,
        ("discount_bounds", "fact_lineitem", "l_discount", "1-1"): 1, ("has_customer", "fact_lineitem", "customer_hk", "1-2"): 1,
    }


def test_reports_over_all_loads(spark):
    source = data_dir("sf0.001")
    con = duckdb_connection(source)
    log = {(r.load_ts, r.dataset): r for r in queries.row_count_log(spark, source).collect()}
    final = {r.dataset: r.row_count for r in queries.row_count_report(spark, source).collect()}
    times = sorted({ts for ts, _ in log})
    assert len(times) == 4 and len(log) == 4 * len(final)
    for name, count in final.items():
        counts = [log[ts, name].row_count for ts in times]
        assert count == (sum(counts) if name.startswith(("stage_", "stg_")) else counts[-1]), name
        assert [log[ts, name].change for ts in times] == [None, *(b - a for a, b in zip(counts, counts[1:]))]
    sales = queries.sales_by_region_month(spark, source).toPandas()
    lines = con.execute("""
        SELECT count(DISTINCT (l_orderkey, l_linenumber)) FROM lineitem_snapshots
        WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM lineitem_snapshots) AND l_linenumber IS NOT NULL AND l_orderkey IN (
            SELECT o_orderkey FROM order_snapshots WHERE o_orderkey <> -1 AND snapshot_ts = (SELECT max(snapshot_ts) FROM order_snapshots))
    """).fetchone()[0]
    assert sales.line_items.sum() == lines > 0 and not sales.duplicated(["region_name", "order_month"]).any()
