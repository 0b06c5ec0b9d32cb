"""Upserts, late and corrected deliveries, refreshed datasets, history and reconciliation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hubsat.operators.history import validity_periods
from hubsat.plans import queries, repairs
from hubsat.plans.runner import VaultStore
from hubsat.plans.vault import LazyVault
from hubsat.sources.feeds import read_feed, read_feeds
from hubsat.sources.sinks import read_table, sink_merge
from tests.conftest import assert_same_rows, data_dir

DAYS = [dt.datetime(2026, 3, day, 1) for day in range(1, 6)]


def test_merge_replaces_keys_and_empties_partitions(spark, tmp_path):
    path, day = str(tmp_path / "table"), dt.date

    def write(rows, removed=None):
        frame = spark.createDataFrame(rows, "k string, v int, day date")
        sink_merge(frame, path, ["k"], "day", removed and spark.createDataFrame(removed, "k string"))
        return sorted((r.k, r.v, r.day.day) for r in read_table(spark, path).collect())

    assert write([("a", 1, day(2026, 3, 1)), ("b", 1, day(2026, 3, 1)), ("c", 1, day(2026, 3, 2))]) == [("a", 1, 1), ("b", 1, 1), ("c", 1, 2)]
    untouched = {p.name for p in (tmp_path / "table" / "day=2026-03-01").iterdir()}
    for _ in range(2):
        assert write([("c", 2, day(2026, 3, 3)), ("d", 1, day(2026, 3, 3))]) == [("a", 1, 1), ("b", 1, 1), ("c", 2, 3), ("d", 1, 3)]
    assert untouched == {p.name for p in (tmp_path / "table" / "day=2026-03-01").iterdir()}
    assert write([], [("c",), ("a",)]) == [("b", 1, 1), ("d", 1, 3)]
    assert write([], [("b",), ("d",)]) == []


def test_periods_end_at_changes_and_gaps(spark):
    held = {1: "AAB.B", 2: ".N.NN", 3: "ABA.."}  # N: the record is NULL; a dot: the key is absent
    rows = [(k, None if v == "N" else v, DAYS[n]) for k, text in held.items() for n, v in enumerate(text) if v != "."] * 2
    found = validity_periods(spark.createDataFrame(rows, "k int, v string, snapshot_ts timestamp_ntz"), "k", ["v"], DAYS).collect()
    expected = [
        (1, 0, 2, "A"), (1, 2, 3, "B"), (1, 4, None, "B"), (2, 1, 2, None), (2, 3, None, None), (3, 0, 1, "A"), (3, 1, 2, "B"), (3, 2, 3, "A"),
    ]
    assert_same_rows(found, [(k, DAYS[a], None if b is None else DAYS[b], b is None, v) for k, a, b, v in expected])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_periods_cover_each_snapshot_once(spark, folder):
    source = data_dir(folder)
    periods = queries.dim_customer_history(spark, source).cache()
    feed = read_feed(spark, source, "customer").where("c_custkey <> -1")
    held = (F.col("valid_from") <= F.col("snapshot_ts")) & (F.col("valid_to").isNull() | (F.col("snapshot_ts") < F.col("valid_to")))
    keys = feed.groupBy("c_custkey", "snapshot_ts").agg(F.collect_set("c_phone").alias("phones"), F.collect_set("c_acctbal").alias("balances"))
    matched = keys.join(periods, (F.col("customer_nk") == F.col("c_custkey")) & held)
    assert matched.count() == keys.count() > 0
    assert matched.where("customer_phone IS NOT NULL AND NOT array_contains(phones, customer_phone)").count() == 0
    assert matched.where("customer_account_balance IS NOT NULL AND NOT array_contains(balances, customer_account_balance)").count() == 0
    calendar = feed.select("snapshot_ts").distinct()
    assert periods.join(calendar, held).count() == keys.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_customers_end_up_as_if_on_time(spark, folder):
    source, store = data_dir(folder), VaultStore.fresh(spark, "late")
    repairs.repair_late_customers(store, read_feeds(spark, source, ["customer", "nation", "region"]))
    whole = LazyVault.from_source(spark, source)
    for name in ("hub_customer", "sat_customer", "sat_customer_tracking", "dim_customer"):
        expected = whole.table(name)
        assert_same_rows(store.table(name).select(*expected.columns).collect(), expected.collect(), name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrected_stock_equals_a_load_of_valid_rows(spark, folder):
    feed, store = read_feed(spark, data_dir(folder), "partsupp"), VaultStore.fresh(spark, "stock")
    assert repairs.correct_stock(store, feed).count() > 0
    valid = repairs.stock_deliveries(feed).select("ps_partkey", "ps_suppkey", "snapshot_ts", "valid.*")
    expected = LazyVault(spark, {"partsupp": valid}).table("link_sat_partsupp")
    stored = store.table("link_sat_partsupp").select(*expected.columns)
    assert_same_rows(stored.collect(), expected.collect())
    assert stored.groupBy("link_part_supplier_hk", "load_ts").count().where("count > 1").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciliation_finds_only_planted_faults(spark, folder):
    feeds, store = read_feeds(spark, data_dir(folder), ["customer", "nation", "region", "supplier", "part", "partsupp", "orders"]), VaultStore.fresh(spark, "proof")
    repairs.load_satellites(store, feeds)
    rows = repairs.reconcile_with_source(store, feeds).collect()
    assert len(rows) == 28 and {(r.missing_keys, r.differing_keys) for r in rows} == {(0, 0)} and all(r["keys"] for r in rows)
    regions = store.read("sat_region")
    faulty = regions.where("r_regionkey <> 0").withColumn("r_name", F.when(F.col("r_regionkey") != 1, F.col("r_name")))
    found = repairs._reconcile(faulty, feeds["region"], repairs.SATS["sat_region"]).collect()
    assert {(r.missing_keys, r.differing_keys) for r in found} == {(1, 1)}


def test_refresh_leaves_one_row_for_members_of_a_moved_nation(spark):
    rows = queries.dataset_full_refresh(spark, data_dir("sf0.01")).collect()
    assert rows and {(r.rows_before, r.rows_after) for r in rows} == {(2, 1)}
    moved = {r.c_custkey for r in read_feed(spark, data_dir("sf0.01"), "customer").where("c_nationkey = 7").collect()}
    assert {r.natural_key for r in rows if r.dataset == "dim_customer"} <= moved
