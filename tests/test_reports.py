"""Profiling estimates, audits and as-of state against exact recomputation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hubsat.plans import queries
from hubsat.plans.model import catalog
from hubsat.sources.feeds import read_feed
from tests.conftest import data_dir


def test_as_of_after_last_batch_equals_current_view(spark):
    source = data_dir("odd")
    later = queries.customer_as_of(spark, source, dt.datetime(2030, 1, 1))
    current = queries.bdv_customer_actual(spark, source)
    cols = later.columns
    assert sorted(map(tuple, later.collect())) == sorted(
        map(tuple, current.select(F.col("customer_nk"), *cols[1:]).collect()))


def test_as_of_ignores_later_loads(spark):
    source = data_dir("odd")
    cutoff = dt.datetime(2026, 1, 6, 12, 0)
    rows = queries.customer_as_of(spark, source, cutoff).collect()
    assert rows and all(r.last_seen_date <= cutoff for r in rows)
    assert {r.customer_status for r in rows} <= {"PRESENT", "SOFT DELETED"}


def test_row_count_report(spark):
    source = data_dir("odd")
    report = queries.row_count_report(spark, source).collect()
    assert len(report) == len(catalog()) == 52
    by_order = sorted(report, key=lambda r: r.report_order)
    layers = [r.layer for r in by_order]
    assert layers == sorted(layers, key=["stage", "raw_vault", "business_vault", "consumption", "other"].index)
    raw = [r.dataset for r in by_order if r.layer == "raw_vault"]
    kinds = ["hub" if n.startswith("hub_") else "sat" if n.startswith("sat_") else "link" for n in raw]
    assert kinds == sorted(kinds, key=["hub", "sat", "link"].index)
    counts = {r.dataset: r.row_count for r in report}
    assert counts["hub_customer"] == queries.hub_customer(spark, source).count()
    assert counts["stage_lineitem"] == read_feed(spark, source, "lineitem").count()


def test_hash_collision_check_is_empty_and_catches_a_planted_clash(spark):
    from hubsat.operators.quality import hash_collisions

    assert queries.hash_collision_check(spark, data_dir("odd")).count() == 0
    # Made-up hub rows: one digest for two keys, and one key with two digests.
    planted = spark.createDataFrame(
        [("d1", 1), ("d1", 2), ("d2", 3), ("d3", 3)], "hk string, nk bigint")
    got = sorted((r.hash_key, r.variants) for r in hash_collisions("hub_x", planted, "hk", ["nk"]).collect())
    assert got == [("3", 2), ("d1", 2)]


def test_link_orphans_by_brute_force(spark):
    source = data_dir("odd")
    got = {(r.dataset, r.parent_column): r.orphan_rows
           for r in queries.link_orphan_check(spark, source).collect()}
    pairs = {
        ("link_customer_order", "customer_hk"): "hub_customer",
        ("link_customer_order", "order_hk"): "hub_order",
        ("link_order_lineitem", "order_hk"): "hub_order",
        ("link_order_lineitem", "lineitem_hk"): "hub_lineitem",
        ("link_part_supplier", "part_hk"): "hub_part",
        ("link_part_supplier", "supplier_hk"): "hub_supplier",
        ("link_nation_region", "nation_hk"): "hub_nation",
        ("link_nation_region", "region_hk"): "hub_region",
        ("link_customer_nation", "customer_hk"): "hub_customer",
        ("link_customer_nation", "nation_hk"): "hub_nation",
    }
    assert set(got) == set(pairs)
    for (link, col), hub in pairs.items():
        keys = {r[0] for r in getattr(queries, hub)(spark, source).select(col).collect()}
        expected = sum(1 for r in getattr(queries, link)(spark, source).select(col).collect() if r[0] not in keys)
        assert got[(link, col)] == expected, (link, col)
