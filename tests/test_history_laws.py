"""Insert-only history on small handmade snapshots, and the loading laws on the odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hubsat.plans.model import INCREMENTAL
from hubsat.plans.queries import customer_change_events
from hubsat.plans.runner import VaultStore, all_batch_times
from hubsat.plans.vault import LazyVault
from hubsat.sources.feeds import read_feeds
from hubsat.sources.schemas import FEEDS
from tests.conftest import assert_same_rows, data_dir

B = [dt.datetime(2026, 1, d, 1, 0) for d in (5, 6, 7, 8)]


def _customer(key, segment, batch, balance="10.00", landed_minutes=5):
    return (key, f"Customer {key}", "addr", 1, "phone", Decimal(balance), segment, "c",
            B[batch], B[batch] + dt.timedelta(minutes=landed_minutes))


def _vault(spark, customer_rows):
    # Made-up snapshots for the test: customers only, other feeds empty.
    feeds = {name: spark.createDataFrame([], feed.full_schema) for name, feed in FEEDS.items()}
    feeds["customer"] = spark.createDataFrame(customer_rows, FEEDS["customer"].full_schema)
    return LazyVault(spark, feeds)


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        # key 1: A, B, A, A  -> three versions
        _customer(1, "AUTO", 0), _customer(1, "BUILD", 1), _customer(1, "AUTO", 2), _customer(1, "AUTO", 3),
        # key 2: present, absent, present again with the same payload; repeated row in batch 0
        _customer(2, "AUTO", 0), _customer(2, "AUTO", 0), _customer(2, "AUTO", 2),
        # key 3: appears in batch 1 and vanishes after batch 2
        _customer(3, "HOUSE", 1), _customer(3, "HOUSE", 2),
        # key 4: trailing blank makes a change
        _customer(4, "AUTO", 0), _customer(4, "AUTO ", 1), _customer(4, "AUTO ", 2), _customer(4, "AUTO ", 3),
        # placeholder and NULL keys
        _customer(-1, "AUTO", 0), _customer(-1, "AUTO", 3), _customer(None, "AUTO", 1),
    ]
    return _vault(spark, rows)


def test_satellite_versions(history):
    got = sorted((r.c_custkey, r.load_ts, r.c_mktsegment) for r in history.table("sat_customer").collect())
    assert got == [
        (1, B[0], "AUTO"), (1, B[1], "BUILD"), (1, B[2], "AUTO"),
        (2, B[0], "AUTO"),
        (3, B[1], "HOUSE"),
        (4, B[0], "AUTO"), (4, B[1], "AUTO "),
    ]


def test_hub_first_seen_and_placeholder(history):
    got = sorted((r.customer_nk, r.first_seen_ts) for r in history.table("hub_customer").collect())
    assert got == [(-1, B[0]), (1, B[0]), (2, B[0]), (3, B[1]), (4, B[0])]


def test_tracking_and_presence(history):
    tracking = history.table("sat_customer_tracking")
    assert tracking.count() == 4 + 2 + 2 + 4 + 2
    status = {r.customer_nk: (r.customer_status, r.last_seen_date, r.previous_load_date)
              for r in history.table("bdv_customer_actual").collect()}
    assert status == {
        1: ("PRESENT", B[3], B[2]),
        2: ("SOFT DELETED", B[2], B[0]),
        3: ("SOFT DELETED", B[2], B[1]),
        4: ("PRESENT", B[3], B[2]),
    }


def test_status_rows_keep_repeats(history):
    rows = sorted((r.c_custkey, r.load_date, r.customer_status_code)
                  for r in history.table("sat_customer_status").collect())
    assert rows == [
        (-1, B[0], "AUTO"),
        (1, B[0], "AUTO"), (1, B[1], "BUILD"), (1, B[2], "AUTO"),
        (2, B[0], "AUTO"), (2, B[0], "AUTO"),
        (3, B[1], "HOUSE"),
        (4, B[0], "AUTO"), (4, B[1], "AUTO "),
    ]


def test_change_events(spark, history):
    from hubsat.operators.history import change_events

    events = change_events(history.table("stage_customer"), "c_custkey", "customer_hashdiff")
    got = sorted((r.c_custkey, r.event_ts, r.event, r.payloads) for r in events.collect())
    assert got == [
        (-1, B[0], "NEW", 1), (-1, B[1], "DELETED", 0), (-1, B[3], "RETURNED", 1),
        (1, B[0], "NEW", 1), (1, B[1], "CHANGED", 1), (1, B[2], "CHANGED", 1),
        (2, B[0], "NEW", 1), (2, B[1], "DELETED", 0), (2, B[2], "RETURNED", 1), (2, B[3], "DELETED", 0),
        (3, B[1], "NEW", 1), (3, B[3], "DELETED", 0),
        (4, B[0], "NEW", 1), (4, B[1], "CHANGED", 1),
    ]


def test_change_events_query_runs_on_odd_tables(spark):
    events = customer_change_events(spark, data_dir("odd"))
    kinds = {r.event for r in events.select("event").distinct().collect()}
    assert kinds <= {"NEW", "CHANGED", "DELETED", "RETURNED"} and "NEW" in kinds


@pytest.fixture(scope="module")
def stored_odd(spark):
    feeds = read_feeds(spark, data_dir("odd"))
    store = VaultStore.fresh(spark, "test-laws")
    store.backfill(feeds, all_batch_times(feeds))
    return feeds, store


@pytest.mark.parametrize("name", list(INCREMENTAL))
def test_batch_by_batch_equals_all_at_once(spark, stored_odd, name):
    _, store = stored_odd
    lazy = LazyVault.from_source(spark, data_dir("odd")).table(name)
    stored = store.table(name).select(*lazy.columns)
    assert_same_rows(stored.collect(), lazy.collect(), name)


def test_replay_inserts_nothing(spark, stored_odd):
    feeds, store = stored_odd
    before = store.row_counts(INCREMENTAL)
    store.load_batch(feeds, all_batch_times(feeds)[-1])
    assert store.row_counts(INCREMENTAL) == before


def test_stored_as_of_opens_no_later_loads(spark, stored_odd):
    _, store = stored_odd
    when = B[1] + (B[2] - B[1]) / 2
    rows = store.as_of("sat_customer", when)
    assert rows.columns == store.read("sat_customer").columns
    loads = {r.load_ts for r in rows.select("load_ts").distinct().collect()}
    assert loads and max(loads) <= when
    assert set(rows.inputFiles()) < set(store.read("sat_customer").inputFiles())
