"""Feed profile against direct recounts, and point-in-time rows against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

from hubsat.plans import queries
from hubsat.sources.feeds import read_feed
from tests.conftest import data_dir


def test_pit_rows_by_brute_force(spark):
    source = data_dir("odd")
    hub = queries.hub_customer(spark, source).collect()
    sat = defaultdict(list)
    for r in queries.sat_customer(spark, source).select("customer_hk", "load_ts").collect():
        sat[r.customer_hk].append(r.load_ts)
    status = defaultdict(list)
    for r in queries.sat_customer_status(spark, source).select("customer_hk", "load_date").collect():
        status[r.customer_hk].append(r.load_date)
    batches = sorted({r.snapshot_ts for r in read_feed(spark, source, "customer").select("snapshot_ts").distinct().collect()})
    expected = Counter()
    for h in hub:
        for b in batches:
            if b < h.first_seen_ts:
                continue
            s = max((t for t in sat[h.customer_hk] if t <= b), default=None)
            st = max((t for t in status[h.customer_hk] if t <= b), default=None)
            expected[(h.customer_hk, h.customer_nk, b, s, st)] += 1
    got = Counter(tuple(r) for r in queries.pit_customer(spark, source).collect())
    assert got == expected


def test_pit_order_by_brute_force(spark):
    source = data_dir("odd")
    hub = queries.hub_order(spark, source).collect()
    sat = defaultdict(list)
    for r in queries.sat_order(spark, source).select("order_hk", "load_ts").collect():
        sat[r.order_hk].append(r.load_ts)
    batches = sorted({r.snapshot_ts for r in read_feed(spark, source, "orders").select("snapshot_ts").distinct().collect()})
    expected = Counter(
        (h.order_hk, h.order_nk, b, max((t for t in sat[h.order_hk] if t <= b), default=None))
        for h in hub for b in batches if b >= h.first_seen_ts
    )
    got = Counter(tuple(r) for r in queries.pit_order(spark, source).collect())
    assert got == expected
