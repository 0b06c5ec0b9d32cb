"""The status satellite equals a literal batch-by-batch application of its rule.

The simulation keeps the stored rows per key and, for each batch, inserts a
staged row when its key has no stored row or its digest differs from the
newest stored row's. Keys whose newest stored load holds two digests are
left open from then on and not compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hubsat.plans.queries import sat_customer_status, stage_customer
from tests.conftest import data_dir


def simulate(stage_rows):
    by_batch = defaultdict(list)
    for key, digest, ts in stage_rows:
        if key is not None:
            by_batch[ts].append((key, digest))
    stored = defaultdict(list)  # key -> [(ts, digest)]
    expected, open_from = Counter(), {}
    for ts in sorted(by_batch):
        inserts = []
        for key, digest in by_batch[ts]:
            rows = stored[key]
            if not rows:
                inserts.append((key, digest))
                continue
            newest_ts = max(t for t, _ in rows)
            newest = {d for t, d in rows if t == newest_ts}
            if len(newest) > 1:
                open_from.setdefault(key, ts)
                continue
            if digest not in newest:
                inserts.append((key, digest))
        for key, digest in inserts:
            stored[key].append((ts, digest))
            expected[(key, digest, ts)] += 1
    return expected, open_from


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_rows_follow_the_rule(spark, folder):
    source = data_dir(folder)
    stage = [(r.c_custkey, r.customer_hashdiff, r.load_ts)
             for r in stage_customer(spark, source).select("c_custkey", "customer_hashdiff", "load_ts").collect()]
    expected, open_from = simulate(stage)
    got = Counter((r.c_custkey, r.customer_status_hashdiff, r.load_date)
                  for r in sat_customer_status(spark, source).collect())

    def closed(counter):
        return Counter({k: n for k, n in counter.items()
                        if k[0] not in open_from or k[2] < open_from[k[0]]})

    assert closed(got) == closed(expected)
