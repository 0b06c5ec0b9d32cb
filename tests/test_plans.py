"""Plan shape of every lazy job: no Python evaluation, no cartesian products or
nested-loop joins, no window without a partition key, pruned scans."""

from __future__ import annotations

import inspect
import re

import pytest

from hubsat.plans import queries
from tests.conftest import data_dir

# Jobs that run stored loads or streams before returning counts.
SCENARIOS = {"vault_backfill", "vault_batch_load", "batch_replay_noop", "vault_full_refresh"}
LAZY = sorted(
    name for name, fn in vars(queries).items()
    if inspect.isfunction(fn) and fn.__module__ == queries.__name__
    and not name.startswith("_") and name != "dataset" and name not in SCENARIOS
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    for line in plan.splitlines():
        assert not UNPARTITIONED_WINDOW.search(line), f"{name}: {line.strip()}"


def test_scans_read_only_needed_columns(spark):
    plan = queries.hub_order(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"o_orderkey", "snapshot_ts"}
    assert "IsNotNull(o_orderkey)" in plan
