"""Small cases of staging, the line-item hub, the current line view and the pricing summary, with made-up lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hubsat.plans import marts
from hubsat.plans.business_vault import bdv_lineitem_actual
from hubsat.plans.model import SATS, STAGES
from hubsat.plans.raw_vault import hub_rows, sat_rows, stage_feed
from hubsat.sources.feeds import MissingColumnError, conform
from hubsat.sources.schemas import FEEDS

MONDAY, TUESDAY = dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 3, 1)


def line(order, number, batch, quantity=7, price="12.50", flag="N", status="O"):
    day = dt.date(2026, 2, 1)
    return (order, 31, 8, number, Decimal(quantity), Decimal(price), Decimal("0.02"), Decimal("0.01"), flag, status,
            day, day, day, "NONE", "MAIL", "made up", batch, batch + dt.timedelta(minutes=3))


@pytest.fixture
def stage(spark):
    def make(*lines):
        feed = spark.createDataFrame(list(lines), FEEDS["lineitem"].full_schema)
        staged = stage_feed(feed, STAGES["stage_lineitem"])
        return {"stage_lineitem": staged}.__getitem__

    return make


def test_stage_keeps_every_row(stage):
    rows = stage(line(7, 2, MONDAY), line(7, 2, MONDAY), line(None, 1, MONDAY))("stage_lineitem").collect()
    assert sorted((r.l_orderkey or 0, r.l_linenumber) for r in rows) == [(0, 1), (7, 2), (7, 2)]


def test_hub_has_the_newest_batch_with_text_keys(stage):
    hub = hub_rows("hub_lineitem", stage(line(7, 1, MONDAY), line(7, 2, TUESDAY), line(-1, 3, TUESDAY), line(7, 2, TUESDAY)))
    assert sorted(r.lineitem_nk for r in hub.collect()) == ["-1-3", "7-2"]


def test_satellite_never_falls_back_to_an_older_batch(stage):
    lines = stage(line(7, 1, MONDAY), line(-1, 1, TUESDAY))
    assert sat_rows(SATS["sat_lineitem_details"].name, lines).count() == 0


def _current(stage, *lines):
    tables = stage(*lines)
    built = {"hub_lineitem": hub_rows("hub_lineitem", tables), "sat_lineitem_details": sat_rows("sat_lineitem_details", tables)}
    return bdv_lineitem_actual(built.__getitem__)


def test_current_view_splits_keys_and_keeps_both_payloads(stage):
    view = _current(stage, line(7, 1, TUESDAY, 3), line(7, 1, TUESDAY, 4), line(-1, 2, TUESDAY), line(9, 5, MONDAY))
    rows = [(r.l_orderkey, r.l_linenumber, r.l_quantity) for r in view.orderBy("l_orderkey", "l_quantity").collect()]
    assert rows == [(-1, 2, None), (7, 1, Decimal(3)), (7, 1, Decimal(4))]


def test_summary_groups_by_flag_and_status(stage):
    view = _current(stage, line(7, 1, TUESDAY, 3, "1.50"), line(8, 1, TUESDAY, 4, "2.25"), line(9, 1, TUESDAY, 9, "8.00", "R", "F"))
    summary = marts.fact_line_item_summary({"bdv_lineitem_actual": view}.__getitem__)
    rows = sorted((r.l_returnflag, r.l_linestatus, r.total_quantity_shipped, r.total_base_price) for r in summary.collect())
    assert rows == [("N", "O", Decimal(7), Decimal("3.75")), ("R", "F", Decimal(9), Decimal(8))]


def test_a_missing_column_is_named(spark):
    with pytest.raises(MissingColumnError, match="r_comment"):
        conform(spark.createDataFrame([], FEEDS["region"].full_schema).drop("r_comment"), FEEDS["region"])


def test_null_keys_stay_null(stage):
    rows = stage(line(None, None, MONDAY))("stage_lineitem")
    assert rows.where(F.col("lineitem_hk").isNull()).count() == 1
