"""Every dataset of the warehouse as a lazy DataFrame over the source feeds.

``LazyVault`` stages all batches of each feed at once and loads them through
the same insert-only operators a daily load uses, with nothing stored yet.
The result of each hub, link and versioned satellite equals loading the
batches one after another; rebuilt datasets hold the newest batch; views and
marts are computed on top. Datasets are memoized, so a plan that reads one
dataset twice uses the same DataFrame and Spark can reuse its exchanges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from hubsat.functions.dates import DEFAULT_CALENDAR_DAYS, DEFAULT_CALENDAR_START
from hubsat.plans import marts
from hubsat.plans.business_vault import BUILDERS, GEOGRAPHY, geography
from hubsat.plans.model import BUSINESS_VAULT, INCREMENTAL, REBUILT_VAULT, STAGES
from hubsat.plans.raw_vault import raw_vault_rows, stage_feed, valid_key_view
from hubsat.sources.feeds import read_feed

VALID_VIEWS = {s.valid_view: s for s in STAGES.values()}


class LazyVault:
    """Lazy datasets over a mapping of feed name to feed DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: Mapping[str, DataFrame] | Callable[[str], DataFrame],
        calendar_start: dt.date = DEFAULT_CALENDAR_START,
        calendar_days: int = DEFAULT_CALENDAR_DAYS,
    ):
        self.spark = spark
        self._feed = feeds.__getitem__ if isinstance(feeds, Mapping) else feeds
        self._feeds: dict[str, DataFrame] = {}
        self.calendar_start = calendar_start
        self.calendar_days = calendar_days
        self._memo: dict[str, DataFrame] = {}

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str, **kwargs) -> LazyVault:
        """Feeds are opened on first use, so a query reads only the feeds it needs."""
        return cls(spark, lambda name: read_feed(spark, source_dir, name), **kwargs)

    def feed(self, name: str) -> DataFrame:
        if name not in self._feeds:
            self._feeds[name] = self._feed(name)
        return self._feeds[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = self._build(name)
        return self._memo[name]

    __call__ = table

    def _build(self, name: str) -> DataFrame:
        if name in STAGES:
            spec = STAGES[name]
            return stage_feed(self.feed(spec.feed), spec)
        if name in VALID_VIEWS:
            spec = VALID_VIEWS[name]
            return valid_key_view(self.table(spec.name), spec)
        if name in INCREMENTAL or name in REBUILT_VAULT:
            hub_nation = self.table("hub_nation") if name == "link_customer_nation" else None
            return raw_vault_rows(name, self.table, None, hub_nation)
        if name in BUSINESS_VAULT:
            return BUILDERS[name](self.table)
        if name == GEOGRAPHY:
            return geography(self.table)
        if name == "dim_date":
            return marts.dim_date(self.spark, self.calendar_start, self.calendar_days)
        if name == "fact_lineitem":
            return marts.fact_lineitem(self.table, self.calendar_start, self.calendar_days)
        if name in marts.MART_BUILDERS:
            return marts.MART_BUILDERS[name](self.table)
        raise KeyError(f"unknown dataset {name!r}")
