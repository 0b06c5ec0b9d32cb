"""Batch loads into a stored vault.

``VaultStore`` keeps every dataset as a committed table under one root. A load
stages one batch of each feed, appends the rows each incremental dataset lacks,
rebuilds the line-item hub and satellite, and rebuilds the marts; current views
stay lazy over the stored tables.

Digests that can be made of a table's other columns are mostly not stored, but made
when it is read: those of stages, of the rebuilt satellite and the fact, and the parents' keys of links. Hubs,
links and satellites are bucketed by hash key, so a load doesn't shuffle what is
stored, and shuffles what it adds once. The parts that hold the newest rows of every satellite are also
listed as a table of their own: loads compare with those, and current views read them, whatever the
length of the history.

Each dataset is committed when it is built, together with a record of the load.
A dataset that fails leaves its old rows, and only what reads it is skipped; the
same load run again builds what is left. A finished load may be run again too,
and inserts nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubsat.functions.dates import DEFAULT_CALENDAR_DAYS, DEFAULT_CALENDAR_START, timestamp_ntz_lit
from hubsat.operators.current import latest_with_ties
from hubsat.plans import checks, marts
from hubsat.plans.business_vault import BUILDERS, bdv_partsupp_actual
from hubsat.plans.model import (
    BUSINESS_VAULT,
    INCREMENTAL,
    MARTS,
    READS,
    REBUILT_VAULT,
    SAT_CUSTOMER_TRACKING,
    STAGES,
    VAULT_AND_MARTS,
    VERSIONED,
    bucket_key,
    catalog,
)
from hubsat.plans.raw_vault import as_read, as_stored, raw_vault_rows, stage_feed, valid_key_view, with_digests, without_digests
from hubsat.sources.feeds import newest_batch, only_batch
from hubsat.sources.schemas import SNAPSHOT_TS
from hubsat.sources.sinks import scratch_folder
from hubsat.sources.tables import PART, ConcurrentCommit, Table, Tables

VALID_VIEWS = {s.valid_view: s for s in STAGES.values()}
#: What a load builds again from the newest batch and the vault.
REBUILT = REBUILT_VAULT + BUSINESS_VAULT + MARTS + tuple(VALID_VIEWS)

LOAD_TIME_COLUMN = {
    name: ("load_date" if name in ("link_customer_nation", "sat_customer_status",
                                   "sat_customer_tracking") else "load_ts")
    for name in INCREMENTAL
}
#: The table with the newest rows of each versioned satellite.
NEWEST = {f"newest_{name}": name for name in VERSIONED}
#: How far such a table may grow before it is written anew, as a multiple of its first part.
NEWEST_GROWTH = 4
#: Customers whose data was erased, and the load up to which it stays out.
ERASED = "erased_customers"
#: A new table gets a bucket for this many rows of its first load, so that a task sorts them in memory.
BUCKET_ROWS = 250_000
SUCCESS, ERROR, SKIPPED = "success", "error", "skipped"


@dataclass(frozen=True)
class Built:
    """What became of one dataset in a load; ``rows`` is its row count afterwards."""

    dataset: str
    status: str
    rows: int | None = None
    error: Exception | None = None


class LoadFailed(RuntimeError):
    """Some datasets could not be built; ``built`` tells of all. Run the load again to build the rest."""

    def __init__(self, built: Sequence[Built]) -> None:
        self.built = list(built)
        failed = [f"{b.dataset}: {b.error}" for b in built if b.status == ERROR]
        super().__init__("; ".join(failed) + "; skipped: " + ", ".join(b.dataset for b in built if b.status == SKIPPED))


class VaultStore:
    """A vault kept as committed tables under ``root``.

    ``buckets`` is the least number of files into which each load deals a
    table's rows, and of tasks that read it by key. It comes from the session's
    ``spark.hubsat.buckets``. A table whose first load is large gets more, so
    that a bucket fits a task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar_start: dt.date = DEFAULT_CALENDAR_START,
        calendar_days: int = DEFAULT_CALENDAR_DAYS,
        tables: Tables | None = None,
    ):
        self.spark = spark
        self.root = root
        self.calendar_start = calendar_start
        self.calendar_days = calendar_days
        self.tables = tables or Tables(spark, root)
        self.buckets = int(spark.conf.get("spark.hubsat.buckets", "8"))

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "vault", **kwargs) -> VaultStore:
        """An empty vault in a new folder under the session's checkpoint folder."""
        return cls(spark, scratch_folder(spark, label), **kwargs)

    # ------------------------------------------------------------ reading

    def read(self, name: str) -> DataFrame | None:
        """A stored table, or None if nothing has been loaded there."""
        return self.tables.read(name)

    def as_of(self, name: str, when: dt.datetime) -> DataFrame:
        """Rows of an insert-only table stored at or before ``when``; parts that begin later are not opened."""
        if name not in self.tables.tables:
            raise KeyError(f"{name} has not been loaded into {self.root}")
        return as_read(name, self.tables.between(name, last=when.isoformat(sep=" "))).where(F.col(LOAD_TIME_COLUMN[name]) <= timestamp_ntz_lit(when))

    def table(self, name: str) -> DataFrame:
        """A stored dataset, or a view computed over stored datasets."""
        if name in BUSINESS_VAULT:
            return BUILDERS[name](self._newest)
        if name in VALID_VIEWS:
            spec = VALID_VIEWS[name]
            return valid_key_view(self.table(spec.name), spec)
        df = self.read(name)
        if df is None:
            raise KeyError(f"{name} has not been loaded into {self.root}")
        if name in NEWEST:  # its parts also hold rows that later ones have replaced
            return latest_with_ties(df, bucket_key(NEWEST[name]))
        if name == "fact_lineitem":
            return df if "lineitem_hk" in df.columns else marts.with_hash_keys(df)
        return with_digests(without_digests(df, STAGES[name]), STAGES[name]) if name in STAGES else as_read(name, df)

    __call__ = table

    def _newest(self, name: str) -> DataFrame:
        """What views of the current state read: of a satellite, each key's newest rows."""
        return self.table(newest_of(name) if name in VERSIONED else name)

    def _count(self, name: str) -> int:
        return (bdv_partsupp_actual(self._newest, to_count=True) if name == "bdv_partsupp_actual" else self.table(name)).count()

    # ------------------------------------------------------------ writing

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to an incremental dataset."""
        self.tables.commit(self._appended(name, rows))

    def replace(self, name: str, rows: DataFrame, time: str | None = None) -> None:
        """Replace a table's rows."""
        rows = without_digests(rows, STAGES[name]) if name in STAGES else rows
        self.tables.commit({name: self.tables.write(name, rows, time=time)})

    def _buckets(self, name: str) -> int:
        stored = self.tables.tables
        if name in stored and name not in REBUILT_VAULT:
            return stored[name].buckets
        staged = max((stored[source].rows for source in READS.get(name, ()) if source in STAGES and source in stored), default=0)
        return max(self.buckets, -(-staged // BUCKET_ROWS))

    def _appended(self, name: str, rows: DataFrame) -> dict[str, Table]:
        """The dataset with more rows, and its newest rows after that; not committed yet."""
        new = self.tables.write(name, as_stored(name, rows), bucket_key(name), self._buckets(name), LOAD_TIME_COLUMN[name])
        found = {name: self.tables.extended(name, new)}
        if name in VERSIONED and (new.rows or newest_of(name) not in self.tables.tables):
            added = self.tables.frame(name, new).drop(PART)
            if newest_of(name) not in self.tables.tables and self._of_one_load(name, new, added):
                return found | {newest_of(name): new}  # all rows are newest, so both tables have this part
            found[newest_of(name)] = self._with_newer(name, new) or self._newest_after(name, added, added.select(bucket_key(name)))
        return found

    def _with_newer(self, name: str, new: Table) -> Table | None:
        """The newest rows with those of a load added as they lie; None once it is time to write them anew.

        That is when the parts added since have ``NEWEST_GROWTH`` times the rows of
        the first one. So readers open a bounded multiple of what is newest, and
        rows are written again only after several times as many have come.
        """
        stored = self.tables.tables.get(newest_of(name))
        if stored is None or stored.buckets != new.buckets:
            return None
        grown = self.tables.extended(newest_of(name), new)
        return grown if sum(part.rows for part in grown.parts[1:]) <= NEWEST_GROWTH * grown.parts[0].rows else None

    def _of_one_load(self, name: str, table: Table, rows: DataFrame) -> bool:
        part, = table.parts
        return part.first is not None and part.first == part.last and rows.where(F.col(LOAD_TIME_COLUMN[name]).isNull()).isEmpty()

    def _newest_after(self, name: str, rows: DataFrame, changed: DataFrame) -> Table:
        """Each key's newest rows, once all rows of the ``changed`` keys that may be newest are in ``rows``.

        Both sides lie by key already, so nothing is shuffled.
        """
        key, target = bucket_key(name), newest_of(name)
        newest, stored = latest_with_ties(rows, key), self.table(target) if target in self.tables.tables else None
        if stored is not None:
            newest = stored.join(changed, key, "left_anti").unionByName(newest)
        return self.tables.write(target, newest, key, self._buckets(name), LOAD_TIME_COLUMN[name], dealt=stored is not None)

    def load_history(self, names: Iterable[str], stage: Callable[[str], DataFrame]) -> None:
        """Fill datasets that hold nothing yet with every batch that ``stage`` gives, all at once."""
        _in_parallel([(lambda name=name: self.append(name, raw_vault_rows(name, stage))) for name in names])

    def reload_keys(self, names: Iterable[str], stage: Callable[[str], DataFrame], hk: str, keys: DataFrame) -> None:
        """Load some keys anew: their stored rows give way to what all their rows in ``stage`` insert.

        ``keys`` has the hash key column ``hk``. Other keys and the parts without
        any of these keys stay as they are, and a second run changes nothing.
        """
        keys = keys.select(hk).distinct()
        changed = dict(sum(_in_parallel([
            (lambda name=name: list(self._reloaded(name, raw_vault_rows(name, lambda source: stage(source).join(keys, hk, "left_semi")), hk, keys).items()))
            for name in names
        ]), []))
        self.tables.commit(changed)

    def reload_loads(self, names: Iterable[str], stage: Callable[[str], DataFrame], moment: dt.datetime) -> None:
        """Load all keys anew that have a row of the load at ``moment``.

        What ``stage`` gives is dealt by key once, before digests are made, and so meets the stored keys where they lie.
        """

        def one(name: str) -> None:
            key, at = bucket_key(name), timestamp_ntz_lit(moment)
            keys = self.tables.between(name, str(moment), str(moment)).where(F.col(LOAD_TIME_COLUMN[name]) == at).select(key).distinct()
            buckets = self.tables.tables[name].buckets

            def dealt(source: str) -> DataFrame:
                return with_digests(without_digests(stage(source), STAGES[source]), STAGES[source], key, buckets).join(keys, key, "left_semi")

            if name.startswith(("hub_", "link_")) and name not in VERSIONED:  # their hash keys are made while loading
                rows = raw_vault_rows(name, stage, parts=buckets).join(keys, key, "left_semi")
            else:
                rows = raw_vault_rows(name, dealt)
            self.tables.commit(self._reloaded(name, rows, key, keys))

        _in_parallel([(lambda name=name: one(name)) for name in names])

    def renew(self, name: str, stage: Callable[[str], DataFrame]) -> None:
        """Load a dataset anew from every batch that ``stage`` gives."""
        rows = raw_vault_rows(name, stage, None, self.read("hub_nation") if name == "link_customer_nation" else None)
        self.tables.commit({name: self.tables.write(name, as_stored(name, rows), bucket_key(name), self._buckets(name), LOAD_TIME_COLUMN[name])})

    def drop_keys(self, names: Iterable[str], hk: str, keys: DataFrame) -> None:
        """Remove all rows of some keys."""
        for name in names:
            self.tables.commit(self._reloaded(name, self.table(name).limit(0), hk, keys.select(hk).distinct()))

    def remember_erased(self, customers: DataFrame) -> None:
        """Keep ``customer_hk`` and ``erased_until``, so that loads up to then leave these customers out."""
        self.tables.commit({ERASED: self.tables.extended(ERASED, self.tables.write(ERASED, customers))})

    def _reloaded(self, name: str, rows: DataFrame, hk: str, keys: DataFrame) -> dict[str, Table]:
        """A dataset in which all rows of some keys give way to ``rows``; not committed yet."""
        table = self.tables.tables[name]
        stored = self.tables.frame(name, table)
        touched = set()
        if PART in stored.columns:
            touched = {row[0] for row in stored.join(keys, hk, "left_semi").select(PART).distinct().collect()}
        parts = {kept: tuple(p for p in table.parts if (p.folder.rpartition("=")[2] not in touched) == kept) for kept in (True, False)}
        new = self.tables.write(name, as_stored(name, rows), bucket_key(name), table.buckets, LOAD_TIME_COLUMN[name])
        added, left = self.tables.frame(name, new).drop(PART), new.parts
        if touched:  # the other keys' rows in these parts get a part of their own, so that new rows are written once
            others = self.tables.frame(name, replace(table, parts=parts[False])).drop(PART).join(keys, hk, "left_anti")
            left += self.tables.write(name, others, bucket_key(name), table.buckets, LOAD_TIME_COLUMN[name]).parts
        filled = [part for part in parts[True] + left if part.rows] or new.parts
        found = {name: replace(table, parts=tuple(sorted(filled, key=lambda p: p.first or "")))}
        if name in VERSIONED:
            found[newest_of(name)] = self._newest_after(name, added, keys)
        return found

    # -------------------------------------------------------------- loads

    def stage_batch(self, feeds: Mapping[str, DataFrame]) -> None:
        """Stage one batch of every given feed and store it, replacing the previous batch."""
        _in_parallel([
            (lambda spec=spec: self.tables.commit(self._staged(spec.name, feeds))) for spec in STAGES.values() if spec.feed in feeds
        ])

    def _staged(self, name: str, feeds: Mapping[str, DataFrame]) -> dict[str, Table]:
        spec = STAGES[name]
        rows, erased = stage_feed(feeds[spec.feed], spec), self.read(ERASED)
        if name == "stage_customer" and erased is not None:  # what was erased doesn't come back with an old batch
            gone = erased.groupBy("customer_hk").agg(F.max("erased_until").alias("erased_until"))
            rows = rows.join(gone, (rows["customer_hk"] == gone["customer_hk"]) & (F.col("load_ts") <= F.col("erased_until")), "left_anti")
        return {name: self.tables.write(name, without_digests(rows, spec), time="load_ts")}

    def load_incremental(self, names: Iterable[str] = INCREMENTAL) -> None:
        """Append the rows each incremental dataset lacks, each after what it reads."""
        self._build([n for n in INCREMENTAL if n in set(names)], lambda name: self._appended(name, self.insert_rows(name)))

    def insert_rows(self, name: str) -> DataFrame:
        """What loading the staged batch would insert into ``name`` now."""
        source = newest_of(name) if name in VERSIONED else name
        stored = self.table(source) if source in self.tables.tables else None
        if stored is not None and name == SAT_CUSTOMER_TRACKING:
            # rows only repeat within their own load, so earlier parts are never opened
            stored = self.tables.between(name, first=self.tables.tables["stage_customer"].parts[0].first)
        existing = {name: stored} if stored is not None else None
        hub_nation = self.read("hub_nation") if name == "link_customer_nation" else None
        return raw_vault_rows(name, self.table, existing, hub_nation, self._buckets(name))

    def _rebuilt(self, name: str) -> dict[str, Table]:
        """A table built anew from the staged batch and the vault; views have none."""
        if name in BUSINESS_VAULT or name in VALID_VIEWS:
            return {}
        if name in REBUILT_VAULT:
            buckets = self._buckets(name)
            return {name: self.tables.write(name, as_stored(name, raw_vault_rows(name, self.table, parts=buckets)), bucket_key(name), buckets)}
        if name == "dim_date":
            rows = marts.dim_date(self.spark, self.calendar_start, self.calendar_days)
        elif name == "fact_lineitem":
            rows = marts.fact_rows(self.table, self.calendar_start, self.calendar_days, marts.exception_lookup).sortWithinPartitions("order_date_key")
        else:
            rows = marts.MART_BUILDERS[name](self.table)
        return {name: self.tables.write(name, rows)}

    def rebuild(self) -> None:
        """Rebuild the line-item hub and satellite from the staged batch, then the marts."""
        self._build([n for n in REBUILT_VAULT + MARTS], self._rebuilt)

    def _build(self, names: Sequence[str], make: Callable[[str], dict[str, Table]], count: bool = False, notes: bool = False) -> list[Built]:
        """Build and commit datasets, each after those it reads; raise :class:`LoadFailed` once all others are done."""

        def one(name: str) -> Built:
            try:
                made = make(name)
                rows = made[name].rows if name in made else self._count(name) if count else None
                self.tables.commit(made, {f"built {name}": rows} if notes else None)
                return Built(name, SUCCESS, rows)
            except ConcurrentCommit:
                raise
            except Exception as error:  # noted in the report, which is raised below
                return Built(name, ERROR, error=error)

        done: dict[str, Built] = {}
        while len(done) < len(names):
            left = [n for n in names if n not in done]
            lost = [n for n in left if any(r in done and done[r].status != SUCCESS for r in _all_reads(n, names))]
            done |= {n: Built(n, SKIPPED) for n in lost}
            ready = [n for n in left if n not in lost and all(r in done for r in _all_reads(n, names))]
            done |= {built.dataset: built for built in _in_parallel([(lambda name=name: one(name)) for name in ready])}
        found = [done[n] for n in names]
        if any(built.status == ERROR for built in found):
            raise LoadFailed(found) from next(built.error for built in found if built.status == ERROR)
        return found

    def load_batch(self, feeds: Mapping[str, DataFrame], batch_ts, rebuild: bool = True) -> list[Built]:
        """Load one batch of every feed: stage, append to the vault, rebuild marts, and log what came of it.

        If the last load was of the same batch and didn't finish, what it built
        is not built again.
        """
        names = [*STAGES, *INCREMENTAL, *(REBUILT if rebuild else ())]
        this, notes = str(batch_ts), self.tables.notes
        if notes.get("open load") == this:
            names = [n for n in names if f"built {n}" not in notes]
        else:
            self.tables.commit({}, {"open load": this} | {note: None for note in notes if note.startswith("built ")})
        batch = {n: only_batch(df, batch_ts) for n, df in feeds.items()}

        def make(name: str) -> dict[str, Table]:
            return self.make(name, batch)

        try:
            built = self._build(names, make, count=rebuild, notes=True)
        except LoadFailed as failure:
            if rebuild:
                self._log_counts(batch_ts, failure.built)
            raise
        if rebuild:
            self._log_counts(batch_ts, built)
            self._log_tests(batch_ts)
        self.tables.commit({}, {"open load": None} | {f"built {n}": None for n in (*STAGES, *INCREMENTAL, *REBUILT)})
        return built

    def make(self, name: str, batch: Mapping[str, DataFrame]) -> dict[str, Table]:
        """Write what a load of ``batch`` makes of one dataset, without committing it."""
        if name in STAGES:
            return self._staged(name, batch)
        return self._appended(name, self.insert_rows(name)) if name in INCREMENTAL else self._rebuilt(name)

    def _log(self, name: str, batch_ts, rows: DataFrame) -> None:
        new = self.tables.write(name, rows.select(timestamp_ntz_lit(batch_ts).alias("load_ts"), "*").coalesce(1))
        self.tables.commit({name: self.tables.extended(name, new)})

    def _log_counts(self, batch_ts, built: Sequence[Built]) -> None:
        """Add the row count of every dataset that was built to ``audit_row_counts``."""
        known = {d.name: d for d in catalog()}
        counts = [(known[b.dataset].layer, b.dataset, known[b.dataset].materialization, b.rows) for b in built if b.status == SUCCESS]
        self._log("audit_row_counts", batch_ts, self.spark.createDataFrame(counts, "layer string, dataset string, materialization string, row_count bigint"))

    def _log_tests(self, batch_ts) -> None:
        """Add every mart test to ``audit_tests``, and the rows that fail it to ``audit_failing_rows``."""
        suspects = checks.suspects(self.table)
        _in_parallel([
            lambda: self._log("audit_tests", batch_ts, checks.test_results(self.table, suspects)),
            lambda: self._log("audit_failing_rows", batch_ts, checks.failing_rows(self.table, suspects)),
        ])

    def backfill(self, feeds: Mapping[str, DataFrame], batch_times: Sequence) -> None:
        """Load the given batches one after another, oldest first.

        Each load appends to the vault from the state the previous one left;
        the rebuilt tables and marts depend only on the newest batch and the
        vault, so they are rebuilt once, after the last load.
        """
        ordered = sorted(batch_times)
        for i, ts in enumerate(ordered):
            self.load_batch(feeds, ts, rebuild=i == len(ordered) - 1)

    def full_refresh(self, feeds: Mapping[str, DataFrame]) -> None:
        """Replace every stored table with a load of each feed's newest batch alone."""
        self.refresh(feeds, INCREMENTAL)

    def refresh(self, feeds: Mapping[str, DataFrame], names: Iterable[str]) -> None:
        """Replace the named datasets with a first load of each feed's newest batch, then rebuild what reads them.

        Other datasets keep their rows. All new tables are published at once, so
        readers see the old state until the refresh is complete; one that stops
        leaves it as it was.
        """
        draft = self.draft()
        for name in names:
            draft.tables.tables = {n: t for n, t in draft.tables.tables.items() if n not in (name, newest_of(name))}
        batch = {name: newest_batch(df) for name, df in feeds.items()}
        draft._build([*STAGES, *names, *REBUILT_VAULT, *MARTS], lambda name: draft.make(name, batch))
        self.publish(draft)

    def draft(self) -> VaultStore:
        """A copy of the vault to change in several steps, unseen by others until it is published."""
        return type(self)(self.spark, self.root, self.calendar_start, self.calendar_days, self.tables.draft())

    def publish(self, draft: VaultStore) -> None:
        """Take over all tables that a draft has changed, at once."""
        old = self.tables.tables
        self.tables.commit({name: table for name, table in draft.tables.tables.items() if table is not old.get(name)})

    def compact(self, names: Iterable[str] = INCREMENTAL) -> None:
        """Rewrite small files into few, without changing a row; readers go on with the old ones."""

        def one(name: str) -> None:
            new = self.tables.compacted(name, LOAD_TIME_COLUMN.get(name, "load_ts"))
            if new != self.tables.tables[name]:
                self.tables.commit({name: new})

        kept = [n for name in names for n in (name, newest_of(name)) if n in self.tables.tables]
        _in_parallel([(lambda name=name: one(name)) for name in kept])

    # ------------------------------------------------------------- audits

    def row_counts(self, names: Sequence[str] = VAULT_AND_MARTS) -> dict[str, int]:
        """Row count of each dataset; those of stored tables were taken when they were written."""
        stored = self.tables.tables
        counts = _in_parallel([(lambda name=name: stored[name].rows if name in stored else self._count(name)) for name in names])
        return dict(zip(names, counts))


def newest_of(name: str) -> str:
    """The table with the newest rows of a satellite."""
    return f"newest_{name}"


# Concurrent Spark jobs a load submits; each is small, so overlapping them
# hides per-job scheduling latency without oversubscribing the cluster.
PARALLEL_JOBS = 8


def _all_reads(name: str, among: Sequence[str]) -> set[str]:
    """What ``name`` reads of the given datasets, directly or through views that are not among them."""
    found, wanted = set(), set(among)
    for source in READS.get(name, ()):
        found |= {source} if source in wanted else _all_reads(source, among)
    return found


def _in_parallel(tasks: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions from a thread pool; re-raise the first error."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def all_batch_times(feeds: Mapping[str, DataFrame]) -> list:
    """Distinct batch times over all feeds, oldest first (one value per load)."""
    frames = [df.select(SNAPSHOT_TS) for df in feeds.values()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return [r[0] for r in union.distinct().orderBy(SNAPSHOT_TS).collect()]


def counts_frame(spark: SparkSession, counts: Mapping[str, int], column: str = "row_count") -> DataFrame:
    """A (dataset, <column>) frame from per-dataset counts, in catalog order."""
    order = {n: i for i, n in enumerate(VAULT_AND_MARTS)}
    rows = sorted(counts.items(), key=lambda kv: order.get(kv[0], len(order)))
    return spark.createDataFrame(rows, f"dataset string, {column} bigint")


__all__ = ["MARTS", "VaultStore", "all_batch_times", "counts_frame"]
