"""Committed, bucketed tables and what maintenance does to a loaded vault."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from hubsat.operators.current import key_lookup, latest_with_ties
from hubsat.plans import checks, marts, repairs
from hubsat.plans.model import BUSINESS_VAULT, INCREMENTAL, LINKS, STAGES, VAULT_AND_MARTS, VERSIONED, bucket_key
from hubsat.plans.raw_vault import raw_vault_rows, stage_feed
from hubsat.plans.runner import VaultStore, all_batch_times, newest_of
from hubsat.plans.vault import LazyVault
from hubsat.sources.feeds import only_batch, read_feeds
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def loaded(spark):
    feeds, store = read_feeds(spark, data_dir("sf0.001")), VaultStore.fresh(spark, "tables")
    store.backfill(feeds, all_batch_times(feeds))
    return feeds, store


def test_newest_rows_follow_every_load(loaded):
    _, store = loaded
    for name in VERSIONED:
        expected = latest_with_ties(store.table(name), bucket_key(name))
        assert_same_rows(store.table(newest_of(name)).select(*expected.columns).collect(), expected.collect(), name)


def test_digests_of_other_columns_are_made_when_tables_are_read(spark, loaded):
    feeds, store = loaded
    whole = LazyVault(spark, feeds)
    made = {name: {hk for hk, _ in spec.parents} for name, spec in LINKS.items()} | {
        "sat_lineitem_details": {"lineitem_hashdiff"}, "fact_lineitem": {"supplier_hk", "part_hk", "customer_hk", "lineitem_hk"},
    }
    for name, digests in made.items():
        expected = whole.table(name)
        assert not digests & set(store.read(name).columns) and store.table(name).columns == expected.columns, name
        assert_same_rows(store.table(name).collect(), expected.collect(), name)
    assert store.row_counts(["bdv_partsupp_actual"]) == {"bdv_partsupp_actual": whole.table("bdv_partsupp_actual").count()}


def test_loads_do_not_shuffle_what_is_stored(spark, loaded):
    """The scan of a stored table reaches its join without an exchange in between."""
    _, store = loaded
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for name in ("hub_order", "link_order_lineitem", "sat_order", "sat_partsupp"):
            plan = store.insert_rows(name)._jdf.queryExecution().executedPlan().toString().split("\n")
            at = next(n for n, line in enumerate(plan) if "Bucketed: true" in line)
            depth, above = plan[at].index("FileScan"), []
            for line in reversed(plan[:at]):  # up the branch: every parent stands further left
                if re.search("[A-Z]", line).start() < depth:
                    depth = re.search("[A-Z]", line).start()
                    above.append(line)
            assert "Join" in next(line for line in above if "Exchange" in line or "Join" in line), name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_compaction_changes_no_row(loaded):
    feeds, store = loaded
    before = {name: store.table(name).collect() for name in INCREMENTAL}
    files = {name: sum(n for _, n in store.tables.sizes(name)) for name in INCREMENTAL}
    reader = VaultStore(store.spark, store.root)
    store.compact()
    for name in INCREMENTAL:
        assert_same_rows(store.table(name).collect(), before[name], name)
        assert reader.table(name).count() == len(before[name])
        assert sum(n for _, n in store.tables.sizes(name)) == 1 < files[name], name
    number = store.tables.number
    store.compact()
    assert store.tables.number == number
    store.load_batch(feeds, all_batch_times(feeds)[-1], rebuild=False)
    assert store.row_counts(INCREMENTAL) == {name: len(rows) for name, rows in before.items()}


def test_withdrawn_load_leaves_no_trace(spark, loaded):
    feeds, store = loaded
    moment = all_batch_times(feeds)[-2]
    found = repairs.withdraw_load(store, feeds, moment).collect()
    assert found and {r.old_first_seen_ts for r in found} == {moment}
    whole = LazyVault(spark, {n: df.where(F.col("snapshot_ts") != F.lit(str(moment)).cast("timestamp_ntz")) for n, df in feeds.items()})
    for name in VAULT_AND_MARTS:
        if name != "dim_date" and name not in BUSINESS_VAULT:
            expected = whole.table(name)
            assert_same_rows(store.table(name).select(*expected.columns).collect(), expected.collect(), name)
    assert repairs.withdraw_load(store, feeds, moment).count() == 0


def test_erased_customers_stay_away_until_they_return(spark):
    """Customer 1 leaves with the third load and comes back with the fifth; all rows are made up."""
    days, names = [dt.datetime(2026, 3, n, 1) for n in range(1, 6)], ["hub_customer", "sat_customer", "sat_customer_status", "sat_customer_tracking", "link_customer_order"]
    schema = read_feeds(spark, data_dir("sf0.001"), ["customer", "orders"])
    held = [(key, day) for day in days for key in (1, 2) if key == 2 or day not in days[2:4]]
    nothing = {name: df.limit(0) for name, df in schema.items()}

    def fill(name, values):
        row = nothing[name]
        columns = {f.name: F.lit(None).cast(f.dataType) for f in row.schema}
        return spark.createDataFrame(values, "k long, day timestamp_ntz").select(*(
            (F.col("k") if c in ("c_custkey", "o_orderkey", "o_custkey") else F.col("day") if c.endswith("_ts") else F.lit("made up") if c == "c_name" else v).cast(row.schema[c].dataType).alias(c)
            for c, v in columns.items()
        ))

    feeds = {name: fill(name, held) for name in schema}
    store = VaultStore.fresh(spark, "erased")

    def load(day):
        store.stage_batch({n: only_batch(df, day) for n, df in feeds.items()})
        store.load_incremental(names)

    for day in days[:4]:
        load(day)
    kept = store.table("sat_customer").where("c_custkey = 2").collect()
    assert [tuple(r) for r in repairs.erase_left_customers(store).collect()] == [(1, days[1], 1)]
    assert repairs.erase_left_customers(store).count() == 0
    load(days[0])
    for name in ("sat_customer", "sat_customer_status", "stage_customer", newest_of("sat_customer")):
        assert {r.c_custkey for r in store.table(name).collect()} == {2}, name
    assert_same_rows(store.table("sat_customer").collect(), kept)
    assert store.table("hub_customer").count() == 2 and store.table("link_customer_order").count() == 2
    load(days[4])
    assert {r.c_custkey for r in store.table("sat_customer").collect()} == {1, 2}


def test_large_first_loads_get_more_buckets_and_compress_hash_keys(spark, monkeypatch):
    monkeypatch.setattr("hubsat.plans.runner.BUCKET_ROWS", 5)
    feeds, store = read_feeds(spark, data_dir("sf0.001"), ["orders"]), VaultStore.fresh(spark, "buckets")
    names, times = ["hub_order", "sat_order"], all_batch_times(feeds)
    for batch_ts in times[:2]:
        store.stage_batch({n: only_batch(df, batch_ts) for n, df in feeds.items()})
        wanted = max(8, -(-store.table("stage_orders").count() // 5)) if batch_ts == times[0] else wanted
        store.load_incremental(names)
        assert {store.tables.tables[n].buckets for n in (*names, newest_of("sat_order"))} == {wanted}
    files = spark.read.format("binaryFile").load(store.tables.read("hub_order").inputFiles()).select("path").collect()
    assert wanted > 8 and files and all(".zstd." in row.path for row in files)


def test_loads_shuffle_rows_once_and_without_digests(spark):
    feeds, store = read_feeds(spark, data_dir("sf0.001")), VaultStore.fresh(spark, "shuffles")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for batch_ts in all_batch_times(feeds)[:2]:
            store.stage_batch({n: only_batch(df, batch_ts) for n, df in feeds.items()})
            assert not [c for c in store.read("stage_partsupp").columns if c.endswith(("_hk", "_hashdiff"))]
            for name, most in (("hub_order", 2), ("link_order_lineitem", 2), ("sat_order", 1), ("sat_partsupp", 1), ("link_sat_partsupp", 1)):
                rows = store.insert_rows(name).repartition(store._buckets(name), bucket_key(name))  # as they are written
                shuffles = re.findall(r"Exchange hashpartitioning\((.*)", rows._jdf.queryExecution().executedPlan().toString())
                assert len(shuffles) <= most and not [s for s in shuffles if re.match(r"\w+_(hk|hashdiff)#", s)], (name, shuffles)
            store.load_incremental()
        store.rebuild()
        assert "Exchange" not in store.table("bdv_lineitem_actual")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_newest_rows_are_not_written_again_by_every_load(spark):
    feeds, store = read_feeds(spark, data_dir("sf0.001"), ["orders"]), VaultStore.fresh(spark, "newest")
    for batch_ts in all_batch_times(feeds)[:2]:
        store.stage_batch({n: only_batch(df, batch_ts) for n, df in feeds.items()})
        store.load_incremental(["sat_order"])
    parts, newest = (store.tables.tables[n].parts for n in ("sat_order", newest_of("sat_order")))
    assert len(parts) == 2 and parts == newest
    expected = latest_with_ties(store.table("sat_order"), "order_hk")
    assert expected.count() < store.table("sat_order").count()
    assert_same_rows(store.table(newest_of("sat_order")).select(*expected.columns).collect(), expected.collect())


def test_lookup_by_exception_equals_the_join_and_leaves_facts_in_place(spark):
    facts = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, None), (6, 2)], "line long, part long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (9, "e")], "part_nk long, name string")
    found = marts.exception_lookup(facts, dim, "part", "part_nk", "part_nk")
    assert_same_rows(found.collect(), key_lookup(facts, dim, "part", "part_nk", "part_nk").collect())
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_uniqueness_is_tested_by_short_hashes_first(spark):
    keys = {"dim_customer": "customer", "dim_supplier": "supplier", "dim_part": "part"}
    tables = {name: spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("b", 3, "x"), (None, 4, "x"), (None, 4, "x")], f"{k}_hk string, {k}_nk long, {k}_name string") for name, k in keys.items()}
    tables["dim_date"] = spark.createDataFrame([(20260101,), (20260102,)], "date_key int")
    tables["fact_lineitem"] = spark.createDataFrame(
        [("l", 1, 1, "a"), ("l", 1, 2, "a"), ("m", 2, 1, None)], "lineitem_hk string, l_orderkey long, l_linenumber int, customer_hk string"
    ).selectExpr("*", "CAST(0.05 AS DECIMAL(12, 2)) AS l_discount")
    suspects = checks.suspects(tables.__getitem__)
    assert {row.customer_nk for row in suspects("dim_customer", "customer_hk").collect()} == {1, 2}
    for report in (checks.test_results, checks.failing_rows):
        assert_same_rows(report(tables.__getitem__, suspects).collect(), report(tables.__getitem__).collect())


def test_keys_of_a_withdrawn_load_are_written_once(spark, monkeypatch):
    feeds, store = read_feeds(spark, data_dir("sf0.001"), ["orders"]), VaultStore.fresh(spark, "reloaded")
    times, names, written = all_batch_times(feeds)[:3], ["hub_order", "sat_order"], []
    for batch_ts in times:
        store.stage_batch({n: only_batch(df, batch_ts) for n, df in feeds.items()})
        store.load_incremental(names)

    def stage(_):
        return stage_feed(feeds["orders"].where(F.col("snapshot_ts").isin(times[0], times[2])), STAGES["stage_orders"])

    write = store.tables.write
    monkeypatch.setattr(store.tables, "write", lambda name, *args, **kwargs: written.append((name, write(name, *args, **kwargs))) or written[-1][1])
    store.reload_loads(names, stage, times[1])
    for name in names:
        expected = raw_vault_rows(name, stage)
        assert_same_rows(store.table(name).select(*expected.columns).collect(), expected.collect(), name)
        assert {part for at, table in written if at == name for part in table.parts if part.rows} <= set(store.tables.tables[name].parts), name
