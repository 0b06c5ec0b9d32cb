"""The column and custom tests of the marts, over any lookup of stored or lazy tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubsat.operators import quality
from hubsat.sources.sinks import scratch_folder, sink_table, stored

UNIQUE_COLUMNS = (
    ("dim_customer", "customer_hk"),
    ("dim_customer", "customer_nk"),
    ("dim_supplier", "supplier_hk"),
    ("dim_part", "part_hk"),
    ("dim_date", "date_key"),
    ("fact_lineitem", "lineitem_hk"),
)
NOT_NULL_COLUMNS = (
    ("dim_customer", ("customer_hk", "customer_nk", "customer_name")),
    ("dim_supplier", ("supplier_hk",)),
    ("dim_part", ("part_hk",)),
    ("dim_date", ("date_key",)),
    ("fact_lineitem", ("lineitem_hk",)),
)
#: Columns that the tests read, by mart.
TESTED = {
    "dim_customer": ["customer_hk", "customer_nk", "customer_name"],
    "dim_supplier": ["supplier_hk", "supplier_nk"],
    "dim_part": ["part_hk", "part_nk"],
    "dim_date": ["date_key"],
    "fact_lineitem": ["lineitem_hk", "l_orderkey", "l_linenumber", "l_discount", "customer_hk"],
}
#: Columns by which a failing row is named; joined by a dash.
NATURAL_KEYS = {
    "dim_customer": ["customer_nk"], "dim_supplier": ["supplier_nk"], "dim_part": ["part_nk"],
    "dim_date": ["date_key"], "fact_lineitem": ["l_orderkey", "l_linenumber"],
}

Lookup = Callable[[str], DataFrame]
#: The rows of a mart that a uniqueness test has to look at, by mart and column.
Suspects = Callable[[str, str], DataFrame]
#: Hashes of repeated values are broadcast up to this number.
BROADCAST_HASHES = 1_000_000


def stored_marts(spark: SparkSession, table: Lookup) -> Lookup:
    """The tested columns of every mart, built once and written, so that each test only reads them."""
    folder = scratch_folder(spark, "marts")
    for name, columns in TESTED.items():
        sink_table(table(name).select(*columns), f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in TESTED}.__getitem__


def suspects(table: Lookup) -> Suspects:
    """Rows that may share their value with another row, for every uniqueness test.

    Equal values have equal hashes, which are a fraction of a hash key's size. So
    only hashes are counted over whole marts, and values only where a hash repeats.
    """

    def repeated(dataset: str, column: str) -> DataFrame:
        hashes = table(dataset).select(F.when(F.col(column).isNotNull(), F.xxhash64(column)).alias("_hash"))
        return quality.check_unique(hashes, "_hash").select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"), "_hash")

    found = stored(quality.union_all(repeated(ds, col) for ds, col in UNIQUE_COLUMNS), "repeated")
    few = found.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES

    def rows(dataset: str, column: str) -> DataFrame:
        hashes = found.where((F.col("dataset") == dataset) & (F.col("column_name") == column)).select("_hash")
        return table(dataset).join(F.broadcast(hashes) if few else hashes, F.xxhash64(column) == F.col("_hash"), "left_semi")

    return rows


def test_results(table: Lookup, suspects: Suspects | None = None) -> DataFrame:
    """(test_name, dataset, column_name, failing_rows), one row per test; 0 passes.

    Uniqueness is tested on the rows that ``suspects`` gives, by default on all.
    """
    rows = suspects or (lambda dataset, _: table(dataset))

    def counted(test: str, dataset: str, column: str, failing: DataFrame) -> DataFrame:
        return failing.agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(test).alias("test_name"), F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"), "failing_rows"
        )

    fact = table("fact_lineitem")
    frames = [counted("unique", ds, col, quality.check_unique(rows(ds, col), col)) for ds, col in UNIQUE_COLUMNS]
    frames += [
        quality.null_counts(table(ds), ds, cols).select(
            F.lit("not_null").alias("test_name"), "dataset", "column_name", F.col("null_rows").alias("failing_rows")
        )
        for ds, cols in NOT_NULL_COLUMNS
    ]
    frames.append(counted("discount_bounds", "fact_lineitem", "l_discount", quality.check_discount_bounds(fact)))
    frames.append(counted("has_customer", "fact_lineitem", "customer_hk", quality.check_has_customer(fact, table("dim_customer"))))
    return quality.union_all(frames)


def failing_rows(table: Lookup, suspects: Suspects | None = None) -> DataFrame:
    """(test_name, dataset, column_name, natural_key, failing_rows): what fails, counted by natural key.

    For the unique tests these are all rows that share a repeated value, looked
    for among ``suspects`` as in :func:`test_results`.
    """
    rows = suspects or (lambda dataset, _: table(dataset))

    def named(test: str, dataset: str, column: str, failing: DataFrame) -> DataFrame:
        key = F.concat_ws("-", *(F.col(c).cast("string") for c in NATURAL_KEYS[dataset]))
        return failing.groupBy(key.alias("natural_key")).agg(F.count("*").alias("failing_rows")).select(
            F.lit(test).alias("test_name"), F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"), "natural_key", "failing_rows"
        )

    fact = table("fact_lineitem")
    frames = [
        named("unique", ds, col, rows(ds, col).join(quality.check_unique(rows(ds, col), col).select(col), col, "left_semi"))
        for ds, col in UNIQUE_COLUMNS
    ]
    frames += [named("not_null", ds, col, quality.check_not_null(table(ds), col)) for ds, cols in NOT_NULL_COLUMNS for col in cols]
    frames.append(named("discount_bounds", "fact_lineitem", "l_discount", quality.check_discount_bounds(fact)))
    frames.append(named("has_customer", "fact_lineitem", "customer_hk", quality.check_has_customer(fact, table("dim_customer"))))
    return quality.union_all(frames)
