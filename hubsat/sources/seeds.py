"""Seed files: small reference tables kept as headered CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hubsat.sources.schemas import FEEDS


def load_seed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV seed with a declared schema.

    Quoted fields may hold separators, doubled quotes and line breaks; an
    empty unquoted field is NULL. Malformed rows fail the load instead of
    turning into NULLs.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def load_lineitem_seed(spark: SparkSession, path: str) -> DataFrame:
    """A line-item seed with the declared line-item columns and types."""
    return load_seed_csv(spark, path, FEEDS["lineitem"].schema)
