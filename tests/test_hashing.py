"""Digest rules: fixed vectors, NULL handling and escaping."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType

from hubsat.functions.hashing import hash_key, hashdiff


def _one(spark, schema, row, fn, cols):
    df = spark.createDataFrame([row], schema)
    return df.select(fn(df, cols).alias("d")).first()["d"]


def test_vectors(spark):
    ints = StructType([StructField("a", LongType()), StructField("b", LongType())])
    assert _one(spark, ints, (1, None), hash_key, ["a"]) == "c4ca4238a0b923820dcc509a6f75849b"
    assert _one(spark, ints, (1001, 1), hash_key, ["a", "b"]) == "d07036a4eabee22ad5d0a11fcc868600"
    assert _one(spark, ints, (1, None), hash_key, ["a", "b"]) == "3d53b7ea956dce9b972a67a36a2938f7"
    assert _one(spark, ints, (None, None), hashdiff, ["a", "b"]) == "8dcffd779e848ff7273b6caeb4698d1e"
    assert _one(spark, ints, (None, None), hash_key, ["a", "b"]) is None
    text = StructType([StructField("a", StringType()), StructField("b", StringType())])
    assert _one(spark, text, ("a", "b"), hashdiff, ["a", "b"]) == "8e4350bbfbeaae12c71013d7e16e6603"
    assert _one(spark, text, ("a||b", None), hashdiff, ["a"]) == "832faeb5b8be5df836854c534d94f569"
    mixed = StructType([StructField("m", DecimalType(12, 2)), StructField("d", DateType())])
    row = (Decimal("100.00"), dt.date(2025, 1, 1))
    assert _one(spark, mixed, row, hashdiff, ["m", "d"]) == "00dafb2bd39c2f403aab533b69d0e989"


def test_text_cannot_imitate_separators_or_null(spark):
    text = StructType([StructField("a", StringType()), StructField("b", StringType())])
    rows = [("x||y", None), ("x", "y"), ("^^", None), (None, None), ("x\\", "|y"), ("", None)]
    df = spark.createDataFrame(rows, text)
    digests = [r["d"] for r in df.select(hashdiff(df, ["a", "b"]).alias("d")).collect()]
    assert len(set(digests)) == len(rows)


def test_case_and_blanks_are_significant(spark):
    text = StructType([StructField("a", StringType())])
    df = spark.createDataFrame([("AUTO",), ("auto",), (" AUTO",), ("AUTO ",)], text)
    assert df.select(hashdiff(df, ["a"]).alias("d")).distinct().count() == 4


def test_doubles_are_refused(spark):
    schema = StructType([StructField("x", DoubleType())])
    df = spark.createDataFrame([(1.0,)], schema)
    with pytest.raises(TypeError):
        hashdiff(df, ["x"])
