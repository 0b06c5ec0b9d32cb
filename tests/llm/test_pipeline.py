"""The five stages in a row over a small data folder."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


needs_model = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder with tokenizer models")


@needs_model
def test_stages_keep_the_columns_and_take_effect(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == counts[4] and encoded.where("n_tokens = 0 or not exact").count() == 0


def test_one_row_of_each_group_stays_without_or_with_repeated_ids(spark):
    """Texts are made up; no two of them are near each other."""
    texts = [" ".join(f"{word}{n}" for n in range(40)) for word in ("ash", "birch", "cedar", "elm", "fir")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])])


def test_mix_takes_rows_without_or_with_repeated_ids(spark):
    """Two thirds of the rows have no id or share one."""
    rows = [([None, 5, n][n % 3], f"word{n} and more", "ab"[n % 2]) for n in range(60)] + [(5, "a copy", "a")] * 6
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found, copies = corpus_pipeline.mix(spark, docs, ""), Counter(rows)
    times = Counter(map(tuple, found.collect()))
    assert found.columns == docs.columns and all(n <= 2 * copies[row] for row, n in times.items())
    assert {row[0] for row in times} >= {None, 5}
    assert sum(len(row[1].split()) * n for row, n in times.items()) == corpus_pipeline.mix_sources(docs).agg({"taken": "sum"}).first()[0]


@needs_model
def test_token_ids_come_in_training_order(spark):
    """Files of very different sizes, which Spark reads back in another order."""
    rows = [(n, "long " * (2000 if n > 300 else 1) + f"text {n}", None, "web", 0) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.stored(docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id"), "test")
    found = corpus_pipeline.encode(spark, mixed, "").select("position", "doc_id").collect()
    assert [tuple(r) for r in found] == [(n, n) for n in range(400)]


@needs_model
def test_every_stage_takes_odd_and_empty_tables(spark):
    folder = data_dir("sf0.001")
    odd = spark.read.parquet(f"{folder}/documents.parquet").limit(20)
    nothing = {c: F.lit(None).cast(t) for c, t in odd.dtypes}
    odd = odd.unionByName(odd.withColumns(nothing)).unionByName(odd.withColumn("text", F.lit("")))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, folder).count() >= 0, name
        assert stage(spark, odd.limit(0), folder).count() == 0, name
