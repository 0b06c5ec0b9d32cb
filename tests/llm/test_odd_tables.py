"""Every operator on tables with NULLs in all columns, repeated rows, long texts and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

from hubsat.llm.language_id import identify_languages
from hubsat.llm.line_dedup import drop_common_lines
from hubsat.llm.mixture import Weight, in_training_order, mix_sources
from hubsat.llm.quality_rules import judge_quality
from hubsat.llm.secret_scan import scan_secrets
from hubsat.llm.sentencepiece_codec import encode_texts
from hubsat.llm.sharding import place_in_shards
from hubsat.llm.simhash import simhash_groups
from hubsat.llm.surrogates import replace_private_data
from hubsat.llm.vector_search import nearest_neighbours

CLASHING = "key size rank at label row order part text_a line_a batch drop fingerprint vector leaf target taken times weight shard_ query_id root node".split()
GOOD = "One plain sentence follows another here, and each of them says something of its own about the garden."


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        (1, GOOD, "en", "web"), (1, GOOD, "en", "web"), (2, GOOD + "\n" + GOOD, "en", None), (3, None, "en", "web"), (4, "", None, "web"),
        (None, GOOD, "de", "web"), (None, None, None, None), (5, "word " * 60_000, "de", "books"), (6, " \t\n\x0b", "de", "books"), (7, "\n" * 5000, None, ""),
    ] + [(8, GOOD, "en", "hot")] * 40
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumns({c: F.lit(c) for c in CLASHING})


def operators(spark):
    labels = spark.createDataFrame([(1, 1), (1, 1), (5, 0), (8, 1), (8, 0), (None, 1), (2, None)], "doc_id long, quality int")
    found = {
        "secrets": scan_secrets, "languages": lambda d: identify_languages(d, F.lit(True)), "lines": drop_common_lines,
        "quality": lambda d: judge_quality(d, labels), "groups": simhash_groups, "mix": mix_sources,
        "late mix": lambda d: mix_sources(d, [Weight(1, 0.0, 1.0)]), "shards": lambda d: place_in_shards(d, ["a", "b"]), "surrogates": lambda d: replace_private_data(d, "made up"),
    }
    if folder := os.environ.get("TOKENIZER_DIR"):
        found["ids"] = lambda d: encode_texts(d, os.path.join(folder, "piece_bpe_32k.model"))
    return found


def test_no_row_is_lost_or_added(spark, odd):
    for name, operator in operators(spark).items():
        found = operator(odd)
        rows = found.collect()
        assert len(rows) == odd.count(), name
        assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd.select("doc_id").collect()), name
        if name not in ("groups", "mix", "late mix"):
            assert set(odd.columns) <= set(found.columns), name
        copies = {str(r.asDict()) for r in rows if r.doc_id == 8}
        assert len(copies) == 1 or "mix" in name, name
        assert operator(odd.limit(0)).count() == 0, name
        assert operator(odd.where("text is null")).count() == 2, name


def test_training_order_keeps_clashing_columns(odd):
    docs = odd.where("doc_id in (2, 5, 7)")
    assert in_training_order(docs, mix_sources(docs)).columns == docs.columns


def test_repeated_queries_ask_once_and_get_all_their_neighbours(spark):
    far = [(n, [float(n), 100.0 * (n % 2)]) for n in range(1, 60)]
    rows = far + [(100, [9.0, -900.0])] * 12 + [(101, [9.0, -901.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({c: F.lit(c) for c in CLASHING})
    found = nearest_neighbours(table, F.col("vec_id") >= 100, k=20, leaf_rows=3, recall=0.01).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, n) for q in (100, 101) for n in range(1, 21)]
    assert [r.vec_id for r in found if r.query_id == 101 and r["rank"] <= 12] == [100] * 12
