"""Dropped lines against a plain recount."""

import random
from collections import Counter

from pyspark.sql import functions as F

from hubsat.llm.line_dedup import LineRuns, drop_common_lines

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def recount(texts, at_least):
    key = lambda line: line.translate(LOWER).strip(BLANKS)
    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < at_least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_against_recount(make_docs):
    draw = random.Random(6)
    lines = ["", " ", "Share this", "share THIS\t", "É", "é", " x", "x", "a\r", "unique", *map(str, range(40))]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(0, 9))) for _ in range(120)] + [None, "", "\n\n", "Share this"] + ["same\ntext"] * 8
    docs = make_docs(texts).withColumn("n_dropped", F.lit("clash"))
    rows = sorted(drop_common_lines(docs, min_documents=8).collect(), key=lambda r: r.doc_id)
    assert [(r.n_lines, r.n_dropped, r.text) for r in rows] == recount(texts, 8)
    assert drop_common_lines(docs.limit(0), 8).count() == 0


def test_runs_are_compacted_and_keep_their_counts(spark):
    runs = LineRuns(spark, min_documents=5)
    for batch in range(9):
        runs.add(spark.createDataFrame([(1, 1, 1), (2, batch, 1), (3, 3, 2 if batch == 8 else 0)], "line_a long, line_b long, documents long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert sorted(map(tuple, runs.common().collect())) == [(1, 1)]
