"""Counts against plain loops, decoding against all label sequences, and verdicts on invented pages."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from hubsat.llm.quality_rules import COUNTS, LineModel, fit_line_model, judge_quality, read_lines


def plain_counts(text):
    text = text or ""
    words, seen, copies = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_counts():
    draw = random.Random(8)
    parts = ["a ", "b ", "é# ", "\n", "\n\n", " ", "| ", "\t", "\r", "x", "\x1c"]
    texts = [None, "", "\n", " "] + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(400)]
    lines = read_lines(texts)
    assert [tuple(int(lines.counts[c][n]) for c in COUNTS) for n in range(len(texts))] == [plain_counts(t) for t in texts]


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(1)
    model = LineModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    for length in (1, 2, 7):
        features = rng.normal(size=(length, 3))

        def score(labels):
            return sum(f @ model.weights for f, y in zip(features, labels) if y) + sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product((0, 1), repeat=length), key=score)
        assert tuple(model.labels(features, np.array([0, length]))) == best


def test_verdicts(spark, make_docs):
    """Prose and symbol rows are invented; every other document is labelled."""
    draw = random.Random(2)
    words = [f"word{n}" for n in range(500)]
    prose = ["\n".join(" ".join(draw.sample(words, 12)).capitalize() + "." for _ in range(4)) for _ in range(60)]
    junk = ["\n".join(" | ".join(w + "***" for w in draw.sample(words, 8)) for _ in range(4)) for _ in range(60)]
    docs = make_docs(prose + junk + [None, "", "too short", " ".join(["same words over and over"] * 50)])
    labels = spark.createDataFrame([(n, int(n < 60)) for n in range(0, 120, 2)], "doc_id long, quality int")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(docs, labels).collect()}
    assert all(kept[n] == (False, n < 60) for n in range(120))
    assert all(kept[n] == (True, False) for n in range(120, 124))
    assert judge_quality(docs.where("doc_id = 0"), labels.limit(0)).first().kept


def test_lines_of_joined_pages(spark, make_docs):
    """Pages joined from invented prose and symbol rows get both labels, though the model learns from labels of whole pages."""
    draw = random.Random(4)
    words = [f"word{n}" for n in range(500)]

    def page(good):
        mark = "" if good else "***"
        return "\n".join(" ".join(w + mark for w in draw.sample(words, draw.randint(5, 15))).capitalize() + "." for _ in range(draw.randint(3, 9)))

    docs = make_docs([page(n % 2) for n in range(200)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)], "doc_id long, quality int")
    model = fit_line_model(docs, labels)
    right = []
    for n in range(50):
        parts = [(page(good), good) for good in ((1, 0, 1) if n % 2 else (0, 1))]
        lines = read_lines(["\n".join(text for text, _ in parts)])
        truth = [good for text, good in parts for _ in text.split("\n")]
        right += (model.labels(lines.features, lines.begin) == truth).tolist()
    assert np.mean(right) > 0.9
