"""Repeated passages against a brute-force search, and suffix arrays against a plain sort; all texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubsat.llm.repeated_passages import drop_repeated_passages
from hubsat.llm.suffix_array import equal_neighbours, suffix_array

LENGTH = 40


def brute(rows, length):
    """(kept, removed parts) of each row: a string is known if it starts at an earlier (id, place)."""
    def place(row, at):
        return row[0] is None, row[0] if row[0] is not None else row[1], at

    first = {}
    for row in rows:
        data = (row[1] or "").encode()
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            first[part] = min(first.get(part, place(row, at)), place(row, at))
    out = []
    for row in rows:
        data = (row[1] or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if place(row, at) != first[data[at:at + length]]:
                gone[at:at + length] = [True] * length
        edges = [n for n in range(len(data) + 1) if (n < len(data) and gone[n]) != (n > 0 and gone[n - 1])]
        out.append((bytes(b for b, g in zip(data, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def made_up(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 8))) for _ in range(80)]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 40))) for _ in range(6)]
    rows = []
    for n in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.3 else " ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 6))]
        rows.append((n, rng.choice(["", " ", "\n"]).join(parts)))
    copies = [(200 + n, rows[n % 3][1]) for n in range(9)]
    periodic = [(300, "ab" * 300), (301, "x" * 700), (302, "x" * 50 + "y" + "x" * 90), (303, "\0" * 60 + "z" + "\0" * 60)]
    return rows + copies + periodic + [(7, rows[7][1]), (None, ""), (400, None), (401, "short"), (None, rows[5][1] + " and its own end")]


@pytest.mark.parametrize("crowded", [1 << 14, 3])
def test_removed_parts_equal_brute_force(spark, crowded):
    rows = made_up(crowded)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept": F.lit(1), "anchor": F.lit(2), "owner": F.lit(3)})
    docs = docs.repartition(5)
    found = drop_repeated_passages(docs, LENGTH, crowded=crowded)
    assert {"doc_id", "text", "anchor", "owner"} < set(found.columns)
    got = sorted((str(r.doc_id), r.text or "", bytes(r.kept), [tuple(s) for s in r.removed]) for r in found.collect())
    assert got == sorted((str(r[0]), r[1] or "", *e) for r, e in zip(rows, brute(rows, LENGTH)))
    assert drop_repeated_passages(docs.limit(0), LENGTH).count() == 0


def test_suffix_array_equals_a_plain_sort():
    rng = random.Random(1)
    for size in [0, 1, 2, 3, 50, 400]:
        for letters in [b"\0", b"ab", b"\0\1", bytes(range(256))]:
            text = bytes(rng.choice(letters) for _ in range(size))
            order = suffix_array(np.frombuffer(text, np.uint8), 500)
            padded = text + bytes(500)
            assert sorted(order.tolist()) == list(range(size))
            heads = [padded[n:n + 500] for n in order]
            assert heads == sorted(heads)
            same = equal_neighbours(np.frombuffer(text, np.uint8), order, 32)
            assert same.tolist() == [n > 0 and padded[order[n]:order[n] + 32] == padded[order[n - 1]:order[n - 1] + 32] for n in range(size)]
