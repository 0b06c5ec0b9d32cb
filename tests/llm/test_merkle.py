"""The manifest against a plain recursive build, and proofs of altered rows."""

import hashlib

from pyspark.sql import functions as F

from hubsat.llm.merkle import folded_root, leaf_digest, proof_digest, prove_rows


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fanout):
    """Root and, for each leaf, its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[n:n + fanout] for n in range(0, len(nodes), fanout)]
        for n, place in enumerate(at):
            run, slot = runs[place // fanout], place % fanout
            paths[n] += run[:slot] + run[slot + 1:]
            at[n] = place // fanout
        nodes = [sha(*run) for run in runs]
    return (nodes or [None])[0], paths


def expected(rows, fanout):
    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([row[2] for row in sorted(groups[name])], fanout) for name in names]
    root, above = tree([t[0] for t in trees], fanout)
    return sorted(
        (row[2], subroot, root, sha(*path, *upper))
        for name, (subroot, paths), upper in zip(names, trees, above) for row, path in zip(sorted(groups[name]), paths)
    )


def rows_of(spark, rows, fanout):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"tree": F.lit(1), "proof": F.lit(2), "Place": F.lit(3)})
    table = table.withColumn("leaf", leaf_digest(*(table[c] for c in ("doc_id", "source", "text"))))
    return prove_rows(table, leaf="leaf", group="source", order="doc_id", fanout=fanout)


def test_manifest_equals_a_plain_build(spark):
    many = [(n, "ab"[n % 7 == 0], f"Text {n} ä") for n in range(300)]
    odd = [(None, None, None), (None, None, None), (None, "a", "x"), (5, "Ä", ""), (5, "Ä", ""), (6, "é", None), (7, "lone", "one"), (1, "", "blank")]
    cases = [(many + odd, 16), (many + odd, 2), (many[:18], 4), ([(n, f"s{n % 40}", "t") for n in range(90)], 3), (odd[6:7], 16), ([(1, "a", "x"), (2, "b", "y")], 16)]
    for rows, fanout in cases:
        found = rows_of(spark, rows, fanout)
        got = found.select("leaf", "subroot", "root", proof_digest(F.col("proof")), folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
        assert sorted(tuple(r)[:4] for r in got) == expected(rows, fanout)
        assert all(r.folded == r.root for r in got)
    assert rows_of(spark, [], 16).count() == 0


def test_altered_rows_are_found(spark):
    found = rows_of(spark, [(n, "web", f"text {n}") for n in range(50)], 4)
    altered = F.when(F.col("doc_id") % 9 == 0, F.upper("text")).otherwise(F.col("text"))
    claimed = folded_root(leaf_digest(F.col("doc_id"), F.col("source"), altered), F.col("proof"))
    assert {r.doc_id for r in found.where(claimed != F.col("root")).collect()} == set(range(0, 50, 9))
