"""Drop lines that many documents share, with line counts kept in levelled sorted runs.

A run is a table of line hashes and the number of documents that hold each,
sorted by hash. Every batch of documents is first anti-joined with the lines
already known to be common, since their counts no longer matter, and then adds
the others as a run of its own. When a level holds FANOUT runs they are merged into one run of
the next level, so a line is rewritten once per level and a lookup reads few runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubsat.sources.sinks import stored

FANOUT = 4
#: Stripped at both ends of a line before it is compared.
BLANKS = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Document counts of lines, by level; level 0 has the newest runs."""

    def __init__(self, spark: SparkSession, min_documents: int) -> None:
        self.spark, self.min_documents = spark, min_documents
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        both = runs[0]
        for run in runs[1:]:
            both = both.unionByName(run)
        return both.groupBy("line_a", "line_b").agg(F.sum("documents").alias("documents")) if len(runs) > 1 else both

    def common(self) -> DataFrame | None:
        """Hashes of the lines that enough documents hold; None while there are no runs."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("documents") >= self.min_documents).select("line_a", "line_b") if runs else None

    def add(self, lines: DataFrame) -> None:
        """Count a batch with columns ``line_a, line_b, documents``; a line may come many times."""
        run, known = lines.groupBy("line_a", "line_b").agg(F.sum("documents").alias("documents")), self.common()
        self._store(run if known is None else run.join(known, ["line_a", "line_b"], "left_anti"), 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line_a", "line_b"), f"run-{level}"))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)


def _keys(text: Column) -> Column:
    """The lines of a text as they are compared: A-Z lower-cased, without blanks at both ends."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _pair(value: Column, names: str) -> list[Column]:
    """128 bits of hash in two columns."""
    return [F.xxhash64(value).alias(f"{names}_a"), F.xxhash64(F.lit(1), value).alias(f"{names}_b")]


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, batches: int = 4, text: str = "text") -> DataFrame:
    """Drop every line whose key is found in ``min_documents`` rows or more, in all of them.

    A key is the line without blanks at both ends, A-Z lower-cased; keys of
    under ``min_length`` code points always stay. The other lines stay as they
    are, joined by line breaks. Adds ``n_lines`` and ``n_dropped`` and rewrites
    the text; existing columns of these names are replaced.

    Each row counts as a document of its own, also if it repeats another. A NULL
    text becomes empty and has one empty line, like an empty text. Copies of a
    text share one set of line marks, so a group of copies costs no more than
    its rows. Texts are shuffled once; line counts go by hash alone.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    keys = docs.select(*_pair(whole, "text"), F.posexplode(_keys(whole)).alias("at", "key"))
    long_enough = F.length("key") >= min_length
    keys = keys.select("text_a", "text_b", "at", *(F.when(long_enough, c).alias(n) for c, n in zip(_pair(F.col("key"), "line"), ("line_a", "line_b"))))
    lines = keys.groupBy("text_a", "text_b", "at", "line_a", "line_b").agg(F.count("*").alias("documents"))
    lines = stored(lines.withColumn("batch", F.pmod("text_a", F.lit(batches)).cast("int")), "lines")

    runs = LineRuns(docs.sparkSession, min_documents)
    for batch in range(batches):
        of = lines.where((F.col("batch") == batch) & F.col("line_a").isNotNull())
        runs.add(of.groupBy("text_a", "text_b", "line_a", "line_b").agg(F.max("documents").alias("documents")))

    common = runs.common().withColumn("drop", F.lit(True))
    marks = lines.join(common, ["line_a", "line_b"], "left").groupBy("text_a", "text_b").agg(
        F.array_sort(F.collect_list(F.struct("at", F.col("drop").isNotNull().alias("drop")))).alias("\u0001marks"),
        F.count("drop").alias("\u0001dropped"),
    ).where(F.col("\u0001dropped") > 0)
    marks = marks.select(F.col("text_a").alias("\u0001a"), F.col("text_b").alias("\u0001b"), F.col("\u0001marks.drop").alias("\u0001marks"), "\u0001dropped")

    a, b = _pair(whole, "text")
    split = F.split(whole, "\n")
    kept = F.array_join(F.filter(split, lambda line, at: ~F.get(F.col("\u0001marks"), at)), "\n")
    new = {
        text: F.when(F.col("\u0001dropped").isNull(), whole).otherwise(kept),
        "n_lines": F.size(split).cast("long"),
        "n_dropped": F.coalesce(F.col("\u0001dropped"), F.lit(0)).cast("long"),
    }
    joined = docs.withColumns({"\u0001ta": a, "\u0001tb": b}).join(marks, (F.col("\u0001ta") == F.col("\u0001a")) & (F.col("\u0001tb") == F.col("\u0001b")), "left")
    others = [F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped", text)]
    return joined.select(*others, *(column.alias(name) for name, column in new.items()))
