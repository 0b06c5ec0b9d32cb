"""Mix sources to target weights along a curriculum whose weights change during training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsat.sources.sinks import stored

#: Parts into which each source is cut for running totals, so that no task sorts a whole source.
PARTS_BITS = 12


@dataclass(frozen=True)
class Weight:
    """A source's share of the mix, and how strongly it is drawn at the start and end of training."""

    share: float
    start: float = 1.0
    end: float = 1.0


#: Given in turn to the sources in order of their names.
CURRICULUM = (Weight(5, 1.0, 1.0), Weight(2, 0.5, 1.5), Weight(1, 1.5, 0.5))


def word_count(text: Column) -> Column:
    """Number of words between blanks, tabs and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(sources: DataFrame, weights: Sequence[Weight], total_share: float, repeats: float) -> DataFrame:
    """Words to take from each source: by weight, at most ``repeats`` times its size.

    What a source can't give goes to the others by weight. That is the level L
    at which the sum of min(cap, L * weight) is the wanted total; sources are
    full in the order of cap by weight. One row per source passes through here.
    """
    everything, so_far = Window.partitionBy(), Window.orderBy("fill", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(Window.orderBy("source_key")) - 1, F.lit(len(weights)))
    table = F.array(*(F.struct(*(F.lit(float(v)).alias(n) for n, v in vars(w).items())) for w in weights))
    of = sources.withColumn("weight", F.get(table, turn)).withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
    of = of.withColumn("fill", F.col("cap") / F.col("weight.share"))
    left = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("cap").over(so_far), F.lit(0.0))
    open_ = F.sum("weight.share").over(everything) - F.coalesce(F.sum("weight.share").over(so_far), F.lit(0.0))
    of = of.withColumn("level", left / open_)
    level = F.max(F.when(F.col("fill") >= F.col("level"), F.col("level"))).over(everything)
    return of.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight.share"), F.col("cap"))))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[Weight] = CURRICULUM,
    total_share: float = 1.5,
    repeats: int = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    row: str | None = None,
) -> DataFrame:
    """One row per document: its ``size`` in words, what the mix takes of it, and when.

    Returns ``key, size, source_size, target, taken, positions``. The mix has
    ``total_share`` times the words of all documents; sources, by name in code
    points with NULL last, take the ``weights`` in turn. A document is taken
    whole, up to ``repeats`` times: ``positions`` holds the point of training
    (0 to 1) of each time, and ``taken`` counts its words as often. A source's
    taken words differ from its target by half a document at most.

    A source's documents stand in a fixed random order. The running total of
    words there is the demand met so far; the source's weight schedule,
    integrated over training, says when that demand is due. Ties and repeated
    rows are taken one after another, empty documents take no words, and reruns
    agree. An empty table gives an empty result. ``row`` names a column that
    tells rows with equal or NULL keys apart; it is returned as well.
    """
    told_apart = [] if row is None else ["row"]
    rows = docs.select(
        F.col(key).alias("key"), word_count(F.col(text)).alias("size"),
        F.coalesce(F.concat(F.lit("a"), F.col(source).cast("string")), F.lit("b")).alias("source_key"),
        F.xxhash64(F.col(key), F.col(text)).alias("order"),
        *(F.col(row).alias(name) for name in told_apart),
    )
    rows = stored(rows.withColumn("part", F.shiftrightunsigned("order", 64 - PARTS_BITS)), "sizes")

    parts = rows.groupBy("source_key", "part").agg(F.sum("size").alias("part_size"))
    sources = _targets(parts.groupBy("source_key").agg(F.sum("part_size").alias("source_size")), weights, total_share, repeats)
    earlier = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    parts = parts.join(sources.select("source_key", "source_size", "target", "weight"), "source_key").drop("part_size")

    inside = Window.partitionBy("source_key", "part").orderBy("order", "key", "size", *told_apart).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["source_key", "part"])
    middle = F.col("earlier") + F.col("inside") + F.col("size") / 2
    times = F.when(F.col("source_size") > 0, F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0)
    times = F.greatest(F.lit(0), F.least(F.lit(repeats), times)).cast("int")
    placed = placed.withColumn("times", times).withColumn("middle", middle)

    def due(time: Column) -> Column:
        """The point x of training at which the integral of start + (end - start) * x has met this share of the demand."""
        start, end = F.col("weight.start"), F.col("weight.end")
        met = (time * F.col("source_size") + F.col("middle")) / F.col("target") * (start + end) / 2
        point = F.try_divide(2 * met, start + F.sqrt(start * start + 2 * (end - start) * met))
        return F.least(F.lit(1.0), F.coalesce(point, F.lit(0.0)))  # nothing is met yet where a schedule starts at zero

    turns = F.slice(F.array(*(F.lit(n) for n in range(repeats))), F.lit(1), F.col("times"))
    return placed.select(
        F.col("key").alias(key), "size", F.col("source_size"), "target",
        (F.col("size") * F.col("times")).alias("taken"), F.transform(turns, due).alias("positions"),
        *(F.col(name).alias(row) for name in told_apart),
    )


def in_training_order(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of a mix, each as often as it is taken, range-sorted by training position.

    ``mixed`` comes from :func:`mix_sources` over ``docs``; keys must be unique
    and not NULL. Where documents may lack ids or share them, give both functions
    a column from :func:`~hubsat.llm.common.with_row_key`. The columns are those
    of ``docs``.
    """
    due = mixed.select(F.col(key).alias("\u0001key"), F.explode("positions").alias("\u0001position"))
    joined = docs.join(due, docs[key] == due["\u0001key"])
    return joined.orderBy("\u0001position", "\u0001key").select(*(docs[c] for c in docs.columns))
