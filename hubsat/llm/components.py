"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsat.sources.sinks import stored


def _pull(edges: DataFrame, upward_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    ``edges`` has ``node`` above ``to``. With ``upward_only`` a node relinks the
    neighbours above itself, else those below. The smallest neighbour is an
    aggregate and joined back, so a node with very many neighbours is spread.
    """
    both = edges.union(edges.select("to", "node")).toDF("node", "to") if upward_only else edges
    least = both.groupBy("node").agg(F.min(F.least("node", "to")).alias("least"))
    joined = both.join(least, "node")
    if upward_only:
        pulled = joined.where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        pulled = joined.select("to", "least").toDF("node", "to").union(least.select("node", "least").toDF("node", "to"))
    return pulled.where(F.col("node") != F.col("to")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node, root`` for every node with an edge; the root is the component's smallest node.

    ``edges`` has two columns of one type; direction, repeats and loops don't
    matter. Each round relinks neighbours to smaller nodes, first above, then
    below every node, and is stored; the number of rounds grows with the
    logarithm of the longest chain. Only counts reach the driver.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select("node", F.col("to").alias("root")).union(edges.select("to", "to").distinct())
        before = now
        edges = stored(_pull(_pull(edges, True), False), "edges")
