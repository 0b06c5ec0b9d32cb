"""Shared steps of the corpus operators: the documents table and batched text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubsat.sources.sinks import stored

#: UTF-8 bytes of text that one call of a batch function gets at most, unless a single text is longer.
SLICE_BYTES = 1 << 20

#: Files whose row counts are broadcast; those of more files are joined by a shuffle.
BROADCAST_FILES = 100_000

Texts = list[str | None]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def _with_place(rows: DataFrame, name: str) -> DataFrame:
    """Add where each row stands in the files that ``rows`` is read from: the same in every read, and in the order of writing.

    Rows that don't come straight from files are stored first.
    """
    try:
        file = rows.metadataColumn("_metadata")
        return rows.select("*", F.struct(F.length(file["file_name"]).alias("length"), file["file_name"].alias("file_name"), file["row_index"].alias("row_index")).alias(name))
    except AnalysisException:
        return _with_place(stored(rows, "rows"), name)


def with_row_key(docs: DataFrame, name: str, key: str = "doc_id") -> DataFrame:
    """Add a column ``name`` that no two rows share and that is never NULL.

    It sorts like ``key``, NULL keys last. Rows with the same key sort by a hash
    of their contents, so that only full copies depend on the order of reading.
    """
    placed = _with_place(docs, "\u0001place")
    parts = {"missing": F.col(key).isNull(), "key": F.col(key), "contents": F.xxhash64(*docs.columns), "file": F.xxhash64("\u0001place.file_name"), "row": F.col("\u0001place.row_index")}
    return placed.withColumn(name, F.struct(*(column.alias(part) for part, column in parts.items()))).drop("\u0001place")


def with_stored_order(docs: DataFrame, name: str) -> DataFrame:
    """Number the rows from 0 in the order in which they were written, in the new column ``name``.

    Spark reads files back in another order than it wrote them. Only the files'
    names and row counts are gathered to number them.
    """
    placed = _with_place(docs, "\u0001place")
    file = F.struct("\u0001place.length", "\u0001place.file_name")
    counts = placed.groupBy(file.alias("\u0001file")).agg(F.count("*").alias("\u0001rows"))
    earlier = Window.orderBy("\u0001file").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("\u0001earlier", F.coalesce(F.sum("\u0001rows").over(earlier), F.lit(0))), "files")
    joined = placed.join(F.broadcast(counts) if counts.count() <= BROADCAST_FILES else counts, file == F.col("\u0001file"))
    return joined.withColumn(name, F.col("\u0001earlier") + F.col("\u0001place.row_index")).select(*docs.columns, name)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column, each of at most ``limit`` bytes or a single row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    begin = 0
    while begin < len(sizes):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield begin, end
        begin = end


def with_text_columns(
    docs: DataFrame,
    fields: str,
    factory: Callable[[], Callable[[Texts], Sequence[Iterable]]],
    text: str = "text",
    keep: Sequence[str] | None = None,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Append columns that a Python function computes from whole texts, batch by batch.

    ``factory`` runs once in each task and returns a function from a list of
    texts to one sequence per new column. ``fields`` declares the columns as a
    schema string; a column of ``docs`` with the same name is replaced. ``keep``
    names the columns to carry along (all by default), so that a job which
    doesn't need the text back doesn't move it back. ``limit`` is the size of a
    batch in bytes, unless a single text is longer.
    """
    new = T.StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    kept = [f for f in docs.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    source = docs.select([docs[f.name] for f in kept] + [docs[text].cast("string").alias("\u0001text")])
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        compute = factory()
        types = [f.type for f in to_arrow_schema(new)]
        names = [f.name for f in kept] + new.names
        for batch in batches:
            texts = batch.column(width)
            for begin, end in slices(texts, limit):
                columns = compute(texts.slice(begin, end - begin).to_pylist())
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=t) for c, t in zip(columns, types)]
                carried = [batch.column(i).slice(begin, end - begin) for i in range(width)]
                yield pa.RecordBatch.from_arrays(carried + arrays, names=names)

    return source.mapInArrow(run, T.StructType(kept + list(new)))


def with_positions(rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str) -> DataFrame:
    """Number the rows of each group from 0, in order, in the new column ``name``; the result is stored.

    The rows are sorted by ranges, so a group as large as the table is spread
    over many tasks, and so are rows that equal each other. Only the row counts
    of ranges and groups are added up. NULL is a group like any other.
    """
    at, tie, part = "\u0001at", "\u0001tie", "\u0001part"
    keys = [F.col(c) for c in group] + [F.col(c) if isinstance(c, str) else c for c in order] + [F.col(tie)]
    spread = rows.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(spread.drop(tie).withColumn(at, F.monotonically_increasing_id()), "sorted").withColumn(part, F.shiftright(at, 33))
    named = [F.col(c).alias(f"\u0001{n}") for n, c in enumerate(group)]
    ranges = placed.groupBy(part, *named).agg(F.min(at).alias("\u0001first"), F.count("*").alias("\u0001rows"))
    earlier = Window.partitionBy(*(f"\u0001{n}" for n in range(len(group)))).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("\u0001earlier", F.coalesce(F.sum("\u0001rows").over(earlier), F.lit(0)))
    same = placed[part] == ranges[part]
    for n, c in enumerate(group):
        same &= placed[c].eqNullSafe(ranges[f"\u0001{n}"])
    index = F.col(at) - F.col("\u0001first") + F.col("\u0001earlier")
    return placed.join(ranges, same).select(*(placed[c] for c in rows.columns), index.alias(name))
