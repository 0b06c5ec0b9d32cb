"""Remove passages that occur earlier in the corpus, found with suffix arrays.

A suffix array of all bytes would take many times the corpus on disk, so texts
are cut into pieces first. All windows of ``length`` bytes with the same anchor,
the least hash of any ANCHOR bytes within them, meet in one place, and equal
windows have equal anchors. A piece is a run of windows whose anchor stands in one
place, so no two of them are equal. Copies of a piece are merged on the way; the
others with the same anchor are compared in a suffix array, where equal windows
are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubsat.llm.common import slices
from hubsat.llm.suffix_array import equal_neighbours, suffix_array, words_at
from hubsat.sources.sinks import stored

#: Bytes whose hash can stand for a window.
ANCHOR = 16
#: Windows in a piece at most: what fits in the low bits of a piece's place.
RUN_BITS, TAG_BITS = 7, 25
#: Bytes that one suffix array takes, unless a single anchor has more.
ARRAY_BYTES = 1 << 20
PLACE = "owner long, at long"


def _owner(key: Column, text: Column) -> Column:
    """Documents in order: by id, and by a hash of their text where they have none, after all others."""
    return F.coalesce(key.cast("long"), F.lit(1 << 62) + F.xxhash64(text).bitwiseAND(F.lit((1 << 62) - 1)))


def _tag(text: Column) -> Column:
    """Tells texts with the same owner apart."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("tag"), text), 64 - TAG_BITS)


def _start(at: np.ndarray) -> np.ndarray:
    return at >> (RUN_BITS + TAG_BITS)


def _windows(at: np.ndarray) -> np.ndarray:
    return at & ((1 << RUN_BITS) - 1)


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window at each place, and whether it stands right there."""
    words = words_at(data)
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (words[8:] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    least, span, width = mixed, 1, length - ANCHOR + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(mixed) - width + 1], least[width - span:])
    return least.view(np.int64), mixed[:len(least)] == least


def _runs(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(place, windows, anchor) of every piece of texts that lie one after another and end at ``ends``."""
    for low in range(0, len(data) - length + 1, ARRAY_BYTES):
        part = data[low:low + ARRAY_BYTES + length - 1]
        anchors, here = _anchors(part, length)
        inside = ends[np.searchsorted(ends, low, "right"):]
        sizes = np.diff(np.clip(inside - low, 0, len(anchors)), prepend=0)
        fits = np.arange(low, low + len(anchors)) + length <= np.repeat(inside, sizes)
        new = np.append(True, (anchors[1:] != anchors[:-1]) | here[:-1] | ~fits[:-1]) & fits
        first = np.flatnonzero(new)
        stop = np.flatnonzero(fits & np.append(new[1:] | ~fits[1:], True)) + 1
        most = (1 << RUN_BITS) - 1
        parts = -(-(stop - first) // most)
        turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        place = np.repeat(first, parts) + turn * most
        yield place + low, np.minimum(most, np.repeat(stop, parts) - place), anchors[place]


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column one after another, and where each row's end."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets[1:] - offsets[0]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]


def _cut(length: int):
    """Texts to the places, anchors and digests of their pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            owner, tag = (batch.column(n).to_numpy() for n in range(2))
            for begin, end in slices(batch.column(2)):
                data, ends = _flat(batch.column(2).slice(begin, end - begin))
                view = memoryview(data)
                for place, windows, anchor in _runs(data, ends, length):
                    row = np.searchsorted(ends, place, "right")
                    start = place - np.append(0, ends)[row]
                    at = (start << (RUN_BITS + TAG_BITS)) | (tag[begin + row] << RUN_BITS) | windows
                    stops = (place + windows + length - 1).tolist()
                    digest = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(place.tolist(), stops)), np.uint64, len(place))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, digest.view(np.int64), owner[begin + row], at)], names=["anchor", "digest", "owner", "at"])

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces to those that repeat an earlier copy, and those that need comparing.

    A piece is compared if its anchor has others, or may have some in the
    neighbouring partition. What is known of the last anchor is carried along.
    """
    head = last = None  # the partition's first anchor; first row of the current run of copies
    waiting = np.empty((4, 0), np.int64)  # the only piece so far of the current anchor
    crowded = None  # the current anchor, once it has several pieces

    def rows(found: np.ndarray, repeated: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[2]), pa.array(found[3]), pa.array(np.full(found.shape[1], repeated))], names=["anchor", "owner", "at", "repeated"])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = np.stack([batch.column(n).to_numpy() for n in range(4)])
        head = table[0, 0] if head is None else head
        table = table if last is None else np.concatenate([last, table], axis=1)
        new = np.append(True, (table[:2, 1:] != table[:2, :-1]).any(axis=0))
        first = table[:, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        yield rows(table[:, (first[2] != table[2]) | (_start(first[3]) != _start(table[3]))], True)

        pieces = table[:, new] if last is None else table[:, new][:, 1:]  # the carried one is known already
        last = first[:, -1:]
        pieces = np.concatenate([waiting, pieces], axis=1)
        if pieces.shape[1]:
            anchor = pieces[0]
            equal = anchor[1:] == anchor[:-1]
            compare = np.append(equal, False) | np.append(False, equal) | (anchor == head)
            if crowded is not None:
                compare |= anchor == crowded
            held = (anchor == anchor[-1]) & ~compare
            crowded = anchor[-1] if compare[-1] else None
            waiting = pieces[:, held]
            yield rows(pieces[:, compare], False)
    yield rows(waiting, False)


def _fetch(length: int):
    """Texts with the places of pieces to the pieces' bytes, or to digests of single windows where an anchor is crowded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        def rows(found: list) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["anchor", "digest", "owner", "at", "piece"])

        for batch in batches:
            found, size = [], 0
            for owner, text, pieces in zip(*(batch.column(n) for n in range(3))):
                owner, view = owner.as_py(), memoryview(text.as_buffer())
                fields = [pieces.values.field(n).to_numpy(zero_copy_only=False).tolist() for n in range(3)]
                for anchor, at, crowded in zip(*fields):
                    start, windows = _start(at), _windows(at)
                    if crowded:
                        each = [(start + n, view[start + n:start + n + length]) for n in range(windows)]
                        place = at - windows + 1 - (start << (RUN_BITS + TAG_BITS))
                        found += [(_signed(xxhash.xxh3_64_intdigest(w)), _signed(xxhash.xxh3_64_intdigest(w, 1)), owner, place + (s << (RUN_BITS + TAG_BITS)), None) for s, w in each]
                    else:
                        found.append((anchor, 0, owner, at, bytes(view[start:start + windows + length - 1])))
                    size += windows + length
                    if size > ARRAY_BYTES:
                        yield rows(found)
                        found, size = [], 0
            if found:
                yield rows(found)

    return run


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _compare(length: int):
    """Pieces sorted by anchor to the runs of windows that occur earlier, by suffix arrays over whole anchors."""

    def repeats(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        owner, at = (table.column(n).to_numpy() for n in (1, 2))
        text, ends = _flat(table.column(3).chunk(0))
        piece = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        places = np.arange(len(text))
        order = suffix_array(text, length)
        order = order[order + length <= ends[piece[order]]]
        group = np.cumsum(~equal_neighbours(text, order, length))
        of = piece[order]
        start = order - np.append(0, ends)[of] + _start(at[of])
        by_place = np.lexsort((start, owner[of], group))
        order, of, start, group = order[by_place], of[by_place], start[by_place], group[by_place]
        first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(group)), 0))
        later = np.zeros(len(text) + 1, bool)
        later[order[(start != start[first]) | (owner[of] != owner[of[first]])]] = True
        begin = np.flatnonzero(later[:-1] & np.append(True, ~later[:-2]))
        stop = np.flatnonzero(later[:-1] & ~later[1:]) + 1
        of = piece[places[begin]]
        moved = _start(at[of]) + begin - np.append(0, ends)[of]
        columns = owner[of], at[of], moved, moved + stop - begin + length - 1
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["owner", "at", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            for part in np.split(np.arange(len(anchor)), np.flatnonzero(anchor[1:] != anchor[:-1]) + 1):
                if not len(part):
                    continue
                rows = batch.slice(part[0], len(part))
                if size > ARRAY_BYTES and held[-1].column(0)[-1] != rows.column(0)[0]:
                    yield repeats(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(rows)
                size += sum(map(len, rows.column(3).to_pylist())) if len(part) < 3 else _flat(rows.column(3))[1][-1]
        if held:
            yield repeats(pa.Table.from_batches(held))

    return run


def _remove(width: int, names: Sequence[str]):
    """Texts and the parts to remove to what is left, and the removed parts merged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column(width), batch.column(width + 1)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_py()) else np.empty(0, np.uint8)
                if not spans.is_valid:
                    kept.append(data.tobytes())
                    removed.append([])
                    continue
                packed = spans.values.to_numpy()
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, packed >> 31, 1)
                np.add.at(change, packed & ((1 << 31) - 1), -1)
                gone = np.append(np.cumsum(change[:-1]) > 0, False)
                edges = np.flatnonzero(np.diff(gone, prepend=False))
                kept.append(data[~gone[:-1]].tobytes())
                removed.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            new = [pa.array(kept, pa.binary()), pa.array(removed, spans_type)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in range(width)] + new, names=list(names))

    return run


def drop_repeated_passages(
    docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text", keep: Sequence[str] | None = None, crowded: int = 1 << 14
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier is in a document with a smaller ``key``, a whole number, or further
    up in the same text. Strings overlap freely, never cross documents, and are
    judged on the texts as given. Adds ``kept``, the bytes that are left, and
    ``removed``, the parts taken out as ``start`` and ``end`` in bytes of the
    UTF-8 text; existing columns of these names are replaced, and ``keep`` names
    the other columns to return (all by default).

    A NULL text counts as empty. Documents without a key come after all others.
    Rows that share a key count as one document: a string at the same place in
    both is no repeat, so equal rows give equal results. An empty table stays
    empty.

    An anchor with more than ``crowded`` different pieces is not compared in one
    suffix array: its windows go by digest instead, so that no task holds them all.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} at least")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    owner, tag = _owner(F.col(key), whole).alias("owner"), _tag(whole).alias("tag")

    pieces = docs.select(owner, tag, whole.cast("binary")).mapInArrow(_cut(length), f"anchor long, digest long, {PLACE}")
    order = ["anchor", "digest", "owner", "at"]
    found = pieces.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_merge, f"anchor long, {PLACE}, repeated boolean")
    found = stored(found, "pieces")

    def tag_of(at: Column) -> Column:
        return F.shiftrightunsigned(at, RUN_BITS).bitwiseAND(F.lit((1 << TAG_BITS) - 1)).alias("tag")

    compared = found.where(~F.col("repeated")).drop("repeated")
    full = compared.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor", F.lit(True).alias("full"))
    wanted = compared.join(full, "anchor", "left").groupBy("owner", tag_of(F.col("at"))).agg(
        F.collect_list(F.struct("anchor", "at", F.coalesce("full", F.lit(False)).alias("full"))).alias("pieces")
    )
    texts = docs.select(owner, tag, whole.cast("binary").alias("text")).join(wanted, ["owner", "tag"]).select("owner", "text", "pieces")
    fetched = stored(texts.mapInArrow(_fetch(length), f"anchor long, digest long, {PLACE}, piece binary"), "bytes")

    routed = fetched.where("piece is not null").select("anchor", "owner", "at", "piece").repartition("anchor").sortWithinPartitions("anchor")
    later = routed.mapInArrow(_compare(length), f"{PLACE}, begin long, end long")
    windows = fetched.where("piece is null").withColumn("start", F.shiftright("at", RUN_BITS + TAG_BITS))
    first = windows.groupBy("anchor", "digest").agg(F.min(F.struct("owner", "start")).alias("first"))
    crowd = windows.join(first, ["anchor", "digest"]).where(F.struct("owner", "start") != F.col("first"))
    start = F.shiftright("at", RUN_BITS + TAG_BITS)
    copies = found.where("repeated").select("owner", "at", start.alias("begin"), (start + F.col("at").bitwiseAND(F.lit((1 << RUN_BITS) - 1)) + length - 1).alias("end"))
    spans = later.unionByName(copies).unionByName(crowd.select("owner", "at", F.col("start").alias("begin"), (F.col("start") + length).alias("end")))
    spans = spans.groupBy(F.col("owner").alias("\u0001owner"), tag_of(F.col("at")).alias("\u0001tag")).agg(
        F.collect_set(F.shiftleft("begin", 31).bitwiseOR(F.col("end"))).alias("\u0001spans")
    )

    kept = [f for f in docs.schema if f.name.lower() not in ("kept", "removed") and (keep is None or f.name in keep)]
    joined = docs.select(*(docs[f.name] for f in kept), whole.cast("binary").alias("\u0001text"), owner.alias("\u0001o"), tag.alias("\u0001t"))
    joined = joined.join(spans, (F.col("\u0001o") == F.col("\u0001owner")) & (F.col("\u0001t") == F.col("\u0001tag")), "left")
    joined = joined.select(*(F.col(f"`{f.name}`") for f in kept), "\u0001text", "\u0001spans")
    schema = T.StructType([*kept, *T.StructType.fromDDL("kept binary, removed array<struct<start: long, end: long>>")])
    return joined.mapInArrow(_remove(len(kept), schema.names), schema)
