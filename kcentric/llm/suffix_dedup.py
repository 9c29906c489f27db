"""Suffix-array deduplication: remove long byte strings that an earlier document has.

Any string of ``length`` bytes holds one anchor, its short gram of least hash,
so equal strings hold equal anchors at equal places. The neighbouring strings
with one anchor make up a segment of text. Three steps follow:

1. Anchors met once are set aside: nothing around them repeats. Hashes of all
   anchors are exchanged in packed form, and bitmaps of bounded size come back:
   anchors that repeat, and those that do so in differing, or very many, segments.
2. Equal segments are merged, keeping the first document, which is told that the
   segment is its own. In later documents all of the segment goes.
3. Segments that share an anchor and differ are compared by their suffixes.
   They are sorted into a suffix array, and its Burrows-Wheeler transform is
   searched breadth first: intervals of suffixes with a common prefix are
   extended backwards by one byte a round, which yields the lengths of common
   prefixes by increasing value. After ``length`` rounds all boundaries still
   open lie between suffixes that share ``length`` bytes or more. (Beller, Gog,
   Ohlebusch and Schnattinger, 2013.)

An anchor with very many differing segments, such as the end of a line that a
third of all documents begin with, is split further: there the strings
themselves are grouped by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.llm.hashing import hash_runs, mix, text_blocks
from kcentric.session import cut_lineage
from kcentric.sources.tables import read_table

LENGTH = 50  # bytes of the strings that count as repeated
GRAM = 24  # bytes of an anchor
PLACE_BITS = 23  # for a position in a part of text; longer texts are cut into parts
LARGEST_BITMAP = 29  # bits of each bitmap, as a power of two
HOT_SEGMENTS = 1000  # differing segments of an anchor that are compared in one task
SUFFIX_BYTES = 1 << 20  # text in one suffix array, but for the last anchor in it


def find_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Segments of a block of texts: row, start, end (in the block), anchor and hash.

    Every string of ``length`` bytes that lies in one row is in exactly one segment.
    """
    found = []
    step = (1 << PLACE_BITS) - length
    for begin in range(0, max(1, len(data)), step):
        part = data[begin : begin + step + length - 1]
        if len(part) < length:
            break
        starts = np.arange(len(part) - GRAM + 1)
        least = hash_runs(part, starts, starts + GRAM) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
        least |= starts.astype(np.uint64)  # of equal grams the leftmost counts
        grams, width = length - GRAM + 1, 1
        while 2 * width <= grams:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < grams:
            least = np.minimum(least[: width - grams], least[grams - width :])
        change = np.flatnonzero(least[1:] != least[:-1]) + 1
        first = np.concatenate([[0], change])
        last = np.append(change, len(least))  # strings start at first .. last - 1
        row = np.searchsorted(offsets, first + begin, side="right") - 1
        # a run of strings may begin in the text before, or end in the next one
        stop = np.minimum(last + length - 1, offsets[row + 1] - begin)
        later = np.searchsorted(offsets, last - 1 + begin, side="right") - 1
        crossing = np.flatnonzero(later > row)
        more = [
            (r, max(offsets[r] - begin, f), min(offsets[r + 1] - begin, e + length - 1), a)
            for r0, r1, f, e, a in zip(row[crossing], later[crossing], first[crossing], last[crossing], least[first[crossing]])
            for r in range(r0 + 1, r1 + 1)
        ]
        anchor = least[first]
        if more:
            extra = [np.array(x, dtype=y.dtype) for x, y in zip(zip(*more), (row, first, stop, anchor))]
            row, first, stop, anchor = (np.concatenate(p) for p in zip((row, first, stop, anchor), extra))
        whole = stop - first >= length
        row, first, stop, anchor = row[whole], first[whole], stop[whole], anchor[whole]
        text = hash_runs(part, first, stop)
        found.append((row, first + begin, stop + begin, mix(anchor >> np.uint64(PLACE_BITS)), text))
    empty = np.zeros(0, np.int64)
    parts = zip(*found) if found else [[empty]] * 3 + [[empty.view(np.uint64)]] * 2
    return tuple(np.concatenate(p) for p in parts)


class Bitmaps:
    """Which anchors repeat, which do so in differing segments, and in how many.

    The first ``bucket_bits`` of an anchor name the bucket that judges it, and
    its first ``bits`` a place in the bitmaps. Anchors sharing a place can only
    add work.
    """

    def __init__(self, text_bytes: int, length: int) -> None:
        self.length = length
        self.hot = HOT_SEGMENTS
        size = max(1, text_bytes).bit_length()
        self.bits = min(max(size - 2, 16), LARGEST_BITMAP)
        self.bucket_bits = min(max(size - 20, 3), self.bits - 3, 20)
        self.repeated = self.differing = self.crowded = np.zeros(0, np.uint8)

    def holds(self, bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        place = (anchors >> np.uint64(64 - self.bits)).astype(np.int64)
        return (bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)

    def pack(self, anchors: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
        """The anchors of a batch by bucket, each at most twice with one segment."""
        short = texts & np.uint64(0xFFFFFFFF)
        order = np.lexsort((short, anchors))
        anchors, short = anchors[order], short[order]
        again = np.zeros(len(anchors), dtype=bool)
        again[2:] = (anchors[2:] == anchors[:-2]) & (short[2:] == short[:-2])
        anchors, short = anchors[~again], short[~again]
        bucket = (anchors >> np.uint64(64 - self.bucket_bits)).astype(np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(first[1:], len(bucket))
        low = (anchors << np.uint64(self.bucket_bits) >> np.uint64(32)).astype(np.uint32)
        short = short.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(bucket[first]),
                pa.array([low[s:e].tobytes() for s, e in zip(first, ends)], pa.binary()),
                pa.array([short[s:e].tobytes() for s, e in zip(first, ends)], pa.binary()),
            ],
            names=["bucket", "anchors", "texts"],
        )

    def judge(self, packed: pd.DataFrame) -> pd.DataFrame:
        """One bucket's part of the bitmaps."""
        low = np.frombuffer(b"".join(packed["anchors"]), dtype=np.uint32)
        short = np.frombuffer(b"".join(packed["texts"]), dtype=np.uint32)
        both = np.sort(low.astype(np.uint64) << np.uint64(32) | short)
        low = both >> np.uint64(32)
        same = low[1:] == low[:-1]
        distinct = low[np.diff(both, prepend=both[:1] + np.uint64(1)) != 0]
        hot = np.flatnonzero(distinct[self.hot :] == distinct[: max(0, len(distinct) - self.hot)])
        own = self.bits - self.bucket_bits
        out = {"bucket": packed["bucket"].iloc[:1]}
        differing = low[1:][same & (both[1:] != both[:-1])]
        for name, found in (("repeated", low[1:][same]), ("differing", differing), ("crowded", distinct[hot])):
            bits = np.zeros(1 << own, dtype=np.uint8)
            bits[(found >> np.uint64(32 - own)).astype(np.int64)] = 1
            out[name] = [np.packbits(bits).tobytes()]
        return pd.DataFrame(out)


def _find_repeated(texts: DataFrame, length: int) -> Bitmaps:
    maps = Bitmaps(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, length)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_segments(d, o, length)[3:] for _, d, o in text_blocks(batch.column(0))]
            if found:
                yield maps.pack(*(np.concatenate(part) for part in zip(*found)))

    packed = texts.select("text").mapInArrow(pack, "bucket long, anchors binary, texts binary")
    parts = packed.groupBy("bucket").applyInPandas(lambda frame: maps.judge(frame), "bucket long, repeated binary, differing binary, crowded binary")
    size = 1 << (maps.bits - maps.bucket_bits - 3)
    maps.repeated, maps.differing, maps.crowded = np.zeros((3, (1 << maps.bits) // 8), dtype=np.uint8)
    for row in parts.toLocalIterator():  # 2**LARGEST_BITMAP bits each at most
        at = slice(row.bucket * size, (row.bucket + 1) * size)
        for name in ("repeated", "differing", "crowded"):
            getattr(maps, name)[at] = np.frombuffer(row[name], dtype=np.uint8)
    return maps


_FOUND = "segment long, doc long, start long, end long"


def _segments(texts: DataFrame, maps) -> DataFrame:
    """``doc, segment`` (hash) of the segments whose anchor repeats."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch.column(1)):
                row, _, _, anchor, text = find_segments(data, offsets, maps.value.length)
                kept = maps.value.holds(maps.value.repeated, anchor)
                columns = [batch.column(0).take(pa.array(row[kept] + rows.start)), pa.array(text[kept].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "segment"])

    return texts.select("doc", "text").mapInArrow(find, "doc long, segment long")


def _differing(texts: DataFrame, maps) -> DataFrame:
    """Segments whose anchor occurs in differing ones: ``doc, anchor, crowded,
    segment, bytes``. An anchor is crowded if it has over ``HOT_SEGMENTS`` of them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch.column(1)):
                row, start, end, anchor, text = find_segments(data, offsets, maps.value.length)
                kept = np.flatnonzero(maps.value.holds(maps.value.differing, anchor))
                raw = data.tobytes()
                pieces = [raw[s:e] for s, e in zip(start[kept].tolist(), end[kept].tolist())]
                columns = [batch.column(0).take(pa.array(row[kept] + rows.start))]
                columns.append(pa.array(anchor[kept].view(np.int64)))
                columns.append(pa.array(maps.value.holds(maps.value.crowded, anchor[kept])))
                columns += [pa.array(text[kept].view(np.int64)), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "anchor", "crowded", "segment", "bytes"])

    schema = "doc long, anchor long, crowded boolean, segment long, bytes binary"
    return texts.select("doc", "text").mapInArrow(find, schema)


def equal_prefix_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``text`` and, in its order, the class of each suffix.

    ``text`` holds bytes plus one, and 0 between strings. Suffixes that have
    ``length`` bytes left in their string are in one class if these are equal.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(7, text.dtype)]).astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(7):  # seven symbols of nine bits
        key = key << np.uint64(9) | padded[i : i + n]
    known = 7
    while True:
        order = np.argsort(key)
        ranks = np.empty(n, dtype=np.int64)
        ranks[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if known > length:
            break
        after = np.concatenate([ranks[known:] + 1, np.zeros(min(known, n), np.int64)])
        key = ranks * (n + 1) + after
        known *= 2
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    before = place[order - 1]  # where the suffix one byte longer stands
    symbol = text[order]
    boundary = np.zeros(n + 1, dtype=bool)  # common prefix with the suffix above is below length
    boundary[[0, n]] = True
    inside, interval = np.arange(n), np.zeros(n, dtype=np.int64)  # all suffixes share the empty prefix
    for _ in range(length):
        to = before[inside]
        if 8 * len(to) > n:  # sorted by writing each to its place
            owner = np.full(n, -1)
            owner[to] = interval
            to = np.flatnonzero(owner >= 0)
            source = owner[to]
        else:
            by_place = np.argsort(to)
            to, source = to[by_place], interval[by_place]
        ends = np.ones(len(to), dtype=bool)  # last suffix of an interval extended by one byte
        ends[:-1] = (to[1:] != to[:-1] + 1) | (source[1:] != source[:-1]) | (symbol[to[1:]] != symbol[to[:-1]])
        number = np.cumsum(ends) - ends
        new = ~boundary[to[ends] + 1]
        boundary[to[ends][new] + 1] = True
        go = new[number]
        inside, interval = to[go], number[go]
        if not len(inside):
            break
    return order, np.cumsum(boundary[:-1])


def _compare(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """Byte ranges of distinct segments that a segment of an earlier document has too:
    ``segment, doc, start, end``."""
    sizes = frame["bytes"].map(len).to_numpy()
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b"\0".join(frame["bytes"]) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    text[starts + sizes] = 0
    order, group = equal_prefix_classes(text, length)
    owner = np.repeat(np.arange(len(frame)), sizes + 1)[order]
    whole = order - starts[owner] <= sizes[owner] - length
    order, group, owner = order[whole], group[whole], owner[whole]
    doc = frame["doc"].to_numpy()[owner]
    least = np.minimum.reduceat(doc, np.flatnonzero(np.diff(group, prepend=-1)))
    later = doc > np.repeat(least, np.unique(group, return_counts=True)[1])
    owner, at = owner[later], order[later]
    by_place = np.argsort(at)
    owner, at = owner[by_place], at[by_place]
    first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    owner, begin = owner[first], starts[owner[first]]
    out = frame[["segment", "doc"]].iloc[owner]
    return out.assign(start=at[first] - begin, end=at[last] + length - begin)


def _repeated_in_differing(texts: DataFrame, maps, length: int) -> DataFrame:
    """What repeats within segments that differ but share their anchor: ``segment, doc,
    start, end``, for the first document that has the segment."""
    key = ["anchor", "crowded", "segment", "bytes"]
    distinct = cut_lineage(_differing(texts, maps).groupBy(*key).agg(F.min("doc").alias("doc")))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0  # whole anchors, until there is enough text for a suffix array
        for frame in frames:
            held.append(frame)
            size += int(frame["bytes"].map(len).sum())
            if size >= SUFFIX_BYTES:
                joined = pd.concat(held)
                open_ = joined["anchor"] == joined["anchor"].iloc[-1]
                if not open_.all():
                    yield _compare(joined[~open_], length)
                held = [joined[open_]]
                size = int(held[0]["bytes"].map(len).sum())
        if size:
            yield _compare(pd.concat(held), length)

    few = distinct.where("NOT crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    few = few.mapInPandas(compare, _FOUND)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column(2).to_pylist()
            data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
            sizes = np.array([len(p) for p in pieces], dtype=np.int64)
            piece, begin = np.repeat(np.arange(len(pieces)), sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = np.arange(len(data))
            whole = at + length <= begin + sizes[piece]
            piece, begin, at = piece[whole], begin[whole], at[whole]
            columns = [batch.column(i).take(pa.array(piece)) for i in (0, 1)]
            hashes = hash_runs(data, at, at + length).view(np.int64)
            columns += [pa.array(x) for x in (at - begin, at - begin + length, hashes)]
            yield pa.RecordBatch.from_arrays(columns, names=["segment", "doc", "start", "end", "string"])

    many = distinct.where("crowded").select("segment", "doc", "bytes")
    many = many.mapInArrow(strings, f"{_FOUND}, string long")
    first = many.groupBy("string").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    first = cut_lineage(first.where("first < last").select("string", "first"))
    many = many.join(first, "string").where("doc > first").select("segment", "doc", "start", "end")
    return few.unionByName(many)


def _keys(row: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """One integer for a segment in a row of a block."""
    return segment.view(np.uint64) + mix(row + 1)


def _listed(column: pa.Array, rows: slice) -> tuple[np.ndarray, pa.Array]:
    """The entries of a list column in ``rows``, and the row of each."""
    lists = column.slice(rows.start, rows.stop - rows.start)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def _cut(texts: DataFrame, maps) -> DataFrame:
    """Cut from ``doc_id, text, own, parts`` all segments whose anchor repeats, but for
    those in ``own``. Of these only ``parts`` go. Rows without an id stay whole."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch.column(1)):
                row, start, end, anchor, segment = find_segments(data, offsets, maps.value.length)
                ids = batch.column(0).slice(rows.start, rows.stop - rows.start)
                use = maps.value.holds(maps.value.repeated, anchor) & ids.is_valid().to_numpy(zero_copy_only=False)[row]
                start, end, key = start[use], end[use], _keys(row[use], segment[use])
                owner, own = _listed(batch.column(2), rows)
                gone = ~np.isin(key, _keys(owner, own.to_numpy(zero_copy_only=False).astype(np.int64)))
                depth = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(depth, start[gone], 1)
                np.add.at(depth, end[gone], -1)

                owner, parts = _listed(batch.column(3), rows)
                part, begin, stop = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in parts.flatten())
                order = np.argsort(key)
                wanted = _keys(owner, part)
                low, high = (np.searchsorted(key, wanted, side, sorter=order) for side in ("left", "right"))
                times = high - low  # a text may have the segment several times
                at = start[order[np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)]]
                np.add.at(depth, at + np.repeat(begin, times), 1)
                np.add.at(depth, at + np.repeat(stop, times), -1)

                removed = np.cumsum(depth[:-1], dtype=np.int32) > 0
                opens = removed.copy()
                opens[1:] &= ~removed[:-1]
                inner = offsets[:-1][np.diff(offsets) > 0]
                opens[inner] = removed[inner]
                count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
                left, n_removed = data[~removed].tobytes(), count(removed)
                ends = np.cumsum(np.diff(offsets) - n_removed).tolist()
                kept = [left[s:e] for s, e in zip([0, *ends], ends)]
                columns = [ids, pa.array(np.diff(offsets)), pa.array(n_removed), pa.array(count(opens))]
                columns += [pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return texts.mapInArrow(cut, schema)


def drop_repeated_strings(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller id. Strings are judged on the input, in UTF-8 bytes.

    One row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans`` (maximal
    removed runs), ``kept`` (remaining bytes) and ``kept_sha256``.

    Null texts count as empty; texts shorter than ``length`` stay whole. A row
    without an id comes before all others. Rows that repeat an id never remove
    anything from each other. Ids must be integers, ``length`` at least 32.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), "text")
    maps = docs.sparkSession.sparkContext.broadcast(_find_repeated(texts, length))  # three bitmaps
    # a document keeps the segments that no earlier one has, so only these are sent to it
    own = _segments(texts, maps).groupBy("segment").agg(F.min("doc").alias("doc")).where(F.col("doc") > -(1 << 63))
    own = own.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list("segment").alias("own"))
    parts = _repeated_in_differing(texts, maps, length).groupBy(F.col("doc").alias("doc_id"))
    parts = parts.agg(F.collect_list(F.struct("segment", "start", "end")).alias("parts"))
    found = texts.join(own, "doc_id", "left").join(parts, "doc_id", "left")
    return _cut(found.select("doc_id", "text", "own", "parts"), maps)


def drop_repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated strings of 50 bytes from the whole ``documents`` table."""
    return drop_repeated_strings(read_table(spark, tables_dir, "documents")).drop("kept")
