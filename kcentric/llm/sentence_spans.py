"""Substring deduplication over sliding spans of sentences.

A span starts at every sentence and takes in the next ones until it holds at
least two sentences and a least number of words; another ends at every sentence
and takes in the ones before in the same way. Spans are hashed, equal ones
meet in one global exchange, and every sentence covered by a repeated span goes,
unless the span is the first of its kind (by document id, then position). Where one
task holds a span several times, only its first place there can be the first of all.

Sentences end at a full stop, question or exclamation mark or at a line break.
Where a window of words has no such end, it is cut before its word of least
hash. These cuts depend only on the words around them, so a repeated passage is
cut at the same places wherever it starts. Words are compared in lower case
(A-Z) and without regard to white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kcentric.llm.frames import free_name
from kcentric.llm.hashing import (
    ASCII_LOWER,
    WORD_BREAKS,
    hash_runs,
    runs_within_rows,
    text_blocks,
)
from kcentric.sources.tables import read_table

SPAN_SENTENCES = 2  # at least
SPAN_WORDS = 20  # at least
WINDOW_WORDS = 8  # every so many words hold a cut; up to 11, passages of over 50 words share a span
ROWS_AT_ONCE = 100_000  # spans handed over together
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def find_sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of a block of texts.

    Returns the hashes of all words, the index of the first word of each
    sentence (one more than sentences), and the byte at which each word starts
    (one more than words).
    """
    starts, ends = runs_within_rows((~WORD_BREAKS[data]).view(np.uint8), offsets)
    words = hash_runs(ASCII_LOWER[data], starts, ends)
    if not len(words):
        return words, np.zeros(1, np.int64), offsets[-1:]
    lines = np.cumsum(data == 0x0A)
    begins = np.ones(len(words) + 1, dtype=bool)
    begins[1:-1] = _STOPS[data[ends[:-1] - 1]] | (lines[starts[1:]] > lines[ends[:-1] - 1])
    begins[np.searchsorted(starts, offsets)] = True
    if len(words) >= WINDOW_WORDS:
        ends_before = np.cumsum(begins[:-1])
        unbroken = np.flatnonzero(ends_before[WINDOW_WORDS - 1 :] == ends_before[: len(words) - WINDOW_WORDS + 1])
        windows = np.lib.stride_tricks.sliding_window_view(words, WINDOW_WORDS)
        begins[unbroken + windows[unbroken].argmin(axis=1)] = True
    return words, np.flatnonzero(begins), np.append(starts, offsets[-1])


def _slide(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All spans of a block of texts: row, hash, and first and last byte in the row's text."""
    words, first, at = find_sentences(data, offsets)
    begin = np.arange(len(first) - 1)
    end = np.maximum(begin + SPAN_SENTENCES, np.searchsorted(first, first[:-1] + SPAN_WORDS))
    owner = np.searchsorted(offsets, at[first[:-1]], side="right") - 1
    opens, closes = np.searchsorted(owner, owner), np.searchsorted(owner, owner, side="right")
    short = (begin == opens) & (end > closes) & (closes - opens >= SPAN_SENTENCES)
    end[short] = closes[short]  # a short document is one span
    fits = end <= closes
    back = np.searchsorted(first, first[1:] - SPAN_WORDS, side="right") - 1
    back = np.minimum(begin + 1 - SPAN_SENTENCES, back)
    holds = back >= opens
    both = [np.append(begin[fits], back[holds]), np.append(end[fits], begin[holds] + 1)]
    begin, end = np.unique(both, axis=1)
    owner = owner[begin]
    span = hash_runs(words, first[begin], first[end]).view(np.int64)
    stop = np.minimum(at[first[end]], offsets[owner + 1])
    return owner, span, at[first[begin]] - offsets[owner], stop - offsets[owner]


def _repeats(batch: pa.RecordBatch, row: np.ndarray, span: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether an earlier place in the same batch holds the same span."""
    keys = [("doc_id", "ascending"), ("text_key", "ascending")]
    rank = np.empty(batch.num_rows, np.int64)
    rank[pc.sort_indices(batch, sort_keys=keys, null_placement="at_start")] = np.arange(batch.num_rows)
    order = np.lexsort((place, rank[row], span))
    opens = np.append(True, span[order][1:] != span[order][:-1])[: len(order)]
    first = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    doc = pc.fill_null(batch["doc_id"].dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
    text = batch["text_key"].to_numpy()
    here, there = row[order], row[first]  # rows that repeat both id and text are one document
    later = np.empty(len(order), bool)
    later[order] = (place[order] != place[first]) | (doc[here] != doc[there]) | (text[here] != text[there])
    return later


def _spans(texts: DataFrame) -> DataFrame:
    """``doc_id, text_key, span, place, later`` of every span: its hash, its byte range
    (the first byte times 2**32 plus the end), and whether it is known to repeat an
    earlier one."""
    names = ["doc_id", "text_key", "span", "place", "later"]

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(rows.start, *_slide(data, offsets)) for rows, data, offsets in text_blocks(batch.column(2))]
            if not found:
                continue
            row = np.concatenate([start + owner for start, owner, *_ in found])
            span = np.concatenate([span for _, _, span, *_ in found])
            place = np.concatenate([(begin << 32) + end for *_, begin, end in found])
            later = _repeats(batch, row, span, place)
            for some in np.array_split(np.arange(len(row)), 1 + len(row) // ROWS_AT_ONCE):
                taken = pa.array(row[some])
                columns = [batch.column(0).take(taken), batch.column(1).take(taken)]
                columns += [pa.array(span[some]), pa.array(place[some]), pa.array(later[some])]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(slide, f"doc_id {id_type}, text_key long, span long, place long, later boolean")


def _cut(texts: DataFrame) -> DataFrame:
    """Cut the byte ranges ``cuts``, packed as places, out of ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, removed = [], []
            for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if not cuts:
                    left.append(text)
                    removed.append(0)
                    continue
                raw, kept, done = text.encode(), [], 0
                for start, end in sorted((cut >> 32, cut & 0xFFFFFFFF) for cut in cuts):
                    kept.append(raw[done : max(done, start)])
                    done = max(done, end)
                kept = b"".join([*kept, raw[done:]])
                left.append(kept.decode())
                removed.append(len(raw) - len(kept))
            columns = [batch.column(0), pa.array(left, pa.string()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "removed_bytes"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {id_type}, text string, removed_bytes long")


def drop_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text without the sentences that repeat an earlier span.

    Columns: ``doc_id, text, removed_bytes``. A document may repeat itself: then
    the later span goes. A sentence goes with the white space up to the next
    one. A document of several sentences but fewer words than a span is one span. Rows that repeat both id and text count as one document and come out
    alike. Rows without an id come before all others. Null texts stay null,
    and texts of one sentence stay as they are. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # Spans known to repeat need not meet the others, so a common one is no large group.
    apart = F.when(F.col("later"), F.xxhash64("doc_id", "text_key", "place")).otherwise(0)
    alike = Window.partitionBy("span", "apart").orderBy("doc_id", "text_key", "place")
    spans = _spans(texts).withColumn("apart", apart).withColumn("rank", F.rank().over(alike))
    cuts = spans.where("later OR rank > 1").groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("cuts"))
    own, key = free_name(texts, "cut_id"), free_name(texts, "cut_key")
    cuts = cuts.withColumnsRenamed({"doc_id": own, "text_key": key})
    same = F.col("doc_id").eqNullSafe(F.col(own)) & (F.col("text_key") == F.col(key))
    return _cut(texts.join(cuts, same, "left").select("doc_id", "text", "cuts"))


def drop_repeated_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from the whole ``documents`` table."""
    return drop_repeated_spans(read_table(spark, tables_dir, "documents"))
