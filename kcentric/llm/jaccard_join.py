"""Exact Jaccard similarity join of documents on word shingles, by PartEnum signatures.

Sets that are similar enough differ in a bounded number of shingles, k. The
shingle domain is cut into more than k partitions, in groups of two; from each
group the subsets of one partition are enumerated, and the hash of what a set
holds in such a subset is a signature. Two sets that differ in at most k
shingles agree in every partition that no difference falls in, so they share a
signature. k depends on the sizes, hence partitions are laid out for bands of
sizes, and a set close above a band also joins that band. (Arasu, Ganti and
Kaushik, 2006.)

With SPARE partitions more than needed, that many more must agree, and every
set can leave out as many signatures: the least telling ones, over few shingles
or over those found all through the corpus. Sets are then not brought together
by partitions that are near empty or hold only a passage everyone quotes.

Sets sharing signatures form families. Families are compared exactly, in
blocks of bounded size, so a large group of near copies is spread over tasks.
Only links that hold come out, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kcentric.llm.components import connected_components
from kcentric.llm.hashing import hash_runs, mix, text_blocks, word_hashes
from kcentric.session import cut_lineage
from kcentric.sources.tables import read_table

SPARE = 0.3  # partitions beyond the least number, as a share of it
RARITY_BUCKETS = 1 << 18  # shingles are counted by hash, so the counts have a fixed size
BAND = 1.6  # largest over smallest set size of a band
BLOCK_DOCS = 1024  # documents of one family that are compared with as many others in a task
BLOCK_SHINGLES = 1 << 21


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashed shingles of each text.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    """
    for _, data, offsets in text_blocks(column):
        words, first = word_hashes(data, offsets)
        starts = np.arange(max(0, len(words) - width + 1))
        shingles = hash_runs(words, starts, starts + width)
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            if end - start >= width:
                yield np.unique(shingles[start : end - width + 1])
            elif end > start:
                yield hash_runs(words, np.array([start]), np.array([end]))
            else:
                yield np.zeros(0, np.uint64)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(RARITY_BUCKETS)).astype(np.int64)


class SizeBands:
    """Partitions of the shingle domain for each band of set sizes at one threshold.

    ``weights`` says how telling the shingles of each hash bucket are.
    """

    def __init__(self, percent: int, weights: np.ndarray) -> None:
        self.percent = percent
        self.weights = weights
        self.tops = [max(1, percent // (100 - percent))]  # smaller sets match only when equal

    def _top(self, band: int) -> int:
        """Largest size of a band."""
        while len(self.tops) <= band:
            self.tops.append(max(self.tops[-1] + 1, int(self.tops[-1] * BAND)))
        return self.tops[band]

    def _differences(self, band: int) -> int:
        """Most shingles in which similar sets can differ if the smaller is in the band."""
        smaller = self._top(band)
        larger = smaller * 100 // self.percent
        return (100 - self.percent) * (smaller + larger) // (100 + self.percent)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        if size * 100 // self.percent == size and (size - 1) * 100 // self.percent < size:
            return np.zeros(0, np.int64)  # too small for any other set to be similar
        band = 0
        while self._top(band) < size:
            band += 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
        telling = np.concatenate([[0], np.cumsum(self.weights[_bucket(shingles)], dtype=np.int64)])
        found = []
        for b in (band, band - 1):
            if b < 0 or (b < band and self.percent * size > 100 * self._top(b)):
                continue
            most = self._differences(b)
            spare = 1 + int(SPARE * most)
            parts = most + 1 + spare
            edges = (np.arange(1, parts) * ((1 << 64) / parts)).astype(np.uint64)
            edges = np.concatenate([[0], np.searchsorted(shingles, edges), [size]])
            held = telling[edges[1:]] - telling[edges[:-1]]
            number = np.arange(parts, dtype=np.uint64) + np.uint64(b << 32)
            content = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(number))
            found.append(content[np.argsort(held, kind="stable")[spare:]])
        return np.concatenate(found).view(np.int64)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b``: the size and a 128-bit digest of each set."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), width))
            sums = [(len(s), mix(s).sum(), mix(s ^ np.uint64(0x5555)).sum()) for s in sets]
            size, a, b = np.array(sums, dtype=np.uint64).reshape(-1, 3).T.copy().view(np.int64)
            columns = [batch.column(0), pa.array(size), pa.array(a), pa.array(b)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.mapInArrow(digest, "doc_id long, n_shingles long, set_a long, set_b long")


def shingle_weights(docs: DataFrame, width: int) -> np.ndarray:
    """How telling the shingles of each hash bucket are, from 1000 down to 1 for
    those in the most documents. Counts every document; the result has a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(1), width):
                np.add.at(total, _bucket(shingles), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.ones(RARITY_BUCKETS, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return np.clip(1000 * total.mean() / total, 1, 1000).astype(np.int16)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, signature`` rows."""
    weights = shingle_weights(docs, width)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SizeBands(percent, weights)
        for batch in batches:
            found = [bands.signatures(s) for s in shingle_sets(batch.column(1), width)]
            if found:
                ids = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
                columns = [pa.array(ids, pa.int64()), pa.array(np.concatenate(found))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "signature"])

    return docs.mapInArrow(sign, "doc_id long, signature long")


def _families(signatures: DataFrame) -> DataFrame:
    """``doc_id, family``: documents connected by shared signatures.

    Signatures take more room than anything else here, so they are exchanged once.
    """
    first = F.min("doc_id").over(Window.partitionBy("signature"))
    found = connected_components(signatures.select(first.alias("a"), F.col("doc_id").alias("b")))
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def _compare(frame: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    """Links between the documents of two blocks (or inside one), as
    ``doc_id, root, n_links``; a root stands for all documents linked here."""
    frame = frame.sort_values("doc_id", kind="stable").drop_duplicates("doc_id")
    sets = list(shingle_sets(pa.array(frame["text"], pa.large_string()), width))
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[uses[column[order]] > 1]
    column, owner = column[order], owner[order]
    _, column = np.unique(column, return_inverse=True)
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[owner[part], column[part] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    union = sizes[:, None] + sizes - common
    linked = 100 * common >= percent * union
    side = frame["block"].to_numpy()
    if frame["i"].iloc[0] != frame["j"].iloc[0]:
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    root = np.arange(len(sets))
    while True:  # documents are in order of id, so the least index is the least id
        least = np.where(linked, root, len(sets)).min(axis=1)
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    ids = frame["doc_id"].to_numpy()
    out = pd.DataFrame({"doc_id": ids, "root": ids[root], "n_links": linked @ frame["copies"].to_numpy()})
    return out[linked.any(axis=1)]


def jaccard_links(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id reachable by links) and ``n_links`` (documents linked directly).

    Words are separated by ASCII white space, with A-Z in lower case. A null,
    empty or blank text has no shingles and is linked with nothing, as is a row
    without an id. Rows that repeat an id and text are linked with each other.
    Ids must be integers. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = docs.where("doc_id IS NOT NULL")
    key = ["set_a", "set_b", "n_shingles"]
    sets = cut_lineage(_sets(docs, width))
    copies = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*key)
    copies = cut_lineage(copies.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))

    families = _families(_signatures(named, width, percent))
    members = families.join(copies.withColumnRenamed("first", "doc_id"), "doc_id")
    sizes = members.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCS), F.ceil(F.col("weight") / BLOCK_SHINGLES))
    sizes = cut_lineage(sizes.where("n > 1").select("family", blocks.alias("blocks")))
    members = cut_lineage(
        members.join(sizes, "family").select(
            "family",
            F.col("doc_id").alias("first"),
            "copies",
            "blocks",
            F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"),
        )
    )
    texts = named.join(members, F.col("doc_id") == F.col("first"))
    meets = F.transform(  # every pair of blocks, once, that holds this block
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")),
    )
    texts = texts.select("family", "doc_id", "copies", "block", "text", F.explode(meets).alias("meets"))
    texts = texts.select("family", "doc_id", "copies", "block", "text", "meets.i", "meets.j")
    compare = lambda frame: _compare(frame, width, percent)
    links = texts.groupBy("family", "i", "j").applyInPandas(compare, "doc_id long, root long, n_links long")
    links = cut_lineage(links)

    reached = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("doc_id").agg(F.sum("n_links").alias("to_others"))
    found = (
        copies.withColumnRenamed("first", "doc_id")
        .join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(counted, "doc_id", "left")
        .where("copies > 1 OR to_others > 0")
        .select(
            *key,
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))).alias("links"),
        )
    )
    own = F.col("doc_id").isNotNull()
    return sets.join(cut_lineage(found), key, "left").select(
        "doc_id",
        "n_shingles",
        F.when(own, F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(own, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def jaccard_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link near copies over the whole ``documents`` table: 3-word shingles, similarity 0.9."""
    return jaccard_links(read_table(spark, tables_dir, "documents"), width=3, percent=90)
