"""Binary token files: documents as runs of ids packed to a fixed number of bits.

An id takes the fewest bits that can tell the vocabulary's entries apart. Ids
are packed in blocks, every block starts at a whole byte, and the file keeps
the place of each. So any run of ids is found without reading what lies before
it, and is unpacked with a few NumPy calls.

A file holds, in this order:

* ``MAGIC``;
* the blocks, each of ``BLOCK_IDS`` ids (the last of fewer), lowest bit first;
* the first byte of every block, as little-endian unsigned 64-bit integers;
* an Arrow IPC stream with a row per document: ``doc_id``, and ``end``, the
  number of the file's ids up to the document's last one;
* ``TAIL``: bits per id, number of ids, first byte of the block places, first
  byte of the documents; and ``MAGIC`` again.

Each task writes its own file, under a name of its own, and a table lists the
files of the tasks that finished. Files that lost tasks leave behind are never
listed, so never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kcentric.session import new_work_dir
from kcentric.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1  # ends every document
MAGIC = b"TOKBITS1"
TAIL = struct.Struct("<4Q8s")
BLOCK_IDS = 4096  # a multiple of 8, so that full blocks fill whole bytes
IDS_AT_ONCE = 1 << 20  # ids that are packed, or read, together
BETWEEN = "0"  # a word of one token
REMEMBERED = 400_000  # words a task remembers before it starts afresh with those still in use
LONGEST_REMEMBERED = 64  # letters
TEXT_AT_ONCE = 1 << 20  # bytes of text that are encoded together


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, one after the other."""
    wide = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(wide, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``packed``."""
    flat = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flat.reshape(count, bits)
    return np.packbits(wide, bitorder="little").view("<u4")


class TokenFileWriter:
    """Writes one file, document by document; holds ``IDS_AT_ONCE`` ids or so."""

    def __init__(self, out: pa.NativeFile, bits: int) -> None:
        self.out, self.bits = out, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.documents: list[pa.Array] = []
        self.ends: list[np.ndarray] = []
        self.places: list[int] = []
        self.at = out.write(MAGIC)

    def add(self, doc_ids: pa.Array, token_ids: Iterable[np.ndarray]) -> None:
        """Add documents by their ids and the ids of their tokens."""
        self.documents.append(doc_ids)
        ends = []
        for ids in token_ids:
            self.waiting.append(ids)
            self.n_ids += len(ids)
            self.n_waiting += len(ids)
            ends.append(self.n_ids)
            if self.n_waiting >= IDS_AT_ONCE:
                self._write_blocks(self.n_waiting // BLOCK_IDS * BLOCK_IDS)
        self.ends.append(np.array(ends, np.int64))

    def _write_blocks(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for start in range(0, count, BLOCK_IDS):
            self.places.append(self.at)
            self.at += self.out.write(pack(ids[start : min(start + BLOCK_IDS, count)], self.bits))
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def finish(self) -> None:
        self._write_blocks(self.n_waiting)
        documents_at = self.at + self.out.write(np.array(self.places, "<u8").tobytes())
        columns = [pa.chunked_array(self.documents), pa.chunked_array([pa.array(e) for e in self.ends])]
        table = pa.table(columns, names=["doc_id", "end"])
        with pa.ipc.new_stream(self.out, table.schema) as stream:
            stream.write_table(table)
        self.out.write(TAIL.pack(self.bits, self.n_ids, self.at, documents_at, MAGIC))


class TokenFile:
    """Random access to the documents and ids of one file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        tail_at = source.size() - TAIL.size
        self.bits, self.n_ids, places_at, documents_at, magic = TAIL.unpack(self._bytes(tail_at, source.size()))
        if magic != MAGIC:
            raise ValueError("not a complete token file")
        self.places = np.frombuffer(self._bytes(places_at, documents_at), "<u8").astype(np.int64)
        self.places = np.append(self.places, places_at)
        table = pa.ipc.open_stream(self._bytes(documents_at, tail_at)).read_all()
        self.doc_ids, self.ends = table["doc_id"], table["end"].to_numpy()

    def _bytes(self, start: int, stop: int) -> bytes:
        return self.source.read_at(int(stop - start), int(start))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (left out) of the file; reads only their blocks."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS + 1
        before = first * BLOCK_IDS
        packed = self._bytes(self.places[first], self.places[last])
        return unpack(packed, self.bits, min(last * BLOCK_IDS, self.n_ids) - before)[start - before : stop - before]

    def document(self, row: int) -> np.ndarray:
        """Ids of the document in place ``row`` of the file."""
        return self.ids(int(self.ends[row - 1]) if row else 0, int(self.ends[row]))

    def slices(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """All documents in turn, some at once: place of the first, the ends of
        each in the ids that follow (from 0), and these ids."""
        row, start = 0, 0
        while row < len(self.ends):
            stop_row = max(row + 1, int(np.searchsorted(self.ends, start + IDS_AT_ONCE, side="right")))
            stop = int(self.ends[stop_row - 1])
            yield row, np.append(0, self.ends[row:stop_row] - start), self.ids(start, stop)
            row, start = stop_row, stop


def _words(text: str) -> list[str]:
    """The words between white space; ``str.split`` would also split at \\x1c to \\x1f."""
    return re.findall(r"[^ \t-\r]+", text) if re.search("[\x1c-\x1f]", text) else text.split()


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space,
    asking it only for words that it has not just seen."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        (self.between,) = self.tokenizer.encode(BETWEEN).ids
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``."""
        for word in words:
            if word in self.older:
                self.known[word] = self.older[word]
        new = words.difference(self.known)
        apart = [word for word in new if BETWEEN in word]
        for word, found in zip(apart, self.tokenizer.encode_batch_fast(apart, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        # Other words go many at once, which takes half the time, and are told apart
        # by the id of a word that none of them holds.
        for some in batched((word for word in new if BETWEEN not in word), 1000):
            (found,) = self.tokenizer.encode_batch_fast([f" {BETWEEN} ".join(some)], add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            ends = np.append(np.flatnonzero(ids == self.between), len(ids))
            flat = ids.tobytes()
            for word, start, end in zip(some, np.append(0, ends[:-1] + 1).tolist(), ends.tolist()):
                self.known[word] = flat[4 * start : 4 * end]

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """Ids of each text, ended by ``end_id``."""
        texts = [_words(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = set().union(*texts).difference(self.known)
        self._learn(new)
        end = array("I", [end_id]).tobytes()
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)) + end, np.uint32) for words in texts]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return ids

    def encode_parts(self, texts: pa.Array, end_id: int) -> Iterator[list[np.ndarray]]:
        """Ids of all texts in turn, of about ``TEXT_AT_ONCE`` bytes at once."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        parts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_AT_ONCE)) + 1
        for start, stop in pairwise([0, *parts.tolist(), len(texts)]):
            yield self.encode(texts.slice(start, stop - start).to_pylist(), end_id)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))  # Hadoop's names for S3


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    folder: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text and write the ids, in ascending order of the documents'
    ids, as token files in the new folder ``folder``; returns the table of files.

    ``tokenizer_json`` is the content of a tokenizer file (a few megabytes), whose
    tokens must not hold white space. ``folder`` must be a path or address that
    every executor can write to. Each text is followed by ``end_id``, also null and
    empty ones, which have no other ids. Documents without an id come first; rows
    that share an id are ordered by their texts' hashes, and each counts. Other
    columns are not read. Without documents, the table of files is empty.
    """
    store, path = _store(folder)
    if store.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # the file's size bounds it

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, n_docs = _encoder(shared.value), None, 0
        name = f"{uuid.uuid4().hex}.tokens"
        store, path = _store(f"{folder}/{name}")
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store.create_dir(os.path.dirname(path))
                writer = TokenFileWriter(store.open_output_stream(path), encoder.bits)
            writer.add(batch.column(0), chain.from_iterable(encoder.encode_parts(batch.column(1), end_id)))
            n_docs += batch.num_rows
        if writer is not None:
            writer.finish()
            writer.out.close()
            row = {"place": TaskContext.get().partitionId(), "name": name, "n_docs": n_docs, "n_ids": writer.n_ids}
            yield pa.RecordBatch.from_pylist([row])

    # The hash spreads an id that many rows share.
    order = [F.col("doc_id"), F.xxhash64("text"), F.col("text")]
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = docs.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    files = ordered.mapInArrow(write, "place long, name string, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def _read_files(spark: SparkSession, folder: str, from_slice, schema: str) -> DataFrame:
    """``from_slice(doc_ids, starts, bounds, ids)`` of all documents, one file a task."""
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = files.select("name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"),
                         (F.row_number().over(Window.orderBy("place")) - 1).alias("number"))
    files = files.repartitionById(max(1, files.count()), F.col("number"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                store, path = _store(f"{folder}/{name}")
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    for row, bounds, ids in file.slices():
                        doc_ids = file.doc_ids.slice(row, len(bounds) - 1).combine_chunks()
                        yield from_slice(doc_ids, start + bounds[:-1], bounds, ids)
                        start += int(bounds[-1])

    return files.mapInArrow(read, schema)


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """``doc_id, start, ids`` of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it; ``id_type`` is the type of
    the documents' ids.
    """

    def rows(doc_ids, starts, bounds, ids):
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
        return pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), lists], names=["doc_id", "start", "ids"])

    return _read_files(spark, folder, rows, f"doc_id {id_type}, start long, ids array<int>")


def digest_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files of
    ``folder``, to compare copies of a corpus; the checksum is of the unpacked ids
    as little-endian unsigned 32-bit integers."""

    def rows(doc_ids, starts, bounds, ids):
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
        columns = [doc_ids, pa.array(starts), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return _read_files(spark, folder, rows, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def write_token_files_job(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the whole ``documents`` table as token files, and digest what they hold.

    The folder with the tokenizer file defaults to the one named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_json, folder)
    return digest_token_files(spark, folder)
