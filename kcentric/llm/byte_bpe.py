"""Byte-level BPE encoding and decoding with padded NumPy matrices.

A text is split by a pattern; each distinct piece is encoded once per task and
remembered. New pieces are grouped by length into padded matrices of token
ids. In every round each row merges its leftmost pair of minimum rank; pairs
are looked up in a hash table held in arrays, merged rows are closed up, and
rows without a pair left are taken out. Pieces longer than the widest matrix
are merged with a heap in the same order, so run time stays near linear for
text without spaces.

The vocabulary is a rank file: one base64 token and its rank per line. The
result equals that of other encoders of such files, without special tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.sources.tables import read_table

# Splits text into contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"
NO_RANK = np.int32(2**31 - 1)
WIDEST = 128  # bytes of a piece that still goes to a matrix
REMEMBERED = 500_000  # pieces a task remembers before it starts afresh
BATCH_CHARS = 1 << 22  # text split at once


class PairRanks:
    """Hash table in arrays from a pair of token ids to the id of the merged token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, dtype=np.int32)
        keys = np.fromiter(pairs.keys(), dtype=np.int64, count=len(pairs))
        merged = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        slots = self._slots(keys)
        while len(keys):  # each free slot takes one key a pass, the others move on
            first = np.unique(slots, return_index=True)[1]
            first = first[self.keys[slots[first]] == -1]
            self.keys[slots[first]], self.ranks[slots[first]] = keys[first], merged[first]
            rest = np.ones(len(keys), dtype=bool)
            rest[first] = False
            keys, merged = keys[rest], merged[rest]
            slots = (slots[rest] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, which are also ranks; ``NO_RANK`` where a pair does not merge."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        found = np.full(len(keys), NO_RANK, dtype=np.int32)
        open_ = np.flatnonzero(keys != -2)
        while len(open_):
            at = slots[open_]
            seen = self.keys[at]
            hit = seen == keys[open_]
            found[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (seen != -1)]
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
        return found


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.pattern = regex.compile(pattern)
        self.ranks = ranks
        self.pairs = PairRanks(ranks)
        tokens = dict(zip(ranks.values(), ranks))
        by_id = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(by_id), dtype=np.uint8)
        self.token_sizes = np.array([len(t) for t in by_id], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}

    def _merge_matrix(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces of similar length, one matrix row each."""
        width = max(map(len, pieces))
        ids = np.full((len(pieces), width + 1), -1, dtype=np.int32)  # last column stays padding
        for row, piece in enumerate(pieces):
            ids[row, : len(piece)] = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.pairs.look_up(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width)
        rows, done = np.arange(len(pieces)), [b""] * len(pieces)
        columns = np.arange(width)
        while len(rows):
            best = ranks.argmin(axis=1)  # leftmost minimum
            lowest = ranks[np.arange(len(rows)), best]
            over = lowest == NO_RANK
            if over.any():
                ended = ids[over]
                joined = ended[ended >= 0].astype("<u4").tobytes()
                ends = 4 * np.cumsum((ended >= 0).sum(axis=1))
                start = 0
                for row, end in zip(rows[over].tolist(), ends.tolist()):
                    done[row] = joined[start:end]
                    start = end
            go = ~over
            ids, ranks, rows, best, lowest = ids[go], ranks[go], rows[go], best[go], lowest[go]
            if not len(rows):
                break
            each = np.arange(len(rows))
            ids[each, best] = lowest
            source = columns + (columns > best[:, None])  # close the gap right of the merge
            ids[:, :-1] = np.take_along_axis(ids, source, axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(source, width - 1), axis=1)
            ranks[:, -1] = NO_RANK
            ranks[each, best] = self.pairs.look_up(ids[each, best], ids[each, best + 1])
            before = np.flatnonzero(best > 0)
            at = best[before] - 1
            ranks[before, at] = self.pairs.look_up(ids[before, at], ids[before, at + 1])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one long piece, taking pairs from a heap by rank, then position."""
        ids = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        spans = [bytes([b]) for b in piece]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(ids) and (rank := self.ranks.get(spans[i] + spans[j])) is not None:
                heapq.heappush(heap, (rank, i, len(spans[i]), len(spans[j])))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if len(spans[i]) != left or j >= len(ids) or len(spans[j]) != right:
                continue  # one of the two has merged with another since
            ids[i], spans[i] = rank, spans[i] + spans[j]
            spans[j], ids[j], after[i] = b"", -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array([i for i in ids if i >= 0], dtype="<u4").tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces not seen yet, in matrices whose widths are powers of two."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if len(raw) > WIDEST:
                self.known[piece] = self._merge_long(raw)
            else:
                by_width.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for group in by_width.values():
            for start in range(0, len(group), 1 << 14):
                part = group[start : start + (1 << 14)]
                for (piece, _), ids in zip(part, self._merge_matrix([raw for _, raw in part])):
                    self.known[piece] = ids

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text. New pieces of all texts are learned together."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.pattern.findall(text) for text in texts]
        new = {piece for pieces in split for piece in pieces if piece not in self.known}
        self._learn(new)
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, pieces)), dtype="<u4") for pieces in split]

    def encode(self, text: str) -> np.ndarray:
        """The token ids of one text; a very long one is split in bounded parts."""
        if len(text) <= BATCH_CHARS:
            return self.encode_all([text])[0]
        found = (m.group() for m in self.pattern.finditer(text))
        ids = []
        while pieces := list(islice(found, 1 << 18)):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn({piece for piece in pieces if piece not in self.known})
            ids.append(b"".join(map(self.known.__getitem__, pieces)))
        return np.frombuffer(b"".join(ids), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes behind token ids."""
        sizes = self.token_sizes[ids]
        ends = np.cumsum(sizes)
        begin = self.token_starts[ids] - (ends - sizes)
        return self.token_bytes[np.repeat(begin, sizes) + np.arange(sizes.sum())].tobytes()


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> ByteBpe:
    lines = (line.split() for line in rank_file.splitlines() if line)
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in lines})


def read_rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(
    docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, decode it again, and return both with their digests.

    ``rank_file`` is the content of a rank file (under a megabyte or so); it
    travels with the tasks. Columns: ``doc_id``, ``ids`` (array of token ids),
    ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers), ``decoded`` (the text decoded from the ids) and
    ``decoded_sha256``. Null and empty texts have no tokens. Repeated rows each
    give a row; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)  # the file's size bounds it

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in _text_parts(batch):
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = encoder.encode_all(texts) if len(texts) > 1 else [encoder.encode(texts[0])]
                decoded = [encoder.decode(i) for i in ids]
                ends = np.cumsum([0, *map(len, ids)])
                joined = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(joined)),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids]),
                        pa.array([d.decode() for d in decoded], pa.string()),
                        pa.array([hashlib.sha256(d).hexdigest() for d in decoded]),
                    ],
                    names=["doc_id", "ids", "n_tokens", "ids_sha256", "decoded", "decoded_sha256"],
                )

    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col)).mapInArrow(
        encode,
        f"doc_id {id_type}, ids array<int>, n_tokens long, ids_sha256 string, "
        "decoded string, decoded_sha256 string",
    )


def _text_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of ``batch`` in slices of a bounded amount of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start, done = 0, 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, done + BATCH_CHARS, side="right")))
        yield batch.slice(start, end - start)
        start, done = end, int(ends[end - 1])


def encode_documents_job(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode the whole ``documents`` table; returns sizes and digests.

    The folder with the rank file defaults to the one named by ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    encoded = encode_documents(docs, read_rank_file(os.path.join(folder, RANK_FILE)))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
