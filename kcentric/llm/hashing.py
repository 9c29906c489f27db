"""Vectorised hashing of words and byte strings straight from Arrow buffers.

A text column arrives as one byte buffer with row offsets. The functions here
find the tokens of many rows at once and hash them with a polynomial over
64-bit integers, so no Python string is made per word. Hashes depend only on
the bytes of a token: every task on every machine computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # text handled at once; one longer text is a block of its own
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int, inverse: bool = False) -> np.ndarray:
    """Powers 0..size-1 of the hash base (or of its inverse) modulo 2**64."""
    key = "inverse" if inverse else "forward"
    table = _powers.get(key)
    if table is None or len(table) < size:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size <= BLOCK_BYTES + 1:
            _powers[key] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the SplitMix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_blocks(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of rows of about ``BLOCK_BYTES``.

    Yields the slice of rows, their UTF-8 bytes joined, and the offset of each
    row in those bytes (one more than rows). A null counts as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    if column.offset:
        column = pa.concat_arrays([column])
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        own = offsets[start : end + 1]
        yield slice(start, end), data[own[0] : own[-1]], own - own[0]
        start = end


def runs_within_rows(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of equal nonzero ``kind`` that stay in one row."""
    if len(kind) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.empty(len(kind) + 1, dtype=bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    edges = np.flatnonzero(change)
    real = kind[edges[:-1]] != 0
    return edges[:-1][real], edges[1:][real]


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every run ``values[start:end]`` of bytes or 64-bit integers;
    equal runs give equal hashes."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power_table(len(values)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power_table(len(values) + 1, inverse=True)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


WORD_BREAKS = np.zeros(256, dtype=bool)  # space, tab, line feed, VT, form feed, carriage return
WORD_BREAKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words, A-Z in lower case, and where
    the words of each row begin in them (one more than rows)."""
    starts, ends = runs_within_rows((~WORD_BREAKS[data]).view(np.uint8), offsets)
    return hash_runs(ASCII_LOWER[data], starts, ends), np.searchsorted(starts, offsets)
