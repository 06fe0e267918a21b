"""Vectorised reading of text columns inside tasks: UTF-8 bytes and word hashes.

Both walk an Arrow string column in chunks of whole documents, so memory follows the chunk
(or the one longest document), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Space and the control characters 9 to 13 part words.
BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])
#: Everything but ASCII letters and the bytes of non-ASCII characters parts terms.
NON_LETTERS = ~np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def byte_chunks(
    column: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets of the rows in them); NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, width)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base modulo 2^64, and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers; sizes are rounded up so that chunks share one table."""
    return _powers(1 << max(CHUNK_BYTES.bit_length(), (size - 1).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: the hash of data[i:j] is (sums[j] - sums[i]) * inverse power i."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, parts: np.ndarray = BLANKS
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every lower-cased (A-Z) word, and the row that each belongs to."""
    inside = ~parts[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    sums = prefix_hashes(LOWER[data])
    hashes = mix((sums[stops] - sums[starts]) * powers(len(data) + 1)[1][starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1
