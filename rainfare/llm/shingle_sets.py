"""Word-shingle sets of whole texts, as 64-bit hashes, and their minimum-hash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rainfare.llm.text_bytes import byte_chunks, mix, word_hashes


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words are parted by blanks, with A-Z lower-cased. A text with fewer words is one shingle;
    one without words is the empty set.
    """
    for first, last, data, offsets in byte_chunks(column):
        hashes, rows = word_hashes(data, offsets)
        ends = np.searchsorted(rows, np.arange(last - first + 1))
        runs = np.zeros(len(hashes), np.uint64)
        for k in range(words):
            n = max(0, len(hashes) - k)
            runs[:n] = mix(runs[:n] + hashes[k:] + np.uint64(k + 1))
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            if end - start >= words:
                yield np.unique(runs[start : end - words + 1])
            elif end > start:
                whole = np.array([end - start], np.uint64)
                for at in range(start, end):
                    whole = mix(whole + hashes[at])
                yield whole
            else:
                yield np.empty(0, np.uint64)


def hash_family(size: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``size`` hash functions."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 1 << 63, size, np.uint64)


def signature(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The upper 32 bits of the least hash of a set under each function of the family."""
    factors, offsets = family
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024]
        least = np.minimum(least, (factors[:, None] * part + offsets[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common, len(both) - common
