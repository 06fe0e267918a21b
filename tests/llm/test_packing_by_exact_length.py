"""Packing wastes hardly any room, also where all documents have one length."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from rainfare.llm import byte_bpe, cutting_stock


def used_sequences(places, capacity):
    """Fill the sequences as the places say; every token must find a free place."""
    taken = {}
    for length, low, high, each, sequence, position in places:
        for k in range(high - low):
            at = sequence * capacity + k // each * capacity + position + k % each * length
            for token in range(at, at + length):
                assert token not in taken
                taken[token] = length
    used = {}
    for token in taken:
        used.setdefault(token // capacity, []).append(token % capacity)
    assert all(max(own) == len(own) - 1 for own in used.values())
    return len(used)


@pytest.mark.parametrize("lengths", [[1], [10], [70], [300], [700], [1024], list(range(1, 1025, 7)), [5, 2048]])
def test_hardly_more_than_the_fewest_sequences(lengths):
    demand = np.zeros(2048, np.int64)
    for i in range(1000):
        demand[lengths[i % len(lengths)] - 1] += 1
    tokens = int(demand @ np.arange(1, 2049))
    assert used_sequences(cutting_stock.plan_places(demand, 2048), 2048) <= 1.02 * -(-tokens // 2048) + 1


def test_cut_pieces_keep_their_ids_and_digests(spark):
    path = byte_bpe.default_ranks("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, "one two three " * 7) for i in range(50)], "doc_id long, text string")
    pieces = cutting_stock.pack_documents(docs, path, length=64, keep_ids=True).collect()
    assert len(pieces) > 50
    assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids) for p in pieces)
    assert len({p.sequence_id for p in pieces}) == -(-sum(p.length for p in pieces) // 64)
    plain = cutting_stock.pack_documents(docs, path, length=64).collect()
    assert sorted(p.ids_crc32 for p in plain) == sorted(p.ids_crc32 for p in pieces)
