"""Text metadata is ordered by whole values, also where they share a long beginning."""

from __future__ import annotations

import pytest

from rainfare.llm.hilbert_shards import hilbert_shards, text_cuts

SCHEMA = "doc_id long, text string, source string"


def test_steps_follow_whole_values(spark):
    names = [f"https://example.org/crawl/{n:03}" for n in range(64)]
    docs = spark.createDataFrame([(i, "t", names[i * 37 % 64]) for i in range(640)], SCHEMA)
    assert sorted(text_cuts(docs, "source", 8)) == [(names[n], 1) for n in range(7, 64, 8)]
    placed = hilbert_shards(docs, ["source"], shards=8).join(docs.select("doc_id", "source"), "doc_id")
    spans = {}
    for row in placed.collect():
        spans.setdefault(row.shard, set()).add(row.source)
    assert [spans[s] for s in range(8)] == [set(names[s * 8 : s * 8 + 8]) for s in range(8)]


def test_a_value_of_most_rows_ends_several_steps(spark):
    rows = [(i, "t", "https://b" if i % 4 else None if i % 8 else "https://a") for i in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA)
    # 10 rows of the first value, 60 of the second, 10 without one.
    assert sorted(text_cuts(docs, "source", 7)) == [("https://a", 1), ("https://b", 6)]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", None)], [(1, "a", ""), (1, "a", ""), (2, "b", "x" * 100_000)]])
def test_odd_rows(spark, rows):
    placed = hilbert_shards(spark.createDataFrame(rows, SCHEMA), ["source", "text", "size"], shards=4).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
