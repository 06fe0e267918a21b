"""Every text query and the corpus pipeline over a small folder of tables, odd rows included.

The operators' results are tested on their own; here, each query must run through its public
function and give a row for every document, vector or item that it promises.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rainfare.llm import queries

PER_DOCUMENT = {
    queries.document_languages: ["held_out", "lang_pred", "score"],
    queries.document_toxicity: ["held_out", "score", "predicted"],
    queries.metadata_shards: ["size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    queries.personal_data_spans: ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    queries.exact_duplicates: ["keep_id", "group_size", "kept", "text_sha256"],
    queries.token_round_trip: ["n_tokens", "ids_sha256", "decoded_sha256"],
    queries.near_duplicate_groups: ["n_shingles", "component_id", "kept"],
    queries.without_repeated_passages: ["n_bytes", "n_removed", "n_spans", "kept_sha256"],
    queries.text_fingerprints: ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
}


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    """Two hundred documents of the odd tables with some of their labels, vectors and items."""
    root = tmp_path_factory.mktemp("texts")
    keys = {"documents": "doc_id", "labels": "doc_id", "embeddings": "vec_id", "benchmark": "item_id"}
    for name, key in keys.items():
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet").where(F.col(key) < 200)
        rows.withColumn("id", F.lit("extra")).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda query: query.__name__)
def test_a_row_for_every_document(spark, folder, query):
    rows = query(spark, folder).collect()
    assert set(PER_DOCUMENT[query]) <= set(rows[0].asDict())
    expected = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(r.doc_id for r in rows) == sorted(expected)


def test_packing_covers_every_token_once(spark, folder):
    pieces = {}
    for row in queries.packed_sequences(spark, folder).collect():
        pieces.setdefault(row.doc_id, []).append((row.start, row.length, row.doc_tokens))
    assert len(pieces) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for own in pieces.values():
        own.sort()
        assert [start for start, _, _ in own] == [sum(n for _, n, _ in own[:at]) for at in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]


def test_searches_and_codes(spark, folder):
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").count()
    assert queries.vector_compression(spark, folder).count() <= vectors
    assert queries.nearest_vectors(spark, folder).groupBy("query_id").count().where("count <> 5").count() == 0
    assert queries.documents_for_items(spark, folder).where("rank > 10 or score <= 0").count() == 0


def test_the_pipeline_packs_what_its_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    assert 0 < packed.select("doc_id").distinct().count() <= documents.count()
    assert packed.join(documents, "doc_id", "left_anti").count() == 0
