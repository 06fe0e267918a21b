"""The operators of this package over the tables of a folder.

Every function takes ``(spark, folder)`` and reads whole tables and whole texts:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm import (
    bayes_near_duplicates,
    byte_bpe,
    cutting_stock,
    exact_search,
    factorization_toxicity,
    hilbert_shards,
    hyperdimensional_language,
    maxscore_search,
    personal_data,
    repeated_passages,
    vector_codes,
    weighted_fingerprints,
)
from rainfare.llm.digest_index import DigestIndex
from rainfare.llm.tables import held_out, table

#: Scores from here on count as toxic.
TOXIC_SCORE = 0.3


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text; a third of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    hidden = held_out("doc_id", 3, 1)
    known = docs.where(~hidden).select(F.col("doc_id").alias("id"), "text", "lang")
    prototypes = hyperdimensional_language.learn_prototypes(known)
    found = hyperdimensional_language.predict_languages(docs, prototypes)
    return found.select("doc_id", hidden.alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, folder: str) -> factorization_toxicity.FactorizationMachine:
    """The model fitted on the labelled documents, a quarter of them held out."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    known = table(spark, folder, "documents").join(labels.where(~held_out("doc_id", 4, 2)), "doc_id")
    return factorization_toxicity.learn_toxicity(known.select(F.col("doc_id").alias("id"), "text", "label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every text and whether it reaches the limit."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = factorization_toxicity.with_toxicity(docs, toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        held_out("doc_id", 4, 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts along a Hilbert curve through source, language and size."""
    docs = table(spark, folder, "documents")
    placed = hilbert_shards.hilbert_shards(docs, ["source", "lang", "size"], shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, through a new digest index."""
    index = DigestIndex(spark, f"digest_index_{uuid.uuid4().hex[:12]}")
    return index.add(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids of each text and of the bytes they decode to."""
    ranks = byte_bpe.default_ranks("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), ranks)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return exact_search.top_k(table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens, each document closed by id 1."""
    ranks = byte_bpe.default_ranks("byte_bpe_50k.tiktoken")
    return cutting_stock.pack_documents(table(spark, folder, "documents"), ranks, length=2048, end_id=1)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return bayes_near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each text when all 200-byte strings that occur twice are removed."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"), length=200)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts and digest of the rules' spans, and all spans as text."""
    docs = table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_tagger(docs))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans):
        ranked = F.transform(
            spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("place"), s["start"], s["end"], s["kind"])
        )
        return F.array_join(
            F.transform(F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count_of(kind):
        return F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count_of, personal_data.KINDS),
        F.sha2(joined(F.col("rules")), 256).alias("base_sha256"),
        joined(F.concat("rules", "added")).alias("spans"),
    )


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every text, and its likeness to an edited text and to the next document."""
    return weighted_fingerprints.compare_with_edits(table(spark, folder, "documents"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-part code of every vector, with its squared error and that of its label."""
    return vector_codes.compress_vectors(table(spark, folder, "embeddings"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return maxscore_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)
