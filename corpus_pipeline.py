"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage before kept, and
``folder`` holds the tables, of which ``labels`` teaches the toxicity model. Every stage but the
last returns the columns it was given. ``run`` writes each stage's result to shared storage and
hands the files to the next, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.llm import bayes_near_duplicates, byte_bpe, cutting_stock, factorization_toxicity, personal_data
from rainfare.llm.digest_index import DigestIndex
from rainfare.llm.queries import TOXIC_SCORE, toxicity_model
from rainfare.llm.tables import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    scored = factorization_toxicity.with_toxicity(docs, toxicity_model(spark, folder))
    return scored.where(F.col("toxicity") < TOXIC_SCORE).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return DigestIndex(spark, f"digest_index_{uuid.uuid4().hex[:12]}").drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return bayes_near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with personal data replaced by its kind; ``n_chars`` follows the text."""
    redacted = personal_data.redact(docs, personal_data.learn_tagger(docs))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of token sequences of length 2048, with their ids."""
    ranks = byte_bpe.default_ranks("byte_bpe_50k.tiktoken")
    return cutting_stock.pack_documents(docs, ranks, length=2048, end_id=1, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
