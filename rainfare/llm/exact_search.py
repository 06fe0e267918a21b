"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Vector components are scaled to integers and read as a sparse document: component number t is
a term, its value the term's weight. Candidates are packed into blocks of posting lists (for
each term, the rows that have it and their weights), queries into blocks of sparse rows. Every
query block meets every candidate block in a task of its own: term by term, the queries'
weights are scattered over the term's postings into a dense score array, and each query's best
rows of the block are selected by partition. A last step merges the few best of all blocks.

Work is queries times candidates by definition; memory is two blocks and their score array,
however many vectors there are. No row is paired with another outside the score array.

Defined results: vectors that are NULL or hold a NULL or non-finite component take no part, as
query or candidate; a vector shorter than another has weight 0 in the missing places, so an
empty vector scores 0 with all; equal scores go to the smaller id. Scores are 64-bit integers
and wrap beyond that range. A query with fewer than k candidates gets all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.llm.tables import saved

SCALE = 256
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """id and integer components (floor of scale times each) of the vectors that take part."""
    values = F.col("vector")
    usable = values.isNotNull() & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))
    )
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    return rows.where(usable).select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def packed(rows: DataFrame, block: int) -> DataFrame:
    """Blocks of at most ``block`` vectors: sorted ids and a padded row-major matrix, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                lengths = part.column(1).value_lengths().to_numpy(zero_copy_only=False)
                matrix = np.zeros((len(ids), lengths.max(initial=0)), np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = part.column(1).flatten()
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_pydict(
                    {
                        "ids": pa.array([ids[order].tobytes()], pa.binary()),
                        "matrix": pa.array([matrix[order].tobytes()], pa.binary()),
                    }
                )

    return rows.mapInArrow(run, "ids binary, matrix binary")


def postings(matrix: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows with a weight other than 0 and these weights."""
    rows = [np.flatnonzero(column) for column in matrix.T]
    return [(at, column[at]) for at, column in zip(rows, matrix.T, strict=True)]


def block_scores(queries: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], n_rows: int) -> np.ndarray:
    """Scores of all rows (first axis) for all queries, accumulated term by term."""
    scores = np.zeros((n_rows, len(queries)), np.int64)
    for weights, (rows, own) in zip(queries.T, lists, strict=False):
        if len(rows) and weights.any():
            scores[rows] += own[:, None] * weights
    return scores


def best_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The k best allowed rows; rows are in id order, so that the first of equal ones wins."""
    rows = np.flatnonzero(allowed)
    if len(rows) > k:
        own = scores[rows]
        least = np.partition(own, len(own) - k)[len(own) - k]
        above = rows[own > least]
        rows = np.concatenate([above, rows[own == least][: k - len(above)]])
    return rows


def top_k(
    vectors: DataFrame,
    is_query,
    k: int = 5,
    scale: int = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k highest-scoring other vectors of each query: query_id, rank, id and score.

    ``is_query`` is a condition on the column ``id``.
    """
    rows = saved(integer_vectors(vectors, id_column, vector_column, scale), "search-vectors")
    columns = max(1, math.ceil(rows.count() / CANDIDATE_BLOCK))
    candidates = packed(rows.repartition(columns, "id"), CANDIDATE_BLOCK).withColumn(
        "cell", F.spark_partition_id() % columns
    )
    queries = packed(rows.where(is_query).coalesce(max(1, columns // 8)), QUERY_BLOCK).select(
        F.col("ids").alias("query_ids"),
        F.col("matrix").alias("query_matrix"),
        F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("cell"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                matrix = np.frombuffer(row["matrix"], np.int64).reshape(len(ids), -1)
                asked = np.frombuffer(row["query_matrix"], np.int64).reshape(len(query_ids), -1)
                scores = block_scores(asked, postings(matrix), len(ids))
                found = [best_rows(scores[:, q], ids != own, k) for q, own in enumerate(query_ids)]
                owners = np.repeat(np.arange(len(found)), [len(f) for f in found])
                at = np.concatenate(found) if found else np.empty(0, int)
                yield pa.RecordBatch.from_pydict(
                    {"query_id": query_ids[owners], "id": ids[at], "score": scores[at, owners]}
                )

    pairs = candidates.join(queries, "cell").select("ids", "matrix", "query_ids", "query_matrix")
    found = pairs.mapInArrow(run, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
