"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Components are scaled to integers and vectors cut into equal parts. The codebook of a part
position starts from the vectors with the least ids and is improved in rounds: every part goes
to its nearest entry, then every entry moves to the floor of its parts' mean.

Nearest entries are found by an integer Walsh-Hadamard transform. It multiplies every squared
distance by the transform's size and gathers most of it in the coefficients of few sign changes
(low sequency). Squared differences are added up in that order, and an entry is given up as
soon as its sum passes the whole distance of a good one. All arithmetic is in 64-bit integers,
so results don't depend on how rows are spread.

The codebooks, parts x entries x length numbers, are all that the driver holds; each round
adds up the parts' sums in the tasks first.

Defined results: rows whose vector is NULL or holds a NULL or non-finite component are left out;
a vector shorter than the longest is filled with zeros at its end; an empty table gives no rows.
With fewer rows than entries, the codebooks are as short. Components so large that a squared
distance could pass 64 bits stop the job with an OverflowError.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.tables import saved
from rainfare.operators.enrich import checked_lookup

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Coefficients added up for all entries before the first are given up.
OPENING = 2
#: Vectors handled at once within a task.
SLICE = 4096


def sequency_transform(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, its rows ordered by their sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1), kind="stable")]


def spectrum(parts: np.ndarray) -> np.ndarray:
    """The transform of each row, filled with zeros up to a power of two."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    peak = int(np.abs(parts).max(initial=0))
    if (2 * peak * size) ** 2 * size >= 2**63:
        raise OverflowError("vector components are too large for exact 64-bit distances")
    return parts @ sequency_transform(size)[:, : parts.shape[1]].T


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``: the nearest entry (the first of equal ones) and its squared distance."""
    own, others = spectrum(parts), spectrum(entries)
    size = own.shape[1]
    sums = ((own[:, None, :OPENING] - others[None, :, :OPENING]) ** 2).sum(axis=2)
    limit = ((own - others[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    partial = sums[row, entry]
    for at in range(OPENING, size):
        partial = partial + (own[row, at] - others[entry, at]) ** 2
        stays = partial <= limit[row]
        row, entry, partial = row[stays], entry[stays], partial[stays]
    totals = np.full(sums.shape, np.iinfo(np.int64).max)
    totals[row, entry] = partial
    best = totals.argmin(axis=1)
    return best, totals[np.arange(len(best)), best] // size


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """id, label and vector of the rows whose components are all finite numbers."""
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.col(label_column).alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    return rows.where(F.col("vector").isNotNull() & finite)


def cut(vectors: pa.Array, length: int, parts: int, scale: int) -> np.ndarray:
    """Integer parts of the vectors: rows x parts x components."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), parts * length))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    scaled = np.floor(filled * scale)
    if np.abs(scaled).max(initial=0) >= 2**31:
        raise OverflowError("vector components are too large for exact 64-bit distances")
    return scaled.astype(np.int64).reshape(len(vectors), parts, length)


def moved(rows: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks after one round over all rows."""
    n_parts, n_entries, length = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                parts = cut(batch.column("vector").slice(at, SLICE), length, n_parts, scale)
                for part in range(n_parts):
                    best, _ = nearest(parts[:, part], codebooks[part])
                    np.add.at(totals[part], best, parts[:, part])
                    counts[part] += np.bincount(best, minlength=n_entries)
        place = np.arange(totals.size)
        yield pa.RecordBatch.from_pydict({"place": place, "total": totals.ravel(), "n": np.repeat(counts.ravel(), length)})

    sums = rows.select("vector").mapInArrow(run, "place long, total long, n long")
    after = codebooks.copy().ravel()
    for place, total, n in sums.groupBy("place").agg(F.sum("total"), F.sum("n")).where("sum(n) > 0").collect():
        after[place] = total // n
    return after.reshape(codebooks.shape)


def encode(rows: DataFrame, codebooks: np.ndarray, scale: int) -> DataFrame:
    """id, label, code and error of each row."""
    n_parts, _, length = codebooks.shape
    digits = np.array([f"{n:02x}" for n in range(codebooks.shape[1])], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                some = batch.slice(at, SLICE)
                parts = cut(some.column("vector"), length, n_parts, scale)
                found = [nearest(parts[:, part], codebooks[part]) for part in range(n_parts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("id"),
                        some.column("label"),
                        pa.array(np.add.reduce([digits[best] for best, _ in found]), pa.string()),
                        pa.array(sum(error for _, error in found), pa.int64()),
                    ],
                    names=["id", "label", "code", "error"],
                )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def compress_vectors(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Code and error of every usable vector, the error of its label, and a digest of the codebooks.

    At most 256 ``entries``: a code has two hexadecimal digits a part.
    """
    rows = saved(usable_vectors(vectors, id_column, vector_column, label_column), "vectors")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    length = max(1, -(-longest // parts))
    first = rows.select("id", "vector").orderBy("id", "vector").limit(entries).collect()
    seeds = pa.array([r["vector"] for r in first], pa.list_(pa.float64()))
    codebooks = cut(seeds, length, parts, scale).transpose(1, 0, 2).copy()
    if first:
        for _ in range(rounds):
            codebooks = moved(rows, codebooks, scale)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    coded = saved(encode(rows, codebooks, scale), "vector-codes")
    # A label held by very many rows is added up in the tasks first and comes back as one row.
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    sums = checked_lookup(per_label, "_label", "labels", unique_by_construction=True)
    named = coded.join(sums, coded["label"].eqNullSafe(sums["_label"]))
    return named.select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
