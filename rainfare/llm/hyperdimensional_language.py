"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter's place in an n-gram is marked by
rotating its vector, and the rotated vectors of the n-gram's letters are multiplied (bound)
into one n-gram vector, nearly orthogonal to all others. A text's profile is the sum (bundle)
of its n-gram vectors, a language's prototype the sum over its training texts, each text
counted with length one. A text gets the language whose prototype has the highest cosine with
its profile, after the mean of the prototypes, which all languages share, is taken off.

Defined results: ``und`` with score 0 for a text that is NULL or has no letter, and for every
text if there was nothing to learn from; the score is the cosine, negative ones as 0; equal
cosines go to the language first in order. Learning reads a bounded sample of documents that
holds some of every language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.text_bytes import LOWER, byte_chunks

DIMENSIONS = 1024
GRAM = 3
SEED = 7
#: At most about this many documents are learned from, spread evenly over the table.
SAMPLE_ROWS = 12_000
#: A rare language adds about this many, or all its documents if they are fewer.
LEAST_LANGUAGE_ROWS = 200
#: Letters a-z are 1 to 26; bytes of other letters share 37 symbols; all else is a gap, 0.
SYMBOLS = np.array([b - 96 if 97 <= b <= 122 else 27 + b % 37 if b >= 128 else 0 for b in LOWER], np.uint8)


def letter_vectors(dimensions: int = DIMENSIONS, seed: int = SEED) -> np.ndarray:
    """One random sign vector per place in the n-gram and symbol: the same letters, rotated."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (64, dimensions))
    return np.stack([np.roll(letters, place, axis=1) for place in range(GRAM)])


def profile(data: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The bundle of a text's n-gram vectors, scaled to length one; zero without n-grams."""
    symbols = SYMBOLS[np.concatenate(([32], data, [32]))]
    symbols = symbols[(symbols > 0) | np.concatenate(([True], symbols[:-1] > 0))].astype(np.int32)
    total = np.zeros(letters.shape[2], np.float32)
    if len(symbols) >= GRAM:
        codes = symbols[:-2] * 4096 + symbols[1:-1] * 64 + symbols[2:]
        grams, counts = np.unique(codes, return_counts=True)
        for at in range(0, len(grams), 4096):
            g, n = grams[at : at + 4096], counts[at : at + 4096].astype(np.float32)
            bound = letters[0][g >> 12] * letters[1][(g >> 6) & 63] * letters[2][g & 63]
            total += n @ bound.astype(np.float32)
    length = float(np.linalg.norm(total))
    return total / length if length else total


def learn_prototypes(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """A prototype per value of ``lang`` from the rows (id, text, lang) of ``docs``."""
    known = docs.where(F.col("lang").isNotNull())
    share = sample_rows / max(1, known.count())
    if share < 1:
        # One row per language, as many as there will be prototypes.
        sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("size")))
        own_share = F.greatest(F.lit(share), LEAST_LANGUAGE_ROWS / F.col("size"))
        known = known.join(sizes, "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < own_share * (1 << 20))
    letters = letter_vectors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, _, data, offsets in byte_chunks(batch.column(0)):
                for row in range(len(offsets) - 1):
                    own = profile(data[offsets[row] : offsets[row + 1]], letters)
                    lang = langs[first + row]
                    sums[lang] = sums.get(lang, 0) + own
        if sums:
            values = [v.astype(float) for v in sums.values()]
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array(list(sums), pa.string()), "total": pa.array(values, pa.list_(pa.float64()))}
            )

    parts = known.select("text", F.col("lang").cast("string")).mapInArrow(run, "lang string, total array<double>")
    places = parts.select("lang", F.posexplode("total").alias("place", "value"))
    summed = places.groupBy("lang", "place").agg(F.round(F.sum("value"), 6).alias("value"))
    found: dict[str, np.ndarray] = {}
    for lang, place, value in summed.collect():
        found.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return found


def predict_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id of each document with ``lang_pred`` and ``score``."""
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] / (np.linalg.norm(prototypes[n]) or 1) for n in names])
    if len(names) > 1:
        matrix = matrix - matrix.mean(axis=0)
        matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    matrix = matrix.astype(np.float32)
    letters = letter_vectors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            lettered = batch.column(2).to_pylist()
            for first, _, data, offsets in byte_chunks(batch.column(1)):
                for row in range(len(offsets) - 1):
                    if not names or not lettered[first + row]:
                        best.append("und")
                        score.append(0.0)
                        continue
                    cosines = matrix @ profile(data[offsets[row] : offsets[row + 1]], letters)
                    at = int(cosines.argmax())
                    best.append(names[at])
                    score.append(min(1.0, max(0.0, float(cosines[at]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                names=["id", "lang_pred", "score"],
            )

    text = F.col(text_column).cast("string")
    rows = docs.select(
        F.col(id_column).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    )
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
