"""Toxicity scores from a factorization machine over hashed terms.

A text's features are the distinct terms in it (runs of letters, lower-cased), hashed to a
fixed number of buckets. The machine adds a weight per term and, for every pair of terms, the
inner product of their factor vectors. So it learns that two terms matter together, such as
an insult and the mention of a group, where weights alone would blame or miss both. The pair
sum takes time linear in the number of terms.

The machine is fitted where the job is started, in numpy, on a bounded sample of labelled
documents of which only the hashed terms arrive. Terms that are rare in them are left out. A
term whose own rate does not differ between the labels gets no weight, but it has factors like
all others, since it may matter beside another term; factors shrink by what chance would add.

Defined results: every text has a score from 0 to 1; a NULL or empty text, or one without
known terms, gets the score of the bias alone; a label that is NULL is not learned from;
without any labels of both kinds, all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.text_bytes import NON_LETTERS, byte_chunks, word_hashes

BUCKET_BITS = 20
FACTORS = 4
#: At most about this many labelled documents are learned from, spread evenly over the table.
SAMPLE_ROWS = 16_000
#: A rare label gets this share of the sample, or all its documents if they are fewer.
LEAST_LABEL_SHARE = 0.1
LEAST_DOCS = 4
#: Terms get a weight of their own if their chi-squared statistic against the label is at least this.
LEAST_CHI2 = 10.8
#: Toxic documents are few; each counts as much as this many others.
TOXIC_WEIGHT = 3.0
#: Factors shrink by this many times what chance would add.
SHRINK = 1.5
EPOCHS = 20
SEED = 11


def distinct_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of the distinct terms of each row, in order."""
    hashes, rows = word_hashes(data, offsets, NON_LETTERS)
    keys = (rows.astype(np.uint64) << np.uint64(BUCKET_BITS)) | (hashes >> np.uint64(64 - BUCKET_BITS))
    keys = np.unique(keys).astype(np.int64)
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


@dataclass
class FactorizationMachine:
    """Bias, weights and factors of the known buckets; ``slots`` maps a bucket to its row, or -1."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, buckets: np.ndarray, n_rows: int) -> np.ndarray:
        """Log-odds of each row from its distinct buckets."""
        at = self.slots[buckets]
        rows, at = rows[at >= 0], at[at >= 0]
        linear = np.bincount(rows, self.weights[at], n_rows)
        pairs = np.zeros(n_rows)
        for f in self.factors.T:
            own = f[at]
            pairs += np.bincount(rows, own, n_rows) ** 2 - np.bincount(rows, own * own, n_rows)
        return self.bias + linear + 0.5 * pairs


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(
    rows: np.ndarray,
    buckets: np.ndarray,
    labels: np.ndarray,
    epochs: int = EPOCHS,
    seed: int = SEED,
    others: float = 1.0,
) -> FactorizationMachine:
    """Fit by mini-batch AdaGrad on log loss with weight decay and shrunken factors.

    Each document that is not toxic stands for ``others`` times as many as a toxic one does.
    """
    counts = np.bincount(buckets, minlength=1 << BUCKET_BITS)
    positive = labels.mean() if len(labels) else 0.0
    toxic = np.bincount(buckets, labels[rows], 1 << BUCKET_BITS)
    expected = counts * positive
    spread = expected * (1 - positive) * (1 - counts / max(1, len(labels))) + 1e-9
    kept = np.flatnonzero(counts >= LEAST_DOCS)
    weighed = ((toxic - expected) ** 2 >= LEAST_CHI2 * spread)[kept]
    # By how much chance moves the mean error of a term's documents.
    chance = np.sqrt(positive * (1 - positive) / counts[kept])
    slots = np.full(1 << BUCKET_BITS, -1, np.int32)
    slots[kept] = np.arange(len(kept))
    rng = np.random.default_rng(seed)
    bias = float(np.log(positive / (1 - positive) / others)) if 0 < positive < 1 else -40.0
    machine = FactorizationMachine(slots, bias, np.zeros(len(kept)), rng.normal(0, 0.01, (len(kept), FACTORS)))
    if not 0 < positive < 1:
        machine.factors[:] = 0
        return machine
    at = slots[buckets]
    rows, at = rows[at >= 0], at[at >= 0]
    ends = np.searchsorted(rows, np.arange(len(labels) + 1))
    places = np.zeros(len(kept), np.int64)
    seen_w, seen_f = np.full(len(kept), 1e-2), np.full((len(kept), FACTORS), 1e-1)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            sizes = ends[batch + 1] - ends[batch]
            own = np.repeat(np.arange(len(batch)), sizes)
            terms = at[np.arange(sizes.sum()) + np.repeat(ends[batch] - np.cumsum(sizes) + sizes, sizes)]
            uses = np.bincount(terms, minlength=len(kept))
            used = np.flatnonzero(uses)
            places[used] = np.arange(len(used))
            local = places[terms]
            factors = machine.factors[used]
            sums = np.stack([np.bincount(own, f[local], len(batch)) for f in factors.T], 1)
            squares = np.bincount(own, (factors[local] ** 2).sum(1), len(batch))
            margin = machine.bias + np.bincount(own, machine.weights[used][local], len(batch))
            error = sigmoid(margin + 0.5 * ((sums**2).sum(1) - squares)) - labels[batch]
            error *= np.where(labels[batch] == 1, TOXIC_WEIGHT, others)
            pull = error[own]
            step_w = np.bincount(local, pull, len(used)) / len(batch) + 2e-4 * machine.weights[used]
            pulls = error[:, None] * sums
            step_f = np.stack(
                [np.bincount(local, p[own], len(used)) for p in pulls.T], 1
            ) - factors * np.bincount(local, pull, len(used))[:, None]
            step_f = step_f / len(batch) + 2e-3 * factors
            seen_w[used] += step_w**2
            seen_f[used] += step_f**2
            machine.weights[used] -= weighed[used] * 0.3 * step_w / np.sqrt(seen_w[used])
            rate = 0.1 / np.sqrt(seen_f[used])
            moved = factors - rate * step_f
            shrink = SHRINK * rate * np.outer(chance[used] * uses[used] / len(batch), np.sqrt((sums**2).mean(0)))
            machine.factors[used] = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
            machine.bias -= 0.02 * float(error.mean())
    return machine


def learn_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on rows (id, text, label), label 0 or 1."""
    known = labelled.where(F.col("label").isNotNull())
    known = known.withColumn("label", F.col("label").cast("int"))
    counts = dict(known.groupBy("label").count().collect())
    total = sum(counts.values())
    shares = {
        label: max(sample_rows / total, min(1.0, LEAST_LABEL_SHARE * sample_rows / n)) for label, n in counts.items()
    }
    if total > sample_rows:
        place = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
        taken = [(F.col("label") == label) & (place < share * (1 << 20)) for label, share in shares.items()]
        known = known.where(reduce(or_, taken))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in byte_chunks(batch.column(1)):
                rows, buckets = distinct_terms(data, offsets)
                own = [b.astype(np.int32).tobytes() for b in np.split(buckets, np.searchsorted(rows, np.arange(1, last - first)))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(own, pa.binary()), batch.column(2).slice(first, last - first)],
                    names=["key", "buckets", "label"],
                )

    sample = known.select(F.xxhash64("id").alias("key"), F.col("text").cast("string"), F.col("label").cast("int"))
    found = sample.mapInArrow(run, "key long, buckets binary, label int").toPandas().sort_values("key", kind="stable")
    terms = [np.frombuffer(b, np.int32) for b in found["buckets"]]
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    others = min(1.0, shares[1]) / min(1.0, shares[0]) if {*shares} == {0, 1} else 1.0
    return fit(rows, np.concatenate([np.empty(0, np.int32), *terms]), found["label"].to_numpy(float), others=others)


def with_toxicity(docs: DataFrame, machine: FactorizationMachine, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the score of each text; texts stay where they are."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for first, last, data, offsets in byte_chunks(texts):
            out.append(sigmoid(shared.value.margins(*distinct_terms(data, offsets), last - first)))
        scores = np.concatenate(out)
        return pa.array(np.where(scores < 1e-15, 0.0, scores))

    return docs.withColumn("toxicity", toxicity(F.col(text_column).cast("string")))
