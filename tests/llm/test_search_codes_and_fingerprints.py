"""Ranked search, vector codes and weighted fingerprints against brute force on small rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np

from rainfare.llm import maxscore_search
from rainfare.llm.maxscore_search import search
from rainfare.llm.vector_codes import compress_vectors, nearest, sequency_transform
from rainfare.llm.weighted_fingerprints import compare_with_edits

DOCS = "doc_id long, text string, term string, id string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def docs_of(spark, texts):
    """Documents with columns whose names clash with the operators' own; ids leave gaps."""
    return spark.createDataFrame([(3 * i + 1, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def some_texts(seed, n, vocabulary=60, most=200):
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(vocabulary)]
    weights = [1 / (i + 1) for i in range(vocabulary)]
    return [" ".join(rng.choices(known, weights, k=rng.randint(0, most))) for _ in range(n)]


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs, query, k):
    """The k best (id, score) by scoring every document."""
    counts = {i: Counter(terms(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    scores = {}
    for term in set(terms(query)):
        df = sum(term in c for c in counts.values())
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
        for i, c in counts.items():
            if c[term]:
                m = 10 + 90 * sizes[i] * n // total
                scores[i] = scores.get(i, 0) + weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
    best = sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda pair: (-pair[1], pair[0]))
    return best[:k]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(maxscore_search, "BLOCK", 4)
    monkeypatch.setattr(maxscore_search, "WINDOW", 16)
    monkeypatch.setattr(maxscore_search, "SHARD_DOCS", 90)
    monkeypatch.setattr(maxscore_search, "QUERY_BLOCK", 5)
    texts = some_texts(1, 400) + [None, "", "?!", "ÀB-c Ab", "ab"] + ["same words here"] * 30 + ["rare " * 5000]
    items = some_texts(2, 12, most=8) + ["same", "rare AB", "unknown", None, "!"]
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = docs_of(spark, texts)
    found = {}
    for row in search(docs, items, k=10).collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    pairs = [(r.doc_id, r.text) for r in docs.collect()]
    for item_id, text in items.collect():
        expected = [(rank, *pair) for rank, pair in enumerate(ranked(pairs, text, 10), 1)]
        assert sorted(found.get(item_id, [])) == expected, text


def test_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs_of(spark, ["a"]).limit(0), items).count() == 0
    assert search(docs_of(spark, ["a"]), items.limit(0)).count() == 0
    assert search(docs_of(spark, [None, ""]), items).count() == 0


def test_transform_keeps_squared_distances():
    matrix = sequency_transform(8)
    assert (matrix @ matrix.T == 8 * np.eye(8, dtype=int)).all()
    assert [(np.diff(row) != 0).sum() for row in matrix] == list(range(8))
    rng = np.random.default_rng(3)
    parts, entries = rng.integers(-9, 9, (500, 5)), rng.integers(-9, 9, (16, 5))
    entries[7] = entries[3]
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    best, error = nearest(parts, entries)
    assert (best == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_vector_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(4)
    rows = [(i * 2, [float(x) for x in rng.normal(size=16)], int(i % 3) if i % 5 else None) for i in range(300)]
    rows += [(701, None, 1), (703, [math.nan] * 16, 1), (705, [math.inf] * 16, None), (707, rows[5][1], 9)]
    rows += [(1, [None] + [0.5] * 15, 1)]
    random.Random(5).shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)

    kept = sorted(r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    parts = np.floor(4096 * np.array([r[1] for r in kept])).astype(np.int64).reshape(len(kept), 8, 2)
    books = parts[:16].transpose(1, 0, 2).copy()

    def assign():
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(6):
        best, _ = assign()
        for part in range(8):
            for entry in set(best[:, part].tolist()):
                mine = parts[best[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    best, errors = assign()
    per_label = Counter()
    for (_, _, label), error in zip(kept, errors, strict=True):
        per_label[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = {
        (row[0], "".join(f"{b:02x}" for b in code), int(error), per_label[row[2]], digest)
        for row, code, error in zip(kept, best, errors, strict=True)
    }
    assert {tuple(r) for r in compress_vectors(table).collect()} == expected


def test_vector_codes_of_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, None), (2, [0.5] * 8, None)], "vec_id long, embedding array<double>, label int")
    assert [(r.code, r.error) for r in compress_vectors(table).collect()] == [("00" * 8, 0)] * 2
    assert compress_vectors(table.limit(0)).count() == 0


def jaccard(a, b):
    """Shared over joint weight of the words of two texts."""
    a, b = (Counter(t.lower().split() or [""]) for t in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_fingerprints_estimate_weighted_similarity(spark):
    texts = some_texts(6, 60, vocabulary=300) + [None, "", " \n", "É one", "same text", "same text", "long " * 40000]
    docs = docs_of(spark, texts)
    rows = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert len(rows) == len(texts)
    plain = [t or "" for t in texts]
    misses = []
    for at, text in enumerate(plain):
        row, following = rows[3 * at + 1], plain[(at + 1) % len(plain)]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        misses += [row.near_edited - jaccard(text, edited), row.near_next - jaccard(text, following)]
    # Four standard errors of 64 samples for one value; the mean over all must be near zero.
    assert max(map(abs, misses)) < 0.25 and abs(np.mean(misses)) < 0.02
    prints = [rows[3 * at + 1].fingerprint for at in range(len(texts))]
    assert prints[-3] == prints[-2] and prints[60] == prints[61] == prints[62]
    assert len(set(prints)) == len(set(t.strip() for t in plain))


def test_fingerprints_of_one_document_repeated_ids_and_no_rows(spark):
    (row,) = compare_with_edits(docs_of(spark, ["one two three"])).collect()
    assert row.near_next == 1.0
    twice = docs_of(spark, ["a b", "c d"])
    assert compare_with_edits(twice.union(twice)).count() == 2
    assert compare_with_edits(twice.limit(0)).count() == 0
