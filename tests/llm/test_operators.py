"""Each operator on small hand-built rows, odd ones included, against brute force or a round trip.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainfare.llm import byte_bpe, cutting_stock, exact_search, personal_data
from rainfare.llm.bayes_near_duplicates import drop_near_duplicates, near_duplicates
from rainfare.llm.digest_index import DigestIndex
from rainfare.llm.factorization_toxicity import fit, learn_toxicity, sigmoid, with_toxicity
from rainfare.llm.hilbert_shards import hilbert_shards, with_curve
from rainfare.llm.hyperdimensional_language import learn_prototypes, predict_languages
from rainfare.llm.repeated_passages import repeated_passages
from rainfare.llm.sequence_tagger import SequenceTagger

SCHEMA = "doc_id long, text string, lang string, source string, id string"


def docs_of(spark, texts):
    """Documents with an extra column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, "en", "web", "x") for i, t in enumerate(texts)], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


ODD = [None, "", " \n\t", "a", "é日本 ½", "same", "same", "x" * 5000, "tail "]


def test_repeated_passages_match_brute_force(spark):
    passage = words(1, 80)
    texts = ODD + [words(2, 60) + passage + words(3, 9), passage + words(4, 50), passage[:199], passage[40:] + "é"]
    n, counts = 200, {}
    data = [(t or "").encode() for t in texts]
    for text in data:
        for at in range(len(text) - n + 1):
            counts[text[at : at + n]] = counts.get(text[at : at + n], 0) + 1
    found = {r.doc_id: r for r in repeated_passages(docs_of(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - n + 1):
            gone[at : at + n] |= counts[text[at : at + n]] > 1
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (found[i].n_removed, found[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest()), i


def test_languages_are_told_apart(spark):
    speech = {"aa": "the cat and the dog sat there then", "bb": "der hund und die katze waren nicht hier"}
    rows = [(i, " ".join(random.Random(i).choices(t.split(), k=12)), k) for i, (k, t) in enumerate([*speech.items()] * 20)]
    prototypes = learn_prototypes(spark.createDataFrame(rows, "id long, text string, lang string"))
    asked = docs_of(spark, ["the dog and the cat", "die katze und der hund", None, "", "123 !"])
    found = {r.doc_id: r for r in predict_languages(asked, prototypes).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in predict_languages(asked, {}).collect()} == {"und"}


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rows = [(i, "the cat and the dog sat there then", "aa") for i in range(3000)]
    rows += [(i, "der hund und die katze waren nicht hier", "bb") for i in range(3000, 3003)]
    prototypes = learn_prototypes(spark.createDataFrame(rows, "id long, text string, lang string"), sample_rows=100)
    found = predict_languages(docs_of(spark, ["the dog", "die katze und der hund"]), prototypes).orderBy("doc_id")
    assert [r.lang_pred for r in found.collect()] == ["aa", "bb"]


def test_toxicity_learns_and_scores_every_text(spark):
    rows = [(i, words(i, 20) + (" blorp" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    machine = learn_toxicity(spark.createDataFrame(rows, "id long, text string, label int"))
    asked = docs_of(spark, [words(900, 20) + " BLORP!", words(901, 20), None, ""])
    scores = [r.toxicity for r in with_toxicity(asked, machine).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > 0.3 > max(scores[1:])
    none = learn_toxicity(spark.createDataFrame([], "id long, text string, label int"))
    assert {r.toxicity for r in with_toxicity(asked, none).collect()} == {0.0}


def test_toxicity_of_a_pair_whose_one_term_is_neutral_alone():
    rng, n = np.random.default_rng(5), 16_000
    has = np.zeros((n, 500), bool)
    has[np.arange(n)[:, None], rng.integers(10, 500, (n, 20))] = True
    has[:240, 1] = has[:60, 2] = has[240:4180, 2] = True
    has[60:, 3] = rng.random(n - 60) < 0.1
    rows, terms = np.nonzero(has)
    machine = fit(rows, terms, (has[:, 3] | (has[:, 1] & has[:, 2])).astype(float))
    assert machine.weights[machine.slots[2]] == 0
    asked = np.repeat(has[-50:] & (np.arange(500) > 9), 3, axis=0)
    asked[0::3, [1, 2]] = asked[1::3, 1] = asked[2::3, 2] = True
    both, first, second = sigmoid(machine.margins(*np.nonzero(asked), len(asked))).reshape(-1, 3).mean(axis=0)
    assert both > 0.6 and first < 0.3 and second < 0.1


def test_toxicity_sample_keeps_a_rare_label(spark):
    rows = [(i, words(i, 20) + (" blorp" if i % 400 == 0 else ""), int(i % 400 == 0)) for i in range(16_000)]
    machine = learn_toxicity(spark.createDataFrame(rows, "id long, text string, label int"), sample_rows=1600)
    asked = docs_of(spark, [words(17_000, 20) + " blorp", words(17_001, 20)])
    scores = [r.toxicity for r in with_toxicity(asked, machine).orderBy("doc_id").collect()]
    assert scores[0] > 0.3 > 0.05 > scores[1]


def test_curve_visits_neighbours(spark):
    cells = spark.range(64).select(*[F.expr(f"cast(id div {4**i} % 4 as int)").alias(f"s{i}") for i in range(3)])
    path = sorted(with_curve(cells, ["s0", "s1", "s2"], 2).collect(), key=lambda r: r.curve)
    assert [r.curve for r in path] == list(range(64))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:], strict=False))


@pytest.mark.parametrize("n", [0, 3, 50])
def test_shards_are_even(spark, n):
    docs = docs_of(spark, [None if i % 7 == 0 else "x" * (i % 5) for i in range(n)])
    placed = hilbert_shards(docs, ["source", "lang", "size"], shards=4).collect()
    assert len(placed) == n
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_rules_find_what_plain_patterns_find():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choices(["a@b.c", "1", "@", "x", ".c", " ", "-"], k=12))
        assert [m.span() for m in email.finditer(text)] == list(personal_data.emails(text))
    text = "é 10.0.0.1 or 4532 0151 1283 0366, +1 (555) 010-9999"
    assert [(k, text[a:b]) for k, a, b in personal_data.rule_spans(text)] == [
        (1, "10.0.0.1"), (2, "4532 0151 1283 0366"), (3, "+1 (555) 010-9999"),
    ]


def test_tagger_gradients():
    rng, tagger = np.random.default_rng(0), SequenceTagger(7, 3, 4)
    windows, tags = rng.integers(0, 7, (3, 9)), rng.integers(0, 3, (3, 9))
    grads = tagger.gradients(windows, tags)[1]
    for name, values in tagger.params.items():
        at = tuple(rng.integers(0, s) for s in values.shape)
        values[at] += 1e-5
        up = tagger.gradients(windows, tags)[0]
        values[at] -= 2e-5
        down = tagger.gradients(windows, tags)[0]
        values[at] += 1e-5
        assert (up - down) / 2e-5 == pytest.approx(grads[name][at], abs=1e-5)


def test_redaction_keeps_other_text(spark):
    tagger = SequenceTagger(personal_data.N_CLASSES, 5)
    tagger.params["out_b"][0] = 50.0
    texts = ["write to joe@example.com now", None, "", "nothing"]
    redacted = personal_data.redact(docs_of(spark, texts), tagger).orderBy("doc_id").collect()
    assert [r.text for r in redacted] == ["write to <email> now", None, "", "nothing"]


def test_index_drops_copies_within_and_across_batches(spark):
    index = DigestIndex(spark, "digest_index_test")
    docs = docs_of(spark, ODD)
    first = {r.doc_id: r for r in index.add(docs).collect()}
    assert {i for i, r in first.items() if not r.kept} == {0, 5}
    assert first[5].keep_id == 6 and first[5].group_size == 2
    later = docs_of(spark, [*["same"] * 2, "new"]).withColumn("doc_id", F.col("doc_id") + 100)
    assert [r.doc_id for r in index.drop_copies(later).collect()] == [102]
    assert index.add(docs.limit(0)).count() == 0
    spark.sql("DROP TABLE digest_index_test")


def test_index_files_do_not_grow_with_the_number_of_tasks(spark, monkeypatch):
    frame = type(spark.range(0))
    deal_out = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, tasks, *keys: deal_out(self, tasks + 3, *keys))
    index = DigestIndex(spark, "digest_index_files", buckets=4)
    before = len(spark.table("digest_index_files").inputFiles())
    index.add(docs_of(spark, [f"text {n}" for n in range(200)]))
    assert len(spark.table("digest_index_files").inputFiles()) - before == 4
    spark.sql("DROP TABLE digest_index_files")


def test_tree_encoding_equals_encoding_at_once(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks("byte_bpe_50k.tiktoken"))
    whole, tree = byte_bpe.TreeEncoder(ranks, leaf_chars=10**9), byte_bpe.TreeEncoder(ranks, leaf_chars=8)
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'", "12", ".", "é", "日本", "\t", "x" * 30, "!!", "'ll", " and", "\x1c"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        ids = tree.encode(text)
        assert ids == whole.encode(text)
        assert tree.decode(ids) == text.encode()


def test_search_matches_full_scores(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in rng.normal(0, 0.3, 6)] for _ in range(60)] + [[0.5] * 6] * 8
    rows = [*enumerate(vectors), (90, None), (100, [1.0, None]), (110, [float("nan")] * 6)]
    found = exact_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 10 == 0)
    scaled = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, len(vectors), 10):
        scores = scaled @ scaled[q]
        best = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want


def test_near_duplicate_groups(spark):
    base = words(7, 200).split()
    near, far = [*base[:100], "changed", *base[101:]], [*base[:100], *words(8, 100).split()]
    texts = ODD + [" ".join(base), " ".join(near).upper(), " ".join(far)]
    found = {r.doc_id: r for r in near_duplicates(docs_of(spark, texts), words=3, percent=85).collect()}
    assert found[10].component_id == 9 and found[9].kept and not found[10].kept
    assert found[11].kept and found[6].component_id == 5
    assert [found[i].n_shingles for i in range(4)] == [0, 0, 0, 1] and all(found[i].kept for i in range(4))
    assert drop_near_duplicates(docs_of(spark, texts)).count() == len(texts) - 2
    assert near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_packing_holds_every_id_once(spark):
    path = byte_bpe.default_ranks("byte_bpe_50k.tiktoken")
    texts = ODD + [words(i, 10 + 9 * i) for i in range(40)]
    pieces = cutting_stock.pack_documents(docs_of(spark, texts), path, length=128, keep_ids=True).collect()
    tree = byte_bpe.TreeEncoder(byte_bpe.read_ranks(path))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == [*tree.encode(text or ""), 1]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert sum(p.length for p in pieces) > 0.9 * 128 * len(sequences)
