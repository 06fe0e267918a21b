"""Near-duplicate groups against an all-pairs comparison, also in crowds that almost match."""

from __future__ import annotations

import random

import pytest

from rainfare.llm import bayes_near_duplicates as near


def shingles_of(text: str, words: int) -> set[tuple[str, ...]]:
    parts = text.lower().split()
    return {tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


def groups_by_all_pairs(texts: dict[int, str], words: int, percent: int) -> dict[int, int]:
    """The least id that each document reaches over links."""
    sets = {i: shingles_of(t, words) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            union = len(sets[a] | sets[b])
            if a < b and group[a] != group[b] and union and 100 * len(sets[a] & sets[b]) >= percent * union:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    """Made-up text: ``words`` with some of them replaced by words that occur nowhere else."""
    own = list(words)
    for at in rng.sample(range(len(own)), edits):
        own[at] = f"x{rng.getrandbits(48)}"
    return " ".join(own)


@pytest.mark.parametrize("block", [16, 2048])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    texts = {i: edited(rng, base, 1 + i % 5) for i in range(160)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near.near_duplicates(docs, words=3, percent=85).collect()}
    assert found == groups_by_all_pairs(texts, 3, 85)
    assert 1 < len(set(found.values())) < len(texts)


def test_texts_just_below_the_threshold_give_no_rows(spark, monkeypatch):
    written = []

    def counted(df, label, save=near.saved):
        out = save(df, label)
        if label in ("likely", "links"):
            written.append(out.count())
        return out

    monkeypatch.setattr(near, "saved", counted)
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    for n in (300, 1200):
        written.clear()
        docs = spark.createDataFrame([(i, edited(rng, base, 4)) for i in range(n)], "doc_id long, text string")
        assert near.near_duplicates(docs, words=3, percent=85).where("kept").count() > 0.5 * n
        assert max(written) <= n
