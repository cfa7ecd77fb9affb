"""Jaccard join against comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trendlens.llm import jaccard_join

SCHEMA = "doc_id long, text string, region string, form long"


def word_sets(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    size = min(3, len(words))
    return {tuple(words[at : at + size]) for at in range(len(words) - size + 1)} if words else set()


def expected(rows: list[tuple], percent: int) -> dict[int, tuple[int, int, int]]:
    """(set size, component, other texts linked) by id, every pair compared."""
    sets = {doc_id: frozenset(word_sets(text)) for doc_id, text, *_ in rows}
    near = {
        i: {j for j, b in sets.items() if a and b and 100 * len(a & b) >= percent * len(a | b)}
        for i, a in sets.items()
    }
    found = {}
    for start in sorted(sets):
        reached, open_ = {start}, [start]
        while open_:
            more = near[open_.pop()] - reached
            reached |= more
            open_ += more
        found[start] = (len(sets[start]), min(reached), len({sets[j] for j in near[start]} - {sets[start]}))
    return found


@pytest.fixture
def rows() -> list[tuple]:
    """Made-up texts: copies that drift away from their originals word by word, and odd ones."""
    draw = random.Random(4)
    vocabulary = [f"w{at}" for at in range(300)]
    texts: list[str | None] = [None, "", " \n ", "one", "ONE", "one two", "one two three", "one two three"]
    for _ in range(12):
        words = draw.choices(vocabulary, k=draw.choice([8, 25, 60, 200]))
        for _ in range(draw.randint(1, 18)):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            if draw.random() < 0.3:
                words.append(draw.choice(vocabulary))
    return [(at, text, "r", 1) for at, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("percent", "region_texts", "worthwhile"), [(70, 4000, 3), (90, 20, 9), (90, 6, 0)]
)
def test_groups_equal_comparison_of_all_pairs(spark, rows, monkeypatch, percent, region_texts, worthwhile):
    monkeypatch.setattr(jaccard_join, "REGION_TEXTS", region_texts)
    monkeypatch.setattr(jaccard_join, "WORTHWHILE", worthwhile)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 3 if region_texts < 100 else 12)
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(4), percent)
    got = {row.doc_id: (row.n_shingles, row.component_id, row.n_links) for row in found.collect()}
    assert got == expected(rows, percent)


def test_similar_sets_share_a_piece():
    draw = np.random.default_rng(3)
    for _ in range(400):
        size = int(draw.integers(1, 400))
        one = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
        gone = int(draw.integers(0, size // 9 + 1))
        new = int(draw.integers(0, size // 9 + 1))
        other = np.unique(np.r_[one[gone:], draw.integers(0, 2**63, new, dtype=np.uint64)])
        shared = np.intersect1d(one, other).size
        if shared * 100 >= 90 * (one.size + other.size - shared):
            assert np.intersect1d(jaccard_join.pieces(one, 90), jaccard_join.pieces(other, 90)).size


def test_unrelated_sets_share_no_piece():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 2**63, size, dtype=np.uint64)) for size in range(9, 1500)]
    found = np.concatenate([np.unique(jaccard_join.pieces(one, 90)) for one in sets])
    assert np.unique(found).size == found.size


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "x"), (None, None)], "doc_id long, text string")
    rows = jaccard_join.similar_groups(docs).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0, row.n_links) for row in rows) == [
        (0, 0, 0), (0, 0, 0), (0, 3, 0), (3, 3, 0), (3, 3, 0),
    ]
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0
