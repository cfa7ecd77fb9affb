"""Campaigns of copied posts against comparison of all pairs."""

from __future__ import annotations

import json
import random
import re

import pytest

from trendlens.operators import copies
from trendlens.schemas import POSTS_SCHEMA


def post(post_id: str, text: str | None, account: int | None) -> tuple:
    row = dict.fromkeys(POSTS_SCHEMA.fieldNames())
    row |= {"post_id": post_id, "text": text, "user_json": json.dumps({"id": account})}
    return tuple(row.values())


@pytest.fixture
def rows() -> list[tuple]:
    """Made-up posts: campaigns whose copies drift word by word, long texts, and a post stored twice."""
    draw = random.Random(8)
    vocabulary = [f"w{at}" for at in range(60)]
    made: list[tuple[str, str | None]] = [("none", None), ("empty", " "), ("link", "https://a @b"), ("link2", "http://c")]
    for size in (1, 2, 4, 5, 9, 15, 15, 30, 40):
        words = draw.choices(vocabulary, k=size)
        for copy in range(8):
            made.append((f"{size}-{copy}-{len(made)}", " ".join([*words, "@someone"])))
            words = list(words)
            if draw.random() < 0.8:
                words[draw.randrange(size)] = draw.choice(vocabulary)
            draw.shuffle(words)
    for size in (70, 84, 85, 100):  # around the size from which single words are indexed
        made.append((f"long-{size}", " ".join(f"long{at}" for at in range(size))))
    made += [("9-bridge", made[20][1]), ("9-bridge", made[45][1])]
    return [post(post_id, text, at % 5 or None) for at, (post_id, text) in enumerate(made)]


def expected(rows: list[tuple], percent: int) -> set[tuple]:
    sets = [
        (row[0], {w for w in re.split(r"\s+", (row[2] or "").lower()) if w and not re.match("@|https?://", w)}, row[-1])
        for row in rows
    ]
    near: dict[str, set[str]] = {post_id: set() for post_id, *_ in sets}
    for i, a, _ in sets:
        for j, b, _ in sets:
            if i != j and a and b and 100 * len(a & b) >= percent * len(a | b):
                near[i].add(j)
    found = set()
    for start in near:
        group, open_ = {start}, [start]
        while open_:
            more = near[open_.pop()] - group
            group |= more
            open_ += more
        accounts = {json.loads(user)["id"] for post_id, _, user in sets if post_id in group} - {None}
        if len(group) > 1:
            found.add((start, min(group), len(group), len(accounts)))
    return found


@pytest.mark.parametrize("percent", [80, 75])
def test_groups_equal_comparison_of_all_pairs(spark, rows, percent):
    posts = spark.createDataFrame(rows, POSTS_SCHEMA)
    found = [tuple(row) for row in copies.copied_post_groups(posts, percent).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, percent)


def test_no_posts_no_groups(spark, rows):
    assert copies.copied_post_groups(spark.createDataFrame(rows, POSTS_SCHEMA).limit(0)).count() == 0


def test_unrelated_posts_with_the_same_rare_words_are_not_compared(spark, monkeypatch):
    """Made-up posts of 14 words; the first 40 have their two rarest words in common and little else."""
    draw = random.Random(3)
    common = [f"w{at}" for at in range(60)]
    texts = [["rare", "words", *draw.sample(common, 12)] for _ in range(40)]
    texts += [draw.sample(common, 14) for _ in range(400)]
    rows = [(str(at), sorted(words)) for at, words in enumerate(texts)]
    compared = []
    verified = copies._verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(copies, "_verified", counted)
    assert copies.similar_sets(spark.createDataFrame(rows, "form string, words array<string>")).count() == 0
    assert sum(compared) < 10
