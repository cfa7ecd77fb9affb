"""Vector codes against Lloyd's method in plain Python."""

from __future__ import annotations

import math
import random

import pytest

from trendlens.llm import vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, entry string, moved int"


def expected(rows: list[tuple], entries: int, rounds: int) -> tuple[dict[int, tuple[str, int]], list]:
    """Codes, errors and codebooks of sound vectors, every distance computed."""
    cut = {}
    for vec_id, _, vector, *_ in sorted(rows, key=lambda row: row[0]):
        whole = [math.floor(1024 * x) for x in vector]
        size = len(whole) // 4
        cut[vec_id] = [whole[at * size : (at + 1) * size] for at in range(4)]
    books = [[own[at] for own in list(cut.values())[:entries]] for at in range(4)]

    def assign() -> dict[int, list[tuple[int, int]]]:
        return {
            vec_id: [
                min((sum((x - y) ** 2 for x, y in zip(part, entry)), at) for at, entry in enumerate(book))
                for part, book in zip(parts, books)
            ]
            for vec_id, parts in cut.items()
        }

    for _ in range(rounds):
        held = assign()
        for at, book in enumerate(books):
            for number in range(len(book)):
                own = [cut[vec_id][at] for vec_id, places in held.items() if places[at][1] == number]
                if own:
                    book[number] = [sum(column) // len(own) for column in zip(*own)]
    return {
        vec_id: ("".join(f"{entry:02x}" for _, entry in places), sum(error for error, _ in places))
        for vec_id, places in assign().items()
    }, books


@pytest.fixture
def vectors() -> list[tuple]:
    """Made-up vectors in a few clouds, a third of them the same one."""
    draw = random.Random(2)
    clouds = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    spread = [[x + draw.gauss(0, 0.1) for x in draw.choice(clouds)] for _ in range(200)]
    every = [[float(f"{x:.3f}") for x in vector] for vector in [*spread, *[clouds[0]] * 100]]
    return [(vec_id, vec_id % 3, vector, "x", 1) for vec_id, vector in enumerate(every)]


def test_codes_equal_plain_lloyd(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_codes, "ENTRIES", 12)
    monkeypatch.setattr(vector_codes, "RESIDENTS", 40)
    exact = [(a, b, [round(x * 64) / 64 for x in vector], *rest) for a, b, vector, *rest in vectors]
    broken = [
        (1000, 1, None, "x", 1), (-1, 1, [math.nan] * 8, "x", 1), (-2, 1, [math.inf] * 8, "x", 1),
        (-3, 1, [None] * 8, "x", 1), (1001, 1, [1.0] * 7, "x", 1), (1002, 1, [], "x", 1),
    ]
    found = vector_codes.encode_vectors(spark.createDataFrame([*broken, *exact], SCHEMA).repartition(5))
    codes, books = expected(exact, 12, vector_codes.ROUNDS)
    assert {row.vec_id: (row.code, row.error) for row in found.codes.collect()} == codes
    assert found.codebooks.tolist() == books


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, None, [0.5, 1.0, 1.5], "x", 1)] * 2 + [(None, 2, [0.0, 0.0, 0.0], "x", 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = vector_codes.encode_vectors(vectors)
    assert sorted((row.vec_id or 0, row.code, row.error) for row in found.codes.collect()) == [
        (0, "02020200", 0), (1, "00000000", 0), (1, "00000000", 0),
    ]
    assert vector_codes.encode_vectors(vectors.limit(0)).codes.count() == 0


def test_large_components_stay_exact(spark):
    rows = [(at, 0, [30_000.0 + at / 1024, -30_000.0, 0.0, 1.0], "x", 1) for at in range(5)]
    found = vector_codes.encode_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, entry string, moved int"))
    assert {row.code[:2] for row in found.codes.collect()} == {f"{at:02x}" for at in range(5)}
