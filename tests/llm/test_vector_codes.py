"""Vector codes against a search of all entries in plain integers.  All vectors are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxforge.llm import vector_codes


def _plain(vectors, parts, entries, rounds):
    """[(code, error)] of integer vectors sorted by id, and the codebooks."""
    width = len(vectors[0]) // parts
    cut = [[v[i * width:(i + 1) * width] for v in vectors] for i in range(parts)]
    books = [[list(p) for p in points[:entries]] for points in cut]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((distance(p, e), i) for i, e in enumerate(book)) for p in points] for points, book in zip(cut, books)]
    for _ in range(rounds):
        for points, book, chosen in zip(cut, books, assign()):
            for i in range(len(book)):
                own = [p for p, (_, code) in zip(points, chosen) if code == i]
                if own:
                    book[i] = [sum(x) // len(own) for x in zip(*own)]
    return [(bytes(code for _, code in row), sum(d for d, _ in row)) for row in zip(*assign())], books


@pytest.mark.parametrize("spread", [3, 500, 40_000_000])
def test_codes_match_a_search_of_all_entries(spark, spread):
    rng = random.Random(spread)
    centres = [[rng.randint(-spread, spread) for _ in range(8)] for _ in range(12)]
    vectors = [[x + rng.randint(-2, 2) for x in rng.choice(centres)] for _ in range(300)]
    vectors[7] = vectors[3]
    rows = [(i, v, "kept") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>, error string").repartition(5)
    coded, books = vector_codes.encode_vectors(table, "vec_id", parts=2, entries=20, rounds=3)
    expected, expected_books = _plain(vectors, 2, 20, 3)
    assert [(bytes(r.code), r.error) for r in coded.orderBy("vec_id").collect()] == expected
    assert [book.tolist() for book in books] == expected_books


def test_a_known_assignment_gives_the_same_nearest_entries():
    rng = np.random.default_rng(1)
    entries = rng.integers(-4, 5, (40, 3)).astype(float)  # many ties and equal entries
    points = rng.integers(-6, 7, (3000, 3)).astype(float)
    book = vector_codes.Codebook(entries)
    everywhere = book.assign(points, None)
    assert (everywhere == ((points[:, None] - entries) ** 2).sum(-1).argmin(1)).all()
    assert (book.assign(points, rng.integers(0, 40, 3000)) == everywhere).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, []), (7, [1.0, 2.0, 3.0, 4.0]), (1, [0.5, -0.0001])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = vector_codes.whole_vectors(table, F.col("embedding"))
    assert sorted((r.vec_id, r.vector) for r in whole.collect()) == [(1, [512, -1]), (1, [512, -1]), (6, []), (7, [1024, 2048, 3072, 4096])]
    coded, books = vector_codes.encode_vectors(whole, "vec_id", parts=2)
    assert [(r.vec_id, bytes(r.code), r.error) for r in coded.collect()] == [(1, b"\0\0", 0)] * 2
    coded, books = vector_codes.encode_vectors(whole.limit(0), "vec_id")
    assert coded.count() == 0 and books == []
