"""Weights of sources, some of them without words."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from wxforge.llm import mixing


def test_a_source_without_words_keeps_its_weight(spark):
    rows = [(1, "a", 0), (2, "a", 0)] + [(10 + i, "bc"[i % 2], 1) for i in range(200)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), F.col("size"), mixing.seeded_order(1, "doc_id"))
    got = {r.source: (r.target, r.taken) for r in mix.groupBy("source").agg(F.max("mix.target").alias("target"), F.sum("mix.taken").alias("taken")).collect()}
    assert got["a"] == (0, 0)
    assert got["b"] == (pytest.approx(400 / 3), 133) and got["c"] == (pytest.approx(200 / 3), 67)


@pytest.mark.parametrize("seed", range(20))
def test_small_budgets_equal_the_best_of_all_subsets(seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(0, 30) for _ in range(9)]
    budget = rng.randrange(0, sum(sizes) + 1)
    best = min(abs(sum(chosen) - budget) for count in range(10) for chosen in combinations(sizes, count))
    taken = mixing.fit_budget(sizes, budget)
    assert abs(sum(size for size, take in zip(sizes, taken) if take) - budget) == best


@pytest.mark.parametrize("share", [0.1, 0.5, 0.97])
@pytest.mark.parametrize("longest", [90_000, 900_000])
def test_large_budgets_are_met_to_the_word(share, longest):
    rng = random.Random(longest)
    sizes = [rng.randrange(1, longest) for _ in range(256)]
    budget = int(sum(sizes) * share)
    taken = mixing.fit_budget(sizes, budget)
    assert abs(sum(size for size, take in zip(sizes, taken) if take) - budget) <= 1


def test_a_few_very_long_texts():
    assert mixing.fit_budget([9_000_000, 8_000_000, 0], 8_100_000) == [False, True, False]
    assert mixing.fit_budget([50_000_000], 3_000_000) == [False]
