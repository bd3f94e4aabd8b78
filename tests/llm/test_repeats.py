"""Phrases and repeated runs on texts made up for the test."""

import random
from collections import defaultdict

import pytest

from wxforge.llm import repeats


@pytest.mark.parametrize("length", [16, 40, 200])
def test_equal_windows_share_a_core(length):
    rng = random.Random(length)
    text = lambda size: bytes(rng.choices(b"abc ", k=size))
    for _ in range(30):
        passage, cores = text(3 * length), defaultdict(set)
        for _ in range(3):
            raw = text(rng.randrange(2 * length)) + passage + text(rng.randrange(2 * length))
            first, count, core, _ = repeats.phrases(raw, length)
            assert count.sum() == len(raw) - length + 1
            for start, windows, value in zip(first, count, core):
                for at in range(start, start + windows):
                    cores[raw[at:at + length]].add(value)
        assert all(len(values) == 1 for values in cores.values())


def test_long_texts_are_read_in_blocks(spark):
    """A passage across the edge of a block is found, at its place in the whole text."""
    rng = random.Random(5)
    text = lambda size: "".join(rng.choices("abcdefghij", k=size))
    passage, before = text(900), text(repeats.BLOCK - 400)
    rows = [(1, before + passage + text(300)), (2, text(77) + passage), (3, None), (4, text(199))]
    found = {tuple(row.runs) for row in repeats.repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(len(before), len(before) + 900), (77, 977)}
