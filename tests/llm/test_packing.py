"""Packing: ids equal a direct call of the tokenizer, pieces round trip, sequences are gapless and few.  All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxforge.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def test_packed_texts_round_trip(spark, tokenizer_file, tokenizer):
    rng = random.Random(5)
    words = ["the", "Straße", "it's", "ÉCOLE", "12,5", "<|endoftext|>", "\x85x", "中文", "á", "(so)."]
    texts = [None, "", " \t\n", "one", "one", "x" * 3000] + [" ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(60)]
    table = spark.createDataFrame([(i, t, "kept", -1) for i, t in enumerate(texts)] + [(3, "one", "kept", -1)],
                                  "doc_id long, text string, other string, length int")
    pieces = packing.token_pieces(table, packing.token_ids(spark, F.col("text"), tokenizer_file), max_tokens=100)
    packed = packing.pack(pieces, capacity=100).checkpoint()
    assert {"doc_id", "text", "other", "piece", "start", "length", "ids", "sequence_id", "offset"} == set(packed.columns)
    rows = packed.collect()
    cut = {}
    for row in rows:
        assert row.length == len(row.ids) // 4 <= 100 and row.start == row.piece * 100
        cut.setdefault(row.doc_id, {})[row.piece] = np.frombuffer(row.ids, "<u4").tolist()
    for doc_id, text in enumerate(texts):
        ids = [cut[doc_id][i] for i in range(len(cut[doc_id]))]
        assert sum(ids, []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(part) == 100 for part in ids[:-1])
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 100
    whole = packing.packed_sequences(packed).collect()
    assert len(whole) == len(by_sequence) and sum(len(r.ids) for r in whole) == 4 * sum(r.length for r in rows)


def test_few_sequences_and_few_open(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 60) for _ in range(5000)]
    packed = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length long"), capacity=100)
    assert packed.select("sequence_id").distinct().count() <= 1.01 * sum(lengths) / 100 + 1
    assert packing.pack(packed.limit(0)).count() == 0


def test_best_fit_with_a_fixed_number_of_open_sequences():
    rng = random.Random(7)
    for most_open in (1, 2, 5):
        lengths = rng.sample(range(1, 1000), 300)  # all different, so that no two sequences fit equally well
        sequences = packing.OpenSequences(capacity=1000, most_open=most_open)
        fills = {}
        for length in lengths:
            sequence, offset = sequences.place(length)
            assert offset == fills.get(sequence, 0)
            fills[sequence] = offset + length
            assert sequences.n_open <= most_open
        assert sorted(fills.values()) == sorted(_fills(lengths, _best_fit(lengths, 1000, most_open)))


def _fills(lengths, places):
    fills = {}
    for length, (sequence, _) in zip(lengths, places):
        fills[sequence] = fills.get(sequence, 0) + length
    return fills.values()


def _best_fit(lengths, capacity, most_open):
    """Step-by-step best fit over a plain list of open sequences."""
    used, opened, places = [], [], []
    for length in lengths:
        fitting = [s for s in opened if used[s] + length <= capacity]
        if fitting:
            chosen = max(fitting, key=lambda s: used[s])
        else:
            chosen = len(used)
            used.append(0)
            if len(opened) == most_open and length < capacity:
                opened.remove(max(opened, key=lambda s: used[s]))
            opened.append(chosen)
        places.append((chosen, used[chosen]))
        used[chosen] += length
        if used[chosen] == capacity:
            opened.remove(chosen)
    return places
