"""The compression classifier on texts made up for the test."""

import random

from pyspark.sql import functions as F

from wxforge.llm import compression

GOOD, BAD = "the river runs past an old mill where people meet".split(), "buy cheap pills now click here win cash prize".split()


def _text(words, count, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(count))


def test_samples_come_from_all_over_a_text():
    text = "".join(chr(97 + i) * 1024 for i in range(26))
    assert [chunk[:1] for chunk in compression.spread_samples(text, 6)] == [b"a", b"f", b"k", b"p", b"u", b"z"]
    assert compression.spread_samples("ab", 6) == [b"ab"] and compression.spread_samples(None, 6) == []


def test_held_out_texts_are_told_apart_by_what_stands_far_into_them(spark):
    """Every text begins with the same 24,000 characters; only what follows tells good from bad."""
    opening = ("0123456789 " * 2200)[:24_000]
    rows = [(i, opening + _text(GOOD if i % 2 else BAD, 6000, i)) for i in range(80)] + [(None, None), (100, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = compression.fit_classifier(documents, labels)
    scores = {r.doc_id: r.score for r in documents.select("doc_id", compression.quality_score(F.col("text"), model).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(60, 80))
    assert all(0 <= score <= 1 for score in scores.values())


def test_without_labels_every_text_gets_the_same_score(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for given, share in ((labels.limit(0), 0.5), (labels, 0.99)):
        model = compression.fit_classifier(documents, given)
        assert all(abs(score - share) < 1e-9 for score in model.probability(["x", None]))
