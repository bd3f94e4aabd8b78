"""The isolation forest learns from every labelled row.  All texts are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from wxforge.llm import quality_rules


def test_every_labelled_row_counts(spark):
    """Of 9,000 labelled texts, 40 are bad; the forest must know each good one and set its threshold by all."""
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("w"), (i * 7 + F.col("id") % 50).cast("string"))))
    bad = F.col("id") % 225 == 0
    documents = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(bad, F.concat(text, F.lit(" $ # |" * 12))).otherwise(text).alias("text"))
    labels = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(bad, 0).otherwise(1).alias("quality"))
    forest = quality_rules.fit_forest(documents, labels)
    assert forest.n_points == 9000 - 40
    kept = documents.select("doc_id", quality_rules.quality_verdict(F.col("text"), forest)["kept"].alias("kept"))
    assert {r.doc_id for r in kept.where("not kept").collect()} == set(range(0, 9000, 225))
    assert quality_rules.fit_forest(documents, labels.limit(0)).threshold == float("inf")


def test_counts_of_parts_add_up_to_the_same_forest():
    points = np.random.default_rng(1).random((500, 4)) ** 4
    whole, parts = quality_rules.IsolationForest.fit(points, 20, 64, 3), quality_rules.IsolationForest.grow(4, 20, 64, 3)
    parts.settle(parts.leaf_counts(points[:100]) + parts.leaf_counts(points[100:]))
    assert parts.n_points == 500 and (whole.score(points) == parts.score(points)).all()
