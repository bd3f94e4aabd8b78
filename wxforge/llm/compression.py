"""A quality classifier from compression: which dictionary, of good or of bad text, makes a text smaller?

Zstandard dictionaries are built from labelled good and bad documents.  Every text
is compressed with both, in chunks small enough for the dictionary to matter
throughout.  The normalised difference of the sizes, with the compression ratio
beside it, becomes a probability by logistic regression on other labelled rows.

Null and empty texts have no difference and get a score like any other text.
Repeated rows get equal scores.  If one class has no labelled rows, every text gets
the share of good labels, or 0.5 without labels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxforge.session import ensure_checkpoint_dir

LEVEL, CHUNK = 3, 4096


def _chunks(raw: bytes, size: int = CHUNK) -> list[bytes]:
    return [raw[i:i + size] for i in range(0, len(raw), size)]


def spread_samples(text: str | None, count: int, size: int = 1024) -> list[bytes]:
    """Up to ``count`` chunks of a text at even distances, from its first to its last."""
    chunks = _chunks((text or "").encode("utf-8"), size)
    return [chunks[at] for at in np.unique(np.linspace(0, len(chunks) - 1, min(count, len(chunks))).round().astype(int))]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass
class CompressionClassifier:
    good: bytes = b""
    bad: bytes = b""
    weights: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Normalised size difference, compression ratio, their product and one, for each text."""
        sizes = np.zeros((len(texts), 3))
        compressors = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                                write_dict_id=False) for d in (self.good, self.bad)]
        for row, text in enumerate(texts):
            raw = (text or "").encode("utf-8")
            pieces = _chunks(raw)
            sizes[row] = [*(sum(len(c.compress(piece)) for piece in pieces) for c in compressors), len(raw)]
        good, bad, length = sizes.T
        difference = (bad - good) / np.maximum(bad + good, 1)
        ratio = (bad + good) / np.maximum(2 * length, 1)
        return np.column_stack([10 * difference, ratio, 10 * difference * ratio, np.ones(len(texts))])

    def probability(self, texts: list[str | None]) -> np.ndarray:
        if not self.good:
            return np.full(len(texts), 1 / (1 + np.exp(-self.weights[-1])))
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _logistic(points: np.ndarray, good: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Newton's method with a small ridge."""
    weights = np.zeros(points.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        slope = points.T @ (good - p) - penalty * weights
        step = np.linalg.solve((points.T * (p * (1 - p))) @ points + penalty * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_classifier(documents: DataFrame, labels: DataFrame, max_per_class: int = 2000, samples_per_text: int = 20,
                   dictionary_bytes: int = 65_536, seed: int = 17) -> CompressionClassifier:
    """Fit on at most ``max_per_class`` labelled rows of either class, chosen by a seeded hash of their id.

    Rows of even hash build the dictionaries, from ``samples_per_text`` chunks all over
    each text.  The others calibrate the score by the features of their whole texts.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    order = F.xxhash64("doc_id", F.lit(seed))
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    ids = [chosen.where(F.col("quality") == quality).orderBy(order, "doc_id").limit(max_per_class) for quality in (0, 1)]
    ranked = Window.partitionBy("quality").orderBy("order", "text_key")
    keyed = documents.select("doc_id", "text").join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id").select(
        "quality", order.alias("order"), F.xxhash64("text").alias("text_key"), "text")
    rows = keyed.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= max_per_class).drop("place").checkpoint()
    counts = {row.quality: row["count"] for row in rows.groupBy("quality").count().collect()}
    if len(counts) < 2:
        share = np.clip(next(iter(counts), 0.5), 0.01, 0.99)
        return CompressionClassifier(weights=np.array([0, 0, 0, np.log(share / (1 - share))]))
    sample = F.pandas_udf(lambda texts: pd.Series([spread_samples(text, samples_per_text) for text in texts]), "array<binary>")
    sampled = rows.select("quality", "order", (F.col("order") % 2 == 0).alias("builds"), "text_key", sample("text").alias("samples"))
    drawn = sampled.orderBy("order", "text_key").collect()

    def samples(quality: int) -> list[bytes]:
        of_class = [row for row in drawn if row.quality == quality]
        return [bytes(chunk) for row in [row for row in of_class if row.builds] or of_class for chunk in row.samples]

    model = CompressionClassifier(*(_dictionary(samples(quality), dictionary_bytes) for quality in (1, 0)))
    features = F.pandas_udf(lambda texts: pd.Series(list(model.features(texts.tolist()))), "array<double>")
    held = rows if len({row.quality for row in drawn if not row.builds}) < 2 else rows.where(F.col("order") % 2 != 0)
    points = held.select("quality", features("text").alias("features")).collect()
    model.weights = _logistic(np.array([row.features for row in points]), np.array([row.quality == 1 for row in points], dtype=float))
    return model


def quality_score(text: Column, model: CompressionClassifier) -> Column:
    """The probability that a text would be labelled good."""
    return F.pandas_udf(lambda texts: pd.Series(model.probability(texts.tolist())), "double")(text)
