"""Quality rules with an isolation forest over the rule statistics.

Two fixed rules reject a document outright (too few words, mostly repeated
words).  For the rest, an isolation forest measures how few random splits
separate a document's statistics from ordinary ones; the score above which a
document counts as an anomaly is calibrated on labelled rows.  Both use every
labelled row.

Null and empty texts have no words and fail the first rule.  Repeated rows get
equal verdicts.  Without labelled rows only the fixed rules apply.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
N_FEATURES = 4
SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines"]
VERDICT_TYPE = ", ".join(f"{name} long" for name in STATISTICS) + ", base_failed boolean, anomaly double, kept boolean"


def _all_but(kept: bytes) -> bytes:
    return bytes(b for b in range(256) if b not in kept)


_NOT_SPACE, _NOT_SYMBOL = _all_but(b" \t\n\x0b\x0c\r"), _all_but(SYMBOLS)
_NOT_UPPER = _all_but(bytes(range(ord("A"), ord("Z") + 1)))


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the list."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def rule_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in STATISTICS for one whole text."""
    text = text or ""
    raw = text.encode("utf-8")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - len(raw.translate(None, _NOT_SPACE)),
        len(raw.translate(None, _NOT_SYMBOL)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(raw.translate(None, _NOT_UPPER)),
        len(lines),
    )


def _features(stats: np.ndarray) -> np.ndarray:
    """Rates from 0 to 1 that do not depend on a text's length."""
    words, chars, symbols, dup_lines, repeats, upper, lines = (stats[:, i].astype(float) for i in range(stats.shape[1]))
    words, chars, lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack([np.minimum(symbols / words, 1), dup_lines / lines, repeats / words, upper / chars])


def _base_failed(stats: np.ndarray) -> np.ndarray:
    return (stats[:, 0] < MIN_WORDS) | (100 * stats[:, 4] > MAX_REPEAT_PERCENT * stats[:, 0])


def _unsplit_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search among n points."""
    many = np.maximum(n, 2).astype(float)
    return np.where(np.less(n, 2), 0.0, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many)


@dataclass
class IsolationForest:
    """Complete trees of random cuts; each leaf holds the path length of the points in it.

    Cuts fall anywhere in the unit cube, so that small differences between ordinary rows
    isolate nobody.  As they do not depend on the points, any number of tasks can count
    points in leaves, and the sums make the same forest as all points in one place.
    """

    features: np.ndarray
    cuts: np.ndarray
    depths: np.ndarray
    n_points: int = 0
    threshold: float = float("inf")

    @classmethod
    def grow(cls, n_features: int, n_trees: int, n_leaves: int, seed: int) -> IsolationForest:
        """Trees without points; the number of leaves is a power of two."""
        rng = np.random.default_rng(seed)
        features = rng.integers(n_features, size=(n_trees, n_leaves - 1))
        cuts, low, high = np.zeros(features.shape), np.zeros((n_trees, 1, n_features)), np.ones((n_trees, 1, n_features))
        first = 0
        while first < n_leaves - 1:
            nodes = slice(first, 2 * first + 1)
            cut_here = np.arange(n_features) == features[:, nodes, None]
            cuts[:, nodes] = rng.uniform(low[cut_here], high[cut_here]).reshape(n_trees, -1)
            at = cuts[:, nodes, None]
            low, high = (np.stack(sides, axis=2).reshape(n_trees, -1, n_features)
                         for sides in ((low, np.where(cut_here, at, low)), (np.where(cut_here, at, high), high)))
            first = 2 * first + 1
        return cls(features.astype(np.int8), cuts, np.zeros((n_trees, n_leaves)))

    @classmethod
    def fit(cls, points: np.ndarray, n_trees: int, n_leaves: int, seed: int) -> IsolationForest:
        forest = cls.grow(points.shape[1], n_trees, n_leaves, seed)
        forest.settle(forest.leaf_counts(points))
        return forest

    def leaves(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf of every point."""
        rows, n_inner = np.arange(len(points)), self.cuts.shape[1]
        for feature, cut in zip(self.features, self.cuts):
            at = np.zeros(len(points), dtype=int)
            for _ in range(self.depths.shape[1].bit_length() - 1):
                at = 2 * at + 1 + (points[rows, feature[at]] > cut[at])
            yield at - n_inner

    def leaf_counts(self, points: np.ndarray) -> np.ndarray:
        return np.array([np.bincount(leaf, minlength=self.depths.shape[1]) for leaf in self.leaves(points)])

    def settle(self, counts: np.ndarray) -> None:
        """Take the path lengths from the number of points in each leaf; a path ends where at most one point is left."""
        n_trees, n_leaves = counts.shape
        height = n_leaves.bit_length() - 1
        self.n_points, self.depths = int(counts[0].sum()), height + _unsplit_depth(counts)
        for level in range(height - 1, -1, -1):
            inside = counts.reshape(n_trees, 2**level, -1).sum(axis=2)
            self.depths = np.where(np.repeat(inside <= 1, n_leaves >> level, axis=1), level, self.depths)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1 in steps of 0.00001; short paths score high."""
        if not self.n_points or not len(points):
            return np.zeros(len(points))
        total = sum(depth[leaf] for depth, leaf in zip(self.depths, self.leaves(points)))
        return np.round(2.0 ** (-total / len(self.depths) / max(float(_unsplit_depth(self.n_points)), 1e-9)), 5)


def best_threshold(scores: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray, good_weight: float) -> float:
    """The cut that catches most bad rows, where each share of lost good rows costs ``good_weight`` times as much.

    Takes each different score once, with the number of good and of bad rows that have it.
    """
    if not n_good.sum() or not n_bad.sum():
        return float("inf")
    order = np.argsort(-scores)
    ranked = scores[order]
    gain = np.cumsum(n_bad[order]) / n_bad.sum() - good_weight * np.cumsum(n_good[order]) / n_good.sum()
    at = int(np.argmax(gain))
    if gain[at] <= 0:
        return float("inf")
    return float((ranked[at] + ranked[at + 1]) / 2 if at + 1 < len(ranked) else ranked[at])


def fit_forest(documents: DataFrame, labels: DataFrame, n_trees: int = 100, n_leaves: int = 1024, good_weight: float = 3.0,
               seed: int = 17) -> IsolationForest:
    """Fit on all labelled documents that pass the fixed rules.

    The trees see rows labelled good, so that frequent junk cannot pass for
    ordinary text; the threshold is calibrated on good and bad rows.  Tasks count
    rows by leaf, then by score; only these sums reach the driver.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    quality = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    statistics = F.pandas_udf(lambda texts: pd.Series([list(rule_statistics(t)) for t in texts]), "array<long>")
    labelled = documents.select("doc_id", statistics("text").alias("stats")).join(quality, "doc_id").select("quality", "stats").checkpoint()
    forest = IsolationForest.grow(N_FEATURES, n_trees, n_leaves, seed)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            if len(batch):
                stats = np.array(batch.stats.tolist())
                passed = ~_base_failed(stats)
                yield _features(stats)[passed], batch.quality.to_numpy()[passed] == 1

    def by_leaf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for points, good in judged(batches):
            counts = forest.leaf_counts(points[good]).ravel()
            yield pd.DataFrame({"leaf": np.flatnonzero(counts), "n": counts[counts > 0]})

    def by_score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for points, good in judged(batches):
            yield pd.DataFrame({"score": forest.score(points), "good": good.astype(int), "bad": (~good).astype(int)})

    filled = labelled.mapInPandas(by_leaf, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(forest.depths.size, dtype=np.int64)
    counts[filled.leaf.to_numpy(dtype=int)] = filled.n
    forest.settle(counts.reshape(forest.depths.shape))
    scores = (labelled.mapInPandas(by_score, "score double, good long, bad long").groupBy("score")
              .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toPandas())
    forest.threshold = best_threshold(scores.score.to_numpy(), scores.good.to_numpy(), scores.bad.to_numpy(), good_weight)
    return forest


def quality_verdict(text: Column, forest: IsolationForest) -> Column:
    """A struct of the rule statistics, the anomaly score and whether the document is kept."""

    def judge(texts: pd.Series) -> pd.DataFrame:
        stats = np.array([rule_statistics(t) for t in texts], dtype=np.int64).reshape(-1, len(STATISTICS))
        failed, anomaly = _base_failed(stats), forest.score(_features(stats))
        return pd.DataFrame(stats, columns=STATISTICS).assign(
            base_failed=failed, anomaly=anomaly, kept=~failed & (anomaly <= forest.threshold))

    return F.pandas_udf(judge, VERDICT_TYPE)(text)
