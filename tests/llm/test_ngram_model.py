"""Chunks and parts of the language model.  All texts are made up for the test."""

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wxforge.llm import ngram_model


def test_many_chunks_in_one_task_are_stored_and_scored_a_few_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_model, "new_scratch_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(ngram_model, "PART_TOKENS", 1_000_000)
    n_words, n_texts = 800_000, 10
    texts = spark.range(0, n_texts, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a B "), n_words // 2).alias("text"), F.lit(True).alias("learns"))
    rows = ngram_model.score_texts(texts).collect()
    files = [pq.read_metadata(file).num_rows for file in (tmp_path / "chunks").glob("*.parquet")]
    assert sum(files) == n_texts and max(files) <= 8
    total = n_texts * (n_words + 1)
    log = lambda count: math.log10((count + 0.5) / (total + 0.5 * 4))
    want = n_words * log(n_texts * n_words // 2) + log(n_texts)
    assert sorted(r.doc_id for r in rows) == list(range(n_texts))
    assert all((r.n_tokens, r.n_known, r.train_tokens) == (n_words + 1, n_words + 1, total) for r in rows)
    assert all(math.isclose(r.base_score, want, rel_tol=1e-9) and r.score > r.base_score for r in rows)
