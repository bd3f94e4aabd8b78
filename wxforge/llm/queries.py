"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm import (compression, decontamination, licenses, main_text, mixing, ngram_model, packing, privacy, quality_rules, repeats,
                         simhash, vector_codes)
from wxforge.llm.text import text_or_empty, word_count
from wxforge.operators.small_side import broadcast_if_small
from wxforge.session import ensure_checkpoint_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and the keep-or-drop verdict of every document."""
    documents = _table(spark, root, "documents")
    forest = quality_rules.fit_forest(documents, _table(spark, root, "labels"))
    verdict = quality_rules.quality_verdict(documents.text, forest)
    judged = documents.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark question, with the questions they hold."""
    leaks = decontamination.contaminated_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return leaks.drop("text_key").distinct()


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = privacy.personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    values = F.filter("spans", lambda s: s.kind != privacy.TERM)
    of_kind = lambda kind: F.filter("spans", lambda s: s.kind == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(values), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    documents = _table(spark, root, "documents")
    ensure_checkpoint_dir(spark)
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             mixing.seeded_order(17, "doc_id", "text").alias("order")).checkpoint()
    return mixing.mix_sources(sized, F.col("size"), F.col("order")).select("doc_id", "mix.*")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The compression classifier's quality score of every document; a fifth of the labelled ids is held out."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = compression.fit_classifier(documents, _table(spark, root, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), compression.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    text = text_or_empty(F.col("text"))
    found = _table(spark, root, "documents").select(
        "doc_id", F.regexp_count(text, F.lit(licenses.WORD)).cast("long").alias("n_words"),
        licenses.phrase_places(text).alias("places"), licenses.detections(text).alias("notices"))
    starts, base = F.col("places.start"), F.col("places.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    confidence = F.coalesce(F.array_max("notices.confidence"), F.when(F.size("places") > 0, 0.5).otherwise(0.0))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
                        F.array_max(starts).cast("long").alias("last_word"), joined(base).alias("base_labels"),
                        joined(F.concat(base, F.col("notices.label"))).alias("labels"), confidence.alias("score"))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, root, "pages")
    return (pages.select("page_id", "url", main_text.main_text_column(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings that occur elsewhere."""
    documents = _table(spark, root, "documents")
    return repeats.removal_digest(documents, repeats.repeated_runs(documents, length=200))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; a fifth of the documents is held out from learning."""
    documents = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = ngram_model.score_texts(documents.select("doc_id", "text", (~held_out).alias("learns")))
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pack_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens.

    ``tokenizer_file`` defaults to the word-splitting vocabulary in the folder that TOKENIZER_DIR names.
    """
    documents = _table(spark, root, "documents").select("doc_id", "text")
    ids = packing.token_ids(spark, F.col("text"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.token_pieces(documents, ids).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces)


def encode_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A four-byte code for every embedding, with its error and the error of all embeddings of its label."""
    vectors = vector_codes.whole_vectors(_table(spark, root, "embeddings"), F.col("embedding")).select("vec_id", "label", "vector")
    coded, books = vector_codes.encode_vectors(vectors, "vec_id")
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    coded = coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    return (coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
