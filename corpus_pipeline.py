"""Turns raw documents into a training mix: filter, deduplicate, decontaminate, redact, then mix the sources.

Each stage takes (spark, docs, root) and returns the documents it keeps.  ``run``
stores every stage's result below ``spark.checkpoint.dir`` and reads it back, so
that a lost executor or a failed stage does not cost the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm import decontamination, mixing, privacy, quality_rules, simhash
from wxforge.llm.text import unused_name, word_count
from wxforge.operators.small_side import broadcast_if_small
from wxforge.session import ensure_checkpoint_dir, new_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that a fixed rule or the isolation forest rejects."""
    forest = quality_rules.fit_forest(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(quality_rules.quality_verdict(docs["text"], forest)["kept"])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark question."""
    ensure_checkpoint_dir(spark)
    leaks = decontamination.contaminated_documents(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("leaked_id"), F.col("text_key").alias("leaked_key")).distinct().checkpoint()
    same = docs["doc_id"].eqNullSafe(leaks["leaked_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == leaks["leaked_key"])
    return docs.join(broadcast_if_small(leaks), same, "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data, and terms that disclose it, by their kind; ``n_chars`` follows the new text."""
    spans = unused_name(docs, "spans")
    found = privacy.personal_data(docs, spans)
    redacted = found.withColumn("text", privacy.without_spans(F.col("text"), F.col(spans))).drop(spans)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents the mix takes; ``copies`` says how many times each is to be read."""
    mix, copies = unused_name(docs, "mix"), unused_name(docs, "copies")
    mixed = mixing.mix_sources(docs, word_count(F.col("text")), mixing.seeded_order(17, "doc_id", "text"), name=mix)
    taken = mixed.where(F.col(f"{mix}.taken") > 0)
    return taken.withColumn(copies, (F.col(f"{mix}.taken") / F.col(f"{mix}.size")).cast("int")).drop(mix)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_per_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table below ``root``."""
    root = root.rstrip("/")
    folder = new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
