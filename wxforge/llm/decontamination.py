"""Benchmark questions leaked into documents, also with other numbers, names or units.

Texts are reduced to templates: a number, a name and a unit behind a number become
typed placeholders; case and punctuation are dropped.  As a capital at the start of a
sentence may or may not begin a name, there is one template with these words and one
with placeholders for them.  Windows of template words and of plain words are joined by
hash.  Along one alignment of document and question, every replaced value must stand for
one value of the question.

Rows without text match nothing; rows without an id are reported with a null id.
Repeated rows are reported once.  A question shorter than one window is a window of its
own.  Windows made of placeholders say little: with other values, a question is found
only by several of its own words; word for word, it is always found.
Everything runs on built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge.llm.text import plain_text, plain_words, text_or_empty
from wxforge.session import ensure_checkpoint_dir

NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons oz lb lbs ml l liter liters litre litres "
         "second seconds minute minutes hour hours day days week weeks month months year years percent euro euros dollar dollars").split()

NAME_PATTERN = r"\p{Lu}(?<=[\p{Ll},] \p{Lu})\p{Ll}+"
CAPITALISED_PATTERN = r"\p{Lu}(?<![\p{L}\p{N}]\p{Lu})\p{Ll}+"
NUMBER_PATTERN = rf"[0-9](?<![\p{{L}}\p{{N}}][0-9])[0-9]*(?=(?:{'|'.join(UNITS)})?(?: |$))"
UNIT_PATTERN = rf"\x02( ?)(?:{'|'.join(UNITS)})(?= |$)"


def _template(text: Column, names: str) -> Column:
    plain = plain_text(F.regexp_replace(text, names, NAME))
    numbered = F.regexp_replace(F.regexp_replace(plain, NUMBER_PATTERN, NUMBER), UNIT_PATTERN, f"{NUMBER}$1{UNIT}")
    return F.when(plain.rlike("[0-9]"), numbered).otherwise(plain)


def _word_forms(texts: DataFrame, key: str) -> DataFrame:
    """The plain words of each text, and those of both templates; all three have the same length."""
    text = F.col("text")
    return (texts.select(key, text_or_empty(text).alias("text"))
            .select(key, F.xxhash64("text").alias("text_key"), plain_words(plain_text(text)).alias("plain"),
                    plain_words(_template(text, NAME_PATTERN)).alias("words"), plain_words(_template(text, CAPITALISED_PATTERN)).alias("masked")))


def benchmark_windows(benchmark: DataFrame, width: int, min_literals: int) -> DataFrame:
    """One row per different form of each window of each distinct question.

    ``telling_windows`` counts the places whose template has at least two words of its own, and
    ``needed_literals`` is how many different ones a match with other values must cover.
    """
    literals = lambda words: F.array_distinct(F.filter(words, lambda word: ~word.rlike("[\x01\x02\x03]")))
    cut = lambda words: F.slice(words, F.col("item_at") + 1, F.col("width"))
    questions = (_word_forms(benchmark, "item_id").dropDuplicates(["item_id", "text_key"]).where(F.size("plain") > 0)
                 .withColumn("width", F.least(F.size("plain"), F.lit(width))).withColumn("item_windows", F.size("plain") - F.col("width") + 1))
    places = questions.withColumn("item_at", F.explode(F.sequence(F.lit(0), F.col("item_windows") - 1)))
    forms = (places.withColumn("item_words", cut(F.col("plain")))
             .withColumn("form", F.explode(F.array_distinct(F.array("item_words", cut(F.col("words")), cut(F.col("masked"))))))
             .withColumn("literals", literals(F.col("form"))).withColumn("same", F.col("form") == F.col("item_words"))
             .where(F.col("same") | (F.size("literals") >= 2)))
    telling = (forms.where(F.size("literals") >= 2).groupBy(F.col("item_id").alias("of"), F.col("text_key").alias("of_key"))
               .agg(F.count_distinct("item_at").alias("telling_windows")))
    own = F.greatest(F.lit(3), F.least(F.lit(min_literals), F.size(literals(F.col("masked")))))
    return (forms.join(telling, F.col("item_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")), "left")
            .select("item_id", F.col("text_key").alias("item_key"), F.xxhash64("form").alias("window"), "item_at", "item_windows", "width",
                    "item_words", "literals", F.coalesce("telling_windows", F.lit(0)).alias("telling_windows"), own.alias("needed_literals")))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, width: int = 8, min_literals: int = 5,
                           min_windows: int = 6, min_share: float = 0.5, block_rows: int = 1_000_000) -> DataFrame:
    """(doc_id, text_key, item_id, n_windows, item_windows, exact) for each document that holds a question.

    A question counts as held if ``min_windows`` of its windows, or ``min_share`` of
    them, lie at one alignment.  ``text_key`` is the hash of the document's text.
    The question windows are broadcast in blocks of at most ``block_rows`` rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    questions = benchmark_windows(benchmark, width, min_literals).checkpoint()
    blocks = max(1, -(-questions.count() // block_rows))
    widths = [width, *sorted(row.width for row in questions.select("width").distinct().collect() if row.width < width)]
    forms = F.array_distinct(F.array("plain", "words", "masked"))
    # No higher-order function may stand before the join: Spark would then copy the whole text for each of its windows.
    cut = lambda words: F.slice(words, F.col("doc_at") + 1, F.col("found_width"))
    windows = (_word_forms(documents, "doc_id").withColumn("form", F.explode(forms)).withColumn("found_width", F.explode(F.array(*map(F.lit, widths))))
               .select("doc_id", "text_key", "plain", "found_width", "form", F.posexplode("form").alias("doc_at", "word"))
               .select("doc_id", "text_key", "doc_at", cut("plain").alias("found_words"), F.xxhash64(cut("form")).alias("window")))
    changed = F.filter(F.arrays_zip(F.col("item_words").alias("asked"), F.col("found_words").alias("found")),
                       lambda pair: ~pair.asked.eqNullSafe(pair.found))
    matches = reduce(DataFrame.unionByName, [
        windows.join(F.broadcast(questions.where(F.pmod(F.xxhash64("item_key", "item_at"), F.lit(blocks)) == block)), "window")
        .select("doc_id", "text_key", "item_id", "item_key", "item_windows", "telling_windows", "needed_literals", "item_at", "literals",
                (F.col("doc_at") - F.col("item_at")).alias("shift"), changed.alias("changed"))
        for block in range(blocks)])
    aligned = (matches.groupBy("doc_id", "text_key", "item_id", "item_key", "item_windows", "telling_windows", "needed_literals", "shift")
               .agg(F.size(F.collect_set("item_at")).alias("n_windows"), F.array_distinct(F.flatten(F.collect_set("changed"))).alias("changed"),
                    F.size(F.collect_set(F.when(F.size("changed") == 0, F.col("item_at")))).alias("same_windows"),
                    F.size(F.array_distinct(F.flatten(F.collect_set("literals")))).alias("n_literals")))
    enough = lambda found, of: found >= F.least(F.lit(min_windows), F.ceil(min_share * of))
    consistent = F.size("changed") == F.size(F.array_distinct("changed.asked"))
    with_other_values = enough(F.col("n_windows"), F.col("telling_windows")) & (F.col("n_literals") >= F.col("needed_literals")) & consistent
    return (aligned.where(enough(F.col("same_windows"), F.col("item_windows")) | with_other_values).groupBy("doc_id", "text_key", "item_id")
            .agg(F.max("n_windows").alias("n_windows"), F.max_by("item_windows", "n_windows").alias("item_windows"),
                 F.max(F.size("changed") == 0).alias("exact")))
