"""Personal data in texts with very many values and with long words around them.  All people and addresses are made up for the test."""

import random
import time

from pyspark.sql import functions as F

from wxforge.llm import privacy

DOCUMENTS = "doc_id long, text string"


def _redacted(text, spans):
    """One span after the other, from the left."""
    pieces, done = [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= done:
            pieces += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(pieces) + text[done:]


def test_thousands_of_values_in_one_text(spark):
    text = " ".join(f"word{i} user{i}@example.com" for i in range(40_000))
    documents = spark.createDataFrame([(1, text)], DOCUMENTS)
    started = time.monotonic()
    redacted = documents.select(privacy.without_spans(F.col("text"), privacy.value_spans(F.col("text"))).alias("text")).first().text
    assert redacted == " ".join(f"word{i} [email]" for i in range(40_000))
    assert time.monotonic() - started < 30


def test_overlapping_spans_far_into_a_text(spark):
    rng = random.Random(3)
    text = "".join(rng.choice("aé😀 \n") for _ in range(5000))
    starts = [rng.randrange(4990) for _ in range(700)]
    spans = [(start, min(5000, start + rng.randrange(1, 12)), rng.choice(["ip", "card"])) for start in starts]
    spans = list({(start, end): (start, end, kind) for start, end, kind in spans}.values())
    table = spark.createDataFrame([(text, spans), (text, []), ("", [])], "text string, spans array<struct<start:int,end:int,kind:string>>")
    got = [row.text for row in table.select(privacy.without_spans(F.col("text"), F.col("spans")).alias("text")).collect()]
    assert got == [_redacted(text, spans), text, ""]


def test_contexts_are_the_nearest_whole_words(spark):
    before, after = [letter * 40 for letter in "abcdefghi"], [letter * 40 for letter in "klmnopqrs"]
    text = f"{' '.join(before)} <ann@example.com>, {' '.join(after)} bob@example.com"
    contexts = spark.createDataFrame([(text,)], "text string").select(privacy.value_contexts(F.col("text"), 8)).first()[0]
    assert [(c.kind, c.number, c.near) for c in contexts] == [("email", 0, before[1:] + after[:8]), ("email", 1, after[1:])]


def test_short_names_disclose_their_owner(spark):
    words = lambda seed: " ".join("".join(random.Random(seed * 100 + i).choices("abcdefghij", k=5)) for i in range(40))
    documents = spark.createDataFrame([(i, f"{words(i)} Li Wu li@example.com") for i in range(5)], DOCUMENTS)
    found = privacy.personal_data(documents)
    texts = {r.text for r in found.select(privacy.without_spans(F.substring("text", 1, 10_000), F.col("spans")).alias("text")).collect()}
    assert all(text.endswith(" [term] [term] [email]") for text in texts)
