"""Corpus operators against brute force and on odd rows: nulls, empty texts, repeats, empty tables.  All texts are made up."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wxforge.llm import decontamination, licenses, main_text, mixing, ngram_model, privacy, quality_rules, repeats, simhash

DOCUMENTS = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, "short"), (3, "short"), (None, "no id here")]


def _words(count, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(count))


def test_rule_statistics_and_forest():
    assert quality_rules.rule_statistics(None)[:5] == (0, 0, 0, 0, 0)
    assert quality_rules.rule_statistics("a b c\n\na b c #") == (7, 7, 1, 0, 6, 0, 2)
    stats = [quality_rules.rule_statistics(_words(80, i)) for i in range(40)]
    points = quality_rules._features(quality_rules.np.array(stats + [quality_rules.rule_statistics("ABC ## " * 60)]))
    scores = quality_rules.IsolationForest.fit(points[:40], 50, 32, 1).score(points)
    assert scores[-1] > max(scores[:40])


def test_near_duplicate_groups_match_all_pairs(spark):
    base = _words(60, 1)
    rows = ODD + [(10 + i, base if i % 3 else base.replace(base[:5], "zzzzz")) for i in range(9)] + [(30 + i, _words(40, i)) for i in range(9)]
    groups = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS))
    got = {(r.doc_id, r.text_key): r for r in groups.collect()}.values()
    for row in got:
        reached, new = {row.fingerprint}, {row.fingerprint}
        while new:
            new = {o.fingerprint for o in got for p in new if (o.fingerprint ^ p & (1 << 64) - 1).bit_count() <= 2 or o.fingerprint == p} - reached
            reached |= new
        ids = [o.doc_id for o in got if o.fingerprint in reached and o.doc_id is not None]
        assert row.component_id == min(ids, default=None)


def test_one_document_stays_of_each_group(spark):
    rows = ODD + [(100 + i, _words(60, 1)) for i in range(200)] + [(None, _words(60, 1)), (100, _words(60, 1)), (7, _words(60, 2))]
    kept = simhash.one_per_group(spark.createDataFrame([(*row, "x") for row in rows], DOCUMENTS + ", keep string"))
    assert kept.columns == ["doc_id", "text", "keep"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, None, 7, 100])


def test_questions_with_other_values_are_found(spark):
    asked = "Yesterday the farmer Anna sold 12 apples for 30 euros and then Anna bought 7 km of rope for her barn."
    renamed = asked.replace("Anna", "Bob").replace("12", "99")
    mixed = renamed[::-1].replace("boB", "lraC", 1)[::-1]
    documents = spark.createDataFrame(ODD + [(7, f"Intro. {asked}"), (8, renamed), (9, mixed)], DOCUMENTS)
    questions = spark.createDataFrame([(1, asked), (1, asked), (2, None), (3, "Too short.")], "item_id long, text string")
    found = decontamination.contaminated_documents(documents, questions).collect()
    assert sorted((r.doc_id, r.item_id, r.exact) for r in found) == [(7, 1, True), (8, 1, False)]
    assert decontamination.contaminated_documents(documents.limit(0), questions.limit(0)).count() == 0


def test_short_questions_and_names_at_sentence_starts_are_found(spark):
    mean = "Find the mean of 12, 15, 18, 21, 24 and 30."
    apples = "Anna has 12 apples. Bob gives her 7 more. How many apples does Anna have?"
    rows = [(1, f"Exercise one. {mean} Then rest."), (2, "Now find the mean of 2, 5, 8, 1, 4 and 3."), (3, "Look: What is 12 times 15? I ask."),
            (4, "what is 3 times 4"), (5, "Maria has 15 apples. Carl gives her 3 more. How many apples does Maria have?"),
            (6, "Maria has 15 apples. Carl gives her 3 more. How many apples does Peter have?"), (7, "12 15 18 21 24 30 1 2 3 4 5 6 7 8 9"),
            (8, "the capital of France"), (9, "Name the capital of France"), (10, apples.lower()), (11, "We add 7 8")]
    questions = [(1, mean), (2, "What is 12 times 15?"), (3, apples), (4, "Name the capital of France."), (5, "Add 5 6")]
    found = decontamination.contaminated_documents(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(questions, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.exact) for r in found.collect()) == [
        (1, 1, True), (2, 1, False), (3, 2, True), (4, 2, False), (5, 3, False), (9, 4, True), (10, 3, True)]


def test_search_time_grows_with_the_words_of_a_text_not_their_square(spark):
    words = _words(100_000, 5).split()
    asked = " ".join(words[-30:])
    questions = spark.createDataFrame([(1, asked)], "item_id long, text string")

    def search(texts):
        leaks = decontamination.contaminated_documents(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS).coalesce(1), questions)
        start = time.monotonic()
        found = [(r.doc_id, r.n_windows, r.exact) for r in leaks.collect()]
        return found, time.monotonic() - start

    short = [" ".join(words[at:at + 100]) for at in range(0, len(words), 100)]
    search(short)
    found, seconds = search(short)
    assert found == [(999, 23, True)]
    found, seconds_in_one = search([" ".join(words)])
    assert found == [(0, 23, True)]
    assert seconds_in_one < 5 * seconds + 2


@pytest.mark.parametrize("text", [
    None, "", "a@b.c_d@e.f", "@a@b.cc@d.e.f x@y", "1.2.3.4.5 300.1.1.1 001.002.003.0255", "+49 (30) 123-4567 ++1 23 45678 90 (",
    "4111 1111 1111 1111@x.com 4111-1111-1111-1111", "é😀 a@b.co 😀 +1 555 123 4567."])
def test_personal_data_matches_plain_patterns(spark, text):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(d) for d in value if d.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
    spans = spark.createDataFrame([(1, text)], DOCUMENTS).select(privacy.value_spans(F.coalesce("text", F.lit("")))).first()[0]
    assert [(s.kind, s.start, s.end) for s in spans] == want


def test_names_beside_a_value_are_redacted_in_their_own_spelling(spark):
    """The people and addresses are made up for the test."""
    signed = "Anna O'Brien, Smith-Jones anna@example.com Acmeworks"
    rows = [(10 + i, f"{_words(40, i)} {signed}") for i in range(5)]
    once = _words(60, 99)
    rows += [(100 + i, f"{once} {_words(1, i)} Peter Quill peter@example.com Starling") for i in range(20)]
    found = privacy.personal_data(spark.createDataFrame(rows + ODD, DOCUMENTS))
    texts = {r.doc_id: r.text for r in found.select("doc_id", privacy.without_spans(F.col("text"), F.col("spans")).alias("text")).collect()}
    for i in range(5):
        assert texts[10 + i] == f"{_words(40, i)} [term] [term], [term] [email] [term]"
    assert texts[100].endswith("Peter Quill [email] Starling")


def test_budgets_and_mix(spark):
    assert mixing.fit_budget([3, 3, 5, 8], 11) == [True, True, True, False]
    assert mixing.fit_budget([], 4) == [] and mixing.fit_budget([10], 4) == [False]
    rows = [(i, "abc"[i % 3] if i % 7 else None, 1 + i % 50) for i in range(600)] + [(None, "a", 0)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.mix_sources(table, F.col("size"), mixing.seeded_order(1, "doc_id"))
    for row in mix.groupBy("source").agg(F.max("mix.target").alias("target"), F.sum("mix.taken").alias("taken")).collect():
        assert abs(row.target - row.taken) <= 1
    assert mix.where("mix.taken > 3 * size").count() == 0


def test_repeats_match_counted_windows(spark):
    shared = _words(60, 5)
    rows = ODD + [(i, _words(30, i) + (shared if i % 2 else "") + _words(30, -i)) for i in range(10, 20)] + [(50, "ab " * 200)]
    counts = Counter(t.encode()[i:i + 200] for _, t in rows if t for i in range(len(t.encode()) - 199))
    want = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        cut = {j for i in range(len(raw) - 199) if counts[raw[i:i + 200]] > 1 for j in range(i, i + 200)}
        want.append((doc_id, len(cut), hashlib.sha256(bytes(b for i, b in enumerate(raw) if i not in cut)).hexdigest()))
    documents = spark.createDataFrame(rows, DOCUMENTS)
    got = repeats.removal_digest(documents, repeats.repeated_runs(documents))
    assert Counter((r.doc_id, r.n_removed, r.kept_sha256) for r in got.collect()) == Counter(want)


def test_language_model_counts(spark):
    documents = spark.createDataFrame([(i, "The cat sat", True) for i in range(4)] + [(9, "the dog", False), (None, None, False)],
                                      DOCUMENTS + ", learns boolean")
    rows = {r.doc_id: r for r in ngram_model.score_texts(documents).collect()}
    assert (rows[9].n_tokens, rows[9].n_known, rows[9].train_tokens) == (3, 2, 16)
    assert rows[None].n_tokens == 1 and rows[0].score > rows[0].base_score


def test_licenses_and_pages(spark):
    text = "x\nReleased under the MIT License. SPDX-License-Identifier: Apache-2.0"
    row = spark.createDataFrame([(1, text)], DOCUMENTS).select(
        licenses.phrase_places(F.col("text")).alias("places"), licenses.detections(F.col("text")).alias("notices")).first()
    assert [(p.start, p.label) for p in row.places] == [(4, "mit")]
    assert {n.label for n in row.notices} == {"mit", "apache"}
    page = ("<body><nav><a href=x>Home</a></nav><article><h1>A &amp; b</h1><p>One<br>two</p><div class='ad'>buy</div></article>"
            "<footer>f</footer>")
    assert main_text.main_text(page) == "A & b\nOne two"
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_articles_inside_flagged_elements_stay():
    long = "A long sentence of the story that goes on for a while and says what happened on that day in the town. " * 2
    body = f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{long}</p></article><footer>f</footer>"
    want = f"Title\n{long.strip()}"
    assert main_text.main_text(f"<html class='has-cookie-notice'><body>{body}</body></html>") == want
    assert main_text.main_text(f"<div class='layout with-sidebar'>{body}</div>") == want
    assert main_text.main_text(f"<div class='sidebar-layout'>{body}</div>") == want
    assert main_text.main_text(f"<svg class='a/b' width='1'/><div class='ad'/>{body}<svg><text>no</text></svg>") == want
    # Neighbours on both sides outweigh a class name; a lone advertisement stays out.
    inner = f"<article><p>{long}</p><p class='share'>{long}</p><p>{long}</p><div class='ad'>{long}</div></article>"
    assert main_text.main_text(inner) == "\n".join([long.strip()] * 3)
