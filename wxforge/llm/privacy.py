"""Personal data: patterns, and terms that give their owners away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  A term near such a value can identify its owner even when the value is
gone, so the corpus tells how much each term discloses: the share of all its
occurrences that lie near one value.  Terms above a threshold, seen with the value
in several documents, are removed or generalised like the value itself.

Positions count code points from zero; ends are exclusive.  Null and empty texts
hold nothing.  Repeated rows get equal results, and near copies of one text count
once.  Everything runs on built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge.llm.components import connected_components
from wxforge.llm.text import SIGNS, plain_text, plain_words, text_or_empty
from wxforge.operators.small_side import broadcast_if_small
from wxforge.session import ensure_checkpoint_dir

# A run of characters is entered only at its start, or where the last match ended:
# the same matches, without trying every position of a long run.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"
CONTEXT_TYPE = "array<struct<value_key:bigint,kind:string,number:int,near:array<string>,valid:boolean>>"
TERM = "term"
ANY_SIGNS = "[" + "".join(f"\\{sign}" if sign.isascii() else sign for sign in SIGNS) + "]*+"
BANDS, BAND_HASHES = 6, 3
BLOCK, PAGE = 256, 1024


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """The mod-10 check over all digits, every second one from the right doubled."""
    def weight(digit: Column, at: Column) -> Column:
        doubled = 2 * digit.cast("int")
        return F.when(at % 2 == 0, digit.cast("int")).when(doubled > 9, doubled - 9).otherwise(doubled)

    digits = F.split(F.reverse(_digits(value)), "")
    return F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), weight), F.lit(0), lambda a, b: a + b) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")),
    "card": lambda value: F.when(F.length(_digits(value)).between(13, 19), _passes_luhn(value)).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _before_each(values: Column, merge) -> Column:
    """For each of the integers, those before it merged, from zero.

    ``values`` is read once for each of its elements, so it should be bound by ``_let``.
    Built in blocks, as an array grows by being copied.
    """
    def grow(block: Column, first: Column) -> Column:
        step = lambda done, value: F.struct(merge(done.all, value).alias("all"), F.concat(done.each, F.array(done.all)).alias("each"))
        return F.aggregate(block, F.struct(first.alias("all"), F.array().cast("array<int>").alias("each")), step, lambda done: done.each)

    blocks = F.transform(F.sequence(F.lit(0), F.size(values) - 1, F.lit(BLOCK)), lambda start: F.transform(
        F.sequence(start, F.least(start + BLOCK, F.size(values)) - 1), lambda at: F.get(values, at)))
    firsts = lambda blocks: grow(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge)), F.lit(0))
    return F.when(F.size(values) > 0, _let(blocks, lambda blocks: F.flatten(F.zip_with(blocks, firsts(blocks), grow)))).otherwise(
        F.array().cast("array<int>"))


def _sums_before(values: Column) -> Column:
    return _before_each(values, lambda a, b: a + b)


def pattern_spans(text: Column, kind: str, pattern: Column) -> Column:
    """All leftmost non-overlapping matches, located by the lengths of the text between them."""
    def located(parts: Column) -> Column:
        def span(part: Column, before: Column) -> Column:
            start = before + part.gap
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(part.value)).alias("end"), part.value.alias("value"))

        return _let(F.transform(parts, lambda part: part.gap + F.length(part.value)), lambda lengths: F.zip_with(parts, _sums_before(lengths), span))

    parts = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    return _let(F.filter(parts, lambda part: part.value.isNotNull()), located).cast(SPAN_TYPE)


def _may_hold(text: Column, kind: str) -> Column:
    return F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]")


def value_spans(text: Column) -> Column:
    """Valid values of every kind, by kind as listed in KINDS, then by start."""
    def spans(kind: str) -> Column:
        found = F.filter(pattern_spans(text, kind, F.lit(KINDS[kind])), lambda span: VALID[kind](span.value))
        return F.when(_may_hold(text, kind), found).otherwise(F.array().cast(SPAN_TYPE))

    return F.concat(*[spans(kind) for kind in KINDS])


def value_contexts(text: Column, words_around: int) -> Column:
    """For each valid value its key, kind, number among the matches of its kind, and the nearest words on either side.

    Matches of the same kind are no words; however long words are, they are whole.
    """
    def contexts(kind: str) -> Column:
        def context(words: Column, counts: Column, value: Column, at: Column) -> Column:
            near = F.transform(F.sequence(F.lit(-words_around), F.lit(words_around - 1)), lambda step: F.get(words, F.get(counts, at + 1) + step))
            return F.struct(F.xxhash64(F.lit(kind), value).alias("value_key"), F.lit(kind).alias("kind"), at.alias("number"),
                            F.filter(near, lambda word: word.isNotNull()).alias("near"), VALID[kind](value).alias("valid"))

        pattern = F.lit(KINDS[kind])
        within = lambda values, gaps: _let(F.flatten(gaps), lambda words: _let(F.transform(gaps, F.size), lambda sizes: _let(
            _sums_before(sizes), lambda counts: F.transform(values, lambda value, at: context(words, counts, value, at)))))
        found = _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda values: F.when(
            F.exists(values, VALID[kind]), _let(F.transform(F.split(text, pattern, -1), lambda gap: plain_words(plain_text(gap))),
                                                lambda gaps: within(values, gaps))))
        return F.coalesce(F.when(_may_hold(text, kind), F.filter(found, lambda c: c.valid)), F.array().cast(CONTEXT_TYPE))

    return F.concat(*[contexts(kind) for kind in KINDS])


def _word_matches(documents: DataFrame, terms: DataFrame, block_rows: int) -> DataFrame:
    """(doc_id, text_key, term) for each occurrence of a term; the terms are broadcast in blocks of at most ``block_rows``."""
    blocks = max(1, -(-terms.count() // block_rows))
    words = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode_outer(plain_words(plain_text(F.col("text")))).alias("term"))
    return reduce(DataFrame.unionByName, [
        words.join(F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block)), "term") for block in range(blocks)])


def _sketch(text: Column) -> Column:
    """One hash per band of smallest shingle hashes: texts that share most of their three-word runs share one, others hardly ever."""
    shingles = lambda words: F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))
    smallest = lambda runs, seed: F.array_min(F.transform(runs, lambda run: F.xxhash64(run, F.lit(seed))))
    return _let(plain_words(plain_text(text)), lambda words: _let(shingles(words), lambda runs: F.array(*[
        F.xxhash64(F.lit(band), *[smallest(runs, band * BAND_HASHES + k) for k in range(BAND_HASHES)]) for band in range(BANDS)])))


def _near_copies(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Of the texts with these hashes (text_key), all but one of each group of near copies."""
    text = text_or_empty(F.col("text"))
    links = (documents.select(F.xxhash64(text).alias("text_key"), text.alias("text")).join(broadcast_if_small(keys), "text_key", "left_semi")
             .select(F.col("text_key").alias("node"), F.explode(_sketch(F.col("text"))).alias("other")).distinct())
    groups = connected_components(links).join(keys, F.col("node") == F.col("text_key"))
    return keys.join(groups.groupBy("component").agg(F.min("text_key").alias("text_key")), "text_key", "left_anti").checkpoint()


def disclosing_terms(documents: DataFrame, min_share: float = 0.8, min_contexts: int = 3, words_around: int = 8,
                     block_rows: int = 1_000_000) -> DataFrame:
    """Terms (term, kind) of whose occurrences at least ``min_share`` lie within ``words_around`` words of one value.

    A term must stand near the value in at least ``min_contexts`` different texts.  Of
    near copies of one text, only one counts: they prove nothing.
    The logarithm of the share against the value's own frequency is the information
    that the term gives about it, so a high share of a rare value is a high disclosure.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = text_or_empty(F.col("text"))
    seen = (documents.select(F.xxhash64(text).alias("text_key"), F.explode(_let(text, lambda text: value_contexts(text, words_around))).alias("context"))
            .select("text_key", "context.*").distinct().checkpoint())
    shared = seen.groupBy("value_key").agg(F.count_distinct("text_key").alias("texts")).where(F.col("texts") >= min_contexts)
    seen = seen.join(shared, "value_key", "left_semi")
    keys = seen.select("text_key").distinct().checkpoint()
    copies = _near_copies(documents, keys)
    near = (seen.join(copies, "text_key", "left_anti").select("value_key", "kind", "text_key", F.explode(F.array_distinct("near")).alias("term"))
            .where(F.col("term").rlike(r"^(?=.*\p{L})[\p{L}\p{N}]{2,}$"))
            .groupBy("value_key", "kind", "term", "text_key").count()
            .groupBy("value_key", "kind", "term").agg(F.count("*").alias("texts"), F.sum("count").alias("near"))
            .where(F.col("texts") >= min_contexts)
            .groupBy("term").agg(F.max("near").alias("near"), F.max_by("kind", "near").alias("kind")).checkpoint())
    if near.isEmpty():
        return near.select("term", "kind")
    occurrences = (_word_matches(documents, near.select("term"), block_rows).groupBy("doc_id", "text_key", "term").count()
                   .groupBy("text_key", "term").agg(F.max("count").alias("count"))
                   .join(copies, "text_key", "left_anti").groupBy("term").agg(F.sum("count").alias("count")))
    return near.join(occurrences, "term").where(F.col("near") >= min_share * F.col("count")).select("term", "kind").checkpoint()


def personal_data(documents: DataFrame, spans: str = "spans", block_rows: int = 1_000_000, **disclosure) -> DataFrame:
    """``documents`` with an array column ``spans`` of values and disclosing terms; ``disclosure`` goes to disclosing_terms."""
    ensure_checkpoint_dir(documents.sparkSession)
    text = text_or_empty(F.col("text"))
    terms = disclosing_terms(documents, block_rows=block_rows, **disclosure)
    if terms.isEmpty():
        return documents.withColumn(spans, _let(text, value_spans))
    # Terms are words without signs; in the text, signs may stand between their letters.  Longer terms go first.
    spelling = lambda term: F.array_join(F.regexp_extract_all(term, F.lit("(?s)."), F.lit(0)), ANY_SIGNS)
    held = (_word_matches(documents, terms.select("term"), block_rows).groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct((-F.length("term")).alias("order"), "term")).alias("terms"))
            .withColumn("terms", F.array_join(F.transform(F.array_sort("terms"), lambda held: spelling(held.term)), "|")))
    keyed = documents.withColumn(spans, F.xxhash64("text"))
    joined = keyed.join(held, keyed["doc_id"].eqNullSafe(held["doc_id"]) & (keyed[spans] == held["text_key"]), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), held["terms"], F.lit(r")(?![\p{L}\p{N}])"))
    term_spans = F.when(held["terms"].isNotNull(), pattern_spans(text, TERM, pattern)).otherwise(F.array().cast(SPAN_TYPE))
    return joined.select(*[keyed[name] for name in documents.columns if name != spans],
                         F.concat(_let(text, value_spans), term_spans).alias(spans))


def without_spans(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its kind in square brackets."""
    def redact(pages: Column, ordered: Column, done: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            """The characters from start to end, found by their page instead of from the start of the text."""
            of_page = lambda page: F.substring(F.get(pages, page), F.greatest(start - page * PAGE, F.lit(0)) + 1,
                                               F.least(end - page * PAGE, F.lit(PAGE)) - F.greatest(start - page * PAGE, F.lit(0)))
            page_of = lambda at: F.floor(at / PAGE).cast("int")
            return F.when(start < end, F.array_join(F.transform(F.sequence(page_of(start), page_of(end - 1)), of_page), "")).otherwise("")

        piece = lambda span, at: F.when(span.start >= F.get(done, at), F.concat(between(F.get(done, at), span.start), F.lit("["), span.kind, F.lit("]"))).otherwise("")
        return F.concat(F.array_join(F.transform(ordered, piece), ""), between(F.array_max(ordered.end), F.length(text)))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s.start.alias("start"), (-s.end).alias("longest"), s.end.alias("end"), s.kind.alias("kind"))))
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    latest_end = lambda ends: _before_each(ends, lambda a, b: F.greatest(a, b))
    redacted = _let(pages, lambda pages: _let(ordered, lambda ordered: _let(_let(ordered.end, latest_end), lambda done: redact(pages, ordered, done))))
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
