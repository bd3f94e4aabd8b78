"""Language-model scores from a log-frequency Bloom filter.

A word's probability mixes its frequency with its frequency after the word before it.
Word counts are exact.  Pair counts are quantised to powers of two and live in a Bloom
filter: a pair seen n times is entered once for each level up to 1 + log2(n), and a
lookup probes the levels until one is missing.

Texts are tokenised in chunks of bounded size, each with its own small vocabulary, so
that only distinct words travel.  The filter consists of parts, one for each slice of
the hashes; more text makes more parts, not larger ones.  Each chunk sends its distinct
words and pairs to their parts once and gets a count back for each word and one byte for
each pair.  A task holds one chunk or one part at a time, and stored files hold few
chunks, so its memory does not grow with the text.

A text's tokens are its words, with only A-Z lower-cased, and one end.  Null and empty
texts have just the end.  Repeated rows get equal scores, and rows without an id keep
a null id.  Without training texts every word counts as unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxforge.llm.text import folded_words
from wxforge.session import new_scratch_dir

END = b"\n"
CHUNK_TOKENS, PART_TOKENS, CHUNKS_PER_FILE = 750_000, 2_000_000, 8
BITS_PER_ENTRY, PROBES = 12, 4
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

CHUNK_TYPE = ("chunk long, doc_ids array<string>, learns array<boolean>, lengths array<int>, tokens array<int>, "
              "words array<long>, counts array<int>")


def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of texts as positions in the chunk's own vocabulary, with each word's count among the learning texts."""
    number = TaskContext.get().partitionId() << 33

    def chunk() -> pd.DataFrame:
        tokens = np.concatenate(texts)
        learning = np.concatenate([t for t, learn in zip(texts, learns) if learn] or [tokens[:0]])
        words = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], dtype=np.uint64).view(np.int64)
        return pd.DataFrame({"chunk": [number], "doc_ids": [doc_ids], "learns": [learns], "lengths": [[len(t) for t in texts]],
                             "tokens": [tokens], "words": [words], "counts": [np.bincount(learning, minlength=len(words)).astype(np.int32)]})

    vocabulary, texts, doc_ids, learns, size = {}, [], [], [], 0
    for batch in batches:
        for doc_id, learn, text in zip(batch.doc_id, batch.learns, batch.text):
            words = folded_words(text) + [END]
            if texts and size + len(words) > CHUNK_TOKENS:
                yield chunk()
                vocabulary, texts, doc_ids, learns, size, number = {}, [], [], [], 0, number + 1
            texts.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], dtype=np.int32))
            doc_ids.append(doc_id)
            learns.append(bool(learn))
            size += len(words)
    if texts:
        yield chunk()


def _pairs(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token, an end before the first, and the hashes of both together."""
    before = np.roll(tokens, 1)
    before[np.cumsum(lengths) - lengths] = tokens[-1]
    hashes = words.view(np.uint64)
    pairs = (hashes[before] * _MIX[0] ^ hashes[tokens]) * _MIX[1]
    return before, pairs ^ pairs >> np.uint64(31)


def _bits(pairs: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """Filter positions of each pair at a level."""
    first = (pairs + np.uint64(level)) * _MIX[2]
    second = (first ^ first >> np.uint64(29)) * _MIX[0] | np.uint64(1)
    for probe in range(PROBES):
        yield ((first + np.uint64(probe) * second) >> np.uint64(20)) % np.uint64(size)


def build_part(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter of one part: each pair once for every level up to its own."""
    levels = np.log2(counts).astype(int) + 1
    size = max(64, BITS_PER_ENTRY * int(levels.sum()) // 8 * 8)
    filled = np.zeros(size, dtype=bool)
    for level in range(1, levels.max(initial=0) + 1):
        for at in _bits(pairs[levels >= level], level, size):
            filled[at] = True
    return np.packbits(filled, bitorder="little").tobytes()


def probe_part(part: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The highest level of each pair; 0 if the pair was not seen."""
    found, alive = np.zeros(len(pairs), dtype=np.uint8), np.arange(len(pairs))
    for level in range(1, 64):
        hit = np.ones(len(alive), dtype=bool)
        for at in _bits(pairs[alive], level, 8 * len(part)):
            hit &= part[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
        alive = alive[hit]
        if not len(alive):
            break
        found[alive] = level
    return found


def _pieces(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The bytes of the pieces that begin at zero and at each of ``starts``."""
    return [piece.tobytes() for piece in np.split(values, starts)]


def count_by_part(chunks: DataFrame, n_parts: int) -> DataFrame:
    """(chunk, part, totals, levels, learned, distinct): what each part knows of each chunk's words and pairs.

    ``totals`` holds the count of each of the chunk's words in the part, ``levels`` the level of each of its pairs,
    both by hash.  ``learned`` and ``distinct`` add up to all learned tokens and all different ones.
    """
    edges = np.array([part * 2**64 // n_parts for part in range(1, n_parts)], dtype=np.uint64)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pairs, place = np.unique(_pairs(row.words, row.tokens, row.lengths)[1], return_inverse=True)
                seen = np.bincount(place[np.repeat(row.learns.astype(bool), row.lengths)], minlength=len(pairs)).astype(np.int32)
                order = np.argsort(row.words.view(np.uint64))
                words, counts = row.words.view(np.uint64)[order], row.counts[order]
                of_pairs, of_words = np.searchsorted(pairs, edges), np.searchsorted(words, edges)
                yield pd.DataFrame({"chunk": row.chunk, "part": np.arange(n_parts), "words": _pieces(words, of_words),
                                    "counts": _pieces(counts, of_words), "pairs": _pieces(pairs, of_pairs), "seen": _pieces(seen, of_pairs)})

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        def summed(keys: str, counts: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            starts = np.cumsum([len(piece) // 8 for piece in asked[keys]])[:-1]
            distinct, place = np.unique(np.frombuffer(b"".join(asked[keys]), dtype=np.uint64), return_inverse=True)
            total = np.bincount(place, weights=np.frombuffer(b"".join(asked[counts]), dtype=np.int32), minlength=len(distinct))
            return distinct, total.astype(np.int64), place, starts

        pairs, seen, place, starts = summed("pairs", "seen")
        part = np.frombuffer(build_part(pairs[seen > 0], seen[seen > 0]), dtype=np.uint8)
        levels = _pieces(probe_part(part, pairs)[place], starts)
        _, total, place, starts = summed("words", "counts")
        first = np.arange(len(asked)) == 0
        return pd.DataFrame({"chunk": asked.chunk, "part": asked.part, "totals": _pieces(total[place], starts), "levels": levels,
                             "learned": first * total.sum(), "distinct": first * np.count_nonzero(total)})

    asked = chunks.mapInPandas(ask, "chunk long, part int, words binary, counts binary, pairs binary, seen binary")
    return asked.groupBy("part").applyInPandas(answer, "chunk long, part int, totals binary, levels binary, learned long, distinct long")


def score_texts(documents: DataFrame, pair_weight: float = 0.2) -> DataFrame:
    """(doc_id, learns, n_tokens, n_known, train_tokens, base_score, score) for every row of (doc_id, text, learns).

    The model learns from the rows where ``learns`` is true.  Both scores are base-10
    logarithms of the text's probability, ``base_score`` by word frequencies alone.
    """
    spark, folder = documents.sparkSession, new_scratch_dir(documents.sparkSession, "ngrams")

    def stored(table: DataFrame, name: str, **options: int) -> DataFrame:
        table.write.options(compression="zstd", **options).parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "learns", "text")
    chunks = stored(texts.mapInPandas(tokenise, CHUNK_TYPE), "chunks", maxRecordsPerFile=CHUNKS_PER_FILE)
    n_tokens = chunks.agg(F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()[0]
    known = stored(count_by_part(chunks.drop("doc_ids"), max(1, -(-n_tokens // PART_TOKENS))), "known")
    learned, distinct = known.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    unseen_total = learned + 0.5 * (distinct + 1)

    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, answers = next(chunk.itertuples()), answers.sort_values("part")
        total = np.zeros(len(row.words))
        total[np.argsort(row.words.view(np.uint64))] = np.frombuffer(b"".join(answers.totals), dtype=np.int64)
        before, pairs = _pairs(row.words, row.tokens, row.lengths)
        count, context = total[row.tokens], total[before]
        single = (count + 0.5) / unseen_total
        _, place = np.unique(pairs, return_inverse=True)
        level = np.frombuffer(b"".join(answers.levels), dtype=np.uint8).astype(float)
        middle = np.where(level > 0, 1.5 * 2 ** (level - 1) - 0.5, 0)
        seen = np.minimum(middle[place], np.minimum(count, context))
        mixed = pair_weight * seen / np.maximum(context, 1) + (1 - pair_weight) * single
        starts = np.cumsum(row.lengths) - row.lengths
        return pd.DataFrame({
            "doc_id": row.doc_ids, "learns": row.learns.astype(bool), "n_tokens": row.lengths.astype(np.int64),
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(single), starts),
            "score": np.add.reduceat(np.log10(np.where(context > 0, mixed, single)), starts)})

    schema = "doc_id string, learns boolean, n_tokens long, n_known long, base_score double, score double"
    answers = known.select("chunk", "part", "totals", "levels")
    scored = chunks.drop("counts").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(score, schema)
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), "learns", "n_tokens", "n_known",
                         F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score")
