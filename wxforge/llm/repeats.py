"""Removal of long byte strings that occur more than once in a corpus, by prefix-free parsing.

Rolling-hash triggers cut every text into phrases, at the same places wherever the
same bytes stand.  A phrase is a run of neighbouring windows (suffixes cut to the wanted
length) whose first trigger of their own is the same.  All windows of a phrase share a
core of bytes around that trigger, and equal windows have equal cores.  So phrases whose
core stands nowhere else drop out first, without a row for each of their windows.

The other phrases form the dictionary, one entry for each distinct phrase.  Entries that
occur twice repeat as a whole.  Only where different entries share a core, at the ends
of repeated passages, are single windows compared.

Windows are compared by two 64-bit hashes, of core and window.  No structure has a fixed
size.  Null and empty texts have no bytes.  Matches never cross texts.  Repeated rows
match each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxforge.llm.text import text_or_empty
from wxforge.operators.small_side import broadcast_if_small
from wxforge.session import ensure_checkpoint_dir, new_scratch_dir

GRAM = 8
BLOCK = 1 << 20
SLICE = 500
MAX_BROADCAST_NUMBERS = 8_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Rolling:
    """Hashes of all substrings of a text, from prefix sums of a polynomial modulo 2^64."""

    powers = np.ones((2, 1), dtype=np.uint64)

    def __init__(self, raw: bytes) -> None:
        size = len(raw) + 1
        if Rolling.powers.shape[1] < size:
            steps = np.ones((2, 2 * size), dtype=np.uint64)
            steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
            Rolling.powers = np.multiply.accumulate(steps, axis=1)
        self.size = len(raw)
        self.sums = np.zeros(size, dtype=np.uint64)
        np.cumsum(_CODES[np.frombuffer(raw, dtype=np.uint8)] * Rolling.powers[0, :size - 1], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * Rolling.powers[1, starts]
        value ^= value >> np.uint64(32)
        value *= _BASE
        return value ^ value >> np.uint64(29)

    def triggers(self, reach: int) -> np.ndarray:
        """Positions whose gram hashes lowest within some ``reach`` neighbours, a power of two; no two are further apart than that."""
        at = np.arange(self.size - GRAM + 1)
        lowest = self.hashes(at, at + GRAM) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
        width = 1
        while width < reach:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        return np.unique((lowest & np.uint64(0xFFFFFFFF)).astype(np.int64))


def phrases(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, core hash and hash of every phrase of a text of at least ``length`` bytes.

    A window belongs to its first trigger that its own bytes determine: one with
    ``reach`` neighbours on either side within the window.
    """
    reach = 1 << ((length - GRAM + 3) // 3).bit_length() - 1
    rolling = Rolling(raw)
    triggers = rolling.triggers(reach)
    last = np.clip(triggers - reach + 1, -1, len(raw) - length)
    first = np.concatenate([[0], last[:-1] + 1])
    some = last >= first
    first, last, core = first[some], last[some], triggers[some] - reach + 1
    return first, last - first + 1, rolling.hashes(core, core + length - reach + 1).view(np.int64), rolling.hashes(first, last + length).view(np.int64)


def _blocks(text: str | None, length: int) -> Iterator[tuple[int, bytes]]:
    """Stretches of a text, with their places, that hold each window once."""
    raw = (text or "").encode("utf-8")
    for start in range(0, len(raw) - length + 1, BLOCK):
        yield start, raw[start:start + BLOCK + length - 1]


def text_cores(texts: DataFrame, length: int) -> DataFrame:
    """(core) of every phrase."""
    def cores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (batch[i:i + SLICE] for batch in batches for i in range(0, len(batch), SLICE)):
            found = [phrases(raw, length)[2] for text in part.text for _, raw in _blocks(text, length)]
            if found:
                yield pd.DataFrame({"core": np.concatenate(found)})

    return texts.select("text").mapInPandas(cores, "core long")


def text_phrases(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, start, n_windows, core, phrase) of every phrase."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (batch[i:i + SLICE] for batch in batches for i in range(0, len(batch), SLICE)):
            found = [(key, at, *phrases(raw, length)) for key, text in zip(part.text_key, part.text) for at, raw in _blocks(text, length)]
            if found:
                keys, places, first, count, core, phrase = zip(*found)
                sizes = [len(f) for f in first]
                yield pd.DataFrame({"text_key": np.repeat(keys, sizes), "start": np.concatenate(first) + np.repeat(places, sizes),
                                    "n_windows": np.concatenate(count), "core": np.concatenate(core), "phrase": np.concatenate(phrase)})

    return texts.mapInPandas(parse, "text_key long, start int, n_windows int, core long, phrase long")


def entry_windows(entries: DataFrame, length: int) -> DataFrame:
    """(core, window, text_key, start, copies) of every window of the entries (list of start, n_windows, core, copies) of each text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (batch[i:i + SLICE] for batch in batches for i in range(0, len(batch), SLICE)):
            for key, text, listed in zip(part.text_key, part.text, part.entries):
                raw = text.encode("utf-8")
                start, count, core, copies = (np.array([entry[name] for entry in listed]) for name in ("start", "n_windows", "core", "copies"))
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                window = np.empty(len(at), dtype=np.int64)
                for block in np.unique(at // BLOCK):
                    here, offset = at // BLOCK == block, block * BLOCK
                    places = at[here] - offset
                    window[here] = Rolling(raw[offset:offset + BLOCK + length - 1]).hashes(places, places + length).view(np.int64)
                yield pd.DataFrame({"core": np.repeat(core, count), "window": window, "text_key": key, "start": at, "copies": np.repeat(copies, count)})

    return entries.mapInPandas(cut, "core long, window long, text_key long, start int, copies long")


def _merged(spans: list) -> list[int]:
    """Flat list of starts and ends of the runs covered by (start, end) pairs."""
    runs: list[int] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1]:
            runs[-1] = max(runs[-1], end)
        else:
            runs += [start, end]
    return runs


def repeated_runs(documents: DataFrame, length: int = 200) -> DataFrame:
    """(text_key, runs) for every distinct text with bytes covered by a repeated string of ``length`` bytes, at least 16."""
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    ensure_checkpoint_dir(documents.sparkSession)
    folder = new_scratch_dir(documents.sparkSession, "repeats")

    def stored(table: DataFrame, name: str) -> DataFrame:
        """Cuts lineage like a checkpoint, but compressed."""
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return documents.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}")

    texts = documents.select(F.xxhash64("text").alias("text_key"), "text")
    shared = text_cores(texts, length).groupBy("core").count().where("count > 1").select("core")
    parse = stored(text_phrases(texts, length).join(shared, "core", "left_semi"), "parse")
    dictionary = stored(parse.groupBy("core", "phrase").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "n_windows")).alias("place")), "dictionary")
    whole = parse.join(dictionary.where("copies > 1").select("core", "phrase"), ["core", "phrase"], "left_semi")

    varied = dictionary.groupBy("core").count().where("count > 1").select("core")
    entries = (dictionary.join(varied, "core", "left_semi").groupBy("place.text_key")
               .agg(F.collect_list(F.struct("place.start", "place.n_windows", "core", "copies")).alias("entries")).checkpoint())
    once = texts.join(broadcast_if_small(entries.select("text_key")), "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
    windows = stored(entry_windows(once.join(entries, "text_key"), length), "windows")
    repeated = windows.groupBy("core", "window").agg(F.sum("copies").alias("copies")).where("copies > 1").select("core", "window")
    single = windows.where("copies = 1").join(repeated, ["core", "window"], "left_semi").withColumn("n_windows", F.lit(1))

    spans = whole.select("text_key", "start", "n_windows").unionByName(single.select("text_key", "start", "n_windows"))
    span = F.struct("start", (F.col("start") + F.col("n_windows") + length - 1).alias("end"))
    merge = F.pandas_udf(lambda column: pd.Series([_merged([(s["start"], s["end"]) for s in spans]) for spans in column]), "array<int>")
    return spans.groupBy("text_key").agg(F.collect_set(span).alias("spans")).select("text_key", merge("spans").alias("runs"))


def without_runs(raw: bytes, runs) -> bytes:
    """The bytes outside the runs."""
    edges = [0, *(runs if runs is not None else []), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def removal_digest(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document once its repeated runs are cut out."""
    def digest(texts: pd.Series, column: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(texts, column):
            raw = text.encode("utf-8")
            kept = without_runs(raw, runs)
            rows.append((len(raw), len(raw) - len(kept), 0 if runs is None else len(runs) // 2, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    cut = F.pandas_udf(digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    runs = runs.checkpoint()
    numbers = runs.agg(F.sum(F.size("runs") + 8)).first()[0] or 0
    joined = keyed.join(F.broadcast(runs) if numbers <= MAX_BROADCAST_NUMBERS else runs, "text_key", "left")
    return joined.select("doc_id", cut(text_or_empty(F.col("text")), F.col("runs")).alias("cut")).select("doc_id", "cut.*")
