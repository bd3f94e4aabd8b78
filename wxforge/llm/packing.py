"""Packing of tokenized documents into training sequences of one length.

A tokenizer splits text at white space before anything else, so the ids of a text are those
of its words in a row.  Each worker keeps the ids of words it has met and gives the tokenizer
only new ones, all in one call.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm.text import text_or_empty, unused_name
from wxforge.session import ensure_checkpoint_dir

ID_BYTES = 4
# Text taken at once, and words remembered, by one worker.  Both bound memory, not results.
SLICE_BYTES = 16_000_000
KNOWN_WORDS = 1_500_000
WORDS_A_LINE = 50


class WordIds:
    """Token ids of texts, with the ids of known words kept as bytes (little-endian, 32 bits each)."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > KNOWN_WORDS:
            self.known.clear()
        lines = list(batched(words, WORDS_A_LINE))
        for line, encoding in zip(lines, self.tokenizer.encode_batch(list(map(" ".join, lines)), add_special_tokens=False)):
            ids, places = np.array(encoding.ids, "<u4").tobytes(), encoding.offsets
            first = at = 0
            for word in line:
                at += len(word) + 1
                last = bisect_left(places, (at,), first)
                self.known[word] = ids[first * ID_BYTES:last * ID_BYTES]
                first = last

    def encode(self, texts: pa.Array, last_id: int) -> pa.Array:
        """The ids of each text as bytes, followed by ``last_id``."""
        # Splits at exactly the six ASCII white-space characters.
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        counts = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        if None in ids:
            self._learn([w for w, i in zip(distinct, ids) if i is None])
            ids = [i if i is not None else self.known[w] for w, i in zip(distinct, ids)]
        # One more "word" stands for the end of a text.
        flat = np.frombuffer(b"".join(ids) + np.uint32(last_id).tobytes(), "<u4")
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES
        lengths = np.append(lengths, 1)
        starts = np.cumsum(lengths) - lengths
        ends = np.cumsum(counts)
        order = np.insert(coded.indices.to_numpy(), ends, len(ids))
        taken = lengths[order]
        before = np.cumsum(taken) - taken
        tokens = flat[np.repeat(starts[order] - before, taken) + np.arange(taken.sum())]
        text_ends = (before + taken)[ends + np.arange(len(ends))]
        offsets = np.append(0, text_ends).astype(np.int64) * ID_BYTES
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(tokens.astype("<u4"))])


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    place = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield texts.slice(start, end - start)


def token_ids(spark: SparkSession, text: Column, tokenizer_file: str, last_id: int = 0) -> Column:
    """The token ids of a text and ``last_id`` after them, as 32-bit little-endian bytes.

    ``tokenizer_file`` is a definition in the JSON format of the ``tokenizers`` package, for a
    tokenizer that never joins characters across white space.  It is read on the driver and sent
    to the workers.  No special tokens are added; null counts as an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_ids(definition.value)
        for texts in batches:
            parts = [words.encode(part, last_id) for part in _slices(texts)]
            yield pa.concat_arrays(parts).cast(pa.binary()) if parts else pa.array([], pa.binary())

    return encode(text_or_empty(text))


def token_pieces(documents: DataFrame, ids: Column, max_tokens: int = 2048) -> DataFrame:
    """Each document's ids cut into pieces of ``max_tokens``; only the last piece may be shorter.

    Adds ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` to the other columns
    of ``documents``, whose own columns of these names are replaced.
    """
    size = max_tokens * ID_BYTES
    whole, piece = unused_name(documents, "_ids"), unused_name(documents, "_piece")
    numbers = F.sequence(F.lit(0), F.floor((F.octet_length(whole) - 1) / size).cast("int"))
    new = {"piece", "start", "length", "ids"}
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in new]
    cut = documents.withColumn(whole, ids).select(*kept, whole, F.explode(numbers).alias(piece))
    part = F.substring(F.col(whole), F.col(piece) * size + 1, F.lit(size))
    return cut.select(*kept, F.col(piece).alias("piece"), (F.col(piece).cast("long") * max_tokens).alias("start"),
                      F.least(F.lit(max_tokens), F.octet_length(whole) / ID_BYTES - F.col(piece).cast("long") * max_tokens)
                      .cast("long").alias("length"), part.alias("ids"))


class OpenSequences:
    """Best fit over a fixed number of open sequences.

    ``free`` has bit n set while an open sequence has room for n tokens, so the tightest fit is
    the lowest set bit from a piece's length on.  A piece that fits nowhere opens a sequence; if
    too many are open by then, the fullest one closes.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free, self.by_room, self.n_open, self.n_sequences = 0, {}, 0, 0

    def _take(self, room: int) -> int:
        sequences = self.by_room[room]
        sequence = sequences.pop()
        if not sequences:
            self.free ^= 1 << room
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.n_sequences
            self.n_sequences += 1
        if room > length:
            if self.n_open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_room.setdefault(room - length, []).append(sequence)
            self.free |= 1 << (room - length)
            self.n_open += 1
        return sequence, self.capacity - room


def pack(pieces: DataFrame, capacity: int = 2048, most_open: int = 8192, group_size: int = 16384) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, in as few sequences as possible.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; its other columns stay.  The pieces are
    dealt at random into groups of about ``group_size``, one task each.  Within a group the longest come
    first, so that short ones fill what is left.  A group costs at most a few part-filled sequences.
    Equal rows are packed one by one; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    own = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    place = unused_name(pieces, "_place")
    # Fixed here, so that a task run again deals and packs the same way.
    numbered = pieces.select(*[f"`{c}`" for c in own]).withColumn(place, F.monotonically_increasing_id()).checkpoint()
    groups = max(1, -(-numbered.count() // group_size))
    schema = numbered.drop(place).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        first_id = TaskContext.get().partitionId() << 32
        sequences = OpenSequences(capacity, most_open)
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            columns = [batch.column(c) for c in own]
            columns.append(pa.array([first_id + s for s, _ in placed], pa.int64()))
            columns.append(pa.array([o for _, o in placed], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, [*own, "sequence_id", "offset"])

    dealt = numbered.repartition(groups, place).sortWithinPartitions(F.desc("length"), place)
    return dealt.mapInArrow(fill, schema)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with the ids of its pieces in a row; ``packed`` has the column ``ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
