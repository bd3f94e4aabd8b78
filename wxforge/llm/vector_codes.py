"""Short codes for vectors: one codebook entry for each part of a vector, learned by ball k-means.

All parts nearest to one entry form a ball around it.  An entry that lies more than twice a
part's distance away from the part's present entry cannot be nearer to it.  So a ball's radius
names the neighbour entries that any of its parts could move to, parts near the centre (closer than
half the way to the nearest neighbour) stay without a search, and parts in the rings further out are
compared only with the neighbours that their own distance reaches.  The results equal a search of
all entries; ties go to the entry with the lower index.

Components are integers, so sums and distances are exact and do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge.llm.text import unused_name
from wxforge.session import new_scratch_dir

# Up to this size of component, squared distances are exact in double precision.
EXACT_IN_DOUBLES = 1 << 21
RING_ROWS = 256


class Codebook:
    """The entries of one part position and the distances between them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.squares = (entries * entries).sum(axis=1)
        between = self.squares[:, None] + self.squares - 2 * (entries @ entries.T)
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.gaps = np.take_along_axis(between, self.neighbours, axis=1)

    def distances(self, points: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distance of each point to the entry that its code names."""
        off = points - self.entries[codes]
        return (off * off).sum(axis=1)

    def _nearest(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """The nearest of ``candidates`` (ascending) for each point."""
        return candidates[(self.squares[candidates] - 2 * (points @ self.entries[candidates].T)).argmin(axis=1)]

    def assign(self, points: np.ndarray, codes: np.ndarray | None) -> np.ndarray:
        """The nearest entry of each point; ``codes`` are the entries they had before, if any."""
        if codes is None:
            return self._nearest(points, np.arange(len(self.entries)))
        distance, new = self.distances(points, codes), codes.copy()
        by_ball = np.argsort(codes, kind="stable")
        for ball in np.split(by_ball, np.flatnonzero(np.diff(codes[by_ball])) + 1):
            if not len(ball):
                continue
            entry = codes[ball[0]]
            # Entries within twice a part's distance, the own one included: only these can be as near.
            reach = np.searchsorted(self.gaps[entry], 4 * distance[ball], side="right")
            outside = np.flatnonzero(reach > 1)  # the rest is the stable core
            outside = outside[np.argsort(reach[outside], kind="stable")]
            for start in range(0, len(outside), RING_ROWS):
                ring = outside[start:start + RING_ROWS]
                candidates = np.sort(self.neighbours[entry, :reach[ring[-1]]])
                new[ball[ring]] = self._nearest(points[ball[ring]], candidates)
        return new


def _numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """(part, row, component) of a column of integer vectors, exact whatever their size."""
    flat = vectors.flatten().to_numpy()
    exact = np.float64 if not len(flat) or np.abs(flat.astype(np.int64)).max() < EXACT_IN_DOUBLES else object
    return flat.astype(exact).reshape(len(vectors), parts, -1).swapaxes(0, 1)


def _codes(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, parts).T.astype(np.int64)


def _assigner(books: list[np.ndarray], own: list[str], started: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks: dict[type, list[Codebook]] = {}
        for batch in batches:
            points = _numbers(batch.column("vector"), len(books))
            kind = points.dtype.type
            if kind not in codebooks:
                codebooks[kind] = [Codebook(entries.astype(kind)) for entries in books]
            before = _codes(batch.column("code"), len(books)) if started else [None] * len(books)
            codes = [book.assign(p, c) for book, p, c in zip(codebooks[kind], points, before)]
            errors = sum(book.distances(p, c) for book, p, c in zip(codebooks[kind], points, codes))
            coded = np.array(codes, np.uint8).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), pa.array([row.tobytes() for row in coded], pa.binary()),
                 pa.array([int(e) for e in errors], pa.int64())], [*own, "code", "error"])
    return assign


def _sums(coded: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(part, entry, n, s0, s1, ...): how many parts each used entry has, and their sums by component."""
    width = books[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(books), max(map(len, books)), width + 1), np.int64)
        for batch in batches:
            for part, (points, codes) in enumerate(zip(_numbers(batch.column("vector"), len(books)), _codes(batch.column("code"), len(books)))):
                np.add.at(totals[part], codes, np.column_stack([np.ones(len(codes), np.int64), points.astype(np.int64)]))
        part, entry = np.nonzero(totals[:, :, 0])
        used = totals[part, entry].T
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, used)], names)

    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]
    partial = coded.select("vector", "code").mapInArrow(add, ", ".join(f"{c} long" for c in names))
    return partial.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names[2:]])


def whole_vectors(table: DataFrame, vector: Column, scale: int = 1024) -> DataFrame:
    """Rows whose vector has only finite components, with ``vector`` as integers floor(scale * x).

    A component too large for a 32-bit integer raises an error.
    """
    kept = [f"`{c}`" for c in table.columns if c.lower() != "vector"]
    raw = unused_name(table, "_vector")
    finite = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform(raw, lambda x: F.floor(x * scale).cast("int")))
    return (table.withColumn(raw, vector.cast("array<double>")).select(*kept, whole.alias("vector"))
            .where(F.col("vector").isNotNull()))


def encode_vectors(vectors: DataFrame, order: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """(``vectors`` with ``code`` and ``error``, the codebooks).

    ``vectors`` has an integer column ``vector`` (see ``whole_vectors``) that is cut into ``parts`` equal
    parts.  Each codebook starts as the parts of the first ``entries`` rows by ``order``, at most 256.  Every
    round assigns all parts to their nearest entry and moves each entry to the rounded-down mean of its
    parts; an entry without parts stays.  ``code`` has one byte a part, ``error`` is the squared distance.

    Vectors that are empty or of another length than the first row's are left out.  Repeated rows each count.
    An empty table gives an empty result and no codebooks.  Each round's codes are written below
    ``spark.checkpoint.dir``, so that a lost executor costs no earlier round.
    """
    spark = vectors.sparkSession
    own = [c for c in vectors.columns if c.lower() not in ("code", "error")]
    vectors = vectors.select(*[f"`{c}`" for c in own]).where(F.size("vector") > 0)
    first = [row.vector for row in vectors.orderBy(order, "vector").limit(entries).collect()]  # at most 256 rows
    schema = vectors.withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema
    if not first:
        return spark.createDataFrame([], schema), []
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components have no {parts} equal parts")
    vectors = vectors.where(F.size("vector") == width)
    books = list(np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts).swapaxes(0, 1))
    folder = new_scratch_dir(spark, "vector-codes")
    coded = vectors
    for number in range(rounds):
        coded.mapInArrow(_assigner(books, own, number > 0), schema).write.parquet(f"{folder}/round-{number}")
        coded = spark.read.schema(schema).parquet(f"{folder}/round-{number}")
        books = [book.copy() for book in books]
        for part, entry, n, *sums in _sums(coded, books).collect():  # one row for each entry in use
            books[part][entry] = np.array(sums) // n
    return coded.mapInArrow(_assigner(books, own, rounds > 0), schema), books
