"""Near duplicates by SimHash fingerprints, searched with BK-trees.

Each text's word shingles vote on 64 bits.  Fingerprints that differ in few bits
are linked, directly or through others.  The search runs over distinct
fingerprints only, so exact copies cost nothing.

The BK-trees are sharded: fingerprints at most d bits apart agree in all but d of
their eight bytes, so each fingerprint goes to one shard for every choice of d
bytes, keyed by the other bytes.  A shard can hold no more than 256^d distinct
fingerprints, however many documents are alike.

Null and empty texts have fingerprint zero and link like any other.  Repeated rows
share a group.  Rows without an id get the smallest id of their group, or null if
the group has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge.llm.components import connected_components
from wxforge.llm.text import folded_words, unused_name
from wxforge.operators.small_side import broadcast_if_small
from wxforge.session import ensure_checkpoint_dir

HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bits set in more than half of the shingle hashes, as a signed 64-bit number."""
    words = folded_words(text)
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    return F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64"), "long")(text)


class BKTree:
    """Fingerprints whose children hang on edges named by their distance in bits."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.edges: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at, new = 0, len(self.values)
        self.values.append(value)
        self.edges.append({})
        while at != new:
            at = self.edges[at].setdefault((self.values[at] ^ value).bit_count(), new)

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the values within ``radius`` bits; only edges within the radius are followed."""
        pending = [0] if self.values else []
        while pending:
            at = pending.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            edges = self.edges[at]
            pending.extend(edges[d] for d in range(max(distance - radius, 1), distance + radius + 1) if d in edges)


def linked_values(values: Iterable[int], radius: int) -> Iterator[tuple[int, int]]:
    """(value, smallest value it is linked to within this shard), without a row for values that stay alone or come first."""
    tree, group = BKTree(), []

    def root(at: int) -> int:
        while group[at] != at:
            group[at] = group[group[at]]
            at = group[at]
        return at

    for new, value in enumerate(sorted(values)):
        group.append(new)
        for at in tree.near(value & (1 << 64) - 1, radius):
            first, second = sorted((root(at), root(new)))
            group[second] = first
        tree.add(value & (1 << 64) - 1)
    signed = [v - (1 << 64) if v >> 63 else v for v in tree.values]
    return ((signed[at], signed[root(at)]) for at in range(len(signed)) if root(at) != at)


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (node, other) that connect all distinct ``fingerprint`` values up to ``max_distance`` bits apart."""
    keys = []
    for shard, free in enumerate(combinations(range(8), max_distance)):
        mask = ~sum(0xFF << 8 * byte for byte in free) & (1 << 64) - 1
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(shard).alias("shard"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("rest")))
    shards = (fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
              .groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for members in batch.members for link in linked_values(members.tolist(), max_distance)]
            yield pd.DataFrame(links, columns=["node", "other"], dtype="int64")

    return shards.select("members").mapInPandas(search, "node long, other long").distinct()


def text_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, fingerprint) for every row of ``documents``; ``text_key`` hashes the row's text."""
    ensure_checkpoint_dir(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                            fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()


def fingerprint_groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, group_key, component_id) for every distinct fingerprint of ``text_fingerprints``.

    ``group_key`` names the group, and ``component_id`` is its smallest doc_id.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = connected_components(fingerprint_links(distinct, max_distance))
    linked = distinct.join(nodes, distinct.fingerprint == nodes.node).select("fingerprint", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    return (distinct.join(linked.join(smallest, "component").select("fingerprint", "component", "smallest_id"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("group_key"),
                    F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("smallest_id")).alias("component_id")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, text_key, fingerprint, group_key, component_id) for every row of ``documents``."""
    prints = text_fingerprints(documents, shingle_words)
    return (prints.join(fingerprint_groups(prints, max_distance), "fingerprint")
            .select("doc_id", "text_key", "fingerprint", "group_key", "component_id"))


def one_per_group(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``documents`` with the smallest doc_id of each near-duplicate group, without repeats of a row.

    Each fingerprint is reduced to its first row before groups are looked up, so many copies of one text never meet in one task.
    """
    prints = text_fingerprints(documents, shingle_words)
    row = F.struct("doc_id", "text_key", "count")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = (prints.groupBy("fingerprint", "doc_id", "text_key").count()
             .groupBy("fingerprint").agg(F.min_by(row, rank).alias("first")).select("fingerprint", "first.*"))
    keep, text_key = unused_name(documents, "keep"), unused_name(documents, "text_key")
    first = (first.join(fingerprint_groups(prints, max_distance), "fingerprint")
             .groupBy("group_key").agg(F.min_by(row, rank).alias(keep)).select(keep))
    first = broadcast_if_small(first.checkpoint())
    kept = documents.join(first, F.col("doc_id").eqNullSafe(F.col(f"{keep}.doc_id")) & (F.xxhash64("text") == F.col(f"{keep}.text_key")))
    repeated = kept.where(F.col(f"{keep}.count") > 1).withColumn(text_key, F.col(f"{keep}.text_key")).dropDuplicates(["doc_id", text_key])
    return kept.where(F.col(f"{keep}.count") == 1).select(*documents.columns).unionByName(repeated.select(*documents.columns))
