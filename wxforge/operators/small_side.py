"""Joins of a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(table: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``table`` with a broadcast hint if its counted rows allow one; else Spark shuffles both sides.

    A hint keeps the large side from being shuffled by the join key, which would send a busy
    key to one task.  Pass a stored or checkpointed table, as it is counted first.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
