"""Writers: idempotent appends, atomic replaces, ledgers and the quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.sources.tables import current_version, path_exists, read_parquet, table_path, table_versions


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def assign_ids(df: DataFrame, existing_ids: DataFrame, column: str = "id") -> DataFrame:
    """Give new rows ids above every stored id, increasing with load order.

    Only the ``id`` column of the stored table is scanned (one max); the new
    ids come from ``monotonically_increasing_id`` so no global sort is needed.
    """
    base = existing_ids.agg(F.coalesce(F.max(column), F.lit(0)).alias("_base")).first()["_base"]
    return df.withColumn(column, F.lit(base).cast("long") + F.monotonically_increasing_id() + 1)


def append_table(df: DataFrame, location: str, table: str) -> None:
    """Append rows to the table ``<location>/<table>.parquet``, creating it if absent."""
    append_rows(df, table_path(location, table))


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to the current version of the table at ``path``."""
    df.write.mode("append").parquet(current_version(df.sparkSession, path))


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df`` in one step, and return where the previous version stays.

    The new content is written completely to a folder of its own.  One rename then gives that folder the name of
    the newest version, which ``read_parquet`` and the appends of this module go by.  A run that is stopped before
    that leaves the table as it was, and readers see the old rows or the new ones, never none.  Earlier versions are
    kept.  On object stores, where a rename is a copy, keep such tables in a format with atomic overwrite instead.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    previous = current_version(spark, path)
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    df.write.parquet(staging)
    new = f"{path}.version-{len(table_versions(spark, path)) + 1:08d}-{uuid.uuid4().hex[:8]}" if path_exists(spark, previous) else path
    fs, source = _fs(spark, staging)
    if not fs.rename(source, _fs(spark, new)[1]):
        raise RuntimeError(f"could not move {staging} to {new}")
    return previous


def land_responses(df: DataFrame, store: str) -> DataFrame:
    """Store landed payloads partitioned by kind and month, leaving stored (key, month) pairs alone.

    Returns the rows written.  The anti join runs before the write, so a rerun
    over the same input writes nothing.
    """
    spark = df.sparkSession
    stored = read_parquet(spark, store, None) if path_exists(spark, store) else None
    new = df
    if stored is not None:
        new = df.join(stored.select("kind", "key", "month").distinct(), ["kind", "key", "month"], "left_anti")
    new = new.persist()
    new.write.mode("append").partitionBy("kind", "month").parquet(store)
    return new


def write_slug_map(pairs: DataFrame, path: str) -> None:
    """Write name-to-slug pairs as one JSON object with unescaped Unicode.

    The pairs are one per prefecture of the area tree, a fixed reference list,
    so the single output row is bounded.
    """
    obj = pairs.agg(F.to_json(F.map_from_entries(
        F.array_sort(F.collect_list(F.struct("name", "slug"))))).alias("value"))
    obj.coalesce(1).write.mode("overwrite").text(path)


def record_keys(keys: DataFrame, ledger: str, column: str) -> DataFrame:
    """Add finished or rejected names to a ledger, once each.  Call after the data is written."""
    spark = keys.sparkSession
    new = keys.select(column).where(F.col(column).isNotNull()).distinct()
    if path_exists(spark, ledger):
        new = new.join(spark.read.parquet(ledger).select(column), column, "left_anti")
    new = new.persist()
    new.write.mode("append").parquet(ledger)
    return new


class LoadFailures(ValueError):
    """Raised by a loader run with ``on_error="raise"`` when some input fails."""


def check_failures(failed: DataFrame, on_error: str, what: str) -> None:
    """With ``on_error="raise"``, stop before anything is written if ``failed`` has rows.

    ``"quarantine"`` (the default everywhere) lets the loader keep the failures
    in the quarantine table instead.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError(f"on_error must be 'quarantine' or 'raise', not {on_error!r}")
    if on_error == "raise" and not failed.isEmpty():
        sample = [tuple(r) for r in failed.limit(5).collect()]  # at most five rows, for the message
        raise LoadFailures(f"{what}: input has failures, for example {sample}")


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Shape failed records as quarantine rows; missing identity columns become null."""
    out = df if "body" in df.columns else df.withColumn("body", F.lit(None).cast("string"))
    if "body_digest" not in out.columns:
        out = out.withColumn("body_digest", F.sha2(F.col("body"), 256))
    cols = []
    for f in schemas.QUARANTINE.fields:
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name) if f.name in out.columns
                    else F.lit(None).cast(f.dataType).alias(f.name))
    return out.where(F.col("reason").isNotNull()).select(*cols)


def quarantine(df: DataFrame, path: str, skip_stored: bool = False) -> DataFrame:
    """Append failed payloads with their reason, body kept.

    With ``skip_stored`` a record already quarantined (same identity and
    reason) is not appended again, so a replayed batch adds nothing.
    """
    rows = quarantine_rows(df)
    spark = df.sparkSession
    if skip_stored and path_exists(spark, path):
        keys = ["kind", "key", "month", "status", "fetched_at", "body_digest", "reason"]
        stored = spark.read.schema(schemas.QUARANTINE).parquet(path).select(*keys)
        rows = rows.join(stored, [rows[k].eqNullSafe(stored[k]) for k in keys], "left_anti")
    rows.write.mode("append").parquet(path)
    return rows
