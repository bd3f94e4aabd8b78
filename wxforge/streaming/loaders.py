"""Structured Streaming forms of the loaders.

Each stream reads the landed-responses table as files arrive, and each
micro-batch runs the batch operators through ``foreachBatch``: decode,
quarantine failures, anti-join against everything already stored, append.
Progress lives in the checkpoint; the target table itself is the
deduplication state, so a replayed batch appends nothing and no watermark
ever drops a late answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxforge import schemas
from wxforge.operators import areas as area_ops, hourly, responses as resp
from wxforge.operators.conform import conform, split_violations
from wxforge.plans.common import AS_OF, TZ
from wxforge.plans.daily import DAILY_COLUMNS, daily_rows_to_load
from wxforge.plans.hourly import failed_hours
from wxforge.sinks import tables as sinks
from wxforge.sources.tables import read_parquet, stream_source_path
from wxforge.functions.weather import wall_clock

HOURLY = schemas.HOURLY_COLUMNS


def read_response_stream(spark: SparkSession, path: str, kind: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed-responses table as a stream of new files (optionally one kind)."""
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(stream_source_path(spark, path))
    return df.where(F.col("kind") == kind) if kind else df


def stored_union(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """All rows of the stored tables (read again for every batch)."""
    frames = [read_parquet(spark, p, schema) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``handler`` per micro-batch; with ``available_now`` consume what has landed and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def _bounded(stored: DataFrame, batch: DataFrame, column: str, stored_column: str) -> DataFrame:
    """Limit the stored side to the batch's range of ``column`` so the scan prunes by date."""
    lo_hi = batch.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if lo_hi["lo"] is None:
        return stored.limit(0)
    return stored.where(F.col(stored_column).between(lo_hi["lo"], lo_hi["hi"]))


def daily_page_stream(spark: SparkSession, source: str, target: str, checkpoint: str, quarantine_path: str,
                      stored_paths: list[str] | None = None, as_of=AS_OF, now: dt.datetime | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each new area-day of arriving daily month pages to ``target`` once.

    ``stored_paths`` are the tables a day must be absent from (default: the
    target alone).  Failed pages go to the quarantine per batch.
    """
    stored_paths = list(stored_paths or [target])
    if target not in stored_paths:
        stored_paths.append(target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages_df = resp.with_digest(batch).persist()
        sinks.quarantine(resp.failed_responses(pages_df), quarantine_path, skip_stored=True)
        weather = stored_union(spark, stored_paths, schemas.WEATHER)
        rows = daily_rows_to_load(pages_df, weather, as_of)
        stamped = sinks.assign_ids(
            rows.withColumn("update_time", wall_clock(now or dt.datetime.now())), weather)
        sinks.append_rows(stamped.select(*schemas.WEATHER.fieldNames()), target)
        pages_df.unpersist()

    stream = read_response_stream(spark, source, "daily_page", max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def _hourly_append(spark: SparkSession, rows: DataFrame, stored_paths: list[str], target: str,
                   quarantine_path: str, now: dt.datetime | None) -> None:
    stored = stored_union(spark, stored_paths, schemas.WEATHER_HOUR)
    rows = rows.persist()
    new = hourly.new_hours(rows, _bounded(stored, rows, "obs_time", "obs_time"))
    ok, bad = split_violations(conform(new, "weather_hour", now or dt.datetime.now()))
    sinks.append_rows(sinks.assign_ids(ok, stored).select(*schemas.WEATHER_HOUR.fieldNames()), target)
    sinks.quarantine(failed_hours(bad), quarantine_path, skip_stored=True)
    rows.unpersist()


def history_stream(spark: SparkSession, source: str, area_tree: DataFrame, target: str, checkpoint: str,
                   quarantine_path: str, stored_paths: list[str] | None = None, tz: str = TZ,
                   now: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Append each new city-hour of arriving archive answers once, area-coded.

    Areas without exactly one city-level match are quarantined per batch.
    """
    stored_paths = list(stored_paths or [target])
    if target not in stored_paths:
        stored_paths.append(target)
    level2 = area_ops.areas_at_level(area_ops.tree_nodes(area_tree), 2).select("code", "name").persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        history = resp.with_digest(batch).persist()
        sinks.quarantine(resp.failed_responses(history), quarantine_path, skip_stored=True)
        decoded = hourly.decode_history(history, tz)
        names = history.where(F.col("status") == 200).select(F.col("key").alias("name")).distinct()
        matched = area_ops.match_area_unique(names, level2).withColumnRenamed("name", "area").persist()
        sinks.quarantine(matched.where(F.col("status") != "unique").select(
            F.lit("history").alias("kind"), F.col("area").alias("key"),
            F.concat(F.lit("area "), F.col("status")).alias("reason")), quarantine_path, skip_stored=True)
        unique = matched.where(F.col("status") == "unique").select("area", F.col("code").alias("_code"))
        coded = decoded.join(unique, "area").withColumn("code", F.col("_code")).drop("_code")
        _hourly_append(spark, hourly.pick_per_hour(coded, latest=False), stored_paths, target, quarantine_path, now)
        matched.unpersist()
        history.unpersist()

    stream = read_response_stream(spark, source, "history", max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def realtime_stream(spark: SparkSession, source: str, cities: DataFrame, target: str, checkpoint: str,
                    quarantine_path: str, stored_paths: list[str] | None = None, allow: list[str] | None = None,
                    now: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Append each polled real-time observation once per city-hour; late rows are accepted."""
    stored_paths = list(stored_paths or [target])
    if target not in stored_paths:
        stored_paths.append(target)
    if allow is None:
        allowed = cities.select(F.col("location_name_zh").alias("area")).distinct()
    else:
        allowed = spark.createDataFrame([(a,) for a in allow], "area string")
    allowed = allowed.persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers = resp.with_digest(batch).persist()
        sinks.quarantine(resp.failed_responses(answers), quarantine_path, skip_stored=True)
        decoded = hourly.decode_realtime(answers, cities).join(allowed, "area", "left_semi")
        _hourly_append(spark, hourly.pick_per_hour(decoded, latest=False), stored_paths, target, quarantine_path, now)
        answers.unpersist()

    stream = read_response_stream(spark, source, "realtime", max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def quarantine_stream(spark: SparkSession, source: str, quarantine_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Route each failed response to the quarantine once, body kept."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        failed = resp.failed_responses(batch)
        sinks.quarantine(failed, quarantine_path, skip_stored=True)

    stream = read_response_stream(spark, source, None, max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)
