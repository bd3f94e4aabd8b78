"""Streaming loaders and their whole-table runs.

The ``stream_*`` functions consume every landed response of a table folder
once (trigger ``availableNow``) into fresh tables below the checkpoint root,
and return what was appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxforge import schemas
from wxforge.plans import daily as daily_plans, hourly as hourly_plans, responses as response_plans
from wxforge.plans.common import AS_OF
from wxforge.session import new_scratch_dir
from wxforge.sources.tables import Tables, table_path
from wxforge.streaming.loaders import (
    daily_page_stream, history_stream, quarantine_stream, realtime_stream, read_response_stream, run_stream,
)

__all__ = ["daily_page_stream", "history_stream", "quarantine_stream", "realtime_stream",
           "read_response_stream", "run_stream", "stream_daily_pages", "stream_history_archive",
           "stream_realtime", "stream_failed_responses"]


def _scratch(spark: SparkSession, label: str) -> dict:
    base = new_scratch_dir(spark, label)
    return {"target": f"{base}/target", "checkpoint": f"{base}/checkpoint", "quarantine": f"{base}/quarantine"}


def stream_daily_pages(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Stream the landed daily pages of ``root`` into a new table; return the appended area-days."""
    s = _scratch(spark, "stream-daily")
    q = daily_page_stream(spark, table_path(root, "responses"), s["target"], s["checkpoint"], s["quarantine"],
                          stored_paths=[table_path(root, "weather")], as_of=as_of)
    q.awaitTermination()
    return spark.read.schema(schemas.WEATHER).parquet(s["target"]).select(
        "area_name", "wdate", "max_temp", "min_temp", "weather", "wind")


def stream_history_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed archive of ``root`` into a new table; return the appended city-hours."""
    s = _scratch(spark, "stream-history")
    t = Tables(spark, root)
    q = history_stream(spark, table_path(root, "responses"), t.area_tree, s["target"], s["checkpoint"],
                       s["quarantine"], stored_paths=[table_path(root, "weather_hour")])
    q.awaitTermination()
    return spark.read.schema(schemas.WEATHER_HOUR).parquet(s["target"]).select("area", "code", "obs_time", "source")


def stream_realtime(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed real-time answers of ``root`` into a new table; return the appended city-hours."""
    s = _scratch(spark, "stream-realtime")
    t = Tables(spark, root)
    q = realtime_stream(spark, table_path(root, "responses"), t.city_list, s["target"], s["checkpoint"],
                        s["quarantine"], stored_paths=[table_path(root, "weather_hour")])
    q.awaitTermination()
    return spark.read.schema(schemas.WEATHER_HOUR).parquet(s["target"]).select("area", "obs_time", "source", "code")


def stream_failed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stream all landed responses of ``root`` through the quarantine; return its rows."""
    s = _scratch(spark, "stream-quarantine")
    q = quarantine_stream(spark, table_path(root, "responses"), s["quarantine"], s["checkpoint"])
    q.awaitTermination()
    return spark.read.schema(schemas.QUARANTINE).parquet(s["quarantine"]).select(
        "kind", "key", "month", "status", "fetched_at", "reason")


# Reference SQL (DuckDB): once the whole table has been consumed, each stream has appended exactly
# the rows its batch counterpart computes.
STREAM_DAILY_PAGES_SQL = daily_plans.LOAD_DAILY_PAGES_SQL
STREAM_HISTORY_ARCHIVE_SQL = (
    "SELECT area, code, obs_time, source FROM (" + hourly_plans.LOAD_HISTORY_ARCHIVE_SQL + ")")
STREAM_REALTIME_SQL = "SELECT area, obs_time, source, code FROM (" + hourly_plans.LOAD_REALTIME_BATCH_SQL + ")"
STREAM_FAILED_RESPONSES_SQL = response_plans.QUARANTINE_FAILED_RESPONSES_SQL
