"""Loads from files to tables and files, for data that was fetched before the landed-responses table existed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.operators import hourly, responses as resp
from wxforge.operators.small_side import broadcast_if_small
from wxforge.plans.common import TZ
from wxforge.plans.hourly import archive_area_codes
from wxforge.plans.stations import append_resolved, new_station_rows, rejected_query_names
from wxforge.session import ensure_checkpoint_dir
from wxforge.sinks import tables as sinks
from wxforge.sinks.files import append_hourly_csv
from wxforge.sources.files import read_archive_responses, read_hourly_csv, read_place_dump, read_station_seeds
from wxforge.sources.tables import Tables, path_exists, read_parquet


def _without_observations(history: DataFrame) -> DataFrame:
    """Archive answers that give no row, with the reason: ``not_json``, or ``no_observations`` also for an empty list."""
    empty = F.size(F.from_json("body", schemas.HISTORY_BODY)["observations"]) == 0
    reason = F.coalesce(F.col("reason"), F.when(empty, F.lit("no_observations")))
    return resp.classify_responses(history).withColumn("reason", reason).where(F.col("reason").isNotNull())


def run_import_archive(spark: SparkSession, folder: str, area_tree: DataFrame, csv_path: str, quarantine_path: str, tz: str = TZ) -> DataFrame:
    """Append archive files laid out as ``<folder>/<city>/<year>-<month>.json`` to the hourly CSV file at ``csv_path``.

    Cities that the CSV file holds already are skipped, so a second run adds nothing.  Every observation becomes a row,
    repeats included.  Files without observations and cities whose name matches no area, or several, go to the quarantine.
    Returns the rows written.
    """
    ensure_checkpoint_dir(spark)
    files = resp.with_digest(read_archive_responses(spark, folder))
    if path_exists(spark, csv_path):
        files = files.join(read_hourly_csv(spark, csv_path).select(F.col("area").alias("key")).distinct(), "key", "left_anti")
    t = Tables(spark, "")
    t.area_tree = area_tree
    matched = archive_area_codes(files, t).checkpoint()
    codes = matched.where(F.col("status") == "unique").select("area", F.col("code").alias("found"))
    rows = (hourly.decode_history(files, tz).join(broadcast_if_small(codes), "area").withColumn("code", F.col("found"))
            .select(*schemas.HOURLY_COLUMNS).checkpoint())
    sinks.quarantine(_without_observations(files), quarantine_path, skip_stored=True)
    sinks.quarantine(matched.where(F.col("status") != "unique").select(
        F.lit("history").alias("kind"), F.col("area").alias("key"), F.concat(F.lit("area "), F.col("status")).alias("reason")),
        quarantine_path, skip_stored=True)
    if not rows.isEmpty():
        append_hourly_csv(hourly.plain_csv_lines(rows), csv_path)
    return rows


def run_import_stations(spark: SparkSession, seeds_file: str, dump_file: str, station_path: str, rejected_path: str, quarantine_path: str,
                        now: dt.datetime | None = None) -> DataFrame:
    """Turn a CSV of station names and a geocoder dump into stored stations and rejected names.

    The first line with a name decides its city.  Names that the dump does not have stay pending.  Rejected names are
    recorded after the stations, so a stopped run can be started again; a second run appends nothing.
    Returns the resolved stations, also those that break a limit of the stored table and went to the quarantine.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, "")
    t.station_seeds = read_station_seeds(spark, seeds_file)
    t.station = read_parquet(spark, station_path, schemas.STATION)
    t.rejected_stations = read_parquet(spark, rejected_path, schemas.REJECTED_STATIONS)
    answers = read_place_dump(spark, dump_file)
    rows = new_station_rows(t, answers=answers).checkpoint()
    rejected = rejected_query_names(t, answers=answers).checkpoint()
    append_resolved(rows, t.station, station_path, quarantine_path, now or dt.datetime.now())
    sinks.record_keys(rejected, rejected_path, "station_name")
    return rows
