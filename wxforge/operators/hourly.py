"""Hourly operators: decoding both feeds into one schema, deduplication and hourly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.functions import (
    csv_text, epoch_to_local, fahrenheit_to_celsius, mph_to_kmh, offset_time_to_local, plain_double,
    quoted_text, wall_clock_text,
)
from wxforge.functions.weather import DEFAULT_TZ, wall_micros
from wxforge.operators.responses import is_json_object, is_success_code

HOURLY = schemas.HOURLY_COLUMNS
PROVENANCE = ["fetched_at", "month", "body_digest", "position"]


def decode_history(history: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One metric hourly row per archive observation.

    Input: distinct history responses.  Only status-200 JSON answers with an
    ``observations`` array contribute; a null, absent or empty array gives no row.
    Output: the fourteen hourly columns plus provenance (fetched_at, month,
    body_digest, position).
    """
    ok = history.where((F.col("status") == 200) & is_json_object(F.col("body"))).select(
        "key", "month", "fetched_at", "body_digest",
        F.from_json("body", schemas.HISTORY_BODY)["observations"].alias("obs"))
    rows = ok.select("key", "month", "fetched_at", "body_digest",
                     F.posexplode("obs").alias("position", "o"))

    def o(field: str):
        return F.col(f"o.{field}")

    return rows.select(
        F.col("key").alias("area"),
        F.lit(None).cast("string").alias("code"),
        epoch_to_local(o("valid_time_gmt"), tz).alias("obs_time"),
        fahrenheit_to_celsius(o("temp")).alias("temperature"),
        fahrenheit_to_celsius(o("feels_like")).alias("feels_like"),
        fahrenheit_to_celsius(o("dewPt")).alias("dewpoint"),
        o("rh").cast("int").alias("humidity"),
        o("wdir_cardinal").alias("wind"),
        o("wdir").cast("int").alias("wind_dir"),
        mph_to_kmh(o("wspd")).alias("wind_speed"),
        o("pressure").alias("pressure"),
        F.coalesce(o("precip_total"), F.lit(0.0)).alias("precip"),
        o("wx_phrase").alias("weather"),
        F.lit("0").alias("source"),
        "fetched_at", "month", "body_digest", F.col("position").cast("int").alias("position"),
    )


def decode_realtime(realtime: DataFrame, cities: DataFrame) -> DataFrame:
    """One hourly row per successful real-time answer.

    Success: status 200, ``code`` equal to the string ``'200'`` and a ``now``
    object.  The area is the city-list name of the answer's location id;
    unknown ids give no row.  Empty or unreadable values are null.
    """
    answers = realtime.where((F.col("status") == 200) & is_json_object(F.col("body")) & is_success_code(F.col("body")))
    parsed = answers.select(
        "key", "month", "fetched_at", "body_digest", F.from_json("body", schemas.REALTIME_BODY).alias("j"))
    ok = parsed.where(F.col("j.now").isNotNull())
    names = cities.select(F.col("location_id").alias("key"), F.col("location_name_zh").alias("area"))

    def n(field: str):
        return F.col(f"j.now.{field}")

    return ok.join(names, "key").select(
        "area",
        F.lit(None).cast("string").alias("code"),
        offset_time_to_local(n("obsTime")).alias("obs_time"),
        n("temp").try_cast("int").alias("temperature"),
        n("feelsLike").try_cast("int").alias("feels_like"),
        n("dew").try_cast("int").alias("dewpoint"),
        n("humidity").try_cast("int").alias("humidity"),
        n("windDir").alias("wind"),
        n("wind360").try_cast("int").alias("wind_dir"),
        n("windSpeed").try_cast("int").alias("wind_speed"),
        F.lit(None).cast("double").alias("pressure"),
        n("precip").try_cast("double").alias("precip"),
        n("text").alias("weather"),
        F.lit("1").alias("source"),
        "fetched_at", "month", "body_digest", F.lit(0).alias("position"),
    )


def pick_per_hour(decoded: DataFrame, latest: bool) -> DataFrame:
    """One row per (area, obs_time): the latest (or earliest) fetched answer, its first element.

    A hash aggregate with map-side combine, so a busy city's many rows are
    reduced before the shuffle.
    """
    row = F.struct(*HOURLY)
    if latest:
        best = F.max_by(row, F.struct("fetched_at", (-F.col("position")).alias("p"), "body_digest"))
    else:
        best = F.min_by(row, F.struct("fetched_at", "position", "body_digest"))
    return decoded.groupBy("area", "obs_time").agg(best.alias("r")).select("r.*")


def new_hours(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose (area, obs_time) is not stored yet, whichever feed stored it."""
    return batch.join(stored.select("area", "obs_time"), ["area", "obs_time"], "left_anti")


def first_stored_per_hour(weather_hour: DataFrame) -> DataFrame:
    """One row per (area, obs_time): earliest create_time, ties by smallest id, copied unchanged."""
    cols = weather_hour.columns
    return (weather_hour.groupBy("area", "obs_time")
            .agg(F.min_by(F.struct(*cols), F.struct("create_time", "id")).alias("r")).select("r.*"))


def source_overlap(weather_hour: DataFrame) -> DataFrame:
    """City-hours stored more than once, their feeds and whether temperatures disagree."""
    return (weather_hour.groupBy("area", "obs_time")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_set("source")).alias("sources"),
                 (F.size(F.collect_set(F.struct("temperature"))) > 1).alias("temperature_differs"))
            .where(F.col("n_rows") > 1))


def missing_hours(weather_hour: DataFrame) -> DataFrame:
    """Per area and day in its stored range, the clock hours with no observation."""
    hours = weather_hour.select("area", F.to_date("obs_time").alias("day"), F.hour("obs_time").alias("h"))
    covered = hours.groupBy("area", "day").agg(F.collect_set("h").alias("hs"))
    span = hours.groupBy("area").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select("area", F.explode(F.sequence("d0", "d1")).alias("day"))
    out = days.join(covered, ["area", "day"], "left").select(
        "area", "day",
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.lit(23)),
                                    F.coalesce("hs", F.array().cast("array<int>")))).alias("missing_hours"))
    return out.withColumn("n_missing", F.size("missing_hours").cast("int")).where(F.col("n_missing") > 0)


def late_rows(weather_hour: DataFrame, late_days: int = 30) -> DataFrame:
    """Per area and month of observation: rows, rows stored more than ``late_days`` late, largest delay."""
    delay = wall_micros(F.col("create_time")) - wall_micros(F.col("obs_time"))
    day_us = 86_400 * 1_000_000
    return (weather_hour.select("area", F.trunc(F.to_date("obs_time"), "MM").alias("month"), delay.alias("d"))
            .groupBy("area", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("d") > F.lit(late_days * day_us)).alias("n_late"),
                 F.floor(F.max("d") / F.lit(day_us)).cast("long").alias("max_delay_days")))


def daily_extremes(weather: DataFrame, weather_hour: DataFrame) -> DataFrame:
    """Stored daily extremes beside the extremes of the same area-day's hourly readings."""
    first = (weather.groupBy("area_name", "wdate")
             .agg(F.min_by(F.struct("max_temp", "min_temp"), "id").alias("w"))
             .select(F.col("area_name").alias("area"), F.col("wdate").alias("day"), "w.max_temp", "w.min_temp"))
    hourly = (weather_hour.groupBy("area", F.to_date("obs_time").alias("day"))
              .agg(F.max("temperature").alias("hourly_max"), F.min("temperature").alias("hourly_min"),
                   F.count(F.lit(1)).alias("n_readings")))
    return first.join(hourly, ["area", "day"]).select(
        "area", "day", "max_temp", "min_temp", "hourly_max", "hourly_min", "n_readings")


def approx_distinct_times(weather_hour: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct observation times per area and year."""
    return (weather_hour.groupBy("area", F.year("obs_time").cast("int").alias("year"))
            .agg(F.approx_count_distinct("obs_time", rsd).cast("double").alias("approx_times")))


def approx_quantiles(weather_hour: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of temperature per area and month (mergeable sketches)."""
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    return (weather_hour.where(F.col("temperature").isNotNull())
            .groupBy("area", F.trunc(F.to_date("obs_time"), "MM").alias("month"))
            .agg(F.count("temperature").alias("n"), q.alias("q"))
            .select("area", "month", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


TEXT_COLUMNS = {"area", "code", "wind", "weather", "source"}
DOUBLE_COLUMNS = {"pressure", "precip"}


def _field(name: str):
    c = F.col(name)
    if name == "obs_time":
        return wall_clock_text(c)
    if name in DOUBLE_COLUMNS:
        return plain_double(c)
    if name in TEXT_COLUMNS:
        return c
    return c.cast("string")


def plain_csv_lines(df: DataFrame) -> DataFrame:
    """One plain CSV line per hourly row: nulls empty, text quoted only when it must be."""
    parts = []
    for name in HOURLY:
        v = _field(name)
        if name in TEXT_COLUMNS:
            v = csv_text(v)
        parts.append(F.coalesce(v, F.lit("")))
    return df.select(F.concat_ws(",", *parts).alias("line"))


def quoted_csv_lines(df: DataFrame) -> DataFrame:
    """One bulk-load CSV line per hourly row: text and time always quoted, numbers bare, nulls ``""``."""
    parts = []
    for name in HOURLY:
        v = _field(name)
        if name in TEXT_COLUMNS or name == "obs_time":
            v = quoted_text(v)
        parts.append(F.coalesce(v, F.lit('""')))
    return df.select(F.concat_ws(",", *parts).alias("line"))
