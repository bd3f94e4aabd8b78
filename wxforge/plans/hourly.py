"""Hourly jobs: archive and real-time loading, archive fetch planning and hourly-table upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.functions import archive_file_name, compact_date, epoch_to_local, instant_to_local
from wxforge.functions.weather import hour_start, wall_micros
from wxforge.operators import areas as area_ops, calendar, hourly, pages, responses as resp
from wxforge.operators.conform import conform, split_violations
from wxforge.operators.small_side import broadcast_if_small
from wxforge.plans import areas as area_sql
from wxforge.plans.areas import build_slug_map, hourly_names, level2_nodes
from wxforge.plans.common import AS_OF, TZ, as_date
from wxforge.session import ensure_checkpoint_dir
from wxforge.sinks import tables as sinks
from wxforge.sinks.files import append_hourly_csv, export_quoted_csv
from wxforge.sources.tables import Tables, read_parquet

HOURLY = schemas.HOURLY_COLUMNS


# ---- archive feed -----------------------------------------------------------------------------

DECODED_IDENTITY = ["area", "month", "fetched_at", "body_digest", "position"]


def _history(t: Tables) -> DataFrame:
    return resp.with_digest(t.responses_of("history"))


def decoded_history(t: Tables, tz: str = TZ) -> DataFrame:
    """Archive observations, identical landings counted once (deduplicated after decoding)."""
    return resp.dedupe_decoded(hourly.decode_history(_history(t), tz), DECODED_IDENTITY)


def decode_history_observations(spark: SparkSession, root: str, tz: str = TZ) -> DataFrame:
    """Every landed archive observation as a metric hourly row, without matching or deduplication."""
    return decoded_history(Tables(spark, root), tz).select(*HOURLY)


def archive_area_codes(history: DataFrame, t: Tables) -> DataFrame:
    """Match each distinct archive city once against the city-level areas (not per observation).

    The names are the keys of successful answers, read without parsing any body.
    """
    names = history.where(F.col("status") == 200).select(F.col("key").alias("name")).distinct()
    return area_ops.match_area_unique(names, level2_nodes(t)).withColumnRenamed("name", "area")


def history_candidates(t: Tables, tz: str = TZ) -> tuple[DataFrame, DataFrame]:
    """(one decoded, area-coded row per city-hour, areas quarantined as unmatched or ambiguous)."""
    history = _history(t)
    decoded = hourly.decode_history(history, tz)
    ensure_checkpoint_dir(t.spark)
    matched = archive_area_codes(history, t).checkpoint()
    unique = matched.where(F.col("status") == "unique").select("area", F.col("code").alias("_code"))
    coded = decoded.join(broadcast_if_small(unique), "area").withColumn("code", F.col("_code")).drop("_code")
    return hourly.pick_per_hour(coded, latest=True), matched.where(F.col("status") != "unique")


def history_rows_to_load(t: Tables, stored: DataFrame, tz: str = TZ) -> tuple[DataFrame, DataFrame]:
    """(rows to append, areas quarantined as unmatched or ambiguous)."""
    candidates, unmatched = history_candidates(t, tz)
    return hourly.new_hours(candidates, stored), unmatched


def stored_in_range(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored hourly rows inside the time range of ``rows`` (one small aggregate).

    Bounds the anti join of a load to the hours it can touch, so a date-partitioned
    or date-sorted hourly table is pruned at the scan instead of read whole.
    """
    bounds = rows.agg(F.min("obs_time").alias("lo"), F.max("obs_time").alias("hi")).first()
    if bounds["lo"] is None:
        return stored.limit(0)
    return stored.where(F.col("obs_time").between(bounds["lo"], bounds["hi"]))


def load_history_archive(spark: SparkSession, root: str, tz: str = TZ) -> DataFrame:
    """Archive rows a load appends: decoded, area-coded, one per city-hour, not yet stored."""
    t = Tables(spark, root)
    rows, _ = history_rows_to_load(t, t.weather_hour, tz)
    return rows.select(*HOURLY)


def failed_hours(bad: DataFrame) -> DataFrame:
    """Quarantine rows for hourly rows that break a limit of the stored table."""
    return bad.select(F.lit("hourly_row").alias("kind"), F.col("area").alias("key"),
                      F.trunc(F.to_date("obs_time"), "MM").alias("month"), F.lit(None).cast("int").alias("status"),
                      F.lit(None).cast("timestamp").alias("fetched_at"),
                      F.array_join("violations", "; ").alias("reason"),
                      F.to_json(F.struct(*HOURLY)).alias("body"))


def append_hourly(rows: DataFrame, weather_hour_path: str, quarantine_path: str, now: dt.datetime) -> DataFrame:
    """Conform hourly rows, append the good ones with id and create_time, quarantine the rest."""
    spark = rows.sparkSession
    stored = read_parquet(spark, weather_hour_path, schemas.WEATHER_HOUR)
    conformed = conform(rows, "weather_hour", now).persist()
    ok, bad = split_violations(conformed)
    ok = sinks.assign_ids(ok, stored)
    sinks.append_rows(ok.select(*schemas.WEATHER_HOUR.fieldNames()), weather_hour_path)
    sinks.quarantine(failed_hours(bad), quarantine_path, skip_stored=True)
    return conformed


def run_load_history(spark: SparkSession, root: str, weather_hour_path: str, quarantine_path: str,
                     now: dt.datetime | None = None, tz: str = TZ, on_error: str = "quarantine",
                     responses: DataFrame | None = None) -> DataFrame:
    """Load the archive: quarantine failed answers and unmatched areas, append new city-hours.

    ``responses`` replaces the landed answers below ``root``, for example by those of
    ``read_archive_responses``.  Returns the appended rows (materialized before the append).  A rerun
    appends nothing, since the stored table is re-read and anti-joined.
    """
    now = now or dt.datetime.now()
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    if responses is not None:
        t.responses = responses
    stored = read_parquet(spark, weather_hour_path, schemas.WEATHER_HOUR)
    candidates, unmatched = history_candidates(t, tz)
    sinks.check_failures(resp.failed_responses(t.responses_of("history")).select("key", "month", "reason")
                         .unionByName(unmatched.select(F.col("area").alias("key"),
                                                       F.lit(None).cast("date").alias("month"),
                                                       F.col("status").alias("reason"))),
                         on_error, "archive")
    candidates = candidates.checkpoint(eager=True)
    # Fixed before the append changes the stored side.
    rows = hourly.new_hours(candidates, stored_in_range(stored, candidates)).select(*HOURLY).checkpoint(eager=True)
    sinks.quarantine(resp.failed_responses(t.responses_of("history")), quarantine_path, skip_stored=True)
    sinks.quarantine(unmatched.select(F.lit("history").alias("kind"), F.col("area").alias("key"),
                      F.lit(None).cast("date").alias("month"), F.lit(None).cast("int").alias("status"),
                      F.lit(None).cast("timestamp").alias("fetched_at"),
                      F.concat(F.lit("area "), F.col("status")).alias("reason"),
                      F.lit(None).cast("string").alias("body")), quarantine_path, skip_stored=True)
    append_hourly(rows, weather_hour_path, quarantine_path, now)
    return rows


def landed_history(history: DataFrame) -> DataFrame:
    """Successful archive answers: status 200 and a JSON object with a non-null observations array (``[]`` included)."""
    obs = F.from_json("body", schemas.HISTORY_BODY)["observations"]
    return history.where((F.col("status") == 200) & resp.is_json_object(F.col("body")) & obs.isNotNull())


def land_history_responses(spark: SparkSession, root: str) -> DataFrame:
    """One archive answer per (key, month): the earliest successful one, ties by smallest body."""
    h = landed_history(Tables(spark, root).responses_of("history"))
    best = h.groupBy("key", "month").agg(F.min_by(F.struct("fetched_at", "body"),
                                                  F.struct("fetched_at", "body")).alias("b"))
    return best.select("key", "month", "b.fetched_at", "b.body")


def run_land_history(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Store each archive month once, partitioned by kind and month; stored months are left alone."""
    chosen = land_history_responses(spark, root).select(
        F.lit("history").alias("kind"), "key", "month", F.lit(200).alias("status"), "fetched_at", "body")
    return sinks.land_responses(chosen, store)


def partial_history_months(spark: SparkSession, root: str, min_coverage: float = 0.9, tz: str = TZ) -> DataFrame:
    """Landed archive months whose observations cover too few clock hours of the month."""
    landed = land_history_responses(spark, root)
    obs = F.from_json("body", schemas.HISTORY_BODY)["observations"]
    hours = F.transform(obs, lambda o: hour_start(epoch_to_local(o["valid_time_gmt"], tz)))
    inside = F.filter(hours, lambda h: F.trunc(F.to_date(h), "MM") == F.col("month"))
    df = landed.select(
        "key", "month",
        F.size(obs).cast("int").alias("n_obs"),
        F.size(F.array_distinct(inside)).cast("int").alias("n_hours"),
        (F.dayofmonth(F.last_day("month")) * 24).cast("int").alias("hours_in_month"),
    ).withColumn("coverage", F.col("n_hours") / F.col("hours_in_month"))
    return df.where(F.col("coverage") < min_coverage)


def _landed_keys(t: Tables) -> DataFrame:
    return landed_history(t.responses_of("history")).select("key", "month").distinct()


def _archive_months(cities: DataFrame, first_year: int, last_year: int, as_of) -> DataFrame:
    spine = calendar.month_spine(cities, dt.date(first_year, 1, 1), dt.date(last_year, 12, 1))
    return spine.where(F.col("month") < as_date(as_of))


def pending_history_months(spark: SparkSession, root: str, first_year: int = 2012, last_year: int = 2023,
                           as_of=AS_OF) -> DataFrame:
    """Archive months still to fetch for every city with any archive response."""
    t = Tables(spark, root)
    cities = t.responses_of("history").select(F.col("key").alias("area")).distinct()
    months = _archive_months(cities, first_year, last_year, as_of)
    landed = _landed_keys(t).withColumnRenamed("key", "area")
    return months.join(landed, ["area", "month"], "left_anti").select("area", "month")


def latest_location_pages(t: Tables) -> DataFrame:
    """Per slug, the latest-fetched successful location page."""
    return resp.latest_per_key(
        resp.with_digest(t.responses_of("location_page")).where(F.col("status") == 200), ["key"])


def decode_location_ids(spark: SparkSession, root: str) -> DataFrame:
    """The archive station id of each slug, from its latest successful location page (null without one)."""
    loc = latest_location_pages(Tables(spark, root))
    return loc.select(F.col("key").alias("slug"), pages.location_id(F.col("body")).alias("location_id"))


def run_decode_location_ids(spark: SparkSession, root: str, quarantine_path: str) -> DataFrame:
    """Decode the station ids and quarantine the pages that have none."""
    loc = latest_location_pages(Tables(spark, root)).withColumn("location_id", pages.location_id(F.col("body")))
    sinks.quarantine(loc.where(F.col("location_id").isNull()).withColumn("reason", F.lit("no_station_id")),
                     quarantine_path, skip_stored=True)
    return loc.select(F.col("key").alias("slug"), "location_id")


def city_station_ids(spark: SparkSession, root: str) -> DataFrame:
    """(area, slug, location_id) for every slug-map city; location_id null when no usable page exists."""
    t = Tables(spark, root)
    cities = build_slug_map(spark, root).select(F.col("name").alias("area"), "slug")
    loc = latest_location_pages(t)
    ids = loc.select(F.col("key").alias("slug"), pages.location_id(F.col("body")).alias("location_id"))
    return cities.join(ids, "slug", "left")


def plan_history_fetch(spark: SparkSession, root: str, first_year: int = 2012, last_year: int = 2023,
                       as_of=AS_OF) -> DataFrame:
    """Archive requests to make: per city with a station id, the months not yet landed."""
    t = Tables(spark, root)
    cities = city_station_ids(spark, root).where(F.col("location_id").isNotNull())
    months = _archive_months(cities, first_year, last_year, as_of)
    landed = _landed_keys(t).withColumnRenamed("key", "area")
    todo = months.join(landed, ["area", "month"], "left_anti")
    return todo.select("area", "slug", "location_id", "month",
                       compact_date(F.col("month")).alias("start_date"),
                       compact_date(F.last_day("month")).alias("end_date"),
                       archive_file_name(F.col("month")).alias("file_name"))


def cities_without_station_id(spark: SparkSession, root: str) -> DataFrame:
    """Slug-map cities the archive cannot be asked for, with the reason (for the quarantine)."""
    return city_station_ids(spark, root).where(F.col("location_id").isNull()).select(
        "area", "slug", F.lit("no_station_id").alias("reason"))


def run_plan_history(spark: SparkSession, root: str, quarantine_path: str, **window) -> DataFrame:
    """Quarantine the cities without a station id, once each, and plan the requests of all others."""
    lost = cities_without_station_id(spark, root)
    sinks.quarantine(lost.select(F.lit("location_page").alias("kind"), F.col("area").alias("key"), "reason"),
                     quarantine_path, skip_stored=True)
    return plan_history_fetch(spark, root, **window)


def history_areas_not_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Cities with landed archive months but no stored hourly row yet."""
    t = Tables(spark, root)
    landed = landed_history(t.responses_of("history"))
    return (landed.join(t.weather_hour.select(F.col("area").alias("key")).distinct(), "key", "left_anti")
            .groupBy(F.col("key").alias("area")).agg(F.count_distinct("month").cast("int").alias("n_months")))


# ---- real-time feed ---------------------------------------------------------------------------

def _realtime(t: Tables) -> DataFrame:
    return resp.with_digest(t.responses_of("realtime"))


def decoded_realtime(t: Tables) -> DataFrame:
    """Successful real-time answers as hourly rows, identical landings counted once."""
    return resp.dedupe_decoded(hourly.decode_realtime(_realtime(t), t.city_list), DECODED_IDENTITY)


def decode_realtime_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every successful real-time answer as an hourly row."""
    return decoded_realtime(Tables(spark, root)).select(*HOURLY)


def realtime_candidates(t: Tables, allow: list[str] | None = None) -> DataFrame:
    """One decoded real-time row per allowed city-hour: the earliest answer."""
    decoded = hourly.decode_realtime(_realtime(t), t.city_list)
    if allow is None:
        allowed = t.city_list.select(F.col("location_name_zh").alias("area")).distinct()
    else:
        allowed = t.spark.createDataFrame([(a,) for a in allow], "area string")
    kept = decoded.join(allowed, "area", "left_semi")
    return hourly.pick_per_hour(kept, latest=False)


def realtime_rows_to_load(t: Tables, stored: DataFrame, allow: list[str] | None = None) -> DataFrame:
    return hourly.new_hours(realtime_candidates(t, allow), stored)


def load_realtime_batch(spark: SparkSession, root: str, allow: list[str] | None = None) -> DataFrame:
    """Real-time rows a batch load appends: allowed cities, earliest answer per city-hour, not stored."""
    t = Tables(spark, root)
    return realtime_rows_to_load(t, t.weather_hour, allow).select(*HOURLY)


def run_load_realtime(spark: SparkSession, root: str, weather_hour_path: str, quarantine_path: str,
                      allow: list[str] | None = None, now: dt.datetime | None = None,
                      on_error: str = "quarantine") -> dict:
    """Batch real-time load: check the allow-list, quarantine failures, append new city-hours.

    Returns ``{"inserted": n, "city_check": DataFrame of names without exactly one entry}``.
    """
    now = now or dt.datetime.now()
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    if allow is None:
        names = t.city_list.select(F.col("location_name_zh").alias("name")).distinct()
    else:
        names = spark.createDataFrame([(a,) for a in allow], "name string").distinct()
    check = city_list_check(names, t.city_list).checkpoint(eager=True)
    sinks.check_failures(resp.failed_responses(t.responses_of("realtime")).select("key", "month", "reason"),
                         on_error, "real-time answers")
    stored = read_parquet(spark, weather_hour_path, schemas.WEATHER_HOUR)
    candidates = realtime_candidates(t, allow).checkpoint(eager=True)
    rows = hourly.new_hours(candidates, stored_in_range(stored, candidates)).select(*HOURLY).checkpoint(eager=True)
    sinks.quarantine(resp.failed_responses(t.responses_of("realtime")), quarantine_path, skip_stored=True)
    append_hourly(rows, weather_hour_path, quarantine_path, now)
    return {"inserted": rows.count(), "city_check": check.where(F.col("status") != "ok")}


def union_hourly_feeds(spark: SparkSession, root: str, tz: str = TZ) -> DataFrame:
    """Both decoded feeds in one schema, tagged by source, nothing deduplicated."""
    t = Tables(spark, root)
    a = decoded_history(t, tz).select(*HOURLY)
    b = decoded_realtime(t).select(*HOURLY)
    return a.unionByName(b, allowMissingColumns=True)


def check_city_list(spark: SparkSession, root: str, allow: list[str] | None = None) -> DataFrame:
    """Each allowed name with its number of exact city-list entries and their ids."""
    t = Tables(spark, root)
    if allow is None:
        names = t.weather_hour.select(F.col("area").alias("name")).distinct()
    else:
        names = spark.createDataFrame([(a,) for a in allow], "name string").distinct()
    return city_list_check(names, t.city_list)


def city_list_check(names: DataFrame, city_list: DataFrame) -> DataFrame:
    """Per name: exact city-list matches, ``ok``/``missing``/``ambiguous`` and the matching ids."""
    cities = city_list.select(F.col("location_name_zh").alias("name"), "location_id")
    m = names.join(cities, "name", "left").groupBy("name").agg(
        F.count("location_id").cast("int").alias("n_matches"),
        F.sort_array(F.collect_list("location_id")).alias("location_ids"))
    return m.select("name", "n_matches",
                    F.when(F.col("n_matches") == 1, "ok").when(F.col("n_matches") == 0, "missing")
                    .otherwise("ambiguous").alias("status"), "location_ids")


def lookup_city_by_name(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """City-list entries by exact name; every match returned, ``single`` when exactly one."""
    t = Tables(spark, root)
    if names is None:
        n = t.weather.select(F.col("area_name").alias("name")).distinct()
    else:
        n = spark.createDataFrame([(x,) for x in names], "name string").distinct()
    cities = t.city_list.select(F.col("location_name_zh").alias("name"), "location_id",
                                "adm1_name_zh", "adm2_name_zh")
    joined = n.join(cities, "name", "left")
    counts = joined.groupBy("name").agg(F.count("location_id").alias("_n"))
    return joined.join(counts, "name").select(
        "name", "location_id", "adm1_name_zh", "adm2_name_zh", (F.col("_n") == 1).alias("single"))


def realtime_request_plan(spark: SparkSession, root: str, allow: list[str] | None = None) -> DataFrame:
    """One feed request per allowed city-list entry."""
    cities = Tables(spark, root).city_list
    if allow is not None:
        cities = cities.where(F.col("location_name_zh").isin(list(allow)))
    return cities.select(F.col("location_id").alias("location"), F.col("location_name_zh").alias("area"),
                         F.lit("en").alias("lang"))


def realtime_poll_lag(spark: SparkSession, root: str, late_minutes: int = 60, tz: str = TZ) -> DataFrame:
    """How late real-time observations were fetched, per area and month."""
    t = Tables(spark, root)
    rows = decoded_realtime(t)
    lag = F.floor((wall_micros(instant_to_local(F.col("fetched_at"), tz)) - wall_micros(F.col("obs_time"))) / 60_000_000).cast("long")
    return (rows.select("area", "obs_time", F.trunc(F.to_date("obs_time"), "MM").alias("month"), lag.alias("lag"))
            .groupBy("area", "month")
            .agg(F.count(F.lit(1)).alias("n_polls"),
                 F.count_distinct("obs_time").alias("n_observations"),
                 F.count_if(F.col("lag") > late_minutes).alias("n_late"),
                 F.max("lag").alias("max_lag_minutes")))


# ---- hourly table upkeep ----------------------------------------------------------------------

def compact_hourly_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table with one row per city-hour: the first stored, ties by smallest id."""
    wh = Tables(spark, root).weather_hour
    return hourly.first_stored_per_hour(wh).select(*schemas.WEATHER_HOUR.fieldNames())


def run_compact_hourly(spark: SparkSession, table_path: str) -> str:
    wh = read_parquet(spark, table_path, schemas.WEATHER_HOUR)
    return sinks.replace_table(hourly.first_stored_per_hour(wh).select(*schemas.WEATHER_HOUR.fieldNames()),
                               table_path)


def hourly_source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """City-hours stored more than once, their feeds, and whether temperatures disagree."""
    return hourly.source_overlap(Tables(spark, root).weather_hour)


def missing_hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day of its stored range, the clock hours with no observation."""
    return hourly.missing_hours(Tables(spark, root).weather_hour)


def late_hourly_rows(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Rows stored long after their observation, per city and month."""
    return hourly.late_rows(Tables(spark, root).weather_hour, late_days)


def daily_vs_hourly_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily extremes beside the extremes of the same day's hourly readings."""
    t = Tables(spark, root)
    return hourly.daily_extremes(t.weather, t.weather_hour)


def approx_distinct_hourly_times(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct observation times per city and year."""
    return hourly.approx_distinct_times(Tables(spark, root).weather_hour)


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per city and month."""
    return hourly.approx_quantiles(Tables(spark, root).weather_hour)


def export_hourly_csv(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table as plain CSV lines in the fixed fourteen-column order."""
    return hourly.plain_csv_lines(Tables(spark, root).weather_hour)


def run_export_hourly_csv(spark: SparkSession, root: str, path: str) -> None:
    append_hourly_csv(export_hourly_csv(spark, root), path)


def export_hourly_quoted_csv(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table as bulk-load CSV lines: text quoted, numbers bare, nulls as ``""``."""
    return hourly.quoted_csv_lines(Tables(spark, root).weather_hour)


def run_export_hourly_quoted_csv(spark: SparkSession, root: str, path: str) -> None:
    export_quoted_csv(export_hourly_quoted_csv(spark, root), path)


def hourly_code_fill(weather_hour: DataFrame, matches: DataFrame) -> DataFrame:
    """Fill null or empty codes from the unique city-level match; other codes never change."""
    unique = matches.where(F.col("status") == "unique").select("area", F.col("code").alias("_m"))
    missing = F.col("code").isNull() | (F.col("code") == "")
    return (weather_hour.join(broadcast_if_small(unique.checkpoint()), "area", "left")
            .withColumn("code", F.when(missing & F.col("_m").isNotNull(), F.col("_m")).otherwise(F.col("code")))
            .drop("_m"))


def fill_hourly_codes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rows with missing area codes filled from the unique city-level name match."""
    t = Tables(spark, root)
    matches = area_ops.match_area_unique(hourly_names(t), level2_nodes(t)).withColumnRenamed("name", "area")
    return hourly_code_fill(t.weather_hour, matches).select("id", "area", "code", "obs_time", "source")


def run_fill_hourly_codes(spark: SparkSession, root: str, table_path: str) -> str:
    """Replace the hourly table with codes filled, keeping all other columns."""
    t = Tables(spark, root)
    wh = read_parquet(spark, table_path, schemas.WEATHER_HOUR)
    matches = area_ops.match_area_unique(hourly_names(t), level2_nodes(t)).withColumnRenamed("name", "area")
    return sinks.replace_table(hourly_code_fill(wh, matches).select(*schemas.WEATHER_HOUR.fieldNames()),
                               table_path)


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------------

HOURLY_SOURCE_OVERLAP_SQL = r"""
SELECT area, obs_time, count(*) AS n_rows, list_sort(list(DISTINCT source)) AS sources,
       count(DISTINCT temperature) + max(CASE WHEN temperature IS NULL THEN 1 ELSE 0 END) > 1
         AS temperature_differs
FROM weather_hour GROUP BY area, obs_time HAVING count(*) > 1
"""

LATE_HOURLY_ROWS_SQL = r"""
SELECT area, CAST(date_trunc('month', obs_time) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch(create_time) - epoch(obs_time) > 30 * 86400) AS n_late,
       CAST(floor(max(epoch(create_time) - epoch(obs_time)) / 86400) AS BIGINT) AS max_delay_days
FROM weather_hour GROUP BY ALL
"""

DAILY_VS_HOURLY_EXTREMES_SQL = r"""
WITH w AS (
  SELECT area_name, wdate, max_temp, min_temp FROM weather
  QUALIFY row_number() OVER (PARTITION BY area_name, wdate ORDER BY id) = 1
), h AS (
  SELECT area, CAST(obs_time AS DATE) AS day, max(temperature) AS hourly_max, min(temperature) AS hourly_min,
         count(*) AS n_readings
  FROM weather_hour GROUP BY ALL
)
SELECT h.area, h.day, w.max_temp, w.min_temp, h.hourly_max, h.hourly_min, h.n_readings
FROM w JOIN h ON w.area_name = h.area AND w.wdate = h.day
"""

MISSING_HOURLY_READINGS_SQL = r"""
WITH h AS (SELECT DISTINCT area, CAST(obs_time AS DATE) AS day, CAST(hour(obs_time) AS INTEGER) AS hr
           FROM weather_hour),
span AS (SELECT area, min(day) AS d0, max(day) AS d1 FROM h GROUP BY area),
days AS (SELECT area, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
hours AS (SELECT CAST(unnest(range(0, 24)) AS INTEGER) AS hr)
SELECT d.area, d.day, list_sort(list(x.hr)) AS missing_hours, CAST(count(*) AS INTEGER) AS n_missing
FROM days d CROSS JOIN hours x
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.area = d.area AND h.day = d.day AND h.hr = x.hr)
GROUP BY d.area, d.day
"""

CHECK_CITY_LIST_SQL = r"""
WITH n AS (SELECT DISTINCT area AS name FROM weather_hour)
SELECT n.name, CAST(count(c.location_id) AS INTEGER) AS n_matches,
       CASE count(c.location_id) WHEN 1 THEN 'ok' WHEN 0 THEN 'missing' ELSE 'ambiguous' END AS status,
       coalesce(list_sort(list(c.location_id) FILTER (WHERE c.location_id IS NOT NULL)), CAST([] AS VARCHAR[]))
         AS location_ids
FROM n LEFT JOIN city_list c ON c.location_name_zh = n.name GROUP BY n.name
"""

LOOKUP_CITY_BY_NAME_SQL = r"""
WITH n AS (SELECT DISTINCT area_name AS name FROM weather),
j AS (SELECT n.name, c.location_id, c.adm1_name_zh, c.adm2_name_zh
      FROM n LEFT JOIN city_list c ON c.location_name_zh = n.name)
SELECT name, location_id, adm1_name_zh, adm2_name_zh, count(location_id) OVER (PARTITION BY name) = 1 AS single
FROM j
"""

REALTIME_REQUEST_PLAN_SQL = r"""
SELECT location_id AS location, location_name_zh AS area, 'en' AS lang FROM city_list
"""

DECODE_REALTIME_OBSERVATIONS_SQL = r"""
WITH r AS (
  SELECT DISTINCT kind, key, month, status, fetched_at, body FROM responses
  WHERE kind = 'realtime' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT key, body FROM r
  WHERE json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'
    AND json_type(body, '$.now') = 'OBJECT'
)
SELECT c.location_name_zh AS area, CAST(NULL AS VARCHAR) AS code,
       TRY_CAST(left(json_extract_string(body, '$.now.obsTime'), 16) AS TIMESTAMP) AS obs_time,
       TRY_CAST(json_extract_string(body, '$.now.temp') AS INTEGER) AS temperature,
       TRY_CAST(json_extract_string(body, '$.now.feelsLike') AS INTEGER) AS feels_like,
       TRY_CAST(json_extract_string(body, '$.now.dew') AS INTEGER) AS dewpoint,
       TRY_CAST(json_extract_string(body, '$.now.humidity') AS INTEGER) AS humidity,
       json_extract_string(body, '$.now.windDir') AS wind,
       TRY_CAST(json_extract_string(body, '$.now.wind360') AS INTEGER) AS wind_dir,
       TRY_CAST(json_extract_string(body, '$.now.windSpeed') AS INTEGER) AS wind_speed,
       CAST(NULL AS DOUBLE) AS pressure,
       TRY_CAST(json_extract_string(body, '$.now.precip') AS DOUBLE) AS precip,
       json_extract_string(body, '$.now.text') AS weather,
       '1' AS source
FROM ok JOIN city_list c ON c.location_id = ok.key
"""

DECODE_HISTORY_OBSERVATIONS_SQL = r"""
WITH r AS (
  SELECT DISTINCT kind, key, month, status, fetched_at, body FROM responses
  WHERE kind = 'history' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.observations') = 'ARRAY'
), o AS (
  SELECT key, unnest(CAST(json_extract(body, '$.observations') AS JSON[])) AS ob FROM r
)
SELECT key AS area, CAST(NULL AS VARCHAR) AS code,
       timezone('Asia/Shanghai', to_timestamp(CAST(json_extract(ob, '$.valid_time_gmt') AS BIGINT))) AS obs_time,
       CAST(round_even((CAST(json_extract(ob, '$.temp') AS DOUBLE) - 32) / CAST(1.8 AS DOUBLE), 0) AS INTEGER)
         AS temperature,
       CAST(round_even((CAST(json_extract(ob, '$.feels_like') AS DOUBLE) - 32) / CAST(1.8 AS DOUBLE), 0) AS INTEGER)
         AS feels_like,
       CAST(round_even((CAST(json_extract(ob, '$.dewPt') AS DOUBLE) - 32) / CAST(1.8 AS DOUBLE), 0) AS INTEGER)
         AS dewpoint,
       CAST(json_extract(ob, '$.rh') AS INTEGER) AS humidity,
       json_extract_string(ob, '$.wdir_cardinal') AS wind,
       CAST(json_extract(ob, '$.wdir') AS INTEGER) AS wind_dir,
       CAST(round_even(CAST(json_extract(ob, '$.wspd') AS DOUBLE) * CAST(1.609344 AS DOUBLE), 0) AS INTEGER)
         AS wind_speed,
       CAST(json_extract(ob, '$.pressure') AS DOUBLE) AS pressure,
       coalesce(CAST(json_extract(ob, '$.precip_total') AS DOUBLE), 0.0) AS precip,
       json_extract_string(ob, '$.wx_phrase') AS weather,
       '0' AS source
FROM o
"""

UNION_HOURLY_FEEDS_SQL = (
    "SELECT * FROM (" + DECODE_HISTORY_OBSERVATIONS_SQL + ") UNION ALL SELECT * FROM ("
    + DECODE_REALTIME_OBSERVATIONS_SQL + ")"
)

_LANDED_HISTORY = r"""
  SELECT * FROM responses
  WHERE kind = 'history' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.observations') = 'ARRAY'
"""

HISTORY_AREAS_NOT_LOADED_SQL = rf"""
SELECT key AS area, CAST(count(DISTINCT month) AS INTEGER) AS n_months
FROM ({_LANDED_HISTORY}) l
WHERE key NOT IN (SELECT area FROM weather_hour WHERE area IS NOT NULL)
GROUP BY key
"""

PENDING_HISTORY_MONTHS_SQL = rf"""
WITH cities AS (SELECT DISTINCT key AS area FROM responses WHERE kind = 'history'),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2012-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m))
SELECT c.area, m.month FROM cities c CROSS JOIN months m
WHERE m.month < DATE '2024-06-15'
  AND NOT EXISTS (SELECT 1 FROM ({_LANDED_HISTORY}) l WHERE l.key = c.area AND l.month = m.month)
"""

LAND_HISTORY_RESPONSES_SQL = rf"""
SELECT key, month, fetched_at, body FROM ({_LANDED_HISTORY}) l
QUALIFY row_number() OVER (PARTITION BY key, month ORDER BY fetched_at, body) = 1
"""

REALTIME_POLL_LAG_SQL = r"""
WITH r AS (
  SELECT DISTINCT kind, key, month, status, fetched_at, body FROM responses
  WHERE kind = 'realtime' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT key, fetched_at, TRY_CAST(left(json_extract_string(body, '$.now.obsTime'), 16) AS TIMESTAMP) AS obs_time
  FROM r
  WHERE json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'
    AND json_type(body, '$.now') = 'OBJECT'
), rows AS (
  SELECT c.location_name_zh AS area, obs_time,
         CAST(floor((epoch(timezone('Asia/Shanghai', fetched_at)) - epoch(obs_time)) / 60) AS BIGINT) AS lag
  FROM ok JOIN city_list c ON c.location_id = ok.key
)
SELECT area, CAST(date_trunc('month', obs_time) AS DATE) AS month, count(*) AS n_polls,
       count(DISTINCT obs_time) AS n_observations, count(*) FILTER (WHERE lag > 60) AS n_late,
       max(lag) AS max_lag_minutes
FROM rows GROUP BY ALL
"""

COMPACT_HOURLY_DUPLICATES_SQL = r"""
SELECT id, area, code, obs_time, temperature, feels_like, dewpoint, humidity, wind, wind_dir, wind_speed,
       pressure, precip, weather, source, create_time
FROM weather_hour QUALIFY row_number() OVER (PARTITION BY area, obs_time ORDER BY create_time, id) = 1
"""

LOAD_REALTIME_BATCH_SQL = r"""
WITH r AS (
  SELECT DISTINCT kind, key, month, status, fetched_at, body FROM responses
  WHERE kind = 'realtime' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), ok AS (
  SELECT key, fetched_at, sha256(body) AS digest, body FROM r
  WHERE json_type(body, '$.code') = 'VARCHAR' AND json_extract_string(body, '$.code') = '200'
    AND json_type(body, '$.now') = 'OBJECT'
), decoded AS (
  SELECT c.location_name_zh AS area, CAST(NULL AS VARCHAR) AS code,
         TRY_CAST(left(json_extract_string(body, '$.now.obsTime'), 16) AS TIMESTAMP) AS obs_time,
         TRY_CAST(json_extract_string(body, '$.now.temp') AS INTEGER) AS temperature,
         TRY_CAST(json_extract_string(body, '$.now.feelsLike') AS INTEGER) AS feels_like,
         TRY_CAST(json_extract_string(body, '$.now.dew') AS INTEGER) AS dewpoint,
         TRY_CAST(json_extract_string(body, '$.now.humidity') AS INTEGER) AS humidity,
         json_extract_string(body, '$.now.windDir') AS wind,
         TRY_CAST(json_extract_string(body, '$.now.wind360') AS INTEGER) AS wind_dir,
         TRY_CAST(json_extract_string(body, '$.now.windSpeed') AS INTEGER) AS wind_speed,
         CAST(NULL AS DOUBLE) AS pressure,
         TRY_CAST(json_extract_string(body, '$.now.precip') AS DOUBLE) AS precip,
         json_extract_string(body, '$.now.text') AS weather, '1' AS source, fetched_at, digest
  FROM ok JOIN city_list c ON c.location_id = ok.key
)
SELECT area, code, obs_time, temperature, feels_like, dewpoint, humidity, wind, wind_dir, wind_speed, pressure,
       precip, weather, source
FROM decoded d
WHERE area IN (SELECT location_name_zh FROM city_list)
  AND NOT EXISTS (SELECT 1 FROM weather_hour w WHERE w.area = d.area AND w.obs_time = d.obs_time)
QUALIFY row_number() OVER (PARTITION BY area, obs_time ORDER BY fetched_at, digest) = 1
"""

LOAD_HISTORY_ARCHIVE_SQL = (
    "WITH RECURSIVE " + area_sql.TREE_NODES_CTE + r""",
names AS (SELECT DISTINCT key AS name FROM responses WHERE kind = 'history' AND status = 200 AND key <> ''),
cand AS (SELECT code, name FROM nodes WHERE level = 2 AND name <> ''),
matched AS (
  SELECT n.name, min(c.code) AS code FROM names n
  JOIN cand c ON contains(c.name, n.name) OR contains(n.name, c.name)
  GROUP BY n.name HAVING count(DISTINCT c.code) = 1
),
r AS (
  SELECT DISTINCT kind, key, month, status, fetched_at, body FROM responses
  WHERE kind = 'history' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.observations') = 'ARRAY'
),
o AS (
  SELECT key, fetched_at, sha256(body) AS digest,
         unnest(CAST(json_extract(body, '$.observations') AS JSON[])) AS ob,
         generate_subscripts(CAST(json_extract(body, '$.observations') AS JSON[]), 1) AS pos
  FROM r
),
decoded AS (
  SELECT key AS area, m.code,
         timezone('Asia/Shanghai', to_timestamp(CAST(json_extract(ob, '$.valid_time_gmt') AS BIGINT))) AS obs_time,
         CAST(round_even((CAST(json_extract(ob, '$.temp') AS DOUBLE) - 32) / CAST(1.8 AS DOUBLE), 0) AS INTEGER)
           AS temperature,
         CAST(round_even((CAST(json_extract(ob, '$.feels_like') AS DOUBLE) - 32) / CAST(1.8 AS DOUBLE), 0)
           AS INTEGER) AS feels_like,
         CAST(round_even((CAST(json_extract(ob, '$.dewPt') AS DOUBLE) - 32) / CAST(1.8 AS DOUBLE), 0) AS INTEGER)
           AS dewpoint,
         CAST(json_extract(ob, '$.rh') AS INTEGER) AS humidity,
         json_extract_string(ob, '$.wdir_cardinal') AS wind,
         CAST(json_extract(ob, '$.wdir') AS INTEGER) AS wind_dir,
         CAST(round_even(CAST(json_extract(ob, '$.wspd') AS DOUBLE) * CAST(1.609344 AS DOUBLE), 0) AS INTEGER)
           AS wind_speed,
         CAST(json_extract(ob, '$.pressure') AS DOUBLE) AS pressure,
         coalesce(CAST(json_extract(ob, '$.precip_total') AS DOUBLE), 0.0) AS precip,
         json_extract_string(ob, '$.wx_phrase') AS weather, '0' AS source, fetched_at, digest, pos
  FROM o JOIN matched m ON m.name = o.key
)
SELECT area, code, obs_time, temperature, feels_like, dewpoint, humidity, wind, wind_dir, wind_speed, pressure,
       precip, weather, source
FROM decoded d
WHERE NOT EXISTS (SELECT 1 FROM weather_hour w WHERE w.area = d.area AND w.obs_time = d.obs_time)
QUALIFY row_number() OVER (PARTITION BY area, obs_time ORDER BY fetched_at DESC, pos, digest DESC) = 1
""")

FILL_HOURLY_CODES_SQL = (
    "WITH RECURSIVE " + area_sql.TREE_NODES_CTE + r""",
names AS (
  SELECT DISTINCT area AS name FROM weather_hour WHERE area <> ''
  UNION SELECT DISTINCT key FROM responses WHERE kind = 'history' AND key <> ''
),
cand AS (SELECT code, name FROM nodes WHERE level = 2 AND name <> ''),
matched AS (
  SELECT n.name, min(c.code) AS code FROM names n
  JOIN cand c ON contains(c.name, n.name) OR contains(n.name, c.name)
  GROUP BY n.name HAVING count(DISTINCT c.code) = 1
)
SELECT w.id, w.area,
       CASE WHEN (w.code IS NULL OR w.code = '') AND m.code IS NOT NULL THEN m.code ELSE w.code END AS code,
       w.obs_time, w.source
FROM weather_hour w LEFT JOIN matched m ON m.name = w.area
""")

_LOCATION_IDS = r"""
locations AS (
  SELECT key AS slug,
         nullif(regexp_extract(body, 'class="station-id">\((.+?)\)', 1), '') || ':9:CN' AS location_id
  FROM responses WHERE kind = 'location_page' AND status = 200
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, coalesce(sha256(body), '') DESC) = 1
)"""

DECODE_LOCATION_IDS_SQL = f"WITH {_LOCATION_IDS.strip()} SELECT slug, location_id FROM locations"

PLAN_HISTORY_FETCH_SQL = (
    "WITH " + area_sql._ROMANIZED.strip() + ", " + _LOCATION_IDS.strip() + rf""",
landed AS (SELECT DISTINCT key, month FROM ({_LANDED_HISTORY})),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2012-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(m))
SELECT r.name AS area, r.slug, l.location_id, m.month, strftime(m.month, '%Y%m%d') AS start_date,
       strftime(last_day(m.month), '%Y%m%d') AS end_date,
       CAST(year(m.month) AS VARCHAR) || '-' || CAST(month(m.month) AS VARCHAR) || '.json' AS file_name
FROM romanized r JOIN locations l ON l.slug = r.slug CROSS JOIN months m
WHERE l.location_id IS NOT NULL AND m.month < DATE '2024-06-15'
  AND NOT EXISTS (SELECT 1 FROM landed x WHERE x.key = r.name AND x.month = m.month)
""")

PARTIAL_HISTORY_MONTHS_SQL = rf"""
WITH landed AS ({LAND_HISTORY_RESPONSES_SQL}),
hours AS (
  SELECT key, month,
         date_trunc('hour', timezone('Asia/Shanghai',
                    to_timestamp(CAST(json_extract(ob, '$.valid_time_gmt') AS BIGINT)))) AS h
  FROM (SELECT key, month, unnest(CAST(json_extract(body, '$.observations') AS JSON[])) AS ob FROM landed)
),
counted AS (
  SELECT l.key, l.month, CAST(json_array_length(json_extract(l.body, '$.observations')) AS INTEGER) AS n_obs,
         CAST((SELECT count(DISTINCT h) FROM hours x WHERE x.key = l.key AND x.month = l.month
               AND CAST(date_trunc('month', x.h) AS DATE) = l.month) AS INTEGER) AS n_hours,
         CAST(day(last_day(l.month)) * 24 AS INTEGER) AS hours_in_month
  FROM landed l
)
SELECT key, month, n_obs, n_hours, hours_in_month, n_hours / hours_in_month AS coverage FROM counted
WHERE n_hours / hours_in_month < 0.9
"""


def _csv_text(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '[,\"\\r\\n]') THEN '\"' || replace({c}, '\"', '\"\"') || '\"' "
            f"ELSE {c} END")


def _export_fields(quote_all: bool) -> str:
    parts = []
    for name in HOURLY:
        if name == "obs_time":
            v = "strftime(obs_time, '%Y-%m-%d %H:%M:%S')"
        elif name in hourly.TEXT_COLUMNS:
            v = name
        else:
            v = f"CAST({name} AS VARCHAR)"
        if quote_all and (name in hourly.TEXT_COLUMNS or name == "obs_time"):
            v = "'\"' || replace(" + v + ", '\"', '\"\"') || '\"'"
        elif name in hourly.TEXT_COLUMNS:
            v = _csv_text(v)
        parts.append(f"coalesce({v}, {repr(chr(34) * 2) if quote_all else repr('')})")
    return " || ',' || ".join(parts)


EXPORT_HOURLY_CSV_SQL = f"SELECT {_export_fields(False)} AS line FROM weather_hour"
EXPORT_HOURLY_QUOTED_CSV_SQL = f"SELECT {_export_fields(True)} AS line FROM weather_hour"
