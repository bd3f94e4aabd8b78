"""Weather series made from the stored tables: cleaned, compared, completed and summed up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge.functions.weather import hour_start, wall_micros
from wxforge.operators import calendar
from wxforge.plans.common import AS_OF, as_date
from wxforge.plans.daily import DAILY_COLUMNS, LOAD_DAILY_PAGES_SQL, landed_days
from wxforge.sources.tables import Tables

HPA_PER_INHG = 33.8639
MM_PER_INCH = 25.4
ARCHIVE, REALTIME = "0", "1"


def first_value(value: Column, order: Column) -> Column:
    """Aggregate: the first value by ``order`` that is not null.  Rows without a value have no place in the order."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def clean_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per area and clock hour from both feeds in equal units.

    Every column is the hour's first value that is not null, so a reading's gaps are filled from the
    others of that hour.
    """
    rows = Tables(spark, root).weather_hour
    archive = F.col("source") == ARCHIVE
    number = lambda name, factor: F.nanvl(name, F.lit(None).cast("double")) * F.when(archive, factor).otherwise(1.0)
    rows = rows.withColumns({"hour": hour_start(F.col("obs_time")), "pressure_hpa": number("pressure", HPA_PER_INHG),
                             "precip_mm": number("precip", MM_PER_INCH)})
    order = F.struct("obs_time", "create_time", "id")
    columns = ["temperature", "feels_like", "dewpoint", "humidity", "wind", "wind_dir", "wind_speed", "pressure_hpa", "precip_mm", "weather"]
    return rows.groupBy("area", "hour").agg(*[first_value(F.col(c), order).alias(c) for c in columns], F.count("*").alias("n_rows"))


def hourly_feed_reconciliation(spark: SparkSession, root: str, tolerance: float = 1) -> DataFrame:
    """Per area and month: hours that only one feed has, and hours whose temperatures differ by more than ``tolerance``."""
    rows = Tables(spark, root).weather_hour.where(F.col("source").isin(ARCHIVE, REALTIME))
    has = lambda source: F.bool_or(F.col("source") == source)
    reading = lambda source: F.min_by("temperature", F.when((F.col("source") == source) & F.col("temperature").isNotNull(), F.struct("obs_time", "id")))
    hours = rows.groupBy("area", hour_start(F.col("obs_time")).alias("hour")).agg(
        has(ARCHIVE).alias("a"), has(REALTIME).alias("r"), (F.abs(reading(ARCHIVE) - reading(REALTIME)) > tolerance).alias("apart"))
    return hours.groupBy("area", F.trunc(F.to_date("hour"), "MM").alias("month")).agg(
        F.count_if(~F.col("r")).alias("archive_only"), F.count_if(~F.col("a")).alias("realtime_only"), F.count_if(F.col("a") & F.col("r")).alias("in_both"),
        F.count_if("apart").alias("n_disagree"), F.sort_array(F.collect_list(F.when(F.col("apart"), F.col("hour")))).alias("disagree_hours"))


def best_daily_series(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The most complete daily series up to ``as_of``: stored rows, else landed pages, else extremes of hourly readings.

    ``origin`` names where a day comes from.  The three meet in one grouping, in which the first origin wins.
    """
    t = Tables(spark, root)
    stored = t.weather.select(*DAILY_COLUMNS, F.lit("stored").alias("origin"), F.lit(None).cast("int").alias("n_hours"),
                              F.struct(F.lit(0).alias("rank"), "id").alias("place"))
    other = lambda rank: F.struct(F.lit(rank).alias("rank"), F.lit(0).cast("long").alias("id")).alias("place")
    page = landed_days(t, as_of).select(*DAILY_COLUMNS, F.lit("page").alias("origin"), F.lit(None).cast("int").alias("n_hours"), other(1))
    hourly = (t.weather_hour.where(F.col("temperature").isNotNull())
              .groupBy(F.col("area").alias("area_name"), F.to_date("obs_time").alias("wdate"))
              .agg(F.max("temperature").alias("max_temp"), F.min("temperature").alias("min_temp"),
                   F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("obs_time")))).cast("int").alias("n_hours"))
              .select("area_name", "wdate", "max_temp", "min_temp", F.lit(None).cast("string").alias("weather"),
                      F.lit(None).cast("string").alias("wind"), F.lit("hourly").alias("origin"), "n_hours", other(2)))
    every = stored.unionByName(page).unionByName(hourly).where(F.col("wdate") <= as_date(as_of))
    row = F.struct("max_temp", "min_temp", "weather", "wind", "origin", "n_hours")
    return every.groupBy("area_name", "wdate").agg(F.min_by(row, "place").alias("r")).select("area_name", "wdate", "r.*")


def monthly_climate_normals(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperatures per area and month beside the means of that calendar month over all years.

    The long-term means are rolled up from the monthly sums, so every day weighs the same and the days are read once.
    """
    days = calendar.first_row_per_day(Tables(spark, root).weather.select("id", "area_name", "wdate", "max_temp", "min_temp"))
    months = days.groupBy("area_name", F.trunc("wdate", "MM").alias("month")).agg(
        F.count("*").cast("int").alias("n_days"), *[f(c).alias(f"{n}_{c}") for c in ("max_temp", "min_temp") for n, f in (("sum", F.sum), ("n", F.count))])
    all_years = Window.partitionBy("area_name", F.month("month"))
    mean = lambda c: F.try_divide(f"sum_{c}", f"n_{c}")
    normal = lambda c: F.try_divide(F.sum(f"sum_{c}").over(all_years), F.sum(f"n_{c}").over(all_years))
    return months.select("area_name", "month", "n_days", mean("max_temp").alias("mean_max"), mean("min_temp").alias("mean_min"),
                         normal("max_temp").alias("normal_max"), normal("min_temp").alias("normal_min"),
                         F.count("*").over(all_years).cast("int").alias("n_years"))


def _longest_run(days: Column) -> Column:
    """The largest number of consecutive values in an array of distinct day numbers."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest"))

    def step(state: Column, day: Column) -> Column:
        run = F.when(day == state["last"] + 1, state["run"] + 1).otherwise(1)
        return F.struct(day.alias("last"), run.alias("run"), F.greatest(state["longest"], run).alias("longest"))

    return F.aggregate(F.sort_array(days), start, step)["longest"]


def annual_climate_indices(spark: SparkSession, root: str) -> DataFrame:
    """Frost, ice and summer days, tropical nights, longest runs and extremes per area and year."""
    days = calendar.first_row_per_day(Tables(spark, root).weather.select("id", "area_name", "wdate", "max_temp", "min_temp"))
    day = F.dayofyear("wdate")
    frost, summer = F.col("min_temp") < 0, F.col("max_temp") > 25
    # A year has at most 366 days to collect.
    return days.groupBy("area_name", F.year("wdate").alias("year")).agg(
        F.count("*").cast("int").alias("n_days"), F.count_if(frost).cast("int").alias("frost_days"),
        F.count_if(F.col("max_temp") < 0).cast("int").alias("ice_days"), F.count_if(summer).cast("int").alias("summer_days"),
        F.count_if(F.col("min_temp") > 20).cast("int").alias("tropical_nights"),
        _longest_run(F.collect_list(F.when(frost, day))).alias("longest_frost"), _longest_run(F.collect_list(F.when(summer, day))).alias("longest_summer"),
        F.max("max_temp").alias("hottest"), F.min("min_temp").alias("coldest"))


def suspect_hourly_temperatures(spark: SparkSession, root: str, jump: float = 8, max_gap_hours: int = 3) -> DataFrame:
    """Readings that lie more than ``jump`` above or below both neighbours, each at most ``max_gap_hours`` away.

    Readings are compared within stretches of an area's time.  Those near an end also join the next stretch as
    neighbours, so a busy area is spread over many tasks.
    """
    rows = Tables(spark, root).weather_hour.where(F.col("temperature").isNotNull())
    readings = rows.groupBy("area", "obs_time").agg(
        F.min_by(F.struct("id", "source", "temperature"), F.struct("create_time", "id")).alias("r")).select("area", "obs_time", "r.*")
    hour = 3_600_000_000
    stretch, gap = 10 * max(24, max_gap_hours) * hour, max_gap_hours * hour
    placed = readings.withColumn("at", wall_micros(F.col("obs_time"))).withColumn("own", F.floor(F.col("at") / stretch))
    reach = F.array_distinct(F.array("own", F.floor((F.col("at") - gap) / stretch), F.floor((F.col("at") + gap) / stretch)))
    in_order = Window.partitionBy("area", "stretch").orderBy("at")
    near = lambda f: F.when(F.abs(f("at").over(in_order) - F.col("at")) <= gap, f("temperature").over(in_order))
    compared = placed.withColumn("stretch", F.explode(reach)).withColumns({"before": near(F.lag), "after": near(F.lead)})
    t, before, after = F.col("temperature"), F.col("before"), F.col("after")
    apart = ((t > before + jump) & (t > after + jump)) | ((t < before - jump) & (t < after - jump))
    return compared.where((F.col("stretch") == F.col("own")) & apart).select("id", "area", "obs_time", "source", "temperature", "before", "after")


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------------

_FIRST = ", ".join(f"first({c} ORDER BY obs_time, create_time, id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in
                   ["temperature", "feels_like", "dewpoint", "humidity", "wind", "wind_dir", "wind_speed", "pressure_hpa", "precip_mm", "weather"])

CLEAN_HOURLY_SERIES_SQL = f"""
WITH r AS (
  SELECT *, date_trunc('hour', obs_time) AS hour,
         CASE WHEN isnan(pressure) THEN NULL WHEN source = '0' THEN pressure * 33.8639 ELSE pressure END AS pressure_hpa,
         CASE WHEN isnan(precip) THEN NULL WHEN source = '0' THEN precip * 25.4 ELSE precip END AS precip_mm
  FROM weather_hour
)
SELECT area, hour, {_FIRST}, count(*) AS n_rows FROM r GROUP BY area, hour
"""

HOURLY_FEED_RECONCILIATION_SQL = """
WITH feeds AS (
  SELECT area, date_trunc('hour', obs_time) AS hour, source,
         first(temperature ORDER BY obs_time, id) FILTER (WHERE temperature IS NOT NULL) AS t
  FROM weather_hour WHERE source IN ('0', '1') GROUP BY ALL
),
hours AS (
  SELECT coalesce(a.area, r.area) AS area, coalesce(a.hour, r.hour) AS hour, a.area IS NOT NULL AS a, r.area IS NOT NULL AS r,
         coalesce(abs(a.t - r.t) > 1, false) AS apart
  FROM (FROM feeds WHERE source = '0') a FULL JOIN (FROM feeds WHERE source = '1') r ON a.area = r.area AND a.hour = r.hour
)
SELECT area, CAST(date_trunc('month', hour) AS DATE) AS month, count(*) FILTER (WHERE NOT r) AS archive_only,
       count(*) FILTER (WHERE NOT a) AS realtime_only, count(*) FILTER (WHERE a AND r) AS in_both, count(*) FILTER (WHERE apart) AS n_disagree,
       coalesce(list(hour ORDER BY hour) FILTER (WHERE apart), []) AS disagree_hours
FROM hours GROUP BY ALL
"""

BEST_DAILY_SERIES_SQL = f"""
WITH page AS ({LOAD_DAILY_PAGES_SQL}),
every AS (
  SELECT area_name, wdate, max_temp, min_temp, weather, wind, 'stored' AS origin, NULL AS n_hours, 0 AS rank, id FROM weather
  UNION ALL SELECT *, 'page', NULL, 1, 0 FROM page
  UNION ALL SELECT area, CAST(obs_time AS DATE), max(temperature), min(temperature), NULL, NULL, 'hourly', count(DISTINCT hour(obs_time)), 2, 0
            FROM weather_hour WHERE temperature IS NOT NULL GROUP BY 1, 2
)
SELECT area_name, wdate, max_temp, min_temp, weather, wind, origin, CAST(n_hours AS INTEGER) AS n_hours
FROM every WHERE wdate <= DATE '2024-06-15' QUALIFY row_number() OVER (PARTITION BY area_name, wdate ORDER BY rank, id) = 1
"""

_DAYS = "d AS (SELECT * FROM weather QUALIFY row_number() OVER (PARTITION BY area_name, wdate ORDER BY id) = 1)"

MONTHLY_CLIMATE_NORMALS_SQL = f"""
WITH {_DAYS},
m AS (SELECT area_name, CAST(date_trunc('month', wdate) AS DATE) AS month, CAST(count(*) AS INTEGER) AS n_days, avg(max_temp) AS mean_max,
             avg(min_temp) AS mean_min FROM d GROUP BY 1, 2),
n AS (SELECT area_name, month(wdate) AS m, avg(max_temp) AS normal_max, avg(min_temp) AS normal_min,
             CAST(count(DISTINCT year(wdate)) AS INTEGER) AS n_years FROM d GROUP BY 1, 2)
SELECT m.*, n.normal_max, n.normal_min, n.n_years FROM m JOIN n ON n.area_name = m.area_name AND n.m = month(m.month)
"""


def _runs(condition: str) -> str:
    return f"""SELECT area_name, year, max(n) AS longest FROM (
      SELECT area_name, year(wdate) AS year, count(*) AS n FROM (
        SELECT *, wdate - CAST(row_number() OVER (PARTITION BY area_name, year(wdate) ORDER BY wdate) AS INTEGER) AS island
        FROM d WHERE {condition}) GROUP BY area_name, year(wdate), island) GROUP BY ALL"""


ANNUAL_CLIMATE_INDICES_SQL = f"""
WITH {_DAYS}, frost AS ({_runs("min_temp < 0")}), summer AS ({_runs("max_temp > 25")})
SELECT d.area_name, CAST(year(wdate) AS INTEGER) AS year, CAST(count(*) AS INTEGER), CAST(count(*) FILTER (WHERE min_temp < 0) AS INTEGER),
       CAST(count(*) FILTER (WHERE max_temp < 0) AS INTEGER), CAST(count(*) FILTER (WHERE max_temp > 25) AS INTEGER),
       CAST(count(*) FILTER (WHERE min_temp > 20) AS INTEGER), CAST(coalesce(any_value(frost.longest), 0) AS INTEGER),
       CAST(coalesce(any_value(summer.longest), 0) AS INTEGER), max(max_temp), min(min_temp)
FROM d LEFT JOIN frost ON frost.area_name = d.area_name AND frost.year = year(wdate)
       LEFT JOIN summer ON summer.area_name = d.area_name AND summer.year = year(wdate)
GROUP BY d.area_name, year(wdate)
"""

SUSPECT_HOURLY_TEMPERATURES_SQL = """
WITH r AS (SELECT * FROM weather_hour WHERE temperature IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY area, obs_time ORDER BY create_time, id) = 1),
n AS (SELECT *, lag(temperature) OVER w AS before, lead(temperature) OVER w AS after, lag(obs_time) OVER w AS t0, lead(obs_time) OVER w AS t1
      FROM r WINDOW w AS (PARTITION BY area ORDER BY obs_time))
SELECT id, area, obs_time, source, temperature, before, after FROM n
WHERE obs_time - t0 <= INTERVAL 3 HOUR AND t1 - obs_time <= INTERVAL 3 HOUR
  AND ((temperature > before + 8 AND temperature > after + 8) OR (temperature < before - 8 AND temperature < after - 8))
"""
