"""Checks of what is stored: values that break their table's limits, and how far the archive load has come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.plans.areas import BUILD_SLUG_MAP_SQL, LOAD_AREA_TABLE_SQL, build_slug_map, flat_areas
from wxforge.operators import pages
from wxforge.plans.hourly import landed_history, latest_location_pages
from wxforge.sinks import tables as sinks
from wxforge.sources.tables import Tables

# Text columns in which a null is allowed.
NULLABLE = {"weather": ["weather", "wind"], "weather_hour": ["code", "wind", "weather"]}


def audit_stored_limits(spark: SparkSession, root: str) -> DataFrame:
    """Stored texts that are too long for their column, or null where a text is required."""
    t = Tables(spark, root)
    found = None
    for table, rows in {"weather": t.weather, "weather_hour": t.weather_hour, "station": t.station, "area": flat_areas(t)}.items():
        limits = schemas.LENGTH_LIMITS[table] | schemas.LENGTH_WARNINGS.get(table, {})
        issues = [F.struct(F.lit(c).alias("column_name"), F.when(F.char_length(c) > limit, "too_long").when(
            F.lit(c not in NULLABLE.get(table, [])) & F.col(c).isNull(), "null").alias("issue"), F.char_length(c).alias("length")) for c, limit in limits.items()]
        row_id = "ord" if table == "area" else "id"
        broken = (rows.select(F.lit(table).alias("table_name"), F.col(row_id).cast("long").alias("row_id"),
                              F.explode(F.filter(F.array(*issues), lambda i: i["issue"].isNotNull())).alias("i"))
                  .select("table_name", "row_id", "i.*"))
        found = broken if found is None else found.unionByName(broken)
    return found


def history_city_status(spark: SparkSession, root: str, first_year: int = 2012, last_year: int = 2023) -> DataFrame:
    """Per archive city: its station id or why it has none, and how many months are landed, pending and stored."""
    t = Tables(spark, root)
    wanted = lambda day: F.year(day).between(first_year, last_year)
    cities = build_slug_map(spark, root).select(F.col("name").alias("area"), "slug")
    ids = latest_location_pages(t).select(F.col("key").alias("slug"), pages.location_id(F.col("body")).alias("location_id"), F.lit(True).alias("has_page"))
    landed = (landed_history(t.responses_of("history")).where(wanted("month"))
              .groupBy(F.col("key").alias("area")).agg(F.count_distinct(F.trunc("month", "MM")).cast("int").alias("n_landed")))
    stored = (t.weather_hour.where((F.col("source") == "0") & wanted(F.to_date("obs_time")))
              .groupBy("area").agg(F.count_distinct(F.trunc(F.to_date("obs_time"), "MM")).cast("int").alias("n_stored")))
    problem = F.when(F.col("has_page").isNull(), "no_page").when(F.col("location_id").isNull(), "no_station_id")
    n_landed = F.coalesce("n_landed", F.lit(0))
    return (cities.join(ids, "slug", "left").join(landed, "area", "left").join(stored, "area", "left")
            .select("area", "slug", "location_id", problem.alias("problem"), n_landed.alias("n_landed"),
                    ((last_year - first_year + 1) * 12 - n_landed).alias("n_pending"), F.coalesce("n_stored", F.lit(0)).alias("n_stored")))


def run_history_city_status(spark: SparkSession, root: str, quarantine_path: str) -> DataFrame:
    """The same report; cities without a station id go to the quarantine, once each."""
    status = history_city_status(spark, root)
    lost = status.where(F.col("problem").isNotNull())
    sinks.quarantine(lost.select(F.lit("location_page").alias("kind"), F.col("area").alias("key"), F.col("problem").alias("reason")), quarantine_path, skip_stored=True)
    return status


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------------

# Longest text of each column, and whether it may be null.
_LIMITS = {
    "weather": {"area_name": (31, False), "weather": (31, True), "wind": (31, True)},
    "weather_hour": {"area": (31, False), "weather": (31, True), "code": (12, True), "wind": (4, True), "source": (1, False)},
    "station": {"station_name": (7, False), "pname": (15, False), "city_name": (15, False), "adname": (15, False), "address": (255, False),
                "remark": (255, False), "adcode": (12, False)},
    "area": {"code": (12, False), "pcode": (12, False), "name": (15, False)},
}
AUDIT_STORED_LIMITS_SQL = f"WITH area AS (SELECT *, ord AS id FROM ({LOAD_AREA_TABLE_SQL}))" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, CAST(id AS BIGINT) AS row_id, '{column}' AS column_name,
       CASE WHEN {column} IS NULL THEN 'null' ELSE 'too_long' END AS issue, CAST(length({column}) AS INTEGER) AS length
FROM {table} WHERE length({column}) > {limit} OR ({column} IS NULL AND {not nullable})"""
    for table, columns in _LIMITS.items() for column, (limit, nullable) in columns.items())

HISTORY_CITY_STATUS_SQL = f"""
WITH cities AS ({BUILD_SLUG_MAP_SQL}),
page AS (SELECT key, body FROM responses WHERE kind = 'location_page' AND status = 200
         QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, sha256(body) DESC) = 1),
ids AS (SELECT key, nullif(regexp_extract(body, 'class="station-id">\\((.+?)\\)', 1), '') || ':9:CN' AS location_id FROM page),
landed AS (SELECT key, count(DISTINCT month) AS n FROM responses WHERE kind = 'history' AND status = 200 AND json_valid(body)
           AND json_type(body, '$.observations') = 'ARRAY' AND year(month) BETWEEN 2012 AND 2023 GROUP BY key),
stored AS (SELECT area, count(DISTINCT date_trunc('month', obs_time)) AS n FROM weather_hour
           WHERE source = '0' AND year(obs_time) BETWEEN 2012 AND 2023 GROUP BY area)
SELECT c.name AS area, c.slug, ids.location_id, CASE WHEN ids.key IS NULL THEN 'no_page' WHEN location_id IS NULL THEN 'no_station_id' END AS problem,
       CAST(coalesce(landed.n, 0) AS INTEGER) AS n_landed, CAST(144 - coalesce(landed.n, 0) AS INTEGER) AS n_pending,
       CAST(coalesce(stored.n, 0) AS INTEGER) AS n_stored
FROM cities c LEFT JOIN ids ON ids.key = c.slug LEFT JOIN landed ON landed.key = c.name LEFT JOIN stored ON stored.area = c.name
"""
