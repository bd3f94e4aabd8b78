"""One code and one spelling for every place name in use, and what the stored tables gain from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.operators import areas as area_ops, calendar, hourly, responses as resp
from wxforge.operators.small_side import broadcast_if_small
from wxforge.plans.areas import MATCH_HOURLY_AREAS_SQL, TREE_NODES_CTE, hourly_names, level2_nodes
from wxforge.plans.common import TZ
from wxforge.plans.daily import DECODE_CITY_INDEX_SQL, city_listing
from wxforge.plans.hourly import DECODE_HISTORY_OBSERVATIONS_SQL, append_hourly, stored_in_range
from wxforge.session import ensure_checkpoint_dir
from wxforge.sinks import tables as sinks
from wxforge.sources.tables import Tables, read_parquet


def settled_codes(t: Tables) -> DataFrame:
    """(name, code, source): every place name in use with its area code, or nulls where no source decides.

    The first source with exactly one code wins: an area of exactly that name, the city list, a match by part of the name.
    """
    names = (t.weather.select(F.col("area_name").alias("name")).unionByName(city_listing(t).select(F.col("area_name").alias("name")))
             .unionByName(hourly_names(t)).where(F.char_length("name") > 0).distinct())
    nodes = area_ops.tree_nodes(t.area_tree).select("name", "code")
    cities = (t.city_list.where(F.char_length("adcode") == 6)
              .select(F.col("location_name_zh").alias("name"), F.concat("adcode", F.lit("000000")).alias("code"))
              .join(nodes.select("code").distinct(), "code", "left_semi"))
    matches = area_ops.match_area_unique(names, level2_nodes(t)).where(F.col("status") == "unique")
    sources = [("full_name", nodes), ("city_list", cities), ("match", matches)]
    found = None
    for rank, (source, codes) in enumerate(sources):
        ranked = codes.select("name", "code", F.lit(rank).alias("rank"), F.lit(source).alias("source"))
        found = ranked if found is None else found.unionByName(ranked)
    single = found.groupBy("name", "rank", "source").agg(F.min("code").alias("code"), F.max("code").alias("last")).where("code = last")
    best = single.groupBy("name").agg(F.min_by(F.struct("code", "source"), "rank").alias("b"))
    return names.join(best, "name", "left").select("name", "b.code", "b.source")


def settle_area_codes(spark: SparkSession, root: str) -> DataFrame:
    """One area code for every place name in use, and the source that decided."""
    return settled_codes(Tables(spark, root))


# ---- one spelling in the daily table ----------------------------------------------------------

def _unified(weather: DataFrame, t: Tables) -> DataFrame:
    listed = city_listing(t).select(F.col("area_name").alias("name"), F.lit(True).alias("listed")).distinct()
    spellings = settled_codes(t).where(F.col("code").isNotNull()).join(listed, "name", "left")
    targets = spellings.groupBy("code").agg(F.count("listed").alias("n"), F.max(F.when(F.col("listed"), F.col("name"))).alias("spelling")).where("n = 1")
    renamed = spellings.join(targets, "code").where("name <> spelling").select(F.col("name").alias("area_name"), "spelling")
    rows = weather.join(renamed, "area_name", "left").withColumn("area_name", F.coalesce("spelling", "area_name"))
    return calendar.first_row_per_day(rows.select(*schemas.WEATHER.fieldNames()))


def unify_area_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The daily table with every area under the spelling that the city index lists, one row for each day.

    Areas of which no spelling is listed, or several are, keep their names.
    """
    t = Tables(spark, root)
    return _unified(t.weather, t)


def run_unify_area_spellings(spark: SparkSession, root: str, weather_path: str) -> str:
    """Replace the daily table at ``weather_path`` by its unified form in one step."""
    t = Tables(spark, root)
    t.weather = read_parquet(spark, weather_path, schemas.WEATHER)
    return sinks.replace_table(_unified(t.weather, t), weather_path)


# ---- archive of cities that a match by name alone holds back ----------------------------------

def _held_back(t: Tables) -> DataFrame:
    """(area, code) of the archive cities whose name matches no city-level area, or several; code null if still unknown."""
    keys = t.responses_of("history").select(F.col("key").alias("name")).where(F.char_length("name") > 0).distinct()
    held = area_ops.match_area_unique(keys, level2_nodes(t)).where(F.col("status") != "unique").select("name")
    return held.join(settled_codes(t).select("name", "code"), "name").withColumnRenamed("name", "area")


def _held_back_rows(t: Tables, held: DataFrame, tz: str) -> DataFrame:
    codes = held.where(F.col("code").isNotNull()).withColumnRenamed("code", "settled")
    decoded = hourly.decode_history(resp.with_digest(t.responses_of("history")), tz)
    return hourly.pick_per_hour(decoded.join(broadcast_if_small(codes), "area").withColumn("code", F.col("settled")), latest=True)


def load_held_back_history(spark: SparkSession, root: str, tz: str = TZ) -> DataFrame:
    """Archive rows not stored yet of the cities that the usual load holds back, under their settled code."""
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    return hourly.new_hours(_held_back_rows(t, _held_back(t).checkpoint(), tz), t.weather_hour).select(*schemas.HOURLY_COLUMNS)


def run_load_held_back_history(spark: SparkSession, root: str, weather_hour_path: str, quarantine_path: str, tz: str = TZ,
                               now: dt.datetime | None = None) -> DataFrame:
    """Append those rows; cities that still have no code go to the quarantine.  A second run appends nothing."""
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    held = _held_back(t).checkpoint()
    candidates = _held_back_rows(t, held, tz).checkpoint()
    stored = read_parquet(spark, weather_hour_path, schemas.WEATHER_HOUR)
    rows = hourly.new_hours(candidates, stored_in_range(stored, candidates)).select(*schemas.HOURLY_COLUMNS).checkpoint()
    sinks.quarantine(held.where(F.col("code").isNull()).select(F.lit("history").alias("kind"), F.col("area").alias("key"), F.lit("area without code").alias("reason")),
                     quarantine_path, skip_stored=True)
    append_hourly(rows, weather_hour_path, quarantine_path, now or dt.datetime.now())
    return rows


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------------

_SETTLED = f"""
tree AS (WITH RECURSIVE {TREE_NODES_CTE} SELECT * FROM nodes),
listed AS (SELECT DISTINCT area_name AS name FROM ({DECODE_CITY_INDEX_SQL})),
names AS (SELECT area_name AS name FROM weather UNION SELECT area FROM weather_hour UNION SELECT key FROM responses WHERE kind = 'history'
          UNION SELECT name FROM listed),
cand AS (
  SELECT n.name, t.code, 1 AS rank, 'full_name' AS source FROM names n JOIN tree t ON t.name = n.name
  UNION ALL SELECT n.name, c.adcode || '000000', 2, 'city_list' FROM names n JOIN city_list c ON c.location_name_zh = n.name
            WHERE length(c.adcode) = 6 AND c.adcode || '000000' IN (SELECT code FROM tree)
  UNION ALL SELECT n.name, t.code, 3, 'match' FROM names n JOIN tree t ON t.level = 2 AND t.name <> '' AND (contains(t.name, n.name) OR contains(n.name, t.name))
),
one AS (SELECT name, rank, source, min(code) AS code FROM cand GROUP BY ALL HAVING count(DISTINCT code) = 1),
settled AS (SELECT n.name, first(code ORDER BY rank) AS code, first(source ORDER BY rank) AS source FROM names n LEFT JOIN one ON one.name = n.name
            WHERE n.name <> '' GROUP BY n.name)"""

SETTLE_AREA_CODES_SQL = f"WITH {_SETTLED.strip()} SELECT * FROM settled"

UNIFY_AREA_SPELLINGS_SQL = f"""
WITH {_SETTLED.strip()},
target AS (SELECT code, min(s.name) AS spelling FROM settled s JOIN listed l ON l.name = s.name WHERE code IS NOT NULL GROUP BY code HAVING count(*) = 1),
w AS (SELECT weather.* REPLACE (coalesce(spelling, area_name) AS area_name)
      FROM weather LEFT JOIN settled s ON s.name = area_name LEFT JOIN target USING (code))
SELECT id, wdate, area_name, max_temp, min_temp, weather, wind, update_time FROM w
QUALIFY row_number() OVER (PARTITION BY area_name, wdate ORDER BY id) = 1
"""

_OBSERVATIONS = "unnest(CAST(json_extract(body, '$.observations') AS JSON[])) AS ob FROM r"
LOAD_HELD_BACK_HISTORY_SQL = f"""
WITH {_SETTLED.strip()},
held AS (SELECT m.area, s.code AS settled FROM ({MATCH_HOURLY_AREAS_SQL}) m JOIN settled s ON s.name = m.area WHERE m.status <> 'unique' AND s.code IS NOT NULL),
d AS ({DECODE_HISTORY_OBSERVATIONS_SQL.replace(_OBSERVATIONS, "fetched_at, sha256(body) AS digest, unnest(range(CAST(json_array_length(body, '$.observations') AS BIGINT))) AS pos, " + _OBSERVATIONS)
       .replace("'0' AS source", "'0' AS source, fetched_at, digest, pos")})
SELECT d.* EXCLUDE (fetched_at, digest, pos) REPLACE (held.settled AS code) FROM d JOIN held ON held.area = d.area
WHERE NOT EXISTS (SELECT 1 FROM weather_hour w WHERE w.area = d.area AND w.obs_time = d.obs_time)
QUALIFY row_number() OVER (PARTITION BY d.area, d.obs_time ORDER BY fetched_at DESC, pos, digest DESC) = 1
"""
