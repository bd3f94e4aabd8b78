"""Where the stored railway stations lie: nearest feed location, doubtful coordinates and local weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge.operators.nearest import nearest_places, on_sphere
from wxforge.plans.areas import MAP_AREA_CODES_SQL, map_area_codes
from wxforge.sources.tables import Tables


def station_feed_locations(spark: SparkSession, root: str) -> DataFrame:
    """The real-time feed location nearest to each station, wherever it lies, and its distance.

    Stations and locations without usable coordinates are left out.
    """
    t = Tables(spark, root)
    stations = (t.station.select(F.col("id").alias("station_id"), "station_name", F.col("longitude").cast("double").alias("lon"),
                                 F.col("latitude").cast("double").alias("lat")).where(on_sphere(F.col("lon"), F.col("lat"))))
    places = (t.city_list.select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), F.col("location_id").alias("name"))
              .where(on_sphere(F.col("lon"), F.col("lat"))))
    nearest = nearest_places(stations, places)
    names = t.city_list.select(F.col("location_id").alias("name"), "location_name_zh")
    return (stations.join(nearest.join(names, "name"), ["lon", "lat"])
            .select("station_id", "station_name", F.col("name").alias("location_id"), "location_name_zh", F.col("km").alias("distance_km")))


# The sides of a bounding box: its column, and the sign that puts the outermost value first.
SIDES = {"min_longitude": ("longitude", 1), "max_longitude": ("longitude", -1), "min_latitude": ("latitude", 1), "max_latitude": ("latitude", -1)}


def two_outermost(located: DataFrame, by: str, name: str) -> DataFrame:
    """Per ``by``: for every side of the bounding box the outermost value with its name, and the next one of another name.

    Values are reduced per name first.  The two best ranks are then picked before the shuffle as well as after it,
    so a group with very many rows sends two rows from each task.
    """
    per_name = located.groupBy(by, name).agg(*[
        (F.min(column) if sign > 0 else F.max(column)).alias(side) for side, (column, sign) in SIDES.items()])
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), (F.col(side) * sign).alias("rank"), F.col(side).alias("value"))
                                for side, (_, sign) in SIDES.items()]))
    best = (per_name.select(by, name, sides.alias("s")).select(by, name, "s.*")
            .withColumn("place", F.row_number().over(Window.partitionBy(by, "side").orderBy("rank", name))).where("place <= 2"))
    picked = [F.max(F.when((F.col("side") == side) & (F.col("place") == place), F.struct("value", name))).alias(f"{side}_{place}")
              for side in SIDES for place in (1, 2)]
    return best.groupBy(by).agg(*picked).join(per_name.groupBy(by).agg(F.count("*").alias("n_names")), by)


def station_coordinate_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Stations outside the box around the other stations of their district, with that box.

    Rows of the same name are one station and never widen their own box.  A point on the edge is inside.
    """
    located = Tables(spark, root).station.select(
        "id", "station_name", F.substring("adcode", 1, 6).alias("district"), "longitude", "latitude").where(
        (F.char_length("adcode") >= 6) & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    box = two_outermost(located, "district", "station_name")

    def of_others(side: str) -> Column:
        first, second = F.col(f"{side}_1"), F.col(f"{side}_2")
        return F.when(first["station_name"] == F.col("station_name"), second["value"]).otherwise(first["value"]).alias(side)

    boxed = located.join(box, "district").select(
        "id", "station_name", "district", "longitude", "latitude", *map(of_others, SIDES), (F.col("n_names") - 1).alias("n_others"))
    inside = F.col("longitude").between(F.col("min_longitude"), F.col("max_longitude")) & F.col("latitude").between(
        F.col("min_latitude"), F.col("max_latitude"))
    return boxed.where((F.col("n_others") > 0) & ~inside)


def station_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each station's stored daily weather: its district's row where that day has one, else its city's.

    Days are settled once for each district that has stations, not for each station.
    """
    t = Tables(spark, root)
    codes = map_area_codes(spark, root).select("area_name", "code")
    values = F.struct("id", "max_temp", "min_temp", "weather", "wind")
    daily = t.weather.join(codes, "area_name").groupBy("code", "wdate").agg(F.min_by(values, "id").alias("v"))
    stations = t.station.where(F.char_length("adcode") >= 6).select(
        F.col("id").alias("station_id"), "station_name", F.substring("adcode", 1, 6).alias("district"))
    city = F.rpad(F.left("district", F.lit(4)), 12, "0")
    places = stations.select("district").distinct().select(
        "district", F.explode(F.array(F.struct(F.rpad("district", 12, "0").alias("code"), F.lit(0).alias("rank")),
                                      F.struct(city.alias("code"), F.lit(1).alias("rank")))).alias("p"))
    local = (places.select("district", "p.*").join(daily, "code").groupBy("district", "wdate")
             .agg(F.min_by(F.struct("code", "v"), "rank").alias("r")))
    matched = F.when(F.col("r.code") == city, "city").otherwise("district").alias("matched")
    return stations.join(local, "district").select(
        "station_id", "station_name", "wdate", matched, "r.v.max_temp", "r.v.min_temp", "r.v.weather", "r.v.wind")


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------------

STATION_FEED_LOCATIONS_SQL = """
WITH s AS (SELECT id, station_name, CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat FROM station
           WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90),
c AS (SELECT * FROM city_list WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90),
pairs AS (
  SELECT s.id, s.station_name, c.location_id, c.location_name_zh,
         pow(sin(radians(c.latitude - s.lat) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - s.lon) / 2), 2) AS h
  FROM s CROSS JOIN c
)
SELECT id AS station_id, station_name, location_id, location_name_zh, 2 * 6371 * asin(sqrt(least(h, 1))) AS distance_km
FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY h, location_id) = 1
"""

STATION_COORDINATE_OUTLIERS_SQL = """
WITH s AS (SELECT *, left(adcode, 6) AS district FROM station
           WHERE length(adcode) >= 6 AND longitude IS NOT NULL AND latitude IS NOT NULL),
boxed AS (
  SELECT a.id, a.station_name, a.district, a.longitude, a.latitude, min(b.longitude) AS min_longitude, max(b.longitude) AS max_longitude,
         min(b.latitude) AS min_latitude, max(b.latitude) AS max_latitude, count(DISTINCT b.station_name) AS n_others
  FROM s a JOIN s b ON b.district = a.district AND b.station_name <> a.station_name GROUP BY ALL
)
SELECT * FROM boxed WHERE longitude < min_longitude OR longitude > max_longitude OR latitude < min_latitude OR latitude > max_latitude
"""

STATION_DAILY_WEATHER_SQL = MAP_AREA_CODES_SQL.replace("SELECT area_name, code, name, level, ord FROM m", """,
codes AS (SELECT area_name, code FROM m""") + """),
w AS (SELECT weather.*, codes.code FROM weather JOIN codes USING (area_name)),
s AS (SELECT id, station_name, left(adcode, 6) || '000000' AS district, left(adcode, 4) || '00000000' AS city FROM station WHERE length(adcode) >= 6)
SELECT s.id AS station_id, s.station_name, w.wdate, CASE WHEN w.code = s.city THEN 'city' ELSE 'district' END AS matched,
       w.max_temp, w.min_temp, w.weather, w.wind
FROM s JOIN w ON w.code IN (s.district, s.city)
QUALIFY row_number() OVER (PARTITION BY s.id, w.wdate ORDER BY w.code <> s.district, w.id) = 1
"""
