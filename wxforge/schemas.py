"""Declared schemas of the stored tables, the landed responses and the payloads.

Every reader applies one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEATHER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("wdate", T.DateType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("max_temp", T.IntegerType()),
    T.StructField("min_temp", T.IntegerType()),
    T.StructField("weather", T.StringType()),
    T.StructField("wind", T.StringType()),
    T.StructField("update_time", T.TimestampNTZType()),
])

# The fourteen hourly columns shared by both feeds, in their fixed export order.
HOURLY_COLUMNS = [
    "area", "code", "obs_time", "temperature", "feels_like", "dewpoint", "humidity",
    "wind", "wind_dir", "wind_speed", "pressure", "precip", "weather", "source",
]

HOURLY_ROW = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("obs_time", T.TimestampNTZType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("feels_like", T.IntegerType()),
    T.StructField("dewpoint", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind", T.StringType()),
    T.StructField("wind_dir", T.IntegerType()),
    T.StructField("wind_speed", T.IntegerType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("precip", T.DoubleType()),
    T.StructField("weather", T.StringType()),
    T.StructField("source", T.StringType()),
])

WEATHER_HOUR = T.StructType(
    [T.StructField("id", T.LongType())]
    + HOURLY_ROW.fields
    + [T.StructField("create_time", T.TimestampNTZType())]
)

AREA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("pcode", T.StringType()),
    T.StructField("ord", T.LongType()),
    T.StructField("create_time", T.TimestampNTZType()),
])

STATION_ROW = T.StructType([
    T.StructField("station_name", T.StringType()),
    T.StructField("pname", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("adname", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("adcode", T.StringType()),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("remark", T.StringType()),
])

STATION = T.StructType(
    [T.StructField("id", T.LongType())]
    + STATION_ROW.fields
    + [T.StructField("update_time", T.TimestampNTZType())]
)

RESPONSES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

AREA_TREE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("pcode", T.StringType()),
    T.StructField("children", T.StringType()),
])

# One node of the area tree; its children stay raw JSON so that each level is
# decoded by the next step, whatever the depth.
AREA_NODE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("pcode", T.StringType()),
    T.StructField("children", T.ArrayType(T.StringType())),
])

READINGS = T.StructType([
    T.StructField("char", T.StringType()),
    T.StructField("reading", T.StringType()),
    T.StructField("rank", T.IntegerType()),
])

SLUG_OVERRIDES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("slug", T.StringType()),
])

WORD_READINGS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("readings", T.ArrayType(T.StringType())),
])

CITY_LIST = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("location_name_en", T.StringType()),
    T.StructField("location_name_zh", T.StringType()),
    T.StructField("adm1_name_zh", T.StringType()),
    T.StructField("adm2_name_zh", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("adcode", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

STATION_SEEDS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
])

REJECTED_STATIONS = T.StructType([T.StructField("station_name", T.StringType())])

QUARANTINE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("body_digest", T.StringType()),
])

# Payload schemas, reconstructed from the fields the loaders read.
OBSERVATION = T.StructType([
    T.StructField("valid_time_gmt", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("dewPt", T.DoubleType()),
    T.StructField("rh", T.DoubleType()),
    T.StructField("wdir_cardinal", T.StringType()),
    T.StructField("wdir", T.DoubleType()),
    T.StructField("wspd", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("precip_total", T.DoubleType()),
    T.StructField("wx_phrase", T.StringType()),
])

HISTORY_BODY = T.StructType([T.StructField("observations", T.ArrayType(OBSERVATION))])

# Every value of the real-time answer is a string; numbers are cast afterwards.
REALTIME_NOW = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["obsTime", "temp", "feelsLike", "dew", "humidity", "windDir",
                 "wind360", "windSpeed", "precip", "text"]
])

REALTIME_BODY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("now", REALTIME_NOW),
])

# Geocoder candidates.  Fields that may hold something else than text (an address given as ``[]``)
# keep their JSON type and are checked afterwards.
PLACE = T.StructType(
    [T.StructField(name, T.StringType()) for name in ["name", "typecode", "location"]]
    + [T.StructField(name, T.VariantType()) for name in ["adcode", "pname", "cityname", "adname", "address"]])

PLACES_BODY = T.StructType([T.StructField("pois", T.ArrayType(PLACE))])

# Text-length limits of the stored tables; longer values are flagged.
LENGTH_LIMITS = {
    "weather": {"area_name": 31, "weather": 31, "wind": 31},
    "weather_hour": {"area": 31, "code": 12, "weather": 31, "source": 1},
    "area": {"code": 12, "name": 15, "pcode": 12},
    "station": {"station_name": 7, "pname": 15, "city_name": 15, "adname": 15,
                "address": 255, "adcode": 12, "remark": 255},
}

# Columns that may not be null in the stored tables.
NOT_NULL = {
    "weather": ["wdate", "area_name"],
    "weather_hour": ["area", "obs_time", "source"],
    "area": ["code", "name", "level", "pcode"],
    "station": ["station_name", "pname", "city_name", "adname", "address", "adcode", "remark"],
}

# Over-long values that are only warnings, not rejections.
LENGTH_WARNINGS = {"weather_hour": {"wind": 4}}
