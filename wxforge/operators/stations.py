"""Station operators: seed cleanup, candidate picking, station rows and the pending/rejected ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.functions import (
    is_railway_candidate, split_location, split_remark, station_query_name, strip_text, text_or_empty,
    widen_adcode,
)
from wxforge.operators import responses as resp

STATION_COLUMNS = schemas.STATION_ROW.fieldNames()


def clean_seeds(seeds: DataFrame) -> DataFrame:
    """Seeds with names stripped of Unicode white space; seeds empty after stripping are dropped."""
    return (seeds.withColumn("station_name", strip_text(F.col("station_name")))
            .where(F.col("station_name").isNotNull() & (F.char_length("station_name") > 0)))


def first_seed_per_station(seeds: DataFrame) -> DataFrame:
    """One seed per stripped name: the smallest line_no, with its city and geocoder query name."""
    best = (clean_seeds(seeds).groupBy("station_name")
            .agg(F.min_by(F.struct("line_no", "city_name"), "line_no").alias("s")))
    return best.select("station_name", "s.line_no", "s.city_name",
                       station_query_name(F.col("station_name")).alias("query_name"))


def seed_city_conflicts(seeds: DataFrame) -> DataFrame:
    """Names listed with two or more distinct non-null cities, and the city deduplication keeps."""
    c = clean_seeds(seeds)
    return (c.groupBy("station_name")
            .agg(F.sort_array(F.collect_set("city_name")).alias("cities"),
                 F.min_by("city_name", "line_no").alias("kept_city"),
                 F.count(F.lit(1)).cast("int").alias("n_lines"))
            .where(F.size("cities") >= 2))


def pending_seeds(first_seeds: DataFrame, stored: DataFrame, rejected: DataFrame) -> DataFrame:
    """Seeds whose query name is neither a stored station nor a rejected name."""
    done = (stored.select("station_name").unionByName(rejected.select("station_name")).distinct()
            .withColumnRenamed("station_name", "query_name"))
    return first_seeds.join(done, "query_name", "left_anti")


def place_answers(places: DataFrame) -> DataFrame:
    """Per places key, its latest-fetched response with status 200 and a ``pois`` key, parsed."""
    ok = places.where((F.col("status") == 200) & resp.is_json_object(F.col("body")) & resp.has_key(F.col("body"), "pois"))
    latest = resp.latest_per_key(resp.with_digest(ok) if "body_digest" not in ok.columns else ok, ["key"])
    return latest.select("key", "fetched_at", F.from_json("body", schemas.PLACES_BODY)["pois"].alias("pois"))


def pick_candidate(answers: DataFrame, match: str = "prefix") -> DataFrame:
    """The first railway candidate of each answer, or why there is none.

    ``outcome``: ``picked``, ``no_result`` (empty list) or ``not_a_station``.
    Array positions are the geocoder's rank, so no shuffle is needed.
    """
    indexed = F.transform("pois", lambda p, i: F.struct(i.alias("position"), p.alias("p")))
    first = F.get(F.filter(indexed, lambda x: is_railway_candidate(x["p"]["typecode"], match)), F.lit(0))
    df = answers.withColumn("_pick", first)
    outcome = (F.when(F.coalesce(F.size("pois"), F.lit(0)) <= 0, F.lit("no_result"))
               .when(F.col("_pick").isNull(), F.lit("not_a_station"))
               .otherwise(F.lit("picked")))
    return df.select("*", outcome.alias("outcome"),
                     F.col("_pick.position").cast("int").alias("position"),
                     F.col("_pick.p").alias("picked")).drop("_pick")


def station_row(picked_col: str = "picked") -> list:
    """Columns of a station row built from the struct column ``picked_col``."""
    def p(field: str):
        return F.col(f"{picked_col}.{field}")

    name, remark = split_remark(p("name"))
    lon, lat = split_location(p("location"))
    return [
        name.alias("station_name"),
        text_or_empty(p("pname")).alias("pname"),
        text_or_empty(p("cityname")).alias("city_name"),
        text_or_empty(p("adname")).alias("adname"),
        text_or_empty(p("address")).alias("address"),
        F.when(text_or_empty(p("adcode")) == "", F.lit("")).otherwise(widen_adcode(text_or_empty(p("adcode")))).alias("adcode"),
        lon.alias("longitude"),
        lat.alias("latitude"),
        F.coalesce(remark, F.lit("")).alias("remark"),
    ]
