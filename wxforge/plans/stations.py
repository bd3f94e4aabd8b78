"""Railway-station jobs: seed upkeep, geocoder answer picking, loading and the rejection ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.functions import row_label, widen_short_adcode
from wxforge.functions.places import REQUEST_TYPES
from wxforge.operators import responses as resp, stations as ops
from wxforge.operators.conform import conform, split_violations
from wxforge.session import ensure_checkpoint_dir
from wxforge.sinks import tables as sinks
from wxforge.sources.tables import Tables, read_parquet

STATION_COLUMNS = ops.STATION_COLUMNS


def first_seed_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Seeds deduplicated by stripped name, the first line's city kept."""
    return ops.first_seed_per_station(Tables(spark, root).station_seeds)


def seed_city_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Seed names listed with more than one city."""
    return ops.seed_city_conflicts(Tables(spark, root).station_seeds)


def _pending(t: Tables, station: DataFrame | None = None, rejected: DataFrame | None = None) -> DataFrame:
    station = t.station if station is None else station
    rejected = t.rejected_stations if rejected is None else rejected
    return ops.pending_seeds(ops.first_seed_per_station(t.station_seeds), station, rejected)


def pending_station_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Seeds still to send to the geocoder, with the request's keyword, region and types."""
    return _pending(Tables(spark, root)).select(
        "station_name", "line_no", "city_name", "query_name",
        F.col("query_name").alias("keyword"), F.col("city_name").alias("region"),
        F.lit(REQUEST_TYPES).alias("types"))


def pick_station_candidates(spark: SparkSession, root: str, match: str = "prefix") -> DataFrame:
    """For every geocoder key: the chosen candidate, or why none was chosen."""
    places = Tables(spark, root).responses_of("places")
    keys = places.select("key").distinct()
    picked = ops.pick_candidate(ops.place_answers(places), match)
    return keys.join(picked, "key", "left").select(
        "key",
        F.coalesce("outcome", F.lit("failed")).alias("outcome"),
        "position",
        F.col("picked.name").alias("name"),
        F.col("picked.typecode").alias("typecode"),
    )


def station_resolution_status(spark: SparkSession, root: str) -> DataFrame:
    """Status of every distinct seed: stored, rejected, or the geocoder outcome (not_fetched if none)."""
    t = Tables(spark, root)
    seeds = ops.first_seed_per_station(t.station_seeds)
    stored = t.station.select(F.col("station_name").alias("query_name")).distinct().withColumn("_s", F.lit(True))
    rejected = t.rejected_stations.select(F.col("station_name").alias("query_name")).distinct() \
        .withColumn("_r", F.lit(True))
    outcomes = pick_station_candidates(spark, root).select(F.col("key").alias("query_name"), "outcome")
    j = seeds.join(stored, "query_name", "left").join(rejected, "query_name", "left") \
        .join(outcomes, "query_name", "left")
    status = (F.when(F.col("_s").isNotNull(), "stored").when(F.col("_r").isNotNull(), "rejected")
              .otherwise(F.coalesce("outcome", F.lit("not_fetched"))))
    return j.select("station_name", "query_name", status.alias("status"))


def resolve_pending(t: Tables, station: DataFrame | None = None, rejected: DataFrame | None = None,
                    answers: DataFrame | None = None) -> DataFrame:
    """Pending seeds with their picked candidate (outcome per seed; seeds without an answer drop out).

    ``answers`` (``key`` and ``pois``) replaces the landed geocoder answers.
    """
    answers = ops.place_answers(t.responses_of("places")) if answers is None else answers
    picked = ops.pick_candidate(answers, "prefix")
    return _pending(t, station, rejected).join(picked.withColumnRenamed("key", "query_name"), "query_name")


def new_station_rows(t: Tables, station: DataFrame | None = None, rejected: DataFrame | None = None,
                     answers: DataFrame | None = None) -> DataFrame:
    station = t.station if station is None else station
    resolved = resolve_pending(t, station, rejected, answers).where(F.col("outcome") == "picked")
    rows = resolved.select("line_no", *ops.station_row())
    rows = rows.join(station.select("station_name"), "station_name", "left_anti")
    best = rows.groupBy("station_name").agg(
        F.min_by(F.struct(*STATION_COLUMNS), "line_no").alias("r"))
    return best.select("r.*")


def load_stations_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stations a run appends from the landed geocoder answers of pending seeds."""
    return new_station_rows(Tables(spark, root)).select(*STATION_COLUMNS)


def rejected_query_names(t: Tables, station: DataFrame | None = None, rejected: DataFrame | None = None,
                         answers: DataFrame | None = None) -> DataFrame:
    return resolve_pending(t, station, rejected, answers).where(F.col("outcome").isin("no_result", "not_a_station")) \
        .select(F.col("query_name").alias("station_name"))


def merge_rejected_names(spark: SparkSession, root: str) -> DataFrame:
    """The new rejection ledger: old rejected names united with the current rejections."""
    t = Tables(spark, root)
    return t.rejected_stations.select("station_name").unionByName(rejected_query_names(t)).distinct()


def run_load_stations(spark: SparkSession, root: str, station_path: str, rejected_path: str,
                      quarantine_path: str, now: dt.datetime | None = None,
                      on_error: str = "quarantine", seeds: DataFrame | None = None) -> DataFrame:
    """Append new stations (id, update_time), quarantine bad rows, then record the newly rejected names.

    ``seeds`` replaces the stored seeds below ``root``, for example by those of ``read_station_seeds``.
    Returns the appended stations.  Answers without ``pois`` are failures and go
    to the quarantine, not the ledger; candidates breaking a length limit are
    quarantined (once) and stay pending.
    """
    now = now or dt.datetime.now()
    ensure_checkpoint_dir(spark)
    t = Tables(spark, root)
    if seeds is not None:
        t.station_seeds = seeds
    sinks.check_failures(resp.failed_responses(t.responses_of("places")).select("key", "month", "reason"),
                         on_error, "geocoder answers")
    stored = read_parquet(spark, station_path, schemas.STATION)
    ledger = read_parquet(spark, rejected_path, schemas.REJECTED_STATIONS)
    rows = new_station_rows(t, stored, ledger).checkpoint(eager=True)
    rejected = rejected_query_names(t, stored, ledger).checkpoint(eager=True)
    appended = append_resolved(rows, stored, station_path, quarantine_path, now)
    sinks.record_keys(rejected, rejected_path, "station_name")
    sinks.quarantine(resp.failed_responses(t.responses_of("places")), quarantine_path, skip_stored=True)
    return appended


def append_resolved(rows: DataFrame, stored: DataFrame, station_path: str, quarantine_path: str, now: dt.datetime) -> DataFrame:
    """Append the rows that fit the stored table and quarantine the others; returns what was appended."""
    ok, bad = split_violations(conform(rows, "station", now).checkpoint(eager=True))
    appended = sinks.assign_ids(ok, stored).checkpoint(eager=True)
    sinks.append_rows(appended.select(*schemas.STATION.fieldNames()), station_path)
    sinks.quarantine(bad.select(F.lit("station").alias("kind"), F.col("station_name").alias("key"),
                                F.array_join("violations", "; ").alias("reason"),
                                F.to_json(F.struct(*STATION_COLUMNS)).alias("body")),
                     quarantine_path, skip_stored=True)
    return appended.select(*STATION_COLUMNS)


def load_stations_from_dump(spark: SparkSession, root: str) -> DataFrame:
    """Stations from the whole geocoder dump: the first candidate typed exactly as a railway station."""
    return _dump_stations(ops.pick_candidate(ops.place_answers(Tables(spark, root).responses_of("places")), "exact"))


def _dump_stations(answers: DataFrame) -> DataFrame:
    rows = answers.where(F.col("outcome") == "picked").select("key", *ops.station_row())
    best = rows.groupBy("station_name").agg(F.min_by(F.struct(*STATION_COLUMNS), "key").alias("r"))
    return best.select("r.*")


def run_load_station_dump(places: DataFrame, station_path: str, quarantine_path: str, now: dt.datetime | None = None) -> DataFrame:
    """Append the stations of a geocoder dump that are not stored yet; quarantine keys without a railway station.

    ``places`` has ``key`` and ``pois``, as from ``read_place_dump`` or ``place_answers``.  A rerun adds nothing.
    """
    spark = places.sparkSession
    ensure_checkpoint_dir(spark)
    stored = read_parquet(spark, station_path, schemas.STATION)
    answers = ops.pick_candidate(places, "exact")
    rows = _dump_stations(answers).join(stored.select("station_name"), "station_name", "left_anti").checkpoint(eager=True)
    appended = append_resolved(rows, stored, station_path, quarantine_path, now or dt.datetime.now())
    sinks.quarantine(answers.where(F.col("outcome") != "picked").select(
        F.lit("places").alias("kind"), "key", F.col("outcome").alias("reason"), F.to_json("pois").alias("body")),
        quarantine_path, skip_stored=True)
    return appended


def new_station_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Pending seeds whose cleaned candidate name is already stored or produced by an earlier seed."""
    t = Tables(spark, root)
    picked = resolve_pending(t).where(F.col("outcome") == "picked").select(
        "query_name", "line_no", ops.station_row()[0])
    stored = t.station.select("station_name").distinct().withColumn("_stored", F.lit(True))
    first = picked.groupBy("station_name").agg(F.min("line_no").alias("_first"))
    j = picked.join(stored, "station_name", "left").join(first, "station_name")
    reason = (F.when(F.col("_stored").isNotNull(), "stored")
              .when(F.col("line_no") > F.col("_first"), "duplicate"))
    return j.select("query_name", "line_no", "station_name", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def widen_station_adcodes(spark: SparkSession, root: str) -> DataFrame:
    """Stored stations with six-character district codes padded to twelve; other values unchanged."""
    st = Tables(spark, root).station
    return st.withColumn("adcode", widen_short_adcode(F.col("adcode"))).select(*schemas.STATION.fieldNames())


def run_widen_station_adcodes(spark: SparkSession, table_path: str) -> str:
    st = read_parquet(spark, table_path, schemas.STATION)
    return sinks.replace_table(st.withColumn("adcode", widen_short_adcode(F.col("adcode")))
                               .select(*schemas.STATION.fieldNames()), table_path)


def station_labels(spark: SparkSession, root: str) -> DataFrame:
    """A readable label per stored station: province-city-district-station(remark)."""
    return Tables(spark, root).station.select("id", row_label("station").alias("label"))


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------------

# Unicode White_Space as an RE2 character class, for stripping in DuckDB.
_WS = r"[\t\n\x{0b}\f\r\x{85}\p{Z}]"

_STRIPPED_SEEDS = rf"""
  SELECT line_no, regexp_replace(station_name, '^{_WS}+|{_WS}+$', '', 'g') AS station_name, city_name
  FROM station_seeds
"""

FIRST_SEED_PER_STATION_SQL = rf"""
WITH s AS ({_STRIPPED_SEEDS})
SELECT station_name, line_no, city_name, station_name || '站' AS query_name FROM s
WHERE station_name <> ''
QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY line_no) = 1
"""

SEED_CITY_CONFLICTS_SQL = rf"""
WITH s AS ({_STRIPPED_SEEDS})
SELECT station_name,
       list_sort(list(DISTINCT city_name) FILTER (WHERE city_name IS NOT NULL)) AS cities,
       first(city_name ORDER BY line_no) AS kept_city,
       CAST(count(*) AS INTEGER) AS n_lines
FROM s WHERE station_name <> ''
GROUP BY station_name HAVING count(DISTINCT city_name) >= 2
"""

PENDING_STATION_SEEDS_SQL = rf"""
WITH s AS ({_STRIPPED_SEEDS}), f AS (
  SELECT station_name, line_no, city_name, station_name || '站' AS query_name FROM s
  WHERE station_name <> ''
  QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY line_no) = 1
)
SELECT station_name, line_no, city_name, query_name, query_name AS keyword, city_name AS region,
       '150200|150600' AS types
FROM f
WHERE query_name NOT IN (SELECT station_name FROM station WHERE station_name IS NOT NULL)
  AND query_name NOT IN (SELECT station_name FROM rejected_stations WHERE station_name IS NOT NULL)
"""

WIDEN_STATION_ADCODES_SQL = r"""
SELECT id, station_name, pname, city_name, adname, address,
       CASE WHEN length(adcode) = 6 THEN adcode || '000000' ELSE adcode END AS adcode,
       longitude, latitude, remark, update_time
FROM station
"""

STATION_LABELS_SQL = r"""
SELECT id,
       concat_ws('-', coalesce(pname, ''), coalesce(city_name, ''), coalesce(adname, ''), coalesce(station_name, ''))
       || CASE WHEN coalesce(remark, '') <> '' THEN '(' || remark || ')' ELSE '' END AS label
FROM station
"""

# Per places key, the latest-fetched answer with status 200 and a pois key, with each candidate and its rank.
_ANSWERS = r"""
answers AS (
  SELECT key, body FROM responses
  WHERE kind = 'places' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'pois')
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, sha256(body) DESC) = 1
),
cands AS (
  SELECT key, unnest(CAST(json_extract(body, '$.pois') AS JSON[])) AS p,
         generate_subscripts(CAST(json_extract(body, '$.pois') AS JSON[]), 1) - 1 AS pos
  FROM answers WHERE json_type(body, '$.pois') = 'ARRAY'
)"""


def _picked(rule: str) -> str:
    return f"""
picked AS (
  SELECT key, pos, p FROM cands WHERE {rule}
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY pos) = 1
)"""


_PREFIX = "json_extract_string(p, '$.typecode') LIKE '1502%'"
_EXACT = "json_extract_string(p, '$.typecode') = '150200'"


def _text(field: str) -> str:
    return (f"CASE WHEN json_type(p, '$.{field}') = 'VARCHAR' THEN json_extract_string(p, '$.{field}') "
            f"ELSE '' END")


_ROW = rf"""
  replace(json_extract_string(p, '$.name'),
          coalesce(regexp_extract(json_extract_string(p, '$.name'), '\((.+?)\)', 0), ''), '') AS station_name,
  {_text('pname')} AS pname, {_text('cityname')} AS city_name, {_text('adname')} AS adname,
  {_text('address')} AS address, {_text('adcode')} || '000000' AS adcode,
  TRY_CAST(split_part(json_extract_string(p, '$.location'), ',', 1) AS DECIMAL(9, 6)) AS longitude,
  TRY_CAST(split_part(json_extract_string(p, '$.location'), ',', 2) AS DECIMAL(9, 6)) AS latitude,
  coalesce(regexp_extract(json_extract_string(p, '$.name'), '\((.+?)\)', 1), '') AS remark"""

# Outcome per places key under prefix matching.
_OUTCOMES = """
outcomes AS (
  SELECT k.key,
         CASE WHEN a.key IS NULL THEN 'failed'
              WHEN coalesce(json_array_length(json_extract(a.body, '$.pois')), 0) = 0 THEN 'no_result'
              WHEN pk.key IS NULL THEN 'not_a_station' ELSE 'picked' END AS outcome,
         CAST(pk.pos AS INTEGER) AS position, json_extract_string(pk.p, '$.name') AS name,
         json_extract_string(pk.p, '$.typecode') AS typecode
  FROM (SELECT DISTINCT key FROM responses WHERE kind = 'places') k
  LEFT JOIN answers a ON a.key = k.key LEFT JOIN picked pk ON pk.key = k.key
)"""

PICK_STATION_CANDIDATES_SQL = f"""
WITH {_ANSWERS}, {_picked(_PREFIX).strip()}, {_OUTCOMES.strip()}
SELECT key, outcome, position, name, typecode FROM outcomes
"""

_PENDING = f"""
seeds AS (
  SELECT station_name, line_no, city_name, station_name || '站' AS query_name FROM ({_STRIPPED_SEEDS})
  WHERE station_name <> ''
  QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY line_no) = 1
),
pending AS (
  SELECT * FROM seeds
  WHERE query_name NOT IN (SELECT station_name FROM station WHERE station_name IS NOT NULL)
    AND query_name NOT IN (SELECT station_name FROM rejected_stations WHERE station_name IS NOT NULL)
)"""

LOAD_STATIONS_INCREMENTAL_SQL = f"""
WITH {_ANSWERS}, {_picked(_PREFIX).strip()}, {_PENDING.strip()},
rows AS (SELECT s.line_no, {_ROW} FROM pending s JOIN picked pk ON pk.key = s.query_name)
SELECT station_name, pname, city_name, adname, address, adcode, longitude, latitude, remark FROM rows
WHERE station_name NOT IN (SELECT station_name FROM station WHERE station_name IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY line_no) = 1
"""

LOAD_STATIONS_FROM_DUMP_SQL = f"""
WITH {_ANSWERS}, {_picked(_EXACT).strip()},
rows AS (SELECT key, {_ROW} FROM picked)
SELECT station_name, pname, city_name, adname, address, adcode, longitude, latitude, remark FROM rows
QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY key) = 1
"""

MERGE_REJECTED_NAMES_SQL = f"""
WITH {_ANSWERS}, {_picked(_PREFIX).strip()}, {_PENDING.strip()}
SELECT station_name FROM rejected_stations
UNION
SELECT s.query_name FROM pending s JOIN answers a ON a.key = s.query_name
WHERE NOT EXISTS (SELECT 1 FROM picked pk WHERE pk.key = s.query_name)
"""

STATION_RESOLUTION_STATUS_SQL = f"""
WITH {_ANSWERS}, {_picked(_PREFIX).strip()}, {_PENDING.strip()}, {_OUTCOMES.strip()}
SELECT s.station_name, s.query_name,
       CASE WHEN s.query_name IN (SELECT station_name FROM station WHERE station_name IS NOT NULL) THEN 'stored'
            WHEN s.query_name IN (SELECT station_name FROM rejected_stations WHERE station_name IS NOT NULL)
              THEN 'rejected'
            ELSE coalesce(o.outcome, 'not_fetched') END AS status
FROM seeds s LEFT JOIN outcomes o ON o.key = s.query_name
"""

NEW_STATION_COLLISIONS_SQL = f"""
WITH {_ANSWERS}, {_picked(_PREFIX).strip()}, {_PENDING.strip()},
rows AS (SELECT s.query_name, s.line_no, {_ROW} FROM pending s JOIN picked pk ON pk.key = s.query_name)
SELECT query_name, line_no, station_name,
       CASE WHEN station_name IN (SELECT station_name FROM station WHERE station_name IS NOT NULL) THEN 'stored'
            ELSE 'duplicate' END AS reason
FROM rows r
WHERE station_name IN (SELECT station_name FROM station WHERE station_name IS NOT NULL)
   OR EXISTS (SELECT 1 FROM rows o WHERE o.station_name = r.station_name AND o.line_no < r.line_no)
"""
