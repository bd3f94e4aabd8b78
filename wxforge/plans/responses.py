"""Landing-health jobs over the responses table: the quarantine and fetch statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.operators import responses as resp
from wxforge.sinks import tables as sinks
from wxforge.sources.tables import Tables

QUARANTINE_COLUMNS = ["kind", "key", "month", "status", "fetched_at", "reason"]


def quarantine_failed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct failing response with the first reason that applies."""
    return resp.failed_responses(Tables(spark, root).responses).select(*QUARANTINE_COLUMNS)


def run_quarantine(spark: SparkSession, root: str, quarantine_path: str) -> None:
    """Append the failing responses, body kept, to the quarantine table."""
    sinks.quarantine(resp.failed_responses(Tables(spark, root).responses), quarantine_path)


def response_fetch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per kind and month: rows, repeated landings, keys, distinct failures and fetch time range."""
    r = resp.classify_responses(resp.with_digest(Tables(spark, root).responses))
    distinct = r.groupBy(*resp.IDENTITY).agg(F.count(F.lit(1)).alias("copies"),
                                             F.first("reason", ignorenulls=True).alias("reason"))
    return distinct.groupBy("kind", "month").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        F.count_distinct("key").alias("n_keys"),
        F.count_if(F.col("reason").isNotNull()).alias("n_failed"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------------

_WS = r"[\t\n\x{0b}\f\r\x{85}\p{Z}]"

# Each distinct response row with the first failure reason that applies (null when it passes).
_CLASSIFIED = rf"""
distinct_rows AS (
  SELECT kind, key, month, status, fetched_at, body, count(*) AS copies
  FROM responses GROUP BY kind, key, month, status, fetched_at, body
),
shaped AS (
  SELECT *,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS jtype,
         regexp_extract(body, '(?s)<div\s+class="[^"]*\bmain_left\b[^"]*"[^>]*>.*?<div\s+class="[^"]*\btian_three\b[^"]*"[^>]*>\s*(<ul\b[^>]*>.*?</ul>)', 1) AS daily_list,
         regexp_extract(body, '(?s)<div\s+class="[^"]*\btablebox\b[^"]*"[^>]*>.*?(<table\b[^>]*>.*?</table>)', 1) AS index_table,
         regexp_extract(body, 'class="station-id">\((.+?)\)', 1) AS station_id
  FROM distinct_rows
),
dated AS (
  SELECT *,
         list_bool_or(list_transform(
           regexp_extract_all(coalesce(daily_list, ''), '(?s)<li\b[^>]*>(.*?)</li>', 1),
           lambda li: TRY_CAST(split_part(regexp_replace(
                   regexp_extract_all(li, '(?s)<div\b[^>]*>(.*?)</div>', 1)[1], '^{_WS}+|{_WS}+$', '', 'g'),
                   ' ', 1) AS DATE) IS NULL)) AS bad_date
  FROM shaped
),
classified AS (
  SELECT *,
    CASE
      WHEN status <> 200 THEN 'status'
      WHEN kind IN ('history', 'realtime', 'places') AND coalesce(jtype, '') <> 'OBJECT' THEN 'not_json'
      WHEN kind = 'realtime' AND NOT coalesce(jtype = 'OBJECT' AND json_type(body, '$.code') = 'VARCHAR'
                                              AND json_extract_string(body, '$.code') = '200', FALSE) THEN 'code'
      WHEN kind = 'places' AND NOT coalesce(jtype = 'OBJECT' AND list_contains(json_keys(body), 'pois'), FALSE)
        THEN 'no_pois'
      WHEN kind = 'history' AND coalesce(CASE WHEN jtype = 'OBJECT' THEN json_type(body, '$.observations') END,
                                         'NULL') <> 'ARRAY' THEN 'no_observations'
      WHEN kind = 'daily_page' AND coalesce(daily_list, '') = '' THEN 'no_container'
      WHEN kind = 'city_index' AND coalesce(index_table, '') = '' THEN 'no_container'
      WHEN kind = 'daily_page' AND coalesce(bad_date, FALSE) THEN 'bad_date'
      WHEN kind = 'location_page' AND coalesce(station_id, '') = '' THEN 'no_station_id'
    END AS reason
  FROM dated
)"""

QUARANTINE_FAILED_RESPONSES_SQL = f"""
WITH {_CLASSIFIED.strip()}
SELECT kind, key, month, status, fetched_at, reason FROM classified WHERE reason IS NOT NULL
"""

RESPONSE_FETCH_STATS_SQL = f"""
WITH {_CLASSIFIED.strip()}
SELECT kind, month, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats,
       count(DISTINCT key) AS n_keys, count(*) FILTER (WHERE reason IS NOT NULL) AS n_failed,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM classified GROUP BY kind, month
"""
