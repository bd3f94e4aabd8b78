"""Daily weather jobs: gap finding, fetch planning, page loading and table upkeep.

Each function reads the tables it needs from ``root`` (a folder holding
``<table>.parquet``) and returns a lazy DataFrame; the ``run_*`` functions
also write their results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxforge.functions import run_window
from wxforge.operators import calendar, pages, responses as resp
from wxforge.operators.conform import conform, split_violations
from wxforge.plans.common import AS_OF, as_date
from wxforge.session import ensure_checkpoint_dir
from wxforge.sinks import tables as sinks
from wxforge.sources.tables import Tables, read_parquet
from wxforge import schemas

DAILY_COLUMNS = ["area_name", "wdate", "max_temp", "min_temp", "weather", "wind"]


def city_listing(t: Tables) -> DataFrame:
    """Distinct (area_name, slug) pairs listed on successful city index pages."""
    index = resp.with_digest(t.responses_of("city_index"))
    return pages.extract_city_links(index).select("area_name", "slug").distinct()


def missing_daily_days(spark: SparkSession, root: str, start="2023-01-01", end="2024-06-15",
                       as_of=AS_OF) -> DataFrame:
    """Every (area, day) of the covered months, up to ``as_of``, with no stored daily row.

    Areas are the stored names plus the names listed on the city index.
    """
    t = Tables(spark, root)
    areas = t.weather.select("area_name").unionByName(city_listing(t).select("area_name")).distinct()
    return calendar.missing_days(areas, t.weather, start, end, as_of)


def daily_month_coverage(spark: SparkSession, root: str, start="2011-01-01", end=AS_OF,
                         as_of=AS_OF) -> DataFrame:
    """Per stored area and month: stored days, calendar days, completeness, missing dates."""
    t = Tables(spark, root)
    return calendar.month_coverage(t.weather.select("area_name"), t.weather, start, end, as_of)


def duplicate_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    """Area-days stored more than once."""
    return calendar.duplicate_days(Tables(spark, root).weather)


def daily_rows_in_range(spark: SparkSession, root: str, area: str | None = None,
                        first="2023-01-01", last="2023-12-31") -> DataFrame:
    """Stored rows of one area in an inclusive date range; default area: the one with most rows."""
    w = Tables(spark, root).weather
    cols = ["id", "area_name", "wdate", "max_temp", "min_temp", "weather", "wind"]
    if area is None:
        chosen = calendar.busiest_area(w)
        rows = w.where(F.col("wdate").between(as_date(first), as_date(last)))
        return rows.join(F.broadcast(chosen), "area_name").select(*cols)  # one row
    return calendar.daily_range(w, area, first, last).select(*cols)


def compact_daily_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The daily table with one row per area-day, the smallest id kept."""
    w = Tables(spark, root).weather
    return calendar.first_row_per_day(w).select(*schemas.WEATHER.fieldNames())


def run_compact_daily(spark: SparkSession, table_path: str) -> str:
    """Replace the daily table at ``table_path`` by its compacted form in one switch."""
    w = read_parquet(spark, table_path, schemas.WEATHER)
    return sinks.replace_table(calendar.first_row_per_day(w).select(*schemas.WEATHER.fieldNames()), table_path)


def plan_daily_fetch(spark: SparkSession, root: str, as_of=AS_OF, allow: list[str] | None = None) -> DataFrame:
    """Incremental run: month pages to fetch around ``as_of`` with their missing days."""
    t = Tables(spark, root)
    listing = city_listing(t)
    if allow is not None:
        listing = listing.where(F.col("area_name").isin(list(allow)))
    first, last = run_window("incremental", as_date(as_of))
    return calendar.fetch_plan(listing, t.weather, first, last, as_of)


def full_daily_backfill_plan(spark: SparkSession, root: str, as_of=AS_OF, done: list[str] | None = None,
                             allow: list[str] | None = None, ledger: str | None = None) -> DataFrame:
    """Full run: every month since 2011 with missing days, for listed areas not yet finished.

    Finished areas are those in ``done`` and in the table that ``record_finished_areas`` keeps at ``ledger``.
    """
    t = Tables(spark, root)
    listing = city_listing(t)
    if allow is not None:
        listing = listing.where(F.col("area_name").isin(list(allow)))
    if done:
        listing = listing.where(~F.col("area_name").isin(list(done)))
    if ledger:
        finished = read_parquet(spark, ledger, T.StructType([T.StructField("area_name", T.StringType())]))
        listing = listing.join(finished, "area_name", "left_anti")
    first, last = run_window("full", as_date(as_of))
    return calendar.fetch_plan(listing, t.weather, first, last, as_of)


def record_finished_areas(plan: DataFrame, ledger: str) -> DataFrame:
    """After a full run's data is written, mark each planned area finished in the ledger."""
    return sinks.record_keys(plan.select("area_name"), ledger, "area_name")


def _daily_pages(t: Tables) -> DataFrame:
    return resp.with_digest(t.responses_of("daily_page"))


def decode_daily_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every list item of every passing daily page, without gap filtering or deduplication.

    Identical landings count once; they are collapsed after decoding, so the
    shuffle carries decoded cells rather than page HTML.
    """
    decoded = pages.decode_daily_pages(_daily_pages(Tables(spark, root)))
    return resp.dedupe_decoded(decoded, ["area_name", "month", "fetched_at", "body_digest", "position"]).select(
        "area_name", "month", "fetched_at", "position", "wdate", "max_temp", "min_temp", "weather", "wind")


def first_listing_per_day(decoded: DataFrame) -> DataFrame:
    """One decoded row per (area_name, wdate): earliest fetched page, then its first item."""
    order = F.struct("fetched_at", "position", "month", "body_digest")
    return (decoded.groupBy("area_name", "wdate")
            .agg(F.min_by(F.struct(*DAILY_COLUMNS), order).alias("r"))
            .select("r.*"))


def first_landed_days(pages_df: DataFrame, as_of) -> DataFrame:
    """One row per area-day up to ``as_of`` that successful pages list, stored or not."""
    return first_listing_per_day(pages.decode_daily_pages(pages_df).where(F.col("wdate") <= as_date(as_of)))


def landed_days(t: Tables, as_of) -> DataFrame:
    return first_landed_days(_daily_pages(t), as_of)


def daily_rows_to_load(pages_df: DataFrame, weather: DataFrame, as_of) -> DataFrame:
    """Rows a daily load appends: decoded days up to ``as_of`` not yet stored for that exact name."""
    picked = first_landed_days(pages_df, as_of)
    stored = weather.select("area_name", "wdate").where(F.col("wdate") <= as_date(as_of))
    return picked.join(stored, ["area_name", "wdate"], "left_anti")


def load_daily_pages(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """New area-days from the landed month pages (the rows a load appends)."""
    t = Tables(spark, root)
    return daily_rows_to_load(_daily_pages(t), t.weather, as_of).select(*DAILY_COLUMNS)


def daily_load_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per area and month of landed pages: days wanted, inserted, still missing, failed pages."""
    t = Tables(spark, root)
    pages_df = _daily_pages(t)
    return load_report(pages_df, t.weather, daily_rows_to_load(pages_df, t.weather, as_of), as_of)


def load_report(pages_df: DataFrame, weather: DataFrame, inserted_rows: DataFrame, as_of) -> DataFrame:
    classified = resp.classify_responses(pages_df)
    failed_id = F.when(F.col("reason").isNotNull(), F.struct(*resp.IDENTITY))
    per_month = classified.groupBy(F.col("key").alias("area_name"), "month").agg(
        F.count_distinct(failed_id).cast("int").alias("failed_pages"))
    wanted = calendar.day_spine(per_month.select("area_name", "month"), as_of).join(
        weather.select("area_name", "wdate").where(F.col("wdate") <= as_date(as_of)),
        ["area_name", "wdate"], "left_anti")
    ins = inserted_rows.select("area_name", "wdate").withColumn("_ins", F.lit(True))
    counted = (wanted.join(ins, ["area_name", "wdate"], "left")
               .groupBy("area_name", "month")
               .agg(F.count(F.lit(1)).cast("int").alias("wanted"),
                    F.count_if(F.col("_ins").isNotNull()).cast("int").alias("inserted")))
    return (per_month.join(counted, ["area_name", "month"], "left")
            .select("area_name", "month",
                    F.coalesce("wanted", F.lit(0)).alias("wanted"),
                    F.coalesce("inserted", F.lit(0)).alias("inserted"),
                    (F.coalesce("wanted", F.lit(0)) - F.coalesce("inserted", F.lit(0))).alias("still_missing"),
                    "failed_pages"))


def _append_daily(rows: DataFrame, stored: DataFrame, weather_path: str, quarantine_path: str, now: dt.datetime) -> None:
    """Quarantine the daily rows that break a limit of the stored table and append the others with ids."""
    ok, bad = split_violations(conform(rows, "weather", now))
    sinks.quarantine(bad.select(F.lit("daily_row").alias("kind"), F.col("area_name").alias("key"),
                                F.trunc("wdate", "MM").alias("month"), F.array_join("violations", "; ").alias("reason"),
                                F.to_json(F.struct(*DAILY_COLUMNS)).alias("body")), quarantine_path, skip_stored=True)
    sinks.append_rows(sinks.assign_ids(ok, stored).select(*schemas.WEATHER.fieldNames()), weather_path)


def run_load_daily(spark: SparkSession, responses: DataFrame, weather_path: str, quarantine_path: str,
                   as_of=AS_OF, now: dt.datetime | None = None, on_error: str = "quarantine") -> DataFrame:
    """Fill daily gaps: quarantine failed pages and rows that break a limit, append new area-days, return the load report.

    A rerun over the same input appends nothing, because the stored table is
    read again and the new rows are anti-joined against it.
    """
    now = now or dt.datetime.now()
    ensure_checkpoint_dir(spark)
    pages_df = resp.with_digest(responses.where(F.col("kind") == "daily_page"))
    sinks.check_failures(resp.failed_responses(pages_df).select("key", "month", "reason"), on_error, "daily pages")
    weather = read_parquet(spark, weather_path, schemas.WEATHER)
    # Both are written out before the append: recomputing them afterwards (for
    # example after losing an executor) would see the appended rows.
    rows = daily_rows_to_load(pages_df, weather, as_of).checkpoint(eager=True)
    report = load_report(pages_df, weather, split_violations(conform(rows, "weather", now))[0], as_of).checkpoint(eager=True)
    sinks.quarantine(resp.failed_responses(pages_df), quarantine_path, skip_stored=True)
    _append_daily(rows, weather, weather_path, quarantine_path, now)
    return report


def backfill_progress(t: Tables, finished: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(report, new rows) of a full run over the listed areas that are not in ``finished``.

    The report has one row per area: months with missing days, how many of them have a successful page, missing days
    that any page of the area lists and those that none lists, and whether every planned month was fetched.
    """
    first, last = run_window("full", as_date(as_of))
    areas = city_listing(t).select("area_name").distinct().join(finished, "area_name", "left_anti")
    pages_df = _daily_pages(t)
    gaps = calendar.missing_days(areas, t.weather, first, last, as_of)
    landed = first_landed_days(pages_df, as_of).join(gaps, ["area_name", "wdate"], "left_semi")
    fetched = (resp.classify_responses(pages_df).where(F.col("reason").isNull())
               .select(F.col("key").alias("area_name"), "month", F.lit(True).alias("fetched")).distinct())
    months = (gaps.join(landed.select("area_name", "wdate", F.lit(1).alias("found")), ["area_name", "wdate"], "left")
              .groupBy("area_name", F.trunc("wdate", "MM").alias("month"))
              .agg(F.count("*").alias("missing"), F.count("found").alias("inserted"))
              .join(fetched, ["area_name", "month"], "left"))
    counted = months.groupBy("area_name").agg(
        F.count("*").cast("int").alias("n_planned"), F.count("fetched").cast("int").alias("n_fetched"),
        F.sum("inserted").cast("int").alias("inserted"), F.sum(F.col("missing") - F.col("inserted")).cast("int").alias("still_missing"))
    report = areas.join(counted, "area_name", "left").fillna(0).withColumn("finished", F.col("n_planned") == F.col("n_fetched"))
    return report, landed


FINISHED_AREAS = T.StructType([T.StructField("area_name", T.StringType())])


def full_daily_backfill(spark: SparkSession, root: str, as_of=AS_OF, ledger: str | None = None) -> DataFrame:
    """What a full run over the landed pages would load and finish, without writing anything."""
    finished = read_parquet(spark, ledger, FINISHED_AREAS) if ledger else spark.createDataFrame([], FINISHED_AREAS)
    return backfill_progress(Tables(spark, root), finished, as_of)[0]


def run_full_daily_backfill(spark: SparkSession, responses: DataFrame, weather_path: str, quarantine_path: str, ledger: str,
                            as_of=AS_OF, now: dt.datetime | None = None) -> DataFrame:
    """The full run: plan all months since 2011, append the landed days, then record the finished areas.

    Returns the report of ``backfill_progress``.  Areas in ``ledger`` are skipped.  Every step looks at what is
    stored, and the ledger comes last, so a run stopped anywhere can be started again without losing or repeating a day.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, "")
    t.responses, t.weather = responses, read_parquet(spark, weather_path, schemas.WEATHER)
    report, landed = backfill_progress(t, read_parquet(spark, ledger, FINISHED_AREAS), as_of)
    # Both are written out before the append, which they would otherwise see when computed again.
    report, landed = report.checkpoint(), landed.checkpoint()
    sinks.quarantine(resp.failed_responses(responses.where(F.col("kind") == "daily_page")), quarantine_path, skip_stored=True)
    _append_daily(landed, t.weather, weather_path, quarantine_path, now or dt.datetime.now())
    sinks.record_keys(report.where("finished"), ledger, "area_name")
    return report


def daily_page_changes(spark: SparkSession, root: str) -> DataFrame:
    """Days whose values differ between the first and the last successful fetch of their pages."""
    decoded = pages.decode_daily_pages(_daily_pages(Tables(spark, root)))
    page_id = ["area_name", "month", "fetched_at", "body_digest"]
    firsts = (decoded.groupBy(*page_id, "wdate")
              .agg(F.min_by(F.struct("max_temp", "min_temp", "weather", "wind"), F.col("position")).alias("v")))
    order = F.struct("fetched_at", "month", "body_digest")
    per_day = firsts.groupBy("area_name", "wdate").agg(
        F.count_distinct("fetched_at").alias("n_fetches"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.min_by("v", order).alias("a"),
        F.max_by("v", order).alias("b"),
    ).where(F.col("n_fetches") >= 2)
    fields = ["max_temp", "min_temp", "weather", "wind"]
    changed = F.filter(
        F.array(*[F.when(~F.col(f"a.{f}").eqNullSafe(F.col(f"b.{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull())
    return (per_day.withColumn("changed_fields", changed).where(F.size("changed_fields") > 0)
            .select("area_name", "wdate", "first_fetched", "last_fetched", "changed_fields"))


def decode_city_index(spark: SparkSession, root: str) -> DataFrame:
    """Area names and slugs from the landed city index pages, with how many pages list each pair."""
    index = resp.with_digest(Tables(spark, root).responses_of("city_index"))
    links = pages.extract_city_links(index)
    return links.groupBy("area_name", "slug").agg(
        F.count_distinct(F.struct("key", "month", "fetched_at", "body_digest")).cast("int").alias("n_pages"))


# ---- reference SQL (DuckDB, tables registered as views under their names) --------------------

# Unicode White_Space as an RE2 character class, for stripping in DuckDB.
_WS = r"[\t\n\x{0b}\f\r\x{85}\p{Z}]"

MISSING_DAILY_DAYS_SQL = rf"""
WITH tables AS (
  SELECT regexp_extract(body, '(?s)<div\s+class="[^"]*\btablebox\b[^"]*"[^>]*>.*?<table\b[^>]*>(.*?)</table>', 1) AS t
  FROM responses WHERE kind = 'city_index' AND status = 200 AND body IS NOT NULL
), items AS (
  SELECT unnest(regexp_extract_all(t, '(?s)<li\b[^>]*>(.*?)</li>', 1)) AS li FROM tables
), anchors AS (
  SELECT unnest(regexp_extract_all(li, '(?s)<a\b[^>]*?\bhref="([^"]*)"[^>]*>(.*?)</a>', 2)) AS a FROM items
), areas AS (
  SELECT DISTINCT area_name FROM weather
  UNION
  SELECT regexp_replace(a, '^{_WS}+|{_WS}+$', '', 'g') FROM anchors
), days AS (
  SELECT CAST(d AS DATE) AS wdate FROM range(DATE '2023-01-01', DATE '2024-06-16', INTERVAL 1 DAY) t(d)
)
SELECT a.area_name, d.wdate FROM areas a CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.area_name = a.area_name AND w.wdate = d.wdate)
"""

DAILY_MONTH_COVERAGE_SQL = r"""
WITH areas AS (SELECT DISTINCT area_name FROM weather),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2011-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m)),
spine AS (
  SELECT a.area_name, m.month,
         CAST(unnest(generate_series(m.month, last_day(m.month), INTERVAL 1 DAY)) AS DATE) AS wdate
  FROM areas a CROSS JOIN months m
),
stored AS (SELECT DISTINCT area_name, wdate FROM weather)
SELECT s.area_name, s.month,
       CAST(count(st.wdate) AS INTEGER) AS stored_days,
       CAST(day(last_day(s.month)) AS INTEGER) AS days_in_month,
       count(st.wdate) = day(last_day(s.month)) AS complete,
       coalesce(list_sort(list(s.wdate) FILTER (WHERE st.wdate IS NULL AND s.wdate <= DATE '2024-06-15')),
                CAST([] AS DATE[])) AS missing_dates
FROM spine s LEFT JOIN stored st ON st.area_name = s.area_name AND st.wdate = s.wdate
GROUP BY s.area_name, s.month
"""

DUPLICATE_DAILY_ROWS_SQL = r"""
SELECT area_name, wdate, count(*) AS n_rows, list_sort(list(id)) AS ids,
       count(DISTINCT (max_temp, min_temp, weather, wind)) > 1 AS differ
FROM weather GROUP BY area_name, wdate HAVING count(*) > 1
"""

DAILY_ROWS_IN_RANGE_SQL = r"""
WITH best AS (
  SELECT area_name FROM weather GROUP BY area_name ORDER BY count(*) DESC, area_name LIMIT 1
)
SELECT id, area_name, wdate, max_temp, min_temp, weather, wind FROM weather
WHERE area_name = (SELECT area_name FROM best) AND wdate BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""

COMPACT_DAILY_DUPLICATES_SQL = r"""
SELECT id, wdate, area_name, max_temp, min_temp, weather, wind, update_time FROM weather
QUALIFY row_number() OVER (PARTITION BY area_name, wdate ORDER BY id) = 1
"""

_CITY_LINKS = r"""
  SELECT DISTINCT regexp_replace(a[2], '^[\t\n\x{0b}\f\r\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}]+$', '', 'g')
           AS area_name,
         CASE WHEN len(string_split(a[1], '/')) >= 2
              THEN string_split(a[1], '/')[len(string_split(a[1], '/')) - 1] END AS slug,
         rid
  FROM (
    SELECT rid, unnest(regexp_extract_all(li, '(?s)<a\b[^>]*?\bhref="([^"]*)"[^>]*>(.*?)</a>',
                                          ['href', 'text'])) AS s
    FROM (
      SELECT rid, unnest(regexp_extract_all(t, '(?s)<li\b[^>]*>(.*?)</li>', 1)) AS li
      FROM (
        SELECT row_number() OVER () AS rid,
               regexp_extract(body, '(?s)<div\s+class="[^"]*\btablebox\b[^"]*"[^>]*>.*?<table\b[^>]*>(.*?)</table>',
                              1) AS t
        FROM (SELECT DISTINCT kind, key, month, status, fetched_at, body FROM responses
              WHERE kind = 'city_index' AND status = 200 AND body IS NOT NULL)
      )
    )
  ) x, LATERAL (SELECT [s.href, s.text] AS a)
"""

DECODE_CITY_INDEX_SQL = rf"""
SELECT area_name, slug, CAST(count(DISTINCT rid) AS INTEGER) AS n_pages FROM ({_CITY_LINKS}) GROUP BY ALL
"""

_FETCH_PLAN = rf"""
WITH listing AS (SELECT DISTINCT area_name, slug FROM ({_CITY_LINKS})),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '{{first}}', DATE '{{last}}', INTERVAL 1 MONTH) t(m)),
days AS (
  SELECT l.area_name, l.slug, m.month,
         CAST(unnest(generate_series(m.month, last_day(m.month), INTERVAL 1 DAY)) AS DATE) AS wdate
  FROM listing l CROSS JOIN months m
)
SELECT area_name, slug, month, slug || '/' || strftime(month, '%Y%m') || '.html' AS url,
       CAST(count(*) AS INTEGER) AS n_missing, list_sort(list(wdate)) AS missing_dates
FROM days d
WHERE wdate <= DATE '2024-06-15'
  AND NOT EXISTS (SELECT 1 FROM weather w WHERE w.area_name = d.area_name AND w.wdate = d.wdate)
GROUP BY area_name, slug, month
"""

PLAN_DAILY_FETCH_SQL = _FETCH_PLAN.replace("{first}", "2024-05-01").replace("{last}", "2024-08-01")
FULL_DAILY_BACKFILL_PLAN_SQL = _FETCH_PLAN.replace("{first}", "2011-01-01").replace("{last}", "2024-07-01")

_STRIP = r"regexp_replace({x}, '^[\t\n\x{{0b}}\f\r\x{{85}}\p{{Z}}]+|[\t\n\x{{0b}}\f\r\x{{85}}\p{{Z}}]+$', '', 'g')"


def _temp(cell: str) -> str:
    s = _STRIP.format(x=cell)
    body = f"left({s}, greatest(length({s}) - 1, 0))"
    return f"CASE WHEN {body} SIMILAR TO '[+-]?[0-9]+' THEN CAST({body} AS INTEGER) END"


_DATE_TOKEN = "split_part(" + _STRIP.format(x="c[1]") + ", ' ', 1)"

# Items of every passing daily page (distinct landings), decoded cell by cell.
_DAILY_ITEMS = rf"""
pages AS (
  SELECT DISTINCT kind, key, month, status, fetched_at, body FROM responses WHERE kind = 'daily_page'
),
listed AS (
  SELECT key, month, fetched_at, sha256(body) AS digest,
         regexp_extract(body, '(?s)<div\s+class="[^"]*\bmain_left\b[^"]*"[^>]*>.*?<div\s+class="[^"]*\btian_three\b[^"]*"[^>]*>\s*(<ul\b[^>]*>.*?</ul>)', 1) AS lst
  FROM pages WHERE status = 200 AND body IS NOT NULL
),
items AS (
  SELECT key, month, fetched_at, digest,
         unnest(regexp_extract_all(lst, '(?s)<li\b[^>]*>(.*?)</li>', 1)) AS li,
         generate_subscripts(regexp_extract_all(lst, '(?s)<li\b[^>]*>(.*?)</li>', 1), 1) - 1 AS pos
  FROM listed WHERE lst <> ''
),
cells AS (SELECT *, regexp_extract_all(li, '(?s)<div\b[^>]*>(.*?)</div>', 1) AS c FROM items),
decoded_all AS (
  SELECT key AS area_name, month, fetched_at, digest, CAST(pos AS INTEGER) AS position,
         CASE WHEN {_DATE_TOKEN} SIMILAR TO '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'
              THEN TRY_CAST({_DATE_TOKEN} AS DATE) END AS wdate,
         {_temp("c[2]")} AS max_temp, {_temp("c[3]")} AS min_temp,
         {_STRIP.format(x="c[4]")} AS weather, {_STRIP.format(x="c[5]")} AS wind
  FROM cells
),
decoded AS (
  SELECT * FROM decoded_all d
  WHERE NOT EXISTS (SELECT 1 FROM decoded_all b WHERE b.area_name = d.area_name AND b.month = d.month
                    AND b.fetched_at = d.fetched_at AND b.digest = d.digest AND b.wdate IS NULL)
)"""

DECODE_DAILY_PAGES_SQL = f"""
WITH {_DAILY_ITEMS.strip()}
SELECT area_name, month, fetched_at, position, wdate, max_temp, min_temp, weather, wind FROM decoded
"""

_LOAD_ROWS = """
load_rows AS (
  SELECT area_name, wdate, max_temp, min_temp, weather, wind FROM decoded d
  WHERE wdate <= DATE '2024-06-15'
    AND NOT EXISTS (SELECT 1 FROM weather w WHERE w.area_name = d.area_name AND w.wdate = d.wdate)
  QUALIFY row_number() OVER (PARTITION BY area_name, wdate ORDER BY fetched_at, position, month, digest) = 1
)"""

LOAD_DAILY_PAGES_SQL = f"""
WITH {_DAILY_ITEMS.strip()}, {_LOAD_ROWS.strip()}
SELECT * FROM load_rows
"""

DAILY_LOAD_REPORT_SQL = f"""
WITH {_DAILY_ITEMS.strip()}, {_LOAD_ROWS.strip()},
area_months AS (SELECT DISTINCT key AS area_name, month FROM pages),
failed AS (
  SELECT p.key AS area_name, p.month, count(*) AS n FROM pages p
  WHERE p.status <> 200 OR p.body IS NULL
     OR NOT EXISTS (SELECT 1 FROM listed l WHERE l.key = p.key AND l.month = p.month
                    AND l.fetched_at = p.fetched_at AND l.digest = sha256(p.body) AND l.lst <> '')
     OR EXISTS (SELECT 1 FROM decoded_all b WHERE b.area_name = p.key AND b.month = p.month
                AND b.fetched_at = p.fetched_at AND b.digest = sha256(p.body) AND b.wdate IS NULL)
  GROUP BY ALL
),
wanted AS (
  SELECT am.area_name, am.month, CAST(d AS DATE) AS wdate
  FROM area_months am, LATERAL (SELECT unnest(generate_series(am.month, last_day(am.month), INTERVAL 1 DAY)) AS d)
  WHERE CAST(d AS DATE) <= DATE '2024-06-15'
    AND NOT EXISTS (SELECT 1 FROM weather w WHERE w.area_name = am.area_name AND w.wdate = CAST(d AS DATE))
)
SELECT am.area_name, am.month,
       CAST((SELECT count(*) FROM wanted x WHERE x.area_name = am.area_name AND x.month = am.month) AS INTEGER)
         AS wanted,
       CAST((SELECT count(*) FROM wanted x JOIN load_rows l ON l.area_name = x.area_name AND l.wdate = x.wdate
             WHERE x.area_name = am.area_name AND x.month = am.month) AS INTEGER) AS inserted,
       CAST((SELECT count(*) FROM wanted x WHERE x.area_name = am.area_name AND x.month = am.month
             AND NOT EXISTS (SELECT 1 FROM load_rows l WHERE l.area_name = x.area_name AND l.wdate = x.wdate))
            AS INTEGER) AS still_missing,
       CAST(coalesce(f.n, 0) AS INTEGER) AS failed_pages
FROM area_months am LEFT JOIN failed f ON f.area_name = am.area_name AND f.month = am.month
"""

DAILY_PAGE_CHANGES_SQL = f"""
WITH {_DAILY_ITEMS.strip()},
firsts AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY area_name, month, fetched_at, digest, wdate ORDER BY position) = 1
),
spans AS (
  SELECT area_name, wdate, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
  FROM firsts GROUP BY ALL HAVING count(DISTINCT fetched_at) >= 2
),
a AS (SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY area_name, wdate
                                                        ORDER BY fetched_at, month, digest) = 1),
b AS (SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY area_name, wdate
                                                        ORDER BY fetched_at DESC, month DESC, digest DESC) = 1),
diff AS (
  SELECT s.area_name, s.wdate, s.first_fetched, s.last_fetched,
         list_filter([CASE WHEN a.max_temp IS DISTINCT FROM b.max_temp THEN 'max_temp' END,
                      CASE WHEN a.min_temp IS DISTINCT FROM b.min_temp THEN 'min_temp' END,
                      CASE WHEN a.weather IS DISTINCT FROM b.weather THEN 'weather' END,
                      CASE WHEN a.wind IS DISTINCT FROM b.wind THEN 'wind' END], lambda x: x IS NOT NULL)
           AS changed_fields
  FROM spans s JOIN a USING (area_name, wdate) JOIN b USING (area_name, wdate)
)
SELECT * FROM diff WHERE len(changed_fields) > 0
"""

FULL_DAILY_BACKFILL_SQL = f"""
WITH {_DAILY_ITEMS.strip()},
areas AS (SELECT DISTINCT area_name FROM ({_CITY_LINKS})),
gaps AS (
  SELECT area_name, CAST(d AS DATE) AS wdate FROM areas, range(DATE '2011-01-01', DATE '2024-06-16', INTERVAL 1 DAY) t(d)
  WHERE NOT EXISTS (SELECT 1 FROM weather w WHERE w.area_name = areas.area_name AND w.wdate = CAST(d AS DATE))
),
good AS (SELECT DISTINCT key AS area_name, month FROM listed l WHERE lst <> ''
         AND NOT EXISTS (SELECT 1 FROM decoded_all b WHERE b.area_name = l.key AND b.month = l.month AND b.fetched_at = l.fetched_at
                         AND b.digest = l.digest AND b.wdate IS NULL)),
found AS (SELECT DISTINCT area_name, wdate FROM decoded),
m AS (
  SELECT g.area_name, date_trunc('month', g.wdate) AS month, count(*) AS missing, count(f.wdate) AS inserted
  FROM gaps g LEFT JOIN found f ON f.area_name = g.area_name AND f.wdate = g.wdate GROUP BY ALL
),
r AS (SELECT m.*, good.month IS NOT NULL AS fetched FROM m LEFT JOIN good ON good.area_name = m.area_name AND good.month = m.month)
SELECT a.area_name, CAST(count(r.month) AS INTEGER) AS n_planned, CAST(count(*) FILTER (WHERE r.fetched) AS INTEGER) AS n_fetched,
       CAST(coalesce(sum(inserted), 0) AS INTEGER) AS inserted, CAST(coalesce(sum(missing - inserted), 0) AS INTEGER) AS still_missing,
       count(r.month) = count(*) FILTER (WHERE r.fetched) AS finished
FROM areas a LEFT JOIN r ON r.area_name = a.area_name GROUP BY a.area_name
"""
