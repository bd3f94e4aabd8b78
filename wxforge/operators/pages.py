"""Decoders for landed HTML pages: daily month pages, the city index and location pages.

HTML is read with scoped regular expressions over the page's flat layout.  A
page without the expected container yields no rows and is reported as failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge.functions import date_cell, strip_text, temperature_cell

# The item list of a daily page: the first <ul> of the tian_three block inside main_left.
# The captured group includes the <ul> tags, so it is never empty when the list exists.
DAILY_LIST = (r'(?s)<div\s+class="[^"]*\bmain_left\b[^"]*"[^>]*>(.*?)'
              r'<div\s+class="[^"]*\btian_three\b[^"]*"[^>]*>\s*(<ul\b[^>]*>.*?</ul>)')
LIST_ITEM = r"(?s)<li\b[^>]*>(.*?)</li>"
CELL = r"(?s)<div\b[^>]*>(.*?)</div>"
# The table of the tablebox block on the city index page.
INDEX_TABLE = r'(?s)<div\s+class="[^"]*\btablebox\b[^"]*"[^>]*>(.*?)(<table\b[^>]*>.*?</table>)'
ANCHOR = r'(?s)<a\b[^>]*?\bhref="([^"]*)"[^>]*>(.*?)</a>'
STATION_ID = r'class="station-id">\((.+?)\)'


def _inside(body: Column, pattern: str) -> Column:
    """The second group of ``pattern`` if the div that it opens is still open where that group starts."""
    tags = F.regexp_extract_all(F.regexp_extract(body, pattern, 1), F.lit(r"(?i)<(/?)div\b"), F.lit(1))
    open_divs = F.aggregate(tags, F.lit(1), lambda n, end: F.when(n == 0, 0).when(end == "/", n - 1).otherwise(n + 1))
    return F.when(open_divs > 0, F.nullif(F.regexp_extract(body, pattern, 2), F.lit("")))


def daily_list(body: Column) -> Column:
    """The raw item list of a daily page, or null when the page has no such list."""
    return _inside(body, DAILY_LIST)


def daily_items(body: Column) -> Column:
    """array<struct<position, wdate, max_temp, min_temp, weather, wind, date_ok>> of a daily page.

    Cells are the item's child divs 1 to 5 (date, maximum, minimum, weather,
    wind); a missing cell is null.  ``date_ok`` is false for an unreadable date.
    """
    items = F.regexp_extract_all(daily_list(body), F.lit(LIST_ITEM), 1)

    def item(li: Column, pos: Column) -> Column:
        cells = F.regexp_extract_all(li, F.lit(CELL), 1)

        def cell(i: int) -> Column:
            return F.get(cells, F.lit(i))  # null when the item has fewer cells

        wdate = date_cell(cell(0))
        return F.struct(
            pos.alias("position"),
            wdate.alias("wdate"),
            temperature_cell(cell(1)).alias("max_temp"),
            temperature_cell(cell(2)).alias("min_temp"),
            strip_text(cell(3)).alias("weather"),
            strip_text(cell(4)).alias("wind"),
            wdate.isNotNull().alias("date_ok"),
        )

    return F.transform(items, item)


def daily_page_reason(status: Column, body: Column, items: Column) -> Column:
    """Why a daily page fails: ``status``, ``no_container`` or ``bad_date``; null when it passes."""
    return (F.when(status != 200, F.lit("status"))
            .when(daily_list(body).isNull(), F.lit("no_container"))
            .when(F.exists(items, lambda x: ~x["date_ok"]), F.lit("bad_date")))


def decode_daily_pages(pages: DataFrame) -> DataFrame:
    """One row per list item of every passing daily page.

    Input: daily_page responses, already deduplicated.  Output keeps the
    response's key, month and fetched_at, the item position and the decoded cells.
    """
    extra = [c for c in ("body_digest",) if c in pages.columns]
    with_items = pages.select(
        F.col("key").alias("area_name"), "month", "fetched_at", "status", "body", *extra,
        daily_items(F.col("body")).alias("items"))
    passing = with_items.where(daily_page_reason(F.col("status"), F.col("body"), F.col("items")).isNull())
    return passing.select("area_name", "month", "fetched_at", *extra, F.explode("items").alias("it")).select(
        "area_name", "month", "fetched_at", *extra,
        F.col("it.position").cast("int").alias("position"),
        "it.wdate", "it.max_temp", "it.min_temp", "it.weather", "it.wind")


def index_table(body: Column) -> Column:
    """The tablebox table of a city index page, or null when the page has none."""
    return _inside(body, INDEX_TABLE)


def index_anchors(body: Column) -> Column:
    """array<struct<href, text>> of the anchors inside list items of the tablebox table."""
    items = F.regexp_extract_all(index_table(body), F.lit(LIST_ITEM), 1)
    return F.flatten(F.transform(items, lambda li: F.arrays_zip(
        F.regexp_extract_all(li, F.lit(ANCHOR), 1).alias("href"),
        F.regexp_extract_all(li, F.lit(ANCHOR), 2).alias("text"),
    )))


def slug_of(href: Column) -> Column:
    """The second-last '/'-separated segment of a link; null with fewer than two segments."""
    return F.try_element_at(F.split(href, "/"), F.lit(-2))


def extract_city_links(index_pages: DataFrame) -> DataFrame:
    """One (area_name, slug) row per anchor of each passing index page, with the page identity."""
    ok = index_pages.where((F.col("status") == 200) & index_table(F.col("body")).isNotNull())
    return (ok.select("key", "month", "fetched_at", "body_digest",
                      F.explode(index_anchors(F.col("body"))).alias("a"))
            .select("key", "month", "fetched_at", "body_digest",
                    strip_text(F.col("a.text")).alias("area_name"),
                    slug_of(F.col("a.href")).alias("slug")))


def location_id(body: Column) -> Column:
    """The archive station id of a location page followed by ``:9:CN``; null without one."""
    return F.concat(F.nullif(F.regexp_extract(body, STATION_ID, 1), F.lit("")), F.lit(":9:CN"))
