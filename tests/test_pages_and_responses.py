"""Page decoders and response classification on hand-written pages and payloads.

All pages, payloads and names below are made up for the test.
"""

import datetime as dt

from wxforge.operators import pages, responses as resp
from wxforge.plans import daily
from tests.helpers import responses

DAILY_PAGE = (
    '<html><body><div class="main clearfix"><div class="main_left inleft"><div class="tian_three"><ul>'
    '<li><div>2023-02-01 星期三 </div><div>12℃</div><div>-3℃</div><div> 多云 </div><div>北风 2级</div></li>'
    '<li><div>2023-02-02</div><div>℃</div><div></div><div>晴</div></li>'
    '</ul></div><ul><li><div>decoy</div></li></ul></div></div></body></html>'
)
BAD_DATE_PAGE = DAILY_PAGE.replace("2023-02-02", "2023-02-30")
FORBIDDEN_PAGE = "<html><head><title>403 Forbidden</title></head><body><center><h1>403 Forbidden</h1>"
INDEX_PAGE = ('<div class="header"><ul><li><a href="about/index.html">关于</a></li></ul></div>'
              '<div class="tablebox"><table><tr><td><ul><li><a href="changsha/index.html"> 长沙 </a></li>'
              '<li><a href="https://h.example/zb/" title="x">　潭林 </a></li><li><a href="solo">单</a></li>'
              '</ul></td></tr></table></div>')
T0 = dt.datetime(2023, 3, 1, 1, 0)


def test_daily_page_items_and_decoy(spark):
    df = responses(spark, [("daily_page", "甲", "2023-02-01", 200, T0, DAILY_PAGE)])
    rows = [tuple(r) for r in pages.decode_daily_pages(resp.with_digest(df)).select(
        "position", "wdate", "max_temp", "min_temp", "weather", "wind").collect()]
    assert sorted(rows) == [(0, dt.date(2023, 2, 1), 12, -3, "多云", "北风 2级"),
                            (1, dt.date(2023, 2, 2), None, None, "晴", None)]


def test_failed_pages_give_no_rows_and_a_reason(spark):
    df = responses(spark, [
        ("daily_page", "甲", "2023-02-01", 403, T0, FORBIDDEN_PAGE),
        ("daily_page", "乙", "2023-02-01", 200, T0, FORBIDDEN_PAGE),
        ("daily_page", "丙", "2023-02-01", 200, T0, BAD_DATE_PAGE),
        ("daily_page", "丁", "2023-02-01", 200, T0, None),
    ])
    assert pages.decode_daily_pages(resp.with_digest(df)).count() == 0
    reasons = {r["key"]: r["reason"] for r in resp.failed_responses(df).collect()}
    assert reasons == {"甲": "status", "乙": "no_container", "丙": "bad_date", "丁": "no_container"}


def test_city_index_links(spark):
    df = resp.with_digest(responses(spark, [("city_index", "i", "2024-06-01", 200, T0, INDEX_PAGE)]))
    got = sorted(tuple(r) for r in pages.extract_city_links(df).select("area_name", "slug").collect())
    assert got == [("单", None), ("潭林", "zb"), ("长沙", "changsha")]


def test_location_id(spark):
    body = '<span class="station-id">(TEST1)</span> <span class="station-id">(OLD1)</span>'
    df = spark.createDataFrame([(body,), ("<p>No station found.</p>",), (None,)], "b string")
    assert [r[0] for r in df.select(pages.location_id(df["b"])).collect()] == ["TEST1:9:CN", None, None]


def test_json_failure_reasons(spark):
    rows = [
        ("realtime", "1", "2024-01-01", 200, T0, '{"code": "204"}'),
        ("realtime", "2", "2024-01-01", 200, T0, "<html></html>"),
        ("realtime", "3", "2024-01-01", 200, T0, '{"code": "200", "now": {"obsTime": "2024-01-01T10:00+08:00"}}'),
        ("places", "4", "2024-01-01", 200, T0, '{"status": "0", "info": "INVALID_USER_KEY"}'),
        ("places", "5", "2024-01-01", 200, T0, '{"status": "1", "pois": []}'),
        ("history", "6", "2024-01-01", 200, T0, '{"metadata": {}, "observations": null}'),
        ("history", "7", "2024-01-01", 200, T0, '{"metadata": {}, "observations": []}'),
        ("history", "8", "2024-01-01", 503, T0, ""),
        ("location_page", "9", "2024-01-01", 200, T0, "<p>No station found.</p>"),
        ("realtime", "1", "2024-01-01", 200, T0, '{"code": "204"}'),
    ]
    df = responses(spark, rows)
    got = {r["key"]: r["reason"] for r in resp.failed_responses(df).collect()}
    assert got == {"1": "code", "2": "not_json", "4": "no_pois", "6": "no_observations", "8": "status",
                   "9": "no_station_id"}
    assert resp.failed_responses(df).count() == 6  # the repeated landing counts once


def test_load_report_and_rerun_appends_nothing(spark, scratch):
    df = responses(spark, [("daily_page", "甲", "2023-02-01", 200, T0, DAILY_PAGE),
                           ("daily_page", "甲", "2023-02-01", 403, T0, FORBIDDEN_PAGE)])
    weather_path, quarantine_path = f"{scratch}/weather", f"{scratch}/quarantine"
    report = daily.run_load_daily(spark, df, weather_path, quarantine_path, as_of=dt.date(2023, 2, 10),
                                  now=dt.datetime(2023, 3, 1))
    r = report.collect()[0]
    assert (r["wanted"], r["inserted"], r["still_missing"], r["failed_pages"]) == (10, 2, 8, 1)
    assert spark.read.parquet(weather_path).count() == 2
    again = daily.run_load_daily(spark, df, weather_path, quarantine_path, as_of=dt.date(2023, 2, 10))
    assert spark.read.parquet(weather_path).count() == 2
    assert again.collect()[0]["inserted"] == 0
    ids = [x[0] for x in spark.read.parquet(weather_path).select("id").collect()]
    assert len(set(ids)) == 2


def page_with(days):
    """A made-up month page listing (date, max, min) items."""
    items = "".join(f"<li><div>{d}</div><div>{hi}℃</div><div>{lo}℃</div><div>晴</div><div>北风 1级</div></li>"
                    for d, hi, lo in days)
    return ('<div class="main clearfix"><div class="main_left inleft"><div class="tian_three"><ul>'
            f"{items}</ul></div></div></div>")


def test_daily_stream_restarts_without_duplicates(spark, scratch):
    from wxforge import schemas
    from wxforge.streaming import daily_page_stream, quarantine_stream
    src, target, ckpt, quarantine = (f"{scratch}/{x}" for x in ("landed", "weather", "ckpt", "quarantine"))
    stored = f"{scratch}/stored"
    spark.createDataFrame([(1, dt.date(2023, 2, 1), "甲", 1, 0, "晴", "x", dt.datetime(2023, 2, 2))],
                          schemas.WEATHER).write.parquet(stored)
    first = page_with([("2023-02-01", 5, 1), ("2023-02-02", 6, 2)])
    responses(spark, [("daily_page", "甲", "2023-02-01", 200, T0, first),
                      ("daily_page", "甲", "2023-02-01", 500, T0, "oops")]) \
        .coalesce(1).write.parquet(f"{src}/b=1")

    def run():
        daily_page_stream(spark, src, target, ckpt, quarantine, stored_paths=[stored],
                          as_of=dt.date(2023, 2, 10)).awaitTermination()

    run()
    later = page_with([("2023-02-02", 9, 9), ("2023-02-03", 7, 3), ("2023-01-31", 4, 0)])
    responses(spark, [("daily_page", "甲", "2023-02-01", 200, T0 + dt.timedelta(days=3), later),
                      ("daily_page", "甲", "2023-02-01", 500, T0, "oops")]) \
        .coalesce(1).write.parquet(f"{src}/b=2")
    run()
    run()
    got = {(r["wdate"], r["max_temp"]) for r in spark.read.parquet(target).collect()}
    assert got == {(dt.date(2023, 2, 2), 6), (dt.date(2023, 2, 3), 7), (dt.date(2023, 1, 31), 4)}
    assert spark.read.parquet(quarantine).count() == 1
    q2 = f"{scratch}/quarantine-only"
    quarantine_stream(spark, src, q2, f"{scratch}/ckpt2", max_files_per_trigger=1).awaitTermination()
    quarantine_stream(spark, src, q2, f"{scratch}/ckpt2").awaitTermination()
    assert spark.read.parquet(q2).count() == 1


def test_raise_mode_stops_before_writing(spark, scratch):
    import os
    import pytest
    from wxforge.sinks.tables import LoadFailures
    df = responses(spark, [("daily_page", "甲", "2023-02-01", 200, T0, DAILY_PAGE),
                           ("daily_page", "甲", "2023-02-01", 403, T0, FORBIDDEN_PAGE)])
    with pytest.raises(LoadFailures):
        daily.run_load_daily(spark, df, f"{scratch}/weather", f"{scratch}/q", as_of=dt.date(2023, 2, 10),
                             on_error="raise")
    assert not os.path.exists(f"{scratch}/weather") and not os.path.exists(f"{scratch}/q")
    ok = responses(spark, [("daily_page", "甲", "2023-02-01", 200, T0, DAILY_PAGE)])
    daily.run_load_daily(spark, ok, f"{scratch}/weather", f"{scratch}/q", as_of=dt.date(2023, 2, 10),
                         on_error="raise")
    assert spark.read.parquet(f"{scratch}/weather").count() == 2
