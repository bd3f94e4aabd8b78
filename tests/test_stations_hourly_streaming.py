"""Station picking, hourly decoding and streaming restarts on hand-built payloads.

All station names, payloads and coordinates below are made up for the test.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.operators import hourly, responses as resp, stations
from wxforge.plans import areas as area_plans
from wxforge.streaming import realtime_stream
from tests.helpers import responses

T0 = dt.datetime(2024, 1, 1, 0, 0)


def places_body(pois):
    return json.dumps({"status": "1", "pois": pois}, ensure_ascii=False)


def poi(name, typecode, **extra):
    p = {"name": name, "location": "113.500000,22.250000", "pname": "甲省", "cityname": "甲市",
         "adname": "", "address": [], "adcode": "440402"}
    if typecode is not None:
        p["typecode"] = typecode
    p.update(extra)
    return p


def test_pick_prefix_and_exact(spark):
    cands = [poi("甲站(公交)", None), poi("甲站售票处", "150600"), poi("甲站(东)", "150201"), poi("甲站", "150200")]
    df = responses(spark, [
        ("places", "甲站", "2024-01-01", 200, T0, places_body(cands)),
        ("places", "乙站", "2024-01-01", 200, T0, places_body([])),
        ("places", "丙站", "2024-01-01", 200, T0, places_body([poi("丙站售票处", "150600")])),
        ("places", "丁站", "2024-01-01", 200, T0, '{"status": "0", "info": "INVALID_USER_KEY"}'),
    ])
    answers = stations.place_answers(df)
    prefix = {r["key"]: (r["outcome"], r["position"]) for r in stations.pick_candidate(answers, "prefix").collect()}
    exact = {r["key"]: (r["outcome"], r["position"]) for r in stations.pick_candidate(answers, "exact").collect()}
    assert prefix == {"甲站": ("picked", 2), "乙站": ("no_result", None), "丙站": ("not_a_station", None)}
    assert exact["甲站"] == ("picked", 3)
    row = stations.pick_candidate(answers, "prefix").where(F.col("key") == "甲站").select(*stations.station_row())
    r = row.collect()[0]
    assert (r["station_name"], r["remark"], r["address"], r["adcode"]) == ("甲站", "东", "", "440402000000")


def test_first_seed_wins(spark):
    seeds = spark.createDataFrame([(1, "甲", "一市"), (2, "甲", "二市"), (3, "　甲 ", None), (4, " ", "x")],
                                  schemas.STATION_SEEDS)
    got = [tuple(r) for r in stations.first_seed_per_station(seeds).collect()]
    assert got == [("甲", 1, "一市", "甲站")]
    conflicts = [tuple(r) for r in stations.seed_city_conflicts(seeds).collect()]
    assert conflicts == [("甲", ["一市", "二市"], "一市", 3)]


def history_body(obs):
    return json.dumps({"metadata": {}, "observations": obs}, indent=4)


def test_history_decoding(spark):
    obs = [{"valid_time_gmt": 1672531200, "temp": None, "feels_like": 33, "dewPt": 98, "rh": 50,
            "wdir": None, "wdir_cardinal": "VAR", "wspd": 10, "pressure": 29.9}]
    df = resp.with_digest(responses(spark, [
        ("history", "甲", "2023-01-01", 200, T0, history_body(obs)),
        ("history", "乙", "2023-01-01", 200, T0, history_body([])),
        ("history", "丙", "2023-01-01", 200, T0, '{"metadata": {}}'),
        ("history", "丁", "2023-01-01", 200, T0, history_body(None)),
    ]))
    rows = hourly.decode_history(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["area"], r["obs_time"], r["temperature"], r["feels_like"], r["dewpoint"], r["wind_speed"],
            r["precip"], r["source"]) == ("甲", dt.datetime(2023, 1, 1, 8, 0), None, 1, 37, 16, 0.0, "0")


def realtime_body(obs_time, temp="6"):
    return json.dumps({"code": "200", "now": {"obsTime": obs_time, "temp": temp, "feelsLike": "", "dew": "x",
                                             "humidity": "90", "windDir": "N", "wind360": "10",
                                             "windSpeed": "5", "precip": "0.5", "text": "Rain"}})


def test_stored_archive_row_wins_over_realtime(spark):
    cities = spark.createDataFrame([("101", "甲"), ("102", "乙")], "location_id string, location_name_zh string")
    df = resp.with_digest(responses(spark, [
        ("realtime", "101", "2024-01-01", 200, T0, realtime_body("2024-01-01T10:00+08:00")),
        ("realtime", "999", "2024-01-01", 200, T0, realtime_body("2024-01-01T10:00+08:00")),
    ]))
    decoded = hourly.decode_realtime(df, cities)
    r = decoded.collect()[0]
    assert (r["area"], r["temperature"], r["feels_like"], r["dewpoint"], r["precip"]) == ("甲", 6, None, None, 0.5)
    stored = spark.createDataFrame([("甲", dt.datetime(2024, 1, 1, 10, 0))], "area string, obs_time timestamp_ntz")
    assert hourly.new_hours(decoded, stored).count() == 0


def write_batch(spark, folder, n, rows):
    responses(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={n}")


def test_realtime_stream_survives_restart(spark, scratch):
    src, target, ckpt, quarantine = (f"{scratch}/{x}" for x in ("landed", "target", "ckpt", "quarantine"))
    cities = spark.createDataFrame([("101", "甲")], "location_id string, location_name_zh string")
    key = "2024-01-02T10:00+08:00"
    write_batch(spark, src, 1, [("realtime", "101", "2024-01-01", 200, T0, realtime_body(key)),
                                ("realtime", "101", "2024-01-01", 200, T0 + dt.timedelta(minutes=5),
                                 realtime_body(key, "7"))])
    realtime_stream(spark, src, cities, target, ckpt, quarantine).awaitTermination()
    write_batch(spark, src, 2, [
        ("realtime", "101", "2024-01-01", 200, T0 + dt.timedelta(hours=1), realtime_body(key, "8")),
        ("realtime", "101", "2024-01-01", 200, T0 + dt.timedelta(hours=2), realtime_body("2024-01-02T11:00+08:00")),
        ("realtime", "101", "2024-01-01", 200, T0 + dt.timedelta(days=1), realtime_body("2024-01-01T09:00+08:00")),
        ("realtime", "101", "2024-01-01", 200, T0, '{"code": "429"}'),
    ])
    realtime_stream(spark, src, cities, target, ckpt, quarantine).awaitTermination()
    realtime_stream(spark, src, cities, target, ckpt, quarantine).awaitTermination()
    out = spark.read.parquet(target)
    assert out.count() == 3
    assert out.where(F.col("obs_time") == dt.datetime(2024, 1, 2, 10, 0)).collect()[0]["temperature"] == 6
    assert spark.read.parquet(quarantine).count() == 1


def python_post_order(roots):
    """Brute force: walk the raw JSON recursively, children before parents."""
    out = []

    def walk(n):
        for c in n.get("children") or []:
            walk(c)
        out.append((n["code"], n["name"], n["level"], n.get("pcode") or ""))

    for code, name, level, pcode, children in sorted(roots, key=lambda r: r[0]):
        walk({"code": code, "name": name, "level": level, "pcode": pcode,
              "children": json.loads(children) if children else None})
    return [(c, n, lv, p, i + 1) for i, (c, n, lv, p) in enumerate(out)]


def test_area_table_matches_a_recursive_walk(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        raw = [tuple(r) for r in spark.read.parquet(f"{root}/area_tree.parquet")
               .select("code", "name", "level", "pcode", "children").collect()]
        want = sorted(python_post_order(raw), key=lambda r: r[4])
        got = sorted((tuple(r) for r in area_plans.load_area_table(spark, root).collect()), key=lambda r: r[4])
        assert got == want


def test_csv_export_writes_a_header_per_file_and_keeps_lines_exact(spark, scratch):
    from wxforge.sinks.files import PLAIN_HEADER, QUOTED_HEADER, append_hourly_csv, export_quoted_csv
    rows = [("甲,乙", "", dt.datetime(2024, 1, 1, 1, 0), 2, None, None, None, 'say "hi"', None, None,
             1e7, 0.00001, "line\nbreak", "0")]
    df = spark.createDataFrame(rows, schemas.HOURLY_ROW).repartition(1)
    plain, quoted = hourly.plain_csv_lines(df), hourly.quoted_csv_lines(df)
    assert plain.first()["line"] == ('"甲,乙",,2024-01-01 01:00:00,2,,,,"say ""hi""",,,10000000.0,0.00001,'
                                     '"line\nbreak",0')
    assert quoted.first()["line"] == ('"甲,乙","","2024-01-01 01:00:00",2,"","","","say ""hi""","","",'
                                      '10000000.0,0.00001,"line\nbreak","0"')
    for lines, header, write, name in ((plain, PLAIN_HEADER, append_hourly_csv, "plain"),
                                       (quoted, QUOTED_HEADER, export_quoted_csv, "quoted")):
        path = f"{scratch}/{name}"
        write(lines.union(lines).repartition(2), path)
        files = [f for f in os.listdir(path) if f.startswith("part-")]
        assert files
        for f in files:
            text = open(os.path.join(path, f), encoding="utf-8").read()
            assert text.startswith(header + "\n")
        body = "".join(open(os.path.join(path, f), encoding="utf-8").read().split("\n", 1)[1] for f in files)
        assert body.count(lines.first()["line"] + "\n") == 2
