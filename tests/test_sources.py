"""Readers for landed files, on small made-up files written by the test."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from wxforge.sources import files


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_history_archive_folder_layout(spark, scratch):
    obs = {"observations": [{"valid_time_gmt": 1672531200, "temp": 50}, {"valid_time_gmt": 1672534800}]}
    write(f"{scratch}/archive/长沙/2023-1.json", json.dumps(obs, indent=4))
    write(f"{scratch}/archive/A+B/2023-12.json", json.dumps({"observations": None}, indent=4))
    df = files.read_history_archive(spark, f"{scratch}/archive")
    got = {(r["area"], r["month"], None if r["observations"] is None else len(r["observations"]))
           for r in df.collect()}
    assert got == {("长沙", dt.date(2023, 1, 1), 2), ("A+B", dt.date(2023, 12, 1), None)}


def test_area_tree_json(spark, scratch):
    tree = [{"code": "1", "name": "甲省", "level": 1, "pcode": "",
             "children": [{"code": "11", "name": "甲市", "level": 2, "pcode": "1"}]},
            {"code": "2", "name": "乙省", "level": 1, "pcode": None, "children": None}]
    write(f"{scratch}/tree.json", json.dumps(tree, ensure_ascii=False, indent=2))
    rows = {r["code"]: r for r in files.read_area_tree(spark, f"{scratch}/tree.json").collect()}
    assert json.loads(rows["1"]["children"])[0]["name"] == "甲市"
    assert rows["2"]["children"] is None


def test_place_dump(spark, scratch):
    dump = {"甲站": [{"name": "甲站", "typecode": "150200", "location": "1.0,2.0"}], "乙站": []}
    write(f"{scratch}/dump.json", json.dumps(dump, ensure_ascii=False))
    got = {r["key"]: len(r["pois"]) for r in files.read_place_dump(spark, f"{scratch}/dump.json").collect()}
    assert got == {"甲站": 1, "乙站": 0}


def test_hourly_csv_with_legacy_header(spark, scratch):
    header = ",".join(files.LEGACY_HOURLY_HEADER)
    write(f"{scratch}/hourly/a.csv", header + "\n甲,012,2024-01-01 01:00:00,5,None,3,90,N,10,7,29.9,0.0,Rain,0\n")
    r = files.read_hourly_csv(spark, f"{scratch}/hourly").collect()[0]
    assert (r["code"], r["obs_time"], r["temperature"], r["feels_like"], r["source"]) == (
        "012", dt.datetime(2024, 1, 1, 1, 0), 5, None, "0")
    legacy = files.read_legacy_hourly_csv(spark, f"{scratch}/hourly").collect()[0]
    assert tuple(legacy) == tuple(r)


def test_seed_csv_keeps_file_order(spark, scratch):
    write(f"{scratch}/seeds/a.csv", "station_name,city_name,extra\n甲,一市,x\n乙,二市,y\n甲,三市,z\n")
    df = files.read_seed_csv(spark, f"{scratch}/seeds", ["station_name", "city_name"])
    ordered = [r["city_name"] for r in df.orderBy("input_order").collect()]
    assert ordered == ["一市", "二市", "三市"]
    first = df.groupBy("station_name").agg(F.min_by("city_name", "input_order").alias("c"))
    assert {r["station_name"]: r["c"] for r in first.collect()} == {"甲": "一市", "乙": "二市"}


def test_name_list_missing_file_is_empty(spark, scratch):
    assert files.read_name_list(spark, f"{scratch}/absent.txt").count() == 0
    write(f"{scratch}/names.txt", "甲站\n乙站\n")
    assert [r[0] for r in files.read_name_list(spark, f"{scratch}/names.txt").collect()] == ["甲站", "乙站"]
