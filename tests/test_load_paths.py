"""Loads that start from files, and what they quarantine."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.helpers import responses
from wxforge.operators.stations import first_seed_per_station
from wxforge.plans import daily, hourly, stations
from wxforge.sources import files
from wxforge.sources.tables import Tables

NOW = dt.datetime(2024, 6, 15, 12, 0)


def test_archive_files_load_like_landed_answers(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    landed = hourly.landed_history(Tables(spark, root).responses_of("history")).select("key", "month", "body").collect()
    for row in landed:
        os.makedirs(f"{scratch}/archive/{row.key}", exist_ok=True)
        with open(f"{scratch}/archive/{row.key}/{row.month.year}-{row.month.month}.json", "w", encoding="utf-8") as out:
            out.write(row.body)
    archive = files.read_archive_responses(spark, f"{scratch}/archive")
    assert {(r.key, r.month) for r in archive.collect()} == {(r.key, r.month) for r in landed}
    target, quarantine = f"{scratch}/hours", f"{scratch}/quarantine"
    assert hourly.run_load_history(spark, root, target, quarantine, now=NOW, responses=archive).count() > 0
    assert hourly.run_load_history(spark, root, target, quarantine, now=NOW, responses=archive).count() == 0


def test_place_dump_appends_once_and_quarantines_the_rest(spark, scratch):
    station = {"name": "东山站(北口)", "typecode": "150200", "location": "120.5,30.25", "pname": "甲省", "cityname": "乙市",
               "adname": "丙区", "address": "站前路1号", "adcode": "330101"}
    with open(f"{scratch}/dump.json", "w", encoding="utf-8") as out:
        json.dump({"东山站": [station], "西山站": [{**station, "typecode": "050000"}], "南山站": []}, out, ensure_ascii=False)
    places = files.read_place_dump(spark, f"{scratch}/dump.json")
    load = lambda: stations.run_load_station_dump(places, f"{scratch}/station", f"{scratch}/quarantine", NOW).collect()
    assert [(r.station_name, r.adcode, r.remark) for r in load()] == [("东山站", "330101000000", "北口")]
    assert load() == []
    lost = spark.read.parquet(f"{scratch}/quarantine").select("key", "reason").collect()
    assert sorted(map(tuple, lost)) == [("南山站", "no_result"), ("西山站", "not_a_station")]


def test_seed_file_order_decides_the_city(spark, scratch):
    with open(f"{scratch}/seeds.csv", "w", encoding="utf-8") as out:
        out.write("station_name,city_name\n东山,乙市\n西山,丁市\n东山,丁市\n")
    seeds = first_seed_per_station(files.read_station_seeds(spark, f"{scratch}/seeds.csv"))
    assert {(r.station_name, r.city_name) for r in seeds.collect()} == {("东山", "乙市"), ("西山", "丁市")}


def test_overlong_daily_values_are_quarantined_once(spark, scratch):
    cells = "".join(f"<div>{c}</div>" for c in ("2024-06-01", "20℃", "10℃", "晴" * 300, "北风 1级"))
    body = f'<div class="main"><div class="main_left"><div class="tian_three"><ul><li>{cells}</li></ul></div></div></div>'
    page = responses(spark, [("daily_page", "乙市", "2024-06-01", 200, dt.datetime(2024, 6, 2), body)])
    for _ in range(2):
        daily.run_load_daily(spark, page, f"{scratch}/weather", f"{scratch}/quarantine", now=NOW)
    assert spark.read.parquet(f"{scratch}/weather").count() == 0
    assert [r.key for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["乙市"]


def test_plans_use_the_quarantine_and_the_ledger(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        hourly.run_plan_history(spark, root, f"{scratch}/quarantine").count()
    lost = spark.read.parquet(f"{scratch}/quarantine")
    assert lost.count() == hourly.cities_without_station_id(spark, root).count()
    plan = daily.full_daily_backfill_plan(spark, root, ledger=f"{scratch}/ledger")
    first = plan.select("area_name").first().area_name
    daily.record_finished_areas(plan.where(F.col("area_name") == first), f"{scratch}/ledger")
    rest = daily.full_daily_backfill_plan(spark, root, ledger=f"{scratch}/ledger")
    assert rest.count() > 0 and rest.where(F.col("area_name") == first).count() == 0
