"""Imports from made-up files: odd folder names, quoted seeds, dumps in any layout, and second runs."""

import json
import os

import pytest

from wxforge import schemas
from wxforge.plans import imports
from wxforge.sources import files
from wxforge.sources.tables import read_parquet

READING = {"valid_time_gmt": 1_710_000_000, "temp": 50, "rh": 55.0, "wdir": 180.0, "pressure": 30.1}


def _archive(folder, city, month, body):
    os.makedirs(f"{folder}/{city}", exist_ok=True)
    with open(f"{folder}/{city}/{month}.json", "w", encoding="utf-8") as out:
        out.write(body if isinstance(body, str) else json.dumps(body, indent=2))


def test_archive_files_reach_the_csv_file_once(spark, scratch):
    folder, target, quarantine = f"{scratch}/archive", f"{scratch}/hours.csv", f"{scratch}/quarantine"
    tree = [("110000000000", "甲省", 1, "", json.dumps([{"code": "110100000000", "name": "乙市", "level": 2}, {"code": "110200000000", "name": "%5F+ 丙市", "level": 2}]))]
    area_tree = spark.createDataFrame(tree, schemas.AREA_TREE)
    _archive(folder, "乙", "2024-3", {"observations": [READING, READING]})
    _archive(folder, "%255F%2B%20丙", "2024-3", {"observations": [READING]})
    _archive(folder, "乙", "2024-4", {"observations": []})
    _archive(folder, "乙", "2024-5", '{"observations": [{}]} junk')
    _archive(folder, "戊", "2024-3", {"observations": [READING]})
    run = lambda: sorted((r.area, r.code, r.humidity, r.wind_dir, r.temperature) for r in imports.run_import_archive(spark, folder, area_tree, target, quarantine).collect())
    assert run() == [("%5F+ 丙", "110200000000", 55, 180, 10)] + [("乙", "110100000000", 55, 180, 10)] * 2
    _archive(folder, "乙", "2024-6", {"observations": [READING]})
    assert run() == []
    assert files.read_hourly_csv(spark, target).count() == 3
    lost = {(r.key, r.month and r.month.month, r.reason) for r in spark.read.parquet(quarantine).collect()}
    assert lost == {("乙", 4, "no_observations"), ("乙", 5, "not_json"), ("戊", None, "area unmatched")}


def test_seeds_are_read_exactly(spark, scratch):
    seeds = [('东"山"', "乙市"), ("西,山", None), ("南\n山", "丁市"), (" 北山　", ""), ("a\\", "丁市")]
    with open(f"{scratch}/seeds.csv", "w", encoding="utf-8", newline="") as out:
        out.write("station_name,city_name\n")
        for name, city in seeds:
            out.write('"' + name.replace('"', '""') + '",' + ("" if city is None else f'"{city}"') + "\n")
    rows = files.read_station_seeds(spark, f"{scratch}/seeds.csv").orderBy("line_no").collect()
    assert [(r.station_name, r.city_name) for r in rows] == seeds


@pytest.mark.parametrize("layout", [{"indent": 1}, {}, None])
def test_stations_from_files(spark, scratch, layout):
    place = {"name": "东山站", "typecode": "150200", "location": "120.5,30.25", "pname": True, "cityname": "[1]", "adname": None, "address": 123, "adcode": "330101"}
    dump = {"东山站": [place], "西山站": [], "南山站": [{**place, "name": "南山站的很长的名字"}]}
    with open(f"{scratch}/dump.json", "w", encoding="utf-8") as out:
        if layout is None:
            out.write("{\n" + ",\n".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in dump.items()) + "\n}\n")
        else:
            json.dump(dump, out, ensure_ascii=False, **layout)
    with open(f"{scratch}/seeds.csv", "w", encoding="utf-8") as out:
        out.write("station_name,city_name\n东山,乙市\n西山,乙市\n南山,乙市\n北山,乙市\n东山,丁市\n")
    names = ("seeds.csv", "dump.json", "station", "rejected", "quarantine")
    run = lambda: imports.run_import_stations(spark, *(f"{scratch}/{name}" for name in names)).collect()
    assert sorted((r.station_name, r.pname, r.city_name, r.adname, r.address, r.adcode) for r in run())[0] == (
        "东山站", "", "[1]", "", "", "330101000000")
    run()
    assert [r.station_name for r in read_parquet(spark, f"{scratch}/station").collect()] == ["东山站"]
    assert [r.station_name for r in read_parquet(spark, f"{scratch}/rejected").collect()] == ["西山站"]
    assert [r.key for r in read_parquet(spark, f"{scratch}/quarantine").collect()] == ["南山站的很长的名字"]
