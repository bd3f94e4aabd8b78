"""Writing jobs on copies of the small tables: replaces, landing, ledgers and the slug map."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from wxforge.plans import areas, daily, hourly, stations
from wxforge.sources.tables import Tables, read_parquet

NOW = dt.datetime(2024, 6, 15, 12, 0)


def copy_table(spark, root, name, scratch):
    path = f"{scratch}/{name}"
    spark.read.parquet(f"{root}/{name}.parquet").write.parquet(path)
    return path


def test_replacing_tables_keeps_the_previous_version(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    weather = copy_table(spark, root, "weather", scratch)
    previous = daily.run_compact_daily(spark, weather)
    assert read_parquet(spark, weather).count() == t.weather.select("area_name", "wdate").distinct().count()
    assert spark.read.parquet(previous).count() == t.weather.count()
    daily.run_compact_daily(spark, weather)
    assert read_parquet(spark, weather).count() == t.weather.select("area_name", "wdate").distinct().count()

    station = copy_table(spark, root, "station", scratch)
    stations.run_widen_station_adcodes(spark, station)
    assert read_parquet(spark, station).where(F.char_length("adcode") == 6).count() == 0
    assert read_parquet(spark, station).count() == t.station.count()

    hours = copy_table(spark, root, "weather_hour", scratch)
    hourly.run_fill_hourly_codes(spark, root, hours)
    filled = read_parquet(spark, hours)
    assert filled.count() == t.weather_hour.count()
    assert filled.columns == t.weather_hour.columns
    missing_before = t.weather_hour.where(F.col("code").isNull() | (F.col("code") == "")).count()
    assert filled.where(F.col("code").isNull() | (F.col("code") == "")).count() < missing_before


def test_landing_archive_months_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    store = f"{scratch}/landed"
    first = hourly.run_land_history(spark, root, store).count()
    assert first == hourly.land_history_responses(spark, root).count() > 0
    assert hourly.run_land_history(spark, root, store).count() == 0
    assert glob.glob(f"{store}/kind=history/month=*")
    assert spark.read.parquet(store).count() == first


def test_area_table_and_slug_map_files(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    bad = areas.run_load_areas(spark, root, scratch, f"{scratch}/quarantine", now=NOW)
    stored = spark.read.parquet(f"{scratch}/area.parquet")
    assert stored.count() + bad.count() == areas.load_area_table(spark, root).count()
    assert stored.select("id").distinct().count() == stored.count()
    assert stored.where(F.col("create_time") != NOW).count() == 0

    pairs = areas.run_build_slug_map(spark, root, f"{scratch}/slugs")
    files = glob.glob(f"{scratch}/slugs/part-*")
    text = "".join(open(f, encoding="utf-8").read() for f in files).strip()
    mapping = json.loads(text)
    assert len(mapping) == pairs.count()
    assert "\\u" not in text and any(ord(ch) > 127 for ch in text)


def test_finished_areas_ledger_is_written_once_per_area(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    plan = daily.full_daily_backfill_plan(spark, root)
    ledger = f"{scratch}/finished"
    first = daily.record_finished_areas(plan, ledger).count()
    assert first == plan.select("area_name").distinct().count()
    assert daily.record_finished_areas(plan, ledger).count() == 0
    done = [r[0] for r in spark.read.parquet(ledger).collect()]
    assert daily.full_daily_backfill_plan(spark, root, done=done).count() == 0


def test_location_pages_without_an_id_are_quarantined(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    quarantine = f"{scratch}/quarantine"
    ids = hourly.run_decode_location_ids(spark, root, quarantine)
    missing = ids.where(F.col("location_id").isNull()).count()
    assert missing > 0
    assert spark.read.parquet(quarantine).where(F.col("reason") == "no_station_id").count() == missing
    hourly.run_decode_location_ids(spark, root, quarantine)
    assert spark.read.parquet(quarantine).count() == missing
