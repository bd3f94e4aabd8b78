"""Writing loaders over the small data folder: a second run over the same input appends nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from wxforge.plans import hourly, stations
from wxforge.sources.tables import Tables

NOW = dt.datetime(2024, 6, 15, 12, 0)


def ids_unique(df):
    return df.select("id").distinct().count() == df.count()


def test_history_and_realtime_loads_are_idempotent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    target, quarantine = f"{scratch}/weather_hour", f"{scratch}/quarantine"
    first = hourly.run_load_history(spark, root, target, quarantine, now=NOW).count()
    assert first > 0
    assert hourly.run_load_history(spark, root, target, quarantine, now=NOW).count() == 0
    result = hourly.run_load_realtime(spark, root, target, quarantine, now=NOW)
    again = hourly.run_load_realtime(spark, root, target, quarantine, now=NOW)
    assert result["inserted"] > 0 and again["inserted"] == 0
    stored = spark.read.parquet(target)
    assert stored.count() == first + result["inserted"]
    assert stored.groupBy("area", "obs_time").count().where(F.col("count") > 1).count() == 0
    assert ids_unique(stored)
    assert spark.read.parquet(quarantine).count() > 0


def test_station_load_writes_ledger_after_stations_and_is_idempotent(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    station_path, rejected_path = f"{scratch}/station", f"{scratch}/rejected"
    t.station.write.parquet(station_path)
    t.rejected_stations.write.parquet(rejected_path)
    quarantine = f"{scratch}/quarantine"
    rows = stations.run_load_stations(spark, root, station_path, rejected_path, quarantine, now=NOW).count()
    assert 0 < rows <= stations.load_stations_incremental(spark, root).count()
    assert spark.read.parquet(station_path).count() == t.station.count() + rows
    quarantined = spark.read.parquet(quarantine).count()
    ledger = spark.read.parquet(rejected_path).count()
    assert ledger == stations.merge_rejected_names(spark, root).count()
    assert stations.run_load_stations(spark, root, station_path, rejected_path, quarantine, now=NOW).count() == 0
    assert spark.read.parquet(rejected_path).count() == ledger
    assert spark.read.parquet(quarantine).count() == quarantined
    assert ids_unique(spark.read.parquet(station_path))
