"""Writing jobs around place names on copies of the small tables: second runs change and append nothing."""

from pyspark.sql import functions as F

from wxforge.plans import audit, places
from wxforge.sources.tables import read_parquet, table_versions


def test_spellings_are_unified_without_losing_a_day(spark, data_dir, scratch):
    root, path = f"{data_dir}/odd", f"{scratch}/weather.parquet"
    before = spark.read.parquet(f"{root}/weather.parquet")
    before.write.parquet(path)
    previous = places.run_unify_area_spellings(spark, root, path)
    after = read_parquet(spark, path)
    assert previous == path and len(table_versions(spark, path)) == 1
    codes = places.settle_area_codes(spark, root).select(F.col("name").alias("area_name"), F.coalesce("code", "name").alias("place"))
    days = lambda rows: {tuple(r) for r in rows.join(codes, "area_name").select("place", "wdate").distinct().collect()}
    assert days(before) == days(after)
    first = sorted(map(tuple, after.collect()))
    places.run_unify_area_spellings(spark, root, path)
    assert sorted(map(tuple, read_parquet(spark, path).collect())) == first


def test_held_back_cities_are_loaded_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    run = lambda: places.run_load_held_back_history(spark, root, f"{scratch}/hours", f"{scratch}/quarantine").count()
    first = run()
    assert first == read_parquet(spark, f"{scratch}/hours").count() > 0
    assert run() == 0


def test_cities_without_a_station_id_are_quarantined_once(spark, data_dir, scratch):
    for _ in range(2):
        lost = audit.run_history_city_status(spark, f"{data_dir}/sf0.001", f"{scratch}/quarantine").where(F.col("problem").isNotNull()).count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == lost > 0
