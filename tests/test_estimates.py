"""Completed temperatures: exact where stored, ordered, and better than monthly means on days that were hidden."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.plans.estimates import COLUMNS, completed


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_hidden_days_are_estimated_better_than_by_monthly_means(spark, data_dir, folder):
    weather = spark.read.parquet(f"{data_dir}/{folder}/weather.parquet").select("id", "area_name", "wdate", *COLUMNS).cache()
    days = {}
    for row in weather.orderBy(F.desc("id")).collect():
        days[row.area_name, row.wdate] = row
    error, plain, n = dict.fromkeys(COLUMNS, 0.0), dict.fromkeys(COLUMNS, 0.0), 0
    for seed in range(10):
        hidden = set(random.Random(seed).sample(sorted(days), len(days) // 10))
        keys = spark.createDataFrame(sorted(hidden), "area_name string, wdate date")
        estimated = {(r.area_name, r.wdate): r for r in completed(weather.join(keys, ["area_name", "wdate"], "left_anti")).join(keys, ["area_name", "wdate"]).collect()}
        for c in COLUMNS:
            means = {}
            for key, row in days.items():
                if key not in hidden and row[c] is not None:
                    means.setdefault((key[0], key[1].month), []).append(row[c])
            for key, row in estimated.items():
                month = means.get((key[0], key[1].month))
                if month and days[key][c] is not None:
                    assert row[c] is not None and row[f"{c.split('_')[0]}_estimated"]
                    error[c] += abs(row[c] - days[key][c])
                    plain[c] += abs(sum(month) / len(month) - days[key][c])
                    n += 1
    assert n > 1000 and all(error[c] < plain[c] for c in COLUMNS), (error, plain)


def test_few_days_and_missing_columns(spark):
    row = lambda i, day, area, high, low: (i, dt.date(2024, 1, day), area, high, low, None, None, dt.datetime(2024, 2, 1))
    rows = [row(1, 1, "甲", 5, 1), row(2, 1, "甲", 9, 9), row(3, 4, "甲", None, 2), row(4, 2, "乙", None, 30), row(5, 3, "丙", -20, None)]
    table = spark.createDataFrame(rows, schemas.WEATHER)
    got = {(r.area_name, r.wdate.day): r for r in completed(table).collect()}
    assert sorted(got) == [("丙", 3), ("乙", 2)] + [("甲", d) for d in range(1, 5)]
    assert (got["甲", 1].max_temp, got["甲", 1].min_temp, got["甲", 1].max_estimated) == (5, 1, False)
    assert all(r.max_temp >= r.min_temp for r in got.values()) and got["乙", 2].max_estimated and not got["乙", 2].min_estimated
    without = completed(table.withColumn("max_temp", F.lit(None).cast("int"))).collect()
    assert all(r.max_temp is None and r.min_temp is not None for r in without)
    assert completed(table.limit(0)).count() == 0
