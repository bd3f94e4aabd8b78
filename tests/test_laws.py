"""Laws that hold over the whole tables, checked on the small and the odd data folders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wxforge.operators import responses as resp
from wxforge.plans import daily
from wxforge.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_and_missing_days_partition_the_calendar(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    t = Tables(spark, root)
    start, as_of = dt.date(2023, 1, 1), dt.date(2024, 6, 15)
    gaps = daily.missing_daily_days(spark, root, start, as_of, as_of)
    areas = gaps.select("area_name").union(t.weather.select("area_name")).distinct()
    days = (as_of - start).days + 1
    stored = (t.weather.where(F.col("wdate").between(start, as_of))
              .join(areas, "area_name", "left_semi").select("area_name", "wdate").distinct())
    assert gaps.join(stored, ["area_name", "wdate"]).count() == 0
    assert gaps.count() + stored.count() == areas.count() * days


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failed_and_passing_cover_all_distinct_responses(spark, data_dir, folder):
    r = resp.classify_responses(resp.with_digest(Tables(spark, os.path.join(data_dir, folder)).responses))
    distinct = r.dropDuplicates(resp.IDENTITY)
    failed = resp.failed_responses(Tables(spark, os.path.join(data_dir, folder)).responses)
    passing = distinct.where(F.col("reason").isNull())
    assert failed.count() + passing.count() == distinct.count()
