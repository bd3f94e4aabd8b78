"""Hourly series on made-up readings: gaps filled column by column, jumps found across stretches, any session zone."""

import datetime as dt
import random

import pytest

from tests.helpers import write_table
from wxforge import schemas
from wxforge.plans import series


def _hour(i, at, area="甲", temperature=None, source="0", created=dt.datetime(2024, 6, 1), **values):
    row = dict.fromkeys(schemas.WEATHER_HOUR.fieldNames()) | {"id": i, "area": area, "obs_time": at, "temperature": temperature, "source": source,
                                                               "create_time": created} | values
    return tuple(row[c] for c in schemas.WEATHER_HOUR.fieldNames())


@pytest.fixture(params=["UTC", "America/New_York"])
def any_zone(spark, request):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_each_column_takes_its_own_first_value(spark, scratch, any_zone):
    at = lambda minute, hour=2: dt.datetime(2024, 3, 10, hour, minute)  # an hour that New York's clocks skip
    rows = [_hour(3, at(0), wind="N", pressure=float("nan"), precip=1.0), _hour(2, at(20), temperature=5, pressure=30.0),
            _hour(1, at(20), temperature=6, source="1", precip=9.0, humidity=40), _hour(4, at(0, 3), temperature=1)]
    write_table(spark.createDataFrame(rows, schemas.WEATHER_HOUR), scratch, "weather_hour")
    first, second = sorted(series.clean_hourly_series(spark, scratch).collect(), key=lambda r: r.hour)
    assert (first.hour, second.hour) == (at(0), at(0, 3))
    assert (first.wind, first.temperature, first.humidity, first.n_rows) == ("N", 6, 40, 3)
    assert first.pressure_hpa == pytest.approx(30 * 33.8639) and first.precip_mm == pytest.approx(25.4)


def test_jumps_are_found_wherever_time_is_cut(spark, scratch, any_zone):
    rng, at, rows, plain = random.Random(9), dt.datetime(2024, 1, 1), [], []
    for i in range(1500):
        at += dt.timedelta(minutes=rng.choice([20, 60, 60, 60, 180, 181, 400]))
        temperature = rng.choice([0, 0, 0, 1, 9, -9, 12])
        plain.append((i, at, temperature))
        rows += [_hour(i, at, temperature=temperature), _hour(10_000 + i, at, temperature=50, created=dt.datetime(2024, 6, 2))]
    write_table(spark.createDataFrame(rows, schemas.WEATHER_HOUR), scratch, "weather_hour")
    gap, expected = dt.timedelta(hours=3), set()
    for (_, t0, a), (i, t1, x), (_, t2, b) in zip(plain, plain[1:], plain[2:]):
        if t1 - t0 <= gap and t2 - t1 <= gap and (x > max(a, b) + 8 or x < min(a, b) - 8):
            expected.add((i, x, a, b))
    got = series.suspect_hourly_temperatures(spark, scratch).collect()
    assert {(r.id, r.temperature, r.before, r.after) for r in got} == expected and len(got) == len(expected) > 50


def test_reconciled_hours_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    counts = series.hourly_feed_reconciliation(spark, root).selectExpr("sum(archive_only + realtime_only + in_both)").first()[0]
    rows = spark.read.parquet(f"{root}/weather_hour.parquet").where("source in ('0', '1')")
    assert counts == rows.selectExpr("area", "to_date(obs_time)", "hour(obs_time)").distinct().count()
