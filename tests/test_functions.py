"""Column expressions on small hand-built inputs, including nulls and edge values."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from wxforge import functions as X


def one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_fahrenheit_rounds_half_to_even(spark):
    df = one_col(spark, [-40.0, 0.0, 32.0, 33.0, 98.0, 36.5, None], "double")
    assert col_values(df, X.fahrenheit_to_celsius(F.col("v"))) == [-40, -18, 0, 1, 37, 2, None]


def test_mph_to_kmh(spark):
    df = one_col(spark, [0.0, 1.0, 10.0, 80.0, None], "double")
    assert col_values(df, X.mph_to_kmh(F.col("v"))) == [0, 2, 16, 129, None]


def test_epoch_to_local_ignores_session_zone(spark):
    df = one_col(spark, [1672531200], "bigint")
    assert col_values(df, X.epoch_to_local(F.col("v"), "Asia/Shanghai")) == [dt.datetime(2023, 1, 1, 8, 0)]


def test_offset_time_keeps_wall_clock(spark):
    df = one_col(spark, ["2023-05-01T14:20+08:00", "", None, "garbage"], "string")
    assert col_values(df, X.offset_time_to_local(F.col("v"))) == [dt.datetime(2023, 5, 1, 14, 20), None, None, None]


def test_date_cell(spark):
    df = one_col(spark, ["2023-02-01 星期三", "2023-1-5", "2023-02-30", "　 2024-06-02 \n", None], "string")
    assert col_values(df, X.date_cell(F.col("v"))) == [
        dt.date(2023, 2, 1), dt.date(2023, 1, 5), None, dt.date(2024, 6, 2), None]


def test_temperature_cell_drops_last_character(spark):
    df = one_col(spark, ["12℃", "-3℃", "℃", "12°C", "12", " 21℃　", None, ""], "string")
    assert col_values(df, X.temperature_cell(F.col("v"))) == [12, -3, None, None, 1, 21, None, None]


def test_strip_text_unicode(spark):
    df = one_col(spark, ["　 多云\n", "a b", None, " x "], "string")
    assert col_values(df, X.strip_text(F.col("v"))) == ["多云", "a b", None, "x"]


def test_split_remark(spark):
    df = one_col(spark, ["甲站", "甲站(建设中)", "甲站(东)(西)", "甲站（东）", "甲站()", "甲(东)站(东)"], "string")
    name, remark = X.split_remark(F.col("v"))
    got = [tuple(r) for r in df.select(name, remark).collect()]
    assert got == [("甲站", None), ("甲站", "建设中"), ("甲站(西)", "东"), ("甲站（东）", None),
                   ("甲站()", None), ("甲站", "东")]


def test_split_location(spark):
    df = one_col(spark, ["113.500000,22.250000", "bad", None], "string")
    lon, lat = X.split_location(F.col("v"))
    assert [tuple(r) for r in df.select(lon, lat).collect()] == [
        (decimal.Decimal("113.500000"), decimal.Decimal("22.250000")), (None, None), (None, None)]


def test_short_names_and_codes(spark):
    df = one_col(spark, ["长沙市", "湘西土家族苗族自治州", ""], "string")
    assert col_values(df, X.short_area_name(F.col("v"))) == ["长沙", "湘西土家族苗族自治", ""]
    assert col_values(one_col(spark, ["440402"], "string"), X.widen_adcode(F.col("v"))) == ["440402000000"]
    codes = one_col(spark, ["440402", "440402000000", "", None], "string")
    assert col_values(codes, X.widen_short_adcode(F.col("v"))) == ["440402000000", "440402000000", "", None]


def test_substrings(spark):
    df = one_col(spark, ["甲乙", "a"], "string")
    got = [sorted(r[0]) for r in df.select(X.substrings(F.col("v"))).collect()]
    assert got == [sorted(["甲", "乙", "甲乙"]), ["a"]]


def test_station_label(spark):
    df = spark.createDataFrame([("省", "市", "", "甲站", ""), ("省", "市", "区", "乙站", "东")],
                               "p string, c string, a string, s string, r string")
    expr = X.station_label(F.col("p"), F.col("c"), F.col("a"), F.col("s"), F.col("r"))
    assert col_values(df, expr) == ["省-市--甲站", "省-市-区-乙站(东)"]
