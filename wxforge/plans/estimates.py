"""Estimates for daily temperatures that are not stored, from a yearly curve for each area.

A curve has a mean and two waves a year.  It is fitted by least squares, for which a few sums per area are enough,
so the days are read once and never gathered.  Areas with few days lean on the curve of all areas together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.operators import calendar
from wxforge.session import ensure_checkpoint_dir
from wxforge.sources.tables import Tables

COLUMNS = ["max_temp", "min_temp"]
SIZE = 5
# How firmly an area's curve is held to the common one, in days: its mean hardly, the shape of its year more.
COMMON_DAYS = np.array([0.1, 15, 15, 15, 15])


def _waves(day: Column) -> list[Column]:
    angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    return [F.lit(1.0), F.cos(angle), F.sin(angle), F.cos(angle * 2), F.sin(angle * 2)]


def _sums(days: DataFrame) -> DataFrame:
    """Per area and column: the products of the waves with each other and with the temperature, summed over its days."""
    waves = _waves(F.col("wdate"))
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    sums = []
    for c in COLUMNS:
        known = F.when(F.col(c).isNotNull(), 1.0).otherwise(0.0)
        sums += [F.sum(waves[i] * waves[j] * known).alias(f"{c}_{i}{j}") for i, j in pairs]
        sums += [F.coalesce(F.sum(wave * F.col(c)), F.lit(0.0)).alias(f"{c}_{i}") for i, wave in enumerate(waves)]
    return days.groupBy("area_name").agg(*sums)


def _curve(row, column: str, common: np.ndarray, firmness: np.ndarray) -> np.ndarray:
    products = np.array([[row[f"{column}_{min(i, j)}{max(i, j)}"] for j in range(SIZE)] for i in range(SIZE)], float)
    return np.linalg.solve(products + np.diag(firmness), np.array([row[f"{column}_{i}"] for i in range(SIZE)], float) + firmness * common)


def yearly_curves(days: DataFrame) -> DataFrame:
    """(area_name, max_temp_curve, min_temp_curve): the weights of the waves; null for a column without any value."""
    sums = _sums(days).checkpoint()
    total = sums.agg(*[F.sum(c).alias(c) for c in sums.columns if c != "area_name"]).first()  # one row
    common = {c: _curve(total, c, np.zeros(SIZE), np.array([0, 1, 1, 1, 1])) for c in COLUMNS if total[f"{c}_00"]}

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.to_dict("records")
            yield pd.DataFrame({"area_name": batch.area_name} | {
                f"{c}_curve": [_curve(row, c, common[c], COMMON_DAYS) if c in common else None for row in rows] for c in COLUMNS})

    return sums.mapInPandas(fit, "area_name string, " + ", ".join(f"{c}_curve array<double>" for c in COLUMNS))


def complete_daily_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Every day of each area from its first to its last stored one, with estimates where no temperature is stored.

    An estimate never puts the minimum above the maximum.  It is null only if no day of any area has the value.
    """
    return completed(Tables(spark, root).weather)


def completed(weather: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(weather.sparkSession)
    days = calendar.first_row_per_day(weather.select("id", "area_name", "wdate", *COLUMNS))
    span = days.groupBy("area_name").agg(F.min("wdate").alias("first"), F.max("wdate").alias("last"))
    span = span.select("area_name", F.explode(F.sequence("first", "last")).alias("wdate"))
    high, low = (sum((F.get(f"{c}_curve", F.lit(i)) * wave for i, wave in enumerate(_waves(F.col("wdate")))), F.lit(0.0)) for c in COLUMNS)
    known_high, known_low = (F.col(c).cast("double") for c in COLUMNS)
    both = known_high.isNull() & known_low.isNull()
    # least and greatest pass over nulls, so a missing partner does not matter.
    new_high = F.when(high.isNotNull(), F.greatest(high, F.when(both, low).otherwise(known_low)))
    new_low = F.when(low.isNotNull(), F.least(low, F.when(both, high).otherwise(known_high)))
    return (span.join(days.drop("id"), ["area_name", "wdate"], "left").join(yearly_curves(days), "area_name")
            .select("area_name", "wdate", F.coalesce(known_high, new_high).alias("max_temp"), F.coalesce(known_low, new_low).alias("min_temp"),
                    known_high.isNull().alias("max_estimated"), known_low.isNull().alias("min_estimated")))
