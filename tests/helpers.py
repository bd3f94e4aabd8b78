"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import os

from wxforge import schemas

UTC = dt.timezone.utc


def responses(spark, rows):
    """rows: (kind, key, month 'YYYY-MM-DD', status, fetched_at datetime, body)."""
    data = [(k, key, dt.date.fromisoformat(m), s, f.replace(tzinfo=UTC) if f.tzinfo is None else f, b)
            for k, key, m, s, f, b in rows]
    return spark.createDataFrame(data, schemas.RESPONSES)


def write_table(df, root, name):
    df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def weather(spark, rows):
    """rows: (id, 'YYYY-MM-DD', area_name)."""
    data = [(i, dt.date.fromisoformat(d), a, 1, 0, "晴", "北风 1级", dt.datetime(2024, 1, 1)) for i, d, a in rows]
    return spark.createDataFrame(data, schemas.WEATHER)
