"""Conforming rows to a stored table: types, '' defaults, audit time and limit checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxforge import schemas
from wxforge.sources.tables import SCHEMAS
from wxforge.functions.weather import wall_clock

AUDIT_COLUMN = {"weather": "update_time", "station": "update_time",
                "weather_hour": "create_time", "area": "create_time"}
EMPTY_DEFAULTS = {"station": ["pname", "city_name", "adname", "address", "adcode", "remark"],
                  "area": ["pcode"]}


def conform(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Cast to the table's schema, fill '' defaults, stamp the audit time and list violations.

    ``violations`` holds one text per broken null or length limit; an empty
    array means the row may be stored.  ``warnings`` lists over-long values
    that are kept anyway.  ``id`` is left for the writer to assign.
    """
    schema = SCHEMAS[table]
    audit = AUDIT_COLUMN[table]
    cols = []
    for f in schema.fields:
        if f.name == "id":
            continue
        if f.name == audit:
            cols.append(wall_clock(now).alias(audit))
        elif f.name in df.columns:
            c = F.col(f.name).try_cast(f.dataType) if f.dataType.simpleString() != "string" else F.col(f.name)
            if f.name in EMPTY_DEFAULTS.get(table, []):
                c = F.coalesce(c, F.lit(""))
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    out = df.select(*cols)
    checks = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in schemas.NOT_NULL.get(table, [])]
    checks += [F.when(F.char_length(c) > n, F.lit(f"{c} longer than {n}"))
               for c, n in schemas.LENGTH_LIMITS.get(table, {}).items()]
    warns = [F.when(F.char_length(c) > n, F.lit(f"{c} longer than {n}"))
             for c, n in schemas.LENGTH_WARNINGS.get(table, {}).items()]
    return out.withColumn("violations", drop_nulls(checks)).withColumn("warnings", drop_nulls(warns))


def drop_nulls(cs: list) -> "F.Column":
    if not cs:
        return F.array().cast("array<string>")
    return F.filter(F.array(*cs), lambda x: x.isNotNull())


def split_violations(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that may be stored, rows breaking a limit)."""
    ok = conformed.where(F.size("violations") == 0).drop("violations", "warnings")
    bad = conformed.where(F.size("violations") > 0)
    return ok, bad
