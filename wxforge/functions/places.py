"""Station and geocoder-candidate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The remark is the first ASCII bracket group holding at least one character,
# matched lazily up to the nearest closing bracket.  Full-width brackets do not count.
REMARK_PATTERN = r"\((.+?)\)"

RAILWAY_STATION_TYPE = "150200"
RAILWAY_TYPE_PREFIX = "1502"
# The geocoder request's fixed type filter: railway stations and their facilities.
REQUEST_TYPES = "150200|150600"


def remark_group(name: Column) -> Column:
    """The whole first bracket group, brackets included, or null."""
    return F.nullif(F.regexp_extract(name, REMARK_PATTERN, 0), F.lit(""))


def split_remark(name: Column) -> tuple[Column, Column]:
    """(station name with every copy of the first bracket group removed, remark or null)."""
    group = remark_group(name)
    cleaned = F.when(group.isNull(), name).otherwise(F.replace(name, group, F.lit("")))
    remark = F.when(group.isNotNull(), F.regexp_extract(name, REMARK_PATTERN, 1))
    return cleaned, remark


def split_location(location: Column) -> tuple[Column, Column]:
    """``"lon,lat"`` to two decimal(9,6) values, longitude first."""
    parts = F.split(location, ",")
    lon = F.try_element_at(parts, F.lit(1)).try_cast("decimal(9,6)")
    lat = F.try_element_at(parts, F.lit(2)).try_cast("decimal(9,6)")
    return lon, lat


def widen_adcode(code: Column) -> Column:
    """A six-digit district code padded to the twelve-digit area code."""
    return F.concat(code, F.lit("000000"))


def widen_short_adcode(code: Column) -> Column:
    """Pad only codes of exactly six characters; every other value is kept."""
    return F.when(F.char_length(code) == 6, widen_adcode(code)).otherwise(code)


def is_railway_candidate(typecode: Column, match: str = "prefix") -> Column:
    """``prefix``: a type code starting 1502; ``exact``: the railway-station code itself."""
    if match == "prefix":
        return typecode.isNotNull() & typecode.startswith(RAILWAY_TYPE_PREFIX)
    if match == "exact":
        return typecode.isNotNull() & (typecode == RAILWAY_STATION_TYPE)
    raise ValueError(f"match must be 'prefix' or 'exact', not {match!r}")


def text_or_empty(value: Column) -> Column:
    """A JSON value as text if it is text, else ''.

    The geocoder sends ``[]`` for an unknown address; numbers and booleans are no text either.
    """
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).otherwise(F.lit(""))


def station_label(pname: Column, city: Column, adname: Column, station: Column, remark: Column) -> Column:
    """``province-city-district-station``, then ``(remark)`` when the remark is not empty."""
    base = F.concat_ws("-", *[F.coalesce(c, F.lit("")) for c in (pname, city, adname, station)])
    return F.when(F.coalesce(remark, F.lit("")) != "", F.concat(base, F.lit("("), remark, F.lit(")"))).otherwise(base)
