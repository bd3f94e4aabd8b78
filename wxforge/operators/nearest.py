"""Nearest neighbours on a sphere, searched in growing rings of grid cells.

Points become positions in space on a unit sphere and fall into cubic cells.  Cubes know no poles and no date
line, so neighbouring cells are always found by adding one.  A point's nearest neighbour closer than one
cell's width lies in its own or an adjacent cell.  Points without one go on to cells four times as wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
FIRST_CELL = 1 / 256  # about 25 km
WIDEST = 2.0  # the sphere's diameter: adjacent cells of this width hold every point


def on_sphere(longitude: Column, latitude: Column) -> Column:
    """True for coordinates within ±180 and ±90 degrees; null and NaN are not."""
    return F.coalesce(longitude.between(-180, 180) & latitude.between(-90, 90), F.lit(False))


def haversine(longitude: Column, latitude: Column, longitude2: Column, latitude2: Column) -> Column:
    """The haversine of the angle between two points: 0 for equal ones, 1 for opposite ones."""
    half_lat = F.sin(F.radians(latitude2 - latitude) / 2)
    half_lon = F.sin(F.radians(longitude2 - longitude) / 2)
    return half_lat * half_lat + F.cos(F.radians(latitude)) * F.cos(F.radians(latitude2)) * half_lon * half_lon


def haversine_to_km(h: Column) -> Column:
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _cell(width: float) -> list[Column]:
    lon, lat = F.radians("lon"), F.radians("lat")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x / width).cast("int").alias(f"c{i}") for i, x in enumerate(place)]


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """(lon, lat, name, km): for every distinct point its nearest place, ties to the smallest name.

    ``points`` has ``lon`` and ``lat``, ``places`` also ``name``; all as doubles that ``on_sphere`` accepts.
    Places at equal coordinates are reduced to the smallest name first.  Each ring is one hash join on cells and is
    checkpointed; points that found their neighbour take no part in later rings.  Without places there are no rows.
    """
    ensure_checkpoint_dir(points.sparkSession)
    places = places.groupBy("lon", "lat").agg(F.min("name").alias("name")).checkpoint()
    left = points.select("lon", "lat").distinct().checkpoint()
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    found, width = None, FIRST_CELL
    while not left.isEmpty():
        cells = places.select(F.col("lon").alias("lon2"), F.col("lat").alias("lat2"), "name", *_cell(width))
        wanted = left.select("lon", "lat", *_cell(width))
        for axis in ("c0", "c1", "c2"):
            wanted = wanted.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        h = haversine(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2"))
        # Half the straight distance is the root of the haversine.  A little is held back for rounding.
        certain = F.lit(True) if width >= WIDEST else h <= (width / 2 * (1 - 1e-9)) ** 2
        ring = (wanted.join(cells, ["c0", "c1", "c2"]).select("lon", "lat", h.alias("h"), "name", certain.alias("certain"))
                .where("certain").groupBy("lon", "lat").agg(F.min(F.struct("h", "name")).alias("best"))
                .select("lon", "lat", "best.name", haversine_to_km(F.col("best.h")).alias("km")).checkpoint())
        found = ring if found is None else found.unionByName(ring)
        if width >= WIDEST:
            break
        left = left.join(ring, ["lon", "lat"], "left_anti").checkpoint()
        width *= 4
    return found if found is not None else left.select("lon", "lat", F.lit("").alias("name"), F.lit(0.0).alias("km"))
