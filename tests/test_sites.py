"""Station sites on made-up coordinates: nearest places, boxes of the other stations."""

import math
import random

from pyspark.sql import functions as F

from wxforge.operators.nearest import nearest_places, on_sphere
from wxforge.plans.sites import two_outermost


def _km(a, b):
    """Great-circle distance by the angle between two positions in space."""
    x, y = ((math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) * math.sin(math.radians(lon)),
             math.sin(math.radians(lat))) for lon, lat in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


def test_nearest_places_equal_an_all_pairs_search(spark):
    rng = random.Random(4)
    corners = [(0.0, 90.0), (55.0, -90.0), (180.0, 0.0), (-180.0, 0.0), (179.999, 10.0), (-179.999, 10.0), (0.0, 0.0)]
    points = corners + [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(60)] + [(100 + rng.random(), 30 + rng.random()) for _ in range(60)]
    for n_places, spread in ((80, 1), (3, 180), (1, 180)):
        places = [(rng.uniform(100 - spread, 100), rng.uniform(30, 31), f"p{i}") for i in range(n_places)] + [(-179.9995, 10.0, "z"), (-179.9995, 10.0, "q")]
        found = nearest_places(spark.createDataFrame(points + points[:3], "lon double, lat double"),
                               spark.createDataFrame(places, "lon double, lat double, name string")).collect()
        assert len(found) == len(set(points))
        for row in found:
            expected = min(_km((row.lon, row.lat), p[:2]) for p in places)
            assert math.isclose(row.km, expected, rel_tol=1e-6, abs_tol=1e-4)
            assert any(p[2] == row.name and math.isclose(_km((row.lon, row.lat), p[:2]), expected, rel_tol=1e-6, abs_tol=1e-4) for p in places)
            assert row.name != "z"


def test_no_places_and_bad_coordinates(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (181.0, 0.0), (0.0, -90.1), (float("nan"), 0.0), (None, 1.0)], "lon double, lat double")
    usable = rows.where(on_sphere(F.col("lon"), F.col("lat")))
    assert [tuple(r) for r in usable.collect()] == [(1.0, 2.0)]
    places = usable.limit(0).withColumn("name", F.lit("x"))
    assert nearest_places(usable, places).count() == 0
    assert nearest_places(usable.limit(0), places).count() == 0


def test_nearest_places_never_pair_everything(spark):
    places = spark.createDataFrame([(1.0, 2.0, "a")], "lon double, lat double, name string")
    plan = nearest_places(places, places)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_the_two_outermost_values_have_different_names(spark):
    rows = [("d", "a", 1, 5), ("d", "a", 2, 9), ("d", "b", 3, 6), ("d", "c", 3, 4), ("alone", "a", 7, 7)]
    table = spark.createDataFrame(rows, "district string, station_name string, longitude int, latitude int")
    box = {r.district: r for r in two_outermost(table, "district", "station_name").collect()}
    d = box["d"]
    assert [tuple(d[f"{side}_{i}"]) for side in ("min_longitude", "max_latitude") for i in (1, 2)] == [(1, "a"), (3, "b"), (9, "a"), (6, "b")]
    assert d.n_names == 3 and box["alone"].min_longitude_2 is None
