"""Reprojection, datum shift, distances, walking times and the radius join."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from venuespark.functions import geo as G
from venuespark.operators import geo


def test_false_origin_maps_to_projection_origin(spark):
    df = spark.createDataFrame([(200000.0, 500000.0)], "x double, y double")
    out = G.grid_to_geodetic(df, "x", "y", G.TM, "lat", "lon").first()
    # The footpoint latitude is solved to 1e-10 rad.
    assert abs(out.lat - G.TM.lat0) < 1e-10 and abs(out.lon - G.TM.lon0) < 1e-10


def test_meridian_arc_matches_numerical_integration():
    ell = G.BESSEL
    lat = 0.7
    n = 20000
    h = lat / n
    total = 0.0
    for i in range(n):
        p = (i + 0.5) * h
        total += ell.a * (1 - ell.e2) / (1 - ell.e2 * math.sin(p) ** 2) ** 1.5 * h
    assert abs(G._meridian_arc_value(lat, ell) - total) < 1e-3


def test_grid_round_trips(spark):
    random.seed(7)
    pts = [(random.uniform(125.5, 129.5), random.uniform(33.5, 38.5)) for _ in range(300)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for grid in ("TM", "KATEC"):
        there = geo.reproject(df, geo.GEO, grid, "lon", "lat", "gx", "gy")
        other = "KATEC" if grid == "TM" else "TM"
        cross = geo.reproject(there, grid, other, "gx", "gy", "ox", "oy")
        back = geo.reproject(cross, other, grid, "ox", "oy", "bx", "by")
        err = back.select(F.max(F.greatest(F.abs(F.col("bx") - F.col("gx")),
                                           F.abs(F.col("by") - F.col("gy"))))).first()[0]
        assert err < 1e-3
        # Projection and datum shift drop the ellipsoidal height between them, which
        # bounds the geographic round trip at a few millimetres.
        home = geo.reproject(there, grid, geo.GEO, "gx", "gy", "lon2", "lat2")
        err = home.select(F.max(F.greatest(F.abs(F.col("lon2") - F.col("lon")),
                                           F.abs(F.col("lat2") - F.col("lat"))))).first()[0]
        assert err < 1e-7


def test_null_and_invalid_coordinates_give_nulls(spark):
    df = spark.createDataFrame([(None, 37.0), (127.0, 95.0), (127.0, float("nan")), (float("nan"), 37.0)],
                               "lon double, lat double")
    out = geo.reproject(df, geo.GEO, "TM", "lon", "lat", "x", "y").select("x", "y").collect()
    assert all(r.x is None and r.y is None for r in out)
    shifted = geo.shift_datum(df.select(F.col("lat"), F.col("lon"))).collect()
    assert all(r.lat_out is None for r in shifted)


def test_datum_shift_round_trip(spark):
    df = spark.createDataFrame([(37.5, 127.0), (-33.9, 151.2), (89.9, 10.0)], "lat double, lon double")
    b = geo.shift_datum(df, out=("lb", "ob", "hb"))
    w = geo.shift_datum(b, "lb", "ob", to_wgs84=True, height="hb", out=("lw", "ow", "hw"))
    for r in w.collect():
        assert abs(r.lw - r.lat) < 1e-9 and abs(r.ow - r.lon) < 1e-9 and abs(r.hw) < 1e-4


def test_pair_distances_and_walking_times(spark):
    pairs = spark.createDataFrame([
        (1, "GEO", 127.0, 37.0, 127.0, 37.0),
        (2, "geo", 127.0, 37.0, 127.1, 37.0),
        (3, None, 127.0, 37.0, 127.1, 37.0),
        (4, "GEO", 127.0, None, 127.1, 37.0),
        (5, "GEO", 127.0, 91.0, 127.1, 37.0),
        (6, "TM", 200000.0, 500000.0, 200000.0, 500000.0),
    ], "pair_id long, crs string, x1 double, y1 double, x2 double, y2 double")
    out = {r.pair_id: r.distance_km for r in geo.pair_distances(pairs).collect()}
    assert out[1] == 0.0 and out[6] == 0.0
    assert out[2] is None and out[3] is None and out[4] is None and out[5] is None
    km = spark.createDataFrame([(1.0,), (1.001,), (0.0,), (None,), (0.000138889,)], "distance_km double")
    got = [(r.seconds, r.minutes) for r in geo.walking_times(km).collect()]
    assert got == [(900, 15), (901, 16), (0, 0), (None, None), (0, 0)]


def _brute(venues, points, radius=2.0):
    out = set()
    for vid, vlat, vlon in venues:
        for pid, plat, plon in points:
            p1, p2 = math.radians(plat), math.radians(vlat)
            h = (math.sin((p2 - p1) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(vlon - plon) / 2) ** 2)
            d = 2 * G.MEAN_EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))
            if d < radius:
                out.add((pid, vid))
    return out


@pytest.mark.parametrize("cell", [None, 0.5])
def test_nearby_equals_brute_force_across_meridian_and_poles(spark, cell):
    random.seed(3)
    centres = [(37.55, 127.07), (0.0, 179.99), (0.0, -179.995), (89.99, 0.0), (-89.995, 45.0), (60.0, 30.0)]
    venues, points = [], []
    for c_lat, c_lon in centres:
        for _ in range(60):
            lat = max(-90.0, min(90.0, c_lat + random.uniform(-0.04, 0.04)))
            lon = c_lon + random.uniform(-0.06, 0.06)
            lon = (lon + 180.0) % 360.0 - 180.0
            venues.append((f"v{len(venues)}", lat, lon))
        for _ in range(4):
            points.append((len(points), c_lat + random.uniform(-0.01, 0.01),
                           ((c_lon + random.uniform(-0.01, 0.01)) + 180.0) % 360.0 - 180.0))
    points.append((999, None, 127.0))
    points.append((998, float("nan"), 127.0))
    vdf = spark.createDataFrame(venues, "venue_id string, lat double, lon double")
    pdf = spark.createDataFrame(points, "point_id long, lat double, lon double")
    got = geo.nearby(vdf, pdf, cell_deg=cell).select("point_id", "venue_id").collect()
    pairs = [(r.point_id, r.venue_id) for r in got]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == _brute(venues, [p for p in points if p[1] is not None and p[1] == p[1]])


def test_nearby_radius_boundary(spark):
    # One degree of latitude is R * pi / 180 km on the sphere.
    per_deg = G.MEAN_EARTH_RADIUS_KM * math.pi / 180
    venues = spark.createDataFrame([("in", 37.0 + 1.999 / per_deg, 127.0), ("out", 37.0 + 2.001 / per_deg, 127.0)],
                                   "venue_id string, lat double, lon double")
    points = spark.createDataFrame([(1, 37.0, 127.0)], "point_id long, lat double, lon double")
    got = [r.venue_id for r in geo.nearby(venues, points).collect()]
    assert got == ["in"]


def test_nearby_plan_has_no_cartesian_product(spark):
    venues = spark.createDataFrame([("a", 37.0, 127.0)], "venue_id string, lat double, lon double")
    points = spark.createDataFrame([(1, 37.0, 127.0)], "point_id long, lat double, lon double")
    plan = geo.nearby(venues, points)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_filters_on_coordinates_do_not_inline_the_projection(spark, small_tables):
    from venuespark.plans.catalog import catalog

    filtered = catalog(spark, small_tables).where((F.col("lat") > 37.0) & (F.col("lon") < 127.5))
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    # The staged projection holds a few dozen trigonometric calls; inlined into a filter it would hold thousands.
    assert plan.upper().count("SIN(") < 60
    assert filtered._jdf.queryExecution().executedPlan().toString().startswith("*(")
