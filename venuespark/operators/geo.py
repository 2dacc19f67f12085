"""Geospatial jobs over tables of coordinates.

All arithmetic is native Spark SQL (see :mod:`venuespark.functions.geo`). The
radius search is an equi-join on grid cells followed by an exact haversine
filter, so its work grows with the number of true neighbours, not with the
product of the two tables.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuespark.functions import geo as G
from venuespark.functions.plan import fence

GEO = "GEO"


def _grid(name: str) -> G.Grid:
    try:
        return G.GRIDS[name]
    except KeyError:
        raise ValueError(f"unknown grid {name!r}; expected one of {sorted(G.GRIDS)} or GEO") from None


def reproject(df: DataFrame, src: str, dst: str, x: str, y: str,
              out_x: str, out_y: str, fenced: bool = True) -> DataFrame:
    """Convert the point (x, y) from one coordinate system to another.

    ``src`` and ``dst`` are ``"GEO"`` (WGS84 degrees, x longitude and y
    latitude), ``"TM"`` or ``"KATEC"`` (Bessel grids, easting and northing in
    metres). Grid to GEO is the inverse projection followed by the datum shift;
    GEO to grid the reverse; grid to grid passes through WGS84 and carries the
    intermediate ellipsoidal height between the two datum shifts. A null input
    gives null outputs; a GEO latitude outside [-90, 90], or a NaN or infinite
    GEO coordinate, gives nulls.
    """
    if src == dst:
        return df.withColumns({out_x: F.col(x), out_y: F.col(y)})
    t = G._tmp()
    lat_b, lon_b = t + "latb", t + "lonb"
    lat_w, lon_w, h_w = t + "latw", t + "lonw", t + "hw"
    lat_b2, lon_b2, h_b2 = t + "latb2", t + "lonb2", t + "hb2"
    temps = [lat_b, lon_b, lat_w, lon_w, h_w, lat_b2, lon_b2, h_b2]
    if src != GEO:
        df = G.grid_to_geodetic(df, x, y, _grid(src), lat_b, lon_b)
        df = G.change_datum(df, lat_b, lon_b, None, True, (lat_w, lon_w, h_w))
        height = F.col(h_w)
    else:
        ok = G.valid_latitude(F.col(y)) & G.valid_number(F.col(x)) & (F.abs(F.col(x)) < float("inf"))
        df = df.withColumns({lat_w: F.when(ok, F.radians(y)), lon_w: F.when(ok, F.radians(x))})
        height = None
    if dst == GEO:
        df = df.withColumns({out_x: F.degrees(lon_w), out_y: F.degrees(lat_w)})
    else:
        df = G.change_datum(df, lat_w, lon_w, height, False, (lat_b2, lon_b2, h_b2))
        df = G.geodetic_to_grid(df, lat_b2, lon_b2, _grid(dst), out_x, out_y)
    df = df.drop(*[c for c in temps if c in df.columns])
    return fence(df) if fenced else df


def reproject_pairs(pairs: DataFrame, src: str, dst: str,
                    names: tuple[str, str, str, str]) -> DataFrame:
    """Reproject both ends (x1, y1) and (x2, y2) of a table of point pairs."""
    df = reproject(pairs, src, dst, "x1", "y1", names[0], names[1], fenced=False)
    df = reproject(df, src, dst, "x2", "y2", names[2], names[3], fenced=False)
    return fence(df)


def shift_datum(points: DataFrame, lat: str = "lat", lon: str = "lon",
                to_wgs84: bool = False, height: str | None = None,
                out: tuple[str, str, str] = ("lat_out", "lon_out", "height_m")) -> DataFrame:
    """Move geodetic points (degrees) between WGS84 and Bessel by the geocentric shift.

    By default WGS84 to Bessel; ``to_wgs84=True`` goes the other way. Input
    height is 0 unless a column is named. Invalid latitudes give null outputs.
    """
    t = G._tmp()
    la, lo = t + "la", t + "lo"
    ok = G.valid_latitude(F.col(lat)) & G.valid_number(F.col(lon))
    df = points.withColumns({la: F.when(ok, F.radians(lat)), lo: F.when(ok, F.radians(lon))})
    h = F.col(height) if height else None
    o = (t + "ola", t + "olo", t + "oh")
    df = G.change_datum(df, la, lo, h, to_wgs84, o)
    df = df.withColumns({out[0]: F.degrees(o[0]), out[1]: F.degrees(o[1]), out[2]: F.col(o[2])})
    return fence(df.drop(la, lo, *o))


def pair_ends(pairs: DataFrame, names: tuple[str, str, str, str], crs: str = "crs") -> DataFrame:
    """``pairs`` with their ends in WGS84 degrees, as columns ``names`` (lon, lat, lon, lat); null for an unknown ``crs``."""
    parts = [reproject_pairs(pairs.where(F.col(crs) == system), system, GEO, names) for system in (GEO, "TM", "KATEC")]
    unknown = pairs.where(F.col(crs).isNull() | ~F.col(crs).isin(GEO, "TM", "KATEC"))
    unknown = unknown.withColumns({n: F.lit(None).cast("double") for n in names})
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(unknown)


def _between(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float) -> Column:
    """Great-circle km between two places in degrees; null if a coordinate is missing or a latitude impossible."""
    la1, lo1, la2, lo2 = (F.col(c) for c in (lat1, lon1, lat2, lon2))
    ok = G.valid_latitude(la1) & G.valid_latitude(la2) & G.valid_number(lo1) & G.valid_number(lo2)
    return F.when(ok, G.haversine_km(la1, lo1, la2, lo2, radius_km))


def pair_distances(pairs: DataFrame, radius_km: float = G.PAIR_EARTH_RADIUS_KM,
                   crs: str = "crs", out: str = "distance_km") -> DataFrame:
    """Great-circle km for point pairs given in GEO degrees or in TM/KATEC metres.

    Grid ends are first converted to WGS84. The distance is null for an
    unknown ``crs`` (compared exactly), a null coordinate or a latitude outside
    [-90, 90].
    """
    t = G._tmp()
    lon1, lat1, lon2, lat2 = ends = (t + "lon1", t + "lat1", t + "lon2", t + "lat2")
    return pair_ends(pairs, ends, crs).withColumn(out, _between(lat1, lon1, lat2, lon2, radius_km)).drop(*ends)


def walking_times(df: DataFrame, distance: str = "distance_km", speed_kmh: float = 4.0,
                  seconds: str = "seconds", minutes: str = "minutes") -> DataFrame:
    """Walking seconds (rounded half up) and whole minutes (rounded up) for a distance in km."""
    secs = F.round(F.col(distance) * F.lit(3600.0 / speed_kmh), 0).cast("bigint")
    return df.withColumn(seconds, secs).withColumn(minutes, F.ceil(F.col(seconds) / F.lit(60)).cast("bigint"))


def nearby(venues: DataFrame, points: DataFrame, radius_km: float = 2.0,
           earth_radius_km: float = G.MEAN_EARTH_RADIUS_KM,
           venue_lat: str = "lat", venue_lon: str = "lon",
           point_lat: str = "lat", point_lon: str = "lon",
           distance: str = "distance_km", cell_deg: float | None = None) -> DataFrame:
    """Every (point, venue) pair strictly closer than ``radius_km`` by haversine.

    Each venue is put in one grid cell; each point is expanded to the cells its
    bounding box on the sphere covers, so a pair meets exactly once, also across
    the ±180° meridian and around the poles. The join is an equi-join on the
    cell id, which Spark can broadcast or shuffle (with skew splitting) as the
    sizes demand. Points or venues with null, NaN or out-of-range coordinates
    find nothing. Output: all point columns except the coordinates, prefixed
    ``point_`` where they clash, all venue columns, and ``distance``.
    """
    r = radius_km / earth_radius_km
    r_deg = math.degrees(r)
    target = cell_deg or max(r_deg, 1e-4)
    ncols = max(1, math.ceil(360.0 / target))
    cell = 360.0 / ncols
    nrows = math.ceil(180.0 / cell) + 1

    vlat, vlon = F.col(venue_lat), F.col(venue_lon)
    v_ok = G.valid_latitude(vlat) & G.valid_number(vlon) & (F.abs(vlon) < float("inf"))
    v = venues.where(v_ok).withColumn(
        "_cell",
        F.floor((vlat + 90.0) / cell) * ncols + F.pmod(F.floor((vlon + 180.0) / cell), F.lit(ncols)))

    plat, plon = F.col(point_lat), F.col(point_lon)
    p_ok = G.valid_latitude(plat) & G.valid_number(plon) & (F.abs(plon) < float("inf"))
    ratio = F.lit(math.sin(r)) / F.cos(F.radians(plat))
    half_w = F.degrees(F.asin(F.least(F.lit(1.0), ratio)))
    col_lo = F.floor((plon - half_w + 180.0) / cell)
    col_hi = F.floor((plon + half_w + 180.0) / cell)
    whole_ring = ((plat + r_deg) >= 90.0) | ((plat - r_deg) <= -90.0) | (ratio >= 1.0) \
        | ((col_hi - col_lo + 1) >= ncols)
    lon_cells = F.when(whole_ring, F.sequence(F.lit(0).cast("bigint"), F.lit(ncols - 1).cast("bigint"))) \
        .otherwise(F.array_distinct(F.transform(F.sequence(col_lo, col_hi),
                                                lambda c: F.pmod(c, F.lit(ncols).cast("bigint")))))
    row_lo = F.greatest(F.lit(0).cast("bigint"), F.floor((plat - r_deg + 90.0) / cell))
    row_hi = F.least(F.lit(nrows - 1).cast("bigint"), F.floor((plat + r_deg + 90.0) / cell))
    cells = F.flatten(F.transform(F.sequence(row_lo, row_hi),
                                  lambda rr: F.transform(lon_cells, lambda cc: rr * ncols + cc)))
    p = (points.where(p_ok).withColumn("_cell", F.explode(cells))
         .withColumnsRenamed({point_lat: "_plat", point_lon: "_plon"}))

    clash = set(p.columns) & set(v.columns) - {"_cell"}
    p = p.withColumnsRenamed({c: f"point_{c}" for c in clash})
    joined = p.join(v, "_cell")
    d = G.haversine_km(F.col("_plat"), F.col("_plon"), vlat, vlon, earth_radius_km)
    return (joined.withColumn(distance, d)
            .where(F.col(distance) < radius_km)
            .drop("_cell", "_plat", "_plon"))


def _on_sphere(lat: str, lon: str) -> list[Column]:
    """The unit vector of a place in degrees."""
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def on_the_way(venues: DataFrame, trips: DataFrame, detour_km: float = 2.0, radius_km: float = G.PAIR_EARTH_RADIUS_KM) -> DataFrame:
    """``(pair_id, venue_id, direct_km, via_km)``: the venues at which a trip can stop with a detour below ``detour_km``.

    ``trips`` has ``pair_id`` and both ends as ``lon1, lat1, lon2, lat2``, ``venues`` has ``venue_id, lat, lon``, all in WGS84 degrees.
    Rows without usable coordinates find nothing; a venue with several positions counts with the nearest.

    Such venues lie in an ellipse around the trip. Balls along the trip cover it, and each trip is joined with the cubes that
    the balls touch. The ellipse of a long trip is wide, so its cubes are larger: their sides double from level to level, and every
    venue is in one cube of each level. A trip so has a few cubes for each ellipse width of its length.
    """
    finite = lambda *names: reduce(Column.__and__, [G.valid_number(F.col(n)) & (F.abs(F.col(n)) < float("inf")) for n in names])
    extra = detour_km / radius_km
    levels = range(math.floor(math.log2(1.5 * detour_km)), math.ceil(math.log2(4 * radius_km)) + 1)
    cube = lambda level, place: F.xxhash64(level, *[F.floor(x / F.pow(F.lit(2.0), level)) for x in place])

    t = trips.where(finite("lon1", "lon2")).withColumn("direct_km", _between("lat1", "lon1", "lat2", "lon2", radius_km))
    t = fence(t.where(F.col("direct_km").isNotNull()))
    length = F.col("direct_km") / radius_km + extra
    start, end = _on_sphere("lat1", "lon1"), _on_sphere("lat2", "lon2")
    along = sum((a * b for a, b in zip(start, end)), F.lit(0.0))
    # Half the ellipse's width as an angle. Nearly opposite ends have all venues on their way.
    width = F.when(length < 3.14, F.acos(F.least(F.lit(1.0), F.cos(length / 2) / F.cos(length / 2 - extra / 2)))).otherwise(math.pi)
    t = fence(t.select("pair_id", "lat1", "lon1", "lat2", "lon2", "direct_km", length.alias("length"), width.alias("width"), F.array(*start).alias("a"),
                       F.array(*[b - along * a for a, b in zip(start, end)]).alias("b")))
    size = F.sqrt(sum((F.col("b")[i] * F.col("b")[i] for i in range(3)), F.lit(0.0)))
    t = fence(t.withColumns({"size": size, "steps": F.ceil(F.col("length") / F.col("width")),
                             "ball": F.least(F.lit(2.0 * radius_km), 1.5 * radius_km * F.col("width") + 0.01)}))
    t = t.withColumn("level", F.ceil(F.log2(2 * F.col("ball"))).cast("int"))
    angles = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("steps")), lambda i: i * F.col("length") / F.col("steps") - extra / 2)
    ahead = lambda i: F.when(F.col("size") > 1e-9, F.col("b")[i] / F.col("size")).otherwise(0.0)
    centres = F.transform(angles, lambda x: F.array(*[radius_km * (F.cos(x) * F.col("a")[i] + F.sin(x) * ahead(i)) for i in range(3)]))
    cubes = F.transform(centres, lambda c: F.array(*[cube(F.col("level"), [c[i] + side * F.col("ball") for i, side in enumerate(sides)])
                                                     for sides in product((-1, 1), repeat=3)]))
    t = t.select("pair_id", "lat1", "lon1", "lat2", "lon2", "direct_km", F.explode(F.array_distinct(F.flatten(cubes))).alias("cube"))

    v = venues.where(G.valid_latitude(F.col("lat")) & finite("lon")).select("venue_id", "lat", "lon").distinct()
    at = [radius_km * x for x in _on_sphere("lat", "lon")]
    v = v.select("*", F.explode(F.array(*[cube(F.lit(n), at) for n in levels])).alias("cube"))
    via = _between("lat1", "lon1", "lat", "lon", radius_km) + _between("lat", "lon", "lat2", "lon2", radius_km)
    return (t.join(v, "cube").withColumn("via_km", via).where(F.col("via_km") - F.col("direct_km") < detour_km)
            .groupBy("pair_id", "venue_id").agg(F.min("direct_km").alias("direct_km"), F.min("via_km").alias("via_km")))
