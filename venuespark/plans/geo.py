"""Coordinate conversion, distance and nearby-venue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.functions import geo as G
from venuespark.operators import geo
from venuespark.plans import sql_fragments as Q
from venuespark.plans.catalog import catalog
from venuespark.sources.tables import read_table

GRID_NAMES = ("TM", "KATEC")


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "point_pairs")


def pairs_to_wgs84(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TM and KATEC point pairs as WGS84 longitude/latitude degrees."""
    pairs = _pairs(spark, tables_dir)
    parts = [geo.reproject_pairs(pairs.where(F.col("crs") == g), g, geo.GEO, ("lon1", "lat1", "lon2", "lat2"))
             for g in GRID_NAMES]
    return parts[0].unionByName(parts[1]).select("pair_id", "crs", "lon1", "lat1", "lon2", "lat2")


def pairs_from_wgs84(spark: SparkSession, tables_dir: str, grid: str = "TM") -> DataFrame:
    """GEO point pairs as easting/northing metres of ``grid``."""
    pairs = _pairs(spark, tables_dir).where(F.col("crs") == geo.GEO)
    out = geo.reproject_pairs(pairs, geo.GEO, grid, ("x1_tm", "y1_tm", "x2_tm", "y2_tm"))
    return out.select("pair_id", "x1_tm", "y1_tm", "x2_tm", "y2_tm")


def pairs_between_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TM pairs converted to KATEC and KATEC pairs to TM, through WGS84."""
    pairs = _pairs(spark, tables_dir)
    names = ("x1_out", "y1_out", "x2_out", "y2_out")
    parts = []
    for src, dst in (("TM", "KATEC"), ("KATEC", "TM")):
        part = geo.reproject_pairs(pairs.where(F.col("crs") == src), src, dst, names)
        parts.append(part.withColumn("crs_out", F.lit(dst)))
    return parts[0].unionByName(parts[1]).select("pair_id", "crs_out", *names)


def points_to_bessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query points moved from the WGS84 datum to Bessel, with ellipsoidal height."""
    points = read_table(spark, tables_dir, "query_points")
    out = geo.shift_datum(points, out=("lat_bessel", "lon_bessel", "height_m"))
    return out.select("point_id", "lat_bessel", "lon_bessel", "height_m")


def measured_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle km of each point pair, whatever its coordinate system."""
    return geo.pair_distances(_pairs(spark, tables_dir)).select("pair_id", "distance_km")


def pair_walking_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walking seconds and minutes at 4 km/h for each measured pair."""
    return geo.walking_times(measured_pairs(spark, tables_dir)).select("pair_id", "distance_km", "seconds", "minutes")


def nearby_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each query point, catalogue venues strictly under 2 km, with the distance."""
    points = read_table(spark, tables_dir, "query_points").select("point_id", "lat", "lon")
    venues = catalog(spark, tables_dir, ("venue_id", "name", "lat", "lon"))
    return geo.nearby(venues, points).select("point_id", "venue_id", "name", "distance_km")


def nearby_walking_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearby venues of each query point with walking seconds and minutes."""
    return geo.walking_times(nearby_venues(spark, tables_dir)).select(
        "point_id", "venue_id", "distance_km", "seconds", "minutes")


# Reference SQL (DuckDB, stored tables as views) for the jobs above.
# NaN and infinity are tested on the value's text: DuckDB folds isnan() and range tests
# from Parquet min/max statistics, which leave NaN out.
def _finite(c: str) -> str:
    return f"(CAST({c} AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf'))"


def _valid_lat(c: str) -> str:
    return f"({c} IS NOT NULL AND {_finite(c)} AND {c} BETWEEN -90 AND 90)"


def _valid_lon(c: str) -> str:
    return f"({c} IS NOT NULL AND {_finite(c)})"


def _grid_pairs_to_wgs84(grid: str) -> str:
    g = G.GRIDS[grid]
    q = Q.grid_to_wgs84(f"SELECT * FROM point_pairs WHERE crs = '{grid}'", "x1", "y1", g, "lat1", "lon1", "e1")
    return Q.grid_to_wgs84(q, "x2", "y2", g, "lat2", "lon2", "e2")


PAIRS_TO_WGS84_SQL = " UNION ALL ".join(
    f"SELECT pair_id, crs, lon1, lat1, lon2, lat2 FROM ({_grid_pairs_to_wgs84(g)})" for g in GRID_NAMES)


def _from_wgs84(source: str, grid: str, names: tuple[str, str, str, str]) -> str:
    q = source
    for end, (xo, yo) in (("1", names[:2]), ("2", names[2:])):
        ok = f"{_valid_lat('y' + end)} AND {_valid_lon('x' + end)}"
        q = Q._stage(q, {f"w{end}_la": f"CASE WHEN {ok} THEN radians(y{end}) END",
                         f"w{end}_lo": f"CASE WHEN {ok} THEN radians(x{end}) END"})
        q = Q.change_datum(q, f"w{end}_la", f"w{end}_lo", None, False,
                           (f"w{end}_lab", f"w{end}_lob", f"w{end}_hb"), f"w{end}d_")
        q = Q.grid_forward(q, f"w{end}_lab", f"w{end}_lob", G.GRIDS[grid], xo, yo, f"w{end}f_")
    return q


PAIRS_FROM_WGS84_SQL = (
    "SELECT pair_id, x1_tm, y1_tm, x2_tm, y2_tm FROM "
    f"({_from_wgs84('SELECT * FROM point_pairs WHERE crs = ' + repr(geo.GEO), 'TM', ('x1_tm', 'y1_tm', 'x2_tm', 'y2_tm'))})")


def _between(src: str, dst: str) -> str:
    q = f"SELECT * FROM point_pairs WHERE crs = '{src}'"
    for end in ("1", "2"):
        q = Q.grid_inverse(q, f"x{end}", f"y{end}", G.GRIDS[src], f"b{end}_la", f"b{end}_lo", f"b{end}i_")
        q = Q.change_datum(q, f"b{end}_la", f"b{end}_lo", None, True,
                           (f"b{end}_law", f"b{end}_low", f"b{end}_hw"), f"b{end}w_")
        q = Q.change_datum(q, f"b{end}_law", f"b{end}_low", f"b{end}_hw", False,
                           (f"b{end}_lab", f"b{end}_lob", f"b{end}_hb"), f"b{end}b_")
        q = Q.grid_forward(q, f"b{end}_lab", f"b{end}_lob", G.GRIDS[dst], f"x{end}_out", f"y{end}_out", f"b{end}f_")
    return f"SELECT pair_id, '{dst}' AS crs_out, x1_out, y1_out, x2_out, y2_out FROM ({q})"


PAIRS_BETWEEN_GRIDS_SQL = f"{_between('TM', 'KATEC')} UNION ALL {_between('KATEC', 'TM')}"

_POINTS = (f"SELECT *, CASE WHEN {_valid_lat('lat')} AND {_valid_lon('lon')} THEN radians(lat) END AS p_la, "
           f"CASE WHEN {_valid_lat('lat')} AND {_valid_lon('lon')} THEN radians(lon) END AS p_lo FROM query_points")
POINTS_TO_BESSEL_SQL = (
    "SELECT point_id, degrees(p_lab) AS lat_bessel, degrees(p_lob) AS lon_bessel, p_hb AS height_m FROM "
    f"({Q.change_datum(_POINTS, 'p_la', 'p_lo', None, False, ('p_lab', 'p_lob', 'p_hb'), 'pd_')})")

_GEO_ENDS = "SELECT pair_id, x1 AS lon1, y1 AS lat1, x2 AS lon2, y2 AS lat2 FROM point_pairs WHERE crs = 'GEO'"
_ALL_ENDS = (f"{_GEO_ENDS} UNION ALL SELECT pair_id, lon1, lat1, lon2, lat2 FROM ({PAIRS_TO_WGS84_SQL}) "
             "UNION ALL SELECT pair_id, NULL, NULL, NULL, NULL FROM point_pairs "
             "WHERE crs IS NULL OR crs NOT IN ('GEO', 'TM', 'KATEC')")
MEASURED_PAIRS_SQL = (
    f"SELECT pair_id, CASE WHEN {_valid_lat('lat1')} AND {_valid_lat('lat2')} AND {_valid_lon('lon1')} "
    f"AND {_valid_lon('lon2')} THEN {Q.haversine('lat1', 'lon1', 'lat2', 'lon2', G.PAIR_EARTH_RADIUS_KM)} END "
    f"AS distance_km FROM ({_ALL_ENDS})")


def _walking(source: str, cols: str) -> str:
    return (f"SELECT {cols}, CAST(round(distance_km * 900.0) AS BIGINT) AS seconds, "
            f"CAST(ceil(CAST(round(distance_km * 900.0) AS BIGINT) / 60.0) AS BIGINT) AS minutes FROM ({source})")


PAIR_WALKING_TIMES_SQL = _walking(MEASURED_PAIRS_SQL, "pair_id, distance_km")

NEARBY_VENUES_SQL = (
    f"SELECT point_id, venue_id, name, distance_km FROM (SELECT p.point_id, c.venue_id, c.name, "
    f"{Q.haversine('p.lat', 'p.lon', 'c.lat', 'c.lon', G.MEAN_EARTH_RADIUS_KM)} AS distance_km "
    f"FROM query_points p CROSS JOIN ({Q.CATALOG_QUERY}) c "
    f"WHERE {_valid_lat('p.lat')} AND {_valid_lon('p.lon')} AND {_valid_lat('c.lat')} AND {_valid_lon('c.lon')}) "
    "WHERE distance_km < 2.0")

NEARBY_WALKING_TIMES_SQL = _walking(NEARBY_VENUES_SQL, "point_id, venue_id, distance_km")


def nearby_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query point with usable coordinates, catalogue venues within 0.5, 1 and 2 km."""
    points = read_table(spark, tables_dir, "query_points").select("point_id", "lat", "lon")
    usable = points.where(G.valid_latitude(F.col("lat")) & G.valid_number(F.col("lon"))
                          & (F.abs(F.col("lon")) < float("inf"))).select("point_id")
    near = nearby_venues(spark, tables_dir)
    counts = near.groupBy("point_id").agg(
        F.count(F.when(F.col("distance_km") < 0.5, 1)).alias("within_500m"),
        F.count(F.when(F.col("distance_km") < 1.0, 1)).alias("within_1km"),
        F.count(F.lit(1)).alias("within_2km"))
    return usable.join(counts, "point_id", "left").fillna(0, ["within_500m", "within_1km", "within_2km"])


NEARBY_COUNTS_SQL = (
    f"SELECT p.point_id, count(n.venue_id) FILTER (WHERE n.distance_km < 0.5) AS within_500m, "
    f"count(n.venue_id) FILTER (WHERE n.distance_km < 1.0) AS within_1km, count(n.venue_id) AS within_2km "
    f"FROM query_points p LEFT JOIN ({NEARBY_VENUES_SQL}) n ON p.point_id = n.point_id "
    f"WHERE {_valid_lat('p.lat')} AND {_valid_lon('p.lon')} GROUP BY p.point_id")


def venues_on_the_way(spark: SparkSession, tables_dir: str, detour_km: float = 2.0) -> DataFrame:
    """For each planned trip, the catalogue venues where one can stop with a detour below ``detour_km``."""
    trips = geo.pair_ends(_pairs(spark, tables_dir), ("lon1", "lat1", "lon2", "lat2"))
    return geo.on_the_way(catalog(spark, tables_dir, ("venue_id", "lat", "lon")), trips, detour_km)


_LEG = lambda a, b: Q.haversine(*a, *b, G.PAIR_EARTH_RADIUS_KM)
_ENDS = ("lat1", "lon1"), ("lat2", "lon2")
VENUES_ON_THE_WAY_SQL = (
    f"SELECT pair_id, venue_id, direct_km, min(via_km) AS via_km FROM (SELECT pair_id, venue_id, {_LEG(*_ENDS)} AS direct_km, "
    f"{_LEG(_ENDS[0], ('lat', 'lon'))} + {_LEG(('lat', 'lon'), _ENDS[1])} AS via_km FROM ({_ALL_ENDS}) CROSS JOIN ({Q.CATALOG_QUERY}) "
    f"WHERE {' AND '.join(_valid_lat(c) for c in ('lat1', 'lat2', 'lat'))} AND {' AND '.join(_valid_lon(c) for c in ('lon1', 'lon2', 'lon'))}) "
    "WHERE via_km - direct_km < 2.0 GROUP BY ALL")
