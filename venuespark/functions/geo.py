"""Geodesy as native column expressions.

Formulas follow Snyder, *Map Projections: A Working Manual* (USGS Professional
Paper 1395, 1987): the ellipsoidal transverse Mercator of chapter 8 with the
four-term meridian arc (eq. 3-21) and the closed-form footpoint latitude
(eq. 3-26), plus the standard geodetic/geocentric conversions with Bowring's
inverse. Everything is built from Spark SQL math functions, so it runs inside
whole-stage code generation with no Python on the executors.

Each transform adds staged columns (``withColumns``) so that sub-terms are
computed once per row; callers end a chain with
:func:`venuespark.functions.plan.fence` so that later filters are not
substituted back through the stages.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ellipsoid:
    """An ellipsoid given by its semi-major and semi-minor axes in metres."""

    a: float
    b: float

    @property
    def e2(self) -> float:
        return (self.a * self.a - self.b * self.b) / (self.a * self.a)

    @property
    def ep2(self) -> float:
        return self.e2 / (1.0 - self.e2)


@dataclass(frozen=True)
class Grid:
    """A transverse Mercator grid: ellipsoid, scale, origin (radians), false origin (m)."""

    name: str
    ellipsoid: Ellipsoid
    k0: float
    lon0: float
    lat0: float
    false_easting: float
    false_northing: float


# Ellipsoid axes in metres.
WGS84 = Ellipsoid(6378137.0, 6356752.3142)
BESSEL = Ellipsoid(6377397.155, 6356078.9633422494)

# Korean grids on the Bessel ellipsoid; meridian and origin latitude in radians.
TM = Grid("TM", BESSEL, 1.0, 2.21661859489671, 0.663225115757845, 200000.0, 500000.0)
KATEC = Grid("KATEC", BESSEL, 0.9996, 2.22529479629277, 0.663225115757845, 400000.0, 600000.0)
GRIDS = {"TM": TM, "KATEC": KATEC}

# Geocentric translation (dx, dy, dz) in metres from Bessel to WGS84; the
# reverse direction subtracts it. No rotation or scale.
BESSEL_TO_WGS84 = (-146.43, 507.89, 681.46)

# Earth radii in km: mean radius for venue search, and the radius used for
# measuring point pairs.
MEAN_EARTH_RADIUS_KM = 6371.0088
PAIR_EARTH_RADIUS_KM = 6376.5

_counter = itertools.count()


def _tmp() -> str:
    return f"_geo{next(_counter)}_"


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def meridian_arc(lat: Column, ell: Ellipsoid) -> Column:
    """Distance along the meridian from the equator to ``lat`` (radians), metres."""
    e2 = ell.e2
    e4, e6 = e2 * e2, e2 * e2 * e2
    c0 = 1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256
    c2 = 3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024
    c4 = 15 * e4 / 256 + 45 * e6 / 1024
    c6 = 35 * e6 / 3072
    return F.lit(ell.a) * (F.lit(c0) * lat - F.lit(c2) * F.sin(lat * 2)
                           + F.lit(c4) * F.sin(lat * 4) - F.lit(c6) * F.sin(lat * 6))


def _meridian_arc_value(lat: float, ell: Ellipsoid) -> float:
    e2 = ell.e2
    e4, e6 = e2 * e2, e2 * e2 * e2
    return ell.a * ((1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * lat
                    - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * math.sin(2 * lat)
                    + (15 * e4 / 256 + 45 * e6 / 1024) * math.sin(4 * lat)
                    - (35 * e6 / 3072) * math.sin(6 * lat))


def grid_to_geodetic(df: DataFrame, x: str, y: str, grid: Grid,
                     out_lat: str, out_lon: str) -> DataFrame:
    """Inverse transverse Mercator: easting/northing (m) to latitude/longitude (radians)."""
    ell = grid.ellipsoid
    e2, ep2, a, k0 = ell.e2, ell.ep2, ell.a, grid.k0
    m0 = _meridian_arc_value(grid.lat0, ell)
    e4, e6 = e2 * e2, e2 * e2 * e2
    mu_div = a * (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256)
    s = math.sqrt(1 - e2)
    e1 = (1 - s) / (1 + s)
    p = _tmp()
    mu, phi1 = p + "mu", p + "phi1"
    sin1, cos1, tan1 = p + "sin1", p + "cos1", p + "tan1"
    c1, t1, n1, r1, d = p + "c1", p + "t1", p + "n1", p + "r1", p + "d"
    df = df.withColumns({mu: (F.lit(m0) + (_col(y) - F.lit(grid.false_northing)) / F.lit(k0)) / F.lit(mu_div)})
    m = _col(mu)
    df = df.withColumns({phi1: m
                         + F.lit(3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(m * 2)
                         + F.lit(21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(m * 4)
                         + F.lit(151 * e1 ** 3 / 96) * F.sin(m * 6)
                         + F.lit(1097 * e1 ** 4 / 512) * F.sin(m * 8)})
    df = df.withColumns({sin1: F.sin(_col(phi1)), cos1: F.cos(_col(phi1)), tan1: F.tan(_col(phi1))})
    w2 = F.lit(1.0) - F.lit(e2) * _col(sin1) * _col(sin1)
    df = df.withColumns({
        c1: F.lit(ep2) * _col(cos1) * _col(cos1),
        t1: _col(tan1) * _col(tan1),
        n1: F.lit(a) / F.sqrt(w2),
        r1: F.lit(a * (1 - e2)) / F.pow(w2, 1.5),
    })
    df = df.withColumns({d: (_col(x) - F.lit(grid.false_easting)) / (_col(n1) * F.lit(k0))})
    C, T, D = _col(c1), _col(t1), _col(d)
    D2 = D * D
    lat = _col(phi1) - (_col(n1) * _col(tan1) / _col(r1)) * (
        D2 / 2
        - (F.lit(5.0) + T * 3 + C * 10 - C * C * 4 - F.lit(9 * ep2)) * D2 * D2 / 24
        + (F.lit(61.0) + T * 90 + C * 298 + T * T * 45 - F.lit(252 * ep2) - C * C * 3) * D2 * D2 * D2 / 720)
    lon = F.lit(grid.lon0) + (
        D - (F.lit(1.0) + T * 2 + C) * D2 * D / 6
        + (F.lit(5.0) - C * 2 + T * 28 - C * C * 3 + F.lit(8 * ep2) + T * T * 24) * D2 * D2 * D / 120
    ) / _col(cos1)
    df = df.withColumns({out_lat: lat, out_lon: lon})
    return df.drop(mu, phi1, sin1, cos1, tan1, c1, t1, n1, r1, d)


def geodetic_to_grid(df: DataFrame, lat: str, lon: str, grid: Grid,
                     out_x: str, out_y: str) -> DataFrame:
    """Forward transverse Mercator: latitude/longitude (radians) to easting/northing (m)."""
    ell = grid.ellipsoid
    e2, ep2, a, k0 = ell.e2, ell.ep2, ell.a, grid.k0
    m0 = _meridian_arc_value(grid.lat0, ell)
    p = _tmp()
    sn, cs, tn = p + "sin", p + "cos", p + "tan"
    n, t, c, aa, m = p + "n", p + "t", p + "c", p + "a", p + "m"
    df = df.withColumns({sn: F.sin(_col(lat)), cs: F.cos(_col(lat)), tn: F.tan(_col(lat))})
    df = df.withColumns({
        n: F.lit(a) / F.sqrt(F.lit(1.0) - F.lit(e2) * _col(sn) * _col(sn)),
        t: _col(tn) * _col(tn),
        c: F.lit(ep2) * _col(cs) * _col(cs),
        aa: (_col(lon) - F.lit(grid.lon0)) * _col(cs),
        m: meridian_arc(_col(lat), ell),
    })
    N, T, C, A = _col(n), _col(t), _col(c), _col(aa)
    A2 = A * A
    x_val = F.lit(grid.false_easting) + F.lit(k0) * N * (
        A + (F.lit(1.0) - T + C) * A2 * A / 6
        + (F.lit(5.0) - T * 18 + T * T + C * 72 - F.lit(58 * ep2)) * A2 * A2 * A / 120)
    y_val = F.lit(grid.false_northing) + F.lit(k0) * (
        _col(m) - F.lit(m0) + N * _col(tn) * (
            A2 / 2
            + (F.lit(5.0) - T + C * 9 + C * C * 4) * A2 * A2 / 24
            + (F.lit(61.0) - T * 58 + T * T + C * 600 - F.lit(330 * ep2)) * A2 * A2 * A2 / 720))
    df = df.withColumns({out_x: x_val, out_y: y_val})
    return df.drop(sn, cs, tn, n, t, c, aa, m)


def geodetic_to_geocentric(df: DataFrame, lat: str, lon: str, height: Column | None,
                           ell: Ellipsoid, out: tuple[str, str, str]) -> DataFrame:
    """Latitude/longitude (radians) and ellipsoidal height (m) to earth-centred XYZ (m)."""
    p = _tmp()
    sn, cs, n, h = p + "sin", p + "cos", p + "n", p + "h"
    df = df.withColumns({sn: F.sin(_col(lat)), cs: F.cos(_col(lat)),
                         h: height if height is not None else F.lit(0.0)})
    df = df.withColumns({n: F.lit(ell.a) / F.sqrt(F.lit(1.0) - F.lit(ell.e2) * _col(sn) * _col(sn))})
    N, H = _col(n), _col(h)
    df = df.withColumns({
        out[0]: (N + H) * _col(cs) * F.cos(_col(lon)),
        out[1]: (N + H) * _col(cs) * F.sin(_col(lon)),
        out[2]: (N * F.lit(1 - ell.e2) + H) * _col(sn),
    })
    return df.drop(sn, cs, n, h)


def geocentric_to_geodetic(df: DataFrame, xyz: tuple[str, str, str], ell: Ellipsoid,
                           out: tuple[str, str, str]) -> DataFrame:
    """Earth-centred XYZ (m) to latitude/longitude (radians) and height (m).

    Bowring's parametric-latitude formula, applied twice; at terrestrial
    heights the second step is exact to double precision.
    """
    a, b, e2, ep2 = ell.a, ell.b, ell.e2, ell.ep2
    X, Y, Z = (_col(c) for c in xyz)
    p = _tmp()
    pp, th, ph, th2, ph2 = p + "p", p + "th", p + "ph", p + "th2", p + "ph2"
    df = df.withColumns({pp: F.sqrt(X * X + Y * Y)})
    P = _col(pp)
    df = df.withColumns({th: F.atan2(Z * F.lit(a), P * F.lit(b))})

    def step(theta: Column) -> Column:
        s, c = F.sin(theta), F.cos(theta)
        return F.atan2(Z + F.lit(ep2 * b) * s * s * s, P - F.lit(e2 * a) * c * c * c)

    df = df.withColumns({ph: step(_col(th))})
    df = df.withColumns({th2: F.atan2(F.lit(b) * F.sin(_col(ph)), F.lit(a) * F.cos(_col(ph)))})
    df = df.withColumns({ph2: step(_col(th2))})
    PH = _col(ph2)
    sphi = F.sin(PH)
    df = df.withColumns({
        out[0]: PH,
        out[1]: F.atan2(Y, X),
        out[2]: P * F.cos(PH) + Z * sphi - F.lit(a) * F.sqrt(F.lit(1.0) - F.lit(e2) * sphi * sphi),
    })
    return df.drop(pp, th, ph, th2, ph2)


def shift_geocentric(df: DataFrame, xyz: tuple[str, str, str], shift: tuple[float, float, float],
                     sign: float, out: tuple[str, str, str]) -> DataFrame:
    """Translate XYZ by ``sign * shift``."""
    return df.withColumns({o: _col(i) + F.lit(sign * s) for i, o, s in zip(xyz, out, shift)})


def change_datum(df: DataFrame, lat: str, lon: str, height: Column | None,
                 to_wgs84: bool, out: tuple[str, str, str]) -> DataFrame:
    """Move geodetic coordinates (radians) between Bessel and WGS84 by the geocentric shift."""
    src, dst = (BESSEL, WGS84) if to_wgs84 else (WGS84, BESSEL)
    p = _tmp()
    xyz = (p + "x", p + "y", p + "z")
    moved = (p + "sx", p + "sy", p + "sz")
    df = geodetic_to_geocentric(df, lat, lon, height, src, xyz)
    df = shift_geocentric(df, xyz, BESSEL_TO_WGS84, 1.0 if to_wgs84 else -1.0, moved)
    df = geocentric_to_geodetic(df, moved, dst, out)
    return df.drop(*xyz, *moved)


def valid_latitude(lat_deg: Column) -> Column:
    """True for a non-null, non-NaN latitude within [-90, 90]."""
    return lat_deg.isNotNull() & ~F.isnan(lat_deg) & (F.abs(lat_deg) <= 90.0)


def valid_number(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = (p2 - p1) / 2
    dlon = (F.radians(lon2) - F.radians(lon1)) / 2
    h = F.sin(dlat) * F.sin(dlat) + F.cos(p1) * F.cos(p2) * F.sin(dlon) * F.sin(dlon)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
