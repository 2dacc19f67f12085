"""DuckDB SQL pieces shared by the reference queries of the jobs.

The reference SQL states what a job returns over the stored tables, registered
as views under their table names. It is independent of the Spark plans except
for shared constants (labels, grid parameters), which come from the same
definitions so that the two cannot drift apart.
"""

from __future__ import annotations

import math

from venuespark import schema as S
from venuespark.functions import geo as G
from venuespark.functions.text import WHITE_SPACE_CLASS

WS = WHITE_SPACE_CLASS


def first_token(expr: str) -> str:
    """The first Unicode-white-space token, '' when there is none."""
    return f"regexp_extract({expr}, '^[{WS}]*([^{WS}]+)', 1)"


def tokens(expr: str) -> str:
    return f"regexp_extract_all({expr}, '[^{WS}]+')"


def clean(col: str) -> str:
    return f"nullif(translate({col}, ',\"', ' '), '')"


def parse_decimal(expr: str) -> str:
    v = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def _lit(v: float) -> str:
    return repr(float(v)) if not float(v).is_integer() else f"{float(v)!r}"


def _stage(prev: str, cols: dict[str, str], keep: str = "*") -> str:
    body = ", ".join(f"{e} AS {n}" for n, e in cols.items())
    return f"SELECT {keep}, {body} FROM ({prev})"


def _prefixed(p: str, cols: dict[str, str]) -> dict[str, str]:
    return {p + k: v.replace("$", p) for k, v in cols.items()}


def grid_inverse(q: str, x: str, y: str, grid: G.Grid, lat: str, lon: str, p: str = "g_") -> str:
    """Add Bessel ``lat``/``lon`` (radians) for grid metres ``x``/``y`` (inverse projection)."""
    ell = grid.ellipsoid
    e2, ep2, a, k0 = ell.e2, ell.ep2, ell.a, grid.k0
    m0 = G._meridian_arc_value(grid.lat0, ell)
    e4, e6 = e2 * e2, e2 ** 3
    mu_div = a * (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256)
    s = math.sqrt(1 - e2)
    e1 = (1 - s) / (1 + s)
    q = _stage(q, _prefixed(p, {"mu": f"({_lit(m0)} + ({y} - {_lit(grid.false_northing)}) / {_lit(k0)}) / {_lit(mu_div)}"}))
    q = _stage(q, _prefixed(p, {"phi1": f"$mu + {_lit(3 * e1 / 2 - 27 * e1 ** 3 / 32)} * sin($mu * 2.0)"
                                        f" + {_lit(21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32)} * sin($mu * 4.0)"
                                        f" + {_lit(151 * e1 ** 3 / 96)} * sin($mu * 6.0)"
                                        f" + {_lit(1097 * e1 ** 4 / 512)} * sin($mu * 8.0)"}))
    q = _stage(q, _prefixed(p, {"s1": "sin($phi1)", "c1": "cos($phi1)", "t1": "tan($phi1)"}))
    w2 = f"(1.0 - {_lit(e2)} * $s1 * $s1)"
    q = _stage(q, _prefixed(p, {"cc": f"{_lit(ep2)} * $c1 * $c1", "tt": "$t1 * $t1",
                                "n1": f"{_lit(a)} / sqrt({w2})", "r1": f"{_lit(a * (1 - e2))} / pow({w2}, 1.5)"}))
    q = _stage(q, _prefixed(p, {"d": f"({x} - {_lit(grid.false_easting)}) / ($n1 * {_lit(k0)})"}))
    d2 = "($d * $d)"
    latb = (f"$phi1 - ($n1 * $t1 / $r1) * ({d2} / 2.0"
            f" - (5.0 + $tt * 3.0 + $cc * 10.0 - $cc * $cc * 4.0 - {_lit(9 * ep2)}) * {d2} * {d2} / 24.0"
            f" + (61.0 + $tt * 90.0 + $cc * 298.0 + $tt * $tt * 45.0 - {_lit(252 * ep2)} - $cc * $cc * 3.0)"
            f" * {d2} * {d2} * {d2} / 720.0)")
    lonb = (f"{_lit(grid.lon0)} + ($d - (1.0 + $tt * 2.0 + $cc) * {d2} * $d / 6.0"
            f" + (5.0 - $cc * 2.0 + $tt * 28.0 - $cc * $cc * 3.0 + {_lit(8 * ep2)} + $tt * $tt * 24.0)"
            f" * {d2} * {d2} * $d / 120.0) / $c1")
    return _stage(q, {lat: latb.replace("$", p), lon: lonb.replace("$", p)})


def grid_forward(q: str, lat: str, lon: str, grid: G.Grid, x: str, y: str, p: str = "f_") -> str:
    """Add grid ``x``/``y`` metres for Bessel ``lat``/``lon`` radians (forward projection)."""
    ell = grid.ellipsoid
    e2, ep2, a, k0 = ell.e2, ell.ep2, ell.a, grid.k0
    m0 = G._meridian_arc_value(grid.lat0, ell)
    e4, e6 = e2 * e2, e2 ** 3
    c0 = 1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256
    c2 = 3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024
    c4 = 15 * e4 / 256 + 45 * e6 / 1024
    c6 = 35 * e6 / 3072
    q = _stage(q, _prefixed(p, {"s": f"sin({lat})", "c": f"cos({lat})", "t": f"tan({lat})"}))
    q = _stage(q, _prefixed(p, {
        "n": f"{_lit(a)} / sqrt(1.0 - {_lit(e2)} * $s * $s)", "tt": "$t * $t", "cc": f"{_lit(ep2)} * $c * $c",
        "a": f"({lon} - {_lit(grid.lon0)}) * $c",
        "m": f"{_lit(a)} * ({_lit(c0)} * {lat} - {_lit(c2)} * sin({lat} * 2.0) + {_lit(c4)} * sin({lat} * 4.0)"
             f" - {_lit(c6)} * sin({lat} * 6.0))"}))
    a2 = "($a * $a)"
    xv = (f"{_lit(grid.false_easting)} + {_lit(k0)} * $n * ($a + (1.0 - $tt + $cc) * {a2} * $a / 6.0"
          f" + (5.0 - $tt * 18.0 + $tt * $tt + $cc * 72.0 - {_lit(58 * ep2)}) * {a2} * {a2} * $a / 120.0)")
    yv = (f"{_lit(grid.false_northing)} + {_lit(k0)} * ($m - {_lit(m0)} + $n * $t * ({a2} / 2.0"
          f" + (5.0 - $tt + $cc * 9.0 + $cc * $cc * 4.0) * {a2} * {a2} / 24.0"
          f" + (61.0 - $tt * 58.0 + $tt * $tt + $cc * 600.0 - {_lit(330 * ep2)}) * {a2} * {a2} * {a2} / 720.0))")
    return _stage(q, {x: xv.replace("$", p), y: yv.replace("$", p)})


def change_datum(q: str, lat: str, lon: str, height: str | None, to_wgs84: bool,
                 out: tuple[str, str, str], p: str = "d_") -> str:
    """Add geodetic ``out`` (radians, radians, metres) after the geocentric shift between datums."""
    src, dst = (G.BESSEL, G.WGS84) if to_wgs84 else (G.WGS84, G.BESSEL)
    sign = 1.0 if to_wgs84 else -1.0
    h = height or "0.0"
    dx, dy, dz = (sign * v for v in G.BESSEL_TO_WGS84)
    q = _stage(q, _prefixed(p, {"s": f"sin({lat})", "c": f"cos({lat})"}))
    q = _stage(q, _prefixed(p, {"n": f"{_lit(src.a)} / sqrt(1.0 - {_lit(src.e2)} * $s * $s)"}))
    q = _stage(q, _prefixed(p, {"x": f"($n + {h}) * $c * cos({lon}) + {_lit(dx)}",
                                "y": f"($n + {h}) * $c * sin({lon}) + {_lit(dy)}",
                                "z": f"($n * {_lit(1 - src.e2)} + {h}) * $s + {_lit(dz)}"}))
    w = dst
    q = _stage(q, _prefixed(p, {"p": "sqrt($x * $x + $y * $y)"}))
    q = _stage(q, _prefixed(p, {"th": f"atan2($z * {_lit(w.a)}, $p * {_lit(w.b)})"}))

    def step(th: str) -> str:
        return (f"atan2($z + {_lit(w.ep2 * w.b)} * sin({th}) * sin({th}) * sin({th}), "
                f"$p - {_lit(w.e2 * w.a)} * cos({th}) * cos({th}) * cos({th}))")

    q = _stage(q, _prefixed(p, {"ph": step("$th")}))
    q = _stage(q, _prefixed(p, {"th2": f"atan2({_lit(w.b)} * sin($ph), {_lit(w.a)} * cos($ph))"}))
    q = _stage(q, _prefixed(p, {"ph2": step("$th2")}))
    return _stage(q, {out[0]: f"{p}ph2", out[1]: f"atan2({p}y, {p}x)",
                      out[2]: f"{p}p * cos({p}ph2) + {p}z * sin({p}ph2) - {_lit(w.a)} * "
                              f"sqrt(1.0 - {_lit(w.e2)} * sin({p}ph2) * sin({p}ph2))"})


def grid_to_wgs84(source: str, x: str, y: str, grid: G.Grid, lat: str, lon: str, p: str = "g") -> str:
    """A query adding WGS84 ``lat``/``lon`` degrees for grid metres ``x``/``y`` of ``source``."""
    q = grid_inverse(source, x, y, grid, f"{p}_latb", f"{p}_lonb", f"{p}i_")
    q = change_datum(q, f"{p}_latb", f"{p}_lonb", None, True, (f"{p}_latw", f"{p}_lonw", f"{p}_hw"), f"{p}d_")
    return _stage(q, {lat: f"degrees({p}_latw)", lon: f"degrees({p}_lonw)"})


def haversine(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float) -> str:
    h = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2.0), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2.0), 2)")
    return f"{_lit(2.0 * radius_km)} * asin(sqrt(least(1.0, {h})))"


_CLEANED = ", ".join(f"{clean(c)} AS {c}" for c in S.REGISTRY_COLUMNS)
_PROVINCES = ", ".join(f"'{p}'" for p in S.DEFAULT_PROVINCES)
_CAT_COLS = ", ".join(S.CATALOG_COLUMNS)
_KEPT = (f"SELECT *, CASE WHEN {parse_decimal('x')} IS NOT NULL AND {parse_decimal('y')} IS NOT NULL "
         f"THEN {parse_decimal('x')} END AS xm, "
         f"CASE WHEN {parse_decimal('x')} IS NOT NULL AND {parse_decimal('y')} IS NOT NULL "
         f"THEN {parse_decimal('y')} END AS ym "
         f"FROM (SELECT {_CLEANED} FROM registry) "
         f"WHERE category = '{S.COFFEE_SHOP}' AND status = '{S.OPEN_STATUS}' "
         f"AND {first_token('address')} IN ({_PROVINCES})")

# The venue catalogue as a query.
CATALOG_QUERY = f"SELECT {_CAT_COLS} FROM ({grid_to_wgs84(_KEPT, 'xm', 'ym', G.TM, 'lat', 'lon')})"

# Items: distinct catalogue venue keys numbered from 0 in key order.
ITEMS_QUERY = ("SELECT venue_key, CAST(row_number() OVER (ORDER BY venue_key) - 1 AS INTEGER) AS item "
               f"FROM (SELECT DISTINCT replace(venue_id, '-', '') AS venue_key FROM ({CATALOG_QUERY}) "
               "WHERE venue_id IS NOT NULL)")

# Stored likes parsed: (user_id, venue_key, rating).
PARSED_RATINGS_QUERY = (f"SELECT CAST(user_id AS BIGINT) AS user_id, replace(venue_id, '-', '') AS venue_key, "
                        f"{parse_decimal('rating')} AS rating FROM ratings")

# Encoded likes: (user_id, item, rating).
ENCODED_QUERY = (f"SELECT r.user_id, i.item, r.rating FROM ({PARSED_RATINGS_QUERY}) r "
                 f"JOIN ({ITEMS_QUERY}) i ON r.venue_key = i.venue_key WHERE r.rating IS NOT NULL")

# Likes listed in request bodies: (request_id, position, external_id, venue_id, rating).
REQUEST_LIKES_QUERY = """
SELECT request_id, CAST(pos AS INTEGER) AS position, external_id,
       json_extract_string(d, '$[' || pos || ']') AS venue_id, CAST(10 AS DOUBLE) AS rating
FROM (
  SELECT request_id, external_id, d, unnest(range(CAST(json_array_length(d) AS BIGINT))) AS pos
  FROM (
    SELECT request_id, external_id, json_extract(body, '$.data') AS d
    FROM (SELECT DISTINCT request_id, external_id, body FROM like_requests)
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
  )
  WHERE list_bool_and(list_transform(range(CAST(json_array_length(d) AS BIGINT)),
                                     lambda i: json_type(d, '$[' || i || ']') = 'VARCHAR')) IS NOT FALSE
)
"""


def similarity_ctes(pairs: str) -> str:
    """CTEs ``steps`` and ``scores(pid, score)`` over a CTE ``{pairs}(pid, a, b)``.

    Each step takes the longest common substring of the remaining texts
    (longest first, then leftmost in ``a``; its first occurrence in ``b``)
    and recurses on the parts left and right of it. Part of a WITH RECURSIVE list.
    """
    return f"""steps(pid, a, b, m) AS (
  SELECT pid, a, b, 0 FROM {pairs}
  UNION ALL
  SELECT pid,
         unnest([substr(a, 1, best[2] - 1), substr(a, best[2] + (-best[1]))]),
         unnest([substr(b, 1, instr(b, substr(a, best[2], -best[1])) - 1),
                 substr(b, instr(b, substr(a, best[2], -best[1])) + (-best[1]))]),
         unnest([-best[1], 0])
  FROM (
    SELECT pid, a, b, list_min(flatten(list_transform(range(1, length(a) + 1), lambda i:
             list_transform(list_filter(range(1, least(length(a) - i + 1, length(b)) + 1),
                                        lambda l: contains(b, substr(a, i, l))),
                            lambda l: [-l, i])))) AS best
    FROM steps WHERE length(a) > 0 AND length(b) > 0
  ) WHERE best IS NOT NULL
),
scores AS (
  SELECT p.pid, CASE WHEN length(p.a) + length(p.b) = 0 THEN CAST(100 AS DOUBLE)
         ELSE 2.0 * s.m / (length(p.a) + length(p.b)) * 100.0 END AS score
  FROM {pairs} p JOIN (SELECT pid, sum(m) AS m FROM steps GROUP BY pid) s ON p.pid = s.pid
)"""
