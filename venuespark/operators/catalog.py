"""Registry cleaning and the venue catalogue.

The registry is a licence dump: every field is text, some rows repeat the
dump's labels, and coordinates are TM metres. The catalogue keeps the open
coffee shops of chosen provinces with WGS84 coordinates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespark import schema as S
from venuespark.functions import text as T
from venuespark.operators import geo


def filter_open(df: DataFrame, category: str = S.COFFEE_SHOP, status: str = S.OPEN_STATUS,
                category_col: str = "category", status_col: str = "status") -> DataFrame:
    """Rows whose category and status equal the parameters exactly (null never matches)."""
    return df.where((F.col(category_col) == category) & (F.col(status_col) == status))


def filter_region(df: DataFrame, provinces: Iterable[str] = S.DEFAULT_PROVINCES,
                  address: str = "address", region: str | None = "region") -> DataFrame:
    """Rows whose first white-space token of ``address`` is one of ``provinces``.

    Tokens split on Unicode white space and leading white space is ignored, so
    blank or null addresses never match and never fail. With ``region`` set,
    the matched token is added under that name.
    """
    token = T.first_token(address)
    kept = df.where(token.isin(list(provinces)))
    return kept.withColumn(region, token) if region else kept


def clean_fields(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Comma to space and double quote removed in every text field; empty becomes null.

    Nothing else changes (no trimming, no case or Unicode change). Non-text
    columns and columns not listed are left alone.
    """
    text_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    wanted = set(columns) if columns is not None else text_cols
    return df.select([T.clean_text(c).alias(c) if c in wanted and c in text_cols else F.col(c)
                      for c in df.columns])


def filter_located(df: DataFrame, x: str = "x", y: str = "y",
                   x_out: str = "x_m", y_out: str = "y_m") -> DataFrame:
    """Rows whose ``x`` and ``y`` both parse as finite numbers, with the parsed values.

    Text is trimmed before parsing; empty, null, NaN and non-numeric text, and
    rows with only one coordinate, are dropped without error.
    """
    parsed = df.withColumns({x_out: T.parse_decimal(x), y_out: T.parse_decimal(y)})
    return parsed.where(F.col(x_out).isNotNull() & F.col(y_out).isNotNull())


def select_by_header(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """The wanted columns that exist, in the table's own column order; absent names are ignored."""
    keep = set(wanted)
    return df.select([F.col(f"`{c}`") for c in df.columns if c in keep])


def with_wgs84(df: DataFrame, x: str = "x", y: str = "y", lat: str = "lat", lon: str = "lon",
               grid: str = "TM") -> DataFrame:
    """Replace grid columns ``x``/``y`` in place by WGS84 ``lat``/``lon`` degrees.

    Both coordinates must parse as numbers (surrounding white space allowed);
    otherwise lat and lon are null. Column order is kept, lat at x's place.
    """
    order = [lat if c == x else lon if c == y else c for c in df.columns]
    xm, ym = "_ingest_xm", "_ingest_ym"
    both = T.parse_decimal(x).isNotNull() & T.parse_decimal(y).isNotNull()
    parsed = df.withColumns({xm: F.when(both, T.parse_decimal(x)), ym: F.when(both, T.parse_decimal(y))})
    projected = geo.reproject(parsed, grid, geo.GEO, xm, ym, lon, lat)
    return projected.select(order)


def ingest_registry(registry: DataFrame) -> DataFrame:
    """Clean every text field and convert TM coordinates to WGS84 degrees.

    One output row per input row: nothing is dropped or merged, label rows
    included. Columns keep their order, with ``x``/``y`` replaced by ``lat``/``lon``.
    """
    return with_wgs84(clean_fields(registry))


def venue_catalog(registry: DataFrame, category: str = S.COFFEE_SHOP, status: str = S.OPEN_STATUS,
                  provinces: Iterable[str] = S.DEFAULT_PROVINCES,
                  columns: Sequence[str] = S.CATALOG_COLUMNS) -> DataFrame:
    """The catalogue: open coffee shops of the provinces, cleaned, with the wanted ``columns``.

    Equivalent to filtering :func:`ingest_registry`'s rows, but only the needed
    columns are read and cleaned, and only kept rows are reprojected, if their
    coordinates are wanted at all.
    """
    located = "lat" in columns or "lon" in columns
    used = {*columns, "category", "status", "address"} | ({"x", "y"} if located else set())
    needed = [c for c in S.REGISTRY_COLUMNS if c in used]
    cleaned = clean_fields(registry.select(needed))
    kept = filter_region(filter_open(cleaned, category, status), provinces, region=None)
    kept = kept.select([c for c in needed if c in {*columns, "x", "y"}])
    return (with_wgs84(kept) if located else kept).select(list(columns))
