"""Registry and catalogue jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark import schema as S
from venuespark.functions import text as T
from venuespark.operators import catalog as C
from venuespark.operators import ratings as R
from venuespark.session import work_path
from venuespark.sources import csv as csv_io
from venuespark.sources import json as json_io
from venuespark.sources import xml as xml_io
from venuespark.sources.tables import read_table
from venuespark.plans import sql_fragments as Q

CATALOG_SCHEMA = ("venue_id string, status_code string, status string, phone string, site_area string, "
                  "address string, road_address string, name string, modified_at string, category string, "
                  "lat double, lon double, facility_size string, homepage string")
INGESTED_SCHEMA = ", ".join(f"{c} {'double' if c in ('lat', 'lon') else 'string'}" for c in S.INGESTED_COLUMNS)
LIKED_VENUE_COLUMNS = ("venue_id", "name", "address", "phone", "lat", "lon")
LIKED_VENUES_SCHEMA = ("request_id bigint, venue_id string, name string, address string, phone string, "
                       "lat double, lon double")

# Columns a catalogue consumer asks for, one of them absent from the registry.
WANTED_COLUMNS = ["homepage", "venue_id", "no_such_column", "status_code", "status", "phone", "site_area",
                  "address", "road_address", "name", "modified_at", "category", "x", "y", "facility_size"]


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registry")


def catalog(spark: SparkSession, tables_dir: str, columns: Sequence[str] = S.CATALOG_COLUMNS) -> DataFrame:
    """The venue catalogue built from the stored registry, with the wanted ``columns``."""
    return C.venue_catalog(registry(spark, tables_dir), columns=columns)


def open_coffee_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry records of open coffee shops, all columns."""
    return C.filter_open(registry(spark, tables_dir))


def registry_in_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry records in the default provinces: venue id, address and matched province."""
    return C.filter_region(registry(spark, tables_dir)).select("venue_id", "address", "region")


def cleaned_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry field cleaned of commas and double quotes; empty fields null."""
    return C.clean_fields(registry(spark, tables_dir))


def located_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry records carrying both coordinates as numbers, with the parsed values."""
    return C.filter_located(registry(spark, tables_dir)).select("venue_id", "name", "x", "y", "x_m", "y_m")


def registry_wanted_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry restricted to a consumer's wanted columns, in registry order."""
    return C.select_by_header(registry(spark, tables_dir), WANTED_COLUMNS)


def ingest_registry_dump(spark: SparkSession, dump_path: str, out_path: str) -> DataFrame:
    """Read an XML licence dump, clean it, convert coordinates and write headed CSV.

    Returns the written table read back.
    """
    ingested = C.ingest_registry(xml_io.read_registry_xml(spark, dump_path))
    csv_io.write_csv(ingested, out_path)
    return csv_io.read_csv(spark, out_path, INGESTED_SCHEMA, drop_repeated_headers=False)


def read_registry_csv(spark: SparkSession, path: str, null_value: str = "None") -> DataFrame:
    """Registry records from headed CSV files labelled as in the dump.

    Every line equal to the header is dropped; the null marker and empty
    fields read as null; columns get the registry's names.
    """
    df = csv_io.read_csv(spark, path, null_value=null_value, empty_as_null=True, divide_files=True)
    return df.select([F.col(f"`{c}`").alias(S.LABEL_TO_COLUMN.get(c, c)) for c in df.columns])


def write_catalog_csv(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the catalogue as headed CSV at ``out_path`` (replacing it) and read it back."""
    csv_io.write_csv(catalog(spark, tables_dir), out_path)
    return csv_io.read_csv(spark, out_path, CATALOG_SCHEMA, drop_repeated_headers=False)


def liked_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each like request, the catalogue rows of the venues its body lists."""
    requests = read_table(spark, tables_dir, "like_requests")
    return R.lookup_venues(requests, catalog(spark, tables_dir, LIKED_VENUE_COLUMNS))


def export_liked_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the liked-venue rows as JSON lines and read the export back."""
    out = work_path(spark, "liked_venues_json")
    json_io.export_json(liked_venues(spark, tables_dir), out)
    return json_io.read_json(spark, out, LIKED_VENUES_SCHEMA)


# Reference SQL (DuckDB, stored tables as views) for the jobs above.

_ALL = ", ".join(S.REGISTRY_COLUMNS)

OPEN_COFFEE_SHOPS_SQL = (f"SELECT {_ALL} FROM registry "
                         f"WHERE category = '{S.COFFEE_SHOP}' AND status = '{S.OPEN_STATUS}'")

PROVINCE_RECORDS_SQL = (f"SELECT venue_id, address, {Q.first_token('address')} AS region FROM registry "
                        f"WHERE {Q.first_token('address')} IN ({', '.join(repr(p) for p in S.DEFAULT_PROVINCES)})")

CLEANED_REGISTRY_SQL = "SELECT " + ", ".join(f"{Q.clean(c)} AS {c}" for c in S.REGISTRY_COLUMNS) + " FROM registry"

LOCATED_REGISTRY_SQL = (f"SELECT venue_id, name, x, y, {Q.parse_decimal('x')} AS x_m, {Q.parse_decimal('y')} AS y_m "
                        f"FROM registry WHERE {Q.parse_decimal('x')} IS NOT NULL AND {Q.parse_decimal('y')} IS NOT NULL")

WANTED_COLUMNS_SQL = "SELECT " + ", ".join(c for c in S.REGISTRY_COLUMNS if c in WANTED_COLUMNS) + " FROM registry"

VENUE_CATALOG_SQL = Q.CATALOG_QUERY

_INGEST_SRC = (f"SELECT *, CASE WHEN {Q.parse_decimal('x')} IS NOT NULL AND {Q.parse_decimal('y')} IS NOT NULL "
               f"THEN {Q.parse_decimal('x')} END AS xm, "
               f"CASE WHEN {Q.parse_decimal('x')} IS NOT NULL AND {Q.parse_decimal('y')} IS NOT NULL "
               f"THEN {Q.parse_decimal('y')} END AS ym FROM ({CLEANED_REGISTRY_SQL})")
INGESTED_REGISTRY_SQL = (f"SELECT {', '.join(S.INGESTED_COLUMNS)} FROM "
                         f"({Q.grid_to_wgs84(_INGEST_SRC, 'xm', 'ym', Q.G.TM, 'lat', 'lon')})")

REGISTRY_WITHOUT_LABEL_ROWS_SQL = (
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in S.REGISTRY_COLUMNS) + " FROM registry WHERE NOT ("
    + " AND ".join(f"coalesce({c} = '{lab}', false)" for c, lab in zip(S.REGISTRY_COLUMNS, S.REGISTRY_LABELS)) + ")")

LIKED_VENUES_SQL = (f"SELECT w.request_id, c.venue_id, c.name, c.address, c.phone, c.lat, c.lon "
                    f"FROM (SELECT DISTINCT request_id, venue_id FROM ({Q.REQUEST_LIKES_QUERY})) w "
                    f"JOIN ({Q.CATALOG_QUERY}) c ON w.venue_id = c.venue_id")


def _store(rows: DataFrame, out_path: str) -> DataFrame:
    """Write a catalogue as Parquet partitioned by province; a crowded province is written by several tasks."""
    placed = rows.withColumn("province", T.first_token("address")).hint("rebalance", "province")
    placed.write.mode("errorifexists").partitionBy("province").parquet(out_path)
    return read_stored_catalog(rows.sparkSession, out_path)


def store_catalog(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Build the catalogue once and store it as Parquet partitioned by province.

    Searches scoped to a province then read only that partition, and the
    WGS84 coordinates are computed once at ingestion instead of per query.
    Returns the stored table.
    """
    return _store(catalog(spark, tables_dir), out_path)


def prepare_catalog(spark: SparkSession, dump_path: str, out_path: str) -> DataFrame:
    """From an XML licence dump to the stored catalogue that searches read. Returns the stored table."""
    return _store(C.venue_catalog(xml_io.read_registry_xml(spark, dump_path)), out_path)


def read_stored_catalog(spark: SparkSession, path: str, provinces: list[str] | None = None) -> DataFrame:
    """The stored catalogue, optionally only some provinces (pruned by partition)."""
    df = spark.read.parquet(path)
    if provinces is not None:
        df = df.where(F.col("province").isin(list(provinces)))
    return df.select(S.CATALOG_COLUMNS)
