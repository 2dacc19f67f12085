"""Answers to searches from a catalogue prepared once, never from the raw registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.operators import geo, matching
from venuespark.operators import ratings as R
from venuespark.plans.catalog import LIKED_VENUES_SQL, read_stored_catalog
from venuespark.plans.geo import NEARBY_VENUES_SQL
from venuespark.plans.text import NAME_SEARCH_SQL
from venuespark.sources.tables import read_table


def answer_searches(spark: SparkSession, tables_dir: str, catalog_path: str) -> DataFrame:
    """``(kind, request_id, venue_id, name, measure)``: the hits of all stored searches in the catalogue at ``catalog_path``.

    ``name`` searches measure the similarity of the name, ``nearby`` ones the distance in km; ``liked`` lists the venues of like requests.
    """
    venues = read_stored_catalog(spark, catalog_path)
    names = matching.fuzzy_search(venues, read_table(spark, tables_dir, "name_queries"))
    points = read_table(spark, tables_dir, "query_points").select("point_id", "lat", "lon")
    near = geo.nearby(venues.select("venue_id", "name", "lat", "lon"), points)
    liked = R.lookup_venues(read_table(spark, tables_dir, "like_requests"), venues, ("venue_id", "name"))
    hits = [("name", names, "query_id", F.col("score")), ("nearby", near, "point_id", F.col("distance_km")),
            ("liked", liked, "request_id", F.lit(None).cast("double"))]
    parts = [df.select(F.lit(kind).alias("kind"), F.col(key).cast("long").alias("request_id"), "venue_id", "name", measure.alias("measure"))
             for kind, df, key, measure in hits]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Reference SQL (DuckDB, stored tables as views): the same searches over the raw registry.
ANSWERED_SEARCHES_SQL = f"""
SELECT 'name' AS kind, query_id AS request_id, venue_id, name, score AS measure FROM ({NAME_SEARCH_SQL})
UNION ALL SELECT 'nearby', point_id, venue_id, name, distance_km FROM ({NEARBY_VENUES_SQL})
UNION ALL SELECT 'liked', request_id, venue_id, name, NULL FROM ({LIKED_VENUES_SQL})"""
