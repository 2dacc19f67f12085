"""Search and text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.operators import matching
from venuespark.operators.text import word_count
from venuespark.plans.catalog import catalog
from venuespark.sources.tables import read_table
from venuespark.plans import sql_fragments as Q


def document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every white-space-separated word over all documents."""
    return word_count(read_table(spark, tables_dir, "documents"))


def name_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each name query, catalogue venues of its province whose name scores above 40."""
    return matching.fuzzy_search(catalog(spark, tables_dir, ("venue_id", "name", "address")), read_table(spark, tables_dir, "name_queries"))


def capped_name_search(spark: SparkSession, tables_dir: str, cap: int = 100_000) -> DataFrame:
    """The name-search result in a fixed order, cut at its first ``cap`` rows."""
    order = [F.col("query_id").asc(), F.col("venue_id").asc(), F.col("score").desc(), F.col("name").asc()]
    return name_search(spark, tables_dir).orderBy(*order).limit(cap)


# Reference SQL (DuckDB, stored tables as views) for the word counts.

WORD_COUNTS_SQL = (f"SELECT word, count(*) AS n FROM (SELECT unnest({Q.tokens('text')}) AS word FROM documents) "
                   f"GROUP BY word")

NAME_SEARCH_SQL = f"""WITH RECURSIVE
venues AS (SELECT venue_id, name, nullif({Q.first_token('address')}, '') AS region FROM ({Q.CATALOG_QUERY})),
q AS (SELECT query_id, query, region FROM name_queries WHERE region IS NOT NULL),
cand AS (SELECT DISTINCT v.name AS a, q.query AS b FROM venues v JOIN q ON v.region = q.region
         WHERE v.name IS NOT NULL AND q.query IS NOT NULL),
pairs AS (SELECT row_number() OVER () AS pid, a, b FROM cand),
{Q.similarity_ctes('pairs')}
SELECT q.query_id, v.venue_id, v.name, s.score
FROM venues v JOIN q ON v.region = q.region JOIN pairs p ON p.a = v.name AND p.b = q.query
JOIN scores s ON s.pid = p.pid WHERE s.score > 40"""

CAPPED_NAME_SEARCH_SQL = (f"SELECT * FROM ({NAME_SEARCH_SQL}) "
                          "ORDER BY query_id, venue_id, score DESC, name LIMIT 100000")
