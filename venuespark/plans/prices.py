"""Price table, chain exclusion, listing matching and menu extraction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.operators import geo, matching, prices
from venuespark.plans.catalog import catalog
from venuespark.plans.geo import NEARBY_VENUES_SQL
from venuespark.session import work_path
from venuespark.sources.ledger import Ledger
from venuespark.sources.tables import read_table
from venuespark.plans import sql_fragments as Q


def parsed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prices with a numeric price column."""
    return prices.parse_prices(read_table(spark, tables_dir, "price_rows"))


def independent_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue venues whose name contains no chain brand."""
    return matching.exclude_chains(catalog(spark, tables_dir, ("venue_id", "name")), read_table(spark, tables_dir, "chains")) \
        .select("venue_id", "name")


def venue_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue venue's search keyword."""
    return matching.search_keyword(catalog(spark, tables_dir, ("venue_id", "name", "address")))


def unpriced_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue venues with no stored price row."""
    return prices.pending_venues(catalog(spark, tables_dir, ("venue_id",)), read_table(spark, tables_dir, "price_rows"))


def catalog_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored menu rows of every catalogue venue, at most 100 each."""
    return prices.lookup_prices(read_table(spark, tables_dir, "price_rows"), catalog(spark, tables_dir, ("venue_id",)))


def listing_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each venue's best-matching search listing, when one scores at least 50."""
    keywords = matching.search_keyword(catalog(spark, tables_dir, ("venue_id", "name", "address")))
    return matching.best_match(keywords, read_table(spark, tables_dir, "listings"))


def page_menus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu items extracted from every stored menu page."""
    return prices.extract_menu(read_table(spark, tables_dir, "menu_pages"))


def new_price_rows(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Price pending independent venues from their matched pages and append them to a price table."""
    return prices.build_price_table(
        spark, catalog(spark, tables_dir, ("venue_id", "name", "address")), read_table(spark, tables_dir, "price_rows"),
        read_table(spark, tables_dir, "chains"), read_table(spark, tables_dir, "listings"),
        read_table(spark, tables_dir, "menu_pages"), table_path or work_path(spark, "price_table"))


# Reference SQL (DuckDB, stored tables as views) for the jobs above.

_BARE = f"regexp_replace(regexp_replace(price_text, '[,\"원]', '', 'g'), '^[{Q.WS}]+|[{Q.WS}]+$', '', 'g')"
PARSED_PRICES_SQL = (f"SELECT venue_id, menu_name, price_text, "
                     f"CASE WHEN regexp_full_match({_BARE}, '[0-9]+') THEN TRY_CAST({_BARE} AS BIGINT) END AS price "
                     f"FROM price_rows")

INDEPENDENT_VENUES_SQL = (f"SELECT venue_id, name FROM ({Q.CATALOG_QUERY}) c "
                          f"WHERE NOT EXISTS (SELECT 1 FROM chains b WHERE contains(c.name, b.brand))")

VENUE_KEYWORDS_SQL = (f"SELECT venue_id, name, {Q.tokens('address')}[3] || ' ' || name AS keyword "
                      f"FROM ({Q.CATALOG_QUERY}) WHERE {Q.tokens('address')}[3] IS NOT NULL AND name IS NOT NULL")

UNPRICED_VENUES_SQL = (f"SELECT DISTINCT venue_id FROM ({Q.CATALOG_QUERY}) "
                       f"WHERE venue_id NOT IN (SELECT venue_id FROM price_rows)")

CATALOG_PRICES_SQL = (f"SELECT venue_id, menu_name, price_text FROM ("
                      f"SELECT p.*, row_number() OVER (PARTITION BY venue_id ORDER BY menu_name NULLS FIRST, "
                      f"price_text NULLS FIRST) AS n FROM price_rows p "
                      f"WHERE venue_id IN (SELECT venue_id FROM ({Q.CATALOG_QUERY}))) WHERE n <= 100")

PRICE_ROWS_TWICE_SQL = ("SELECT venue_id, menu_name, price_text FROM price_rows "
                        "UNION ALL SELECT venue_id, menu_name, price_text FROM price_rows")


def venue_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue venue with stored prices: item count, priced count, min, max and mean price."""
    ids = catalog(spark, tables_dir, ("venue_id",)).distinct()
    parsed = prices.parse_prices(read_table(spark, tables_dir, "price_rows")).join(ids, "venue_id", "left_semi")
    return parsed.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count("price").alias("n_priced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.avg("price").alias("mean_price"))


VENUE_PRICE_SUMMARY_SQL = (f"SELECT venue_id, count(*) AS n_items, count(price) AS n_priced, min(price) AS min_price, "
                           f"max(price) AS max_price, avg(price) AS mean_price FROM ({PARSED_PRICES_SQL}) "
                           f"WHERE venue_id IN (SELECT venue_id FROM ({Q.CATALOG_QUERY})) GROUP BY venue_id")

LISTING_MATCHES_SQL = f"""WITH RECURSIVE
kw AS (SELECT DISTINCT venue_id, {Q.tokens('address')}[3] || ' ' || name AS keyword FROM ({Q.CATALOG_QUERY})
       WHERE {Q.tokens('address')}[3] IS NOT NULL AND name IS NOT NULL),
ls AS (SELECT DISTINCT venue_id, candidate_id, position, title FROM listings),
cand AS (SELECT DISTINCT l.title AS a, k.keyword AS b FROM kw k JOIN ls l ON k.venue_id = l.venue_id
         WHERE l.title IS NOT NULL),
pairs AS (SELECT row_number() OVER () AS pid, a, b FROM cand),
{Q.similarity_ctes('pairs')},
hits AS (SELECT k.venue_id, l.candidate_id, l.position, l.title, s.score
         FROM kw k JOIN ls l ON k.venue_id = l.venue_id JOIN pairs p ON p.a = l.title AND p.b = k.keyword
         JOIN scores s ON s.pid = p.pid WHERE s.score >= 50)
SELECT venue_id, candidate_id, position, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY score DESC, position, candidate_id, title) AS rn
  FROM hits) WHERE rn = 1"""


def nearby_menu_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each query point, what every menu item costs within 2 km, and which venue sells it cheapest."""
    stored = read_table(spark, tables_dir, "price_rows")
    # Only venues with a readable price are spread to the points near them.
    venues = catalog(spark, tables_dir, ("venue_id", "lat", "lon")).join(
        prices.lowest_prices(stored).select("venue_id"), "venue_id", "left_semi").distinct()
    points = read_table(spark, tables_dir, "query_points").select("point_id", "lat", "lon")
    return prices.menu_prices_nearby(geo.nearby(venues, points), stored)


NEARBY_MENU_PRICES_SQL = f"""
SELECT point_id, menu_name, count(*) AS n_venues, min(price) AS min_price,
       arg_min(venue_id, {{'price': price, 'venue_id': venue_id}}) AS cheapest_venue_id
FROM (SELECT DISTINCT point_id, venue_id FROM ({NEARBY_VENUES_SQL})) JOIN
     (SELECT venue_id, menu_name, min(price) AS price FROM ({PARSED_PRICES_SQL}) WHERE price IS NOT NULL GROUP BY ALL) USING (venue_id)
GROUP BY point_id, menu_name"""


def refresh_prices(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replace the stored menus of venues priced earlier by those of their latest pages, and report what this changed.

    The price table is kept in ``state_dir``, starting from the stored price rows; venues without a new menu keep their rows.
    Each run goes on from the last one's table, so running again over the same pages reports nothing.
    """
    ledger = Ledger(spark, state_dir or work_path(spark, "current_prices"), "changes long")
    runs, folder = ledger.runs(), ledger.new_folder()
    stored = ledger.read("prices", runs[-1:])
    stored = read_table(spark, tables_dir, "price_rows").select(*prices.PRICE_COLUMNS) if stored is None else stored
    prices.current_menus(catalog(spark, tables_dir, ("venue_id", "name", "address")), stored, read_table(spark, tables_dir, "listings"),
                         read_table(spark, tables_dir, "menu_pages")).write.parquet(f"{folder}/menus")
    current = spark.read.parquet(f"{folder}/menus")
    prices.menu_changes(stored, current).write.parquet(f"{folder}/changes")
    stored.join(current, "venue_id", "left_anti").unionByName(current).write.parquet(f"{folder}/prices")
    changes = spark.read.parquet(f"{folder}/changes")
    ledger.finish(folder, len(runs) + 1, changes=changes.count())
    return changes
