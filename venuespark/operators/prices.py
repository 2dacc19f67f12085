"""Menu prices: parsing stored prices, extracting menus from pages, pricing pending venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.functions import html as H
from venuespark.functions import text as T
from venuespark.operators import matching
from venuespark.operators.ratings import top_k
from venuespark.session import ship_package
from venuespark.sources import csv as csv_io

PRICE_COLUMNS = ["venue_id", "menu_name", "price_text"]


def price_value(text_col) -> F.Column:
    """Price text to an integer: commas, quotes and 원 removed, trimmed, digits only, else null."""
    bare = F.regexp_replace(text_col, '[,"원]', "")
    bare = F.regexp_replace(bare, f"^[{T.WHITE_SPACE_CLASS}]+|[{T.WHITE_SPACE_CLASS}]+$", "")
    return F.when(bare.rlike("^[0-9]+$"), bare.try_cast("bigint"))


def parse_prices(prices: DataFrame) -> DataFrame:
    """Stored prices with a numeric ``price``; the name and text are never altered."""
    return prices.withColumn("price", price_value(F.col("price_text")))


def pending_venues(catalog: DataFrame, priced: DataFrame) -> DataFrame:
    """Distinct catalogue venue ids with no row in the stored price table."""
    return (catalog.select("venue_id").distinct()
            .join(priced.select("venue_id"), "venue_id", "left_anti"))


def lookup_prices(prices: DataFrame, catalog: DataFrame, limit: int = 100) -> DataFrame:
    """Stored menu rows of every catalogue venue, at most ``limit`` per venue.

    The cap is a per-venue row limit that Spark applies before the shuffle as
    well as after, so a venue with very many rows never lands whole in one task.
    """
    ids = catalog.select("venue_id").distinct()
    rows = prices.select(*PRICE_COLUMNS).join(ids, "venue_id", "left_semi")
    capped = top_k(rows, [F.col("menu_name").asc_nulls_first(), F.col("price_text").asc_nulls_first()],
                   limit, "_n", per=["venue_id"])
    return capped.select(*PRICE_COLUMNS)


def lowest_prices(prices: DataFrame) -> DataFrame:
    """``(venue_id, menu_name, price)``: the lowest readable price of each item that a venue sells."""
    return (parse_prices(prices).where(F.col("price").isNotNull())
            .groupBy("venue_id", "menu_name").agg(F.min("price").alias("price")))


def menu_prices_nearby(near: DataFrame, prices: DataFrame) -> DataFrame:
    """``(point_id, menu_name, n_venues, min_price, cheapest_venue_id)`` for pairs ``(point_id, venue_id)`` of nearby venues.

    A venue counts once for each item, with its lowest price; on ties the smallest venue id is the cheapest.
    """
    cheapest = F.min(F.struct("price", "venue_id"))
    return (near.select("point_id", "venue_id").distinct().join(lowest_prices(prices), "venue_id")
            .groupBy("point_id", "menu_name").agg(F.count("*").alias("n_venues"), cheapest.alias("c"))
            .select("point_id", "menu_name", "n_venues", F.col("c.price").alias("min_price"), F.col("c.venue_id").alias("cheapest_venue_id")))


def extract_menu(pages: DataFrame) -> DataFrame:
    """``(candidate_id, fetched_at, item_index, menu_name, price_text)`` per item of each page."""
    ship_package(pages.sparkSession)
    items = pages.select("candidate_id", "fetched_at", F.explode(H.menu_items_column(F.col("html"))).alias("_m"))
    return items.select("candidate_id", "fetched_at", F.col("_m.item_index").alias("item_index"),
                        F.col("_m.menu_name").alias("menu_name"), F.col("_m.price_text").alias("price_text"))


def latest_pages(pages: DataFrame, candidates: DataFrame) -> DataFrame:
    """The latest fetch of each wanted candidate's page."""
    wanted = pages.join(candidates.select("candidate_id").distinct(), "candidate_id", "left_semi")
    latest = wanted.groupBy("candidate_id").agg(F.max("fetched_at").alias("fetched_at"))
    return wanted.join(latest, ["candidate_id", "fetched_at"]).dropDuplicates(["candidate_id", "fetched_at"])


def price_pending_venues(catalog: DataFrame, priced: DataFrame, brands: DataFrame,
                         listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Menu items for catalogue venues not yet priced and not of a chain.

    Each such venue's keyword is matched against its listings; the match's
    latest stored page is parsed into items. Output ``(venue_id, candidate_id,
    item_index, menu_name, price_text, price)``.
    """
    pending = pending_venues(catalog, priced)
    rows = catalog.join(pending, "venue_id", "left_semi")
    independent = matching.exclude_chains(rows, brands)
    keywords = matching.search_keyword(independent)
    matches = matching.best_match(keywords, listings)
    menus = extract_menu(latest_pages(pages, matches))
    items = matches.select("venue_id", "candidate_id").join(menus, "candidate_id")
    return items.select("venue_id", "candidate_id", "item_index", "menu_name", "price_text",
                        price_value(F.col("price_text")).alias("price"))


def current_menus(catalog: DataFrame, stored: DataFrame, listings: DataFrame, pages: DataFrame) -> DataFrame:
    """``(venue_id, menu_name, price_text)``: what the latest page of each venue with ``stored`` prices offers now."""
    venues = catalog.join(stored.select("venue_id"), "venue_id", "left_semi")
    matches = matching.best_match(matching.search_keyword(venues), listings).select("venue_id", "candidate_id")
    menus = matches.join(extract_menu(latest_pages(pages, matches)), "candidate_id")
    return menus.select("venue_id", T.strip_white_space("menu_name").alias("menu_name"), "price_text")


def menu_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """``(venue_id, menu_name, change, old_price, new_price)``: items that were added, removed or repriced.

    Only venues with rows in both tables are compared. Names count without white space at their ends, and an item has the
    lowest price that its rows give; no readable price differs from any price.
    """
    def items(rows: DataFrame, others: DataFrame, new: bool) -> DataFrame:
        shared = parse_prices(rows).join(others.select("venue_id"), "venue_id", "left_semi")
        return shared.select("venue_id", T.strip_white_space("menu_name").alias("menu_name"), "price", F.lit(new).alias("new"))

    new = F.col("new")
    both = (items(stored, current, False).unionByName(items(current, stored, True)).groupBy("venue_id", "menu_name")
            .agg(F.bool_or(~new).alias("was"), F.bool_or(new).alias("is"), F.min(F.when(~new, F.col("price"))).alias("old_price"),
                 F.min(F.when(new, F.col("price"))).alias("new_price")))
    change = (F.when(~F.col("was"), "added").when(~F.col("is"), "removed")
              .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "repriced"))
    return both.select("venue_id", "menu_name", change.alias("change"), "old_price", "new_price").where(F.col("change").isNotNull())


def build_price_table(spark: SparkSession, catalog: DataFrame, priced: DataFrame, brands: DataFrame,
                      listings: DataFrame, pages: DataFrame, table_path: str) -> DataFrame:
    """Price pending venues and append their items to the CSV price table at ``table_path``.

    Venues already in ``priced`` or in the table at ``table_path`` (from an
    earlier, possibly interrupted, run) are skipped, so a rerun never prices a
    venue twice. Returns the newly priced items, read back from what was written.
    """
    done = csv_io.read_csv_if_exists(spark, table_path, PRICE_COLUMNS)
    already = priced.select("venue_id") if done is None else priced.select("venue_id").unionByName(
        done.select("venue_id"))
    items = price_pending_venues(catalog, already, brands, listings, pages)
    stage = items.checkpoint(eager=True)
    csv_io.append_csv(stage.select(*PRICE_COLUMNS), table_path)
    return stage
