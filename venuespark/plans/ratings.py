"""Jobs over likes, users and the item dictionary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.operators import ratings as R
from venuespark.plans import sql_fragments as Q
from venuespark.plans.catalog import catalog
from venuespark.session import work_path
from venuespark.sources.tables import read_if_exists, read_table



@dataclass
class Encoded:
    """Catalogue ids and names, the item dictionary and the encoded stored likes."""

    catalog: DataFrame
    items: DataFrame
    encoded: DataFrame


def encoded_likes(spark: SparkSession, tables_dir: str) -> Encoded:
    cat = catalog(spark, tables_dir, ("venue_id", "name"))
    items = R.item_index(cat)
    parsed = R.parse_ratings(read_table(spark, tables_dir, "ratings"))
    return Encoded(cat, items, R.encode_ratings(parsed, items))


def parsed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored likes as (user, venue key, numeric rating)."""
    return R.parse_ratings(read_table(spark, tables_dir, "ratings"))


def liked_venue_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct venue id of the stored likes with its venue key."""
    return R.venue_keys(read_table(spark, tables_dir, "ratings"))


def user_and_venue_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of the likes and distinct venue keys of the catalogue."""
    return R.distinct_keys(catalog(spark, tables_dir, ("venue_id",)), read_table(spark, tables_dir, "ratings"))


def key_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense numberings of catalogue venue keys (kind item) and of like users (kind user)."""
    items = R.item_index(catalog(spark, tables_dir, ("venue_id",))).select(
        F.lit("item").alias("kind"), F.col("venue_key").alias("key"), F.col("item").cast("bigint").alias("idx"))
    users = R.user_index(read_table(spark, tables_dir, "ratings")).select(
        F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("key"), "idx")
    return items.unionByName(users)


def encoded_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored likes of catalogue venues as (user, item, rating)."""
    return encoded_likes(spark, tables_dir).encoded


def item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item number with its venue key, hyphenated id and a name."""
    e = encoded_likes(spark, tables_dir)
    return R.decode_items(e.items, e.catalog)


def item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like count and mean rating per item with at least one encoded like."""
    e = encoded_likes(spark, tables_dir)
    return R.item_rating_stats(e.encoded).join(e.items, "item").select(
        "item", "venue_key", "n_ratings", "mean_rating")


def training_table_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the catalogue and of the encoded likes."""
    e = encoded_likes(spark, tables_dir)
    a = e.catalog.agg(F.count(F.lit(1)).alias("n")).select(F.lit("catalogue").alias("table"), "n")
    b = e.encoded.agg(F.count(F.lit(1)).alias("n")).select(F.lit("encoded_ratings").alias("table"), "n")
    return a.unionByName(b)


def most_liked(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The k items with the most encoded likes, ties by venue key."""
    e = encoded_likes(spark, tables_dir)
    stats = R.item_rating_stats(e.encoded).join(e.items, "item")
    return R.top_k(stats, [F.col("n_ratings").desc(), F.col("venue_key").asc()], k).select(
        "rank", "venue_key", "n_ratings")


def mean_rating_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting every like by its item's mean rating."""
    e = encoded_likes(spark, tables_dir)
    means = R.item_rating_stats(e.encoded).select("item", F.col("mean_rating").alias("prediction"))
    predicted = e.encoded.select("user_id", "item").distinct().join(means, "item")
    return R.rmse(e.encoded, predicted)


def rating_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded likes labelled train, validation or test (6:2:2, seed 0)."""
    return R.split_ratings(encoded_ratings(spark, tables_dir))


def simulated_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in likes of users 1..500 for catalogue venues, each pair kept with probability 0.2."""
    return R.sample_interactions(catalog(spark, tables_dir, ("venue_id",))).select("venue_id", "user_id", "rating")


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids for every registered user and every like sender."""
    return R.register_users(read_table(spark, tables_dir, "user_registry"),
                            read_table(spark, tables_dir, "ratings"),
                            read_table(spark, tables_dir, "like_requests"))


def register_senders(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    """Assign user ids to like senders and append the new ones once to a user registry.

    The registry at ``registry_path`` starts as a copy of the stored one; when
    it exists already (an earlier run), it is the registry that is extended,
    so rerunning never records a sender twice. Returns the assignment made
    against the registry as it was before this run.
    """
    registry_path = registry_path or work_path(spark, "user_registry")
    current = read_if_exists(lambda: spark.read.parquet(registry_path))
    base = current if current is not None else read_table(spark, tables_dir, "user_registry")
    assigned = R.register_users(base, read_table(spark, tables_dir, "ratings"),
                                read_table(spark, tables_dir, "like_requests")).checkpoint(eager=True)
    if current is None:
        base.select("external_id", "user_id").write.mode("errorifexists").parquet(registry_path)
    assigned.where("is_new").select("external_id", "user_id").write.mode("append").parquet(registry_path)
    return assigned


def request_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One like per venue id listed in each request body."""
    return R.likes_from_json(read_table(spark, tables_dir, "like_requests"))


def all_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored likes plus the likes carried by requests, as a bag."""
    requests = read_table(spark, tables_dir, "like_requests")
    return R.append_ratings(parsed_ratings(spark, tables_dir), requests, users(spark, tables_dir))


def _unrated(spark: SparkSession, tables_dir: str, e: Encoded, items: DataFrame) -> DataFrame:
    """Senders of the last hour paired with those ``items`` that they have not rated themselves.

    Every sender meets every item, so items are dealt into parts and senders go
    to each part: an ordinary join, evenly spread whatever the two sizes are.
    """
    requests = read_table(spark, tables_dir, "like_requests")
    targets = R.recent_senders(requests).join(users(spark, tables_dir), "external_id").select(
        "external_id", "user_id")
    parts = spark.sparkContext.defaultParallelism
    dealt = items.withColumn("part", F.pmod(F.hash("item"), F.lit(parts)))
    pairs = dealt.join(targets.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), "part").drop("part")
    # Only the targets' own likes matter; gather them before deduplicating.
    own = e.encoded.select("user_id", "item").join(targets.select("user_id"), "user_id", "left_semi").distinct()
    return pairs.join(own, ["user_id", "item"], "left_anti")


def unrated_for_recent_senders(spark: SparkSession, tables_dir: str, e: Encoded | None = None) -> DataFrame:
    """For senders of the last hour, every rated item they have not rated themselves."""
    e = e or encoded_likes(spark, tables_dir)
    return _unrated(spark, tables_dir, e, e.encoded.select("item").distinct()).select("external_id", "user_id", "item")


def supported_candidates(spark: SparkSession, tables_dir: str, min_count: int = 25,
                         e: Encoded | None = None) -> DataFrame:
    """Unrated candidates of recent senders whose item has at least ``min_count`` likes."""
    e = e or encoded_likes(spark, tables_dir)
    supported = R.item_rating_stats(e.encoded).select("item", "n_ratings").where(F.col("n_ratings") >= min_count)
    return _unrated(spark, tables_dir, e, supported).select("external_id", "user_id", "item", "n_ratings")


# Reference SQL (DuckDB, stored tables as views) for the jobs above.
PARSED_RATINGS_SQL = Q.PARSED_RATINGS_QUERY

LIKED_VENUE_KEYS_SQL = "SELECT DISTINCT venue_id, replace(venue_id, '-', '') AS venue_key FROM ratings"

USER_AND_VENUE_KEYS_SQL = (
    "SELECT DISTINCT 'user' AS kind, CAST(user_id AS VARCHAR) AS key FROM ratings WHERE user_id IS NOT NULL "
    f"UNION ALL SELECT DISTINCT 'venue' AS kind, replace(venue_id, '-', '') AS key FROM ({Q.CATALOG_QUERY}) "
    "WHERE venue_id IS NOT NULL")

KEY_DICTIONARIES_SQL = (
    f"SELECT 'item' AS kind, venue_key AS key, CAST(item AS BIGINT) AS idx FROM ({Q.ITEMS_QUERY}) "
    "UNION ALL SELECT 'user' AS kind, CAST(user_id AS VARCHAR) AS key, "
    "CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS idx "
    "FROM (SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id FROM ratings WHERE user_id IS NOT NULL)")

ENCODED_RATINGS_SQL = Q.ENCODED_QUERY

ITEM_NAMES_SQL = (
    f"SELECT i.item, i.venue_key, v.venue_id, v.name FROM ({Q.ITEMS_QUERY}) i JOIN ("
    "SELECT venue_key, min(venue_id) AS venue_id, min(name) FILTER (WHERE is_first) AS name FROM ("
    "SELECT replace(venue_id, '-', '') AS venue_key, venue_id, name, "
    "venue_id = min(venue_id) OVER (PARTITION BY replace(venue_id, '-', '')) AS is_first "
    f"FROM ({Q.CATALOG_QUERY})) GROUP BY venue_key) v ON i.venue_key = v.venue_key")

_STATS = f"SELECT item, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ({Q.ENCODED_QUERY}) GROUP BY item"

ITEM_STATS_SQL = (f"SELECT s.item, i.venue_key, s.n_ratings, s.mean_rating FROM ({_STATS}) s "
                  f"JOIN ({Q.ITEMS_QUERY}) i ON s.item = i.item")

TABLE_SIZES_SQL = (f"SELECT 'catalogue' AS \"table\", count(*) AS n FROM ({Q.CATALOG_QUERY}) "
                   f"UNION ALL SELECT 'encoded_ratings' AS \"table\", count(*) AS n FROM ({Q.ENCODED_QUERY})")

MOST_LIKED_SQL = (f"SELECT CAST(rank AS INTEGER) AS rank, venue_key, n_ratings FROM ("
                  f"SELECT venue_key, n_ratings, row_number() OVER (ORDER BY n_ratings DESC, venue_key) AS rank "
                  f"FROM ({ITEM_STATS_SQL})) WHERE rank <= 25")

MEAN_RATING_RMSE_SQL = (f"SELECT count(*) AS n, sqrt(avg(pow(e.rating - s.mean_rating, 2))) AS rmse "
                        f"FROM ({Q.ENCODED_QUERY}) e JOIN ({_STATS}) s ON e.item = s.item")

USERS_SQL = """
WITH known AS (SELECT external_id, CAST(min(user_id) AS BIGINT) AS user_id FROM user_registry GROUP BY external_id),
base AS (SELECT greatest(1000, coalesce(max(u) + 1, 1000)) AS b
         FROM (SELECT CAST(user_id AS BIGINT) AS u FROM user_registry
               UNION ALL SELECT CAST(user_id AS BIGINT) FROM ratings)),
fresh AS (SELECT external_id, min(received_at) AS first_seen FROM like_requests
          WHERE external_id NOT IN (SELECT external_id FROM known) GROUP BY external_id)
SELECT external_id, user_id, false AS is_new FROM known
UNION ALL
SELECT external_id, CAST((SELECT b FROM base) + row_number() OVER (ORDER BY first_seen, external_id) - 1 AS BIGINT),
       true FROM fresh
"""

REQUEST_LIKES_SQL = Q.REQUEST_LIKES_QUERY

ALL_LIKES_SQL = (f"SELECT user_id, venue_key, rating FROM ({Q.PARSED_RATINGS_QUERY}) UNION ALL "
                 f"SELECT u.user_id, replace(l.venue_id, '-', '') AS venue_key, CAST(10 AS DOUBLE) AS rating "
                 f"FROM ({Q.REQUEST_LIKES_QUERY}) l JOIN ({USERS_SQL}) u ON l.external_id = u.external_id")

_TARGETS = ("SELECT DISTINCT external_id FROM like_requests "
            "WHERE received_at >= (SELECT max(received_at) FROM like_requests) - INTERVAL 1 HOUR")

UNRATED_FOR_RECENT_SENDERS_SQL = (
    f"SELECT t.external_id, u.user_id, r.item FROM ({_TARGETS}) t JOIN ({USERS_SQL}) u "
    f"ON t.external_id = u.external_id CROSS JOIN (SELECT DISTINCT item FROM ({Q.ENCODED_QUERY})) r "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({Q.ENCODED_QUERY}) e WHERE e.user_id = u.user_id AND e.item = r.item)")

SUPPORTED_CANDIDATES_SQL = (f"SELECT c.external_id, c.user_id, c.item, s.n_ratings "
                            f"FROM ({UNRATED_FOR_RECENT_SENDERS_SQL}) c JOIN ({_STATS}) s ON c.item = s.item "
                            f"WHERE s.n_ratings >= 25")

TRAINED_ITEMS_SQL = (f"SELECT i.venue_key, i.item, coalesce(s.n_ratings, 0) AS n_ratings, s.mean_rating "
                     f"FROM ({Q.ITEMS_QUERY}) i LEFT JOIN ({_STATS}) s ON i.item = s.item")

_NEW_LIKES = (f"SELECT DISTINCT u.user_id, i.item FROM ({Q.REQUEST_LIKES_QUERY}) l "
              f"JOIN ({USERS_SQL}) u ON l.external_id = u.external_id "
              f"JOIN ({Q.ITEMS_QUERY}) i ON replace(l.venue_id, '-', '') = i.venue_key "
              f"WHERE NOT EXISTS (SELECT 1 FROM ({Q.ENCODED_QUERY}) e WHERE e.user_id = u.user_id AND e.item = i.item)")

REFRESHED_STATS_SQL = (
    f"SELECT s.item, i.venue_key, s.n_ratings, s.mean_rating FROM ("
    f"SELECT item, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ("
    f"SELECT user_id, item, rating FROM ({Q.ENCODED_QUERY}) "
    f"UNION ALL SELECT user_id, item, CAST(10 AS DOUBLE) FROM ({_NEW_LIKES})) GROUP BY item) s "
    f"JOIN ({Q.ITEMS_QUERY}) i ON s.item = i.item")

STREAMED_LIKES_SQL = (
    f"SELECT DISTINCT l.external_id, c.venue_id, CAST(10 AS DOUBLE) AS rating FROM ({Q.REQUEST_LIKES_QUERY}) l "
    f"JOIN (SELECT replace(venue_id, '-', '') AS venue_key, min(venue_id) AS venue_id FROM ({Q.CATALOG_QUERY}) "
    f"GROUP BY 1) c ON replace(l.venue_id, '-', '') = c.venue_key")
