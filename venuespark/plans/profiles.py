"""One stored document per venue, so that an app can show it after a single lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.functions import text as T
from venuespark.operators import prices
from venuespark.operators import ratings as R
from venuespark.operators.versions import latest_versions
from venuespark.session import work_path
from venuespark.sources.tables import read_table

# Stored documents keep the number of buckets they were written with, so it can't change once there are any.
BUCKETS = 256


def profiles(venues: DataFrame, ratings: DataFrame, reviews: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Each row of ``venues`` with its likers, its review score and its menu.

    Rows belong together if their venue ids are equal without hyphens. Each table is reduced to one row per venue before it is
    joined. Repeated likes and prices change nothing; an item has its lowest readable price. A venue that no other table knows has no
    likes, no reviews, a null score and an empty menu.
    """
    key = T.strip_hyphens("venue_id").alias("venue_key")
    likers = (R.parse_ratings(ratings).where(F.col("rating").isNotNull() & F.col("user_id").isNotNull()).select("venue_key", "user_id").distinct()
              .groupBy("venue_key").agg(F.count("*").alias("n_likers")))
    scores = reviews.groupBy(key).agg(F.count("score").alias("n_reviews"), F.avg("score").alias("mean_score"))
    items = prices.parse_prices(price_rows).groupBy(key, "menu_name").agg(F.min("price").alias("price"))
    menus = items.groupBy("venue_key").agg(F.array_sort(F.collect_list(F.struct("menu_name", "price"))).alias("menu"))
    found = venues.select("venue_id", "name", "address", "phone", "lat", "lon", key)
    for part in (likers, scores, menus):
        found = found.join(part, "venue_key", "left")
    return (found.drop("venue_key").fillna(0, ["n_likers", "n_reviews"])
            .withColumn("menu", F.coalesce("menu", F.array().cast(menus.schema["menu"].dataType))))


def _bucket(venue_id: Column) -> Column:
    return F.pmod(F.xxhash64(venue_id), F.lit(BUCKETS)).cast("int")


def venue_profiles(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store a document for each current venue at ``out_path``, in buckets by venue id, and return them all."""
    out_path = out_path or work_path(spark, "venue_profiles")
    found = profiles(latest_versions(read_table(spark, tables_dir, "licence_log")), read_table(spark, tables_dir, "ratings"),
                     read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "price_rows"))
    (found.withColumn("bucket", _bucket(F.col("venue_id"))).repartition("bucket").sortWithinPartitions("bucket", "venue_id")
     .write.partitionBy("bucket").parquet(out_path))
    return spark.read.parquet(out_path).drop("bucket")


def venue_profile(spark: SparkSession, path: str, venue_id: str) -> DataFrame:
    """The document of one venue; only its bucket is read."""
    bucket = spark.range(1).select(_bucket(F.lit(venue_id))).first()[0]
    stored = spark.read.parquet(path)
    return stored.where((F.col("bucket") == bucket) & (F.col("venue_id") == venue_id)).drop("bucket")
