"""Venues that gain likers from week to week, kept current while like requests arrive.

Each micro-batch stores who liked what in which week, and then ranks again the weeks that it changed: those of its requests and the ones
after them, which are compared with them. So a late request corrects weeks that were reported before. As in the likes stream, a
batch writes only to folders of its own number, which a replay rewrites with the same rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.functions import text as T
from venuespark.operators import ratings as R

LIKERS_SCHEMA = "venue_key string, external_id string, batch bigint, week date"
TRENDS_SCHEMA = "week date, province string, rank int, venue_id string, n_likers bigint, n_before bigint, batch bigint"
WEEKS_SCHEMA = "week date, batch bigint"


def growth(likers: DataFrame) -> DataFrame:
    """``(week, venue_key, n_likers, n_before)`` of ``(week, venue_key, external_id)``: different likers in a week and in the one before."""
    counts = likers.distinct().groupBy("week", "venue_key").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("bigint")
    both = (counts.select("week", "venue_key", F.col("n").alias("now"), none.alias("before"))
            .unionByName(counts.select(F.date_add("week", 7).alias("week"), "venue_key", none.alias("now"), F.col("n").alias("before"))))
    return both.groupBy("week", "venue_key").agg(F.sum("now").alias("n_likers"), F.sum("before").alias("n_before"))


class TrendsState:
    """The folder that the stream keeps current; ``catalog`` has ``venue_id`` and ``address``."""

    def __init__(self, state_dir: str, catalog: DataFrame, k: int = 25):
        keyed = catalog.where(F.col("venue_id").isNotNull()).select(
            T.strip_hyphens("venue_id").alias("venue_key"), "venue_id", T.first_token("address").alias("province"))
        self.venues = keyed.groupBy("venue_key").agg(F.min("venue_id").alias("venue_id"), F.collect_set("province").alias("provinces"))
        self.state_dir, self.k = state_dir.rstrip("/"), k

    def _path(self, table: str, batch_id: int | None = None) -> str:
        return f"{self.state_dir}/{table}" + ("" if batch_id is None else f"/batch={batch_id}")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        received = batch.dropDuplicates(["request_id"]).select("request_id", F.date_trunc("week", "received_at").cast("date").alias("week"))
        likes = R.likes_from_json(batch).select("request_id", "external_id", T.strip_hyphens("venue_id").alias("venue_key"))
        (likes.join(self.venues, "venue_key", "left_semi").join(received, "request_id").select("week", "venue_key", "external_id").distinct()
         .write.mode("overwrite").partitionBy("week").parquet(self._path("likers", batch_id)))
        likers = spark.read.schema(LIKERS_SCHEMA).parquet(self._path("likers")).where(F.col("batch") <= batch_id)

        week = timedelta(days=7)
        new = {r.week for r in likers.where(F.col("batch") == batch_id).select("week").distinct().collect()}  # one row a week
        changed = sorted(new | {w + week for w in new})
        spark.createDataFrame([(w,) for w in changed], "week date").coalesce(1).write.mode("overwrite").parquet(self._path("weeks", batch_id))
        compared = likers.where(F.col("week").isin(sorted({*changed, *(w - week for w in changed)})))
        grown = (growth(compared.select("week", "venue_key", "external_id"))
                 .where(F.col("week").isin(changed) & (F.col("n_likers") > F.col("n_before"))).join(self.venues, "venue_key")
                 .withColumn("province", F.explode("provinces")))
        order = [F.desc(F.col("n_likers") - F.col("n_before")), F.desc("n_likers"), F.asc("venue_key")]
        (R.top_k(grown, order, self.k, per=["week", "province"]).select("week", "province", "rank", "venue_id", "n_likers", "n_before")
         .write.mode("overwrite").parquet(self._path("trends", batch_id)))

    def trends(self, spark: SparkSession) -> DataFrame:
        """``(week, province, rank, venue_id, n_likers, n_before)``: each week as the last batch that changed it ranked it."""
        read = lambda table, schema: spark.read.schema(schema).parquet(self._path(table))
        last = read("weeks", WEEKS_SCHEMA).groupBy("week").agg(F.max("batch").alias("batch"))
        return read("trends", TRENDS_SCHEMA).join(last, ["week", "batch"]).select(
            "week", "province", "rank", "venue_id", "n_likers", "n_before")
