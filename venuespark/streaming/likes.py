"""Keeping users, likes and venue statistics current from a stream of like requests.

Requests arrive as files read by a Structured Streaming file source. Each
micro-batch is handled in ``foreachBatch``:

1. requests already seen in an earlier batch (same ``request_id``) are dropped;
2. senders first seen in this batch are looked up among the known users; others get
   user ids after every id in use;
3. likes of catalogue venues not stored before become new likes;
4. per-venue counts and means are updated from the stored likes' statistics
   (computed once) and the pairs the stream has added; optionally the model is refit.

When its folder is new, the state takes a snapshot of the known users, the pairs already
rated and the next free user id. Users and pairs are stored in buckets by a hash of the
user, and a batch reads only the buckets of its own senders: it scans neither the whole
registry nor all ratings. From then on the state hands out user ids itself.

Everything a batch writes lives under ``state_dir/<table>/batch=<id>`` and is
derived only from the inputs and from *earlier* batches, and each batch folder
is overwritten as a whole. A batch that is replayed after a failure therefore
rewrites exactly what it wrote before, and a restarted query resumes from its
checkpoint, so restarts and replays leave the same final state. Venues are kept by
their key, as item numbers shift when the catalogue gains or loses a venue.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuespark import schema as S
from venuespark.functions import text as T
from venuespark.functions.indexing import dense_index
from venuespark.operators import ratings as R
from venuespark.operators import recommend as M
from venuespark.sources.tables import read_if_exists
from venuespark.streaming.trends import TrendsState

REQUEST_SCHEMA = "request_id bigint, external_id string, body string, received_at timestamp_ntz"
USERS_SCHEMA = "external_id string, user_id bigint, batch bigint"
LIKES_SCHEMA = "external_id string, user_id bigint, venue_key string, item int, batch bigint"
SEEN_SCHEMA = "request_id bigint, batch bigint"
ADDED_SCHEMA = "user_id bigint, venue_key string, batch bigint"
NEXT_ID_SCHEMA = "next_id bigint, batch bigint"
KNOWN_SCHEMA = "external_id string, user_id bigint, bucket int"
RATED_SCHEMA = "user_id bigint, venue_key string, bucket int"
# A stored state keeps its number of buckets, so this can't change once states exist.
BUCKETS = 256


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    stored = read_if_exists(lambda: spark.read.schema(schema).parquet(path))
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.where(F.col("batch") < batch_id)


def _bucket(user: Column) -> Column:
    return F.pmod(F.xxhash64(user), F.lit(BUCKETS)).cast("int")


def _store_buckets(rows: DataFrame, user: str, path: str) -> None:
    """Store ``rows`` in buckets of users; a bucket with very many rows is written by several tasks."""
    (rows.withColumn("bucket", _bucket(F.col(user))).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def _buckets_of(users: DataFrame, user: str, path: str, schema: str) -> DataFrame:
    """The rows stored at ``path`` in the buckets that ``users`` fall in; the others are not read."""
    wanted = [r.bucket for r in users.select(_bucket(F.col(user)).alias("bucket")).distinct().collect()]  # BUCKETS at most
    return users.sparkSession.read.schema(schema).parquet(path).where(F.col("bucket").isin(wanted))


class LikesState:
    """The stored inputs and the state folder a likes stream keeps current."""

    def __init__(self, state_dir: str, items: DataFrame, user_registry: DataFrame,
                 ratings: DataFrame, encoded: DataFrame, retrain: bool = False,
                 params: M.AlsParams = M.AlsParams(), start: int = 1000):
        self.state_dir = state_dir.rstrip("/")
        self.items, self.user_registry, self.ratings = items, user_registry, ratings
        self.encoded, self.retrain, self.params, self.start = encoded, retrain, params, start

    def path(self, table: str) -> str:
        return f"{self.state_dir}/{table}"

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch={batch_id}")

    def _once(self, spark: SparkSession, table: str, write: Callable[[str], None]) -> None:
        """Have ``write`` store a table that this state lacks or that was left unfinished."""
        if read_if_exists(lambda: spark.read.text(f"{self.path(table)}/_SUCCESS")) is None:
            write(self.path(table))

    def _take_snapshot(self, spark: SparkSession) -> None:
        """Store what later batches look up, unless an earlier run of this state has done so."""
        ids = lambda df: df.select(F.col("user_id").cast("bigint").alias("user_id"))
        known = self.user_registry.groupBy("external_id").agg(F.min("user_id").cast("bigint").alias("user_id"))
        self._once(spark, "known_users", lambda path: _store_buckets(known, "external_id", path))
        rated = self.encoded.join(self.items, "item").select(F.col("user_id").cast("bigint"), "venue_key").distinct()
        self._once(spark, "rated", lambda path: _store_buckets(rated, "user_id", path))
        free = (ids(self.user_registry).unionByName(ids(self.ratings))
                .agg(F.greatest(F.lit(self.start).cast("bigint"), F.max("user_id") + 1).alias("next_id")))
        self._once(spark, "next_id/batch=-1", lambda path: free.withColumn("batch", F.lit(-1)).write.mode("overwrite").parquet(path))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._take_snapshot(spark)
        seen = _earlier(spark, self.path("requests"), SEEN_SCHEMA, batch_id)
        requests = batch.dropDuplicates(["request_id"]).join(seen.select("request_id"), "request_id", "left_anti")
        requests = requests.checkpoint(eager=True)
        self._write(requests.select("request_id", F.lit(batch_id).alias("batch")), "requests", batch_id)

        earlier_users = _earlier(spark, self.path("users"), USERS_SCHEMA, batch_id)
        senders = (requests.join(earlier_users.select("external_id"), "external_id", "left_anti")
                   .groupBy("external_id").agg(F.min("received_at").alias("_first")).checkpoint(eager=True))
        known = (_buckets_of(senders, "external_id", self.path("known_users"), KNOWN_SCHEMA)
                 .join(senders, "external_id", "left_semi").select("external_id", "user_id"))
        next_id = _earlier(spark, self.path("next_id"), NEXT_ID_SCHEMA, batch_id).agg(F.max("next_id")).first()[0]
        fresh_users = dense_index(senders.join(known, "external_id", "left_anti"), ["_first", "external_id"], "user_id",
                                  start=next_id).select("external_id", "user_id")
        self._write(known.unionByName(fresh_users).withColumn("batch", F.lit(batch_id)), "users", batch_id)
        self._write(fresh_users.agg(F.greatest(F.lit(next_id), F.max("user_id") + 1).alias("next_id"))
                    .withColumn("batch", F.lit(batch_id)), "next_id", batch_id)
        users = _earlier(spark, self.path("users"), USERS_SCHEMA, batch_id + 1).select("external_id", "user_id")

        earlier_likes = _earlier(spark, self.path("likes"), LIKES_SCHEMA, batch_id)
        likes = (R.likes_from_json(requests).join(users, "external_id")
                 .withColumn("venue_key", T.strip_hyphens("venue_id"))
                 .join(self.items, "venue_key")
                 .select("external_id", "user_id", "venue_key", "item").distinct()
                 .join(earlier_likes.select("external_id", "venue_key"), ["external_id", "venue_key"], "left_anti"))
        self._write(likes.withColumn("batch", F.lit(batch_id)), "likes", batch_id)

        # Pairs this batch adds to the ratings: new to the stored likes and to earlier batches.
        # Rated pairs are semi-joined with the (small) batch pairs, so that they need no shuffle.
        pairs = likes.select("user_id", "venue_key").distinct().checkpoint(eager=True)
        rated = (_buckets_of(pairs, "user_id", self.path("rated"), RATED_SCHEMA)
                 .join(pairs, ["user_id", "venue_key"], "left_semi").select("user_id", "venue_key"))
        earlier_added = _earlier(spark, self.path("added"), ADDED_SCHEMA, batch_id)
        added = (pairs.join(rated, ["user_id", "venue_key"], "left_anti")
                 .join(earlier_added.select("user_id", "venue_key"), ["user_id", "venue_key"], "left_anti"))
        self._write(added.withColumn("batch", F.lit(batch_id)), "added", batch_id)

        all_added = spark.read.schema(ADDED_SCHEMA).parquet(self.path("added")).where(F.col("batch") <= batch_id)
        delta = all_added.groupBy("venue_key").agg(F.count(F.lit(1)).alias("n"),
                                                   (F.count(F.lit(1)) * S.LIKE_RATING).alias("total"))
        stats = (self.base_stats(spark).unionByName(delta).groupBy("venue_key")
                 .agg(F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
                 .join(self.items, "venue_key"))
        stats.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(self.path("stats"))
        if self.retrain:
            combined = self.encoded.select("user_id", "item", "rating").unionByName(
                all_added.join(self.items, "venue_key").select("user_id", "item", F.lit(S.LIKE_RATING).alias("rating")))
            model = M.train(combined, self.params)
            # Each batch's model has its own folder, which only a replay of that batch rewrites.
            M.save_model(model, self.items, self.model_path(batch_id), self.params, replace=True)

    def model_path(self, batch_id: int) -> str:
        """Where the model refitted after ``batch_id`` is stored."""
        return f"{self.path('model')}/batch={batch_id}"

    def base_stats(self, spark: SparkSession) -> DataFrame:
        """Per-venue count and rating total of the stored likes, written once and reused."""
        path = self.path("base_stats")
        stored = read_if_exists(lambda: spark.read.text(f"{path}/_SUCCESS"))
        if stored is None:
            R.item_rating_stats(self.encoded).join(self.items, "item").select(
                "venue_key", F.col("n_ratings").alias("n"), (F.col("mean_rating") * F.col("n_ratings")).alias("total")
            ).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def final_likes(self, spark: SparkSession, catalog: DataFrame) -> DataFrame:
        """``(external_id, venue_id, rating)``: every distinct stored stream like, hyphenated id."""
        likes = spark.read.schema(LIKES_SCHEMA).parquet(self.path("likes"))
        ids = catalog.select(T.strip_hyphens("venue_id").alias("venue_key"), "venue_id") \
            .groupBy("venue_key").agg(F.min("venue_id").alias("venue_id"))
        return (likes.select("external_id", "venue_key").distinct().join(ids, "venue_key")
                .select("external_id", "venue_id", F.lit(S.LIKE_RATING).alias("rating")))

    def stats(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("stats"))


def start_likes_stream(spark: SparkSession, requests_dir: str, state: LikesState | TrendsState, checkpoint: str,
                       file_glob: str = "*.parquet", files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream over request files in ``requests_dir``; returns the running query."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(requests_dir).select(
        "request_id", "external_id", "body", F.col("received_at").cast("timestamp"))
    writer = stream.writeStream.foreachBatch(state.handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
