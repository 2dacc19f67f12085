"""Likes, users and item dictionaries around the recommender.

Stored likes are ``(venue_id, user_id, rating text)``. The recommender works on
encoded ratings ``(user_id, item, rating)``, where ``item`` numbers the
catalogue's distinct venue keys (venue id without hyphens) densely from 0 in
key order. Everything here is joins, aggregations and generators; numbering
uses :func:`venuespark.functions.indexing.dense_index`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuespark import schema as S
from venuespark.functions import text as T
from venuespark.functions.indexing import dense_index
from venuespark.functions.plan import fence


def parse_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, venue_key, rating)`` per stored like; unreadable ratings become null."""
    return ratings.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        T.strip_hyphens("venue_id").alias("venue_key"),
        T.parse_decimal("rating").alias("rating"),
    )


def venue_keys(catalog: DataFrame) -> DataFrame:
    """``(venue_id, venue_key)`` for every distinct venue id of a table."""
    return catalog.select("venue_id").distinct().withColumn("venue_key", T.strip_hyphens("venue_id"))


def item_index(catalog: DataFrame) -> DataFrame:
    """The item dictionary ``(venue_key, item)``: distinct keys numbered from 0 in key order."""
    keys = catalog.select(T.strip_hyphens("venue_id").alias("venue_key")).where(
        F.col("venue_key").isNotNull()).distinct()
    return dense_index(keys, ["venue_key"], "item").withColumn("item", F.col("item").cast("int"))


def user_index(ratings: DataFrame) -> DataFrame:
    """``(user_id, idx)``: distinct users numbered from 0 in numeric order."""
    users = ratings.select(F.col("user_id").cast("bigint").alias("user_id")).where(
        F.col("user_id").isNotNull()).distinct()
    return dense_index(users, ["user_id"], "idx")


def distinct_keys(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(kind, key)``: distinct users of the likes and distinct venue keys of the catalogue."""
    users = ratings.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("key"))
    venues = catalog.select(F.lit("venue").alias("kind"), T.strip_hyphens("venue_id").alias("key"))
    return users.where(F.col("key").isNotNull()).distinct().unionByName(
        venues.where(F.col("key").isNotNull()).distinct())


def encode_ratings(parsed: DataFrame, items: DataFrame) -> DataFrame:
    """``(user_id, item, rating)`` for parsed likes of catalogue items with a readable rating.

    A task holds its part of the dictionary and streams the likes past it. Sorting them instead would
    take memory for all likes of a popular venue at once.
    """
    return (parsed.where(F.col("rating").isNotNull())
            .join(items.hint("shuffle_hash"), "venue_key")
            .select("user_id", "item", "rating"))


def item_rating_stats(encoded: DataFrame) -> DataFrame:
    """``(item, n_ratings, mean_rating)`` over encoded ratings; repeated likes count."""
    return encoded.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def decode_items(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(item, venue_key, venue_id, name)``: each item with its catalogue id and a name."""
    per_key = (catalog.select(T.strip_hyphens("venue_id").alias("venue_key"), "venue_id", "name")
               .groupBy("venue_key")
               .agg(F.min(F.struct("venue_id", "name")).alias("_v")))
    return (items.join(per_key, "venue_key")
            .select("item", "venue_key", F.col("_v.venue_id").alias("venue_id"),
                    F.col("_v.name").alias("name")))


def likes_from_json(requests: DataFrame, rating: float = S.LIKE_RATING) -> DataFrame:
    """One like per element of each request body's ``data`` array of strings.

    ``(request_id, position, external_id, venue_id, rating)``. A request
    delivered twice counts once. Bodies that are null, not valid JSON, lack
    ``data`` or whose ``data`` is not an array of strings give nothing.
    """
    once = requests.dropDuplicates(["request_id"])
    v = F.try_parse_json(F.col("body"))
    data = F.try_variant_get(v, "$.data", "variant")
    ids = F.try_variant_get(v, "$.data", "array<string>")
    typed = F.schema_of_variant(data) == "ARRAY<STRING>"
    strings = typed & ~F.exists(ids, lambda x: x.isNull())
    parsed = fence(once.select("request_id", "external_id", F.when(strings, ids).alias("_ids")))
    return parsed.select("request_id", F.posexplode("_ids").alias("position", "venue_id"),
                         "external_id") \
        .select("request_id", F.col("position").cast("int"), "external_id", "venue_id",
                F.lit(float(rating)).alias("rating"))


def lookup_venues(requests: DataFrame, catalog: DataFrame,
                  columns: Sequence[str] = ("venue_id", "name", "address", "phone", "lat", "lon")) -> DataFrame:
    """Catalogue rows of the venues listed in each request (ids compared exactly).

    An id listed twice, or a request delivered twice, does not repeat rows.
    """
    wanted = likes_from_json(requests).select("request_id", "venue_id").distinct()
    return wanted.join(catalog.select(*columns), "venue_id").select("request_id", *columns)


def register_users(user_registry: DataFrame, ratings: DataFrame, requests: DataFrame,
                   start: int = 1000) -> DataFrame:
    """``(external_id, user_id, is_new)`` for every known user and every request sender.

    Known users keep their id (the smallest if recorded with several). New
    senders get consecutive ids from max(start, 1 + the largest id in the
    registry and the likes), in order of their first request, then external id.
    """
    known = user_registry.groupBy("external_id").agg(F.min("user_id").cast("bigint").alias("user_id"))
    largest = (user_registry.select(F.col("user_id").cast("bigint").alias("u"))
               .unionByName(ratings.select(F.col("user_id").cast("bigint").alias("u")))
               .agg(F.greatest(F.lit(start).cast("bigint"),
                               F.coalesce(F.max("u") + 1, F.lit(start).cast("bigint"))).alias("b")))
    senders = (requests.join(known.select("external_id"), "external_id", "left_anti")
               .groupBy("external_id").agg(F.min("received_at").alias("_first")))
    new = dense_index(senders, ["_first", "external_id"], "user_id", start=largest.scalar())
    return (known.withColumn("is_new", F.lit(False))
            .unionByName(new.select("external_id", "user_id", F.lit(True).alias("is_new"))))


def request_likes(requests: DataFrame, users: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Likes carried by requests with the sender's user id and the venue key.

    ``(external_id, user_id, venue_id, venue_key, rating)``; with ``items``,
    only likes of catalogue items are kept and their ``item`` is added.
    """
    likes = likes_from_json(requests).join(users.select("external_id", "user_id"), "external_id")
    likes = likes.withColumn("venue_key", T.strip_hyphens("venue_id"))
    cols = ["external_id", "user_id", "venue_id", "venue_key", "rating"]
    if items is None:
        return likes.select(*cols)
    return likes.join(items, "venue_key").select(*cols, "item")


def new_likes(requests: DataFrame, users: DataFrame, items: DataFrame, encoded: DataFrame,
              rating: float = S.LIKE_RATING) -> DataFrame:
    """``(user_id, item, rating)`` once per sender and item, skipping pairs already rated."""
    pairs = request_likes(requests, users, items).select("user_id", "item").distinct()
    # The stored likes are semi-joined with the (smaller) request pairs first, so the
    # anti join compares against the few stored pairs that can collide.
    stored = encoded.select("user_id", "item").join(pairs, ["user_id", "item"], "left_semi")
    fresh = pairs.join(stored, ["user_id", "item"], "left_anti")
    return fresh.withColumn("rating", F.lit(float(rating)))


def append_ratings(parsed: DataFrame, requests: DataFrame, users: DataFrame,
                   rating: float = S.LIKE_RATING) -> DataFrame:
    """Bag union of parsed stored likes and the requests' likes; nothing is deduplicated."""
    carried = request_likes(requests, users).select(
        "user_id", "venue_key", F.lit(float(rating)).alias("rating"))
    return parsed.select("user_id", "venue_key", "rating").unionByName(carried)


def hash_unit(seed: int, *cols: Column | str) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def split_ratings(encoded: DataFrame, weights: Sequence[float] = (6, 2, 2),
                  names: Sequence[str] = ("train", "validation", "test"), seed: int = 0,
                  out: str = "split") -> DataFrame:
    """Label each row with a set chosen by a hash of (seed, user, item, rating).

    Unlike ``randomSplit`` the choice does not depend on partitioning or order,
    so equal rows land in the same set and reruns agree.
    """
    total = float(sum(weights))
    u = hash_unit(seed, "user_id", "item", "rating")
    label = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        cond = u < edge
        label = F.when(cond, name) if label is None else label.when(cond, name)
    label = F.lit(names[-1]) if label is None else label.otherwise(names[-1])
    return encoded.withColumn(out, label)


def rmse(actual: DataFrame, predicted: DataFrame, keys: Sequence[str] = ("user_id", "item"),
         actual_col: str = "rating", predicted_col: str = "prediction") -> DataFrame:
    """One row ``(n, rmse)``: joined rows and root mean squared error (null when none join)."""
    joined = actual.select(*keys, F.col(actual_col).alias("_a")).join(
        predicted.select(*keys, F.col(predicted_col).alias("_p")), list(keys))
    return joined.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(F.pow(F.col("_a") - F.col("_p"), 2))).alias("rmse"))


def sample_interactions(venues: DataFrame, n_users: int = 500, fraction: float = 0.2,
                        rating: int = 10, seed: int = 0) -> DataFrame:
    """Stand-in likes: each (user 1..n_users, venue) pair kept with probability ``fraction``.

    Users are generated per venue row and filtered before they become rows,
    and the choice hashes only (seed, user, venue), so reruns agree.
    """
    ids = venues.select("venue_id").where(F.col("venue_id").isNotNull()).distinct()
    users = F.sequence(F.lit(1).cast("bigint"), F.lit(n_users).cast("bigint"))
    kept = F.filter(users, lambda u: hash_unit(seed, u, F.col("venue_id")) < fraction)
    return ids.select("venue_id", F.explode(kept).alias("user_id"), F.lit(rating).alias("rating"))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 25, rank: str = "rank",
          per: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (overall or per group), with 1-based ``rank``.

    Per group this is a ``row_number`` window that Spark turns into a group
    limit applied before the shuffle, so no group is ever fully buffered.
    """
    from pyspark.sql import Window

    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k) \
            .withColumn(rank, F.col(rank).cast("int"))
    head = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_senders(requests: DataFrame, window: str = "1 hour") -> DataFrame:
    """Distinct senders of requests received in the last ``window`` of the log."""
    latest = requests.agg(F.max("received_at").alias("m")).scalar()
    return (requests.where(F.col("received_at") >= latest - F.expr(f"INTERVAL {window}"))
            .select("external_id").distinct())
