"""The like-request stream reaches the batch result, also after a restart and a replayed batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from venuespark.operators import ratings as R
from venuespark.plans.ratings import encoded_likes
from venuespark.sources.tables import read_table
from venuespark.streaming import likes as likes_module
from venuespark.streaming.likes import LikesState, start_likes_stream


def _expected(spark, tables, requests):
    e = encoded_likes(spark, tables)
    ids = e.catalog.select(F.translate("venue_id", "-", "").alias("venue_key"), "venue_id") \
        .groupBy("venue_key").agg(F.min("venue_id").alias("venue_id"))
    likes = R.likes_from_json(requests).withColumn("venue_key", F.translate("venue_id", "-", "")).drop("venue_id")
    return sorted((r.external_id, r.venue_id, 10.0) for r in
                  likes.join(ids, "venue_key").select("external_id", "venue_id").distinct().collect())


def test_stream_equals_batch_after_restart_and_replay(spark, small_tables, tmp_path):
    requests = read_table(spark, small_tables, "like_requests")
    inbox = str(tmp_path / "inbox")
    ordered = requests.orderBy("request_id").collect()
    third = len(ordered) // 3
    chunks = [ordered[:third], ordered[third:2 * third], ordered[2 * third:] + ordered[:2]]
    schema = "request_id long, external_id string, body string, received_at timestamp"
    for n, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(inbox, f"part{n}"))
    e = encoded_likes(spark, small_tables)
    state = LikesState(str(tmp_path / "state"), e.items, read_table(spark, small_tables, "user_registry"),
                       read_table(spark, small_tables, "ratings"), e.encoded.checkpoint(eager=True))
    ckpt = str(tmp_path / "ckpt")
    q = start_likes_stream(spark, inbox + "/*", state, ckpt, files_per_batch=1)
    q.awaitTermination()
    first = sorted(tuple(r) for r in state.final_likes(spark, e.catalog).collect())
    assert first == _expected(spark, small_tables, requests)

    restarted = start_likes_stream(spark, inbox + "/*", state, ckpt, files_per_batch=1)
    restarted.awaitTermination()
    assert sorted(tuple(r) for r in state.final_likes(spark, e.catalog).collect()) == first

    users = R.register_users(read_table(spark, small_tables, "user_registry"),
                             read_table(spark, small_tables, "ratings"), requests)
    fresh = R.new_likes(requests, users, e.items, e.encoded)
    batch_stats = R.item_rating_stats(e.encoded.unionByName(fresh.select("user_id", "item", "rating")))
    got = {r.item: (r.n_ratings, r.mean_rating) for r in state.stats(spark).collect()}
    want = {r.item: (r.n_ratings, r.mean_rating) for r in batch_stats.collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] == want[i][0] and abs(got[i][1] - want[i][1]) < 1e-9 for i in want)

    last = spark.createDataFrame(chunks[-1], schema)
    stats_before = sorted(tuple(r) for r in state.stats(spark).drop("batch").collect())
    state.handle(last, 2)
    assert sorted(tuple(r) for r in state.final_likes(spark, e.catalog).collect()) == first
    assert sorted(tuple(r) for r in state.stats(spark).drop("batch").collect()) == stats_before
    users = spark.read.parquet(state.path("users"))
    assert users.groupBy("external_id").count().where("count > 1").count() == 0


def test_batches_read_only_the_users_and_ratings_of_their_senders(spark, tmp_path):
    # Made-up users: 500 known, of whom "u7" sends twice, and a newcomer.
    known = spark.range(500).selectExpr("concat('u', id) as external_id", "id + 2000 as user_id")
    items = spark.createDataFrame([("k1", 0), ("k2", 1)], "venue_key string, item int")
    likes = spark.range(500).selectExpr("id + 2000 as user_id", "0 as item", "10.0D as rating")
    ratings = spark.createDataFrame([(9000,)], "user_id long")
    state = lambda registry, rated: LikesState(str(tmp_path / "state"), items, registry, ratings, rated)

    def batch(*rows):
        return spark.createDataFrame([(n, u, '{"data": ["%s"]}' % v) for n, u, v in rows],
                                     "request_id long, external_id string, body string").withColumn("received_at", F.lit("2024-01-01").cast("timestamp"))

    state(known, likes).handle(batch((1, "u7", "k1"), (2, "new", "k1")), 0)
    later = state(known.limit(0), likes.limit(0))  # what the state knows no longer comes from these tables
    later.handle(batch((3, "u7", "k2"), (4, "u8", "k1"), (5, "newer", "k2")), 1)
    users = {r.external_id: r.user_id for r in spark.read.parquet(later.path("users")).collect()}
    assert users == {"u7": 2007, "new": 9001, "u8": 2008, "newer": 9002}
    assert {r.venue_key: r.n_ratings for r in later.stats(spark).collect()} == {"k1": 501, "k2": 2}
    read = likes_module._buckets_of(batch((6, "u9", "k1")), "external_id", later.path("known_users"), likes_module.KNOWN_SCHEMA)
    assert read.where("external_id = 'u9'").count() == 1 and read.count() < 30


def test_stream_can_retrain_after_each_batch(spark, small_tables, tmp_path):
    from venuespark.operators import recommend as M

    requests = read_table(spark, small_tables, "like_requests")
    inbox = str(tmp_path / "inbox")
    requests.coalesce(1).write.parquet(os.path.join(inbox, "part0"))
    e = encoded_likes(spark, small_tables)
    state = LikesState(str(tmp_path / "state"), e.items, read_table(spark, small_tables, "user_registry"),
                       read_table(spark, small_tables, "ratings"), e.encoded.checkpoint(eager=True), retrain=True,
                       params=M.AlsParams(rank=4, max_iter=3))
    start_likes_stream(spark, inbox + "/*", state, str(tmp_path / "ckpt")).awaitTermination()
    model, items = M.load_model(spark, state.model_path(0))
    added = spark.read.parquet(state.path("added")).select("user_id").distinct()
    known = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"))
    assert added.join(known, "user_id", "left_anti").count() == 0
    assert items.count() == e.items.count()
