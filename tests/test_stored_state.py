"""What jobs store is carried on by later runs: ratings, users, the served model and the state of a stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from venuespark.operators import recommend as M
from venuespark.plans import recommend as P
from venuespark.plans.streaming import likes_from_stream
from venuespark.streaming.likes import LikesState


def test_refreshing_twice_adds_each_new_like_once(spark, small_tables, tmp_path):
    out = str(tmp_path / "recommender")
    stored = lambda: spark.read.parquet(f"{out}/ratings")
    versions = lambda: spark.read.parquet(f"{out}/served").count()
    P.train_recommender(spark, small_tables, out)
    trained = stored().count()
    first = {tuple(r) for r in P.refresh_with_new_likes(spark, small_tables, out).collect()}
    refreshed = stored().count()
    assert refreshed > trained and versions() == 2
    assert {tuple(r) for r in P.refresh_with_new_likes(spark, small_tables, out).collect()} == first
    assert stored().count() == refreshed and versions() == 3
    model, _ = M.load_served_model(spark, out)
    users = stored().select(F.col("user_id").cast("int").alias("id")).distinct()
    assert users.join(model.userFactors, "id", "left_anti").isEmpty()

    recommended = P.recommendations_for_senders(spark, small_tables, out_dir=out)
    assert recommended.count() > 0
    assert stored().count() == refreshed
    registry = spark.read.parquet(f"{out}/user_registry")
    senders = spark.read.parquet(f"{small_tables}/like_requests.parquet").select("external_id").distinct()
    assert senders.where("external_id is not null").join(registry, "external_id", "left_anti").isEmpty()


def test_stream_credits_the_same_venues_when_item_numbers_shift(spark, tmp_path):
    def state(keys: list[str]) -> LikesState:
        items = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "venue_key string, item int")
        known = spark.createDataFrame([("a", 1000)], "external_id string, user_id long")
        likes = spark.createDataFrame([("k5", 7, "10")], "venue_id string, user_id long, rating string")
        encoded = spark.createDataFrame([(7, keys.index("k5"), 10.0)], "user_id long, item int, rating double")
        return LikesState(str(tmp_path / "state"), items, known, likes, encoded)

    def request(n: int, venue: str):
        row = (n, "a", '{"data": ["%s"]}' % venue)
        return spark.createDataFrame([row], "request_id long, external_id string, body string").withColumn(
            "received_at", F.lit("2024-01-01").cast("timestamp"))

    state(["k5", "k9"]).handle(request(1, "k5"), 0)
    later = state(["k1", "k5", "k9"])
    later.handle(request(2, "k9"), 1)
    assert {r.venue_key: r.n_ratings for r in later.stats(spark).collect()} == {"k5": 2, "k9": 1}


def test_stream_reads_a_table_of_part_files(spark, small_tables, tmp_path):
    tables = str(tmp_path / "tables")
    for name in ("registry", "ratings", "user_registry"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    spark.read.parquet(f"{small_tables}/like_requests.parquet").repartition(3).write.parquet(f"{tables}/like_requests.parquet")
    rows = lambda at: sorted(tuple(r) for r in likes_from_stream(spark, at).collect())
    assert rows(tables) == rows(small_tables) != []
