"""Dictionaries, user registration, likes parsing, splits and sampling."""

from __future__ import annotations

from pyspark.sql import functions as F

from venuespark.functions.indexing import dense_index
from venuespark.operators import ratings as R

REQUESTS = "request_id long, external_id string, body string, received_at timestamp"


def test_dense_index_ignores_partitioning(spark):
    keys = [f"k{i:05d}" for i in range(3000)]
    a = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    b = spark.createDataFrame([(k,) for k in reversed(keys)], "key string").repartition(3)
    ia = {r.key: r.idx for r in dense_index(a, ["key"]).collect()}
    ib = {r.key: r.idx for r in dense_index(b, ["key"]).collect()}
    assert ia == ib == {k: i for i, k in enumerate(keys)}


def test_register_users_numbering(spark):
    import datetime as dt

    t = dt.datetime(2021, 1, 1)
    empty_reg = spark.createDataFrame([], "external_id string, user_id long")
    empty_ratings = spark.createDataFrame([], "venue_id string, user_id long, rating string")
    req = spark.createDataFrame([(1, "b", "{}", t + dt.timedelta(hours=1)), (2, "a", "{}", t + dt.timedelta(hours=2)),
                                 (3, "c", "{}", t + dt.timedelta(hours=1))], REQUESTS)
    got = {r.external_id: (r.user_id, r.is_new) for r in R.register_users(empty_reg, empty_ratings, req).collect()}
    assert got == {"b": (1000, True), "c": (1001, True), "a": (1002, True)}
    reg = spark.createDataFrame([("a", 1500), ("a", 1400), ("x", 1001)], "external_id string, user_id long")
    ratings = spark.createDataFrame([("v", 1600, "10")], "venue_id string, user_id long, rating string")
    got = {r.external_id: (r.user_id, r.is_new) for r in R.register_users(reg, ratings, req).collect()}
    assert got == {"a": (1400, False), "x": (1001, False), "b": (1601, True), "c": (1602, True)}


def test_likes_from_json_dirty_bodies(spark):
    import datetime as dt

    t = dt.datetime(2021, 1, 1)
    # Made-up request bodies for the test, including deliberately broken JSON.
    bodies = [
        (1, '{"data": ["3010000-104-2013-00001", " 3010000-104-2013-00002", "3010000-104-2013-00001"]}'),
        (1, '{"data": ["3010000-104-2013-00001", " 3010000-104-2013-00002", "3010000-104-2013-00001"]}'),
        (2, '{\n  "data": [\n    "30100001042013000003"\n  ]\n}'),
        (3, '{"data": ["cut'), (4, None), (5, '{"likes": ["x"]}'), (6, '{"data": []}'), (7, '{"data": [1, 2]}'),
        (8, '[{"data": ["x"]}]'),
    ]
    req = spark.createDataFrame([(i, "u", b, t) for i, b in bodies], REQUESTS)
    got = sorted((r.request_id, r.position, r.venue_id, r.rating) for r in R.likes_from_json(req).collect())
    assert got == [(1, 0, "3010000-104-2013-00001", 10.0), (1, 1, " 3010000-104-2013-00002", 10.0),
                   (1, 2, "3010000-104-2013-00001", 10.0), (2, 0, "30100001042013000003", 10.0)]


def test_split_is_deterministic_and_proportional(spark):
    df = spark.range(20000).select(F.col("id").alias("user_id"), (F.col("id") % 97).cast("int").alias("item"),
                                   F.lit(10.0).alias("rating"))
    a = R.split_ratings(df.repartition(5))
    b = R.split_ratings(df.repartition(2))
    ja = {(r.user_id, r.item): r.split for r in a.collect()}
    jb = {(r.user_id, r.item): r.split for r in b.collect()}
    assert ja == jb
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    n = 20000
    for name, p in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        assert abs(counts[name] - p * n) <= 5 * (n * p * (1 - p)) ** 0.5 + 1


def test_sample_interactions_bounds_and_rerun(spark):
    venues = spark.createDataFrame([(f"v{i}",) for i in range(300)] + [("v1",)], "venue_id string")
    a = R.sample_interactions(venues)
    rows = a.collect()
    assert len({(r.venue_id, r.user_id) for r in rows}) == len(rows)
    n = 500 * 300
    assert abs(len(rows) - 0.2 * n) <= 5 * (0.16 * n) ** 0.5 + 1
    assert sorted(tuple(r) for r in R.sample_interactions(venues.repartition(4)).collect()) == sorted(
        tuple(r) for r in rows)


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "venue_key string, n long")
    got = [(r["rank"], r.venue_key) for r in R.top_k(df, [F.col("n").desc(), F.col("venue_key")], 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_rmse_leaves_out_unpredicted_pairs(spark):
    actual = spark.createDataFrame([(1, 1, 10.0), (1, 1, 10.0), (2, 1, 4.0), (3, 3, 1.0)],
                                   "user_id long, item int, rating double")
    pred = spark.createDataFrame([(1, 1, 9.0), (2, 1, 6.0)], "user_id long, item int, prediction double")
    row = R.rmse(actual, pred).first()
    assert row.n == 3 and abs(row.rmse - (6.0 / 3) ** 0.5) < 1e-12
    none = R.rmse(actual, pred.where("false")).first()
    assert none.n == 0 and none.rmse is None


def test_register_senders_appends_new_users_once(spark, small_tables, tmp_path):
    from venuespark.plans.ratings import register_senders
    from venuespark.sources.tables import read_table

    path = str(tmp_path / "registry")
    first = register_senders(spark, small_tables, path)
    new = {(r.external_id, r.user_id) for r in first.where("is_new").collect()}
    stored = read_table(spark, small_tables, "user_registry").count()
    registry = spark.read.parquet(path)
    assert registry.count() == stored + len(new)
    again = register_senders(spark, small_tables, path)
    assert again.where("is_new").count() == 0
    assert spark.read.parquet(path).count() == stored + len(new)
    assert {(r.external_id, r.user_id) for r in again.collect()} >= new


def test_likes_are_encoded_without_sorting_them(spark, capsys):
    likes = spark.createDataFrame([(i, f"k{i % 3}", 10.0) for i in range(100)], "user_id long, venue_key string, rating double")
    items = spark.createDataFrame([("k0", 0), ("k1", 1)], "venue_key string, item int")
    encoded = R.encode_ratings(likes, items)
    assert {(r.user_id, r.item, r.rating) for r in encoded.collect()} == {(i, i % 3, 10.0) for i in range(100) if i % 3 < 2}
    encoded.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
