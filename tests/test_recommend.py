"""ALS fitting, scoring, rank choice, exact filtered top-k and model storage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuespark.operators import ratings as R
from venuespark.operators import recommend as M

SMALL = M.AlsParams(rank=4, max_iter=6, reg=0.05, seed=10)


@pytest.fixture(scope="module")
def planted(spark):
    """Users and items in four groups; 9 within a group, 2 across; a hash-chosen subset of pairs."""
    users = spark.range(120).select((F.col("id") + 1000).alias("user_id"))
    items = spark.range(80).select(F.col("id").cast("int").alias("item"))
    pairs = users.crossJoin(items)
    rating = F.when((F.col("user_id") % 4) == (F.col("item") % 4), 9.0).otherwise(2.0)
    keep = R.hash_unit(5, "user_id", "item") < 0.35
    return pairs.where(keep).withColumn("rating", rating).checkpoint(eager=True)


@pytest.fixture(scope="module")
def model(planted):
    return M.train(planted, SMALL)


def _factors(model):
    u = {r.id: np.array(r.features, dtype=np.float32) for r in model.userFactors.collect()}
    i = {r.id: np.array(r.features, dtype=np.float32) for r in model.itemFactors.collect()}
    return u, i


def test_scores_are_dot_products(model, planted):
    u, i = _factors(model)
    for r in M.score(model, planted.limit(200)).collect():
        expect = float(np.dot(u[r.user_id], i[r.item]))
        assert abs(r.score - expect) <= 1e-4 * max(1.0, abs(expect))


def test_planted_structure_beats_global_mean(spark, planted):
    split = R.split_ratings(planted)
    train = split.where("split = 'train'")
    test = split.where("split = 'test'")
    fitted = M.train(train, SMALL)
    pred = M.score(fitted, test.select("user_id", "item"), "prediction")
    err = R.rmse(test, pred).first().rmse
    mean = train.agg(F.avg("rating")).first()[0]
    base = R.rmse(test, test.select("user_id", "item").withColumn("prediction", F.lit(mean))).first().rmse
    assert err < 0.5 * base


def test_unknown_pairs_drop_out(spark, model):
    pairs = spark.createDataFrame([(1000, 0), (5, 0), (1000, 999)], "user_id long, item int")
    assert [(r.user_id, r.item) for r in M.score(model, pairs).collect()] == [(1000, 0)]


@pytest.mark.parametrize("block_rows", [1000, 9], ids=["one item block", "many item blocks"])
def test_filtered_top_k_is_exact(spark, model, planted, block_rows):
    k = 5
    u, i = _factors(model)
    counts = {r.item: r.n_ratings for r in R.item_rating_stats(planted).collect()}
    eligible_ids = {it for it, n in counts.items() if n >= 10}
    eligible = spark.createDataFrame([(it, f"key{it:03d}", counts[it]) for it in sorted(eligible_ids)],
                                     "item int, venue_key string, n_ratings long")
    rated = {}
    for r in planted.collect():
        rated.setdefault(r.user_id, set()).add(r.item)
    users = spark.createDataFrame([(uid,) for uid in list(u)[:30]], "user_id long")
    got = M.recommend_top_k(model, users, planted, eligible, k, block_rows).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append((r["rank"], r.item, r.score))
    for uid in list(u)[:30]:
        cands = [(float(np.dot(u[uid], i[it])), f"key{it:03d}", it) for it in eligible_ids - rated.get(uid, set())]
        cands.sort(key=lambda t: (-t[0], t[1]))
        want = [c[2] for c in cands[:k]]
        ranks = sorted(by_user.get(uid, []))
        assert [t[1] for t in ranks] == want
        assert [t[0] for t in ranks] == list(range(1, len(want) + 1))
        scores = [t[2] for t in ranks]
        assert scores == sorted(scores, reverse=True)


def test_select_rank_marks_one_best(spark, planted):
    split = R.split_ratings(planted)
    results, best, models = M.select_rank(split.where("split = 'train'"), split.where("split = 'validation'"),
                                          [1, 4], M.AlsParams(max_iter=4, seed=10))
    assert [r for r, _ in results] == [1, 4]
    assert best == min(results, key=lambda rv: rv[1])[0]
    assert set(models) == {1, 4}


def test_saved_model_scores_the_same(spark, model, planted, tmp_path):
    items = spark.createDataFrame([(f"key{i:03d}", i) for i in range(80)], "venue_key string, item int")
    path = str(tmp_path / "model")
    M.save_model(model, items, path, SMALL)
    loaded, items_back = M.load_model(spark, path)
    pairs = planted.select("user_id", "item").distinct()
    a = M.score(model, pairs, "a").join(M.score(loaded, pairs, "b"), ["user_id", "item"])
    assert a.where(F.col("a") != F.col("b")).count() == 0
    assert items_back.exceptAll(items).count() == 0 and items.exceptAll(items_back).count() == 0


def test_user_ids_may_exceed_32_bits(spark, planted, tmp_path):
    far = 10_000_000_000
    likes = planted.withColumn("user_id", F.col("user_id") + F.when(F.col("user_id") % 2 == 0, far).otherwise(0)).checkpoint()
    fitted = M.train(likes, SMALL)
    users, items = _factors(fitted)
    assert set(users) == {r.user_id for r in likes.collect()} and max(users) > far
    venues = spark.createDataFrame([(f"key{i:03d}", i, 30) for i in range(80)], "venue_key string, item int, n_ratings long")
    M.save_model(fitted, venues, str(tmp_path / "model"), SMALL)
    loaded, _ = M.load_model(spark, str(tmp_path / "model"))
    pairs = likes.select("item", "user_id").distinct()
    for model in (fitted, loaded):
        found = M.score(model, pairs).collect()
        assert len(found) == pairs.count()
        assert [r.score for r in found] == pytest.approx([float(users[r.user_id] @ items[r.item]) for r in found], abs=1e-4)
    best = M.recommend_top_k(fitted, pairs.select("user_id").distinct(), likes, venues, 3).collect()
    assert {r.user_id for r in best} == set(users)
    assert [r.score for r in best] == pytest.approx([float(users[r.user_id] @ items[r.item]) for r in best], abs=1e-4)


def test_larger_ids_are_unknown_to_a_model_of_small_ones(spark, model):
    pairs = spark.createDataFrame([(1000, 0), (10_000_001_000, 0)], "user_id long, item int")
    assert [(r.user_id, r.item) for r in M.score(model, pairs).collect()] == [(1000, 0)]


def test_implicit_preferences_rank_liked_pairs_higher(spark):
    users = spark.range(60).select((F.col("id") + 1000).alias("user_id"))
    items = spark.range(40).select(F.col("id").cast("int").alias("item"))
    likes = users.crossJoin(items).where((F.col("user_id") % 2) == (F.col("item") % 2)) \
        .where(R.hash_unit(1, "user_id", "item") < 0.5).withColumn("rating", F.lit(10.0))
    fitted = M.train(likes, M.AlsParams(rank=4, max_iter=6, implicit=True))
    liked = M.score(fitted, likes.select("user_id", "item")).agg(F.avg("score")).first()[0]
    allp = M.score(fitted, users.crossJoin(items)).agg(F.avg("score")).first()[0]
    assert liked > allp


def test_support_threshold_is_by_item_only(spark):
    # Item 7 has 24 likes, item 8 has 25; user 8 exists but must not affect item 8's count.
    rows = [(1000 + u, 7, 10.0) for u in range(24)] + [(2000 + u, 8, 10.0) for u in range(25)] + [(8, 7, 10.0)]
    likes = spark.createDataFrame(rows, "user_id long, item int, rating double")
    items = spark.createDataFrame([("k7", 7), ("k8", 8)], "venue_key string, item int")
    got = {(r.item, r.n_ratings) for r in M.supported_items(R.item_rating_stats(likes), items, 25).collect()}
    assert got == {(7, 25), (8, 25)}
    got = {(r.item, r.n_ratings) for r in M.supported_items(R.item_rating_stats(likes.where("user_id != 8")),
                                                            items, 25).collect()}
    assert got == {(8, 25)}
