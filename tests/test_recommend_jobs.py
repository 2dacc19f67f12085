"""Laws of the recommender jobs on the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from venuespark.operators import ratings as R
from venuespark.operators import recommend as M
from venuespark.plans import recommend as P
from venuespark.plans.ratings import encoded_likes


@pytest.fixture(scope="module")
def encoded(spark, small_tables):
    e = encoded_likes(spark, small_tables)
    return e, e.encoded.checkpoint(eager=True)


def test_explicit_fit_covers_everyone_and_fits(spark, encoded):
    e, enc = encoded
    model = M.train(enc, P.SERVED)
    users = {r.user_id for r in enc.select("user_id").distinct().collect()}
    items = {r.item for r in enc.select("item").distinct().collect()}
    assert {r.id for r in model.userFactors.collect()} >= users
    assert {r.id for r in model.itemFactors.collect()} >= items
    assert all(len(r.features) == 12 for r in model.itemFactors.collect())
    pred = M.score(model, enc.select("user_id", "item").distinct(), "prediction")
    assert R.rmse(enc, pred).first().rmse <= 1.0
    again = M.score(M.train(enc, P.SERVED), enc.select("user_id", "item").distinct(), "again")
    worst = pred.join(again, ["user_id", "item"]).select(F.max(F.abs(F.col("prediction") - F.col("again")))).first()[0]
    assert worst <= 1e-4


def test_implicit_fit_prefers_liked_pairs(spark, small_tables):
    factors = P.als_implicit_factors(spark, small_tables)
    e = encoded_likes(spark, small_tables)
    users = factors.where("kind = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    items = factors.where("kind = 'item'").select(F.col("id").alias("item"), F.col("features").alias("v"))
    dot = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0).cast("float"), lambda acc, x: acc + x)
    liked = e.encoded.select("user_id", "item").distinct().join(users, "user_id").join(items, "item") \
        .agg(F.avg(dot)).first()[0]
    everything = users.crossJoin(items).agg(F.avg(dot)).first()[0]
    assert liked > everything


def test_saved_model_scores_exactly_the_same(spark, small_tables):
    out = P.saved_and_loaded_scores(spark, small_tables)
    assert out.count() > 0
    assert out.where(F.col("score_saved") != F.col("score_loaded")).count() == 0


def test_recommendations_for_all_users_obey_the_laws(spark, small_tables, encoded):
    e, enc = encoded
    recs = P.recommendations_for_all_users(spark, small_tables)
    stats = {r.item: r.n_ratings for r in R.item_rating_stats(enc).collect()}
    keys = {r.venue_id: r.item for r in R.decode_items(e.items, e.catalog).collect()}
    rated = {(r.user_id, r.item) for r in enc.select("user_id", "item").distinct().collect()}
    model = M.train(enc, P.SERVED)
    rows = recs.collect()
    assert rows
    by_user: dict[int, list] = {}
    for r in rows:
        item = keys[r.venue_id]
        assert (r.user_id, item) not in rated
        assert stats[item] >= 25 and r.n_ratings == stats[item]
        by_user.setdefault(r.user_id, []).append((r["rank"], r.score, item))
    for ranked in by_user.values():
        ranked.sort()
        assert [t[0] for t in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 25
        assert all(a[1] >= b[1] for a, b in zip(ranked, ranked[1:]))
    pairs = spark.createDataFrame([(u, t[2], t[1]) for u, ts in by_user.items() for t in ts],
                                  "user_id long, item int, given float")
    check = M.score(model, pairs).select(F.max(F.abs(F.col("score") - F.col("given")) / F.abs(F.col("score"))))
    assert check.first()[0] <= 1e-4


def test_tuning_marks_one_best_rank(spark, small_tables):
    out = P.tune_recommender(spark, small_tables).collect()
    assert [r["rank"] for r in out] == list(P.TUNING_RANKS)
    assert sum(r.is_best for r in out) == 1
    best = next(r for r in out if r.is_best)
    valid = [r.validation_rmse for r in out if r.validation_rmse is not None]
    assert best.validation_rmse == min(valid)
    assert all(v >= 0 for v in valid) and best.test_rmse is not None and best.test_rmse >= 0
    assert all(r.test_rmse is None for r in out if not r.is_best)
