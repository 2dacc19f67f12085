"""Recommender jobs: training, tuning, scoring, refreshing and recommending."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.operators import ratings as R
from venuespark.operators import recommend as M
from venuespark.plans.ratings import Encoded, encoded_likes, register_senders, supported_candidates
from venuespark.session import work_path
from venuespark.sources.tables import read_if_exists, read_table

SERVED = M.AlsParams()
TUNING = replace(SERVED, max_iter=10)
TUNING_RANKS = (1, 4, 8, 10, 12, 16)


def _stable(df: DataFrame) -> DataFrame:
    """Materialise a model input in the shared checkpoint folder so every fit reads the same rows."""
    return df.checkpoint(eager=True)


def _write_ratings(encoded: DataFrame, e: Encoded, out_dir: str, mode: str) -> None:
    """Store ratings by venue key, as item numbers shift when the catalogue changes."""
    (encoded.join(e.items, "item").select("user_id", "venue_key", "rating")
     .write.mode(mode).parquet(f"{out_dir}/ratings"))


def train_recommender(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number venues, encode likes, compute item statistics, fit and save the served model.

    ``out_dir`` must hold no recommender yet; ``refresh_with_new_likes`` and
    ``recommendations_for_senders`` carry on from what this job stores there.
    Returns one row per item: ``(venue_key, item, n_ratings, mean_rating)``.
    """
    out_dir = out_dir or work_path(spark, "recommender")
    e = encoded_likes(spark, tables_dir)
    encoded = _stable(e.encoded)
    _write_ratings(encoded, e, out_dir, "errorifexists")
    M.serve_model(M.train(encoded, SERVED), e.items, out_dir, SERVED)
    stats = R.item_rating_stats(encoded)
    return (e.items.join(stats, "item", "left")
            .select("venue_key", "item", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating"))


def als_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of explicit ALS fitted on the encoded likes."""
    return M.factors(M.train(_stable(encoded_likes(spark, tables_dir).encoded), SERVED))


def als_implicit_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of implicit-preference ALS fitted on the likes-only data."""
    return M.factors(M.train(_stable(encoded_likes(spark, tables_dir).encoded), replace(SERVED, implicit=True)))


def candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings of recent senders' supported candidates."""
    e = encoded_likes(spark, tables_dir)
    model = M.train(_stable(e.encoded), SERVED)
    pairs = supported_candidates(spark, tables_dir, e=e)
    return M.score(model, pairs).select("external_id", "user_id", "item", "score")


def _tuning(spark: SparkSession, tables_dir: str):
    e = encoded_likes(spark, tables_dir)
    split = _stable(R.split_ratings(e.encoded))
    train = split.where(F.col("split") == "train").drop("split")
    validation = split.where(F.col("split") == "validation").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    results, best, models = M.select_rank(train, validation, TUNING_RANKS, TUNING)
    return e, split, test, results, best, models


def _rank_rows(spark: SparkSession, results, best: int, test_rmse: float | None = None) -> DataFrame:
    rows = [(r, v, r == best, test_rmse if r == best else None) for r, v in results]
    return spark.createDataFrame(rows, "rank int, validation_rmse double, is_best boolean, test_rmse double")


def select_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of explicit ALS for each candidate rank, the best one marked."""
    _, _, _, results, best, _ = _tuning(spark, tables_dir)
    return _rank_rows(spark, results, best).drop("test_rmse")


def _holdout(model, test: DataFrame) -> tuple[int, float | None]:
    pred = M.score(model, test.select("user_id", "item").distinct(), "prediction")
    row = R.rmse(test, pred).first()
    return row["n"], row["rmse"]


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test RMSE of the best rank fitted on the training split."""
    _, _, test, _, best, models = _tuning(spark, tables_dir)
    n, value = _holdout(models[best], test)
    return spark.createDataFrame([(best, n, value)], "rank int, n_predicted bigint, test_rmse double")


def tune_recommender(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pick the rank by validation RMSE, report its test RMSE, retrain on all likes and save."""
    out_dir = out_dir or work_path(spark, "tuned_recommender")
    e, split, test, results, best, models = _tuning(spark, tables_dir)
    _, test_value = _holdout(models[best], test)
    final_params = replace(TUNING, rank=best)
    final = M.train(split.drop("split"), final_params)
    M.save_model(final, e.items, out_dir, final_params)
    return _rank_rows(spark, results, best, test_value)


def saved_and_loaded_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every encoded (user, item) pair from a model and from its saved copy."""
    e = encoded_likes(spark, tables_dir)
    encoded = _stable(e.encoded)
    model = M.train(encoded, SERVED)
    path = work_path(spark, "saved_model")
    M.save_model(model, e.items, path, SERVED)
    loaded, items_back = M.load_model(spark, path)
    pairs = encoded.select("user_id", "item").distinct()
    a = M.score(model, pairs, "score_saved")
    b = M.score(loaded, pairs, "score_loaded")
    same_dictionary = items_back.join(e.items, ["item", "venue_key"], "left_anti").isEmpty()
    if not same_dictionary:
        raise RuntimeError("reloaded item dictionary differs from the saved one")
    return a.join(b, ["user_id", "item"]).select("user_id", "item", "score_saved", "score_loaded")


def _add_request_likes(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[Encoded, DataFrame, DataFrame]:
    """Bring the registry and ratings stored in ``out_dir`` up to date with the like requests.

    An empty ``out_dir`` starts from the stored tables. New senders and new likes (once per sender
    and item, unseen pairs only) are appended. Returns the catalogue side, the users and all ratings.
    """
    e = encoded_likes(spark, tables_dir)
    users = register_senders(spark, tables_dir, f"{out_dir}/user_registry")
    stored = read_if_exists(lambda: spark.read.parquet(f"{out_dir}/ratings"))
    if stored is None:
        known = _stable(e.encoded)
        _write_ratings(known, e, out_dir, "errorifexists")
    else:
        known = _stable(stored.join(e.items, "venue_key").select("user_id", "item", "rating"))
    fresh = _stable(R.new_likes(read_table(spark, tables_dir, "like_requests"), users, e.items, known))
    _write_ratings(fresh, e, out_dir, "append")
    return e, users, known.unionByName(fresh.select("user_id", "item", "rating"))


def refresh_with_new_likes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append request likes to the stored likes, recompute item statistics and retrain.

    The new likes are appended to the ratings stored in ``out_dir`` and the
    retrained model is served from then on. Running it again adds nothing twice.
    """
    out_dir = out_dir or work_path(spark, "refreshed_recommender")
    e, _, combined = _add_request_likes(spark, tables_dir, out_dir)
    M.serve_model(M.train(combined, SERVED), e.items, out_dir, SERVED)
    stats = R.item_rating_stats(combined)
    return stats.join(e.items, "item").select("item", "venue_key", "n_ratings", "mean_rating")


def recommendations_for_senders(spark: SparkSession, tables_dir: str, k: int = 25, min_count: int = 25,
                                out_dir: str | None = None) -> DataFrame:
    """Register like senders, add their likes, retrain, and recommend each sender k venues.

    Candidates are items with at least ``min_count`` likes (after adding) that
    the sender has not rated. New senders are appended to the user registry
    and the new likes to the stored ratings under ``out_dir``.
    """
    out_dir = out_dir or work_path(spark, "recommend")
    e, users, combined = _add_request_likes(spark, tables_dir, out_dir)
    requests = read_table(spark, tables_dir, "like_requests")
    model = M.train(combined, SERVED)
    M.serve_model(model, e.items, out_dir, SERVED)
    stats = R.item_rating_stats(combined)
    eligible = M.supported_items(stats, e.items, min_count)
    senders = (R.request_likes(requests, users, e.items).select("external_id", "user_id").distinct())
    ranked = M.recommend_top_k(model, senders.select("user_id").distinct(), combined, eligible, k)
    ids = R.decode_items(e.items, e.catalog).select("item", "venue_id")
    out = ranked.drop("external_id").join(senders, "user_id")
    return out.join(ids, "item").select("external_id", "rank", "venue_id", "score", "n_ratings")


def recommendations_for_all_users(spark: SparkSession, tables_dir: str, k: int = 25, min_count: int = 25,
                                  out_path: str | None = None) -> DataFrame:
    """Top k supported unrated venues for every user with encoded likes, written as a table."""
    out_path = out_path or work_path(spark, "recommendations")
    e = encoded_likes(spark, tables_dir)
    encoded = _stable(e.encoded)
    model = M.train(encoded, SERVED)
    eligible = M.supported_items(R.item_rating_stats(encoded), e.items, min_count)
    users = encoded.select("user_id").distinct()
    ranked = M.recommend_top_k(model, users, encoded, eligible, k)
    ids = R.decode_items(e.items, e.catalog).select("item", "venue_id")
    out = ranked.join(ids, "item").select(F.col("user_id").cast("bigint"), "rank", "venue_id", "score", "n_ratings")
    out.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def evaluate_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the rating model predicts each user's latest review, beside the mean of all scores and of the venue's."""
    return M.evaluate(read_table(spark, tables_dir, "reviews"), SERVED)
