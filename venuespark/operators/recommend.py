"""ALS recommendation: fitting, scoring, rank selection and filtered top-k.

Models are fitted with ``pyspark.ml.recommendation.ALS`` on encoded ratings
``(user_id, item, rating)``. ALS holds ids as 32-bit integers; users are numbered
for it when theirs are larger. Recommendations must skip items the user already
rated and items with too little support, which ALS's own top-k knows nothing
about; :func:`recommend_top_k` therefore scores blocks of users against blocks
of eligible items and keeps only each user's best of every block.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pandas as pd
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark.functions.indexing import dense_index
from venuespark.operators import ratings as R
from venuespark.session import checkpoint_dir, ship_package
from venuespark.sources.tables import read_if_exists


@dataclass(frozen=True)
class AlsParams:
    """ALS settings; the defaults are those of the served model."""

    rank: int = 12
    max_iter: int = 8
    reg: float = 0.1
    seed: int = 10
    implicit: bool = False
    alpha: float = 1.0
    nonnegative: bool = False
    checkpoint_interval: int = 5
    blocks: int | None = None


def estimator(params: AlsParams = AlsParams(), blocks: int = 10) -> ALS:
    """The ALS estimator; ``params.blocks`` (when set) overrides ``blocks``."""
    n = params.blocks or blocks
    return ALS(rank=params.rank, maxIter=params.max_iter, regParam=params.reg, seed=params.seed,
               implicitPrefs=params.implicit, alpha=params.alpha, nonnegative=params.nonnegative,
               userCol="user_id", itemCol="item", ratingCol="rating", numUserBlocks=n, numItemBlocks=n,
               coldStartStrategy="drop", checkpointInterval=params.checkpoint_interval)


@dataclass(frozen=True)
class Model:
    """A fitted ALS model; ``users`` is ``(user_id, number)`` if it knows its users by number, None if by id."""

    als: ALSModel
    users: DataFrame | None = None

    @property
    def rank(self) -> int:
        return self.als.rank

    @property
    def itemFactors(self) -> DataFrame:
        return self.als.itemFactors

    @property
    def userFactors(self) -> DataFrame:
        """``(id, features)`` by user id."""
        if self.users is None:
            return self.als.userFactors
        return (self.als.userFactors.withColumnRenamed("id", "number").join(self.users, "number")
                .select(F.col("user_id").alias("id"), "features"))

    def numbered(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their user's ``number`` in the model; users it can't know drop out."""
        if self.users is None:
            return rows.withColumn("number", F.col("user_id").try_cast("int")).where(F.col("number").isNotNull())
        return rows.join(self.users, "user_id")


def train(encoded: DataFrame, params: AlsParams = AlsParams()) -> Model:
    """Fit ALS on ``(user_id, item, rating)``; repeated rows all count.

    Users and items are split into as many blocks as the cluster runs tasks
    at once (at least 10), so block sizes shrink as the cluster grows.
    """
    spark = encoded.sparkSession
    checkpoint_dir(spark)
    data, users = encoded, None
    if encoded.agg(F.bool_or(F.col("user_id").isNotNull() & F.col("user_id").try_cast("int").isNull())).first()[0]:
        users = (dense_index(encoded.select("user_id").distinct(), ["user_id"], "number")
                 .withColumn("number", F.col("number").cast("int")))
        data = encoded.join(users, "user_id").drop("user_id").withColumnRenamed("number", "user_id")
    data = data.select(F.col("user_id").cast("int"), F.col("item").cast("int"), F.col("rating").cast("float"))
    return Model(estimator(params, max(10, spark.sparkContext.defaultParallelism)).fit(data), users)


def factors(model: Model) -> DataFrame:
    """``(kind, id, features)`` for every user and item the model knows."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("bigint"), "features")
    return users.unionByName(items)


def score(model: Model, pairs: DataFrame, out: str = "score") -> DataFrame:
    """Pairs ``(user_id, item, ...)`` with the model's prediction; unknown users or items drop out.

    The model is used as fitted and is not modified, so it can be shared by concurrent jobs.
    """
    keyed = model.numbered(pairs).withColumnsRenamed({"user_id": "_user", "number": "user_id"})
    scored = model.als.transform(keyed.withColumn("item", F.col("item").cast("int")))
    scored = (scored.drop("user_id").withColumnRenamed("_user", "user_id")
              .withColumn("item", F.col("item").cast(pairs.schema["item"].dataType)))
    return scored.select(*[F.col(f"`{c}`") for c in pairs.columns], F.col("prediction").alias(out))


def select_rank(train_set: DataFrame, validation: DataFrame, ranks: Sequence[int],
                params: AlsParams) -> tuple[list[tuple[int, float | None]], int, dict[int, Model]]:
    """Validation RMSE per rank; the lowest wins, the earliest on ties.

    Returns the (rank, rmse) list, the best rank and the fitted models.
    """
    results: list[tuple[int, float | None]] = []
    models: dict[int, Model] = {}
    for rank in ranks:
        model = train(train_set, AlsParams(**{**asdict(params), "rank": rank}))
        models[rank] = model
        pred = score(model, validation.select("user_id", "item").distinct(), "prediction")
        value = R.rmse(validation, pred).first()["rmse"]
        results.append((rank, value))
    scored = [(r, v) for r, v in results if v is not None]
    best = min(scored, key=lambda rv: rv[1])[0] if scored else ranks[0]
    return results, best, models


# Users or items in a block, and scores held at once while a pair of blocks is worked through.
BLOCK_ROWS = 1 << 13
SCORE_CELLS = 1 << 22


def _best_of_block(k: int):
    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        if len(users) and len(items):
            items = items.sort_values("venue_key", ignore_index=True)
            places, factors = pd.Index(items["item"]), np.stack(items["features"]).astype(np.float32)
            step = max(1, SCORE_CELLS // len(items))
            for start in range(0, len(users), step):
                some = users.iloc[start:start + step]
                scores = np.stack(some["features"]).astype(np.float32) @ factors.T
                for rated, row in zip(some["rated"], scores):
                    if rated is not None:
                        at = places.get_indexer(rated)
                        row[at[at >= 0]] = -np.inf
                last = max(0, len(items) - k)
                least = np.partition(scores, last, axis=1)[:, last]
                for user, row, floor in zip(some["user_id"], scores, least):
                    top = np.flatnonzero((row >= floor) & (row > -np.inf))
                    top = top[np.argsort(-row[top], kind="stable")][:k]
                    found.append((np.full(len(top), user, np.int64), top, row[top]))
        user, at, score = map(np.concatenate, zip(*found))
        return pd.DataFrame({"user_id": user, "item": items["item"].to_numpy()[at],
                             "venue_key": items["venue_key"].to_numpy()[at], "score": score})

    return best


def recommend_top_k(model: Model, users: DataFrame, rated: DataFrame, eligible: DataFrame,
                    k: int = 25, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per user, the ``k`` best-scored eligible items the user has not rated.

    ``users`` has ``user_id``; ``rated`` has ``(user_id, item)``; ``eligible``
    has ``item`` and ``venue_key`` (and any columns to carry, such as counts).
    Output: user columns, ``rank``, ``item``, ``score`` and the eligible
    columns, ties broken by ``venue_key``.

    Users and eligible items are dealt into blocks of at most about ``block_rows``,
    users into enough of them to keep every core busy.
    Each pair of blocks is one group, which yields the ``k`` best items of each
    of its users; the best of these are the result.
    """
    ship_package(users.sparkSession)
    wanted = users.select(F.col("user_id").cast("long").alias("user_id")).distinct()
    # Only the requested users' ratings are gathered, one entry per distinct item.
    seen = (rated.select(F.col("user_id").cast("long"), F.col("item").cast("int"))
            .join(wanted, "user_id", "left_semi").distinct()
            .groupBy("user_id").agg(F.collect_list("item").alias("rated")))
    vectors = (model.userFactors.select(F.col("id").cast("long").alias("user_id"), "features")
               .join(wanted, "user_id").join(seen, "user_id", "left"))
    items = (eligible.select(F.col("item").cast("int").alias("item"), "venue_key")
             .join(model.itemFactors.select(F.col("id").alias("item"), "features"), "item"))
    n_users = max(4 * users.sparkSession.sparkContext.defaultParallelism, -(-wanted.count() // block_rows))
    n_items = max(1, -(-model.itemFactors.count() // block_rows))

    def own(key: str, n: int):
        return F.pmod(F.hash(key), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    vectors = vectors.withColumn("user_block", own("user_id", n_users)).withColumn("item_block", every(n_items))
    items = items.withColumn("item_block", own("item", n_items)).withColumn("user_block", every(n_users))
    best = (vectors.groupBy("user_block", "item_block").cogroup(items.groupBy("user_block", "item_block"))
            .applyInPandas(_best_of_block(k), "user_id long, item int, venue_key string, score float"))
    ranked = R.top_k(best, [F.col("score").desc(), F.col("venue_key").asc()], k, "rank", per=["user_id"])
    return (ranked.drop("venue_key").join(eligible, "item")
            .join(users.withColumn("user_id", F.col("user_id").cast("long")), "user_id"))


def save_model(model: Model, items: DataFrame, path: str, params: AlsParams | None = None,
               replace: bool = False) -> None:
    """Write the model, its user numbers (none if it knows users by id), its item dictionary and its settings under ``path``.

    An existing model at ``path`` is an error unless ``replace`` is set.
    """
    mode = "overwrite" if replace else "errorifexists"
    writer = model.als.write()
    (writer.overwrite() if replace else writer).save(f"{path}/model")
    by_id = items.sparkSession.createDataFrame([], "user_id long, number int")
    (by_id if model.users is None else model.users).write.mode(mode).parquet(f"{path}/users")
    items.select("venue_key", "item").write.mode(mode).parquet(f"{path}/items")
    if params is not None:
        spark = items.sparkSession
        spark.createDataFrame([(json.dumps(asdict(params)),)], "params string") \
            .write.mode(mode).json(f"{path}/params")


def load_model(spark: SparkSession, path: str) -> tuple[Model, DataFrame]:
    """Read back a model and its item dictionary written by :func:`save_model`."""
    users = read_if_exists(lambda: spark.read.parquet(f"{path}/users"))  # models saved before there were numbers have no such table
    if users is not None and users.isEmpty():
        users = None
    return Model(ALSModel.load(f"{path}/model"), users), spark.read.parquet(f"{path}/items")


def serve_model(model: Model, items: DataFrame, path: str, params: AlsParams | None = None) -> None:
    """Save the model as a new version under ``path`` and make it the served one; earlier versions stay."""
    spark = items.sparkSession
    served = read_if_exists(lambda: spark.read.parquet(f"{path}/served"))
    last = served.agg(F.max("version")).first()[0] if served is not None else 0
    name = uuid.uuid4().hex
    save_model(model, items, f"{path}/models/{name}", params)
    spark.createDataFrame([(last + 1, name)], "version long, name string").coalesce(1).write.mode("append").parquet(f"{path}/served")


def load_served_model(spark: SparkSession, path: str) -> tuple[Model, DataFrame]:
    """The model that :func:`serve_model` saved last under ``path``, and its item dictionary."""
    last = spark.read.parquet(f"{path}/served").orderBy(F.desc("version")).first()
    return load_model(spark, f"{path}/models/{last['name']}")


def supported_items(stats: DataFrame, items: DataFrame, min_count: int = 25) -> DataFrame:
    """Items with at least ``min_count`` ratings, with their key and count."""
    return (stats.where(F.col("n_ratings") >= min_count)
            .join(items, "item").select("item", "venue_key", "n_ratings"))



def split_latest(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training reviews and each user's latest review (by time, then id), as far as training knows its user and venue."""
    last = reviews.groupBy("user_id").agg(F.max(F.struct("reviewed_at", "review_id")).alias("last"))
    marked = reviews.join(last, "user_id").withColumn("is_last", F.col("review_id") == F.col("last.review_id")).drop("last")
    training, latest = marked.where(~F.col("is_last")), marked.where("is_last")
    known = (latest.join(training.select("user_id"), "user_id", "left_semi")
             .join(training.select("venue_id"), "venue_id", "left_semi"))
    return training.drop("is_last"), known.drop("is_last")


def evaluate(reviews: DataFrame, params: AlsParams = AlsParams()) -> DataFrame:
    """One row ``(n_test, global_mean_rmse, venue_mean_rmse, model_rmse)``: errors in predicting each user's latest score.

    ``reviews`` has ``review_id``, ``user_id``, ``venue_id``, ``score`` and ``reviewed_at``; null scores are ignored. The model and
    both means see only the other reviews, and all three errors are over the same rows. Without any, they are null.
    """
    checkpoint_dir(reviews.sparkSession)
    training, latest = split_latest(reviews.where(F.col("score").isNotNull()))
    training = training.checkpoint(eager=True)
    numbered = dense_index(training.select("venue_id").distinct(), ["venue_id"], "item")
    means = training.groupBy("venue_id").agg(F.avg("score").alias("venue_mean"))
    overall = training.agg(F.avg("score")).first()[0]
    test = latest.join(numbered, "venue_id").join(means, "venue_id").withColumn("prediction", F.lit(None).cast("float"))
    if overall is not None:
        model = train(training.join(numbered, "venue_id").select("user_id", "item", F.col("score").alias("rating")), params)
        test = score(model, test.drop("prediction"), "prediction")
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("score") - guess, 2)))
    return test.agg(F.count("*").alias("n_test"), error(F.lit(overall).cast("double")).alias("global_mean_rmse"),
                    error(F.col("venue_mean")).alias("venue_mean_rmse"), error(F.col("prediction")).alias("model_rmse"))
