"""Rows of the recommender jobs against scores computed here from the model's factors and the stored tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from venuespark.operators import recommend as M
from venuespark.plans import ratings
from venuespark.plans import recommend as P
from venuespark.plans import sql_fragments as Q


def by_id(factors):
    return {r.id: np.array(r.features, float) for r in factors.collect()}


def test_senders_get_their_best_unrated_supported_venues(spark, small_tables, tmp_path):
    out = str(tmp_path / "recommender")
    found = defaultdict(list)
    for r in P.recommendations_for_senders(spark, small_tables, out_dir=out).collect():
        found[r.external_id].append((r["rank"], r.venue_id.replace("-", ""), r.score, r.n_ratings))
    model, items = M.load_served_model(spark, out)
    users, venues = by_id(model.userFactors), by_id(model.itemFactors)
    item = {r.venue_key: r.item for r in items.collect()}
    stored = spark.read.parquet(f"{out}/ratings").collect()
    counts, rated = Counter(r.venue_key for r in stored), {(r.user_id, r.venue_key) for r in stored}
    ids = {r.external_id: r.n for r in spark.read.parquet(f"{out}/user_registry").groupBy("external_id").agg(F.min("user_id").alias("n")).collect()}
    senders = duck(small_tables).execute(f"SELECT DISTINCT external_id FROM ({Q.REQUEST_LIKES_QUERY}) "
                                         f"WHERE replace(venue_id, '-', '') IN (SELECT venue_key FROM ({Q.ITEMS_QUERY}))").fetchall()
    expected = 0
    for (sender,) in senders:
        user = ids[sender]
        scores = {key: users[user] @ venues[item[key]] for key, n in counts.items() if n >= 25 and (user, key) not in rated}
        best = sorted(scores.values(), reverse=True)[:25]
        rows = sorted(found[sender])
        assert [r[0] for r in rows] == list(range(1, len(best) + 1))
        assert [r[2] for r in rows] == pytest.approx(best, abs=1e-3)
        assert [r[2] for r in rows] == pytest.approx([scores[r[1]] for r in rows], abs=1e-3)
        assert all(r[3] == counts[r[1]] for r in rows)
        expected += len(best)
    assert expected == sum(map(len, found.values())) > 0


def test_candidate_scores_are_products_of_factors(spark, small_tables):
    factors = P.als_factors(spark, small_tables)
    users, venues = (by_id(factors.where(F.col("kind") == kind)) for kind in ("user", "item"))
    pairs = duck(small_tables).execute(f"SELECT external_id, user_id, item FROM ({ratings.SUPPORTED_CANDIDATES_SQL})").fetchall()
    expected = {(who, u, i): users[u] @ venues[i] for who, u, i in pairs if u in users and i in venues}
    found = {(r.external_id, r.user_id, r.item): r.score for r in P.candidate_scores(spark, small_tables).collect()}
    assert found.keys() == expected.keys() and found
    assert [found[k] for k in expected] == pytest.approx(list(expected.values()), abs=1e-3)


def test_holdout_error_is_that_of_the_rows_held_out(spark, small_tables):
    found = P.holdout_rmse(spark, small_tables).first()
    split = ratings.rating_splits(spark, small_tables).checkpoint()
    model = M.train(split.where("split = 'train'"), M.AlsParams(rank=found["rank"], max_iter=10))
    users, venues = by_id(model.userFactors), by_id(model.itemFactors)
    errors = [r.rating - users[r.user_id] @ venues[r.item] for r in split.where("split = 'test'").collect()
              if r.user_id in users and r.item in venues]
    assert found.n_predicted == len(errors) > 0
    assert found.test_rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))), abs=1e-3)
