"""Venues along a trip, venue documents, refreshed prices and weekly trends."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, same_rows
from venuespark.functions.geo import PAIR_EARTH_RADIUS_KM
from venuespark.operators import geo, prices
from venuespark.plans import prices as price_plans
from venuespark.plans import profiles, streaming
from venuespark.sources.tables import read_table
from venuespark.streaming.likes import start_likes_stream
from venuespark.streaming.trends import TrendsState


def km(a, b):
    (la, lo), (lb, lp) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lb - la) / 2)**2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2)**2
    return 2 * PAIR_EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("detour", [2.0, 300.0])
def test_stops_along_trips_of_any_length(spark, detour):
    rng = random.Random(1)
    near = lambda p, d: (max(-90.0, min(90.0, p[0] + rng.gauss(0, d))), p[1] + rng.gauss(0, d))
    towns = [(37.5, 127.0), (89.99, 10.0), (0.0, 179.99), (-33.0, -70.0)]
    trips = [(t, near(t, d)) for t in towns for d in (0, 1e-9, 0.01, 0.3, 5) for _ in range(4)]
    trips += [(towns[0], (-37.5, -53.0)), (towns[0], (-37.4, -53.0)), (towns[0], towns[3]), (towns[2], (0.0, -179.9))]
    places = [near(rng.choice([a, b]), rng.choice([0.005, 0.02, 0.5])) for a, b in trips for _ in range(15)]
    places += [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in trips]
    expected = {(i, str(j)) for i, (a, b) in enumerate(trips) for j, p in enumerate(places) if km(a, p) + km(p, b) - km(a, b) < detour}
    table = spark.createDataFrame([(i, a[1], a[0], b[1], b[0]) for i, (a, b) in enumerate(trips)] + [(-1, None, 1.0, 1.0, 1.0), (-2, 1.0, 99.0, 1.0, 1.0)],
                                  "pair_id long, lon1 double, lat1 double, lon2 double, lat2 double")
    venues = spark.createDataFrame([(str(j), *p) for j, p in enumerate(places)] + [("none", None, None), ("nan", float("nan"), 1.0)],
                                   "venue_id string, lat double, lon double")
    found = geo.on_the_way(venues.unionByName(venues), table, detour).collect()
    assert len(found) == len(expected) and {(r.pair_id, r.venue_id) for r in found} == expected
    # The haversine formula rounds to about 1e-4 km between nearly opposite places.
    assert all(r.via_km >= r.direct_km - (1e-6 if r.direct_km < 15_000 else 1e-3) for r in found)


def test_menu_changes(spark):
    menu = lambda rows: spark.createDataFrame(rows, "venue_id string, menu_name string, price_text string")
    stored = menu([("a", "라떼", "4500원"), ("a", "라떼", "4000원"), ("a", "차 ", "변동"), ("a", "물", None), ("a", "빵", "1원"), ("b", "빵", "1원")])
    current = menu([("a", "라떼", "4,500원"), ("a", "차", "10"), ("a", "물", "변동"), ("a", "우유", "5원"), ("c", "빵", "1원")])
    found = {tuple(r) for r in prices.menu_changes(stored, current.unionByName(current)).collect()}
    assert found == {("a", "라떼", "repriced", 4000, 4500), ("a", "차", "repriced", None, 10), ("a", "빵", "removed", 1, None),
                     ("a", "우유", "added", None, 5)}


def test_refreshed_prices_stay_until_pages_change(spark, small_tables, tmp_path):
    state = str(tmp_path / "prices")
    first = price_plans.refresh_prices(spark, small_tables, state)
    refreshed = {r.venue_id for r in first.select("venue_id").distinct().collect()}
    assert refreshed
    kept = price_plans.Ledger(spark, state, "changes long").read("prices")
    others = lambda rows: rows.where(~F.col("venue_id").isin(list(refreshed))).select(*prices.PRICE_COLUMNS).distinct()
    stored = read_table(spark, small_tables, "price_rows")
    assert others(kept).select("venue_id").exceptAll(others(stored).select("venue_id")).count() == 0
    assert kept.select("venue_id").distinct().count() == stored.select("venue_id").distinct().count()
    assert price_plans.refresh_prices(spark, small_tables, state).count() == 0


def test_profiles_of_known_and_unknown_venues(spark):
    venues = spark.createDataFrame([("1-1", "카페", None, None, 1.0, 2.0), ("2-2", None, None, None, None, None)],
                                   "venue_id string, name string, address string, phone string, lat double, lon double")
    ratings = spark.createDataFrame([("1-1", 1, "10"), ("11", 1, "10"), ("1-1", 2, "10"), ("1-1", 3, "1O")], "venue_id string, user_id long, rating string")
    reviews = spark.createDataFrame([("1-1", 4), ("1-1", 5), ("1-1", None), ("3", 1)], "venue_id string, score long")
    menu = spark.createDataFrame([("1-1", "b", "2원"), ("1-1", "b", "1원"), ("1-1", "a", None), ("1-1", "B", "3")],
                                 "venue_id string, menu_name string, price_text string")
    found = {r.venue_id: r for r in profiles.profiles(venues, ratings, reviews, menu.unionByName(menu)).collect()}
    a, b = found["1-1"], found["2-2"]
    assert (a.n_likers, a.n_reviews, a.mean_score, [tuple(x) for x in a.menu]) == (2, 2, 4.5, [("B", 3), ("a", None), ("b", 1)])
    assert (b.n_likers, b.n_reviews, b.mean_score, b.menu) == (0, 0, None, [])


def test_one_profile_is_found_in_its_bucket(spark, small_tables, tmp_path):
    path = str(tmp_path / "profiles")
    stored = profiles.venue_profiles(spark, small_tables, path)
    row = stored.orderBy("venue_id").first()
    assert [tuple(r) for r in profiles.venue_profile(spark, path, row.venue_id).collect()] == [tuple(row)]
    assert profiles.venue_profile(spark, path, "no such venue").count() == 0


def with_text_weeks(rows):
    return rows.withColumn("week", F.col("week").cast("string"))


@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_trends_match_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = duck(tables).execute(f"SELECT * REPLACE (CAST(week AS VARCHAR) AS week) FROM ({streaming.TRENDING_VENUES_SQL})").fetchdf()
    same_rows(with_text_weeks(streaming.trending_venues(spark, tables)), expected)


def test_late_requests_correct_earlier_weeks(spark, tmp_path):
    venues = spark.createDataFrame([("1-1", "경기도 수원시"), ("2-2", "경기도 수원시")], "venue_id string, address string")
    # Made-up requests: (id, sender, liked venue, day of January 2024, a Monday first).
    arrivals = [[(1, "a", "1-1", 8), (2, "b", "1-1", 9), (3, "a", "2-2", 8)], [(4, "a", "1-1", 1), (5, "c", "1-1", 7), (1, "a", "1-1", 8)],
                [(6, "d", "2-2", 14)]]
    state, folder = TrendsState(str(tmp_path / "state"), venues), tmp_path / "requests"
    seen = []
    for n, rows in enumerate(arrivals):
        table = spark.createDataFrame([(i, who, f'{{"data": ["{v}"]}}', f"2024-01-{day:02d}") for i, who, v, day in rows],
                                      "request_id long, external_id string, body string, day string")
        table.select("request_id", "external_id", "body", F.col("day").cast("timestamp_ntz").alias("received_at")).coalesce(1).write.mode("append").parquet(str(folder))
        start_likes_stream(spark, str(folder), state, str(tmp_path / "checkpoint")).awaitTermination()
        seen.append(sorted((str(r.week)[-2:], r.rank, r.venue_id, r.n_likers, r.n_before) for r in state.trends(spark).collect()))
    assert seen[0] == [("08", 1, "1-1", 2, 0), ("08", 2, "2-2", 1, 0)]
    assert seen[1] == [("01", 1, "1-1", 2, 0), ("08", 1, "2-2", 1, 0)]
    assert seen[2] == [("01", 1, "1-1", 2, 0), ("08", 1, "2-2", 2, 0)]
