"""The catalogue prepared from a dump, kept current from licence records, and the months of likes run one by one."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, same_rows
from venuespark import schema as S
from venuespark.__main__ import main
from venuespark.operators import prices, recommend
from venuespark.plans import catalog, searches
from venuespark.plans import versions as plans
from venuespark.sources import xml as xml_io
from venuespark.sources.tables import read_table

LOG_SCHEMA = ", ".join(["record_no long", *[f"{c} string" for c in S.REGISTRY_COLUMNS]])


def record(number, venue, **fields):
    """A made-up licence record of an open coffee shop, but for the given fields."""
    row = {"venue_id": venue, "status": S.OPEN_STATUS, "category": S.COFFEE_SHOP, "address": "경기도 수원시 팔달구", "name": "카페",
           "x": "200000", "y": "400000", "modified_at": f"2020-01-{30 - number:02d}", **fields}
    return (number, *[row.get(c) for c in S.REGISTRY_COLUMNS])


RECORDS = [record(1, "a"), record(2, "a", name='"카페"'), record(3, "a", name="새 카페"), record(4, "a", status="폐업"),
           record(5, "b", status="폐업"), record(6, "b"), record(7, "b", x=" 200000 "), record(8, "b", address="서울특별시 중구"),
           record(9, "c"), record(10, None), record(11, "a"), record(12, "c", phone="1"), record(13, "c", phone=None), record(14, "")]
CHANGES = [(1, "a", "added"), (3, "a", "changed"), (4, "a", "removed"), (6, "b", "added"), (8, "b", "removed"), (9, "c", "added"),
           (11, "a", "added"), (12, "c", "changed"), (13, "c", "changed")]


def test_no_records_leave_no_catalogue(spark, tmp_path):
    plans.apply_records(spark.createDataFrame([], LOG_SCHEMA), str(tmp_path / "state"))
    assert plans.stored_catalog(spark, str(tmp_path / "state")) is None


def test_one_large_dump_is_read_by_many_tasks(spark, tmp_path):
    path = tmp_path / "dump.xml"
    # A made-up dump in one file and one line.
    rows = "".join(f"<row><id>{i}</id><nm>카페 &lt;{i}&gt; </nm></row>" for i in range(20_000))
    path.write_text("<result><header><columns><id>관리번호</id><nm>사업장명</nm></columns></header>"
                    f"<body><rows>{rows}</rows></body></result>", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        read = xml_io.read_registry_xml(spark, str(path))
        assert read.select(F.spark_partition_id()).distinct().count() > 5
        assert sorted(tuple(r) for r in read.collect()) == sorted((str(i), f"카페 <{i}> ") for i in range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_searches_need_only_the_prepared_catalogue(spark, small_tables, tmp_path):
    stored, tables = str(tmp_path / "catalog"), tmp_path / "tables"
    catalog.store_catalog(spark, small_tables, stored)
    tables.mkdir()
    for name in ("name_queries", "query_points", "like_requests"):
        os.symlink(f"{small_tables}/{name}.parquet", tables / f"{name}.parquet")
    same_rows(searches.answer_searches(spark, str(tables), stored), duck(small_tables).execute(searches.ANSWERED_SEARCHES_SQL).fetchdf())


def test_one_command_prepares_the_catalogue(spark, tmp_path):
    dump, stored = tmp_path / "dump.xml", str(tmp_path / "catalog")
    # A made-up dump of two venues, one of them closed.
    row = "<row><a>{}</a><b>커피숍</b><c>{}</c><d>경기도 수원시</d><e>카페</e><x>200000</x><y>400000</y></row>"
    tags = dict(zip("abcde", ("venue_id", "category", "status", "address", "name")), x="x", y="y")
    others = {f"z{i}": c for i, c in enumerate(S.CATALOG_COLUMNS) if c not in (*tags.values(), "lat", "lon")}
    label = dict(zip(S.REGISTRY_COLUMNS, S.REGISTRY_LABELS))
    header = "".join(f"<{t}>{label[c]}</{t}>" for t, c in (tags | others).items())
    dump.write_text(f"<result><header><columns>{header}</columns></header><body><rows>" + row.format("1-1", "영업/정상")
                    + row.format("1-2", "폐업") + "</rows></body></result>", encoding="utf-8")
    assert main(["prepare_catalog", str(dump), stored, "--master", "local[2]"]) == 0
    found = catalog.read_stored_catalog(spark, stored).collect()
    assert [(r.venue_id, r.name, round(r.lat)) for r in found] == [("1-1", "카페", 37)]
    with pytest.raises(SystemExit):
        main(["answer_searches", str(tmp_path), stored + "-answers"])


def brute_force_similar(likes, k):
    fans = {}
    for user, item in likes:
        fans.setdefault(item, set()).add(user)
    found = []
    for a in fans:
        near = sorted((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), b) for b in fans if b != a and fans[a] & fans[b])
        found += [(a, n + 1, b, len(fans[a] & fans[b]), -s) for n, (s, b) in enumerate(near[:k])]
    return sorted(found)


def test_cheapest_venue_nearby(spark):
    near = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (1, "c"), (2, "c")], "point_id long, venue_id string")
    menu = spark.createDataFrame([("a", "라떼", "4500원"), ("a", "라떼", "4000원"), ("b", "라떼", "4,000원"), ("b", "라떼 ", "1원"),
                                  ("c", "차", "변동"), ("c", "물", None)], "venue_id string, menu_name string, price_text string")
    found = {tuple(r) for r in prices.menu_prices_nearby(near, menu.unionByName(menu)).collect()}
    assert found == {(1, "라떼", 2, 4000, "a"), (1, "라떼 ", 1, 1, "b")}


def test_evaluation_holds_out_each_users_latest_review(spark):
    rows = [(i, user, venue, score, f"2024-01-01 00:00:{second:02d}") for i, (user, venue, score, second) in enumerate([
        (1, "a", 2, 1), (1, "b", 4, 2), (1, "a", 9, 3), (1, "a", 5, 3),  # the later id wins among equal times
        (2, "a", 6, 1), (2, "new", 7, 2), (3, "a", 7, 1), (4, "b", 8, 1), (4, "a", None, 2), (5, "b", 0, 1), (5, "b", 10, 2)])]
    reviews = spark.createDataFrame(rows, "review_id long, user_id long, venue_id string, score long, at string").select(
        "*", F.col("at").cast("timestamp").alias("reviewed_at"))
    training, latest = recommend.split_latest(reviews.where("score is not null"))
    assert sorted(r.review_id for r in latest.collect()) == [3, 10]
    assert sorted(r.review_id for r in training.collect()) == [0, 1, 2, 4, 9]
    found = recommend.evaluate(reviews).first()
    mean, of_a, of_b = (2 + 4 + 9 + 6 + 0) / 5, (2 + 9 + 6) / 3, (4 + 0) / 2
    assert found.n_test == 2
    assert found.global_mean_rmse == pytest.approx((((5 - mean)**2 + (10 - mean)**2) / 2)**0.5)
    assert found.venue_mean_rmse == pytest.approx((((5 - of_a)**2 + (10 - of_b)**2) / 2)**0.5)
    assert tuple(recommend.evaluate(reviews.limit(0)).first()) == (0, None, None, None)


def test_model_predicts_better_than_means(spark, small_tables):
    found = recommend.evaluate(read_table(spark, small_tables, "reviews")).first()
    assert found.n_test > 0 and found.model_rmse <= 0.6 * found.venue_mean_rmse
