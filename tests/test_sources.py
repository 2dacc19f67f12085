"""CSV, XML and JSON sources and sinks round-trip values exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from venuespark import schema as S
from venuespark.sources import csv as csv_io
from venuespark.sources import json as json_io
from venuespark.sources import xml as xml_io

# Made-up values for the test: quoting, line breaks, empty and null, spaces, Korean text.
TRICKY = [("a", 'x,"y"\nz'), ("b", ""), ("c", None), ("d", "  spaced  "), ("e", "카페 하늘"), ("f", "None")]


def test_csv_round_trip_keeps_values_and_nulls(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame(TRICKY, "k string, v string")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, "k string, v string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(TRICKY)
    csv_io.write_csv(df.limit(1), path)
    assert csv_io.read_csv(spark, path, "k string, v string").count() == 1


def test_csv_append_creates_then_appends(spark, tmp_path):
    path = str(tmp_path / "p")
    df = spark.createDataFrame(TRICKY, "k string, v string")
    assert csv_io.read_csv_if_exists(spark, path, ["k", "v"]) is None
    csv_io.append_csv(df, path)
    csv_io.append_csv(df, path)
    back = csv_io.read_csv(spark, path, "k string, v string").collect()
    assert sorted(tuple(r) for r in back) == sorted(TRICKY * 2)


def test_csv_scan_drops_every_header_line_and_reads_marker_as_null(spark, tmp_path):
    folder = tmp_path / "scan"
    folder.mkdir()
    # Made-up registry files for the test, with a header line repeated inside a file.
    (folder / "a.csv").write_text('k,v\n1,None\nk,v\n2," x "\n', encoding="utf-8")
    (folder / "b.csv").write_text("k,v\n3,01\n4,\n", encoding="utf-8")
    got = csv_io.read_csv(spark, str(folder), null_value="None", empty_as_null=True).collect()
    assert sorted(tuple(r) for r in got) == [("1", None), ("2", " x "), ("3", "01"), ("4", None)]


def test_a_large_csv_file_is_shared_by_tasks_unless_a_field_holds_a_line_break(spark, tmp_path):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        # Made-up rows: quotes, commas and blanks in fields, then one more with a line break.
        plain = [(str(i), v) for i, v in enumerate(['x,"y"', "", None, "  spaced  ", "카페", '"'] * 300)]
        for name, values, divided in (("plain", plain, True), ("broken", [*plain, ("last", "a\nb")], False)):
            path = str(tmp_path / name)
            csv_io.write_csv(spark.createDataFrame(values, "k string, v string").coalesce(1), path)
            got = csv_io.read_csv(spark, path, divide_files=True)
            assert (got.rdd.getNumPartitions() > 1) == divided
            assert sorted(map(tuple, got.collect()), key=str) == sorted(values, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_registry_xml_keeps_text_and_orders_columns(spark, tmp_path):
    path = tmp_path / "dump.xml"
    # A made-up two-record dump for the test.
    path.write_text(
        "<result><header><columns><nm>사업장명</nm><id>관리번호</id><x>좌표정보(X)</x></columns></header>"
        "<body><rows><row><nm> 카페 &amp; 빵 </nm><id>01</id><x/></row>"
        "<row><nm>바다</nm><id>02</id><x>205000.5</x></row></rows></body></result>", encoding="utf-8")
    df = xml_io.read_registry_xml(spark, str(path))
    assert df.columns == ["venue_id", "name", "x"]
    assert sorted(tuple(r) for r in df.collect()) == [("01", " 카페 & 빵 ", None), ("02", "바다", "205000.5")]
    assert set(S.LABEL_TO_COLUMN.values()) == set(S.REGISTRY_COLUMNS)


def test_json_export_writes_nulls_and_unescaped_text(spark, tmp_path):
    path = str(tmp_path / "j")
    df = spark.createDataFrame([(1, "카페", None, 37.123456789012)], "id long, name string, phone string, lat double")
    json_io.export_json(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path)
                   if f.startswith("part"))
    assert '"phone":null' in text and "카페" in text and "\\u" not in text
    back = json_io.read_json(spark, path, "id long, name string, phone string, lat double").collect()
    assert [tuple(r) for r in back] == [(1, "카페", None, 37.123456789012)]


def test_command_line_runs_a_job(spark, small_tables, tmp_path):
    from venuespark.__main__ import main

    out = str(tmp_path / "near")
    assert main(["nearby_venues", small_tables, out]) == 0
    assert spark.read.parquet(out).columns == ["point_id", "venue_id", "name", "distance_km"]


def test_stored_catalog_prunes_provinces(spark, small_tables, tmp_path):
    from venuespark.plans.catalog import catalog, read_stored_catalog, store_catalog

    path = str(tmp_path / "catalog")
    stored = store_catalog(spark, small_tables, path)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, catalog(spark, small_tables).collect()),
                                                                  key=str)
    one = read_stored_catalog(spark, path, ["경기도"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(province" in plan and "경기도" in plan
    assert one.count() == catalog(spark, small_tables).where(F.col("address").contains("경기도")).count()


def test_session_without_checkpoint_setting_gets_a_scratch_folder(tmp_path):
    import subprocess
    import sys

    # A fresh Python process with an empty Spark configuration folder: no checkpoint setting at all.
    script = ("from venuespark.session import build_session\n"
              "spark = build_session('local[1]', 1)\n"
              "print(spark.range(3).checkpoint(eager=True).count())\n")
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", script], cwd=root, env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert out.stdout.strip().splitlines()[-1] == "3"
