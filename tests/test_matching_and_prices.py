"""Name search, listing linkage, chain exclusion, price parsing and menu pricing."""

from __future__ import annotations

from pyspark.sql import functions as F

from venuespark.functions import similarity as SIM
from venuespark.operators import matching, prices

CATALOG = "venue_id string, name string, address string"


def test_fuzzy_search_threshold_is_strict_and_asymmetric(spark):
    # Made-up venues and queries for the test.
    cat = spark.createDataFrame([("v1", "abcde", "경기도 a b"), ("v2", "diet", "충청북도 a b"),
                                 ("v3", "tide", "강원도 a b"), ("v2", "diet", "충청북도 a b")], CATALOG)
    q = spark.createDataFrame([(1, "abxyz", "경기도"), (2, "tide", "충청북도"), (3, "diet", "강원도"),
                               (4, "abcde", None)], "query_id long, query string, region string")
    got = sorted(tuple(r) for r in matching.fuzzy_search(cat, q).collect())
    # abcde/abxyz is exactly 40 (out); diet/tide is 50 (in) but tide/diet 25 (out);
    # repeated catalogue rows repeat; a null region matches nothing.
    assert got == [(2, "v2", "diet", 50.0), (2, "v2", "diet", 50.0)]


def test_fuzzy_search_equals_brute_force(spark, small_tables):
    from venuespark.plans.text import name_search
    from venuespark.sources.tables import read_table
    from venuespark.plans.catalog import catalog
    from venuespark.functions.text import first_token

    got = sorted(tuple(r) for r in name_search(spark, small_tables).collect())
    cat = catalog(spark, small_tables).select("venue_id", "name", first_token("address").alias("region")).collect()
    qs = read_table(spark, small_tables, "name_queries").collect()
    want = []
    for q in qs:
        for v in cat:
            if q.region is not None and v.region == q.region and v.name is not None:
                s = SIM.score(v.name, q.query)
                if s > 40:
                    want.append((q.query_id, v.venue_id, v.name, s))
    assert got == sorted(want)


def test_fuzzy_search_over_names_in_several_parts(spark):
    # Made-up names and queries: some stand in two provinces, some come twice, some are missing.
    names = [f"{a}{b}" for a in ("tide", "diet", "edit", "abc", "") for b in ("", "s", "xy", "bar")] + [None]
    venues = [(f"v{i}", name, f"{region} a b") for i, name in enumerate(names * 2) for region in ("경기도", "강원도")[:1 + i % 2]]
    queries = [(i, text, region) for i, (text, region) in enumerate(
        [(t, r) for t in ("tide", "edits", "bar", "") for r in ("경기도", "강원도", "제주도", None)] * 2)]
    found = matching.fuzzy_search(spark.createDataFrame(venues, CATALOG),
                                  spark.createDataFrame(queries, "query_id long, query string, region string"), names_per_part=3)
    want = [(i, venue, name, SIM.score(name, text)) for i, text, region in queries for venue, name, address in venues
            if region == address.split()[0] and name is not None and SIM.score(name, text) > 40]
    assert want and sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_best_match_accepts_fifty_and_prefers_lower_position(spark):
    kw = spark.createDataFrame([("v1", "abxy"), ("v2", "zzzz"), ("v3", "same")], "venue_id string, keyword string")
    ls = spark.createDataFrame([
        ("v1", 10, 3, "abcd"), ("v1", 11, 5, "qqqq"),
        ("v3", 20, 2, "same"), ("v3", 21, 1, "same"), ("v3", 22, 1, None), ("v3", 21, 1, "same"),
        ("v2", 30, 0, "abcd"),
    ], "venue_id string, candidate_id long, position int, title string")
    got = sorted(tuple(r) for r in matching.best_match(kw, ls).collect())
    assert got == [("v1", 10, 3, "abcd", 50.0), ("v3", 21, 1, "same", 100.0)]


def test_exclude_chains_by_any_brand_in_the_name(spark):
    cat = spark.createDataFrame([("a", "스타벅스수원점"), ("b", "폴 바셋 판교"), ("c", "폴바셋"), ("d", None),
                                 ("e", "동네커피")], "venue_id string, name string")
    brands = spark.createDataFrame([("스타벅스",), ("폴 바셋",)], "brand string")
    expected = [("c", "폴바셋"), ("d", None), ("e", "동네커피")]
    assert sorted(tuple(r) for r in matching.exclude_chains(cat, brands).collect()) == sorted(expected, key=str)


def test_search_keyword_needs_three_tokens(spark):
    cat = spark.createDataFrame([("a", "커피", "경기도 수원시 동 1"), ("b", "커피", "경기도 수원시"),
                                 ("c", None, "경기도 수원시 동")], CATALOG)
    assert [tuple(r) for r in matching.search_keyword(cat).collect()] == [("a", "커피", "동 커피")]


def test_price_parsing_keeps_names(spark):
    # Made-up price rows for the test, including malformed prices.
    df = spark.createDataFrame([("v", "원두, 200g", "12,000원"), ("v", "원두", "변동"), ("v", "x", "4500원~"),
                                ("v", "y", ""), ("v", "z", None), ("v", "w", ' "4,500원" ')],
                               "venue_id string, menu_name string, price_text string")
    got = [(r.menu_name, r.price) for r in prices.parse_prices(df).collect()]
    assert got == [("원두, 200g", 12000), ("원두", None), ("x", None), ("y", None), ("z", None), ("w", 4500)]


def test_lookup_prices_caps_each_venue(spark):
    rows = [("hot", f"m{i:03d}", "1원") for i in range(250)] + [("cold", "a", "1원"), ("none", "b", "2원")]
    p = spark.createDataFrame(rows, "venue_id string, menu_name string, price_text string")
    cat = spark.createDataFrame([("hot",), ("cold",), ("hot",)], "venue_id string")
    out = prices.lookup_prices(p, cat)
    counts = {r.venue_id: r["count"] for r in out.groupBy("venue_id").count().collect()}
    assert counts == {"hot": 100, "cold": 1}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_price_table_resumes_without_repricing(spark, small_tables, tmp_path):
    from venuespark.plans.prices import new_price_rows
    from venuespark.sources import csv as csv_io

    table = str(tmp_path / "prices")
    first = new_price_rows(spark, small_tables, table)
    n_first = first.count()
    assert n_first > 0
    again = new_price_rows(spark, small_tables, table)
    assert again.count() == 0
    stored = csv_io.read_csv(spark, table, csv_io.text_schema(["venue_id", "menu_name", "price_text"]))
    assert stored.count() == n_first
    assert first.groupBy("venue_id", "item_index").count().where("count > 1").count() == 0
    assert first.where(F.col("price").isNull() & F.col("price_text").rlike("^[0-9,]+원$")).count() == 0


def _regex_menu(page: str):
    """Menu items of a complete page by regular expressions, independent of the HTML tokenizer."""
    import html
    import re

    def texts(tag, cls):
        pattern = rf'<{tag}\b[^>]*class="[^"]*(?<![\w-]){cls}(?![\w-])[^"]*"[^>]*>(.*?)</{tag}>'
        return [html.unescape(re.sub(r"<[^>]*>", "", m)) for m in re.findall(pattern, page, re.S)]

    names, prices_ = texts("span", "_1zr5s"), texts("div", "_1cQ4a")
    if not names or len(prices_) < len(names):
        return []
    return [(i, n, prices_[i]) for i, n in enumerate(names)]


def test_extract_menu_agrees_with_regex_on_complete_pages(spark, small_tables, odd_tables):
    from venuespark.plans.prices import page_menus
    from venuespark.sources.tables import read_table

    for tables in (small_tables, odd_tables):
        pages = read_table(spark, tables, "menu_pages").collect()
        complete = {(p.candidate_id, p.fetched_at): p.html for p in pages if p.html.rstrip().endswith("</html>")}
        assert complete
        got = {}
        for r in page_menus(spark, tables).collect():
            got.setdefault((r.candidate_id, r.fetched_at), []).append((r.item_index, r.menu_name, r.price_text))
        for key, page in complete.items():
            assert sorted(got.get(key, [])) == _regex_menu(page), key
