"""Text expressions, the similarity score and menu extraction."""

from __future__ import annotations

from difflib import SequenceMatcher

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venuespark.functions import html as H
from venuespark.functions import similarity as SIM
from venuespark.functions import text as T


def test_tokens_split_on_unicode_white_space(spark):
    df = spark.createDataFrame(
        [("  경기도 시 동",), ("경기도　수원시 동",), ("",), ("   ",), (None,), ("경기도청 앞",)], "a string")
    got = [tuple(r) for r in df.select(T.first_token("a"), T.nth_token("a", 2)).collect()]
    assert got == [("경기도", "동"), ("경기도", "동"), (None, None), (None, None), (None, None), ("경기도청", None)]


def test_clean_text_replaces_commas_and_drops_quotes(spark):
    df = spark.createDataFrame([('카페 "하늘",본점',), ("",), (",",), ("  ",), ('"',), (None,)], "a string")
    got = [r[0] for r in df.select(T.clean_text("a")).collect()]
    assert got == ["카페 하늘 본점", None, " ", "  ", None, None]


def test_parse_decimal_accepts_only_finite_numbers(spark):
    df = spark.createDataFrame([(" 205000.5",), ("0",), ("",), (None,), ("NaN",), ("좌표정보(X)",),
                                ("127.0000000001",), ("Infinity",), ("10d",), ("0x1p3",), ("\u300010\u00a0",), ("1e400",)], "a string")
    got = [r[0] for r in df.select(T.parse_decimal("a")).collect()]
    assert got == [205000.5, 0.0, None, None, None, None, 127.0000000001, None, None, None, 10.0, None]


def test_strip_hyphens_keeps_leading_zeros(spark):
    df = spark.createDataFrame([("3010000-104-2013-00001",), ("0-1",)], "a string")
    assert [r[0] for r in df.select(T.strip_hyphens("a")).collect()] == ["3010000104201300001", "01"]


def _matched(a: str, b: str) -> int:
    """Characters matched by the longest-common-substring recursion, written independently."""
    if not a or not b:
        return 0
    best = (0, 0, 0)
    for i in range(len(a)):
        for j in range(len(b)):
            k = 0
            while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k]:
                k += 1
            if k > best[0]:
                best = (k, i, j)
    k, i, j = best
    if k == 0:
        return 0
    return k + _matched(a[:i], b[:j]) + _matched(a[i + k:], b[j + k:])


def test_score_known_values():
    assert SIM.score("tide", "diet") == 25.0
    assert SIM.score("diet", "tide") == 50.0
    assert SIM.score("abcde", "abxyz") == 40.0
    assert SIM.score("abcd", "abxy") == 50.0
    assert SIM.score("", "") == 100.0
    assert SIM.score("", "a") == 0.0
    assert SIM.score(None, "a") is None
    assert round(SIM.score("하늘정원 로스터리", "하늘"), 1) == 36.4


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abc하늘 ", max_size=12), st.text(alphabet="abc하늘 ", max_size=12))
def test_score_equals_independent_recursion(a, b):
    expected = 100.0 if not a and not b else 200.0 * _matched(a, b) / (len(a) + len(b))
    assert abs(SIM.score(a, b) - expected) < 1e-9


def test_score_ignores_junk_heuristic_for_long_text():
    a = "커피" * 150 + "하늘"
    b = "하늘" + "커피" * 150
    assert SIM.score(a, b) == SequenceMatcher(None, a, b, autojunk=False).ratio() * 100


@settings(max_examples=50, deadline=None)
@given(st.text(max_size=30), st.text(max_size=30))
def test_length_bound_never_below_score(a, b):
    bound = 100.0 if not a and not b else 200.0 * min(len(a), len(b)) / (len(a) + len(b))
    assert SIM.score(a, b) <= bound + 1e-9


def test_score_udf_matches_python(spark):
    pairs = [("tide", "diet"), ("diet", "tide"), ("", ""), (None, "x"), ("카페 하늘", "하늘")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(SIM.score_udf("a", "b")).collect()]
    assert got == [SIM.score(a, b) for a, b in pairs]


# A made-up menu item in the stored pages' markup.
ITEM = '<li class="_1jXsR"><span class="_1zr5s">{}</span><div class="_1cQ4a">{}</div></li>'


def test_menu_pairs_names_with_prices_in_order():
    page = "<ul>" + ITEM.format("아메리카노", "4,500원") + ITEM.format("허니&amp;버터", "변동") + "</ul>"
    assert H.menu_items(page) == [
        {"item_index": 0, "menu_name": "아메리카노", "price_text": "4,500원"},
        {"item_index": 1, "menu_name": "허니&버터", "price_text": "변동"},
    ]


def test_menu_surplus_prices_ignored_and_missing_prices_drop_page():
    two_names_three_prices = ITEM.format("a", "1") + ITEM.format("b", "2") + '<div class="_1cQ4a">3</div>'
    assert [m["menu_name"] for m in H.menu_items(two_names_three_prices)] == ["a", "b"]
    three_names_two_prices = ITEM.format("a", "1") + ITEM.format("b", "2") + '<span class="_1zr5s">c</span>'
    assert H.menu_items(three_names_two_prices) == []
    assert H.menu_items("<html><body>no menu</body></html>") == []
    assert H.menu_items(None) == []


def test_menu_text_keeps_white_space_drops_inner_tags_and_tolerates_cut_off():
    # Made-up pages for the test; both are deliberately cut off.
    page = ('<span class="x _1zr5s big">\n  라떼 <b>ICE</b> </span><div class="_1cQ4a">5,000원~</div>'
            '<span class="_1zr5s">잘린')
    items = H.menu_items(page)
    assert items == []
    page = '<span class="x _1zr5s big">\n  라떼 <b>ICE</b> </span><div class="_1cQ4a">5,000원~</div><'
    assert H.menu_items(page) == [{"item_index": 0, "menu_name": "\n  라떼 ICE ", "price_text": "5,000원~"}]


def test_menu_column_in_spark(spark):
    df = spark.createDataFrame([(1, ITEM.format("a", "1")), (2, "<p>")], "id long, html string")
    out = df.select("id", F.explode(H.menu_items_column(F.col("html"))).alias("m")).collect()
    assert [(r.id, r.m.menu_name, r.m.price_text) for r in out] == [(1, "a", "1")]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ab하늘 ", max_size=8), st.text(alphabet="ab하늘 ", max_size=8)),
                max_size=20), st.sampled_from([0.0, 40.0, 50.0, 100.0]), st.booleans())
def test_passing_scores_equal_filtered_exact_scores(pairs, threshold, inclusive):
    import pandas as pd

    a = pd.Series([p[0] for p in pairs], dtype=object)
    b = pd.Series([p[1] for p in pairs], dtype=object)
    got = SIM.scores_passing(a, b, threshold, inclusive).tolist()
    for (x, y), g in zip(pairs, got):
        s = SIM.score(x, y)
        ok = s >= threshold if inclusive else s > threshold
        assert (g == s) if ok else (g != g or g is None)


def test_menu_name_with_nested_spans_keeps_all_text():
    page = ('<span class="_1zr5s">라떼 <span class="tag">NEW</span> 아이스</span>'
            '<div class="_1cQ4a"><div>4,500</div>원</div>')
    assert H.menu_items(page) == [{"item_index": 0, "menu_name": "라떼 NEW 아이스", "price_text": "4,500원"}]


@pytest.mark.parametrize("rest", ["<span cla", "</di", "<!-- more", '<a href="x>y'])
def test_menu_page_cut_inside_markup(rest):
    # Deliberately cut-off markup, made up for the test.
    page = '<span class="_1zr5s">a</span><div class="_1cQ4a">4,500원' + rest
    assert H.menu_items(page) == [{"item_index": 0, "menu_name": "a", "price_text": "4,500원"}]


def test_unclosed_and_nested_names_keep_document_order():
    # Deliberately broken markup, made up for the test.
    price = '<div class="_1cQ4a">1</div><div class="_1cQ4a">2</div>'
    unclosed = '<p><span class="_1zr5s">A</p><p><span class="_1zr5s">B</span></p>' + price
    assert [m["menu_name"] for m in H.menu_items(unclosed)] == ["A", "B"]
    nested = '<span class="_1zr5s">A<span class="_1zr5s">B</span></span>after' + price
    assert [m["menu_name"] for m in H.menu_items(nested)] == ["AB", "B"]


NAME, PRICE = '<span class="_1zr5s">', '<div class="_1cQ4a">'


def test_menu_markup_opens_and_closes_as_in_a_browser():
    # Made-up pages with careless markup.
    item = lambda name, price: {"menu_name": name, "price_text": price}
    pages = {
        f"<ul><li>{NAME}A<li>{NAME}B</span>{PRICE}1</div>{PRICE}2</div></ul>": [item("A", "1"), item("B", "2")],
        f"{NAME}A<div>B</span>C</div></span>D{PRICE}1</div>": [item("ABC", "1")],
        f"<ul><li>{NAME}A<ul><li>B</ul>C</span></ul>{PRICE}1": [item("ABC", "1")],
        f"<p>{NAME}A<p>B</span></p>{PRICE}1</div>": [item("A", "1")],
        f"{NAME}A<br/>B</br></span>{PRICE}<b>1</div>2</b>": [item("AB", "1")],
        f"<table><tr><td>{NAME}A<td>B<tr><td>{PRICE}1<td>2</table>": [item("A", "1")],
        f"</div></span></li>{NAME}A</ul></span>B{PRICE}1</body> 2</html>": [item("A", "1 2")],
        f"{NAME}A<i/>B</span>{PRICE}1": [item("AB", "1")],
    }
    for page, items in pages.items():
        assert H.menu_items(page) == [{"item_index": i, **x} for i, x in enumerate(items)], page
