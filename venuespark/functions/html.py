"""Lenient extraction of menu items from stored HTML pages.

Pages are parsed with the standard library's tolerant HTML tokenizer inside an
Arrow-batched pandas UDF, and elements are opened and closed as a browser does: a new list item ends the one before, and an end
tag without its element is ignored. Unclosed or cut-off markup is not an error, elements
still open at the end of the page end there, character references are decoded
and inner tags are dropped from an element's text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Markup of a menu item's name and price on the stored pages.
NAME_TAG, NAME_CLASS = "span", "_1zr5s"
PRICE_TAG, PRICE_CLASS = "div", "_1cQ4a"

MENU_SCHEMA = ArrayType(StructType([StructField("item_index", IntegerType()), StructField("menu_name", StringType()),
                                     StructField("price_text", StringType())]))


# Elements without content, which no end tag closes.
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# The HTML standard's "special" elements, which the end tag of an inline element never closes.
SPECIAL_TAGS = set("""
    address applet area article aside base basefont bgsound blockquote body br button caption center col colgroup dd details dir div
    dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input
    keygen li link listing main marquee menu meta nav noembed noframes noscript object ol p param plaintext pre script search section
    select source style summary table tbody td template textarea tfoot th thead title tr track ul wbr xmp""".split())
# Elements beyond which no end tag reaches.
SCOPE_TAGS = set("applet caption html marquee object table td template th".split())
# Elements whose start ends an open paragraph.
PARAGRAPH_ENDS = set("""
    address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp""".split())
# What a start tag ends (the nearest open element among the first), unless one of the second lies between.
_ITEM_STOPS = SPECIAL_TAGS - {"address", "div", "p"}
START_ENDS = {
    "li": ({"li"}, _ITEM_STOPS), "dd": ({"dd", "dt"}, _ITEM_STOPS), "dt": ({"dd", "dt"}, _ITEM_STOPS),
    "td": ({"td", "th"}, {"tr", "table", "template"}), "th": ({"td", "th"}, {"tr", "table", "template"}),
    "tr": ({"tr"}, {"table", "template"}), "option": ({"option"}, SPECIAL_TAGS),
}
CUT_MARKUP = re.compile(r"<(?:[a-zA-Z!?]|/.)", re.DOTALL)


class _ElementTexts(HTMLParser):
    """Collects the texts of elements matching (tag, class) selectors, in the order in which the elements start.

    An element that ends takes along all that is still open inside it.
    """

    def __init__(self, selectors: dict[str, tuple[str, str]]):
        super().__init__(convert_charrefs=True)
        self.selectors = selectors
        self.found: dict[str, list[list[str]]] = {k: [] for k in selectors}
        self.open: list[str] = []
        self.reading: list[tuple[int, list[str]]] = []  # wanted elements still open: their depth and text

    def end_nearest(self, tags: set[str], stops: set[str]) -> None:
        """End the nearest open element among ``tags``, unless one among ``stops`` lies between."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth] in tags:
                del self.open[depth:]
                while self.reading and self.reading[-1][0] > depth:
                    self.reading.pop()
                return
            if self.open[depth] in stops:
                return

    def handle_starttag(self, tag, attrs):
        if tag in START_ENDS:
            self.end_nearest(*START_ENDS[tag])
        if tag in PARAGRAPH_ENDS:
            self.end_nearest({"p"}, SCOPE_TAGS | {"button"})
        if tag in VOID_TAGS:
            return
        self.open.append(tag)
        classes = {c for key, value in attrs if key == "class" and value for c in value.split()}
        for kind, (want_tag, want_class) in self.selectors.items():
            if tag == want_tag and want_class in classes:
                self.found[kind].append([])
                self.reading.append((len(self.open), self.found[kind][-1]))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag):
        if tag in ("body", "html"):  # what follows still belongs to the elements left open
            return
        stops = SCOPE_TAGS | {"li": {"ol", "ul"}, "p": {"button"}}.get(tag, set()) if tag in SPECIAL_TAGS else SPECIAL_TAGS
        self.end_nearest({tag}, stops)

    def handle_data(self, data):
        for _, text in self.reading:
            text.append(data)

    def close(self):
        if CUT_MARKUP.match(self.rawdata):  # the page ends inside a tag or comment, which is no text
            self.rawdata = ""
        super().close()


def element_texts(html: str, selectors: dict[str, tuple[str, str]]) -> dict[str, list[str]]:
    """Texts of the elements matching each selector, in document order."""
    parser = _ElementTexts(selectors)
    parser.feed(html)
    parser.close()
    return {kind: ["".join(t) for t in texts] for kind, texts in parser.found.items()}


def menu_items(html: str | None, name: tuple[str, str] = (NAME_TAG, NAME_CLASS),
               price: tuple[str, str] = (PRICE_TAG, PRICE_CLASS)) -> list[dict]:
    """Pairs the i-th name with the i-th price; a page with fewer prices than names gives nothing."""
    if html is None:
        return []
    found = element_texts(html, {"name": name, "price": price})
    names, prices = found["name"], found["price"]
    if not names or len(prices) < len(names):
        return []
    return [{"item_index": i, "menu_name": n, "price_text": prices[i]} for i, n in enumerate(names)]


def menu_items_column(html: Column, name: tuple[str, str] = (NAME_TAG, NAME_CLASS),
                      price: tuple[str, str] = (PRICE_TAG, PRICE_CLASS)) -> Column:
    """Array of (item_index, menu_name, price_text) per page, as a pandas UDF."""

    @F.pandas_udf(MENU_SCHEMA)
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([menu_items(h, name, price) for h in pages])

    return extract(html)
