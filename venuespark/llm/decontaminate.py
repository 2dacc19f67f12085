"""Benchmark decontamination: finds passages of test items in training texts and removes them.

A window is a run of ``window`` consecutive words of an item (a shorter item is one window). Wherever a window of m
words occurs in a text, it covers a block of g = (m + 1) // 2 words that starts at a multiple of g. So it is enough to
hash a text's aligned blocks and look them up in the broadcast hash set of all g-word runs of the items. Each hit names
an item and an offset between item and text; the words at that offset are then compared, so results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuespark.llm.common import add_columns, let, packed, saved, small_side, text_key, whole_text, word_list

WINDOW = 10


def _items(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """Distinct word sequences of the items with their ids: ``item``, ``item_words``, ``ids``, ``m``, ``g``."""
    words = benchmark.select(F.col(f"`{id_column}`").cast("string").alias("id"),
                             word_list(whole_text(text_column)).alias("item_words")).where("size(item_words) > 0")
    return (words.groupBy("item_words").agg(F.collect_set("id").alias("ids"))
            .withColumn("item", F.xxhash64("item_words"))
            .withColumn("m", F.least(F.size("item_words"), F.lit(window)))
            .withColumn("g", F.expr("(m + 1) div 2").cast("int")))


def _blocks(words: Column, g: int) -> Column:
    """The place and hash of every g words from multiples of g on."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(words) / g).cast("int")), lambda i: F.struct(
        (i * g).alias("place"), F.lit(g).alias("g"), F.xxhash64(F.slice(words, i * g + 1, F.lit(g))).alias("gram")))


def find_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id_column: str = "item_id",
                  item_text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """For each distinct text that holds an item's window: ``key``, ``hits`` (word positions covered), ``items`` (ids).

    ``key`` is ``text_key`` of the text. Positions count from 0. Texts and items without words have no passages.
    """
    items = saved(_items(benchmark, item_id_column, item_text_column, window))
    text = whole_text(text_column)
    grams = items.select("item", "g", F.expr(
        "posexplode(transform(sequence(1, size(item_words) - g + 1), i -> xxhash64(slice(item_words, i, g))))"
    ).alias("at", "gram"))
    sizes = sorted(r.g for r in items.select("g").distinct().collect())  # one for each m up to the window, halved
    scanned = docs.select(text_key(text).alias("key"),
                          let(word_list(text), lambda w: F.concat(*[_blocks(w, g) for g in sizes or [1]])).alias("blocks"))
    scanned = scanned.select("key", F.explode("blocks").alias("b")).select("key", "b.*")
    spots = saved(scanned.join(small_side(grams), ["g", "gram"])
                  .select("key", "item", (F.col("place") - F.col("at")).alias("shift")).distinct())

    keys = saved(spots.select("key").distinct())
    texts = (docs.select(text_key(text).alias("key"), text.alias("text"))
             .join(small_side(keys), "key", "left_semi").dropDuplicates(["key"])
             .select("key", word_list(F.col("text")).alias("w")))
    compared = texts.join(spots, "key").join(small_side(items), "item").select("key", "ids", "m", "shift", F.expr("""
        filter(sequence(greatest(0, -shift), greatest(0, -shift) + size(item_words)),
               k -> k + m <= size(item_words) and k + shift + m <= size(w)
                    and slice(item_words, k + 1, m) = slice(w, k + shift + 1, m))""").alias("starts"))
    verified = compared.where("size(starts) > 0").select("key", "ids", F.expr(
        "array_distinct(flatten(transform(starts, k -> sequence(k + shift, k + shift + m - 1))))").alias("covered"))
    return verified.groupBy("key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("covered")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``hits``, ``items`` and ``contaminated``.

    ``hits`` lists the positions of words inside an occurring window and ``items`` the ids of items with one, both
    sorted and empty for clean texts. Null texts have no words. Input columns of these names are replaced.
    """
    text = whole_text(text_column)
    passages = saved(find_passages(docs, benchmark, text_column, **options))
    rows = packed(docs, key=text_key(text), n_words=F.size(word_list(text)).cast("long"))
    rows = rows.join(small_side(passages), "key", "left")
    return add_columns(rows, "row", n_words=F.col("n_words"),
                       hits=F.coalesce("hits", F.expr("cast(array() as array<int>)")),
                       items=F.coalesce("items", F.expr("cast(array() as array<string>)")),
                       contaminated=F.col("hits").isNotNull())


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of a benchmark item, columns unchanged."""
    passages = saved(find_passages(docs, benchmark, text_column, **options).select("key"))
    rows = packed(docs, key=text_key(whole_text(text_column)))
    return add_columns(rows.join(small_side(passages), "key", "left_anti"), "row")


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` with the words of every found passage cut out of the text, each with the gap that follows it.

    Texts without a passage, null ones included, stay as they are.
    """
    passages = saved(find_passages(docs, benchmark, text_column, **options))
    word = r"[0-9A-Za-z[^\x00-\x7F]]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    text = whole_text(text_column)
    rows = packed(docs, key=text_key(text), text=text).join(small_side(passages), "key", "left")
    left = F.concat(F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0), F.array_join(F.filter(
        F.regexp_extract_all("text", F.lit(word), F.lit(0)), lambda _, i: ~F.array_contains("hits", i)), ""))
    cut = F.when(F.col("hits").isNull(), F.col("row")[text_column]).otherwise(left)
    return add_columns(rows, "row", **{text_column: cut}).select([F.col(f"`{c}`") for c in docs.columns])
