"""Word frequencies over document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespark.functions import text as T


def word_count(docs: DataFrame, column: str = "text") -> DataFrame:
    """``(word, n)``: occurrences of each white-space-separated word, case and punctuation kept.

    Texts are split on runs of white space (empty pieces from leading or
    trailing white space dropped), which is cheaper than extracting matches.
    Counting is a hash aggregation with map-side partial counts, so very
    frequent words are combined before the shuffle.
    """
    pieces = F.split(F.col(column), f"[{T.WHITE_SPACE_CLASS}]+")
    words = docs.select(F.explode(pieces).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
