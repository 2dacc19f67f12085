"""Plan-shaping helpers that keep expensive expressions evaluated once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Stop later filters from being rewritten below this point.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into it, which repeats expensive terms (a reprojection chain,
    a JSON parse). Passing every row through a one-element generator leaves
    the plan's values unchanged but gives filters nothing to push into.
    """
    cols = df.columns
    packed = F.explode(F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))).alias("_row")
    return df.select(packed).select([F.col(f"_row.`{c}`").alias(c) for c in cols])
