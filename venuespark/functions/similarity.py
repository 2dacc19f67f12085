"""Name similarity: the matching-blocks ratio, scored 0 to 100.

score(a, b) = 100 * 2M / (len(a) + len(b)), with lengths in code points and M
the number of characters matched by taking the longest common substring
(leftmost in ``a``, then leftmost in ``b``) and recursing on both sides; two
empty strings score 100. This is the ratio of Python's
``difflib.SequenceMatcher`` with no junk heuristic. It is asymmetric, so the
stored text goes first and the query second.

The score runs as an Arrow-batched pandas UDF. A native upper bound,
``M <= min(len(a), len(b))``, lets callers drop hopeless pairs before any
Python runs.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def score(a: str | None, b: str | None) -> float | None:
    """The similarity of ``a`` to ``b`` in percent; None when either is missing."""
    if a is None or b is None:
        return None
    if not a and not b:
        return 100.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio() * 100.0


@F.pandas_udf(DoubleType())
def _score_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([score(x, y) for x, y in zip(a, b)], dtype="float64")


# Evaluated once per row even when both filtered on and selected.
score_udf = _score_udf.asNondeterministic()


def scores_passing(a: pd.Series, b: pd.Series, threshold: float, inclusive: bool) -> pd.Series:
    """Exact scores of the pairs that reach the threshold; None for pairs that cannot.

    One matcher is kept per distinct second text, since the matcher indexes
    its second sequence once; the character-multiset bound (``quick_ratio``)
    rules pairs out before the exact matching runs.
    """
    matchers: dict[str, SequenceMatcher] = {}
    out = []
    for x, y in zip(a, b):
        if x is None or y is None:
            out.append(None)
            continue
        if not x and not y:
            value = 100.0
        else:
            sm = matchers.get(y)
            if sm is None:
                sm = matchers[y] = SequenceMatcher(None, "", y, autojunk=False)
            sm.set_seq1(x)
            bound = sm.quick_ratio() * 100.0
            if bound < threshold or (bound == threshold and not inclusive):
                out.append(None)
                continue
            value = sm.ratio() * 100.0
        passed = value >= threshold if inclusive else value > threshold
        out.append(value if passed else None)
    return pd.Series(out, dtype="float64")


def score_passing_udf(threshold: float, inclusive: bool):
    """A pandas UDF of (stored, query) giving the exact score when it passes, else null."""

    @F.pandas_udf(DoubleType())
    def passing(a: pd.Series, b: pd.Series) -> pd.Series:
        return scores_passing(a, b, threshold, inclusive)

    return passing.asNondeterministic()


def score_bound(a: Column, b: Column) -> Column:
    """An upper bound on the score from the lengths alone (native)."""
    la, lb = F.length(a), F.length(b)
    return F.when((la + lb) == 0, F.lit(100.0)).otherwise(
        F.lit(200.0) * F.least(la, lb) / (la + lb))
