"""Toxicity scores by weak supervision.

Many cheap voters (word lists and writing habits) each flag some texts. A generative model with a hidden label explains
how often each combination of flags occurs in the corpus: expectation maximisation gives every voter its hit rate on
toxic and on clean texts, and voters that still agree more than the model allows share their weight. The model's
posterior labels train a linear classifier on the words and word beginnings of a bounded sample, and it scores all texts.

Word lists come from a general list of insults and from the labelled rows: words and word beginnings that are far more
common in texts labelled toxic. They are dealt out to several voters, so that no single list decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespark.llm.arrays import ALPHANUMERIC, LOWER, parts, span_hashes, word_spans
from venuespark.llm.common import add_columns, packed, saved, small_batches, small_side, text_key, whole_text

# Common English insults.
INSULTS = ("disgusting dumb filthy garbage hate idiot imbecile jerk kill loser moron pathetic pig scum shut stupid "
           "trash ugly vermin worthless").split()
FEATURE_BITS = 20
LEARNED_VOTERS = 9
BEGINNINGS = (4, 5, 6)
MAX_TRAINING_ROWS = 50_000
HABITS = 3
MIN_LOG_ODDS = 2.8


class Model(NamedTuple):
    """Weights of the features, by feature number, and the intercept."""

    weights: np.ndarray
    intercept: float


def _features(data: np.ndarray, offsets: np.ndarray, of_use: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs: hashes of each row's words and of their first letters, as feature numbers.

    With ``of_use``, only features for which it is true.
    """
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found = []
    for n in (None, *BEGINNINGS):
        hashes = span_hashes(data, starts, ends if n is None else np.minimum(starts + n, ends)) + np.uint64(n or 0)
        feature = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keep = slice(None) if of_use is None else of_use[feature]
        found.append(row[keep] << FEATURE_BITS | feature[keep])
    pairs = np.unique(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & (2**FEATURE_BITS - 1)


def _word_features(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), ALPHANUMERIC)
    return (span_hashes(data, starts, ends) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _habits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Writing habits of each row as bits: much in capitals, many exclamation marks, many symbols."""
    sums = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    size = np.maximum(np.diff(offsets), 1)
    upper, lower = sums((data >= 65) & (data <= 90)), sums((data >= 97) & (data <= 122))
    symbols = sums((data > 32) & (data < 127) & ~ALPHANUMERIC[data])
    return (upper > lower) * 1 + (sums(data == 33) * 100 > size) * 2 + (symbols * 5 > size) * 4


def learn_lists(labelled: DataFrame) -> np.ndarray:
    """The voter (1 and up; 0: none) of each feature, from rows with ``text`` and ``label``.

    The rows should hold each text once. A feature is listed when even the low end of its estimated odds
    speaks for toxic texts. The result has a fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in parts(batch, "text"):
                row, feature = _features(data, offsets)
                label = rows.column("label").to_numpy(zero_copy_only=False)
                toxic = np.bincount(feature, label[row], 2**FEATURE_BITS).astype(np.int64)
                clean = np.bincount(feature, 1 - label[row], 2**FEATURE_BITS).astype(np.int64)
                toxic_rows = int(label.sum())
                seen = np.flatnonzero(toxic + clean)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(toxic[seen], toxic_rows)),
                                                  pa.array(np.append(clean[seen], len(label) - toxic_rows))],
                                                 ["feature", "toxic", "clean"])

    counts = (labelled.select("text", "label").mapInArrow(count, "feature long, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    totals = counts.where("feature = -1").first()
    voter = np.zeros(2**FEATURE_BITS, np.uint8)
    if totals and totals["toxic"] and totals["clean"]:
        ratio = F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (totals["clean"] + 1))
        doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
        strong = counts.where((F.col("feature") >= 0) & (ratio - doubt > MIN_LOG_ODDS)).select("feature").toPandas()
        chosen = strong["feature"].to_numpy(np.int64)
        voter[chosen] = chosen % LEARNED_VOTERS + 2
    voter[_word_features(INSULTS)] = 1
    return voter


def fit_label_model(votes: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 60) -> np.ndarray:
    """The probability that a text is toxic for each combination of votes (rows of 0 and 1), seen ``counts`` times."""
    n = votes.shape[1]
    rate = np.stack([np.full(n, 0.02), np.full(n, 0.5)])  # of a vote on clean and on toxic texts
    share, weight, odds = prior, np.ones(n), None
    for step in range(rounds):
        log = lambda k: (weight * np.where(votes, np.log(rate[k]), np.log1p(-rate[k]))).sum(1)
        odds = np.log(share) - np.log1p(-share) + log(1) - log(0)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        for k, p in enumerate((counts * (1 - toxic), counts * toxic)):
            rate[k] = np.clip((p @ votes + 0.1) / (p.sum() + 1), 1e-5, 1 - 1e-5)
        rate[1] = np.maximum(rate[1], rate[0])  # a voter may be useless, but never speaks for a clean text
        if step == rounds // 2:
            together = np.zeros((n, n))
            for k, p in enumerate((counts * (1 - toxic), counts * toxic)):
                off = votes - rate[k]
                together += (off * p[:, None]).T @ off
            spread = np.sqrt(np.maximum(np.diag(together), 1e-9))
            alike = np.clip(together / np.outer(spread, spread), 0, 1)  # what two voters share beyond the label
            weight = 1 / np.maximum(1, (alike * (alike > 0.2)).sum(1))
    return toxic


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """A classifier for ``docs``, with the labels in ``labels`` (the id column and ``label``, 0 or 1; null is ignored).

    The label model sees the votes on all texts. The linear classifier is fitted on at most about ``max_rows`` labelled
    texts, taken by a hash of their id. Without any toxic or clean label it rests on the general word list alone.
    """
    small_batches(docs)
    labels = saved(labels.where("label is not null").groupBy(F.col(f"`{id_column}`").alias("id"))
                   .agg(F.max("label").cast("double").alias("label")))
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), whole_text(text_column).alias("text"))
    # Labels travel to the texts; of equal texts, only the one with the smallest id teaches the word lists.
    labelled = texts.join(small_side(labels), "id")
    first = saved(labelled.groupBy(text_key(F.col("text")).alias("key")).agg(F.min(F.struct("id", "label")).alias("first")).select("first.*"))
    voter = learn_lists(texts.join(small_side(first), "id"))

    def vote(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, feature = _features(data, offsets, voter > 0)
        list_votes = np.zeros(len(offsets) - 1, np.int64)
        np.bitwise_or.at(list_votes, row, 1 << (voter[feature].astype(np.int64) - 1))
        return list_votes | _habits(data, offsets) << (LEARNED_VOTERS + 1), row, feature

    def combinations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in parts(batch, "text"):
                kinds, n = np.unique(vote(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n)], ["votes", "n"])

    voters = 1 + LEARNED_VOTERS + HABITS  # so there are at most 2 to that power combinations
    seen = texts.select("text").mapInArrow(combinations, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    balance = labels.agg(F.avg("label").alias("p"), F.count("*").alias("n")).first()
    prior = min(0.5, max(0.01, balance["p"] or 0.05))
    kinds = seen["votes"].to_numpy(np.int64)
    votes = (kinds[:, None] >> np.arange(voters) & 1).astype(float)
    posterior = fit_label_model(votes, seen["n"].to_numpy(float), prior)
    known = dict(zip(kinds.tolist(), posterior.tolist()))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in parts(batch, "text"):
                kind, row, feature = vote(data, offsets)
                at = np.searchsorted(row, np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays([pa.array([known.get(k, prior) for k in kind.tolist()]),
                                                  pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(feature))],
                                                 ["p", "features"])

    share = min(1.0, max_rows / max(1, balance["n"]))
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    return _fit_linear(sample.mapInArrow(examples, "p double, features array<long>").toPandas(), voter, prior)


def _fit_linear(rows: pd.DataFrame, voter: np.ndarray, prior: float, steps: int = 300) -> Model:
    """Logistic regression on posterior labels; listed words start from a weight that flags a text."""
    weights = np.where(voter > 0, 3.0, 0.0)
    intercept = float(np.log(prior / (1 - prior)))
    if len(rows):
        at = np.repeat(np.arange(len(rows)), rows["features"].map(len))
        feature = np.concatenate([np.asarray(x, np.int64) for x in rows["features"]])
        used, column = np.unique(feature, return_inverse=True)
        p, w, start = rows["p"].to_numpy(float), weights[used], weights[used].copy()
        often = np.maximum(np.bincount(column, minlength=len(used)), 1)
        for _ in range(steps):
            error = p - 1 / (1 + np.exp(-np.clip(intercept + np.bincount(at, w[column], len(rows)), -30, 30)))
            w = np.clip(w + np.bincount(column, error[at], len(used)) / (often + 5) - 0.002 * (w - start), 0, 8)
            intercept += error.mean()
        weights[used] = w
    return Model(weights.astype(np.float32), intercept)


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``toxicity``, from 0 to 1; empty and null texts get the model's base rate.

    An input column named ``toxicity`` is replaced.
    """
    small_batches(docs)
    rows = packed(docs, text=whole_text(text_column))
    weights, intercept = docs.sparkSession.sparkContext.broadcast(model.weights), model.intercept

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            batch, out = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"]), [np.zeros(0)]
            for _, data, offsets in parts(batch, "text"):
                row, feature = _features(data, offsets, weights.value > 0)
                total = np.bincount(row, weights.value[feature], len(offsets) - 1)
                out.append(1 / (1 + np.exp(-np.clip(intercept + total, -30, 30))))
            yield pd.Series(np.concatenate(out))

    return add_columns(rows, "row", toxicity=F.pandas_udf(apply, "double")("text"))
