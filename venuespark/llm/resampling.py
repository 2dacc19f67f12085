"""Resampling a corpus towards a target distribution, by importance weights of hashed n-grams.

Texts are taken as UTF-8 bytes: one table of 256 bytes lower-cases A-Z and turns every separator into a blank, and a
plain split yields the words. The CRC of a word seeds that of the n-gram that goes on with the next word, so no n-gram
is ever put together. Each task counts features with a counter and hands on one number for every bucket.

A bucket gains weight when it is commoner in the target than in the corpus. A document's weight is the mean gain of its
features; Gumbel noise derived from its id turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespark.functions.indexing import dense_index
from venuespark.llm.arrays import ALPHANUMERIC, LOWER
from venuespark.llm.common import small_batches, stored, whole_text

WORD_BYTES = bytes(LOWER[b] if ALPHANUMERIC[b] else 32 for b in range(256))
STEP_BYTES = 1 << 20


def feature_hashes(text: bytes, longest: int) -> Iterator[list[int]]:
    """CRCs of all runs of 1 to ``longest`` words: a list for each length, anew for every ``STEP_BYTES`` of the text."""
    text, at, before = text.translate(WORD_BYTES), 0, []
    while at < len(text):
        end = text.find(b" ", at + STEP_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[at:end].split()
        hashes = list(map(crc32, words))
        yield hashes[len(before):]
        following = [b" " + w for w in words] if longest > 1 else []
        for n in range(2, longest + 1):
            hashes = list(map(crc32, following[n - 1:], hashes))
            yield hashes[max(0, len(before) - n + 1):]
        before, at = words[max(0, len(words) - longest + 1):], end


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            seen: Counter[int] = Counter()
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                for hashes in feature_hashes(text, longest):
                    seen.update(hashes)
            features = np.fromiter(seen.keys(), np.int64, len(seen)) % buckets
            np.add.at(total, features, np.fromiter(seen.values(), np.int64, len(seen)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = np.zeros(buckets, np.int64)
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counted[r["bucket"]] = r["n"]  # one row a bucket, whatever the corpus
    return counted


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text",
             target_text: str = "text") -> DataFrame:
    """Draws ``percent`` percent of the documents with at least ``min_words`` words, likelier the more they resemble ``target``.

    One row for each row of ``docs``: its id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, counted from 1
    in the order of the draw and null for documents not drawn. Ties go to the smaller id. Null and empty texts have no
    features and weight 0; a null id draws as the empty text does and comes after other ids. Repeated rows are documents
    of their own with one and the same score. With an empty ``target``, every feature weighs by its rarity alone.
    """
    small_batches(docs)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit("")).alias("name"),
                        whole_text(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets),
                         bucket_counts(target.select(whole_text(target_text).alias("text")), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("name").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                words = features = total = 0
                for i, hashes in enumerate(feature_hashes(text, longest)):
                    words += len(hashes) if i % longest == 0 else 0
                    features += len(hashes)
                    total += int(gains[np.array(hashes, np.int64) % buckets].sum())
                weight = total // features if features else 0
                draw = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
                rows.append((words, features, weight, weight + noise))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns)],
                                             ["id", "n_words", "n_features", "weight", "score"])

    id_type = texts.schema["id"].dataType.simpleString()
    weighed = stored(texts.mapInArrow(weigh, f"id {id_type}, n_words long, n_features long, weight long, score long"))
    eligible = weighed.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    ranked = dense_index(eligible, order, "rank", start=1).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = weighed.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).withColumnRenamed("id", id_column)
