"""Phrases that a corpus uses again and again, mined as set-oriented joins over stored occurrence relations.

An occurrence relation lists the words of every piece of text in the order of their places. It is stored as runs of
words with gaps between them, where any ``n`` neighbouring words of a run are an occurrence of a frequent phrase of that length.
For phrases one word longer, the relation is merged with itself at adjacent places of a piece, which is what two
overlapping neighbours in a run are, and the joined occurrences are grouped and counted. A semi-join with the frequent
groups then leaves the next, smaller relation, which is stored before the length after that.

Words are known by a 64-bit hash of their language and letters. The semi-joins use bitmaps of fixed size: a false hit keeps
an occurrence that the next count drops, so bitmaps affect the work and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuespark.llm.arrays import LOWER, mixed, parts, span_hashes, word_spans
from venuespark.llm.common import has_bit, repeated_bits, small_batches, stored, whole_text

BREAKS = b".,;:!?\n\v\f\r"
BREAK = np.isin(np.arange(256), list(BREAKS))
INSIDE = ~BREAK & ~np.isin(np.arange(256), list(b" \t"))
FILTER_BITS = 2**27
BLOCK_BYTES = 16 << 20
ROW_WORDS = 1 << 14
COUNTED_WORDS = 1 << 21
UNKNOWN_LANGUAGE = "und"


def _words(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of all words, their starts and ends, their rows, and whether they begin a piece."""
    starts, ends, first = word_spans(data, offsets, INSIDE)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    language = rows.column("language").to_numpy().view(np.uint64)
    ids = np.maximum(mixed(span_hashes(data, starts, ends) ^ language[row]), 1)
    breaks = np.concatenate([[0], np.cumsum(BREAK[data])])[starts]
    begins = np.ones(len(ids), bool)
    begins[1:] = (np.diff(row) > 0) | (np.diff(breaks) > 0)
    return ids, starts, ends, row, begins


def _phrases(runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``runs`` where ``length`` words follow each other without a gap, and a hash of the words there."""
    at = np.flatnonzero(runs)
    for n in range(1, length):
        at = at[at + n < len(runs)]
        at = at[runs[at + n] != 0]
    ids = runs[at]
    for n in range(1, length):
        ids = mixed(ids * np.uint64(3) + runs[at + n])
    return at, ids


def _joined_runs(runs: np.ndarray, kept: np.ndarray, length: int) -> np.ndarray:
    """The runs that phrases of ``length`` words at the places ``kept`` form, each with a gap after it.

    A phrase without a neighbour at the adjacent place can't be part of a longer one and is left out.
    """
    new = np.flatnonzero(np.diff(kept, prepend=-2) != 1)
    first, last = kept[new], kept[np.append(new[1:], len(kept)) - 1] if len(kept) else kept
    first, last = first[last > first], last[last > first]
    size = last - first + length + 1
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)
    out = runs[np.minimum(at, len(runs) - 1)]
    out[ends - 1] = 0
    return out


def _frequent_bits(frequent: DataFrame, length: int) -> np.ndarray:
    """A bitmap of the hashes of frequent phrases (columns ``w0``, ``w1``...)."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.stack([c.to_numpy().view(np.uint64) for c in batch.columns] + [np.zeros(len(batch), np.uint64)], 1)
            ids = _phrases(words.ravel(), length)[1]
            yield pa.RecordBatch.from_arrays([pa.array(_cell(ids)), pa.array(np.full(len(ids), 2))], ["cell", "n"])

    return repeated_bits(frequent.select(*_columns(length)).mapInArrow(cells, "cell long, n long"), FILTER_BITS)


def _cell(ids: np.ndarray) -> np.ndarray:
    return (ids % np.uint64(FILTER_BITS)).astype(np.int64)


def _columns(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def count_words(texts: DataFrame) -> DataFrame:
    """``(w0, lang, word, n)`` for every word of ``texts`` (columns ``lang``, ``language`` and ``text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in parts(batch, "text"):
                data = LOWER[data]
                ids, starts, ends, row, _ = _words(rows, data, offsets)
                kinds, at, n = np.unique(ids, return_index=True, return_counts=True)
                raw = data.tobytes()
                words = pa.array([raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), rows.column("lang").take(pa.array(row[at])),
                                                  words.cast(pa.string()), pa.array(n)], ["w0", "lang", "word", "n"])

    return (texts.mapInArrow(count, "w0 long, lang string, word string, n long")
            .groupBy("w0", "lang", "word").agg(F.sum("n").alias("n")))


def word_runs(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """The occurrence relation of frequent words: column ``runs``, in rows of moderate length."""
    bits = texts.sparkSession.sparkContext.broadcast(_frequent_bits(frequent, 1))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in parts(batch, "text"):
                ids, _, _, _, begins = _words(rows, LOWER[data], offsets)
                runs = np.zeros(len(ids) + int(begins.sum()), np.uint64)
                runs[np.arange(len(ids)) + np.cumsum(begins) - 1] = ids
                at, ids = _phrases(runs, 1)
                yield _run_rows(_joined_runs(runs, at[has_bit(bits.value, _cell(ids))], 1))

    return _kept(texts.mapInArrow(collect, "runs array<long>"))


def longer_runs(relation: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """``relation`` semi-joined with the ``frequent`` phrases of ``length`` words."""
    bits = relation.sparkSession.sparkContext.broadcast(_frequent_bits(frequent, length))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _each_run(batches):
            at, ids = _phrases(runs, length)
            yield _run_rows(_joined_runs(runs, at[has_bit(bits.value, _cell(ids))], length))

    return _kept(relation.mapInArrow(keep, "runs array<long>"))


def count_phrases(relation: DataFrame, length: int) -> DataFrame:
    """How often each phrase of ``length`` words occurs in ``relation``: ``(w0, w1..., n)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _each_run(batches):
            places, ids = _phrases(runs, length)
            _, at, n = np.unique(ids, return_index=True, return_counts=True)
            at = places[at]
            order = np.argsort(runs[at])  # neighbours that share their first word compress well
            words = [pa.array(runs[at[order] + i].view(np.int64)) for i in range(length)]
            yield pa.RecordBatch.from_arrays([*words, pa.array(n[order])], [*_columns(length), "n"])

    schema = ", ".join(f"{c} long" for c in [*_columns(length), "n"])
    return relation.mapInArrow(count, schema).groupBy(*_columns(length)).agg(F.sum("n").alias("n"))


def _run_rows(runs: np.ndarray) -> pa.RecordBatch:
    """``runs`` in rows of about ``ROW_WORDS``, cut at gaps."""
    gaps = np.append(np.flatnonzero(runs == 0), len(runs) - 1) + 1
    ends = np.unique(gaps[np.searchsorted(gaps, np.arange(0, len(runs), ROW_WORDS) + 1)[1:]])
    offsets = np.unique(np.concatenate([[0], ends, [len(runs)]])).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(runs.view(np.int64)))], ["runs"])


def _each_run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Many rows at a time as one array of about ``COUNTED_WORDS``: each row ends with a gap, so no phrase spans two."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(batch.column(0).flatten().to_numpy())
        if sum(map(len, held)) >= COUNTED_WORDS:
            yield np.concatenate(held).view(np.uint64)
            held = []
    if held:
        yield np.concatenate(held).view(np.uint64)


def _kept(relation: DataFrame) -> DataFrame:
    return stored(relation.where(F.size("runs") > 0), block_bytes=BLOCK_BYTES)


def mine_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4, covered: int = 80,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)``: phrases of 2 to ``longest`` words that occur at least ``min_count`` times in a language.

    ``a`` counts all occurrences of the phrase within pieces of text, ``l`` and ``r`` those of the two parts of its weakest cut,
    and ``n`` the language's words. The score is two million times ``a`` over ``l + r``, rounded down. A phrase inside a longer
    one that has at least ``covered`` percent of its occurrences is left out.

    Null texts are empty, a null language is ``und``, and an empty corpus has no phrases. Repeated rows count each time.
    """
    small_batches(docs)
    lang = F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), whole_text(text_column).alias("text"))
    counted = stored(count_words(texts))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = stored(counted.where(F.col("n") >= min_count))
    frequent, relation = [words.select("w0", "n")], None
    for length in range(2, longest + 1):
        relation = word_runs(texts, words) if relation is None else longer_runs(relation, frequent[-1], length - 1)
        frequent.append(stored(count_phrases(relation, length).where(F.col("n") >= min_count)))
    known = reduce(DataFrame.unionByName, [f.select(F.array(*_columns(i + 1)).alias("words"), "n") for i, f in enumerate(frequent)])
    scored = stored(_scored(known, covered))
    named = (scored.select("words", F.posexplode("words").alias("place", "w0")).join(words.select("w0", "lang", "word"), "w0")
             .groupBy("words", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("named"))
             .select("words", "lang", F.array_join(F.col("named.word"), " ").alias("phrase")))
    return scored.join(named, "words").join(totals, "lang").select("lang", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _scored(known: DataFrame, covered: int) -> DataFrame:
    """Phrases of several words with their weakest cut, without those that longer phrases cover."""
    phrases = known.where(F.size("words") > 1).withColumnRenamed("n", "a")
    size = F.size("words")
    part = lambda name, count: known.select(F.col("words").alias(name), F.col("n").alias(count))
    cuts = (phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("words", "a", "cut", F.slice("words", F.lit(1), F.col("cut")).alias("left"),
                    F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("right"))
            .join(part("left", "l"), "left").join(part("right", "r"), "right")
            .withColumn("score", F.expr("(2000000 * cast(a as decimal(20, 0))) div (l + r)")))
    weakest = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("c"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n))))
    covers = (phrases.where(size > 2).select(F.explode(inner).alias("words"), F.col("a").alias("longer"))
              .groupBy("words").agg(F.max("longer").alias("longer")))
    return (weakest.join(covers, "words", "left")
            .where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
            .select("words", "a", "c.l", "c.r", "c.score"))


def top_phrases(phrases: DataFrame, k: int = 2000) -> DataFrame:
    """The ``k`` best phrases of each language with their ``rank``: highest score, then most frequent, then in byte order."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
