"""Masked pseudo-likelihood: how well a small network predicts each word of a text from the words on both sides.

The network adds up vectors of the two words before and the two after a masked word, and predicts it in two steps: its
block of the vocabulary, then its place in the block. Every partition trains a copy on all its texts, starting from word
frequencies over the whole corpus, and the copies are averaged by their number of words. A text's score is the sum of
the log-probabilities of its words.

The network's vocabulary has the most frequent words and a few classes that all others are dealt to. A word of a class has
the class's probability times its own share in it, from the counts of all words of the corpus. These counts grow with the
corpus, so they are joined to the words of a few MB of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespark.llm.arrays import LOWER, NOT_SPACE, parts, span_hashes, word_spans
from venuespark.llm.common import add_columns, packed, small_batches, small_side, stored, text_key, whole_text

BLOCK = 32
VOCABULARY = BLOCK * BLOCK
RARE = 24  # classes of the words that have no number of their own, by hash
UNSEEN = 0.1  # added to the count of each word of a class, and the count of those that the corpus doesn't have
WIDTH = 12
STEP = 8192
RATE = 0.2
SIDES = (-2, -1, 1, 2)
SHAPES = {"context": (len(SIDES), VOCABULARY + 1, WIDTH), "block": (WIDTH, BLOCK), "block_bias": (BLOCK,),
          "shift": (BLOCK, WIDTH), "place": (WIDTH, BLOCK), "place_bias": (BLOCK, BLOCK)}
Network = dict[str, np.ndarray]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    return span_hashes(LOWER[data], starts, ends), first


def _numbered(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Vocabulary numbers of words; ``vocabulary`` holds sorted hashes."""
    rare = hashes.view(np.int64) % RARE
    if not len(vocabulary):
        return rare
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + RARE, rare)


def _contexts(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The numbers of the words around each word; the last vocabulary number stands for the ends of a text."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.full((len(SIDES), len(words)), VOCABULARY)
    for k, side in enumerate(SIDES):
        at = np.arange(len(words)) + side
        inside = (at >= first[row]) & (at < first[row + 1])
        out[k, inside] = words[at[inside]]
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _predict(net: Network, context: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    x = sum(net["context"][k][context[k]] for k in range(len(SIDES)))
    y = x + net["shift"][block]
    return x, y, _softmax(x @ net["block"] + net["block_bias"]), _softmax(y @ net["place"] + net["place_bias"][block])


def _train_step(net: Network, context: np.ndarray, words: np.ndarray) -> None:
    block, place, n = words // BLOCK, words % BLOCK, len(words)
    x, y, p, q = _predict(net, context, block)
    p[np.arange(n), block] -= 1
    q[np.arange(n), place] -= 1
    from_place = q @ net["place"].T
    back = p @ net["block"].T + from_place
    of_block = np.zeros((BLOCK, n), np.float32)
    of_block[block, np.arange(n)] = 1
    net["block"] -= RATE / n * (x.T @ p)
    net["block_bias"] -= RATE / n * p.sum(0)
    net["place"] -= RATE / n * (y.T @ q)
    net["place_bias"] -= RATE / n * (of_block @ q)
    net["shift"] -= RATE / n * (of_block @ from_place)
    for k in range(len(SIDES)):
        order = np.argsort(context[k], kind="stable")
        seen, start = np.unique(context[k][order], return_index=True)
        total = np.add.reduceat(back[order], start, axis=0)
        net["context"][k][seen] -= RATE / np.sqrt(np.diff(np.append(start, n)))[:, None] * total * 0.1


def _initial(counts: np.ndarray) -> Network:
    """Small random vectors, and biases that give each word its frequency."""
    rng = np.random.default_rng(7)
    net = {k: (rng.normal(0, 0.1, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in SHAPES.items()}
    share = (counts.reshape(BLOCK, BLOCK) + 0.1).astype(np.float32)
    net["block_bias"], net["place_bias"] = np.log(share.sum(1)), np.log(share / share.sum(1, keepdims=True))
    return net


def _flat(net: Network) -> np.ndarray:
    return np.concatenate([net[k].ravel() for k in SHAPES]).astype(np.float32)


def _unflat(values: np.ndarray) -> Network:
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])
    return {k: v.reshape(s).astype(np.float32) for (k, s), v in zip(SHAPES.items(), np.split(values, ends[:-1]))}


def train(docs: DataFrame, text_column: str = "text") -> tuple[np.ndarray, Network, np.ndarray, DataFrame]:
    """A model of every text of ``docs``, as ``score`` takes it.

    Its parts are the vocabulary (sorted hashes of the most frequent words), the network, the size of each class of other
    words, and the counts ``n`` of all words (``word``, by hash).
    """
    small_batches(docs)
    texts = docs.select(whole_text(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in parts(batch, "text"):
                words, n = np.unique(_words(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    counted = stored(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    top = counted.orderBy(F.desc("n"), "word").limit(VOCABULARY - RARE).toPandas()
    vocabulary = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary, known = vocabulary[order], top["n"].to_numpy(float)[order]
    classes = counted.groupBy(F.pmod("word", F.lit(RARE)).alias("i")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    rare, distinct = np.zeros(RARE), np.zeros(RARE)
    rare[classes["i"].to_numpy(np.int64)], distinct[classes["i"].to_numpy(np.int64)] = classes["n"], classes["words"]
    np.subtract.at(rare, vocabulary.view(np.int64) % RARE, known)
    np.subtract.at(distinct, vocabulary.view(np.int64) % RARE, 1)
    counts = np.concatenate([rare, known, np.zeros(VOCABULARY - RARE - len(known))])
    start = docs.sparkSession.sparkContext.broadcast((vocabulary, _flat(_initial(counts / max(counts.sum(), 1) * VOCABULARY))))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, values = start.value
        net, seen = _unflat(values.copy()), 0
        for batch in batches:
            for _, data, offsets in parts(batch, "text"):
                hashes, first = _words(data, offsets)
                words = _numbered(hashes, vocabulary)
                context = _contexts(words, first)
                for at in range(0, len(words), STEP):
                    _train_step(net, context[:, at:at + STEP], words[at:at + STEP])
                seen += len(words)
        if seen:
            values = _flat(net)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values.astype(float) * seen),
                                              pa.array(np.full(len(values), seen))], ["i", "value", "n"])

    mean = (texts.mapInArrow(fit, "i long, value double, n long").groupBy("i")
            .agg((F.sum("value") / F.sum("n")).alias("value")).toPandas())
    values = start.value[1].copy()
    values[mean["i"].to_numpy(np.int64)] = mean["value"].to_numpy(float)
    return vocabulary, _unflat(values), rare + UNSEEN * (distinct + 1), counted


def score(docs: DataFrame, vocabulary: np.ndarray, net: Network, sizes: np.ndarray, counted: DataFrame,
          text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_words`` and ``log_likelihood``, the sum over its words.

    Texts without words, null ones included, have 0 for both. Input columns of these names are replaced.
    """
    small_batches(docs)
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, net))
    key = text_key(whole_text(text_column))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each run of texts: their scores by number or class, and where they have which words of the classes."""
        vocabulary, net = model.value
        for batch in batches:
            for rows, data, offsets in parts(batch, "text"):
                hashes, first = _words(data, offsets)
                words = _numbered(hashes, vocabulary)
                context, logs = _contexts(words, first), np.zeros(len(words) + 1)
                for at in range(0, len(words), STEP):
                    some = words[at:at + STEP]
                    _, _, p, q = _predict(net, context[:, at:at + STEP], some // BLOCK)
                    i = np.arange(len(some))
                    logs[at + 1:at + 1 + len(some)] = np.log(p[i, some // BLOCK] + 1e-30) + np.log(q[i, some % BLOCK] + 1e-30)
                found, at = np.unique(hashes[words < RARE].view(np.int64), return_inverse=True)
                ends = np.append(0, np.cumsum(words < RARE))[first]
                values = {"key": rows.column("key").to_pylist(), "n": np.diff(first), "log": np.diff(np.cumsum(logs)[first]),
                          "ends": ends, "words": found, "at": at.astype(np.int32)}
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v))
                                                  for v in values.values()], list(values))

    def settle(run: pa.Table, known: pa.Table) -> pa.Table:
        """The scores of a run's texts, with each word's share in its class."""
        key, n, log, ends, words, at = (run.column(c).combine_chunks().flatten() for c in ("key", "n", "log", "ends", "words", "at"))
        words, seen = words.to_numpy(), np.zeros(len(words))
        seen[np.searchsorted(words, known.column("word").to_numpy())] = known.column("n").to_numpy()
        shares = np.log((seen + UNSEEN) / sizes[words % RARE])
        sums = np.append(0, np.cumsum(shares[at.to_numpy()]))[ends.to_numpy()]
        return pa.table({"key": key, "n": n, "log": pa.array(log.to_numpy() + np.diff(sums))})

    texts = docs.select(key.alias("key"), whole_text(text_column).alias("text"))
    runs = stored(texts.mapInArrow(measure, "key array<binary>, n array<long>, log array<double>, ends array<long>, "
                                            "words array<long>, at array<int>").withColumn("run", F.monotonically_increasing_id()))
    known = runs.select(F.col("run").alias("of"), F.explode("words").alias("word")).join(counted, "word").select("of", "word", "n")
    scores = runs.groupBy("run").cogroup(known.groupBy("of")).applyInArrow(settle, "key binary, n long, log double")
    scores = stored(scores.dropDuplicates(["key"]))
    rows = packed(docs, key=key).join(small_side(scores), "key", "left")
    return add_columns(rows, "row", n_words=F.col("n"), log_likelihood=F.col("log"))
