"""Removal of passages that repeat anywhere in a corpus, found by suffix sorting.

A passage counts as repeated when ``length`` bytes of it start anywhere else too. Each window of that many bytes is known
by its smallest n-gram hash, which equal windows share. Neighbouring windows mostly share it as well and stay together as
one segment. A filter of fixed size tells which hashes occur once only; those segments end there. Of the others, only
the places are kept at first. Equal segments repeat as a whole; the bytes of distinct ones that share a hash are then cut once
each and go to shards by that hash, where all that might repeat in part meet. A passage that many texts hold between different
surroundings would make its shard as large as their number; such shards are divided by more and more of the windows' bytes.

A shard's segments are joined to one text whose suffixes are put in order by induced sorting: only suffixes at local
minima are sorted, by the names of the pieces between them, and the order of all others follows from them through one
queue for each first byte. Queues beyond a memory bound are kept on disk and read back when their turn comes. Windows
that repeat are neighbours in that order and share a prefix of the full length.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuespark.llm.arrays import _BYTE, _POWERS, mixed, parts, span_hashes
from venuespark.llm.common import (BROADCAST_ROWS, add_columns, has_bit, let, packed, repeated_bits, saved, small_batches, small_side, stored,
                                   text_key, whole_text)

LENGTH = 200
FILTER_BITS = 2**28
SHARD_BYTES = 4 << 20
SORT_BYTES = 1 << 20
QUEUE_BYTES = 256 << 20
_STEP = 1 << 18
SEGMENTS = "key binary, start long, windows long, shard long, bytes binary"
SEGMENT = pa.schema([("key", pa.binary()), ("start", pa.int64()), ("windows", pa.int64()), ("shard", pa.int64()), ("bytes", pa.binary())])


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    out = np.empty(max(0, len(data) - size + 1), np.uint64)
    for at in range(0, len(out), _STEP):
        n = min(_STEP, len(out) - at)
        sums = np.zeros(n + size, np.uint64)
        np.cumsum(_BYTE[data[at:at + n + size - 1]] * _POWERS["up"][:n + size - 1], out=sums[1:])
        out[at:at + n] = (sums[size:] - sums[:n]) * _POWERS["down"][:n]
    return out


def _over_windows(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values, by doubling."""
    reach, n = 1, len(x) - width + 1
    while 2 * reach <= width:
        x = pick(x[:-reach], x[reach:])
        reach *= 2
    return pick(x[:n], x[width - reach:width - reach + n])


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hashes to count, and the segments: row, first window, windows and hash of each."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none, none, none.view(np.uint64)
    size = length // 3
    grams = _gram_hashes(data, size)
    least = _over_windows(grams, length - size + 1, np.minimum)
    edge = np.zeros(length - size, np.uint64)
    chosen = grams[_over_windows(np.concatenate([edge, least, edge]), length - size + 1, np.maximum) == grams]
    inside = np.zeros(len(least) + 1, np.int8)  # windows that lie in one row
    sizes = np.diff(offsets)
    long = sizes >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[:-1][long] + sizes[long] - length + 1, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    new[offsets[:-1][long]] = True
    start = np.flatnonzero(new & inside)
    stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    return chosen, np.searchsorted(offsets, start, "right") - 1, start, stop - start, least[start]


def _narrower(segment: np.ndarray, length: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a segment divides into runs of windows with a shard of their own, and these shards.

    A window's place is told by how far into it the n-gram with the smallest hash first occurs. Up to ``reach`` neighbouring
    places share a shard, known by the bytes that windows at all of them have in common. Equal windows share it too.
    """
    size, at = length // 3, np.arange(len(segment) - length + 1)
    grams = _gram_hashes(segment, size)
    found = np.flatnonzero(grams == grams[:length - size + 1].min())
    gram = found[np.searchsorted(found, at)]
    place = (gram - at) // reach
    shards = mixed(_gram_hashes(segment, length - reach + 1)[gram - place * reach] + place.astype(np.uint64))
    start = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
    return start, shards[start]


def spread(segments: DataFrame, length: int) -> DataFrame:
    """``segments`` with those of shards beyond ``SHARD_BYTES`` divided, until a shard is small or has one window only."""
    def divide(reach: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for key, first, raw in zip(*(batch.column(c).to_pylist() for c in ("key", "start", "bytes"))):
                    start, shards = _narrower(np.frombuffer(raw, np.uint8), length, reach)
                    stop = np.append(start[1:], len(raw) - length + 1)
                    out += [(key, first + a, b - a, x, raw[a:b + length - 1])
                            for a, b, x in zip(start.tolist(), stop.tolist(), shards.view(np.int64).tolist())]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), SEGMENT.types)], schema=SEGMENT)
        return run

    done, reach = [], length - length // 3 + 1
    while reach > 1:
        size = F.sum(F.octet_length("bytes"))
        large = stored(segments.groupBy("shard").agg(size.alias("size")).where(F.col("size") > SHARD_BYTES).select("shard"))
        if large.isEmpty():
            break
        distinct = segments.join(small_side(large), "shard", "left_semi").select("shard", "segment", "bytes").dropDuplicates(["segment"])
        large = stored(distinct.groupBy("shard").agg(size.alias("size"), F.count("*").alias("n"))
                       .where((F.col("size") > SHARD_BYTES) & (F.col("n") > 1)).select("shard"))
        if large.isEmpty():
            break
        done.append(segments.join(small_side(large), "shard", "left_anti"))
        reach = (reach + 1) // 2
        segments = stored(_named(segments.join(small_side(large), "shard", "left_semi").mapInArrow(divide(reach), SEGMENTS)))
    for x in done:
        segments = segments.unionByName(x)
    return segments


def _named(segments: DataFrame) -> DataFrame:
    return segments.withColumn("segment", _short_key(F.col("bytes")))


def _short_key(value: Column) -> Column:
    """Half of a text's key: 16 bytes still tell any number of texts apart, and places carry two of them."""
    return F.substring(text_key(value), 1, 16)


def _with_bytes(texts: DataFrame, alike: DataFrame, length: int) -> DataFrame:
    """The distinct segments that need comparing, each cut once from one of its places.

    A segment alone in its shard has no other to share a window with. If it has several places, all of it repeats anyway.
    """
    shards = alike.groupBy("shard").agg(F.count("*").alias("segments"))
    wanted = (alike.join(shards, "shard").where("segments > 1 or n = 1")
              .groupBy(F.col("place.key").alias("key"))
              .agg(F.collect_list(F.struct("segment", F.col("place.start").alias("at"), "windows", "shard")).alias("wanted")))
    cut = let(F.col("text").cast("binary"), lambda raw: F.transform("wanted", lambda w: F.struct(
        w["segment"].alias("key"), F.lit(0).cast("long").alias("start"), w["windows"].alias("windows"), w["shard"].alias("shard"),
        F.substring(raw, w["at"].cast("int") + 1, w["windows"].cast("int") + length - 1).alias("bytes"), w["segment"].alias("segment"))))
    return texts.dropDuplicates(["key"]).join(wanted, "key").select(F.inline(cut))


class _Queues:
    """Positions waiting under their first symbol, in order of arrival; those beyond a memory bound wait on disk."""

    def __init__(self, folder: str) -> None:
        self.folder, self.held, self.waiting, self.files = folder, 0, defaultdict(list), {}

    def push(self, symbols: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        symbols, positions = symbols[order], positions[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        for part, some in zip(np.split(symbols, cuts), np.split(positions, cuts)):
            if len(some):
                self.waiting[int(part[0])].append(some)
        self.held += positions.nbytes
        if self.held > QUEUE_BYTES:
            for symbol, some in self.waiting.items():
                if symbol not in self.files:
                    self.files[symbol] = tempfile.TemporaryFile(dir=self.folder)
                for x in some:
                    self.files[symbol].write(x.tobytes())
            self.waiting.clear()
            self.held = 0

    def pop(self, symbol: int) -> np.ndarray:
        found = self.waiting.pop(symbol, [])
        self.held -= sum(x.nbytes for x in found)
        if file := self.files.pop(symbol, None):
            file.seek(0)
            found.insert(0, np.frombuffer(file.read(), np.int64))
            file.close()
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _induce(text: np.ndarray, rising: np.ndarray, minima: np.ndarray, folder: str) -> np.ndarray:
    """All suffixes of ``text`` in order, given those at local minima in order."""
    symbols = np.unique(text)
    seeds, queues = _Queues(folder), _Queues(folder)
    seeds.push(text[minima], minima)
    falling: dict[int, np.ndarray] = {}

    def follow(symbol: int, wave: np.ndarray, kind: bool) -> np.ndarray:
        """The queue of a symbol with all that it puts in itself; what comes before them joins its own queue."""
        done = []
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[rising[before] == kind]
            own = text[before] == symbol
            queues.push(text[before[~own]], before[~own])
            wave = before[own]
        return np.concatenate(done) if done else np.zeros(0, np.int64)

    for s in symbols:
        falling[s] = follow(s, queues.pop(s), False)
        before = (own := seeds.pop(s))[own > 0] - 1
        queues.push(text[before], before)
    queues, order = _Queues(folder), []
    for s in symbols[::-1]:
        up = follow(s, queues.pop(s), True)
        down = falling.pop(s)
        before = (turned := down[::-1])[turned > 0] - 1
        before = before[rising[before]]
        queues.push(text[before], before)
        order += [up, down[::-1]]
    return np.concatenate([*order, np.zeros(0, np.int64)])[::-1]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` in order of at least their first ``depth`` symbols. It must end in a unique 0."""
    n = len(text)
    changes = np.where(text[:-1] != text[1:], np.arange(n - 1), n - 2)
    turn = np.minimum.accumulate(changes[::-1])[::-1]
    rising = np.append(text[turn] < text[turn + 1], True)
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    with tempfile.TemporaryDirectory() as folder:
        rough = _induce(text, rising, minima, folder)  # in order up to the next local minimum
        is_minimum = np.zeros(n, bool)
        is_minimum[minima] = True
        rough = rough[is_minimum[rough]]
        ends = np.append(minima[1:] + 1, n)
        low = text.astype(np.uint8)
        piece = span_hashes(low, minima, ends) + (ends - minima).astype(np.uint64)
        piece += np.add.reduceat(text == 256, minima).astype(np.uint64) if len(minima) else piece
        at = np.searchsorted(minima, rough)
        names = np.empty(len(minima), np.int64)
        names[at] = np.cumsum(np.append(False, piece[at][1:] != piece[at][:-1]))
        reach = 1
        while len(names) and names.max() + 1 < len(names) and reach <= depth:  # names of twice as many pieces each time
            later = np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))
            names = np.unique(names * (len(names) + 2) + later, return_inverse=True)[1]
            reach *= 2
        return _induce(text, rising, minima[np.argsort(names, kind="stable")], folder)


def repeated_windows(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, which of its windows of ``length`` bytes start elsewhere in the segments too."""
    ends = np.cumsum([len(s) + 1 for s in segments])
    raw = np.frombuffer(b"\0".join(segments) + b"\0" * 9, np.uint8)
    text = raw[:ends[-1]].astype(np.uint16) + 2
    text[ends - 1] = 1
    text[-1] = 0
    starts = ends - [len(s) + 1 for s in segments]
    valid = np.zeros(len(text) + 1, np.int64)
    np.add.at(valid, starts, 1)
    np.add.at(valid, ends - length, -1)
    valid = np.cumsum(valid[:-1]) > 0
    order = suffix_order(text, length)
    order = order[valid[order]]
    eights = np.ndarray((len(raw) - 7,), np.uint64, raw.tobytes(), strides=(1,))
    a, b = order[:-1], order[1:]
    same = np.arange(len(a))
    for at in [*range(0, length - 7, 8), length - 8]:
        same = same[eights[a[same] + at] == eights[b[same] + at]]
    repeated = np.zeros(len(text), bool)
    repeated[a[same]] = repeated[b[same]] = True
    return [repeated[s:e - length] for s, e in zip(starts, ends)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def remove_repeats(docs: DataFrame, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` with ``n_bytes``, ``removed`` (byte ranges, ends exclusive) and ``kept_bytes``.

    A byte goes if it lies in ``length`` bytes of UTF-8 text that also start anywhere else, in the same row or another;
    such bytes may overlap. No match spans two rows. Null counts as the empty text. All copies of a passage go, the first
    as well. Input columns of the added names are replaced.
    """
    small_batches(docs)
    spark = docs.sparkSession
    texts = docs.select(_short_key(whole_text(text_column)).alias("key"), whole_text(text_column).alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in parts(batch, "text"):
                cells, n = np.unique(_segments(data, offsets, length)[0] % np.uint64(FILTER_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), pa.array(n)], ["cell", "n"])

    counted = texts.select("text").mapInArrow(hashes, "cell long, n long")
    repeated = spark.sparkContext.broadcast(repeated_bits(counted, FILTER_BITS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in parts(batch, "text"):
                _, row, start, windows, least = _segments(data, offsets, length)
                cell = (least % np.uint64(FILTER_BITS)).astype(np.int64)
                use = np.flatnonzero(has_bit(repeated.value, cell))
                found = [data[start[i]:start[i] + windows[i] + length - 1].tobytes() for i in use]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(row[use])), pa.array(start[use] - offsets[row[use]]), pa.array(windows[use]),
                     pa.array(least[use].view(np.int64)), pa.array(found, pa.binary())], ["key", "start", "windows", "shard", "bytes"])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Segments come sorted by shard; whole shards are sorted together up to about ``SORT_BYTES``."""
        held: list[pd.DataFrame] = []

        def settle(rows: pd.DataFrame) -> pd.DataFrame:
            found = [_runs(x) for x in repeated_windows(rows["bytes"].tolist(), length)] if len(rows) else []
            return pd.DataFrame({"segment": rows["segment"].to_numpy(), "from": [a for a, _ in found], "to": [b for _, b in found]})

        for batch in batches:
            held.append(batch)
            if sum(int(x["bytes"].map(len).sum()) for x in held) >= SORT_BYTES:
                rows = pd.concat(held)
                last = rows["shard"].to_numpy() == rows["shard"].iloc[-1]
                yield settle(rows[~last])
                held = [rows[last]]
        if held:
            yield settle(pd.concat(held))

    places = stored(_named(texts.mapInArrow(cut, SEGMENTS)).drop("bytes"))
    alike = stored(places.groupBy("segment").agg(F.count("*").alias("n"), F.first("windows").alias("windows"), F.first("shard").alias("shard"),
                                                 F.min(F.struct("key", "start")).alias("place")))
    segments = spread(stored(_with_bytes(texts, alike, length)), length)
    inner = segments.groupBy("segment").agg(F.count("*").alias("n"), F.first("windows").alias("windows"))
    ordered = (segments.select("segment", "shard", "bytes").dropDuplicates(["segment"]).repartition("shard")
               .sortWithinPartitions("shard").mapInPandas(sort, "segment binary, from array<long>, to array<long>"))
    found = inner.join(ordered, "segment").select("segment", F.explode(F.when(F.col("n") > 1, F.array(F.struct(
        F.lit(0).cast("long").alias("from"), F.col("windows").alias("to")))).otherwise(F.arrays_zip("from", "to"))).alias("r"))
    ranges = (segments.select("segment", "key", "start").join(found, "segment")
              .select(F.col("key").alias("segment"), (F.col("start") + F.col("r.from")).alias("from"), (F.col("start") + F.col("r.to")).alias("to"))
              .join(alike.where("n > 1").select("segment"), "segment", "left_anti")
              .union(alike.where("n > 1").select("segment", F.lit(0).cast("long"), "windows")))
    copies = texts.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")).where("n > 1")
    spans = (places.join(ranges, "segment").select("key", (F.col("start") + F.col("from")).alias("from"),
                                                   (F.col("start") + F.col("to") + length - 1).alias("to"))
             .union(copies.where(F.col("size") >= length).select("key", F.lit(0).cast("long"), F.col("size").cast("long"))))

    def merge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for spans in batches:
            out = []
            for found in spans:
                merged = []
                for x in found:
                    if merged and x["from"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], x["to"])
                    else:
                        merged.append([x["from"], x["to"]])
                out.append(merged)
            yield pd.Series(out)

    spans = spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("from", "to"))).alias("spans"))
    spans = saved(spans.select("key", F.pandas_udf(merge, "array<array<long>>")("spans").alias("spans")))
    # A text may have any number of spans, so their number decides whether they are few enough to send to every task.
    if (spans.agg(F.sum(F.size("spans") + 1)).first()[0] or 0) <= BROADCAST_ROWS:
        spans = F.broadcast(spans)

    def strip(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            out = []
            for text, found in zip(texts, spans):
                raw, removed = text.encode(), [list(x) for x in found] if found is not None else []
                at = [0, *(i for pair in removed for i in pair), len(raw)]
                out.append((len(raw), removed, b"".join(raw[a:b] for a, b in zip(at[::2], at[1::2]))))
            yield pd.DataFrame(out, columns=["n", "removed", "kept"])

    rows = packed(docs, key=_short_key(whole_text(text_column))).join(spans, "key", "left")
    text = F.coalesce(F.col("row")[text_column].cast("string"), F.lit(""))
    rows = rows.select("row", F.pandas_udf(strip, "n long, removed array<array<long>>, kept binary")(text, "spans").alias("m"))
    return add_columns(rows, "row", n_bytes=F.col("m.n"), removed=F.col("m.removed"), kept_bytes=F.col("m.kept"))
