"""Near-duplicate groups by an exact Jaccard join in metric space.

Jaccard distance is a metric, but texts that share nothing are all at distance 1 from each other, so a few documents as
pivots can't divide a corpus. The first pivots are therefore the shingles themselves, as sets of one. A document is
nearest to the shingles it holds, and the rarest in a fixed order is its own; the threshold says how many more regions it
must be copied to so that every partner within reach meets it in one. Inside the regions documents are the pivots:
each round compares the members with a few of them, links what is near, and retires these pivots, as all their partners
are then known. Distances obey the triangle inequality, so a member goes on to a pivot only if the two are about as far
from the region's first pivot. Regions whose members are all linked are done; the others recurse with more pivots. No
pair above the threshold is missed, and a group of copies costs a comparison each, not one for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespark.llm.arrays import LOWER, NOT_SPACE, mixed, parts, span_hashes, word_spans
from venuespark.llm.common import add_columns, has_bit, packed, repeated_bits, small_batches, small_side, stored, whole_text

MAX_COMMON = 1_000_000
PIVOT_GROWTH = 32
FILTER_BITS = 2**28
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``width`` words; fewer words are one run, none an empty set."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = span_hashes(data, starts, ends)
    runs = np.zeros(len(words), np.uint64)
    for i in range(width):  # a run that would reach into the next row is never used
        runs[:len(words) - i] = runs[:len(words) - i] * _STEP + words[i:]
    runs, out = mixed(runs), []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        else:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = mixed(np.array([short]) * _STEP + w)[0]
            out.append(np.array([short] if b > a else [], np.uint64))
    return out


def _node(shingles: np.ndarray) -> int:
    """A number for a set, from its size and members: equal sets share it."""
    return int(mixed(np.array([mixed(shingles ^ _STEP).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _sets(docs: DataFrame, width: int, emit, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in parts(batch, "text"):
                yield emit(rows, shingle_sets(data, offsets, width))

    return docs.mapInArrow(run, schema)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with, directly or not) for the nodes of ``links`` (a, b).

    Each round links every node to the smallest in its neighbourhood, first its larger neighbours, then the smaller ones;
    this shortens all paths until each component is a star. Every step aggregates before it joins.
    """
    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first())

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large.where("a <> b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        small = stored(small.select("x.*").where("a <> b").distinct())
        links, after = small, state(small)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def find_groups(docs: DataFrame, text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``node`` and ``component`` of the shingle sets that have a near duplicate; see ``mark_groups``."""
    small_batches(docs)
    text = docs.select(whole_text(text_column).alias("text"))

    def repeated(rows: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["token", "n"])

    # The order of shingles within a set is by hash, with those of many documents last. Any order gives the same result.
    many = max(20, docs.count() // 2000)
    common = (_sets(text, width, repeated, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= many).orderBy(F.desc("n")).limit(MAX_COMMON).select("token").toPandas())
    last = docs.sparkSession.sparkContext.broadcast(np.sort(common["token"].to_numpy(np.int64).view(np.uint64)))

    def nearest(s: np.ndarray) -> np.ndarray:
        """The shingles whose regions a set belongs to, in order; none if not even a set of one shingle more is near enough."""
        reach = len(s) - -(-len(s) * percent // 100) + 1
        alone = reach == 1 and len(s) * 100 < (len(s) + 1) * percent
        hit = np.minimum(np.searchsorted(last.value, s), len(last.value) - 1)
        late = last.value[hit] == s if len(last.value) else np.zeros(len(s), bool)
        return np.concatenate([s[~late], s[late]])[:0 if alone else reach]

    def cells(tokens: np.ndarray) -> np.ndarray:
        return (tokens % np.uint64(FILTER_BITS)).astype(np.int64)

    def count(rows: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(cells(np.concatenate([*map(nearest, sets), np.zeros(0, np.uint64)])), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["cell", "n"])

    shared = docs.sparkSession.sparkContext.broadcast(repeated_bits(_sets(text, width, count, "cell long, n long"), FILTER_BITS))

    def regions(rows: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        out = [(np.zeros(0, np.int64),) * 4]
        for s in sets:
            first = nearest(s)
            at = np.flatnonzero(has_bit(shared.value, cells(first)))
            if len(at):
                out.append((first[at].view(np.int64), np.full(len(at), _node(s)), np.full(len(at), len(s)), at))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(t)) for x, t in zip(zip(*out), ("i8", "i8", "i4", "i4"))],
                                          ["token", "node", "n", "at"])

    members = stored(_sets(text, width, regions, "token long, node long, n int, at int").distinct())
    met = members.groupBy("token").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y").select("token")
    members = stored(members.join(met, "token"))

    # Whole sets take more room than their texts, so only those that some pair needs are ever stored.
    def sets_of(nodes: DataFrame) -> DataFrame:
        whole = _sets(text, width, lambda rows, sets: pa.RecordBatch.from_arrays(
            [pa.array([_node(s) for s in sets], pa.int64()), _lists(sets)], ["node", "shingles"]), "node long, shingles array<long>")
        return stored(whole.join(small_side(nodes), "node", "left_semi").dropDuplicates(["node"]))

    # Of two sets' common shingles, all but those past the end of one set's regions lie in regions of both.
    past = F.ceil(F.first("n") * percent / 100) - 1
    near_by = stored(members.groupBy("node").agg(F.collect_set("token").alias("tokens"), F.first("n").alias("n"), past.alias("past")))

    known, whole, pivots = None, None, 1
    members = members.withColumn("component", F.col("node")).withColumn("far", F.lit(None).cast("double"))
    while not members.isEmpty():
        seat = F.pmod(F.xxhash64("node", F.lit(pivots)), F.lit(pivots))
        chosen = (members.groupBy("token", seat.alias("seat")).agg(F.min(F.struct("node", "n", "at", "component", "far")).alias("p"))
                  .select("token", "p"))
        both = F.col("n") + F.col("p.n")
        most = F.least("at", "p.at") + 1 + F.least(F.col("n") - 1 - F.col("at"), F.col("p.n") - 1 - F.col("p.at"))
        near = ((F.least("n", "p.n") * 100 >= F.greatest("n", "p.n") * percent) & (most * (100 + percent) >= both * percent)
                & (F.col("component") != F.col("p.component"))
                & F.coalesce(F.abs(F.col("far") - F.col("p.far")) <= 1 - percent / 100 + 1e-9, F.lit(True)))
        pairs = stored(members.join(chosen, "token").where(near)
                      .select(F.least("node", "p.node").alias("a"), F.greatest("node", "p.node").alias("b")).distinct())
        known_of = lambda c: near_by.select(F.col("node").alias(c), F.struct("tokens", "n", "past").alias(f"of_{c}"))
        at_most = F.size(F.array_intersect("of_a.tokens", "of_b.tokens")) + F.greatest("of_a.past", "of_b.past")
        pairs = stored(pairs.join(known_of("a"), "a").join(known_of("b"), "b")
                      .where(at_most * (100 + percent) >= (F.col("of_a.n") + F.col("of_b.n")) * percent).select("a", "b"))
        new = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        new = stored(new if whole is None else new.join(whole.select("node"), "node", "left_anti"))
        if whole is None or not new.isEmpty():
            whole = sets_of(new) if whole is None else whole.union(sets_of(new))
        side = lambda c: (whole.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}"))
                          .join(small_side(pairs.select(c).distinct()), c, "left_semi"))
        both_have = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - both_have
        compared = stored(small_side(pairs).join(side("a"), "a").join(side("b"), "b").select(
            "a", "b", (1 - both_have / union).alias("d"), (both_have * 100 >= union * percent).alias("linked")))
        found = compared.where("linked").select("a", "b")
        known = stored(components(found if known is None else found.union(known.select("component", "node"))))

        rest = members.join(chosen.select("token", F.col("p.node").alias("node")), ["token", "node"], "left_anti")
        if pivots == 1:  # how far each member is from its region's first pivot, where that was measured
            ways = compared.select("a", "b", "d").union(compared.select("b", "a", "d")).toDF("node", "pivot", "d")
            rest = (rest.join(chosen.select("token", F.col("p.node").alias("pivot")), "token")
                    .join(ways, ["node", "pivot"], "left").withColumn("far", F.col("d")))
        rest = (rest.select("token", "node", "n", "at", "far").join(known, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
        rest = stored(rest)
        open_regions = (rest.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                        .where("x < y").select("token"))
        members = stored(rest.join(open_regions, "token").select("token", "node", "n", "at", "component", "far"))
        pivots *= PIVOT_GROWTH
    return known if known is not None else members.select("node", "component")


def mark_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """Every row of ``docs`` with ``n_shingles`` and ``component_id``, the smallest id of its group of near duplicates.

    Texts are near duplicates when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``/100; groups are what such links connect. A text of fewer words is one shingle. Texts without words,
    null ones included, are linked with nothing. A null id counts as larger than any other. Input columns of the
    added names are replaced. Sets are told apart by a 64-bit hash.
    """
    small_batches(docs)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            batch, out = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"]), []
            for _, data, offsets in parts(batch, "text"):
                out += [(len(s), _node(s) if len(s) else None) for s in shingle_sets(data, offsets, width)]
            yield pd.DataFrame({"n": pd.array([n for n, _ in out], "int64"), "node": pd.array([x for _, x in out], "Int64")})

    groups = find_groups(docs, text_column, width, percent)
    # Filters on a deterministic function's result would measure each text twice, in two Python workers a task.
    measured = F.pandas_udf(measure, "n long, node long").asNondeterministic()
    rows = packed(docs, id=F.col(f"`{id_column}`"), m=measured(whole_text(text_column)))
    rows = rows.select("row", "id", "m.n", "m.node").join(small_side(groups), "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    least = stored(rows.where("node is not null").groupBy("component").agg(F.min("id").alias("least")))
    rows = rows.join(small_side(least), "component", "left")
    return add_columns(rows, "row", n_shingles=F.col("n"),
                       component_id=F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("least")))
