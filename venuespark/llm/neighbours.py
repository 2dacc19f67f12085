"""Approximate nearest neighbours by cosine, over a hierarchical k-means tree.

The tree is fitted on a bounded sample of the vectors: each node splits its share by k-means until a leaf stands for few enough
rows. Every row is then filed under the leaf it descends to. A search goes down to the nearest leaf and keeps the branches that it
passes in a priority queue; the nearest of them is descended next (best bin first). How many leaves a search visits is
calibrated: some vectors are compared with all rows, and the visits widen until enough of their true neighbours lie in
visited leaves.

Neighbouring leaves stand on a shelf. Searches meet the rows of their leaves in a join on the shelf. Equal vectors are one entry of the index that carries their
smallest ids, so any number of copies costs no more than one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuespark.llm.common import stored

SAMPLE_VALUES = 1 << 22
CALIBRATION_ROWS = 256
RECALL = 0.95
BRANCHES = 16
LEAF_ROWS = 256
MIN_SAMPLE = 16
SHELF_ROWS = 16_384
KEY = ["h1", "h2"]


class Tree(NamedTuple):
    """Centres of all nodes but the root, each node's first child and number of children, and each leaf's number (else -1)."""

    centres: np.ndarray
    first: np.ndarray
    children: np.ndarray
    leaf: np.ndarray


class Index(NamedTuple):
    """The filed vectors, the tree above them, how many entries each leaf has, and how many leaves a search visits."""

    rows: DataFrame
    tree: Tree
    sizes: np.ndarray
    visits: int

    def shelves(self) -> np.ndarray:
        """The shelf of each leaf: neighbouring leaves share one, up to about ``SHELF_ROWS`` entries."""
        return (np.cumsum(self.sizes) - self.sizes) // SHELF_ROWS


def unit_vectors(column: pa.Array, dimension: int) -> np.ndarray:
    """The vectors of an Arrow list column in double precision, each scaled to length 1."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    x = x / np.abs(x).max(1, keepdims=True, initial=0) if _extreme(x) else x
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _extreme(x: np.ndarray) -> bool:
    """Whether squares of the components may leave the range of doubles."""
    largest = np.abs(x).max(1, initial=0) if len(x) else np.ones(1)
    return bool(largest.max() > 1e140 or largest.min() < 1e-140)


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def fit_tree(sample: np.ndarray, rows: int, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS) -> Tree:
    """A tree over unit vectors that stand for ``rows`` rows in all, with leaves for about ``leaf_rows`` of them.

    A leaf keeps at least ``MIN_SAMPLE`` vectors of the sample, so the tree's size is bounded by that of the sample.
    """
    rng = np.random.default_rng(7)
    enough = max(MIN_SAMPLE, leaf_rows * len(sample) / max(1, rows))
    centres, first, children = [np.zeros(sample.shape[1])], [0], [0]
    open_nodes = [(0, sample)]
    while open_nodes:
        node, x = open_nodes.pop()
        k = min(branches, int(len(x) / enough))
        if k < 2:
            continue
        found = _k_means(x, k, rng)
        nearest = (x @ found.T).argmax(1)
        used = np.unique(nearest)
        if len(used) < 2:
            continue
        first[node], children[node] = len(centres), len(used)
        for i in used:
            open_nodes.append((len(centres), x[nearest == i]))
            centres.append(found[i])
            first.append(0)
            children.append(0)
    children = np.array(children)
    return Tree(np.array(centres), np.array(first), children, np.where(children == 0, np.cumsum(children == 0) - 1, -1))


def leaf_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf that each vector descends to, always taking the nearest child."""
    out, groups = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))]
    while groups:
        node, rows = groups.pop()
        if tree.children[node] == 0:
            out[rows] = tree.leaf[node]
            continue
        first = tree.first[node]
        nearest = (x[rows] @ tree.centres[first:first + tree.children[node]].T).argmax(1)
        groups += [(first + i, rows[nearest == i]) for i in np.unique(nearest)]
    return out


def leaves_in_order(tree: Tree, closeness: np.ndarray) -> Iterator[int]:
    """Leaves by best bin first, for one search with its ``closeness`` to the centre of every node."""
    queue = [(0.0, 0)]
    while queue:
        _, node = heapq.heappop(queue)
        while tree.children[node]:
            first = tree.first[node]
            near = closeness[first:first + tree.children[node]]
            best = int(near.argmax())
            for i, c in enumerate(near.tolist()):
                if i != best:
                    heapq.heappush(queue, (-c, int(first) + i))
            node = int(first) + best
        yield int(tree.leaf[node])


def leaves_to_visit(tree: Tree, sizes: np.ndarray, visits: int, x: np.ndarray, least: int) -> list[list[int]]:
    """For each search its ``visits`` first leaves, or more until they hold ``least`` entries."""
    out = []
    for closeness in x @ tree.centres.T:
        chosen, held = [], 0
        for leaf in leaves_in_order(tree, closeness):
            if len(chosen) >= visits and held >= least:
                break
            chosen.append(leaf)
            held += sizes[leaf]
        out.append(chosen)
    return out


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int, int]:
    """``(id, vector, h1, h2)`` of rows that can be searched, their number and the length of their vectors.

    Vectors that are null, empty, zero or hold a null or non-finite component are left out, as are those whose length is
    not the most common one. ``h1`` and ``h2`` are equal for equal vectors only.
    """
    v = F.col("vector")
    whole = (F.forall(v, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & F.exists(v, lambda c: c != 0))
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector")).where(
        F.col("id").isNotNull() & v.isNotNull() & whole)
    common = rows.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return rows.limit(0).select("id", "vector", *_keys(v)), 0, 1
    return rows.where(F.size(v) == common["length"]).select("id", "vector", *_keys(v)), common["count"], common["length"]


def _keys(vector: Column) -> list[Column]:
    return [F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit(1), vector).alias("h2")]


def _first_of_each(rows: DataFrame, n: int) -> DataFrame:
    """``(h1, h2, ids, vector)`` for each distinct vector, with its ``n`` smallest ids; each task first drops all others."""
    same = Window.partitionBy(*KEY).orderBy("id")
    return (rows.withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= n)
            .groupBy(*KEY).agg(F.array_sort(F.collect_set("id")).alias("ids"), F.first("vector").alias("vector")))


def build_index(rows: DataFrame, count: int, dimension: int, k: int, recall: float = RECALL, leaf_rows: int = LEAF_ROWS) -> Index:
    """Files the ``rows`` of ``usable`` for searches of ``k`` neighbours.

    The tree is fitted on a sample of about ``SAMPLE_VALUES`` numbers (65,536 vectors of 64), taken by a hash of the vector.
    ``CALIBRATION_ROWS`` of its vectors are compared with every row.
    """
    share = min(1.0, SAMPLE_VALUES / dimension / max(1, count))
    sample = (rows.where(F.pmod("h2", F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("vector", *KEY)
              .dropDuplicates(KEY).orderBy(*KEY).toArrow().combine_chunks())
    column = sample.column("vector").combine_chunks()
    known = unit_vectors(column, dimension)
    tree = fit_tree(known, count, leaf_rows=leaf_rows)
    entry_type = f"h1 long, h2 long, ids {_type(rows, 'id', 'array<{}>')}, vector {_type(rows, 'vector')}, leaf int"

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaf_of(tree, unit_vectors(batch.column("vector"), dimension))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    filed = stored(_first_of_each(rows, k + 1).mapInArrow(file, entry_type))
    sizes = np.zeros(int(tree.leaf.max()) + 1, np.int64)
    for r in filed.groupBy("leaf").count().collect():  # as many rows as the tree has leaves
        sizes[r["leaf"]] = r["count"]
    tests = known[:CALIBRATION_ROWS]
    return Index(filed, tree, sizes, _calibrated_visits(filed, tree, tests, dimension, k, recall))


def _type(rows: DataFrame, column: str, form: str = "{}") -> str:
    return form.format(rows.schema[column].dataType.simpleString())


def _calibrated_visits(filed: DataFrame, tree: Tree, tests: np.ndarray, dimension: int, k: int, recall: float) -> int:
    """How many leaves must be visited to find ``recall`` of the ``k`` true neighbours of the vectors ``tests``."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, leaf = np.full((len(tests), k + 1), -np.inf), np.zeros((len(tests), k + 1), np.int32)
        for batch in batches:
            found = tests @ unit_vectors(batch.column("vector"), dimension).T
            at = np.argpartition(-found, min(k, found.shape[1] - 1), 1)[:, :k + 1] if found.shape[1] else np.zeros((len(tests), 0), int)
            score = np.concatenate([score, np.take_along_axis(found, at, 1)], 1)
            leaf = np.concatenate([leaf, batch.column("leaf").to_numpy()[at]], 1)
            best = np.argsort(-score, 1)[:, :k + 1]
            score, leaf = np.take_along_axis(score, best, 1), np.take_along_axis(leaf, best, 1)
        test = np.repeat(np.arange(len(tests)), k + 1)
        real = np.isfinite(score.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(test[real]), pa.array(score.ravel()[real]), pa.array(leaf.ravel()[real])],
                                         ["test", "score", "leaf"])

    found = filed.select("vector", "leaf").mapInArrow(nearest, "test long, score double, leaf int")
    best = Window.partitionBy("test").orderBy(F.desc("score"))
    true = found.withColumn("n", F.row_number().over(best)).where(F.col("n").between(2, k + 1)).collect()  # the first is the vector itself
    orders = [{leaf: i + 1 for i, leaf in enumerate(leaves_in_order(tree, c))} for c in tests @ tree.centres.T]
    needed = np.array([orders[r["test"]][r["leaf"]] for r in true])
    visits = 1
    while (needed <= visits).sum() < recall * len(needed):
        visits += 1
    return visits


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding", recall: float = RECALL, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row where ``queries`` holds, the ``k`` nearest other rows by cosine.

    Nearest first, ties to the smaller id; fewer rows only where the table has no more. ``queries`` is a condition on
    column ``id``. Vectors as ``usable`` leaves them out take no part. A row that occurs again counts once. If an id has several
    vectors, each is searched, and a neighbour's score is that of its nearest vector.
    """
    rows, count, dimension = usable(vectors, id_column, vector_column)
    if not count:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    index = build_index(rows, count, dimension, k, recall, leaf_rows)
    tree, sizes, visits, shelf_of = index.tree, index.sizes, index.visits, index.shelves()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shelf, leaves = [], [], []
            for i, chosen in enumerate(leaves_to_visit(tree, sizes, visits, unit_vectors(batch.column("vector"), dimension), k + 1)):
                chosen = np.sort(chosen)
                for found in np.split(chosen, np.flatnonzero(np.diff(shelf_of[chosen])) + 1):
                    row.append(i)
                    shelf.append(shelf_of[found[0]])
                    leaves.append(found)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row, pa.int64())).columns, pa.array(shelf, pa.int64()),
                                              pa.array(leaves, pa.list_(pa.int32()))], [*batch.schema.names, "shelf", "leaves"])

    asked = rows.where(queries)
    searches = stored(_first_of_each(asked, 1).select(*KEY, "vector").mapInArrow(
        plan, f"h1 long, h2 long, vector {_type(rows, 'vector')}, shelf long, leaves array<int>"))
    shelves = rows.sparkSession.createDataFrame(list(enumerate(shelf_of.tolist())), "leaf int, shelf long")  # one row a leaf
    best = _search(index.rows.join(F.broadcast(shelves), "leaf"), searches, dimension, k)
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("id").alias("query_id"), *KEY).distinct().join(best, KEY)
            .select("query_id", F.posexplode(others).alias("place", "b"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "b.id", "b.score"))


def _search(entries: DataFrame, searches: DataFrame, dimension: int, k: int) -> DataFrame:
    """``(h1, h2, best)``: for each searched vector the ``k + 1`` nearest rows in its leaves, its own among them, best first.

    The entries and the searches of a shelf are dealt into parts of about ``SHELF_ROWS``, and each part of one meets each
    part of the other, so a crowded or much searched shelf takes more tasks and not larger ones.
    """
    share = lambda df, name: df.groupBy("shelf").agg(F.ceil(F.count("*") / (2 * SHELF_ROWS)).alias(name))
    parts = F.broadcast(share(entries, "of_entries").join(share(searches, "of_searches"), "shelf"))  # one row a shelf

    def dealt(df: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        return (df.join(parts, "shelf").withColumn(own, F.pmod("h1", own_parts))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_parts) - 1)))
                .drop("of_entries", "of_searches"))

    def compare(entries: pa.Table, searches: pa.Table) -> pa.Table:
        score, search, entry = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(entries) and len(searches):
            x, q = (unit_vectors(t["vector"].combine_chunks(), dimension) for t in (entries, searches))
            leaf, leaves = entries["leaf"].to_numpy(), searches["leaves"].combine_chunks()
            visitor, visited = np.repeat(np.arange(len(q)), leaves.value_lengths().to_numpy()), leaves.flatten().to_numpy()
            for number in np.unique(leaf):
                held, asking = np.flatnonzero(leaf == number), visitor[visited == number]
                for some in np.split(asking, range(512, len(asking), 512)):
                    found = q[some] @ x[held].T
                    best = np.argpartition(-found, min(k, len(held) - 1), 1)[:, :k + 1]
                    score.append(np.take_along_axis(found, best, 1).ravel())
                    search.append(np.repeat(some, best.shape[1]))
                    entry.append(held[best].ravel())
        score, search, entry = map(np.concatenate, (score, search, entry))
        order = np.lexsort((-score, search))
        first = np.searchsorted(search[order], search[order])
        order = order[np.arange(len(order)) - first <= k]
        search = pa.array(search[order])
        return pa.Table.from_arrays([searches["h1"].take(search), searches["h2"].take(search), entries["ids"].take(pa.array(entry[order])),
                                     pa.array(score[order])], ["h1", "h2", "ids", "score"])

    group = ["shelf", "i", "j"]
    found = (dealt(entries, "i", "of_entries", "j", "of_searches").groupBy(*group)
             .cogroup(dealt(searches, "j", "of_searches", "i", "of_entries").groupBy(*group))
             .applyInArrow(compare, f"h1 long, h2 long, ids {_type(entries, 'ids')}, score double"))
    nearest = Window.partitionBy(*KEY).orderBy(F.desc("score"), "id")
    return (found.select(*KEY, F.explode("ids").alias("id"), "score").groupBy(*KEY, "id").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
            .groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("best")))
