"""Best-fit packing of documents into sequences, planned over the histogram of lengths.

Documents of one length are alike to a packer, so best-fit runs on counts: a plan says which sequences take how many
pieces of a length, and at which offset. It has a few rows for each length, whatever the number of documents. Pieces
are numbered within their length and take their planned slots by a join on that rank.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuespark.llm.arrays import parts
from venuespark.llm.common import saved, small_batches

CAPACITY = 1024
END_TOKEN = 2
# How byte-level vocabularies split texts into words.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary of a plain byte-level tokenizer file, if its merges are numbered in the order in which they apply."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split["add_prefix_space"] and not spec.get("normalizer") and not model.get("ignore_merges"))
    if not plain:
        return None
    vocabulary, letters = model["vocab"], _byte_letters()
    order = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    known = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if all(c in letters for c in t)}
    return known if order == sorted(set(order)) and len(known) == len(order) + 256 else None


@cache
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the tokenizer file at ``path``.

    Plain byte-level vocabularies go through an encoder that is several times faster and gives the same ids, except for texts
    that spell out one of the file's added tokens.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ranks, added = _ranks(spec), [t["content"] for t in spec["added_tokens"]]
    quick = ranks and tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if quick is None or any(a in text for a in added):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return quick.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    return encode


def token_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """The token sequences of ``docs`` in pieces of at most ``capacity``: id, ``piece``, ``start``, ``length``, ``ids_crc32``.

    Each text's ids are followed by ``end_token``, so an empty or null text is one piece of one token. Only longer
    texts are cut; the first piece takes what is left over, all others are full. ``ids_crc32`` is of the ids as
    little-endian unsigned 32-bit numbers.
    """
    small_batches(docs)
    docs = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = encoder(tokenizer_path)
        for batch in batches:
            for rows, _, _ in parts(batch, "text"):
                out = []
                for i, text in enumerate(rows.column("text")):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(end_token)).astype("<u4")
                    start, end = 0, (len(ids) - 1) % capacity + 1
                    while start < len(ids):
                        out.append((i, len(out), start, end - start, zlib.crc32(ids[start:end].tobytes())))
                        start, end = end, end + capacity
                row, nth, start, length, crc = (np.array(x, np.int64) for x in zip(*out))
                first = np.searchsorted(row, row)
                yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(row)), pa.array((nth - first).astype(np.int32)),
                                                  pa.array(start), pa.array(length), pa.array(crc)],
                                                 ["id", "piece", "start", "length", "ids_crc32"])

    return (docs.mapInArrow(tokenise, f"id {kind}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_column))


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit over a histogram, longest first: rows of (length, first rank, ranks, first sequence, offset).

    The pieces of a length with ranks r to r + n - 1 go to n consecutive sequences, at one offset.
    """
    plan, room, free, opened = [], {}, [], 0  # room: by free space, runs of sequences (first, how many)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fit = bisect_left(free, length)
            if fit < len(free):
                space = free[fit]
                first, n = room[space].pop()
                if not room[space]:
                    del room[space], free[fit]
            else:
                space, first, n = capacity, opened, left
            each = min(space // length, left)
            used = min(n, left // each)
            opened = max(opened, first + used)
            for i in range(each):
                plan.append((length, rank, used, first, capacity - space + i * length))
                rank, left = rank + used, left - used
            runs = [(space - each * length, first, used)]
            if first + used < opened or space < capacity:
                runs.append((space, first + used, n - used))
            for rest, begin, many in runs:
                if many and rest:
                    if rest not in room:
                        room[rest] = []
                        insort(free, rest)
                    room[rest].append((begin, many))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``capacity``) with the ``sequence_id`` and ``offset`` where each is placed.

    Sequences are filled from offset 0 without gaps. The driver sees one count for each length.
    """
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, block = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            nth += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), block)), pa.array(nth)],
                                             [*names, "_block", "_nth"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = saved(pieces.mapInArrow(number, f"{fields}, _block long, _nth long"))
    blocks = saved(numbered.groupBy("length", "_block").agg(F.count("*").alias("_n")))
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # one row a length
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("length").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "length long, _first long, _ranks long, _sequence long, offset long")
    ranked = numbered.join(blocks.select("length", "_block", before.alias("_before")), ["length", "_block"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_nth"))
    slot = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(plan), "length").where((slot >= 0) & (slot < F.col("_ranks")))
            .select(*names, (F.col("_sequence") + slot).alias("sequence_id"), "offset"))
