"""Column expressions and plan helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuespark.session import checkpoint_dir, work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_ROWS = 1_000_000
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def whole_text(column: str) -> Column:
    """The text of a row; null counts as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def word_list(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), WORD_GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often ``body`` uses it, inner lambdas included.

    A column of an earlier ``select`` gives no such promise: the optimizer may copy its expression to every use.
    """
    return F.transform(F.array(value), body)[0]


def small_batches(df: DataFrame) -> None:
    """Has the session hand texts to Python workers a few MB at a time, unless it sets a size of its own.

    Spark counts rows otherwise, and ten thousand long texts take hundreds of MB outside the executor's heap.
    """
    conf = df.sparkSession.conf
    if BATCH_CONF not in conf.getAll:
        conf.set(BATCH_CONF, BATCH_BYTES)


def text_key(text: Column) -> Column:
    """A key that equal texts share, so that work done for one text serves all its copies."""
    return F.unhex(F.sha2(text, 256))


def add_columns(df: DataFrame, row: str, **results: Column) -> DataFrame:
    """The columns packed in struct ``row``, then ``results``; a result replaces an input column of its name."""
    taken = {name.lower() for name in results}
    kept = [f.name for f in df.schema[row].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col(row)[name].alias(name) for name in kept],
                     *[value.alias(name) for name, value in results.items()])


def packed(docs: DataFrame, **derived: Column) -> DataFrame:
    """``docs`` with each row packed into struct ``row``, beside columns derived from it.

    Packing keeps an operator's own columns apart from input columns that happen to have the same names.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[value.alias(name) for name, value in derived.items()])


def repeated_bits(cells: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits with those set whose cell (column ``cell``, from 0) has counts ``n`` of two or more in all.

    The filter has the same size for any input, so it can be sent to every task; a fuller one only lets more through.
    """
    cell = F.col("cell") + 1
    pages = (cells.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
             .groupBy(F.call_function("bitmap_bucket_number", cell).alias("page"))
             .agg(F.bitmap_construct_agg(F.call_function("bitmap_bit_position", cell)).alias("bits")))
    bitmap = np.zeros(bits // 8, np.uint8)
    for r in pages.collect():  # bits / 8 bytes at most; a local iterator would run a job for each partition
        bitmap[(r["page"] - 1) * 4096:r["page"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bitmap


def has_bit(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which of ``cells`` are set in a bitmap of ``repeated_bits``."""
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where a lost executor cannot take it along."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, block_bytes: int | None = None) -> DataFrame:
    """As ``saved``, but as a Parquet table there: smaller, in few partitions, and with a size the optimizer knows.

    For columns of an operator's own, as Parquet can't hold input columns whose names differ only in case. Readers take
    up to 4096 rows of a row group at once; for rows of several MB, ``block_bytes`` keeps the row groups small.
    """
    path = work_path(df.sparkSession, "table")
    writer = df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism).write
    (writer.option("parquet.block.size", block_bytes) if block_bytes else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when a count proves it small; otherwise as it is, for a shuffled join.

    Meant for tables already saved, whose rows are short keys.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
