"""Exact deduplication: a two-pass Bloom filter lets rows without a copy pass straight through.

The first pass hashes every normalised text and counts how many rows fall on each cell of a filter. A cell that two rows
hit is set. The filter's bitmaps are broadcast, and the second pass tests each row: a text that has a copy finds all its
cells set. Only rows that pass this test are shuffled, by the SHA-256 of their text, to settle which row of a group
stays; all others have no copy and never leave their task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuespark.llm.common import add_columns, packed, stored, whole_text

BITS_PER_ROW = 16
MAX_FILTER_BITS = 2**30
BITMAP_BITS = 32_768


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def _cells(text_hash: Column, bits: int) -> list[Column]:
    """The filter cells of a hash, numbered from 1."""
    return [F.pmod(F.xxhash64(text_hash, F.lit(i)), F.lit(bits)) + 1 for i in (1, 2)]


def repeated_cells(hashes: DataFrame, bits: int) -> DataFrame:
    """Bitmaps of the filter cells that at least two rows of ``hashes`` (column ``h``) fall on."""
    hit = hashes.select(F.explode(F.array(*_cells(F.col("h"), bits))).alias("cell"))
    return (hit.groupBy("cell").count().where("count > 1")
            .groupBy(F.expr("bitmap_bucket_number(cell)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(cell))").alias("bitmap")))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text.

    Adds ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text);
    input columns of these names are replaced. Texts are equal when their normalised forms are identical; null counts
    as empty. The row with the smallest id stays. A null id counts as larger than any other, and of repeated rows
    with that id exactly one stays. An empty table gives an empty result.

    The filter has ``BITS_PER_ROW`` bits for each row, at most ``max_filter_bits``, which bounds what is broadcast
    (128 MB by default). A fuller filter lets more rows through to the shuffle and changes no result.
    """
    bits = min(max_filter_bits, -(-max(1, docs.count() * BITS_PER_ROW) // BITMAP_BITS) * BITMAP_BITS)
    text = normalised(whole_text(text_column))
    bitmaps = repeated_cells(docs.select(F.xxhash64(text).alias("h")), bits)
    rows = packed(docs, id=F.col(f"`{id_column}`"), sha=F.sha2(text, 256), h=F.xxhash64(text))
    found = F.lit(True)
    for i, cell in enumerate(_cells(F.col("h"), bits)):
        side = F.broadcast(bitmaps.select(F.col("bucket").alias(f"b{i}"), F.col("bitmap").alias(f"m{i}")))
        rows = rows.withColumn(f"c{i}", cell)
        rows = rows.join(side, F.expr(f"bitmap_bucket_number(c{i}) = b{i}"), "left")
        byte = F.expr(f"conv(hex(substring(m{i}, int(bitmap_bit_position(c{i}) div 8) + 1, 1)), 16, 10)").cast("int")
        bit = F.expr(f"int(bitmap_bit_position(c{i}) % 8)")
        found = found & F.coalesce(F.call_function("getbit", byte, bit) == 1, F.lit(False))
    rows = rows.select("row", "id", "sha", found.alias("maybe"))

    single = rows.where("not maybe").select("row", "sha", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("n"),
                                            F.lit(True).alias("kept"))
    maybe = rows.where("maybe")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "rows")).alias("first")
    # Read from a table, the groups bring no partitioning along, so the join can divide a text with very many copies.
    groups = stored(maybe.groupBy("sha", "id").agg(F.count("*").alias("rows"))
                    .groupBy("sha").agg(first, F.sum("rows").alias("n"))
                    .select("sha", "n", F.col("first.id").alias("keep_id"), (F.col("first.rows") > 1).alias("repeated")))
    settled = maybe.join(groups, "sha").withColumn("first", F.col("id").eqNullSafe(F.col("keep_id")))
    # Only rows that repeat the id that stays are ranked, as ranking puts all of a text's rows in one task.
    tied = F.col("first") & F.col("repeated")
    ranked = settled.where(tied).withColumn("kept", F.row_number().over(Window.partitionBy("sha").orderBy("n")) == 1)
    settled = settled.where(~tied).withColumn("kept", F.col("first")).unionByName(ranked)
    return add_columns(single.unionByName(settled.select(single.columns)), "row", keep_id=F.col("keep_id"), group_size=F.col("n"),
                       kept=F.col("kept"), text_sha256=F.col("sha"))
