"""Dense, reproducible numbering of rows without a single-partition window.

Rows are range-partitioned on the ordering columns and sorted within each
partition; every row gets its position in its partition, and each partition an
offset equal to the number of rows in the partitions before it. The ranged
rows are checkpointed to the session's shared checkpoint folder first, so the
partition boundaries and positions are fixed even if executors are lost and
work is recomputed, and the finished numbering is checkpointed too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuespark.session import checkpoint_dir


def dense_index(df: DataFrame, order: Sequence[str | Column], out: str = "idx",
                start: int | Column = 0) -> DataFrame:
    """Add ``out`` = start, start+1, ... in the order of ``order``.

    The ordering should be unique (for example distinct keys); the numbering
    then depends only on the data, not on how the input is split or ordered.
    """
    checkpoint_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.fillna(0, subset=["_off"])
    first = start if isinstance(start, Column) else F.lit(start)
    # The offsets table has one row per partition, so broadcasting it is bounded.
    numbered = ranged.join(F.broadcast(offsets), "_part")
    numbered = numbered.withColumn(out, (first + F.col("_off") + F.col("_pos")).cast("bigint")) \
        .drop("_part", "_pos", "_off")
    # Store the finished numbering so that every later use reads it instead of recomputing offsets.
    return numbered.checkpoint(eager=True)
