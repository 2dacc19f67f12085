"""JSON lines export: one object per row, named fields, nulls written, UTF-8 unescaped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def export_json(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` to ``path`` as JSON lines; null fields are written as null.

    An existing ``path`` is an error unless ``replace`` is set.
    """
    (df.write.mode("overwrite" if replace else "errorifexists")
     .option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON lines written by :func:`export_json` with a known schema."""
    return spark.read.schema(schema).json(path)
