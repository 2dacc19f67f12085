"""Loading the stored tables the jobs start from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``tables_dir``.

    Timestamps stored without a time zone are read as UTC instants.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast("timestamp").alias(f.name)
                      if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name)
                      for f in df.schema.fields])


def read_if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """``read()``, or None when the path it reads does not exist (readers check paths eagerly)."""
    try:
        return read()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
