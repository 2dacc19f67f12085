"""Headed UTF-8 CSV tables with standard quoting.

Fields with commas, quotes or line breaks are quoted and quotes doubled. On
write, null is an empty field and the empty string a quoted ``""``, so the two
stay distinct when read back; surrounding white space is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from venuespark.sources.tables import read_if_exists

_WRITE = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Quoted empty fields read as this marker first, so that they stay distinct
# from unquoted empty fields (nulls) and can be turned back into ''.
_EMPTY_MARK = "\ue000<empty>\ue000"

_READ = {"header": "true", "emptyValue": _EMPTY_MARK, "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def _records_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a line ends inside quotes, or holds white space only, which reads as a record just when lines are not split."""
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    return not spark.read.text(path).where((quotes % 2 == 1) | value.rlike(r"^[\x00-\x20]+$")).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_value: str | None = None, drop_repeated_headers: bool = True,
             empty_as_null: bool = False, divide_files: bool = False) -> DataFrame:
    """Read a headed CSV folder or file; without a schema every column is text.

    ``null_value`` names a marker read as null (for example ``None``). With
    ``drop_repeated_headers`` every line equal to the header is dropped, not
    only the first line of each file. ``empty_as_null`` reads empty fields as null.

    A field may hold line breaks, so one task reads each file. With ``divide_files`` the lines are looked through first,
    and if no field holds a line break, many tasks share a large file. The rows are the same.
    """
    reader = spark.read.options(**_READ)
    if divide_files:
        reader = reader.option("multiLine", _records_span_lines(spark, path))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    empty = F.lit(None).cast("string") if empty_as_null else F.lit("")

    def restore(c: str):
        col = F.col(f"`{c}`")
        blank = (col == _EMPTY_MARK) | (col == "") if empty_as_null else (col == _EMPTY_MARK)
        return F.when(blank, empty).otherwise(col).alias(c)

    df = df.select([restore(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes])
    if drop_repeated_headers:
        text_cols = [c for c, t in df.dtypes if t == "string"]
        if text_cols and len(text_cols) == len(df.columns):
            same = reduce(lambda a, b: a & b,
                          [F.coalesce(F.col(f"`{c}`") == F.lit(c), F.lit(False)) for c in text_cols])
            df = df.where(~same)
    return df


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def write_csv(df: DataFrame, path: str, null_value: str | None = None) -> None:
    """Replace the table at ``path`` with ``df`` as headed UTF-8 CSV."""
    writer = df.write.mode("overwrite").options(**_WRITE)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``, creating it when absent.

    Every written file starts with the header line, which readers skip; rows
    written earlier are never rewritten.
    """
    df.write.mode("append").options(**_WRITE).csv(path)


def read_csv_if_exists(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame | None:
    """The text table at ``path``, or None when nothing has been written there yet."""
    return read_if_exists(lambda: read_csv(spark, path, text_schema(columns)))
