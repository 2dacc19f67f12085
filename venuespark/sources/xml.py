"""Licence-dump XML: a header mapping field tags to labels, then one element per record.

A dump is read as text that ends at every record's end tag, so one large file is shared among many tasks; each record is then
parsed by itself with an all-text schema (``01`` stays ``01`` and surrounding spaces are kept). Field names come from
the dump's own header element, whose labels are mapped to the registry's column names.
"""

from __future__ import annotations

import re
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark import schema as S
from venuespark.functions.plan import fence
from venuespark.sources.csv import text_schema

_RECORD = {"ignoreSurroundingSpaces": "false", "nullValue": "", "mode": "PERMISSIVE"}


def _records(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """Text up to the end tag of each record (column ``value``), what precedes the record included."""
    reader = spark.read.option("lineSep", f"</{row_tag}>").option("recursiveFileLookup", "true")
    return reader.text(path)


def read_header(spark: SparkSession, path: str, row_tag: str = "row", header_tag: str = "columns") -> dict[str, str]:
    """The dump's tag-to-label mapping: one small element before the first record, so reading stops early in a single file."""
    pattern = f"(?s)<{header_tag}[\\s>].*?</{header_tag}>"
    found = (_records(spark, path, row_tag).where(F.contains("value", F.lit(f"</{header_tag}>")))
             .select(F.regexp_extract("value", pattern, 0).alias("header")).first())
    if found is None:
        raise ValueError(f"no <{header_tag}> header element in {path}")
    return {field.tag: "".join(field.itertext()) for field in ElementTree.fromstring(found["header"])
            if any(field.itertext())}


def read_registry_xml(spark: SparkSession, path: str, row_tag: str = "row",
                      header_tag: str = "columns") -> DataFrame:
    """Registry records from an XML dump, columns named and ordered as in the registry.

    Every value is text; empty elements read as null. Fields whose label is not
    a known registry label keep their label as name and follow the known ones.
    ``path`` is a file or a folder of files in UTF-8; an end tag inside a CDATA section would cut its record.
    """
    tag_to_label = read_header(spark, path, row_tag, header_tag)
    element = F.regexp_extract("value", f"(?s)<{re.escape(row_tag)}[\\s>].*$", 0)
    texts = _records(spark, path, row_tag).select(element.alias("element")).where(F.col("element") != "")
    record = F.from_xml(F.concat("element", F.lit(f"</{row_tag}>")), text_schema(list(tag_to_label)).simpleString(), _RECORD)
    rows = fence(texts.select(record.alias("r"))).select("r.*")  # so that filters don't parse a record again
    named = {S.LABEL_TO_COLUMN.get(label, label): tag for tag, label in tag_to_label.items()}
    order = [c for c in S.REGISTRY_COLUMNS if c in named] + [c for c in named if c not in S.REGISTRY_COLUMNS]
    return rows.select([F.col(f"`{named[c]}`").alias(c) for c in order])
