"""Licence records in the order of their arrival: the latest version of each venue, and what changed in the catalogue.

A log row has ``record_no`` beside the registry's columns. Only that number orders a venue's records: the dates inside them can
go backwards. Venues are told apart by their cleaned id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuespark import schema as S
from venuespark.functions import text as T
from venuespark.operators import catalog as C

SOURCE_COLUMNS = [c for c in S.REGISTRY_COLUMNS if c in {*S.CATALOG_COLUMNS, "x", "y"}]
# A record that differs from the venue's earlier one only in these is no change.
UNWATCHED = ("modified_at",)


def latest_versions(log: DataFrame) -> DataFrame:
    """The catalogue's columns and ``record_no`` of every venue whose latest record belongs in the catalogue.

    The latest record is chosen before any condition is tested, so a venue that closed or moved away gives no row. Each
    task keeps one record per venue before anything is shuffled. Records without a venue id are ignored.
    """
    record = F.struct("record_no", *SOURCE_COLUMNS)
    latest = (log.groupBy(T.clean_text("venue_id").alias("id")).agg(F.max_by(record, "record_no").alias("latest"))
              .where(F.col("id").isNotNull()).select("latest.*"))
    kept = C.filter_region(C.filter_open(C.clean_fields(latest)), region=None)
    return C.with_wgs84(kept).select(*S.CATALOG_COLUMNS, "record_no")


def catalog_rows(log: DataFrame, provinces: Sequence[str] = S.DEFAULT_PROVINCES) -> DataFrame:
    """``(venue_id, record_no, entry)`` of every record: ``entry`` is its catalogue row, null if it doesn't belong there."""
    cleaned = C.clean_fields(log.select("record_no", *SOURCE_COLUMNS)).where(F.col("venue_id").isNotNull())
    belongs = F.coalesce((F.col("category") == S.COFFEE_SHOP) & (F.col("status") == S.OPEN_STATUS)
                         & T.first_token("address").isin(list(provinces)), F.lit(False))
    located = C.with_wgs84(cleaned.withColumn("belongs", belongs))
    return located.select("venue_id", "record_no", F.when(F.col("belongs"), F.struct(*S.CATALOG_COLUMNS)).alias("entry"))


def changes(records: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``(record_no, venue_id, change)``: each record that added, removed or changed its venue's catalogue row.

    ``records`` come from :func:`catalog_rows`; ``stored`` has the rows that the catalogue held before them, with the same
    columns. A record delivered again unchanged gives nothing.
    """
    both = records.withColumn("new", F.lit(True))
    if stored is not None:
        both = both.unionByName(stored.withColumn("new", F.lit(False)))
    venue = Window.partitionBy("venue_id").orderBy("record_no")
    before, now = F.col("before"), F.col("entry")
    change = (F.when(before.isNull() & now.isNotNull(), "added").when(before.isNotNull() & now.isNull(), "removed")
              .when(before.isNotNull() & now.isNotNull() & _differs(before, now), "changed"))
    return (both.withColumn("before", F.lag("entry").over(venue)).where("new")
            .select("record_no", "venue_id", change.alias("change")).where(F.col("change").isNotNull()))


def _differs(a: Column, b: Column) -> Column:
    return ~reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in S.CATALOG_COLUMNS if c not in UNWATCHED])


def current(records: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``(venue_id, record_no, entry)``: the catalogue after ``records``, one row per venue that is in it."""
    both = records if stored is None else records.unionByName(stored)
    last = both.groupBy("venue_id").agg(F.max_by(F.struct("record_no", "entry"), "record_no").alias("last"))
    return last.select("venue_id", "last.record_no", "last.entry").where(F.col("entry").isNotNull())
