"""Jobs over the log of licence records, which keep the catalogue current as records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespark import schema as S
from venuespark.operators import versions as V
from venuespark.plans import sql_fragments as Q
from venuespark.session import work_path
from venuespark.sources.ledger import Ledger
from venuespark.sources.tables import read_table

CHANGES_SCHEMA = "record_no long, venue_id string, change string"


def latest_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue made of each venue's most recently received record."""
    return V.latest_versions(read_table(spark, tables_dir, "licence_log"))


def apply_records(log: DataFrame, state_dir: str) -> None:
    """Bring the catalogue stored in ``state_dir`` up to date with the records of ``log`` that came after the last one applied.

    Stores the changes and the new catalogue; records up to the last one applied are skipped, whenever they turn up.
    """
    ledger = Ledger(log.sparkSession, state_dir, "last_record long")
    runs = ledger.runs()
    stored = ledger.read("catalog", runs[-1:])
    fresh = log.where(F.col("record_no") > runs[-1]["last_record"]) if runs else log
    last = fresh.agg(F.max("record_no")).first()[0]
    if last is None:
        return
    folder = ledger.new_folder()
    records = V.catalog_rows(fresh)
    V.changes(records, stored).write.parquet(f"{folder}/changes")
    V.current(records, stored).write.parquet(f"{folder}/catalog")
    ledger.finish(folder, len(runs) + 1, last_record=last)


def stored_catalog(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The catalogue that :func:`apply_records` keeps, or None before the first run."""
    ledger = Ledger(spark, state_dir, "last_record long")
    stored = ledger.read("catalog", ledger.runs()[-1:])
    return None if stored is None else stored.select("entry.*", "record_no")


def catalog_changes(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the stored log to the catalogue and report every venue that has entered it, left it or changed in it.

    With the ``state_dir`` of an earlier run, only later records are applied; the report covers all runs.
    """
    state_dir = state_dir or work_path(spark, "current_catalog")
    apply_records(read_table(spark, tables_dir, "licence_log"), state_dir)
    found = Ledger(spark, state_dir, "last_record long").read("changes")
    return spark.createDataFrame([], CHANGES_SCHEMA) if found is None else found


# Reference SQL (DuckDB, stored tables as views) for the jobs above.

_OPEN = (f"coalesce(category = '{S.COFFEE_SHOP}' AND status = '{S.OPEN_STATUS}' AND {Q.first_token('address')} IN "
         f"({', '.join(repr(p) for p in S.DEFAULT_PROVINCES)}), false)")
_BOTH = f"{Q.parse_decimal('x')} IS NOT NULL AND {Q.parse_decimal('y')} IS NOT NULL"
_RECORDS = (f"SELECT *, CASE WHEN {_BOTH} THEN {Q.parse_decimal('x')} END AS xm, CASE WHEN {_BOTH} THEN {Q.parse_decimal('y')} END AS ym, "
            f"{_OPEN} AS belongs FROM (SELECT record_no, {', '.join(f'{Q.clean(c)} AS {c}' for c in S.REGISTRY_COLUMNS)} "
            "FROM licence_log) WHERE venue_id IS NOT NULL")
_LOCATED = Q.grid_to_wgs84(_RECORDS, "xm", "ym", Q.G.TM, "lat", "lon")

LATEST_VENUES_SQL = (f"SELECT {', '.join(S.CATALOG_COLUMNS)}, record_no FROM (SELECT * FROM ({_LOCATED}) "
                     "QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY record_no DESC) = 1) WHERE belongs")

_WATCHED = [c for c in S.CATALOG_COLUMNS if c not in V.UNWATCHED]
_ROW = "{" + ", ".join(f"'{c}': {c}" for c in _WATCHED) + "}"
CATALOG_CHANGES_SQL = f"""
SELECT record_no, venue_id, change FROM (
  SELECT record_no, venue_id, CASE WHEN belongs AND NOT before THEN 'added' WHEN before AND NOT belongs THEN 'removed'
         WHEN before AND belongs AND entry IS DISTINCT FROM earlier THEN 'changed' END AS change
  FROM (SELECT record_no, venue_id, belongs, {_ROW} AS entry, coalesce(lag(belongs) OVER w, false) AS before, lag({_ROW}) OVER w AS earlier
        FROM ({_LOCATED}) WINDOW w AS (PARTITION BY venue_id ORDER BY record_no))
) WHERE change IS NOT NULL"""
