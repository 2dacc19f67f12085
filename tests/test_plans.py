"""Plan shape: Python runs only where no built-in expression can, and never row at a time."""

from __future__ import annotations

import re

import pytest

from venuespark.plans import catalog, geo, prices, ratings, text

NATIVE = [catalog.catalog, catalog.open_coffee_shops, catalog.cleaned_registry, catalog.liked_venues,
          geo.pairs_to_wgs84, geo.pairs_between_grids, geo.points_to_bessel, geo.measured_pairs,
          geo.nearby_venues, geo.nearby_counts, prices.parsed_prices, prices.independent_venues,
          prices.catalog_prices, prices.venue_price_summary, text.document_word_counts,
          ratings.encoded_ratings, ratings.item_stats, ratings.users, ratings.request_likes,
          ratings.all_likes, ratings.supported_candidates]
PYTHON = [text.name_search, prices.listing_matches, prices.page_menus]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_jobs_run_no_python(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct"):
        assert op not in plan


@pytest.mark.parametrize("job", PYTHON, ids=[j.__name__ for j in PYTHON])
def test_python_only_as_arrow_batches(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_catalogue_jobs_read_only_the_columns_they_need(spark, small_tables):
    def read(df) -> set[str]:
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().toString())
        return {c.split(":")[0] for schema in schemas for c in schema.split(",")}

    ids = catalog.catalog(spark, small_tables, ("venue_id",))
    assert read(ids) == {"venue_id", "status", "category", "address"}
    places = catalog.catalog(spark, small_tables, ("venue_id", "name", "lat", "lon"))
    assert len(read(places)) == 7
