"""The like-request stream as a job over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuespark.plans import sql_fragments as Q
from venuespark.plans.catalog import catalog
from venuespark.plans.ratings import encoded_likes
from venuespark.session import work_path
from venuespark.sources.tables import read_table
from venuespark.streaming.likes import LikesState, start_likes_stream
from venuespark.streaming.trends import TrendsState


def _requests(tables_dir: str) -> str:
    # The stream's reader takes a table that is one file only through a pattern; a folder of files matches it as well.
    return f"{tables_dir.rstrip('/')}/like_requests.parque[t]"


def likes_from_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      checkpoint: str | None = None, retrain: bool = False) -> DataFrame:
    """Stream the stored like requests through the likes state and return the final likes.

    Runs until every available request file is processed (``availableNow``);
    rerunning with the same ``state_dir`` and ``checkpoint`` resumes after the
    last completed batch.
    """
    e = encoded_likes(spark, tables_dir)
    # Without a refit, the likes are read only when the state is new.
    likes = e.encoded.checkpoint(eager=True) if retrain else e.encoded
    state = LikesState(state_dir or work_path(spark, "likes_state"), e.items,
                       read_table(spark, tables_dir, "user_registry"), read_table(spark, tables_dir, "ratings"),
                       likes, retrain=retrain)
    query = start_likes_stream(spark, _requests(tables_dir), state, checkpoint or work_path(spark, "likes_checkpoint"))
    query.awaitTermination()
    return state.final_likes(spark, e.catalog)


def trending_venues(spark: SparkSession, tables_dir: str, state_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the stored like requests and return, for each week and province, the venues that gained most likers.

    With the ``state_dir`` and ``checkpoint`` of an earlier run, only requests that arrived since are read.
    """
    venues = catalog(spark, tables_dir, ("venue_id", "address")).checkpoint(eager=True)
    state = TrendsState(state_dir or work_path(spark, "trends_state"), venues)
    start_likes_stream(spark, _requests(tables_dir), state, checkpoint or work_path(spark, "trends_checkpoint")).awaitTermination()
    return state.trends(spark)


# Reference SQL (DuckDB, stored tables as views): all requests at once.
TRENDING_VENUES_SQL = f"""
WITH venues AS (SELECT replace(venue_id, '-', '') AS venue_key, venue_id, {Q.first_token('address')} AS province FROM ({Q.CATALOG_QUERY})),
counts AS (SELECT CAST(date_trunc('week', received_at) AS DATE) AS week, replace(venue_id, '-', '') AS venue_key, count(DISTINCT external_id) AS n
           FROM ({Q.REQUEST_LIKES_QUERY}) JOIN (SELECT DISTINCT request_id, received_at FROM like_requests) USING (request_id) GROUP BY ALL)
SELECT c.week, province, CAST(row_number() OVER (PARTITION BY c.week, province ORDER BY c.n - coalesce(b.n, 0) DESC, c.n DESC, c.venue_key)
       AS INTEGER) AS rank, venue_id, c.n AS n_likers, coalesce(b.n, 0) AS n_before
FROM counts c LEFT JOIN counts b ON c.venue_key = b.venue_key AND b.week = c.week - 7
JOIN (SELECT DISTINCT venue_key, province FROM venues) p ON p.venue_key = c.venue_key
JOIN (SELECT venue_key, min(venue_id) AS venue_id FROM venues GROUP BY venue_key) v ON v.venue_key = c.venue_key
WHERE c.n > coalesce(b.n, 0) QUALIFY rank <= 25"""
