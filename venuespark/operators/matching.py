"""Name search, chain exclusion and record linkage by fuzzy similarity.

Scores are computed by :mod:`venuespark.functions.similarity`. Candidate pairs
come from equi-joins (on region or on venue), a native length bound removes
pairs that cannot reach the threshold before any Python runs, and each
distinct (stored text, query) pair is scored once, in a name search once per region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuespark.functions import similarity as SIM
from venuespark.functions import text as T
from venuespark.session import ship_package


# Names of a region that meet its queries in one task; regions with more are split.
NAMES_PER_PART = 1000


def _can_pass(stored: str, query: str, threshold: float, inclusive: bool) -> Column:
    """Whether two texts are there and their lengths allow a passing score."""
    bound = SIM.score_bound(F.col(stored), F.col(query))
    return F.col(stored).isNotNull() & F.col(query).isNotNull() & ((bound >= threshold) if inclusive else (bound > threshold))


def _passing(pairs: DataFrame, stored: str, query: str, threshold: float, inclusive: bool) -> DataFrame:
    """The pairs that pass, with their ``score``. Equal queries should follow each other, as a batch keeps a matcher for each."""
    ship_package(pairs.sparkSession)
    passing = SIM.score_passing_udf(threshold, inclusive)
    return pairs.withColumn("score", passing(F.col(stored), F.col(query))).where(F.col("score").isNotNull())


def _scored_pairs(pairs: DataFrame, stored: str, query: str, threshold: float,
                  inclusive: bool) -> DataFrame:
    """Distinct (stored, query) pairs that pass the length bound, with their score."""
    distinct = pairs.select(stored, query).where(_can_pass(stored, query, threshold, inclusive)).distinct()
    return _passing(distinct.sortWithinPartitions(query), stored, query, threshold, inclusive)


def fuzzy_search(catalog: DataFrame, queries: DataFrame, threshold: float = 40.0,
                 names_per_part: int = NAMES_PER_PART) -> DataFrame:
    """``(query_id, venue_id, name, score)``: venues of the query's province scoring above ``threshold``.

    The province is the first address token and must equal the query's region
    exactly; the score compares the stored name (first) with the query.

    A province's distinct names are dealt into parts of about ``names_per_part``, and its distinct queries go to each. Pairs
    are scored as the join makes them: they are never sorted, shuffled or held, so only names and hits take memory.
    """
    venues = catalog.select("venue_id", "name", T.first_token("address").alias("region"))
    q = queries.select("query_id", "query", "region").where(F.col("region").isNotNull())
    names = venues.select("region", "name").distinct()
    sizes = F.broadcast(names.groupBy("region").agg(F.ceil(F.count("*") / names_per_part).cast("int").alias("parts")))  # one row a province
    dealt = names.join(sizes, "region").select("region", F.pmod(F.xxhash64("name"), "parts").cast("int").alias("part"), "name")
    asked = q.select("region", "query").distinct().join(sizes, "region").select(
        "region", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "query")
    # A fixed number of tasks, as the tables are small for the work that their pairs make.
    tasks = 4 * catalog.sparkSession.sparkContext.defaultParallelism
    pairs = (asked.repartition(tasks, "region", "part")
             .join(dealt.repartition(tasks, "region", "part").hint("shuffle_hash"), ["region", "part"])
             .where(_can_pass("name", "query", threshold, inclusive=False)).select("region", "name", "query"))
    hits = _passing(pairs, "name", "query", threshold, inclusive=False)
    return (hits.join(q.hint("shuffle_hash"), ["region", "query"]).select("region", "query_id", "name", "score")
            .join(venues.hint("shuffle_hash"), ["region", "name"]).select("query_id", "venue_id", "name", "score"))


def search_keyword(catalog: DataFrame) -> DataFrame:
    """``(venue_id, name, keyword)``: third address token, a space, the name.

    Rows with fewer than three address tokens or without a name give nothing.
    """
    kw = F.concat(T.nth_token("address", 2), F.lit(" "), F.col("name"))
    return catalog.select("venue_id", "name", kw.alias("keyword")).where(F.col("keyword").isNotNull())


def exclude_chains(catalog: DataFrame, brands: DataFrame, name: str = "name",
                   brand: str = "brand") -> DataFrame:
    """Rows whose ``name`` contains no brand as a substring (exact, case-sensitive).

    Each distinct name's substrings of the brands' lengths are joined with the brands.
    """
    b = brands.select(F.col(brand).alias("_brand")).where(F.col("_brand").isNotNull()).distinct()
    lengths = b.agg(F.collect_set(F.length("_brand")).alias("_lengths"))  # one row
    names = catalog.select(F.col(name).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    size = F.length("_name")
    pieces = F.transform(F.filter("_lengths", lambda n: n <= size), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.substring(F.col("_name"), i, n)))
    chains = (names.crossJoin(F.broadcast(lengths)).select("_name", F.explode(F.flatten(pieces)).alias("_brand"))
              .join(b, "_brand", "left_semi").select("_name"))
    return catalog.join(chains, F.col(name) == F.col("_name"), "left_anti")


def best_match(keywords: DataFrame, listings: DataFrame, threshold: float = 50.0) -> DataFrame:
    """``(venue_id, candidate_id, position, title, score)``: each venue's best listing.

    The score compares the listing title (first) with the venue's keyword and
    must be at least ``threshold``. Highest score wins, then the lower
    position, then the lower candidate id; over several keywords of a venue
    its best score counts. Venues without a qualifying title give no row.
    """
    kw = keywords.select("venue_id", "keyword").distinct()
    ls = listings.select("venue_id", "candidate_id", "position", "title").distinct()
    pairs = kw.join(ls, "venue_id")
    scored = _scored_pairs(pairs, "title", "keyword", threshold, inclusive=True)
    hits = pairs.join(scored, ["title", "keyword"])
    best = hits.groupBy("venue_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "position", "candidate_id", "title")).alias("_b"))
    return best.select("venue_id", F.col("_b.candidate_id").alias("candidate_id"),
                       F.col("_b.position").alias("position"), F.col("_b.title").alias("title"),
                       (-F.col("_b.neg")).alias("score"))
