"""Run one job over a folder of stored tables and write its result as Parquet.

    python -m venuespark JOB TABLES_DIR OUT_PATH [--master URL] [--checkpoint-dir DIR]

``python -m venuespark --list`` prints the job names. Searches can be answered from a catalogue prepared once from an XML
licence dump:

    python -m venuespark prepare_catalog DUMP_PATH CATALOG_PATH
    python -m venuespark answer_searches TABLES_DIR OUT_PATH --catalog CATALOG_PATH
"""

from __future__ import annotations

import argparse
import sys

from venuespark.plans import catalog, geo, prices, profiles, ratings, recommend, searches, streaming, suggestions, text, versions
from venuespark.session import build_session

JOBS = {
    "open_coffee_shops": catalog.open_coffee_shops,
    "registry_in_provinces": catalog.registry_in_provinces,
    "cleaned_registry": catalog.cleaned_registry,
    "located_registry": catalog.located_registry,
    "catalog": catalog.catalog,
    "liked_venues": catalog.liked_venues,
    "pairs_to_wgs84": geo.pairs_to_wgs84,
    "pairs_from_wgs84": geo.pairs_from_wgs84,
    "pairs_between_grids": geo.pairs_between_grids,
    "points_to_bessel": geo.points_to_bessel,
    "measured_pairs": geo.measured_pairs,
    "pair_walking_times": geo.pair_walking_times,
    "nearby_venues": geo.nearby_venues,
    "nearby_walking_times": geo.nearby_walking_times,
    "nearby_counts": geo.nearby_counts,
    "venues_on_the_way": geo.venues_on_the_way,
    "parsed_prices": prices.parsed_prices,
    "independent_venues": prices.independent_venues,
    "venue_keywords": prices.venue_keywords,
    "unpriced_venues": prices.unpriced_venues,
    "catalog_prices": prices.catalog_prices,
    "venue_price_summary": prices.venue_price_summary,
    "listing_matches": prices.listing_matches,
    "page_menus": prices.page_menus,
    "new_price_rows": prices.new_price_rows,
    "refresh_prices": prices.refresh_prices,
    "venue_profiles": profiles.venue_profiles,
    "trending_venues": streaming.trending_venues,
    "document_word_counts": text.document_word_counts,
    "name_search": text.name_search,
    "capped_name_search": text.capped_name_search,
    "parsed_ratings": ratings.parsed_ratings,
    "key_dictionaries": ratings.key_dictionaries,
    "encoded_ratings": ratings.encoded_ratings,
    "item_names": ratings.item_names,
    "item_stats": ratings.item_stats,
    "most_liked": ratings.most_liked,
    "rating_splits": ratings.rating_splits,
    "simulated_likes": ratings.simulated_likes,
    "register_senders": ratings.register_senders,
    "request_likes": ratings.request_likes,
    "all_likes": ratings.all_likes,
    "supported_candidates": ratings.supported_candidates,
    "train_recommender": recommend.train_recommender,
    "tune_recommender": recommend.tune_recommender,
    "refresh_with_new_likes": recommend.refresh_with_new_likes,
    "recommendations_for_senders": recommend.recommendations_for_senders,
    "recommendations_for_all_users": recommend.recommendations_for_all_users,
    "likes_from_stream": streaming.likes_from_stream,
    "latest_venues": versions.latest_venues,
    "catalog_changes": versions.catalog_changes,
    "similar_venues": suggestions.similar_venues,
    "favourites_for_newcomers": suggestions.favourites_for_newcomers,
    "nearby_menu_prices": prices.nearby_menu_prices,
    "evaluate_recommender": recommend.evaluate_recommender,
}
PREPARE, SEARCH = "prepare_catalog", "answer_searches"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m venuespark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted([*JOBS, PREPARE, SEARCH]), metavar="JOB")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job output")
    parser.add_argument("--catalog", help=f"the prepared catalogue that {SEARCH} reads")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--replace", action="store_true", help="replace OUT_PATH if it exists")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted([*JOBS, PREPARE, SEARCH])))
        return 0
    if not (args.job and args.tables_dir and args.out_path):
        parser.error("JOB, TABLES_DIR and OUT_PATH are required")
    if (args.job == SEARCH) != bool(args.catalog):
        parser.error(f"{SEARCH} needs --catalog, and no other job takes it")
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, extra=extra)
    if args.job == PREPARE:
        catalog.prepare_catalog(spark, args.tables_dir, args.out_path)
        return 0
    mode = "overwrite" if args.replace else "errorifexists"
    result = (searches.answer_searches(spark, args.tables_dir, args.catalog) if args.job == SEARCH
              else JOBS[args.job](spark, args.tables_dir))
    result.write.mode(mode).parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
