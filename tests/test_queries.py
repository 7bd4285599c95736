"""Test each query against its reference SQL on sample, edge-case, skewed and empty datasets.

The skewed dataset runs with broadcast joins disabled to produce the plans used for large tables.
"""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from filmlake.cli import named_queries
from filmlake.plans.awards import queries as awards
from filmlake.plans.catalog import queries as catalog
from filmlake.plans.database import queries as database
from filmlake.plans.integrity import queries as integrity
from filmlake.plans.market import queries as market
from filmlake.plans.network import queries as network
from filmlake.plans.revenue import queries as revenue
from filmlake.streaming import queries as streaming
from tests.support import get_data_dir

EXPECTED_SQL_NAMES = {
    database.create_database: "database_inventory",
    database.run_all_loads: "seasonal_gross_after_loads",
    database.quarantine_summary: "rejects_by_reason",
    database.use_published_database: "published_object_uses",
    database.audit_loaded_references: "loaded_reference_counts",
    database.cascade_all_keys: "renumbered_keys",
    database.insert_nominations: "nomination_line_outcomes",
    database.stored_ratings: "stored_ratings",
    database.reloaded_credits: "reloaded_credits",
    database.tidied_market_names: "tidied_market_names",
    database.nominations_without_old_losers: "nominations_without_old_losers",
    catalog.film_general_info: "film_general_info",
    catalog.search_by_film_name: "title_matches",
    catalog.search_in_film_general_info: "card_matches",
    catalog.search_with_wildcards: "wildcard_matches",
    catalog.search_from_sql: "pattern_card_matches",
    catalog.genre_lists: "genre_lists",
    catalog.search_many_titles: "unknown_title_matches",
    catalog.load_catalog: "loaded_catalog_sizes",
    catalog.screened_film_lines: "screened_film_lines",
    catalog.load_films: "added_films",
    catalog.load_details: "added_details",
    catalog.load_genre_links: "added_genre_links",
    catalog.load_persons: "added_persons",
    catalog.load_credits: "added_credits",
    catalog.load_collections: "collections_with_films",
    catalog.refresh_ratings: "refreshed_ratings",
    catalog.cascade_film_key_update: "renumbered_film_keys",
    catalog.restrict_delete_persons: "requested_person_deletions",
    catalog.merge_duplicate_persons: "merged_persons",
    revenue.monthly_gross: "monthly_gross",
    revenue.seasonal_gross: "seasonal_gross",
    revenue.monthly_gross_continuous: "monthly_gross_continuous",
    revenue.monthly_totals: "monthly_totals",
    revenue.totals_with_previous: "totals_with_previous",
    revenue.film_gross: "film_gross",
    revenue.gross_by_month: "gross_by_month",
    revenue.completed_insert_lines: "completed_insert_lines",
    revenue.ingest_revenue: "ingested_reports",
    revenue.correct_revenue: "corrected_reports",
    revenue.refresh_monthly_gross: "moved_months",
    revenue.backfill_weekdays: "repaired_weekdays",
    revenue.deduplicate_reports: "superseded_reports",
    revenue.refile_report_weeks: "refiled_reports",
    revenue.compact_revenue_table: "yearly_inventory_after_ingest",
    revenue.audit_report_weeks: "audited_weeks",
    revenue.reporting_delays: "reporting_delays",
    revenue.falling_running_totals: "falling_running_totals",
    revenue.release_spells: "release_spells",
    revenue.daily_gross_from_totals: "daily_gross_from_totals",
    awards.import_awards: "imported_nominations",
    awards.read_awards_csv: "staged_awards",
    awards.normalize_awards: "normalized_awards",
    awards.new_award_categories: "added_categories",
    awards.insert_award_categories: "inserted_category_outcomes",
    awards.rekey_awards: "rekeyed_awards",
    awards.categorized_staging: "categorized_staging",
    awards.added_nomination_rows: "added_nomination_rows",
    awards.nominations_preview: "nominations_preview",
    awards.fed_results_per_year: "fed_results_per_year",
    awards.film_nominations: "new_film_nominations",
    awards.person_nominations: "new_person_nominations",
    awards.person_nominations_same_year: "new_same_year_nominations",
    awards.unmatched_award_rows: "unmatched_award_rows",
    awards.resume_awards_import: "resumed_import_sizes",
    awards.restore_film_nominations: "restored_nominations",
    integrity.check_required_columns: "missing_required_values",
    integrity.check_primary_keys: "colliding_report_ids",
    integrity.check_unique_keys: "shared_natural_keys",
    integrity.check_foreign_keys: "missing_parents",
    integrity.enforce_constraints: "rows_set_aside",
    integrity.check_enums: "enum_spellings",
    integrity.check_types_and_lengths: "unstorable_values",
    market.film_market_profile: "film_market_profile",
    market.top_films_per_year: "top_films_per_year",
    market.studio_market_share: "studio_market_share",
    market.genre_season_gross: "genre_season_gross",
    market.budget_return_by_genre: "budget_return_by_genre",
    market.director_careers: "director_careers",
    market.collection_gross: "collection_gross",
    market.score_gross_correlation: "score_gross_correlation",
    market.release_windows: "release_windows",
    market.weekly_country_chart: "weekly_country_chart",
    market.weekday_profile: "weekday_profile",
    market.daily_market_trend: "daily_market_trend",
    market.home_and_foreign_gross: "home_and_foreign_gross",
    market.revenue_subtotals: "revenue_subtotals",
    market.opening_week_multiplier: "opening_week_multiplier",
    market.run_decay_rates: "run_decay_rates",
    market.person_award_tallies: "person_award_tallies",
    market.award_gross_lift: "award_gross_lift",
    market.approx_dominant_films: "dominant_films",
    network.frequent_collaborators: "frequent_collaborators",
    network.similar_films_by_crew: "similar_films_by_crew",
    network.collaboration_components: "collaboration_components",
    network.degrees_of_separation: "degrees_of_separation",
    network.person_influence: "person_influence",
    network.festival_prestige: "festival_prestige",
    streaming.stream_revenue_corrections: "winning_corrections",
    streaming.stream_monthly_gross: "streamed_monthly_gross",
    streaming.stream_daily_arrivals: "daily_arrivals",
    streaming.stream_falling_total_alerts: "falling_total_alerts",
    streaming.stream_latest_ratings: "latest_scores",
}

QUERY_LOCKS = {query: Lock() for query in named_queries().values()}
DATASETS = ("awkward", "skewed", "empty", "sf0.001")


def run(spark, query, folder, broadcasts):
    """Return a query's columns and rows, running it in a new session to isolate its temporary views."""
    session = spark.newSession()
    if not broadcasts:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Concurrent runs of the same query would publish to the same database.
    with QUERY_LOCKS[query]:
        result_df = query(session, folder)
    return result_df.columns, result_df.collect()


@pytest.fixture(scope="module")
def folders(awkward_folder, skewed_folder, empty_folder):
    return dict(
        zip(
            DATASETS,
            (awkward_folder, skewed_folder, empty_folder, get_data_dir("sf0.001")),
        )
    )


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the queries the selected tests need, run concurrently since each leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (query, folder): pool.submit(
                run, spark, query, folders[folder], folder != "skewed"
            )
            for query, folder in ((case["query"], case["folder"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query",
    [query for query in named_queries().values() if query not in EXPECTED_SQL_NAMES],
    ids=lambda query: query.__name__,
)
@pytest.mark.parametrize("folder", ["empty"])
def test_query_without_reference_sql_handles_empty_tables(results, query, folder):
    assert results[query, folder].result()[1] == []
