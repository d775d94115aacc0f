"""Jobs compared with their reference SQL run on DuckDB over the same tables."""

import os

import pytest

from oracle import same_rows
from mise.plans import activity, catalog, delivery, engagement, integrity, reports, streams

CASES = [
    (catalog.table_scan, catalog.RECIPES_TABLE_SQL),
    (catalog.recipe_summary, catalog.RECIPE_SUMMARY_SQL),
    (catalog.filter_title, catalog.TITLE_FILTER_SQL),
    (catalog.filter_budget, catalog.BUDGET_FILTER_SQL),
    (catalog.filter_prep_time, catalog.PREP_TIME_FILTER_SQL),
    (catalog.search_recipes, catalog.SOUP_SEARCH_SQL),
    (catalog.recipes_newest_first, catalog.NEWEST_FIRST_SQL),
    (catalog.normalize_search_params, catalog.SEARCH_PARAMS_SQL),
    (catalog.search_batch, catalog.SEARCH_MATCHES_SQL),
    (catalog.search_request_counts, catalog.SEARCH_COUNTS_SQL),
    (catalog.recipes_by_title, catalog.TITLE_LOOKUP_SQL),
    (delivery.route_failures, delivery.FAILURE_ROUTES_SQL),
    (delivery.retry_backoff, delivery.RETRY_DELAYS_SQL),
    (delivery.route_retries, delivery.RETRY_COPIES_SQL),
    (delivery.route_dead_letters, delivery.DEAD_LETTERS_SQL),
    (delivery.release_due_retries, delivery.DUE_RETRIES_SQL),
    (delivery.settle_failures, delivery.SETTLED_FAILURES_SQL),
    (integrity.check_unique_keys, integrity.DUPLICATE_KEYS_SQL),
    (integrity.check_foreign_keys, integrity.MISSING_PARENTS_SQL),
    (integrity.check_stored_columns, integrity.COLUMN_RULE_BREAKS_SQL),
    (integrity.delete_recipes_cascade, integrity.CASCADED_LINKS_SQL),
    (integrity.delete_ingredients_restrict, integrity.RESTRICTED_DELETES_SQL),
    (engagement.retry_count_from_headers, engagement.HEADER_RETRY_COUNTS_SQL),
    (engagement.likes_by_recipe, engagement.LIKES_OF_RECIPES_SQL),
    (activity.interaction_feed, activity.MARCH_FEED_SQL),
    (streams.topic_source, streams.LIKE_TOPIC_ENVELOPES_SQL),
    (streams.topic_archive, streams.ARCHIVED_MESSAGES_SQL),
    (streams.topic_sink, streams.PUBLISHED_ENVELOPES_SQL),
    (streams.table_append, streams.APPENDED_INTERACTIONS_SQL),
    (streams.search_result_export, streams.EXPORTED_SEARCH_SQL),
    (reports.author_report, reports.AUTHOR_FIGURES_SQL),
    (reports.reconcile_popularity, reports.LOST_LIKE_EVENTS_SQL),
    (reports.recipes_by_ingredients, reports.PANTRY_RECIPES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    same_rows(job(spark, d), d, sql)


def test_search_order_matches_reference_sql(spark, medium_dir):
    n = same_rows(catalog.search_recipes(spark, medium_dir), medium_dir,
                  catalog.SOUP_SEARCH_SQL, ordered=True)
    assert n > 0
