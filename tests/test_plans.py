"""Physical plans: filters reach the scan, and no job runs Python per row or builds all pairs."""

import pytest

from mise.plans import activity, catalog, delivery, engagement, ingest, integrity

BATCH_JOBS = [
    catalog.table_scan, catalog.recipe_summary, catalog.filter_title, catalog.filter_budget,
    catalog.filter_prep_time, catalog.search_recipes, catalog.recipes_newest_first,
    catalog.normalize_search_params, catalog.search_batch, catalog.search_request_counts,
    catalog.recipes_by_title,
    ingest.recipe_request_decode, ingest.validate_recipes, ingest.validate_ingredients,
    ingest.check_column_constraints, ingest.reject_duplicate_ingredients,
    ingest.canonicalize_uuids, ingest.ingest_outcome_counts, ingest.apply_defaults,
    ingest.ingredient_upsert, ingest.link_ingredients, ingest.ingredient_by_name,
    ingest.search_after_ingest,
    engagement.validate_likes, engagement.like_event_encode, engagement.like_insert_if_absent,
    engagement.like_ingest_counts, engagement.like_to_popularity, engagement.likes_by_recipe,
    engagement.like_event_decode, engagement.liked_v1_decode,
    engagement.retry_count_from_headers, engagement.apply_handler,
    engagement.recipe_popularity, engagement.popularity_merge,
    engagement.popular_recipes_top_k, engagement.approx_distinct_likers,
    engagement.approx_top_recipes,
    delivery.route_failures, delivery.retry_backoff, delivery.route_retries,
    delivery.route_dead_letters, delivery.release_due_retries, delivery.settle_failures,
    integrity.check_unique_keys, integrity.check_foreign_keys, integrity.check_stored_columns,
    activity.interaction_feed, activity.recommend_recipes,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_rows_and_no_pair_explosion(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, word


@pytest.fixture()
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_search_filters_reach_the_scan(spark, small_dir, full_metadata):
    plan = _plan(catalog.search_recipes(spark, small_dir))
    assert "LessThanOrEqual(budget_tier,2)" in plan
    assert "LessThanOrEqual(prep_time_min,30)" in plan
    assert "ReadSchema: struct<id:string,title:string,prep_time_min:int,budget_tier:int," \
           "created_at:timestamp>" in plan


def test_feed_range_reaches_the_scan(spark, small_dir, full_metadata):
    from mise.operators.feed import feed_rows
    from mise.sources.tables import read_table
    rows = feed_rows(read_table(spark, small_dir, "interactions"),
                     activity.FEED_FROM, activity.FEED_TO)
    plan = _plan(rows)
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_request_decoding_parses_each_body_once(spark, small_dir):
    df = ingest.check_column_constraints(spark, small_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("variant_get(_v") <= 8
