"""Catalog read jobs: scans, search, ordering and lookups over stored recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mise.operators import search
from mise.plans.sql_text import lenient_long, like_pattern
from mise.session import configure
from mise.sources.tables import read_table


def _recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "recipes")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored recipes table, typed by its declared schema."""
    return _recipes(spark, data_dir)


def recipe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.recipe_summary(_recipes(spark, data_dir))


def filter_title(spark: SparkSession, data_dir: str, term: str = "s_up") -> DataFrame:
    return search.filter_title(_recipes(spark, data_dir), term).select("id", "title")


def filter_budget(spark: SparkSession, data_dir: str, max_budget: int = 1) -> DataFrame:
    return search.filter_budget(_recipes(spark, data_dir), max_budget).select(
        "id", "budget_tier")


def filter_prep_time(spark: SparkSession, data_dir: str, max_prep_time: int = 15) -> DataFrame:
    return search.filter_prep_time(_recipes(spark, data_dir), max_prep_time).select(
        "id", "prep_time_min")


def search_recipes(spark: SparkSession, data_dir: str, term: str = "soup",
                   max_budget: int = 2, max_prep_time: int = 30) -> DataFrame:
    """The catalog's main read path: filtered, projected, newest first."""
    return search.search_recipes(_recipes(spark, data_dir), term, max_budget, max_prep_time)


def recipes_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.recipes_newest_first(_recipes(spark, data_dir))


def normalize_search_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.normalize_search_params(
        read_table(configure(spark), data_dir, "search_requests"))


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(configure(spark), data_dir, "search_requests")
    return search.search_batch(requests, _recipes(spark, data_dir))


def search_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(configure(spark), data_dir, "search_requests")
    return search.search_request_counts(requests, _recipes(spark, data_dir))


def recipes_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(configure(spark), data_dir, "search_requests")
    return search.recipes_by_title(requests, _recipes(spark, data_dir))


# Reference SQL for the jobs above, over tables registered under their names.
RECIPES_TABLE_SQL = "SELECT * FROM recipes"

RECIPE_SUMMARY_SQL = "SELECT id, title, created_at FROM recipes"

TITLE_FILTER_SQL = f"""
SELECT id, title FROM recipes
WHERE ilike_escape(title, {like_pattern("'s_up'")}, '\\')
"""

BUDGET_FILTER_SQL = "SELECT id, budget_tier FROM recipes WHERE budget_tier <= 1"

PREP_TIME_FILTER_SQL = "SELECT id, prep_time_min FROM recipes WHERE prep_time_min <= 15"

SOUP_SEARCH_SQL = f"""
SELECT id, title, created_at FROM recipes
WHERE ilike_escape(title, {like_pattern("'soup'")}, '\\')
  AND budget_tier <= 2 AND prep_time_min <= 30
ORDER BY created_at DESC NULLS FIRST, id
"""

NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
       id, title, created_at
FROM recipes
"""

SEARCH_PARAMS_SQL = f"""
SELECT seq, coalesce(title, '') AS term,
       {lenient_long("budget")} AS max_budget,
       {lenient_long("prep_time")} AS max_prep_time
FROM search_requests
"""

SEARCH_MATCHES_SQL = f"""
WITH params AS ({SEARCH_PARAMS_SQL}),
matches AS (
  SELECT p.seq, r.id, r.title, r.created_at
  FROM params p JOIN recipes r
    ON (p.term = '' OR ilike_escape(r.title, {like_pattern("p.term")}, '\\'))
   AND (p.max_budget <= 0 OR r.budget_tier <= p.max_budget)
   AND (p.max_prep_time <= 0 OR r.prep_time_min <= p.max_prep_time))
SELECT seq, id, title, created_at,
       row_number() OVER (PARTITION BY seq ORDER BY created_at DESC NULLS FIRST, id) AS rank
FROM matches
"""

SEARCH_COUNTS_SQL = f"""
WITH m AS ({SEARCH_MATCHES_SQL})
SELECT s.seq, count(m.id) AS matches
FROM search_requests s LEFT JOIN m ON m.seq = s.seq
GROUP BY s.seq
"""

TITLE_LOOKUP_SQL = """
SELECT k.term, r.id, r.title
FROM (SELECT DISTINCT title AS term FROM search_requests
      WHERE title IS NOT NULL AND title <> '') k
JOIN recipes r ON r.title = k.term
"""
