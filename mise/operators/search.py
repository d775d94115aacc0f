"""Recipe search: title pattern, budget and preparation-time ceilings, newest first.

A ceiling is active only when above 0; an active filter drops NULLs. The
title filter is a case-insensitive contains-pattern (see
``mise.functions.patterns``), off when the term is empty or NULL.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions.numbers import lenient_long
from mise.functions.ordering import newest_first_order, with_positions
from mise.functions.patterns import like_pattern, title_matches

SUMMARY_COLUMNS = ("id", "title", "created_at")


def recipe_summary(recipes: DataFrame) -> DataFrame:
    """The three columns a search result shows."""
    return recipes.select(*SUMMARY_COLUMNS)


def filter_title(recipes: DataFrame, term: str | None) -> DataFrame:
    cond = title_matches(F.col("title"), term)
    return recipes if cond is None else recipes.filter(cond)


def filter_budget(recipes: DataFrame, max_budget: int) -> DataFrame:
    if max_budget is None or max_budget <= 0:
        return recipes
    return recipes.filter(F.col("budget_tier") <= F.lit(max_budget).cast("bigint"))


def filter_prep_time(recipes: DataFrame, max_prep_time: int) -> DataFrame:
    if max_prep_time is None or max_prep_time <= 0:
        return recipes
    return recipes.filter(F.col("prep_time_min") <= F.lit(max_prep_time).cast("bigint"))


def newest_first(df: DataFrame) -> DataFrame:
    """Order by created_at descending, NULL first, ties by id (byte order)."""
    return df.orderBy(*newest_first_order())


def search_recipes(recipes: DataFrame, term: str | None = "", max_budget: int = 0,
                   max_prep_time: int = 0, extra_columns=()) -> DataFrame:
    """ANDs the active filters, projects to the summary and sorts newest first.

    The ceilings are plain comparisons, so they reach the parquet scan as
    pushed filters; the pattern runs in Spark after the scan.
    """
    filtered = filter_prep_time(filter_budget(filter_title(recipes, term), max_budget),
                                max_prep_time)
    return newest_first(filtered.select(*SUMMARY_COLUMNS, *extra_columns))


def recipes_newest_first(recipes: DataFrame) -> DataFrame:
    """Every recipe with its 1-based position in newest-first order."""
    return with_positions(recipe_summary(recipes), newest_first_order()).select(
        "position", *SUMMARY_COLUMNS)


def normalize_search_params(requests: DataFrame) -> DataFrame:
    """Raw query-string values to (term, max_budget, max_prep_time).

    NULL title is ''; budget and prep_time parse as lenient longs where NULL
    counts as '0' and anything malformed gives 0 (no filter).
    """
    return requests.select(
        "seq",
        F.coalesce(F.col("title"), F.lit("")).alias("term"),
        lenient_long(F.col("budget")).alias("max_budget"),
        lenient_long(F.col("prep_time")).alias("max_prep_time"))


def _param_condition(term: str, max_budget: int, max_prep_time: int) -> Column:
    cond = F.lit(True)
    if term:
        cond = cond & F.col("title").ilike(like_pattern(term))
    if max_budget > 0:
        cond = cond & (F.col("budget_tier") <= F.lit(max_budget))
    if max_prep_time > 0:
        cond = cond & (F.col("prep_time_min") <= F.lit(max_prep_time))
    return F.coalesce(cond, F.lit(False))


PARAM_COLUMNS = ("term", "max_budget", "max_prep_time")

# Distinct parameter sets answered in one scan of the recipes. Each set
# becomes one literal predicate of the scan; more sets take further scans.
PARAMS_PER_SCAN = 256


def distinct_param_sets(normalized: DataFrame) -> DataFrame:
    """Distinct (term, max_budget, max_prep_time); inactive ceilings fold to 0."""
    return normalized.select(
        "term",
        F.greatest(F.col("max_budget"), F.lit(0)).alias("max_budget"),
        F.greatest(F.col("max_prep_time"), F.lit(0)).alias("max_prep_time")).distinct()


def _param_struct(term: str, max_budget: int, max_prep_time: int) -> Column:
    return F.struct(F.lit(term).alias("term"),
                    F.lit(max_budget).cast("bigint").alias("max_budget"),
                    F.lit(max_prep_time).cast("bigint").alias("max_prep_time"))


def match_param_sets(recipes: DataFrame, sets: DataFrame) -> DataFrame:
    """(term, max_budget, max_prep_time, id, title, created_at) for every match.

    The distinct parameter sets of a search log are few, since searches
    repeat. They are read to the driver once, ``PARAMS_PER_SCAN`` at a time.
    Each set is compiled into a literal predicate, so every pattern is
    compiled once per task rather than once per (request, recipe) pair.
    """
    slim = recipes.select("id", "title", "created_at", "budget_tier", "prep_time_min")
    parts = []
    for chunk in batched(sets.toLocalIterator(), PARAMS_PER_SCAN):
        hits = F.array(*[
            F.when(_param_condition(r["term"], r["max_budget"], r["max_prep_time"]),
                   _param_struct(r["term"], r["max_budget"], r["max_prep_time"]))
            for r in chunk])
        parts.append(slim.select(
            F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("p"),
            "id", "title", "created_at").select("p.*", "id", "title", "created_at"))
    if not parts:
        return slim.select(_param_struct("", 0, 0).alias("p"), "id", "title",
                           "created_at").select("p.*", "id", "title", "created_at").limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _requests_with_params(requests: DataFrame):
    normalized = normalize_search_params(requests)
    keyed = normalized.select(
        "seq", "term",
        F.greatest(F.col("max_budget"), F.lit(0)).alias("max_budget"),
        F.greatest(F.col("max_prep_time"), F.lit(0)).alias("max_prep_time"))
    return keyed, distinct_param_sets(normalized)


def search_batch(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Every logged search answered at once, each result ranked newest first.

    Requests with equal parameters share one answer: recipes are matched and
    ranked once per distinct parameter set, then joined back to each seq.
    The matches are counted before ranking, since one recipe may match many
    parameter sets and the optimizer cannot estimate that.
    """
    keyed, sets = _requests_with_params(requests)
    ranked = with_positions(match_param_sets(recipes, sets), newest_first_order(), name="rank",
                            group_cols=list(PARAM_COLUMNS), measure=True)
    return (keyed.join(ranked, on=list(PARAM_COLUMNS), how="inner")
            .select("seq", "id", "title", "created_at", "rank"))


def search_request_counts(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """How many recipes each logged search returns, zero included."""
    keyed, sets = _requests_with_params(requests)
    counts = match_param_sets(recipes, sets).groupBy(*PARAM_COLUMNS).agg(
        F.count(F.lit(1)).alias("matches"))
    return (keyed.join(counts, on=list(PARAM_COLUMNS), how="left")
            .select("seq", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))


def recipes_by_title(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Recipes whose title equals a logged search title exactly."""
    keys = (requests.select(F.col("title").alias("term"))
            .filter(F.col("term").isNotNull() & (F.col("term") != ""))
            .distinct())
    return (recipes.select("id", "title")
            .join(keys, recipes["title"] == keys["term"], "inner")
            .select("term", "id", "title"))
