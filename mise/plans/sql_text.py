"""Building blocks of the reference SQL statements kept beside the jobs.

The statements state, in plain SQL over tables of the same names, what a
job returns; tests run them on DuckDB and compare. They share a few rules
written once here.
"""

from __future__ import annotations


def lenient_long(expr: str) -> str:
    """SQL for the lenient integer rule: sign and ASCII digits, saturating, else 0."""
    s = f"coalesce({expr}, '0')"
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN "
            f"coalesce(TRY_CAST({s} AS BIGINT), CASE WHEN starts_with({s}, '-') "
            f"THEN (-9223372036854775807 - 1)::BIGINT ELSE 9223372036854775807 END) "
            f"ELSE 0 END)")


def like_pattern(term: str) -> str:
    """SQL for the LIKE pattern of a search term (see mise.functions.patterns)."""
    return (f"regexp_replace('%' || {term} || '%', '(?s)(\\\\[%_\\\\])|\\\\(.)', "
            f"'\\1\\2', 'g')")


def retry_count(headers: str) -> str:
    """SQL for the retry count carried by a header list."""
    matching = f"list_filter({headers}, lambda h: h.key = 'x-retry-count')"
    last = f"{matching}[-1].value"
    return (f"(CASE WHEN len({matching}) = 0 OR {last} IS NULL THEN 0 "
            f"ELSE {lenient_long(f'decode({last})')} END)")
