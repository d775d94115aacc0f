"""Case-insensitive contains-patterns in which % and _ are wildcards.

A search term is wrapped as ``'%' + term + '%'`` without escaping, so ``%``
and ``_`` inside it stay wildcards and a backslash makes the next character
literal. A backslash before an ordinary character is dropped (Spark's LIKE
refuses such an escape), and a trailing backslash makes the closing ``%``
literal.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPES = re.compile(r"\\(.)", re.DOTALL)
# Column form of the same rewrite: keep "\%", "\_" and "\\", drop the
# backslash of any other pair.
_ESCAPES_SQL = r"(\\[%_\\])|\\(.)"


def like_pattern(term: str) -> str:
    """The LIKE pattern, with ``\\`` as escape character, for a search term."""
    wrapped = f"%{term}%"

    def fix(m: re.Match) -> str:
        return m.group(0) if m.group(1) in "%_\\" else m.group(1)

    return _ESCAPES.sub(fix, wrapped)


def title_matches(title: Column, term: str | None) -> Column:
    """Filter condition for a literal term; None means the filter is off."""
    if term is None or term == "":
        return None
    return title.ilike(like_pattern(term))
