"""Plan fences: keep large derived expressions from being copied or recomputed.

Predicate pushdown substitutes a filtered column by the expression that
computes it, and project collapsing inlines expressions into each consumer.
For wide derived columns (a decoded document, an outcome built from dozens
of checks) that copies the whole derivation into every filter and consumer.
Passing the rows through a one-element ``inline`` generator stops both
rules: each expression is evaluated once per row, in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.session import checkpoint_root


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind an optimizer barrier."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For a small table derived from an expensive one (decoded elements,
    per-recipe counts) that a job uses in more than one branch: each branch
    reads the written rows instead of decoding the input again. Runs one job.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
