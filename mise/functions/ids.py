"""Stable generated ids, so a rerun or a retried task creates the same keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.functions.uuids import hyphenate


def stable_uuid(namespace: str, key: Column) -> Column:
    """First 32 hex digits of SHA-256 over ``<namespace>:<key>``, as a UUID."""
    digest = F.sha2(F.concat(F.lit(namespace + ":"), key.cast("string")), 256)
    return hyphenate(F.substring(digest, 1, 32))
