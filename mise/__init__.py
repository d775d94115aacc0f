"""mise: recipe catalog and engagement analytics on Apache Spark.

The package turns raw recipe and like requests, topic messages and stored
catalog snapshots into validated tables, search results, popularity totals
and retry/dead-letter routing decisions, using DataFrame and Structured
Streaming plans only.

Layout:

- ``functions``: column expressions (strict JSON decoding, UUID forms,
  lenient integers, LIKE patterns, retry headers, stable ids, positions).
- ``sources``: typed table reads and appends, topic reads and writes.
- ``operators``: DataFrame-to-DataFrame building blocks (search, ingest,
  likes, popularity, delivery, integrity checks, lookups, recommendations).
- ``plans``: runnable jobs of ``(spark, data_dir)`` over a folder of tables.
- ``streaming``: checkpointed Structured Streaming jobs.
"""

__version__ = "0.1.0"
