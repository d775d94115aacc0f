"""Checkpointed Structured Streaming jobs.

Each job starts a streaming query (or two) over a request log or a topic and
writes through sinks that a restart cannot duplicate: Spark's file sink,
whose metadata log commits each micro-batch once, or ``foreachBatch``
writes into folders named for the micro-batch id that are skipped when that
micro-batch already committed. Re-delivered requests are dropped by
streaming de-duplication on ``seq``. No watermark is set: an event of any
age counts.
"""
