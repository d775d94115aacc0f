"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per table (see
``mise.schemas.TABLES``). Job parameters default to the catalog's standard
report and can be passed as keyword arguments.
"""
