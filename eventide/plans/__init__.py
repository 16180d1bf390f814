"""Runnable queries: each function takes ``(spark, folder)`` and returns the result DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Nothing is collected
to the driver; callers decide whether to write, show or count.
"""
