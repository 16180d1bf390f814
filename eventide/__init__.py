"""eventide: event-time rollups, edit volumes, word totals, audio loudness and
dashboard queries over message topics, expressed as Spark DataFrame jobs.

Every operator takes and returns DataFrames, so the same call works on a batch
table (a stored topic log, a landed file) and, where noted, on a stream.
"""

__version__ = "0.1.0"
