"""Runnable jobs.

Every job takes a Spark session and the folder holding the source tables
(``<folder>/<table>.parquet``), runs the operators over the whole tables,
persists what the job publishes, and returns the result as a DataFrame.
"""

# Report time of the published marts: the extraction time of the sources.
DEFAULT_AS_OF = "2026-07-01 00:00:00"
