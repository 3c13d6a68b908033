"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import apply_defaults
from ledgerflow.sources.tables import SourceTables


def open_sources(spark: SparkSession, source_dir: str) -> SourceTables:
    apply_defaults(spark)
    return SourceTables(spark, source_dir)


def report_time(as_of: str) -> Column:
    """The report time as a ``timestamp`` (UTC session)."""
    return F.to_timestamp(F.lit(as_of))
