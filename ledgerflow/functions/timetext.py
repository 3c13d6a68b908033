"""Reading date-time text and building calendar spines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A trailing zone designator: Z, or an offset such as +02:00 / -0530.
_ZONE_SUFFIX = r'(?:[Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)$'


def local_datetime(text: Column) -> Column:
    """ISO date-time text as a local date-time, fraction kept, zone ignored.

    Text that is not a date-time gives NULL.
    """
    return F.regexp_replace(text, _ZONE_SUFFIX, "").try_cast("timestamp_ntz")


def leading_date(text: Column) -> Column:
    """The date written in the first ten characters of the text."""
    return F.substring(text, 1, 10).try_cast("date")


def month_start(col: Column) -> Column:
    """First day of the month of a date or date-time, as a date."""
    return F.trunc(F.to_date(col), "month")


def month_end(col: Column) -> Column:
    return F.last_day(col)


def month_spine(df: DataFrame, column: str, name: str = "metric_month") -> DataFrame:
    """Every month from the month of ``min(column)`` to that of ``max(column)``.

    NULLs are ignored; an empty input (or only NULLs) gives no rows. The bounds
    are one global aggregate, so the spine costs one pass over the column.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(month_start("lo"), month_start("hi"), F.expr("INTERVAL 1 MONTH"))).alias(name))


def day_spine(df: DataFrame, column: str, name: str = "usage_date") -> DataFrame:
    """Every day from ``min(column)`` to ``max(column)``; no rows when empty."""
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))).alias(name))


def fixed_month_spine(spark, first: str, last: str, name: str = "metric_month") -> DataFrame:
    """Every month from ``first`` to ``last`` (``YYYY-MM-DD`` text), both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.trunc(F.lit(first).cast("date"), "month"),
                             F.trunc(F.lit(last).cast("date"), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias(name))
