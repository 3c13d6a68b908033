"""Revenue jobs: the monthly revenue mart and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import DEFAULT_AS_OF
from ledgerflow.jobs.common import open_sources
from ledgerflow.jobs.facts import build_fact_payments
from ledgerflow.operators import revenue as rv
from ledgerflow.operators import staging as st
from ledgerflow.plans.storage import TableStore


def calendar_month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    return rv.calendar_month_spine(st.stage_payments(open_sources(spark, source_dir).payments))


def collected_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return rv.collected_revenue_monthly(build_fact_payments(open_sources(spark, source_dir)))


def payment_quality_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return rv.payment_quality_monthly(build_fact_payments(open_sources(spark, source_dir)))


def recurring_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    spine = rv.calendar_month_spine(st.stage_payments(src.payments))
    return rv.recurring_revenue_monthly(spine, st.stage_subscriptions(src.subscriptions), st.stage_plans(src.plans))


def churn_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return rv.churn_monthly(st.stage_subscriptions(open_sources(spark, source_dir).subscriptions))


def revenue_monthly(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Build the payment fact as a table, then the revenue mart from it, also as a table."""
    src = open_sources(spark, source_dir)
    store = TableStore.for_run(spark, "revenue_monthly")
    fact = store.write(build_fact_payments(src), "fact_payments")
    mart = rv.revenue_monthly(fact, st.stage_subscriptions(src.subscriptions), st.stage_plans(src.plans), as_of)
    return store.write(mart, "mart_revenue_monthly")
