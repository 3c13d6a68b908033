"""Staging jobs: typed views of each source table or CRM entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.common import open_sources
from ledgerflow.operators import staging as st


def stage_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_accounts(open_sources(spark, source_dir).accounts)


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_customers(open_sources(spark, source_dir).customers)


def stage_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_plans(open_sources(spark, source_dir).plans)


def stage_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_subscriptions(open_sources(spark, source_dir).subscriptions)


def stage_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_invoices(open_sources(spark, source_dir).invoices)


def stage_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_payments(open_sources(spark, source_dir).payments)


def stage_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_refunds(open_sources(spark, source_dir).refunds)


def stage_sales_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_sales_reps(open_sources(spark, source_dir).sales_reps)


def stage_sales_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_sales_targets(open_sources(spark, source_dir).sales_targets)


def stage_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_crm_from_pages(open_sources(spark, source_dir).crm_pages, "campaigns")


def stage_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_crm_from_pages(open_sources(spark, source_dir).crm_pages, "leads")


def stage_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_crm_from_pages(open_sources(spark, source_dir).crm_pages, "opportunities")


def stage_marketing_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_crm_from_pages(open_sources(spark, source_dir).crm_pages, "marketing_spend")


def stage_product_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.stage_product_events(open_sources(spark, source_dir).product_events)
