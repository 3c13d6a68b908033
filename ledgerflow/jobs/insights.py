"""Jobs on accounts, billing and sales: health, retention, activation, reconciliation, recovery, open deals and payback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs import DEFAULT_AS_OF
from ledgerflow.jobs.common import open_sources
from ledgerflow.operators import accounts as ac
from ledgerflow.operators import billing as bl
from ledgerflow.operators import history as hx
from ledgerflow.operators import pipeline as pl
from ledgerflow.operators import staging as st
from ledgerflow.plans.storage import TableStore
from ledgerflow.sources.crm import crm_records

FIRST_DAY = "2025-01-01 00:00:00"


def account_health(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, recent_days: int = 30) -> DataFrame:
    """Status, recurring revenue, last activity and failed payments of every account."""
    src = open_sources(spark, source_dir)
    return ac.account_health(src.accounts, src.subscriptions, src.plans, src.payments, st.stage_product_events(src.product_events), as_of, recent_days)


def feature_retention(spark: SparkSession, source_dir: str, first_start: str = FIRST_DAY, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Retention of the accounts that adopted each feature early, and of all others."""
    src = open_sources(spark, source_dir)
    return ac.feature_retention(src.subscriptions, st.stage_product_events(src.product_events), first_start, as_of)


def activation_funnel(spark: SparkSession, source_dir: str, first_signup: str = FIRST_DAY, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How far the accounts of each signup month got on the way to activation."""
    src = open_sources(spark, source_dir)
    return ac.activation_funnel(src.accounts, st.stage_product_events(src.product_events), first_signup, as_of)


def invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices and collected payments that don't match."""
    src = open_sources(spark, source_dir)
    return bl.invoice_reconciliation(src.invoices, src.payments)


def payment_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices that were collected after a failed first payment, by month and reason."""
    src = open_sources(spark, source_dir)
    return bl.payment_recovery(src.invoices, src.payments)


def open_deals_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open sales pipeline after every CRM run, with the deals added, won and lost since the run before."""
    pages = open_sources(spark, source_dir).crm_pages
    return pl.open_deals_weekly(pages, crm_records(pages.where("endpoint = 'opportunities'")))


def campaign_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether and when the accounts that each campaign won paid back its marketing spend."""
    src = open_sources(spark, source_dir)
    records = crm_records(src.crm_pages.where("endpoint in ('opportunities', 'marketing_spend')"))
    # Parsing the pages is the costly step, and both entities need it.
    latest = TableStore.for_run(spark, "campaign_payback").write(hx.latest_versions(records), "latest_records").withColumn(
        "record_map", F.from_json("record", "map<string,string>"))
    deals, spend = [latest.where(F.col("entity") == name).select(*st.crm_entity_columns(name)) for name in ("opportunities", "marketing_spend")]
    return pl.campaign_payback(deals, spend, src.payments, src.invoices, src.refunds)
