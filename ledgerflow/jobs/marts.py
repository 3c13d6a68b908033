"""Mart jobs: marketing, commissions, usage, data quality and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import DEFAULT_AS_OF
from ledgerflow.jobs.common import open_sources
from ledgerflow.jobs.facts import build_fact_opportunities, build_fact_payments
from ledgerflow.operators import commissions as cm
from ledgerflow.operators import marketing as mk
from ledgerflow.operators import reports as rp
from ledgerflow.operators import staging as st
from ledgerflow.operators import usage as us
from ledgerflow.plans.build import ModelBuild


# --- marketing ----------------------------------------------------------------

def campaign_spend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = open_sources(spark, source_dir).crm_pages
    return mk.campaign_spend_monthly(st.stage_crm_from_pages(pages, "marketing_spend"))


def campaign_leads_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = open_sources(spark, source_dir).crm_pages
    return mk.campaign_leads_monthly(st.stage_crm_from_pages(pages, "leads"))


def campaign_deals_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return mk.campaign_deals_monthly(build_fact_opportunities(open_sources(spark, source_dir)))


def marketing_roi_monthly(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ModelBuild.new(spark, source_dir, "marketing_roi_monthly", as_of).marketing_roi_monthly()


# --- commissions --------------------------------------------------------------

def attribute_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return cm.attribute_payments(build_fact_payments(src), build_fact_opportunities(src))


def flag_commissions(spark: SparkSession, source_dir: str, clawback_days: int = 30) -> DataFrame:
    return cm.flag_commissions(attribute_payments(spark, source_dir), clawback_days)


def rep_earnings_monthly(spark: SparkSession, source_dir: str, base_rate: str = "0.05") -> DataFrame:
    return cm.rep_earnings_monthly(flag_commissions(spark, source_dir), base_rate)


def sales_commissions_monthly(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ModelBuild.new(spark, source_dir, "sales_commissions_monthly", as_of).sales_commissions_monthly()


# --- usage --------------------------------------------------------------------

def event_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return us.event_activity_daily(st.stage_product_events(open_sources(spark, source_dir).product_events))


def product_usage_daily(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ModelBuild.new(spark, source_dir, "product_usage_daily", as_of).product_usage_daily()


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return us.approx_daily_active_users(st.stage_product_events(open_sources(spark, source_dir).product_events))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return us.session_summary(st.stage_product_events(open_sources(spark, source_dir).product_events))


# --- reports ------------------------------------------------------------------

def executive_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    b = ModelBuild.new(spark, source_dir, "executive_summary", as_of)
    return rp.executive_summary(b.revenue_monthly(), b.product_usage_daily(), b.marketing_roi_monthly(),
                                b.sales_commissions_monthly())


def dashboard_totals(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    b = ModelBuild.new(spark, source_dir, "dashboard_totals", as_of)
    return rp.dashboard_totals(b.product_usage_daily(), b.marketing_roi_monthly(), b.sales_commissions_monthly())




def campaign_touch_attribution(spark: SparkSession, source_dir: str, window_days: int = 90) -> DataFrame:
    """Won deals and revenue per campaign and month by first and last touch within the window."""
    from ledgerflow.operators.attribution import campaign_touch_attribution as cta
    from ledgerflow.sources.crm import crm_records
    records = crm_records(open_sources(spark, source_dir).crm_pages)
    return cta(st.stage_crm_entity(records, "opportunities"), st.stage_crm_entity(records, "leads"), window_days)


def compensation_plan_versions(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Commissions by the compensation plans in force, against what the commission mart pays out."""
    build = ModelBuild.new(spark, source_dir, "compensation_plan_versions", as_of)
    flagged = cm.flag_commissions(cm.attribute_payments(build.fact_payments(), build.fact_opportunities()))
    return cm.compensation_plan_versions(flagged, build.sales_commissions_monthly(), build.src.compensation_plans, st.stage_sales_reps(build.src.sales_reps))
