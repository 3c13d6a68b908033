"""Fact and dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import DEFAULT_AS_OF
from ledgerflow.jobs.common import open_sources
from ledgerflow.jobs.ingest import land_crm_deliveries
from ledgerflow.operators import facts as fx
from ledgerflow.operators import staging as st
from ledgerflow.plans.storage import TableStore
from ledgerflow.session import new_run_path
from ledgerflow.sources.crm import crm_records
from ledgerflow.sources.landing import RawRecordTable, normalize_raw, read_landed_lines
from ledgerflow.sources.tables import SourceTables


def build_fact_payments(src: SourceTables) -> DataFrame:
    return fx.fact_payments(st.stage_payments(src.payments), st.stage_invoices(src.invoices),
                            st.stage_refunds(src.refunds))


def build_fact_opportunities(src: SourceTables) -> DataFrame:
    records = crm_records(src.crm_pages)
    return fx.fact_opportunities(st.stage_crm_entity(records, "opportunities"),
                                 st.stage_crm_entity(records, "leads"),
                                 st.stage_crm_entity(records, "campaigns"),
                                 st.stage_sales_reps(src.sales_reps))


def refund_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.refund_totals(st.stage_refunds(open_sources(spark, source_dir).refunds))


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact, written as a table for the revenue, commission and quality marts."""
    src = open_sources(spark, source_dir)
    return TableStore.for_run(spark, "fact_payments").write(build_fact_payments(src), "fact_payments")


def fact_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_fact_opportunities(open_sources(spark, source_dir))


def opportunity_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The opportunity fact, each row with the raw record, batch and landing folder that its opportunity comes from.

    Every delivered record is landed and loaded into a raw record table first; staging reads that table.
    """
    src, run = open_sources(spark, source_dir), new_run_path(spark, "opportunity_lineage")
    land_crm_deliveries(src.crm_pages, f"{run}/landing")
    raw = RawRecordTable(spark, f"{run}/raw_records")
    stored = raw.load(normalize_raw(read_landed_lines(spark, [f"{run}/landing/mock_crm_api"]), DEFAULT_AS_OF))
    return fx.fact_opportunities(*[st.stage_crm_from_raw(stored, name) for name in ("opportunities", "leads", "campaigns")],
                                 st.stage_sales_reps(src.sales_reps), lineage=st.RAW_LINEAGE)


def account_usage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return fx.account_usage_daily(st.stage_product_events(src.product_events))


def dim_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return TableStore.for_run(spark, "dim_accounts").write(
        fx.dim_accounts(st.stage_accounts(src.accounts)), "dim_accounts")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return TableStore.for_run(spark, "dim_customers").write(
        fx.dim_customers(st.stage_customers(src.customers)), "dim_customers")


def dim_sales_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return TableStore.for_run(spark, "dim_sales_reps").write(
        fx.dim_sales_reps(st.stage_sales_reps(src.sales_reps)), "dim_sales_reps")
