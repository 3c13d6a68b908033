"""The model build: staged inputs, facts and marts, each persisted once per run.

A :class:`ModelBuild` owns one run folder. Every fact or mart is written there
as a Parquet table the first time it is needed and read back afterwards, so
marts that share a fact read the same files, lineage stays short and a lost
executor only recomputes from the last written table. Re-opening a build on
the same folder reuses every table that was completely written, which makes
a failed build restartable from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import commissions as cm
from ledgerflow.operators import facts as fx
from ledgerflow.operators import marketing as mk
from ledgerflow.operators import quality as dq
from ledgerflow.operators import revenue as rv
from ledgerflow.operators import staging as st
from ledgerflow.operators import usage as us
from ledgerflow.plans.storage import TableStore
from ledgerflow.session import apply_defaults
from ledgerflow.sources.crm import crm_records
from ledgerflow.sources.tables import SourceTables


class ModelBuild:
    """Lazily built, persisted models of one build run."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore, as_of: str,
                 persist_staging: bool = True):
        apply_defaults(spark)
        self.spark = spark
        self.src = SourceTables(spark, source_dir)
        self.store = store
        self.as_of = as_of
        self.persist_staging = persist_staging
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def new(cls, spark: SparkSession, source_dir: str, job: str, as_of: str,
            persist_staging: bool = False) -> "ModelBuild":
        """A build in a fresh folder. Single-mart jobs keep staged inputs lazy and
        write only facts and marts; the daily build also persists staging,
        which several marts and the data tests share."""
        return cls(spark, source_dir, TableStore.for_run(spark, job), as_of, persist_staging)

    def staging_table(self, name: str, make) -> DataFrame:
        """A staged input: persisted when the build shares it, else a lazy plan."""
        if self.persist_staging:
            return self.table(name, make)
        if name not in self._tables:
            self._tables[name] = make()
        return self._tables[name]

    def table(self, name: str, make, partition_by: list[str] | None = None) -> DataFrame:
        """Table ``name``: read it if this run already wrote it, else build and write it."""
        if name not in self._tables:
            if self.store.exists(name):
                self._tables[name] = self.store.read(name)
            else:
                self._tables[name] = self.store.write(make(), name, partition_by=partition_by)
        return self._tables[name]

    # -- staged inputs ------------------------------------------------------
    def staged_subscriptions(self) -> DataFrame:
        return st.stage_subscriptions(self.src.subscriptions)

    def staged_plans(self) -> DataFrame:
        return st.stage_plans(self.src.plans)

    def crm_records(self) -> DataFrame:
        """Flattened and hashed CRM records, always written once: parsing the pages is
        the costly step, and four entities and several marts read the result."""
        return self.table("crm_records", lambda: crm_records(self.src.crm_pages))

    def staged_crm(self, endpoint: str) -> DataFrame:
        return self.staging_table(f"stg_{endpoint}", lambda: st.stage_crm_entity(self.crm_records(), endpoint))

    def staged_events(self) -> DataFrame:
        return self.staging_table("stg_product_events", lambda: st.stage_product_events(self.src.product_events))

    # -- facts --------------------------------------------------------------
    def fact_payments(self) -> DataFrame:
        return self.table("fact_payments", lambda: fx.fact_payments(
            st.stage_payments(self.src.payments), st.stage_invoices(self.src.invoices),
            st.stage_refunds(self.src.refunds)))

    def fact_opportunities(self) -> DataFrame:
        return self.table("fact_opportunities", lambda: fx.fact_opportunities(
            self.staged_crm("opportunities"), self.staged_crm("leads"), self.staged_crm("campaigns"),
            st.stage_sales_reps(self.src.sales_reps)))

    # -- marts --------------------------------------------------------------
    def revenue_monthly(self) -> DataFrame:
        return self.table("mart_revenue_monthly", lambda: rv.revenue_monthly(
            self.fact_payments(), self.staged_subscriptions(), self.staged_plans(), self.as_of))

    def product_usage_daily(self) -> DataFrame:
        return self.table("mart_product_usage_daily", lambda: us.product_usage_daily(
            self.staged_events(), st.stage_accounts(self.src.accounts), self.as_of))

    def marketing_roi_monthly(self) -> DataFrame:
        return self.table("mart_marketing_roi_monthly", lambda: mk.marketing_roi_monthly(
            self.staged_crm("marketing_spend"), self.staged_crm("leads"), self.fact_opportunities(),
            self.staged_crm("campaigns"), self.as_of))

    def rep_earnings_monthly(self) -> DataFrame:
        flagged = cm.flag_commissions(cm.attribute_payments(self.fact_payments(), self.fact_opportunities()))
        return cm.rep_earnings_monthly(flagged)

    def sales_commissions_monthly(self) -> DataFrame:
        return self.table("mart_sales_commissions_monthly", lambda: cm.sales_commissions_monthly(
            self.rep_earnings_monthly(), st.stage_sales_targets(self.src.sales_targets),
            st.stage_sales_reps(self.src.sales_reps), self.as_of))

    def data_quality_summary(self) -> DataFrame:
        return self.table("mart_data_quality_summary", lambda: dq.data_quality_summary(
            self.fact_payments(), self.staged_subscriptions(), self.staged_events(), self.as_of))
