"""Data-quality jobs: individual checks, the whole suite and the quality mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs import DEFAULT_AS_OF
from ledgerflow.jobs.common import open_sources
from ledgerflow.jobs.facts import build_fact_payments
from ledgerflow.operators import quality as dq
from ledgerflow.operators import staging as st
from ledgerflow.operators.usage import DAILY_TYPE_COUNTS
from ledgerflow.plans.build import ModelBuild
from ledgerflow.sources.crm import crm_records
from ledgerflow.sources.tables import SourceTables

CRM_ID_KEYS = {"campaigns": "campaign_id", "leads": "lead_id", "opportunities": "opportunity_id",
               "marketing_spend": "spend_id"}


def _staged_crm(src: SourceTables) -> dict[str, DataFrame]:
    records = crm_records(src.crm_pages)
    return {e: st.stage_crm_entity(records, e) for e in CRM_ID_KEYS}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.check_not_null(st.stage_product_events(open_sources(spark, source_dir).product_events))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    keyed = {e: (df, CRM_ID_KEYS[e]) for e, df in _staged_crm(src).items()}
    keyed["product_events"] = (st.stage_product_events(src.product_events), "event_id")
    return dq.check_unique(keyed)


def _accepted_inputs(src: SourceTables) -> dict[str, DataFrame]:
    records = crm_records(src.crm_pages)
    return {
        "subscriptions": st.stage_subscriptions(src.subscriptions),
        "invoices": src.invoices,
        "payments": st.stage_payments(src.payments),
        "leads": st.stage_crm_entity(records, "leads"),
        "opportunities": st.stage_crm_entity(records, "opportunities"),
        "product_events": st.stage_product_events(src.product_events),
    }


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.check_accepted_values(_accepted_inputs(open_sources(spark, source_dir)))


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return dq.check_relationship(st.stage_customers(src.customers), st.stage_subscriptions(src.subscriptions),
                                 st.stage_accounts(src.accounts))


def _money_inputs(src: SourceTables, fact: DataFrame) -> dict[str, DataFrame]:
    return {"payments": src.payments, "refunds": src.refunds, "invoices": src.invoices, "plans": src.plans,
            "sales_targets": src.sales_targets, "fact_payments": fact}


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    src = open_sources(spark, source_dir)
    return dq.check_non_negative(_money_inputs(src, build_fact_payments(src)))


def check_valid_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.check_valid_period(st.stage_subscriptions(open_sources(spark, source_dir).subscriptions))


def check_refund_within_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.check_refund_within_payment(build_fact_payments(open_sources(spark, source_dir)))


def check_not_future(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return dq.check_not_future(st.stage_product_events(open_sources(spark, source_dir).product_events), as_of)


def check_suite(build: ModelBuild, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every data test of the suite, each table read once."""
    src = build.src
    staged = {
        "plans": st.stage_plans(src.plans), "accounts": st.stage_accounts(src.accounts),
        "customers": st.stage_customers(src.customers), "subscriptions": st.stage_subscriptions(src.subscriptions),
        "invoices": st.stage_invoices(src.invoices), "payments": st.stage_payments(src.payments),
        "refunds": st.stage_refunds(src.refunds), "sales_reps": st.stage_sales_reps(src.sales_reps),
        "sales_targets": st.stage_sales_targets(src.sales_targets),
    }
    for entity in CRM_ID_KEYS:
        staged[entity] = build.staged_crm(entity)
    staged["product_events"] = build.staged_events()
    staged["fact_payments"] = build.fact_payments()
    # Raw column names of the checked columns, per staged table.
    renamed = {("invoices", "status"): "invoice_status"}

    checks: dict[str, list[dq.RowCheck]] = {t: [] for t in staged}
    keys = {t: staged[t].columns[0] for t in staged if t not in CRM_ID_KEYS and t != "fact_payments"}
    keys.update(CRM_ID_KEYS)
    keys["product_events"] = "event_id"
    for table, key in keys.items():
        checks[table].append(dq.RowCheck("not_null", table, key, F.col(key).isNull()))
    for checked, accepted in dq.ACCEPTED_VALUES.items():
        table, column = checked.split(".")
        col = F.col(renamed.get((table, column), column))
        checks[table].append(dq.RowCheck("accepted_values", table, column, col.isNotNull() & ~col.isin(accepted)))
    for checked in dq.NON_NEGATIVE_COLUMNS:
        table, column = checked.split(".")
        severity = "warn" if checked == "fact_payments.net_paid_amount" else "error"
        checks[table].append(dq.RowCheck("amount_non_negative", table, column, F.col(column) < 0, severity))
    checks["subscriptions"].append(dq.RowCheck("valid_subscription_period", "subscriptions", "ended_at",
                                               dq.invalid_period(), "warn"))
    checks["fact_payments"].append(dq.RowCheck("refund_not_greater_than_payment", "fact_payments",
                                               "refunded_amount", dq.over_refunded(), "warn"))
    checks["product_events"].append(dq.RowCheck("event_timestamp_not_future", "product_events",
                                                "event_timestamp", dq.in_future(as_of)))
    for child in ("customers", "subscriptions"):
        staged[child] = dq.with_parent_flag(staged[child], staged["accounts"])
        checks[child].append(dq.RowCheck("relationships", child, "account_id", F.col("_orphan")))
    results = [dq.evaluate_checks(staged[t], cs, [dq.unique_check(t, keys[t])] if t in keys else []) for t, cs in checks.items()]
    return dq.finish_suite(results)


def run_check_suite(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    build = ModelBuild.new(spark, source_dir, "run_check_suite", as_of, persist_staging=True)
    return build.table("check_results", lambda: check_suite(build, as_of))


#: Mart columns that may be NULL in a published mart; the counts per event type may be, too.
OPTIONAL_COLUMNS = {
    "target_segment", "pipeline_amount", "sales_team", "sales_region", "target_new_customers", "gross_paid_revenue", "refunded_revenue",
    "clawback_revenue", "above_quota_revenue", "paid_invoice_count", "paying_accounts", "refund_amount", "active_subscriptions",
    "churned_subscriptions", "attempted_payments", "failed_payments", "refunded_payments", "report_export_accounts", "cancellation_started_accounts",
    *[column for column, _ in DAILY_TYPE_COUNTS]}


def published_model_tests(columns: dict[str, list[str]], as_of: str = DEFAULT_AS_OF) -> list[dq.ModelTest]:
    """The tests declared on the published dimensions, facts and marts, whose ``columns`` are given by model."""
    test = dq.ModelTest
    marts = ["revenue_monthly", "product_usage_daily", "marketing_roi_monthly", "sales_commissions_monthly", "data_quality_summary"]
    keyed = ["dim_accounts", "dim_customers", "dim_sales_reps", "fact_payments", "fact_opportunities", "event_fact_incremental", *marts[:2]]
    required = [(model, columns[model][0]) for model in keyed] + [
        ("dim_accounts", "account_name"), ("dim_customers", "account_id"), ("fact_payments", "account_id"), ("fact_opportunities", "account_id"),
        ("event_fact_incremental", "account_id"), ("fact_payments", "net_paid_amount"), ("fact_opportunities", "opportunity_stage"),
        ("event_fact_incremental", "event_type"), ("event_fact_incremental", "event_timestamp")]
    required += [(model, column) for model in marts for column in columns[model] if column not in OPTIONAL_COLUMNS]
    amounts = {"revenue_monthly": ["gross_revenue", "mrr", "arr"], "marketing_roi_monthly": ["marketing_spend"], "sales_commissions_monthly": [
        "target_revenue", "base_commission_amount", "accelerator_commission_amount", "clawback_amount", "commission_payout"]}
    return [*[test(model, columns[model][0], "unique") for model in keyed],
            *[test(model, column, "not_null") for model, column in dict.fromkeys(required)],
            *[test(model, column, "amount_non_negative") for model, own in amounts.items() for column in own],
            test("fact_payments", "net_paid_amount", "amount_non_negative", "warn"),
            test("fact_payments", "refunded_amount", "refund_not_greater_than_payment", "warn"),
            test("data_quality_summary", "severity", "accepted_values", argument=("warn", "error")),
            test("data_quality_summary", "status", "accepted_values", argument=("pass", "warn", "fail")),
            test("event_fact_incremental", "event_timestamp", "event_timestamp_not_future", argument=as_of)]


def check_published_models(spark: SparkSession, source_dir: str, tests: list[dq.ModelTest] | None = None,
                           event_fact: DataFrame | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the declared ``tests`` (by default :func:`published_model_tests`) on the published models.

    ``event_fact`` is the stored event fact; without it, the staged events stand for it.
    """
    build = ModelBuild.new(spark, source_dir, "check_published_models", as_of)
    src = build.src
    models = {
        "dim_accounts": lambda: st.stage_accounts(src.accounts), "dim_customers": lambda: st.stage_customers(src.customers),
        "dim_sales_reps": lambda: st.stage_sales_reps(src.sales_reps), "fact_payments": build.fact_payments, "fact_opportunities": build.fact_opportunities,
        "event_fact_incremental": lambda: build.staged_events() if event_fact is None else event_fact,
        "revenue_monthly": build.revenue_monthly, "product_usage_daily": build.product_usage_daily, "marketing_roi_monthly": build.marketing_roi_monthly,
        "sales_commissions_monthly": build.sales_commissions_monthly, "data_quality_summary": build.data_quality_summary}
    return dq.check_models(models, published_model_tests({name: make().columns for name, make in models.items()}, as_of) if tests is None else tests)


def data_quality_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ModelBuild.new(spark, source_dir, "data_quality_summary", as_of).data_quality_summary()


def customer_email_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.customer_email_duplicates(st.stage_customers(open_sources(spark, source_dir).customers))
