"""Facts and dimensions built from staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import AMOUNT
from ledgerflow.functions.timetext import month_start


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Per ``(payment_id, account_id)``: summed refunds, first and last refund time."""
    return refunds.groupBy("payment_id", "account_id").agg(
        F.sum("amount").cast(AMOUNT).alias("refunded_amount"),
        F.min("refund_date").alias("first_refund_date"),
        F.max("refund_date").alias("last_refund_date"),
    )


FACT_PAYMENT_COLUMNS = [
    "payment_id", "invoice_id", "account_id", "subscription_id", "payment_date", "payment_month",
    "payment_status", "payment_method", "payment_amount", "refunded_amount", "net_paid_amount",
    "invoice_status", "amount_due", "amount_paid", "first_refund_date", "last_refund_date",
    "is_successful_payment", "has_refund", "currency", "created_at",
]


def fact_payments(payments: DataFrame, invoices: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every payment attempt with its invoice, refund totals, net amount and flags.

    Inputs are staged payments, invoices and refunds. Refund totals are joined
    on ``payment_id`` alone, so a payment whose refunds name two accounts
    appears twice. Refunds of unknown payments are dropped. Both joins are
    left outer joins on data-sized keys; adaptive execution picks broadcast or
    sort-merge from runtime sizes.
    """
    inv = invoices.select("invoice_id", "subscription_id", "invoice_status", "amount_due", "amount_paid")
    ref = refund_totals(refunds).drop("account_id")
    joined = payments.join(inv, "invoice_id", "left").join(ref, "payment_id", "left")
    refunded = F.coalesce(F.col("refunded_amount"), F.lit(0).cast(AMOUNT))
    return joined.select(
        "payment_id", "invoice_id", "account_id", "subscription_id", "payment_date",
        month_start(F.col("payment_date")).alias("payment_month"),
        "payment_status", "payment_method",
        F.col("amount").alias("payment_amount"),
        refunded.cast(AMOUNT).alias("refunded_amount"),
        (F.col("amount") - refunded).cast(AMOUNT).alias("net_paid_amount"),
        "invoice_status", "amount_due", "amount_paid", "first_refund_date", "last_refund_date",
        F.coalesce(F.col("payment_status") == "succeeded", F.lit(False)).alias("is_successful_payment"),
        (refunded > 0).alias("has_refund"),
        "currency", "created_at",
    )


FACT_OPPORTUNITY_COLUMNS = [
    "opportunity_id", "account_id", "lead_id", "campaign_id", "sales_rep_id", "sales_rep_name", "sales_team",
    "sales_region", "opportunity_stage", "opportunity_amount", "probability", "close_date", "created_at",
    "updated_at", "lead_company_name", "lead_country", "lead_source", "lead_status", "campaign_name",
    "campaign_channel", "target_segment", "is_closed_won", "is_closed_lost",
]


def fact_opportunities(opportunities: DataFrame, leads: DataFrame, campaigns: DataFrame,
                       reps: DataFrame, lineage: tuple[str, ...] = ()) -> DataFrame:
    """Staged opportunities with their lead, own campaign and sales rep, plus won/lost flags.

    A key that matches several staged versions gives one row per match. ``lineage``
    names further columns of the opportunities to carry along.
    """
    o = opportunities.alias("o")
    lead = leads.select(F.col("lead_id").alias("_lead_id"), F.col("company_name").alias("lead_company_name"),
                        F.col("country").alias("lead_country"), "lead_source", "lead_status")
    camp = campaigns.select(F.col("campaign_id").alias("_campaign_id"), "campaign_name",
                            F.col("channel").alias("campaign_channel"), "target_segment")
    rep = reps.select(F.col("sales_rep_id").alias("_rep_id"), "sales_rep_name",
                      F.col("team").alias("sales_team"), F.col("region").alias("sales_region"))
    joined = (o.join(lead, F.col("o.lead_id") == F.col("_lead_id"), "left")
              .join(camp, F.col("o.campaign_id") == F.col("_campaign_id"), "left")
              .join(rep, F.col("o.sales_rep_id") == F.col("_rep_id"), "left"))
    return joined.select(
        "o.opportunity_id", "o.account_id", "o.lead_id", "o.campaign_id", "o.sales_rep_id",
        "sales_rep_name", "sales_team", "sales_region", "o.opportunity_stage",
        F.col("o.amount").alias("opportunity_amount"), "o.probability", "o.close_date", "o.created_at",
        "o.updated_at", "lead_company_name", "lead_country", "lead_source", "lead_status", "campaign_name",
        "campaign_channel", "target_segment",
        F.coalesce(F.col("o.opportunity_stage") == "closed_won", F.lit(False)).alias("is_closed_won"),
        F.coalesce(F.col("o.opportunity_stage") == "closed_lost", F.lit(False)).alias("is_closed_lost"),
        *[f"o.{name}" for name in lineage],
    )


# Per-type event counts of the account-day usage table: (column, event_type).
ACCOUNT_DAY_TYPE_COUNTS = [
    ("login_events", "login"),
    ("core_feature_events", "use_core_feature"),
    ("project_created_events", "create_project"),
    ("invite_user_events", "invite_user"),
    ("export_report_events", "export_report"),
    ("upgrade_prompt_viewed_events", "upgrade_prompt_viewed"),
    ("billing_page_viewed_events", "billing_page_viewed"),
    ("cancellation_started_events", "cancellation_started"),
]


def account_usage_daily(staged_events: DataFrame) -> DataFrame:
    """Per ``(account_id, event_date)``: events, users, sessions, typed counts, usage, first/last time.

    The events are reduced once to narrow (account, day, user, session) rows;
    the two distinct counts then run over those reduced rows in the same
    aggregate as the totals, so the deduplicated events are computed once and
    the row replication of distinct aggregation only touches the narrow rows.
    """
    keys = ["account_id", "event_date"]
    level1 = staged_events.groupBy(*keys, "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        *[F.count_if(F.col("event_type") == t).alias(name) for name, t in ACCOUNT_DAY_TYPE_COUNTS],
        F.sum("usage_count").alias("_usage"),
        F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last"))
    base = level1.groupBy(*keys).agg(
        F.sum("total_events").alias("total_events"),
        F.count_distinct("user_id").alias("active_users"), F.count_distinct("session_id").alias("sessions"),
        *[F.sum(name).alias(name) for name, _ in ACCOUNT_DAY_TYPE_COUNTS],
        F.coalesce(F.sum("_usage"), F.lit(0)).cast("bigint").alias("total_feature_usage_count"),
        F.min("_first").alias("first_event_at"), F.max("_last").alias("last_event_at"))
    return base.select(
        *keys, F.col("total_events").cast("bigint").alias("total_events"),
        F.col("active_users").cast("bigint"), F.col("sessions").cast("bigint"),
        *[F.col(name).cast("bigint").alias(name) for name, _ in ACCOUNT_DAY_TYPE_COUNTS],
        "total_feature_usage_count", "first_event_at", "last_event_at")


def dim_accounts(staged_accounts: DataFrame) -> DataFrame:
    return staged_accounts


def dim_customers(staged_customers: DataFrame) -> DataFrame:
    return staged_customers


def dim_sales_reps(staged_reps: DataFrame) -> DataFrame:
    return staged_reps
