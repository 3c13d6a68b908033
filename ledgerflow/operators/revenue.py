"""Revenue mart: collected revenue, payment quality, recurring revenue and churn by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import AMOUNT, ratio, ratio0
from ledgerflow.functions.timetext import month_spine, month_start

ACTIVE_STATUSES = ["active", "past_due", "trialing"]
BILLABLE_STATUSES = ["active", "past_due"]


def calendar_month_spine(payments: DataFrame, column: str = "payment_date") -> DataFrame:
    """Every month from the first to the last payment, any status; ``metric_month``."""
    return month_spine(payments, column, "metric_month")


def collected_revenue_monthly(fact: DataFrame) -> DataFrame:
    """Succeeded payments on paid invoices by payment month."""
    paid = fact.where((F.col("payment_status") == "succeeded") & (F.col("invoice_status") == "paid"))
    return paid.groupBy(F.col("payment_month").alias("metric_month")).agg(
        F.count(F.lit(1)).alias("paid_invoice_count"),
        F.count_distinct("account_id").alias("paying_accounts"),
        F.sum("payment_amount").cast(AMOUNT).alias("gross_revenue"),
        F.sum("refunded_amount").cast(AMOUNT).alias("refund_amount"),
        F.sum("net_paid_amount").cast(AMOUNT).alias("net_revenue"),
    )


def payment_quality_monthly(fact: DataFrame) -> DataFrame:
    """Attempts, failures (``pending`` is not failed) and refunded payments by month."""
    return fact.groupBy(F.col("payment_month").alias("metric_month")).agg(
        F.count(F.lit(1)).alias("attempted_payments"),
        F.count_if(F.col("payment_status") == "failed").alias("failed_payments"),
        F.count_if(F.col("has_refund")).alias("refunded_payments"),
    )


def subscription_months(subscriptions: DataFrame, spine: DataFrame) -> DataFrame:
    """One row per (subscription row, spine month it covers).

    A subscription covers a month when the date of ``started_at`` is on or
    before the month's last day and the date of ``ended_at`` (open when NULL)
    on or after its first day. Instead of a non-equi join against the spine,
    each subscription is expanded to the months it covers, clamped to the
    spine's range, so the work is linear in the covered months. A period that
    ends before it starts still covers a month holding both dates.
    """
    bounds = spine.agg(F.min("metric_month").alias("spine_lo"), F.max("metric_month").alias("spine_hi"))
    start = F.to_date("started_at")
    end = F.to_date("ended_at")
    first = F.greatest(F.trunc(start, "month"), F.col("spine_lo"))
    # Months whose first day is on or before the end date, i.e. up to the end's month.
    last = F.least(F.coalesce(F.trunc(end, "month"), F.col("spine_hi")), F.col("spine_hi"))
    # A reversed period only covers a month when start and end share it.
    valid = start.isNotNull() & (first <= last) & (end.isNull() | (F.trunc(start, "month") <= F.trunc(end, "month")))
    with_bounds = subscriptions.where(F.col("started_at").isNotNull()).crossJoin(F.broadcast(bounds))
    return with_bounds.where(valid).select(
        "*", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("metric_month")
    ).drop("spine_lo", "spine_hi")


def recurring_revenue_monthly(spine: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Active accounts, active subscriptions and MRR for each spine month.

    Uses each subscription's current status and plan price (no proration, no
    currency conversion).
    """
    covered = subscription_months(subscriptions, spine).join(
        plans.select("plan_id", "monthly_price"), "plan_id", "left")
    active = F.col("subscription_status").isin(ACTIVE_STATUSES)
    billable = F.col("subscription_status").isin(BILLABLE_STATUSES)
    per_month = covered.groupBy("metric_month").agg(
        F.count_distinct(F.when(active, F.col("account_id"))).alias("active_accounts"),
        F.count_distinct(F.when(active, F.col("subscription_id"))).alias("active_subscriptions"),
        F.sum(F.when(billable, F.col("monthly_price"))).alias("mrr"),
    )
    return spine.join(per_month, "metric_month", "left").select(
        "metric_month",
        F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts"),
        F.coalesce("active_subscriptions", F.lit(0)).cast("bigint").alias("active_subscriptions"),
        F.coalesce(F.col("mrr"), F.lit(0)).cast(AMOUNT).alias("mrr"),
    )


def churn_monthly(subscriptions: DataFrame) -> DataFrame:
    """Distinct churned accounts and subscriptions by month of ``cancelled_at``, any status."""
    return subscriptions.where(F.col("cancelled_at").isNotNull()).groupBy(
        month_start(F.col("cancelled_at")).alias("metric_month")).agg(
        F.count_distinct("account_id").alias("churned_accounts"),
        F.count_distinct("subscription_id").alias("churned_subscriptions"),
    )


REVENUE_COLUMNS = [
    "metric_month", "paid_invoice_count", "paying_accounts", "gross_revenue", "refund_amount", "net_revenue",
    "active_accounts", "active_subscriptions", "mrr", "arr", "churned_accounts", "churned_subscriptions",
    "attempted_payments", "failed_payments", "refunded_payments", "payment_failure_rate", "refund_rate",
    "churn_rate", "logo_retention_rate", "created_at",
]


def revenue_monthly(fact: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: str) -> DataFrame:
    """The monthly revenue mart on the gap-free month calendar of all payments.

    ``fact`` is the payment fact; ``subscriptions`` and ``plans`` are staged.
    Every measure table has at most one row per month, so all joins are
    against month-sized inputs.
    """
    spine = calendar_month_spine(fact)
    collected = collected_revenue_monthly(fact)
    quality = payment_quality_monthly(fact)
    recurring = recurring_revenue_monthly(spine, subscriptions, plans)
    churn = churn_monthly(subscriptions)
    joined = (spine.join(collected, "metric_month", "left").join(quality, "metric_month", "left")
              .join(recurring, "metric_month", "left").join(churn, "metric_month", "left"))

    def zero(name: str, dtype: str = "bigint"):
        return F.coalesce(F.col(name), F.lit(0)).cast(dtype)

    active = zero("active_accounts")
    churned = zero("churned_accounts")
    mrr = F.coalesce(F.col("mrr"), F.lit(0)).cast(AMOUNT)
    retention = F.coalesce(ratio(active - churned, active), F.lit(1).cast("decimal(18,4)"))
    return joined.select(
        "metric_month",
        zero("paid_invoice_count").alias("paid_invoice_count"),
        zero("paying_accounts").alias("paying_accounts"),
        zero("gross_revenue", "decimal(18,2)").alias("gross_revenue"),
        zero("refund_amount", "decimal(18,2)").alias("refund_amount"),
        zero("net_revenue", "decimal(18,2)").alias("net_revenue"),
        active.alias("active_accounts"),
        zero("active_subscriptions").alias("active_subscriptions"),
        mrr.alias("mrr"),
        (mrr * 12).cast(AMOUNT).alias("arr"),
        churned.alias("churned_accounts"),
        zero("churned_subscriptions").alias("churned_subscriptions"),
        zero("attempted_payments").alias("attempted_payments"),
        zero("failed_payments").alias("failed_payments"),
        zero("refunded_payments").alias("refunded_payments"),
        ratio0(zero("failed_payments"), zero("attempted_payments")).alias("payment_failure_rate"),
        ratio0(zero("refunded_payments"), zero("attempted_payments")).alias("refund_rate"),
        ratio0(churned, active).alias("churn_rate"),
        retention.alias("logo_retention_rate"),
        F.to_timestamp(F.lit(as_of)).alias("created_at"),
    )
