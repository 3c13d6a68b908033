"""Month-accurate recurring revenue, revenue retention and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import AMOUNT, ratio
from ledgerflow.operators.revenue import ACTIVE_STATUSES, BILLABLE_STATUSES


def versions_at_month_end(history: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """One row per (month, subscription) with the version in effect at the month's end.

    The version in effect for month M has ``valid_from`` before the first
    instant of M+1 and ``valid_to`` open or at/after it. Each version is
    expanded only over the months it is in effect (clamped to the range), so
    the cost is linear in version-months rather than a join of versions
    against a calendar.
    """
    lo = F.lit(first_month).cast("date")
    hi = F.lit(last_month).cast("date")
    start = F.greatest(F.trunc(F.to_date("valid_from"), "month"), F.trunc(lo, "month"))
    # Largest M with add_months(M, 1) <= valid_to.
    end_open = F.trunc(hi, "month")
    end_closed = F.add_months(F.trunc(F.to_date("valid_to"), "month"), -1)
    end = F.least(F.coalesce(end_closed, end_open), end_open)
    return history.where(start <= end).select(
        "*", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("metric_month"))


def covers_month(month: str = "metric_month"):
    """The period of the row covers the month (dates compared, open end allowed)."""
    m = F.col(month)
    return ((F.to_date("started_at") <= F.last_day(m))
            & (F.col("ended_at").isNull() | (F.to_date("ended_at") >= m)))


def month_accurate_mrr(history: DataFrame, plans: DataFrame, first_month: str = "2025-04-01",
                       last_month: str = "2026-06-01") -> DataFrame:
    """Active subscriptions and MRR per month from the version in effect at each month's end."""
    in_effect = versions_at_month_end(history, first_month, last_month).where(covers_month())
    priced = in_effect.join(plans.select("plan_id", "monthly_price"), "plan_id", "left")
    active = F.col("subscription_status").isin(ACTIVE_STATUSES)
    billable = F.col("subscription_status").isin(BILLABLE_STATUSES)
    per_month = priced.groupBy("metric_month").agg(
        F.count_distinct(F.when(active, F.col("subscription_id"))).alias("active_subscriptions"),
        F.sum(F.when(billable, F.col("monthly_price"))).alias("mrr"))
    months = history.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first_month).cast("date"), F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("metric_month"))
    return months.join(per_month, "metric_month", "left").select(
        "metric_month", F.coalesce("active_subscriptions", F.lit(0)).cast("bigint").alias("active_subscriptions"),
        F.coalesce("mrr", F.lit(0)).cast(AMOUNT).alias("mrr"))


def account_mrr_monthly(history: DataFrame, plans: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Month-accurate MRR per (account, month), over billable covering versions."""
    in_effect = versions_at_month_end(history, first_month, last_month).where(
        covers_month() & F.col("subscription_status").isin(BILLABLE_STATUSES) & F.col("account_id").isNotNull())
    priced = in_effect.join(plans.select("plan_id", "monthly_price"), "plan_id", "left")
    return priced.groupBy("account_id", "metric_month").agg(
        F.coalesce(F.sum("monthly_price"), F.lit(0)).cast(AMOUNT).alias("mrr"))


def net_revenue_retention(history: DataFrame, plans: DataFrame, first_month: str = "2025-04-01",
                          last_month: str = "2026-06-01") -> DataFrame:
    """Month-over-month gross and net revenue retention of the accounts paying at the period start.

    For each month M after the first: starting MRR is the MRR at M-1 of
    accounts with positive MRR then; their MRR at M splits into retained,
    expansion, contraction and churn. Net retention = (start + expansion -
    contraction - churn) / start; gross retention = (start - contraction -
    churn) / start. New accounts do not count.
    """
    mrr = account_mrr_monthly(history, plans, first_month, last_month)
    prev = mrr.where(F.col("mrr") > 0).select(
        "account_id", F.add_months("metric_month", 1).alias("metric_month"), F.col("mrr").alias("start_mrr"))
    paired = prev.join(mrr.select("account_id", "metric_month", F.col("mrr").alias("end_mrr")),
                       ["account_id", "metric_month"], "left").where(
        F.col("metric_month") <= F.lit(last_month).cast("date"))
    end = F.coalesce(F.col("end_mrr"), F.lit(0))
    start = F.col("start_mrr")
    per_month = paired.groupBy("metric_month").agg(
        F.count(F.lit(1)).alias("starting_accounts"),
        F.count_if(end == 0).alias("churned_accounts"),
        F.sum(start).cast(AMOUNT).alias("starting_mrr"),
        F.sum(F.greatest(end - start, F.lit(0))).cast(AMOUNT).alias("expansion_mrr"),
        F.sum(F.when((end < start) & (end > 0), start - end).otherwise(0)).cast(AMOUNT).alias("contraction_mrr"),
        F.sum(F.when(end == 0, start).otherwise(0)).cast(AMOUNT).alias("churned_mrr"),
        F.sum(end).cast(AMOUNT).alias("retained_cohort_mrr"))
    net = F.col("retained_cohort_mrr")
    gross = F.col("starting_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return per_month.select(
        "metric_month", F.col("starting_accounts").cast("bigint"), F.col("churned_accounts").cast("bigint"),
        "starting_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "retained_cohort_mrr",
        ratio(gross, F.col("starting_mrr")).alias("gross_revenue_retention"),
        ratio(net, F.col("starting_mrr")).alias("net_revenue_retention"))


def cohort_retention(subscriptions: DataFrame, last_month: str = "2026-06-01") -> DataFrame:
    """Share of each start-month cohort of accounts holding a covering subscription k months later."""
    subs = subscriptions.where(F.col("started_at").isNotNull() & F.col("account_id").isNotNull())
    cohorts = subs.groupBy("account_id").agg(F.trunc(F.to_date(F.min("started_at")), "month").alias("cohort_month"))
    hi = F.trunc(F.lit(last_month).cast("date"), "month")
    first = F.trunc(F.to_date("started_at"), "month")
    last = F.least(F.coalesce(F.trunc(F.to_date("ended_at"), "month"), hi), hi)
    covered = (subs.where(first <= last)
               .select("account_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
               .distinct())
    retained = (covered.join(cohorts, "account_id")
                .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_start"))
                .groupBy("cohort_month", "months_since_start").agg(F.count(F.lit(1)).alias("retained_accounts")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    grid = sizes.where(F.col("cohort_month") <= hi).select(
        "cohort_month", "cohort_accounts",
        F.explode(F.sequence(F.lit(0), F.months_between(hi, "cohort_month").cast("int"))).alias("months_since_start"))
    joined = grid.join(retained, ["cohort_month", "months_since_start"], "left")
    kept = F.coalesce("retained_accounts", F.lit(0)).cast("bigint")
    return joined.select(
        "cohort_month", F.col("months_since_start").cast("int"), F.col("cohort_accounts").cast("bigint"),
        kept.alias("retained_accounts"), ratio(kept, F.col("cohort_accounts")).alias("retention_rate"))

