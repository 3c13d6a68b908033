"""How accounts are doing: health per account, feature retention and the activation funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import AMOUNT, ratio
from ledgerflow.functions.timetext import month_start
from ledgerflow.operators.revenue import ACTIVE_STATUSES, BILLABLE_STATUSES


def _time(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _days(count: int) -> Column:
    return F.make_dt_interval(F.lit(count))


def account_health(accounts: DataFrame, subscriptions: DataFrame, plans: DataFrame, payments: DataFrame, events: DataFrame,
                   as_of: str, recent_days: int = 30) -> DataFrame:
    """Status, recurring revenue, last activity and failed payments of every account.

    Subscriptions, events and payments are each reduced to one row per account before they are joined, so none multiplies another. Events and
    payments later than ``as_of`` don't count; recent ones are less than ``recent_days`` old. The status is the first that fits: never subscribed, churned
    (no active subscription), churning (an active one is cancelled, or cancellation was started recently), inactive (no recent event), active.
    """
    now = _time(as_of)
    recent = lambda column: F.coalesce((F.col(column) > now - _days(recent_days)) & (F.col(column) <= now), F.lit(False))
    active = F.col("subscription_status").isin(ACTIVE_STATUSES)
    held = subscriptions.join(plans.select("plan_id", "monthly_price"), "plan_id", "left").groupBy("account_id").agg(
        F.count_if(active).alias("active_subscriptions"),
        F.sum(F.when(F.col("subscription_status").isin(BILLABLE_STATUSES), F.col("monthly_price"))).alias("mrr"),
        F.coalesce(F.bool_or(active & F.col("cancelled_at").isNotNull()), F.lit(False)).alias("_cancelled"))
    seen = events.where(F.col("event_timestamp") <= now).groupBy("account_id").agg(
        F.max("event_timestamp").alias("last_event_at"), F.count_if(recent("event_timestamp")).alias("recent_events"),
        F.coalesce(F.bool_or(recent("event_timestamp") & (F.col("event_type") == "cancellation_started")), F.lit(False)).alias("_leaving"))
    failed = payments.where((F.col("payment_status") == "failed") & recent("payment_date")).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("recent_failed_payments"))
    joined = accounts.select("account_id").join(held, "account_id", "left").join(seen, "account_id", "left").join(failed, "account_id", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    status = (F.when(F.col("active_subscriptions").isNull(), "never_subscribed").when(F.col("active_subscriptions") == 0, "churned")
              .when(F.col("_cancelled") | F.coalesce("_leaving", F.lit(False)), "churning").when(count("recent_events") == 0, "inactive").otherwise("active"))
    return joined.select("account_id", status.alias("account_status"), count("active_subscriptions").alias("active_subscriptions"),
                         F.coalesce("mrr", F.lit(0)).cast(AMOUNT).alias("mrr"), "last_event_at", count("recent_events").alias("recent_events"),
                         count("recent_failed_payments").alias("recent_failed_payments"))


def feature_retention(subscriptions: DataFrame, events: DataFrame, first_start: str, as_of: str, adoption_days: int = 30,
                      retention_days: int = 180) -> DataFrame:
    """Per feature: retention of the accounts that used it within ``adoption_days`` of their start, and of all others.

    Accounts count that started at or after ``first_start`` and at least ``retention_days`` before ``as_of``. They are retained if a subscription
    runs ``retention_days`` after the start.
    """
    held = subscriptions.where("account_id is not null and started_at is not null").select("account_id", "started_at", "ended_at")
    starts = held.groupBy("account_id").agg(F.min("started_at").alias("start")).where(
        (F.col("start") >= _time(first_start)) & (F.col("start") + _days(retention_days) <= _time(as_of)))
    end = F.col("start") + _days(retention_days)
    running = (F.col("started_at") <= end) & (F.col("ended_at").isNull() | (F.col("ended_at") > end))
    counted = held.join(starts, "account_id").groupBy("account_id", "start").agg(F.bool_or(running).alias("retained"))
    uses = events.where("event_type = 'use_core_feature' and feature_name is not null").select("account_id", "feature_name", "event_timestamp")
    early = (F.col("event_timestamp") >= F.col("start")) & (F.col("event_timestamp") < F.col("start") + _days(adoption_days))
    adopted = uses.join(counted, "account_id").where(early).select("feature_name", "account_id", "retained").distinct().groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("adopters"), F.count_if("retained").alias("retained_adopters"))
    total = counted.agg(F.count(F.lit(1)).alias("accounts"), F.count_if("retained").alias("retained"))
    rows = uses.select("feature_name").distinct().join(adopted, "feature_name", "left").fillna(0).crossJoin(F.broadcast(total))
    rows = rows.withColumns({"others": F.col("accounts") - F.col("adopters"), "retained_others": F.col("retained") - F.col("retained_adopters")})
    return rows.select("feature_name", "adopters", "retained_adopters", ratio(F.col("retained_adopters"), F.col("adopters")).alias("adopter_retention_rate"),
                       "others", "retained_others", ratio(F.col("retained_others"), F.col("others")).alias("other_retention_rate"))


#: The events that activate an account, in the order in which they must follow each other.
ACTIVATION_STEPS = {"invited_accounts": "invite_user", "project_accounts": "create_project", "activated_accounts": "use_core_feature"}


def activation_funnel(accounts: DataFrame, events: DataFrame, first_signup: str, as_of: str, window_days: int = 90) -> DataFrame:
    """Per signup month: how many accounts took each activation step at or after the step before, within ``window_days`` of their signup.

    An account's earliest possible time for each step decides, so repeated events change nothing.
    """
    signup = F.col("created_at")
    reached = accounts.where((signup >= _time(first_signup)) & (signup + _days(window_days) <= _time(as_of))).select(
        "account_id", signup.alias("signup"), signup.alias("_at"))
    steps = events.where(F.col("event_type").isin(*ACTIVATION_STEPS.values())).select(F.col("account_id").alias("_account"), "event_type", "event_timestamp")
    for name, event_type in ACTIVATION_STEPS.items():
        took = reached.where("_at is not null").join(steps.where(F.col("event_type") == event_type), F.col("account_id") == F.col("_account")).where(
            (F.col("event_timestamp") >= F.col("_at")) & (F.col("event_timestamp") < F.col("signup") + _days(window_days)))
        times = took.groupBy("account_id").agg(F.min("event_timestamp").alias("_next"))
        reached = reached.join(times, "account_id", "left").withColumn(name, F.col("_next").isNotNull()).drop("_at").withColumnRenamed("_next", "_at")
    counts = reached.groupBy(month_start(F.col("signup")).alias("signup_month")).agg(
        F.count(F.lit(1)).alias("accounts"), *[F.count_if(name).alias(name) for name in ACTIVATION_STEPS])
    return counts.withColumn("activation_rate", ratio(F.col("activated_accounts"), F.col("accounts")))
