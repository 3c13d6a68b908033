"""Product usage: daily activity, the usage mart, sessions and approximate actives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import ratio
from ledgerflow.functions.timetext import day_spine

# Per-type event counts of the daily activity table: (column, event_type).
DAILY_TYPE_COUNTS = [
    ("login_events", "login"),
    ("account_created_events", "account_created"),
    ("invite_user_events", "invite_user"),
    ("create_project_events", "create_project"),
    ("core_feature_events", "use_core_feature"),
    ("export_report_events", "export_report"),
    ("upgrade_prompt_views", "upgrade_prompt_viewed"),
    ("billing_page_views", "billing_page_viewed"),
    ("cancellation_started_events", "cancellation_started"),
]
# Event types that show an account is activated on a day.
ACTIVATION_EVENTS = ["account_created", "invite_user", "create_project", "use_core_feature"]
# Distinct-account counts: (column, event types that qualify the account).
DAILY_ACCOUNT_FLAGS = [
    ("activated_accounts", ACTIVATION_EVENTS),
    ("core_feature_accounts", ["use_core_feature"]),
    ("report_export_accounts", ["export_report"]),
    ("cancellation_started_accounts", ["cancellation_started"]),
]
ACTIVITY_COLUMNS = (["usage_date", "total_events", "active_accounts", "active_users"]
                    + [c for c, _ in DAILY_TYPE_COUNTS] + [c for c, _ in DAILY_ACCOUNT_FLAGS])


def event_activity_daily(staged_events: DataFrame) -> DataFrame:
    """Per event date: events, active accounts and users, typed counts and qualified accounts.

    The events are reduced once to narrow (day, account, user) rows carrying
    counts and flags, and everything else is one chain over those rows: a
    window marks each user's first row of the day (a user under two accounts
    counts once), then a per-account and a per-day roll-up. The deduplicated
    events are computed once and no aggregate replicates rows through an
    ``Expand``.
    """
    level1 = staged_events.groupBy("event_date", "account_id", "user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        *[F.count_if(F.col("event_type") == t).alias(c) for c, t in DAILY_TYPE_COUNTS],
        *[F.max(F.col("event_type").isin(types)).alias("_f_" + c) for c, types in DAILY_ACCOUNT_FLAGS],
    )
    first_of_user = Window.partitionBy("event_date", "user_id").orderBy(F.col("account_id").asc_nulls_first())
    marked = level1.withColumn(
        "_new_user", (F.col("user_id").isNotNull() & (F.row_number().over(first_of_user) == 1)).cast("int"))
    per_account = marked.groupBy("event_date", "account_id").agg(
        F.sum("total_events").alias("total_events"), F.sum("_new_user").alias("_users"),
        *[F.sum(c).alias(c) for c, _ in DAILY_TYPE_COUNTS],
        *[F.max("_f_" + c).alias("_f_" + c) for c, _ in DAILY_ACCOUNT_FLAGS],
    )
    has_account = F.col("account_id").isNotNull()
    per_day = per_account.groupBy("event_date").agg(
        F.sum("total_events").alias("total_events"),
        F.count("account_id").alias("active_accounts"),
        F.sum("_users").alias("active_users"),
        *[F.sum(c).alias(c) for c, _ in DAILY_TYPE_COUNTS],
        *[F.count_if(has_account & F.coalesce(F.col("_f_" + c), F.lit(False))).alias(c)
          for c, _ in DAILY_ACCOUNT_FLAGS],
    )
    return per_day.select(
        F.col("event_date").alias("usage_date"),
        F.col("total_events").cast("bigint").alias("total_events"),
        F.col("active_accounts").cast("bigint").alias("active_accounts"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
        *[F.col(c).cast("bigint").alias(c) for c, _ in DAILY_TYPE_COUNTS],
        *[F.col(c).cast("bigint").alias(c) for c, _ in DAILY_ACCOUNT_FLAGS],
    )


USAGE_COLUMNS = (ACTIVITY_COLUMNS[:3] + ["inactive_accounts"] + ACTIVITY_COLUMNS[3:]
                 + ["activation_rate", "core_feature_adoption_rate", "report_export_adoption_rate",
                    "cancellation_intent_rate", "created_at"])


def product_usage_daily(staged_events: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """The daily usage mart on the gap-free day calendar of staged events.

    Rates divide by N, the number of distinct accounts in the account table
    (a one-row aggregate, broadcast to every day), so they are NULL when
    there are no accounts.
    """
    activity = event_activity_daily(staged_events)
    # The calendar spans the event dates, which are exactly the activity days.
    spine = day_spine(activity, "usage_date", "usage_date")
    n_accounts = accounts.agg(F.count_distinct("account_id").alias("_n"))
    joined = spine.join(activity, "usage_date", "left").crossJoin(F.broadcast(n_accounts))
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ACTIVITY_COLUMNS[1:]}
    n = F.col("_n")
    inactive = F.greatest(n - counts["active_accounts"], F.lit(0)).cast("bigint")
    return joined.select(
        "usage_date",
        counts["total_events"].alias("total_events"),
        counts["active_accounts"].alias("active_accounts"),
        inactive.alias("inactive_accounts"),
        *[counts[c].alias(c) for c in ACTIVITY_COLUMNS[3:]],
        ratio(counts["activated_accounts"], n).alias("activation_rate"),
        ratio(counts["core_feature_accounts"], n).alias("core_feature_adoption_rate"),
        ratio(counts["report_export_accounts"], n).alias("report_export_adoption_rate"),
        ratio(counts["cancellation_started_accounts"], n).alias("cancellation_intent_rate"),
        F.to_timestamp(F.lit(as_of)).alias("created_at"),
    )


def approx_daily_active_users(staged_events: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of daily distinct accounts and users.

    Sketches merge across partitions, so the cost is one pass with a small
    fixed-size state per day, whatever the number of distinct ids.
    """
    return staged_events.groupBy("event_date").agg(
        F.approx_count_distinct("account_id", relative_error).cast("double").alias("approx_active_accounts"),
        F.approx_count_distinct("user_id", relative_error).cast("double").alias("approx_active_users"),
    )


def session_summary(staged_events: DataFrame) -> DataFrame:
    """One row per non-NULL session: owner, span, duration, events and distinct event types."""
    sessions = staged_events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("account_id").alias("account_id"), F.min("user_id").alias("user_id"),
        F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("event_type").alias("event_types"),
    )
    micros = (F.unix_micros(F.col("session_end").cast("timestamp"))
              - F.unix_micros(F.col("session_start").cast("timestamp")))
    return sessions.select(
        "session_id", "account_id", "user_id", "session_start", "session_end",
        F.call_function("div", micros, F.lit(1_000_000)).cast("bigint").alias("duration_seconds"),
        F.col("events").cast("bigint"), F.col("event_types").cast("bigint"),
    )
