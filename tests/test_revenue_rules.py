"""Recurring revenue by hand-worked rows."""

import datetime as dt

from ledgerflow.operators.revenue import recurring_revenue_monthly


def test_recurring_revenue_counts_covered_months(spark):
    day = lambda *parts: dt.datetime(*parts)
    spine = spark.createDataFrame([(dt.date(2025, month, 1),) for month in (1, 2, 3)], "metric_month date")
    plans = spark.sql("select 'basic' plan_id, cast(10 as decimal(12,2)) monthly_price union all select 'priceless', null")
    rows = [("s1", "a1", "basic", "active", day(2024, 12, 5), None),                      # all three months
            ("s2", "a1", "basic", "past_due", day(2025, 1, 31), day(2025, 2, 1)),         # touches January and February
            ("s3", "a2", "basic", "trialing", day(2025, 2, 10), None),                    # active, not billed
            ("s4", "a3", "basic", "cancelled", day(2025, 1, 1), None),                    # neither
            ("s5", "a4", "priceless", "active", day(2025, 3, 1), None),                   # active, no price
            ("s6", "a5", "basic", "active", day(2025, 3, 9), day(2025, 2, 1))]            # ends before it starts
    subscriptions = spark.createDataFrame(rows, "subscription_id string, account_id string, plan_id string, subscription_status string, "
                                                "started_at timestamp_ntz, ended_at timestamp_ntz")
    got = [(row.metric_month.month, row.active_accounts, row.active_subscriptions, float(row.mrr))
           for row in recurring_revenue_monthly(spine, subscriptions, plans).orderBy("metric_month").collect()]
    assert got == [(1, 1, 2, 20.0), (2, 2, 3, 20.0), (3, 3, 3, 10.0)]
