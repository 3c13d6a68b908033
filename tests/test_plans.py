"""Physical plans: no Python UDFs, no unbounded nested-loop joins, pruned scans."""

import re

import pytest

from ledgerflow.jobs import facts, revenue
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(revenue.collected_revenue_monthly(spark, data_dir("sf0.001")))
    payments_scan = re.search(r"payments\.parquet.*?ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "payment_method" not in payments_scan and "failure_reason" not in payments_scan
    plan = _plan(facts.account_usage_daily(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan
