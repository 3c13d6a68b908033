"""Reports equal plain-Python roll-ups of the marts they summarize."""

from decimal import ROUND_HALF_UP, Decimal

from ledgerflow.operators import reports as rp
from ledgerflow.plans.build import ModelBuild
from tests.conftest import data_dir


def _mean(values, places):
    vals = [Decimal(v) for v in values if v is not None]
    if not vals:
        return None
    return (sum(vals) / len(vals)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _total(values, places=None):
    vals = [Decimal(v) for v in values if v is not None]
    if not vals:
        return None
    return sum(vals) if places is None else sum(vals).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_executive_summary_and_dashboard_totals(spark):
    build = ModelBuild.new(spark, data_dir("sf0.001"), "test_reports", "2026-07-01 00:00:00")
    rev, use = build.revenue_monthly().collect(), build.product_usage_daily().collect()
    mkt, com = build.marketing_roi_monthly().collect(), build.sales_commissions_monthly().collect()
    got = {r.metric_area: (r.value_1, r.value_2, r.value_3) for r in rp.executive_summary(
        build.revenue_monthly(), build.product_usage_daily(), build.marketing_roi_monthly(),
        build.sales_commissions_monthly()).collect()}
    def col(rows, c):
        return [getattr(r, c) for r in rows]
    want = {
        "revenue": (_total(col(rev, "net_revenue")), _total(col(rev, "mrr")), _total(col(rev, "churned_accounts"))),
        "product_usage": (_total(col(use, "total_events")), _mean(col(use, "active_accounts"), 2),
                          _mean(col(use, "core_feature_adoption_rate"), 4)),
        "marketing_roi": (_total(col(mkt, "marketing_spend")), _total(col(mkt, "closed_won_revenue")),
                          _mean(col(mkt, "marketing_roi"), 4)),
        # Summary sums carry two places, so the 4-place payouts are rounded half up.
        "sales_commissions": (_total(col(com, "commissionable_revenue")), _total(col(com, "commission_payout"), 2),
                              _mean(col(com, "commission_accuracy_rate"), 4)),
    }
    assert got == want
    totals = {r.metric: r.value for r in rp.dashboard_totals(
        build.product_usage_daily(), build.marketing_roi_monthly(), build.sales_commissions_monthly()).collect()}
    assert totals["days"] == len(use) and totals["total_leads"] == _total(col(mkt, "leads_count"))
    assert totals["avg_activation_rate"] == _mean(col(use, "activation_rate"), 4)
    assert totals["clawback_amount"] == _total(col(com, "clawback_amount"))
