"""Business rules of the marts on small rows built here (edge cases included)."""

import datetime as dt
from decimal import Decimal as D

from ledgerflow.operators import commissions as cm
from ledgerflow.operators import facts as fx
from ledgerflow.operators import marketing as mk
from ledgerflow.operators import revenue as rv
from ledgerflow.operators import usage as us

T = dt.datetime
AS_OF = "2026-07-01 00:00:00"

SUBS = ("subscription_id string, account_id string, plan_id string, subscription_status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, cancelled_at timestamp_ntz, updated_at timestamp_ntz")
PAY = ("payment_id string, invoice_id string, account_id string, payment_date timestamp_ntz, payment_status string, "
       "payment_method string, amount decimal(12,2), currency string, failure_reason string, created_at timestamp_ntz")
INV = ("invoice_id string, account_id string, subscription_id string, invoice_status string, invoice_date date, "
       "due_date date, currency string, amount_due decimal(12,2), amount_paid decimal(12,2), created_at timestamp_ntz, "
       "updated_at timestamp_ntz")
REF = ("refund_id string, payment_id string, account_id string, refund_date timestamp_ntz, amount decimal(12,2), "
       "refund_reason string, created_at timestamp_ntz")
PLANS = "plan_id string, plan_name string, billing_interval string, monthly_price decimal(12,2), currency string, is_active boolean"


def _pay(pid, inv, acc, when, status, amount):
    return (pid, inv, acc, when, status, "card", D(amount), "USD", None, when)


def _inv(iid, acc, status):
    return (iid, acc, "s1", status, None, None, "USD", D("100.00"), D("100.00"), None, None)


def test_recurring_revenue_edge_cases(spark):
    spine = rv.month_spine(spark.createDataFrame([(T(2026, 1, 5),), (T(2026, 3, 5),)], "payment_date timestamp_ntz"),
                           "payment_date")
    subs = spark.createDataFrame([
        ("s1", "a1", "p1", "active", T(2026, 1, 20), T(2026, 1, 10), None, None),   # reversed, same month: January
        ("s2", "a2", "p1", "active", T(2026, 2, 20), T(2026, 1, 10), None, None),   # reversed across months: never
        ("s3", "a3", "p1", "active", None, None, None, None),                       # NULL start: never
        ("s4", "a4", "p1", "trialing", T(2025, 6, 1), None, None, None),            # active, no MRR
        ("s5", "a5", "missing", "past_due", T(2026, 2, 1), None, None, None),       # unknown plan adds nothing
        ("s6", "a6", "p1", "cancelled", T(2025, 1, 1), None, T(2026, 2, 3), None),  # cancelled: no month
    ], SUBS)
    plans = spark.createDataFrame([("p1", "Basic", "monthly", D("49.00"), "USD", True)], PLANS)
    got = {str(r.metric_month): (r.active_accounts, r.active_subscriptions, r.mrr)
           for r in rv.recurring_revenue_monthly(spine, subs, plans).collect()}
    assert got == {"2026-01-01": (2, 2, D("49.00")), "2026-02-01": (2, 2, D("0.00")), "2026-03-01": (2, 2, D("0.00"))}


def test_revenue_mart_zero_fills_and_retention_defaults(spark):
    pays = spark.createDataFrame([_pay("p1", "i1", "a1", T(2026, 1, 5), "succeeded", "100.00"),
                                  _pay("p2", "i2", "a1", T(2026, 3, 5), "failed", "100.00")], PAY)
    inv = spark.createDataFrame([_inv("i1", "a1", "paid"), _inv("i2", "a1", "open")], INV)
    refunds = spark.createDataFrame([("r1", "p1", "a1", T(2026, 1, 9), D("25.00"), None, None)], REF)
    fact = fx.fact_payments(pays, inv, refunds)
    subs = spark.createDataFrame([("s1", "a9", "p1", "cancelled", T(2025, 1, 1), None, T(2026, 3, 3), None)], SUBS)
    plans = spark.createDataFrame([("p1", "Basic", "monthly", D("49.00"), "USD", True)], PLANS)
    rows = {str(r.metric_month): r for r in rv.revenue_monthly(fact, subs, plans, AS_OF).collect()}
    assert sorted(rows) == ["2026-01-01", "2026-02-01", "2026-03-01"]
    jan, feb, mar = rows["2026-01-01"], rows["2026-02-01"], rows["2026-03-01"]
    assert (jan.gross_revenue, jan.refund_amount, jan.net_revenue) == (D("100.00"), D("25.00"), D("75.00"))
    assert jan.refund_rate == D("1.0000") and feb.attempted_payments == 0 and feb.payment_failure_rate == D("0")
    # One churned account against no active accounts: churn 0, retention 1.
    assert mar.churned_accounts == 1 and mar.churn_rate == D("0") and mar.logo_retention_rate == D("1")


def test_fact_payments_fans_out_refunds_naming_two_accounts(spark):
    pays = spark.createDataFrame([_pay("p1", None, "a1", T(2026, 1, 5), None, "10.00")], PAY)
    inv = spark.createDataFrame([], INV)
    refunds = spark.createDataFrame([("r1", "p1", "a1", T(2026, 1, 9), D("4.00"), None, None),
                                     ("r2", "p1", "a2", T(2026, 1, 9), D("20.00"), None, None),
                                     ("r3", "zz", "a2", T(2026, 1, 9), D("1.00"), None, None)], REF)
    rows = fx.fact_payments(pays, inv, refunds).orderBy("refunded_amount").collect()
    assert [(r.refunded_amount, r.net_paid_amount, r.has_refund, r.is_successful_payment) for r in rows] == [
        (D("4.00"), D("6.00"), True, False), (D("20.00"), D("-10.00"), True, False)]


OPPS = ("opportunity_id string, account_id string, lead_id string, campaign_id string, sales_rep_id string, "
        "sales_rep_name string, sales_team string, sales_region string, opportunity_stage string, "
        "opportunity_amount decimal(12,2), probability decimal(5,2), close_date date, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, lead_company_name string, lead_country string, lead_source string, lead_status string, "
        "campaign_name string, campaign_channel string, target_segment string, is_closed_won boolean, is_closed_lost boolean")


def _opp(oid, acc, rep, won, close, created, amount="1000.00", campaign="c1"):
    return (oid, acc, None, campaign, rep, None, None, None, "closed_won" if won else "proposal", D(amount), None,
            close, created, None, None, None, None, None, None, None, None, won, False)


def test_attribution_prefers_won_then_latest_then_lowest_id(spark):
    opps = spark.createDataFrame([
        _opp("o2", "a1", "r1", True, dt.date(2025, 1, 1), T(2024, 1, 1)),   # older won deal wins over newer open deal
        _opp("o1", "a1", "r2", False, dt.date(2026, 1, 1), T(2025, 1, 1)),
        _opp("o4", "a2", "r1", False, dt.date(2025, 5, 1), T(2025, 1, 1)),  # tie: lower id wins
        _opp("o3", "a2", "r2", False, dt.date(2025, 5, 1), T(2025, 1, 1)),
    ], OPPS)
    best = {r.account_id: r.opportunity_id for r in cm.best_opportunity_per_account(opps).collect()}
    assert best == {"a1": "o2", "a2": "o3"}


def _flagged(spark, rows):
    pays = spark.createDataFrame([r[0] for r in rows], PAY)
    inv = spark.createDataFrame([r[1] for r in rows if r[1] is not None], INV)
    refunds = spark.createDataFrame([x for r in rows for x in r[2]], REF)
    return fx.fact_payments(pays, inv, refunds)


def test_commission_rules(spark):
    won = spark.createDataFrame([_opp("o1", "a1", "r1", True, dt.date(2026, 1, 1), T(2025, 1, 1))], OPPS)
    day0 = T(2026, 1, 10)
    fact = _flagged(spark, [
        # Refund exactly 30 days later claws back; refunds on days 5 and 60 are decided by the first.
        (_pay("p1", "i1", "a1", day0, "succeeded", "1000.00"), _inv("i1", "a1", "paid"),
         [("r1", "p1", "a1", day0 + dt.timedelta(days=5), D("100.00"), None, None),
          ("r2", "p1", "a1", day0 + dt.timedelta(days=60), D("100.00"), None, None)]),
        (_pay("p2", "i2", "a1", day0, "succeeded", "100.00"), _inv("i2", "a1", "paid"),
         [("r3", "p2", "a1", day0 + dt.timedelta(days=30, seconds=1), D("10.00"), None, None)]),
        # Succeeded, no invoice, won account: attributed, neither eligible nor ineligible.
        (_pay("p3", None, "a1", day0, "succeeded", "50.00"), None, []),
    ])
    flagged = {r.payment_id: r for r in cm.flag_commissions(cm.attribute_payments(fact, won)).collect()}
    assert flagged["p1"].has_30_day_clawback and not flagged["p2"].has_30_day_clawback
    assert flagged["p3"].is_commission_eligible is None
    earn = cm.rep_earnings_monthly(cm.flag_commissions(cm.attribute_payments(fact, won))).first()
    assert (earn.attributed_payments, earn.eligible_payments, earn.ineligible_payments) == (3, 2, 0)
    assert earn.commissionable_revenue == D("890.00") and earn.clawback_revenue == D("200.00")
    assert earn.base_commission_amount == D("44.5000") and earn.clawback_amount == D("10.0000")


def test_commission_payout_floor_and_accelerator(spark):
    earn_schema = ("commission_month date, sales_rep_id string, attributed_payments bigint, eligible_payments bigint, "
                   "ineligible_payments bigint, gross_paid_revenue decimal(18,2), refunded_revenue decimal(18,2), "
                   "commissionable_revenue decimal(18,2), clawback_revenue decimal(18,2), "
                   "base_commission_amount decimal(18,4), clawback_amount decimal(18,4)")
    m = dt.date(2026, 1, 1)
    earnings = spark.createDataFrame([
        (m, "r1", 1, 1, 0, D("1500"), D("0"), D("1500"), D("0"), D("75"), D("0")),
        (m, "r2", 1, 1, 0, D("1500"), D("0"), D("1500"), D("0"), D("75"), D("0")),
        (m, "r3", 1, 1, 0, D("100"), D("100"), D("0"), D("100"), D("0"), D("5")),
    ], earn_schema)
    targets = spark.createDataFrame([("t1", "r1", m, D("1000.00"), 3, None), ("t3", "r3", m, D("10.00"), 1, None)],
                                    "target_id string, sales_rep_id string, target_month date, target_revenue decimal(12,2), "
                                    "target_new_customers int, created_at timestamp_ntz")
    reps = spark.createDataFrame([("r1", "Ann", "t", "x", None, True)],
                                 "sales_rep_id string, sales_rep_name string, team string, region string, hire_date date, is_active boolean")
    rows = {r.sales_rep_id: r for r in cm.sales_commissions_monthly(earnings, targets, reps, AS_OF).collect()}
    assert rows["r1"].commission_payout == D("115.0000") and rows["r1"].quota_attainment == D("1.5000")
    assert rows["r2"].commission_payout == D("195.0000") and rows["r2"].quota_attainment == D("0")
    assert rows["r3"].commission_payout == D("0.0000")


def test_marketing_null_campaign_and_roi_without_spend(spark):
    spend = spark.createDataFrame([(None, dt.date(2026, 1, 3), D("50.00"))], "campaign_id string, spend_date date, amount decimal(12,2)")
    leads = spark.createDataFrame([], "lead_id string, campaign_id string, created_at timestamp_ntz")
    opps = spark.createDataFrame([_opp("o1", "a1", "r1", True, dt.date(2026, 1, 9), T(2025, 1, 1), "500.00", "c1")], OPPS)
    camps = spark.createDataFrame([("c1", "Spring", "email", "smb")], "campaign_id string, campaign_name string, channel string, target_segment string")
    rows = mk.marketing_roi_monthly(spend, leads, opps, camps, AS_OF).collect()
    by = {r.campaign_id: r for r in rows}
    assert by[None].marketing_spend == D("0.00") and by[None].cost_per_lead == D("0")
    assert by["c1"].closed_won_revenue == D("500.00") and by["c1"].marketing_roi == D("0")


def test_usage_counts_a_shared_user_once_and_rates_need_accounts(spark):
    events = spark.createDataFrame([
        ("e1", "a1", "u1", "login", T(2026, 1, 1, 9), dt.date(2026, 1, 1)),
        ("e2", "a2", "u1", "use_core_feature", T(2026, 1, 1, 10), dt.date(2026, 1, 1)),
        ("e3", "a2", "u2", "login", T(2026, 1, 3, 10), dt.date(2026, 1, 3)),
    ], "event_id string, account_id string, user_id string, event_type string, event_timestamp timestamp_ntz, event_date date")
    accounts = spark.createDataFrame([], "account_id string")
    rows = {str(r.usage_date): r for r in us.product_usage_daily(events, accounts, AS_OF).collect()}
    assert sorted(rows) == ["2026-01-01", "2026-01-02", "2026-01-03"]
    assert rows["2026-01-01"].active_users == 1 and rows["2026-01-01"].active_accounts == 2
    assert rows["2026-01-01"].activation_rate is None and rows["2026-01-02"].total_events == 0


def test_payouts_are_audited_against_the_plan_in_force(spark):
    day = dt.date
    plans = spark.createDataFrame([
        ("p1", "SMB", None, day(2026, 1, 1), D("0.0500"), D("0.1000"), T(2025, 12, 1)),
        ("p2", "smb", None, day(2026, 1, 15), D("0.0600"), None, T(2026, 1, 2)),              # same team, no accelerator
        ("p3", "SMB", None, day(2026, 1, 15), D("0.9000"), D("0.9000"), T(2026, 1, 1)),       # same day, created earlier: never counts
        ("p4", None, "r2", day(2026, 1, 10), D("0.1000"), D("0.2000"), T(2026, 1, 1)),        # goes before the team's plan
        ("p5", "SMB", None, None, D("0.9000"), D("0.9000"), T(2026, 1, 1)),
    ], "compensation_plan_id string, team string, sales_rep_id string, effective_from date, base_rate decimal(5,4), accelerator_rate decimal(5,4), created_at timestamp_ntz")
    reps = spark.createDataFrame([("r1", "SMB"), ("r2", "SMB"), ("r3", None)], "sales_rep_id string, team string")
    flagged = spark.createDataFrame([
        ("r1", T(2026, 1, 14, 23), D("100.00"), D("0.00"), True, False), ("r1", T(2026, 1, 15), D("100.00"), D("50.00"), True, True),
        ("r1", T(2026, 1, 16), D("999.00"), D("0.00"), False, False), ("r2", T(2026, 1, 9), D("100.00"), D("0.00"), True, False),
        ("r2", T(2026, 1, 10), D("100.00"), D("0.00"), True, False), ("r3", T(2026, 1, 10), D("70.00"), D("0.00"), True, False),
    ], "sales_rep_id string, payment_date timestamp_ntz, net_paid_amount decimal(12,2), refunded_amount decimal(12,2), is_commission_eligible boolean, has_30_day_clawback boolean")
    payouts = spark.createDataFrame([
        (day(2026, 1, 1), "r1", D("150.00"), D("200.00"), D("50.00"), D("8.0000")), (day(2026, 1, 1), "r2", D("100.00"), D("200.00"), D("100.00"), D("20.0000")),
        (day(2026, 1, 1), "r3", D("0.00"), D("70.00"), D("70.00"), D("9.1000")), (day(2026, 2, 1), "r1", D("10.00"), D("0.00"), D("0.00"), D("1.0000")),
    ], "commission_month date, sales_rep_id string, target_revenue decimal(18,2), commissionable_revenue decimal(18,2), above_quota_revenue decimal(18,2), commission_payout decimal(18,4)")
    rows = {(r.sales_rep_id, r.commission_month.month): r for r in cm.compensation_plan_versions(flagged, payouts, plans, reps).collect()}
    assert {key: (r.compensation_plan_id, r.plan_level, r.planned_payout, r.revenue_without_plan, r.audit) for key, r in rows.items()} == {
        ("r1", 1): ("p2", "team", D("8.0000"), D("0.00"), "matches"),        # 5 + 6 - 3
        ("r2", 1): ("p4", "rep", D("35.0000"), D("0.00"), "underpaid"),      # 5 + 10 + 20
        ("r3", 1): (None, None, D("0.0000"), D("70.00"), "no_plan"),
        ("r1", 2): ("p2", "team", D("0.0000"), D("0.00"), "overpaid")}
    assert rows["r2", 1].payout_difference == D("-15.0000")


def test_approx_actives_within_five_percent_on_the_same_days(spark):
    from pyspark.sql import functions as F
    from ledgerflow.jobs import marts
    from tests.conftest import data_dir
    folder = data_dir("odd")
    approx = marts.approx_daily_active_users(spark, folder)
    exact = marts.event_activity_daily(spark, folder)
    joined = approx.join(exact, approx.event_date.eqNullSafe(exact.usage_date), "full")
    worst = joined.select(
        F.max(F.abs(F.col("approx_active_accounts") - F.col("active_accounts")) / F.greatest(F.col("active_accounts"), F.lit(1))),
        F.max(F.abs(F.col("approx_active_users") - F.col("active_users")) / F.greatest(F.col("active_users"), F.lit(1))),
        F.count_if(F.col("event_date").isNull() != F.col("usage_date").isNull()),
        F.count_if((F.col("active_users") == 0) & (F.col("approx_active_users") != 0))).first()
    assert worst[0] <= 0.05 and worst[1] <= 0.05 and worst[2] == 0 and worst[3] == 0
