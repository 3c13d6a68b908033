"""Sales commissions: attribution, eligibility, clawbacks and payouts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from ledgerflow.functions.decimals import AMOUNT, RATE, ratio0

ATTRIBUTION_COLUMNS = [
    "payment_id", "account_id", "payment_date", "payment_month", "payment_status", "invoice_status",
    "payment_amount", "refunded_amount", "net_paid_amount", "first_refund_date", "has_refund",
    "opportunity_id", "sales_rep_id", "close_date", "is_closed_won",
]


def best_opportunity_per_account(fact_opps: DataFrame) -> DataFrame:
    """Each account's best opportunity: won first, then latest close, then latest creation, then lowest id.

    Ranking needs only the opportunity side, so it is done once per account
    before the payment join instead of after a payments x opportunities
    fan-out. ``row_number() = 1`` is planned as a group limit.
    """
    w = Window.partitionBy("account_id").orderBy(
        F.col("is_closed_won").desc(), F.col("close_date").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(), F.col("opportunity_id").asc_nulls_last())
    ranked = fact_opps.where(F.col("account_id").isNotNull()).select(
        "account_id", "opportunity_id", "sales_rep_id", "close_date", "is_closed_won", "created_at"
    ).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank", "created_at")


def attribute_payments(fact: DataFrame, fact_opps: DataFrame) -> DataFrame:
    """Every payment-fact row with its account's best opportunity (NULLs when none)."""
    best = best_opportunity_per_account(fact_opps)
    joined = fact.join(best, "account_id", "left")
    return joined.select(*ATTRIBUTION_COLUMNS)


def flag_commissions(attributed: DataFrame, clawback_days: int = 30) -> DataFrame:
    """Add ``is_commission_eligible`` (three-valued) and ``has_30_day_clawback``."""
    eligible = ((F.col("payment_status") == "succeeded") & (F.col("invoice_status") == "paid")
                & F.coalesce(F.col("is_closed_won"), F.lit(False)))
    window_end = F.col("payment_date") + F.make_dt_interval(F.lit(clawback_days))
    clawback = (F.col("has_refund") & F.col("first_refund_date").isNotNull()
                & (F.col("first_refund_date") <= window_end))
    return attributed.select("*", eligible.alias("is_commission_eligible"), clawback.alias("has_30_day_clawback"))


def rep_earnings_monthly(flagged: DataFrame, base_rate: str = "0.05") -> DataFrame:
    """Per payment month and rep: attributed, eligible, ineligible payments and commission sums."""
    rate = F.lit(Decimal(base_rate))
    elig = F.col("is_commission_eligible")
    claw = elig & F.col("has_30_day_clawback")
    return flagged.where(F.col("sales_rep_id").isNotNull()).groupBy(
        F.col("payment_month").alias("commission_month"), "sales_rep_id").agg(
        F.count(F.lit(1)).alias("attributed_payments"),
        F.count_if(elig).alias("eligible_payments"),
        F.count_if(~elig).alias("ineligible_payments"),
        F.sum(F.when(elig, F.col("payment_amount"))).cast(AMOUNT).alias("gross_paid_revenue"),
        F.sum(F.when(elig, F.col("refunded_amount"))).cast(AMOUNT).alias("refunded_revenue"),
        F.sum(F.when(elig, F.col("net_paid_amount"))).cast(AMOUNT).alias("commissionable_revenue"),
        F.sum(F.when(claw, F.col("refunded_amount"))).cast(AMOUNT).alias("clawback_revenue"),
        F.sum(F.when(elig, F.col("net_paid_amount") * rate)).cast(RATE).alias("base_commission_amount"),
        F.sum(F.when(claw, F.col("refunded_amount") * rate)).cast(RATE).alias("clawback_amount"),
    )


COMMISSION_COLUMNS = [
    "commission_month", "sales_rep_id", "sales_rep_name", "sales_team", "sales_region", "target_revenue",
    "target_new_customers", "attributed_payments", "eligible_payments", "ineligible_payments",
    "gross_paid_revenue", "refunded_revenue", "commissionable_revenue", "clawback_revenue", "quota_attainment",
    "above_quota_revenue", "base_commission_amount", "accelerator_commission_amount", "clawback_amount",
    "commission_payout", "commission_accuracy_rate", "created_at",
]


def sales_commissions_monthly(earnings: DataFrame, targets: DataFrame, reps: DataFrame, as_of: str,
                              accelerator_rate: str = "0.08") -> DataFrame:
    """The rep-month commission mart.

    Keys are rep-months with a target or with earnings. Two targets for one
    rep-month give two rows. Payout is floored at zero per rep-month.
    """
    keys = (targets.select(F.col("target_month").alias("commission_month"), "sales_rep_id")
            .unionByName(earnings.select("commission_month", "sales_rep_id")).distinct()).alias("k")
    t = targets.select(F.col("sales_rep_id").alias("_t_rep"), F.col("target_month").alias("_t_month"),
                       "target_revenue", "target_new_customers")
    e = earnings.alias("e")
    r = reps.select(F.col("sales_rep_id").alias("_r_rep"), "sales_rep_name", F.col("team").alias("sales_team"),
                    F.col("region").alias("sales_region"))
    joined = (keys
              .join(t, (F.col("k.sales_rep_id") == F.col("_t_rep")) & (F.col("k.commission_month") == F.col("_t_month")), "left")
              .join(e, (F.col("k.sales_rep_id") == F.col("e.sales_rep_id"))
                    & (F.col("k.commission_month") == F.col("e.commission_month")), "left")
              .join(r, F.col("k.sales_rep_id") == F.col("_r_rep"), "left"))

    def zero(name, dtype):
        return F.coalesce(F.col(name), F.lit(0)).cast(dtype)

    c = zero("e.commissionable_revenue", AMOUNT)
    tg = zero("target_revenue", AMOUNT)
    above = F.when(c >= tg, c - tg).otherwise(F.lit(0)).cast(AMOUNT)
    base = zero("e.base_commission_amount", RATE)
    accel = (above * F.lit(Decimal(accelerator_rate))).cast(RATE)
    claw = zero("e.clawback_amount", RATE)
    payout = F.greatest(base + accel - claw, F.lit(Decimal("0"))).cast(RATE)
    return joined.select(
        F.col("k.commission_month").alias("commission_month"), F.col("k.sales_rep_id").alias("sales_rep_id"),
        "sales_rep_name", "sales_team", "sales_region",
        tg.alias("target_revenue"), zero("target_new_customers", "int").alias("target_new_customers"),
        zero("e.attributed_payments", "bigint").alias("attributed_payments"),
        zero("e.eligible_payments", "bigint").alias("eligible_payments"),
        zero("e.ineligible_payments", "bigint").alias("ineligible_payments"),
        zero("e.gross_paid_revenue", AMOUNT).alias("gross_paid_revenue"),
        zero("e.refunded_revenue", AMOUNT).alias("refunded_revenue"),
        c.alias("commissionable_revenue"),
        zero("e.clawback_revenue", AMOUNT).alias("clawback_revenue"),
        ratio0(c, tg).alias("quota_attainment"),
        above.alias("above_quota_revenue"),
        base.alias("base_commission_amount"),
        accel.alias("accelerator_commission_amount"),
        claw.alias("clawback_amount"),
        payout.alias("commission_payout"),
        ratio0(zero("e.eligible_payments", "bigint"), zero("e.attributed_payments", "bigint"))
        .alias("commission_accuracy_rate"),
        F.to_timestamp(F.lit(as_of)).alias("created_at"),
    )


def plan_periods(plans: DataFrame) -> DataFrame:
    """Each plan version with ``effective_to``, the day on which the next version of the same rep or team begins.

    Teams are compared without regard to case. Of versions with the same first day the one created last counts (tie: greatest id).
    """
    scope = F.struct("sales_rep_id", F.when(F.col("sales_rep_id").isNull(), F.lower("team")).alias("team"))
    chosen = plans.where(F.col("effective_from").isNotNull() & F.coalesce("sales_rep_id", "team").isNotNull()).groupBy(
        scope.alias("_scope"), "effective_from").agg(
        F.max(F.struct("created_at", "compensation_plan_id", "base_rate", "accelerator_rate")).alias("_version"))
    following = Window.partitionBy("_scope").orderBy("effective_from")
    return chosen.select("_scope.*", "effective_from", F.lead("effective_from").over(following).alias("effective_to"),
                         "_version.compensation_plan_id", "_version.base_rate", "_version.accelerator_rate")


def with_plan_in_force(rows: DataFrame, day: str, reps: DataFrame, periods: DataFrame) -> DataFrame:
    """``rows`` with ``plan``: the version in force for the row's ``sales_rep_id`` on ``day``, NULL where there is none.

    A rep's own plan goes before the plan of the team. Both are joined on equal keys, and at most one version of each fits.
    """
    teams = reps.where(F.col("sales_rep_id").isNotNull()).groupBy(F.col("sales_rep_id").alias("_rep")).agg(F.lower(F.max("team")).alias("_team"))
    found = rows.join(teams, F.col("sales_rep_id") == F.col("_rep"), "left").drop("_rep")
    for key, column, level in (("sales_rep_id", "sales_rep_id", "rep"), ("_team", "team", "team")):
        version = periods.where(F.col(column).isNotNull()).select(
            F.col(column).alias("_key"), F.col("effective_from").alias("_from"), F.col("effective_to").alias("_to"),
            F.struct(F.lit(level).alias("level"), "compensation_plan_id", "base_rate", "accelerator_rate").alias(f"_{level}_plan"))
        in_force = (F.col(key) == F.col("_key")) & (F.col(day) >= F.col("_from")) & (F.col("_to").isNull() | (F.col(day) < F.col("_to")))
        found = found.join(version, in_force, "left").drop("_key", "_from", "_to")
    return found.withColumn("plan", F.coalesce("_rep_plan", "_team_plan")).drop("_rep_plan", "_team_plan", "_team")


def compensation_plan_versions(flagged: DataFrame, payouts: DataFrame, plans: DataFrame, reps: DataFrame) -> DataFrame:
    """Audit every row of the commission mart against the compensation plans in force.

    Each eligible payment earns the base rate of the plan in force on its day, and a refund claws back at that same rate. Revenue above quota earns the
    accelerator rate of the plan in force at the month's end, none if the plan names none. ``audit`` compares the result, at least 0, with the payout:
    ``no_plan`` if some revenue, or the month's end, has no plan, else ``matches``, ``underpaid`` or ``overpaid``.
    """
    periods, zero = plan_periods(plans), F.lit(0).cast(RATE)
    daily = flagged.where(F.col("is_commission_eligible") & F.col("sales_rep_id").isNotNull()).groupBy(
        "sales_rep_id", F.to_date("payment_date").alias("_day")).agg(
        F.sum("net_paid_amount").cast(AMOUNT).alias("_net"),
        F.coalesce(F.sum(F.when(F.col("has_30_day_clawback"), F.col("refunded_amount"))), F.lit(0)).cast(AMOUNT).alias("_clawed"))
    rate = F.col("plan.base_rate")
    earned = with_plan_in_force(daily, "_day", reps, periods).groupBy(
        F.col("sales_rep_id").alias("_earner"), F.trunc("_day", "month").alias("_month")).agg(
        F.sum(F.col("_net") * rate).cast(RATE).alias("_base"), F.sum(F.col("_clawed") * rate).cast(RATE).alias("_claw"),
        F.coalesce(F.sum(F.when(rate.isNull(), F.col("_net"))), F.lit(0)).cast(AMOUNT).alias("_unplanned"),
        F.count_if(rate.isNull()).alias("_days_without_plan"))
    month_ends = with_plan_in_force(payouts.withColumn("_end", F.last_day("commission_month")), "_end", reps, periods)
    joined = month_ends.join(earned, (F.col("sales_rep_id") == F.col("_earner")) & (F.to_date("commission_month") == F.col("_month")), "left")
    base, claw = F.coalesce("_base", zero), F.coalesce("_claw", zero)
    accelerator = F.coalesce(F.col("above_quota_revenue") * F.col("plan.accelerator_rate"), zero).cast(RATE)
    planned = F.greatest(base + accelerator - claw, zero).cast(RATE)
    difference = F.col("commission_payout") - F.col("planned_payout")
    return joined.select(
        F.to_date("commission_month").alias("commission_month"), "sales_rep_id", "target_revenue", "plan.compensation_plan_id", F.col("plan.level").alias("plan_level"),
        "plan.base_rate", "plan.accelerator_rate", "commissionable_revenue", F.coalesce("_unplanned", F.lit(0)).cast(AMOUNT).alias("revenue_without_plan"),
        base.alias("planned_base_commission"), accelerator.alias("planned_accelerator_commission"), claw.alias("planned_clawback"),
        planned.alias("planned_payout"), "commission_payout", "_days_without_plan", F.col("plan").isNull().alias("_no_plan")).select(
        "*", difference.cast(RATE).alias("payout_difference"),
        F.when(F.col("_no_plan") | (F.col("_days_without_plan") > 0), "no_plan").when(difference == 0, "matches")
        .when(difference < 0, "underpaid").otherwise("overpaid").alias("audit")).drop("_days_without_plan", "_no_plan")
