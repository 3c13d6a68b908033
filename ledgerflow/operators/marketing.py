"""Marketing ROI: spend, leads and deals per campaign and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import AMOUNT, ratio0
from ledgerflow.functions.timetext import month_start


def campaign_spend_monthly(spend: DataFrame) -> DataFrame:
    """Summed spend per campaign and month of ``spend_date``; every staged version counts."""
    return spend.groupBy("campaign_id", month_start(F.col("spend_date")).alias("metric_month")).agg(
        F.sum("amount").cast(AMOUNT).alias("marketing_spend"))


def campaign_leads_monthly(leads: DataFrame) -> DataFrame:
    """Distinct leads per campaign and month of creation, any status."""
    return leads.groupBy("campaign_id", month_start(F.col("created_at")).alias("metric_month")).agg(
        F.count_distinct("lead_id").alias("leads_count"))


def campaign_deals_monthly(fact_opps: DataFrame) -> DataFrame:
    """Deals per campaign and month of close (creation when there is no close date)."""
    month = month_start(F.coalesce(F.col("close_date"), F.to_date("created_at")))
    won = F.col("is_closed_won")
    return fact_opps.groupBy("campaign_id", month.alias("metric_month")).agg(
        F.count_distinct("opportunity_id").alias("opportunities_count"),
        F.count_distinct(F.when(won, F.col("opportunity_id"))).alias("closed_won_opportunities"),
        F.sum("opportunity_amount").cast(AMOUNT).alias("pipeline_amount"),
        F.coalesce(F.sum(F.when(won, F.col("opportunity_amount"))), F.lit(0)).cast(AMOUNT)
        .alias("closed_won_revenue"),
    )


MARKETING_COLUMNS = [
    "metric_month", "campaign_id", "campaign_name", "channel", "target_segment", "marketing_spend", "leads_count",
    "opportunities_count", "closed_won_opportunities", "pipeline_amount", "closed_won_revenue", "cost_per_lead",
    "cac", "lead_to_opportunity_conversion_rate", "lead_to_closed_won_rate", "marketing_roi", "created_at",
]


def marketing_roi_monthly(spend: DataFrame, leads: DataFrame, fact_opps: DataFrame, campaigns: DataFrame,
                          as_of: str) -> DataFrame:
    """The campaign-month marketing mart.

    Keys are the distinct campaign-months of the three measure tables. Each
    measure is joined on plain equality, so a NULL campaign keeps its row with
    zero measures. Campaign attributes come from every staged version of the
    campaign.
    """
    def prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])

    s = prefixed(campaign_spend_monthly(spend), "s_")
    le = prefixed(campaign_leads_monthly(leads), "l_")
    d = prefixed(campaign_deals_monthly(fact_opps), "d_")
    keys = (s.select(F.col("s_campaign_id").alias("campaign_id"), F.col("s_metric_month").alias("metric_month"))
            .unionByName(le.select(F.col("l_campaign_id").alias("campaign_id"),
                                   F.col("l_metric_month").alias("metric_month")))
            .unionByName(d.select(F.col("d_campaign_id").alias("campaign_id"),
                                  F.col("d_metric_month").alias("metric_month")))
            .distinct())

    def on(prefix: str):
        return ((F.col("campaign_id") == F.col(prefix + "campaign_id"))
                & (F.col("metric_month") == F.col(prefix + "metric_month")))

    camp = campaigns.select(F.col("campaign_id").alias("_cid"), "campaign_name", "channel", "target_segment")
    joined = (keys.join(s, on("s_"), "left").join(le, on("l_"), "left").join(d, on("d_"), "left")
              .join(camp, F.col("campaign_id") == F.col("_cid"), "left"))
    spend_v = F.coalesce(F.col("s_marketing_spend"), F.lit(0)).cast(AMOUNT)
    leads_v = F.coalesce(F.col("l_leads_count"), F.lit(0)).cast("bigint")
    opps_v = F.coalesce(F.col("d_opportunities_count"), F.lit(0)).cast("bigint")
    won_v = F.coalesce(F.col("d_closed_won_opportunities"), F.lit(0)).cast("bigint")
    pipe_v = F.coalesce(F.col("d_pipeline_amount"), F.lit(0)).cast(AMOUNT)
    won_rev = F.coalesce(F.col("d_closed_won_revenue"), F.lit(0)).cast(AMOUNT)
    return joined.select(
        "metric_month", "campaign_id", "campaign_name", "channel", "target_segment",
        spend_v.alias("marketing_spend"), leads_v.alias("leads_count"), opps_v.alias("opportunities_count"),
        won_v.alias("closed_won_opportunities"), pipe_v.alias("pipeline_amount"), won_rev.alias("closed_won_revenue"),
        ratio0(spend_v, leads_v).alias("cost_per_lead"),
        ratio0(spend_v, won_v).alias("cac"),
        ratio0(opps_v, leads_v).alias("lead_to_opportunity_conversion_rate"),
        ratio0(won_v, leads_v).alias("lead_to_closed_won_rate"),
        ratio0(won_rev - spend_v, spend_v).alias("marketing_roi"),
        F.to_timestamp(F.lit(as_of)).alias("created_at"),
    )
