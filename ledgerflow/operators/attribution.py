"""First-touch and last-touch campaign attribution of won revenue within a window.

Touches of an account are the campaigns of its opportunities (at creation)
and of the leads behind them (at lead creation). A won deal is credited to
the earliest and to the latest touch in the ``window_days`` before it closes.

Instead of joining every deal with every touch of its account, deals and
touches are put on one time line per (account, time bucket) and each deal
reads its first and last touch with a range window. Buckets are
``window_days`` wide and each touch is also copied into the next bucket, so a
deal's bucket always holds its whole window; a very active account is split
across buckets instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import AMOUNT

DAY = 86400


def latest_versions(records: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the staged version with the latest ``updated_at``."""
    w = Window.partitionBy(key).orderBy(F.col("updated_at").desc_nulls_last(), F.col("record_hash").asc())
    return (records.where(F.col(key).isNotNull()).withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1).drop("_n"))


def account_touches(opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    """Distinct (account_id, campaign_id, touch_at) touches from opportunities and their leads."""
    opps = latest_versions(opportunities, "opportunity_id")
    own = opps.select("account_id", "campaign_id", F.col("created_at").alias("touch_at"))
    lead_rows = latest_versions(leads, "lead_id").select(F.col("lead_id").alias("_lead"), F.col("campaign_id").alias("_lead_campaign"),
                             F.col("created_at").alias("_lead_at"))
    via_lead = opps.join(lead_rows, F.col("lead_id") == F.col("_lead")).select(
        "account_id", F.col("_lead_campaign").alias("campaign_id"), F.col("_lead_at").alias("touch_at"))
    return (own.unionByName(via_lead)
            .where(F.col("account_id").isNotNull() & F.col("campaign_id").isNotNull() & F.col("touch_at").isNotNull())
            .distinct())


def won_deals(opportunities: DataFrame) -> DataFrame:
    """Won opportunities (latest version) with their close time (end of the close day) and amount."""
    opps = latest_versions(opportunities, "opportunity_id").where(
        (F.col("opportunity_stage") == "closed_won") & F.col("account_id").isNotNull())
    close_day = F.coalesce(F.col("close_date"), F.to_date("created_at"))
    return opps.select("opportunity_id", "account_id", close_day.alias("close_date"),
                       (F.unix_seconds(F.date_add(close_day, 1).cast("timestamp")) - 1).alias("deal_ts"),
                       F.col("amount").alias("won_amount"))


def touch_attribution(opportunities: DataFrame, leads: DataFrame, window_days: int = 90) -> DataFrame:
    """Per won deal: first-touch and last-touch campaign within ``window_days`` before closing."""
    width = window_days * DAY
    touches = account_touches(opportunities, leads).select(
        "account_id", "campaign_id", F.unix_seconds(F.col("touch_at").cast("timestamp")).alias("ts"))
    bucket = F.floor(F.col("ts") / F.lit(width))
    touch_rows = touches.select(
        "account_id", F.explode(F.array(bucket, bucket + 1)).alias("bucket"), "ts",
        F.struct(F.col("ts"), F.col("campaign_id")).alias("touch"),
        F.lit(None).cast("string").alias("opportunity_id"), F.lit(None).cast("date").alias("close_date"),
        F.lit(None).cast(AMOUNT).alias("won_amount"))
    deals = won_deals(opportunities)
    deal_rows = deals.select(
        "account_id", F.floor(F.col("deal_ts") / F.lit(width)).alias("bucket"), F.col("deal_ts").alias("ts"),
        F.lit(None).cast("struct<ts:bigint,campaign_id:string>").alias("touch"),
        "opportunity_id", "close_date", F.col("won_amount").cast(AMOUNT).alias("won_amount"))
    timeline = touch_rows.unionByName(deal_rows)
    frame = (Window.partitionBy("account_id", "bucket").orderBy("ts").rangeBetween(-width, 0))
    scored = timeline.select(
        "*", F.min("touch").over(frame).alias("first_touch"), F.max("touch").over(frame).alias("last_touch"))
    return scored.where(F.col("opportunity_id").isNotNull()).select(
        "opportunity_id", "account_id", "close_date", "won_amount",
        F.col("first_touch.campaign_id").alias("first_touch_campaign_id"),
        F.col("last_touch.campaign_id").alias("last_touch_campaign_id"))


def campaign_touch_attribution(opportunities: DataFrame, leads: DataFrame, window_days: int = 90) -> DataFrame:
    """Won deals and revenue per campaign and close month, credited by first and by last touch.

    Deals without a touch in the window are counted under a NULL campaign, so each model adds up to all won revenue.
    """
    per_deal = touch_attribution(opportunities, leads, window_days)
    month = F.trunc("close_date", "month")
    first = per_deal.select(
        F.col("first_touch_campaign_id").alias("campaign_id"), month.alias("metric_month"),
        F.lit("first_touch").alias("model"), "won_amount")
    last = per_deal.select(
        F.col("last_touch_campaign_id").alias("campaign_id"), month.alias("metric_month"),
        F.lit("last_touch").alias("model"), "won_amount")
    return first.unionByName(last).groupBy("campaign_id", "metric_month", "model").agg(
        F.count(F.lit(1)).alias("won_deals"), F.sum("won_amount").cast(AMOUNT).alias("won_revenue"))
