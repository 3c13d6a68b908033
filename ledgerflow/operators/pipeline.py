"""The open sales pipeline after every CRM run, and what the won accounts of each campaign paid back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import AMOUNT, ratio
from ledgerflow.operators.staging import crm_entity_columns

WON, LOST = "closed_won", "closed_lost"


def open_deals_weekly(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Open deals after each extraction run, and those added, won and lost since the run before.

    ``pages`` tells the runs, ``records`` the flattened CRM records. An opportunity only changes in runs that deliver it, so each of these gives one
    row with what it changes; the totals after a run are the sums of all changes up to it. Nothing is copied into runs that don't touch it.
    """
    runs = pages.groupBy("batch_id").agg(F.min("fetched_at").alias("run_at"))
    runs = runs.withColumn("_run", F.row_number().over(Window.orderBy("run_at", "batch_id")))
    deals = records.where((F.col("endpoint") == "opportunities") & F.col("record_id").isNotNull()).select(
        "record_id", "batch_id", F.struct(F.col("updated_at").isNotNull().alias("dated"), "updated_at", "fetched_at", "page_id", "record_index").alias("_order"),
        F.struct(*[c for c in crm_entity_columns("opportunities")]).alias("_deal"))
    known = runs.select(F.col("batch_id").alias("_batch"), "_run")
    delivered = deals.join(known, F.col("batch_id").eqNullSafe(F.col("_batch"))).groupBy("record_id", "_run").agg(
        F.max(F.struct("_order", "_deal.opportunity_stage", "_deal.amount", "_deal.probability")).alias("_latest"))
    per_deal = Window.partitionBy("record_id").orderBy("_run")
    # A later run may deliver an older version again, so the latest of all runs so far counts.
    states = delivered.withColumn("_now", F.max("_latest").over(per_deal.rowsBetween(Window.unboundedPreceding, 0)))
    states = states.withColumn("_before", F.lag("_now").over(per_deal))

    def is_open(state: str):
        stage = F.col(f"{state}.opportunity_stage")
        return F.col(state).isNotNull() & (stage.isNull() | ~stage.isin(WON, LOST))

    def change(value):
        zero = F.lit(0).cast("decimal(24,4)")
        return F.sum(F.coalesce(F.when(is_open("_now"), value("_now")).cast("decimal(24,4)"), zero)
                     - F.coalesce(F.when(is_open("_before"), value("_before")).cast("decimal(24,4)"), zero))

    stage = F.col("_now.opportunity_stage")
    changes = states.groupBy("_run").agg(
        F.count_if(is_open("_now") & ~is_open("_before")).alias("added_deals"),
        F.count_if(is_open("_before") & F.coalesce(stage == WON, F.lit(False))).alias("won_deals"),
        F.count_if(is_open("_before") & F.coalesce(stage == LOST, F.lit(False))).alias("lost_deals"),
        change(lambda state: F.col(f"{state}.amount")).alias("_amount"),
        change(lambda state: F.col(f"{state}.amount") * F.col(f"{state}.probability")).alias("_weighted"))
    so_far = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, 0)
    counts = {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in ("added_deals", "won_deals", "lost_deals")}
    return runs.join(changes, "_run", "left").select(
        "batch_id", "run_at", F.sum(counts["added_deals"] - counts["won_deals"] - counts["lost_deals"]).over(so_far).alias("open_deals"),
        F.coalesce(F.sum("_amount").over(so_far), F.lit(0)).cast(AMOUNT).alias("open_amount"),
        ratio(F.coalesce(F.sum("_weighted").over(so_far), F.lit(0)), F.lit(100), 2).cast(AMOUNT).alias("weighted_amount"),
        *[value.alias(name) for name, value in counts.items()])


def campaign_payback(opportunities: DataFrame, spend: DataFrame, payments: DataFrame, invoices: DataFrame, refunds: DataFrame) -> DataFrame:
    """Spend of every campaign, and when the money collected from the accounts that it won had paid it back.

    ``opportunities`` and ``spend`` hold the latest version of each record. An account belongs to the campaign of its first won deal. Payments are
    summed per campaign and day before they are added up over time. Records without a campaign make one row.
    """
    zero = F.lit(0).cast(AMOUNT)
    day = F.coalesce("close_date", F.to_date("created_at"))
    accounts = opportunities.where(F.col("opportunity_stage") == WON).select("account_id", "campaign_id", "opportunity_id", day.alias("_won")).where(
        "account_id is not null and _won is not null").groupBy("account_id").agg(
        F.min(F.struct("_won", "opportunity_id", "campaign_id")).alias("_first")).select("account_id", "_first._won", "_first.campaign_id")
    returned = refunds.where("payment_id is not null").groupBy("payment_id").agg(F.sum("amount").alias("_returned"))
    paid = invoices.where("status = 'paid'").select("invoice_id")
    collected = payments.where("payment_status = 'succeeded'").select("payment_id", "invoice_id", "account_id", F.to_date("payment_date").alias("_day"), "amount")
    collected = collected.join(paid, "invoice_id", "left_semi").join(accounts, "account_id").where("_day >= _won").join(returned, "payment_id", "left")
    daily = collected.groupBy("campaign_id", "_day").agg(F.sum(F.coalesce("amount", zero) - F.coalesce("_returned", zero)).cast(AMOUNT).alias("_money"))
    totals = spend.select("campaign_id", F.coalesce("amount", zero).cast(AMOUNT).alias("_spend"), F.lit(0).alias("_account")).unionByName(
        accounts.select("campaign_id", zero.alias("_spend"), F.lit(1).alias("_account"))).groupBy("campaign_id").agg(
        F.sum("_spend").cast(AMOUNT).alias("marketing_spend"), F.sum("_account").cast("bigint").alias("won_accounts"))
    days = daily.withColumn("_so_far", F.sum("_money").over(Window.partitionBy("campaign_id").orderBy("_day"))).withColumnRenamed("campaign_id", "_campaign")
    reached = (F.col("marketing_spend") > 0) & (F.col("_so_far") >= F.col("marketing_spend"))
    results = totals.join(days, F.col("campaign_id").eqNullSafe(F.col("_campaign")), "left").groupBy("campaign_id", "marketing_spend", "won_accounts").agg(
        F.coalesce(F.sum("_money"), zero).cast(AMOUNT).alias("collected_revenue"), F.min(F.when(reached, F.col("_day"))).alias("payback_date"))
    return results.select("campaign_id", "marketing_spend", "won_accounts", "collected_revenue", "payback_date",
                          F.when(F.col("marketing_spend") > 0, ratio(F.col("collected_revenue"), F.col("marketing_spend"))).alias("payback_rate"))
