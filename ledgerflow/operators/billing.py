"""Invoices against the payments made for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import AMOUNT, MONEY, ratio
from ledgerflow.functions.timetext import month_start


def invoice_reconciliation(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices and succeeded payments that don't match, with the first issue that fits.

    Payments are summed per invoice before they are matched. What finds no invoice is kept as a row of its own, so every succeeded payment
    enters exactly one collected amount. Missing amounts are 0.
    """
    zero = F.lit(0).cast(AMOUNT)
    counted = payments.where("payment_status = 'succeeded'").select("payment_id", "invoice_id", F.coalesce("amount", zero).cast(AMOUNT).alias("amount"))
    collected = counted.groupBy("invoice_id").agg(F.sum("amount").cast(AMOUNT).alias("_collected"))
    paid, status = F.coalesce("amount_paid", zero), F.coalesce(F.col("status") == "paid", F.lit(False))
    matched = invoices.join(collected, "invoice_id", "left").withColumn("collected_amount", F.coalesce("_collected", zero))
    issue = (F.when(status & F.col("_collected").isNull(), "paid_without_payment").when(~status & F.col("_collected").isNotNull(), "payment_on_unpaid")
             .when(paid != F.col("collected_amount"), "amount_mismatch"))
    wrong = matched.select(issue.alias("issue"), "invoice_id", F.lit(None).cast("string").alias("payment_id"), F.col("status").alias("invoice_status"),
                           "amount_paid", "collected_amount", (F.col("collected_amount") - paid).cast(AMOUNT).alias("difference")).where("issue is not null")
    left = counted.join(invoices.select("invoice_id"), "invoice_id", "left_anti")
    return wrong.unionByName(left.select(F.lit("payment_without_invoice").alias("issue"), "invoice_id", "payment_id", F.lit(None).cast("string").alias("invoice_status"),
                                         F.lit(None).cast(MONEY).alias("amount_paid"), F.col("amount").alias("collected_amount"), F.col("amount").alias("difference")))


def payment_recovery(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Invoices whose first payment attempt failed, and how many of them later attempts collected, by month and reason of the failure.

    Attempts are ordered by time, then id. One aggregate per invoice finds its first attempt and its first success.
    """
    attempts = payments.where("payment_status in ('succeeded', 'failed') and payment_date is not null")
    first = attempts.groupBy("invoice_id").agg(
        F.min(F.struct("payment_date", "payment_id", "payment_status", "failure_reason")).alias("_first"),
        F.min(F.when(F.col("payment_status") == "succeeded", F.col("payment_date"))).alias("_success"))
    failed = first.where("_first.payment_status = 'failed'").join(invoices.select("invoice_id", "status", "amount_due"), "invoice_id")
    recovered, due = F.col("_success").isNotNull(), F.coalesce("amount_due", F.lit(0).cast(MONEY))
    counts = failed.groupBy(month_start(F.col("_first.payment_date")).alias("failed_month"), F.col("_first.failure_reason").alias("failure_reason")).agg(
        F.count(F.lit(1)).alias("failed_invoices"), F.count_if(recovered).alias("recovered_invoices"),
        F.count_if(~recovered & (F.col("status") == "uncollectible")).alias("lost_invoices"), F.sum(due).cast(AMOUNT).alias("failed_amount"),
        F.coalesce(F.sum(F.when(recovered, due)), F.lit(0)).cast(AMOUNT).alias("recovered_amount"),
        F.sum(F.date_diff("_success", F.col("_first.payment_date"))).alias("_days"))
    return counts.withColumn("recovery_rate", ratio(F.col("recovered_invoices"), F.col("failed_invoices"))).withColumn(
        "mean_recovery_days", ratio(F.col("_days"), F.col("recovered_invoices"), 2)).drop("_days")
