"""Reports across the marts: executive summary, dashboard totals, row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.decimals import exact_mean

VALUE = DecimalType(18, 4)


def _total(col: str) -> Column:
    return F.sum(col).cast(DecimalType(18, 2)).cast(VALUE)


def _mean(col: str, places: int = 4) -> Column:
    return exact_mean(F.col(col), places).cast(VALUE)


def _area(df: DataFrame, area: str, v1: Column, v2: Column, v3: Column) -> DataFrame:
    return df.agg(v1.alias("value_1"), v2.alias("value_2"), v3.alias("value_3")).select(
        F.lit(area).alias("metric_area"), "value_1", "value_2", "value_3")


def executive_summary(revenue: DataFrame, usage: DataFrame, marketing: DataFrame,
                      commissions: DataFrame) -> DataFrame:
    """Four rows of headline sums and unweighted means, one per mart."""
    parts = [
        _area(revenue, "revenue", _total("net_revenue"), _total("mrr"), _total("churned_accounts")),
        _area(usage, "product_usage", _total("total_events"), _mean("active_accounts", 2),
              _mean("core_feature_adoption_rate")),
        _area(marketing, "marketing_roi", _total("marketing_spend"), _total("closed_won_revenue"),
              _mean("marketing_roi")),
        _area(commissions, "sales_commissions", _total("commissionable_revenue"), _total("commission_payout"),
              _mean("commission_accuracy_rate")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _metrics(df: DataFrame, metrics: list[tuple[str, Column]]) -> DataFrame:
    row = df.agg(*[expr.cast(VALUE).alias(name) for name, expr in metrics])
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name, _ in metrics])
    return row.select(F.inline(pairs))


def dashboard_totals(usage: DataFrame, marketing: DataFrame, commissions: DataFrame) -> DataFrame:
    """Headline totals and means of the usage, marketing and commission marts, one row per metric."""
    def total(c):
        return F.sum(c)

    parts = [
        _metrics(usage, [
            ("days", F.count(F.lit(1))), ("total_events", total("total_events")),
            ("avg_active_accounts", exact_mean(F.col("active_accounts"), 2)),
            ("avg_activation_rate", exact_mean(F.col("activation_rate"))),
            ("avg_core_feature_adoption_rate", exact_mean(F.col("core_feature_adoption_rate"))),
        ]),
        _metrics(marketing, [
            ("total_marketing_spend", total("marketing_spend")), ("total_leads", total("leads_count")),
            ("total_opportunities", total("opportunities_count")),
            ("closed_won_opportunities", total("closed_won_opportunities")),
            ("closed_won_revenue", total("closed_won_revenue")),
            ("avg_marketing_roi", exact_mean(F.col("marketing_roi"))),
        ]),
        _metrics(commissions, [
            ("commissionable_revenue", total("commissionable_revenue")),
            ("base_commission_amount", total("base_commission_amount")),
            ("accelerator_commission_amount", total("accelerator_commission_amount")),
            ("clawback_amount", total("clawback_amount")),
            ("commission_payout", total("commission_payout")),
            ("avg_commission_accuracy_rate", exact_mean(F.col("commission_accuracy_rate"))),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(objects: dict[str, DataFrame], raw: DataFrame | None = None) -> DataFrame:
    """Rows per named object, plus ``raw.<system>.<entity>`` counts, sorted by name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model_name"), "row_count")
             for name, df in objects.items()]
    if raw is not None:
        parts.append(raw.groupBy("source_system", "source_entity").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.concat_ws(".", F.lit("raw"), "source_system", "source_entity").alias("model_name"),
                             "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model_name", F.col("row_count").cast("bigint")).orderBy("model_name")
