"""Data tests: each check returns its violations; the suite counts them all.

Checks never drop or fix data. A check is a predicate over rows (or a keyed
aggregate for uniqueness); the suite evaluates every row-level predicate of a
table in a single aggregate over one scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import AMOUNT, ratio

# Accepted values per checked column ("<table>.<column>").
ACCEPTED_VALUES = {
    "subscriptions.subscription_status": ["active", "past_due", "trialing", "cancelled"],
    "invoices.status": ["draft", "open", "paid", "void", "uncollectible"],
    "payments.payment_status": ["succeeded", "failed", "pending"],
    "leads.lead_status": ["new", "contacted", "qualified", "converted", "disqualified"],
    "opportunities.opportunity_stage": ["prospecting", "qualified", "proposal", "closed_won", "closed_lost"],
    "product_events.event_type": ["login", "account_created", "invite_user", "create_project", "use_core_feature",
                                  "export_report", "upgrade_prompt_viewed", "billing_page_viewed",
                                  "cancellation_started"],
}

# Money columns that must not be negative ("<table>.<column>").
NON_NEGATIVE_COLUMNS = ["payments.amount", "refunds.amount", "invoices.amount_due", "invoices.amount_paid",
                        "plans.monthly_price", "sales_targets.target_revenue", "fact_payments.net_paid_amount"]

# Fields every staged product event must have.
REQUIRED_EVENT_FIELDS = ["event_id", "account_id", "user_id", "event_type", "event_timestamp"]


def violations_not_null(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, listed column that is NULL there): ``keep`` columns plus ``column_name``."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(missing).alias("column_name"))


def check_not_null(staged_events: DataFrame) -> DataFrame:
    """Staged events missing a required field: ``record_hash, event_id, column_name``."""
    return violations_not_null(staged_events, REQUIRED_EVENT_FIELDS, ["record_hash", "event_id"])


def repeated_keys(df: DataFrame, key: str, entity: str) -> DataFrame:
    """Non-NULL key values held by more than one row: ``entity, key_value, occurrences``."""
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        .select(F.lit(entity).alias("entity"), "key_value", "occurrences"))


def check_unique(keyed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated keys of several entities; ``keyed`` maps entity -> (rows, key column)."""
    parts = [repeated_keys(df, key, entity) for entity, (df, key) in keyed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outside_values(df: DataFrame, column: str, accepted: list[str], checked_column: str) -> DataFrame:
    """Values outside the accepted list with their row counts; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(checked_column).alias("checked_column"), "value", "rows"))


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Out-of-list values of every column in :data:`ACCEPTED_VALUES`; ``tables`` maps table -> rows."""
    out = None
    for checked, accepted in ACCEPTED_VALUES.items():
        table, column = checked.split(".")
        part = outside_values(tables[table], column, accepted, checked)
        out = part if out is None else out.unionByName(part)
    return out


def orphans(child: DataFrame, child_table: str, id_column: str, parents: DataFrame,
            key: str = "account_id") -> DataFrame:
    """Child rows whose non-NULL key has no parent row (exact text match)."""
    parent_keys = parents.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    missing = child.where(F.col(key).isNotNull()).join(
        parent_keys, F.col(key) == F.col("_parent_key"), "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"), F.col(id_column).alias("child_id"),
                          F.col(key).alias("account_id"))


def check_relationship(customers: DataFrame, subscriptions: DataFrame, accounts: DataFrame) -> DataFrame:
    return orphans(customers, "customers", "customer_id", accounts).unionByName(
        orphans(subscriptions, "subscriptions", "subscription_id", accounts))


def negative_values(df: DataFrame, column: str, id_column: str, checked_column: str) -> DataFrame:
    return df.where(F.col(column) < 0).select(
        F.lit(checked_column).alias("checked_column"), F.col(id_column).alias("row_id"),
        F.col(column).cast(AMOUNT).alias("value"))


def check_non_negative(tables: dict[str, DataFrame]) -> DataFrame:
    """Negative values of every column in :data:`NON_NEGATIVE_COLUMNS`; ``tables`` maps table -> rows.

    The row id is the table's first column (``payment_id`` for the fact).
    """
    out = None
    for checked in NON_NEGATIVE_COLUMNS:
        table, column = checked.split(".")
        df = tables[table]
        part = negative_values(df, column, df.columns[0], checked)
        out = part if out is None else out.unionByName(part)
    return out


def invalid_period(start: str = "started_at", end: str = "ended_at") -> Column:
    return F.col(end) < F.col(start)


def check_valid_period(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.where(invalid_period()).select("subscription_id", "started_at", "ended_at")


def over_refunded() -> Column:
    return F.col("refunded_amount") > F.col("payment_amount")


def check_refund_within_payment(fact: DataFrame) -> DataFrame:
    return fact.where(over_refunded()).select("payment_id", "payment_amount", "refunded_amount")


def in_future(as_of: str, column: str = "event_timestamp") -> Column:
    return F.col(column) > F.lit(as_of).cast("timestamp_ntz")


def check_not_future(staged_events: DataFrame, as_of: str) -> DataFrame:
    return staged_events.where(in_future(as_of)).select("record_hash", "event_id", "event_timestamp")


# --- The suite --------------------------------------------------------------

@dataclass(frozen=True)
class RowCheck:
    """A row-level check: the predicate is true on violating rows."""
    check_name: str
    model: str
    column_name: str
    violation: Column
    severity: str = "error"


def _status(failures: Column, severity: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).when(severity == "warn", F.lit("warn")).otherwise(F.lit("fail"))


def evaluate_checks(df: DataFrame, checks: list[RowCheck], unique: list[RowCheck] = ()) -> DataFrame:
    """Evaluate every check of one table in one scan.

    ``unique`` holds at most one check for repeated values. The rows are then added up by that column, so the groups tell which non-NULL values
    several rows hold, and carry the violations of all other checks along.
    """
    sums = [F.count_if(c.violation).alias(f"_c{i}") for i, c in enumerate(checks)]
    if unique:
        by_value = df.groupBy(F.col(unique[0].column_name).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"), *sums)
        repeated = F.count_if(F.col("_value").isNotNull() & (F.col("_rows") > 1))
        sums = [F.coalesce(F.sum(f"_c{i}"), F.lit(0)).alias(f"_c{i}") for i in range(len(checks))]
        df, sums, checks = by_value, [*sums, repeated.alias(f"_c{len(checks)}")], [*checks, unique[0]]
    rows = F.array(*[F.struct(F.lit(c.check_name).alias("check_name"), F.lit(c.model).alias("model"),
                              F.lit(c.column_name).alias("column_name"), F.lit(c.severity).alias("severity"),
                              F.col(f"_c{i}").alias("failures")) for i, c in enumerate(checks)])
    return df.agg(*sums).select(F.inline(rows))


def unique_check(model: str, column: str, severity: str = "error") -> RowCheck:
    return RowCheck("unique", model, column, F.lit(False), severity)


def with_parent_flag(child: DataFrame, parents: DataFrame, key: str = "account_id") -> DataFrame:
    """``child`` with ``_orphan``: whether its non-NULL key has no parent row."""
    known = parents.select(F.col(key).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return child.join(known, F.col(key) == F.col("_parent"), "left").withColumn(
        "_orphan", F.col(key).isNotNull() & F.col("_parent").isNull()).drop("_parent")


@dataclass(frozen=True)
class ModelTest:
    """A test that a user declares on a column of a published model.

    ``check_name`` is ``unique`` or a key of :data:`MODEL_CHECKS`; ``argument`` holds the accepted values, or the time that nothing may exceed.
    """
    model: str
    column_name: str
    check_name: str
    severity: str = "error"
    argument: tuple[str, ...] | str | None = None


#: What violates each check, from the column and the test's argument.
MODEL_CHECKS = {
    "not_null": lambda column, _: F.col(column).isNull(),
    "accepted_values": lambda column, values: F.col(column).isNotNull() & ~F.col(column).isin(list(values)),
    "amount_non_negative": lambda column, _: F.col(column) < 0,
    "refund_not_greater_than_payment": lambda column, _: F.col(column) > F.col("payment_amount"),
    "event_timestamp_not_future": lambda column, as_of: in_future(as_of, column),
}


def check_models(models: dict[str, Callable[[], DataFrame]], tests: list[ModelTest]) -> DataFrame:
    """Failures and status of every declared test; only models with tests are built, and each is read once."""
    for test in tests:
        if test.model not in models or test.check_name not in {"unique", *MODEL_CHECKS}:
            raise ValueError(f"unknown model or check: {test.model}, {test.check_name}")
    results = []
    for model in dict.fromkeys(test.model for test in tests):
        own = [test for test in tests if test.model == model]
        df = models[model]()
        rows = [RowCheck(t.check_name, model, t.column_name, MODEL_CHECKS[t.check_name](t.column_name, t.argument), t.severity)
                for t in own if t.check_name != "unique"]
        unique = [unique_check(model, t.column_name, t.severity) for t in own if t.check_name == "unique"]
        results += [evaluate_checks(df, rows, unique[:1]), *[evaluate_checks(df, [], [one]) for one in unique[1:]]]
    return finish_suite(results).select("model", "column_name", "check_name", "severity", "failures", "status")


def finish_suite(results: list[DataFrame]) -> DataFrame:
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("check_name", "model", "column_name", "severity",
                      F.col("failures").cast("bigint").alias("failures"),
                      _status(F.col("failures"), F.col("severity")).alias("status"))


def failed_error_checks(suite: DataFrame) -> DataFrame:
    """Checks that should stop downstream models: error severity with failures."""
    return suite.where((F.col("severity") == "error") & (F.col("failures") > 0))


# --- The data quality mart ---------------------------------------------------

QUALITY_COLUMNS = ["run_date", "source_name", "model_name", "test_name", "severity", "status", "failed_records",
                   "total_records", "failure_rate", "business_impact", "created_at"]

# What each summarized check protects, in one sentence.
BUSINESS_IMPACT = {
    "amount_non_negative": "Negative net payments understate collected revenue and distort commission payouts.",
    "valid_subscription_period": "Subscriptions that end before they start misstate recurring revenue and churn.",
    "refund_not_greater_than_payment": "Refunds above the payment amount overstate refunds and understate net revenue.",
    "event_timestamp_not_future": "Future-dated events inflate product usage and adoption metrics.",
}


def _summary_row(df: DataFrame, violation: Column, source: str, model: str, test: str, severity: str,
                 as_of: str) -> DataFrame:
    agg = df.agg(F.count_if(violation).alias("failed_records"), F.count(F.lit(1)).alias("total_records"))
    failed, total = F.col("failed_records"), F.col("total_records")
    return agg.select(
        F.to_date(F.lit(as_of)).alias("run_date"), F.lit(source).alias("source_name"),
        F.lit(model).alias("model_name"), F.lit(test).alias("test_name"), F.lit(severity).alias("severity"),
        _status(failed, F.lit(severity)).alias("status"),
        failed.cast("bigint").alias("failed_records"), total.cast("bigint").alias("total_records"),
        ratio(failed, total).alias("failure_rate"), F.lit(BUSINESS_IMPACT[test]).alias("business_impact"),
        F.to_timestamp(F.lit(as_of)).alias("created_at"))


def data_quality_summary(fact: DataFrame, subscriptions: DataFrame, staged_events: DataFrame,
                         as_of: str) -> DataFrame:
    """Four fixed checks with failed and total counts, rate and status."""
    rows = [
        _summary_row(fact, F.col("net_paid_amount") < 0, "postgres", "fact_payments", "amount_non_negative",
                     "warn", as_of),
        _summary_row(subscriptions, invalid_period(), "postgres", "stg_postgres__subscriptions",
                     "valid_subscription_period", "warn", as_of),
        _summary_row(fact, over_refunded(), "postgres", "fact_payments", "refund_not_greater_than_payment",
                     "warn", as_of),
        _summary_row(staged_events, in_future(as_of), "product_events", "fact_product_events",
                     "event_timestamp_not_future", "error", as_of),
    ]
    return finish_rows(rows)


def finish_rows(rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def customer_email_duplicates(customers: DataFrame) -> DataFrame:
    """Emails shared by several customers, ignoring case and surrounding blanks."""
    email = F.lower(F.regexp_replace(F.col("email"), r'(?U)^\s+|\s+$', ""))
    normalized = customers.select(email.alias("normalized_email"), "account_id", "is_deleted").where(
        F.col("normalized_email").isNotNull() & (F.col("normalized_email") != ""))
    return normalized.groupBy("normalized_email").agg(
        F.count(F.lit(1)).alias("customers"), F.count_distinct("account_id").alias("accounts"),
        F.count_if(F.coalesce(F.col("is_deleted"), F.lit(False))).alias("deleted_customers"),
    ).where(F.col("customers") >= 2)
