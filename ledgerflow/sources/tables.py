"""Explicit schemas of the source tables and a reader that applies them.

Nothing is inferred: every source is read with the schema declared here, so a
changed upstream type fails at the scan instead of flowing into the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

S, TS, D, B, I, L = StringType(), TimestampNTZType(), DateType(), BooleanType(), IntegerType(), LongType()
M = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SUBSCRIPTION_FIELDS = (
    ("subscription_id", S), ("account_id", S), ("plan_id", S), ("subscription_status", S),
    ("started_at", TS), ("ended_at", TS), ("cancelled_at", TS), ("updated_at", TS),
)

EVENT_FIELDS = (
    "event_id", "account_id", "user_id", "event_type", "event_timestamp", "session_id", "device_type",
    "country", "feature_name", "usage_count", "report_type", "prompt_location", "cancellation_reason",
)

SCHEMAS: dict[str, StructType] = {
    "plans": _schema(("plan_id", S), ("plan_name", S), ("billing_interval", S), ("monthly_price", M),
                     ("currency", S), ("is_active", B)),
    "accounts": _schema(("account_id", S), ("account_name", S), ("industry", S), ("company_size", S),
                        ("country", S), ("created_at", TS), ("updated_at", TS)),
    "customers": _schema(("customer_id", S), ("account_id", S), ("email", S), ("full_name", S), ("country", S),
                         ("signup_date", D), ("created_at", TS), ("updated_at", TS), ("is_deleted", B)),
    "subscriptions": _schema(*SUBSCRIPTION_FIELDS),
    "subscription_extracts": _schema(("extracted_at", TS), *SUBSCRIPTION_FIELDS),
    "invoices": _schema(("invoice_id", S), ("account_id", S), ("subscription_id", S), ("invoice_date", D),
                        ("due_date", D), ("status", S), ("currency", S), ("amount_due", M), ("amount_paid", M),
                        ("created_at", TS), ("updated_at", TS)),
    "payments": _schema(("payment_id", S), ("invoice_id", S), ("account_id", S), ("payment_date", TS),
                        ("payment_status", S), ("payment_method", S), ("amount", M), ("currency", S),
                        ("failure_reason", S), ("created_at", TS)),
    "refunds": _schema(("refund_id", S), ("payment_id", S), ("account_id", S), ("refund_date", TS),
                       ("amount", M), ("reason", S), ("created_at", TS)),
    "sales_reps": _schema(("sales_rep_id", S), ("sales_rep_name", S), ("team", S), ("region", S),
                          ("hire_date", D), ("is_active", B)),
    "sales_targets": _schema(("target_id", S), ("sales_rep_id", S), ("target_month", D), ("target_revenue", M),
                             ("target_new_customers", I), ("created_at", TS)),
    "compensation_plans": _schema(("compensation_plan_id", S), ("team", S), ("sales_rep_id", S), ("effective_from", D),
                                  ("base_rate", DecimalType(5, 4)), ("accelerator_rate", DecimalType(5, 4)), ("created_at", TS)),
    "crm_pages": _schema(("page_id", L), ("endpoint", S), ("batch_id", S), ("fetched_at", TS),
                         ("page_number", I), ("body", S)),
    "product_events": _schema(*[(name, S) for name in EVENT_FIELDS], ("source_file", S), ("line_number", I)),
}

# The nine tables of the billing database, in extraction order.
BILLING_TABLES = ["plans", "accounts", "customers", "subscriptions", "invoices", "payments", "refunds",
                  "sales_reps", "sales_targets"]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<source_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class SourceTables:
    """Lazy access to the source tables of one folder, each read once per job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]
