"""Staging: typed, renamed projections of the sources.

Billing tables are projected and cast without filtering or deduplication, so
dirty rows reach the data tests. CRM entities are the distinct delivered
record contents (edited versions stay separate rows). Product events are the
distinct landed event lines with typed time, date and usage count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.jsontext import sha256_hex, sorted_text_object
from ledgerflow.functions.timetext import leading_date, local_datetime
from ledgerflow.sources.crm import crm_records, first_deliveries
from ledgerflow.sources.tables import EVENT_FIELDS

MONEY = DecimalType(12, 2)


def _project(df: DataFrame, columns: list[str | tuple[str, str]]) -> DataFrame:
    """Select columns in order; ``(source, target)`` pairs rename."""
    out = []
    for c in columns:
        out.append(F.col(c[0]).alias(c[1]) if isinstance(c, tuple) else F.col(c))
    return df.select(*out)


def stage_accounts(accounts: DataFrame) -> DataFrame:
    return _project(accounts, ["account_id", "account_name", "industry", "company_size", "country",
                               "created_at", "updated_at"])


def stage_customers(customers: DataFrame) -> DataFrame:
    return _project(customers, ["customer_id", "account_id", "email", "full_name", "country", "signup_date",
                                "created_at", "updated_at", "is_deleted"])


def stage_plans(plans: DataFrame) -> DataFrame:
    return plans.select("plan_id", "plan_name", "billing_interval", F.col("monthly_price").cast(MONEY),
                        "currency", "is_active")


def stage_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return _project(subscriptions, ["subscription_id", "account_id", "plan_id", "subscription_status",
                                    "started_at", "ended_at", "cancelled_at", "updated_at"])


def stage_invoices(invoices: DataFrame) -> DataFrame:
    return _project(invoices, ["invoice_id", "account_id", "subscription_id", ("status", "invoice_status"),
                               "invoice_date", "due_date", "currency", "amount_due", "amount_paid",
                               "created_at", "updated_at"])


def stage_payments(payments: DataFrame) -> DataFrame:
    return _project(payments, ["payment_id", "invoice_id", "account_id", "payment_date", "payment_status",
                               "payment_method", "amount", "currency", "failure_reason", "created_at"])


def stage_refunds(refunds: DataFrame) -> DataFrame:
    return _project(refunds, ["refund_id", "payment_id", "account_id", "refund_date", "amount",
                              ("reason", "refund_reason"), "created_at"])


def stage_sales_reps(reps: DataFrame) -> DataFrame:
    return _project(reps, ["sales_rep_id", "sales_rep_name", "team", "region", "hire_date", "is_active"])


def stage_sales_targets(targets: DataFrame) -> DataFrame:
    return _project(targets, ["target_id", "sales_rep_id", "target_month", "target_revenue",
                              "target_new_customers", "created_at"])


# --- CRM entities -----------------------------------------------------------

def _text(key: str) -> Column:
    return F.col("record_map").getItem(key)


def _date(key: str) -> Column:
    return _text(key).try_cast("date")


def _time(key: str) -> Column:
    return local_datetime(_text(key))


def _money(key: str) -> Column:
    return _text(key).try_cast(MONEY)


# Output columns of each staged CRM entity: (column, record key, type).
# Types: text as delivered; date 'YYYY-MM-DD'; time 'YYYY-MM-DDTHH:MM:SSZ'
# read as a local date-time; money decimal(12,2); percent decimal(5,2).
CRM_ENTITY_FIELDS: dict[str, list[tuple[str, str, str]]] = {
    "campaigns": [
        ("campaign_id", "campaign_id", "text"), ("campaign_name", "campaign_name", "text"),
        ("channel", "channel", "text"), ("target_segment", "target_segment", "text"),
        ("start_date", "start_date", "date"), ("end_date", "end_date", "date"), ("updated_at", "updated_at", "time"),
    ],
    "leads": [
        ("lead_id", "lead_id", "text"), ("campaign_id", "campaign_id", "text"),
        ("company_name", "company_name", "text"), ("email", "email", "text"), ("country", "country", "text"),
        ("lead_source", "lead_source", "text"), ("lead_status", "status", "text"),
        ("created_at", "created_at", "time"), ("updated_at", "updated_at", "time"),
    ],
    "opportunities": [
        ("opportunity_id", "opportunity_id", "text"), ("account_id", "account_id", "text"),
        ("lead_id", "lead_id", "text"), ("campaign_id", "campaign_id", "text"),
        ("sales_rep_id", "sales_rep_id", "text"), ("opportunity_stage", "stage", "text"),
        ("amount", "amount", "money"), ("probability", "probability", "percent"),
        ("close_date", "close_date", "date"), ("created_at", "created_at", "time"),
        ("updated_at", "updated_at", "time"),
    ],
    "marketing_spend": [
        ("spend_id", "spend_id", "text"), ("campaign_id", "campaign_id", "text"),
        ("spend_date", "spend_date", "date"), ("amount", "amount", "money"), ("currency", "currency", "text"),
        ("updated_at", "updated_at", "time"),
    ],
}

_READERS = {"text": _text, "date": _date, "time": _time, "money": _money,
            "percent": lambda key: _text(key).try_cast(DecimalType(5, 2))}


def crm_entity_columns(endpoint: str) -> list[Column]:
    return [_READERS[kind](key).alias(name) for name, key, kind in CRM_ENTITY_FIELDS[endpoint]]


def stage_crm_entity(records: DataFrame, endpoint: str) -> DataFrame:
    """Staged rows of one CRM endpoint from flattened records (see ``crm_records``).

    One row per distinct record content, carrying the batch that first
    delivered it.
    """
    firsts = first_deliveries(records.where(F.col("endpoint") == endpoint))
    return firsts.select(*crm_entity_columns(endpoint), "record_hash", "batch_id")


def stage_crm_from_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    """Staged rows of one CRM endpoint straight from landed pages."""
    return stage_crm_entity(crm_records(pages.where(F.col("endpoint") == endpoint)), endpoint)


#: Where a staged row comes from, as the raw record table tells it.
RAW_LINEAGE = ("source_system", "batch_id", "extracted_at", "load_date", "raw_file_path", "record_hash")


def stage_crm_from_raw(raw: DataFrame, endpoint: str) -> DataFrame:
    """Staged rows of one CRM endpoint from the raw record table, with their lineage."""
    stored = raw.where(F.col("source_entity") == endpoint).withColumn("record_map", F.from_json("payload", "map<string,string>"))
    return stored.select(*crm_entity_columns(endpoint), *RAW_LINEAGE)


# --- Product events ---------------------------------------------------------

def event_record_json(df: DataFrame | None = None) -> Column:
    """The event as a JSON object of its non-NULL fields, keys sorted.

    ``usage_count`` is a number when it is all digits, else a string; every
    other field is a string.
    """
    return sorted_text_object(EVENT_FIELDS, integers=("usage_count",))


def event_record_hash() -> Column:
    return sha256_hex(event_record_json())


STAGED_EVENT_COLUMNS = ["event_id", "account_id", "user_id", "event_type", "event_timestamp", "event_date",
                        "session_id", "device_type", "country", "feature_name", "usage_count", "report_type",
                        "prompt_location", "cancellation_reason", "record_hash"]


def type_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed event columns plus ``record_hash`` (no deduplication).

    ``keep`` names extra input columns (such as lineage) to carry along.
    """
    usage = F.col("usage_count").try_cast("int")
    return events.select(
        "event_id", "account_id", "user_id", "event_type",
        local_datetime(F.col("event_timestamp")).alias("event_timestamp"),
        leading_date(F.col("event_timestamp")).alias("event_date"),
        "session_id", "device_type", "country", "feature_name",
        usage.alias("usage_count"),
        "report_type", "prompt_location", "cancellation_reason",
        event_record_hash().alias("record_hash"),
        *(keep or []),
    )


#: Stored size of the events that a task compares, about 250,000 rows of well compressed files.
SHARE_BYTES = 4 << 20
#: Most shares, unless the session has more shuffle partitions. With more than 200, Spark sorts whole input splits in memory to deal them out.
MOST_SHARES = 200


def _deal_out(events: DataFrame) -> DataFrame:
    """Bring equal events together, in a number of shares that grows with the input, so that their size does not."""
    spark = events.sparkSession
    size = int(events._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    shares = min(size // SHARE_BYTES + 1, max(MOST_SHARES, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    # Spark sets the number for small inputs, and for rows that do not come from files, whose size it does not know.
    if shares <= spark.sparkContext.defaultParallelism or size > 1 << 50:
        return events.repartition(*EVENT_FIELDS)
    return events.repartition(shares, *EVENT_FIELDS)


def stage_product_events(events: DataFrame) -> DataFrame:
    """Distinct landed events over their 13 fields, typed, with ``record_hash``.

    Re-sent lines collapse to one row; a reused event id with different
    content stays as two rows. Rows are dealt out before they are compared, so
    a task holds those of its share, not those of a whole input split.
    """
    distinct = _deal_out(events).select(*EVENT_FIELDS).distinct()
    return type_events(distinct)


def stage_product_events_with_lineage(events: DataFrame) -> DataFrame:
    """:func:`stage_product_events` plus ``source_file_path``, the first file that delivered the event.

    First is by ``source_file`` then ``line_number``; the choice is a
    ``min_by`` inside the same aggregate that removes the re-sends.
    """
    first = F.min_by("source_file", F.struct("source_file", "line_number")).alias("source_file_path")
    distinct = _deal_out(events).groupBy(*EVENT_FIELDS).agg(first)
    return type_events(distinct, keep=["source_file_path"])
