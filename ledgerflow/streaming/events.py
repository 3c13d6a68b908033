"""Keep the event fact and per-account daily usage current as event files land.

Landed files are read with an explicit schema (the landed event table: 13
event fields as text plus ``source_file`` and ``line_number``), oldest first.
Arrival order is the date in the file path, then the file, then the line;
files may be read in any order.

Both sinks are ``foreachBatch`` functions that commit each micro-batch to a
:mod:`ledgerflow.plans.versioned` table under the batch's epoch, so a batch
replayed after a restart is recognised and skipped; together with the
stream checkpoint every event is applied exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType)

from ledgerflow.operators.facts import ACCOUNT_DAY_TYPE_COUNTS
from ledgerflow.operators.staging import type_events
from ledgerflow.plans.event_fact import EventFact
from ledgerflow.plans.versioned import PartitionedFact
from ledgerflow.sources.tables import SCHEMAS

def _run_key(checkpoint: str, epoch: int) -> str:
    """Names a micro-batch of one stream; a stream with another checkpoint counts its batches anew."""
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-epoch-{epoch}"


def landed_events(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of landed event rows."""
    return (spark.readStream.schema(SCHEMAS["product_events"]).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))


def event_fact_stream(spark: SparkSession, landing_dir: str, fact_path: str, checkpoint: str,
                      files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch into the event fact by ``event_id``; the last arrival wins."""
    fact = EventFact(spark, fact_path)

    def upsert(batch: DataFrame, epoch: int) -> None:
        typed = type_events(batch, keep=["source_file", "line_number"]).withColumnsRenamed(
            {"source_file": "source_file_path", "line_number": "source_line"})
        fact.upsert(typed, _run_key(checkpoint, epoch))

    writer = (landed_events(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Per-account daily usage without the distinct counts.
USAGE_COLUMNS = (["account_id", "event_date", "total_events"] + [c for c, _ in ACCOUNT_DAY_TYPE_COUNTS]
                 + ["total_feature_usage_count", "first_event_at", "last_event_at"])
USAGE_SCHEMA = StructType(
    [StructField("account_id", StringType()), StructField("event_date", DateType())]
    + [StructField(c, LongType()) for c in USAGE_COLUMNS[2:-2]]
    + [StructField("first_event_at", TimestampNTZType()), StructField("last_event_at", TimestampNTZType())])


def usage_partials(rows: DataFrame) -> DataFrame:
    """Per-(account, day) aggregates of typed events."""
    return rows.groupBy("account_id", "event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        *[F.count_if(F.col("event_type") == t).alias(c) for c, t in ACCOUNT_DAY_TYPE_COUNTS],
        F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("total_feature_usage_count"),
        F.min("event_timestamp").alias("first_event_at"), F.max("event_timestamp").alias("last_event_at"))


# What the usage columns need of every distinct event.
_EVENT_SCHEMA = StructType([
    StructField("record_hash", StringType()), StructField("account_id", StringType()), StructField("event_type", StringType()),
    StructField("event_timestamp", TimestampNTZType()), StructField("usage_count", IntegerType()), StructField("event_date", DateType())])


def stream_account_usage_daily(spark: SparkSession, landing_dir: str, result_path: str, checkpoint: str,
                               files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep per-account daily counts current; re-sent events are ignored, however late they or their file come.

    Distinct events are stored by day. A batch adds those whose content its days don't hold yet, and
    the days it touches are counted again from the stored events.
    """
    events = PartitionedFact(spark, f"{result_path}/events", "event_date")
    usage = PartitionedFact(spark, f"{result_path}/usage", "event_date")

    def merge(batch: DataFrame, epoch: int) -> None:
        run_key = _run_key(checkpoint, epoch)
        if usage.applied(run_key):
            return
        new = events.prepare(type_events(batch).select(*_EVENT_SCHEMA.fieldNames()).dropDuplicates(["record_hash"]))
        touched = new.select("event_date").distinct()
        days = touched.select(F.col("event_date").alias("_day"))

        def stored() -> DataFrame:
            return events.current(_EVENT_SCHEMA).join(days, F.col("event_date").eqNullSafe(F.col("_day")), "left_semi")

        if not events.applied(run_key):
            events.commit(stored().unionByName(new.join(stored().select("record_hash"), "record_hash", "left_anti")), touched, run_key)
        usage.commit(usage_partials(stored()), touched, run_key)

    writer = (landed_events(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_usage(spark: SparkSession, result_path: str) -> DataFrame:
    return PartitionedFact(spark, f"{result_path}/usage", "event_date").current(USAGE_SCHEMA)
