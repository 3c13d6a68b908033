"""CRM API pages: validate envelopes and flatten them into records.

Each landed page is a JSON envelope ``{"data": [record, ...], "pagination":
{...}}`` with its keys in any order. Records are objects of any shape. They are
written again with sorted keys and with numbers as delivered, so that a record's
text, and with it its content hash, doesn't depend on how a page spells it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.jsonrecords import json_text, plain_text, read_json
from ledgerflow.functions.jsontext import sha256_hex
from ledgerflow.functions.timetext import local_datetime

# The id key of each CRM endpoint.
ENDPOINT_ID_KEYS = {
    "campaigns": "campaign_id",
    "leads": "lead_id",
    "opportunities": "opportunity_id",
    "marketing_spend": "spend_id",
}

_RECORDS = ("page_id long, record_index int, endpoint string, batch_id string, fetched_at timestamp_ntz, record string, "
            "record_map map<string,string>, record_pairs array<struct<k:string,v:string>>")
_PAIRS = pa.list_(pa.struct([("k", pa.string()), ("v", pa.string())]))


def record_id(endpoint: Column, record_map: Column) -> Column:
    """The value of the endpoint's id key in a parsed record."""
    expr = None
    for name, key in ENDPOINT_ID_KEYS.items():
        branch = F.when(endpoint == name, record_map.getItem(key))
        expr = branch if expr is None else expr.when(endpoint == name, record_map.getItem(key))
    return expr


def _page_records(page_id: int, body: str | None) -> list[dict]:
    """The records of one page; a page without data has none."""
    try:
        page = read_json(body) if body is not None else {}
    except ValueError as error:
        raise ValueError(f"CRM page {page_id} is not JSON: {error}") from error
    data = page.get("data") if isinstance(page, dict) else page
    if data is None:
        return []
    if not isinstance(data, list) or not all(isinstance(record, dict) for record in data):
        raise ValueError(f"CRM page {page_id}: data is not a list of JSON objects")
    return data


def _flatten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, (page_id, body) in enumerate(zip(batch.column("page_id").to_pylist(), batch.column("body").to_pylist())):
            records = _page_records(page_id, body)
            own = pa.array([row] * len(records), pa.int64())
            yield pa.record_batch({
                "page_id": batch.column("page_id").take(own), "record_index": pa.array(range(len(records)), pa.int32()),
                **{name: batch.column(name).take(own) for name in ("endpoint", "batch_id", "fetched_at")},
                "record": pa.array(map(json_text, records), pa.string()),
                "record_map": pa.array([[(key, plain_text(value)) for key, value in record.items()] for record in records], pa.map_(pa.string(), pa.string())),
                "record_pairs": pa.array([[{"k": json_text(key), "v": json_text(record[key])} for key in sorted(record)] for record in records], _PAIRS)})


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``data`` array.

    Output: ``page_id, record_index, endpoint, batch_id, fetched_at, record,
    record_map, record_pairs``. ``record`` is the element's JSON text with sorted
    keys, ``record_map`` its keys with values as text (null for null), and
    ``record_pairs`` its keys and values as JSON text. A page without ``data`` (or
    with ``data: null``) gives no rows; a page that is not JSON, or whose ``data`` is
    not a list of objects, fails the job.
    """
    return pages.select("page_id", "endpoint", "batch_id", "fetched_at", "body").mapInArrow(_flatten, _RECORDS)


def crm_records(pages: DataFrame) -> DataFrame:
    """Flattened records with their id, update time and content hash.

    Adds ``record_id``, ``updated_at_text``, ``updated_at`` (local date-time)
    and ``record_hash``: SHA-256 of ``record``.
    """
    flat = flatten_pages(pages.repartition("page_id"))
    return flat.select(
        "page_id", "record_index", "endpoint", "batch_id", "fetched_at", "record", "record_map", "record_pairs",
        record_id(F.col("endpoint"), F.col("record_map")).alias("record_id"),
        F.col("record_map").getItem("updated_at").alias("updated_at_text"),
        local_datetime(F.col("record_map").getItem("updated_at")).alias("updated_at"),
        sha256_hex(F.col("record")).alias("record_hash"),
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per distinct ``(endpoint, record_hash)``: its earliest delivery.

    Earliest is by the batch's fetch time, then page and position. The
    reduction is a single aggregate, partially applied before the shuffle, so a
    record re-sent in every batch costs one row per map task.
    """
    first = F.min_by(F.struct("fetched_at", "batch_id", "page_id", "record_index", "record", "record_map",
                              "record_id", "updated_at_text", "updated_at"),
                     F.struct("fetched_at", "batch_id", "page_id", "record_index"))
    return (records.groupBy("endpoint", "record_hash").agg(first.alias("_f"))
            .select("endpoint", "record_hash", "_f.*"))
