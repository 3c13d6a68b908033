"""Incremental fact, type-2 history, raw loads, NDJSON reading and streams."""

import datetime as dt
import os
import re
import tempfile
import uuid

import pytest
from ledgerflow.operators.staging import stage_product_events_with_lineage
from ledgerflow.sources.tables import SCHEMAS

T = dt.datetime
EV = SCHEMAS["product_events"]


def _event(eid, ts, acc="a1", etype="login", line=1, file="landing/dt=2026-01-01/shard-000.ndjson"):
    return (eid, acc, "u1", etype, ts, "s1", None, None, None, None, None, None, None, file, line)


def test_staged_events_are_dealt_out_before_they_are_compared(spark):
    from ledgerflow.operators.staging import stage_product_events
    events = spark.createDataFrame([_event("e1", "2026-01-01T10:00:00Z", line=i) for i in range(3)], EV)
    for staged in (stage_product_events(events), stage_product_events_with_lineage(events)):
        plan = staged._jdf.queryExecution().executedPlan().toString()
        assert plan.index("Aggregate") < plan.index("Exchange") and "Aggregate" not in plan[plan.index("Exchange"):]
        assert staged.count() == 1


def test_shares_of_staged_events_grow_in_number_not_in_size(spark, monkeypatch, tmp_path):
    from ledgerflow.operators import staging
    spark.createDataFrame([_event(f"e{i}", "2026-01-01T10:00:00Z", line=i) for i in range(500)], EV).coalesce(1).write.parquet(f"{tmp_path}/events")
    events = spark.read.schema(EV).parquet(f"{tmp_path}/events")
    size = sum(file.stat().st_size for file in (tmp_path / "events").glob("part-*"))
    monkeypatch.setattr(staging, "SHARE_BYTES", size // 50)
    for staged in (staging.stage_product_events(events), stage_product_events_with_lineage(events)):
        plan = staged._jdf.queryExecution().executedPlan().toString()
        assert int(re.search(r"hashpartitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", plan).group(1)) in (50, 51)


SUBS = ("extracted_at timestamp_ntz, subscription_id string, account_id string, plan_id string, subscription_status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, cancelled_at timestamp_ntz, updated_at timestamp_ntz")


def _sub(ext, sid, plan, upd):
    return (ext, sid, "a1", plan, "active", T(2025, 1, 1), None, None, upd)


RAW = ("source_system string, source_entity string, source_table_or_endpoint string, record_hash string, batch_id string, "
       "extracted_at timestamp, load_date date, raw_file_path string, source_file_path string, payload string, loaded_at timestamp")


def _raw(h, batch, day):
    return ("crm", "leads", "leads", h, batch, T(2026, 1, day), dt.date(2026, 1, day), f"/raw/load_date=2026-01-{day:02d}",
            None, "{}", T(2026, 7, 1))


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_crm_pages_reject_non_list_data(spark):
    from ledgerflow.sources.crm import flatten_pages
    pages = spark.createDataFrame([(1, "leads", "b1", T(2026, 1, 1), 1, '{"data": {"a": 1}, "pagination": {}}')],
                                  SCHEMAS["crm_pages"])
    with pytest.raises(Exception):
        flatten_pages(pages).collect()
    empty = spark.createDataFrame([(1, "leads", "b1", T(2026, 1, 1), 1, '{"pagination": {"page": 1}}')],
                                  SCHEMAS["crm_pages"])
    assert flatten_pages(empty).count() == 0
