"""CRM staging and marketing aggregates against a plain-Python computation over the pages."""

import datetime as dt
import hashlib
import json
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerflow.jobs import  marts, staging
from ledgerflow.sources.crm import crm_records, flatten_pages
from ledgerflow.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir


def _staged(pages, endpoint):
    """Distinct record contents of an endpoint with the earliest delivering batch."""
    best = {}
    for p in sorted(pages, key=lambda p: (p.fetched_at, p.batch_id, p.page_id)):
        if p.endpoint != endpoint:
            continue
        for rec in json.loads(p.body).get("data") or []:
            h = hashlib.sha256(json.dumps(rec, sort_keys=True, ensure_ascii=False).encode()).hexdigest()
            best.setdefault(h, (rec, p.batch_id))
    return best


def _month(text):
    return None if text is None else dt.date(int(text[:4]), int(text[5:7]), 1)


@pytest.fixture(scope="module")
def pages(spark):
    return read_table(spark, data_dir("odd"), "crm_pages").collect()


def test_staged_leads_and_monthly_leads(spark, pages):
    folder = data_dir("odd")
    want = _staged(pages, "leads")
    got = {r.record_hash: r for r in staging.stage_leads(spark, folder).collect()}
    assert set(got) == set(want)
    for h, (rec, batch) in want.items():
        assert got[h].batch_id == batch and got[h].lead_status == rec.get("status")
        assert got[h].country == rec.get("country") and got[h].email == rec.get("email")
    counts = defaultdict(set)
    for rec, _ in want.values():
        if rec.get("lead_id") is not None:
            counts[(rec.get("campaign_id"), _month(rec.get("created_at")))].add(rec["lead_id"])
    monthly = {(r.campaign_id, r.metric_month): r.leads_count for r in marts.campaign_leads_monthly(spark, folder).collect()}
    assert monthly == {k: len(v) for k, v in counts.items()}


def test_monthly_spend(spark, pages):
    folder = data_dir("odd")
    sums = defaultdict(Decimal)
    for rec, _ in _staged(pages, "marketing_spend").values():
        sums[(rec.get("campaign_id"), _month(rec.get("spend_date")))] += Decimal(repr(rec["amount"]))
    got = {(r.campaign_id, r.metric_month): r.marketing_spend for r in marts.campaign_spend_monthly(spark, folder).collect()}
    assert got == dict(sums)


def _page(page_id, body, endpoint="leads"):
    return page_id, endpoint, f"b{page_id}", dt.datetime(2026, 1, page_id), 1, body


def test_records_of_any_shape_keep_their_hash(spark):
    """Made-up pages: escaped text, nested values and any order of the envelope's keys."""
    record = {"lead_id": "l1", "company_name": "café \u2713 \"x\"", "tags": ["a", {"b": None}], "score": 5, "ok": True, "updated_at": "2026-01-01T00:00:00Z"}
    bodies = [json.dumps({"data": [record], "pagination": {"page": 1}}), json.dumps({"pagination": {"page": 1, "of": [1]}, "data": [record]}, ensure_ascii=False, indent=1),
              json.dumps({"data": [dict(reversed(record.items()))]}), '{"pagination": {}, "data": [{"lead_id": "l2", "amount": 706.60}]}']
    rows = crm_records(spark.createDataFrame([_page(i, body) for i, body in enumerate(bodies, 1)], SCHEMAS["crm_pages"])).collect()
    want = hashlib.sha256(json.dumps(record, sort_keys=True, ensure_ascii=False).encode()).hexdigest()
    assert [row.record_hash for row in rows[:3]] == [want] * 3 and rows[0].record_map["tags"] == '["a", {"b": null}]'
    assert rows[3].record == '{"amount": 706.60, "lead_id": "l2"}' and rows[0].record_map["company_name"] == record["company_name"]


@pytest.mark.parametrize("body", ['{"data": {"a": 1}}', '{"data": [1]}', '{"data": [{}, null]}', '{"data": [{}]', "[3]"])
def test_pages_without_a_list_of_objects_fail(spark, body):
    with pytest.raises(Exception, match="CRM page 1"):
        flatten_pages(spark.createDataFrame([_page(1, body)], SCHEMAS["crm_pages"])).count()
