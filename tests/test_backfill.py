"""Daily runs over lasting state: they add up to a single load, and a stopped series goes on."""

import pytest

from ledgerflow.jobs import facts, staging
from tests.conftest import data_dir
from tests.helpers import spark_rows

KEY = ["source_system", "source_entity", "record_hash"]


def test_opportunities_are_traced_to_their_raw_record(spark):
    folder = data_dir("odd")
    traced = facts.opportunity_lineage(spark, folder)
    lineage = traced.columns[-6:]
    assert traced.where(" or ".join(f"{name} is null" for name in lineage)).count() == 0
    assert traced.where("load_date != to_date(extracted_at) or source_system != 'mock_crm_api'").count() == 0
    assert spark_rows(traced.drop(*lineage)) == spark_rows(facts.fact_opportunities(spark, folder))
    staged = staging.stage_opportunities(spark, folder).select("record_hash", "batch_id")
    assert spark_rows(traced.select("record_hash", "batch_id").distinct()) == spark_rows(staged)
