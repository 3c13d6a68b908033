"""Tests that a user declares on models, and the suite, on rows worked out by hand."""

import pytest

from ledgerflow.jobs import quality
from ledgerflow.operators import quality as dq
from tests.conftest import data_dir


def _models(spark):
    rows = spark.createDataFrame([("a", 1, "x", 5), ("a", -1, "y", 1), ("b", None, None, None), (None, 3, "z", 9), (None, -4, "x", 3)],
                                 "id string, refunded int, kind string, payment_amount int")
    return {"rows": lambda: rows, "none": lambda: rows.limit(0), "unused": lambda: pytest.fail("a model without tests was built")}


def test_declared_tests_count_failures(spark):
    test = dq.ModelTest
    found = dq.check_models(_models(spark), [
        test("rows", "id", "unique"), test("rows", "id", "not_null", "warn"), test("rows", "kind", "unique"), test("rows", "kind", "accepted_values", argument=("x", "y")),
        test("rows", "refunded", "amount_non_negative"), test("rows", "refunded", "refund_not_greater_than_payment"),
        test("none", "id", "unique"), test("none", "id", "not_null")]).collect()
    assert {(r.model, r.column_name, r.check_name): (r.failures, r.status) for r in found} == {
        ("rows", "id", "unique"): (1, "fail"), ("rows", "id", "not_null"): (2, "warn"), ("rows", "kind", "unique"): (1, "fail"),
        ("rows", "kind", "accepted_values"): (1, "fail"), ("rows", "refunded", "amount_non_negative"): (2, "fail"),
        ("rows", "refunded", "refund_not_greater_than_payment"): (0, "pass"), ("none", "id", "unique"): (0, "pass"), ("none", "id", "not_null"): (0, "pass")}


def test_unknown_models_and_checks_are_refused(spark):
    for wrong in (dq.ModelTest("rows", "id", "no_such_check"), dq.ModelTest("no_such_model", "id", "unique")):
        with pytest.raises(ValueError):
            dq.check_models(_models(spark), [wrong])


def test_suite_agrees_with_the_single_checks(spark):
    folder = data_dir("odd")
    suite = {(r.check_name, r.model, r.column_name): r.failures for r in quality.run_check_suite(spark, folder).collect()}
    orphans = quality.check_relationship(spark, folder).groupBy("child_table").count().collect()
    assert {r.child_table: r["count"] for r in orphans} == {m: n for (c, m, _), n in suite.items() if c == "relationships" and n}
    repeated = quality.check_unique(spark, folder).groupBy("entity").count().collect()
    entities = {*quality.CRM_ID_KEYS, "product_events"}
    assert {r.entity: r["count"] for r in repeated} == {m: n for (c, m, _), n in suite.items() if c == "unique" and n and m in entities}


def test_published_models(spark):
    found = quality.check_published_models(spark, data_dir("sf0.001")).collect()
    assert len({(r.model, r.column_name, r.check_name) for r in found}) == len(found) > 80
    assert all(r.status == ("pass" if not r.failures else {"warn": "warn", "error": "fail"}[r.severity]) for r in found)
