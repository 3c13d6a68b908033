"""Exact ratios, Python-compatible JSON text and content hashes, date-time parsing."""

import hashlib
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.decimals import exact_mean, ratio, ratio0
from ledgerflow.functions.jsonrecords import json_text, read_json
from ledgerflow.functions.jsontext import json_string, merged_object, python_datetime_text, sorted_text_object
from ledgerflow.functions.timetext import leading_date, local_datetime, month_spine


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    rows = [(57, 800), (31, 32), (1, 3), (-1, 3), (1, 20000), (-1, 20000), (499999, 10 ** 10), (5, 0), (None, 2), (2, None)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.0713"), Decimal("0.9688"), Decimal("0.3333"), Decimal("-0.3333"), Decimal("0.0001"),
                   Decimal("-0.0001"), Decimal("0.0000"), None, None, None]


def test_ratio0_and_decimal_inputs(spark):
    df = spark.createDataFrame([(Decimal("10.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00"))],
                               "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(ratio0(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("3.3333"), Decimal("0.0000")]


def test_exact_mean(spark):
    df = spark.createDataFrame([(Decimal("0.1235"),), (Decimal("0.1236"),), (None,)], "x decimal(18,4)")
    assert df.agg(exact_mean(F.col("x"))).first()[0] == Decimal("0.1236")
    assert df.where("x is null").agg(exact_mean(F.col("x"))).first()[0] is None


def test_json_string_matches_python(spark):
    # Made-up strings covering escapes, control characters and non-ASCII text.
    samples = ["plain", 'quote " inside', "back\\slash", "tab\tnew\nline", "\x0b\x1f\x00", "ünïcødé ✓", "",
               "\\u000B literal", "/slash"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(json_string(F.col("s"))).collect()]
    fixed = [r[0] for r in df.select(merged_object(F.expr("cast(array() as array<struct<k:string,v:string>>)"), {"k": json_string(F.col("s"))})).collect()]
    assert fixed == ['{"k": ' + json.dumps(s, ensure_ascii=False) + "}" for s in samples]
    assert all(g is not None for g in got)


def test_code_for_an_event_hash_is_short_enough_to_be_compiled(spark, tmp_path, capsys):
    from ledgerflow.operators.staging import event_record_hash
    from ledgerflow.sources.tables import EVENT_FIELDS
    path = str(tmp_path / "events")
    spark.range(1).select(*[F.col("id").cast("string").alias(name) for name in EVENT_FIELDS]).write.parquet(path)
    spark.read.parquet(path).select(event_record_hash()).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # the JVM interprets longer methods


def test_record_text_sorts_keys_and_keeps_numbers():
    raw = '{"b": 706.60, "a": "x, \\"y\\"", "c": null, "a_b": 1e-7, "d": {"z": [1.0, true, {}], "caf\\u00e9": -0}}'
    assert json_text(read_json(raw)) == '{"a": "x, \\"y\\"", "a_b": 1e-7, "b": 706.60, "c": null, "d": {"café": -0, "z": [1.0, true, {}]}}'
    for bad in ('{"a": NaN}', '{"a": 1} x', "{'a': 1}"):
        with pytest.raises(ValueError):
            read_json(bad)


def test_crm_hash_equals_python_on_real_pages(spark):
    from tests.conftest import data_dir
    from ledgerflow.sources.crm import crm_records
    from ledgerflow.sources.tables import read_table
    pages = read_table(spark, data_dir("odd"), "crm_pages")
    got = {(r.page_id, r.record_index): r.record_hash
           for r in crm_records(pages).select("page_id", "record_index", "record_hash").collect()}
    want = {}
    for row in pages.collect():
        for i, rec in enumerate(json.loads(row.body).get("data") or []):
            text = json.dumps(rec, sort_keys=True, ensure_ascii=False)
            want[(row.page_id, i)] = hashlib.sha256(text.encode()).hexdigest()
    assert got == want


def test_datetime_text_and_parsing(spark):
    df = spark.createDataFrame([("2025-01-04T13:04:37Z",), ("2026-02-02T10:12:15.051Z",), ("2026-02-02T10:12:15+02:00",),
                                ("garbage",), (None,)], "t string")
    rows = df.select(local_datetime(F.col("t")).alias("ts"), leading_date(F.col("t")).alias("d")).collect()
    assert str(rows[0].ts) == "2025-01-04 13:04:37"
    assert str(rows[1].ts) == "2026-02-02 10:12:15.051000"
    assert str(rows[2].ts) == "2026-02-02 10:12:15"
    assert rows[3].ts is None and rows[4].ts is None and rows[4].d is None
    text = df.select(python_datetime_text(local_datetime(F.col("t")))).collect()
    assert [r[0] for r in text[:3]] == ["2025-01-04 13:04:37", "2026-02-02 10:12:15.051000", "2026-02-02 10:12:15"]


def test_month_spine_has_no_gaps_and_empty_gives_nothing(spark):
    df = spark.createDataFrame([("2025-11-20 10:00:00",), ("2026-02-01 00:00:00",), (None,)], "t string") \
        .select(F.col("t").cast("timestamp_ntz").alias("t"))
    months = [str(r[0]) for r in month_spine(df, "t").orderBy("metric_month").collect()]
    assert months == ["2025-11-01", "2025-12-01", "2026-01-01", "2026-02-01"]
    assert month_spine(df.where("t is null"), "t").count() == 0


def test_object_of_text_columns_equals_python_json(spark):
    # Made-up texts: plain ones, and ones with quotes, backslashes and control characters.
    rows = [("a", "007", "x"), ('say "hi"', "12", None), ("back\\slash \\u000B", "1x", "tab\t\x0b"), (None, None, "é"), (None, None, None), ("", "0", "\x1f")]
    df = spark.createDataFrame(rows, "z string, n string, b string")
    got = [r[0] for r in df.select(sorted_text_object(["z", "n", "b"], integers=("n",))).collect()]
    want = [{k: int(v) if k == "n" and v.isdigit() else v for k, v in zip("znb", row) if v is not None} for row in rows]
    assert got == [json.dumps(record, sort_keys=True, ensure_ascii=False) for record in want]
