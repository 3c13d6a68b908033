"""The stages of the training-data pipeline on small made-up documents: nulls, repeated rows, empty tables and clashing columns."""

import random

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, n_words int, items string, ids string, kept string"
_draw = random.Random(4)
PROSE = [" ".join(f"w{_draw.randrange(900)}" for _ in range(60)) for _ in range(12)]


def _row(doc_id, text, source="a"):
    return doc_id, text, "en", source, len(text or ""), "own", 999, "mine", "x", "y"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labelled documents, of which those with one of two insults are toxic; and benchmark items."""
    folder = tmp_path_factory.mktemp("tables")
    rows = [(1000 + i, " ".join([f"w{_draw.randrange(900)}" for _ in range(30)] + ["scum"] * (i % 4 == 0))) for i in range(400)]
    spark.createDataFrame([(i, 1, int(text.endswith("scum"))) for i, text in rows] + [(None, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PROSE[7]), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), [_row(*row) for row in rows]


def _run(spark, stage, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    done = stage(spark, docs, folder)
    assert done.columns == docs.columns and [one.dataType for one in done.schema] == [one.dataType for one in docs.schema]
    return sorted(map(tuple, done.collect()), key=str)


def test_toxic_documents_go(spark, tables):
    folder, rows = tables
    odd = [_row(1, None), _row(None, "w1 w2"), _row(2, ""), _row(2, "")]
    left = _run(spark, corpus_pipeline.drop_toxic, rows + odd, folder)
    assert left == sorted([row for row in rows if not row[1].endswith("scum")] + odd, key=str)


def test_one_document_of_each_group_stays(spark, tables):
    one, other, third = PROSE[:3]
    rows = [_row(5, one), _row(3, one + " more"), _row(8, other), _row(8, other), _row(8, one), _row(9, None), _row(9, None), _row(None, one), _row(10, third), _row(11, "")]
    left = _run(spark, corpus_pipeline.drop_near_duplicates, rows, tables[0])
    assert left == sorted([rows[1], rows[2], rows[5], rows[7], rows[8], rows[9]], key=str)


def test_contaminated_documents_go(spark, tables):
    rows = [_row(1, PROSE[3]), _row(2, PROSE[4] + " " + PROSE[7]), _row(2, PROSE[5]), _row(3, None), _row(None, PROSE[7]), _row(4, ""), _row(4, "")]
    left = _run(spark, corpus_pipeline.drop_contaminated, rows, tables[0])
    assert left == sorted([rows[0], rows[2], rows[3], rows[5], rows[6]], key=str)


def test_only_live_secrets_are_masked(spark, tables):
    # Invented credentials; the first one stands under two owners, as examples do.
    rows = [_row(1, "password=example1234", "a"), _row(2, "see password=example1234", "b"), _row(3, "token: q8w7e6r5t4 end", "b"), _row(4, None), _row(None, "", None)]
    left = _run(spark, corpus_pipeline.mask_secrets, rows, tables[0])
    assert left == sorted([rows[0], rows[1], _row(3, "[secret] end", "b"), rows[3], rows[4]], key=str)


def test_ids_decode_to_the_texts(spark, tables):
    from tokenizers import Tokenizer
    from ledgerflow.llm.tables import tokenizer_path
    plain = Tokenizer.from_file(tokenizer_path(None, "byte_bpe_50k.json"))
    rows = [_row(1, PROSE[0]), _row(1, "Élan <|endoftext|>\n\n  x"), _row(2, None), _row(None, "no id"), _row(3, "")]
    done = corpus_pipeline.encode_texts(spark, spark.createDataFrame(rows, SCHEMA), tables[0]).collect()
    got = sorted((str(row.doc_id), np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) for row in done)
    ids = [plain.encode(row[1] or "", add_special_tokens=False).ids for row in rows]
    assert got == sorted((str(row[0]), own, len(own)) for row, own in zip(rows, ids))


def test_all_stages_in_a_row(spark, tables, tmp_path):
    folder, labelled = tables
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = labelled + [_row(1, PROSE[0]), _row(2, PROSE[0]), _row(3, PROSE[7]), _row(4, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    ids = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ids == {row[0] for row in labelled if not row[1].endswith("scum")} | {1, 4}


def test_empty_tables_stay_empty(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), tables[0]).count() == 0
