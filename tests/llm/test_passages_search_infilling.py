"""Passage removal, ranked search and infilling against plain Python, on small made-up documents with odd rows."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import infilling, passages, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, form string, n_words int"


def _texts() -> list[tuple]:
    draw = random.Random(11)
    prose = lambda n: "".join(draw.choice(["the", "Of", "élan", "cat", "DOG", "tree", "x1", "don't", "naïve", "data,", "run.", "42"]) +
                              draw.choice([" ", " ", "  ", "\n", "\r\n", " \n\n", " "]) for _ in range(n))
    shared = " ".join(f"w{i}" for i in range(30))
    texts = [prose(draw.randint(0, 90)) for _ in range(30)]
    texts += [texts[3], texts[3], prose(20) + shared, "x " + shared + " " + prose(9), shared[:40], prose(5) + (shared + " ") * 3, "", None, " \n ", "word",
              "a<P>b\nc\nd", "no line feed", "\n\n\n", "日本語 の 文\n" * 9, prose(5000), "$1 \\ {2}\n\\E$\n" * 5]
    rows = [(i * 7 % 331, text, "old", 1) for i, text in enumerate(texts)]
    return rows + [rows[5], rows[33], (rows[34][0], shared + " again", None, None), (None, shared, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _written(spark, tmp_path, **tables):
    for name, frame in tables.items():
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("bucket_bytes", [passages.BUCKET_BYTES, 500])
def test_repeated_passages_equal_brute_force(spark, docs, empty, tmp_path, monkeypatch, bucket_bytes):
    monkeypatch.setattr(passages, "BUCKET_BYTES", bucket_bytes)
    first = {}
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    for doc_id, text, *_ in _texts():
        words = split(text)
        for i in range(len(words) - 12):
            if doc_id is not None:
                key = tuple(words[i:i + 13])
                first[key] = min(doc_id, first.get(key, doc_id))
    expected = []
    for doc_id, text, *_ in _texts():
        words = split(text)
        gone = {j for i in range(len(words) - 12) if doc_id is not None and first[tuple(words[i:i + 13])] < doc_id for j in range(i, i + 13)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sum(row[2] > 0 for row in expected) >= 5
    found = passages.documents_without_passages(spark, _written(spark, tmp_path, documents=docs)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert passages.remove_repeated_passages(empty).count() == 0


def _scores(rows: list[tuple], query: str) -> list[tuple[int, int]]:
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    held = [(doc_id, terms(text)) for doc_id, text in rows]
    n_docs, n_terms = sum(bool(words) for _, words in held), sum(len(words) for _, words in held)
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in words for _, words in held) + 1))) for term in set(terms(query))}
    scores = []
    for doc_id, words in held:
        share = 25 + 75 * len(words) * n_docs // n_terms if n_terms else 0
        score = sum(weight[term] * (10**9 * words.count(term) // (1000 * words.count(term) + 8 * share)) for term in terms(query))
        if score > 0:
            scores.append((doc_id, score))
    return sorted(scores, key=lambda row: (-row[1], row[0] is None, row[0]))


@pytest.mark.parametrize("shard_bytes", [ranked_search.SHARD_BYTES, 3000])
def test_ranked_search_equals_scoring_every_document(spark, docs, empty, tmp_path, monkeypatch, shard_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    rows = [row[:2] for row in _texts()]
    items = [(1, "w3 w4 W5 the the cat"), (2, rows[8][1]), (3, None), (4, "never seen"), (None, "w29 data"), (5, "élan 42 42 tree"), (6, "the"), (7, "word")]
    found = ranked_search.ranked_documents(spark, _written(spark, tmp_path, documents=docs, benchmark=spark.createDataFrame(items, "item_id long, text string")))
    got = sorted((tuple(row) for row in found.collect()), key=str)
    assert got == sorted(((item_id, place, doc_id, score) for item_id, text in items
                          for place, (doc_id, score) in enumerate(_scores(rows, text)[:10], 1)), key=str)
    index = ranked_search.build_index(empty, str(tmp_path / "none"))
    assert ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_search.search(index, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_many_queries_take_several_passes(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_BYTES", 150)
    index = ranked_search.build_index(docs, str(tmp_path / "index"))
    items = spark.createDataFrame([(i, f"w{i} cat") for i in range(4)], "item_id long, text string")
    found = ranked_search.search(index, items, top=3)
    assert found.groupBy("item_id").count().where("count = 3").count() == 4


def test_infilled_texts_equal_plain_cutting(spark, docs, empty, tmp_path):
    forms = set()
    expected = []
    for doc_id, text, *_ in _texts():
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(draw % (len(units) + 1) for draw in draws[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        form = "plain" if not text or "<P>" in text or "<S>" in text or "<M>" in text else "spm" if draws[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        expected.append((doc_id, len(units), form, *sizes, *(hashlib.sha256(one.encode()).hexdigest() for one in (output, text))))
        forms.add(form)
    assert len(forms) == 3
    got = infilling.infilled_documents(spark, _written(spark, tmp_path, documents=docs))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert infilling.fill_in_middle(empty).count() == 0
    kept = infilling.fill_in_middle(docs, rate=0)
    assert kept.where("form != 'plain' or infilled != coalesce(text, '')").count() == 0 and {"n_words", "text"} <= set(kept.columns)


def test_infilling_by_words(spark):
    docs = spark.createDataFrame([(i, "one two  three 100% four") for i in range(40)], "doc_id long, text string")
    done = infilling.fill_in_middle(docs, unit=r"\S+\s*|\s+").withColumn("back", infilling.restore())
    assert done.where("n_units != 5 or back != text").count() == 0
    assert done.select("infilled").distinct().count() > 5
