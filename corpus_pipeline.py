"""Prepare ``documents`` for language-model training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the session, the documents that are left and the folder of the source tables. All but the last return
documents with their own columns; the last one returns token ids. Further columns are kept, whatever their names. A null text is an
empty one. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm.decontamination import remove_contaminated
from ledgerflow.llm.near_duplicates import remove_near_duplicates
from ledgerflow.llm.secrets import redact_secrets
from ledgerflow.llm.tables import corpus_table, shared_store, tokenizer_path
from ledgerflow.llm.token_codec import encode_and_decode
from ledgerflow.llm.toxicity import remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model learnt from ``labels`` doesn't take for toxic."""
    return remove_toxic(docs, corpus_table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that is 80 % alike in five-word shingles."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without notable verbatim passages of ``benchmark``."""
    return remove_contaminated(docs, corpus_table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets that only one owner has masked in their texts."""
    return redact_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document (packed unsigned 32-bit integers), checked by decoding them again."""
    with open(tokenizer_path(None, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    decoded = encode_and_decode(docs, vocabulary, keep=["doc_id", "text"])
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("token ids don't decode to their text"))).alias("ids"),
                          (F.length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result written before the next one reads it."""
    store = shared_store(spark, "corpus-pipeline")
    docs = corpus_table(spark, source_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = store.write(stage(spark, docs, source_dir), f"{number}-{name.replace(' ', '-')}")
    return docs
