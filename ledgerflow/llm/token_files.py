"""Token ids of a corpus in compressed shards, in document order."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from . import textarrays as ta
from .pretokens import encode_block, piece_encoder
from .repair import Shard, compress
from .tables import corpus_table, shared_store, tokenizer_path

#: Text whose ids make one shard; a longer document is a shard of its own.
SHARD_BYTES = 4 << 20
END_ID = 2


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs``, end it with ``end_id``, and write all ids by ascending ``doc_id`` to ``path``.

    Each row of the Parquet files is a shard: ``part`` and ``shard`` give its place in the order, ``data`` holds its ids under a Re-Pair grammar,
    ``doc_ids`` and ``n_ids`` its documents. A null text is empty. Documents without id come first; rows with one id are ordered by their text's hash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = piece_encoder(shared.value), 0
        terminals = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        for block in ta.blocks(batches, size=SHARD_BYTES):
            ids, bounds = encode_block(encoder, block)
            ids = np.insert(ids, bounds[1:], end_id)
            sizes = pa.array(np.diff(bounds) + 1)
            own = pa.array([0, len(sizes)], pa.int32())
            yield pa.record_batch({
                "part": [TaskContext.get().partitionId()], "shard": [number], "total": [len(ids)], "data": [compress(ids, terminals)],
                "doc_ids": pa.ListArray.from_arrays(own, block.rows.column("doc_id")), "n_ids": pa.ListArray.from_arrays(own, sizes)})
            number += 1

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, "part long, shard long, total long, data binary, doc_ids array<long>, n_ids array<long>").write.parquet(path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids = Shard(batch.column("data")[row].as_py()).read().astype("<u4", copy=False)
            sizes = batch.column("n_ids")[row].values.to_numpy()
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
            yield pa.record_batch({"doc_id": batch.column("doc_ids")[row].values, "start": batch.column("first")[row].as_py() + ends - sizes,
                                   "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards in ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("total").alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    places = shards.select("part", "shard", (F.sum("total").over(Window.partitionBy("part").orderBy("shard")) - F.col("total")).alias("within"))
    places = places.join(parts, "part").select("part", "shard", (F.col("before") + F.col("within")).alias("first"))
    return shards.join(places, ["part", "shard"]).select("data", "doc_ids", "n_ids", "first").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of ``documents`` in compressed shards, and report each document's place and checksum as read back."""
    path = shared_store(spark, "token-files").path("shards")
    with open(tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_files(corpus_table(spark, source_dir, "documents"), file.read(), path)
    return read_token_files(spark, path)
