"""Token counts per document from the piece counts of different pre-tokens."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import textarrays as ta
from .pretokens import pretokens
from .tables import corpus_table, runs, tokenizer_path

#: Text whose pre-tokens are counted together before they are shuffled.
COUNTED_BYTES = 4 << 20
#: Different pre-tokens whose counts a shard holds, with about 100 bytes for each; beyond that it starts afresh and counts some again.
HELD_BYTES = 64 << 20
TOKEN_LIMIT = 2048

_ROWS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("texts", pa.binary()), ("sizes", pa.binary()),
                   ("uses", pa.binary()), ("docs", pa.binary()), ("times", pa.binary())])


def _frequencies(buckets: int):
    """Per block and bucket: its different pre-tokens, and how often which documents have each of them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in ta.blocks(batches, size=COUNTED_BYTES):
            number += 1
            starts, ends, ranges = pretokens(block)
            hashes, first, which = np.unique(ta.span_hashes(ta.prefix_sums(block.data), starts, ends), return_index=True, return_inverse=True)
            n_docs = len(ranges) - 1
            keys = np.sort(which * n_docs + np.repeat(np.arange(n_docs), np.diff(ranges)))
            head = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
            times = np.diff(np.append(head, len(keys))).astype(np.uint32)
            piece, doc = np.divmod(keys[head], max(1, n_docs))
            cuts = np.searchsorted(piece, np.arange(len(hashes) + 1))
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            raw = block.data.tobytes()
            rows = []
            for one in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[one]:bounds[one + 1]]
                begin, end = starts[first[own]], ends[first[own]]
                uses = (cuts[own + 1] - cuts[own])
                at = np.repeat(cuts[own] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
                rows.append((int(one), number, b"".join([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]), (end - begin).astype(np.uint32).tobytes(),
                             uses.astype(np.uint32).tobytes(), doc[at].astype(np.uint32).tobytes(), times[at].tobytes()))
            # One row tells the documents themselves: ids and text lengths.
            ids = block.rows.column("doc_id")
            rows.append((number % buckets, number, None, np.diff(block.offsets).tobytes(), None, ids.fill_null(0).to_numpy().tobytes(), np.asarray(ids.is_valid()).tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(_ROWS.names, row)) for row in rows], _ROWS)
    return run


@functools.lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str):
    """The tokenizer of this file, read once per worker."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _counted(tokenizer_json: str):
    """Count every different pre-token of a shard once, and add up what that makes for each document.

    Rows pass one by one, so a pre-token that most documents have takes no more memory than a rare one.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer_json)
        none = pa.array([None], pa.binary())
        pieces: dict[bytes, int] = {}
        held = 0
        for batch in batches:
            for place in range(batch.num_rows):
                row = batch.slice(place, 1).to_pylist()[0]
                if row["texts"] is None:
                    yield pa.record_batch({"block": [row["block"]], "sums": none, "sizes": [row["sizes"]], "ids": [row["docs"]], "valid": [row["times"]]})
                    continue
                if held > HELD_BYTES:
                    pieces, held = {}, 0
                ends = np.cumsum(np.frombuffer(row["sizes"], np.uint32)).tolist()
                own = [row["texts"][a:b] for a, b in zip([0, *ends[:-1]], ends)]
                unseen = [text for text in own if text not in pieces]
                for first in range(0, len(unseen), 50_000):
                    part = unseen[first:first + 50_000]
                    for text, found in zip(part, encoder.encode_batch_fast([text.decode() for text in part], add_special_tokens=False)):
                        pieces[text] = len(found)
                        held += len(text) + 100
                counts = np.repeat(np.array([pieces[text] for text in own], np.int64), np.frombuffer(row["uses"], np.uint32))
                sums = np.bincount(np.frombuffer(row["docs"], np.uint32), counts * np.frombuffer(row["times"], np.uint32)).astype(np.uint32)
                yield pa.record_batch({"block": [row["block"]], "sums": [sums.tobytes()], "sizes": none, "ids": none, "valid": none})
    return run


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in runs(batches, ["block"]):
        rows = group.to_pylist()
        about = next(row for row in rows if row["sums"] is None)
        ids, valid = np.frombuffer(about["ids"], np.int64), np.frombuffer(about["valid"], bool)
        totals = np.zeros(len(ids), np.int64)
        for row in rows:
            if row["sums"] is not None:
                sums = np.frombuffer(row["sums"], np.uint32)
                totals[:len(sums)] += sums
        yield pa.record_batch({"doc_id": pa.array(ids, mask=~valid), "n_bytes": np.frombuffer(about["sizes"], np.int64), "n_tokens": totals})


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``, as the tokenizer counts without special tokens added.

    Pre-tokens are counted per document first. Each different one is then encoded once, in the shard that its hash names, and the
    number of its pieces is joined to the frequencies there; ids are never kept. A null text is empty. Repeated rows and
    rows without ``doc_id`` are counted like any other.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _frequencies(buckets), "bucket long, block long, texts binary, sizes binary, uses binary, docs binary, times binary")
    sums = rows.repartition(buckets, "bucket").mapInArrow(
        _counted(tokenizer_json), "block long, sums binary, sizes binary, ids binary, valid binary")
    return sums.repartition(buckets, "block").sortWithinPartitions("block").mapInArrow(_totals, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``documents`` in the word-end vocabulary, and whether they exceed a context of 2,048 tokens."""
    with open(tokenizer_path(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        counts = count_tokens(corpus_table(spark, source_dir, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
