"""Removal of word passages that earlier documents hold, found by fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half a passage's length, so each passage that repeats holds one whole block of the
document that it repeats. Three steps find the repeats:

1. All documents are probed at every word: does the rolling window there equal a reference block, and does it occur in several documents?
2. Hits are extended over their neighbours as long as these repeat too. Whole passages within such stretches are looked up to learn
   which document holds each one first.
3. Words under passages with an earlier holder are removed.

Documents travel in compressed blocks of about 2 MB. Probes are compared in buckets of hashes, whose number follows the corpus's size, so that each
fits a task. A block sends every hash once, however often its documents repeat it, and gets one or two bits back. A passage in
very many documents therefore costs a few bytes for each block that holds it and is never paired up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import textarrays as ta
from .pretokens import expand
from .tables import corpus_table, runs, shared_store

#: Text whose probes one bucket compares, on average.
BUCKET_BYTES = 64 << 20

_WORD = np.ones(256, bool)
_WORD[[32, 9, 10, 11, 12, 13]] = False
_NO_ID = np.iinfo(np.int64).max
_PACKED = "block long, size long, doc_ids binary, ends binary, text binary"


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents by ascending id, each with a number of its own."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for block in ta.blocks([batch.sort_by("doc_id")]):
            ids = block.rows.column("doc_id").fill_null(_NO_ID).to_numpy()
            yield pa.record_batch({"block": [number], "size": [len(block.data)], "doc_ids": [ids.tobytes()], "ends": [block.offsets[1:].tobytes()],
                                   "text": [pa.compress(block.data.tobytes(), "zstd", asbytes=True)]})
            number += 1


class _Windows:
    """Windows of ``length`` words in a block: where they start, and the different ones by ascending hash."""

    def __init__(self, words: _Words, length: int):
        count = max(0, len(words.codes) - length + 1)
        total = words.codes[:count].copy()
        for step in range(1, length if count else 0):
            total = total * np.uint64(0xD6E8FEB86659FD93) + words.codes[step:count + step]
        self.at = np.flatnonzero((words.docs[:count] == words.docs[len(words.docs) - count:]) & words.named[:count])
        self.hashes, self.first, self.number = np.unique(ta.mix(total[self.at]), return_index=True, return_inverse=True)

    def buckets(self, count: int) -> list[tuple[int, slice]]:
        """Ranges of the different windows that belong to the same bucket."""
        bucket = ((self.hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(bucket, np.arange(count + 1))
        return [(int(one), slice(cuts[one], cuts[one + 1])) for one in np.flatnonzero(np.diff(cuts))]

    def several(self, docs: np.ndarray) -> np.ndarray:
        """Whether a window occurs in more than one of the block's documents."""
        own = docs[self.at]
        result = np.zeros(len(self.hashes), bool)
        result[self.number[own != own[self.first[self.number]]]] = True
        return result


class _Words:
    """The words of a packed block."""

    def __init__(self, row: dict):
        self.data = np.frombuffer(pa.decompress(row["text"], row["size"], "zstd", asbytes=True), np.uint8)
        self.ids = np.frombuffer(row["doc_ids"], np.int64)
        self.starts, self.ends, self.docs = ta.word_spans(_WORD[self.data], np.concatenate([[0], np.frombuffer(row["ends"], np.int64)]))
        self.codes = ta.span_hashes(ta.prefix_sums(self.data), self.starts, self.ends)
        #: Documents without id neither remove words nor lose any.
        self.named = self.ids[self.docs] != _NO_ID
        self.counts = np.bincount(self.docs, minlength=len(self.ids))

    def passages(self, window: int, answers: list[dict] | None) -> _Windows:
        """Windows that may repeat: all their parts do, and one of these is a reference block of some document."""
        part = _Windows(self, (window + 1) // 2)
        totals = []
        for name in ("repeated", "anchored"):
            bits = [np.unpackbits(np.frombuffer(one[name], np.uint8), count=one["n"]) for one in answers or []]
            flags = np.zeros(len(self.codes) + 1, np.int64)
            flags[part.at + 1] = np.concatenate([*bits, np.zeros(0, np.uint8)])[part.number]
            totals.append(np.cumsum(flags))
        parts = window - (window + 1) // 2 + 1
        whole = _Windows(self, window)
        repeated, anchored = (total[whole.at + parts] - total[whole.at] for total in totals)
        chosen = np.flatnonzero((repeated == parts) & (anchored > 0))
        whole.at = whole.at[chosen]
        used, whole.first, whole.number = np.unique(whole.number[chosen], return_index=True, return_inverse=True)
        whole.hashes = whole.hashes[used]
        return whole


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for number in range(batch.num_rows):
            yield batch.slice(number, 1).to_pylist()[0]


def _probe(window: int, buckets: int):
    """Hashes of all rolling windows of a block; the lowest bits say whether one is a reference block, and whether several documents hold it."""
    length = (window + 1) // 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = _Words(row)
            rolling = _Windows(words, length)
            within = rolling.at - (np.cumsum(words.counts) - words.counts)[words.docs[rolling.at]]
            reference = np.zeros(len(rolling.hashes), bool)
            reference[rolling.number[within % length == 0]] = True
            packed = rolling.hashes.astype(np.uint32) & np.uint32(0xFFFFFFFC) | reference.astype(np.uint32) << np.uint32(1) | rolling.several(words.docs)
            sent = [(bucket, row["block"], packed[part].astype(np.uint32).tobytes()) for bucket, part in rolling.buckets(buckets)]
            yield _table(sent, ("bucket", pa.int64()), ("block", pa.int64()), ("probes", pa.binary()))
    return run


def _table(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(column, kind) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its probes occur in several documents, and which of these equal a reference block."""
    for bucket in runs(batches, ["bucket"]):
        sent = [np.frombuffer(one, np.uint32) for one in bucket.column("probes").to_pylist()]
        ranked = np.sort(np.concatenate(sent))
        values = ranked >> np.uint32(2)
        heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        flags = np.bitwise_or.reduceat(ranked, heads)
        repeated = (np.diff(np.append(heads, len(values))) > 1) | (flags & np.uint32(1) > 0)
        values, anchored = values[heads][repeated], (flags & np.uint32(2) > 0)[repeated]
        answers = []
        for block, probes in zip(bucket.column("block").to_pylist(), sent):
            place = np.minimum(np.searchsorted(values, probes >> np.uint32(2)), max(0, len(values) - 1))
            found = values[place] == probes >> np.uint32(2) if len(values) else np.zeros(len(probes), bool)
            both = found & anchored[place] if len(values) else found
            answers.append((block, bucket.column("bucket")[0].as_py(), len(probes), np.packbits(found).tobytes(), np.packbits(both).tobytes()))
        yield _table(answers, ("block", pa.int64()), ("bucket", pa.int64()), ("n", pa.int32()), ("repeated", pa.binary()), ("anchored", pa.binary()))


def _extend(window: int, buckets: int):
    """Hashes of the passages that may repeat, and the first of the block's documents with each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = _Words(row)
            passages = words.passages(window, row["parts"])
            first = words.ids[words.docs[passages.at[passages.first]]]
            sent = []
            for bucket, part in passages.buckets(buckets):
                order = np.argsort(passages.first[part])  # by document, so that the ids compress well
                sent.append((bucket, row["block"], passages.hashes[part][order].tobytes(), first[part][order].tobytes()))
            yield _table(sent, ("bucket", pa.int64()), ("block", pa.int64()), ("passages", pa.binary()), ("doc_ids", pa.binary()))
    return run


def _earlier(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its passages a document before all of its own holders has."""
    for bucket in runs(batches, ["bucket"]):
        sent = bucket.column("passages").to_pylist()
        hashes = np.frombuffer(b"".join(sent), np.uint64)
        ids = np.frombuffer(b"".join(bucket.column("doc_ids").to_pylist()), np.int64)
        order = np.argsort(hashes)
        ranked = hashes[order]
        heads = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        least = np.minimum.reduceat(ids[order], np.flatnonzero(heads))
        found = np.empty(len(ids), bool)
        found[order] = least[np.cumsum(heads) - 1] < ids[order]
        ends = np.cumsum([len(one) // 8 for one in sent])
        answers = [(block, bucket.column("bucket")[0].as_py(), int(b - a), np.packbits(found[a:b]).tobytes())
                   for block, a, b in zip(bucket.column("block").to_pylist(), [0, *ends[:-1]], ends)]
        yield _table(answers, ("block", pa.int64()), ("bucket", pa.int64()), ("n", pa.int32()), ("earlier", pa.binary()))


def _remove(window: int, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = _Words(row)
            passages = words.passages(window, row["parts"])
            earlier = np.zeros(len(passages.hashes), bool)
            for (_, part), answer in zip(passages.buckets(buckets), row["wholes"] or []):
                order = np.argsort(passages.first[part])
                earlier[np.arange(part.start, part.stop)[order]] = np.unpackbits(np.frombuffer(answer["earlier"], np.uint8), count=answer["n"])
            own = words.ids[words.docs[passages.at]]
            again = passages.at[earlier[passages.number] | (own > own[passages.first[passages.number]])]
            size = len(words.codes) + 1
            gone = np.cumsum(np.bincount(again, minlength=size) - np.bincount(again + window, minlength=size))[:-1] > 0
            kept = np.flatnonzero(~gone)
            # Each kept word with the byte behind it, which becomes the blank between two words.
            lengths = words.ends[kept] - words.starts[kept] + 1
            text = np.append(words.data, np.uint8(32))[expand(words.starts[kept], lengths)]
            ends = np.cumsum(lengths)
            text[ends - 1] = 32
            cuts = np.concatenate([[0], ends])[np.searchsorted(words.docs[kept], np.arange(len(words.ids) + 1))]
            raw = text.tobytes()
            texts = pa.array([raw[a:max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()).cast(pa.string())
            yield pa.record_batch({"doc_id": pa.array(words.ids, mask=words.ids == _NO_ID), "n_words": words.counts,
                                   "n_removed": np.bincount(words.docs[gone], minlength=len(words.ids)), "kept": texts})
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from each text all words covered by ``window`` consecutive words that also stand in a document with a smaller ``doc_id``.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by single blanks. Words
    are runs of anything but ASCII white space, compared as they are. Windows are judged on the texts as given, not on what is left of them. A null text
    has no words. Rows with one id don't remove each other's words, and rows without id keep all theirs.

    Passages are compared by 64-bit hashes. Packed documents and answers are kept in the session's shared folder.
    """
    store = shared_store(docs.sparkSession, "passages")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack, _PACKED).write.option("compression", "none").parquet(store.path("blocks"))
    blocks = store.read("blocks")
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)

    def by_bucket(sent: DataFrame) -> DataFrame:
        return sent.repartition("bucket").sortWithinPartitions("bucket")

    def by_block(answers: DataFrame, name: str) -> DataFrame:
        return answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", *[one for one in answers.columns if one not in ("block", "bucket")]))).alias(name))

    probes = by_bucket(blocks.mapInArrow(_probe(window, buckets), "bucket long, block long, probes binary"))
    parts = by_block(store.write(probes.mapInArrow(_compare, "block long, bucket long, n int, repeated binary, anchored binary"), "parts"), "parts")
    passages = by_bucket(blocks.join(parts, "block", "left").mapInArrow(_extend(window, buckets), "bucket long, block long, passages binary, doc_ids binary"))
    wholes = by_block(store.write(passages.mapInArrow(_earlier, "block long, bucket long, n int, earlier binary"), "wholes"), "wholes")
    return blocks.join(parts, "block", "left").join(wholes, "block", "left").mapInArrow(
        _remove(window, buckets), "doc_id long, n_words long, n_removed long, kept string")


def documents_without_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each of ``documents`` without the passages of 13 words that earlier ones hold."""
    left = remove_repeated_passages(corpus_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
