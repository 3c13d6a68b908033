"""Removal of passages that repeat anywhere in the corpus, byte for byte.

A window is ``length`` consecutive bytes of one document. Every window has an anchor, its 16-byte gram with the least hash, so equal
windows have equal anchors. That decides where windows meet, and which documents can share any:

1. Anchors that occur more than once are found by shuffling their hashes alone.
2. Only documents with such anchors go on. The stretch of text around each such anchor goes to the shard of that anchor.
3. Each shard sorts its stretches' suffixes (Larsson-Sadakane refinement in NumPy) and finds runs of equal windows.
   Large shards are sorted in parts, and each part's windows are binary-searched in the parts before it.
   An anchor with much text around it, such as a common phrase in differing surroundings, would overload its shard. Its windows
   are dealt out one by one, by hashes of their whole content.
4. Every window but the first of its run is marked in its document, and marked bytes are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import textarrays as ta
from .suffix_arrays import suffix_array
from .tables import corpus_table, runs, shared_store

_GRAM = 16
#: Bytes of text that are sorted at once in a shard.
PART_BYTES = 2 << 20
#: Most text around one anchor that a shard takes.
ANCHOR_BYTES = 8 * PART_BYTES
#: Shards for every shuffle partition of the session: a task holds the text of its shards whole, so they are kept small.
SHARDS_PER_PARTITION = 4


def _loads(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The 8 bytes from every position on as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), f"{order}u8", padded, 0, (1,)).astype(np.uint64)


def _stretches(block: ta.Block, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same anchor: first window, number of windows, document and anchor hash."""
    data, n = block.data, len(block.data)
    none = np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none.astype(np.uint64)
    words = _loads(data)
    grams = ta.mix(words[:n - _GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + words[8:n - _GRAM + 9])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, wanted = 1, length - _GRAM + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[:len(least) - (wanted - span)], least[wanted - span:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(block.offsets)
    doc = np.repeat(np.arange(len(sizes)), sizes)[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= block.offsets[doc + 1]
    change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(anchor)))
    valid = inside[first]
    first, count = first[valid], count[valid]
    return first, count, doc[first], grams[anchor[first]]


def _split(order: np.ndarray, buckets: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    by_bucket = order[np.argsort(buckets[order], kind="stable")]
    cuts = np.searchsorted(buckets[by_bucket], np.arange(n + 1))
    for bucket in np.flatnonzero(np.diff(cuts)):
        yield int(bucket), by_bucket[cuts[bucket]:cuts[bucket + 1]]


def _by_document(ids: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    order = np.argsort(ids, kind="stable")
    ids, anchors = ids[order], anchors[order]
    cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(ids))
    return ids[cuts], [anchors[a:b].tobytes() for a, b in zip(cuts, ends)]


def _short(anchor: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to ask whether an anchor repeats, as a wrong yes only sends a stretch for nothing."""
    return (anchor >> np.uint64(32)).astype(np.uint32)


def _anchor_rows(length: int, buckets: int):
    """Ask about every anchor once per block; anchors that repeat within the block are answered at once."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches, size=2 * ta.BLOCK_BYTES):
            ids = block.rows.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            _, _, doc, anchor = _stretches(block, length)
            anchor = _short(anchor)
            _, first, number, counts = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            shared = counts[number] > 1
            rows = [(*row, b"", True) for row in _answers(ids[doc[shared]], anchor[shared], buckets)]
            rows += [(bucket, ids[doc[part]].tobytes(), anchor[part].tobytes(), counts[number[part]].astype(np.uint32).tobytes(), False)
                     for bucket, part in _split(first, anchor.astype(np.int64) % buckets, buckets)]
            yield _batch(rows, *_ANCHORS, ("counts", pa.binary()), ("answered", pa.bool_()))
    return run


_ANCHORS = ("bucket", pa.int64()), ("ids", pa.binary()), ("anchors", pa.binary())


def _answers(ids: np.ndarray, anchors: np.ndarray, buckets: int) -> list[tuple[int, bytes, bytes]]:
    """Anchors that repeat, packed by the bucket of their documents."""
    bucket = (ta.mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    return [(one, ids[part].tobytes(), anchors[part].tobytes()) for one, part in _split(np.arange(len(ids)), bucket, buckets)]


def _batch(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.record_batch({name: pa.array(column, kind) for (name, kind), column in zip(fields, columns)})


def _unpack(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(group.column("ids").to_pylist()), np.int64),
            np.frombuffer(b"".join(group.column("anchors").to_pylist()), np.uint32))


def _shared_anchors(length: int, buckets: int, anchor_bytes: int):
    """Which documents hold anchors that also occur in another block, and the answers that blocks gave themselves.

    Anchors that may have more than ``anchor_bytes`` of text around them are listed in rows of bucket -1.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["bucket"]):
            yield from group.filter(group.column("answered")).drop_columns(["counts", "answered"]).combine_chunks().to_batches()
            asked = group.filter(pc.invert(group.column("answered")))
            ids, anchors = _unpack(asked)
            values, number, counts = np.unique(anchors, return_inverse=True, return_counts=True)
            shared = counts[number] > 1
            stretches = np.bincount(number, np.frombuffer(b"".join(asked.column("counts").to_pylist()), np.uint32), len(values))
            crowded = values[stretches * 2 * length > anchor_bytes]
            yield _batch(_answers(ids[shared], anchors[shared], buckets) + ([(-1, b"", crowded.tobytes())] if len(crowded) else []), *_ANCHORS)
    return run


def _document_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: all its anchors that repeat."""
    for group in runs(batches, ["bucket"]):
        yield _batch(list(zip(*_by_document(*_unpack(group)))), ("doc_id", pa.int64()), ("anchors", pa.binary()))


_STRETCH = np.dtype([("doc_id", "i8"), ("key", "i8"), ("start", "i8"), ("count", "i8"), ("anchor", "u8"), ("whole", "u8")])
_SPANS = ("doc_id", pa.int64()), ("key", pa.int64()), ("spans", pa.binary())


def _span_rows(stretches: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Marked windows as one row per document: pairs of first window and number of windows, neighbours joined."""
    if not len(stretches):
        return []
    order = np.lexsort((start, stretches["key"], stretches["doc_id"]))
    own, start, end = stretches[order], start[order], (start + count)[order]
    other = np.concatenate([[True], (own["doc_id"][1:] != own["doc_id"][:-1]) | (own["key"][1:] != own["key"][:-1])])
    head = np.flatnonzero(other | np.concatenate([[True], start[1:] != end[:-1]]))
    spans = np.stack([start[head], end[np.append(head[1:], len(own)) - 1] - start[head]], axis=1)
    cuts = np.flatnonzero(other[head])
    return [(int(own["doc_id"][head[a]]), int(own["key"][head[a]]), spans[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(head)])]


def _window_keys(data: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hashes of whole windows, independent of ``span_hashes``: with those, 128 bits tell windows apart."""
    words, keys = _loads(data), np.zeros(len(first), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        keys = ta.mix(keys ^ words[first + offset])
    return keys


def _stretch_rows(length: int, buckets: int, crowded: np.ndarray):
    """Send the text around shared anchors to the anchors' shards; of equal stretches in a block only the first one.

    Around ``crowded`` anchors each window is a stretch of its own with its hash for an anchor, and goes without text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            first, count, doc, anchor = _stretches(block, length)
            cuts = np.searchsorted(doc, np.arange(block.rows.num_rows + 1))
            shared = np.concatenate([np.isin(_short(anchor[a:b]), np.frombuffer(packed, np.uint32)) for a, b, packed in
                                     zip(cuts[:-1], cuts[1:], block.rows.column("anchors").to_pylist())])
            first, count, doc, anchor = first[shared], count[shared], doc[shared], anchor[shared]
            dense = np.isin(_short(anchor), crowded)
            alone = np.zeros(len(first), bool)
            if dense.any():
                size = count[dense]
                window = np.repeat(first[dense] - np.cumsum(size) + size, size) + np.arange(size.sum())
                alone = np.arange((~dense).sum() + len(window)) >= (~dense).sum()
                first, count = np.append(first[~dense], window), np.append(count[~dense], np.ones(len(window), np.int64))
                doc, anchor = np.append(doc[~dense], np.repeat(doc[dense], size)), np.append(anchor[~dense], _window_keys(block.data, window, length))
            found = np.empty(len(first), _STRETCH)
            found["doc_id"] = block.rows.column("doc_id").to_numpy()[doc]
            found["key"] = block.rows.column("key").to_numpy()[doc]
            found["start"], found["count"], found["anchor"] = first - block.offsets[doc], count, anchor
            found["whole"] = ta.span_hashes(ta.prefix_sums(block.data), first, first + count + length - 1)
            again = _repeats(found)
            rows = [(doc_id % buckets, doc_id, key, spans, None, None) for doc_id, key, spans in
                    _span_rows(found[again], found["start"][again], found["count"][again])]
            shard = (anchor % np.uint64(buckets)).astype(np.int64)
            for bucket, part in _split(np.flatnonzero(~again & ~alone), shard, buckets):
                text = b"".join(block.data[a:b].tobytes() for a, b in zip(first[part], first[part] + count[part] + length - 1))
                rows.append((bucket, None, None, None, found[part].tobytes(), text))
            rows += [(bucket, None, None, None, found[part].tobytes(), None) for bucket, part in _split(np.flatnonzero(~again & alone), shard, buckets)]
            yield _batch(rows, ("bucket", pa.int64()), *_SPANS, ("stretches", pa.binary()), ("text", pa.binary()))
    return run


def _repeats(stretches: np.ndarray) -> np.ndarray:
    """Whether an equal stretch comes earlier: in a document before, or before in the same one."""
    order = np.lexsort((stretches["start"], stretches["key"], stretches["doc_id"], stretches["anchor"], stretches["whole"]))
    ranked = stretches[order]
    result = np.zeros(len(stretches), bool)
    # Rows that repeat a document have its id, text and places; neither comes first.
    same = (ranked["whole"][1:] == ranked["whole"][:-1]) & (ranked["anchor"][1:] == ranked["anchor"][:-1])
    head = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(ranked)), 0)) if len(ranked) else order
    lead = ranked[head]
    result[order] = (ranked["doc_id"] != lead["doc_id"]) | (ranked["key"] != lead["key"]) | (ranked["start"] != lead["start"])
    return result


def _shards(length: int):
    """Mark, in every shard, all windows that also occur earlier in the corpus."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["bucket"]):
            known = group.filter(group.column("doc_id").is_valid()).select(["doc_id", "key", "spans"]).combine_chunks()
            yield from known.to_batches()
            sent = group.filter(group.column("doc_id").is_null())
            windows = np.frombuffer(b"".join(sent.filter(sent.column("text").is_null()).column("stretches").to_pylist()), _STRETCH)
            windows = windows[_repeats(windows)]
            yield _batch(_span_rows(windows, windows["start"], windows["count"]), *_SPANS)
            sent = sent.filter(sent.column("text").is_valid())
            stretches = np.frombuffer(b"".join(sent.column("stretches").to_pylist()), _STRETCH)
            data = np.frombuffer(b"".join(sent.column("text").to_pylist()), np.uint8)
            places = np.concatenate([[0], np.cumsum(stretches["count"] + length - 1)])
            again = _repeats(stretches)
            yield _batch(_span_rows(stretches[again], stretches["start"][again], stretches["count"][again]), *_SPANS)
            order = np.flatnonzero(~again)
            # By anchor, and within it in corpus order; rows that repeat a document count once.
            place = stretches[["anchor", "doc_id", "key", "start"]][order]
            order = order[np.unique(place, return_index=True)[1]]
            anchors = stretches["anchor"][order]
            alike = anchors[1:] == anchors[:-1]
            order = order[np.append(alike, False) | np.append(False, alike)] if len(order) > 1 else order[:0]
            before: list[_Part] = []
            sizes = np.cumsum(stretches["count"][order] + length - 1)
            cuts = [0, *(np.flatnonzero(np.diff(sizes // PART_BYTES)) + 1), len(order)] if len(order) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = _Part(data, places, stretches, order[a:b], length)
                before = [one for one in before if one.stretches["anchor"][-1] == part.stretches["anchor"][0]]
                for one in before:
                    part.merge(one)
                yield _batch(part.spans(), *_SPANS)
                before.append(part)
    return run


class _Part:
    """The suffix array of some stretches, and which of their windows came before."""

    def __init__(self, data: np.ndarray, places: np.ndarray, stretches: np.ndarray, chosen: np.ndarray, length: int):
        self.length, self.stretches = length, stretches[chosen]
        self.data = np.concatenate([data[places[i]:places[i + 1]] for i in chosen]) if len(chosen) else data[:0]
        self.words = _loads(self.data, ">")
        count = self.stretches["count"]
        begin = np.concatenate([[0], np.cumsum(count + length - 1)])[:-1]
        self.owner = np.repeat(np.arange(len(chosen)), count)
        self.step = np.arange(len(self.owner)) - np.repeat(np.cumsum(count) - count, count)
        self.window = begin[self.owner] + self.step
        depth = 8
        while depth * 2 <= length:
            depth *= 2
        _, rank = suffix_array(self.words, depth, known=8)
        # Two overlapping prefixes of known rank cover a window: equal ranks mean a common prefix of its whole length.
        both = (rank[self.window] << 32) | rank[self.window + length - depth] if len(self.window) else self.window
        self.order = np.argsort(both, kind="stable")
        ranked = both[self.order]
        self.marked = np.zeros(len(both), bool)
        # Stretches are in corpus order within an anchor, and equal windows share their anchor.
        self.marked[self.order[1:]] = ranked[1:] == ranked[:-1]

    def merge(self, earlier: _Part) -> None:
        """Binary-search this part's windows of the shared anchor in the suffix array of an earlier part."""
        own = np.flatnonzero((self.stretches["anchor"] == earlier.stretches["anchor"][-1])[self.owner] & ~self.marked)
        low, high = np.zeros(len(own), np.int64), np.full(len(own), len(earlier.order))
        while (active := low < high).any():
            middle = np.minimum((low + high) >> 1, len(earlier.order) - 1)
            less = earlier._compare(earlier.window[earlier.order[middle]], self, self.window[own]) < 0
            low, high = np.where(active & less, middle + 1, low), np.where(active & ~less, middle, high)
        at = np.minimum(low, len(earlier.order) - 1)
        self.marked[own[(low < len(earlier.order)) & (earlier._compare(earlier.window[earlier.order[at]], self, self.window[own]) == 0)]] = True

    def _compare(self, at: np.ndarray, other: _Part, there: np.ndarray) -> np.ndarray:
        result = np.zeros(len(at), np.int8)
        for offset in [*range(0, self.length - 8, 8), self.length - 8]:
            a, b = self.words[at + offset], other.words[there + offset]
            result = np.where(result == 0, (a > b).astype(np.int8) - (a < b), result)
        return result

    def spans(self) -> list[tuple[int, int, bytes]]:
        marked = np.flatnonzero(self.marked)
        owner, step = self.owner[marked], self.step[marked]
        head = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (step[1:] != step[:-1] + 1)])) if len(marked) else marked
        count = np.diff(np.append(head, len(marked)))
        own = self.stretches[owner[head]]
        return _span_rows(own, own["start"] + step[head], count)


def _remove(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            rows = []
            marks = zip(block.rows.column("key").to_pylist(), block.rows.column("spans").to_pylist())
            for start, end, (key, spans) in zip(block.offsets[:-1], block.offsets[1:], marks):
                data = block.data[start:end]
                found = np.frombuffer(b"".join(one["spans"] for one in spans or [] if one["key"] == key), np.int64).reshape(-1, 2)
                if not len(found):
                    rows.append((0, 0, hashlib.sha256(data).hexdigest(), None))
                    continue
                edges = np.bincount(found[:, 0], minlength=len(data) + 1) - np.bincount(found.sum(axis=1) - 1 + length, minlength=len(data) + 1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = data[~gone].tobytes()
                rows.append((int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest(), kept))
            found = _batch(rows, ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary()))
            yield pa.record_batch([block.rows.column("doc_id"), pa.array(np.diff(block.offsets), pa.int64()), *found.columns],
                                  ["doc_id", "n_bytes", *found.schema.names])
    return run


def remove_repeats(docs: DataFrame, length: int = 100, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same one; strings may overlap and are judged on the
    texts as given. Returns, per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_sha256`` and ``kept`` (the remaining bytes, null where the text stays as it is).
    A null text is empty. Rows with the same ``doc_id`` and text count as one document and get the same result; of different
    texts with one id, either may come first. A row without ``doc_id`` is left as it is and is no earlier copy of anything.
    The result does not depend on ``anchor_bytes``, the most text around one anchor that is compared in one place.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = SHARDS_PER_PARTITION * buckets
    # Both joins below deal the same rows out by the same key, so Spark shuffles the texts once.
    named = docs.select("doc_id", "text").where("doc_id is not null")
    row = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key"), "text"
    packed = "bucket long, ids binary, anchors binary"
    asked = named.mapInArrow(_anchor_rows(length, buckets), f"{packed}, counts binary, answered boolean")
    shared = asked.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_shared_anchors(length, buckets, anchor_bytes), packed)
    shared = shared_store(docs.sparkSession, "repeats").write(shared, "anchors")
    crowded = np.frombuffer(b"".join(bytes(row.anchors) for row in shared.where("bucket < 0").select("anchors").collect()), np.uint32)
    shared = shared.where("bucket >= 0").repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_document_anchors, "doc_id long, anchors binary")
    sent = named.join(shared, "doc_id").select(*row, "anchors").mapInArrow(
        _stretch_rows(length, shards, crowded), "bucket long, doc_id long, key long, spans binary, stretches binary, text binary")
    spans = sent.repartition(shards, "bucket").sortWithinPartitions("bucket").mapInArrow(_shards(length), "doc_id long, key long, spans binary")
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("key", "spans")).alias("spans"))
    marked = named.join(spans, "doc_id", "left").select(*row, "spans")
    nameless = docs.where("doc_id is null").select(*row, F.lit(None).cast(marked.schema["spans"].dataType).alias("spans"))
    return marked.union(nameless).mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of each of ``documents`` once strings of 100 bytes that occur earlier are removed."""
    return remove_repeats(corpus_table(spark, source_dir, "documents")).drop("kept")
