"""Benchmark decontamination: test items are looked up in suffix arrays of the training documents' words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from . import textarrays as ta
from .suffix_arrays import narrow, suffix_array
from .tables import corpus_table, keep_columns, shared_store

#: Text of the test items that one pass over the documents looks up; more items take more passes.
PASS_BYTES = 16 << 20

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_NEW = {"n_words": LongType(), "n_hit": LongType(), "hits": BinaryType(), "items": ArrayType(StringType())}


def _words(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of a block with a 0 after each document, and where each document starts."""
    low = ta.LOWER[block.data]
    starts, ends, docs = ta.word_spans(_WORD[low], block.offsets)
    hashes = ta.span_hashes(ta.prefix_sums(low), starts, ends) | np.uint64(1)
    n_docs = len(block.offsets) - 1
    codes = np.zeros(len(hashes) + n_docs, np.uint64)
    codes[np.arange(len(hashes)) + docs] = hashes
    return codes, np.concatenate([[0], np.cumsum(np.bincount(docs, minlength=n_docs) + 1)])


class TestItems:
    """Some test items: their word codes and, for every different window, the items that hold it."""

    def __init__(self, rows: list[tuple[object, str]], window: int):
        block = next(ta.blocks([pa.record_batch({"text": pa.array([text for _, text in rows], pa.large_string())})], size=1 << 62))
        self.codes, bounds = _words(block)
        sizes = np.diff(bounds) - 1
        counts = np.where(sizes == 0, 0, np.maximum(1, sizes - window + 1))
        item = np.repeat(np.arange(len(rows)), counts)
        start = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[:-1], counts)
        length = np.minimum(window, sizes[item])
        seen: dict[bytes, int] = {}
        number = np.array([seen.setdefault(self.codes[s:s + n].tobytes(), len(seen)) for s, n in zip(start, length)], np.int64)
        _, first = np.unique(number, return_index=True)
        self.start, self.length = start[first], length[first]
        #: Ids in text order, so that their numbers sort as they do.
        names = sorted({str(key) for key, _ in rows if key is not None})
        place = {name: i for i, name in enumerate(names)}
        self.names = np.array(names, object)
        named = np.array([place[str(key)] if key is not None else -1 for key, _ in rows], np.int64)[item]
        pairs = np.unique(np.stack([number, named], axis=1)[named >= 0], axis=0) if len(item) else np.zeros((0, 2), np.int64)
        self.items = pairs[:, 1]
        self.item_bounds = np.searchsorted(pairs[:, 0], np.arange(len(first) + 1))


def matches(codes: np.ndarray, order: np.ndarray, tests: np.ndarray, start: np.ndarray, length: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest match of each test suffix in one suffix array: its length in words (at most ``length``) and its slots."""
    low, high = np.zeros(len(start), np.int64), np.full(len(start), len(order), np.int64)
    matched = np.zeros(len(start), np.int64)
    active = np.arange(len(start))
    for offset in range(int(length.max(initial=0))):
        active = active[length[active] > offset]
        first, last = narrow(codes, order, offset, low[active], high[active], tests[start[active] + offset])
        found = first < last
        active = active[found]
        low[active], high[active], matched[active] = first[found], last[found], offset + 1
        if not len(active):
            break
    return matched, low, high


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start .. start + count - 1 of every pair, one after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _search(tests: TestItems, window: int, fields: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            codes, bounds = _words(block)
            n_docs = len(bounds) - 1
            order, _ = suffix_array(codes, window)
            matched, low, high = matches(codes, order, tests.codes, tests.start, tests.length)
            whole = np.flatnonzero(matched == tests.length)
            counts = (high - low)[whole]
            at, number = order[_expand(low[whole], counts)], np.repeat(whole, counts)
            edges = np.bincount(at, minlength=len(codes) + 1) - np.bincount(at + tests.length[number], minlength=len(codes) + 1)
            hit = np.cumsum(edges[:len(codes)]) > 0
            docs = np.searchsorted(bounds, at, side="right") - 1
            pairs = np.unique(docs * max(1, len(tests.start)) + number)
            docs, number = np.divmod(pairs, max(1, len(tests.start)))
            counts = tests.item_bounds[number + 1] - tests.item_bounds[number]
            found = np.unique(np.stack([np.repeat(docs, counts), tests.items[_expand(tests.item_bounds[number], counts)]], axis=1), axis=0)
            cuts = np.searchsorted(found[:, 0], np.arange(n_docs + 1))
            earlier_hits = block.rows.column("hits").to_pylist()
            earlier_items = block.rows.column("items").to_pylist()
            hits, items, n_hit = [], [], []
            for doc in range(n_docs):
                own = hit[bounds[doc]:bounds[doc + 1] - 1]
                if earlier_hits[doc] is not None:
                    own = own | np.unpackbits(np.frombuffer(earlier_hits[doc], np.uint8), count=len(own)).astype(bool)
                names = tests.names[found[cuts[doc]:cuts[doc + 1], 1]].tolist()
                n_hit.append(int(own.sum()))
                hits.append(np.packbits(own).tobytes() if n_hit[-1] else None)
                items.append(sorted({*names, *(earlier_items[doc] or [])}))
            new = {"n_words": np.diff(bounds) - 1, "n_hit": n_hit, "hits": pa.array(hits, pa.binary()),
                   "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.record_batch({name: new[name] if name in new else block.rows.column(name) for name in fields})
    return run


def _item_parts(tests: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """Test items in parts of bounded size, read one partition at a time."""
    rows, size = [], 0
    for key, text in tests.where("text is not null").select("item_id", "text").toLocalIterator():
        rows.append((key, text))
        size += len(text.encode())
        if size >= PASS_BYTES:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def find_contamination(docs: DataFrame, tests: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with what each document shares with the test items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters after lower-casing A-Z. A window is ``window`` consecutive words of an
    item, or all its words if there are fewer. Adds ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``items`` (ids of the items with such windows, as sorted text) and ``contaminated`` (hit words are
    at least a twentieth of all). A null text has no words; an item without id marks words but isn't listed. Columns of
    ``docs`` with these names are replaced, all others are kept.

    Each task builds suffix arrays of its documents' words and binary-searches every test suffix in them. Items are sent
    to the tasks in parts of bounded size; each part takes one pass over the documents.
    """
    names = ["n_words", "n_hit", "hits", "items", "contaminated"]
    frame = docs.drop(*names).withColumns({"hits": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<string>")})
    schema = StructType([field for field in frame.schema if field.name not in _NEW] + [StructField(k, v) for k, v in _NEW.items()])
    parts = _item_parts(tests)
    part, number = next(parts, [(None, "")]), 0
    store = shared_store(docs.sparkSession, "contamination")
    while part:
        frame = frame.mapInArrow(_search(TestItems(part, window), window, schema.names), schema)
        part, number = next(parts, None), number + 1
        if part:
            frame = store.write(frame, f"pass-{number}")
    return frame.drop("hits").withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def longest_matches(docs: DataFrame, tests: DataFrame, least_words: int = 5) -> DataFrame:
    """The longest verbatim match of every test suffix over all documents, with its place.

    Returns ``item_id``, ``item_word``, ``n_words``, ``doc_id`` and ``doc_word`` (word positions from 0) for suffixes that
    match ``least_words`` or more; of equally long matches, the one in the smallest ``doc_id`` at the earliest word.
    """
    found = None
    for part in _item_parts(tests):
        one = docs.select("doc_id", "text").mapInArrow(_longest(part, least_words), "item long, item_word long, n_words long, doc_id long, doc_word long")
        best = one.groupBy("item", "item_word").agg(F.max(F.struct("n_words", -F.col("doc_id"), -F.col("doc_word"))).alias("best"))
        ids = docs.sparkSession.createDataFrame([(i, None if key is None else str(key)) for i, (key, _) in enumerate(part)], "item long, item_id string")
        best = best.join(ids, "item").selectExpr("item_id", "item_word", "best.n_words", "-best.col2 as doc_id", "-best.col3 as doc_word")
        found = best if found is None else found.union(best)
    return found if found is not None else docs.sparkSession.createDataFrame([], "item_id string, item_word long, n_words long, doc_id long, doc_word long")


def _longest(rows: list[tuple[object, str]], least: int):
    block = next(ta.blocks([pa.record_batch({"text": pa.array([text for _, text in rows], pa.large_string())})], size=1 << 62))
    tests, bounds = _words(block)
    start = np.flatnonzero(tests)
    item = np.searchsorted(bounds, start, side="right") - 1
    length = bounds[item + 1] - 1 - start

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in ta.blocks(batches):
            codes, places = _words(docs)
            order, _ = suffix_array(codes, int(length.max(initial=1)))
            matched, low, high = matches(codes, order, tests, start, length)
            long = np.flatnonzero(matched >= least)
            counts = (high - low)[long]
            at, which = order[_expand(low[long], counts)], np.repeat(long, counts)
            doc = np.searchsorted(places, at, side="right") - 1
            yield pa.record_batch({"item": item[which], "item_word": (start - bounds[item])[which], "n_words": matched[which],
                                   "doc_id": docs.rows.column("doc_id").take(pa.array(doc)), "doc_word": at - places[doc]})
    return run


def remove_contaminated(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``docs`` without its contaminated rows, all columns as they were."""
    return keep_columns(docs, ["text"], lambda hidden: find_contamination(hidden, tests).where(~F.col("contaminated")))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of ``documents`` shares with ``benchmark``: hit words, number and digest of the items, and the verdict."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, corpus_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
