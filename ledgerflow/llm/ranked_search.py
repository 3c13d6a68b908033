"""Ranked lexical search: posting lists with range-maximum tables, searched interval by interval, the best first.

``build_index`` writes one row per shard of documents with the posting lists of all its terms. ``search`` looks queries up in every
shard. The greatest impact that a term has within an interval of documents is read from a sparse table in
constant time; their sum over a query's terms bounds the score of every document in the interval. The interval with the
highest bound is split at a document of greatest impact, until no interval can hold a better document than those found.

All arithmetic on scores is in whole numbers. A term held by ``df`` of ``N`` documents weighs ``1000 ln((2N + 2) / (2df + 1))``, rounded down. ``tf``
occurrences in a document count ``1e9 tf / (1000 tf + 8m)``, where ``m`` is 25 plus 75 times the document's length over the mean length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from . import textarrays as ta
from .pretokens import expand
from .tables import corpus_table, shared_store

#: Text of the documents in one shard, and of the queries that are searched in one pass over the index.
SHARD_BYTES, PASS_BYTES = 4 << 20, 8 << 20

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: Stands for a missing id and sorts behind all others.
_NO_ID = np.iinfo(np.int64).max

_INDEX = ("n_docs long, n_terms long, doc_ids binary, lengths binary, terms binary, bounds binary, docs binary, counts binary")


def _terms(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in a row, and the document of each: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    low = ta.LOWER[block.data]
    starts, ends, docs = ta.word_spans(_TERM[low], block.offsets)
    return ta.span_hashes(ta.prefix_sums(low), starts, ends), docs


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in ta.blocks(batches, size=SHARD_BYTES):
        ids = block.rows.column("doc_id").fill_null(_NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        hashes, docs = _terms(block)
        terms, number = np.unique(hashes, return_inverse=True)
        keys, counts = np.unique(number * len(ids) + place[docs], return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(terms) + 1) * len(ids))
        lengths = np.bincount(place[docs], minlength=len(ids))
        yield pa.record_batch({
            "n_docs": [int((lengths > 0).sum())], "n_terms": [len(hashes)], "doc_ids": [ids[order].tobytes()], "lengths": [lengths.astype(np.uint32).tobytes()],
            "terms": [terms.tobytes()], "bounds": [bounds.astype(np.uint32).tobytes()], "docs": [(keys % len(ids)).astype(np.uint32).tobytes()],
            "counts": [counts.astype(np.uint32).tobytes()]})


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of all ``docs`` (``doc_id``, ``text``) to ``path`` and return it as written.

    A null text has no terms. A document without id is indexed too and found as null. Each row is a document of its own,
    also where ids or texts repeat.
    """
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index, _INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Queries:
    """Some queries: their different terms, and each query's terms with how often it repeats them."""

    def __init__(self, texts: list[str]):
        block = next(ta.blocks([pa.record_batch({"text": pa.array(texts, pa.large_string())})], size=1 << 62))
        hashes, query = _terms(block)
        self.terms, number = np.unique(hashes, return_inverse=True)
        keys, self.repeats = np.unique(query * max(1, len(self.terms)) + number, return_counts=True)
        self.query, self.number = np.divmod(keys, max(1, len(self.terms)))
        self.size = len(texts)


class Scoring(NamedTuple):
    """Queries with what the whole index says about their terms."""

    queries: Queries
    weights: np.ndarray
    n_docs: int
    n_terms: int


def _frequencies(terms: np.ndarray):
    """How many documents hold each of the sorted ``terms``, counted over a task's shards."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, bounds in zip(batch.column("terms"), batch.column("bounds")):
                found, place = _places(np.frombuffer(own.as_py(), np.uint64), terms)
                total[found] += np.diff(np.frombuffer(bounds.as_py(), np.uint32).astype(np.int64))[place]
        used = np.flatnonzero(total)
        yield pa.record_batch({"term": used, "n": total[used]})
    return run


def _places(own: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` terms a shard has, and where among its ``own``; both are sorted."""
    place = np.searchsorted(own, wanted)
    found = np.flatnonzero(own[np.minimum(place, len(own) - 1)] == wanted) if len(own) else np.zeros(0, np.int64)
    return found, place[found]


class Shard:
    """Posting lists of the queries' terms in one shard, with a sparse table of range maxima over all of them.

    A table entry holds an impact and, in its low part, the document, so that a maximum also tells where it is; among equal ones the
    first. Level k covers 2 ** k neighbouring postings.
    """

    def __init__(self, row: dict, scoring: Scoring):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids = read("doc_ids", np.int64)
        lengths, bounds = read("lengths", np.uint32).astype(np.int64), read("bounds", np.uint32).astype(np.int64)
        queries = scoring.queries
        found, place = _places(read("terms", np.uint64), queries.terms)
        sizes = (bounds[1:] - bounds[:-1])[place]
        at = expand(bounds[place], sizes)
        docs, counts = read("docs", np.uint32)[at].astype(np.int64), read("counts", np.uint32)[at].astype(np.int64)
        length_share = 25 + 75 * lengths * scoring.n_docs // max(1, scoring.n_terms)
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length_share[docs])
        self.keys = np.repeat(np.arange(len(found)), sizes) * len(self.ids) + docs
        level = impacts * len(self.ids) + (len(self.ids) - 1 - docs)
        levels, step = [level], 1
        while 2 * step <= sizes.max(initial=0):
            level = np.append(np.maximum(level[:-step], level[step:]), level[-step:])
            levels.append(level)
            step *= 2
        self.table = np.concatenate(levels)
        # The queries' terms that this shard has and that weigh anything, query by query.
        slot = np.full(len(queries.terms), -1, np.int64)
        slot[found] = np.arange(len(found))
        weights = queries.repeats * scoring.weights[queries.number]
        used = np.flatnonzero((slot[queries.number] >= 0) & (weights > 0))
        self.slots, self.weights = slot[queries.number[used]], weights[used]
        self.sizes = np.bincount(queries.query[used], minlength=queries.size)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def bounds(self, queries: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds on the scores between neighbouring ``edges`` (one column per query), and a document of greatest impact in each interval."""
        sizes = self.sizes[queries]
        pair, column = expand(self.starts[queries], sizes), np.repeat(np.arange(len(queries)), sizes)
        places = np.searchsorted(self.keys, self.slots[pair] * len(self.ids) + edges[:, column])
        first, width = places[:-1], np.diff(places, axis=0)
        level = np.frexp(np.maximum(width, 1))[1] - 1
        base = level * len(self.keys)
        left, right = np.minimum(first, len(self.keys) - 1), np.maximum(places[1:] - (1 << level), 0)
        best = np.where(width > 0, np.maximum(self.table[base + left], self.table[base + right]), 0)
        impacts = best // len(self.ids) * self.weights[pair]
        heads = np.cumsum(sizes) - sizes
        # An impact too large to be packed with its document only makes the choice of the document less good.
        packed = np.minimum(impacts, (1 << 62) // len(self.ids) - 1) * len(self.ids) + best % len(self.ids)
        split = len(self.ids) - 1 - np.maximum.reduceat(packed, heads, axis=1) % len(self.ids)
        return np.add.reduceat(impacts, heads, axis=1), split


class Ranking:
    """The best documents found so far for each query: highest score first, then smallest id."""

    def __init__(self, size: int, top: int):
        self.top = top
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(size)]

    def wants(self, query: int, score: int, doc_id: int) -> bool:
        best = self.found[query]
        return score > 0 and (len(best) < self.top or (score, -doc_id) > best[0])

    def add(self, query: int, score: int, doc_id: int) -> None:
        if self.wants(query, score, doc_id):
            best = self.found[query]
            (heapq.heappush if len(best) < self.top else heapq.heapreplace)(best, (score, -doc_id))

    def search(self, shard: Shard) -> None:
        """Look for better documents in a shard. All queries take their next step together."""
        if not len(shard.ids):
            return
        active = np.flatnonzero(shard.sizes)
        waiting: dict[int, list[tuple]] = {query: [] for query in active.tolist()}
        ids = shard.ids.tolist()

        def wait(queries: list[int], edges: np.ndarray, bounds: np.ndarray, splits: np.ndarray) -> None:
            for query, low, high, bound, split in zip(queries, edges[0].tolist(), edges[1].tolist(), bounds.tolist(), splits.tolist()):
                if low < high and self.wants(query, bound, ids[low]):
                    heapq.heappush(waiting[query], (-bound, low, high, split))

        if len(active):
            edges = np.stack([np.zeros(len(active), np.int64), np.full(len(active), len(ids))])
            bounds, splits = shard.bounds(active, edges)
            wait(active.tolist(), edges, bounds[0], splits[0])
        while True:
            # Intervals are ordered by bound, then by their smallest id: if the first one can't improve the result, none can.
            steps = [(query, *heapq.heappop(heap)) for query, heap in waiting.items() if heap and self.wants(query, -heap[0][0], ids[heap[0][1]])]
            if not steps:
                return
            queries, _, low, high, split = (np.array(column) for column in zip(*steps))
            edges = np.stack([low, split, split + 1, high])
            bounds, splits = shard.bounds(queries, edges)
            for query, score, doc in zip(queries.tolist(), bounds[1].tolist(), split.tolist()):
                self.add(query, score, ids[doc])
            for side in (0, 2):
                wait(queries.tolist(), edges[side:side + 2], bounds[side], splits[side])
            waiting = {query: waiting[query] for query in queries.tolist()}


def _best(scoring, top: int):
    """The best documents of a task's shards for each query; what one shard yields spares work in the next."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(scoring.value.queries.size, top)
        for batch in batches:
            for number in range(batch.num_rows):
                ranking.search(Shard(batch.slice(number, 1).to_pylist()[0], scoring.value))
        rows = [(query, -negative, score) for query, best in enumerate(ranking.found) for score, negative in best]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.record_batch([pa.array(column, pa.int64()) for column in columns], ["query", "doc_id", "score"])
    return run


def _passes(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the queries in parts of bounded size, read one partition at a time."""
    ids, texts, size = [], [], 0
    for key, text in items.select("item_id", "text").toLocalIterator():
        ids.append(key)
        texts.append(text or "")
        size += len(texts[-1].encode()) + 100
        if size >= PASS_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def search(index: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring documents for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Documents without any weighty term of the query aren't listed; equal scores
    are ordered by ascending ``doc_id``, a missing id last. A null text finds nothing. Rows with one ``item_id`` are queries of their own.

    Queries are sent to the tasks in parts of bounded size. Each part is one pass over the index, whose result is kept in the shared folder.
    """
    spark = index.sparkSession
    store = shared_store(spark, "ranked-search")
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    kind = items.schema["item_id"].dataType
    result = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    for number, (ids, texts) in enumerate(_passes(items)):
        queries = Queries(texts)
        held = np.zeros(len(queries.terms), np.int64)
        counted = index.select("terms", "bounds").mapInArrow(_frequencies(queries.terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        for term, n in counted.collect():
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) if n else 0 for n in held.tolist()], np.int64)
        scoring = spark.sparkContext.broadcast(Scoring(queries, weights, n_docs, n_terms))
        found = index.select("doc_ids", "lengths", "terms", "bounds", "docs", "counts").mapInArrow(_best(scoring, top), "query long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        named = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {kind.simpleString()}")
        ranked = found.withColumn("rank", place).where(F.col("rank") <= top).join(named, "query")
        part = store.write(ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"), f"part-{number}")
        result = part if number == 0 else result.union(part)
    return result


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten ``documents`` that rank highest for each item of ``benchmark``."""
    index = build_index(corpus_table(spark, source_dir, "documents"), shared_store(spark, "search-index").path("shards"))
    return search(index, corpus_table(spark, source_dir, "benchmark"))
