"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import textarrays as ta
from .tables import corpus_table, keep_columns

#: Labelled documents that a model is fitted on at most, those with the least hash of their id.
MAX_EXAMPLES = 20_000
SLOTS = 1 << 16
THRESHOLD = 0.3

_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def term_slots(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each document, and the bounds of each document's terms."""
    low = ta.LOWER[block.data]
    starts, ends, docs = ta.word_spans(_TERM[low], block.offsets)
    slots = (ta.span_hashes(ta.prefix_sums(low), starts, ends) >> np.uint64(48)).astype(np.int64) % SLOTS
    keys = np.sort(docs * SLOTS + slots)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys % SLOTS, np.searchsorted(keys // SLOTS, np.arange(len(block.offsets)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    totals = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def _chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -40, 40)))


class FactorizationMachine:
    """A logistic model of terms and of all pairs of terms; a pair's weight is the product of its terms' factors.

    Only terms whose share of toxic examples is ``evidence`` standard deviations off the average take part: rare terms would
    only be learnt by heart. Pairs are divided by the number of such terms, so that long texts don't drown them.
    """

    def __init__(self, factors: int = 4, evidence: float = 3.0, seed: int = 7):
        self.bias, self.evidence = 0.0, evidence
        self.telling = np.zeros(SLOTS, bool)
        self.weights = np.zeros(SLOTS)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (SLOTS, factors))

    def margins(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        linear = _sums(self.weights[slots], bounds)
        chosen = self.factors[slots]
        pairs = _sums(chosen, bounds) ** 2 - _sums(chosen ** 2, bounds)
        return self.bias + linear + 0.5 * pairs.sum(axis=1) / np.maximum(1, np.diff(bounds))

    def scores(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _chance(self.margins(*self._chosen(slots, bounds)))

    def _chosen(self, slots: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = self.telling[slots]
        return slots[taken], np.concatenate([[0], np.cumsum(taken)])[bounds]

    def fit(self, slots: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 256,
            rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
        """AdaGrad steps over shuffled batches of documents."""
        random = np.random.default_rng(seed)
        share = labels.mean() if len(labels) else 0.5
        seen = np.bincount(slots, minlength=SLOTS)
        toxic = np.bincount(slots, np.repeat(labels, np.diff(bounds)), SLOTS)
        self.telling = np.abs(toxic - seen * share) >= self.evidence * np.sqrt(seen * share * (1 - share) + 1)
        slots, bounds = self._chosen(slots, bounds)
        sizes = np.diff(bounds)
        self.bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        grown, grown_factors = np.full(SLOTS, 1e-2), np.full(self.factors.shape, 1e-2)
        for _ in range(epochs if len(labels) else 0):
            order = random.permutation(len(labels))
            for first in range(0, len(order), batch):
                docs = order[first:first + batch]
                own = np.concatenate([[0], np.cumsum(sizes[docs])])
                at = np.repeat(bounds[docs] - own[:-1], sizes[docs]) + np.arange(own[-1])
                terms = slots[at]
                error = _chance(self.margins(terms, own)) - labels[docs]
                self.bias -= rate * error.mean()
                doc = np.repeat(np.arange(len(docs)), sizes[docs])
                used, place = np.unique(terms, return_inverse=True)
                step = np.bincount(place, error[doc], len(used)) + decay * self.weights[used]
                grown[used] += step ** 2
                self.weights[used] -= rate * step / np.sqrt(grown[used])
                chosen = self.factors[terms]
                pull = (error / np.maximum(1, sizes[docs]))[doc, None] * (_sums(chosen, own)[doc] - chosen)
                step = np.stack([np.bincount(place, column, len(used)) for column in pull.T], axis=1) + decay * self.factors[used]
                grown_factors[used] += step ** 2
                self.factors[used] -= rate * step / np.sqrt(grown_factors[used])
        return self


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> FactorizationMachine:
    """Fit a machine on labelled documents (``labels``: ``doc_id``, ``toxic``), at most ``max_examples`` of them.

    The examples are those whose id has the least hash. Only their hashed terms reach the driver. Rows
    without a text, id or label teach nothing.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    found = sorted(rows.mapInArrow(_examples, "doc_id long, toxic int, slots binary").collect())
    terms = [np.frombuffer(row.slots, np.uint16) for row in found]
    bounds = np.concatenate([[0], np.cumsum([len(one) for one in terms], dtype=np.int64)])
    slots = np.concatenate(terms).astype(np.int64) if terms else np.zeros(0, np.int64)
    return FactorizationMachine().fit(slots, bounds, np.array([row.toxic for row in found], float))


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in ta.blocks(batches):
        slots, bounds = term_slots(block)
        packed = [slots[a:b].astype(np.uint16).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.record_batch({"doc_id": block.rows.column("doc_id"), "toxic": block.rows.column("toxic"), "slots": pa.array(packed, pa.binary())})


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with ``score``, the likelihood (0 to 1) that the text is toxic; a column of that name is replaced.

    A null or empty text gets the score of a text without terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [name for name in docs.columns if name != "score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            score = shared.value.scores(*term_slots(block))
            yield pa.record_batch([*(block.rows.column(name) for name in names), pa.array(score, pa.float64())], [*names, "score"])

    return docs.select(*names).mapInArrow(run, docs.select(*names).schema.add("score", "double"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without rows that a model learnt from ``labels`` takes for toxic, all columns as they were."""
    model = fit_toxicity(docs, labels)
    return keep_columns(docs, ["text"], lambda hidden: score_toxicity(hidden, model).where(F.col("score") < THRESHOLD))


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each of ``documents``, learnt from ``labels`` outside the held-out quarter."""
    docs = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, corpus_table(spark, source_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
