"""Connected components of a link table, with no task or driver ever holding all links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerflow.plans.storage import TableStore

#: Links that one union-find pass holds before it writes out its forest.
FOREST_LINKS = 200_000


def _forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of a task, written out as (node, root) links whenever it has taken many."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    def forest() -> pa.RecordBatch:
        nodes = [node for node in parent if root(node) != node]
        return pa.record_batch({"high": pa.array(nodes, pa.int64()),
                                "low": pa.array([root(node) for node in nodes], pa.int64())})

    taken = 0
    for batch in batches:
        for high, low in zip(batch.column("high").to_pylist(), batch.column("low").to_pylist()):
            a, b = root(high), root(low)
            parent[max(a, b)] = min(a, b)
        taken += batch.num_rows
        if taken >= FOREST_LINKS:
            yield forest()
            parent.clear()
            taken = 0
    if parent:
        yield forest()


def connected_components(links: DataFrame, store: TableStore, name: str) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``: longs) that isn't its component's smallest node.

    Union-find shrinks each task's links to a forest. Alternating star steps then hang all nodes of a
    component on its smallest one: a large-star step moves a node's larger neighbours to its smallest
    neighbour, a small-star step does so with its smaller ones. Both only take minima by node, so a node
    with very many links is combined before the shuffle. Every step is written to ``store``.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = store.write(pairs.mapInArrow(_forests, "high long, low long").distinct(), f"{name}-0")
    before, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before, step = now, step + 1
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("near > node").join(smallest, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        large = store.write(large.distinct(), f"{name}-{step}-large")
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        joined = large.join(smallest, "high")
        small = joined.select("high", F.col("least").alias("low")).union(joined.where("low != least").select("low", "least"))
        edges = store.write(small.distinct(), f"{name}-{step}")
