"""Reading the corpus tables and keeping intermediate ones in the session's shared folder."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.plans.storage import TableStore
from ledgerflow.sources.tables import table_path


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def shared_store(spark: SparkSession, job: str) -> TableStore:
    """A new folder under ``spark.checkpoint.dir``; tables written there survive the loss of executors."""
    return TableStore.for_run(spark, f"llm/{job}")


def tokenizer_path(folder: str | None, name: str) -> str:
    """The tokenizer file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def keep_columns(docs: DataFrame, used: list[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a change that reads only the columns ``used`` and drops rows; no other column can clash with those that it makes."""
    hidden = {name: f"_own_{name}" for name in docs.columns if name not in used}
    done = change(docs.withColumnsRenamed(hidden))
    return done.select(*[F.col(hidden.get(name, name)).alias(name) for name in docs.columns])


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of neighbouring rows with equal, non-null integer keys, each as one table; a group may span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        cut = [0] + [i + 1 for i in _changes(columns)] + [batch.num_rows]
        for start, stop in zip(cut[:-1], cut[1:]):
            key = tuple(column[start] for column in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _changes(columns: list) -> list[int]:
    changed = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changed = changed | (column[1:] != column[:-1])
    return changed.nonzero()[0].tolist()
