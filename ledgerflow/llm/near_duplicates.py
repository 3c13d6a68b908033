"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import superminhash, textarrays as ta
from .components import connected_components
from .tables import corpus_table, runs, shared_store

#: 32 bands of 4 ranks: a pair at similarity 0.8 shares no band once in 20 million times.
SIGNATURE, BAND_ROWS = 128, 4
#: Sets that one comparison task holds on each side.
BLOCK_SETS = 2048


def _fingerprints(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            shingles, bounds = superminhash.shingle_sets(block, width)
            keys = superminhash.band_keys(superminhash.signatures(shingles, bounds, SIGNATURE), BAND_ROWS)
            digests = superminhash.set_digests(shingles, bounds).view(np.int64)
            offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            yield pa.record_batch({
                "doc_id": block.rows.column("doc_id"), "text_key": block.rows.column("text_key"), "n_shingles": np.diff(bounds),
                "digest_a": digests[:, 0], "digest_b": digests[:, 1],
                "bands": pa.ListArray.from_arrays(offsets, keys.reshape(-1).view(np.int64))})
    return run


def _packed_sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ta.blocks(batches):
            shingles, bounds = superminhash.shingle_sets(block, width)
            packed = np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, :6])
            yield pa.record_batch({"doc_id": block.rows.column("doc_id"), "shingles": pa.Array.from_buffers(
                pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 6).tobytes()), pa.py_buffer(packed)]).cast(pa.binary())})
    return run


def _unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a column of packed sets, and the bounds of each set."""
    values = column.to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(value) // 6 for value in values], dtype=np.int64)])
    wide = np.zeros((bounds[-1], 8), np.uint8)
    wide[:, :6] = np.frombuffer(b"".join(values), np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).reshape(-1), bounds


def _links(percent: int):
    """Compare each group's probes with its members and return one link per probe and member label."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["group", "part", "other"]):
            shingles, bounds = _unpack(group.column("shingles"))
            ids = group.column("doc_id").to_numpy()
            labels = group.column("label").to_numpy()
            probe = group.column("probe").to_numpy(zero_copy_only=False).astype(bool)
            sizes = np.diff(bounds)
            codes = np.unique(shingles, return_inverse=True)[1]
            members = np.flatnonzero(~probe)
            if not len(members) or probe.sum() == 0:
                continue
            inside = np.repeat(~probe, sizes)
            codes_in = codes[inside]
            starts = np.concatenate([[0], np.cumsum(sizes[members])[:-1]])
            marked = np.zeros(codes.max() + 1, np.int32)
            found: set[tuple[int, int]] = set()
            for row in np.flatnonzero(probe):
                marked[:] = 0
                marked[codes[bounds[row]:bounds[row + 1]]] = 1
                common = np.add.reduceat(marked[codes_in], starts)
                near = (100 * common >= percent * (sizes[row] + sizes[members] - common)) & (labels[members] != labels[row])
                found.update((int(labels[row]), int(label)) for label in np.unique(labels[members[near]]))
            if found:
                a, b = zip(*found)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _compare(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the labels of documents that meet in a group and are similar enough.

    ``groups`` has ``group``, ``doc_id``, ``label`` and ``probe``: every probe is compared with every document
    of its group. Groups of any size are cut into blocks of probes times blocks of members, so no task holds
    more than one block of each and no pair of documents ever becomes a row unless it is a link.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("others"),
                                        F.ceil(F.count_if("probe") / BLOCK_SETS).alias("parts")).where("parts > 0")
    rows = groups.join(sizes, "group")
    slot = F.xxhash64("doc_id")
    member = rows.select("group", "doc_id", "label", F.lit(False).alias("probe"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                         F.pmod(slot, F.col("others")).alias("other"))
    probes = rows.where("probe").select("group", "doc_id", "label", F.lit(True).alias("probe"),
                                        F.pmod(slot, F.col("parts")).alias("part"),
                                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).alias("other"))
    key = ["group", "part", "other"]
    return (member.union(probes).join(sets, "doc_id").repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_links(percent), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` % alike (Jaccard), directly or by a chain.

    Words are runs of non-blank characters after lower-casing A-Z. Returns one row per row of ``docs``:
    ``doc_id``, ``text_key`` (``xxhash64`` of the text, null for none), ``n_shingles`` (the set's size), ``component_id`` (the
    smallest ``doc_id`` of its group) and ``kept`` (it is that document). A document without words is alone in its group. Rows with the same
    ``doc_id`` count as one document of that group; a row without ``doc_id`` has no group and is kept.
    Other columns of ``docs`` are ignored.

    1. Documents with equal sets are one class, stood for by its smallest id.
    2. SuperMinHash signatures of the classes are cut into bands. Classes that share a band are candidates.
    3. The exact sets of candidates decide: first each band's smallest document against the others, then, in bands
       whose documents are still in different groups, all documents of different groups.
    4. Union-find over the confirmed links makes the groups.
    """
    store = shared_store(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = docs.withColumn("text_key", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    prints = store.write(keyed.mapInArrow(
        _fingerprints(shingle_words), "doc_id long, text_key long, n_shingles long, digest_a long, digest_b long, bands array<long>"), "fingerprints")
    usable = prints.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("first_id"))
    classes = store.write(classes, "classes")

    keys = usable.join(classes, ["digest_a", "digest_b"]).where("doc_id = first_id").select("doc_id", F.explode("bands").alias("group"))
    shared = keys.groupBy("group").agg(F.count("*").alias("n"), F.min("doc_id").alias("label")).where("n > 1").drop("n")
    bands = store.write(keys.join(shared, "group").distinct(), "bands")
    sets = store.write(docs.join(bands.select("doc_id").distinct(), "doc_id", "left_semi")
                       .mapInArrow(_packed_sets(shingle_words), "doc_id long, shingles binary"), "sets")

    stars = bands.select(F.col("label").alias("group"), "doc_id").distinct()
    stars = stars.select("group", "doc_id", F.col("doc_id").alias("label"), (F.col("doc_id") == F.col("group")).alias("probe"))
    links = store.write(_compare(stars, sets, percent), "star-links")
    near = connected_components(links, store, "star-groups")

    labelled = bands.select("group", "doc_id").join(near.toDF("doc_id", "root"), "doc_id", "left")
    labelled = store.write(labelled.select("group", "doc_id", F.coalesce("root", "doc_id").alias("label")), "labelled")
    split = labelled.groupBy("group", "label").agg(F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("ids"))
    split = split.groupBy("group").agg(F.count("*").alias("labels"), F.max_by("label", F.struct("n", "label")).alias("largest"),
                                       F.sum("n").alias("n"), F.sum("ids").alias("ids")).where("labels > 1")
    # Bands with the same documents need comparing once.
    split = split.groupBy("n", "ids").agg(F.min(F.struct("group", "largest")).alias("band")).select("band.*")
    mixed = labelled.join(split, "group").select("group", "doc_id", "label", (F.col("label") != F.col("largest")).alias("probe"))
    links = store.write(_compare(mixed, sets, percent), "band-links")
    wide = connected_components(links, store, "groups")

    roots = near.toDF("first_id", "near_id").join(wide.toDF("near_id", "wide_id"), "near_id", "left").select(
        "first_id", F.coalesce("wide_id", "near_id").alias("root"))
    roots = roots.union(wide.join(near, "node", "left_anti"))
    found = classes.join(roots, "first_id", "left").select("digest_a", "digest_b", F.coalesce("root", "first_id").alias("component"))
    result = prints.drop("bands").join(found, ["digest_a", "digest_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return result.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest ``doc_id``; its repeated rows count once.

    A row is judged by its own text, also where other rows have its ``doc_id``. Rows without ``doc_id`` all stay.
    """
    found = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id", "text_key").agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
    found = shared_store(docs.sparkSession, "near-duplicates").write(found.where("not kept or n > 1"), "removed")
    keyed = docs.withColumn("_text_key", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    removed = found.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_key"), "kept")
    same = (F.col("doc_id") == F.col("_doc_id")) & F.col("_text_key").eqNullSafe(F.col("_key"))
    repeated = keyed.join(removed.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return keyed.join(removed, same, "left_anti").union(repeated).select(*docs.columns)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: two-word shingles, at least 80 % alike."""
    return near_duplicates(corpus_table(spark, source_dir, "documents"), shingle_words=2)
