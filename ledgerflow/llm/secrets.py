"""Secret scans that weigh how widely each candidate value is copied over repositories and owners."""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .tables import corpus_table, shared_store

#: Patterns, the group that holds the secret value, and the least length of that value. A shorter match is dropped.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Key-like strings without a telling context count only if one owner alone has them.
_BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")
_MIXED = re.compile(r"(?=(?:[^0-9]*[0-9]){4})(?=(?:[^A-Za-z]*[A-Za-z]){4})")

_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def find_spans(text: str) -> tuple[list[tuple[str, int, int, str]], list[tuple[str, int, int, str]]]:
    """Matches of the patterns, and other key-like strings outside them: kind, start, end, value."""
    sure = []
    for kind, (pattern, group, least) in KINDS.items():
        sure += [(kind, *match.span(), match[group]) for match in pattern.finditer(text) if len(match[group]) >= least]
    bare = []
    ordered = sorted((start, end) for _, start, end, _ in sure)
    starts, furthest = [start for start, _ in ordered], list(itertools.accumulate((end for _, end in ordered), max))
    for match in _BARE.finditer(text):
        before = bisect.bisect_left(starts, match.end())
        if _MIXED.match(match[0]) and not (before and furthest[before - 1] > match.start()):
            bare.append(("key", *match.span(), match[0]))
    return sure, bare


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
    for batch in batches:
        found = [find_spans(text or "") for text in batch.column("text").to_pylist()]
        packed = [[[dict(kind=k, start=a, end=b, value=hashlib.sha256(v.encode()).hexdigest()[:32]) for k, a, b, v in spans] for spans in pair] for pair in found]
        yield pa.record_batch([batch.column("doc_id"), batch.column("owner"), batch.column("repository"), batch.column("text_key"),
                               pa.array([sure for sure, _ in packed], span), pa.array([bare for _, bare in packed], span)],
                              ["doc_id", "owner", "repository", "text_key", "sure", "bare"])


def scan_secrets(docs: DataFrame, owner: str = "source", repository: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """All secret spans of each document, with how widely each value is copied.

    Returns per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text) and ``spans``, an array of ``kind``, ``start``, ``end`` (code points), ``owners`` and
    ``repositories`` (how many distinct ones hold the value) and ``live``: only one owner has it, so it looks like a credential in use and not like
    a copied example. Matches of the patterns are always listed. Other key-like strings are listed (kind ``key``) only if
    they are live. ``repository`` and ``owner`` name the columns that tell them; null is an owner of its own. A null text has no spans.

    Only hashes of values leave a document. Counts are taken over distinct (value, repository, owner), which are combined
    before the shuffle, so a value copied everywhere is no hot key.
    """
    store = shared_store(docs.sparkSession, "secrets")
    named = docs.select("doc_id", "text", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                        F.to_json(F.struct(*repository)).alias("repository"), F.xxhash64("text").alias("text_key"))
    found = store.write(named.mapInArrow(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, owner string, repository string, text_key long, sure {_SPANS}, bare {_SPANS}"), "candidates")
    spans = found.select("doc_id", "text_key", "owner", "repository", F.explode(F.concat("sure", "bare")).alias("span"))
    copies = spans.select(F.col("span.value").alias("value"), "owner", "repository").distinct()
    by_owner = copies.groupBy("value", "owner").agg(F.count("*").alias("n"))
    spread = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    rated = (spans.select("doc_id", "text_key", "span.*").distinct().join(spread, "value")
             .withColumn("live", F.col("owners") == 1).where("live or kind != 'key'"))
    rated = rated.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end", "kind", "owners", "repositories", "live")).alias("spans"))
    rows, own = found.select("doc_id", "text_key").alias("all"), rated.alias("own")
    joined = rows.join(own, F.col("all.doc_id").eqNullSafe(F.col("own.doc_id")) & (F.col("all.text_key") == F.col("own.text_key")), "left")
    return joined.select("all.doc_id", "all.text_key", F.coalesce("own.spans", F.array().cast(rated.schema["spans"].dataType)).alias("spans"))


def listed(spans: str, base_only: bool) -> Column:
    """``kind:start:end`` of the spans by start, then kind, joined with commas."""
    order = F.expr("array('assign', 'access', 'hex', 'key')")
    chosen = F.filter(spans, lambda s: s["kind"] != "key") if base_only else F.col(spans)
    keyed = F.array_sort(F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("at"),
                                                                s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mask: str = "[secret]", copied: bool = False) -> DataFrame:
    """``docs`` with live secrets in the text replaced by ``mask``, and ``n_chars`` set to match where there is one.

    Values that several owners have are examples and stay, unless ``copied`` asks to mask them too.
    """
    found = scan_secrets(docs)
    if not copied:
        found = found.withColumn("spans", F.filter("spans", lambda s: s["live"]))
    found = found.where(F.size("spans") > 0).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    joined = keyed.join(found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans")),
                        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    # Spans in order; one that overlaps the one before it only extends it.
    merged = F.aggregate(F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))),
                         F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
                         lambda done, s: F.struct(
                             F.when(s["start"] >= done["at"], F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit(mask)))
                             .otherwise(done["text"]).alias("text"), F.greatest(done["at"], s["end"]).alias("at")),
                         lambda done: F.concat(done["text"], F.expr("text").substr(done["at"] + 1, F.length("text"))))
    cleaned = joined.withColumn("text", F.when(F.col("_spans").isNotNull(), merged).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secret spans of each of ``documents``; a source is an owner, and its documents in one language a repository."""
    found = scan_secrets(corpus_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed("spans", base_only=True), 256).alias("base_sha256"), listed("spans", base_only=False).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
