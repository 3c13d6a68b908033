"""Document fingerprints: threshold-scaled sketches of word shingles, by DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .tables import corpus_table, shared_store

#: One shingle hash in so many is retained; fewer would tell little about texts of some dozen words.
SCALE = 2


def _joined(left: str, right: str, shift: int) -> Column:
    """Hashes of longer runs: each of ``left`` with the one of ``right`` that is ``shift`` places on."""
    return F.zip_with(left, F.slice(right, shift + 1, F.greatest(F.size(right), F.lit(1))),
                      lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(a, b)))


def with_sketch(df: DataFrame, text: str, name: str, scale: int = SCALE) -> DataFrame:
    """``df`` with column ``name``: the hashes of the text's five-word shingles below 1/``scale`` of their range, ascending.

    The threshold is the same for every text. So a sketch grows with its text, the union of two sketches is the sketch of both texts'
    shingles, and a short text can be looked for in a very long one. Words are split at blanks and lower-cased; fewer than five are one
    shingle. If no hash is low enough, the least one is retained, so that only a null or blank text has an empty sketch.
    """
    words = F.filter(F.split(F.lower(text), r"[\x09-\x0D\x20]+"), lambda word: word != "")
    df = df.withColumn("_one", F.coalesce(F.transform(words, lambda word: F.xxhash64(word)), F.array().cast("array<long>")))
    df = df.withColumn("_two", _joined("_one", "_one", 1)).withColumn("_four", _joined("_two", "_two", 2))
    df = df.withColumn("_all", F.when(F.size("_one") >= 5, F.array_compact(_joined("_four", "_one", 4)))
                       .when(F.size("_one") > 0, F.array(F.xxhash64("_one"))).otherwise(F.array().cast("array<long>")))
    low = F.array_sort(F.array_distinct(F.filter("_all", lambda value: value < -2**63 + 2**64 // scale)))
    df = df.withColumn(name, low)
    df = df.withColumn(name, F.when((F.size(name) == 0) & (F.size("_all") > 0), F.array(F.array_min("_all"))).otherwise(F.col(name)))
    return df.drop("_one", "_two", "_four", "_all")


def likeness(a: str, b: str) -> Column:
    """Estimated share of shingles that two sketched texts have in common (Jaccard); two empty sketches are alike."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, 1.0).otherwise(common / union).cast("double")


def containment(part: str, whole: str) -> Column:
    """Estimated share of the first text's shingles that the second one has, whatever their lengths."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part)).cast("double")


def fingerprint(sketch: str) -> Column:
    return F.array_join(F.transform(sketch, lambda value: F.lower(F.hex(value))), "")


def neighbours(docs: DataFrame) -> DataFrame:
    """For each different (``doc_id``, ``text_key``) the one before it in that order; the last one comes before the first.

    ``docs`` has ``doc_id``, ``text_key`` and ``n_chars``. Returns them with ``before_id`` and ``before_key``. Rows are
    numbered within ranges of ids, so no task sees more than its range; only the ranges' ends are put side by side.
    """
    store = shared_store(docs.sparkSession, "order")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = store.write(docs.distinct().repartitionByRange(parts, "doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
                        .withColumn("place", F.monotonically_increasing_id()), "places")
    ends = order.groupBy(F.shiftright("place", 33).alias("part")).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    ends = ends.agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ends"))
    ends = ends.select(F.posexplode("ends").alias("at", "end"), "ends").select(
        F.col("end.first").alias("place"), F.expr("element_at(ends, if(at = 0, -1, at)).last").alias("before"))
    numbered = order.join(ends, "place", "left").withColumn("before", F.coalesce("before", F.col("place") - 1))
    earlier = order.select(F.col("place").alias("before"), F.col("doc_id").alias("before_id"), F.col("text_key").alias("before_key"))
    return numbered.join(earlier, "before").drop("place", "before")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited form of it and the next document, and tell how alike the fingerprints are.

    The edited text has its last quarter of code points replaced by as many from the start of the next document by ``doc_id``. Returns per row of ``docs``:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next`` and ``edited_in_text``
    (share of the edited text's shingles that the text has). A null text is empty. Rows with the same id and text are one document in that order,
    null ids come first. Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    order = neighbours(keyed.select("doc_id", "text_key", F.length("text").cast("long").alias("n_chars")))
    key = lambda left, right: F.col(f"{left}_id").eqNullSafe(F.col(f"{right}_id")) & (F.col(f"{left}_key") == F.col(f"{right}_key"))
    placed = keyed.toDF("own_id", "text", "own_key").join(
        order.withColumnsRenamed({"doc_id": "doc_id", "text_key": "doc_key"}), key("own", "doc"))
    own = with_sketch(placed.select("own_id", "own_key", "n_chars", "text"), "text", "sketch")
    # The next text goes along itself: it takes less room than its sketch and the part of it that is needed.
    # These keys are the ones that null-safe joins deal rows out by, so the texts are shuffled once for both steps.
    spot = lambda one: F.coalesce(one, F.lit(0).cast(docs.schema["doc_id"].dataType))
    following = placed.select(spot("before_id").alias("spot"), F.isnull("before_id").alias("nameless"), "before_key", F.col("text").alias("next_text"))
    following = following.dropDuplicates(["spot", "nameless", "before_key"])
    beside = (spot("own_id") == F.col("spot")) & (F.isnull("own_id") == F.col("nameless")) & (F.col("own_key") == F.col("before_key"))
    both = with_sketch(own.join(following, beside), "next_text", "next_sketch")
    both = both.withColumn("edited", F.expr("concat(substring(text, 1, cast(n_chars - n_chars div 4 as int)), "
                                            "substring(next_text, 1, cast(n_chars div 4 as int)))")).drop("text", "next_text")
    both = with_sketch(both, "edited", "edited_sketch")
    return both.select(F.col("own_id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint("sketch").alias("fingerprint"), fingerprint("edited_sketch").alias("edited_fingerprint"),
                       likeness("sketch", "edited_sketch").alias("near_edited"), likeness("sketch", "next_sketch").alias("near_next"),
                       containment("edited_sketch", "sketch").alias("edited_in_text"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and of their edited texts."""
    return compare_with_edits(corpus_table(spark, source_dir, "documents"))
