"""Fill-in-the-middle rewriting: one regex match per text captures prefix, middle and suffix.

A text is a row of units (lines, by default). ``regexp_count`` gives their number, the cuts are drawn from a hash of the
document's id, and a pattern made for each row counts the units off: ``unit{a}`` is the prefix, ``unit{b-a}`` the middle. The
quantifiers are possessive, so the match never backtracks and needs no stack, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .tables import corpus_table

#: A line with its line feed, or what follows the last one.
LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per form, the output for the captured prefix ($1), middle ($2) and suffix ($3), and a pattern that reads it back.
_WRITTEN = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
_READ = {"psm": (f"(?s)\\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\\z", "$1$3$2"),
         "spm": (f"(?s)\\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\\z", "$2$3$1")}


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th (from 0) 32-bit number of a document's hash."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50, unit: str = LINE) -> DataFrame:
    """``docs`` with ``n_units``, ``form`` and ``infilled``: the text with its middle moved to the end, behind markers.

    ``rate`` percent of the documents are rewritten, ``spm_rate`` percent of these with the suffix first (``spm``), the others with
    the prefix first (``psm``). ``unit`` is a regular expression whose matches from left to right make up any text. A text that is empty or null,
    or holds a marker, stays as it is (``plain``; null gives an empty text). Draws depend on ``seed`` and ``doc_id`` alone, so rows with one id
    are cut alike; a null id counts as an empty one. Columns with the new names are replaced, all others are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (_draw(seed, 2) % 100 >= rate)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < spm_rate, "spm").otherwise("psm")
    counted = docs.withColumn("n_units", F.regexp_count(text, F.lit(unit)).cast("long")).withColumn("form", form)
    cuts = [_draw(seed, number) % (F.col("n_units") + 1) for number in (0, 1)]
    first, last = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(f"(?s)\\A((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)(.*)\\z", first, last - first)
    written = F.when(F.col("form") == "psm", _WRITTEN["psm"]).otherwise(_WRITTEN["spm"])
    return counted.withColumn("infilled", F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, written)))


def restore(form: str = "form", infilled: str = "infilled") -> Column:
    """The original text, from an infilled one and its form."""
    column = F.col(infilled)
    for name, (pattern, order) in _READ.items():
        column = F.when(F.col(form) == name, F.regexp_replace(F.col(infilled), pattern, order)).otherwise(column)
    return column


def part_lengths(form: str = "form", infilled: str = "infilled") -> tuple[Column, Column]:
    """Code points of the prefix and of the middle; null for plain texts."""
    text = F.col(infilled)
    at = lambda marker: F.instr(text, F.lit(marker))
    prefix = F.when(F.col(form) == "psm", at(SUFFIX) - at(PREFIX)).when(F.col(form) == "spm", at(MIDDLE) - at(PREFIX)) - len(PREFIX)
    middle = F.when(F.col(form) != "plain", F.length(text) - at(MIDDLE) + 1 - len(MIDDLE))
    return prefix.cast("long"), middle.cast("long")


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite each of ``documents`` for infilling; digests of the result and of the text restored from it."""
    done = fill_in_middle(corpus_table(spark, source_dir, "documents").select("doc_id", "text"))
    prefix, middle = part_lengths()
    return done.select("doc_id", F.col("n_units").alias("n"), "form", prefix.alias("prefix_chars"), middle.alias("middle_chars"),
                       F.sha2("infilled", 256).alias("output_sha256"), F.sha2(restore(), 256).alias("restored_sha256"))
