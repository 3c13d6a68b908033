"""Licence scans: canonical digests of texts, joined to those of known licence texts."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .tables import corpus_table

#: Common licence notices as projects state them, with their SPDX ids.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

#: Spellings that licence texts use for one another.
SPELLINGS = [("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
             ("copyright holder", "copyright owner"), ("per cent", "percent"), ("https", "http")]


def known_licences() -> list[tuple[str, str]]:
    """Ids and texts of the usual licences, in the wordings that are in use, and of the notices."""
    texts = json.loads(Path(__file__).with_name("licence_texts.json").read_text(encoding="utf-8"))
    return [(one["licence_id"], one["text"]) for one in texts] + NOTICES


def _replace(text: Column, marks: list[str], pattern: str, by: str) -> Column:
    """``pattern`` replaced in texts that hold one of ``marks``; most texts hold none, and looking for those costs far less."""
    marked = lambda one: F.greatest(*[one.contains(mark) for mark in marks]) if len(marks) > 1 else one.contains(marks[0])
    return F.get(F.transform(F.array(text), lambda one: F.when(marked(one), F.regexp_replace(one, pattern, by)).otherwise(one)), F.lit(0))


def canonical(text: Column) -> Column:
    """A licence text without what its copies vary in: copyright lines, case, punctuation, blanks and equivalent spellings.

    Short licences also lose their title, and the name that must not endorse products is the copyright owner's.
    """
    plain = _replace(
        F.lower(text), ["copyright", "(c)", "©", "all rights reserved"],
        r"(?m)^[^\w\n]*((copyright|\(c\)|©)[^\n]*(\d{4}|yyyy|<year>|\(c\)|©)[^\n]*|all rights reserved[^\w\n]*)$", "")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    plain = _replace(plain, ["license permission", "licence permission", "license redistribution", "licence redistribution",
                             "license mit permission", "license isc permission"],
                     r"^(the )?(mit|isc|((new|modified|simplified) )?bsd( [23] clause)?|[23] clause bsd) licen[cs]e( mit| isc)? "
                     r"(?=permission|redistribution)", "")
    for variant, usual in SPELLINGS:
        plain = _replace(plain, [variant], rf"\b{variant}\b", usual)
    return _replace(plain, ["neither the name"], r"\bneither the names? of .{1,150}? nor the names of (its|their|any|other) contributors\b",
                    "neither the name of the copyright owner nor the names of its contributors")


def match_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Which known licence texts (``licence_id``, ``text``) a document is, or holds as a line or paragraph of its own.

    Returns per row of ``docs``: ``doc_id``, ``licence_id`` (the document as a whole is this licence; the first by name if several are) and ``notices`` (ids of all
    licences found, in order). Texts are compared entire, by the digest of their canonical form. A null or empty text, or one that is
    only punctuation, is no licence. Rows with the same ``doc_id`` share their findings; a row without one has none.
    """
    digests = known.where("licence_id is not null").select("licence_id", canonical(F.col("text")).alias("plain")).where("plain != ''")
    digests = digests.select("licence_id", F.sha2("plain", 256).alias("digest")).distinct()
    passages = F.concat(F.split("text", r"\n"), F.split("text", r"\n[ \t\r]*\n"))
    parts = docs.select("doc_id", F.explode(F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("text"))), F.transform(
        F.array_distinct(passages), lambda passage: F.struct(F.lit(False).alias("whole"), passage.alias("text"))))).alias("part"))
    parts = parts.select("doc_id", "part.whole", F.sha2(canonical(F.col("part.text")), 256).alias("digest"))
    found = parts.join(digests, "digest").groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence_id"))).alias("licence_id"), F.array_sort(F.collect_set("licence_id")).alias("notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "licence_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that ``documents`` state."""
    known = spark.createDataFrame(known_licences(), "licence_id string, text string")
    found = match_licences(corpus_table(spark, source_dir, "documents"), F.broadcast(known))
    return found.select("doc_id", "licence_id", F.array_join("notices", ",").alias("notices"), F.size("notices").alias("n_notices"))
