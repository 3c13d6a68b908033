"""The corpus operators against plain Python, on small made-up documents with odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (decontamination, fingerprints, licences, near_duplicates, repair, repeats, secrets, token_codec,
                            token_counts, token_files, toxicity, transducer)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[tuple]:
    """Made-up texts: random prose, copies, edited copies, shared passages, blanks, nulls and one long text."""
    draw = random.Random(5)
    words = ["the", "Of", "élan", "straße", "cat", "DOG", "tree", "x1", "don't", "<|endoftext|>", "naïve", "data,", "run."]
    prose = lambda n: "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\n", " \n\n", "  "]) for _ in range(n))
    texts = [prose(draw.randint(0, 120)) for _ in range(30)]
    passage = "A passage of well over a hundred bytes that several of these documents share, word for word, wherever it stands in them."
    texts += [texts[3], texts[3], texts[4] + " one more", prose(20) + passage, passage + prose(9), prose(5) + passage * 2, "", None, " \n ", "word", "Word", "日本語 の文 " * 9, prose(4000)]
    rows = [(i * 7, text, "src", "en", 1, "extra") for i, text in enumerate(texts)]
    return rows + [rows[5], (None, "no id " * 30, None, None, None, None)]


SCHEMA = "doc_id long, text string, source string, lang string, n_words int, items string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()
    return read


def test_near_duplicate_groups_equal_brute_force(docs, empty):
    got = {row.doc_id: row for row in near_duplicates.near_duplicates(docs, shingle_words=2).collect()}
    sets = {}
    for doc_id, text, *_ in _texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words)} if len(words) == 1 else set(zip(words, words[1:]))
    group = {doc_id: doc_id for doc_id in sets if doc_id is not None}
    for _ in group:
        for a in group:
            for b in group:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    assert {key: row.component_id for key, row in got.items() if key is not None} == group
    assert all(row.n_shingles == len(sets[key]) for key, row in got.items())
    assert got[None].component_id is None and got[None].kept
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_contaminated_words_equal_brute_force(spark, docs, empty):
    texts = {row[0]: row[1] for row in _texts()}
    items = [(1, texts[231]), (2, "word"), (3, None), (None, texts[35]), (2, "word"), (4, "never seen anywhere")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = {row.doc_id: row for row in decontamination.find_contamination(docs, tests).collect()}
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    for doc_id, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            wanted = words(item)
            size = min(13, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= {str(item_id)} if item_id is not None else set()
        row = got[doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert decontamination.find_contamination(empty, tests).count() == 0
    assert decontamination.remove_contaminated(docs, tests.limit(0)).count() == docs.count()
    longest = decontamination.longest_matches(docs, tests).where("item_id = 1 and item_word = 0").first()
    assert longest.n_words == len(words(items[0][1]))


@pytest.mark.parametrize("anchor_bytes", [repeats.ANCHOR_BYTES, 600, 0])
def test_repeats_equal_brute_force(docs, empty, anchor_bytes):
    got = {row.doc_id: row for row in repeats.remove_repeats(docs, anchor_bytes=anchor_bytes).collect()}
    seen = set()
    for doc_id, text, *_ in sorted({row[:2] for row in _texts() if row[0] is not None}, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == len([run for run in bytes(gone).split(b"\0") if run])
    assert got[None].n_removed == 0
    assert repeats.remove_repeats(empty).count() == 0


def test_shards_of_repeats_are_smaller_than_shuffle_partitions(spark, docs, capsys):
    repeats.remove_repeats(docs).explain()
    dealt = {int(n) for n in re.findall(r"hashpartitioning\(bucket#\d+L?, (\d+)\)", capsys.readouterr().out)}
    assert max(dealt) == 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_common_phrase_does_not_fill_one_shard():
    """Made-up texts that share one phrase, each with other letters around it."""
    draw = np.random.default_rng(3)
    letters = lambda: draw.integers(97, 123, 90, dtype=np.uint8).tobytes().decode()
    texts = [letters() + "one phrase that every text holds" + letters() for _ in range(300)]
    batch = pa.record_batch({"doc_id": range(300), "text": texts, "key": range(300)})
    asked = pa.Table.from_batches(repeats._anchor_rows(100, 1)([batch]))
    answers = pa.Table.from_batches(repeats._shared_anchors(100, 1, 20_000)(asked.to_batches())).to_pylist()
    crowded = np.frombuffer(b"".join(row["anchors"] for row in answers if row["bucket"] < 0), np.uint32)
    anchors = {doc_id: packed for row in repeats._document_anchors([pa.RecordBatch.from_pylist([one for one in answers if one["bucket"] >= 0])])
               for doc_id, packed in zip(row["doc_id"].to_pylist(), row["anchors"].to_pylist())}
    batch = batch.append_column("anchors", pa.array([anchors.get(i, b"") for i in range(300)], pa.binary()))
    sent = [row for part in repeats._stretch_rows(100, 16, crowded)([batch]) for row in part.to_pylist() if row["stretches"]]
    sizes = [len(row["stretches"]) + len(row["text"] or b"") for row in sent]
    assert len(crowded) and len(sent) >= 16 and max(sizes) < sum(sizes) / 8


def test_large_shards_are_merged(spark, monkeypatch):
    """The merge finds in later parts what earlier ones hold, however small the parts are."""
    rows = np.random.default_rng(1).integers(97, 100, 4000, dtype=np.uint8)
    stretches = np.zeros(20, repeats._STRETCH)
    stretches["doc_id"], stretches["count"], stretches["anchor"] = range(20), 50, 1
    data = np.concatenate([rows[:149] if i % 3 == 0 else rows[i * 150:i * 150 + 149] for i in range(20)])
    places = np.arange(21) * 149
    whole = repeats._Part(data, places, stretches, np.arange(20), 100)
    first, second = (repeats._Part(data, places, stretches, part, 100) for part in (np.arange(10), np.arange(10, 20)))
    second.merge(first)
    assert np.concatenate([first.marked, second.marked]).tolist() == whole.marked.tolist()
    assert whole.marked.sum() == 6 * 50


def test_tokens_equal_the_tokenizers_library(spark, docs, empty, vocabulary, tmp_path):
    from tokenizers import Tokenizer
    plain, counted = (Tokenizer.from_str(vocabulary(name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    encoded = token_codec.encode(docs.select("doc_id", "text"), vocabulary("byte_bpe_50k.json"))
    for row in token_codec.decode(encoded, vocabulary("byte_bpe_50k.json")).collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)
    counts = token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json"))
    texts = {row[0]: row[1] or "" for row in _texts()}
    assert counts.count() == docs.count()
    for row in counts.collect():
        assert row.n_tokens == len(counted.encode(texts[row.doc_id], add_special_tokens=False).ids)
    assert token_counts.count_tokens(empty, vocabulary("word_bpe_49k.json")).count() == 0

    token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), str(tmp_path / "shards"))
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "shards")).orderBy("start").collect():
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, vocabulary("byte_bpe_50k.json"), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_repair_reads_any_stretch():
    ids = np.random.default_rng(3).integers(0, 6, 5000).astype(np.uint32)
    ids[1000:1400] = 4
    packed = repair.compress(ids, 10)
    shard = repair.Shard(packed)
    assert len(packed) < ids.nbytes and len(shard) == len(ids)
    for start, stop in ((0, None), (17, 18), (990, 1405), (4999, 6000), (5, 5)):
        assert shard.read(start, stop).tolist() == ids[start:stop].tolist()
    for few in ([], [7], [3, 3]):
        assert repair.Shard(repair.compress(np.array(few, np.uint32), 10)).read().tolist() == few


def test_transducer_shares_suffixes_and_finds_words():
    words = {word.encode(): np.array([i, len(word)], np.uint32).tobytes() for i, word in enumerate(["running", "jumping", "run", "jump", "é", "ping"])}
    found = transducer.Transducer(words).mapped()
    assert len(found.final) < sum(map(len, words))
    asked = [*words, b"runn", b"pings", b"q"]
    ends = np.cumsum([len(word) for word in asked])
    numbers = found.find(np.frombuffer(b"".join(asked), np.uint8), ends - [len(word) for word in asked], ends)
    assert [found.ids[found.bounds[n]:found.bounds[n + 1]].tobytes() for n in numbers[:len(words)]] == list(words.values())
    assert numbers[len(words):].tolist() == [-1, -1, -1]


def test_toxicity_is_learnt_and_held_out(spark, empty):
    # Made-up labelled texts: toxic ones hold one of two insults.
    draw = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        words = [f"w{draw.randint(0, 300)}" for _ in range(40)] + ([draw.choice(["idiot", "scum"])] if toxic else [])
        rows.append((i, " ".join(draw.sample(words, len(words))), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 400"))
    scored = toxicity.score_toxicity(table.withColumn("score", F.lit("old")), model)
    right = scored.where((F.col("doc_id") >= 400) & ((F.col("score") >= 0.3).cast("int") == F.col("toxic"))).count()
    assert right >= 195
    untaught = toxicity.fit_toxicity(table, table.select("doc_id", "toxic").limit(0))
    assert all(0 <= row.score <= 1 for row in toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), untaught).collect())
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_secret_spans_and_masks(spark, empty):
    # Invented credentials.
    copied, own = "Zx81" * 8, "Qw93" * 8
    rows = [(1, f'é password = "hunter2hunter2" and {own} end', "a", "en", 9), (2, f"token: short, {copied}", "a", "en", 9), (3, f"see {copied}", "b", "en", 9),
            (4, "AKIAABCDEFGHIJKL " + "0af9" * 9, "b", "de", 9), (5, None, None, None, None), (None, 'secret="abcdefgh"', "c", "en", 9), (6, "", "c", "en", 0), (6, "", "c", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
    got = [(row.doc_id, sorted((s["kind"], s["start"], s["end"]) for s in row.spans)) for row in secrets.scan_secrets(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, [("assign", 2, 28), ("key", 34, 66)]), (2, []), (3, []), (4, [("access", 0, 16), ("hex", 17, 53)]),
                                          (5, []), (None, [("assign", 0, 16)]), (6, []), (6, [])], key=str)
    masked = {row.doc_id: row for row in secrets.redact_secrets(docs).collect()}
    assert masked[1].text == 'é [secret]" and [secret] end' and masked[1].n_chars == len(masked[1].text)
    assert masked[4].text == "[secret] [secret]" and masked[2].text == rows[1][1] and len(masked) == 7
    assert secrets.scan_secrets(empty).count() == 0


def test_licences_match_by_canonical_form(spark, docs, empty):
    known = spark.createDataFrame(licences.NOTICES, "licence_id string, text string")
    rows = [(1, "Copyright 2020 Someone\nreleased under the MIT LICENCE"), (2, "Text.\n  Licensed under CC BY-NC 4.0\nMore."), (3, "the MIT License"), (4, None), (5, "")]
    got = {row.doc_id: (row.licence_id, row.notices) for row in licences.match_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: (None, ["CC-BY-NC-4.0"]), 3: (None, []), 4: (None, []), 5: (None, [])}
    assert licences.match_licences(docs, known).count() == docs.count() and licences.match_licences(empty, known).count() == 0


def test_whole_licence_texts_are_known(spark, tmp_path):
    """Copies with another case, title, copyright line, spelling and line breaks; the names in them are made up for the test."""
    texts = {}
    for licence_id, text in licences.known_licences():
        texts.setdefault(licence_id, text)
    mit = "The MIT License (MIT)\n\nCopyright (c) 2031 Some Body\n\n" + texts["MIT"].upper().replace("SUBLICENSE", "SUB-LICENCE")
    bsd = "Copyright 2031, Some Body\nAll rights reserved.\n\n" + texts["BSD-3-Clause"].replace("name of the copyright holder", "name of Some Body")
    rows = [(1, mit), (2, " ".join(texts["Apache-2.0"].replace("License", "Licence").split(" "))), (3, texts["GPL-3.0-only"].replace("\n", "\r\n")),
            (4, bsd), (5, texts["MIT"] + "\nBut not on Sundays."), (6, "Released under the MIT License.")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {row.doc_id: row.licence_id for row in licences.document_licences(spark, str(tmp_path)).collect()}
    assert got == {1: "MIT", 2: "Apache-2.0", 3: "GPL-3.0-only", 4: "BSD-3-Clause", 5: None, 6: "MIT"}


def test_fingerprints_of_edited_texts(docs, empty):
    got = {(row.doc_id, row.n_chars): row for row in fingerprints.compare_with_edits(docs).collect()}
    rows = sorted({row[:2] for row in _texts()}, key=lambda row: (row[0] is not None, row[0]))
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        row = got[doc_id, len(text)]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert edited != text or row.near_edited == 1
    assert fingerprints.compare_with_edits(docs).count() == docs.count()
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_fingerprints_tell_how_alike_short_texts_are(spark):
    """Against the exact share of common shingles, on made-up texts of 12 to 40 words."""
    draw = random.Random(8)
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(draw.randint(12, 40))) for _ in range(300)]
    shingles = lambda text: {tuple(text.split()[i:i + 5]) for i in range(len(text.split()) - 4)}
    got = {row.doc_id: row for row in fingerprints.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    errors = []
    for i, text in enumerate(texts):
        edited = text[:len(text) - len(text) // 4] + texts[(i + 1) % len(texts)][:len(text) // 4]
        own, other = shingles(text), shingles(edited)
        errors.append(got[i].near_edited - len(own & other) / len(own | other))
    assert np.sqrt(np.mean(np.square(errors))) < 0.16
