"""Byte-pair encoding and decoding of whole corpora with a transducer for frequent words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import textarrays as ta
from .pretokens import PieceEncoder, expand, join_ids, piece_encoder, pretokens
from .tables import corpus_table, tokenizer_path
from .transducer import Transducer
from .vocabulary import ByteVocabulary

#: Words in the transducer, and their greatest length in bytes.
LEXICON_WORDS, LEXICON_BYTES = 20_000, 24
#: Words found less than once in this much text stay out, so that however large the corpus is, a bounded number compete for the places.
TEXT_PER_USE = 16 << 20
#: Different words that a task counts before it sends them on.
COUNTED_WORDS = 1_000_000


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short pre-tokens with their counts, added up over many blocks before they are sent."""
    hashes, words, counts = np.zeros(0, np.uint64), np.zeros(0, f"S{LEXICON_BYTES}"), np.zeros(0, np.int64)
    for block in ta.blocks(batches):
        starts, ends, _ = pretokens(block)
        short = ends - starts <= LEXICON_BYTES
        starts, sizes = starts[short], (ends - starts)[short]
        found, first, times = np.unique(ta.span_hashes(ta.prefix_sums(block.data), starts, starts + sizes), return_index=True, return_counts=True)
        table = np.zeros((len(found), LEXICON_BYTES), np.uint8)
        starts, sizes = starts[first], sizes[first]
        row = np.repeat(np.arange(len(found)), sizes)
        place = expand(starts, sizes)
        table[row, place - starts[row]] = block.data[place]
        hashes, first, which = np.unique(np.concatenate([hashes, found]), return_index=True, return_inverse=True)
        words = np.concatenate([words, table.view(words.dtype).reshape(-1)])[first]
        counts = np.bincount(which, np.concatenate([counts, times]), len(hashes)).astype(np.int64)
        if len(hashes) > COUNTED_WORDS:
            yield pa.record_batch({"word": pa.array(words.tolist(), pa.binary()), "n": counts})
            hashes, words, counts = hashes[:0], words[:0], counts[:0]
    yield pa.record_batch({"word": pa.array(words.tolist(), pa.binary()), "n": counts})


def build_lexicon(docs: DataFrame, tokenizer_json: str, words: int = LEXICON_WORDS) -> Transducer:
    """A transducer of the corpus's most frequent pre-tokens, counted over all documents."""
    least = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_PER_USE
    counts = docs.select("text").mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = [bytes(row.word) for row in counts.orderBy(F.desc("n"), "word").limit(words).collect()]
    found = PieceEncoder(tokenizer_json).tokenizer.encode_batch_fast([word.decode() for word in frequent], add_special_tokens=False)
    return Transducer({word: np.array(one.ids, np.uint32).tobytes() for word, one in zip(frequent, found)})


def _encoding(shared: Broadcast, names: list[str]):
    """A task that adds ``ids`` to the columns ``names``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, words = piece_encoder(shared.value[0]), shared.value[1].mapped()
        for block in ta.blocks(batches):
            ids, bounds = _encode_block(encoder, words, block)
            packed = [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([*(block.rows.column(name) for name in names), pa.array(packed, pa.binary())], [*names, "ids"])
    return run


def _decoding(shared: Broadcast, names: list[str], column: str):
    """A task that adds the text of ``ids`` to the columns ``names``; bytes that are no UTF-8 become replacement characters."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ByteVocabulary(shared.value[0])
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                packed = [value or b"" for value in part.column("ids").to_pylist()]
                bounds = np.concatenate([[0], np.cumsum([len(value) // 4 for value in packed], dtype=np.int64)])
                ids = np.frombuffer(b"".join(packed), np.uint32)
                sizes = vocabulary.sizes[ids]
                raw = vocabulary.data[expand(vocabulary.starts[ids], sizes)].tobytes()
                places = np.concatenate([[0], np.cumsum(sizes)])[bounds].tolist()
                texts = [raw[a:b].decode(errors="replace").encode() for a, b in zip(places[:-1], places[1:])]
                yield pa.record_batch([*(part.column(name) for name in names), pa.array(texts, pa.binary()).cast(pa.string())], [*names, column])
    return run


def encode(docs: DataFrame, tokenizer_json: str, lexicon: Transducer | None = None) -> DataFrame:
    """``docs`` with ``ids``: the token ids of each text as packed little-endian unsigned 32-bit integers.

    Frequent words get their ids from the transducer; each other different word is merged by the tokenizer itself, so
    the ids are exactly the tokenizer's, without special tokens added. A null text is empty. A column ``ids`` of ``docs`` is replaced.
    """
    names = [name for name in docs.columns if name != "ids"]
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, lexicon or build_lexicon(docs, tokenizer_json)))
    return docs.select(*names).mapInArrow(_encoding(shared, names), docs.select(*names).schema.add("ids", "binary"))


def decode(encoded: DataFrame, tokenizer_json: str, column: str = "decoded") -> DataFrame:
    """``encoded`` with ``column``: the text that its ``ids`` stand for, special tokens included. Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast((tokenizer_json,))
    names = [name for name in encoded.columns if name != column]
    return encoded.select(*names).mapInArrow(_decoding(shared, names, column), encoded.select(*names).schema.add(column, "string"))


def encode_and_decode(docs: DataFrame, tokenizer_json: str, keep: list[str], column: str = "decoded") -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``ids`` and ``column``, as ``encode`` and ``decode`` give them, in one pass of the same workers."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, build_lexicon(docs, tokenizer_json)))
    first, second = _encoding(shared, keep), _decoding(shared, [*keep, "ids"], column)
    schema = docs.select(*keep).schema.add("ids", "binary").add(column, "string")
    return docs.select("text", *[name for name in keep if name != "text"]).mapInArrow(lambda batches: second(first(batches)), schema)


def _encode_block(encoder: PieceEncoder, words: Transducer, block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, ranges = pretokens(block)
    which = words.find(block.data, starts, ends)
    rare = np.flatnonzero(which < 0)
    ids, bounds, own = encoder.encode(block.data, ta.prefix_sums(block.data), starts[rare], ends[rare])
    which[rare] = own + len(words.bounds) - 1
    return join_ids(np.concatenate([words.ids, ids]), np.concatenate([words.bounds[:-1], bounds + words.bounds[-1]]), which, ranges)


def round_trips(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each of ``documents`` with the byte-level vocabulary, decode the ids again, and digest both."""
    with open(tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    done = encode_and_decode(corpus_table(spark, source_dir, "documents"), vocabulary, keep=["doc_id"])
    return done.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
