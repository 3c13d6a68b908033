"""Texts of Arrow batches as flat NumPy byte arrays, with hashes of any byte span.

The operators of this package scan whole texts inside Spark tasks. A block holds
the UTF-8 bytes of some whole documents one after the other, so that words,
shingles and windows are found and hashed for all of them by array operations.
Blocks have a bounded size (one document may exceed it), whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

#: One odd 64-bit value per byte and an odd base that is 5 modulo 8, so that its powers differ for any text length.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

#: Byte table that lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block(NamedTuple):
    """Whole documents: their rows, their joined UTF-8 bytes, and where each one starts (one more offset than rows)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of whole documents; a null text counts as empty."""
    for batch in batches:
        at = 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            rows = batch.slice(at, stop - at)
            text = pc.fill_null(rows.column(column).cast(pa.large_string()), "")
            joined = pa.concat_arrays([text])
            bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
            raw = joined.buffers()[2]
            data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
            yield Block(rows, data, bounds - bounds[0])
            at = stop


def _power_table(base: int, length: int) -> np.ndarray:
    """base ** 0 .. base ** (length - 1) modulo 2 ** 64, kept for the life of the worker."""
    have = _powers.get(base)
    if have is None or len(have) < length:
        have = np.full(max(length, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:length]


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values over all bits; each salt gives another function."""
    x = values + np.uint64((salt * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_hashes`` takes the hash of any span in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes wherever they lie."""
    raw = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and document numbers of the maximal runs where ``inside`` holds; no run crosses a document."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0] = edge[-1] = True
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    if len(inside) == 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    starts, ends = cuts[:-1], cuts[1:]
    words = inside[starts]
    starts, ends = starts[words], ends[words]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1
