"""Word-shingle sets of documents and their SuperMinHash signatures.

SuperMinHash gives every element one permutation of the signature's positions
and sends its i-th rank, i + a random fraction, to the i-th position of that
permutation. The ranks of one element are correlated, which lowers the variance of the
estimate, and an element can stop as soon as every position holds a smaller
rank. Here all documents of a block go through the ranks together, and a
document leaves once its signature is full.
"""

from __future__ import annotations

import numpy as np

from . import textarrays as ta

_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = False
_HASH_BITS = np.uint64(48)
_HASH_MASK = np.uint64(2**48 - 1)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(block: ta.Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (48-bit hashes, ascending within a document) and the bounds of each document's set.

    Words are runs of non-blank bytes after lower-casing A-Z. A document with fewer than ``width``
    words, but not none, has its whole word sequence as its one shingle.
    """
    low = ta.LOWER[block.data]
    starts, ends, docs = ta.word_spans(_SEPARATOR[low], block.offsets)
    words = ta.span_hashes(ta.prefix_sums(low), starts, ends)
    n_docs = len(block.offsets) - 1
    counts = np.bincount(docs, minlength=n_docs)
    found, owner = [], []
    for length in range(1, width + 1):
        whole = counts == length if length < width else counts >= width
        if not whole.any() or len(words) < length:
            continue
        last = len(words) - length + 1
        rolled = ta.mix(words[:last], length)
        for step in range(1, length):
            rolled = ta.mix(rolled + words[step:step + last], length)
        inside = (docs[:last] == docs[length - 1:]) & whole[docs[:last]]
        found.append(rolled[inside])
        owner.append(docs[:last][inside])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(n_docs + 1, np.int64)
    shingles, bounds = [], np.zeros(n_docs + 1, np.int64)
    hashes, owner = np.concatenate(found), np.concatenate(owner)
    if len(found) > 1:
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    # One sort key holds document and hash; 2 ** 16 documents fit beside 48 bits.
    for first in range(0, n_docs, 1 << 16):
        part = slice(*np.searchsorted(owner, (first, first + (1 << 16))))
        keys = np.sort(((owner[part] - first).astype(np.uint64) << _HASH_BITS) | (hashes[part] & _HASH_MASK))
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        stop = min(n_docs, first + (1 << 16))
        bounds[first + 1:stop + 1] = bounds[first] + np.searchsorted(keys >> _HASH_BITS, np.arange(stop - first), side="right")
        shingles.append(keys & _HASH_MASK)
    return np.concatenate(shingles), bounds


def signatures(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signature of each set: one row of ``size`` (at most 256) ranks, all ones for an empty set."""
    n_docs = len(bounds) - 1
    result = np.full(n_docs * size, _EMPTY)
    owner = np.repeat(np.arange(n_docs), np.diff(bounds))
    for first in range(0, n_docs, 64):
        last = min(n_docs, first + 64)
        part = slice(bounds[first], bounds[last])
        _fill(result, shingles[part], owner[part], size)
    return result.reshape(n_docs, size)


def _fill(result: np.ndarray, hashes: np.ndarray, owner: np.ndarray, size: int) -> None:
    order = None
    for rank in range(size):
        if not len(hashes):
            return
        random = ta.mix(hashes, 2 * rank + 1)
        value = (random >> np.uint64(16)) | (np.uint64(rank) << _HASH_BITS)
        chosen = rank + ((ta.mix(hashes, 2 * rank + 2) >> np.uint64(32)) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
        if order is None:
            place = chosen
        else:
            row = np.arange(len(hashes))
            place = order[row, chosen].astype(np.int64)
            order[row, chosen] = order[:, rank]
        np.minimum.at(result, owner * size + place, value)
        # A set is done once no later rank, which is at least rank + 1, could lower a position.
        docs = owner[np.concatenate([[True], owner[1:] != owner[:-1]])]
        open_docs = docs[result.reshape(-1, size)[docs].max(axis=1) >= np.uint64(rank + 1) << _HASH_BITS]
        keep = np.isin(owner, open_docs)
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint8), (int(keep.sum()), 1))
            order[np.arange(len(order)), chosen[keep]] = 0
        else:
            order = order[keep]
        hashes, owner = hashes[keep], owner[keep]


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring positions; the band's number is part of the key."""
    n_docs, size = signature.shape
    bands = signature.reshape(n_docs, size // rows, rows)
    keys = np.tile(np.arange(size // rows, dtype=np.uint64), (n_docs, 1))
    for row in range(rows):
        keys = ta.mix(keys + bands[:, :, row], 7)
    return keys


def set_digests(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """128 bits per set that equal sets share, as two columns of 64-bit sums."""
    columns = []
    for salt in (11, 12):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(ta.mix(shingles, salt), dtype=np.uint64)])
        columns.append(ta.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64), salt))
    return np.stack(columns, axis=1)
