"""Pre-tokens: stretches of text that a byte-pair tokenizer encodes on their own, found by array operations.

Both supported tokenizers split a text at blanks before they merge anything, and attach at most the last blank
to what follows. So a text may be cut before the last blank of a run, each stretch encoded alone, and the ids joined. Where the
character after the run could itself be a blank or begin a special token, no cut is made.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd

from . import textarrays as ta
from .vocabulary import ByteVocabulary

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
#: First bytes of characters that surely are no blanks and begin no special token.
_FIRM = np.zeros(256, bool)
_FIRM[33:] = True
_FIRM[[ord("<"), 127, 0xC2, 0xE1, 0xE2, 0xE3]] = False
#: Encoded pre-tokens that a worker remembers (about 40 bytes each), and how many new ones are encoded as one text.
REMEMBERED, JOINED = 500_000, 500


def pretokens(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of a block's pre-tokens, and each document's range of them."""
    data, n = block.data, len(block.data)
    cut = np.zeros(n + 1, bool)
    cut[:max(0, n - 1)] = _BLANK[data[:-1]] & _FIRM[data[1:]]
    cut[np.maximum(block.offsets - 1, 0)] = False  # a run of blanks that ends a document is whole
    cut[block.offsets] = True
    places = np.flatnonzero(cut)
    return places[:-1], places[1:], np.searchsorted(places, block.offsets)


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start .. start + count - 1 of every pair, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class PieceEncoder:
    """Ids of pre-tokens from a byte-level tokenizer file's text, each different pre-token encoded once.

    Known pre-tokens are kept in flat arrays: their sorted hashes, and where the ids of each begin. Beyond ``REMEMBERED`` of them, those
    that weren't asked for the longest are forgotten.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.widths = ByteVocabulary(tokenizer_json).sizes
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes, self.asked = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.blocks = 0

    def encode(self, data: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all different pre-tokens in a row, where each one's begin, and which of them every given pre-token is."""
        which, hashes = pd.factorize(ta.span_hashes(sums, starts, ends))
        first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))  # numbers are given in order of appearance
        self.blocks += 1
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == hashes[inside]
        self.asked[place[known]] = self.blocks
        if not known.all():
            self._learn(hashes[~known], data, starts[first[~known]], ends[first[~known]])
            place = np.searchsorted(self.hashes, hashes)
        sizes = self.sizes[place]
        return self.ids[expand(self.starts[place], sizes)], np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), which

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.hashes) > REMEMBERED:
            kept = np.flatnonzero(self.asked > min(np.median(self.asked), self.blocks - 1))
            self.ids = self.ids[expand(self.starts[kept], self.sizes[kept])]
            self.hashes, self.sizes, self.asked = self.hashes[kept], self.sizes[kept], self.asked[kept]
            self.starts = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        ids, bounds = self._merge(data, starts, ends)
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.starts = np.concatenate([self.starts, bounds[:-1] + len(self.ids)])[order]
        self.sizes = np.concatenate([self.sizes, np.diff(bounds).astype(np.int32)])[order]
        self.asked = np.concatenate([self.asked, np.full(len(bounds) - 1, self.blocks, np.int32)])[order]
        self.ids = np.concatenate([self.ids, ids])

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pre-tokens by the tokenizer, and where each one's begin.

        Pre-tokens that begin with a blank where a text may be cut are encoded many at a time, as one text. The bytes that the ids stand for tell
        which pre-token they belong to.
        """
        free = _BLANK[data[starts]] & _FIRM[data[np.minimum(starts + 1, len(data) - 1)]] & (ends - starts > 1)
        heads = np.flatnonzero(~free | (np.arange(len(starts)) % JOINED == 0))
        places = np.concatenate([[0], np.cumsum(ends - starts)])
        raw = data[expand(starts, ends - starts)].tobytes()
        cuts = [*places[heads].tolist(), len(raw)]
        texts = [raw[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])]
        found = []
        for first in range(0, len(texts), 16):  # the tokenizer's own results take much memory
            found += [np.array(one.ids, np.uint32) for one in self.tokenizer.encode_batch_fast(texts[first:first + 16], add_special_tokens=False)]
        ids = np.concatenate(found)
        bounds = np.searchsorted(np.concatenate([[0], np.cumsum(self.widths[ids])]), places)
        if self.widths[ids].sum() != len(raw):
            raise ValueError("the tokenizer isn't byte-level: its ids don't add up to the text")
        return ids, bounds


@functools.lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder, kept with what it remembers from one task to the next."""
    return PieceEncoder(tokenizer_json)


def encode_block(encoder: PieceEncoder, block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block's documents in a row, and where each document's begin."""
    starts, ends, ranges = pretokens(block)
    ids, bounds, which = encoder.encode(block.data, ta.prefix_sums(block.data), starts, ends)
    return join_ids(ids, bounds, which, ranges)


def join_ids(ids: np.ndarray, bounds: np.ndarray, which: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(bounds)[which]
    ends = np.concatenate([[0], np.cumsum(counts)])
    return ids[expand(bounds[which], counts)], ends[ranges]
