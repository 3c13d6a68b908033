"""Re-Pair grammar compression of id sequences, with random access."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd

from .pretokens import expand

#: A pair must occur this often to get a rule, and at most so many rounds of replacement are made.
LEAST_USES, ROUNDS = 8, 8
_SLOT_BITS = 20
_HEADER = struct.Struct("<4s4I")
_MAGIC = b"RPR1"


def compress(ids: np.ndarray, terminals: int) -> bytes:
    """Shard of ``ids`` (all below ``terminals``) in the format that ``Shard`` reads.

    Each round counts all neighbouring pairs and gives every frequent one a nonterminal, which replaces it from left to right. Nonterminals
    take part in later rounds. The shard holds a header (magic, terminals, rounds, rules, symbols), the rules per round, each rule's
    two symbols, each rule's expansion length, and the remaining symbols, all as little-endian unsigned 32-bit integers.
    """
    symbols, following, rules, rounds = ids.astype(np.uint64), terminals, [], []
    while len(rounds) < ROUNDS and len(symbols) > 1:
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        # A slot is used at least as often as each of its pairs, so only pairs of well-used slots need counting one by one.
        slot = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        likely = np.flatnonzero((np.bincount(slot, minlength=1 << _SLOT_BITS) >= LEAST_USES)[slot])
        kind, distinct = pd.factorize(pairs[likely])
        often = np.flatnonzero(np.bincount(kind, minlength=len(distinct)) >= LEAST_USES)
        if not len(often):
            break
        often = often[np.argsort(distinct[often])]
        frequent = distinct[often]
        rank = np.full(len(distinct), -1)
        rank[often] = np.arange(len(often))
        found = rank[kind]
        same = found >= 0
        place, found = likely[same], found[same]
        # Of overlapping pairs in a row every other one is replaced.
        step = np.arange(len(place))
        run = np.maximum.accumulate(np.where(np.concatenate([[True], place[1:] != place[:-1] + 1]), step, 0))
        taken = (step - run) % 2 == 0
        chosen, which = place[taken], found[taken]
        in_use = np.bincount(which, minlength=len(frequent)) > 0
        used, number = np.flatnonzero(in_use), np.cumsum(in_use) - 1
        symbols[chosen] = (following + number[which]).astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([frequent[used] >> np.uint64(32), frequent[used] & np.uint64(0xFFFFFFFF)], axis=1).astype("<u4"))
        rounds.append(len(used))
        following += len(used)
    grammar = np.concatenate(rules) if rules else np.zeros((0, 2), "<u4")
    lengths = np.ones(following, np.int64)
    at = 0
    for size in rounds:
        lengths[terminals + at:terminals + at + size] = lengths[grammar[at:at + size]].sum(axis=1)
        at += size
    return b"".join([_HEADER.pack(_MAGIC, terminals, len(rounds), len(grammar), len(symbols)), np.array(rounds, "<u4").tobytes(),
                     grammar.tobytes(), lengths[terminals:].astype("<u4").tobytes(), symbols.astype("<u4").tobytes()])


class Shard:
    """Reads any stretch of a compressed id sequence by the expansion lengths of its symbols."""

    def __init__(self, packed: bytes):
        magic, terminals, n_rounds, n_rules, n_symbols = _HEADER.unpack_from(packed)
        if magic != _MAGIC:
            raise ValueError("not a Re-Pair shard")
        values = np.frombuffer(packed, "<u4", offset=_HEADER.size)
        rounds, grammar, lengths, self.symbols = np.split(values, np.cumsum([n_rounds, 2 * n_rules, n_rules]))
        if len(self.symbols) != n_symbols:
            raise ValueError("the shard is cut short")
        self.lengths = np.concatenate([np.ones(terminals, np.int64), lengths])
        self.starts = np.concatenate([np.arange(terminals), terminals + np.cumsum(lengths, dtype=np.int64) - lengths])
        self.expanded = np.arange(terminals + lengths.sum(dtype=np.int64), dtype=np.uint32)
        grammar, at = grammar.reshape(-1, 2), 0
        for size in rounds:  # a rule's symbols come from earlier rounds
            own = grammar[at:at + size].reshape(-1)
            first = self.starts[terminals + at] if size else 0
            text = self.expanded[expand(self.starts[own], self.lengths[own])]
            self.expanded[first:first + len(text)] = text
            at += int(size)
        self.places = np.concatenate([[0], np.cumsum(self.lengths[self.symbols])])

    def __len__(self) -> int:
        return int(self.places[-1])

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop``; only the symbols that cover them are expanded."""
        stop = len(self) if stop is None else min(stop, len(self))
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.places, start, side="right") - 1, np.searchsorted(self.places, stop)
        own = self.symbols[first:last]
        found = self.expanded[expand(self.starts[own], self.lengths[own])]
        return found[start - self.places[first]:stop - self.places[first]]
