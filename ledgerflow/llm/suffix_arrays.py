"""Suffix arrays by Larsson-Sadakane refinement, over any integer symbols."""

from __future__ import annotations

import numpy as np


def suffix_array(keys: np.ndarray, depth: int, known: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes by their first ``depth`` symbols (or a few more), and each suffix's rank.

    ``keys`` orders the suffixes by their first ``known`` symbols. Suffixes that agree so far form a group and share a
    rank, the group's first slot. Each round doubles the length that is compared: it sorts the members of groups
    by the rank of the suffix that far behind them. Groups of one are final and are never sorted again.
    """
    order = np.argsort(keys)
    ranked = keys[order]
    heads = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(keys) else np.zeros(0, bool)
    slots = np.arange(len(keys))
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, slots, 0))
    open_slots = slots[~(heads & np.append(heads[1:], True))]
    while known < depth and len(open_slots):
        members = order[open_slots]
        behind = members + known
        following = np.where(behind < len(keys), rank[np.minimum(behind, len(keys) - 1)] + 1, 0)
        pairs = (rank[members] << 32) | following
        by_pair = np.argsort(pairs)
        members, pairs = members[by_pair], pairs[by_pair]
        order[open_slots] = members
        heads = np.concatenate([[True], pairs[1:] != pairs[:-1]])
        rank[members] = np.maximum.accumulate(np.where(heads, open_slots, 0))
        open_slots = open_slots[~(heads & np.append(heads[1:], True))]
        known *= 2
    return order, rank


def narrow(column: np.ndarray, order: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray,
           wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search many slot ranges at once for the suffixes whose symbol at ``offset`` is the wanted one.

    The suffixes of each range [low, high) agree before ``offset``, so that symbol ascends within it.
    """
    bounds = []
    for right in (False, True):
        first, last = low.copy(), high.copy()
        while (active := first < last).any():
            middle = (first + last) >> 1
            at = order[np.minimum(middle, len(order) - 1)] + offset
            symbol = np.where(at < len(column), column[np.minimum(at, len(column) - 1)], 0)
            smaller = symbol <= wanted if right else symbol < wanted
            first = np.where(active & smaller, middle + 1, first)
            last = np.where(active & ~smaller, middle, last)
        bounds.append(first)
    return bounds[0], bounds[1]
