"""A minimal acyclic transducer: frequent words in a shared-suffix automaton that yields their token ids."""

from __future__ import annotations

import tempfile

import numpy as np


class Transducer:
    """Words (bytes) mapped to id sequences.

    Equal suffixes share their states. A word's number is the sum of the skips on its path, that is how many words sort
    before it, and leads to its ids. Tables are plain arrays, so that a worker can map them from a file.
    """

    def __init__(self, words: dict[bytes, bytes]):
        ordered = sorted(word for word in words if word)
        used = sorted({byte for word in ordered for byte in word})
        self.column = np.zeros(256, np.uint8 if len(used) < 255 else np.uint16)
        self.column[used] = np.arange(1, len(used) + 1)
        register: dict[tuple, int] = {}
        edges: list[tuple] = [()]  # state 0 is dead
        path: list[list] = [[False, []]]  # per depth: is it final, and its finished (byte, state) edges

        def close(depth: int, last: bytes) -> None:
            while len(path) - 1 > depth:
                final, arcs = path.pop()
                key = (final, tuple(arcs))
                state = register.get(key)
                if state is None:
                    state = register[key] = len(edges)
                    edges.append(key)
                path[-1][1].append((last[len(path) - 1], state))

        previous = b""
        for word in ordered:
            shared = 0
            while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
                shared += 1
            close(shared, previous)
            path.extend([False, []] for _ in range(len(word) - shared))
            path[-1][0] = True
            previous = word
        close(0, previous)
        edges.append((path[0][0], tuple(path[0][1])))
        self.root = len(edges) - 1
        self.following = np.zeros((len(edges), len(used) + 1), np.int32)
        self.skips = np.zeros((len(edges), len(used) + 1), np.int32)
        self.final = np.zeros(len(edges), bool)
        below = np.zeros(len(edges), np.int64)
        for state in range(1, len(edges)):  # targets come before their sources
            final, arcs = edges[state]
            self.final[state] = final
            before = int(final)
            for byte, target in arcs:
                self.following[state, self.column[byte]] = target
                self.skips[state, self.column[byte]] = before
                before += below[target]
            below[state] = before
        self.bounds = np.concatenate([[0], np.cumsum([len(words[word]) // 4 for word in ordered], dtype=np.int64)])
        self.ids = np.frombuffer(b"".join(words[word] for word in ordered), np.uint32)

    def mapped(self) -> Transducer:
        """The same transducer with its state tables mapped from an unnamed temporary file."""
        for name in ("following", "skips"):
            table = getattr(self, name)
            with tempfile.TemporaryFile() as file:
                file.write(table.tobytes())
                file.flush()
                setattr(self, name, np.memmap(file, table.dtype, "r", shape=table.shape))
        return self

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of the word in each span, or -1: all spans walk the automaton together, byte by byte."""
        result = np.full(len(starts), -1, np.int64)
        columns, width = self.column[data], self.following.shape[1]
        following, skips = self.following.reshape(-1), self.skips.reshape(-1)
        active, at, stop = np.arange(len(starts)), starts, ends
        state, number = np.full(len(starts), self.root, np.int64), np.zeros(len(starts), np.int64)
        while len(active):
            edge = state * width + columns[at]
            state, number, at = following[edge].astype(np.int64), number + skips[edge], at + 1
            over = at == stop
            done = over & self.final[state]
            result[active[done]] = number[done]
            going = np.flatnonzero(~over & (state > 0))
            active, at, stop, state, number = active[going], at[going], stop[going], state[going], number[going]
        return result
