"""The bytes that the ids of a byte-level tokenizer stand for."""

from __future__ import annotations

import json

import numpy as np


class ByteVocabulary:
    """Bytes of each id, one after the other in ``data``; ``starts`` and ``sizes`` tell where."""

    def __init__(self, tokenizer_json: str):
        table = json.loads(tokenizer_json)
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [byte for byte in range(256) if byte not in set(plain)]
        byte_of = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}
        texts = {i: bytes(byte_of[c] for c in token) for token, i in table["model"]["vocab"].items() if all(c in byte_of for c in token)}
        texts |= {token["id"]: token["content"].encode() for token in table["added_tokens"]}
        ordered = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.sizes = np.array([len(text) for text in ordered])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(ordered), np.uint8)
