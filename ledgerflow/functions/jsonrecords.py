"""Records of JSON documents of any shape, with numbers left as they are written."""

from __future__ import annotations

import json


class WrittenNumber(str):
    """A JSON number, as written: ``706.60`` stays ``706.60``."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def read_json(text: str) -> object:
    """The document's value; numbers are :class:`WrittenNumber`."""
    return json.loads(text, parse_float=WrittenNumber, parse_int=WrittenNumber, parse_constant=_refuse)


def json_text(value: object) -> str:
    """JSON with sorted keys, ``", "`` and ``": "`` between them and non-ASCII characters kept, so equal values have equal text."""
    if isinstance(value, dict):
        return "{" + ", ".join(f"{json.dumps(key, ensure_ascii=False)}: {json_text(value[key])}" for key in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(json_text, value)) + "]"
    return str(value) if isinstance(value, WrittenNumber) else json.dumps(value, ensure_ascii=False)


def plain_text(value: object) -> str | None:
    """A string's own characters, the JSON text of any other value, and None for null."""
    return value if value is None or isinstance(value, str) else json_text(value)
