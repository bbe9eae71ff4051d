"""Parse and serialize JSON, preserving original number formatting such as `12.50` or `1E3`."""

import json

_ENCODER = json.JSONEncoder(ensure_ascii=False)


class _RawNumber(str):
    """Marker type that distinguishes the raw text of a JSON number from a JSON string."""


def parse_verbatim(text: str) -> object:
    return json.loads(text, parse_int=_RawNumber, parse_float=_RawNumber)


def as_json(value: object) -> str:
    """Serialize a value from `parse_verbatim` as compact JSON."""
    # Lone surrogates cannot be encoded as UTF-8, so keep them as escape sequences.
    return _serialize(value).encode(errors="backslashreplace").decode()


def _serialize(value: object) -> str:
    if isinstance(value, str):
        return value if isinstance(value, _RawNumber) else _ENCODER.encode(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join([f"{_ENCODER.encode(k)}:{_serialize(value[k])}" for k in value])
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize, value)) + "]"
    return _ENCODER.encode(value)


def as_text(value: object) -> str | None:
    """Convert a JSON value to text, leaving strings unquoted and returning None for null."""
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return None if value is None else as_json(value)
