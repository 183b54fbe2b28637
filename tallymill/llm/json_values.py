"""Canonical JSON serialization and validation against common JSON Schema keywords."""

import json
from collections.abc import Iterator, Mapping
from typing import Any

_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}


def parse_json(text: str) -> Any:
    """Parse JSON, normalizing ``2.0`` to ``2``. Raise ValueError if it cannot be canonicalized."""
    try:
        value = json.loads(text, parse_float=_number)
        canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("The JSON is nested too deeply.") from error
    return value


def canonical_json(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def iter_schema_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the JSON path and keyword of each schema violation.

    Supports ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``, ``items``,
    ``required``, ``properties`` and ``additionalProperties``. Other keywords are ignored.
    """
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}: not allowed",)
        return
    value_types = _TYPE_NAMES[type(value)]
    allowed = schema.get("type")
    if allowed and value_types.isdisjoint(
        [allowed] if isinstance(allowed, str) else allowed
    ):
        yield f"{path}: type"
    elif "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path}: enum"
    elif "number" in value_types:
        yield from _iter_range_violations(value, schema, "minimum", "maximum", path)
    elif "string" in value_types:
        yield from _iter_range_violations(
            len(value), schema, "minLength", "maxLength", path
        )
    elif "array" in value_types:
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif "object" in value_types:
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_schema_violations(value[key], subschema, f"{path}.{key}")


def _iter_range_violations(
    value: float, schema: Mapping, min_key: str, max_key: str, path: str
) -> Iterator[str]:
    if value < schema.get(min_key, value):
        yield f"{path}: {min_key}"
    if value > schema.get(max_key, value):
        yield f"{path}: {max_key}"


def _number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
