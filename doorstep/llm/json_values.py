"""Parsing, JSON Schema validation and canonical serialization of tool arguments."""

import json
import math
from collections.abc import Mapping
from typing import Any

Schema = Mapping[str, Any]

MAX_DEPTH = 100

_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# Schema keywords for the lower and upper bound of a value or its length, keyed by Python type.
_BOUND_KEYWORDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "required",
    "properties",
    "additionalProperties",
    "items",
}.union(*_BOUND_KEYWORDS.values())


def canonical_json(value: Any) -> str:
    """Serialize to JSON with sorted keys, no optional whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_json(text: str) -> Any:
    """Parse a JSON string, normalizing whole numbers to integers regardless of notation.

    Raises ``ValueError`` for input with no canonical form: invalid syntax, duplicate keys, non-finite numbers,
    unpaired surrogates, or nesting deeper than ``MAX_DEPTH``.
    """
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_build_object,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if not _is_within_depth(value, MAX_DEPTH):
        raise ValueError("nested too deeply")
    canonical_json(value).encode()
    return value


def require_supported_schema(schema: Schema | bool) -> None:
    """Raise ``ValueError`` for unknown types or for keywords that :func:`conforms_to_schema` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unknown := (schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATIONS) | (
        set(_get_type_names(schema)) - _TYPES.keys()
    ):
        raise ValueError(
            f"unsupported in a tool's schema: {', '.join(sorted(unknown))}"
        )
    nested_schemas = (
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    )
    for subschema in (*schema.get("properties", {}).values(), *nested_schemas):
        require_supported_schema(subschema)


def conforms_to_schema(value: Any, schema: Schema | bool) -> bool:
    """Check whether a parsed value satisfies the schema's type, enum, property and range constraints."""
    if isinstance(schema, bool):
        return schema
    if not any(type(value) in _TYPES[name] for name in _get_type_names(schema)):
        return False
    if "enum" in schema and not any(
        _json_equals(value, enum_value) for enum_value in schema["enum"]
    ):
        return False
    if type(value) in _BOUND_KEYWORDS:
        min_keyword, max_keyword = _BOUND_KEYWORDS[type(value)]
        value_or_length = len(value) if isinstance(value, str | list) else value
        if (
            not schema.get(min_keyword, -math.inf)
            <= value_or_length
            <= schema.get(max_keyword, math.inf)
        ):
            return False
    if isinstance(value, list):
        return all(
            conforms_to_schema(item, schema.get("items", True)) for item in value
        )
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        has_required = value.keys() >= set(schema.get("required", ()))
        return has_required and all(
            conforms_to_schema(item, properties.get(key, additional))
            for key, item in value.items()
        )
    return True


def _get_type_names(schema: Schema) -> list[str]:
    names = schema.get("type", list(_TYPES))
    return [names] if isinstance(names, str) else names


def _json_equals(left: Any, right: Any) -> bool:
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def _parse_number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not finite")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _build_object(members: list[tuple[str, Any]]) -> dict:
    if len(value := dict(members)) < len(members):
        raise ValueError("a key is given twice")
    return value


def _is_within_depth(value: Any, max_depth: int) -> bool:
    if not isinstance(value, dict | list):
        return True
    children = value.values() if isinstance(value, dict) else value
    return max_depth > 0 and all(
        _is_within_depth(child, max_depth - 1) for child in children
    )
