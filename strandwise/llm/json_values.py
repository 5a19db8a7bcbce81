"""Parsing, schema validation and canonical serialization of tool-call JSON."""

import json
import operator
import re
from collections.abc import Iterator
from typing import Any

MAX_DEPTH = 100

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# JSON Schema constraint keywords, mapped to the type they apply to and a predicate on (value, limit).
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def canonical(value: Any) -> str:
    """Serialize to canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse(text: str) -> Any:
    """Parse JSON, normalizing numbers so equal values serialize identically: ``1.0`` and ``1e0`` both become ``1``.

    Raises ``ValueError`` for input with no canonical form: invalid syntax, a duplicate key, a non-finite
    number, an unpaired surrogate, or nesting deeper than ``MAX_DEPTH``.
    """

    def parse_number(token: str) -> int | float:
        value = float(token)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    def build_object(pairs: list[tuple[str, Any]]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(
            text, parse_float=parse_number, object_pairs_hook=build_object
        )
        if _nesting_depth(value) <= MAX_DEPTH:
            canonical(value).encode()
            return value
    except RecursionError:
        pass
    raise ValueError("nested too deeply")


def _nesting_depth(value: Any) -> int:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return 1 + max(map(_nesting_depth, children), default=0)


def check_schema(schema: dict | bool) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that :func:`iter_violations` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _STRUCTURAL_KEYWORDS
        - _LIMIT_KEYWORDS.keys()
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unsupported)}")
    direct_subschemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for subschema in [
        *direct_subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ]:
        check_schema(subschema)


def iter_violations(value: Any, schema: dict | bool, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation in a parsed value, e.g. ``$.limit maximum``."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} unexpected",)
        return
    types = schema.get("type", list(_JSON_TYPES))
    checks = {
        "type": any(
            type(value) in _JSON_TYPES[name]
            for name in ([types] if isinstance(types, str) else types)
        ),
        "enum": "enum" not in schema
        or canonical(value) in map(canonical, schema["enum"]),
        "const": "const" not in schema
        or canonical(value) == canonical(schema["const"]),
        "anyOf": any(
            not any(iter_violations(value, option))
            for option in schema.get("anyOf", [True])
        ),
    }
    for keyword, (name, check) in _LIMIT_KEYWORDS.items():
        checks[keyword] = (
            keyword not in schema
            or type(value) not in _JSON_TYPES[name]
            or check(value, schema[keyword])
        )
    yield from (f"{path} {keyword}" for keyword, passed in checks.items() if not passed)

    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        for name, member in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(member, subschema, f"{path}.{name}")
