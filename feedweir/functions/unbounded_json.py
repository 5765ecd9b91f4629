"""Fallback parser for JSON arrays that exceed the limits of Spark's parser.

Spark rejects nesting deeper than 1,000 levels, very long numbers, keys and strings, and documents
over 128 MiB. Such a body can still be a valid batch, so it is parsed here without recursion.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Container
from decimal import Decimal

_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(
        "(?:[^"\\\0-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
        | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?
        | true | false | null | [][{}:,] | \Z)""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {list: "]", dict: "}"}

Members = list[tuple[str, str]]


def parse_shallow_elements(
    body: str, expanded_keys: Container[str]
) -> list[Members | None] | None:
    """Return each element's top-level key-value pairs, or None if ``body`` is not a JSON array.

    Null elements map to None, and other non-object elements have no members. String values are
    encoded as a double quote followed by the unescaped text, and other values as compact JSON.
    Nested arrays and objects are emptied unless their key is in ``expanded_keys``.
    """

    def encode_value(key: str, value: object) -> str:
        if isinstance(value, str):
            return f'"{value}'
        if isinstance(value, float):
            return repr(value).replace("inf", "1e999")
        omit_contents = isinstance(value, list | dict) and key not in expanded_keys
        return _to_compact_json(type(value)() if omit_contents else value)

    def extract_members(element: object) -> Members:
        pairs = element.items() if isinstance(element, dict) else ()
        return list(
            {
                _replace_lone_surrogates(k): _replace_lone_surrogates(
                    encode_value(k, value)
                )
                for k, value in pairs
            }.items()
        )

    try:
        elements = _parse_json(body)
    except ValueError:
        return None
    if not isinstance(elements, list):
        return None
    return [
        None if element is None else extract_members(element) for element in elements
    ]


def _parse_json(text: str) -> object:
    """Parse exactly one JSON value, reading all numbers as floats."""
    position = 0

    def read_token() -> str:
        nonlocal position
        if not (token_match := _TOKEN_PATTERN.match(text, position)):
            raise ValueError(f"Malformed JSON at {position}")
        position = token_match.end()
        return token_match[1]

    stack: list[list | dict] = [[]]
    token = read_token()
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            if not token.startswith('"') or read_token() != ":":
                raise ValueError(f"Expected a key at {position}")
            key, token = json.loads(token), read_token()
        value = (
            []
            if token == "["
            else {} if token == "{" else json.loads(token, parse_int=float)
        )
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        token = read_token()
        if isinstance(value, list | dict):
            stack.append(value)
            if token != _CLOSING_BRACKETS[type(value)]:
                continue
        while len(stack) > 1 and token == _CLOSING_BRACKETS[type(stack[-1])]:
            stack.pop()
            token = read_token()
        if token != ("," if len(stack) > 1 else ""):
            raise ValueError(f"Unexpected {token!r} at {position}")
        if not token:
            return stack[0][0]
        token = read_token()


def _to_compact_json(value: object) -> str:
    """Serialize ``value`` as compact JSON. Tuples on the stack hold already serialized text."""
    fragments, stack = [], [value]
    while stack:
        match stack.pop():
            case tuple(serialized):
                fragments += serialized
            case float(number):
                fragments.append(_format_number(number))
            case list(items):
                parts = [part for item in items for part in ((",",), item)]
                stack += reversed([("[",), *parts[1:], ("]",)])
            case dict(members):
                parts = [
                    part
                    for k, item in members.items()
                    for part in ((",",), k, (":",), item)
                ]
                stack += reversed([("{",), *parts[1:], ("}",)])
            case scalar:
                fragments.append(json.dumps(scalar, ensure_ascii=False))
    return "".join(fragments)


def _format_number(number: float) -> str:
    """Format ``number`` to match ECMAScript's ``JSON.stringify``."""
    if math.isinf(number):
        return "null"
    normalized = Decimal(repr(number + 0.0)).normalize()
    return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")


def _replace_lone_surrogates(text: str) -> str:
    """Replace each lone surrogate in ``text`` with a question mark, matching Spark's parser."""
    return text.encode(errors="replace").decode()
