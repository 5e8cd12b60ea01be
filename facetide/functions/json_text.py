"""Strict JSON handling in Python, for repair jobs and the rare valid input that Spark rejects or parses incorrectly."""

import json
import re
from collections.abc import Callable
from typing import Any

# These limits far exceed what the project's schemas need and are well within the limits of Spark's parser.
_MAX_DEPTH = 64
_MAX_NUMBER_LENGTH = 500
_MAX_KEY_LENGTH = 10_000

_BRACKET_OR_OTHER = re.compile(
    r'[\[\]{}]|(?:"(?:[^"\\]|\\.)*+"?|[^"\[\]{}])++', re.DOTALL
)


class Number(str):
    """A JSON number stored as its original literal."""


def read_json(text: str) -> Any:
    """Parse strict JSON, representing numbers as ``Number``. Duplicate keys keep the last value."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text, parse_int=Number, parse_float=Number, parse_constant=reject_constant
    )


def write_json(
    value: Any,
    number_fn: Callable[[str], str] = str,
    key_fn: Callable[[str], str] = str,
) -> str:
    """Serialize a value from ``read_json``, applying ``number_fn`` to numbers and ``key_fn`` to keys."""
    match value:
        case Number():
            return number_fn(value)
        case list():
            return (
                "["
                + ",".join(write_json(item, number_fn, key_fn) for item in value)
                + "]"
            )
        case dict():
            members = (
                f"{json.dumps(key_fn(key))}:{write_json(item, number_fn, key_fn)}"
                for key, item in value.items()
            )
            return "{" + ",".join(members) + "}"
    return json.dumps(value)


def simplify_json(text: str) -> str | None:
    """Normalize JSON so Spark parses it correctly, preserving schema field values. Return None for invalid JSON.

    Spark rejects duplicate keys, very long keys and numbers, and deep nesting, and it drops the sign of ``-0.0``.
    """
    try:
        return write_json(
            read_json(_truncate_nesting(text)),
            _shorten_number,
            lambda key: key[:_MAX_KEY_LENGTH],
        )
    except ValueError:
        return None


def _shorten_number(written: str) -> str:
    if len(written) > _MAX_NUMBER_LENGTH or written.startswith("-0."):
        return f"{float(written):.17e}".replace("inf", "1e999")
    return written


def _truncate_nesting(text: str) -> str:
    """Validate containers nested beyond ``_MAX_DEPTH``, innermost first, and replace them with empty arrays."""
    stack = [[]]
    for token in _BRACKET_OR_OTHER.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = "".join(stack.pop())
            if len(stack) > _MAX_DEPTH:
                read_json(container)
                container = "[]"
            stack[-1].append(container)
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join(stack[0])
