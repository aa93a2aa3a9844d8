"""Strict JSON parsing and serialisation with no limit on number size or nesting depth."""

import json
import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from ledgerhound.plans.execution import pickle_module_by_value

pickle_module_by_value(__name__)

# Deeply nested values are parsed in layers of this many levels, innermost first, to bound the recursion depth.
MAX_LAYER_DEPTH = 100

_JSON_TOKEN_PATTERN = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|NaN|Infinity', re.DOTALL
)


@dataclass(frozen=True)
class RawJson:
    """Raw JSON text for a number too large to convert or a deeply nested value."""

    text: str


def _parse_int(text: str) -> int | RawJson:
    return int(text) if len(text) < 100 else RawJson(text)


def _parse_float(text: str) -> float | RawJson:
    return value if math.isfinite(value := float(text)) else RawJson(text)


def _parse_layer(text: str, inner_layers: Iterable[RawJson] = ()) -> Any:
    """Parse ``text``, replacing each NaN placeholder with the next item of ``inner_layers``."""
    remaining_layers = iter(inner_layers)

    def resolve_placeholder(name: str) -> RawJson:
        if (layer := next(remaining_layers, None)) is None:
            raise ValueError(f"{name} is not JSON")
        return layer

    return json.loads(
        text,
        parse_int=_parse_int,
        parse_float=_parse_float,
        parse_constant=resolve_placeholder,
    )


def parse(text: str) -> Any:
    """Parse ``text`` as a single JSON value, raising ``ValueError`` on invalid input."""
    if text.count("[") + text.count("{") < MAX_LAYER_DEPTH:
        return _parse_layer(text)
    layers: list[tuple[list[str], list[RawJson]]] = [([], [])]
    depth = offset = 0
    for token in _JSON_TOKEN_PATTERN.finditer(text):
        if token[0] in ("[", "{"):
            depth += 1
            if depth % MAX_LAYER_DEPTH == 0:
                layers[-1][0].append(text[offset : (offset := token.start())] + " NaN ")
                layers.append(([], []))
        elif token[0] in ("]", "}") and depth > 0:
            if depth % MAX_LAYER_DEPTH == 0:
                fragments, inner_layers = layers.pop()
                value = _parse_layer(
                    "".join(fragments) + text[offset : (offset := token.end())],
                    inner_layers,
                )
                layers[-1][1].append(RawJson(compact(value)))
            depth -= 1
        elif not token[0].startswith('"'):
            raise ValueError(f"unexpected {token[0]}")
    if depth:
        raise ValueError("unclosed brackets")
    fragments, inner_layers = layers.pop()
    return _parse_layer("".join(fragments) + text[offset:], inner_layers)


def compact(value: Any) -> str:
    """Serialise a parsed value as compact JSON with sorted keys and unescaped non-ASCII characters."""
    match value:
        case RawJson(text):
            return text
        case list():
            return f"[{','.join(map(compact, value))}]"
        case dict():
            return (
                "{"
                + ",".join(
                    f"{compact(key)}:{compact(value[key])}" for key in sorted(value)
                )
                + "}"
            )
    return json.dumps(value, ensure_ascii=False)
