"""Mask single values inside a JSON text and leave every other character as it was."""

from __future__ import annotations

import re
from collections.abc import Iterator
from json import JSONDecoder
from json.decoder import scanstring

from eventlake.tasks import ship_by_value

ship_by_value(__name__)

_SPACE = re.compile(r"[ \t\n\r]*")


def members(text: str, at: int) -> Iterator[tuple[str, object, int, int]]:
    """``name, value, start, end`` of the members of the JSON object that begins at ``at``; the span is the value's."""
    skip = lambda i: _SPACE.match(text, i).end()
    value_at = JSONDecoder().raw_decode
    at = skip(at + 1)
    while text[at] != "}":
        name, at = scanstring(text, skip(at) + 1)
        start = skip(skip(at) + 1)
        value, end = value_at(text, start)
        yield name, value, start, end
        at = skip(end)
        if text[at] == ",":
            at = skip(at + 1)


def mask(text: str, sections: set[str], secret: re.Pattern[str], masked: str) -> tuple[str, int]:
    """The text with the secret entries of its ``sections`` masked, and their number.

    ``sections`` are members of the outer object that hold objects of entries. An
    entry is secret if its name or its text value matches, unless it is masked already.
    """
    out, done, count = [], 0, 0
    for section, held, start, _ in members(text, text.index("{")):
        if section in sections and isinstance(held, dict):
            for name, value, a, b in members(text, start):
                if value != masked and (secret.search(name) or isinstance(value, str) and secret.search(value)):
                    out += [text[done:a], f'"{masked}"']
                    done, count = b, count + 1
    return "".join([*out, text[done:]]), count
