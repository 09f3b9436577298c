"""Cut a web page into the text blocks that a reader sees one under the other."""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.DOTALL | re.IGNORECASE,
)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")
# Elements that stay inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element ends where the next one of these opens beside it.
ENDED_BY = {"p": "p", "li": "li", "option": "option", "tr": "tr", "td": "td th", "th": "td th", "dt": "dt dd", "dd": "dt dd"}


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # the names of the elements around it, and the words of their class, id and role
    linked: int  # characters inside links


@lru_cache(1 << 14)
def element_names(name: str, attributes: str) -> tuple[str, ...]:
    """An element's name, and the words of its class, id and role."""
    named = " ".join("".join(x) for x in NAMING.findall(attributes)).lower()
    return (name, *("." + x for x in NAME_PART.findall(named)))


def read_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and single spaces; missing and crossed end tags are allowed."""
    blocks: list[Block] = []
    around: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = in_links = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, tuple(dict.fromkeys(x for _, names in around for x in names)), min(linked, len(text))))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        text = html.unescape(text)
        parts.append(text)
        linked += len(text) if in_links else 0

    for found in MARKUP.finditer(page):
        if found.start() > at:
            read(page[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        if name == "a":
            in_links = 0 if found[2] else 1
        if name in VOID or name in INLINE:
            continue
        if found[2]:
            depth = next((k for k in range(len(around) - 1, -1, -1) if around[k][0] == name), None)
            if depth is not None:
                del around[depth:]
            continue
        if around and name in ENDED_BY.get(around[-1][0], "").split():
            around.pop()
        around.append((name, element_names(name, found[4])))
    read(page[at:])
    close()
    return blocks
