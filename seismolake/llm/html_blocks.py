"""Pages as sequences of leaf blocks: the text between block-level tags, and where it stands."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Comments, raw text that is never shown, tags and declarations.  Only raw text runs to the end of a
# page that does not close it.  A quote holds a value together only right after an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PART = re.compile(r"[a-z]+")
# Elements without readable text, left out with everything inside them.  Those that are never closed,
# or close themselves, are tags like any other.
_CLOSING = {tag: re.compile(rf"</{tag}\s*>", re.I)
            for tag in ("noscript", "template", "svg", "select", "iframe", "object", "canvas")}

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
# Elements that the next one of their kind closes.
_SELF_CLOSING = frozenset(["li", "dd", "dt", "tr", "td", "th"])


class Block(NamedTuple):
    """``path`` holds the open elements, outermost first, each as its tag and attribute words."""

    path: tuple[tuple[str, ...], ...]
    text: str
    linked: int


def _markup(page: str) -> Iterator[tuple[re.Match, str, int]]:
    """Each piece of markup in ``page`` with its tag, empty if it has none, and the place where it ends."""
    at, unclosed = 0, set()
    while found := _MARKUP.search(page, at):
        tag, at = (found["tag"] or "").lower(), found.end()
        if tag in _CLOSING and not found["end"] and tag not in unclosed and page[at - 2] != "/":
            if closing := _CLOSING[tag].search(page, at):
                tag, at = "", closing.end()
            else:
                unclosed.add(tag)
        yield found, tag, at


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of ``page`` in order, without empty ones.

    Character references are decoded and white space inside a block, line-break tags included,
    becomes one space.  Unclosed and stray tags are tolerated as browsers do.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, ...]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(tuple(open_tags), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    at = 0
    for found, tag, end in _markup(page):
        if found.start() > at:
            piece = page[at:found.start()]
            parts.append(piece)
            linked += len(piece) if in_link else 0
        at = end
        if tag == "a":
            in_link = not found["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            close_block()
            if found["end"]:
                for k in range(len(open_tags) - 1, -1, -1):
                    if open_tags[k][0] == tag:
                        del open_tags[k:]
                        break
            else:
                if open_tags and open_tags[-1][0] == "p":
                    open_tags.pop()
                if open_tags and tag in _SELF_CLOSING and open_tags[-1][0] == tag:
                    open_tags.pop()
                if tag != "hr":
                    names = " ".join(a or b or c for a, b, c in _NAMES.findall(found["attributes"]))
                    open_tags.append((tag, *_PART.findall(names.lower())))
    parts.append(page[at:])
    close_block()
    return blocks
