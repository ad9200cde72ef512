"""Web pages as lists of text blocks: the leaves of the page's element tree.

A block is the text between two starts or ends of block elements. Markup is read
leniently and in one pass: what is never closed ends with the page, and an end
without a start is ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that start and end a block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements whose contents are no text of the page.
SKIPPED = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.I)
    for name in "script style title textarea noscript template iframe svg math".split()
}
# Elements that end when one of these starts beside them.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "tr": {"tr"}, "option": {"option"}, "p": BLOCK_TAGS,
}
# Marks the elements that hold the main text, in pages to learn from.
MAIN_MARK = "data-main"

# A quoted value may hold ">"; a quote that never ends is an ordinary character.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """Text with single spaces, the tag and the surroundings of its element, and the share of it that is links."""

    text: str
    tag: str
    around: frozenset[str]
    links: float
    main: bool


class _Element(NamedTuple):
    tag: str
    around: frozenset[str]
    main: bool


def _open(parent: _Element, tag: str, attributes: str) -> _Element:
    names = {tag}
    for value in _NAMES.findall(attributes):
        names.update("." + word.lower() for word in _WORD.findall(value))
    around = parent.around if names <= parent.around else parent.around | names
    return _Element(tag, around, parent.main or MAIN_MARK in attributes)


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in their order, character references decoded.

    ``around`` holds the tags of the elements around a block, and the words of
    their classes, ids and roles with a dot before them.
    """
    blocks: list[Block] = []
    stack = [_Element("", frozenset(), False)]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked: list[str] = []
    in_link = False

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, around, main = stack[-1]
            blocks.append(Block(text, tag, around, min(1.0, len("".join(linked)) / len(text)), main))
        parts.clear()
        linked.clear()

    at, end = 0, len(page)
    while at < end:
        start = page.find("<", at)
        if start < 0:
            add(page[at:])
            break
        if start > at:
            add(page[at:start])
        if page.startswith("<!--", start):
            close = page.find("-->", start + 2)
            at = close + 3 if close >= 0 else end
            continue
        following = page[start + 1 : start + 3]
        if not re.match(r"/?[a-zA-Z]", following):
            if following[:1] and following[0] in "!?/":
                close = page.find(">", start)
                at = close + 1 if close >= 0 else end
            else:
                add("<")
                at = start + 1
            continue
        found = _TAG.match(page, start)
        if not found:  # the page ends within the tag
            break
        at = found.end()
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in SKIPPED:
            if not closing and not attributes.endswith("/"):
                close = SKIPPED[tag].search(page, at)
                at = close.start() if close else end
        elif tag == "br":
            add(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCK_TAGS:
            finish()
            if not closing:
                while tag in ENDED_BY.get(stack[-1].tag, ()):
                    opened[stack.pop().tag] -= 1
                if tag != "hr":
                    stack.append(_open(stack[-1], tag, attributes))
                    opened[tag] += 1
            elif opened[tag]:
                while True:
                    ended = stack.pop().tag
                    opened[ended] -= 1
                    if ended == tag:
                        break
    finish()
    return blocks
