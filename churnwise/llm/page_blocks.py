"""Split HTML pages into text blocks with their tag paths."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>"
    r"|<(?P<raw>script|style|title|template|textarea|noscript|iframe|svg|select)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")
_HUMPS = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    """White space in ``text`` is single spaces. ``path`` has the words of the enclosing tags, classes, ids and roles."""

    text: str
    path: tuple[str, ...]
    link_chars: int = 0


def _path_words(tag: str, attributes: str) -> tuple[str, ...]:
    if not attributes:
        return (tag,)
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return (tag, *_WORDS.findall(_HUMPS.sub(" ", names).lower()))


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded.

    Scripts, styles and other elements without running text are left out.
    Tags may be unclosed or closed out of order.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    links = 0

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, path, links))
        parts.clear()
        links = 0

    for token in _TOKEN.finditer(page):
        text = token["text"]
        if text:
            if not parts or parts[-1] == " ":
                path = tuple(word for _, words in stack for word in words)
            parts.append(text)
            if any(tag == "a" for tag, _ in stack):
                links += len(text)
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            end_block()
        if tag in EMPTY:
            continue
        if token["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth][0] not in INLINE:
                    break
        else:
            if tag not in INLINE:
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == "p"):
                    stack.pop()
            stack.append((tag, _path_words(tag, token["attributes"])))
    end_block()
    return blocks
