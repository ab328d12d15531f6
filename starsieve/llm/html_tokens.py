"""Tokenize HTML into a flat list of tags and text runs, each annotated with its page zone."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

PLAIN, LINK = "plain", "link"

# Block-level elements, void elements, and elements implicitly closed by the next tag of the same name.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Elements that mark the main content of a page, and elements that contain boilerplate.
LANDMARK_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORD_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination"
    r"|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
CLASS_ID_ROLE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<opaque>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)"
    r".*?(?:</(?P=opaque)\s*>|\Z)"
    r"""|<(?P<slash>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)


class Token(NamedTuple):
    """Either a `tag` such as "p" or "/p", or decoded `text` whose parent is `element`.

    The `zone` is plain, link or a boilerplate category.
    """

    tag: str
    text: str
    element: str
    zone: str
    in_landmark: bool

    @property
    def feature(self) -> tuple[str, str]:
        return self.tag or f"#{self.element}", self.zone

    @property
    def is_furniture(self) -> bool:
        return self.zone not in (PLAIN, LINK)

    @property
    def ends_block(self) -> bool:
        return self.tag.lstrip("/") in BLOCK_TAGS


class OpenElementStack:
    """Stack of open elements at the current position. Closing an element also closes its unclosed descendants."""

    def __init__(self) -> None:
        self._stack = [("", PLAIN, False)]
        self._counts = Counter()

    @property
    def surroundings(self) -> tuple[str, str, bool]:
        return self._stack[-1]

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS and name != "br":
            self.close("p")
        if name in IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == name:
            self.close(name)
        _, zone, in_landmark = self.surroundings
        self._stack.append(
            (
                name,
                _classify_zone(name, attributes, zone),
                in_landmark or name in LANDMARK_TAGS,
            )
        )
        self._counts[name] += 1

    def close(self, name: str) -> None:
        target_count = self._counts[name] - 1
        while self._counts[name] > target_count >= 0:
            self._counts[self._stack.pop()[0]] -= 1


def _classify_zone(name: str, attributes: str, parent_zone: str) -> str:
    # Some sites wrap the whole page in a form.
    if name in ("html", "body", "main") or (name, parent_zone) == ("article", "form"):
        return PLAIN
    if parent_zone not in (PLAIN, LINK):
        return parent_zone
    if name in BOILERPLATE_TAGS:
        return name
    if attributes and (
        match := BOILERPLATE_KEYWORD_PATTERN.search(
            " ".join(CLASS_ID_ROLE_PATTERN.findall(attributes.lower()))
        )
    ):
        return match[0]
    return LINK if name == "a" else parent_zone


def tokenize_html(page: str) -> list[Token]:
    """Tokenize a page, skipping comments, scripts, styles and the like. Malformed markup is parsed best-effort."""
    tokens = []
    elements = OpenElementStack()
    offset = 0
    for match in MARKUP_PATTERN.finditer(page):
        if match.start() > offset:
            tokens.append(
                Token(
                    "", _decoded(page[offset : match.start()]), *elements.surroundings
                )
            )
        offset = match.end()
        slash, name, attributes = match.group("slash", "name", "attributes")
        if name:
            name = name.lower()
            if not slash:
                elements.open(name, attributes)
            tokens.append(Token(slash + name, "", *elements.surroundings))
            if (
                slash
                or name in VOID_TAGS
                or attributes == "/"
                or attributes.endswith((" /", '"/'))
            ):
                elements.close(name)
    if offset < len(page):
        tokens.append(Token("", _decoded(page[offset:]), *elements.surroundings))
    return tokens


def _decoded(text: str) -> str:
    # Python rejects integers with thousands of digits, and such references are not valid code points anyway.
    return (
        html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text
    )
