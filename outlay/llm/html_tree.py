"""A lenient HTML parser that extracts a page's elements, subtree hashes and text."""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Container
from itertools import accumulate

import xxhash

# Element categories from the HTML standard, limited to what text extraction needs.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark meta nobr q ruby s samp "
    "select small span strike strong sub sup svg time tt u var wbr".split()
)
_AUTO_CLOSED_SIBLINGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLIED_TAGS = frozenset({"html", "head", "body"})

# Tags, and keywords in a role, class or id attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "comment comments complementary contentinfo replies".split()
)
# These keywords usually indicate boilerplate, but can also appear on the article's container, as in "with-sidebar".
_LIKELY_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies dialog footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe|svg)(?=[\s>])[^>]*+(?<!/).*?(?:</\1[^>]*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[a-z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """An HTML element spanning the page's ``parts[first:end]``. ``hash`` covers the tags and text of its subtree."""

    def __init__(
        self, tag: str, attributes: str, parent: Element | None, first: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = first
        self.contents: list[str] = []
        self.hash: int | None = None
        self.is_main = tag in ("article", "main")
        self.is_furniture = tag in _BOILERPLATE_TAGS
        is_header = tag == "header"
        self.is_doubtful = tag == "form"
        for name, value in _ATTRIBUTE.findall(attributes.lower()) if attributes else ():
            if name in ("class", "role") or (name == "id" and tag not in _HEADING_TAGS):
                words = _NAME_WORD.findall(value)
                self.is_main |= name == "role" and words in (["main"], ["article"])
                self.is_furniture |= not _BOILERPLATE_NAMES.isdisjoint(words)
                self.is_doubtful |= not _LIKELY_BOILERPLATE_NAMES.isdisjoint(words)
                is_header |= "header" in words
            elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
                self.is_furniture = True
        self.in_main = self.is_main or (parent is not None and parent.in_main)
        self.is_doubtful |= is_header and not self.in_main
        self.may_hold_article = self.is_main or tag == "h1"


def _prune_elements(
    parts: list[str | None],
    elements: list[Element],
    should_prune: Callable[[Element], bool],
) -> list[Element]:
    """Clear the parts of matching elements in place, and return the elements with text outside the pruned subtrees."""
    remaining, pruned_end = [], 0
    for element in elements:
        if element.first < pruned_end or not element.contents:
            continue
        if should_prune(element):
            parts[element.first : element.end] = [""] * (element.end - element.first)
            pruned_end = element.end
        else:
            remaining.append(element)
    return remaining


class Page:
    """A parsed HTML page. ``parts`` holds the decoded text in document order, with None at each block boundary.

    Malformed markup never raises. As in a browser, a block closes an open paragraph, an item closes its previous
    sibling, an end tag closes any open descendants, and an unmatched end tag is ignored.
    """

    def __init__(self, markup: str) -> None:
        self.parts: list[str | None] = []
        self.elements = [Element("", "", None, 0)]
        self._open = self.elements.copy()
        self._open_blocks = self.elements.copy()
        self._open_counts: dict[str, int] = {"": 1}
        tokens = _MARKUP.split(markup)
        self._add_text(tokens[0])
        for slash, tag, attributes, text in zip(
            *(tokens[group::5] for group in range(2, 6)), strict=True
        ):
            if tag and (tag := tag.lower()) not in _IMPLIED_TAGS:
                if slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end("")

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self.parts.append(text)
        if text := text.strip():
            self._open[-1].contents.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag not in _INLINE_TAGS
        if is_block:
            if tag != "br" and self._open_blocks[-1].tag == "p":
                self._end("p")
            while self._open_blocks[-1].tag in _AUTO_CLOSED_SIBLINGS.get(tag, ()):
                self._end(self._open_blocks[-1].tag)
            self.parts.append(None)
        if (
            tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        element = Element(tag, attributes, self._open[-1], len(self.parts))
        self.elements.append(element)
        self._open.append(element)
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1
        if is_block:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        is_block = tag not in _INLINE_TAGS
        while self._open_counts.get(tag):
            element = self._open[-1]
            if element is self._open_blocks[-1]:
                if not is_block and tag not in _BOILERPLATE_TAGS and tag != "a":
                    return
                self._open_blocks.pop()
            self._open.pop()
            self._open_counts[element.tag] -= 1
            element.end = len(self.parts)
            if element.contents:
                element.hash = (
                    xxhash.xxh3_64_intdigest(
                        "\0".join([element.tag, *element.contents]).encode()
                    )
                    - 2**63
                )
                if element.parent:
                    element.parent.contents.append(str(element.hash))
                    element.parent.may_hold_article |= element.may_hold_article
            if element.tag == tag:
                break
        if is_block:
            self.parts.append(None)

    def block_hashes(self) -> set[int]:
        """Return the subtree hashes of the block elements that contain text. Attributes are not hashed."""
        return {
            element.hash
            for element in self.elements[1:]
            if element.contents and element.tag not in _INLINE_TAGS
        }

    def title_hash(self) -> int | None:
        """Return the hash of the first ``h1`` with text inside an ``article``, or None if there is none."""
        article_end = 0
        for element in self.elements:
            if element.tag == "article":
                article_end = max(article_end, element.end)
            elif (
                element.tag == "h1" and element.contents and element.first < article_end
            ):
                return element.hash
        return None

    def main_parts(self, template_hashes: Container[int] = ()) -> list[str | None]:
        """Return the parts of the main content, excluding boilerplate and blocks whose hash is in ``template_hashes``.

        Uses ``article`` elements, falling back to ``main`` and then to the whole page without its link-only blocks.
        Likely boilerplate is kept if it contains both a title or article and most of the remaining text.
        """
        parts = self.parts.copy()
        remaining = _prune_elements(
            parts,
            self.elements,
            lambda element: element.is_furniture or element.hash in template_hashes,
        )
        char_offsets = [
            0,
            *accumulate(len(part.strip()) if part else 0 for part in parts),
        ]

        def contains_article(element: Element) -> bool:
            char_count = char_offsets[element.end] - char_offsets[element.first]
            return element.may_hold_article and 2 * char_count > char_offsets[-1]

        remaining = _prune_elements(
            parts,
            remaining,
            lambda element: element.is_doubtful and not contains_article(element),
        )
        main_elements = [element for element in remaining if element.is_main]
        selected_parts, selected_end = [], 0
        for element in [
            element for element in main_elements if element.tag == "article"
        ] or main_elements:
            if element.first >= selected_end:
                selected_parts += [*parts[element.first : element.end], None]
                selected_end = element.end
        return selected_parts if main_elements else self._without_link_blocks(parts)

    def _without_link_blocks(self, parts: list[str | None]) -> list[str | None]:
        """Drop blocks that contain links but no alphanumeric text outside those links."""
        in_link, link_end = [False] * len(parts), 0
        for element in self.elements:
            if (
                element.tag == "a"
                and element.first >= link_end
                and element.parent.tag != "h1"
            ):
                in_link[element.first : element.end] = [True] * (
                    element.end - element.first
                )
                link_end = element.end
        content_parts, first = [], 0
        for end in [position for position, part in enumerate(parts) if part is None]:
            non_link_text = "".join(
                parts[position]
                for position in range(first, end)
                if not in_link[position]
            )
            if not any(in_link[first:end]) or any(map(str.isalnum, non_link_text)):
                content_parts += parts[first : end + 1]
            first = end + 1
        return content_parts


def render(parts: list[str | None]) -> str:
    """Render the parts as plain text, with one line per non-empty block and whitespace collapsed to single spaces."""
    lines, block = [], []
    for part in parts:
        if part is not None:
            block.append(part)
        elif block:
            lines.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(filter(None, lines))
