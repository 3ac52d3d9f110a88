"""Parse an HTML page into hashed subtrees and extract its main text by removing boilerplate."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags grouped by purpose.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header"
    " hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_ALWAYS_KEPT_TAGS = _PROSE_TAGS | {"article"}
_INDICATOR_TAGS = frozenset("article form h1 p".split())
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1\b[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_NAMING_ATTRIBUTES = re.compile(
    r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Containers that a class, id or role can flag as boilerplate. Excludes headings, cells and inline tags.
_CONTAINER_TAGS = frozenset(
    "center details div dl figure ol p section table ul".split()
)
# Words in class, id and role values that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related replies"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
# Words that appear alongside boilerplate words but only describe position or layout.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container global inner left links list main outer"
    " page panel posts primary right secondary section signup site slot top unit wrapper".split()
)
_HIDDEN = re.compile(r"""\shidden(?![\w-])|display\s*:\s*none""", re.IGNORECASE)
_QUOTED_ATTRIBUTE = re.compile(
    r"""\b(?!style)\w+\s*=\s*(?:"[^"]*"|'[^']*')""", re.IGNORECASE
)


class Element:
    """An HTML element spanning the page's text fragments from ``start`` to ``end`` (exclusive).

    A container with a boilerplate class, id or role has a ``slot``: the hash of its tag and that name.
    """

    def __init__(self, tag: str, attributes: str, parent: "Element | None", start: int):
        naming_attrs = (
            _NAMING_ATTRIBUTES.findall(attributes.lower()) if attributes else []
        )
        self.tag = tag
        self.parent = parent
        self.start = start
        self.end = start
        self.article = self if tag == "article" else parent and parent.article
        self.main = self if tag == "main" else parent and parent.main
        self.prose = bool(self.article) or (tag in _PROSE_TAGS and not naming_attrs)
        self.furniture = _is_boilerplate(
            tag, attributes, bool(self.article or self.main)
        )
        boilerplate_names = (
            _find_boilerplate_names(naming_attrs)
            if naming_attrs and tag in _CONTAINER_TAGS
            else {}
        )
        self.slot = (
            _digest([tag, *boilerplate_names.values()]) if boilerplate_names else None
        )
        # Ids are often generated from headings, whereas classes and roles come from the template.
        self.styled = bool(boilerplate_names.keys() - {"id"})
        # Exclude forms, which can wrap an entire page.
        is_aside = self.furniture and tag != "form"
        self.aside = is_aside or bool(parent and parent.aside)
        self.doubted = bool(boilerplate_names) or bool(parent and parent.doubted)
        self.chars = self.link_chars = self.links = self.digest = 0
        self.content, self.held_tags = [tag], set()


class Page:
    """A page's block elements and text in order. Malformed markup is handled as a browser would."""

    def __init__(self, html: str):
        # None marks a block boundary.
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", None, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

        offset = 0
        for match in _MARKUP.finditer(html):
            if match.start() > offset:
                self._text(html[offset : match.start()])
            offset = match.end()
            _, closing, tag, attributes = match.groups()
            if tag and closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._text(html[offset:])
        self._close_from(1)

    def subtrees(self) -> set[int]:
        """Return the subtree hashes (over tags and text) and slot hashes of all non-empty blocks."""
        blocks = [element for element in self.elements if element.tag in _BLOCK_TAGS]
        return {block.digest for block in blocks} | {
            block.slot for block in blocks if block.slot
        }

    def main_text(self, template: Mapping[int, bool]) -> tuple[str, int]:
        """Return the main text, one block per line, and the number of template subtrees removed.

        ``template`` maps each recurring hash to whether it is frequent enough to remove from prose.
        Frequency cannot detect boilerplate that varies between pages, or any on a site with few
        pages. Landmarks, hidden elements and link lists are therefore removed too, as are containers
        with boilerplate names if a second signal confirms it. All other prose is kept, wherever it is.
        """
        anchor, anchor_path = self._anchor(), set()
        content_root = anchor and (anchor.article or anchor.main)
        ancestor = anchor
        while ancestor:
            anchor_path.add(ancestor)
            ancestor = ancestor.parent

        pieces = list(self.pieces)
        n_template_subtrees = 0
        deleted_from = len(self.pieces)
        if content_root and (anchor.tag == "h1" or not self._is_minor(content_root)):
            pieces = self._without_loose_text(content_root)
        # Elements are stored in post-order, so iterating in reverse visits parents before children.
        for element in reversed(self.elements):
            if element.start >= deleted_from:
                continue
            is_prose = element.prose or element in anchor_path
            is_template = element.digest in template and (
                template[element.digest] or not is_prose
            )
            if is_template or (
                element not in anchor_path
                and self._surrounds(element, content_root, template)
            ):
                pieces[element.start : element.end] = [""] * (
                    element.end - element.start
                )
                n_template_subtrees = n_template_subtrees + is_template
                deleted_from = element.start

        blocks, block = [], []
        for piece in [*pieces, None]:
            if piece is not None:
                block.append(piece)
            elif block:
                blocks.append(" ".join("".join(block).split()))
                block = []
        return "\n".join(filter(None, blocks)), n_template_subtrees

    def _anchor(self) -> Element | None:
        """Return the element most likely to be main content. Ties go to the first one closed."""

        def rank(element: Element) -> tuple:
            region = element.article or element.main
            return (
                not element.doubted,
                element.tag == "h1",
                bool(region),
                (region or element).chars,
            )

        candidates = [
            element
            for element in self.elements
            if element.tag in ("h1", "main")
            or (element.tag == "article" and not element.doubted)
        ]
        return max(
            (candidate for candidate in candidates if not candidate.aside),
            key=rank,
            default=None,
        )

    def _without_loose_text(self, content_root: Element) -> list[str | None]:
        """Return the text fragments, blanking those outside ``content_root`` unless tagged as prose."""
        pieces = [piece and "" for piece in self.pieces]
        kept_from = len(pieces)
        for element in reversed(self.elements):
            if element.start < kept_from and (
                element is content_root or element.tag in _ALWAYS_KEPT_TAGS
            ):
                pieces[element.start : element.end] = self.pieces[
                    element.start : element.end
                ]
                kept_from = element.start
        return pieces

    def _surrounds(
        self, element: Element, content_root: Element | None, template: Mapping
    ) -> bool:
        """Return whether the markup identifies the element as boilerplate."""
        if element.furniture:
            is_title_and_lead = {"h1", "p"} <= element.held_tags and not element.links
            return not (element.tag == "header" and is_title_and_lead)
        in_content = (
            bool(content_root)
            and content_root.start <= element.start
            and element.end <= content_root.end
        )
        link_density = element.link_chars / element.chars
        if (
            element.links > 1
            and link_density > 0.8
            and not (in_content and element.article)
        ):
            return True
        return bool(element.slot) and (
            element.slot in template
            or link_density > 0.3
            or bool(content_root and not in_content)
            or not element.held_tags.isdisjoint(("article", "form"))
            or (element.styled and self._is_minor(element))
        )

    def _is_minor(self, element: Element) -> bool:
        return element.chars < self._open[0].chars / 2

    def _text(self, raw: str) -> None:
        text = unescape(raw) if "&" in raw else raw
        self.pieces.append(text)
        if stripped := text.strip():
            current = self._open[-1]
            current.content.append(stripped)
            current.chars += len(stripped)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = (
                ("p", *_IMPLIED_END_TAGS.get(tag, ())) if tag != "br" else ()
            )
            while self._open[self._block_depths[-1]].tag in tags_to_close:
                self._close_from(self._block_depths[-1])
            self.pieces.append(None)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        if tag in _BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._depths[tag].append(len(self._open))
        self._open.append(Element(tag, attributes, self._open[-1], len(self.pieces)))

    def _end_tag(self, tag: str) -> None:
        depths = self._depths[tag]
        if depths and (tag in _BLOCK_TAGS or depths[-1] > self._block_depths[-1]):
            self._close_from(depths[-1])
        elif tag in _BLOCK_TAGS:
            self.pieces.append(None)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            element.end = len(self.pieces)
            if element.tag in _BLOCK_TAGS:
                self._block_depths.pop()
                self.pieces.append(None)
            if not element.chars:
                continue
            if element.tag == "a":
                element.links, element.link_chars = 1, element.chars
            element.digest = _digest(element.content)
            self.elements.append(element)
            parent = element.parent
            parent.content.append(str(element.digest))
            parent.chars += element.chars
            parent.links += element.links
            parent.link_chars += element.link_chars
            parent.held_tags |= element.held_tags
            if element.tag in _INDICATOR_TAGS:
                parent.held_tags.add(element.tag)


def _digest(parts: Iterable[str]) -> int:
    return xxh3_64_intdigest("\0".join(parts).encode(errors="replace")) >> 1


def _is_boilerplate(tag: str, attributes: str, in_content_region: bool) -> bool:
    if tag in ("html", "body"):
        return False
    if attributes and _HIDDEN.search(_QUOTED_ATTRIBUTE.sub("", attributes)):
        return True
    # Keep headers inside an article, since they contain its titles.
    return tag in _BOILERPLATE_TAGS and not (tag == "header" and in_content_region)


def _find_boilerplate_names(naming_attrs: list[tuple[str, str]]) -> dict[str, str]:
    """Map attributes to names made up solely of boilerplate words, ignoring layout words (not "has-sidebar")."""
    matches = {}
    for attribute, value in naming_attrs:
        for name in value.split():
            words = set(re.findall("[a-z]+", name)) - _LAYOUT_WORDS
            if words and words <= _BOILERPLATE_WORDS:
                matches[attribute] = " ".join(sorted(words))
    return matches
