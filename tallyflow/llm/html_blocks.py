"""Parse possibly malformed HTML into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements (no end tag), plus the document wrappers html, head and body.
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# End-tag patterns for elements that are skipped because their content is not page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style svg template textarea title".split()
}
# Elements that a start tag implicitly closes, innermost first, after closing any open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply share sharing side sidebar
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class names that describe a state or a topic, such as `has-sidebar` or `tag-cookies`.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<!--.*?(?:-->|\Z)
    |<[!?][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class ElementLabel(NamedTuple):
    """Element metadata derived from its start tag."""

    tag: str = ""
    name: str = ""
    is_furniture: bool = False
    is_header: bool = False


@dataclass(eq=False, repr=False)
class TagPath:
    """A group of elements that share the same sequence of labels from the root."""

    label: ElementLabel = ElementLabel()
    parent: "TagPath | None" = None
    n_elements: int = 0

    @property
    def tag(self) -> str:
        return self.label.tag


class TextBlock(NamedTuple):
    """Text between two block boundaries, with entities decoded and whitespace collapsed."""

    path: TagPath
    text: str
    link_chars: int


class Page(NamedTuple):
    blocks: list[TextBlock]
    """Text blocks in document order."""
    paths: list[TagPath]
    """Tag paths in topological order: root first, parents before children."""


def parse_page(html: str) -> Page:
    """Parse HTML into blocks and paths, distinguishing unnamed elements by their child block tags."""
    parser = _BlockParser(html)
    paths, path_by_element = {}, {None: None}
    for element in parser.elements:
        parent = path_by_element[element.parent]
        label = element.label
        path_key = parent, label, frozenset(() if label.name else element.child_tags)
        if path_key not in paths:
            paths[path_key] = TagPath(label, parent)
        path_by_element[element] = paths[path_key]
        paths[path_key].n_elements += 1
    blocks = [
        TextBlock(path_by_element[element], *content)
        for element, *content in parser.blocks
    ]
    return Page(blocks, list(paths.values()))


@dataclass(eq=False, repr=False)
class _Element:
    label: ElementLabel = ElementLabel()
    parent: "_Element | None" = None
    child_tags: set[str] = field(default_factory=set)


class _BlockParser:
    """Single-pass HTML parser that collects block-level `elements` and their text `blocks`."""

    def __init__(self, html: str):
        self.elements = [_Element()]
        self.blocks: list[tuple[_Element, str, int]] = []
        # Stack of open tags: (tag, its own or enclosing block element, whether text is suppressed).
        self._open = [("", self.elements[0], False)]
        self._open_counts = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in ("br", "hr"):
                self._end_block()
            elif is_end_tag:
                self._close(tag)
            elif tag in _SKIPPED_TAG_END_PATTERNS:
                if not attributes.endswith("/"):
                    pos = _SKIPPED_TAG_END_PATTERNS[tag].search(html, pos).start()
            elif tag and tag not in _VOID_TAGS:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        if raw and not self._open[-1][2]:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            if self._open_counts["a"]:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                (self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._close(tag)
            if "href" not in attributes.lower():
                return
        label = _label_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_block()
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1][1].label.tag == implied_tag:
                    self._close(implied_tag)
        _, parent, is_suppressed = self._open[-1]
        if tag in _BLOCK_TAGS:
            parent.child_tags.add(tag)
            self.elements.append(_Element(label, parent))
            self._open.append((tag, self.elements[-1], is_suppressed))
        else:
            self._open.append((tag, parent, is_suppressed or label.is_furniture))
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. Inline tags never close a block."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_counts[tag] and (
            tag in _BLOCK_TAGS or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return


def _label_element(tag: str, attributes: str) -> ElementLabel:
    if not attributes:
        return ElementLabel(tag, "", tag in _BOILERPLATE_TAGS, tag == "header")
    values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids: they are anchors generated from the text and do not indicate a role.
    name_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    )
    names = [values[key] for key in name_attributes if values.get(key)]
    words = set(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", " ".join(names))),
        )
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    return ElementLabel(
        tag,
        names[0] if names else "",
        is_boilerplate,
        tag == "header" or "header" in words,
    )
