"""Parse a web page into an outline of text blocks and their enclosing containers, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from itertools import batched
from typing import NamedTuple

# HTML elements, grouped by their role in text layout.
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_GROUP_TAGS = _CONTAINER_TAGS | frozenset("dl ol table ul".split())
_BLOCK_TAGS = _GROUP_TAGS | frozenset("""
    address blockquote caption dd details dialog dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li menu
    p pre summary tbody tfoot th thead tr
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICIT_TAGS = frozenset("body head html".split())
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Keywords that only describe layout, such as "list" in "comment-list".
_LAYOUT_WORDS = frozenset(
    "area articles bar block box buttons container form item links list posts section slot thread wrap wrapper".split()
)
_STATE_CLASS = re.compile(r"(?:has|is|no|with|tag|category)[-_]", re.IGNORECASE)
# In these elements, names like "header" or "comment" describe article content rather than boilerplate.
_TABLE_PART_TAGS = frozenset("caption tbody tfoot th thead tr".split())
_CODE_TAGS = ("code", "pre")

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|iframe)(?=[\s>]){_TAG_BODY}(?<!/)>.*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)({_TAG_BODY})>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_TAG_CACHE_SIZE = 10_000


class BoilerplateSignal(IntEnum):
    """Strength of the evidence that an element is boilerplate."""

    NONE = 0
    HINT = 1
    """A name combines a boilerplate keyword with unrecognized words, e.g. "related-work"."""
    NAME = 2
    """A name has a boilerplate keyword and otherwise only layout or content keywords, e.g. "related-posts"."""
    KIND = 3
    """The element is hidden, or its tag never contains an article."""


class TagAttributes(NamedTuple):
    """Features parsed from a start tag. `step` is the tag plus the lowercased `label` without page-specific digits."""

    tag: str
    label: str
    step: str
    mark: BoilerplateSignal
    id_mark: BoilerplateSignal
    content: bool
    main: bool


@dataclass(slots=True, eq=False)
class Box:
    """An element that groups text blocks, with counts of the links and non-link characters directly inside it."""

    traits: TagAttributes
    parent: Box | None
    mark: BoilerplateSignal = BoilerplateSignal.NONE
    in_article: bool = False
    follows_prose: bool = False
    prose_chars: int = 0
    links: int = 0
    has_headline: bool = False

    @property
    def is_container(self) -> bool:
        """Whether this box is a candidate article root. Descendants of an `article` element never are."""
        return (
            self.parent is None
            or self.traits.tag in _CONTAINER_TAGS
            and not self.parent.in_article
        )


class Outline(NamedTuple):
    boxes: list[Box]
    """Boxes in document order, so parents precede their children. The first is the page root."""
    blocks: list[tuple[Box, str]]


class _OpenElement(NamedTuple):
    tag: str
    box: Box
    muted: bool


class OutlineParser:
    """Reusable HTML outline parser that caches parsed start tags across pages."""

    def __init__(self) -> None:
        self._known_tags: dict[tuple[str, str], TagAttributes] = {}

    def read(self, html: str) -> Outline:
        root = Box(self._traits("body", ""), None)
        self._outline = Outline([root], [])
        self._open, self._depths, self._pieces = (
            [_OpenElement("", root, False)],
            Counter(),
            [],
        )

        leading_text, *parts = _MARKUP.split(html)
        self._text(leading_text)
        for _, closing_slash, name, attributes, text in batched(parts, 5):
            if closing_slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        return self._outline

    def _text(self, text: str) -> None:
        _, box, skip_text = self._open[-1]
        if skip_text:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append(text)
        if not self._depths["a"]:
            box.prose_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        elif tag == "br":
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in _IMPLICIT_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open[-1].tag)

        tag_attrs = self._traits(tag, attributes)
        _, box, skip_text = self._open[-1]
        signal = (
            self._mark(tag_attrs, box)
            if tag_attrs.mark or tag_attrs.id_mark
            else BoilerplateSignal.NONE
        )
        if tag in _GROUP_TAGS:
            box = Box(
                tag_attrs,
                box,
                signal,
                box.in_article or tag == "article",
                bool(box.parent and box.prose_chars),
            )
            self._outline.boxes.append(box)
        elif tag == "h1":
            # The headline is article content, even though the rest of the article's header is boilerplate.
            if "header" in box.traits.step and box.parent and box.parent.in_article:
                box = box.parent
            box.has_headline = True
        else:
            skip_text = skip_text or bool(signal)
            box.links += tag == "a"
        self._open.append(_OpenElement(tag, box, skip_text))
        self._depths[tag] += 1

    def _mark(self, tag_attrs: TagAttributes, parent: Box) -> BoilerplateSignal:
        """Resolve an element's boilerplate signal in context. A section's id may just be an anchor for its title."""
        is_table_part = (
            tag_attrs.tag in _TABLE_PART_TAGS
            or tag_attrs.tag == "td"
            and parent.in_article
        )
        if tag_attrs.mark < BoilerplateSignal.KIND and (
            is_table_part or any(self._depths[tag] for tag in _CODE_TAGS)
        ):
            return BoilerplateSignal.NONE
        is_anchor = tag_attrs.id_mark == BoilerplateSignal.HINT and (
            tag_attrs.tag == "section" or parent.in_article
        )
        return tag_attrs.mark if is_anchor else max(tag_attrs.mark, tag_attrs.id_mark)

    def _end(self, tag: str) -> None:
        """Close `tag` and any elements still open inside it. An inline end tag cannot close a block element."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._depths[tag] and (
            tag in _BLOCK_TAGS or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._outline.blocks.append((self._open[-1].box, text))
            self._pieces = []

    def _traits(self, tag: str, attributes: str) -> TagAttributes:
        if (tag, attributes) not in self._known_tags:
            if len(self._known_tags) >= _TAG_CACHE_SIZE:
                self._known_tags.clear()
            self._known_tags[tag, attributes] = _parse_tag_attributes(tag, attributes)
        return self._known_tags[tag, attributes]


def _parse_tag_attributes(tag: str, attributes: str) -> TagAttributes:
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    classes = sorted(
        name for name in values.get("class", "").split() if not _STATE_CLASS.match(name)
    )
    # Ignore ids on headings and inline elements: they are anchors named after the text, not the element's purpose.
    id_selector = (
        f"#{values['id']}"
        if values.get("id") and (tag in _GROUP_TAGS or tag == "p")
        else ""
    )
    label = "".join(f".{name}" for name in classes) + id_selector
    word_sets = [
        _split_identifier(name)
        for name in (*classes, values.get("role", ""), values.get("itemprop", ""))
    ]
    is_hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    return TagAttributes(
        tag=tag,
        label=label,
        step=tag + re.sub(r"\d+", "", label.lower()),
        mark=(
            BoilerplateSignal.KIND
            if is_hidden or tag in _BOILERPLATE_TAGS
            else max(map(_classify_boilerplate, word_sets))
        ),
        id_mark=_classify_boilerplate(_split_identifier(id_selector)),
        content=any(
            words & _CONTENT_WORDS and not _classify_boilerplate(words)
            for words in (*word_sets, _split_identifier(id_selector))
        ),
        main=tag == "main" or values.get("role") == "main",
    )


def _split_identifier(name: str) -> set[str]:
    return {
        word.lower()
        for word in re.findall(
            r"[A-Z]?[a-z]+|[A-Z]+", re.sub(r"[0-9a-f]*\d[0-9a-f]{4,}", "", name)
        )
    }


def _classify_boilerplate(words: set[str]) -> BoilerplateSignal:
    if words.isdisjoint(_BOILERPLATE_WORDS):
        return BoilerplateSignal.NONE
    return (
        BoilerplateSignal.HINT
        if words - _BOILERPLATE_WORDS - _LAYOUT_WORDS - _CONTENT_WORDS
        else BoilerplateSignal.NAME
    )
