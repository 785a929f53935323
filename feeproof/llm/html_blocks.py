"""Parse a web page into flat text blocks and extract features that distinguish article content from boilerplate."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Matches a comment, declaration or tag. Unterminated markup runs to the end of the page, so no text is scanned twice.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?
          |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_REFERENCE = re.compile(r"&#(0*+)(\d{0,8})\d*")

# HTML element categories: void (no content), raw text (content is not markup), skipped (never extracted) and inline.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_END_PATTERNS = {
    name: re.compile(f"</{name}(?![^\\s/>])", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
SKIPPED_TAGS = set(
    "audio button canvas datalist math object select svg template video".split()
)
INLINE_TAGS = SKIPPED_TAGS | set(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Maps a start tag to the open elements it implicitly closes, unless another block element lies between them.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, and keywords in class names, IDs and roles, that mark article content or the surrounding boilerplate.
ARTICLE_NAMES = set("article content entry main post story".split())
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = set(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer footer header login masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply search share sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
# Class names with these prefixes describe the surrounding layout or the topic, not the element itself.
MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

LINK, HIDDEN, HEADING, ARTICLE, FURNITURE = (2**bit for bit in range(5))

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "in_article",
    "beside_article",
)


class Block(NamedTuple):
    """The text between two block-level tags, with its word count, link density and markup context flags."""

    text: str
    words: int
    link_density: float
    context: int


def parse_blocks(page: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed. Accepts any string."""
    blocks, parts, link_chars, context = [], [], 0, 0
    for text, fragment_context in _iter_text_fragments(page):
        if text is not None:
            text = _decode_entities(text) if "&" in text else text
            parts.append(text)
            link_chars += len("".join(text.split())) if fragment_context & LINK else 0
            context = fragment_context
        elif parts:
            if words := "".join(parts).split():
                text = " ".join(words)
                blocks.append(
                    Block(
                        text,
                        len(words),
                        link_chars / (len(text) - len(words) + 1),
                        context,
                    )
                )
            parts, link_chars = [], 0
    return blocks


def extract_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return a feature vector for each block of a page, in `FEATURES` order."""
    sentinel = Block("", 0, 0.0, 0)
    has_article = any(
        block.context & (ARTICLE | FURNITURE) == ARTICLE for block in blocks
    )
    return [
        (
            *(
                value
                for neighbour in (block, prev_block, next_block)
                for value in (neighbour.words, neighbour.link_density)
            ),
            *(bool(block.context & flag) for flag in (HEADING, FURNITURE, ARTICLE)),
            has_article and not block.context & ARTICLE,
        )
        for prev_block, block, next_block in zip(
            [sentinel, *blocks], blocks, [*blocks[1:], sentinel]
        )
    ]


class _OpenElements:
    """A stack of open HTML elements that tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        # Each entry is (tag name, context flags, depth of the nearest block element, which may be the element itself).
        self._stack = [("", 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)

    @property
    def context(self) -> int:
        return self._stack[-1][1]

    @property
    def _block(self) -> tuple[str, int, int]:
        return self._stack[self._stack[-1][2]]

    def open(self, name: str, attributes: str) -> None:
        if name == "a":
            self.close("a")
        elif name not in INLINE_TAGS and not self.context & ~self._block[1] & HIDDEN:
            tags_to_close = IMPLIED_END_TAGS.get(name, ())
            while self._block[0] == "p" or self._block[0] in tags_to_close:
                self.close(self._block[0])
        if name not in VOID_TAGS and not (
            name in SKIPPED_TAGS and attributes.endswith("/")
        ):
            depth = len(self._stack)
            self._depths[name].append(depth)
            inner_context = _element_context(name, attributes, self.context)
            self._stack.append(
                (
                    name,
                    inner_context,
                    self._stack[-1][2] if name in INLINE_TAGS else depth,
                )
            )

    def close(self, name: str) -> None:
        depths = self._depths.get(name)
        if depths and (
            name not in INLINE_TAGS
            or name in SKIPPED_TAGS
            or name == "a"
            or depths[-1] > self._stack[-1][2]
        ):
            for _ in range(len(self._stack) - depths[-1]):
                self._depths[self._stack.pop()[0]].pop()


def _iter_text_fragments(page: str) -> Iterator[tuple[str | None, int]]:
    """Yield each visible text fragment with its context flags, and `(None, 0)` at each block boundary."""
    elements, position = _OpenElements(), 0
    while position < len(page):
        tag = MARKUP.search(page, position)
        stop = tag.start() if tag else len(page)
        if stop > position and not elements.context & HIDDEN:
            yield page[position:stop], elements.context
        position = tag.end() if tag else stop
        if not tag or not tag[2]:
            continue
        name = tag[2].lower()
        if name in RAW_TEXT_END_PATTERNS:
            if not tag[1]:
                end_tag = RAW_TEXT_END_PATTERNS[name].search(page, position)
                position = end_tag.start() if end_tag else len(page)
            continue
        if name == "br":
            yield " ", elements.context
        elif name not in INLINE_TAGS and not elements.context & HIDDEN:
            yield None, 0
        if tag[1]:
            elements.close(name)
        else:
            elements.open(name, tag[3])
    yield None, 0


def _element_context(name: str, attributes: str, parent_context: int) -> int:
    """Derive an element's context flags from its tag name, attributes and parent context."""
    attrs = (
        {key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attributes)}
        if attributes
        else {}
    )
    if name in ("html", "body"):
        return parent_context
    if (
        name in SKIPPED_TAGS
        or "hidden" in attrs
        or ("style" in attrs and INVISIBLE_STYLE.search(attrs["style"]))
    ):
        return parent_context | HIDDEN
    tokens = [
        token
        for key in ("class", "id", "role")
        if key in attrs
        for token in attrs[key].split()
    ]
    keywords = {
        part.lower()
        for token in tokens
        if not token.startswith(MODIFIER_PREFIXES)
        for part in NAME_PART.findall(token)
    }
    if name in INLINE_TAGS:
        return parent_context | (LINK if name == "a" and "href" in attrs else 0)
    if name == "main" or attrs.get("role") == "main":
        return parent_context & ~FURNITURE | ARTICLE
    boilerplate_markers = keywords & BOILERPLATE_NAMES | {name} & BOILERPLATE_TAGS
    # A header inside an article holds its title, so it is not boilerplate.
    if boilerplate_markers and not (
        boilerplate_markers == {"header"} and parent_context & ARTICLE
    ):
        return parent_context | FURNITURE
    if name in HEADING_TAGS:
        return parent_context | HEADING
    return parent_context | (
        ARTICLE if name == "article" or keywords & ARTICLE_NAMES else 0
    )


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, already past the maximum code point.
        return html.unescape(
            OVERLONG_REFERENCE.sub(lambda match: f"&#{match[2] or match[1][:1]}", text)
        )
