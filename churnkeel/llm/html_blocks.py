"""Split an HTML page into text blocks, each with a hash of its enclosing element subtree."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

from churnkeel.plans.tasks import pickle_module_by_value

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
_HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Tags, roles, and class or ID tokens that mark content as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice promo related share "
    "sidebar social sponsored".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_LAYOUT_HINT = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
# Matches numeric character references that are too long for Python to convert to an integer.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{1000,};?")

pickle_module_by_value(__name__)


class Block(NamedTuple):
    """A text block. ``slot`` hashes its element path; ``subtree`` hashes that path plus its markup and text."""

    text: str
    slot: int
    subtree: int
    in_article: bool
    furniture: bool


class _Element(NamedTuple):
    tag: str = ""
    slot: int = 0
    block_depth: int = 0
    unseen: bool = False
    furniture: bool = False
    article_level: int = 0
    article_header: bool = False


def _hash_text(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class _BlockParser(HTMLParser):
    """Lenient HTML parser that, like a browser, tolerates missing or unmatched end tags and any nesting depth."""

    def __init__(self):
        super().__init__()
        self.open = [_Element()]
        self.open_tags = Counter()
        self.blocks, self.texts, self.markup = [], [], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self.open[self.open[-1].block_depth].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        else:
            self.markup.append(tag)
        if tag == "br":
            self.texts.append(" ")
        if tag not in _VOID_TAGS:
            self.open.append(self._child(tag, dict(attrs)))
            self.open_tags[tag] += 1

    def _child(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self.open[-1]
        is_block = tag in _BLOCK_TAGS
        article_level = (
            2 if tag == "article" else int(tag == "main" or attrs.get("role") == "main")
        )
        boilerplate_markers = {tag} & _BOILERPLATE_TAGS
        if attrs and tag not in ("html", "body", "main"):
            names = " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role")
            ).lower()
            boilerplate_markers |= _BOILERPLATE_NAMES.intersection(
                re.findall("[a-z]+", _LAYOUT_HINT.sub("", names))
            )
        is_article_header = parent.article_level > 0 and boilerplate_markers == {
            "header"
        }
        return _Element(
            tag,
            (
                _hash_text(f"{tag} {attrs.get('class')}", parent.slot)
                if is_block and tag != "body"
                else parent.slot
            ),
            len(self.open) if is_block else parent.block_depth,
            parent.unseen
            or tag in _HIDDEN_TAGS
            or "hidden" in attrs
            or bool(boilerplate_markers and not is_block),
            parent.furniture or bool(boilerplate_markers and not is_article_header),
            max(article_level, parent.article_level),
            parent.article_header or is_article_header,
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif tag not in _HIDDEN_TAGS and self.open[-1].tag in _BLOCK_TAGS:
            return
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.texts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self.texts and (text := " ".join("".join(self.texts).split())):
            element = self.open[self.open[-1].block_depth]
            self.blocks.append(
                (text, element, _hash_text(f"{self.markup}{text}", element.slot))
            )
        self.texts, self.markup = [], []


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    A block is flagged as boilerplate (``furniture``) if its markup indicates so, or if the page has an article
    and the block is outside it. Within an article's header, only the ``h1`` headline counts as content.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    max_level = max(
        (
            element.article_level
            for _, element, _ in parser.blocks
            if not element.furniture
        ),
        default=0,
    )
    return [
        Block(
            text,
            element.slot,
            subtree,
            element.article_level == max_level > 0,
            element.furniture
            or element.article_level < max_level
            or (element.article_header and element.tag != "h1"),
        )
        for text, element, subtree in parser.blocks
    ]
