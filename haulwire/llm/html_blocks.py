"""Parse HTML into leaf blocks (runs of visible text between block-level tags) and extract features for each."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout behaviour.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Page regions and the keywords that commonly identify them in tags, classes, ids and roles.
CONTENT_REGION = "content"
REGION_WORDS = {
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "header": "head header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "advert": "ad ads advert advertisement adverts banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion feedback replies reply respond responses",
    "extras": "byline meta share sharing social tags",
    CONTENT_REGION: "article body content entry main post story text",
}
_REGION_BY_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's context or topic rather than the element itself.
_CLASS_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_BOILERPLATE_PATTERN = re.compile(
    "©|cookies|privacy policy|subscribe|sign up|log in|advertisement|sponsored|share this"
)
_BOILERPLATE_MAX_CHARS = 200

# Link types: a block's structural relationship to the previous block.
FIRST, SIBLING, ELSEWHERE = range(3)


class Block(NamedTuple):
    """A block's text, feature names and relationship to the previous block."""

    text: str
    features: list[str]
    link: int


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    tags: frozenset[str]
    regions: frozenset[str]
    nearest_region: str
    first_block: int
    end_block: int = 0


class _TextRun(NamedTuple):
    text: str
    link_share: float
    element: _Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the leaf blocks in document order, with character references decoded and whitespace collapsed.

    A ``<br>`` ends a block. Scripts, styles, controls and hidden elements are skipped. Missing and unmatched end tags
    are tolerated.
    """
    parser = _BlockParser()
    # HTMLParser rejects overlong character references and "<![". Browsers read them as U+FFFD and as a comment.
    parser.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html).replace(
            "<![", "<!-["
        )
    )
    parser.close()
    runs = parser.runs
    containers = [_get_container(run) for run in runs]
    scores = Counter()
    for run, container in zip(runs, containers):
        scores[container] += (
            len(run.text)
            * (1 - run.link_share)
            * (0.001 if run.element.regions - {CONTENT_REGION} else 1)
        )
    main_container = max(scores, key=scores.get, default=None)
    headline_indices = [
        i
        for i, run in enumerate(runs)
        if run.element.tag == "h1" and i < main_container.end_block
    ]
    headline_container = containers[headline_indices[-1]] if headline_indices else None

    blocks = []
    for i, (run, container) in enumerate(zip(runs, containers)):
        text, element = run.text, run.element
        relative_position = _place(i, main_container)
        link_density_feature = f"links:{round(3 * run.link_share)}"
        features = [
            *(f"in:{tag}" for tag in element.tags),
            *(f"region:{region}" for region in element.regions),
            *(f"apart:{region}" for region in element.regions - main_container.regions),
            f"nearest:{element.nearest_region}",
            f"tag:{element.tag}",
            f"richest:{relative_position}",
            f"richest:{relative_position},tag:{element.tag}",
            f"richest:{relative_position},{link_density_feature}",
            f"headed:{_place(i, headline_container)}",
            f"directly:{container is main_container},{container is headline_container}",
            f"length:{min(len(text).bit_length(), 10)}",
            f"sentence:{text[-1] in '.!?…。'}",
            f"tag:{element.tag},{link_density_feature}",
        ]
        if headline_indices and i == headline_indices[-1]:
            features += [
                "headline",
                f"headline:{min(max(main_container.first_block - i, 0), 4)}",
            ]
        if len(text) <= _BOILERPLATE_MAX_CHARS and _BOILERPLATE_PATTERN.search(
            text.lower()
        ):
            features.append(
                f"stock_phrase:{container is main_container and element.tag == 'p'}"
            )
        link = SIBLING if container is containers[i - 1] else ELSEWHERE
        blocks.append(Block(text, features, link if i else FIRST))
    return blocks


def _get_container(run: _TextRun) -> _Element:
    """Return a block's container: its own element if that has multiple blocks or is the root, otherwise the parent."""
    element = run.element
    return (
        element
        if element.end_block - element.first_block > 1
        else element.parent or element
    )


def _place(block_index: int, element: _Element | None) -> str:
    if element is None:
        return "none"
    return (
        "before"
        if block_index < element.first_block
        else "inside" if block_index < element.end_block else "after"
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    """Collects visible text runs. Only block elements are tracked on the stack, to tolerate misnested inline tags."""

    def __init__(self) -> None:
        super().__init__()
        self.runs: list[_TextRun] = []
        self._open = [_Element("body", None, frozenset(), frozenset(), "", 0)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._link_owner: _Element | None = None
        self._hidden_tag = ""
        self._hidden_depth = 0
        self._hidden_owner = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "body"):
            if tag in ("br", "hr") and not self._hidden_owner:
                self._end_run()
            return
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            self._push(tag, attributes)
        elif tag == "a" and "href" in attributes:
            self._link_owner = self._open[-1]
        if self._hidden_owner:
            self._hidden_depth += tag == self._hidden_tag
        elif tag in _NON_CONTENT_TAGS or _is_hidden(attributes):
            self._hidden_tag, self._hidden_depth, self._hidden_owner = (
                tag,
                1,
                self._open[-1],
            )

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_owner = None
        if self._hidden_owner and tag == self._hidden_tag:
            self._hidden_depth -= 1
            if not self._hidden_depth:
                self._hidden_owner = None

    def handle_data(self, data: str) -> None:
        if not self._hidden_owner:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._link_owner else 0

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        self._end_run()
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        words = (
            [
                tag,
                *map(
                    str.lower,
                    _IDENTIFIER_WORD_PATTERN.findall(
                        _CLASS_MODIFIER_PATTERN.sub("", names)
                    ),
                ),
            ]
            if names
            else [tag]
        )
        regions = {_REGION_BY_WORD[word] for word in words if word in _REGION_BY_WORD}
        parent = self._open[-1]
        nearest = min(
            regions - {CONTENT_REGION} or regions, default=parent.nearest_region
        )
        self._open.append(
            _Element(
                tag,
                parent,
                parent.tags | {tag},
                parent.regions | regions,
                nearest,
                len(self.runs),
            )
        )
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_run()
        element = self._open.pop()
        element.end_block = len(self.runs)
        self._open_tags[element.tag] -= 1
        if element is self._link_owner:
            self._link_owner = None
        if element is self._hidden_owner:
            self._hidden_owner = None
        return element.tag

    def _end_run(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.runs.append(
                    _TextRun(text, min(self._link_chars / len(text), 1), self._open[-1])
                )
            self._parts, self._link_chars = [], 0
