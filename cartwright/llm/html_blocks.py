"""Split an HTML page into leaf text blocks and extract features from their ancestors and text."""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
CONTAINER_TAGS = frozenset(
    "article aside div footer form header main nav section td".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
ROOT_TAGS = frozenset("html head body".split())

# Open elements that each start tag implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a tag name, class, id or role that indicate an element's purpose.
BOILERPLATE_KEYWORDS = {
    "menu": (
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar toc"
    ),
    "header": "header masthead topbar",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget rail related recommended trending popular",
    "notice": "notice cookie cookies consent gdpr alert banner modal popup dialog paywall",
    "advert": "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo promotion",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment comments reply replies respond responses discussion",
    "extras": "share sharing social byline meta tags",
}
CONTENT_KEYWORDS = frozenset(
    "article main content post entry story body text prose".split()
)

NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
WRAPPER_TEXT_RATIO = 0.8
WORD_COUNT_BINS = (2, 4, 8, 16, 32, 64)
LINK_DENSITY_BINS = (0.01, 0.35, 0.7, 0.99)

_ROLE_BY_KEYWORD = {
    word: role for role, words in BOILERPLATE_KEYWORDS.items() for word in words.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:\S+[-_])?(?:has|with|without|no|tag|category)[-_]\S+"
)
_COPYRIGHT_PATTERN = re.compile(r"©|\(c\) \d|copyright [©(\d]", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class AncestorContext(NamedTuple):
    """Tags and boilerplate roles that a text block inherits from its ancestor elements."""

    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    in_content: bool = False


@dataclass(eq=False, slots=True)
class Container:
    """An element that groups a range of blocks, weighted by the plain text it directly contains.

    If the element introduces a boilerplate role, ``role_at`` is its line and column in the page.
    """

    tag: str
    parent: "Container | None"
    first: int
    role_at: tuple[int, int] | None = None
    end: float = float("inf")
    weight: float = 0.0

    def holds(self, block_index: int) -> bool:
        """Return whether the block is inside this container, at any depth."""
        return self.first <= block_index < self.end

    def outwards(self) -> Iterator["Container"]:
        """Yield this container and its ancestors, innermost first."""
        container = self
        while container:
            yield container
            container = container.parent


class TextBlock(NamedTuple):
    """A contiguous run of text with no block-level element inside it."""

    text: str
    tag: str
    link_share: float
    ancestry: AncestorContext
    container: Container


def parse_text_blocks(html: str | None) -> list[TextBlock]:
    """Return a page's visible text blocks, with entities decoded and whitespace collapsed."""
    blocks = _BlockParser().read(html or "")
    wrappers = _find_content_wrappers(blocks)
    return _BlockParser(wrappers).read(html) if wrappers else blocks


def extract_block_features(blocks: list[TextBlock]) -> list[list[str]]:
    """Return the feature names for each block."""
    if not blocks:
        return []
    candidates = (
        node
        for block in blocks
        for node in (block.container, block.container.parent)
        if node
    )
    top_container = max(candidates, key=lambda container: container.weight)
    content_blocks = [
        (index, block) for index, block in enumerate(blocks) if not block.ancestry.roles
    ]
    headline_index = next(
        (index for index, block in content_blocks if block.tag == "h1"), None
    )
    main_container = (
        top_container if headline_index is None else blocks[headline_index].container
    )
    landmark = next(
        (node for node in main_container.outwards() if node.tag in ("article", "main")),
        None,
    )
    block_features = []
    for index, (text, tag, link_density, ancestry, _) in enumerate(blocks):
        features = [
            *_ancestor_features(tag, ancestry),
            f"words:{bisect_right(WORD_COUNT_BINS, text.count(' ') + 1)}",
            f"links:{bisect_right(LINK_DENSITY_BINS, link_density)}",
            f"sentence:{text[-1] in '.!?。'}",
            f"heaviest:{top_container.holds(index)}",
        ]
        if landmark:
            features.append(f"leading_{landmark.tag}:{landmark.holds(index)}")
        if headline_index is not None:
            features.append(
                f"headline:{(index > headline_index) - (index < headline_index)}"
            )
            features.append(
                f"with_headline:{blocks[headline_index].container.holds(index)}"
            )
        if _COPYRIGHT_PATTERN.match(text):
            features.append("copyright_line")
        block_features.append(features)
    return block_features


def _find_content_wrappers(blocks: list[TextBlock]) -> set[tuple[int, int]]:
    """Locate boilerplate-like elements, such as forms, that wrap a headline and most of the text."""
    headlines = [block for block in blocks if block.tag == "h1"]
    if not headlines or not all(block.ancestry.roles for block in headlines):
        return set()
    text_offsets = list(accumulate((len(block.text) for block in blocks), initial=0))
    wrappers = set()
    for container in headlines[-1].container.outwards():
        text_length = (
            text_offsets[min(container.end, len(blocks))]
            - text_offsets[container.first]
        )
        if container.role_at and text_length >= WRAPPER_TEXT_RATIO * text_offsets[-1]:
            wrappers.add(container.role_at)
    return wrappers


class _Element(NamedTuple):
    tag: str
    block_tag: str
    ancestry: AncestorContext
    container: Container
    is_link: bool = False
    is_unseen: bool = False


class _BlockParser(HTMLParser):
    """Parse HTML into text blocks using a stack of open elements.

    Each element inherits its parent's state, so nesting depth adds no per-element cost.
    """

    def __init__(self, wrapper_positions: Collection[tuple[int, int]] = ()) -> None:
        super().__init__()
        self._roleless = wrapper_positions
        self.blocks: list[TextBlock] = []
        self._stack = [
            _Element("body", "body", AncestorContext(), Container("body", None, 0))
        ]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_length = 0

    def read(self, html: str) -> list[TextBlock]:
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat "<![" as the start of a comment, as browsers do. The base class would raise.
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ROOT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if _is_block(tag) and not self._stack[-1].is_unseen:
            self._end_block()
            self.handle_endtag("p")
        while self._stack[-1].block_tag in IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._stack[-1].block_tag)
        if tag in ("a", "p"):
            self.handle_endtag(tag)

        _, block_tag, ancestry, container, is_link, is_hidden = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        if _is_block(tag):
            names = " ".join(
                attributes[name] for name in NAMING_ATTRIBUTES if name in attributes
            )
            block_tag = tag
            child_context = _build_child_context(ancestry, tag, names)
            role_position = (
                self.getpos() if child_context.roles > ancestry.roles else None
            )
            if role_position not in self._roleless:
                ancestry = child_context
            if tag in CONTAINER_TAGS:
                container = Container(tag, container, len(self.blocks), role_position)
        is_link = is_link or (tag == "a" and "href" in attributes)
        is_hidden = is_hidden or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        self._stack.append(
            _Element(tag, block_tag, ancestry, container, is_link, is_hidden)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            element = self._stack[-1]
            if _is_block(closed_tag := element.tag) and not element.is_unseen:
                self._end_block()
            if closed_tag in CONTAINER_TAGS:
                element.container.end = len(self.blocks)
            self._open[closed_tag] -= 1
            self._stack.pop()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            if element.is_link:
                self._linked_length += len(data.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            _, tag, ancestry, container, *_ = self._stack[-1]
            link_density = min(1.0, self._linked_length / len(text))
            self.blocks.append(TextBlock(text, tag, link_density, ancestry, container))
            weight = 0.0 if ancestry.roles else len(text) * (1 - link_density)
            # A container with direct text acts as a paragraph, so its parent gets more of the weight.
            container.weight += weight
            if container.parent:
                container.parent.weight += weight * (
                    0.9 if tag in CONTAINER_TAGS else 0.5
                )
        self._pieces.clear()
        self._linked_length = 0


def _is_block(tag: str) -> bool:
    return tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


@lru_cache(maxsize=4096)
def _build_child_context(
    parent: AncestorContext, tag: str, names: str
) -> AncestorContext:
    """Build the context for an element's children, ignoring modifier classes like ``has-sidebar``."""
    tokens = {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            f"{tag} {_MODIFIER_CLASS_PATTERN.sub('', names)}"
        )
    }
    roles = {_ROLE_BY_KEYWORD[token] for token in tokens if token in _ROLE_BY_KEYWORD}
    is_content = not tokens.isdisjoint(CONTENT_KEYWORDS)
    if "header" in roles and (
        "article" in parent.tags or tokens & {"article", "entry", "post"}
    ):
        roles = roles - {"header"} | {"article_header"}
    # Ancestors of <main> wrap the whole page, so their roles are not inherited.
    inherited_roles = frozenset() if tag == "main" else parent.roles
    tags = (
        parent.tags | {tag}
        if tag in CONTAINER_TAGS or tag in ("li", "blockquote")
        else parent.tags
    )
    return AncestorContext(
        tags, inherited_roles | roles, parent.in_content or is_content
    )


@lru_cache(maxsize=4096)
def _ancestor_features(tag: str, ancestry: AncestorContext) -> tuple[str, ...]:
    tag_category = (
        "subheading"
        if tag in SUBHEADING_TAGS
        else "container" if tag in CONTAINER_TAGS else tag
    )
    features = ["block", f"tag:{tag_category}", f"furniture:{bool(ancestry.roles)}"]
    features += [f"in:{ancestor_tag}" for ancestor_tag in sorted(ancestry.tags)]
    features += [f"role:{role}" for role in sorted(ancestry.roles)]
    if "article_header" in ancestry.roles:
        features.append(f"article_header:{tag}")
    if ancestry.in_content and not ancestry.roles:
        features.append("named_content")
    return tuple(features)
