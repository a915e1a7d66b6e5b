"""Synthetic labelled pages that supplement crawled training data with common page layouts.

Pages are generated randomly from typical markup and populated with filler words.
"""

import random
from collections.abc import Iterator

FILLER_WORDS = (
    "amber brook cedar dune ember fern grove heath inlet juniper knoll lagoon".split()
)

# Typical opening tags for each boilerplate role.
BOILERPLATE_TAGS = {
    "menu": ("nav", 'div class="menu"', 'div id="navbar"', 'div class="breadcrumb"'),
    "header": ("header", 'div id="header"', 'div class="masthead"'),
    "footer": ("footer", 'div class="site-footer"', 'div role="contentinfo"'),
    "sidebar": ("aside", 'div id="sidebar"', 'section class="related-posts"'),
    "notice": ('div class="cookie-notice"', 'div role="alert"', 'p class="notice"'),
    "advert": ('div class="ad"', 'div class="sponsored-content"', 'p class="promo"'),
    "form": ("form", 'div class="newsletter"', 'form class="search"'),
    "comments": (
        'section id="comments"',
        'div class="comment-list"',
        'div id="replies"',
    ),
    "extras": ('div class="share"', 'p class="byline"', 'div class="post-tags"'),
}
ROLES_BEFORE_ARTICLE = ("notice", "header", "menu", "advert", "sidebar", "form")
ROLES_INSIDE_ARTICLE = ("advert", "sidebar", "form", "extras", "notice", "menu")
ROLES_AFTER_ARTICLE = (
    "extras",
    "comments",
    "form",
    "sidebar",
    "advert",
    "footer",
    "notice",
)

# Elements that wrap an article, outermost first.
ARTICLE_WRAPPERS = (
    ("article",),
    ("main",),
    ("main", "article"),
    ('div id="content"',),
    ('div class="main"', 'div class="post"'),
    ('section class="story"',),
    ("div", "div"),
    ("div",),
    ("table", "tr", "td"),
    (),
)
GENERIC_WRAPPERS = ARTICLE_WRAPPERS[-4:]


def generate_example_pages(num_pages: int = 600) -> Iterator[tuple[str, str]]:
    """Generate deterministic ``(html, main_text)`` pairs, with one line of main text per block."""
    return (_PageGenerator(random.Random(seed)).page() for seed in range(num_pages))


class _PageGenerator:
    """Generator for a single synthetic page.

    About a quarter of pages have no semantic tags or attributes, which forces the model to rely on
    text and structure.
    """

    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._is_named = rng.random() < 0.75
        self._named_share = self._is_named * rng.choice([1.0, 1.0, 0.8, 0.3])
        self._paragraph = rng.choice(["p", "p", "p", "div"])
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        rng = self._chance
        wrappers = rng.choice(ARTICLE_WRAPPERS if self._is_named else GENERIC_WRAPPERS)
        role_prob = rng.choice([0.0, 0.3, 0.6, 0.6, 0.9])
        before = [
            self._furniture(role)
            for role in ROLES_BEFORE_ARTICLE
            if rng.random() < role_prob
        ]
        after = [
            self._furniture(role)
            for role in ROLES_AFTER_ARTICLE
            if rng.random() < role_prob
        ]
        html = self._article()
        for wrapper in reversed(wrappers):
            if self._is_named and rng.random() < 0.3:
                html += self._furniture(
                    rng.choice(["comments", "footer"]), is_named=True
                )
            html = _render_element(wrapper, html)
        return _render_element("body", "".join([*before, html, *after])), "\n".join(
            self._main
        )

    def _article(self) -> str:
        rng = self._chance
        headline = self._main_block("h1", 2, 12) if rng.random() < 0.8 else ""
        if headline and self._is_named and rng.random() < 0.25:
            byline = _render_element("p", self._words(2, 7))
            headline = _render_element('header class="entry-header"', headline + byline)
        parts = [self._part() for _ in range(rng.randint(0, 9))]
        parts.append(
            self._main_block(self._paragraph, 1 if self._named_share == 1 else 20, 90)
        )
        rng.shuffle(parts)
        if rng.random() < 0.2:
            parts = [
                _render_element(rng.choice(["section", "div"]), part) for part in parts
            ]
        body = "".join(parts)
        return headline + (_render_element("div", body) if rng.random() < 0.3 else body)

    def _part(self) -> str:
        rng = self._chance
        match rng.choice(
            ["heading", "list", "quote", "table", "line", "break", *["text"] * 5]
        ):
            case "heading":
                return self._main_block(rng.choice(["h2", "h3"]), 1, 8)
            case "list":
                items = (
                    self._main_block("li", 1, 20) for _ in range(rng.randint(2, 5))
                )
                return _render_element(rng.choice(["ul", "ol"]), "".join(items))
            case "quote":
                tag = rng.choice(["blockquote", "pre", "div", "figcaption", "dd"])
                return self._main_block(tag, 4, 60)
            case "table":
                cells = (self._main_block(tag, 1, 5) for tag in ("th", "td", "td"))
                return _render_element("table", _render_element("tr", "".join(cells)))
            case "line":
                return self._main_block(self._paragraph, 1, 8)
            case "break" if self._is_named:
                return self._furniture(rng.choice(ROLES_INSIDE_ARTICLE), is_named=True)
            case "break":
                return _render_element("div", self._links(2, 8))
        return self._main_block(self._paragraph, 8, 120)

    def _main_block(self, tag: str, fewest: int, most: int) -> str:
        text = self._words(fewest, most, stop_chance=0.2 if tag[0] in "ht" else 0.85)
        self._main.append(text)
        first, _, rest = text.partition(" ")
        has_link = rest.count(" ") > 3 and self._chance.random() < 0.2
        return _render_element(
            tag, f'<a href="/">{first}</a> {rest}' if has_link else text
        )

    def _furniture(self, role: str, is_named: bool = False) -> str:
        rng = self._chance
        is_named = is_named or rng.random() < self._named_share
        opening_tag = rng.choice(
            BOILERPLATE_TAGS[role] if is_named else ("div", "div", "section", "td")
        )
        if opening_tag.startswith("p "):
            return _render_element(opening_tag, self._words(3, 30))
        return _render_element(
            opening_tag, self._furnishing(role, most=120 if is_named else 45)
        )

    def _furnishing(self, role: str, most: int) -> str:
        rng = self._chance
        heading = _render_element(
            rng.choice(["h2", "h3", "h4"]), self._words(1, 3, stop_chance=0)
        )
        text = self._words(3, most)
        paragraph = _render_element("p", text)
        match role:
            case "menu" | "extras":
                return self._links(1, 2)
            case "header":
                site_name = _render_element(
                    rng.choice(["h1", "div", "div", "p"]), self._words(1, 3, 0)
                )
                return site_name + rng.choice(["", paragraph, self._links(1, 2)])
            case "sidebar":
                return heading + rng.choice([paragraph, self._links(2, 10)])
            case "footer":
                return rng.choice([f"© {text}", paragraph + self._links(1, 2), text])
            case "comments":
                wrapper = rng.choice(["div", "li", "article"])
                comments = (
                    _render_element("div", self._words(1, 3, 0))
                    + _render_element("p", self._words(3, most))
                    for _ in range(rng.randint(1, 5))
                )
                return rng.choice(["", heading]) + "".join(
                    _render_element(wrapper, comment) for comment in comments
                )
        return rng.choice(
            [text, paragraph, f'{text} <a href="/">{self._words(1, 3, 0)}</a>']
        )

    def _links(self, fewest: int, most: int) -> str:
        num_links = self._chance.randint(2, 7)
        links = [
            _render_element('a href="/"', self._words(fewest, most, 0.1))
            for _ in range(num_links)
        ]
        if self._chance.random() < 0.3:
            return " | ".join(links)
        return _render_element(
            "ul", "".join(_render_element("li", link) for link in links)
        )

    def _words(self, fewest: int, most: int, stop_chance: float = 0.7) -> str:
        words = self._chance.choices(FILLER_WORDS, k=self._chance.randint(fewest, most))
        # Blocks are labelled by matching their text, so add a random number to avoid collisions.
        suffix = f"{self._chance.randrange(10**4)}{'.' * (self._chance.random() < stop_chance)}"
        return " ".join(words) + suffix


def _render_element(opening_tag: str, content: str) -> str:
    return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"
