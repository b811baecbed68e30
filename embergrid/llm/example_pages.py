"""A small labelled dataset of synthetic web pages, for users without their own training data.

The words are filler: the block classifier only uses counts, link densities and page structure.
Each page uses one of four markup styles: semantic HTML elements, descriptive class names,
anonymous containers, or no containers at all.
"""

import random

SCHEMA = "html string, main_text string"

_SEMANTIC, _NAMED, _BARE, _FLAT = _HABITS = ("semantic", "named", "bare", "flat")
# Maps each page section to its tag in semantic markup and its class in named markup.
_PAGE_SECTIONS = {
    "story": ("article", "post"),
    "title": ("header", "entry-header"),
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "ad"),
    "comments": (None, "comments"),
}


def generate_example_pages(n_pages: int = 800, seed: int = 0) -> list[tuple[str, str]]:
    """Generate :data:`SCHEMA` rows: a page's HTML and its article text, one block per line."""
    rng = random.Random(seed)
    return [
        _PageGenerator(rng, _HABITS[i % len(_HABITS)]).write() for i in range(n_pages)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random, markup_style: str):
        self._draws, self._habit = rng, markup_style
        self._article: list[str] = []

    def write(self) -> tuple[str, str]:
        before, article, after = (
            self._flat_body() if self._habit == _FLAT else self._nested_body()
        )
        body = self._some(lambda: before) + article + self._some(lambda: after)
        if self._chance(0.5):
            body = f"<div>{body}</div>"
        return f"<html><body>{body}</body></html>", "\n".join(self._article)

    def _flat_body(self) -> tuple[str, str, str]:
        def generate_boilerplate() -> list[str]:
            paragraph = self._some(lambda: self._text("p", 1, 12))
            return [self._links(), paragraph, self._some(self._links)]

        article = self._content("h1", 2, 14)
        article += "".join(self._passage() for _ in range(self._draws.randint(3, 12)))
        return (
            "".join(reversed(generate_boilerplate())),
            article,
            "".join(generate_boilerplate()),
        )

    def _nested_body(self) -> tuple[str, str, str]:
        before = self._some(self._header, self._menu, self._notice, self._advert)
        article = self._story()
        after = self._some(
            self._comments, self._sidebar, self._advert, self._form, self._footer
        )
        if self._chance(0.4):
            article = (
                f"<main>{article}</main>"
                if self._habit == _SEMANTIC
                else f"<div>{article}</div>"
            )
        return before, article, after

    def _story(self) -> str:
        tag = "h1" if self._chance(0.8) else "h2"
        title = (
            self._content(tag, 1, 14, is_link=self._chance(0.2))
            if self._chance(0.9)
            else ""
        )
        if self._chance(0.3):
            title = self._part("title", title)
        blocks = [self._content("p", 25, 120)] if self._habit != _SEMANTIC else []
        blocks += [self._passage() for _ in range(self._draws.choice([1, 2, 4, 8, 14]))]
        text = f"<div>{''.join(blocks)}</div>" if self._chance(0.3) else "".join(blocks)
        return self._part("story", title + text)

    def _passage(self) -> str:
        generator_weights = {
            lambda: self._content("p", 20, 250): 8,
            lambda: self._content("p", 1, 20, is_link=self._chance(0.1)): 5,
            lambda: self._content(
                self._draws.choice(["h2", "blockquote", "pre"]), 1, 25
            ): 3,
            lambda: self._content("div", 1 if self._habit == _SEMANTIC else 20, 90): 1,
            lambda: f"<ul>{self._repeat(lambda: self._content('li', 1, 15))}</ul>": 1,
            lambda: f"<table><tr>{self._repeat(lambda: self._content('td', 1, 3))}</table>": 0.5,
            lambda: f"<section>{self._repeat(lambda: self._content('p', 3, 90))}</section>": 1,
            lambda: f'<div class="ad">{self._text("p", 2, 50)}</div>': 1,
            self._links: 0 if self._habit == _FLAT else 3,
        }
        return self._draws.choices(
            list(generator_weights), list(generator_weights.values())
        )[0]()

    def _content(
        self, tag: str, min_words: int, max_words: int, is_link: bool = False
    ) -> str:
        words = self._words(min_words, max_words)
        self._article.append(" ".join(words))
        link_fraction = self._draws.uniform(0, 0.7) if self._chance(0.25) else 0
        n_linked = len(words) if is_link else int(len(words) * link_fraction)
        return f"<{tag}>{self._link(words[:n_linked])} {' '.join(words[n_linked:])}</{tag}>"

    def _header(self) -> str:
        name = self._text(self._draws.choice(["h1", "h2", "div"]), 1, 4)
        return self._part(
            "header", name + self._some(lambda: self._text("p", 3, 12), self._links)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        return self._part("notice", self._text(self._draws.choice(["p", "div"]), 8, 60))

    def _advert(self) -> str:
        return self._part("advert", " ".join(self._words(3, 40)))

    def _form(self) -> str:
        return self._part(
            "form", f"{self._text('p', 4, 25)}<input><button>Send</button>"
        )

    def _sidebar(self) -> str:
        entries = self._some(self._links, lambda: self._text("p", 10, 70))
        return self._part("sidebar", self._text("h3", 1, 3) + entries)

    def _comments(self) -> str:
        def generate_comment() -> str:
            return f"<div>{self._text('div', 1, 5)}{self._text('p', 3, 120)}</div>"

        return self._part(
            "comments", self._text("h3", 1, 3) + self._repeat(generate_comment)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(self._links) + " ".join(self._words(3, 40))
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, css_class = _PAGE_SECTIONS[section]
        if self._habit == _BARE or (section != "story" and self._chance(0.15)):
            return f"<div>{inner_html}</div>"
        if self._habit == _SEMANTIC and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{css_class}">{inner_html}</div>'

    def _links(self) -> str:
        links = [
            self._link(self._words(1, 7)) for _ in range(self._draws.randint(2, 7))
        ]
        if self._chance(0.3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self, words: list[str]) -> str:
        return f'<a href="/">{" ".join(words)}</a>'

    def _text(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{' '.join(self._words(min_words, max_words))}</{tag}>"

    def _words(self, min_words: int, max_words: int) -> list[str]:
        return [
            f"{self._draws.getrandbits(24):x}"
            for _ in range(self._draws.randint(min_words, max_words))
        ]

    def _some(self, *generators) -> str:
        return "".join(generate() for generate in generators if self._chance(0.65))

    def _repeat(self, generate) -> str:
        return "".join(generate() for _ in range(self._draws.randint(1, 5)))

    def _chance(self, probability: float) -> bool:
        return self._draws.random() < probability
