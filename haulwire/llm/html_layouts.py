"""Synthetic labelled training pages for layouts whose labels cannot be inferred from markup.

A crawl's semantic markup only provides examples of articles on well-structured pages. These pages place filler text
in containers with class names, containers without them and tables, among menus, adverts and reader comments, so that
the model generalises to pages without semantic markup. The features are vocabulary-independent, so filler is enough.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from haulwire.llm.html_blocks import CONTENT_REGION, REGION_WORDS

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    CONTENT_REGION: "article",
}


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of page HTML and main text. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_SyntheticPageBuilder(rng).page() for _ in range(count)]


class _SyntheticPageBuilder:
    def __init__(self, rng: random.Random) -> None:
        self._rng = rng
        self._style = rng.choice(["semantic", "named", "nameless"])
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        main_column = self._article() + self._some(
            0.4, self._advert, self._extras, self._comments, self._form
        )
        columns = self._rng.sample([main_column, self._some(0.7, self._sidebar)], 2)
        templates = [
            "{}{}",
            "<div>{}</div><div>{}</div>",
            "<table><tr><td>{}</td><td>{}</td></tr></table>",
        ]
        if self._style != "nameless":
            templates += [
                "<main>{}{}</main>",
                '<div id="content"><div>{}</div>{}</div>',
            ]
        body = (
            top
            + self._rng.choice(templates).format(*columns)
            + self._some(0.6, self._footer, self._notice)
        )
        wrapper = self._rng.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [12, 7, 1]
        )[0]
        return f"<html><body>{wrapper.format(body)}</body></html>", "\n".join(
            self._main
        )

    def _article(self) -> str:
        if self._style != "nameless" and self._rng.random() < 0.1:
            return ""
        headline = self._some(0.85, self._headline)
        paragraph_template = self._rng.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [8, 1, 1]
        )[0]
        parts = []
        for _ in range(self._rng.choice([1, 1, 2, 3, 5, 8, 12])):
            parts.append(
                paragraph_template.format(self._kept(self._prose()))
                + self._some(0.25, self._inset)
            )
            parts[-1] += self._some(0.04, self._advert, self._form, self._extras)
            if self._style != "nameless":
                parts[-1] += self._some(0.03, self._sidebar, self._notice, self._menu)
        section_template = self._rng.choices(["{}", "<section>{}</section>"], [6, 1])[0]
        text = "".join(map(section_template.format, parts))
        ending = (
            ""
            if self._style == "nameless"
            else self._some(0.15, self._comments, self._footer)
        )
        return self._box(
            CONTENT_REGION,
            headline + self._rng.choice([text, text, f"<div>{text}</div>"]) + ending,
        )

    def _headline(self) -> str:
        tag = self._rng.choices(["h1", "h2"], [6, 1])[0]
        headline = f"<{tag}>{self._kept(self._words(2, 12))}</{tag}>"
        if self._style == "nameless" or tag != "h1":
            return headline
        headline += self._some(0.3, lambda: self._box("extras", self._words(2, 6)))
        return self._box("header", headline) if self._rng.random() < 0.3 else headline

    def _inset(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            count = self._rng.randint(2, 4)
            return "".join(
                f"<{tag}>{self._kept(self._words(1, max_words))}</{tag}>"
                for _ in range(count)
            )

        builders = [
            lambda: f"<h2>{self._kept(self._words(1, 8))}</h2>",
            lambda: f"<h3>{self._kept(self._words(1, 8))}</h3>",
            lambda: f"<ul>{render_items('li', 15)}</ul>",
            lambda: f"<ol>{render_items('li', 15)}</ol>",
            lambda: f"<table><tr>{render_items('th', 2)}</tr><tr>{render_items('td', 4)}</tr></table>",
            lambda: f"<blockquote><p>{self._kept(self._prose())}</p></blockquote>",
            lambda: f"<pre>{self._kept(self._words(3, 20))}</pre>",
            lambda: f"<figure><img><figcaption>{self._kept(self._words(3, 12))}</figcaption></figure>",
        ]
        return self._rng.choice(builders)()

    def _header(self) -> str:
        template = self._rng.choice(
            ["<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<div>{}</div>"]
        )
        return self._box(
            "header",
            template.format(self._words(1, 3))
            + self._some(0.5, self._menu, self._paragraph),
        )

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _sidebar(self) -> str:
        widgets = self._some(
            0.6, lambda: self._links(9), self._paragraph, self._paragraph, self._advert
        )
        return self._box("sidebar", f"<h3>{self._words(1, 3)}</h3>{widgets}")

    def _footer(self) -> str:
        return self._box(
            "footer", self._some(0.5, self._menu, self._paragraph) + self._stock("©")
        )

    def _notice(self) -> str:
        return self._box("notice", self._stock("We use cookies."))

    def _advert(self) -> str:
        choices = [self._stock("Advertisement"), self._link(self._words(3, 14))]
        return self._box("advert", self._rng.choice(choices))

    def _form(self) -> str:
        return self._box(
            "form",
            f"<form>{self._stock('Subscribe')}<label>{self._words(1, 2)}<input></label></form>",
        )

    def _extras(self) -> str:
        return self._box("extras", self._links(6))

    def _comments(self) -> str:
        tag = self._rng.choice(
            ["div", "li", "article" if self._style == "semantic" else "div"]
        )
        author = self._rng.choice(["<b>{}</b>", '<div><a href="/">{}</a></div>', ""])
        count = self._rng.choice([1, 2, 3, 6])
        entries = "".join(
            f"<{tag}>{author.format(self._words(1, 2))}{self._paragraph()}</{tag}>"
            for _ in range(count)
        )
        return self._box(
            "comments",
            self._some(0.6, lambda: f"<h3>{self._words(1, 3)}</h3>") + entries,
        )

    def _box(self, region: str, inner_html: str) -> str:
        if self._style == "nameless":
            return f"<div>{inner_html}</div>"
        if self._style == "semantic" and region in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[region]}>{inner_html}</{_SEMANTIC_TAGS[region]}>"
        tag = self._rng.choice(["div", "div", "section"])
        return f'<{tag} class="{self._rng.choice(REGION_WORDS[region].split())}">{inner_html}</{tag}>'

    def _stock(self, phrase: str) -> str:
        """Generate boilerplate starting with ``phrase``, which may be omitted if the markup identifies the region."""
        prefix = phrase if self._style == "nameless" or self._rng.random() < 0.4 else ""
        return self._rng.choice(["{} {}", "<p>{} {}</p>"]).format(
            prefix, self._words(2, 20) + "."
        )

    def _kept(self, text: str) -> str:
        self._main.append(text)
        first_word, separator, rest = text.partition(" ")
        return (
            f"{self._link(first_word)} {rest}"
            if separator and self._rng.random() < 0.15
            else text
        )

    def _links(self, max_words: int) -> str:
        links = [
            self._link(self._words(1, max_words))
            for _ in range(self._rng.randint(2, 5))
        ]
        return self._rng.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _paragraph(self) -> str:
        return f"<p>{self._words(3, 35)}.</p>"

    def _prose(self) -> str:
        suffix = self._rng.choices([".", "", " cookies."], [17, 2, 1])[0]
        return self._words(1, self._rng.choice([6, 40, 80, 150])) + suffix

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._rng.choices(_FILLER_WORDS, k=self._rng.randint(min_words, max_words))
        ).capitalize()

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self._rng.random() < probability
        )
