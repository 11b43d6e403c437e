"""Generate labelled training pages for the extractor by rendering text into common site layouts.

Pages with semantic markup only teach the model to rely on ``<article>``. Rendering the same text with plain ``<div>``
elements, descriptive or uninformative class names, comments and adverts helps it generalize to other pages.
"""

import random
from collections.abc import Sequence
from html import escape

from starhaul.llm.page_blocks import ZONE_TAGS, ZONE_WORDS

_FILLER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore."
_ZONE_TO_TAG = {zone: tag for tag, zone in reversed(ZONE_TAGS.items())}


def generate_synthetic_pages(
    texts: Sequence[str], num_pages: int
) -> list[tuple[str, str]]:
    """Generate ``num_pages`` deterministic (HTML, main text) pairs using words sampled from ``texts``."""
    words = " ".join([_FILLER, *texts]).split()
    return [_Layout(words, random.Random(seed)).page() for seed in range(num_pages)]


class _Layout:
    """A random site layout that marks page zones with semantic tags, class names, table cells or plain divs."""

    def __init__(self, words: list[str], rng: random.Random) -> None:
        self._words, self._chance = words, rng
        self._marking = rng.choice(
            (*["tags", "names"] * 4, "cells", "nothing", "nothing")
        )
        self._paragraph_tag = "div" if self._sometimes(0.1) else "p"
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        """Render a page and return its HTML and article text."""
        article = self._article()
        if self._sometimes(0.5):
            article = self._part(
                "content",
                self._some(self._menu)
                + article
                + self._some(self._comments, self._teaser),
            )
        columns = [
            article + self._some(self._comments, self._form, self._advert),
            self._some(self._sidebar),
        ]
        self._chance.shuffle(columns)
        preamble = self._some(
            self._notice, self._header, self._menu, self._advert, share=0.6
        )
        body = (
            preamble
            + "".join(columns)
            + self._some(self._footer, share=0.9)
            + self._some(self._notice, share=0.2)
        )
        if self._sometimes(0.5):
            body = body.replace(
                "</tr></table><table><tr>", self._chance.choice(("", "</tr><tr>"))
            )
        wrappers = (
            "{}",
            "{}",
            "{}",
            "<div>{}</div>",
            '<div class="with-sidebar">{}</div>',
            "<form>{}</form>",
        )
        wrapper = self._chance.choice(
            wrappers if self._marking in ("tags", "names") else wrappers[:4]
        )
        return wrapper.format(body), "\n\n".join(self._main)

    def _sometimes(self, share: float) -> bool:
        return self._chance.random() < share

    def _some(self, *renderers, share: float = 0.4) -> str:
        return "".join(render() for render in renderers if self._sometimes(share))

    def _several(self, render, max_count: int) -> str:
        return "".join(render() for _ in range(self._chance.randint(1, max_count)))

    def _phrase(self, min_words: int, max_words: int) -> str:
        length = round(min_words * (max_words / min_words) ** self._chance.random())
        start = self._chance.randrange(len(self._words))
        phrase = " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(length)
        )
        return (
            phrase.rstrip(".,") + "."
            if max_words > 15 and self._sometimes(0.85)
            else phrase
        )

    def _tagged(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{escape(self._phrase(min_words, max_words))}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{escape(self._phrase(1, max_words))}</a> '

    def _links(self, max_words: int = 3) -> str:
        if self._sometimes(0.3):
            return self._several(lambda: self._link(max_words), 6)
        return (
            "<ul>"
            + self._several(lambda: f"<li>{self._link(max_words)}</li>", 6)
            + "</ul>"
        )

    def _part(self, zone: str, inner_html: str) -> str:
        if self._marking == "tags" and zone in _ZONE_TO_TAG:
            return f"<{_ZONE_TO_TAG[zone]}>{inner_html}</{_ZONE_TO_TAG[zone]}>"
        if self._marking == "cells":
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        if self._marking == "nothing" or self._sometimes(0.12):
            return f"<div>{inner_html}</div>"
        class_name = self._chance.choice(
            ZONE_WORDS.get(zone, ZONE_WORDS["content"]).split()
        )
        tag = self._chance.choice(("div", "div", "section"))
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _main_block(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._phrase(min_words, max_words)
        link_text = self._phrase(1, 6) if self._sometimes(0.15) else ""
        self._main.append(f"{text} {link_text}".strip())
        return f'<{tag}>{escape(text)} <a href="/">{escape(link_text)}</a></{tag}>'

    def _passage(self) -> str:
        kind = self._chance.choices(
            ("text", "heading", "list", "quote", "table", "insert"), (24, 3, 2, 2, 1, 2)
        )[0]
        if kind == "heading":
            return self._main_block(self._chance.choice(("h2", "h3")), 1, 10)
        if kind == "list":
            tag = self._chance.choice(("ul", "ol"))
            return (
                f"<{tag}>"
                + self._several(lambda: self._main_block("li", 1, 30), 5)
                + f"</{tag}>"
            )
        if kind == "quote":
            return self._main_block(
                self._chance.choice(("blockquote", "pre", "figcaption")), 4, 60
            )
        if kind == "table":
            return (
                "<table><tr>"
                + self._several(lambda: self._main_block("td", 1, 12), 4)
                + "</tr></table>"
            )
        if kind == "insert":
            return self._chance.choice(
                (self._advert, self._teaser, self._sidebar, self._form, self._notice)
            )()
        return self._main_block(
            self._paragraph_tag, 2 if self._sometimes(0.3) else 20, 150
        )

    def _article(self) -> str:
        headline = (
            self._main_block("h1" if self._sometimes(0.9) else "h2", 2, 12)
            if self._sometimes(0.9)
            else ""
        )
        if self._sometimes(0.2):
            headline = self._part(
                "header", headline + self._some(lambda: self._tagged("p", 2, 6))
            )
        body = self._main_block(self._paragraph_tag, 8, 150) + self._several(
            self._passage, 8
        )
        if self._sometimes(0.25):
            tag = self._chance.choice(("section", "div"))
            body += self._several(
                lambda: f"<{tag}>{self._several(self._passage, 3)}</{tag}>", 4
            )
        if self._sometimes(0.3):
            body = self._part("content", body)
        trailing_html = self._some(
            self._teaser, self._footer, self._comments, share=0.15
        )
        return self._part("article", headline + body + trailing_html)

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = self._tagged(self._chance.choice(("div", "div", "h1", "h2")), 1, 3)
        return self._part(
            "header",
            site_name + self._some(lambda: self._tagged("p", 3, 16), self._menu),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some(self._links) + self._some(lambda: "© ") + self._remark(),
        )

    def _remark(self) -> str:
        return self._tagged(self._chance.choice(("p", "span")), 3, 50) + self._some(
            self._link
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._some(lambda: "We use cookies. ") + self._remark()
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._some(lambda: "Advertisement ") + self._remark()
        )

    def _form(self) -> str:
        return self._part(
            "form",
            self._some(lambda: self._tagged("h3", 1, 5)) + self._remark() + "<input>",
        )

    def _teaser(self) -> str:
        heading = self._some(
            lambda: self._tagged(self._chance.choice(("h2", "h3")), 1, 3)
        )
        return self._part("teaser", heading + self._links(10))

    def _sidebar(self) -> str:
        return self._part(
            "sidebar",
            self._tagged("h3", 1, 3)
            + self._some(self._remark, self._teaser, share=0.7),
        )

    def _comment(self) -> str:
        text = self._tagged("p", 4, 120)
        inner_html = self._tagged("div", 1, 4) + (
            self._part("content", text) if self._sometimes(0.2) else text
        )
        is_article = self._marking == "tags" and self._sometimes(0.2)
        return (
            f"<article>{inner_html}</article>"
            if is_article
            else self._part("comments", inner_html)
        )

    def _comments(self) -> str:
        return self._part(
            "comments",
            self._some(lambda: self._tagged("h3", 1, 3))
            + self._several(self._comment, 5),
        )
