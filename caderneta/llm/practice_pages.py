"""Synthetic training pages for the block labeller, randomly assembled from common page sections.

Real pages provide labels only when their markup identifies the article. Synthetic pages are labelled by
construction, so they also cover layouts without semantic markup, where the article must be inferred from context.
"""

from __future__ import annotations

import random

from caderneta.llm.html_blocks import TAG_TO_ROLE, ROLE_KEYWORDS, Page, read_page

# Typical boilerplate phrases for each page section.
PHRASES = {
    "header": ["Welcome to our site", "Sign in", "News, views and more"],
    "notice": [
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save!"],
    "sidebar": ["Related articles", "Most read", "You may also like"],
    "form": ["Subscribe to our newsletter", "Your email", "Share this"],
    "comments": ["Comments", "Leave a reply", "wrote:"],
    "footer": ["All rights reserved.", "Terms of use", "Contact us"],
}

# How a page marks up its sections: with semantic tags, with descriptive class names, or not at all.
STYLES = ("tags", "tags", "classes", "classes", "plain", "plain", "table")

_ARTICLE_MARK = "\ue000"
_SYLLABLES = [
    consonant + vowel
    for consonant in "bcdfghlmnprstv"
    for vowel in ("a", "e", "i", "o", "un", "er")
]
_TAG_OF_ROLE = {role: tag for tag, role in reversed(TAG_TO_ROLE.items())}


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = rng = random.Random(seed)
        self._vocabulary = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(4000)
        ]
        self._style = STYLES[0]

    def page(self) -> str:
        self._style = self._random.choice(STYLES)
        if self._chance(0.06):
            return (
                self._body()
                if self._chance(0.7)
                else _ARTICLE_MARK + self._words(1, 200)
            )
        density = self._random.choice([0.15, 0.5, 0.8])

        def sample_sections(*roles: str) -> str:
            return "".join(
                self._part(role)
                for role in self._random.sample(roles, len(roles))
                if self._chance(density)
            )

        article = (
            self._wrap("content", self._body())
            if self._chance(0.96) or self._style in STYLES[4:]
            else ""
        )
        main_column = article + sample_sections(
            "comments", "comments" if self._chance(0.1) else "form"
        )
        if self._chance(0.3):
            main_column = (
                f"<main>{main_column}</main>"
                if self._style == "tags"
                else f"<div>{main_column}</div>"
            )
        columns = self._random.sample(
            [main_column, sample_sections("sidebar", "advert")], 2
        )
        if self._style == "table":
            columns_html = (
                "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</tr></table>"
            )
        else:
            columns_html = self._maybe_boxed("".join(columns))
        return self._maybe_boxed(
            sample_sections("header", "menu", "notice", "advert")
            + columns_html
            + sample_sections("footer", "notice")
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._vocabulary) - count)
        return " ".join(self._vocabulary[start : start + count])

    def _maybe_boxed(self, inner: str) -> str:
        return f"<div>{inner}</div>" if self._chance(0.3) else inner

    def _wrap(self, role: str, inner: str, may_hide: bool = True) -> str:
        if may_hide and (self._style in ("plain", "table") or self._chance(0.12)):
            return f"<div>{inner}</div>"
        if self._style == "tags" and role in _TAG_OF_ROLE:
            tag = (
                "main"
                if role == "content" and self._chance(0.2)
                else _TAG_OF_ROLE[role]
            )
            return f"<{tag}>{inner}</{tag}>"
        tag = self._random.choice(["div", "div", "section"])
        return f'<{tag} class="{ROLE_KEYWORDS[role].split()[0]}">{inner}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._random.randint(2, 6))
        ]
        if self._chance(0.3):
            return f"<div>{self._random.choice([' ', ' | ']).join(links)}</div>"
        return "<ul><li>" + "<li>".join(links) + "</ul>"

    def _line(self, role: str, max_words: int, *tags: str) -> str:
        text = (
            self._random.choice(PHRASES[role])
            if self._chance(0.3)
            else self._words(2, max_words)
        )
        link = f' <a href="/">{self._words(1, 3)}</a>' if self._chance(0.2) else ""
        tag = self._random.choice(tags or ("p", "div", "span"))
        return f"<{tag}>{text}{link} </{tag}>"

    def _part(self, role: str) -> str:
        def maybe_include(probability: float, markup: str) -> str:
            return markup if self._chance(probability) else ""

        if role == "menu":
            inner = self._links(2)
        elif role == "header":
            inner = self._line(role, 6, "h1", "h2", "div", "p", "span") + maybe_include(
                0.5, self._links(2)
            )
        elif role == "sidebar":
            inner = (
                maybe_include(0.6, self._line(role, 3, "h2", "h3"))
                + self._links(9)
                + maybe_include(0.4, self._line(role, 40))
            )
        elif role == "form":
            inner = f"<form>{self._line(role, 10, 'label', 'p')}<input><button>{self._words(1, 2)}</button></form>"
        elif role == "comments":
            tag = self._random.choice(["div", "div", "li", "span"])
            has_byline = self._chance(0.7)
            inner = maybe_include(0.6, self._line(role, 3, "h2", "h3", "h4"))
            for _ in range(self._random.randint(1, 4)):
                inner += f"<{tag}>{self._line(role, 4) * has_byline}{self._line(role, 70, 'p')}</{tag}>"
            if self._style == "tags" and self._chance(0.3):
                return self._wrap(role, f"<article>{inner}</article>", may_hide=False)
        else:
            inner = self._line(role, 30) + maybe_include(
                0.4 if role == "footer" else 0, self._links(3)
            )
        return self._wrap(role, inner)

    def _paragraph(self, tag: str, min_words: int = 1, max_words: int = 12) -> str:
        link = (
            f' <a href="/">{self._words(1, 5)}</a> {self._words(1, 20)}'
            if max_words > 12 and self._chance(0.15)
            else ""
        )
        return (
            f"<{tag}>{_ARTICLE_MARK}{self._words(min_words, max_words)}{link}</{tag}>"
        )

    def _insert(self) -> str:
        """Generate a non-paragraph element, such as a heading, list or ad, to insert into an article."""
        kind = self._random.choice(
            [
                "h2",
                "h2",
                "h3",
                "h4",
                "ul",
                "ol",
                "blockquote",
                "pre",
                "table",
                "figure",
                "ad",
            ]
        )
        if kind in ("ul", "ol"):
            return f"<{kind}>{''.join(self._paragraph('li', 1, 20) for _ in range(3))}</{kind}>"
        if kind == "table":
            return f"<table><tr>{self._paragraph('th') * 2}<tr>{self._paragraph('td') * 2}</table>"
        if kind == "figure":
            caption, term, definition = map(self._paragraph, ("figcaption", "dt", "dd"))
            return (
                f"<figure>{caption}</figure>"
                if self._chance(0.5)
                else f"<dl>{term}{definition}</dl>"
            )
        if kind == "ad":
            role = self._random.choice([role for role in PHRASES if role != "header"])
            return self._wrap(role, self._line(role, 40), may_hide=False)
        return self._paragraph(kind, 1, 12 if kind.startswith("h") else 60)

    def _body(self) -> str:
        tag = "div" if self._chance(0.12) else "p"
        insert_prob = self._random.choice([0, 0.15, 0.4])
        blocks = [
            self._paragraph(tag, 1 if self._chance(0.3) else 20, 150)
            + (self._insert() if self._chance(insert_prob) else "")
            for _ in range(round(24 ** self._random.random()))
        ]
        if self._chance(0.1):
            blocks = [
                f"<section>{''.join(blocks[i : i + 3])}</section>"
                for i in range(0, len(blocks), 3)
            ]
        headline = (
            self._paragraph("h1" if self._chance(0.85) else "h2")
            if self._chance(0.85)
            else ""
        )
        return self._maybe_boxed(headline) + self._maybe_boxed("".join(blocks))


def generate_synthetic_pages(
    count: int, seed: int = 1
) -> list[tuple[Page, list[bool]]]:
    """Generate up to `count` pages, each paired with labels indicating which blocks belong to the article."""
    generator, examples = _PageGenerator(seed), []
    for page in (read_page(generator.page()) for _ in range(count)):
        if labels := [_ARTICLE_MARK in text for text in page.texts]:
            page.texts = [text.replace(_ARTICLE_MARK, "") for text in page.texts]
            examples.append((page, labels))
    return examples
