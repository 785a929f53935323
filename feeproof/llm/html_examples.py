"""A small labelled dataset of synthetic web pages for training the default text block classifier.

Each page surrounds an article with typical site boilerplate, in one of three markup styles: semantic elements,
containers with descriptive class names, or bare containers. The classifier uses only structural features, so all
words are identical and a serial number makes each block unique.
"""

from __future__ import annotations

import random

SEMANTIC, NAMED, BARE = range(3)

# The opening tag of each page section's container, indexed by markup style.
CONTAINERS = {
    "masthead": ("header", 'div id="header"', "div"),
    "menu": ("nav", 'div class="menu"', "div"),
    "notice": ("dialog", 'div class="cookie-notice"', "div"),
    "advert": ('div class="ad"', 'div class="sponsored"', "div"),
    "article": ("article", 'div class="post"', "div"),
    "sidebar": ("aside", 'div id="sidebar"', "div"),
    "comments": ('section id="comments"', 'div class="comments"', "div"),
    "form": ("form", "form", "form"),
    "footer": ("footer", 'div class="footer"', "div"),
    "stray": ("div", "div", "div"),
}


def generate_labelled_pages(
    num_pages: int = 300, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (page HTML, main text) pairs."""
    rng = random.Random(seed)
    return [_PageBuilder(rng, style=i % 3).build() for i in range(num_pages)]


class _PageBuilder:
    def __init__(self, rng: random.Random, style: int) -> None:
        self._draws, self._style = rng, style
        self._serial = 0
        self._main: list[str] = []

    def build(self) -> tuple[str, str]:
        # Keep boilerplate short in the bare style, where there is no markup to distinguish it from the article.
        max_words = 12 if self._style == BARE else 80
        top = [
            self._sometimes(0.6, "masthead", f"<h1>{self._text(1, 4)}</h1>"),
            self._sometimes(
                0.3, "notice", f"{self._text(5, max_words)} {self._link(1, 3)}"
            ),
            self._sometimes(0.9, "menu", self._links(1, 2)),
            self._sometimes(0.4, "advert", self._text(2, max_words)),
            self._sometimes(0.3, "stray", self._text(2, max_words)),
        ]
        article = self._sometimes(0.95, "article", self._article())
        bottom = [
            self._sometimes(
                0.5,
                "sidebar",
                f"<h3>{self._text(1, 3)}</h3>{self._links(2, 12)}{self._text(3, max_words)}",
            ),
            self._sometimes(
                0.4, "comments", "".join(self._comment(max_words) for _ in range(3))
            ),
            self._sometimes(0.3, "form", f"<label>{self._text(1, 20)}</label><input>"),
            self._sometimes(0.3 if article else 0, "stray", self._text(2, max_words)),
            self._sometimes(
                0.9,
                "footer",
                self._draws.choice(["", self._links(1, 3)]) + self._text(3, max_words),
            ),
        ]
        page = f"<html><body>{''.join(top if article else top[:-1])}{article}{''.join(bottom)}</body></html>"
        return page, "\n".join(self._main) if article else ""

    def _article(self) -> str:
        parts = [f"<h1>{self._content(1, 14)}</h1>", self._paragraph()]
        for _ in range(self._draws.randint(0, 7)):
            sample = self._draws.random()
            if sample < 0.15:
                parts.append(f"<h2>{self._content(1, 8)}</h2>")
            elif sample < 0.3:
                parts.append(f"<p>{self._content(1, 12)}</p>")
            elif sample < 0.4:
                parts.append(
                    f"<ul>{''.join(f'<li>{self._content(1, 15)}' for _ in range(3))}</ul>"
                )
            elif sample < 0.45:
                parts.append(self._links(2, 10))
            elif sample < 0.55 and self._style != BARE:
                parts.append(
                    self._sometimes(
                        1, self._draws.choice(["advert", "sidebar"]), self._text(3, 60)
                    )
                )
            parts.append(self._paragraph())
        return "".join(parts)

    def _paragraph(self) -> str:
        text = self._text(
            14 if self._style == BARE else 3, self._draws.choice([20, 60, 200])
        )
        link_text = self._text(1, 6) if self._draws.random() < 0.3 else ""
        self._main.append(f"{text} {link_text}".strip())
        return f'<p>{text} <a href="/">{link_text}</a></p>'

    def _comment(self, max_words: int) -> str:
        return f"<div>{self._link(1, 2)}</div><p>{self._text(3, max_words)}</p>"

    def _sometimes(self, probability: float, section: str, inner_html: str) -> str:
        opening_tag = CONTAINERS[section][self._style]
        return (
            f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"
            if self._draws.random() < probability
            else ""
        )

    def _links(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(min_words, max_words)}' for _ in range(self._draws.randint(2, 6)))}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._text(min_words, max_words)}</a>{self._draws.choice(["", "", " |"])}'

    def _content(self, min_words: int, max_words: int) -> str:
        self._main.append(self._text(min_words, max_words))
        return self._main[-1]

    def _text(self, min_words: int, max_words: int) -> str:
        self._serial += 1
        return f"{self._serial:04}" + " word" * (
            self._draws.randint(min_words, max_words) - 1
        )
