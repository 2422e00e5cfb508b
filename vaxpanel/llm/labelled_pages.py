"""Labelled web pages to train the extraction model on, made up by rule.

Every page mixes a main text in one of several kinds of container with menus,
headers, footers, sidebars, notices, adverts, forms, comments and share bars.  A
page is a list of (html, text, main) parts: markup without text has text ``None``,
and ``main`` tells whether a text belongs to the article.
"""

from __future__ import annotations

import random

Part = tuple[str, str | None, bool]

#: Opening tags of containers by what they hold.
MAIN = ("article", "main", "div class=content", "div id=main-content", 'div class="post-body entry"',
        "section class=story", 'div class="article text"', "div itemprop=articleBody", 'div role="main"')
OTHER = {
    "menu": ("nav", "div class=menu", "ul id=navigation", "div class=breadcrumbs", "div role=navigation", "div class=nav"),
    "header": ("header", "div class=header", "div id=masthead", "div role=banner"),
    "footer": ("footer", "div class=footer", "div id=page-footer", "div role=contentinfo"),
    "sidebar": ("aside", "div class=sidebar", "div id=sidebar-right", "div class=related", "section class=widget"),
    "advert": ("div class=ad", "div class=ads", "div class=advert", "div class=banner", "aside class=sponsored",
               "div class=promo", "div id=ad-top", "p class=advertisement"),
    "notice": ("div class=cookie-notice", "div class=notice", "div id=consent", "div class=alert", "div role=alert",
               "div class=newsletter"),
    "form": ("form", "form class=search", "form id=login"),
    "comments": ("section class=comments", "div id=comments", "div class=comment-list", "ol class=commentlist",
                 "div class=comment"),
    "share": ("div class=share", "ul class=social", "div class=tags"),
}
INSIDE_MAIN = ("advert", "notice", "sidebar", "form", "share", "comments", "header", "footer", "menu")


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choice("aeiourstlnmdcp") for _ in range(rng.randint(1, 8))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])


def _boilerplate(rng: random.Random, kind: str) -> list[Part]:
    opening = rng.choice(OTHER[kind])
    parts: list[Part] = [(f"<{opening}>", None, False)]
    for _ in range(rng.randint(1, 5)):
        text = _words(rng, 1, 60 if kind == "comments" else 18)
        tag = rng.choice(["li", "p", "div", "span", "h3", "label", ""])
        inner = f"<a href=/x>{text}</a>" if kind in ("menu", "sidebar", "share") and rng.random() < 0.8 else text
        parts.append((f"<{tag}>{inner}</{tag}>" if tag and tag != "span" else f"<div>{inner}</div>", text, False))
        if rng.random() < 0.4:
            break
    if rng.random() < 0.4:
        text = _words(rng, 1, 15)
        return [(f"<{opening}>{text}</{opening.split()[0]}>", text, False)]
    return [*parts, (f"</{opening.split()[0]}>", None, False)]


def _article(rng: random.Random) -> list[Part]:
    opening = rng.choice(MAIN)
    parts: list[Part] = [(f"<{opening}>", None, False)]
    if rng.random() < 0.8:
        title = _words(rng, 2, 12)
        parts.append((f"<h1>{title}</h1>", title, True))
    for _ in range(rng.randint(1, 12)):
        text = _words(rng, 1, rng.choice([3, 20, 120]))
        tag = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "figcaption", "div"])
        inner = rng.choice([text, text, f"<b>{text}", f"<a href=/y>{text}</a>"])
        parts.append((f"<{tag}>{inner}</{tag}>", text, True))
        if rng.random() < 0.12:
            parts += _boilerplate(rng, rng.choice(INSIDE_MAIN))
    return [*parts, (f"</{opening.split()[0]}>", None, False)]


def labelled_pages(count: int, seed: int = 0) -> list[list[Part]]:
    """``count`` pages, the same for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        before = [k for k in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.45]
        after = [k for k in ("share", "comments", "sidebar", "advert", "form", "footer", "notice") if rng.random() < 0.45]
        rng.shuffle(before)
        page = [part for kind in before for part in _boilerplate(rng, kind)]
        page += _article(rng)
        page += [part for kind in after for part in _boilerplate(rng, kind)]
        pages.append(page)
    return pages
