"""Writes pages in common layouts, with the blocks that make up their article.

They teach the block labeller what regions are called and where they stand.
Words are made of random syllables, so that it learns nothing from the topic of
an article.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Opening tags of regions around an article, by what they hold.
AROUND = {
    "top": ["header", 'header class="site-header"', 'div class="header"', 'div id="masthead"', 'div class="topbar"', 'div class="banner"'],
    "menu": ["nav", 'nav class="main-nav"', 'div class="menu"', 'ul class="navbar"', 'div id="navigation"', 'div class="breadcrumbs"', 'div role="navigation"'],
    "advert": ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div id="sponsored"', 'aside class="promo"', 'div class="ad-slot"'],
    "notice": ['div class="cookie-notice"', 'div class="notice"', 'div id="cookie-banner"', 'div class="consent"', 'div class="popup"', 'div class="alert"', 'div class="paywall"'],
    "side": ["aside", 'aside class="sidebar"', 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div class="related"', 'section class="recommended"', 'div class="trending"'],
    "form": ["form", 'form class="search"', 'form id="subscribe"', 'div class="newsletter"', 'div class="signup"', 'div class="login"'],
    "share": ['div class="share"', 'div class="social"', 'ul class="tags"', 'div class="pagination"', 'div class="byline-links"'],
    "comments": ['div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="comment"', 'div class="replies"', 'section class="discussion"', 'div id="disqus-thread"'],
    "bottom": ["footer", 'footer class="site-footer"', 'div class="footer"', 'div id="footer"', 'div class="copyright"', 'div class="legal"'],
}
#: Opening tags around the article itself.
ARTICLE = ["article", 'article class="post"', "main", 'main id="content"', 'div class="content"', 'div class="post"', 'div class="entry-content"',
           'div class="article-body"', 'div id="article"', 'section class="story"', 'div class="text"', 'div role="main"', "div"]
#: Words that regions around an article often hold.
PHRASES = ["Home", "About us", "Contact", "Log in", "Sign up", "Subscribe", "Search", "Read more", "Share", "Reply", "Privacy policy", "Terms of use",
           "All rights reserved", "Related articles", "Most read", "Advertisement", "Accept cookies", "We use cookies", "Leave a comment", "Next page"]


class _Writer:
    def __init__(self, random_: random.Random):
        self.random = random_
        self.article: set[str] = set()

    def words(self, least: int, most: int) -> str:
        r = self.random
        words = ["".join(r.choice("bcdfghlmnprstvz") + r.choice("aeiouéü") for _ in range(r.randint(1, 4)))
                 for _ in range(r.randint(least, most))]
        for i in range(0, len(words), r.randint(6, 12)):
            words[i] = words[i].capitalize()
            if i:
                words[i - 1] += r.choice(".,.")
        style = r.random()  # articles also hold tables, lists, shouting and noise
        if style < 0.05:
            words = [w for w in words[:3] for _ in range(r.randint(3, 60))]
        elif style < 0.1:
            words = [w.upper() + "!!" for w in words]
        return r.choice([" | ", " *** "] if 0.1 < style < 0.2 else [" "]).join(words) + r.choice(["", ".", "."])

    def own(self, text: str) -> str:
        self.article.add(text)
        return text

    def region(self, kind: str) -> str:
        r, opening = self.random, self.random.choice(AROUND[kind])
        items = []
        for _ in range(r.choice([1, 1, 2, 3, 6]) if kind != "menu" else r.randint(3, 9)):
            text = r.choice(PHRASES) if r.random() < 0.3 else self.words(1, 4) if kind in ("menu", "share") else self.words(3, r.choice([12, 60]))
            if kind == "bottom" and r.random() < 0.5:
                text = "© " + text
            text = f'<a href="/x">{text}</a>' if kind in ("menu", "share") or r.random() < 0.2 else text
            items.append(text)
        if len(items) == 1:
            inside = items[0]
        else:
            tag = "li" if kind in ("menu", "share") or "<ul" in opening or "<ol" in opening else r.choice(["p", "p", "div", "li", "h3"])
            inside = "".join(f"<{tag}>{i}</{tag}>" for i in items)
            inside = f"<ul>{inside}</ul>" if tag == "li" and opening.split()[0] not in ("ul", "ol") else inside
        return f"<{opening}>{inside}</{opening.split()[0]}>"

    def body(self) -> str:
        r, opening = self.random, self.random.choice(ARTICLE)
        parts = [f"<h1>{self.own(self.words(3, 12))}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.choice([1, 2, 3, 5, 8, 14])):
            kind, text = r.random(), self.own(self.words(*r.choice([(1, 6), (8, 40), (30, 120)])))
            if kind < 0.1:
                parts.append(f"<h2>{text}</h2>")
            elif kind < 0.2:
                parts.append(f"<ul><li>{text}</li><li>{self.own(self.words(2, 15))}</li></ul>")
            elif kind < 0.25:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.3:
                parts.append(f"<table><tr><td>{text}</td><td>{self.own(self.words(1, 4))}</td></tr></table>")
            else:
                parts.append(f"<p>{text}" + "</p>" * (r.random() < 0.9))
            if r.random() < 0.05:
                parts.append(self.region(r.choice(["advert", "share", "side", "form"])))
        if r.random() < 0.15:
            parts.append(self.region(r.choice(["comments", "share", "side"])))
        return f"<{opening}>{''.join(parts)}</{opening.split()[0]}>"

    def page(self) -> str:
        r = self.random
        before = [k for k, share in (("notice", 0.2), ("top", 0.5), ("menu", 0.8), ("form", 0.15), ("advert", 0.4), ("side", 0.15)) if r.random() < share]
        after = [k for k, share in (("share", 0.2), ("comments", 0.35), ("side", 0.3), ("advert", 0.2), ("form", 0.2), ("notice", 0.1), ("bottom", 0.85)) if r.random() < share]
        inner = "".join(map(self.region, before)) + self.body() + "".join(map(self.region, after))
        wrapper = r.choice(["", "", 'div id="page"', 'div class="container"', "div"])
        return f"<html><body>{f'<{wrapper}>{inner}</div>' if wrapper else inner}</body></html>"


def labelled_pages(n: int, seed: int) -> Iterator[tuple[str, set[str]]]:
    """``n`` pages, each with the texts of its article's blocks."""
    source = random.Random(seed)
    for _ in range(n):
        writer = _Writer(source)
        yield writer.page(), writer.article
