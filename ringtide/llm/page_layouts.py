"""Random pages of common layouts whose elements are known to be main text or not.

No page table says which elements hold its article, so the extraction model learns
from pages made up here. Each combines the regions that sites place around and
inside an article, under tags and attribute names usual for them.
"""

from __future__ import annotations

import numpy as np

from ringtide.llm.page_nodes import NAME_GROUPS

# Region: the tags it may have, the groups of NAME_GROUPS its names come from, and what it holds.
AROUND = {
    "menu": ("nav div ul", [0], "links"),
    "header": ("header div", [1], "links words"),
    "footer": ("footer div", [2], "links words"),
    "sidebar": ("aside div section", [3, 4], "links words sentences"),
    "advert": ("div aside section", [5], "words sentences"),
    "notice": ("div section dialog p", [6], "words sentences"),
    "form": ("form div", [7], "words form"),
    "comments": ("section div ol", [8], "sentences comments"),
    "sharing": ("div ul p", [9], "links words"),
}


class Writer:
    """Writes one page; text that starts with ``MAIN`` belongs to the article."""

    MAIN = "★"  # a star that no other text of these pages holds

    def __init__(self, seed: int) -> None:
        self.random = np.random.default_rng(seed)

    def one(self, options: list | str):
        options = options.split() if isinstance(options, str) else options
        return options[self.random.integers(len(options))]

    def words(self, low: int, high: int, main: bool = False) -> str:
        sizes = self.random.integers(2, 11, self.random.integers(low, high + 1))
        words = ["x" * size + ("." if self.random.random() < 0.12 else "") for size in sizes]
        return (self.MAIN if main else "") + " ".join(words) + self.one([".", ""])

    def names(self, groups: list[int], share: float) -> str:
        if self.random.random() > share:
            return ""
        return f' {self.one("class id")}="{self.one(NAME_GROUPS[self.one(groups)])}{self.one(["", "-box", " wide", "-1"])}"'

    def region(self, kind: str) -> str:
        tags, groups, fillings = AROUND[kind]
        tag, filling = self.one(tags), self.one(fillings)
        if filling == "links":
            items = [f'<li><a href="/x">{self.words(1, 4)}</a></li>' for _ in range(self.random.integers(2, 12))]
            body = "".join(items) if tag in ("ul", "ol") else f"<ul>{''.join(items)}</ul>"
        elif filling == "form":
            body = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        elif filling == "comments":
            body = "".join(f"<div><b>{self.words(1, 2)}</b><p>{self.words(3, 60)}</p></div>" for _ in range(self.random.integers(1, 6)))
        elif filling == "sentences":
            body = "".join(f"<p>{self.words(4, 40)}</p>" for _ in range(self.random.integers(1, 4)))
        else:
            body = self.words(1, 15)
        # A plain element says nothing about its role, so it nearly always has a name.
        return f"<{tag}{self.names(groups, 0.4 if tag in ('nav', 'header', 'footer', 'aside', 'form') else 1.0)}>{body}</{tag}>"

    def block(self) -> str:
        kind = self.random.random()
        if kind < 0.7:
            return f"<p>{self.words(1, int(self.one([3, 30, 120])), True)}</p>"
        if kind < 0.8:
            return f"<p><b>{self.words(1, 30, True)}<br>"
        if kind < 0.88:
            return f"<h2>{self.words(1, 8, True)}</h2>"
        if kind < 0.94:
            return "<ul>" + "".join(f"<li>{self.words(2, 15, True)}</li>" for _ in range(4)) + "</ul>"
        return f"<{(tag := self.one('blockquote pre figcaption'))}>{self.words(3, 30, True)}</{tag}>"

    def page(self) -> str:
        blocks = [self.block() for _ in range(self.random.integers(1, 15))]
        for kind in ("advert", "sharing", "comments", "notice", "form", "sidebar"):
            if self.random.random() < 0.2:
                blocks.insert(self.random.integers(len(blocks) + 1), self.region(kind))
        tag = self.one("article article main div section")
        names = self.names([10], 1.0 if tag in ("div", "section") else 0.4)
        article = f"<{tag}{names}><h1>{self.words(1, 12, True)}</h1>{''.join(blocks)}</{tag}>"
        if self.random.random() < 0.4:
            article = f"<div{self.names([10], 0.7)}>{article}{self.region('sidebar') if self.random.random() < 0.4 else ''}</div>"
        above = [self.region(kind) for kind in ("header", "menu", "notice", "advert", "form") if self.random.random() < 0.6]
        below = [self.region(kind) for kind in ("comments", "sidebar", "advert", "sharing", "notice", "footer") if self.random.random() < 0.5]
        return f"<html><body>{''.join(above)}{article}{''.join(below)}</body></html>"
