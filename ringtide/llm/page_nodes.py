"""Parse HTML into a light tree of elements, and describe each element by numbers."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <[!?][^>]*+(?:>|\Z)
      | <head\b(?:(?!<(?:body|div|p|h[1-6]|article|header|main|nav|section)\b).)*?</head\s*>
      | <svg\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>
      | <(?P<hidden>script|style|noscript|template|iframe|svg|select|textarea|title)\b.*?(?:</(?P=hidden)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TOKEN = re.compile(r"[a-z]+")

# A head that is not closed counts as empty: what may stand in it is hidden or empty itself.
EMPTY = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# A start tag of the first kind ends an open element of the second.
ENDS = {tag: "p" for tag in BLOCKS - {"li", "dd", "dt", "tr", "body"}} | {"li": "li", "dd": "dd", "dt": "dd", "tr": "tr", "td": "td", "th": "th"}

TAG_GROUPS = [
    "nav menu", "header", "footer", "aside", "form button label fieldset", "article main", "section", "div", "p blockquote pre",
    "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dd dt", "table tbody tr td th", "a", "figure figcaption", "body html",
]
# Names that pages commonly give to elements, in class, id and role attributes.
NAME_GROUPS = [
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs", "header masthead topbar logo branding",
    "footer copyright legal colophon imprint", "sidebar aside widget rail secondary complementary",
    "related recommended trending popular more teaser", "ad ads advert advertisement adsense sponsor sponsored promo promotion banner",
    "notice cookie cookies consent gdpr alert popup modal overlay paywall disclaimer message", "newsletter subscribe signup login search form",
    "comment comments reply replies discussion respond disqus", "share social sharing follow tags meta byline author",
    "article content main post entry story text body page",
]
TAG_GROUP = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group.split()}
NAME_GROUP = {name: i for i, group in enumerate(NAME_GROUPS) for name in group.split()}


@dataclass
class Page:
    """Elements in page order, and the text runs between their tags."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    runs: list[tuple[int, int, str]] = field(default_factory=list)  # element, block, text


def parse(html: str) -> Page:
    """The page's visible elements and text; scripts, styles and the like are left out."""
    page, stack, block, at = Page(), [0], 0, 0

    def add_text(end: int) -> None:
        if end > at and (text := html[at:end]) and not text.isspace():
            page.runs.append((stack[-1], block, unescape(text)))
        elif end > at:
            page.runs.append((stack[-1], block, " "))

    for found in MARKUP.finditer(html):
        add_text(found.start())
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            page.runs.append((stack[-1], block, " "))
        if not tag or (tag in EMPTY and tag != "hr"):
            continue
        if tag in BLOCKS:
            block += 1
        elif tag in ("td", "th"):
            page.runs.append((stack[-1], block, " "))
        ended = tag if found["end"] else ENDS.get(tag)
        if ended:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = page.tags[stack[depth]]
                if open_tag == ended:
                    del stack[depth:]
                    break
                # An open list, table or section keeps what is outside it from being ended.
                if not found["end"] and open_tag in BLOCKS and open_tag != "p":
                    break
        if not found["end"] and tag not in EMPTY:
            values = " ".join(filter(None, (v for m in NAMES.findall(found["attributes"] or "") for v in m))).lower()
            page.tags.append(tag)
            page.parents.append(stack[-1])
            page.names.append(frozenset(TOKEN.findall(values)) if values else frozenset())
            stack.append(len(page.tags) - 1)
    add_text(len(html))
    return page


def describe(page: Page) -> np.ndarray:
    """One row of features per element: its text and tags, depth, siblings, tag and attribute names."""
    n = len(page.tags)
    parents = np.array(page.parents)
    owner = np.array([run[0] for run in page.runs], np.int64)
    text = np.bincount(owner, [len(run[2].strip()) for run in page.runs], n) if len(owner) else np.zeros(n)
    stops = np.bincount(owner, [run[2].count(".") + run[2].count(",") for run in page.runs], n) if len(owner) else np.zeros(n)
    below, linked, depth, paragraphs = np.ones(n), np.zeros(n), np.zeros(n), np.zeros(n)
    tags = np.array([TAG_GROUP.get(tag, -1) for tag in page.tags])
    paragraphs[tags == TAG_GROUP["p"]] = 1
    own = text.copy()
    for i in range(1, n):
        depth[i] = depth[parents[i]] + 1
    for i in range(n - 1, 0, -1):
        if tags[i] == TAG_GROUP["a"]:
            linked[i] = text[i]
        for total in (text, stops, below, linked, paragraphs):
            total[parents[i]] += total[i]
    up = np.maximum(parents, 0)
    siblings = np.bincount(up[1:], minlength=n)[up]
    place = np.zeros(n)
    seen: dict[int, int] = {}
    for i in range(1, n):
        place[i] = seen[parents[i]] = seen.get(parents[i], -1) + 1
    names = np.zeros((n, len(NAME_GROUPS)))
    for i, found in enumerate(page.names):
        for name in found:
            if name in NAME_GROUP:
                names[i, NAME_GROUP[name]] = 1
    some = np.maximum(text, 1)
    return np.column_stack(
        [
            np.log1p(text), text / below, linked / some, stops / some, own / some, text / np.maximum(text[up], 1),
            text / max(text[0], 1), np.log1p(paragraphs), depth, siblings, place / np.maximum(siblings, 1),
            tags[:, None] == np.arange(len(TAG_GROUPS)), tags[up][:, None] == np.arange(len(TAG_GROUPS)), names, names[up],
        ]
    ).astype(np.float64)


def choose(page: Page, likely: np.ndarray) -> np.ndarray:
    """Which elements to keep, as the likeliest choice in which nothing below a dropped element is kept.

    ``likely`` is each element's probability of holding main text.
    """
    p = np.clip(likely, 1e-6, 1 - 1e-6)
    dropped, kept = np.log1p(-p), np.log(p)
    for i in range(len(p) - 1, 0, -1):
        dropped[page.parents[i]] += dropped[i]
        kept[page.parents[i]] += max(kept[i], dropped[i])
    keep = kept >= dropped
    for i in range(1, len(p)):
        keep[i] &= keep[page.parents[i]]
    return keep


def text_of(page: Page, keep: np.ndarray) -> str:
    """The kept elements' text: one line per block, single spaces within."""
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.runs:
        if keep[element]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))
