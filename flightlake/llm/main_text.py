"""The main text of web pages: boosted trees judge DOM nodes, a tree search picks a whole.

Each element gets features of its subtree (text, links, tags), its attributes, its depth and
its siblings, and the trees give the odds that it holds main text. Decoding then picks the
likeliest labelling in which nothing under a dropped element is kept.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.boosted_trees import BoostedTrees
from flightlake.llm.store import Shared

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object canvas select textarea "
                   "button option form-label".split())
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul caption".split())
# Elements that end when another of the same group begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
           "th": {"tr", "table"}, "option": {"select"}}

# Tags and attribute words that say what an element is for; each group is one feature.
TAG_GROUPS = ("nav menu", "header hgroup", "footer", "aside", "form fieldset", "article main", "section div",
              "p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tr td th", "a", "figure")
WORD_GROUPS = ("nav navigation menu navbar breadcrumb breadcrumbs toc pagination pager", "header masthead banner top",
               "footer foot bottom copyright contentinfo", "sidebar side aside widget complementary related recommended",
               "ad ads advert advertisement sponsor sponsored promo",
               "comment comments reply replies discussion disqus respond",
               "cookie cookies notice consent alert popup modal newsletter subscribe banner message",
               "share social tags meta search login form",
               "article post content main entry story body text")

_WORD = re.compile(r"[a-z]+")
_NONE: frozenset = frozenset()


class _Element:
    __slots__ = ("tag", "words", "parent", "parts", "depth", "number")

    def __init__(self, tag, words, parent, number):
        self.tag, self.words, self.parent, self.number = tag, words, parent, number
        self.depth = parent.depth + 1 if parent else 0
        self.parts: list = []  # text and elements, in page order


class _Tree(HTMLParser):
    """Elements in page order; tags that were left open or never opened do no harm."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("root", frozenset(), None, 0)]
        self.open = self.elements[0]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end({"p"}, BLOCKS - {"p"})
        if tag in _ENDS:
            self._end(_ENDS[tag], _SCOPES[tag])
        words = frozenset(w for name, value in attrs if name in ("class", "id", "role", "itemprop") and value
                          for w in _WORD.findall(value.lower())) if attrs else _NONE
        element = _Element(tag, words, self.open, len(self.elements))
        if tag == "label" and self._within("form"):
            element.tag = "form-label"  # in a sentence a label is text
        self.elements.append(element)
        self.open.parts.append(element)
        if tag not in VOID:
            self.open = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end({tag}, {"root"})

    def handle_data(self, data):
        self.open.parts.append(data)

    def _within(self, tag):
        element = self.open
        while element and element.tag != tag:
            element = element.parent
        return element is not None

    def _end(self, tags, scope):
        """Close the innermost open element of ``tags`` unless one of ``scope`` stands in between."""
        element = self.open
        while element.parent and element.tag.removeprefix("form-") not in tags:
            if element.tag in scope:
                return
            element = element.parent
        if element.parent:
            self.open = element.parent


_TAGS = [frozenset(g.split()) for g in TAG_GROUPS]
_NAMES = [frozenset(g.split()) for g in WORD_GROUPS]
_GROUPS = len(_TAGS) + len(_NAMES)


def _groups(tag: str, words: frozenset) -> int:
    """The groups that a tag and its attribute words belong to, a bit for each."""
    if not words and tag in _BY_TAG:
        return _BY_TAG[tag]
    return sum(1 << k for k, found in enumerate(
        [*(tag in g for g in _TAGS), *(not words.isdisjoint(g) for g in _NAMES)]) if found)


_BY_TAG: dict[str, int] = {}
_BY_TAG.update({tag: _groups(tag, _NONE) for tag in BLOCKS | HIDDEN | VOID | {"a", "b", "i", "span", "em", "strong"}})


def _features(elements: list[_Element]) -> np.ndarray:
    """A row for each element; children come after parents, so sums run backwards."""
    n = len(elements)
    chars, links, stops, tags, blocks = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
    parent, groups, around = [0] * n, [0] * n, [0] * n
    hidden, in_link = [False] * n, [False] * n
    for i, e in enumerate(elements):
        up = parent[i] = e.parent.number if e.parent else 0
        tag = e.tag
        hidden[i] = hidden[up] or tag in HIDDEN
        in_link[i] = in_link[up] or tag == "a"
        blocks[i] = int(tag in BLOCKS)
        groups[i] = _groups(tag, e.words)
        # What the elements around say counts too, such as a list inside a menu.
        around[i] = around[up] | groups[i]
        if not hidden[i]:
            for text in e.parts:
                if text.__class__ is str:
                    chars[i] += len(text.strip())
                    stops[i] += text.count(".") + text.count(",")
            if in_link[i]:
                links[i] = chars[i]
    for i in range(n - 1, 0, -1):
        up = parent[i]
        chars[up] += chars[i]
        links[up] += links[i]
        stops[up] += stops[i]
        tags[up] += tags[i]
        blocks[up] += blocks[i]
    chars, links, stops, tags, blocks, parent = map(np.array, (chars, links, stops, tags, blocks, parent))
    some = np.maximum(chars, 1)
    bits = np.arange(_GROUPS)
    own, near = ((np.array(g)[:, None] >> bits) & 1 for g in (groups, np.array(around)[parent]))
    siblings = np.bincount(parent, minlength=n)[parent]
    return np.column_stack([own, near, np.log1p(chars), links / some, chars / tags, stops / some,
                            chars / some[0], chars / some[parent], np.log1p(blocks),
                            [min(e.depth, 30) for e in elements], np.minimum(siblings, 200)])


def _kept(elements: list[_Element], odds: np.ndarray) -> list[bool]:
    """The likeliest labelling in which everything under a dropped element is dropped.

    Elements within a line of text, such as links and bold words, go with what holds them.
    """
    judged = np.array([e.tag in BLOCKS for e in elements])
    keep, drop = ((-np.logaddexp(0, side) * judged).tolist() for side in (-odds, odds))
    for i in range(len(elements) - 1, 0, -1):
        up = elements[i].parent.number
        keep[up] += max(keep[i], drop[i]) if elements[i].tag in BLOCKS else keep[i]
        drop[up] += drop[i]
    kept = [True] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        kept[i] = kept[e.parent.number] and (e.tag not in BLOCKS or keep[i] > drop[i])
    return kept


def _blocks(elements: list[_Element], kept: list[bool]) -> list[str]:
    """Text of the kept elements, one string per block, with single spaces."""
    found, line = [], []

    def end():
        text = " ".join("".join(line).split())
        if text:
            found.append(text)
        line.clear()

    stack: list = [elements[0]]
    while stack:
        part = stack.pop()
        if part.__class__ is str:
            line.append(part)
        elif part is None:
            end()
        elif part.tag == "br":
            line.append(" ")
        elif part.tag not in HIDDEN and kept[part.number]:
            if part.tag in BLOCKS:
                end()
                stack.append(None)
            stack += reversed(part.parts)
    end()
    return found


class MainText:
    """A trained model that extracts main text."""

    def __init__(self, pages: int = 1000, seed: int = 0):
        """Train on ``pages`` made-up pages in which the main text is known."""
        made = random.Random(seed)
        rows, target = [], []
        for _ in range(pages):
            elements = _Tree(_made_page(made)).elements
            holds = np.zeros(len(elements))
            for e in reversed(elements):
                holds[e.number] = holds[e.number] or any(isinstance(p, str) and _MARK in p for p in e.parts)
                if e.parent and holds[e.number]:
                    holds[e.parent.number] = 1
            rows.append(_features(elements))
            target.append(holds)
        self.model = BoostedTrees(trees=75, depth=5).fit(np.concatenate(rows), np.concatenate(target))

    def extract(self, htmls: list[str | None]) -> list[str]:
        """Main text of each page; empty for null, empty and textless pages."""
        trees = [_Tree(h or "").elements for h in htmls]
        if not trees:
            return []
        odds = np.split(self.model.predict(np.concatenate([_features(t) for t in trees])),
                        np.cumsum([len(t) for t in trees])[:-1])
        return ["\n".join(_blocks(t, _kept(t, o))) for t, o in zip(trees, odds)]


# Made-up training pages ------------------------------------------------------------------

# Stands in every piece of main text of a made-up page.
_MARK = "†"


def _made_words(made: random.Random, n: int, mark: str) -> str:
    words = ["".join(made.choice(("ka", "lo", "mi", "ter", "un", "es", "a")) for _ in range(made.randint(1, 4)))
             + made.choice(("", "", "", "", "", ",", ".")) for _ in range(n)]
    return " ".join(words) + mark + ("." if n > 5 or made.random() < 0.7 else "")


def _made_page(made: random.Random) -> str:
    """A page of a random layout: main text among menus, notices, adverts, comments and forms."""
    def text(low, high, mark=""):
        return _made_words(made, made.randint(low, high), mark)

    def links(n, mark=""):
        return "".join(f'<li><a href="/{i}">{text(1, 3, mark)}</a></li>' for i in range(n))

    def named(words):
        return made.choice(('class="{}"', 'id="{}"')).format(made.choice(words.split()))

    def paragraphs(low, high, longest, mark=""):
        return "".join(f"<p>{text(1, longest, mark)}"
                       + (f' <a href="/">{text(1, 5, mark)}</a>, {text(1, 9, mark)}' if made.random() < 0.25 else "")
                       + made.choice(("</p>", "", "<br>"))
                       for _ in range(made.randint(low, high)))

    def table():
        wide = made.randint(1, 5)
        rows = ["".join(f"<{cell}>{made.choice((text(1, 4, _MARK), str(made.randint(0, 9999)) + _MARK))}</{cell}>"
                        for _ in range(wide)) for cell in ("th", *["td"] * made.randint(1, 9))]
        return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows[made.random() < 0.3:]) + "</table>"

    def insert():
        """What stands between paragraphs of an article."""
        return made.choice((
            table, table,
            lambda: f"<ul>{links(made.randint(1, 12), _MARK)}</ul>",
            lambda: f"<p>{text(1, 9, _MARK)}</p><ol>{links(made.randint(1, 8), _MARK)}</ol>",
            lambda: f"<dl><dt>{text(1, 3, _MARK)}</dt><dd>{text(1, 20, _MARK)}</dd></dl>",
            lambda: f"<figure><img src=x><figcaption>{text(1, 15, _MARK)}</figcaption></figure>",
            lambda: f"<pre>{text(1, 40, _MARK)}</pre>",
            lambda: f"<p>{text(1, 9, _MARK)} <label>{text(1, 3, _MARK)}</label> {text(1, 9, _MARK)}</p>"))()

    def chrome():
        """Something that isn't main text, by tag or by attributes."""
        return made.choice((
            lambda: f"<nav><ul>{links(made.randint(1, 12))}</ul></nav>",
            lambda: f'<div {named("nav menu navbar breadcrumb")}><ul>{links(made.randint(2, 9))}</ul></div>',
            lambda: f'<div {named("ad ads advert sponsored promo")}>{text(2, 60)}</div>',
            lambda: f"<aside><h3>{text(1, 4)}</h3>{paragraphs(1, 3, 40)}</aside>",
            lambda: f'<div {named("sidebar widget related")}><h3>{text(1, 4)}</h3>{paragraphs(1, 4, 40)}</div>',
            lambda: f'<div {named("cookie notice alert newsletter consent")}><p>{text(4, 40)}</p></div>',
            lambda: f'<form action="/q"><label>{text(1, 5)}</label><input name="q"><p>{text(1, 20)}</p></form>'))()

    def comments():
        each = "".join(f'<div {named("comment reply")}><b>{text(1, 2)}</b>{paragraphs(1, 2, 60)}</div>'
                       for _ in range(made.randint(1, 5)))
        return f'<{(tag := made.choice(("section", "div")))} {named("comments discussion")}><h3>{text(1, 3)}</h3>{each}</{tag}>'

    if made.random() < 0.12:
        # A page that is little more than its text.
        body = f"<h1>{text(1, 6, _MARK)}</h1>" * (made.random() < 0.3) + (
            paragraphs(1, 2, made.choice((6, 40)), _MARK) if made.random() < 0.8 else insert())
        body = made.choice(("{}", "<div>{}</div>", "<main>{}</main>", "<article>{}</article>")).format(body)
        menu = f"<nav>{text(1, 2)}</nav>" if made.random() < 0.3 else f"<nav><a href=/>{text(1, 2)}</a></nav>"
        around = made.choice((("", ""), ("", ""), (menu, ""), (menu, f"<footer>{text(1, 9)}</footer>"), ("", chrome()),
                              (chrome(), f"<footer><p>{text(1, 9)}</p></footer>")))
        return f"<html><body>{around[0]}{body}{around[1]}</body></html>"

    heading = f"<h1>{text(1, 12, _MARK)}</h1>"
    if made.random() < 0.2:
        heading = f"<header>{heading}</header>"
    body = heading * (made.random() < 0.9) + made.choice(("", "<p><b>" + text(1, 90, _MARK) + "<br>")) \
        + paragraphs(1, 9, made.choice((12, 80, 200)), _MARK)
    if made.random() < 0.3:
        body += f"<h2>{text(1, 6, _MARK)}</h2><ul>" + "".join(
            f"<li>{text(1, 20, _MARK)}</li>" for _ in range(made.randint(1, 6))) + "</ul>"
    if made.random() < 0.2:
        body += f"<blockquote>{text(3, 40, _MARK)}</blockquote><table><tr><td>{text(1, 5, _MARK)}</td></tr></table>"
    for _ in range(made.choice((0, 0, 1, 1, 2))):
        body += insert() + paragraphs(0, 2, 60, _MARK)
    if made.random() < 0.4:
        body += chrome() + paragraphs(1, 3, 60, _MARK)
    inside = comments() if made.random() < 0.15 else ""
    tag = made.choice(("article", "article", "main", "div", "section"))
    name = "" if tag in ("article", "main") and made.random() < 0.7 else " " + named("content article post entry story main")
    article = f"<{tag}{name}>{body}{inside}</{tag}>"
    if made.random() < 0.4:
        article = f'<div {named("wrapper page container layout")}>{article}{chrome() * (made.random() < 0.4)}</div>'
    header = f'<header><a href="/">{text(1, 3)}</a><p>{text(1, 10)}</p></header>' if made.random() < 0.4 else ""
    footer = made.choice(("<footer>{}</footer>", f'<div {named("footer copyright")}>{{}}</div>')).format(
        made.choice((text(2, 60), f"<p>{text(2, 40)}</p><ul>{links(3)}</ul>")))
    before = "".join(chrome() for _ in range(made.randint(0, 3)))
    after = (comments() if made.random() < 0.3 else "") + "".join(chrome() for _ in range(made.randint(0, 2)))
    return (f"<!DOCTYPE html><html><head><title>{text(2, 9)}</title><style>p{{}}</style></head><body>"
            f"{header}{before}{article}{after}{footer}</body></html>")


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each row's whole ``html`` in column ``into``.

    White space inside a block becomes one space, and blocks are joined by line breaks in page
    order. Null and empty pages, and pages without main text, give an empty string. A column
    named ``into`` is replaced; rows are neither dropped nor merged.
    """
    model = Shared(pages.sparkSession, MainText())

    @F.pandas_udf("string")
    def extracted(htmls: pd.Series) -> pd.Series:
        # Some pages at a time, since a parsed tree takes many times its text.
        found = [t for i in range(0, len(htmls), 50) for t in model.value.extract(list(htmls[i:i + 50]))]
        return pd.Series(found, dtype=object)

    return pages.withColumn(into, extracted(F.col(html)))
