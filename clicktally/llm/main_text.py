"""The main text of web pages, by a graphical model over the page's tree.

Every block element is either part of the article or not.  How likely that is
depends on what can be seen of the element (tag, class names, amount of text,
share of links) and on its parent: messages passed up and then down the tree
give each element its exact marginal.  All probabilities are counted on pages
whose article is known; :func:`labelled_pages` composes such pages from common
page layouts.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text belongs to the block around them.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements without text for readers.
_UNSEEN = frozenset("head title script style noscript template textarea select option button svg iframe object".split())
#: Open elements that the start of another one closes.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
#: Elements that belong together when they stand directly in the page.
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure dl hr".split())
#: Words in class names, ids and roles that hint at an element's purpose.
_HINTS = {
    "comment": "comment comments reply replies discussion disqus respond",
    "advert": "ad ads advert advertisement banner sponsor sponsored promo promotion",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination toc tabs",
    "frame": "header masthead footer sidebar aside widget related recommended share social tags meta byline",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe signup login search form paywall gdpr",
    "article": "article content post entry story body text main page",
}
_HINT = {word: kind for kind, words in _HINTS.items() for word in words.split()}
_HINT_ORDER = list(_HINTS)


class _Page(HTMLParser):
    """Block elements of a page in order, and the texts that stand in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # The page itself, and the text and paragraphs that stand directly in it.
        self.tag, self.hint, self.parent, self.label = ["html", "#text"], ["", ""], [0, 0], [None, None]
        self.size, self.linked = [0, 0], [0, 0]
        self.open = [("html", 0)]
        self.texts: list[tuple[int, str]] = []
        self.piece: list[str] = []
        self.unseen: list[str] = []
        self.links = self.piece_linked = 0
        self.feed(html)
        self.close()
        self._end_text()
        loose, total = [False, True], sum(self.size)
        for parent in self.parent[2:]:
            loose.append(loose[parent])
        if 2 * sum(size for size, inside in zip(self.size, loose, strict=True) if inside) >= total:
            self.hint[1] = "most"  # of the page's text

    def _add(self, tag: str, hint: str, parent: int, label: str | None) -> int:
        self.tag.append(tag)
        self.hint.append(hint)
        self.parent.append(parent)
        self.label.append(label)
        self.size.append(0)
        self.linked.append(0)
        return len(self.tag) - 1

    def _end_text(self) -> None:
        if self.piece:
            at = self.open[-1][1] or 1
            if text := " ".join("".join(self.piece).split()):
                self.texts.append((at, text))
                self.size[at] += len(text)
            self.linked[at] += self.piece_linked
            self.piece, self.piece_linked = [], 0

    def handle_starttag(self, tag, attributes):
        if tag == "body" or self.unseen == ["head"] and tag not in _UNSEEN | _VOID:
            self.unseen = []  # the end tag of the head may be left out
        if tag in _UNSEEN:
            if tag == "head" or tag == "title":
                self._end_text()
            self.unseen.append(tag)
        elif tag == "html":
            pass
        elif tag == "body":
            self.label[1] = dict(attributes).get("data-main")
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.piece.append(" ")
        elif tag not in _INLINE and tag not in _VOID:
            self._end_text()
            closes = _CLOSES.get(tag, ())
            if self.open[-1][0] == "p" or self.open[-1][0] in closes:
                self.open.pop()
            names = " ".join(v for k, v in attributes if v and k in ("class", "id", "role")).lower()
            kinds = {_HINT[w] for w in re.split(r"[^a-z]+", names) if w in _HINT}
            hint = next((k for k in _HINT_ORDER if k in kinds), "")
            parent = self.open[-1][1] or int(tag in _PARAGRAPHS)
            self.open.append((tag, self._add(tag, hint, parent, dict(attributes).get("data-main"))))

    def handle_startendtag(self, tag, attributes):
        if tag == "br":
            self.piece.append(" ")

    def handle_endtag(self, tag):
        if tag in _UNSEEN:
            while tag in self.unseen:
                if self.unseen.pop() == tag:
                    break
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in _INLINE and any(tag == name for name, _ in self.open[1:]):
            self._end_text()
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if not self.unseen:
            self.piece.append(data)
            if self.links:
                self.piece_linked += len(data)

    def signs(self) -> list[tuple[str, str]]:
        """What each element shows: tag with hint, and size with link share."""
        size, linked = self.size[:], self.linked[:]
        for i in range(len(size) - 1, 0, -1):
            size[self.parent[i]] += size[i]
            linked[self.parent[i]] += linked[i]
        return [
            (f"{t} {h}", f"{min(6, int(math.log2(1 + s / 20)))} {min(3, 4 * k // max(1, s))}")
            for t, h, s, k in zip(self.tag, self.hint, size, linked, strict=True)
        ]


class ArticleModel:
    """Counts of labelled elements, turned into marginals for new pages."""

    def __init__(self, pages: Iterable[str]):
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        total, moves = [1.0, 1.0], [[1.0, 1.0], [1.0, 1.0], [1.0, 1.0]]
        for html in pages:
            page, labels = _Page(html), [2]  # the page itself is neither in nor out
            for i, parent in enumerate(page.parent[1:], 1):
                labels.append(labels[parent] % 2 if page.label[i] is None else int(page.label[i]))
                moves[labels[parent]][labels[i]] += 1
            for signs, label in zip(page.signs()[1:], labels[1:], strict=True):
                total[label] += 1
                tag, hint = signs[0].split(" ")
                seen[label].update([*signs, f"{tag} *", f"* {hint}"])
        self.moves = [[x / sum(row) for x in row] for row in moves]
        self.seen, self.total = seen, total
        self.known: dict[str, float] = {}

    def _odds(self, sign: str) -> float:
        """How much likelier the sign is in an article than outside; a tag and
        hint never seen together count by themselves."""
        if sign not in self.known:
            no, yes = ((seen[sign] + 0.5) / total for seen, total in zip(self.seen, self.total, strict=True))
            tag, _, hint = sign.partition(" ")
            if not tag.isdigit() and not (self.seen[0][sign] or self.seen[1][sign]):
                self.known[sign] = self._odds(f"{tag} *") * self._odds(f"* {hint}") if "*" not in sign else 1.0
            else:
                self.known[sign] = yes / no
        return self.known[sign]

    def marginals(self, page: _Page) -> list[float]:
        """The log-odds of each element to belong to the article."""
        (stay_out, enter), (leave, stay_in), (page_out, page_in) = self.moves
        own = [math.log(self._odds(a)) + math.log(self._odds(b)) / 2 for a, b in page.signs()]
        # Sums of logarithms stay exact however many elements a page has.
        odds = lambda x: math.exp(min(60.0, max(-60.0, x)))
        up = own[:]  # from an element and all below it
        message = [0.0] * len(own)
        for i in range(len(own) - 1, 0, -1):
            below = odds(up[i])
            message[i] = math.log((leave + stay_in * below) / (stay_out + enter * below))
            up[page.parent[i]] += message[i]
        full = up[:]
        for i in range(1, len(own)):
            if page.parent[i]:
                rest = odds(full[page.parent[i]] - message[i])
                full[i] += math.log((enter + stay_in * rest) / (stay_out + leave * rest))
            else:
                full[i] += math.log(page_in / page_out)
        return full

    def main_text(self, html: str | None) -> str:
        if not html:
            return ""
        page = _Page(html)
        inside = self.marginals(page)
        return " ".join(text for at, text in page.texts if inside[at] >= 0)


def labelled_pages(count: int = 600, seed: int = 7) -> Iterator[str]:
    """Pages of common layouts with made-up text; the attribute ``data-main``
    tells for an element and all below it whether it is article, and for the
    body only whether the text outside its block elements is."""
    pick = random.Random(seed)
    words = lambda low, high: " ".join("x" * pick.randint(1, 9) for _ in range(pick.randint(low, high)))
    links = lambda: "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(pick.randint(2, 9)))
    name = lambda kind: pick.choice(_HINTS[kind].split())

    def aside(inside: bool) -> str:
        kind = pick.choice(["comment", "advert", "frame", "notice", *([] if inside else ["menu"])])
        tag = pick.choice(["div", "section", "aside", *({"notice": ["form"], "menu": ["nav", "ul"]}.get(kind, []))])
        body = {
            "menu": links, "advert": lambda: words(2, 15), "notice": lambda: f"<p>{words(2, 25)}</p>",
            "frame": lambda: pick.choice([f"<ul>{links()}</ul>", f"<p>{words(3, 30)}</p>"]),
            "comment": lambda: "".join(f"<div><p>{words(3, 60)}</p></div>" for _ in range(pick.randint(1, 5))),
        }[kind]()
        named = f' class="{name(kind)}"' if tag in ("div", "section", "ul") or pick.random() < 0.5 else ""
        return f'<{tag}{named} data-main="0">{body}</{tag}>'

    def article() -> str:
        parts = [f"<p>{words(1, pick.choice([5, 40, 200]))}</p>" for _ in range(pick.randint(1, 12))]
        for tag in ("h2", "blockquote", "pre", "ul", "ol", "table", "figure", "div", "section"):
            if pick.random() < 0.12:
                inner = {"ul": f"<li>{words(2, 20)}</li>", "ol": f"<li>{words(2, 20)}</li>",
                         "table": f"<tr><td>{words(1, 5)}</td></tr>", "div": f"<p>{words(5, 50)}</p>",
                         "section": f"<h3>{words(1, 5)}</h3><p>{words(5, 50)}</p>"}.get(tag, words(2, 30))
                parts.insert(pick.randint(0, len(parts)), f"<{tag}>{inner}</{tag}>")
        if pick.random() < 0.4:
            parts.insert(pick.randint(1, len(parts)), aside(True))
        title = f"<h1>{words(2, 12)}</h1>"
        return pick.choice([title, f"<header>{title}</header>", ""]) + "".join(parts)

    def page(stray: str = "") -> str:
        tag = pick.choice(["article", "article", "main", "div", "div", "section"])
        named = f' class="{name("article")}"' if tag in ("div", "section") or pick.random() < 0.3 else ""
        main = f'<{tag}{named} data-main="1">{article()}</{tag}>'
        before = [f"<{t}>{b}</{t}>" for t, b in (("header", f"<p>{words(1, 6)}</p>"), ("nav", f"<ul>{links()}</ul>")) if pick.random() < 0.7]
        after = [aside(False) for _ in range(pick.randint(0, 3))] + [f"<footer>{words(2, 20)}</footer>"] * (pick.random() < 0.8)
        return f"<html><body>{stray}{''.join(before)}{aside(False) * (pick.random() < 0.5)}{main}{''.join(after)}</body></html>"

    def bare_page() -> str:
        text = "<br><br>".join(words(10, 150) for _ in range(pick.randint(1, 12)))
        if pick.random() < 0.5:
            return f'<body data-main="1">{text}</body>'
        menu, foot = f"<ul>{links()}</ul>", f"<footer>{words(2, 20)}</footer>"
        title = f'<h1 data-main="1">{words(2, 12)}</h1>' * (pick.random() < 0.5)
        return f'<body data-main="1">{menu * (pick.random() < 0.5)}{title}{text}{foot * (pick.random() < 0.5)}</body>'

    def loose_page() -> str:
        before = f'<div class="{name("menu")}"><ul>{links()}</ul></div>' * (pick.random() < 0.4)
        after = (aside(False) if pick.random() < 0.4 else "") + f"<footer>{words(2, 20)}</footer>" * (pick.random() < 0.4)
        return f'<body data-main="1">{before}{article()}{after}</body>'

    for _ in range(count):
        yield page()
    for _ in range(count // 10):
        yield bare_page()
        yield loose_page()
        yield page(stray=pick.choice([words(1, 8), f'<a href="#">{words(1, 4)}</a>', f"<p>{words(1, 20)}</p>"]))


def _extract(model: ArticleModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return run


def main_texts(pages: DataFrame, model: ArticleModel) -> DataFrame:
    """The article of every page as plain text: ``page_id``, ``url``, ``text``
    and ``n_chars``, one row per input row.

    Blocks stand in page order, joined by a space, white space inside them
    being one space.  Null and empty pages, and pages without an article, have
    an empty text; other columns are ignored.
    """
    return pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")
    ).mapInArrow(_extract(model), "page_id bigint, url string, text string, n_chars bigint")
