"""Main text of web pages by boosted trees over the nodes of the page.

Every block element is a node with statistics of its subtree, its attributes,
its depth and its siblings. Trees give each node a chance to belong to the
article; the best consistent choice is then taken, in which nothing is kept
inside a node that is left out. The trees learn from layouts that are built
around texts of the pages themselves, so that each node's part is known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import boosting, tables

# Pages whose texts the training layouts are built from, at most.
FITTED_PAGES = 400

BLOCKS = set("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre "
             "figure figcaption header footer nav aside form fieldset details summary address hr dialog menu center".split())
UNSEEN = set("script style noscript template iframe svg title object canvas audio video select option textarea button datalist annotation annotation-xml".split())
# Elements that a new element of the kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = set("ul ol dl table menu body article section div main td th".split())

MAIN_TAGS = ("article", "main")
SIDE_TAGS = ("nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset")
MAIN_TOKENS = set("article main content post entry story body text blog page hentry prose".split())
SIDE_TOKENS = set("ad ads advert advertisement adverts banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header masthead footer "
                  "sidebar side aside widget related recommended comment comments reply replies respond disqus discussion cookie cookies consent notice alert "
                  "popup modal overlay newsletter subscribe signup login search share social sharing tags pagination pager hidden copyright legal toolbar "
                  "complementary contentinfo form".split())
_TOKENS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class _Reader(HTMLParser):
    """Tags and texts of a page in order: kind, tag or text, attributes."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.steps: list[tuple[str, str, list]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.steps.append(("start", tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        self.steps.append(("end", tag, []))

    def handle_data(self, data: str) -> None:
        self.steps.append(("text", data, []))


def _seen(steps: list[tuple[str, str, list]]) -> Iterator[tuple[str, str, list]]:
    """``steps`` without unseen elements. One that isn't closed within the block
    around it ends where the next block begins or ends."""
    ends, inside, count = {}, [], Counter()
    for k, (kind, tag, _) in enumerate(steps):
        if kind == "start" and (tag in BLOCKS or tag in UNSEEN) and tag != "hr":
            if tag in BLOCKS and inside and inside[-1][0] == "p":
                count[inside.pop()[0]] -= 1
            inside.append((tag, k))
            count[tag] += 1
        elif kind == "end" and count[tag]:
            name = None
            while name != tag:
                name, start = inside.pop()
                count[name] -= 1
            ends[start] = k
    k = 0
    while k < len(steps):
        kind, tag, _ = steps[k]
        if kind == "text" or tag not in UNSEEN:
            yield steps[k]
        elif k in ends:
            k = ends[k]
        elif kind == "start":
            while k + 1 < len(steps) and (steps[k + 1][0] == "text" or steps[k + 1][1] not in BLOCKS):
                k += 1
        k += 1


class Page:
    """The block elements of a page, parents first, and its blocks of text."""

    def __init__(self, html: str | None):
        self.tags, self.parents, self.attributes, self.parts = ["page"], [-1], [()], [None]
        self.blocks: list[tuple[int, str, int]] = []  # node, text, characters in links
        self._open, self._link = [0], 0
        self._text: list[str] = []
        self._linked = 0
        for kind, given, attributes in _seen(_Reader(html or "").steps):
            if kind == "start":
                self._start(given, attributes)
            elif kind == "end":
                self._end(given)
            else:
                self._text.append(given)
                self._linked += self._link * len(given)
        self._flush()

    def _flush(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
            self._text, self._linked = [], 0

    def _start(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._link = 1
        elif tag in BLOCKS:
            self._flush()
            self._link = 0
            if self.tags[self._open[-1]] == "p":
                self._open.pop()
            if tag in ENDS:
                for depth in range(len(self._open) - 1, 0, -1):
                    if self.tags[self._open[depth]] in ENDS[tag]:
                        del self._open[depth:]
                        break
                    if self.tags[self._open[depth]] in HOLDERS:
                        break
            if tag != "hr":
                given = dict(attributes)
                words = " ".join(given.get(name) or "" for name in ("class", "id", "role"))
                hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in (given.get("style") or "").replace(" ", "")
                self.parents.append(self._open[-1])
                self._open.append(len(self.tags))
                self.tags.append(tag)
                self.attributes.append(tuple(t.lower() for t in _TOKENS.findall(words)) + ("hidden",) * hidden)
                self.parts.append(given.get("data-part"))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link = 0
        elif tag in BLOCKS:
            for depth in range(len(self._open) - 1, 0, -1):
                if self.tags[self._open[depth]] == tag:
                    self._flush()
                    del self._open[depth:]
                    break

    def features(self) -> np.ndarray:
        count = len(self.tags)
        parents = np.array(self.parents)
        own = np.zeros((count, 4))  # characters, characters in links, blocks, stops
        for node, text, linked in self.blocks:
            own[node] += len(text), linked, 1, text.count(".") + text.count(",")
        below, size = own.copy(), np.ones(count)
        for node in range(count - 1, 0, -1):
            below[parents[node]] += below[node]
            size[parents[node]] += size[node]
        flags = np.array([(t in MAIN_TAGS, t in SIDE_TAGS, bool(MAIN_TOKENS.intersection(a)), bool(SIDE_TOKENS.intersection(a)), t[0] == "h" and t[1:].isdigit(),
                           t in ("ul", "ol", "li", "dl", "dt", "dd"), t == "p") for t, a in zip(self.tags, self.attributes)], float)
        depth, above = np.zeros(count), np.zeros((count, 4))
        place, brothers = np.zeros(count), np.bincount(parents[1:], minlength=count)
        seen = np.zeros(count)
        for node in range(1, count):
            parent = parents[node]
            depth[node] = depth[parent] + 1
            above[node] = np.maximum(above[parent], flags[parent, :4])
            place[node] = seen[parent]
            seen[parent] += 1
        among = np.maximum(brothers[parents], 1)
        chars = np.maximum(below[:, 0], 1)
        return np.column_stack([
            depth, np.log1p(below[:, 0]), below[:, 0] / max(below[0, 0], 1), below[:, 1] / chars, np.log1p(own[:, 0]), chars / np.maximum(below[:, 2], 1),
            100 * below[:, 3] / chars, chars / size, place / among, np.log1p(among), below[:, 0] / np.maximum(below[parents, 0], 1), flags, above])

    def text(self, chance: np.ndarray) -> str:
        """Blocks of the likeliest choice of nodes that keeps no node inside one
        that is left out."""
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
        keep, leave = np.log(chance), np.log(1 - chance)
        keep[0], leave[0] = 0, 0
        for node in range(len(keep) - 1, 0, -1):
            parent = self.parents[node]
            keep[parent] += max(keep[node], leave[node])
            leave[parent] += leave[node]
        kept = keep > leave
        kept[0] = True
        for node in range(1, len(kept)):
            kept[node] &= kept[self.parents[node]]
        return "\n".join(text for node, text, _ in self.blocks if kept[node])


def _layout(texts: list[str], rng: random.Random) -> str:
    """A page around some texts; ``data-part`` says what belongs to the article."""
    words = " ".join(texts).split()
    some = lambda low, high: escape(" ".join(rng.choice(words) for _ in range(rng.randint(low, high))))
    plain = lambda: f' class="{rng.choice(["row", "box", "c1", "wrap", "col", "inner"])}"' if rng.random() < 0.5 else ""

    def side(kinds: str, low: int, high: int, tag: str = "div") -> str:
        kind = rng.choice(kinds.split())
        body = rng.choice([lambda: some(low, high), lambda: f"<p>{some(low, high)}</p>", lambda: f"<h3>{some(1, 3)}</h3><p>{some(low, high)}</p>",
                           lambda: "<ul>" + "".join(f'<li><a href="#">{some(1, 4)}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"])()
        name = f' {rng.choice(["class", "id"])}="{kind}"' if tag == "div" or rng.random() < 0.4 else ""
        return f'<{tag}{name} data-part="side">{body}</{tag}>'

    def comments() -> str:
        one = lambda: f'<div class="{rng.choice(["comment", "reply", "comment-body"])}"><p>{some(5, 60)}</p></div>'
        return f'<{(t := rng.choice(["div", "section"]))} {rng.choice(["id", "class"])}="comments" data-part="side"><h3>{some(1, 2)}</h3>{"".join(one() for _ in range(rng.randint(1, 8)))}</{t}>'

    inner = [f"<h1>{some(3, 9)}</h1>"] * (rng.random() < 0.8)
    for text in texts:
        inner.append(rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}</b><p>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<div>{}</div>"]).format(escape(text)))
        if rng.random() < 0.08:
            inner.append(side("ad ads advert share social newsletter related promo", 3, 25))
    if rng.random() < 0.2:
        inner.append(comments())
    tag, name = rng.choice([("article", ""), ("article", ""), ("main", ""), ("div", ' class="content"'), ("div", ' id="main"'), ("div", ' class="post entry"'),
                            ("div", ' class="article-body"'), ("section", ""), ("div", plain())])
    before = [side("nav menu navbar breadcrumbs", 2, 12, rng.choice(["nav", "div"])), side("header masthead banner", 2, 12, rng.choice(["header", "div"])),
              side("cookie-notice notice alert consent", 5, 30), side("ad advert sponsored banner", 3, 30), side("search login", 1, 5, rng.choice(["form", "div"]))]
    after = [side("sidebar widget related", 4, 60, rng.choice(["aside", "div"])), side("footer copyright", 3, 25, rng.choice(["footer", "div"])),
             side("newsletter subscribe signup", 4, 20, rng.choice(["form", "div"])), side("ad promo", 3, 30), comments()]
    pick = lambda parts: "".join(part for part in parts if rng.random() < 0.6)
    middle = f'{pick(before)}<{tag}{name} data-part="main">{"".join(inner)}</{tag}>{pick(after)}'
    return f"<html><body>{f'<div{plain()}>{middle}</div>' if rng.random() < 0.4 else middle}</body></html>"


def _labels(page: Page) -> np.ndarray:
    """1 for nodes of the article and for those around it."""
    state = np.zeros(len(page.tags))
    for node in range(1, len(state)):
        part = page.parts[node]
        state[node] = state[page.parents[node]] if part is None else part == "main"
    for node in range(len(state) - 1, 0, -1):
        if state[node]:
            state[page.parents[node]] = 1
    return state


def fit_extractor(pages: DataFrame, limit: int = FITTED_PAGES) -> boosting.Forest:
    """Learn from layouts around the texts of at most ``limit`` pages, chosen by
    a hash of their id. ``pages`` has ``page_id`` and ``html``."""
    sample = pages.where("html is not null").select("page_id", "html").orderBy(F.xxhash64("page_id"), "page_id").limit(limit).toLocalIterator()
    rows, labels = [np.zeros((0, 22))], [np.zeros(0)]
    for row in sample:
        texts = [text for _, text, _ in Page(row.html).blocks if len(text) > 60]
        rng = random.Random(str(row.page_id))
        for _ in range(3 if texts else 0):
            page = Page(_layout(rng.sample(texts, rng.randint(1, min(len(texts), 12))), rng))
            rows.append(page.features()[1:])
            labels.append(_labels(page)[1:])
    return boosting.fit(np.concatenate(rows), np.concatenate(labels), trees=80, depth=4)


def extractor(forest: boosting.Forest):
    """A column function from HTML to the main text."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            out = []
            for start in range(0, len(pages), 200):
                parsed = [Page(html) for html in pages.iloc[start:start + 200]]
                chances = forest.probability(np.concatenate([page.features() for page in parsed]))
                cuts = np.cumsum([len(page.tags) for page in parsed])[:-1]
                out += [page.text(chance) for page, chance in zip(parsed, np.split(chances, cuts))]
            yield pd.Series(out, dtype=object)
    return extract


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, a line for each block; empty if none."""
    pages = tables.read(spark, base_dir, "pages")
    return (pages.select("page_id", "url", extractor(fit_extractor(pages))("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
