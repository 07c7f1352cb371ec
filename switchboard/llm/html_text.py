"""Main text of a web page by composite text density.

A page is parsed into nodes. A node's density is its characters per tag, lowered where much of the text is link text.
Running text lifts the summed density of the children of the node that holds it, so the main text is the subtree with
the largest sum among nodes whose density reaches the lowest one on the way from the densest node up to the body.
"""

from __future__ import annotations

import collections
import html
import itertools
import math
import operator
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.batches import text_udf

TAG = re.compile(r"<(?:!--|(/?)([a-zA-Z][^\s/>]*+)|[!?/])")
# Rest of a tag; a value in quotes can hold the tag's closing sign.
REST = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that end an open element of the first kind, unless one of the second kind lies in between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
# Elements that never hold main text, and words in class, id or role that mark such parts. Wrappers of a whole page can
# have such words too ("has-sidebar"), or be a form, so these parts go only if the running text is elsewhere.
ASIDE = {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog", "svg", "canvas", "object"}
# Words for texts by others than the author: each such part is judged alone, as many readers can write more than the author.
FOREIGN = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "comment", "comments", "cookie",
           "cookies", "disqus", "login", "modal", "newsletter", "notice", "notices", "popup", "promo", "promotion",
           "related", "replies", "signup", "sponsor", "sponsored", "subscribe"}
# Words for places and features of a page: parts named alike are judged together, as an article can be built of them.
LAYOUT = {"banner", "breadcrumb", "breadcrumbs", "complementary", "contentinfo", "footer", "header", "masthead", "menu",
          "nav", "navbar", "navigation", "search", "share", "sharing", "sidebar", "social", "toolbar", "widget"}

# Text beside the densest part belongs to it down to this fraction of the density found on the way to the body.
SECTION = 4
# The body has furniture of its own, so it is taken only if its other text has at least this fraction of the part's density.
EQUAL = 2
# A part with a marked name is beside the main text if an article element next to it has at least this fraction of its text.
BESIDE = 10
# Parts named alike, with a layout word, are page furniture if they have at most this fraction of the running text.
FURNITURE = 3


class Page:
    """Nodes in page order with their parent, tag, end of subtree, and own characters, tags, link characters and tags."""

    def __init__(self, source: str):
        self.parent, self.tag, self.end = [-1], ["html"], [0]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [0], [0], [0]
        self.hides, self.marked = [False], [""]
        self.texts: list[tuple[int, int, str]] = []
        self._parse(source)
        if any(self.marked):
            self._drop_marked()

    def _parse(self, source: str) -> None:
        stack, block, hidden, links, at, quotes = [0], 0, 0, 0, 0, True
        # Places in the stack of the open elements of each name, and of all open blocks.
        places: dict[str, list[int]] = collections.defaultdict(list)
        blocks: list[int] = []
        while True:
            token, end, rest = TAG.search(source, at), 0, ""
            if token and token[0] == "<!--":
                end = source.find("-->", token.end()) + 3
                end = end if end > 2 else len(source)
            elif token:
                whole = REST.match(source, token.end()) if quotes and token[2] else None
                # Where no tag ends outside quotes any more, quotes are out of step, and the next closing sign counts.
                quotes = quotes and (whole is not None or not token[2])
                end = whole.end() if whole else source.find(">", token.end()) + 1
                rest = source[token.end():end]
            text = source[at:token.start() if end else len(source)]
            if text and not hidden:
                node, text = stack[-1], html.unescape(text) if "&" in text else text
                self.texts.append((node, block, text))
                size = len(text) - text.count(" ")
                self.chars[node] += size
                self.link_chars[node] += size if links else 0
            if not end:
                break
            at = end
            closing, name = token.groups()
            if name is None:
                continue
            name = name.lower()
            if not closing and name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            block += name in BLOCKS
            if name in VOID:
                if not hidden:
                    self.tags[stack[-1]] += 1
                    if name == "br":
                        self.texts.append((stack[-1], block, " "))
                continue
            depth = 0
            if closing:
                depth = places[name][-1] if places[name] else 0
            elif name in CLOSES:
                ends, limits = CLOSES[name]
                depth, limit = (max((places[tag][-1] for tag in tags if places[tag]), default=0) for tags in (ends, limits))
                depth = depth if depth > limit else 0
            elif name in BLOCKS and blocks:
                depth = blocks[-1] if self.tag[stack[blocks[-1]]] == "p" else 0
            while depth and len(stack) > depth:
                node = stack.pop()
                self.end[node] = len(self.tag)
                hidden -= self.hides[node]
                links -= self.tag[node] == "a"
                places[self.tag[node]].pop()
                if self.tag[node] in BLOCKS:
                    blocks.pop()
            if closing:
                continue
            node, parent = len(self.tag), stack[-1]
            hides = name in ASIDE or name == "header" and not (places["article"] or places["main"])
            for values, value in ((self.parent, parent), (self.tag, name), (self.end, 0), (self.chars, 0),
                                  (self.link_chars, 0), (self.tags, int(not hidden and not hides)), (self.link_tags, 0)):
                values.append(value)
            self.hides.append(hides)
            self.marked.append("" if hidden or hides else self._marks(name, rest))
            places[name].append(len(stack))
            if name in BLOCKS:
                blocks.append(len(stack))
            stack.append(node)
            hidden += hides
            links += name == "a"
            self.link_tags[node] = int(links > 0 and not hidden)
        for node in stack:
            self.end[node] = len(self.tag)

    def _marks(self, name: str, rest: str) -> str:
        """Names without numbers of a part that they mark as page furniture; for foreign parts only FOREIGN's words."""
        if name == "form":
            return name
        if name in ("body", "html", "article", "main", "header") or "=" not in rest:
            return ""
        values = " ".join("".join(m.groups("")[1:]) for m in ATTRIBUTE.finditer(rest)).lower()
        words = set(re.split(r"[\s_-]+", values))
        return " ".join(words & FOREIGN) or re.sub(r"\d+", "", values) * (not LAYOUT.isdisjoint(words))

    def _drop_marked(self) -> None:
        """Empty the marked parts, smallest first, but keep those that hold the running text.

        A part with foreign words stays if it has most of the text left by then; parts with layout words stay if those
        named alike in the same part together have over 1 / FURNITURE of what the foreign ones leave. A part beside an article
        or main element goes too, unless that has under 1 / BESIDE of the part's text.
        """
        running = list(map(operator.sub, self.chars, self.link_chars))
        before = [0, *itertools.accumulate(running)]
        size = [before[end] - before[i] for i, end in enumerate(self.end)]
        # Per node: the marked part around it, and whether it is in an article; per part: text of articles directly in it.
        outer, named, beside = [0] * len(size), [False] * len(size), [0] * len(size)
        for i in range(1, len(size)):
            up = self.parent[i]
            outer[i] = up if self.marked[up] else outer[up]
            named[i] = named[up] or self.tag[i] in ("article", "main")
            beside[outer[i]] += running[i] if named[i] and not self.marked[i] else 0
        left, lost, dropped = before[-1], [0] * len(size), []
        parts = sorted((i for i, marked in enumerate(self.marked) if marked), key=lambda i: (size[i], -i))
        foreign = {i for i in parts if not FOREIGN.isdisjoint(self.marked[i].split())}
        for i in (i for i in parts if i in foreign):
            own = size[i] - lost[i]
            if 2 * own <= left or not named[i] and BESIDE * beside[outer[i]] >= own:
                left, lost[i] = left - own, size[i]
                dropped.append(i)
            lost[outer[i]] += lost[i]
        together: dict[tuple[int, str], int] = collections.defaultdict(int)
        layout = [i for i in parts if i not in foreign]
        for i in layout:
            together[outer[i], self.marked[i]] += size[i] - lost[i]
        for i in layout:
            own = together[outer[i], self.marked[i]]
            if FURNITURE * own <= left or not named[i] and BESIDE * beside[outer[i]] >= own:
                dropped.append(i)
        gone, stop = [False] * len(size), 0
        for i in sorted(dropped):
            for node in range(max(i, stop), self.end[i]):
                gone[node] = True
                self.chars[node] = self.tags[node] = self.link_chars[node] = self.link_tags[node] = 0
            stop = max(stop, self.end[i])
        self.texts = [text for text in self.texts if not gone[text[0]]]

    def main_node(self) -> int:
        """The node whose subtree holds the main text."""
        size = len(self.tag)
        chars, tags = self.chars[:], self.tags[:]
        link_chars, link_tags = self.link_chars[:], self.link_tags[:]
        for i in range(size - 1, 0, -1):
            p = self.parent[i]
            chars[p] += chars[i]
            tags[p] += tags[i]
            link_chars[p] += link_chars[i]
            link_tags[p] += link_tags[i]
        body = next((i for i in range(size) if self.tag[i] == "body"), 0)
        share = link_chars[body] / max(1, chars[body])

        def density(c: int, t: int, in_links: int, of_links: int) -> float:
            if c <= 0:
                return 0.0
            base = math.log(c / max(1, c - in_links) * in_links + share * c + math.e)
            ratio = c / max(1, in_links) * max(1, t) / max(1, of_links)
            return c / max(1, t) * math.log(max(ratio, 1.0)) / max(math.log(base), 1.0)

        dense = list(map(density, chars, tags, link_chars, link_tags))
        total = [0.0] * size
        for i in range(1, size):
            total[self.parent[i]] += dense[i]
        inside = range(body, self.end[body])
        best = max(inside, key=lambda i: (dense[i], -i))
        least = dense[best]
        while best not in (body, 0):
            best = self.parent[best]
            least = min(least, dense[best])
        node = max((i for i in inside if dense[i] >= least), key=lambda i: (total[i], -i), default=body)
        # Main text split into sections is taken whole: what stands beside the chosen part is not much thinner text.
        up = node
        while up not in (body, 0):
            outer = self.parent[up]
            rest = density(*(counts[outer] - counts[node] for counts in (chars, tags, link_chars, link_tags)))
            if self.tag[up] in ("article", "main"):
                node = up
            elif rest * SECTION >= least if outer != body else rest * EQUAL >= dense[node]:
                node = outer
            up = outer
        return node

    def text(self, node: int) -> str:
        """Text of a subtree: one line per block, white space within a block as single spaces."""
        blocks: dict[int, list[str]] = {}
        for owner, block, text in self.texts:
            if node <= owner < self.end[node]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def main_text(source: str | None) -> str:
    """Main text of one page; null, empty and text-free pages give an empty string."""
    if not source:
        return ""
    page = Page(source)
    return page.text(page.main_node())


def extract_main_text(column: str) -> F.Column:
    """Column function: HTML to its main text."""
    return text_udf(lambda: lambda pages: pa.array([main_text(p) for p in pages.to_pylist()], pa.string()), "string")(column)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))
