"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree, and each is either main text or side
matter. How likely a child is to differ from its parent, and how likely each
kind shows a certain element, class name, length and share of links, is counted
on labelled pages. Messages passed from the leaves to the root and back give
every element's exact chance of being main text, with all others considered.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.llm.page_samples import labelled_page

#: Labelled pages that the model learns from.
LEARN_PAGES = 600

#: Elements that browsers read as plain text up to their end tag, or else to the end of the page.
RAW = frozenset("script style noscript title textarea iframe".split())
#: Others that are left out with all they hold; without an end tag, only their start tag is.
HIDDEN = frozenset("template svg select object canvas button annotation annotation-xml".split())
PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)|([^<]+|<)", re.I | re.S)
END_OF = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW | HIDDEN}
ENDS = re.compile(rf"</({'|'.join(sorted(RAW | HIDDEN, key=len, reverse=True))})(?=[\s/>])[^>]*>", re.I)
BLOCKS = frozenset("""html body header footer nav aside main article section div form fieldset p h1 h2 h3 h4 h5 h6 ul ol
    li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary dialog
    menu center hgroup search""".split())
#: Elements that a new one of the same group closes, up to the nearest of the containers.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SIDE_NAMES = re.compile(
    r"(?<![a-z])(?:nav|navbar|menu|breadcrumbs?|header|masthead|topbar|banner|footer|copyright|legal|sidebar|related|widget"
    r"|recommended|popular|cookies?|notice|alert|consent|popup|modal|ads?|adverts?|advertisement|sponsored|promo|newsletter"
    r"|subscribe|search|login|share|social|tags|comments?|replies|reply|disqus|pagination|contentinfo|complementary"
    r"|navigation)(?![a-z])", re.I)
MAIN_NAMES = re.compile(r"(?<![a-z])(?:article|content|post|entry|story|main|text|body)(?![a-z])", re.I)


@dataclass
class Node:
    """A block element: its place in the tree, and the text that is directly in it."""

    tag: str
    parent: int
    names: int = 0
    main: bool = False
    top: bool = False
    chars: int = 0
    linked: int = 0
    runs: list[tuple[int, list[str]]] = field(default_factory=list)

    def signs(self) -> tuple:
        """What the model sees of the element, each as a table's name and a value from 0 to 4."""
        length = sum(self.chars > limit for limit in (0, 25, 100, 300))
        links = 3 * self.linked // (self.chars or 1)
        return (("names", self.names), (f"length of {self.tag}", length), (f"links in {self.tag}", links),
                (f"{self.tag} at the top", int(self.top)))


def _pieces(page: str) -> Iterator[re.Match]:
    """The tags and texts of a page, without what raw and hidden elements hold."""
    last = {end[1].lower(): end.start() for end in ENDS.finditer(page)}
    start = 0
    while start is not None:
        pieces, start = PIECES.finditer(page, start), None
        for found in pieces:
            tag = (found[2] or "").lower()
            if tag not in END_OF or found[1] or tag == "svg" and found[3].endswith("/"):
                yield found
            elif last.get(tag, -1) >= found.end():
                start = END_OF[tag].search(page, found.end()).end()
                break
            elif tag in RAW:
                return


def parse(page: str | None) -> list[Node]:
    """The block elements of a page in its order, parents first; text outside belongs to the root."""
    nodes, stack, links, run = [Node("root", -1)], [0], 0, None
    open_tags: Counter = Counter()

    def close(depth: int) -> None:
        open_tags.subtract(nodes[i].tag for i in stack[depth:])
        del stack[depth:]

    for found in _pieces(page or ""):
        closing, tag, rest, text = found.groups()
        if text is not None:
            own = nodes[stack[-1]]
            if run is None:
                run = (found.start(), [])
                own.runs.append(run)
            run[1].append(text)
            size = len(text.strip())
            own.chars += size
            own.linked += size if links else 0
            continue
        tag = (tag or "").lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br" and run is not None:
            run[1].append(" ")
        if tag not in BLOCKS:
            continue
        run, links = None, 0
        if closing:
            if open_tags[tag] > 0:
                close(next(d for d in _upwards(stack) if nodes[stack[d]].tag == tag))
            continue
        if nodes[stack[-1]].tag == "p":
            close(len(stack) - 1)
        same, limits = CLOSES.get(tag, ((), ()))
        if any(open_tags[t] > 0 for t in same):
            depth = next(d for d in _upwards(stack) if nodes[stack[d]].tag in limits or nodes[stack[d]].tag in same)
            if nodes[stack[depth]].tag in same:
                close(depth)
        names = " ".join(filter(None, (x for m in NAMES.findall(rest) for x in m))) if rest else ""
        kind = 1 if SIDE_NAMES.search(names) else 2 if MAIN_NAMES.search(names) else 0
        nodes.append(Node(tag, stack[-1], kind, "data-main" in rest, nodes[stack[-1]].tag in ("root", "html", "body")))
        stack.append(len(nodes) - 1)
        open_tags[tag] += 1
    return nodes


def _upwards(stack: list[int]) -> range:
    return range(len(stack) - 1, 0, -1)


@dataclass
class TreeModel:
    """Potentials of the two kinds, side matter 0 and main text 1.

    ``turns`` has, for an element name, the chances of a child's kind given its
    parent's; the empty name stands for all others. ``signs`` has, for every table
    and value, the chance of that value for both kinds; unknown tables say nothing.
    """

    turns: dict[str, list[list[float]]]
    signs: dict[str, list[list[float]]]

    @classmethod
    def fit(cls, pages: Iterable[str]) -> TreeModel:
        """Count parent-child pairs and signs on pages that mark their main text."""
        turns, signs = {"": np.ones((2, 2))}, {}
        for nodes in map(parse, pages):
            for node in nodes[1:]:
                for tag in ("", node.tag):
                    turns.setdefault(tag, np.full((2, 2), 0.5))[int(nodes[node.parent].main), int(node.main)] += 1
                for table, value in node.signs():
                    signs.setdefault(table, np.full((5, 2), 0.5))[value, int(node.main)] += 1
        return cls({tag: (t / t.sum(axis=1, keepdims=True)).tolist() for tag, t in turns.items()},
                   {name: (t / t.sum(axis=0)).tolist() for name, t in signs.items()})

    def turn(self, tag: str) -> list[list[float]]:
        return self.turns.get(tag) or self.turns[""]

    def shown(self, node: Node) -> tuple[float, float]:
        """The chance of an element's signs if it is side matter, and if it is main text."""
        side = main = 1.0
        for table, value in node.signs():
            if table in self.signs:
                a, b = self.signs[table][value]
                side, main = side * a, main * b
        return side, main

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Every element's chance of being main text; the root is side matter."""
        up, sent = [[1.0, 1.0] for _ in nodes], [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            own = up[i]
            side, main = self.shown(nodes[i])
            own[0] *= side
            own[1] *= main
            (t00, t01), (t10, t11) = self.turn(nodes[i].tag)
            sent[i] = side, main = t00 * own[0] + t01 * own[1], t10 * own[0] + t11 * own[1]
            above, scale = up[nodes[i].parent], side + main
            above[0] *= side / scale
            above[1] *= main / scale
            if above[0] + above[1] < 1e-200:
                above[0], above[1] = above[0] * 1e200, above[1] * 1e200
        chances = [0.0] * len(nodes)
        for i in range(1, len(nodes)):
            (_, t01), (_, t11) = self.turn(nodes[i].tag)
            above = chances[nodes[i].parent]
            chances[i] = up[i][1] * ((1 - above) * t01 / sent[i][0] + above * t11 / sent[i][1])
        return chances

    def text(self, page: str | None) -> str:
        """The main text, one line per block, white space made single."""
        nodes = parse(page)
        runs = [run for node, p in zip(nodes, self.marginals(nodes)) if p >= 0.5 for run in node.runs]
        lines = (" ".join(html.unescape("".join(parts)).split()) for _, parts in sorted(runs))
        return "\n".join(filter(None, lines))


def learned_model(pages: int = LEARN_PAGES) -> TreeModel:
    """The model learned from composed pages."""
    return TreeModel.fit(map(labelled_page, range(pages)))


def extract_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """The pages with ``text``, the main text of their whole ``html``; other columns pass through.

    A null or empty page, and one without main text, gives an empty text. Broken
    and unclosed markup is read as browsers do. Repeated rows give equal texts.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or learned_model())

    @F.pandas_udf("string")
    def main_text(found: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in found:
            yield batch.map(shared.value.text, na_action=None)

    return pages.withColumn("text", main_text("html"))
