"""Extract the main text of a web page with a tree-structured graphical model.

Every block element of a page is a node that is content or not.  Its tag, its
class names and the share of links in its text speak for one or the other;
potentials between parent and child make neighbours agree.  Messages passed
up and then down the tree give each node's exact marginal.  The weights are
learned from labelled pages by gradient ascent on their likelihood.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html import unescape
from math import exp, log1p

from pyspark.sql import DataFrame, SparkSession

from clearwell.llm.example_pages import PAGES
from clearwell.llm.texts import map_texts
from clearwell.sources.tables import read_table

BLOCKS = frozenset(
    "html head body main article section div nav header footer aside p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "blockquote pre form fieldset figure figcaption address details summary hr center dialog menu".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = "script style noscript template svg iframe object textarea select button title canvas audio video annotation annotation-xml".split()
#: Those of them that a slash at the end of their tag completes.
CLOSABLE = "svg annotation annotation-xml".split()
#: Elements that every page has, so that they say nothing.
FRAME = frozenset(["", "html", "head", "body"])
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An element that begins ends an open one of these.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:" + "|".join(CLOSABLE) + r")(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>"
    r"|<(?P<hidden>" + "|".join(HIDDEN) + r")(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
MARK = re.compile(r"\bdata-main\s*=\s*\"?([01])")

Weights = tuple[dict[str, float], tuple[float, float, float, float]]


class Node:
    __slots__ = ("tag", "parent", "rest", "letters", "linked", "main")

    def __init__(self, tag: str, parent: int, rest: str):
        self.tag, self.parent, self.rest = tag, parent, rest
        self.letters = self.linked = 0
        self.main = None


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements, parents first, and the runs of text with their element."""
    nodes, texts, piece = [Node("", -1, "")], [], []
    at, end, in_link = 0, 0, 0

    def flush():
        text = " ".join(unescape("".join(piece)).split())
        piece.clear()
        if text:
            texts.append((at, text))
            nodes[at].letters += len(text)

    for token in TOKEN.finditer(html):
        if token.start() > end:
            run = html[end : token.start()]
            piece.append(run)
            if in_link:
                nodes[at].linked += len(run)
        end = token.end()
        tag = token["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            piece.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        in_link = 0
        if token["end"]:
            up = at
            while up and nodes[up].tag != tag:
                up = nodes[up].parent
            at = nodes[up].parent if up else at
            continue
        if nodes[at].tag in ENDS.get(tag, ()):
            at = nodes[at].parent
        elif nodes[at].tag == "p":  # a paragraph holds no block
            at = nodes[at].parent
        if tag not in VOID:
            nodes.append(Node(tag, at, token["rest"]))
            at = len(nodes) - 1
    piece.append(html[end:])
    flush()
    return nodes, texts


def _signs(node: Node) -> list[str]:
    """What speaks for or against a node."""
    found = [] if node.tag in FRAME else [node.tag]
    if "=" in node.rest:
        names = " ".join("".join(m) for m in NAMES.findall(node.rest))
        found += {"." + w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    if node.letters:
        share = node.linked / node.letters
        found.append("links" if share > 0.6 else "text" if node.letters > 80 else "short")
    return found


def _message(odds: float, theta: tuple[float, float, float, float]) -> float:
    """Log-odds that a neighbour sends, from its own log-odds; theta by (receiver, sender)."""
    soft = lambda a, b: max(a, b) + log1p(exp(-abs(a - b)))
    return soft(theta[2], theta[3] + odds) - soft(theta[0], theta[1] + odds)


def log_odds(nodes: list[Node], weights: Weights) -> tuple[list[float], list[float], list[float]]:
    """Log-odds of content for each node; and without its parent, and of its parent without it."""
    signs, up_theta = weights
    down_theta = (up_theta[0], up_theta[2], up_theta[1], up_theta[3])
    below = [sum(signs.get(s, 0.0) for s in _signs(n)) for n in nodes]
    sent = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        sent[i] = _message(below[i], up_theta)
        below[nodes[i].parent] += sent[i]
    full, above = below[:], [0.0] * len(nodes)
    for i in range(1, len(nodes)):
        above[i] = full[nodes[i].parent] - sent[i]
        full[i] = below[i] + _message(above[i], down_theta)
    return full, below, above


def train(pages: tuple[str, ...], rounds: int = 150, step: float = 1.5, decay: float = 0.01) -> Weights:
    """Weights from pages whose elements say by ``data-main`` (1 or 0) what they and all in them are."""
    parsed = [parse(page)[0] for page in pages]
    for nodes in parsed:
        nodes[0].main = 0
        for node in nodes[1:]:
            mark = MARK.search(node.rest)
            node.main = int(mark[1]) if mark else nodes[node.parent].main
    uses = Counter(s for nodes in parsed for node in nodes for s in _signs(node))
    signs: dict[str, float] = defaultdict(float)
    theta = [0.0] * 4
    for _ in range(rounds):
        slope, pair = defaultdict(float), [0.0] * 4
        for nodes in parsed:
            full, below, above = log_odds(nodes, (signs, tuple(theta)))
            for i, node in enumerate(nodes):
                miss = node.main - 1 / (1 + exp(-full[i]))
                for s in _signs(node):
                    slope[s] += miss
                if i:
                    odds = [exp(theta[2 * p + c] + p * above[i] + c * below[i]) for p in (0, 1) for c in (0, 1)]
                    for k, o in enumerate(odds):
                        pair[k] += (k == 2 * nodes[node.parent].main + node.main) - o / sum(odds)
        for s, d in slope.items():
            signs[s] += step * (d / uses[s] - decay * signs[s])  # so that rare names count too
        theta = [t + step * (d / sum(map(len, parsed)) - decay * t) for t, d in zip(theta, pair)]
    return dict(signs), tuple(theta)


def main_text(html: str | None, weights: Weights) -> str:
    """Blocks that are content, in page order, with an empty line between them."""
    nodes, texts = parse(html or "")
    full, _, _ = log_odds(nodes, weights)
    return "\n\n".join(text for i, text in texts if full[i] >= 0)


@lru_cache(maxsize=1)
def default_weights() -> Weights:
    return train(PAGES)


def extract_pages(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``pages`` with the main ``text`` and its length ``n_chars`` in place of ``html``.

    NULL, empty and blank pages, and pages without an article, give an empty
    text.  Repeated rows each give their own row.
    """
    weights = weights or default_weights()

    def extract(html):
        text = main_text(html, weights)
        return text, len(text)

    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    return map_texts(pages.select(*kept), extract, "text string, n_chars long", text="html")


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract_pages(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
