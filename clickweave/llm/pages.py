"""Main text of web pages by a linear-chain conditional random field.

A page becomes its sequence of leaf blocks, the runs of text between block
elements. Each block is described by the tags, classes and ids above it and by
its text's length, links and punctuation. The field weighs these descriptions
and which kind of block follows which; Viterbi decoding picks the best labels
for the page as a whole. It is trained on the labelled pages in
labelled_pages.html, whose texts are made up.
"""

from __future__ import annotations

import html as entities
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickweave.llm.arrow import with_arrow_columns

LABELLED_PAGES = os.path.join(os.path.dirname(__file__), "labelled_pages.html")

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening tag of the same group closes, up to the element that holds the group.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
# Tags, comments and declarations; elements whose content is no text of the page, with it.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|noscript|svg|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LABEL = re.compile(r"\bdata-main=\"(\w+)\"")


@dataclass
class Block:
    """A run of text, what stands above it, how much of it is links, and its label in a labelled page."""
    text: str
    above: tuple[str, ...]
    linked: int
    main: bool


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks in order, with character references decoded and each run
    of white space as one space. Unclosed and stray tags are borne as browsers do."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = [("", (), False)]
    text: list[str] = []
    linked = link_depth = 0

    def flush() -> None:
        nonlocal linked
        if text:
            joined = " ".join(entities.unescape("".join(text)).split())
            if joined:
                blocks.append(Block(joined, stack[-1][1], linked, stack[-1][2]))
            text.clear()
        linked = 0

    at = 0
    for match in MARKUP.finditer(page):
        if match.start() > at:
            text.append(page[at:match.start()])
            linked += link_depth and match.start() - at
        at = match.end()
        closing, tag, rest = (match[2], match[3], match[4]) if match[3] else (match[5], match[6], match[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                link_depth = 0 if closing else 1
            continue
        if tag == "br":
            text.append(" ")
            continue
        flush()
        if tag in VOID:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] == "p":
            stack.pop()
        closed, within = SIBLINGS.get(tag, ((), ()))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in within:
                break
            if stack[i][0] in closed:
                del stack[i:]
                break
        names = [w for groups in NAMES.findall(rest) for w in re.findall("[a-z]+", "".join(groups).lower())] if rest else []
        label = LABEL.search(rest) if rest else None
        main = label[1] == "yes" if label else stack[-1][2]
        stack.append((tag, (*stack[-1][1], tag, *(f".{n}" for n in names)), main))
    if at < len(page):
        text.append(page[at:])
    flush()
    return blocks


def describe(block: Block) -> list[str]:
    """The features of a block's text."""
    words = block.text.count(" ") + 1
    length = "few" if words < 4 else "some" if words < 15 else "many"
    links = "no" if not block.linked else "part" if 2 * block.linked < len(block.text) else "all"
    return [f"words={length}", f"links={links}", f"sentence={block.text[-1] in '.!?:;'}"]


@dataclass
class BlockField:
    """Weights for the label main: of features, and of each label after each other; the last row is for a page's start."""
    weights: dict[str, float]
    follows: np.ndarray

    def labels(self, blocks: list[Block], above: dict[tuple[str, ...], float]) -> list[bool]:
        """The best labels for the blocks as a whole. ``above`` remembers sums of weights."""
        best, back = [0.0, 0.0], []
        rows = self.follows.tolist()
        for i, block in enumerate(blocks):
            if block.above not in above:
                above[block.above] = sum(self.weights.get(f, 0.0) for f in set(block.above))
            gain = above[block.above] + sum(self.weights.get(f, 0.0) for f in describe(block))
            if i == 0:
                best, step = [rows[2][0], rows[2][1] + gain], (0, 0)
            else:
                ways = [[best[a] + rows[a][b] for a in (0, 1)] for b in (0, 1)]
                step = tuple(int(w[1] > w[0]) for w in ways)
                best = [max(ways[0]), max(ways[1]) + gain]
            back.append(step)
        label, out = int(best[1] > best[0]), []
        for step in reversed(back):
            out.append(bool(label))
            label = step[label]
        return out[::-1]


def fit_field(pages: list[list[Block]], steps: int = 400, ridge: float = 0.02) -> BlockField:
    """Maximises the likelihood of the pages' labels, all pages at once, by Adam steps."""
    pages = [p for p in pages if p]
    names = sorted({f for p in pages for b in p for f in (*b.above, *describe(b))})
    column = {f: i for i, f in enumerate(names)}
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, len(names)))
    y = np.zeros((len(pages), longest), np.int64)
    there = np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        for j, block in enumerate(page):
            x[i, j, [column[f] for f in (*block.above, *describe(block))]] = 1
            y[i, j], there[i, j] = block.main, True
    every = np.arange(len(pages))
    w = np.zeros(len(names) + 6)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        gain, follows = x @ w[:-6], w[-6:].reshape(3, 2)
        emit = np.stack([np.zeros_like(gain), gain], axis=2)
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = follows[2] + emit[:, 0]
        for j in range(1, longest):
            step = np.logaddexp(*(ahead[:, j - 1, a, None] + follows[a] for a in (0, 1))) + emit[:, j]
            ahead[:, j] = np.where(there[:, j, None], step, ahead[:, j - 1])
        for j in range(longest - 2, -1, -1):
            onward = emit[:, j + 1] + behind[:, j + 1]
            step = np.stack([np.logaddexp(*(follows[a, b] + onward[:, b] for b in (0, 1))) for a in (0, 1)], axis=1)
            behind[:, j] = np.where(there[:, j + 1, None], step, 0)
        total = np.logaddexp(*ahead[:, -1].T)
        chance = np.exp(ahead + behind - total[:, None, None]) * there[:, :, None]
        slope = np.zeros_like(w)
        slope[:-6] = np.einsum("ijk,ij->k", x, (y - chance[:, :, 1]) * there)
        pairs = np.zeros((3, 2))
        np.add.at(pairs, (2, y[:, 0]), 1)
        pairs[2] -= chance[:, 0].sum(axis=0)
        for j in range(1, longest):
            on = there[:, j]
            np.add.at(pairs, (y[on, j - 1], y[on, j]), 1)
            both = ahead[:, j - 1, :, None] + follows[:2] + (emit[:, j] + behind[:, j])[:, None] - total[:, None, None]
            pairs[:2] -= np.exp(both[every[on]]).sum(axis=0)
        slope[-6:] = pairs.ravel()
        slope -= ridge * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w += 0.1 * mean / (1 - 0.9 ** t) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return BlockField(dict(zip(names, w[:-6].tolist())), w[-6:].reshape(3, 2))


def train_field(labelled_file: str = LABELLED_PAGES) -> BlockField:
    """Trains on pages separated by lines '<!-- page -->'. Elements with
    data-main="yes" hold main text, those with data-main="no" inside them do not."""
    with open(labelled_file, encoding="utf-8") as file:
        return fit_field([leaf_blocks(page) for page in file.read().split("<!-- page -->")])


def main_text(page: str, field: BlockField, above: dict | None = None) -> str:
    """The blocks labelled main, joined by one space; empty if there are none."""
    blocks = leaf_blocks(page)
    kept = field.labels(blocks, {} if above is None else above)
    return " ".join(b.text for b, main in zip(blocks, kept) if main)


def extract_text(pages: DataFrame, field: BlockField, keep: list[str] | None = None) -> DataFrame:
    """pages with ``text``, the main text of the whole html, and ``n_chars``, its
    code points. Null and empty html give empty text. Columns of pages with these
    names are replaced."""
    weights, follows = field.weights, field.follows

    def start():
        field, above = BlockField(weights, follows), {}

        def compute(pages: pa.Array) -> list:
            if len(above) > 100_000:
                above.clear()
            texts = [main_text(p, field, above) for p in pages.to_pylist()]
            return [pa.array(texts, pa.string()), np.array([len(t) for t in texts], np.int64)]
        return compute

    return with_arrow_columns(pages, "text string, n_chars bigint", "html", start, keep)
