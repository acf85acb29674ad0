"""Extract the main text of web pages with a graphical model over their block elements."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import exp, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table
from lakeshore.llm.labelled_pages import labelled_pages
from lakeshore.llm.page_tree import Block, PageTree

# What a block is: outside the main text, part of it, or around it (its own text is not main text).
REST, MAIN, AROUND = range(3)


def features(block: Block) -> list[str]:
    """What the model sees of a block: element, names from its attributes, own text, and the share of links below it."""
    share = block.link_chars / block.all_chars if block.all_chars else 0
    length = "none" if not block.chars else "short" if block.chars < 40 else "long"
    links = "all" if share > 0.8 else "some" if share > 0.3 else "few"
    return [f"<{block.tag}{' named' * bool(block.names)}> links {links}", f"text {length}", *sorted(set(block.names))]


@dataclass
class PageModel:
    """Log potentials: of each feature by state, and of each state by the parent's state (the root has none)."""

    emit: dict[str, list[float]]
    step: list[list[float]]
    root: list[float]

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Probability of each block to be main text, by sum-product passing up and down the tree."""
        n, states = len(blocks), range(3)
        own = [[sum(self.emit[f][s] for f in found) for s in states] for found in ([f for f in features(b) if f in self.emit] for b in blocks)]
        pair = [[exp(self.step[p][s]) for s in states] for p in states]
        below, to_parent = [[1.0] * 3 for _ in range(n)], [[1.0] * 3 for _ in range(n)]
        local = []
        for scores in own:
            top = max(scores)
            local.append([exp(x - top) for x in scores])
        for k in range(n - 1, 0, -1):
            own_belief = [local[k][s] * below[k][s] for s in states]
            message = [sum(pair[p][s] * own_belief[s] for s in states) for p in states]
            total = sum(message)
            to_parent[k] = [m / total for m in message]
            up = below[blocks[k].parent]
            product = [up[s] * to_parent[k][s] for s in states]
            total = sum(product)
            below[blocks[k].parent] = [x / total for x in product]
        belief = [[0.0] * 3 for _ in range(n)]
        for k in range(n):
            if k:
                # What the parent knows without this block's own message.
                above = [belief[blocks[k].parent][p] / to_parent[k][p] for p in states]
                prior = [sum(above[p] * pair[p][s] for p in states) for s in states]
            else:
                prior = [exp(x) for x in self.root]
            joint = [prior[s] * local[k][s] * below[k][s] for s in states]
            total = sum(joint)
            belief[k] = [max(x / total, 1e-30) for x in joint]
        return [b[MAIN] for b in belief]


def _states(blocks: list[Block]) -> list[int]:
    """States of the blocks of a labelled page."""
    main = [False] * len(blocks)
    for k, block in enumerate(blocks):
        main[k] = block.mark == "main" if block.mark else k > 0 and main[block.parent]
    holds = list(main)
    for k in range(len(blocks) - 1, 0, -1):
        holds[blocks[k].parent] |= holds[k]
    return [MAIN if own else AROUND if inner else REST for own, inner in zip(main, holds)]


def train(pages: Iterable[str], extra: float = 0.03) -> PageModel:
    """Count potentials on pages labelled with ``data-mark``, with ``extra`` added to each count."""
    seen, steps, root, totals = [Counter() for _ in range(3)], Counter(), Counter(), Counter()
    for page in pages:
        blocks = PageTree(page).blocks
        states = _states(blocks)
        root[states[0]] += 1
        for k, (block, state) in enumerate(zip(blocks, states)):
            totals[state] += 1
            seen[state].update(features(block))
            if k:
                steps[states[block.parent], state] += 1
    emit = {f: [log((seen[s][f] + extra) / (totals[s] + 2 * extra)) for s in range(3)] for f in set().union(*seen)}
    step = [[log((steps[p, s] + extra) / (sum(steps[p, x] for x in range(3)) + 3 * extra)) for s in range(3)] for p in range(3)]
    return PageModel(emit, step, [log((root[s] + extra) / (sum(root.values()) + 3 * extra)) for s in range(3)])


def extract(html: str | None, model: PageModel) -> str:
    """Main text of a page: its blocks in page order, one per line, white space inside a block as one space."""
    if not html:
        return ""
    tree = PageTree(html)
    chances = model.marginals(tree.blocks)
    lines = (" ".join("".join(parts).split()) for place, parts, _ in tree.runs if chances[place] > 0.5)
    return "\n".join(line for line in lines if line)


def main_text(html: Column, model: PageModel | None = None) -> Column:
    """Main text of each page; an empty string for NULL, empty pages and pages without main text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, markup
    and reader comments are left out. Without ``model``, one is trained on the
    labelled pages that come with the library.
    """
    model = model or train(labelled_pages())

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda html: extract(html, model)).astype(object)

    return text_of(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text(pages["html"]).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
