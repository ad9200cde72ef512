"""The main text of web pages, found by a linear-chain conditional random field.

A page is a chain of text blocks, each part of the main text or not. The field
weighs what surrounds a block in the element tree, what its text looks like, and
which blocks follow each other. It is trained on labelled pages; the most likely
labelling of a whole page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.labelled_pages import sample_pages
from eventlake.llm.page_blocks import Block, page_blocks

# Pages made up to train on, if no others are given.
TRAINING_PAGES = 800
STEPS = 150


def describe(blocks: Sequence[Block]) -> list[set[str]]:
    """What the field knows of each block."""
    holders = {"article", "main"} & set().union(*(b.around for b in blocks))
    described = []
    for block in blocks:
        n_words = block.text.count(" ") + 1
        described.append({
            *block.around,
            f"in a {block.tag}",
            f"2^{min(n_words.bit_length(), 6)} words",
            f"{round(3 * block.links)} thirds links",
            "a sentence" if block.text[-1] in ".?!" else "no sentence",
            *(f"beside the {holder}" for holder in holders - block.around),
        })
    return described


@dataclass
class PageModel:
    """Weights in favour of the main text, and of each label (0: other, 1: main text) following another."""

    weights: dict[str, float]
    steps: np.ndarray

    def main_blocks(self, blocks: Sequence[Block]) -> list[bool]:
        """The most likely labelling of a page's blocks."""
        if not blocks:
            return []
        (stay, enter), (leave, go_on) = self.steps.tolist()
        other = main = 0.0
        came_from: list[tuple[bool, bool]] = []
        for features in describe(blocks):
            weight = sum(self.weights.get(f, 0.0) for f in features)
            came_from.append((main + leave > other + stay, main + go_on > other + enter))
            other, main = max(other + stay, main + leave), max(other + enter, main + go_on) + weight
        label, labels = main > other, []
        for before in reversed(came_from):
            labels.append(label)
            label = before[label]
        return labels[::-1]

    def main_text(self, page: str | None) -> str:
        blocks = page_blocks(page or "")
        return "\n\n".join(b.text for b, main in zip(blocks, self.main_blocks(blocks)) if main)


def train(pages: Sequence[str] | None = None, penalty: float = 0.01) -> PageModel:
    """Fit the field to labelled pages, whose main elements carry the attribute ``data-main``.

    It maximizes the likelihood of the labels, less ``penalty`` times the squared weights.
    """
    parsed = [blocks for page in pages or sample_pages(TRAINING_PAGES) if (blocks := page_blocks(page))]
    described = [describe(blocks) for blocks in parsed]
    names = sorted(set().union(*(features for page in described for features in page)))
    number = {name: k for k, name in enumerate(names)}
    longest = max(map(len, parsed))
    known = np.zeros((longest, len(parsed), len(names)), dtype=np.float32)
    labels = np.zeros((longest, len(parsed)), dtype=int)
    inside = np.zeros((longest, len(parsed)), dtype=bool)
    for p, (blocks, page) in enumerate(zip(parsed, described)):
        inside[: len(blocks), p] = True
        labels[: len(blocks), p] = [b.main for b in blocks]
        for t, features in enumerate(page):
            known[t, p, [number[f] for f in features]] = 1
    known = known[inside]
    # Pages start after a block that isn't main text.
    before = np.vstack([np.zeros(len(parsed), dtype=int), labels[:-1]])
    seen = np.array([[(inside & (before == a) & (labels == b)).sum() for b in (0, 1)] for a in (0, 1)])

    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, steps)]
    for step in range(1, STEPS + 1):
        main = np.zeros(inside.shape)
        main[inside] = known @ weights.astype(np.float32)
        likely, followed = _marginals(main, steps, inside)
        errors = (labels - likely)[inside].astype(np.float32)
        slopes = (errors @ known - 2 * penalty * weights, seen - followed - 2 * penalty * steps)
        for x, slope, moment in zip((weights, steps), slopes, moments):  # Adam
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope**2
            x += 0.2 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return PageModel(dict(zip(names, weights.tolist())), steps)


def _marginals(main: np.ndarray, steps: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all pages at once: each block's chance to be main text, and how often labels follow each other."""
    n, pages = main.shape
    scores = np.stack([np.zeros_like(main), main], axis=-1)
    forward, backward = np.zeros((n, pages, 2)), np.zeros((n, pages, 2))
    reached = np.tile([0.0, -np.inf], (pages, 1))
    start = reached
    for t in range(n):
        reached = np.logaddexp.reduce(reached[:, :, None] + steps, axis=1) + scores[t]
        forward[t] = reached
    for t in range(n - 2, -1, -1):
        after = np.logaddexp.reduce(steps + (scores[t + 1] + backward[t + 1])[:, None, :], axis=2)
        backward[t] = np.where(inside[t + 1][:, None], after, 0)
    total = np.logaddexp.reduce(forward + backward, axis=2)
    earlier = np.concatenate([start[None], forward[:-1]])
    pairs = np.exp(earlier[:, :, :, None] + steps + (scores + backward)[:, :, None, :] - total[:, :, None, None])
    return np.exp(forward[:, :, 1] + backward[:, :, 1] - total), pairs[inside].sum(axis=0)


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    White space within a block becomes one space; blocks are joined by an empty
    line. A page without main text, an empty one or a null one gives an empty
    text. Every row gives one row, repeated ones too; other columns are dropped.
    By default the model is trained on made-up pages.
    """
    model = model or train()
    extract = F.pandas_udf(lambda texts: pd.Series([model.main_text(t) for t in texts], dtype=object), "string")
    return pages.select("page_id", "url", extract(F.col("html").cast("string")).alias("text"))
