"""Hard negatives for training an embedding model.

For an anchor and each of its positives (its nearest rows of the same label),
rows of other labels are wanted that score nearly as high as the positive. They
are found by threshold joins over an inverted index. A vector is entered only
under its first dimensions: those from which on the rest of it is too short to
reach the threshold are left out. The index gives partial scores; rows that
can't make up the difference with the norm of their rest are pruned, and the
others are scored in full. The threshold starts high and is lowered until every
window has its rows, or is searched to its end.

Rows and anchors are dealt into blocks, and each pair of blocks is one small
task, so memory is bounded however many rows there are. What a task returns for
an anchor is its best few rows; the best of all tasks are taken afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.staging import stage

BLOCK_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 13
# Dimensions that share a list of the index.
GROUP = 8
# Each search lowers the threshold to this share of the last one.
LOWER = 0.75


class ThresholdIndex:
    """Finds the vectors whose inner product with a query reaches a threshold.

    The list of a group of dimensions holds the vectors by the norm they have
    left from there on. So the entries that a threshold needs come first.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(-np.square(vectors.astype(float)).sum(axis=0), kind="stable")
        ordered = vectors[:, self.order].astype(float)
        self.lists = []
        for start in range(0, ordered.shape[1], GROUP):
            norms = np.linalg.norm(ordered[:, start:], axis=1)
            rows = np.argsort(-norms, kind="stable")
            self.lists.append((start, rows, norms[rows], np.ascontiguousarray(ordered[rows, start : start + GROUP])))

    def search(self, query: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the vectors that score at least ``threshold``."""
        ordered = query[self.order].astype(float)
        partial, rest = np.zeros(len(self.vectors)), np.zeros(len(self.vectors))
        for start, rows, norms, values in self.lists:
            norm = np.linalg.norm(ordered[start:])
            entered = len(rows) if threshold <= 0 else int(np.searchsorted(-norms * norm, -threshold * (1 - 1e-9), "right"))
            partial[rows[:entered]] += values[:entered] @ ordered[start : start + GROUP]
            left_out = rows[entered:]
            rest[left_out] = np.maximum(rest[left_out], norms[entered:] * norm)
        likely = np.flatnonzero(partial + rest >= threshold - 1e-9 * abs(threshold))
        scores = self.vectors[likely] @ query
        return likely[scores >= threshold], scores[scores >= threshold]


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores, ties by id."""
    if len(ids) > n:
        least = np.partition(scores, len(scores) - n)[len(scores) - n]
        among = np.flatnonzero(scores >= least)
        return among[np.lexsort((ids[among], -scores[among]))][:n]
    return np.lexsort((ids, -scores))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; missing dimensions are 0."""
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def _nearest(rows: pd.DataFrame, anchors: pd.DataFrame, n: int) -> Iterator[tuple]:
    """Each anchor's ``n`` best rows of its label in the block: anchor, row, score."""
    width = max(rows["vector"].map(len).max(), anchors["vector"].map(len).max())
    for label, same in rows.groupby("label"):
        index, ids = ThresholdIndex(_matrix(same["vector"], width)), same["vec_id"].to_numpy()
        asking = anchors[anchors["label"] == label]
        threshold = np.inf
        for anchor, query in zip(asking["vec_id"].tolist(), _matrix(asking["vector"], width)):
            # Neighbours' scores are alike from anchor to anchor; the first one starts from its own norm.
            threshold = min(threshold / LOWER, float(query @ query))
            while True:
                found, scores = index.search(query, threshold)
                others = ids[found] != anchor
                if others.sum() >= n or threshold == -np.inf:
                    break
                threshold = threshold * LOWER if threshold > 1 else -np.inf
            found, scores = ids[found[others]], scores[others]
            yield from ((anchor, int(found[k]), int(scores[k])) for k in _first(found, scores, n))


def _within_windows(rows: pd.DataFrame, anchors: pd.DataFrame, n: int, low: int, high: int) -> Iterator[tuple]:
    """For each anchor and positive, the ``n`` best rows of other labels in the block within the positive's window."""
    width = max(rows["vector"].map(len).max(), anchors["vector"].map(len).max())
    index, ids, labels = ThresholdIndex(_matrix(rows["vector"], width)), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for anchor, label, query, positives in zip(
        anchors["vec_id"].tolist(), anchors["label"], _matrix(anchors["vector"], width), anchors["positives"]
    ):
        windows = [(p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
        windows = [w for w in windows if w[2] <= w[3]]
        if not windows:
            continue
        end = min(w[2] for w in windows)
        threshold = max(w[3] for w in windows)
        while True:
            threshold = max(threshold * LOWER, end)
            found, scores = index.search(query, threshold)
            other = labels[found] != label
            found, scores = ids[found[other]], scores[other]
            inside = [(scores >= least) & (scores <= most) for _, _, least, most in windows]
            if threshold <= end or all(i.sum() >= n for i in inside):
                break
        for (positive, score, _, _), i in zip(windows, inside):
            for k in _first(found[i], scores[i], n):
                yield anchor, positive, score, int(found[i][k]), int(scores[i][k])


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], search: Callable, columns: str) -> DataFrame:
    """Run ``search(rows, anchors)`` on every pair of a block of rows and a block of anchors."""
    names = [c.split()[0] for c in columns.split(", ")]

    def task(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = search(rows, anchors) if len(rows) and len(anchors) else ()
        return pd.DataFrame(list(found), columns=names)

    def dealt(side: DataFrame, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
        # Both sides' keys need the same type to meet.
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own)
        return side.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    n_rows, n_anchors = blocks
    left = dealt(rows, "row_block", "anchor_block", n_rows, n_anchors).groupBy("row_block", "anchor_block")
    right = dealt(anchors, "anchor_block", "row_block", n_anchors, n_rows).groupBy("row_block", "anchor_block")
    return left.cogroup(right).applyInPandas(task, columns)


def _best(found: DataFrame, n: int, group: list[str], score: str, tie: str) -> DataFrame:
    """The first ``n`` rows of each group, numbered by ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector``: components times ``scale``, rounded down; rows that lack anything are left out."""
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = embeddings.select("vec_id", "label", "embedding").dropna()
    return rows.filter(whole).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's positives.

    Takes ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition
    on ``vec_id``. Vectors become whole numbers (see ``whole_vectors``), so that
    scores, their inner products, are exact and don't depend on how rows are
    dealt. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores. For each, the ``negatives`` highest scoring rows of
    other labels are returned whose score lies within ``window``, in percent of
    the positive's. Ties go to the smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such rows gives none. Rows with a null
    id or label, or without a whole finite vector, take no part; shorter vectors
    are filled up with zeros; rows with an anchor's own id are not its partners;
    other columns are ignored.
    """
    rows = stage(whole_vectors(embeddings, scale), "whole-vectors")
    anchors = rows.filter(is_anchor)
    n_rows, n_anchors = rows.agg(F.count("*"), F.count(F.when(is_anchor, 1))).first()
    blocks = (-(-n_rows // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ANCHORS) or 1)

    near = _meet(rows, anchors, blocks, lambda r, a: _nearest(r, a, positives), "anchor_id long, id long, score long")
    chosen = _best(near, positives, ["anchor_id"], "score", "id").groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives")
    )
    asking = stage(anchors.join(chosen, anchors["vec_id"] == chosen["anchor_id"]).drop("anchor_id"), "anchors-with-positives")
    low, high = window
    hard = _meet(
        rows, asking, blocks, lambda r, a: _within_windows(r, a, negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = _best(hard, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
