import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import hard_negatives
from eventlake.llm.hard_negatives import ThresholdIndex, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score long, id string"


def table(spark, rows):
    """Embeddings, made up for the tests, with extra columns whose names the operator uses too."""
    return spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)


def mined_by_comparing_all(rows, step, positives=5, negatives=3):
    whole = [
        (k, label, [math.floor(256 * float(np.float32(x))) for x in v]) for k, label, v in rows
        if k is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for anchor, own, query in whole:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(query, v)), k, label) for k, label, v in whole if k != anchor)
        for score, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [(k, s) for s, k, label in scored if label != own and 50 * -score <= 100 * -s <= 95 * -score]
            found |= {(anchor, positive, rank, k, -score, -s) for rank, (k, s) in enumerate(fits[:negatives], 1)}
    return found


def vectors(n, seed, size=20):
    choose = random.Random(seed)
    centres = [[choose.gauss(0, 0.2) for _ in range(size)] for _ in range(6)]
    return [(k, choose.randrange(4), [c + choose.gauss(0, 0.1) for c in choose.choice(centres)]) for k in range(n)]


@pytest.mark.parametrize("blocks", [(1 << 14, 1 << 13), (150, 30)])
def test_equals_comparing_all(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1])
    # Small tables too are dealt out to several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = vectors(300, 1)
    # Many copies of one vector under one label, and some odd rows.
    rows += [(300 + k, 1 + k % 7 // 6, rows[10][2]) for k in range(150)]
    rows += [
        (450, None, rows[0][2]), (460, 2, None), (470, 2, [0.1, None]), (480, 2, [float("nan")] * 20),
        (490, 2, [float("inf")] * 20), (500, 2, []), (510, 3, [0.5, 0.5]), (520, 1, [0.0] * 20), (None, 1, rows[0][2]),
    ]
    try:
        got = [tuple(r) for r in mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) > 100
    assert set(got) == mined_by_comparing_all(rows, 10)


def test_nothing_to_mine(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert mine_hard_negatives(table(spark, []), anchor).collect() == []
    assert mine_hard_negatives(table(spark, [(0, 1, [1.0]), (1, 1, [1.0])]), anchor).collect() == []
    assert mine_hard_negatives(table(spark, [(3, 1, [1.0]), (4, 2, [1.0])]), anchor).collect() == []


def test_index_finds_all_above_any_threshold():
    found = np.random.default_rng(2).integers(-200, 200, (500, 30))
    found[:, 20:] //= 50
    index = ThresholdIndex(found)
    for query in found[:20]:
        scores = found @ query
        for threshold in (-math.inf, -1000, 0, 1, int(scores.max() * 0.4), int(scores.max())):
            at, got = index.search(query, threshold)
            assert sorted(at) == np.flatnonzero(scores >= threshold).tolist()
            assert (got == scores[at]).all()
