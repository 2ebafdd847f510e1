"""Hard negatives against a search through all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import hard_negatives, queries

ROW = "vec_id long, embedding array<float>, label int, key string, part int"


def by_comparison(rows, anchors, positives=5, negatives=5):
    """The same result from every score of every anchor; ``rows`` holds (id, label, vector)."""
    good = []
    for key, label, vector in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * x) for x in vector]
            if sum(x * x for x in whole) < 1 << 62:
                good.append((key, label, whole))
    out = []
    for key, label, vector in good:
        if not anchors(key):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, l) for k, l, v in good if k != key)
        for mine, positive, own in [x for x in scored if x[2] == label][:positives]:
            low = [(s, k) for s, k, l in scored if l != label and 80 * -mine <= 100 * -s <= 100 * -mine][:negatives]
            out += [(key, positive, i + 1, k, -mine, -s) for i, (s, k) in enumerate(low)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_vectors(spark, folder):
    root = data_dir(folder)
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 and r.label is not None else r.label, r.embedding)
            for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert sorted(map(tuple, queries.mined_negatives(spark, root).collect())) == by_comparison(rows, lambda k: k % 100 == 0)


@pytest.mark.parametrize("part_rows", [40, 100_000])
def test_odd_vectors_and_ties(spark, part_rows):
    draw = random.Random(1)
    vectors = [[draw.choice([-0.5, 0.25, 1.0]) for _ in range(3)] for _ in range(300)]  # many equal scores
    vectors[5:14] = [None, [], [1.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0], [None, 1.0, 1.0], [2e6, 2e6, 1.0], [1e30, 0.0, 0.0], [0.0, 0.0, 0.0]]
    rows = [(i, draw.choice([0, 1, 1, None]) if i % 9 == 4 else i % 2, v) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(i, v, l, "x", 7) for i, l, v in rows] + [(None, [1.0], 1, None, None)], ROW)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 3 == 0, part_rows=part_rows).collect()
    assert sorted(map(tuple, found)) == by_comparison(rows, lambda k: k % 3 == 0)
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_boxes_hold_their_scores_and_are_pruned():
    draw = np.random.default_rng(2)
    centres = draw.integers(-900, 900, (40, 4))
    vectors = np.repeat(centres, 50, axis=0) + draw.integers(-9, 9, (2000, 4))
    tree = hard_negatives.BoxTree(np.arange(2000), np.zeros(2000, int), vectors, leaf=50, fan=4)
    asked = vectors[:5]
    least, most = hard_negatives.between(asked, *tree.levels[0])
    scores = (asked @ tree.vectors.T).reshape(5, 40, 50)
    assert (least <= scores.min(axis=2)).all() and (most >= scores.max(axis=2)).all()
    best = np.sort((asked @ vectors.T), axis=1)[:, -6]
    assert (most < best[:, None]).mean() > 0.5  # most boxes need not be opened
