"""Hard negatives compared with scoring all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardaudit.llm import hard_negatives as H

SCHEMA = "id int, label int, vector array<long>, score int"


def brute_force(rows, anchors):
    """All rows scored against each anchor, in plain Python."""
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a in anchors:
        label, vector = rows[a]
        ranked = sorted((-dot(vector, v), i) for i, (_, v) in rows.items() if i != a)
        for best, p in [(s, i) for s, i in ranked if rows[i][0] == label][:5]:
            fit = [(s, i) for s, i in ranked if rows[i][0] != label and 50 * -best <= 100 * -s <= 95 * -best][:3]
            out += [(a, p, k, i, -best, -s) for k, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("seed, size", [(1, 10), (2, 3), (3, 17)])
def test_equals_scoring_all_rows(spark, seed, size):
    draw = random.Random(seed)
    rows = {i: (draw.randrange(3), [draw.randrange(-4, 9) for _ in range(size)]) for i in range(400)}
    for i in range(120, 260):  # one vector that a third of the rows share
        rows[i] = (rows[i][0], rows[120][1])
    table = spark.createDataFrame([(i, *r, 0) for i, r in rows.items()], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in H.hard_negatives(table, F.col("id") % 20 == 0).collect())
    assert got == brute_force(rows, range(0, 400, 20)) and got


def test_shards_in_tiles_and_pruning(monkeypatch):
    monkeypatch.setattr(H, "TILE", 32)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 2)).repeat(16, axis=1) * 30
    vectors = np.floor(centres.repeat(25, axis=0) + rng.normal(size=(300, 32)))
    labels = rng.integers(0, 4, 300)
    shard = H.Shard(labels, vectors)
    asked = np.arange(0, 300, 50)
    low, high = np.full((6, 1), -np.inf), np.full((6, 1), np.inf)
    row, score = shard.best(asked, labels[asked], vectors[asked], low, high, True, 5)
    for k, a in enumerate(asked):
        all_scores = vectors @ vectors[a]
        ranked = [j for j in np.lexsort((np.arange(300), -all_scores)) if labels[j] == labels[a] and j != a]
        assert sorted(row[k, 0]) == sorted(ranked[:5]) and sorted(score[k, 0]) == sorted(all_scores[ranked[:5]])


def test_odd_rows(spark):
    rows = [(0, 1, [5, 5]), (0, 1, [5, 5]), (1, 1, [4, 4]), (2, 2, [3, 3]), (3, None, [3, 3]), (4, 2, None), (None, 2, [3, 3]), (5, 2, [3, 3, 3]), (6, 2, [3, 3])]
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = [tuple(r) for r in H.hard_negatives(table, F.col("id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2, 40, 30), (0, 1, 2, 6, 40, 30)]
    assert H.hard_negatives(table, F.col("id") == 99).collect() == []
    assert H.hard_negatives(table.limit(0), F.col("id") == 0).collect() == []
