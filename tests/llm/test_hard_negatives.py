"""Hard negatives against all scores computed one by one."""

import math

import numpy as np
import pandas as pd

from eventlake.llm import hard_negatives as mining


def brute(rows, anchors, positives=5, negatives=3):
    """Every anchor's positives, and each one's negatives, from sorted lists of all scores."""
    x = {i: [math.floor(256 * v) for v in vector] for i, _, vector in rows}
    label = {i: name for i, name, _ in rows}
    out = set()
    for a in anchors:
        scores = sorted((-sum(p * q for p, q in zip(x[a], x[i])), i) for i in x if i != a)
        for score, p in [s for s in scores if label[s[1]] == label[a]][:positives]:
            fit = [s for s in scores if label[s[1]] != label[a] and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(fit[:negatives], 1)}
    return out


def test_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 200)
    monkeypatch.setattr(mining, "ANCHORS", 20)
    monkeypatch.setattr(mining, "SAMPLE", 60)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, i % 4, (centres[i % 12] * rng.choice([0.5, 1, 3]) + 0.3 * rng.normal(size=8)).tolist()) for i in range(900)]
    rows[100:140] = [(i, i % 4, rows[50][2]) for i in range(100, 140)]  # equal vectors: ties go to the lower id
    rows += [(900, 7, rows[0][2]), (901, 1, [0.0] * 8), (950, 2, [-v for v in rows[50][2]])]
    odd = [(1000, None, rows[0][2]), (1050, 1, None), (1100, 1, [math.inf] * 8), (1150, 1, [None] * 8), (1200, 1, [1.0]), (None, 1, rows[0][2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(3)
    found = mining.hard_negatives(table.selectExpr("*", "1 AS id", "2 AS bucket"), table["vec_id"] % 10 == 0, "vec_id", "label", "embedding")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute(rows, [i for i, _, _ in rows if i % 10 == 0])
    assert len(expected) > 500 and {tuple(r) for r in found.collect()} == expected


def test_no_anchors_and_no_partners(spark):
    table = spark.createDataFrame([(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 2, [0.0, 1.0])], "i long, l int, v array<float>")
    assert mining.hard_negatives(table, table["i"] == 5, "i", "l", "v").collect() == []
    assert mining.hard_negatives(table, table["i"] == 0, "i", "l", "v").collect() == []
    assert mining.hard_negatives(table.limit(0), table["i"] == 0, "i", "l", "v").collect() == []


def test_pruning_leaves_rows_out_but_no_partner():
    x = np.random.default_rng(1).normal(size=(3000, 6))
    x = np.floor(1000 * x / np.sqrt((x**2).sum(1))[:, None])  # rows of one bucket have similar lengths
    block = mining.Block(pd.DataFrame({"id": range(3000), "label": 0, "vector": list(x)}))
    tried = 0
    for anchor in x[:40]:
        scores = x @ anchor
        least = np.sort(scores)[-5]
        found = block.reaching(anchor, least)
        tried += len(found)
        assert set(np.flatnonzero(scores >= least)) <= set(found)
    assert tried < 0.3 * 40 * 3000
