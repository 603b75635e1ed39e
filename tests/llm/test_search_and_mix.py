"""Neighbour search against all distances, fingerprints of edited texts, and source mixes against their targets."""

import math
import random

import numpy as np

from eventlake.llm import mixing, neighbours
from eventlake.llm.fingerprints import fingerprint, likeness


def test_neighbours_equal_all_distances(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + 0.2 * rng.normal(size=16)).tolist() for i in range(1500)]
    vectors[100:130] = [vectors[0]] * 30  # equal vectors: ties go to the lower id
    rows = list(enumerate(vectors)) + [(9000, None), (9100, [0.0] * 16), (9200, [math.nan] * 16), (9300, [None] * 16), (9400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table["vec_id"] % 50 == 0, "vec_id", "embedding").collect()
    x, hits = np.array(vectors), 0
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["id"], r["distance"]))
    assert sorted(got) == list(range(0, 1500, 50))
    for q, near in got.items():
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(len(x)), far))[:10].tolist()
        assert len(near) == 10 and near == sorted(near, key=lambda n: (n[1], n[0]))
        assert all(math.isclose(d, far[i], abs_tol=1e-12) for i, d in near)
        hits += len(set(best) & {i for i, _ in near})
    assert hits >= 0.95 * 10 * len(got)
    assert [i for i, _ in got[0]] == list(range(100, 110))


def test_every_query_gets_its_neighbours(spark, monkeypatch):
    # Tight clusters, and queries far from them and from each other: each is a centroid with no other vector in its list.
    monkeypatch.setattr(neighbours, "LIST_SIZE", 4)
    rng = np.random.default_rng(2)
    rows = [(i, (10 * np.eye(8)[i % 8] + 1e-4 * rng.normal(size=8)).tolist()) for i in range(400)]
    rows += [(1000 + i, (-1000 * (i + 1) * np.eye(8)[i]).tolist()) for i in range(5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table["vec_id"] >= 1000, "vec_id", "embedding").collect()
    x = np.array([v for _, v in rows])
    ids = np.array([i for i, _ in rows])
    assert len(found) == 50
    for q in range(1000, 1005):
        far = np.sqrt(((x - x[ids == q]) ** 2).sum(1))
        assert {r["rank"] for r in found if r["query_id"] == q} == set(range(1, 11))
        assert max(r["distance"] for r in found if r["query_id"] == q) <= 1.5 * np.sort(far)[10]


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in neighbours.nearest(table, table["vec_id"] == 0, "vec_id", "embedding").collect()] == [(0, 1, 1)]
    assert neighbours.nearest(table.limit(0), table["vec_id"] == 0, "vec_id", "embedding").collect() == []


def test_fingerprints_tell_edited_texts_from_others():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=n)) for n in (200, 800, 3000, 20000) for _ in range(4)]
    for a, b in zip(texts, texts[1:]):
        k = len(a) // 4
        assert likeness(fingerprint(a), fingerprint(a[: len(a) - k] + b[:k])) > likeness(fingerprint(a), fingerprint(b)) + 0.2
    for text in (None, "", "x", "a" * 10000, "é\ud800"):
        assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert fingerprint(None) == fingerprint("")


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, source, "w " * rng.randint(0, 300)) for i, source in enumerate(["a"] * 1500 + ["b"] * 300 + ["c"] * 40 + [None] * 200)]
    docs = spark.createDataFrame(rows + [(1, None, None)], "doc_id long, source string, text string")
    taken, _ = mixing.sampling_plan(docs)
    taken = taken.collect()
    total = sum(r["size"] for r in taken)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in taken}
    # By weight 5, 2, 1, 5; what is above three times a source's size goes to the others again.
    weights, expected, left = {"a": 5, "b": 2, "c": 1, None: 5}, {}, total
    while True:
        full = {s for s in weights if s not in expected and left * weights[s] / sum(w for k, w in weights.items() if k not in expected) > 3 * targets[s][1]}
        if not full:
            break
        expected |= {s: 3 * targets[s][1] for s in full}
        left = total - sum(expected.values())
    free = sum(w for s, w in weights.items() if s not in expected)
    expected |= {s: left * w / free for s, w in weights.items() if s not in expected}
    for source, (target, _) in targets.items():
        assert math.isclose(target, expected[source], rel_tol=1e-9)
        assert abs(sum(r["size"] * r["copies"] for r in taken if r["source"] == source) - target) <= 0.01 * target + 5
    assert max(r["copies"] for r in taken) <= 3
    mixed = mixing.mix_sources(docs.selectExpr("*", "1 AS size"))
    assert mixed.columns == ["doc_id", "source", "text", "size"]
    assert mixed.count() == sum(r["copies"] for r in taken)


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
