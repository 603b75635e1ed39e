"""Near-duplicate classes against all pairs compared one by one."""

import random

import numpy as np

from eventlake.llm import near_duplicates
from eventlake.llm.bagminhash import Shingler, signatures, similarity
from eventlake.llm.components import components
from eventlake.llm.near_duplicates import drop_near_duplicates, joining_links, near_duplicate_classes


def made_texts() -> list[str]:
    """Random words: texts of their own, copies with a few words changed, and a chain of ever more changes."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 400))) for _ in range(30)]
    for base in texts[:8]:
        for changes in (0, 1, 2, 4):
            changed = base.split()
            for _ in range(changes):
                changed[rng.randrange(len(changed))] = "new"
            texts.append(" ".join(changed))
    chain = rng.choices(words, k=200)
    for i in range(6):
        chain[i * 30 : i * 30 + 3] = [f"c{i}"] * 3
        texts.append(" ".join(chain))
    texts += [(" ".join(words[:10]) + " ") * 20, (" ".join(words[:10]) + " ") * 22, "one two", "one  TWO!", "three"]
    return texts


def brute_classes(texts: dict[int, str]) -> dict[int, int]:
    s = Shingler()
    bags = {i: s.bag(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and similarity(bags[i], bags[j]) >= 0.8 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_classes_equal_all_pairs(spark):
    texts = dict(enumerate(made_texts()))
    odd = [(900, None), (901, ""), (902, " .,! "), (None, "only here, without any id at all")]
    docs = spark.createDataFrame([*texts.items(), *odd, (0, texts[0])], "doc_id long, text string").repartition(5)
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(texts) + len(odd) + 1
    expected = brute_classes(texts) | {900: 900, 901: 901, 902: 902, None: None}
    assert {r["doc_id"]: r["class_id"] for r in found} == expected
    kept = drop_near_duplicates(docs.selectExpr("doc_id", "text", "'x' AS row", "1 AS _again", "2 AS again", "3 AS doc")).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(i for i, c in expected.items() if i is not None and i == c)
    assert len(kept) == len({c for i, c in expected.items()})


def test_a_large_group_stays_one_class(spark):
    base = [f"word{i}" for i in range(150)]
    texts = [" ".join([*base[: i % 150], f"own{i}", *base[i % 150 + 1 :]]) for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["class_id"], r["class_size"]) for r in near_duplicate_classes(docs).collect()} == {(0, 1500)}


def test_a_link_is_found_among_many_that_nearly_hold(spark):
    # Of 450 shingles each changed word takes 5: texts of 5 changes overlap by 0.8, one of 5 and one of 6 by 0.78.
    base = [f"word{i}" for i in range(454)]

    def changed(i: int, changes: int) -> str:
        places = random.Random(i).sample(range(5, 445, 5), 88)
        return " ".join(f"own{i}" if k in places[:changes] else w for k, w in enumerate(base))

    texts = {i: changed(i, 5 if i % 40 == 0 else 6) for i in range(240)}
    expected = brute_classes(texts)
    assert len(set(expected.values())) < len(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()} == expected


def test_buckets_of_many_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    test_a_link_is_found_among_many_that_nearly_hold(spark)


def test_joining_links_are_those_of_all_pairs():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 2**60, 60).astype(np.uint64)
    lists = [np.sort(np.where(rng.random(60) < rng.choice([0.05, 0.1, 0.2]), rng.integers(0, 2**60, 60).astype(np.uint64), base)) for _ in range(60)]
    lists += [np.sort(np.repeat(base[:10], 5)), np.sort(np.repeat(base[:10], 6)), base[:1]]
    bags = [np.unique(s, return_counts=True) for s in lists]
    group, expected = np.arange(len(lists)) // 2, np.arange(len(lists)) // 2
    for i in range(len(lists)):
        for j in range(i):
            if similarity(bags[i], bags[j]) >= 0.8:
                expected[expected == expected[i]] = expected[j]
    links = list(joining_links(lists, group))
    assert all(similarity(bags[i], bags[j]) >= 0.8 for i, j in links)
    assert len(links) == len(set(group)) - len(set(expected)) > 0


def test_an_empty_table_has_no_classes(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(0)
    off = []
    for _ in range(40):
        items = np.sort(rng.integers(1, 2**62, 200).astype(np.uint64))
        a = (items, rng.integers(1, 6, 200))
        kept = rng.random(200) < 0.9
        b = (items[kept], np.where(rng.random(200) < 0.3, rng.integers(1, 6, 200), a[1])[kept])
        off.append(np.equal(*signatures([a, b])).mean() - similarity(a, b))
    assert abs(np.mean(off)) < 0.02


def test_components_of_chains_loops_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (100, 101), (7, 7), (200, 200)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
