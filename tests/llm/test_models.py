"""Trained models on held-out texts of invented languages and topics, and on odd rows. All texts are made up here."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import language, perplexity, toxicity, transcripts

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["scht", "orf", "ung", "ech", "zw"], "cc": ["ção", "lhe", "qu", "inh", "ó"]}
ODD = [None, "", "  12 34 ?!", "a", "é" * 5000]


def text_of(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    learn = [(i, text_of(lang, rng, 60), lang) for i, lang in enumerate(list(SYLLABLES) * 60)] + [(900, None, "aa"), (901, "x y", None)]
    net = language.fit(spark.createDataFrame(learn, "doc_id long, text string, lang string"))
    tests = [(i, text_of(lang, rng, rng.choice([4, 40, 900])), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    docs = spark.createDataFrame(tests + [(1000 + i, t, "odd") for i, t in enumerate(ODD)], "doc_id long, text string, score string")
    rows = {r["doc_id"]: r for r in language.identify(docs, net).collect()}
    assert sum(rows[i]["lang_pred"] == lang for i, _, lang in tests) >= 0.95 * len(tests)
    assert [rows[1000 + i]["lang_pred"] == "und" for i in range(5)] == [True, True, True, False, False]
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_without_labels_no_language_is_known(spark):
    net = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert language.identify(docs, net).first()["lang_pred"] == "und"


def test_toxic_documents_are_told_by_their_words(spark):
    rng = random.Random(2)
    plain, bad = [f"{a}{b}" for a in "klmnprst" for b in ("ando", "eri", "ula")], ["vexnor", "grubbik", "snarl"]

    def made(i):
        found = rng.choices(plain, k=80)
        if i % 2:
            found[3 : 60 : 8 + i % 5] = rng.choices(bad, k=len(found[3 : 60 : 8 + i % 5]))
        return " ".join(found)

    docs = spark.createDataFrame([(i, made(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5000, 1), (8, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert model.thresholds == sorted(model.thresholds)
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    rows = {r["doc_id"]: r["toxic"] for r in toxicity.grade(docs.union(odd), model).collect()}
    assert sum(rows[i] == bool(i % 2) for i in range(300, 600)) >= 295
    assert not any(rows[1000 + i] for i in range(5))


def test_without_toxic_examples_all_is_clean(spark):
    docs = spark.createDataFrame([(1, "vexnor"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert [r["severity"] for r in toxicity.grade(docs, model).collect()] == [0.0, 0.0]


def test_texts_like_the_target_score_below_others(spark):
    rng = random.Random(3)
    rows = [(i, text_of("aa" if i % 2 else "bb", rng, 80), bool(i % 2 and i < 200)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, True), (901, " - ", None)], "doc_id long, text string, good boolean")
    scored = {r["doc_id"]: r for r in perplexity.score(docs, docs.where("good")).collect()}
    like = [scored[i]["score"] for i in range(201, 400, 2)]
    other = [scored[i]["score"] for i in range(200, 400, 2)]
    assert max(like) < min(other)
    assert scored[900]["score"] is None and scored[901]["n_words"] == 0


def test_every_word_and_pair_has_its_own_count(spark):
    rng = random.Random(4)
    # More different words than 50,000, so that rare ones are counted too.
    rows = [(i, " ".join(f"w{rng.randrange(90_000)}" for _ in range(600)), i % 3 == 0) for i in range(300)] + [(300, "w1 w2 w1 w2", True)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    folds = {r["doc_id"]: r["fold"] for r in docs.select("doc_id", perplexity.fold_of(F.col("doc_id")).alias("fold")).collect()}
    words, pairs = Counter(), Counter()
    for i, text, good in rows:
        found = ["", *text.split()]
        for model in range(1 + good):
            words.update((folds[i], model, w) for w in found)
            pairs.update((folds[i], model, *p) for p in zip(found, found[1:]))
    size = len({w for _, _, w in words if w}) + 1
    total = Counter()
    for (fold, model, w), n in words.items():
        total[fold, model] += n if w else 0

    def bits(i: int, text: str, model: int) -> float:
        at, found = (1 - folds[i], model), ["", *text.split()]
        chances = [
            0.6 * pairs[*at, a, b] / max(words[*at, a], 1) + 0.4 * (words[*at, b] + 0.5) / (total[at] + 0.5 * size) for a, b in zip(found, found[1:])
        ]
        return -sum(map(math.log2, chances)) / len(chances)

    scored = perplexity.score(docs, docs.where("good")).collect()
    assert len(scored) == len(rows)
    for r in scored:
        assert r["n_words"] == len(r["text"].split())
        assert r["target_bits"] == pytest.approx(bits(r["doc_id"], r["text"], 1))
        assert r["corpus_bits"] == pytest.approx(bits(r["doc_id"], r["text"], 0))


def test_packed_numbers_come_back():
    counts = np.array([0, 1, 254, 255, 256, 1 << 40, 3])
    assert perplexity.unpacked_counts(perplexity.packed_counts(counts)).tolist() == counts.tolist()
    assert perplexity.unpacked(perplexity.packed(counts)).tolist() == counts.tolist()
    hashes = np.array([0, 5, 5, 1 << 33, (1 << 64) - 1], np.uint64)
    assert perplexity.unpacked_hashes(perplexity.packed_hashes(hashes)).tolist() == hashes.tolist()


def test_likeness_of_odd_tables(spark):
    schema = "doc_id long, text string, good boolean, _of string, score string"
    assert perplexity.score(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0
    rows = [(i, t, None, "kept", "old") for i, t in enumerate([*ODD, "a b a"])] + [(None, "a b", None, None, None)] * 2
    docs = spark.createDataFrame(rows, schema)
    scored = perplexity.score(docs, docs.where("good")).collect()
    # Without a target there are word numbers, but no scores.
    assert sorted(r["n_words"] for r in scored) == [0, 0, 1, 1, 2, 2, 2, 3]
    assert all(r["score"] is None for r in scored) and [r["_of"] for r in scored].count("kept") == len(ODD) + 1


def test_roles_are_recovered_where_markers_are_missing(spark):
    def chat(i: int) -> tuple[str, list[str]]:
        lines = []
        for k in range(6):
            lines += [(f"User: may I ask number {k} of {i}?", "+user"), ("Assistant: yes, and here is the answer.", "+assistant"), ("It goes on in a second line.", "assistant")]
        return "\n".join(t for t, _ in lines), [r for _, r in lines]

    made = spark.createDataFrame([chat(i) for i in range(40)] + [(None, None), ("x", ["nobody"])], "text string, roles array<string>")
    model = transcripts.fit(made)
    text = "Q: what is it?\n\nA: a test.\nIt goes on.\nUser: thanks, and why?\nAssistant: because <|user|> matters."
    docs = spark.createDataFrame([(text, 1), (None, 2), ("\n \n", 3)], "text string, turns int")
    rows = {r["text"]: r for r in transcripts.parse(docs, model).collect()}
    assert [t["role"] for t in rows[text]["turns"]] == ["user", "assistant", "user", "assistant"]
    assert rows[text]["turns"][1]["content"] == "a test.\nIt goes on."
    assert rows[text]["chat"].count("<|user|>") == 2
    assert rows[None]["turns"] == [] and rows["\n \n"]["chat"] == ""


def test_lines_within_a_turn_keep_bullets_quotes_and_speaker_words(spark):
    # Made-up chat turns.
    reply = ["Assistant: here you are.", "- one", "> two", "Answer: 4"]
    text = "\n".join(["User: a list?", *reply] * 3)
    roles = ["+user", "+assistant", "assistant", "assistant", "assistant"] * 3
    model = transcripts.fit(spark.createDataFrame([(text, roles)] * 40, "text string, roles array<string>"))
    assert transcripts.turns(text, model) == [("user", "a list?"), ("assistant", "here you are.\n- one\n> two\nAnswer: 4")] * 3


@pytest.mark.parametrize("text, kind", [("Human: hi", 3), ("> quoted", 1), ("Note: not a speaker", 0), ("[agent]: hello", 4)])
def test_markers(text, kind):
    assert transcripts.read_line(text)[0] == kind
