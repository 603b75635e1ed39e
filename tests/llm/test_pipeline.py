"""Every stage of the corpus pipeline on odd rows, and the whole pipeline. Texts and labels are made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline

WORDS = {
    "en": "the house and garden with many trees where people walk every day under open sky",
    "de": "das Haus und der Garten mit vielen schönen Bäumen wo Menschen jeden Tag spazieren gehen",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(240):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choices(WORDS[lang].split(), k=120))
        toxic = i % 6 == 0
        rows.append((i, text + " nastyword vileword" * 3 * toxic, lang, f"s{i % 3}", len(text)))
        labels.append((i, int(not toxic), int(toxic)))
    rows += [(500, rows[1][1], "de", "s0", 0), (501, None, None, None, 0), (502, "", "en", "s1", 0), (503, "?! 12", None, "s2", 0), (None, rows[3][1] + " more", None, None, 0), rows[5]]
    path = str(tmp_path_factory.mktemp("corpus"))
    # Columns with names that the stages use for themselves.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", "'a' AS toxic", "'b' AS _lang", "'c' AS lang_pred", "'d' AS score", "'e' AS doc", "'f' AS _again", "'g' AS row", "'h' AS size")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(rows):
    return sorted((r["doc_id"] for r in rows.select("doc_id").collect()), key=str)


def test_stages_keep_columns_and_decide(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = pipeline.known_languages(spark, docs, folder)
    assert known.columns == docs.columns
    assert set(ids(docs)) - set(ids(known)) == {501, 502, 503}
    clean = pipeline.without_toxic(spark, docs, folder)
    assert clean.columns == docs.columns and {r["toxic"] for r in clean.select("toxic").collect()} == {"a"}
    assert set(ids(docs)) - set(ids(clean)) == set(range(0, 240, 6))
    single = pipeline.without_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns
    assert len(ids(docs)) - len(ids(single)) == 3 and set(ids(docs)) - set(ids(single)) == {500, None}
    mixed = pipeline.mixed_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages_follow_each_other(spark, folder):
    from tokenizers import Tokenizer

    assert [name for name, _ in pipeline.STAGES] == ["language", "toxicity", "near duplicates", "source mix", "encoding"]
    rows = pipeline.run(spark, folder).collect()
    text = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(pipeline.jobs.word_tokenizer())
    assert rows and not {r["doc_id"] for r in rows} & {*range(0, 240, 6), 500, 501, 502, 503}
    for r in rows[:20]:
        found = [int.from_bytes(r["token_ids"][a : a + 4], "little") for a in range(0, len(r["token_ids"]), 4)]
        assert found == tokenizer.encode(text[r["doc_id"]], add_special_tokens=False).ids and len(found) == r["n_tokens"]
