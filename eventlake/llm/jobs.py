"""Jobs that run the corpus operators over the tables of one folder.

Each takes the Spark session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and so on. Vocabulary files are
read from the folder in the environment variable TOKENIZER_DIR unless a path is given.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (
    bpe,
    filter_audit,
    language,
    mixing,
    near_duplicates,
    neighbours,
    perplexity,
    personal_data,
    token_files,
    toxicity,
)
from eventlake.llm.bpe import BpeCodec
from eventlake.plans.session import new_work_dir
from eventlake.sources.tables import table_path
from eventlake.tasks import ship_by_value

ship_by_value(__name__)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def word_tokenizer() -> str:
    """The lower-case word BPE vocabulary in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each document, with its source's size and target."""
    rows, _ = mixing.sampling_plan(documents(spark, tables_dir))
    return rows.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every text encoded and decoded again: token count and digests of the ids and of the decoded text."""
    path = tokenizer_path or word_tokenizer()
    return bpe.round_trip(documents(spark, tables_dir).select("doc_id", "text"), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 2
) -> DataFrame:
    """All texts written as token files, an end id after each, and every document read back from the files."""
    path = tokenizer_path or word_tokenizer()
    end = end_id.to_bytes(4, "little")

    def encoder():
        codec = BpeCodec(path)
        return lambda text: codec.encode(text) + end

    files = token_files.write_token_files(documents(spark, tables_dir), new_work_dir(spark, "tokens"), encoder)
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _held_out() -> Column:
    """The fold of documents that language models may not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_model(spark: SparkSession, tables_dir: str) -> language.ByteNetwork:
    """The language network, trained on the labelled documents that aren't held out."""
    return language.fit(documents(spark, tables_dir).where(~_held_out()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether its fold was held out from learning."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = language.identify(docs, language_model(spark, tables_dir))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.SeverityModel:
    return toxicity.fit(documents(spark, tables_dir), labels(spark, tables_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return toxicity.grade(docs, toxicity_model(spark, tables_dir)).drop("text")


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to."""
    docs = documents(spark, tables_dir)
    return near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id", "class_size")


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better the documents labelled as good predict each document than the whole corpus does."""
    good = labels(spark, tables_dir).where((F.col("quality") == 1) & (F.col("toxic") == 0))
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return perplexity.score(docs, good).drop("text")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def cleaning_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone, in every order and on average over all orders."""
    marks = labels(spark, tables_dir).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = filter_audit.text_failures(documents(spark, tables_dir), F.col("source")).join(marks, "doc_id", "left")
    filters = {name: F.col(name) for name in "ABCDE"}
    return filter_audit.audit(judged, filters, F.col("part"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "word")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in personal_data.FORMS],
        F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
        number("word").alias("n_word"),
    )
