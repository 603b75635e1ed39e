"""Turn raw documents into training tokens: five stages, each written before the next one reads it.

Documents in no known language and toxic ones go, near copies are reduced to
one, sources are mixed to their target weights, and what remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import bpe, jobs, language, mixing, near_duplicates, toxicity
from eventlake.plans.session import saved

# A text whose likeliest language has a smaller chance than this is in none of the known languages.
LEAST_SURE = 0.4


def packed(docs: DataFrame) -> DataFrame:
    """Each document whole in the column ``doc``, beside its ``text``: judgements added to these meet no other columns."""
    return docs.select(F.struct("*").alias("doc"), "text")


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f"doc.`{c}`") for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in one of the languages of the corpus.

    Null texts and texts without a letter are in none. Repeated rows stay or go together.
    """
    found = language.identify(packed(docs), language.fit(docs))
    return unpacked(found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SURE)), docs)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that aren't toxic, by a model of the labelled ones.

    Null and empty texts stay. Without toxic labels all documents stay.
    """
    graded = toxicity.grade(packed(docs), toxicity.fit(docs, jobs.labels(spark, sf_dir)))
    return unpacked(graded.where(~F.col("toxic")), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of copies and near copies.

    Null texts and texts without a word have no copies but repeated rows, of which one stays.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for, no more than three times.

    Null sources are one source. Texts without a word take up nothing of their source's target.
    """
    return mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix; null and empty texts have none."""
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), jobs.word_tokenizer()).select(
        "doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language", known_languages),
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder. An empty table gives an empty one."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
