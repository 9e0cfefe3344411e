"""From raw documents to packed training sequences.

Five stages in order: drop documents in no known language, remove repeated
lines, keep one of each group of near-duplicates, mix the sources to their target
weights, and pack the mix into sequences. Each stage's result is written before
the next one reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverlake.llm.language import UNDETERMINED, fit_language_model, with_language
from recoverlake.llm.lines import without_repeated_lines
from recoverlake.llm.mixing import mixed
from recoverlake.llm.near_duplicates import without_near_duplicates
from recoverlake.llm.packing import packed
from recoverlake.session import fresh_work_dir

#: Least score of a text that is in one of the known languages.
LANGUAGE_SCORE = 0.1


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the labels name."""
    found = with_language(docs, fit_language_model(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LANGUAGE_SCORE)).select(*docs.columns)


def with_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left go."""
    left = without_repeated_lines(docs).where(F.trim("text") != "")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else left


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for, in random order."""
    return mixed(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of permitted lengths that hold all documents of the mix."""
    return packed(docs)


STAGES = [
    ("language", in_known_language),
    ("lines", with_new_lines),
    ("near_duplicates", distinct_documents),
    ("mix", weighted_mix),
    ("pack", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``; returns the sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = fresh_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
