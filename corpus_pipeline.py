"""From raw documents to packed training sequences: five stages, each over all that the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.llm import exact_dedup, language, near_dedup, packing, suffix_dedup
from busweave.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the corpus's languages; those without letters or in no known language go."""
    model = language.learn_languages(docs)
    return language.identify_languages(docs, model).where("accepted").select(docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 400 bytes or more that occur more than once."""
    return suffix_dedup.cut_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 2048 token ids over all documents."""
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.assemble_sequences(pieces)


STAGES = [
    ("language identification", known_language),
    ("exact de-duplication", exact_copies),
    ("near-duplicate removal", near_copies),
    ("repeated passage removal", repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
