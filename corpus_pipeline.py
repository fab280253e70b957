"""Clean a document table for training a language model, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. `run` writes every
stage's result as a Parquet table in the shared checkpoint folder and hands the next stage what
it reads back, so a lost executor costs one stage at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from bizlens.llm.common import free_names, hold_few_texts, stored, table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; those without any letter go. Learns from the labelled ones."""
    hold_few_texts(spark)
    language, = free_names(docs, 1)
    found = language_id.predict(docs, language_id.train(docs), language)
    return found.where(F.col(language)["lang"] != language_id.UNDETERMINED).drop(language)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that stand, much the same, earlier in the corpus.

    Documents that consist of such lines alone go.
    """
    removed, = free_names(docs, 1)
    left = line_dedup.without_repeated_lines(docs, removed=removed)
    text = F.when(F.col(removed) > 0, F.trim("text")).otherwise("some")
    return left.where(F.coalesce(text, F.lit("some")) != "").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.first_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.without_benchmark(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens laid out in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
