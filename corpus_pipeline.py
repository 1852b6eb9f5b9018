"""From raw documents to packed training sequences, in stages that each write a table.

    python corpus_pipeline.py <folder of tables>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import without_benchmark
from farelake.llm.language_id import UNKNOWN, identify_languages
from farelake.llm.line_dedup import drop_common_lines
from farelake.llm.packing import pack
from farelake.llm.queries import tokenizer_path
from farelake.llm.simhash import keep_first
from farelake.llm.tables import read, saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without a letter go.

    If no document has a language label to learn from, no language is known and all stay.
    """
    if docs.where("lang is not null and text != ''").isEmpty():
        return docs
    found = identify_languages(docs, F.lit(True))
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many others hold too."""
    kept = drop_common_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens, with their ids."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("language_id", known_language),
    ("line_dedup", unique_lines),
    ("simhash_dedup", unique_documents),
    ("decontamination", no_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over table ``documents`` of ``sf_dir``; each reads what the one before it wrote."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).printSchema()
