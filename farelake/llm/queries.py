"""Each operator on the tables of a folder, with production parameters: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import benchmark_passages
from farelake.llm.embedding_dedup import near_vectors
from farelake.llm.language_id import identify_languages
from farelake.llm.language_model import score_texts
from farelake.llm.line_dedup import drop_common_lines
from farelake.llm.packing import pack
from farelake.llm.periodic_runs import periodic_runs
from farelake.llm.repeated_bytes import cut_repeats
from farelake.llm.simhash import simhash_groups
from farelake.llm.source_divergence import divergence
from farelake.llm.substring_dedup import repeated_passages
from farelake.llm.tables import read
from farelake.llm.toxicity import score_toxicity
from farelake.llm.url_filter import Rule, judge_urls

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def outside_fold(folds: int, fold: int) -> Column:
    """Whether a document is outside one of ``folds`` folds of ids, and so may be learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds != fold


def filtered_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's address judged by allow and block rules."""
    return judge_urls(read(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(read(spark, root, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability by a model of six of seven folds."""
    return score_texts(read(spark, root, "documents"), outside_fold(7, 2))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity by a model of three of four folds."""
    return score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"), outside_fold(4, 2))


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language by a network trained on two of three folds."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, outside_fold(3, 1))
    return found.select("doc_id", (~outside_fold(3, 1)).alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return near_vectors(read(spark, root, "embeddings"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that five documents share, as a digest of the text that stays."""
    docs = drop_common_lines(read(spark, root, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share with other documents."""
    return repeated_passages(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash_groups(read(spark, root, "documents"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: their number, the one with most repeats, and digests of all and of what stays."""
    found = periodic_runs(docs.select("doc_id", "text"))
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return divergence(read(spark, root, "documents"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the bytes that 100-byte stretches found earlier cover, as a digest of what stays."""
    docs = cut_repeats(read(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
