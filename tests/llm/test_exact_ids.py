"""Ids too large for floating-point numbers stay as they are beside a row without an id."""

import os

import pytest
from pyspark.sql import functions as F

from farelake.llm.decontamination import benchmark_passages, without_benchmark
from farelake.llm.language_model import score_texts
from farelake.llm.packing import pack
from farelake.llm.simhash import keep_first, simhash_groups

IDS = [2**60 + 1, 2**60 + 3, None]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(make_docs, words):
    return make_docs([" ".join(words[:40])] * 3, ids=IDS).coalesce(1)


def ids(rows):
    return sorted((r["doc_id"] for r in rows.select("doc_id").distinct().collect()), key=str)


def test_operators_keep_ids(spark, docs, words):
    benchmark = spark.createDataFrame([(2**60 + 5, " ".join(words[5:30])), (None, "x")], "item_id long, text string")
    for rows in (pack(docs, TOKENIZER), score_texts(docs, F.lit(True)), benchmark_passages(docs, benchmark), simhash_groups(docs)):
        assert ids(rows) == IDS
    assert ids(without_benchmark(docs, benchmark)) == [None]
    assert ids(keep_first(docs)) == [2**60 + 1, None]
