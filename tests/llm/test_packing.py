import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelake.llm.packing import pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("mixture", [None, {"s0": 3.0, "s1": 1.0}])
def test_pieces_join_to_the_documents_and_fill_every_sequence(make_docs, words, odd_texts, mixture):
    texts = [*odd_texts, "a<|endoftext|> b", *(" ".join(words[i : i + 40 + i]) for i in range(0, 400, 7))]
    rows = pack(make_docs(texts), PATH, size=64, mixture=mixture).toPandas()
    at = rows.sort_values(["sequence_id", "offset"])
    places = (at["sequence_id"] * 64 + at["offset"]).to_numpy()
    assert (places == np.concatenate([[0], np.cumsum(at["length"])[:-1]])).all()
    assert (rows["offset"] + rows["length"] <= 64).all()
    tokenizer = Tokenizer.from_file(PATH)
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(pieces["ids"]), dtype="<u4").tolist() == ids
        assert (pieces["doc_tokens"] == len(ids)).all()
    assert rows["doc_id"].nunique() == len(texts)


def test_every_sequence_has_the_proportions_of_the_corpus(make_docs, words):
    docs = make_docs([" ".join(words[i : i + 90]) for i in range(200)])
    rows = pack(docs, PATH, size=512).join(docs.select("doc_id", "source"), "doc_id").fillna("none").toPandas()
    shares = rows.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum").iloc[:-1]
    assert (shares.max() - shares.min()).max() <= 8


def test_no_documents(make_docs):
    assert pack(make_docs(["a"]).limit(0), PATH).count() == 0


def test_two_hundred_sources_keep_their_proportions(spark, words):
    rows = [(i, " ".join(words[i % 50 : i % 50 + 60]), f"s{i % 200}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4, "source")
    found = pack(docs, PATH, size=8192).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    shares = found.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum").iloc[:-1]
    spread = shares.fillna(0).max() - shares.fillna(0).min()
    # The few sources whose turn falls on the border of sequences may give it to either side.
    assert shares.shape[1] == 200 and spread.quantile(0.9) <= 8 and spread.max() <= 2 * shares.stack().median() + 8


def test_millions_of_spaces(make_docs):
    rows = pack(make_docs(["a" + " " * 5_000_000 + "b", "a b"]), PATH, size=1 << 16).drop("ids").toPandas()
    assert rows.groupby("doc_id")["length"].sum().tolist() == [5_000_002, 3]
