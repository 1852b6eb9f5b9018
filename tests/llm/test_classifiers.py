"""Held-out accuracy on texts and labels made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from farelake.llm.language_id import identify_languages
from farelake.llm.toxicity import isotonic, score_toxicity


def test_language_of_held_out_texts(make_docs, odd_texts):
    rng = random.Random(8)
    sounds = {"aa": ["ka", "tol", "mi"], "bb": ["sch", "ung", "er"], "cc": ["é", "eau", "ou"]}
    langs = [rng.choice([*sounds]) for _ in range(400)]
    texts = [" ".join("".join(rng.choices(sounds[g], k=3)) for _ in range(40)) for g in langs]
    odd_texts = [*odd_texts, "½ ² ① 7"]
    docs = make_docs([*texts, *odd_texts], [*langs, *[None] * len(odd_texts)])
    rows = {r["doc_id"]: r for r in identify_languages(docs, F.col("doc_id") % 3 != 0).collect()}
    assert np.mean([rows[i]["lang_pred"] == langs[i] for i in range(0, 400, 3)]) > 0.97
    assert all(rows[400 + i]["lang_pred"] == "und" and rows[400 + i]["score"] == 0 for i in (0, 1, 2, 3, 6, 11))
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert {r["lang_pred"] for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_toxicity_of_held_out_texts(spark, make_docs, words, odd_texts):
    rng = random.Random(9)
    toxic = [int(rng.random() < 0.2) for _ in range(900)]
    texts = [[rng.choice(words) for _ in range(rng.randint(20, 90))] for _ in toxic]
    for text, bad in zip(texts, toxic, strict=True):
        for _ in range(3 * bad):
            text.insert(rng.randrange(len(text)), rng.choice(["zzfool", "zzclod", "wwoaf"]))
    docs = make_docs([*map(" ".join, texts), *odd_texts])
    labels = spark.createDataFrame([*enumerate(toxic), (1, None), (None, 1)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in score_toxicity(docs, labels, F.col("doc_id") % 4 != 0).collect()}
    assert np.mean([rows[i]["predicted"] == toxic[i] for i in range(0, 900, 4)]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows.values()) and len(rows) == 900 + len(odd_texts)
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0), F.lit(True)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels, F.lit(True)).count() == 0


def test_isotonic_curve_pools_falling_neighbours():
    at, value = isotonic(np.array([1.0, 2, 3, 4, 4]), np.array([0, 1, 0, 1, 0]))
    assert np.interp([1, 2, 3, 4], at, value).tolist() == [0, 0.5, 0.5, 0.5]
