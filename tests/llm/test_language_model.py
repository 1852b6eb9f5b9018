import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm.language_model import build_filter, mixed, ngram_counts, score_texts, single_words, smoothed, tokens_of


def test_exact_counts_and_better_scores_than_single_words(make_docs, words, odd_texts):
    texts = [*odd_texts, *(" ".join(words[i % 50 : i % 50 + 60]) for i in range(90))]
    docs = make_docs(texts)
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 5 != 0, frequent_share=0.01).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 5 for w in ws)
    total = sum(counts.values())
    for i, ws in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(ws), sum(w in counts for w in ws))
        assert (rows[i]["train_tokens"], rows[i]["held_out"]) == (total, i % 5 == 0)
    held_out = [r for i, r in rows.items() if r["held_out"] and i > 10]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_pairs_and_words_seen_once_count_in_a_filter_of_many_parts(make_docs, words):
    texts = [" ".join(words[i : i + 30]) for i in range(0, 2400, 30)]
    # The same words as in the first texts, in pairs that occur and in pairs that don't; then words that don't occur.
    tried = [" ".join(words[5:25]), " ".join(words[5:25][::-1]), " ".join(words[2500:2520])]
    for sizes in ({}, {"segment_entries": 256, "part_segments": 4}):
        docs = make_docs([*texts, *tried])
        rows = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") < len(texts), **sizes).collect()}
        seen, turned, unknown = (rows[len(texts) + i] for i in range(3))
        assert seen > turned + 5 and turned > unknown + 5


def test_nothing_to_learn_from(make_docs):
    rows = score_texts(make_docs(["a b", None]), F.lit(False)).collect()
    assert all(r["score"] == r["base_score"] == 0 and r["n_known"] == 0 for r in rows)
    assert score_texts(make_docs(["a"]).limit(0), F.lit(True)).count() == 0


def test_probabilities_of_all_words_after_one_add_up_to_one_at_most(make_docs, words):
    rng = np.random.default_rng(3)
    often = 1 / np.arange(1, 3001)
    texts = [" ".join(rng.choice(words, 80, p=often / often.sum())) for _ in range(600)]
    # One word is always followed by the same one.
    texts += ["always same " * 40] * 20
    counts = ngram_counts(make_docs(texts))
    known = {w.lower() for t in texts for w in t.split()}
    mass = sum(len(t.split()) + 1 for t in texts) + len(known) + 2
    for sizes in ((1 << 20, 64), (1 << 12, 4)):
        model = build_filter(counts, 1.4, *sizes)
        single = single_words(counts.where("words = 1"), mass, 1.4)
        tokens = tokens_of(" ".join(sorted(known)).encode())
        level = model.levels(tokens)
        for before in ("always", "same", words[0], words[7], words[100], words[2900], "unheard"):
            key = tokens_of(before.encode())[:1]
            pair = model.levels(mixed(key + np.uint64(1)) ^ tokens)
            total = smoothed(level, pair, np.repeat(model.levels(key), len(tokens)), model, single, 300.0).sum()
            assert 0.5 < total <= 1.01, before
