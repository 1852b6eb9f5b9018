import random

import numpy as np

from farelake.llm.language_model import mixed
from farelake.llm.periodic_runs import find_runs, periodic_runs


def by_definition(words, min_words):
    """Every stretch with its smallest period, found by trying all periods from each place."""
    runs, n = set(), len(words)
    for p in range(1, n // 3 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(min_words, 3 * p):
                part = words[i : j + p]
                if all(part[q:] != part[:-q] for q in range(1, p)):
                    runs.add((i, j + p - i, p))
            i = max(j, i + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def dropped(runs):
    return {i for start, length, period in runs for i in range(start + period, start + length)}


def test_runs_equal_those_by_definition():
    rng = random.Random(2)
    for turn in range(400):
        words = []
        while len(words) < rng.randint(0, 160):
            part = [rng.randint(0, 1 + turn % 3) for _ in range(rng.randint(1, 14))]
            words += (part * rng.randint(1, 6))[: rng.randint(1, 90)]
        least = rng.choice([3, 4, 7, 10, 24])
        found = find_runs(mixed(np.array(words, dtype=np.uint64) + np.uint64(1)), least).T.tolist()
        assert [tuple(r) for r in found] == by_definition(words, least), (words, least)


def test_texts_keep_their_first_period(make_docs, odd_texts):
    rng = random.Random(4)
    texts = [*odd_texts, "a b " * 30, "x y z " * 9 + "end " * 40]
    for _ in range(60):
        part = " ".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
        texts.append(" \n".join([rng.choice("abcd"), *[part] * rng.randint(1, 9), rng.choice("ab")]))
    docs = make_docs(texts, ids=[None, *range(1, len(texts))])
    rows = {r["text"]: r for r in periodic_runs(docs).collect()}
    for text in texts:
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs = by_definition(words, 24) if len(words) < 999 else [(0, len(words), 1)]
        assert [tuple(r) for r in rows[text]["runs"]] == runs
        gone = dropped(runs)
        assert rows[text]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(docs).count() == len(texts)
    assert periodic_runs(docs.limit(0)).collect() == []
