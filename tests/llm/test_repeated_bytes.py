import random

import numpy as np

from farelake.llm.repeated_bytes import cut_repeats, later_stretches


def by_definition(texts, size):
    """Per text, which bytes a stretch of ``size`` bytes covers that a dictionary has seen before."""
    seen, gone = set(), []
    for data in texts:
        cover = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - size + 1):
            if (part := data[i : i + size]) in seen:
                cover[i : i + size] = True
            seen.add(part)
        gone.append(cover)
    return gone


def test_sorted_suffixes_find_every_earlier_stretch():
    rng = random.Random(6)
    for turn in range(60):
        size = rng.choice([1, 2, 5, 9])
        texts = [bytes(rng.choices(b"ab\x00\xff"[: 1 + turn % 4], k=rng.randint(size, 40))) for _ in range(rng.randint(1, 12))]
        data, ends = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])
        later, seen = later_stretches(data, ends, size), set()
        for text, begin in zip(texts, ends, strict=False):
            for i in range(len(text) - size + 1):
                assert later[begin + i] == (text[i : i + size] in seen), (texts, size, i)
                seen.add(text[i : i + size])


def test_cuts_what_a_dictionary_of_stretches_cuts(make_docs, words, odd_texts):
    rng = random.Random(7)

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passages = [prose(n) for n in (6, 9, 12, 16, 17, 18, 20, 40, 90)]
    texts = [*odd_texts, "x" * 500, "ab" * 300, "é" * 99, passages[7]]
    for _ in range(90):
        texts.append(" ".join(rng.choice([prose(rng.randint(1, 40)), rng.choice(passages), passages[-1]]) for _ in range(rng.randint(1, 5))))
    texts += texts[20:40] + [t[7:] for t in texts[30:50]]
    ids = rng.sample(range(2**60, 2**60 + 10**6), len(texts))
    expected = by_definition([(t or "").encode() for _, t in sorted(zip(ids, texts, strict=True))], 100)
    docs = make_docs(texts, ids=ids)
    for block in (20_000, 3):
        rows = sorted(cut_repeats(docs, block=block).collect(), key=lambda r: r["doc_id"])
        for row, gone in zip(rows, expected, strict=True):
            data = np.frombuffer((row["text"] or "").encode(), dtype=np.uint8)
            assert bytes(row["kept"]) == data[~gone].tobytes()
            assert (row["n_bytes"], row["n_removed"]) == (len(data), gone.sum())
            assert row["n_spans"] == np.sum(np.diff(np.append(0, gone.astype(int))) == 1)
    assert cut_repeats(docs.limit(0)).collect() == []


def test_rows_without_an_id_and_rows_that_repeat_one(make_docs, words):
    text, other = " ".join(words[:40]), " ".join(words[50:90])
    rows = cut_repeats(make_docs([text, text, text, other, text + other], ids=[None, 5, 5, 6, 6])).collect()
    kept = sorted((r["doc_id"] or 0, r["n_bytes"], len(r["kept"])) for r in rows)
    assert kept[:3] == [(0, len(text), len(text)), (5, len(text), len(text)), (5, len(text), len(text))]
    # Both texts of document 6 hold ``other``: one of them keeps it, the text that document 5 has goes.
    assert sum(n for i, _, n in kept if i == 6) in (len(other), len(other) + 1)
