import random

from farelake.llm.substring_dedup import cut_passages, repeated_passages


def test_finds_planted_passages_and_leaves_other_texts_alone(make_docs, words, odd_texts):
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage = prose(80)
    texts = [prose(rng.randint(20, 200)) for _ in range(40)]
    planted, shared = {3, 9, 20, 31}, f" é {passage} "
    # The number keeps the letters before the passage from being equal by chance.
    texts = [f"{t} {i} é {passage} {t[:7]}" if i in planted else t for i, t in enumerate(texts)]
    docs = make_docs([*texts, *odd_texts[:9]])
    found = repeated_passages(docs)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == planted
    assert all(r["first_doc"] == 3 and texts[r["doc_id"]].encode()[r["start"] :][: r["bytes"]].decode() == shared for r in rows)
    cut = {r["doc_id"]: r["text"] for r in cut_passages(docs, found).collect()}
    for i, text in enumerate(texts):
        assert (cut[i] == text) == (i not in planted - {3})
        assert len(text) - len(cut[i]) == (len(shared) if i in planted - {3} else 0)
    assert cut[40] is None
    assert repeated_passages(docs.limit(0)).count() == 0


def test_finds_every_passage_whole_with_the_first_document_that_holds_it(make_docs, words):
    rng = random.Random(8)
    common = [" ".join(rng.choice(words) for _ in range(12)) for _ in range(6)]

    def prose(n):
        return " ".join(rng.choice(common) if rng.random() < 0.1 else rng.choice(words) for _ in range(n))

    texts = [prose(150) for _ in range(60)]
    for size in (180, 181, 190, 230, 400, 700) * 4:
        source, target = rng.sample(range(60), 2)
        at = rng.randrange(len(texts[source]) - size)
        texts[target] += texts[source][at : at + size] + prose(20)
    texts += [texts[7], "ab " * 300, "ab " * 200]
    first = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 179):
            first.setdefault(text[at : at + 180], []).append(i)
    expected = []
    for i, text in enumerate(texts):
        run = None
        for at in range(len(text) - 179):
            held = first[text[at : at + 180]]
            if held[0] == held[-1]:
                run = None
            elif run and run[3] == held[0]:
                run[2] += 1
            else:
                expected.append(run := [i, at, 180, held[0]])
    docs = make_docs(texts)
    assert sorted(map(list, repeated_passages(docs).collect())) == expected
    assert sorted(map(list, repeated_passages(docs, crowd=2).collect())) == expected
