import random

from farelake.llm.decontamination import benchmark_passages, edits_within, places_of, without_benchmark


def edits_by_table(item, words):
    """The textbook table; a passage may start and end anywhere."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for word in words:
        new = [0]
        for i, own in enumerate(item):
            new.append(min(row[i] + (own != word), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_edit_distance_matches_the_table():
    rng = random.Random(6)
    for _ in range(300):
        item, words = ([rng.randint(0, 3) for _ in range(rng.randint(1, 12))] for _ in range(2))
        assert edits_within(places_of(item), len(item), words) == edits_by_table(item, words)


def test_finds_edited_passages_only(spark, make_docs, words, odd_texts):
    rng = random.Random(7)
    items = [[rng.choice(words) for _ in range(rng.randint(15, 60))] for _ in range(30)]
    texts = [" ".join(rng.choice(words) for _ in range(150)) for _ in range(60)]
    for i, item in enumerate(items):
        edited = list(item)
        for at in rng.sample(range(len(item)), len(item) // 10):
            edited[at] = "other"
        texts[i] = f"{texts[i][:200]} {' '.join(edited).upper()}, {texts[i][200:]}"
    benchmark = spark.createDataFrame([*enumerate(" ".join(i) for i in items), (98, None), (99, ""), (None, "x")], "item_id long, text string")
    docs = make_docs([*texts, *odd_texts])
    # Small blocks, so that several passes are made.
    rows = benchmark_passages(docs, benchmark, block_bytes=2000).collect()
    found = {(r["doc_id"], r["item_id"]) for r in rows}
    assert found <= {(i, i) for i in range(30)} and len(found) >= 29
    assert without_benchmark(docs, benchmark).count() == docs.count() - len(found)
    assert benchmark_passages(docs, benchmark.limit(0)).count() == benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_items_without_an_id_are_found_too(spark, make_docs, words):
    items = [" ".join(words[i : i + 20]) for i in (0, 30, 60)]
    benchmark = spark.createDataFrame([(None, items[0]), (None, items[1][:-1] + "x"), (None, items[0]), (4, items[2])], "item_id long, text string")
    before = " ".join(words[200:225])
    docs = make_docs([f"{before} {items[0]} and {items[1]}", f"{before} {items[2]}", " ".join(words[100:200])])
    rows = benchmark_passages(docs, benchmark).select("doc_id", "item_id", "edits", "item_words").collect()
    assert sorted(map(tuple, rows), key=str) == [(0, None, 0, 20), (0, None, 1, 20), (1, 4, 0, 20)]
    assert [r["doc_id"] for r in without_benchmark(docs, benchmark).collect()] == [2]
