import random

from farelake.llm.line_dedup import drop_common_lines


def by_sets(texts, min_chars, min_docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans("ABCDÉ", "abcdÉ"))

    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    last = {k: max(s) for k, s in holders.items() if len(k) >= min_chars and len(s) >= min_docs}
    return ["\n".join(line for line in (t or "").split("\n") if last.get(key(line), i) == i) for i, t in enumerate(texts)]


def test_matches_sets_of_lines(make_docs, odd_texts):
    rng = random.Random(3)
    lines = ["abc", "ABC ", "\tabc", "ab", "ÉÉÉ", "ééé", "", "dddd", "only once"]
    texts = [*odd_texts, *("\n".join(rng.choice(lines) for _ in range(rng.randint(1, 8))) for _ in range(40))]
    docs = make_docs(texts)
    kept = {r["doc_id"]: r for r in drop_common_lines(docs, 3, 4).collect()}
    for i, text in enumerate(by_sets(texts, 3, 4)):
        assert (kept[i]["text"] or "") == text
        assert kept[i]["n_lines"] == len((texts[i] or "").split("\n"))
    assert kept[0]["text"] is None
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_one_document(make_docs):
    line = "x" * 50
    rows = drop_common_lines(make_docs([line, line + "\na", line, "b\n" + line, None], ids=[1, 1, 1, 2, None]), 40, 3)
    assert all(r["n_dropped"] == 0 for r in rows.collect())
    rows = drop_common_lines(make_docs([line, line + "\na", "b\n" + line], ids=[1, 1, 2]), 40, 2)
    assert sorted(r["text"] for r in rows.collect()) == ["", "a", "b\n" + line]
