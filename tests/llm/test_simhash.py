import random

import numpy as np

from farelake.llm.components import component_ids
from farelake.llm.simhash import fingerprint, keep_first, near_groups, simhash_groups


def smallest_reachable(n, near):
    """By walking the links from each node."""
    found = {}
    for start in range(n):
        if start not in found:
            todo, found[start] = [start], start
            while todo:
                for other in near(todo.pop()):
                    if other not in found:
                        found[other] = start
                        todo.append(other)
    return found


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(500):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    bits = np.array(prints, dtype=np.uint64)
    want = smallest_reachable(len(bits), lambda i: np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 2).tolist())
    rows = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "doc_id long, fingerprint long")
    # Blocks of 4 rows spread even small buckets over several groups.
    groups = {r["fingerprint"]: r["component_id"] for r in near_groups(rows, 2, block=4).collect()}
    copies = {}
    for i, b in enumerate(bits.view(np.int64).tolist()):
        copies.setdefault(b, i)
        assert groups.get(b, copies[b]) == want[i]


def test_chains_and_hubs_are_one_component(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 600)] + [(7, 7), (800, 801)]
    found = {r["node"]: r["component"] for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(500, 600), 500), 800: 800, 801: 800}


def test_odd_texts(make_docs, odd_texts):
    docs = make_docs([*odd_texts, "SAME text\there"])
    rows = {r["doc_id"]: r for r in simhash_groups(docs).collect()}
    assert rows[0]["fingerprint"] == rows[3]["fingerprint"] == "0" * 16
    assert rows[9]["component_id"] == rows[10]["component_id"] == rows[11]["component_id"] == 9
    assert fingerprint(b"a b", 3) == fingerprint(b"A  b\n", 3) != fingerprint(b"a", 3)
    kept = {r["doc_id"] for r in keep_first(docs).collect()}
    assert kept == {r["component_id"] for r in rows.values()}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_rows_without_an_id_link_others(spark):
    rows = spark.createDataFrame([(5, 0), (None, 3), (9, 15), (None, 1 << 40), (None, 3 << 40)], "doc_id long, fingerprint long")
    found = {r["fingerprint"]: r["component_id"] for r in near_groups(rows, 2).collect()}
    assert found == {0: 5, 3: 5, 15: 5, 1 << 40: None, 3 << 40: None} or found == {f: 5 for f in (0, 3, 15, 1 << 40, 3 << 40)}
