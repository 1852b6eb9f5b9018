import numpy as np

from farelake.llm.embedding_dedup import near_vectors


def test_finds_the_links_of_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    vectors = np.concatenate([c + rng.normal(size=(n, 24)) * s for n, (c, s) in enumerate(zip(centres, np.linspace(0.05, 0.3, 40), strict=True), 1)])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    rows = spark.createDataFrame([*rows, rows[5]], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors(rows, block=8).collect()}
    assert len(found) == len(vectors) + len(odd)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (links <= near).all()
    assert links.sum() >= 0.95 * near.sum() > 0
    assert [found[len(vectors) + i]["n_links"] for i in range(len(odd))] == [0] * 6 + [1, 1]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())
    assert near_vectors(rows.limit(0)).count() == 0


def test_equal_vectors_count_as_many_without_being_compared(spark):
    rng = np.random.default_rng(5)
    one, far = rng.normal(size=16), rng.normal(size=16)
    near = one + 0.01 * rng.normal(size=16)
    vectors = [far, *[one] * 20_000, near, near, -one]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    # Comparing all copies in blocks of two would take hundreds of millions of rows.
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(rows, block=2).collect()}
    assert found.pop(0) == (0, 0, True) and found.pop(20_003) == (0, 20_003, True)
    assert found.pop(1) == (20_001, 1, True)
    assert set(found.values()) == {(20_001, 1, False)}


def test_groups_reach_as_far_as_their_links(spark):
    # Each vector is turned by 12 degrees (cosine 0.978) from the one before; those two apart don't link (0.914).
    turns = np.deg2rad(12.0 * np.array([3, 0, 1, 2, 9, 10, 20]))
    rows = [(n + 7, [float(np.cos(t)), float(np.sin(t))]) for n, t in enumerate(turns)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        7: (1, 7), 8: (1, 7), 9: (2, 7), 10: (2, 7), 11: (1, 11), 12: (1, 11), 13: (0, 13),
    }
