import numpy as np
import pytest

from plantmart.llm.embedding_dedup import near_duplicates

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string"


@pytest.mark.parametrize("chunk_rows", [2000, 7])
def test_finds_the_links_of_all_pairs(spark, chunk_rows):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(60, 32))
    vectors = (centres[draw.integers(0, 60, 500)] + draw.normal(size=(500, 32)) * 0.15).astype(np.float32)
    vectors[10] = vectors[11]
    labels = draw.integers(0, 2, 500)
    rows = [(i, v.tolist(), int(label), "") for i, (v, label) in enumerate(zip(vectors, labels))]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), chunk_rows=chunk_rows).collect()}
    counts = linked.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(500)])
    assert (got <= counts).all() and got.sum() >= 0.99 * counts.sum() > 1000
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    if got.sum() == counts.sum():
        reach = linked.astype(int)
        while (further := (reach @ reach > 0).astype(int)).sum() > reach.sum():
            reach = further
        assert [found[i].component_id for i in range(500)] == reach.argmax(axis=1).tolist()


@pytest.mark.parametrize("table_rows", [50_000, 500_000, 3_000_000])
def test_links_are_found_with_the_filters_of_large_tables(spark, table_rows):
    draw = np.random.default_rng(7)
    left, other = draw.normal(size=(2, 1000, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= (left * other).sum(axis=1, keepdims=True) * left
    right = 0.931 * left + (1 - 0.931 ** 2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(np.concatenate([left, right]))]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), bucket_rows=16 * len(rows) / table_rows)
    assert found.where("n_links = 1 AND component_id = vec_id % 1000").count() >= 0.99 * len(rows)


def test_odd_vectors_stay_alone(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1, ""), (2, [2.0, 0.0], 1, ""), (3, [1.0, 0.0], None, ""), (4, [1.0, 0.0], 2, ""), (5, [0.0, 0.0], 1, ""),
            (6, None, 1, ""), (7, [1.0, None], 1, ""), (8, [nan, 1.0], 1, ""), (9, [inf, 1.0], 1, ""), (10, [1.0], 1, ""), (11, [], 1, ""),
            (12, [2.0, 0.0], 1, "")]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (2, 1) if i in (1, 2, 12) else (0, i) for i in range(1, 13)}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_that_share_an_id_stay_single_rows(spark):
    rows = [(1, [1.0, 0.0], 1, ""), (1, [0.0, 1.0], 1, ""), (1, [0.0, 1.0], 1, ""), (2, [0.0, 2.0], 1, ""), (None, [0.0, 1.0], 1, "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 0, 1, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None,) * 4], key=str)
