"""Nearest neighbours and near-duplicate embeddings against brute force, with unusable and repeated vectors."""

import numpy as np
import pytest

from shoptally.llm import embedding_duplicates, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors in which each of the first ten has nine near copies, by id."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(410, 16))
    base[10:100] = np.repeat(base[:10], 9, axis=0) + rng.normal(size=(90, 16)) * 0.05
    return base.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, 0, "x"), (1001, [], 0, "x"), (1002, [0.0] * 16, 0, "x"), (1003, [float("nan")] + [1.0] * 15, 0, "x"),
           (1004, [None] + [1.0] * 15, 0, "x"), (None, [1.0] * 16, 0, "x"), (1005, [1.0, 2.0], 0, "x")]
    copies = [(2000 + i, vectors[200].tolist(), 0, "x") for i in range(15)]
    return spark.createDataFrame(rows + odd + copies + rows[:3], SCHEMA).cache()


def test_search_finds_the_nearest_others(spark, table, vectors):
    index = neighbours.build_index(table, shard_rows=200)
    queries = table.where("vec_id % 50 = 0").selectExpr("vec_id AS query_id", "embedding")
    found = {}
    for r in neighbours.search(index, queries).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {*range(0, 410, 50), 2000} - {1000}
    assert [v for v, _ in found[200]] == list(range(2000, 2010)), "ties go to the smaller id"
    hits = 0
    for query in range(0, 410, 50):
        far = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        true = [i for i in np.argsort(far, kind="stable") if i != query][:10]
        hits += len({v for v, _ in found[query]} & set(true)) if query != 200 else 10
        for vec_id, score in found[query]:
            assert vec_id >= 2000 or score == pytest.approx(far[vec_id])
    assert hits >= 0.9 * 90


@pytest.mark.parametrize("exact", [False, True])
def test_different_vectors_at_one_distance_come_by_id(spark, exact):
    around = np.concatenate([np.eye(30), np.eye(30)[:, ::-1] * -1])
    order = np.random.default_rng(3).permutation(60)
    rows = [(0, [0.0] * 29 + [1e-30])] + [(int(i) + 1, v.tolist()) for i, v in zip(order, around)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    index = neighbours.build_index(table)
    found = neighbours.search(index, table.where("vec_id = 0").withColumnRenamed("vec_id", "query_id"), exact=exact)
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == list(range(1, 11))


def test_graph_search_agrees_with_exact_search(spark, table):
    index = neighbours.build_index(table, shard_rows=200)
    queries = table.selectExpr("vec_id AS query_id", "embedding")
    graph = {(r["query_id"], r["vec_id"]) for r in neighbours.search(index, queries).collect()}
    exact = {(r["query_id"], r["vec_id"]) for r in neighbours.search(index, queries, exact=True).collect()}
    assert len(graph & exact) >= 0.95 * len(exact)


def test_near_duplicates_match_brute_force(spark, table, vectors):
    got = {r["vec_id"]: r for r in embedding_duplicates.near_duplicates(table, shard_rows=200).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    for i in range(410):
        assert got[i]["n_links"] == links[i] + 15 * (i == 200)
    assert all(got[i]["component_id"] == (i - 10) // 9 for i in range(10, 100) if links[i])
    assert got[2003]["component_id"] == 200 and not got[2003]["kept"]
    for i in (1000, 1001, 1002, 1003, 1004, 1005):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    index = neighbours.build_index(none)
    assert neighbours.search(index, none.selectExpr("vec_id AS query_id", "embedding")).count() == 0
    assert embedding_duplicates.near_duplicates(none).count() == 0
