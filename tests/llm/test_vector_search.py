"""Vector searches against brute force over all rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from crmworks.llm import nearest_tree, vector_search, voronoi_join


def _table(spark):
    """Clusters, scattered rows, one very common vector, and rows that take no part."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 8))
    rows = np.vstack([centres[rng.integers(0, 12, 900)] + 0.05 * rng.normal(size=(900, 8)), rng.normal(size=(300, 8)),
                      np.tile(centres[0], (400, 1))]).astype(np.float32)
    rows = rows[rng.permutation(len(rows))]
    table = [(i, r.tolist(), 1) for i, r in enumerate(rows)]
    odd = [(5000, None, 1), (5001, [0.0] * 8, 1), (5002, [1.0] * 7 + [None], 1), (5003, [float("nan")] * 8, 1),
           (5100, [float("inf")] * 8, 1), (5004, [], 1), (None, [1.0] * 8, 1), (5005, [1.0, 2.0], 1)]
    return spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, cell int"), rows


def _best(scores, own, k=10):
    order = sorted((s, i) for i, s in enumerate(scores) if i != own)
    return order[:k]


def test_tree_search_finds_nearest(spark):
    table, rows = _table(spark)
    vectors = vector_search.valid_vectors(table, "embedding", allow_zero=False)
    assert vectors.count() == len(rows)
    got = nearest_tree.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()
    hits = 0
    for query in range(0, len(rows), 20):
        want = _best(np.sqrt(((rows.astype(float) - rows[query].astype(float)) ** 2).sum(axis=1)), query)
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert [(s, i) for _, i, s in mine] == sorted((s, i) for _, i, s in mine)
        for _, i, score in mine:
            assert score == pytest.approx(np.linalg.norm(rows[i].astype(float) - rows[query].astype(float)), rel=1e-12)
        hits += len({i for _, i in want} & {m[1] for m in mine})
    assert hits >= 0.92 * 10 * len(range(0, len(rows), 20))


def test_voronoi_join_is_exact(spark):
    table, rows = _table(spark)
    vectors = vector_search.valid_vectors(table, "embedding", allow_zero=True)
    whole = np.vstack([np.floor(1024 * rows.astype(float)), np.zeros((1, 8))]).astype(np.int64)
    ids = [*range(len(rows)), 5001]
    got = voronoi_join.top_inner_products(vectors, vectors.where("vec_id % 20 = 0 OR vec_id = 5001"), pivots=20).collect()
    for query in [*range(0, len(rows), 20), 5001]:
        scores = whole @ whole[ids.index(query)]
        want = sorted((-int(s), i) for i, s in zip(ids, scores) if i != query)[:10]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])] == want


@pytest.mark.parametrize("search", [nearest_tree.nearest_neighbours, voronoi_join.top_inner_products])
def test_repeated_query_rows_leave_room_for_others(spark, search):
    rows = [(0, [9.0, 0.0])] * 200 + [(i, [float(np.cos(i)), float(np.sin(i))]) for i in range(1, 200)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    got = [r.vec_id for r in search(vectors, vectors.where("vec_id = 0")).collect()]
    assert len(got) == 10
    if search is voronoi_join.top_inner_products:
        assert set(got) == set(sorted(range(1, 200), key=lambda i: (-np.floor(1024 * np.cos(i)), i))[:10])


def test_hot_shelves_are_split_without_changing_results(spark, monkeypatch):
    table, _ = _table(spark)
    vectors = vector_search.valid_vectors(table, "embedding", allow_zero=True)
    queries = vectors.where("vec_id % 50 = 0")
    want = sorted(map(tuple, voronoi_join.top_inner_products(vectors, queries).collect()))
    monkeypatch.setattr(vector_search, "SHELF_ROWS", 37)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    assert sorted(map(tuple, voronoi_join.top_inner_products(vectors, queries).collect())) == want


def test_vectors_are_copied_for_the_queries_of_their_own_shelf_only(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    placed = spark.createDataFrame([(i % 10, i, [1.0]) for i in range(100)], "cell int, vec_id long, vector array<float>")
    shelves = (list(range(10)), [1] * 10)

    def sent(queries, shelf_of):
        visits = spark.createDataFrame([(i, [1.0], shelf_of(i), [shelf_of(i)]) for i in range(queries)],
                                       "query_id long, query array<float>, shelf int, cells array<int>")
        rows, tasks = vector_search.share_out(placed, visits, shelves)
        assert tasks.count() == queries
        return {r.shelf: r["count"] for r in rows.groupBy("shelf").count().collect()}

    assert sent(10, lambda i: i % 10) == sent(200, lambda i: i % 10) == dict.fromkeys(range(10), 10)
    assert sent(49, lambda i: 9 if i < 41 else i - 41) == {**dict.fromkeys(range(8), 10), 9: 30}


def test_repeated_query_id_takes_smallest_vector(spark):
    rows = spark.createDataFrame([(1, [2.0, 0.0]), (1, [1.0, 5.0]), (1, [1.0, 7.0]), (2, [3.0, 3.0])], "vec_id long, vector array<float>")
    assert sorted((r.vec_id, r.vector) for r in vector_search.distinct_queries(rows).collect()) == [(1, [1.0, 5.0]), (2, [3.0, 3.0])]


@pytest.mark.parametrize("search", [nearest_tree.nearest_neighbours, voronoi_join.top_inner_products])
def test_small_and_empty_tables(spark, search):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, vector array<float>")
    got = search(few, few.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1), (2, 2), (3, 2)]
    assert search(few.limit(0), few.limit(0)).collect() == []


def test_recall_on_embeddings(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(os.path.join(base, "embeddings.parquet")).collect()}
    ids, table = np.array(list(rows)), np.array(list(rows.values()))
    got = nearest_tree.embedding_neighbours(spark, base).collect()
    hits = 0
    for query in ids[ids % 100 == 0]:
        distance = np.linalg.norm(table - rows[query], axis=1)
        distance[ids == query] = np.inf
        hits += len(set(ids[np.lexsort((ids, distance))[:10]]) & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 0.9 * 10 * (ids % 100 == 0).sum()
