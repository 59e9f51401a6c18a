"""Exact top-k search by inner product as a Voronoi join.

Vectors and queries are grouped around pivots. Each pivot's vectors are parted
into rings by their distance to it, and a summary holds for every ring how many
vectors it has, and the range of their distances and lengths. With the distance
d between query and vector, their inner product is (|q|^2 + |x|^2 - d^2) / 2,
and the triangle inequality over the pivot bounds d from both sides. The
summaries thus give each query a score that its k best reach, and every ring
the most that it can offer. A query is sent only to rings that can reach its
score. Queries are the smaller side, so they are replicated; vectors move once,
and not at all if no query can need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.llm.vector_search import arrange_shelves, distinct_queries, matrix, most_copies, sample_vectors, search_shelves, valid_vectors
from crmworks.session import cut_lineage
from crmworks.sources.tables import read_table

#: Largest whole number up to which double precision is exact.
EXACT = 1 << 53


def whole_steps(vectors, steps: int = 1024):
    """Every component as a whole number of 1/`steps`, rounded down."""
    import numpy as np

    return np.floor(steps * vectors)


def inner_products(vectors, query):
    """Exact inner product of each row of whole numbers with `query`."""
    import numpy as np

    vectors, query = whole_steps(vectors), whole_steps(query)
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < EXACT:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


def find_pivots(sample, count: int, rounds: int = 6):
    """Centres of a k-means clustering of `sample`."""
    import numpy as np

    pivots = np.unique(sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = ((pivots ** 2).sum(axis=1) - 2 * sample @ pivots.T).argmin(axis=1)
        pivots = np.array([sample[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    return pivots


def spans(rows, pivots):
    """Distance of every row to every pivot."""
    import numpy as np

    return np.sqrt(np.maximum((rows ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * rows @ pivots.T, 0))


def rings_to_visit(query, pivots, rings: dict, k: int, copies: int = 1):
    """Indexes of the rings that can hold one of the query's `k` best.

    `rings` has arrays pivot, n, near, far (distances to the pivot), short and
    long (vector lengths), one entry for each ring that has vectors. Up to `copies` rows
    are the query itself.
    """
    import numpy as np

    length = np.sqrt(query @ query)
    to_pivot = np.sqrt(((pivots - query) ** 2).sum(axis=1))[rings["pivot"]]
    slack = 1e-6 * (length + rings["long"].max()) ** 2 + 1e-6  # more than rounding can take away
    closest = np.maximum(0, np.maximum(to_pivot - rings["far"], rings["near"] - to_pivot))
    most = np.minimum((length ** 2 + rings["long"] ** 2 - closest ** 2) / 2, length * rings["long"])
    least = np.maximum((length ** 2 + rings["short"] ** 2 - (to_pivot + rings["far"]) ** 2) / 2, -length * rings["long"])
    order = np.argsort(-least)
    enough = np.searchsorted(np.cumsum(rings["n"][order]), k + copies)
    reached = least[order[enough]] if enough < len(order) else -np.inf
    return np.flatnonzero(most >= reached - slack)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 128, rings: int = 8,
                       sample_rows: int = 10_000) -> DataFrame:
    """The `k` rows with the highest inner product for each query: (query_id, rank, vec_id, score).

    `vectors` and `queries` have vec_id and vector, as `valid_vectors` returns
    them. Components count in whole steps of 1/1024, so scores are whole numbers.
    The query's own vec_id is no candidate; ties go to the smaller vec_id; all
    rows are returned if there are fewer than `k`. Pivots are fitted on about
    `sample_rows` vectors and change the speed only, never the result. Scores
    beyond 63 bits are not supported.
    """
    import numpy as np

    spark = vectors.sparkSession
    _, sample = sample_vectors(vectors, sample_rows)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = whole_steps(sample)
    centres = find_pivots(sample, pivots)
    edges = np.quantile(spans(sample, centres).min(axis=1), np.arange(1, rings) / rings)
    known = spark.sparkContext.broadcast((centres, edges))

    def file(batches):
        import pyarrow as pa

        own_centres, own_edges = known.value
        for batch in batches:
            rows = whole_steps(matrix(batch.column(1)))
            away = spans(rows, own_centres) if len(rows) else np.zeros((0, 1))
            pivot = away.argmin(axis=1)
            away = np.sqrt(((rows - own_centres[pivot]) ** 2).sum(axis=1)) if len(rows) else np.zeros(0)
            cell = pivot * rings + np.searchsorted(own_edges, away)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.astype(np.int32)), *batch.columns, pa.array(away), pa.array(np.sqrt((rows ** 2).sum(axis=1)))],
                ["cell", "vec_id", "vector", "away", "length"])

    placed = cut_lineage(vectors.select("vec_id", "vector").mapInArrow(
        file, "cell int, vec_id long, vector array<float>, away double, length double"))
    summary = placed.groupBy("cell").agg(  # one row for each pivot and ring at most
        F.count(F.lit(1)).alias("n"), F.min("away").alias("near"), F.max("away").alias("far"),
        F.min("length").alias("short"), F.max("length").alias("long")).orderBy("cell").collect()
    held = {name: np.array([r[name] for r in summary]) for name in ("cell", "n", "near", "far", "short", "long")}
    held["pivot"] = held["cell"] // rings
    shelves = arrange_shelves({r["cell"]: r["n"] for r in summary}, len(centres) * rings)
    copies = most_copies(placed, queries)
    summaries = spark.sparkContext.broadcast((held, np.array(shelves[0])))

    def visit(batches):
        import pyarrow as pa

        own_rings, shelf_of = summaries.value
        for batch in batches:
            rows = []
            for query_id, query, vector in zip(batch.column(0).to_pylist(), batch.column(1), whole_steps(matrix(batch.column(1)))):
                cells = own_rings["cell"][rings_to_visit(vector, known.value[0], own_rings, k, copies)]
                on = shelf_of[cells]
                rows += [(query_id, query.as_py(), int(shelf), cells[on == shelf].tolist()) for shelf in np.unique(on)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], [], []),
                                                (pa.int64(), pa.list_(pa.float32()), pa.int32(), pa.list_(pa.int32())))],
                ["query_id", "query", "shelf", "cells"])

    visits = distinct_queries(queries) \
        .mapInArrow(visit, "query_id long, query array<float>, shelf int, cells array<int>")
    return search_shelves(placed, cut_lineage(visits), shelves, k, inner_products, True, "long")


def embedding_matches(spark: SparkSession, base: str) -> DataFrame:
    """Ten embeddings with the highest inner product for every hundredth one.

    Vectors of another length than most have no inner product with them and take no part.
    """
    vectors = valid_vectors(read_table(spark, base, "embeddings", ["vec_id", "embedding"]), "embedding", allow_zero=True)
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
