"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a sample; every vector is filed in a leaf. A query
walks the tree best bin first: a priority queue holds the branches seen so far,
and the one with the nearest centre is opened next. How many leaves a query
visits is calibrated on sampled queries, whose true neighbours among all
vectors are known: visits widen until the wanted recall is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.llm.vector_search import arrange_shelves, distinct_queries, matrix, most_copies, sample_vectors, search_shelves, valid_vectors
from crmworks.session import cut_lineage
from crmworks.sources.tables import read_table


def distances(vectors, query):
    """Euclidean distance of each row of `vectors` to `query`."""
    import numpy as np

    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


class KMeansTree:
    """Nodes are lists of (centres, children); a child below 0 is leaf -1 - child."""

    def __init__(self, sample, branches: int = 8, leaf_size: int = 60, rounds: int = 8):
        self.nodes: list[tuple] = []
        self.leaves = 0
        self.branches, self.leaf_size, self.rounds = branches, leaf_size, rounds
        self.root = self._grow(sample)

    def _grow(self, rows) -> int:
        import numpy as np

        if len(rows) > self.leaf_size:
            centres = rows[np.linspace(0, len(rows) - 1, self.branches).astype(int)]
            for _ in range(self.rounds):
                nearest = self._nearest(rows, centres)
                centres = np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
            nearest = self._nearest(rows, centres)
            used = np.unique(nearest)
            if len(used) > 1:
                at = len(self.nodes)
                self.nodes.append(None)
                self.nodes[at] = (centres[used], [self._grow(rows[nearest == i]) for i in used])
                return at
        self.leaves += 1
        return -self.leaves

    @staticmethod
    def _nearest(rows, centres):
        return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)

    def leaf_of(self, rows):
        """Leaf of each row: the nearest centre at every level."""
        import numpy as np

        out = np.zeros(len(rows), np.int32)
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                out[at] = -1 - node
            elif len(at):
                centres, children = self.nodes[node]
                nearest = self._nearest(rows[at], centres)
                todo += [(child, at[nearest == i]) for i, child in enumerate(children)]
        return out

    def best_bins(self, query):
        """All leaves, in the order in which the search opens them."""
        from heapq import heappop, heappush

        queue = [(0.0, self.root)]
        while queue:
            _, node = heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                centres, children = self.nodes[node]
                for distance, child in zip(((centres - query) ** 2).sum(axis=1).tolist(), children):
                    heappush(queue, (distance, child))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.96, sample_rows: int = 20_000, per_root: int = 60,
                       calibration_queries: int = 300) -> DataFrame:
    """The `k` nearest rows found for each query: (query_id, rank, vec_id, score).

    `vectors` and `queries` have vec_id and vector, as `valid_vectors` returns
    them; a query's own vec_id is no candidate. `score` is the Euclidean distance
    in double precision; ties go to the smaller vec_id. A query always visits
    enough leaves for `k` candidates, so small tables return all there are.
    The tree is fitted on about `sample_rows` vectors, or `per_root` times the
    square root of their number if that is more, so that leaves grow in number
    and not only in size. Visits are calibrated on about `calibration_queries`
    of the sample; all rows are filed and searched.
    """
    spark = vectors.sparkSession
    ids, sample = sample_vectors(vectors, sample_rows, per_root)
    if not len(ids):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = spark.sparkContext.broadcast(KMeansTree(sample).__dict__)

    def grown():
        own = KMeansTree.__new__(KMeansTree)
        own.__dict__.update(tree.value)
        return own

    def file(batches):
        import pyarrow as pa

        for batch in batches:
            leaf = grown().leaf_of(matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["cell", "vec_id", "vector"])

    placed = cut_lineage(vectors.select("vec_id", "vector").mapInArrow(file, "cell int, vec_id long, vector array<float>"))
    sizes = {r["cell"]: r["n"] for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    visited = _calibrate(placed, grown(), ids, sample, k, recall, calibration_queries)
    shelves = arrange_shelves(sizes, tree.value["leaves"])
    copies = most_copies(placed, queries)

    def visit(batches):
        from collections import defaultdict

        import pyarrow as pa

        own = grown()
        for batch in batches:
            rows = []
            for query_id, query, vector in zip(batch.column(0).to_pylist(), batch.column(1), matrix(batch.column(1))):
                cells, held, opened = defaultdict(list), 0, 0
                for leaf in own.best_bins(vector):
                    if opened >= visited and held >= k + copies:
                        break
                    opened += 1
                    held += sizes.get(leaf, 0)
                    cells[shelves[0][leaf]].append(leaf)
                rows += [(query_id, query.as_py(), shelf, sorted(own_cells)) for shelf, own_cells in cells.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], [], []),
                                                (pa.int64(), pa.list_(pa.float32()), pa.int32(), pa.list_(pa.int32())))],
                ["query_id", "query", "shelf", "cells"])

    visits = distinct_queries(queries) \
        .mapInArrow(visit, "query_id long, query array<float>, shelf int, cells array<int>")
    return search_shelves(placed, cut_lineage(visits), shelves, k, distances, False, "double")


def _calibrate(placed: DataFrame, tree: KMeansTree, ids, sample, k: int, recall: float, most: int) -> int:
    """Leaves to visit so that the share `recall` of the sampled queries' true neighbours is found."""
    import numpy as np

    chosen = np.unique(np.linspace(0, len(ids) - 1, min(most, len(ids))).astype(int))
    asked = placed.sparkSession.sparkContext.broadcast((ids[chosen], sample[chosen]))

    def scan(batches):
        import pyarrow as pa

        own_ids, queries = asked.value
        best = [(np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int32)) for _ in own_ids]
        for batch in batches:
            cell, vec_id, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2))
            for i, query in enumerate(queries):
                columns = [np.concatenate(c) for c in zip(best[i], (distances(vectors, query), vec_id, cell))]
                columns = [c[columns[1] != own_ids[i]] for c in columns]
                first = np.lexsort((columns[1], columns[0]))[:k]
                best[i] = tuple(c[first] for c in columns)
        number = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), *[pa.array(np.concatenate(c)) for c in zip(*best)]],
                                         ["query", "score", "vec_id", "cell"])

    true = placed.mapInArrow(scan, "query int, score double, vec_id long, cell int") \
        .groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id", "cell"))), 1, k).alias("best")).collect()
    opened = []
    for r in true:
        place = {leaf: n for n, leaf in enumerate(tree.best_bins(sample[chosen[r["query"]]]))}
        opened += [place[b["cell"]] + 1 for b in r["best"]]
    return int(np.quantile(opened, recall, method="higher")) if opened else 1


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one, by Euclidean distance.

    Vectors of another length than most have no distance to them and take no part.
    """
    vectors = valid_vectors(read_table(spark, base, "embeddings", ["vec_id", "embedding"]), "embedding", allow_zero=False)
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
