"""Shared parts of the vector searches: valid rows, samples, and the local search in shelves.

Vectors lie in cells (leaves of a tree, or rings around pivots). Neighbouring
cells share a shelf of a few thousand vectors; a shelf with more, such as that
of a vector repeated millions of times, is split. A query goes to the shelves
that hold its cells, finds its best there, and the best of all shelves are
ranked. A shelf's vectors are sent once, and once more only for every further
2,000 queries that come to this shelf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shelf, and queries solved with it at once.
SHELF_ROWS = 4_000
QUERY_ROWS = 2_000


def valid_vectors(table: DataFrame, vector: str, allow_zero: bool) -> DataFrame:
    """Rows that take part in a search: (vec_id, vector array<float>).

    Left out are rows whose vec_id or vector is NULL, vectors with a NULL or
    non-finite component, vectors of another length than most have, empty
    vectors and, unless `allow_zero`, zero vectors.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<float>").alias("vector")) \
        .where("vec_id IS NOT NULL AND size(vector) > 0") \
        .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    if not allow_zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    return rows.where(F.size("vector") == (length or 0))


def matrix(column):
    """An Arrow column of equally long lists as a matrix in double precision."""
    import numpy as np

    column = column.combine_chunks() if hasattr(column, "combine_chunks") else column
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def distinct_queries(queries: DataFrame) -> DataFrame:
    """One row for each vec_id; of several vectors, the smallest by its components in order."""
    return queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def sample_vectors(vectors: DataFrame, least: int, per_root: int = 0):
    """A sample chosen by a hash of vec_id, as ids and a matrix.

    It has about `least` vectors or `per_root` times the square root of the
    number of all, whichever is more; all, if there are fewer.
    """
    count = vectors.count()
    most = max(least, int(per_root * count ** 0.5))
    if count > most:
        share = int((1 << 20) * most / count)
        vectors = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(1 << 20)) < share)
    table = vectors.select("vec_id", "vector").orderBy("vec_id").toArrow()
    return table.column("vec_id").to_numpy(), matrix(table.column("vector"))


def arrange_shelves(sizes: dict[int, int], cells: int) -> tuple[list[int], list[int]]:
    """Shelf of every cell 0..cells-1, and the number of splits of every shelf."""
    shelf_of, splits, held = [], [], 0
    for cell in range(cells):
        size = sizes.get(cell, 0)
        if not splits or held + size > SHELF_ROWS:
            splits.append(1)
            held = 0
        held += size
        shelf_of.append(len(splits) - 1)
        splits[-1] = max(1, -(-held // SHELF_ROWS))
    return shelf_of, splits


def most_copies(placed: DataFrame, queries: DataFrame) -> int:
    """The largest number of rows that share one query's vec_id, none of which is a candidate for it."""
    counts = placed.groupBy("vec_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").agg(F.max("n")).first()[0] or 0


def share_out(placed: DataFrame, visits: DataFrame, shelves: tuple[list[int], list[int]]) -> tuple[DataFrame, DataFrame]:
    """Vectors and visits, each with the shelf, split and part in which they meet.

    A shelf has a part for every `QUERY_ROWS` queries that come to it; vectors of
    shelves without queries are left out.
    """
    spark = placed.sparkSession
    shelf_of, splits = shelves
    layout = spark.createDataFrame(  # one row for each cell of the index, which the driver has built
        [(cell, shelf, splits[shelf]) for cell, shelf in enumerate(shelf_of)] or [(0, 0, 1)], "cell int, shelf int, splits int")
    parts = visits.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("parts"))
    layout = F.broadcast(layout.join(parts, "shelf"))  # shelves without queries stay out
    rows = (placed.join(layout, "cell")
            .select("shelf", F.pmod(F.xxhash64("vec_id"), F.col("splits")).cast("int").alias("split"),
                    F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "cell", "vec_id", "vector"))
    tasks = (visits.join(F.broadcast(layout.select("shelf", "splits", "parts").distinct()), "shelf")
             .select("shelf", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"),
                     F.pmod(F.xxhash64("query_id"), F.col("parts")).cast("int").alias("part"), "query_id", "query", "cells"))
    return rows, tasks


def search_shelves(placed: DataFrame, visits: DataFrame, shelves: tuple[list[int], list[int]], k: int,
                   scores, largest: bool, score_type: str) -> DataFrame:
    """The `k` best rows of each query: (query_id, rank, vec_id, score).

    `placed` has cell, vec_id and vector; `visits` has one row for each query and
    shelf: query_id, query, shelf and cells. `scores(vectors, query)` returns a
    score for each row of a matrix. The query's own vec_id is left out; ties go
    to the smaller vec_id.
    """
    rows, tasks = share_out(placed, visits, shelves)

    def best(data, queries):
        import numpy as np
        import pyarrow as pa

        found = []
        if len(data) and len(queries):
            cell = data.column("cell").to_numpy()
            order = np.argsort(cell, kind="stable")
            cell, ids = cell[order], data.column("vec_id").to_numpy()[order]
            vectors = matrix(data.column("vector"))[order]
            asked = matrix(queries.column("query"))
            for own, query, cells in zip(queries.column("query_id").to_pylist(), asked, queries.column("cells").to_pylist()):
                low, high = np.searchsorted(cell, cells, "left"), np.searchsorted(cell, cells, "right")
                if (high - low).sum() == len(ids):
                    here, near = ids, vectors
                else:
                    at = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
                    here, near = ids[at], vectors[at]
                score = scores(near, query)
                other = here != own
                here, score = here[other], score[other]
                sign = -score if largest else score
                if len(here) > k:
                    close = sign <= np.partition(sign, k - 1)[k - 1]
                    here, score, sign = here[close], score[close], sign[close]
                first = np.lexsort((here, sign))[:k]
                found.append((np.full(len(first), own), here[first], score[first]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.int64() if score_type == "long" else pa.float64())})

    keys = ["shelf", "split", "part"]
    local = rows.groupBy(*keys).cogroup(tasks.groupBy(*keys)).applyInArrow(best, f"query_id long, vec_id long, score {score_type}")
    order = F.col("score").desc() if largest else F.col("score").asc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
