"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmworks.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: (node, root).

    `edges` has two columns of one comparable type; direction, repeats, loops
    and rows with a NULL do not matter. Each pass moves the larger neighbours
    of every node, then the smaller ones, onto the smallest neighbour, until
    every component is a star around its smallest node. Passes grow with the
    logarithm of the longest chain, and a pass never makes more edges than it
    read.
    """
    a, b = edges.columns
    stars = cut_lineage(edges.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("least")) \
            .withColumn("least", F.least("node", "least"))
        larger = both.join(nearest, "node").where("root > node") \
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        nearest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(nearest, "node")
        stars = cut_lineage(
            smaller.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(nearest.select("node", F.col("least").alias("root"))).distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _state(stars: DataFrame) -> tuple:
    """Fingerprint of an edge set, to see when a pass changes nothing."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root")),
                           F.bit_xor(F.xxhash64("root", "node", F.lit(1)))).first())
