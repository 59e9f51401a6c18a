"""Descendants of requested accounts against a plain walk, level by level."""

from __future__ import annotations

import random

import pytest

from crmworks.operators import sites


def _walk(edges, roots):
    depth = dict.fromkeys(roots, 0)
    level = set(roots)
    while level:
        level = {child for child, parent in edges if parent in level and child not in depth}
        depth |= dict.fromkeys(level, max(depth.values()) + 1)
    return depth


@pytest.mark.parametrize("seed", range(3))
def test_shortest_way_down(spark, seed):
    """Several parents, cycles with and without a requested account, and unknown parents."""
    rng = random.Random(seed)
    edges = [(f"a{i}", f"a{rng.randrange(max(1, i - 6), i + 2)}") for i in range(1, 120)]
    edges += [(f"a{rng.randrange(120)}", f"a{rng.randrange(120)}") for _ in range(12)]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("w", "x"), ("v", "unknown"), ("v", None)]
    roots = [f"a{rng.randrange(120)}" for _ in range(4)] + ["alone"]
    got = sites.descendants(spark.createDataFrame(edges, "seed_id string, parent string"), spark.createDataFrame([(r,) for r in roots], "seed_id string"))
    assert sorted(map(tuple, got.collect())) == sorted(_walk([e for e in edges if e[1]], roots).items())


def test_rounds_grow_with_the_logarithm_of_the_depth(spark, monkeypatch):
    cuts = []
    cut = sites.cut_lineage
    monkeypatch.setattr(sites, "cut_lineage", lambda df: cuts.append(1) or cut(df))
    edges = spark.createDataFrame([(i, i - 1) for i in range(1, 1000)], "seed_id long, parent long")
    got = sites.descendants(edges, spark.createDataFrame([(0,)], "seed_id long"))
    assert {r.seed_id: r.depth for r in got.collect()} == {i: i for i in range(1000)}
    assert len(cuts) <= 16
