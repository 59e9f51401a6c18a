"""Source mixing: targets by repeated resharing, exact budgets, stable reruns."""

from __future__ import annotations

from collections import defaultdict

import pytest

from crmworks.llm import mixing


def _targets(sizes):
    """Share all words by weight; cap at three times the size and reshare until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    capped = {}
    while True:
        free = [s for s in names if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s] + 1e-9]
        if not over:
            return capped | share
        capped |= {s: 3 * sizes[s] for s in over}


def _rows():
    sources = {"hot": 300, "a": 3, "b": 40, "c": 7, "d": 1, "é": 20, None: 11, "empty": 2}
    rows, n = [], 0
    for source, count in sources.items():
        for i in range(count):
            text = None if source == "empty" else "" if i == 5 else "w\t x\n" * (1 + i % 9) + "y" * (source == "d")
            rows.append((n, text, source, "z"))
            n += 1
    return rows + [(n, "word " * 5000, "b", "z"), rows[0]]


@pytest.mark.parametrize("range_rows", [7, 2_000])
def test_budgets_are_met_exactly(spark, range_rows):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mix_sources(docs, range_rows=range_rows).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    want = _targets(dict(sizes))
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert {s: abs(taken[s] - want[s]) <= 0.5 for s in want} == {s: True for s in want}
    again = mixing.mix_sources(docs.repartition(7), range_rows=range_rows).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, again), key=repr)


def test_mixed_rows_repeat_whole_documents(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, source string, cut_key string")
    mix = defaultdict(int)
    for r in mixing.mix_sources(docs).collect():
        mix[r.doc_id] += -(-r.taken // r["size"]) if r["size"] else 0
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    copies = defaultdict(int)
    for r in out.collect():
        copies[r.doc_id] += 1
    assert dict(copies) == {k: v for k, v in mix.items() if v}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).collect() == []
    assert mixing.mixed_documents(docs).collect() == []
