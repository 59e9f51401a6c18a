"""Pipeline read-side: hand cases and comparisons with SQL over the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crmworks.operators import opportunities as ops
from crmworks.plans import opportunities as plans
from tests.oracle import assert_matches_sql

DOCS_SCHEMA = ("ord long, id string, acct string, type string, cat string, loc string, "
               "city string, state string, country string, val double, prob double, close string, "
               "lead string, source string, status string, stage string, tags array<string>, "
               "notes string, starred boolean, updated_at timestamp")


def docs(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys([f.split()[0] for f in DOCS_SCHEMA.split(", ")])
        d.update(r)
        full.append(tuple(d.values()))
    return spark.createDataFrame(full, DOCS_SCHEMA)


@pytest.fixture()
def three(spark):
    return docs(spark, [
        dict(ord=1, id="NORT-1", acct="Northgate", val=8000.0, prob=0.75, status="O",
             stage="Negotiation", tags=["TRI"], lead="AA"),
        dict(ord=2, id="NORT-2", acct="Northgate", val=200000.0, prob=0.10, status="O",
             stage="Qualified", tags=["MI", "EI"], lead="AA"),
        dict(ord=3, id="K-07", acct="Kestrel", val=120000.0, prob=0.50, status="W",
             stage="PO Received", tags=["DRI", "DRY"], lead="BB"),
    ])


def test_filters_match_hand_counts(three):
    counts = [ops.filter_opportunities(three, c).count() for c in (
        {"account": "nort"}, {"status": "W"}, {"tag": "dri"}, {"query": "kestrel"},
        {"min_value": 100000})]
    assert counts == [2, 1, 1, 1, 2]


def test_empty_criteria_are_ignored_and_zero_bound_applies(spark):
    d = docs(spark, [dict(ord=1, id="A-1", val=None), dict(ord=2, id="A-2", val=-5.0)])
    assert ops.filter_opportunities(d, {"account": "", "min_value": 0}).count() == 1


def test_weighted_and_totals(three):
    row = ops.summarize_opportunities(three).where("ord = 1").first()
    assert row.weighted == 6000
    t = ops.opportunity_totals(three).first()
    assert (t["count"], t.total_value, t.weighted_value) == (3, 328000.0, 86000.0)


def test_totals_round_once_after_summing(spark):
    d = docs(spark, [dict(ord=1, id="A-1", val=1.0, prob=0.5), dict(ord=2, id="A-2", val=1.0, prob=0.5)])
    assert ops.opportunity_totals(d).first().weighted_value == 1.0
    assert [r.weighted for r in ops.summarize_opportunities(d).collect()] == [1, 1]


def test_empty_totals_are_zero(spark):
    t = ops.opportunity_totals(docs(spark, [])).first()
    assert (t["count"], t.total_value, t.weighted_value) == (0, 0.0, 0.0)


def test_group_totals_by_lead(three):
    rows = [tuple(r) for r in ops.totals_by_group(three, "lead").orderBy("rank").collect()]
    assert rows == [("AA", 2, 208000.0, 26000.0, 1), ("BB", 1, 120000.0, 60000.0, 2)]


def test_null_and_empty_keys_merge(spark):
    d = docs(spark, [dict(ord=1, id="A", lead=None, val=1.0), dict(ord=2, id="B", lead="", val=2.0)])
    rows = ops.totals_by_group(d, "lead").collect()
    assert [(r.key, r["count"]) for r in rows] == [("—", 2)]


def test_summary_keeps_overall_row_when_nothing_matches(three):
    rows = ops.opportunity_summary(three, {"status": "X"}, "stage").collect()
    assert [(r.level, r["count"]) for r in rows] == [("all", 0)]


def test_summary_groups_add_up(three):
    rows = ops.opportunity_summary(three, None, "lead").collect()
    overall = [r for r in rows if r.level == "all"][0]
    assert sum(r["count"] for r in rows if r.level == "group") == overall["count"]


def test_search_spans_fields(spark):
    d = docs(spark, [dict(ord=1, id="A-1", acct="Red", type="Elm", tags=["x"])])
    assert ops.search_opportunities(d, "red elm").count() == 1
    assert ops.search_opportunities(d, "elm x").count() == 1


def test_list_carries_totals_over_all_matches(three):
    rows = ops.list_opportunities(three, {}, limit=1).collect()
    assert len(rows) == 1 and rows[0].matched == 3 and rows[0].returned == 1


def test_board_has_all_stages(three):
    rows = ops.stage_board(three).collect()
    assert len(rows) == 6 and sum(r["count"] for r in rows) == 3


def test_workload_has_unassigned(three):
    owners = {r.owner for r in ops.owner_workload(three).collect()}
    assert owners == {"AA", "Unassigned"}


def test_capacity_patterns(spark):
    d = docs(spark, [dict(ord=1, notes="About 250,000 tons per year, 3 dryers"),
                     dict(ord=2, notes=None, type="12tpy 2 lines")])
    rows = {r.ord: (r.tpy, r.units) for r in ops.extract_capacity(d).collect()}
    assert rows == {1: (250000, 3), 2: (12, 2)}


@pytest.mark.parametrize("name", [
    "filter_opportunities", "search_opportunities", "summarize_opportunities",
    "get_opportunities", "list_opportunities", "opportunity_totals",
    "opportunity_totals_by_group", "opportunity_summary", "stage_board", "owner_workload",
    "forecast_by_close_period", "extract_capacity", "decode_tags",
])
def test_jobs_match_sql(spark, oracle_base, name):
    df = getattr(plans, name)(spark, oracle_base)
    sql = getattr(plans, name.upper() + "_SQL")
    assert_matches_sql(df, oracle_base, sql)


def test_quantiles_within_rank_error(spark, base):
    got = plans.opportunity_value_quantiles(spark, base).collect()
    vals = {}
    for r in spark.read.parquet(f"{base}/opportunity_docs.parquet").where(F.col("val").isNotNull()) \
            .select("stage", "val").collect():
        vals.setdefault(r.stage, []).append(r.val)
    for r in got:
        xs = sorted(vals[r.stage])
        n = len(xs)
        target = max(1, -(-int(r.q * n * 1000) // 1000))
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.v]
        assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)
