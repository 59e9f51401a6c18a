"""Saved views, review sections and the win model."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from crmworks.operators import insights
from crmworks.plans import opportunities as plans
from tests.test_opportunities import docs


def test_saved_view_matches_brute_force(spark, base):
    got = [r.ord for r in plans.apply_saved_view(spark, base).collect()]
    from crmworks.operators import collections as co
    current = co.apply_collection_changes(spark.read.parquet(f"{base}/store_changes.parquet"))[0]
    followed = {r.id for r in insights.followed_items(current).collect()}
    rows = [r for r in spark.read.parquet(f"{base}/opportunity_docs.parquet").collect()
            if (r.val or 0) >= 100000 and r.updated_at is not None
            and dt.date(2024, 1, 1) <= r.updated_at.date() <= dt.date(2026, 12, 31) and r.id in followed]
    want = [r.ord for r in sorted(rows, key=lambda r: (-(r.val if r.val is not None else -math.inf), r.ord))]
    assert got == want


def test_close_period_end(spark):
    df = spark.createDataFrame([("2026-Q3",), ("2027",), ("TBD",), (None,), ("2026-Q5",)], "close string")
    got = [r[0] for r in df.select(insights.close_period_end(F.col("close"))).collect()]
    assert got == [dt.date(2026, 9, 30), dt.date(2027, 12, 31), None, None, None]


def test_review_moves_win(spark):
    d = docs(spark, [dict(ord=1, id="A-1", val=500000.0, status="O", cat="Won"),
                     dict(ord=2, id="A-2", val=10.0, status="O", cat="Won"),
                     dict(ord=3, id="A-3", val=900000.0, status="O", cat="Emissions")])
    moves = spark.createDataFrame([("A-2", "Deck"), ("A-3", None)], "id string, section string")
    got = {r.id: (r.section, r.moved) for r in insights.review_sections(d, dt.date(2024, 1, 1), moves).collect()}
    assert got == {"A-1": ("Won", False), "A-2": ("Deck", True)}


def test_win_model_is_calibrated_on_held_out_deals(spark, base):
    all_docs = spark.read.parquet(f"{base}/opportunity_docs.parquet")
    closed = all_docs.where(F.col("status").isin("W", "L"))
    hold = F.abs(F.xxhash64("id")) % 4 == 0
    model = insights.train_win_model(closed.where(~hold))
    test = closed.where(hold)
    scored = insights.score_win(test, model).join(test.select("ord", "status"), "ord").collect()
    assert scored
    mean_p = sum(r.p_win for r in scored) / len(scored)
    rate = sum(r.status == "W" for r in scored) / len(scored)
    assert abs(mean_p - rate) < 0.15
    loss = -sum(math.log(r.p_win if r.status == "W" else 1 - r.p_win) for r in scored) / len(scored)
    known = closed.where(~hold).agg(F.avg((F.col("status") == "W").cast("int"))).first()[0]
    base_loss = -sum(math.log(known if r.status == "W" else 1 - known) for r in scored) / len(scored)
    assert loss <= base_loss + 0.005  # no worse than the rate known from the other deals
