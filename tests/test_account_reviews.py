"""Jobs for account and quote reviews: against SQL, plain recounts and hand-written rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from crmworks.operators import collections as co
from crmworks.operators import ingest as ing
from crmworks.operators import quotes as qo
from crmworks.operators.common import carry_forward
from crmworks.plans import load, quotes, sites, store
from crmworks.sources.tables import Tables
from tests.oracle import assert_matches_sql


def test_freight_matches_sql(spark, oracle_base):
    assert_matches_sql(quotes.fill_quote_freight(spark, oracle_base), oracle_base, quotes.FILL_QUOTE_FREIGHT_SQL)


def test_values_are_carried_forward(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["hot"] * 4 + ["b", None]), i, draw.choice([None, None, i])) for i in range(500)]
    want, last = [], {}
    for key, i, value in rows:
        last[key] = value if value is not None else last.get(key)
        want.append((i, last[key]))
    got = carry_forward(spark.createDataFrame(rows, "key string, i int, value int").repartition(3), ["key"], [F.col("i")], "value")
    assert sorted((r.i, r.value) for r in got.collect()) == want


def test_familiarity_equals_the_direct_sum(spark, base):
    dates = [dt.date(2025, 3, 1), dt.date(2026, 1, 1), dt.date(2026, 12, 31), dt.date(2040, 1, 1)]
    current = store.current_store(spark, base).persist()
    visits = [r for r in co.visits(current).collect() if r.site_id and r.date and r.days is not None]
    got = co.site_familiarity(current, Tables(spark, base).accounts(["seed_id"]), dates).collect()
    by_site: dict = {}
    for v in visits:
        by_site.setdefault(v.site_id, []).append(v)
    for r in got:
        want = sum(v.days * max(0, 1 - (r.as_of - v.date).days / 365) for v in by_site.get(r.site_seed_id, []) if v.date <= r.as_of)
        assert r.score == pytest.approx(want, abs=1e-6) and (want > 0 or r.score == 0)
    assert any(r.score > 0 for r in got)


def test_preview_compares_with_earlier_batches(spark, oracle_base):
    t = Tables(spark, oracle_base)
    accounts, crosswalk = t.accounts(), t.crosswalk()
    order = [r.load_batch for r in accounts.where("load_batch IS NOT NULL").groupBy("load_batch").agg(F.min("loaded_at").alias("at"))
             .orderBy("at", "load_batch").collect()]
    assert {r.change for r in load.preview_promotion(spark, oracle_base, order[0]).collect()} == {"new"}
    before = {}
    for batch in order[:-1]:
        before |= {r.seed_id: r.asDict() for r in ing.promote_organizations(accounts, crosswalk, batch).collect()}
    after = {r.seed_id: r.asDict() for r in ing.promote_organizations(accounts, crosswalk, order[-1]).collect()}
    want = {}
    for key, row in after.items():
        old = before.get(key)
        fields = sorted(c for c in row if old and c != "source_batch" and row[c] != old[c])
        want[key] = ("new" if old is None else "changed" if fields else "same", fields)
    assert {r.seed_id: (r.change, r.fields) for r in load.preview_promotion(spark, oracle_base).collect()} == want


def test_quotes_belong_to_the_latest_earlier_opportunity(spark, base):
    t = Tables(spark, base)
    got = {r.id: r for r in quotes.link_quotes_to_opportunities(spark, base).collect()}
    sites_of = {r.ord: r.site_seed_id for r in sites.link_opportunities_to_sites(spark, base).collect()}
    docs = t.opportunities(["ord", "id", "created_at", "val", "currency"]).collect()
    totals = {r.id: r.total for r in quotes.quote_totals(spark, base).collect()}
    numbers: dict = {}
    linked = 0
    for q in sorted(t.quotes().collect(), key=lambda q: (q.created_at, q.id)):
        own = [d for d in docs if q.customer_org_seed_id and sites_of[d.ord] == q.customer_org_seed_id and d.created_at <= q.created_at]
        best = max(own, key=lambda d: (d.created_at, d.ord), default=None)
        r = got.pop(q.id)
        assert r.total == totals[q.id] and r.opportunity_ord == (best and best.ord)
        if best:
            linked += 1
            numbers[best.ord] = numbers.get(best.ord, 0) + 1
            assert r.quote_no == numbers[best.ord]
            same = (best.currency or "USD") == (q.currency or "USD") and best.val is not None
            assert r.gap == (pytest.approx(float(r.total) - best.val) if same else None)
    assert not got and linked


def test_requote_by_hand(spark):
    """Made-up quotes: a matched line takes the book price, a custom line keeps its own."""
    d = Decimal
    heads = spark.createDataFrame([("q", "Draft", None, d(10), "pct", d(5), d(10)), ("r", "Sent", "EUR", d(0), None, d(7), None),
                                   ("s", "Accepted", None, d(0), None, d(0), None)],
                                  "id string, status string, currency string, discount decimal(18,4), discount_mode string, "
                                  "freight decimal(18,4), tax_pct decimal(7,4)")
    lines = spark.createDataFrame([("1", "q", "p", None, None, d(2), None, d(0)), ("2", "q", None, "own", None, d(1), None, d(30)),
                                   ("3", "s", "p", None, None, d(1), None, d(1))],
                                  "id string, quote_id string, product_seed_id string, code string, description string, qty decimal(12,3), "
                                  "unit string, unit_price decimal(18,4)")
    products = spark.createDataFrame([("p", "P-1", "Dryer", "ea")], "seed_id string, pn string, name string, unit string")
    current = spark.createDataFrame([("p", "USD", d(100))], "product_seed_id string, currency string, price decimal(18,4)")
    got = {r.id: tuple(r)[1:] for r in qo.requote(heads, lines, products, current).collect()}
    assert got == {"q": (2, 1, d("35.2"), d("233.2"), d("198")), "r": (0, 0, d(7), d(7), d(0))}


def test_attention_reasons(spark, base):
    rows = sites.needs_attention(spark, base).orderBy("position").collect()
    t = Tables(spark, base)
    docs = {r.ord: r for r in t.opportunities().where("status = 'O'").collect()}
    links = {r.ord: r.site_seed_id for r in sites.link_opportunities_to_sites(spark, base).collect()}
    score = {r.site_seed_id: r.score for r in store.site_familiarity(spark, base, [dt.date(2026, 12, 31)]).collect()}
    want = {}
    for key, doc in docs.items():
        site = links[key]
        reasons = [name for name, holds in (("no_owner", not (doc.lead or "").strip()), ("no_site", site is None),
                                            ("not_visited", site is not None and not score.get(site, 0) > 0)) if holds]
        if reasons:
            want[key] = (reasons, site, doc.val or 0.0)
    assert {r.ord: (r.reasons, r.site_seed_id, r.val) for r in rows} == want
    assert [(r.position, r.ord) for r in rows] == list(enumerate(sorted(want, key=lambda k: (-want[k][2], k)), 1))
