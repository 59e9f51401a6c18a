"""Jobs for reviews: margins, overviews, stage moves, followed changes, edit conflicts and drafts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from crmworks.operators import quotes as qo
from crmworks.plans import quotes, sites
from crmworks.sources.tables import Tables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["quote_revisions", "flatten_shipping_rates"])
def test_matches_reference_sql(spark, oracle_base, name):
    assert_matches_sql(getattr(quotes, name)(spark, oracle_base), oracle_base, getattr(quotes, name.upper() + "_SQL"))


def test_margin_uses_the_cost_at_creation(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    heads = spark.createDataFrame([("q1", None, day(10)), ("q2", "", day(1)), ("q3", "EUR", day(10)), ("q4", "USD", day(10))],
                                  "id string, currency string, created_at timestamp")
    lines = spark.createDataFrame(
        [(f"{q}-{p}", q, None, p, None, None, Decimal("2"), None, Decimal("10")) for q in ("q1", "q2", "q3") for p in ("p1", "nope")],
        "id string, quote_id string, line_no long, product_seed_id string, code string, description string, qty decimal(12,3), unit string, unit_price decimal(18,4)")
    products = spark.createDataFrame([("p1", "c1", "n", "ea")], "seed_id string, pn string, name string, unit string")
    writes = [(1, "p1", None, 9, 3, day(2)), (2, "p1", "USD", 9, 4, day(20)), (3, "p1", "USD", 9, 5, day(5)), (4, "p1", "EUR", 9, None, day(5))]
    prices = spark.createDataFrame([(a, b, c, Decimal(d), None if e is None else Decimal(e), f, "u") for a, b, c, d, e, f in writes],
                                   "change_seq long, product_seed_id string, currency string, price decimal(18,4), cost decimal(18,4), changed_at timestamp, changed_by string")
    got = {r.id: tuple(r)[1:] for r in qo.quote_margins(heads, lines, products, prices).collect()}
    zero = Decimal("0.0000")
    assert got == {"q1": (2, 1, Decimal("20.0000"), Decimal("10.0000"), Decimal("10.0000"), 50.0), "q2": (2, 2, zero, zero, zero, None),
                   "q3": (2, 2, zero, zero, zero, None), "q4": (0, 0, zero, zero, zero, None)}


def test_account_overview_counts_every_fact_once(spark, oracle_base):
    t = Tables(spark, oracle_base)
    got = {r.seed_id: r for r in sites.account_overview(spark, oracle_base).collect()}
    assert len(got) == t.accounts(["seed_id"]).distinct().count()
    people, deals, offers = defaultdict(set), Counter(), Counter()
    for r in t.contacts(["seed_id", "matched_account_seed_id"]).collect():
        people[r.matched_account_seed_id].add(r.seed_id)
    site = {r.ord: r.site_seed_id for r in sites.link_opportunities_to_sites(spark, oracle_base).collect()}
    for r in t.opportunities(["ord", "status"]).collect():
        deals[site[r.ord]] += r.status == "O"
    for r in t.quotes(["customer_org_seed_id"]).collect():
        offers[r.customer_org_seed_id] += 1
    for key, r in got.items():
        assert (r.contacts, r.open_count, r.quotes) == (len(people[key]), deals[key], offers[key])


def test_drafts_follow_the_highest_number(spark, oracle_base):
    top = Tables(spark, oracle_base).quotes(["seq"]).agg({"seq": "max"}).first()[0] or 0
    got = quotes.draft_quotes_from_opportunities(spark, oracle_base).orderBy("opportunity_ord").collect()
    assert [r.seq for r in got] == list(range(top + 1, top + 1 + len(got)))
    assert all(r.customer_name and r.id.startswith(f"QUO-{r.seq:05d}-") for r in got)


def test_account_grid_rows(spark):
    # Accounts made up for the test.
    from crmworks.operators.sites import account_grid

    base = {"name": None, "account_type": "customer", "status": "Active", "modified_on": "2024-01-02 03:04:05", "loaded_at": None, "load_batch": "b"}
    rows = [dict(base, seed_id="a", name="Top", parent_seed_id=None), dict(base, seed_id="b", name="Mill", parent_seed_id="a"),
            dict(base, seed_id="c", name="Lost", parent_seed_id="gone")]
    accounts = spark.createDataFrame(rows, "seed_id string, name string, account_type string, status string, parent_seed_id string, "
                                           "modified_on string, loaded_at timestamp, load_batch string")
    contacts = spark.createDataFrame([("c2", "Bo", "b"), ("c1", "Al", "b"), ("c3", "Cy", None)], "seed_id string, full_name string, matched_account_seed_id string")
    links = spark.createDataFrame([("b",), ("b",), (None,)], "site_seed_id string")
    got = {r.seed_id: (r.parent_name, r.opp_count, r.primary_contact) for r in account_grid(accounts, contacts, links).collect()}
    assert got == {"a": (None, 0, None), "b": ("Top", 2, "Al"), "c": (None, 0, None)}
