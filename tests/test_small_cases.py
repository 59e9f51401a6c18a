"""Hand-written rows and expected results for jobs over accounts, visits and stored records.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from crmworks.operators import collections as co
from crmworks.operators import ingest as ing
from crmworks.operators import sites as so
from crmworks.plans import load
from crmworks.sources import store
from crmworks.sources.tables import Tables


def test_scan_collection_drops_empty_values_and_sorts_newest_first(spark):
    at = lambda n: dt.datetime(2024, 1, n)
    rows = [("sites", "a", '{"id": "a"}', at(1)), ("sites", "b", '{"id": "b"}', at(3)), ("sites", "c", "null", at(4)), ("sites", "d", "0", at(4)),
            ("sites", "e", '""', at(4)), ("sites", "f", "{", at(4)), ("sites", "g", "false", at(4)), ("bugs", "h", "{}", at(4)), ("sites", "i", "[1]", at(2))]
    current = spark.createDataFrame(rows, "collection string, id string, data string, updated_at timestamp")
    assert [r.id for r in co.scan_collection(current, "sites").collect()] == ["b", "i", "a"]


def test_visits_resolve_by_id_then_name(spark):
    visits = [(1, "v1", '{"site_id": "s1", "date": "2024-01-02", "days": 2}'), (2, "v2", '{"site_id": "gone", "site_name": " MILL two ", "days": "x"}'),
              (3, "v3", '{"site_name": "nowhere"}'), (4, "v1", '{"site_id": "s2", "date": "bad", "days": 1.5}'), (5, None, "{}"), (6, "v4", "[]")]
    writes = spark.createDataFrame([(n, "visits", i, "put", d) for n, i, d in visits], "change_seq long, collection string, id string, op string, data string")
    accounts = spark.createDataFrame([("s1", "Mill one"), ("s2", "Mill Two"), ("s3", "mill two")], "seed_id string, name string")
    got = {r.id: tuple(r)[1:] for r in co.import_visits(writes, accounts).collect()}
    assert got == {"v1": ("s2", "id", None, 1.5), "v2": ("s2", "name", None, None), "v3": (None, None, None, None)}


def test_merging_moves_children_and_links(spark):
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "seed_id string, cluster_id string")
    accounts = spark.createDataFrame([("a", None), ("b", None), ("c", "b"), ("d", "a")], "seed_id string, parent_seed_id string")
    links = spark.createDataFrame([(7, "b"), (8, "a"), (9, None)], "ord long, site_seed_id string")
    got = {tuple(r) for r in so.merge_accounts(clusters, accounts, links).collect()}
    assert got == {("reparent", "c", "b", "a"), ("relink", "7", "b", "a"), ("remove", "b", "a", None)}


def test_load_report_counts_coverage(spark):
    orgs = spark.createDataFrame(
        [("x", 1.0, "plant", None, None), (None, None, None, "Hull", None), (None, None, None, "", None), ("y", None, None, None, "123")],
        "acct_match string, lat double, geo_source string, address_locality string, address_postal_code string")
    got = {r.metric: r.n for r in ing.load_report({"organizations": orgs, "persons": orgs.limit(2)}).collect()}
    assert got == {"organizations": 4, "persons": 2, "orgs_with_alias": 2, "geo_plant": 1, "geo_to_geocode": 2, "geo_none": 1}


def test_verification_counts_only_the_batch(spark, base):
    first, second = load.batches(Tables(spark, base))[:2]
    t = Tables(spark, base)
    live = ing.promote_all_batches(t.accounts(), t.contacts(), t.products(), t.crosswalk(), [first, second])
    got = {r.check_name: r.n for r in ing.verify_counts(live, second, None).collect()}
    persons = {r.seed_id for r in live["persons"].where(live["persons"].source_batch == second).select("seed_id").collect()}
    assert len(got) == 14
    assert got["persons"] == len(persons) > 0
    assert got["emails"] == sum(r.person_seed_id in persons for r in live["person_emails"].select("person_seed_id").collect())


def test_addresses_follow_the_top_parent(spark):
    rows = [("a", "1 Main", None), ("b", None, "a"), ("c", "3 Oak", "a"), ("d", None, "e"), ("e", None, "d")]
    accounts = spark.createDataFrame(
        [(s, "n", street, None, "Hull", "1", "USA", None, "b", None) for s, street, _ in rows],
        "seed_id string, name string, street1 string, street2 string, city string, postal_code string, country string, modified_on string, load_batch string, loaded_at timestamp")
    roots = spark.createDataFrame([("a", "a", False), ("b", "a", False), ("c", "a", False), ("d", None, True), ("e", None, True)],
                                  "seed_id string, root_seed_id string, cyclic boolean")
    got = {r.seed_id: (r.bill_to_seed_id, r.ship_to_seed_id, r.ship_street) for r in so.resolve_addresses(accounts, roots).collect()}
    assert got == {"a": ("a", "a", "1 Main"), "b": ("a", "a", "1 Main"), "c": ("a", "c", "3 Oak"), "d": (None, None, None), "e": (None, None, None)}
