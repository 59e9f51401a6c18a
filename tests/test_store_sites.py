"""Collection store and account-site jobs, checked against plain replays."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from crmworks.operators import collections as co
from crmworks.operators import sites as so
from crmworks.plans import sites as site_plans
from crmworks.plans import store as plans
from tests.oracle import assert_matches_sql

STORE = ("change_seq long, request_id long, collection string, id string, op string, data string, "
         "updated_at timestamp, updated_by string")


def replay(rows):
    """Apply store writes one by one, as a brute-force check."""
    state = {}
    by_req = {}
    for r in sorted(rows, key=lambda r: r.change_seq):
        if r.op == "replace":
            by_req.setdefault(r.request_id, []).append(r)
    done = set()
    for r in sorted(rows, key=lambda r: r.change_seq):
        if r.op == "put" and r.id is not None:
            try:
                body = json.loads(r.data) if r.data is not None else None
            except ValueError:
                continue
            if r.data is None:
                continue
            obj = dict(body) if isinstance(body, dict) else {}
            obj["id"] = r.id
            state[(r.collection, r.id)] = obj
        elif r.op == "delete" and r.id is not None:
            state.pop((r.collection, r.id), None)
        elif r.op == "replace" and r.request_id not in done:
            group = by_req[r.request_id]
            if r.change_seq != max(x.change_seq for x in group):
                continue
            done.add(r.request_id)
            for k in [k for k in state if k[0] == r.collection]:
                del state[k]
            last = {}
            for x in group:
                if x.id is not None:
                    last[x.id] = x
            for i, x in last.items():
                try:
                    body = json.loads(x.data) if x.data is not None else None
                except ValueError:
                    continue
                if x.data is None:
                    continue
                obj = dict(body) if isinstance(body, dict) else {}
                obj["id"] = i
                state[(x.collection, i)] = obj
    return state


def test_store_matches_replay(spark, base):
    changes = spark.read.parquet(f"{base}/store_changes.parquet")
    current, _ = co.apply_collection_changes(changes)
    got = {(r.collection, r.id): json.loads(r.data) for r in current.collect()}
    assert got == replay(changes.collect())


def test_replace_with_duplicates_and_missing_ids(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 7, "sites", "1", "replace", '{"v": 1}', t, "u"), (2, 7, "sites", None, "replace", '{"v": 2}', t, "u"),
            (3, 7, "sites", "1", "replace", '{"v": 3, "id": "other"}', t, "u")]
    changes = spark.createDataFrame(rows, STORE)
    report = co.replace_reports(changes).first()
    assert (report.items, report.skipped, report.kept, report.overridden, report.cleared) == (3, 1, 1, 1, False)
    current, _ = co.apply_collection_changes(changes)
    assert [json.loads(r.data) for r in current.collect()] == [{"id": "1", "v": 3}]


def test_empty_replacement_clears(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 1, "views", "a", "put", '{"x": 1}', t, "u"), (2, 2, "views", None, "replace", None, t, "u"),
            (3, 3, "views", "b", "put", "not json", t, "u")]
    current, rejected = co.apply_collection_changes(spark.createDataFrame(rows, STORE))
    assert current.count() == 0 and [r.reason for r in rejected.collect()] == ["invalid_json"]


def test_replace_report_matches_sql(spark, base):
    assert_matches_sql(plans.replace_collection(spark, base), base, plans.REPLACE_COLLECTION_SQL)


def test_bug_positions(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 1, "bugs", "B1", "put", '{"title": "a"}', t, "u"), (2, 2, "bugs", "B2", "put", '{"title": "b"}', t, "u"),
            (3, 3, "bugs", "B1", "put", '{"title": "c"}', t, "u"), (4, 4, "bugs", None, "put", '{"title": "d"}', t, "u")]
    got = {r.id: (r.position, r.title, r.severity, r.status) for r in
           co.merge_bug_reports(spark.createDataFrame(rows, STORE)).collect()}
    gen = [k for k in got if k.startswith("BUG-")][0]
    assert gen.endswith("-4")
    assert got[gen][0] == 1 and got["B2"][:2] == (2, "b") and got["B1"] == (3, "c", None, None)
    assert got["B2"][2:] == ("medium", "open")


def test_familiarity_decays_over_a_year(spark):
    t = dt.datetime(2024, 1, 1)
    current = spark.createDataFrame([
        ("visits", "v1", '{"id": "v1", "site_id": "s1", "date": "2024-01-01", "days": 4}', t, "u"),
        ("visits", "v2", '{"id": "v2", "site_id": "s1", "date": "2025-06-01", "days": 2}', t, "u")],
        "collection string, id string, data string, updated_at timestamp, updated_by string")
    sites = spark.createDataFrame([("s1",), ("s2",)], "seed_id string")
    got = {(r.site_seed_id, r.as_of): r.score for r in co.site_familiarity(
        current, sites, [dt.date(2024, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 3, 1)]).collect()}
    assert got[("s1", dt.date(2024, 1, 1))] == 4.0
    assert abs(got[("s1", dt.date(2024, 7, 1))] - 4 * (1 - 182 / 365)) < 1e-9
    assert got[("s1", dt.date(2025, 3, 1))] == 0.0 and got[("s2", dt.date(2024, 1, 1))] == 0.0


def test_site_links_match_brute_force(spark, base):
    got = {r.ord: (r.site_seed_id, r.tier) for r in site_plans.link_opportunities_to_sites(spark, base).collect()}
    from crmworks.operators import directory as dirops
    from crmworks.operators import ingest as ing
    acc = sorted(dirops.directory(spark.read.parquet(f"{base}/account_rows.parquet")).collect(),
                 key=lambda r: r.seed_id)
    enr = {r.seed_id: r.acct_match for r in
           ing.merge_crosswalk(spark.read.parquet(f"{base}/crosswalk_rows.parquet")).collect()}
    norm = lambda s: None if s is None else s.strip().lower()
    for d in spark.read.parquet(f"{base}/opportunity_docs.parquet").collect():
        site_id = norm(json.loads(d.extra).get("siteId")) if d.extra else None
        tiers = [
            [a.seed_id for a in acc if site_id is not None and norm(a.seed_id) == site_id],
            [a.seed_id for a in acc if d.acct is not None and a.city is not None and norm(d.city) == norm(a.city)
             and norm(d.acct) in {norm(x) for x in [a.name] + (enr.get(a.seed_id) or "").split("\n")
                                  if x is not None and (x != "" or enr.get(a.seed_id) == "")}],
            [a.seed_id for a in acc if d.loc is not None and a.city is not None and norm(d.loc) == norm(
                a.city.strip() + ", " + ((a.state or "").strip() if (a.state or "") != "" else (a.country or "").strip()))],
        ]
        want = next(((t[0], name) for t, name in zip(tiers, ["id", "alias_city", "location"]) if t), (None, "review"))
        assert got[d.ord] == want, d.ord


def test_delete_walks_all_descendants(spark):
    accounts = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("x", "y"), ("y", "x")],
                                     "seed_id string, parent_seed_id string")
    links = spark.createDataFrame([(1, "c"), (2, "z")], "ord long, site_seed_id string")
    got = {(r.kind, r.id): r.depth for r in so.delete_accounts(
        accounts, links, spark.createDataFrame([("b",), ("x",), ("nope",)], "seed_id string")).collect()}
    assert got == {("account", "b"): 0, ("account", "c"): 1, ("account", "d"): 2, ("account", "x"): 0,
                   ("account", "y"): 1, ("opportunity", "1"): None}


def test_rollup_sites_add_up(spark, base):
    rows = site_plans.parent_account_rollup(spark, base).collect()
    parents = {r.parent_seed_id: r for r in rows if r.level == "parent"}
    for p, r in parents.items():
        sites = [s for s in rows if s.level == "site" and s.parent_seed_id == p]
        assert sum(s["count"] for s in sites) == r["count"]
        assert abs(sum(s.total_value for s in sites) - r.total_value) < 1e-6
