"""Loading, enrichment, quality and directory jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crmworks.operators import directory as dirops
from crmworks.operators import ingest as ing
from crmworks.plans import load as plans
from tests.oracle import assert_matches_sql

CROSSWALK_SCHEMA = ("ord long, app_id string, name string, action string, seed_id string, "
                    "parent_seed_id string, is_new boolean, "
                    "carry struct<acctMatch:string, industry:string, lat:string, lon:string, plantType:string>")


@pytest.mark.parametrize("name", [
    "merge_crosswalk", "build_owner_dimension", "orphan_references", "standalone_persons",
    "canonical_country", "clean_account_fields", "search_contacts", "search_products", "product_tree",
    "resolve_account_aliases", "extract_emails", "unpivot_phones", "link_memberships", "union_new_accounts",
    "batch_tag_counts", "net_new_organizations", "promote_products", "organization_contacts", "stage_crm_export",
    "evolve_schema", "constraint_violations", "search_accounts", "account_profiles", "promote_persons",
    "upsert_by_key", "promote_organizations", "find_accounts", "split_industry_tags",
])
def test_jobs_match_sql(spark, oracle_base, name):
    assert_matches_sql(getattr(plans, name)(spark, oracle_base), oracle_base, getattr(plans, name.upper() + "_SQL"))


def test_merge_takes_first_coordinates_and_apply_takes_last(spark):
    cw = spark.createDataFrame([
        (1, "S-A", "Org", "enrich", "acct_1", None, False, ("Org", None, "1", "5", None)),
        (2, "S-B", "Org", "enrich", "acct_1", None, False, ("Org", None, "2", "6", None)),
    ], CROSSWALK_SCHEMA)
    merged = ing.merge_crosswalk(cw).first()
    assert (merged.lat, merged.app_id, merged.acct_match) == (1.0, "S-A,S-B", "Org")
    orgs = spark.createDataFrame([("acct_1", "Org", "customer", True, None)],
                                 "seed_id string, name string, account_type string, active_flag boolean, "
                                 "parent_seed_id string")
    applied = ing.apply_crosswalk(orgs, cw).first()
    assert (applied.lat, applied.geo_source) == (2.0, "plant")


def test_crosswalk_add_replaces_and_later_enrich_patches(spark):
    cw = spark.createDataFrame([
        (1, "A", "Old", "enrich", "acct_1", None, False, ("x", "Paper", None, None, None)),
        (2, "B", "New Co", "add", "acct_1", "acct_9", True, (None, None, " 3.5 ", "n/a", None)),
        (3, "C", "New Co", "enrich", "acct_1", None, False, ("", None, None, None, "Mill")),
        (4, "D", "Ghost", "Enrich", "acct_1", None, False, ("ignored", None, None, None, None)),
    ], CROSSWALK_SCHEMA)
    orgs = spark.createDataFrame([("acct_1", "Old", "customer", False, None)],
                                 "seed_id string, name string, account_type string, active_flag boolean, "
                                 "parent_seed_id string")
    r = ing.apply_crosswalk(orgs, cw).first()
    assert (r.name, r.account_type, r.active_flag, r.parent_seed_id) == ("New Co", "unclassified", True, "acct_9")
    assert (r.acct_match, r.industry, r.plant_type, r.lat, r.lon, r.geo_source) == ("", None, "Mill", 3.5, None, "plant")


def test_phone_rules(spark):
    c = spark.createDataFrame([("p1", None, "555", "B"), ("p2", "111", "", "B"), ("p3", "", None, "B")],
                              "seed_id string, business_phone string, mobile_phone string, load_batch string")
    staged = {(r.person_seed_id, r.label, r.is_primary) for r in ing.unpivot_phones(c, "B").collect()}
    direct = {(r.person_seed_id, r.label, r.is_primary) for r in ing.unpivot_phones(c, "B", "direct").collect()}
    assert staged == {("p1", "mobile", False), ("p2", "business", True)}
    assert direct == {("p1", "mobile", True), ("p2", "work", True)}


def test_alias_prefix_is_case_sensitive(spark):
    docs = spark.createDataFrame([("Elm (EL2)",), ("El",), ("elm",), ("",)], "acct string")
    accounts = spark.createDataFrame([("Zed",)], "name string")
    cw = spark.createDataFrame([(1, "A", "Zed", "enrich", "s", None, False, ("Elm", None, None, None, None))],
                               CROSSWALK_SCHEMA)
    got = {r.acct: r.how for r in dirops.resolve_account_aliases(docs, accounts, cw).collect()}
    assert got == {"Elm (EL2)": "prefix", "El": "prefix", "elm": None, "": "prefix"}


def test_hierarchy_roots_handles_depth_broken_and_cycles(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"), ("x", "missing"), ("y", "x"),
            ("p", "q"), ("q", "p"), ("r", "p")]
    acc = spark.createDataFrame(rows, "seed_id string, parent_seed_id string")
    got = {r.seed_id: (r.root_seed_id, r.depth, r.broken, r.cyclic)
           for r in dirops.hierarchy_roots(acc).collect()}
    assert got["e"] == ("a", 4, False, False)
    assert got["a"] == ("a", 0, False, False)
    assert got["y"] == ("x", 1, True, False)
    assert got["r"] == (None, None, False, True)
    assert got["p"][3] and got["q"][3]


def test_clusters_match_brute_force(spark, base):
    acc = spark.read.parquet(f"{base}/account_rows.parquet").select("seed_id", "name", "website")
    got = {r.seed_id: (r.cluster_id, r.size) for r in dirops.duplicate_account_clusters(acc).collect()}
    # Brute force: union-find over shared keys, in plain Python.
    rows = acc.select("seed_id", dirops.normalized_name("name").alias("n"),
                      dirops.website_host("website").alias("h")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first = {}
    for r in rows:
        find(r.seed_id)
        for k in (("n", r.n), ("h", r.h)):
            if k[1] is None:
                continue
            if k in first:
                a, b = find(first[k]), find(r.seed_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = r.seed_id
    comps = {}
    for s in parent:
        comps.setdefault(find(s), set()).add(s)
    want = {s: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for s in c}
    assert got == want


def test_find_accounts_substring_matches_brute_force(spark, base):
    got = {r.lookup: (r.seed_id, r.tier) for r in plans.find_accounts(spark, base).collect()}
    d = dirops.directory(spark.read.parquet(f"{base}/account_rows.parquet")).collect()
    d = sorted(d, key=lambda r: r.seed_id)
    for lookup, (seed, tier) in got.items():
        low = lookup.lower()
        by_name = [r.seed_id for r in d if r.name is not None and r.name.lower() == low]
        by_sub = [r.seed_id for r in d if low and ((r.name or "").lower().find(low) >= 0
                                                   or (r.formal_name or "").lower().find(low) >= 0)]
        if not low:
            assert seed is None
        elif by_name:
            assert (seed, tier) == (by_name[0], "name")
        elif by_sub:
            assert (seed, tier) == (by_sub[0], "contains")
        else:
            assert seed is None


def test_rollback_laws(spark, base):
    out = {r.table: (r.removed, r.remaining) for r in plans.rollback_batch(spark, base).collect()}
    assert set(out) == set(ing.LIVE_TABLES)
    assert all(a >= 0 and b >= 0 for a, b in out.values())
    missing = {r.table: r.removed for r in plans.rollback_batch(spark, base, batch="no-such-batch").collect()}
    assert set(missing.values()) == {0}


def test_rollback_keeps_null_batches(spark):
    live = {
        "organizations": spark.createDataFrame([("o1", "B"), ("o2", None)], "seed_id string, source_batch string"),
        "persons": spark.createDataFrame([("p1", "B"), ("p2", None)], "seed_id string, source_batch string"),
        "products": spark.createDataFrame([("x", "C")], "seed_id string, source_batch string"),
        "person_emails": spark.createDataFrame([("p1",), ("p2",)], "person_seed_id string"),
        "person_phones": spark.createDataFrame([("p1",)], "person_seed_id string"),
        "person_organizations": spark.createDataFrame([("p2",)], "person_seed_id string"),
    }
    after = ing.rollback(live, "B")
    assert [r.seed_id for r in after["persons"].collect()] == ["p2"]
    assert [r.person_seed_id for r in after["person_emails"].collect()] == ["p2"]
    twice = ing.rollback(after, "B")
    assert {k: v.count() for k, v in twice.items()} == {k: v.count() for k, v in after.items()}


def test_gate_blocks_without_expectations(spark, base):
    rows = plans.promote_batch(spark, base, expected={"accounts": -1}).collect()
    assert {r.promoted for r in rows} == {False} and {r.rows for r in rows} == {0}


def test_validate_counts_are_consistent(spark, base):
    rows = {r.check_name: r for r in plans.validate_staging(spark, base, expected="observed").collect()}
    assert len(rows) == 12 and all(r.passed for r in rows.values())
    b = plans.first_batch(plans.Tables(spark, base))
    n_acc = spark.read.parquet(f"{base}/account_rows.parquet").where(F.col("load_batch") == b).count()
    n_add = spark.read.parquet(f"{base}/crosswalk_rows.parquet").where("action = 'add'").count()
    assert rows["accounts"].n == n_acc + n_add


def test_match_contacts_matches_brute_force(spark, base):
    got = {r.seed_id: (r.account_seed_id, r.match_type) for r in plans.match_contacts(spark, base).collect()}
    accounts = spark.read.parquet(f"{base}/account_rows.parquet").collect()
    contacts = {r.seed_id: r for r in spark.read.parquet(f"{base}/contact_rows.parquet").collect()}
    norm = lambda s: None if s is None or s.strip() == "" else s.strip().lower()

    def host(w):
        w = norm(w)
        if w is None:
            return None
        for p in ("http://", "https://"):
            if w.startswith(p):
                w = w[len(p):]
                break
        if w.startswith("www."):
            w = w[4:]
        w = w.split("/")[0]
        return w or None

    for sid, c in contacts.items():
        company = norm(c.company_name_raw)
        email = norm(c.email)
        domain = email.rsplit("@", 1)[1] if email and "@" in email and email.rsplit("@", 1)[1] else None
        tiers = [
            sorted(a.seed_id for a in accounts if company is not None and norm(a.name) == company),
            sorted(a.seed_id for a in accounts if company is not None and norm(a.formal_name) == company),
            sorted(a.seed_id for a in accounts if domain is not None and host(a.website) == domain),
        ]
        want = next(((t[0], n) for t, n in zip(tiers, ["exact", "formal_name", "domain_match"]) if t),
                    (None, "no_company"))
        assert got[sid] == want, sid
