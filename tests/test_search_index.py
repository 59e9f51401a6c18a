"""Searches through the stored index equal full scans, and new batches only add to it."""

from __future__ import annotations

import pytest

from crmworks.operators import directory as dirops
from crmworks.plans import load
from crmworks.sources import store
from crmworks.sources.tables import Tables


def test_indexed_search_equals_full_scan(spark, oracle_base, tmp_path):
    root = str(tmp_path / "index")
    accounts = Tables(spark, oracle_base).accounts()
    batches = [r.load_batch for r in accounts.select("load_batch").distinct().collect()]
    before: dict = {}
    for batch in batches:
        load.index_accounts(spark, oracle_base, root, batch)
        parts = store.parts(spark, root)["postings"]
        assert before.items() <= parts.items()
        before = parts
    for phrase in ("mill", "MILLS", "é", "www.", "st. j", "no such name", "%", None):
        full = dirops.search_accounts(accounts, phrase, limit=200)
        indexed = load.search_accounts(spark, oracle_base, phrase, limit=200, index_root=root)
        assert [tuple(r) for r in indexed.orderBy("seed_id").collect()] == [tuple(r) for r in full.orderBy("seed_id").collect()], phrase


@pytest.mark.parametrize("table, index, search", [
    ("contacts", load.index_contacts, load.search_contacts), ("products", load.index_products, load.search_products)])
def test_indexed_contacts_and_products(spark, oracle_base, tmp_path, table, index, search):
    rows = getattr(Tables(spark, oracle_base), table)()
    for r in rows.select("load_batch").distinct().collect():
        index(spark, oracle_base, str(tmp_path / "index"), r.load_batch)
    for phrase in ("manager", "DRYER", "an", "no such name"):
        full, indexed = [search(spark, oracle_base, phrase, limit=200, index_root=root).select("seed_id", "count").collect()
                         for root in (None, str(tmp_path / "index"))]
        assert sorted(map(str, indexed)) == sorted(map(str, full)), phrase
