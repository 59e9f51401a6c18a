"""Site jobs run with their default parameters."""

from __future__ import annotations

from crmworks.plans import sites


def test_delete_accounts_takes_competitors_by_default(spark, small_base):
    rows = sites.delete_accounts(spark, small_base).collect()
    wanted = {r.seed_id for r in spark.read.parquet(f"{small_base}/account_rows.parquet").where("account_type = 'competitor'").collect()}
    assert {r.id for r in rows if r.kind == "account" and r.depth == 0} <= wanted
    assert len({(r.kind, r.id) for r in rows}) == len(rows)
