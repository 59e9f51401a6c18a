"""Physical plans: filters reach the Parquet reader, scans read only needed columns,
and no plan pairs every row with every other or runs Python per row."""

from __future__ import annotations

import pytest

from crmworks.plans import load, opportunities, quotes, sites, store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipeline_filter_is_pushed_and_pruned(spark, base):
    plan = plan_of(opportunities.filter_opportunities(spark, base))
    assert "EqualTo(status,O)" in plan and "GreaterThanOrEqual(val,100000.0)" in plan
    assert "ReadSchema: struct<ord:bigint,id:string,val:double,status:string>" in plan


def test_quote_status_filter_is_pushed(spark, base):
    plan = plan_of(quotes.recent_quotes(spark, base, status="Sent"))
    assert "EqualTo(status,Sent)" in plan


@pytest.mark.parametrize("job", [
    opportunities.list_opportunities, opportunities.opportunity_summary, opportunities.stage_board,
    load.search_accounts, load.find_accounts, load.resolve_account_aliases, load.validate_staging,
    load.duplicate_account_clusters, quotes.quote_totals, quotes.create_quotes, quotes.allocate_quote_numbers,
    store.apply_collection_changes, sites.link_opportunities_to_sites,
    sites.merge_accounts,
])
def test_no_pairing_or_row_python(spark, base, job):
    plan = plan_of(job(spark, base))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
