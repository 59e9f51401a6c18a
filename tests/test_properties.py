"""Laws the jobs must keep: round trips, idempotence, uniqueness, partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F
from crmworks.operators import ingest as ing


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_promote_then_rollback_restores_live_tables(spark, base):
    accounts = spark.read.parquet(f"{base}/account_rows.parquet")
    contacts = spark.read.parquet(f"{base}/contact_rows.parquet")
    products = spark.read.parquet(f"{base}/product_rows.parquet")
    crosswalk = spark.read.parquet(f"{base}/crosswalk_rows.parquet").where(F.col("action") != "add")
    batches = sorted(r.load_batch for r in accounts.select("load_batch").where("load_batch IS NOT NULL")
                     .distinct().collect())
    first, second = batches[0], batches[1]
    # The second batch keeps only ids the first batch does not have, so the law applies.
    def fresh(df):
        old = df.where(F.col("load_batch") == first).select("seed_id").distinct()
        return df.where(F.col("load_batch") == first).unionByName(
            df.where(F.col("load_batch") == second).join(old, "seed_id", "left_anti").select(df.columns))
    a, c, p = fresh(accounts), fresh(contacts), fresh(products)
    before = ing.promote_all_batches(a, c, p, crosswalk, [first])
    after = ing.rollback(ing.promote_all_batches(a, c, p, crosswalk, [first, second]), second)
    for name in ing.LIVE_TABLES:
        assert _rows(before[name]) == _rows(after[name].select(before[name].columns)), name


def test_upsert_by_key_is_idempotent(spark, base):
    accounts = spark.read.parquet(f"{base}/account_rows.parquet")
    for policy in ("replace", "keep"):
        once = ing.upsert_by_key(accounts, policy)
        again = ing.upsert_by_key(accounts.unionByName(accounts), policy)
        assert _rows(once) == _rows(again)


def test_merge_crosswalk_does_not_depend_on_partitioning(spark, base):
    cw = spark.read.parquet(f"{base}/crosswalk_rows.parquet")
    assert _rows(ing.merge_crosswalk(cw)) == _rows(ing.merge_crosswalk(cw.repartition(9)))
