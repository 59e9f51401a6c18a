"""Jobs over the collection store's write log (visits, bugs, sites, views, follows, decks)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crmworks.operators import collections as co
from crmworks.session import shared_dir
from crmworks.sources import store
from crmworks.sources.tables import Tables

# As-of dates for familiarity scores: quarter starts across the visit history.
FAMILIARITY_DATES = [dt.date(2023, 7, 1), dt.date(2024, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 1, 1)]


def current_store(spark: SparkSession, base: str) -> DataFrame:
    return co.apply_collection_changes(Tables(spark, base).store())[0]


def apply_collection_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    current, rejected = co.apply_collection_changes(Tables(spark, base).store())
    root = out or shared_dir(spark, "store")
    folder = store.publish({"collections": current, "rejected": rejected}, root)
    return spark.read.parquet(f"{folder}/collections")


def replace_collection(spark: SparkSession, base: str) -> DataFrame:
    return co.replace_reports(Tables(spark, base).store(["request_id", "collection", "id", "op", "change_seq"]))


REPLACE_COLLECTION_SQL = """
WITH r AS (SELECT * FROM store_changes WHERE op = 'replace'),
k AS (SELECT request_id, count(DISTINCT id) AS kept FROM r WHERE id IS NOT NULL GROUP BY request_id)
SELECT r.request_id, min(collection) AS collection, count(*) AS items, count(*) FILTER (WHERE id IS NULL) AS skipped,
       coalesce(any_value(k.kept), 0) AS kept,
       count(*) - count(*) FILTER (WHERE id IS NULL) - coalesce(any_value(k.kept), 0) AS overridden,
       coalesce(any_value(k.kept), 0) = 0 AS cleared
FROM r LEFT JOIN k USING (request_id) GROUP BY r.request_id
"""


def scan_collection(spark: SparkSession, base: str, collection: str = "sites") -> DataFrame:
    return co.scan_collection(current_store(spark, base), collection)


def merge_bug_reports(spark: SparkSession, base: str) -> DataFrame:
    return co.merge_bug_reports(Tables(spark, base).store())


def import_visits(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return co.import_visits(t.store(), t.accounts(["seed_id", "name"]))


def site_familiarity(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t = Tables(spark, base)
    return co.site_familiarity(current_store(spark, base), t.accounts(["seed_id"]), as_of or FAMILIARITY_DATES)
