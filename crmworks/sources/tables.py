"""Readers for the raw CRM exports and change feeds.

Every table is one Parquet dataset named `<name>.parquet` under a base folder.
Readers select only the columns a job names, so the scan's ReadSchema stays
narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = [
    "seed_id", "dynamics_id", "name", "formal_name", "account_type", "status", "owner",
    "phone", "website", "street1", "street2", "city", "state", "postal_code", "country",
    "description", "notes", "parent_account_name", "parent_seed_id", "created_on",
    "modified_on", "load_batch", "loaded_at",
]
CONTACT_COLUMNS = [
    "seed_id", "dynamics_id", "full_name", "first_name", "last_name", "email", "job_title",
    "company_name_raw", "business_phone", "mobile_phone", "owner", "status", "created_on",
    "modified_on", "matched_account", "matched_account_seed_id", "match_type", "load_batch",
    "loaded_at",
]
PRODUCT_COLUMNS = [
    "seed_id", "pn", "name", "structure", "status", "category", "price", "parent_seed_id",
    "parent_pn", "unit", "load_batch", "loaded_at",
]
CROSSWALK_COLUMNS = [
    "ord", "app_id", "name", "action", "seed_id", "parent_seed_id", "is_new", "carry", "load_batch", "loaded_at",
]


def fixed_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exactly `columns`, in that order: missing ones are NULL text, unknown ones go."""
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table, projecting to `columns` when given."""
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy accessors for the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.base, name, columns)

    def accounts(self, columns=None) -> DataFrame:
        return self.read("account_rows", columns)

    def contacts(self, columns=None) -> DataFrame:
        return self.read("contact_rows", columns)

    def products(self, columns=None) -> DataFrame:
        return self.read("product_rows", columns)

    def prices(self, columns=None) -> DataFrame:
        return self.read("price_rows", columns)

    def crosswalk(self, columns=None) -> DataFrame:
        return self.read("crosswalk_rows", columns)

    def opportunities(self, columns=None) -> DataFrame:
        return self.read("opportunity_docs", columns)

    def changes(self, columns=None) -> DataFrame:
        return self.read("opportunity_changes", columns)

    def quotes(self, columns=None) -> DataFrame:
        return self.read("quote_headers", columns)

    def quote_lines(self, columns=None) -> DataFrame:
        return self.read("quote_line_rows", columns)

    def usage(self, columns=None) -> DataFrame:
        return self.read("usage_log", columns)

    def leases(self, columns=None) -> DataFrame:
        return self.read("lease_requests", columns)

    def store(self, columns=None) -> DataFrame:
        return self.read("store_changes", columns)
