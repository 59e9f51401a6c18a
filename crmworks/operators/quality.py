"""Data-quality reports over the raw tables: dangling references and rule breaks.

Both reports are unions of small anti-joins and grouped counts, one per rule,
so each rule is a separate scan that prunes to the two or three columns it
needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmworks.functions.columns import is_blank
from crmworks.operators.ingest import ACCOUNT_TYPES

QUOTE_STATUSES = ["Draft", "Sent", "Accepted", "Declined", "Expired"]
DISCOUNT_MODES = ["pct", "abs"]


def _orphans(name: str, child: DataFrame, child_id, ref: str, parents: DataFrame) -> DataFrame:
    keys = parents.select(F.col(parents.columns[0]).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    rows = child.where(F.col(ref).isNotNull()).select(
        F.lit(name).alias("link"), child_id.cast("string").alias("child_id"), F.col(ref).alias("ref"))
    return rows.join(keys, rows["ref"] == keys["_ref"], "left_anti").distinct()


def orphan_references(accounts: DataFrame, contacts: DataFrame, products: DataFrame,
                      crosswalk: DataFrame, quotes: DataFrame, lines: DataFrame,
                      prices: DataFrame) -> DataFrame:
    """Every non-NULL reference with no parent, for each declared link."""
    acc = accounts.select("seed_id")
    prod = products.select("seed_id")
    parts = [
        _orphans("account_parent", accounts, F.col("seed_id"), "parent_seed_id", acc),
        _orphans("contact_account", contacts, F.col("seed_id"), "matched_account_seed_id", acc),
        _orphans("product_parent", products, F.col("seed_id"), "parent_seed_id", prod),
        _orphans("crosswalk_account", crosswalk.where(F.col("action") == F.lit("enrich")), F.col("ord"),
                 "seed_id", acc),
        _orphans("quote_customer", quotes, F.col("id"), "customer_org_seed_id", acc),
        _orphans("line_quote", lines, F.col("id"), "quote_id", quotes.select("id")),
        _orphans("line_product", lines, F.col("id"), "product_seed_id", prod),
        _orphans("price_product", prices, F.col("change_seq"), "product_seed_id", prod),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations(accounts: DataFrame, contacts: DataFrame, quotes: DataFrame,
                          lines: DataFrame) -> DataFrame:
    """(rule, key, n) for rows breaking keys, required fields, uniqueness and domains."""
    def per_row(df: DataFrame, rule: str, key: str, cond) -> DataFrame:
        return (df.where(cond).groupBy(F.col(key).alias("key"))
                .agg(F.count(F.lit(1)).alias("n")).select(F.lit(rule).alias("rule"), "key", "n"))

    def repeated(df: DataFrame, rule: str, key) -> DataFrame:
        return (df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select(F.lit(rule).alias("rule"), "key", "n"))

    parts = [
        repeated(accounts, "account_id_repeated", F.col("seed_id")),
        per_row(accounts, "account_name_missing", "seed_id", is_blank("name")),
        per_row(accounts, "account_type_invalid", "seed_id",
                F.col("account_type").isNotNull() & ~F.col("account_type").isin(ACCOUNT_TYPES)),
        (accounts.where(F.col("dynamics_id").isNotNull())
         .groupBy(F.col("dynamics_id").alias("key"))
         .agg(F.count_distinct("seed_id").alias("n")).where(F.col("n") > 1)
         .select(F.lit("dynamics_id_shared").alias("rule"), "key", "n")),
        repeated(contacts, "contact_id_repeated", F.col("seed_id")),
        per_row(contacts, "contact_name_missing", "seed_id", is_blank("full_name")),
        per_row(quotes, "quote_status_invalid", "id",
                F.col("status").isNull() | ~F.col("status").isin(QUOTE_STATUSES)),
        per_row(quotes, "quote_mode_invalid", "id",
                F.col("discount_mode").isNotNull() & ~F.col("discount_mode").isin(DISCOUNT_MODES)),
        repeated(lines.where(F.col("line_no").isNotNull()), "line_number_repeated",
                 F.concat_ws("#", F.col("quote_id"), F.col("line_no").cast("string"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", "key", F.col("n").cast("long").alias("n"))
