"""Jobs that stage, check, promote, verify, roll back and rebuild the CRM model.

Batch and boundary parameters default to values derived from the tables (the
first staged batch) or to the documented id range of crosswalk additions.
Jobs that write take an output folder; by default they write under the
session's checkpoint folder, which on a cluster is shared storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.operators import directory as dirops
from crmworks.operators import ingest as ing
from crmworks.operators import quality, search_index
from crmworks.session import shared_dir
from crmworks.sources import exports, store
from crmworks.sources.tables import (
    ACCOUNT_COLUMNS, CONTACT_COLUMNS, CROSSWALK_COLUMNS, PRODUCT_COLUMNS, Tables, fixed_columns,
)

# Crosswalk additions are issued ids from this point up; ids at or after it are net-new.
NET_NEW_BOUNDARY = "acct_00900000"


def first_batch(t: Tables) -> str:
    """The earliest staged batch of the account export (one aggregated row)."""
    row = t.accounts(["load_batch"]).agg(F.min("load_batch").alias("b")).first()
    if row is None or row.b is None:
        raise ValueError("no staged account batch")
    return row.b


def batches(t: Tables) -> list[str]:
    rows = (t.accounts(["load_batch"]).unionByName(t.contacts(["load_batch"]))
            .unionByName(t.products(["load_batch"])).where(F.col("load_batch").isNotNull())
            .distinct().collect())
    return sorted(r.load_batch for r in rows)


def merge_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    return ing.merge_crosswalk(Tables(spark, base).crosswalk())


MERGE_CROSSWALK_SQL = """
WITH cw AS (
  SELECT seed_id, ord, app_id, carry.acctMatch AS alias, carry.industry AS industry,
         carry.plantType AS plant_type,
         CASE WHEN regexp_full_match(trim(carry.lat), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(carry.lat) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(carry.lon), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(carry.lon) AS DOUBLE) END AS lon
  FROM crosswalk_rows WHERE seed_id IS NOT NULL),
al AS (SELECT seed_id, alias, min(ord) AS o FROM cw WHERE alias IS NOT NULL AND alias <> ''
       GROUP BY seed_id, alias),
aj AS (SELECT seed_id, string_agg(alias, chr(10) ORDER BY o) AS acct_match FROM al GROUP BY seed_id),
co AS (SELECT seed_id, arg_min(lat, (coalesce(app_id, ''), ord)) AS lat,
              arg_min(lon, (coalesce(app_id, ''), ord)) AS lon
       FROM cw WHERE lat IS NOT NULL GROUP BY seed_id),
g AS (SELECT seed_id,
        arg_min(industry, ord) FILTER (WHERE industry IS NOT NULL AND industry <> '') AS industry,
        arg_min(plant_type, ord) FILTER (WHERE plant_type IS NOT NULL AND plant_type <> '') AS plant_type,
        string_agg(app_id, ',' ORDER BY app_id) AS app_id
      FROM cw GROUP BY seed_id)
SELECT g.seed_id, g.app_id, aj.acct_match, g.industry, co.lat, co.lon, g.plant_type,
       CASE WHEN co.seed_id IS NOT NULL THEN 'plant' END AS geo_source
FROM g LEFT JOIN aj USING (seed_id) LEFT JOIN co USING (seed_id)
"""


def union_new_accounts(spark: SparkSession, base: str, batch: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    b = batch or first_batch(t)
    return ing.union_new_accounts(t.accounts(), t.crosswalk(), b).select(
        "seed_id", "name", "account_type", "status", "parent_seed_id", "load_batch", "from_crosswalk")


def promote_organizations(spark: SparkSession, base: str, batch: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return ing.promote_organizations(t.accounts(), t.crosswalk(), batch or first_batch(t))


def preview_promotion(spark: SparkSession, base: str, batch: str | None = None) -> DataFrame:
    """What promoting a batch, by default the newest, would do to the organizations of the batches before it."""
    t = Tables(spark, base)
    accounts = t.accounts()
    order = [r.load_batch for r in accounts.where("load_batch IS NOT NULL").groupBy("load_batch").agg(F.min("loaded_at").alias("at"))
             .orderBy("at", "load_batch").collect()]
    return ing.preview_promotion(accounts, t.crosswalk(), order[:order.index(batch) + 1] if batch else order)


def promote_persons(spark: SparkSession, base: str, batch: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return ing.promote_persons(t.contacts(), batch or first_batch(t))


def promote_products(spark: SparkSession, base: str, batch: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return ing.promote_products(t.products(), batch or first_batch(t))


def extract_emails(spark: SparkSession, base: str, batch: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return ing.extract_emails(t.contacts(), batch or first_batch(t))


def unpivot_phones(spark: SparkSession, base: str, batch: str | None = None,
                   rules: str = ing.STAGED) -> DataFrame:
    t = Tables(spark, base)
    return ing.unpivot_phones(t.contacts(), batch or first_batch(t), rules)


def link_memberships(spark: SparkSession, base: str, batch: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    org_ids = ing.organization_ids(t.accounts(["seed_id"]), t.crosswalk())
    return ing.link_memberships(t.contacts(), org_ids, batch or first_batch(t))


def build_owner_dimension(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ing.build_owner_dimension(t.accounts(["seed_id", "owner"]), t.contacts(["seed_id", "owner"]))


BUILD_OWNER_DIMENSION_SQL = """
WITH seen AS (
  SELECT 0 AS src, seed_id, owner FROM account_rows WHERE owner IS NOT NULL AND owner <> ''
  UNION ALL
  SELECT 1, seed_id, owner FROM contact_rows WHERE owner IS NOT NULL AND owner <> ''),
f AS (SELECT owner AS name, min({'src': src, 'sid': seed_id}) AS k FROM seen GROUP BY owner)
SELECT row_number() OVER (ORDER BY k.src, k.sid, name) AS owner_id, name FROM f
"""


def batch_tag_counts(spark: SparkSession, base: str, batch: str = "enrichment") -> DataFrame:
    t = Tables(spark, base)
    return ing.batch_tag_counts(t.accounts(["load_batch"]), t.contacts(["load_batch"]),
                                t.products(["load_batch"]), ing.merge_crosswalk(t.crosswalk()), batch)


def net_new_organizations(spark: SparkSession, base: str, batch: str | None = None,
                          boundary: str = NET_NEW_BOUNDARY) -> DataFrame:
    t = Tables(spark, base)
    staged = ing.union_new_accounts(t.accounts(), t.crosswalk(), batch or first_batch(t))
    return ing.net_new_organizations(staged, boundary)


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.orphan_references(
        t.accounts(["seed_id", "parent_seed_id"]), t.contacts(["seed_id", "matched_account_seed_id"]),
        t.products(["seed_id", "parent_seed_id"]), t.crosswalk(["ord", "action", "seed_id"]),
        t.quotes(["id", "customer_org_seed_id"]), t.quote_lines(["id", "quote_id", "product_seed_id"]),
        t.prices(["change_seq", "product_seed_id"]))


ORPHAN_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'account_parent' AS link, seed_id AS child_id, parent_seed_id AS ref FROM account_rows
   WHERE parent_seed_id IS NOT NULL AND parent_seed_id NOT IN (SELECT seed_id FROM account_rows WHERE seed_id IS NOT NULL)
  UNION ALL
  SELECT 'contact_account', seed_id, matched_account_seed_id FROM contact_rows
   WHERE matched_account_seed_id IS NOT NULL
     AND matched_account_seed_id NOT IN (SELECT seed_id FROM account_rows WHERE seed_id IS NOT NULL)
  UNION ALL
  SELECT 'product_parent', seed_id, parent_seed_id FROM product_rows
   WHERE parent_seed_id IS NOT NULL AND parent_seed_id NOT IN (SELECT seed_id FROM product_rows)
  UNION ALL
  SELECT 'crosswalk_account', CAST(ord AS VARCHAR), seed_id FROM crosswalk_rows
   WHERE action = 'enrich' AND seed_id IS NOT NULL
     AND seed_id NOT IN (SELECT seed_id FROM account_rows WHERE seed_id IS NOT NULL)
  UNION ALL
  SELECT 'quote_customer', id, customer_org_seed_id FROM quote_headers
   WHERE customer_org_seed_id IS NOT NULL
     AND customer_org_seed_id NOT IN (SELECT seed_id FROM account_rows WHERE seed_id IS NOT NULL)
  UNION ALL
  SELECT 'line_quote', id, quote_id FROM quote_line_rows
   WHERE quote_id IS NOT NULL AND quote_id NOT IN (SELECT id FROM quote_headers)
  UNION ALL
  SELECT 'line_product', id, product_seed_id FROM quote_line_rows
   WHERE product_seed_id IS NOT NULL AND product_seed_id NOT IN (SELECT seed_id FROM product_rows)
  UNION ALL
  SELECT 'price_product', CAST(change_seq AS VARCHAR), product_seed_id FROM price_rows
   WHERE product_seed_id IS NOT NULL AND product_seed_id NOT IN (SELECT seed_id FROM product_rows))
"""


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.constraint_violations(
        t.accounts(["seed_id", "name", "account_type", "dynamics_id"]), t.contacts(["seed_id", "full_name"]),
        t.quotes(["id", "status", "discount_mode"]), t.quote_lines(["quote_id", "line_no"]))


def standalone_persons(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    org_ids = ing.organization_ids(t.accounts(["seed_id"]), t.crosswalk())
    members = ing.link_memberships(t.contacts(), org_ids, None)
    return dirops.standalone_persons(t.contacts(["seed_id", "full_name"]), members)


STANDALONE_PERSONS_SQL = """
WITH orgs AS (SELECT seed_id FROM account_rows UNION SELECT seed_id FROM crosswalk_rows WHERE action = 'add')
SELECT seed_id, any_value(full_name) AS name FROM contact_rows c
WHERE matched_account_seed_id IS NULL
   OR matched_account_seed_id NOT IN (SELECT seed_id FROM orgs WHERE seed_id IS NOT NULL)
GROUP BY seed_id
"""


def canonical_country(spark: SparkSession, base: str) -> DataFrame:
    return ing.canonical_countries(Tables(spark, base).accounts(["country"]))


CANONICAL_COUNTRY_SQL = """
SELECT country AS raw,
  CASE WHEN country IS NULL OR country = '' THEN country
       WHEN lower(trim(country)) IN ('usa', 'united states') THEN 'United States'
       WHEN lower(trim(country)) IN ('uk', 'united kingdom') THEN 'United Kingdom'
       WHEN lower(trim(country)) IN ('the netherlands', 'netherlands') THEN 'Netherlands'
       ELSE trim(country) END AS canonical,
  count(*) AS rows
FROM account_rows GROUP BY country
"""


def split_industry_tags(spark: SparkSession, base: str) -> DataFrame:
    return ing.split_industry_tags(ing.merge_crosswalk(Tables(spark, base).crosswalk()))


def clean_account_fields(spark: SparkSession, base: str, rules: str = ing.STAGED) -> DataFrame:
    return ing.clean_account_fields(Tables(spark, base).accounts(), rules)


CLEAN_ACCOUNT_FIELDS_SQL = """
SELECT seed_id,
  CASE WHEN trim(coalesce(street1, '') || CASE WHEN street2 IS NOT NULL AND street2 <> ''
                                               THEN ', ' || street2 ELSE '' END) = '' THEN NULL
       ELSE trim(coalesce(street1, '') || CASE WHEN street2 IS NOT NULL AND street2 <> ''
                                               THEN ', ' || street2 ELSE '' END) END AS street,
  coalesce(description, notes) AS about,
  coalesce(status = 'Active', false) AS active
FROM account_rows
"""


def upsert_by_key(spark: SparkSession, base: str, policy: str = "replace") -> DataFrame:
    return ing.upsert_by_key(Tables(spark, base).accounts(
        ["seed_id", "name", "load_batch", "modified_on", "loaded_at"]), policy)


def apply_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    kept = ing.keep_latest_account(t.accounts())
    orgs = kept.select("seed_id", "name", "account_type", "parent_seed_id",
                       ing.active(ing.DIRECT).alias("active_flag"))
    return ing.apply_crosswalk(orgs, t.crosswalk()).drop("parent_seed_id")


def _expected(spark: SparkSession, counts: DataFrame, expected) -> Mapping[str, int] | None:
    """Expectations: a mapping, None (no expectations), or 'observed' to approve the counts seen."""
    if isinstance(expected, str) and expected == "observed":
        return {r.check_name: r.n for r in counts.collect()}
    return expected


def validate_staging(spark: SparkSession, base: str, batch: str | None = None,
                     boundary: str = NET_NEW_BOUNDARY, expected: Mapping[str, int] | str | None = None) -> DataFrame:
    """The twelve staging checks of a batch; only checks with an expected count can pass."""
    t = Tables(spark, base)
    counts = ing.staging_counts(t.accounts(), t.contacts(), t.products(), t.crosswalk(),
                                batch or first_batch(t), boundary).cache()
    return ing.score_checks(counts, _expected(spark, counts, expected), with_passed=True)


#: Check of `verify_counts` that holds the rows a batch put into each live table.
ROWS_CHECK = {"organizations": "orgs", "persons": "persons", "person_emails": "emails", "person_phones": "phones",
              "person_organizations": "memberships", "products": "products"}


def _publish_changes(spark: SparkSession, root: str, live: Mapping[str, DataFrame], replaced: Mapping[str, DataFrame],
                     next_tables: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]]) -> None:
    """Publish the next version of the live tables, writing only the batches that hold `replaced` rows.

    `next_tables` makes the next tables from the live ones; it is given only those batches.
    """
    listed = store.parts(spark, root)
    marks = [df.select(F.lit(n).alias("table"), store.part_name(F.col("source_batch")).alias("part")).distinct()
             for n, df in replaced.items()]
    touched = {(r["table"], r["part"]) for r in reduce(DataFrame.unionByName, marks).collect()}
    kept = {n: {p: f for p, f in listed[n].items() if (n, p) not in touched} for n in live}
    changing = {n: store.read_parts(spark, root, {p: f for p, f in listed[n].items() if p == "" or (n, p) in touched}) for n in live}
    store.publish(next_tables(changing), root, part_by=dict.fromkeys(live, "source_batch"), kept=kept)


def promote_batch(spark: SparkSession, base: str, batch: str | None = None,
                  boundary: str = NET_NEW_BOUNDARY, expected: Mapping[str, int] | str | None = "observed",
                  live_root: str | None = None) -> DataFrame:
    """Gate a batch, publish the live tables with it, then verify what it put there.

    By default the counts found are the approved ones. Rows of other batches
    under `live_root` stay live. The verification is written beside the tables.
    """
    t = Tables(spark, base)
    b = batch or first_batch(t)
    root = live_root or shared_dir(spark, "live")
    passed = validate_staging(spark, base, b, boundary, expected).select("passed").first()
    if not (passed and passed.passed):
        return spark.createDataFrame([(n, 0, False) for n in ing.LIVE_TABLES], "table string, rows long, promoted boolean")
    promoted = ing.promote_tables(t.accounts(), t.contacts(), t.products(), t.crosswalk(), b)
    if store.current(spark, root) is None:
        store.publish(promoted, root, part_by=dict.fromkeys(promoted, "source_batch"))
    else:
        live = store.read_tables(spark, root, ing.LIVE_TABLES)
        _publish_changes(spark, root, live, ing.replaced_rows(live, promoted), lambda rows: ing.next_live_tables(rows, promoted))
    folder = store.current(spark, root)
    written = store.read_tables(spark, root, ing.LIVE_TABLES)
    ing.verify_counts(written, b, None).write.mode("errorifexists").parquet(f"{folder}/verification")
    found = {r.check_name: r.n for r in spark.read.parquet(f"{folder}/verification").collect()}
    return spark.createDataFrame([(n, found[ROWS_CHECK[n]], True) for n in ing.LIVE_TABLES],
                                 "table string, rows long, promoted boolean")


def verify_promotion(spark: SparkSession, base: str, batch: str | None = None,
                     expected: Mapping[str, int] | None = None) -> DataFrame:
    t = Tables(spark, base)
    b = batch or first_batch(t)
    tables = ing.promote_tables(t.accounts(), t.contacts(), t.products(), t.crosswalk(), b)
    counts = ing.verify_counts(tables, b, None)
    return ing.score_checks(counts, expected, with_passed=False)


def rollback_batch(spark: SparkSession, base: str, batch: str | None = None, live_root: str | None = None) -> DataFrame:
    """Publish the live tables without one batch and report what went.

    The live tables are those under `live_root`, or else those that promoting
    every staged batch in order gives.
    """
    t = Tables(spark, base)
    b = batch or first_batch(t)
    root = live_root or shared_dir(spark, "live")
    if store.current(spark, root) is None:
        store.publish(ing.promote_all_batches(t.accounts(), t.contacts(), t.products(), t.crosswalk(), batches(t)), root,
                      part_by=dict.fromkeys(ing.LIVE_TABLES, "source_batch"))
    live = store.read_tables(spark, root, ing.LIVE_TABLES)
    gone = live["persons"].where(F.col("source_batch").eqNullSafe(F.lit(b)))
    _publish_changes(spark, root, live, ing.rolled_back_rows(live, b), lambda rows: ing.rollback(rows, b, gone))
    return ing.table_deltas(live, store.read_tables(spark, root, ing.LIVE_TABLES))


def direct_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rebuild the whole live model, publish it, and write its report beside the tables."""
    t = Tables(spark, base)
    tables = ing.direct_tables(t.accounts(), t.contacts(), t.products(), t.crosswalk())
    folder = store.publish(tables, out or shared_dir(spark, "direct"))
    written = {n: spark.read.parquet(f"{folder}/{n}") for n in tables}
    ing.load_report(written).write.mode("errorifexists").parquet(f"{folder}/load_report")
    found = {r.metric: r.n for r in spark.read.parquet(f"{folder}/load_report").collect()}
    return spark.createDataFrame([(n, found[n]) for n in tables], "table string, rows long")


def load_from_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and publish the live model from the JSON exports under `folder`; return its organizations.

    `folder` holds accounts, contacts, products and crosswalk, each with any
    number of JSON-array files. Unreadable files are left out and named in the
    table `unreadable_files` beside the live tables and the load report.
    """
    read = {name: exports.read_array_files(spark, f"{folder.rstrip('/')}/{name}", schema)
            for name, schema in exports.CRM_EXPORTS.items()}
    tables = ing.direct_tables(*[read[name][0] for name in ("accounts", "contacts", "products", "crosswalk")])
    unreadable = None
    for _, files in read.values():
        unreadable = files if unreadable is None else unreadable.unionByName(files)
    root = store.publish({**tables, "unreadable_files": unreadable}, out or shared_dir(spark, "json-load"))
    ing.load_report({n: spark.read.parquet(f"{root}/{n}") for n in tables}).write.mode("errorifexists").parquet(f"{root}/load_report")
    return spark.read.parquet(f"{root}/organizations").select(
        "seed_id", "name", "account_type", "parent_seed_id", "address_street", "address_country", "about", "active_flag",
        "acct_match", "lat", "lon", "geo_source")


def load_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    tables = ing.direct_tables(t.accounts(), t.contacts(), t.products(), t.crosswalk())
    return ing.load_report(tables)


def export_tables(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Rebuild the direct model and write each table to `path`/<table>, with a row-count manifest.

    A given `path` must hold no earlier export: nothing of the caller's is overwritten.
    """
    t = Tables(spark, base)
    tables = ing.direct_tables(t.accounts(), t.contacts(), t.products(), t.crosswalk())
    root = (path or shared_dir(spark, "export")).rstrip("/")
    rows = []
    for name, df in tables.items():
        target = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(target)
        rows.append((name, spark.read.parquet(target).count(), target))
    return spark.createDataFrame(rows, "table string, rows long, path string")


def stage_crm_export(spark: SparkSession, base: str, batch: str = "crosswalk",
                     loaded_at: dt.datetime | None = None, staging_root: str | None = None) -> DataFrame:
    """Land the four exports as staging tables partitioned by load_batch.

    Publishes the next version of the staging tables under `staging_root`: the
    batches present in the exports are replaced, all others stay. Rows without
    a batch go to a quarantine table each. Columns are fixed: missing ones are
    NULL, unknown ones dropped.
    """
    t = Tables(spark, base)
    when = loaded_at or dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    root = staging_root or shared_dir(spark, "staging")
    crosswalk = t.crosswalk().withColumn("load_batch", F.lit(batch)).withColumn("loaded_at", F.lit(when).cast("timestamp"))
    sources = {
        "accounts": fixed_columns(t.accounts(), ACCOUNT_COLUMNS),
        "contacts": fixed_columns(t.contacts(), CONTACT_COLUMNS),
        "products": fixed_columns(t.products(), PRODUCT_COLUMNS),
        "crosswalk": fixed_columns(crosswalk, CROSSWALK_COLUMNS),
    }
    staged, quarantined, counts = {}, {}, []
    for name, df in sources.items():
        staged[name] = df.where(F.col("load_batch").isNotNull())
        quarantined[f"quarantine_{name}"] = df.where(F.col("load_batch").isNull())
        counts.append(df.groupBy("load_batch").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table"), "load_batch", "rows", F.col("load_batch").isNull().alias("quarantined")))
    # new parts take the place of earlier ones of the same batch
    store.publish({**staged, **quarantined}, root, part_by=dict.fromkeys(staged, "load_batch"), kept=store.parts(spark, root))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def evolve_schema(spark: SparkSession, base: str, old_batch: str = "crm-2024-11",
                  root: str | None = None) -> DataFrame:
    """Write one batch in the old shape (no load columns) and the rest in the new, read both as one."""
    t = Tables(spark, base)
    a = t.accounts()
    folder = (root or shared_dir(spark, "evolve")).rstrip("/")
    old = a.where(F.col("load_batch").eqNullSafe(F.lit(old_batch))).drop("load_batch", "loaded_at")
    new = a.where(~F.col("load_batch").eqNullSafe(F.lit(old_batch)))
    old.write.mode("errorifexists").parquet(f"{folder}/part=old")
    new.write.mode("errorifexists").parquet(f"{folder}/part=new")
    merged = spark.read.option("mergeSchema", "true").parquet(folder).drop("part")
    return merged.groupBy("load_batch").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- directory

def search_accounts(spark: SparkSession, base: str, query: str | None = "mill",
                    account_type: str | None = None, country: str | None = None,
                    state: str | None = None, limit: int | None = None, index_root: str | None = None) -> DataFrame:
    """Search the directory; with the index under `index_root`, only accounts that may match are aggregated."""
    accounts = Tables(spark, base).accounts()
    if index_root:
        accounts = search_index.narrowed(accounts, "seed_id", index_root, query)
    return dirops.search_accounts(accounts, query, account_type, country, state, limit)


def _index_batch(rows: DataFrame, fields: list[str], index_root: str, batch: str | None) -> None:
    search_index.add_batch(rows.where(F.col("load_batch").eqNullSafe(F.lit(batch))), "seed_id", fields, index_root, batch)


def index_accounts(spark: SparkSession, base: str, index_root: str, batch: str | None) -> None:
    """Add one batch of accounts to the search index under `index_root`."""
    _index_batch(Tables(spark, base).accounts(["seed_id", "load_batch", *dirops.SEARCHED_ACCOUNT_FIELDS]),
                 dirops.SEARCHED_ACCOUNT_FIELDS, index_root, batch)


def index_contacts(spark: SparkSession, base: str, index_root: str, batch: str | None) -> None:
    """Add one batch of contacts to the search index under `index_root`."""
    _index_batch(Tables(spark, base).contacts(["seed_id", "load_batch", *dirops.SEARCHED_CONTACT_FIELDS]),
                 dirops.SEARCHED_CONTACT_FIELDS, index_root, batch)


def index_products(spark: SparkSession, base: str, index_root: str, batch: str | None) -> None:
    """Add one batch of products to the search index under `index_root`."""
    _index_batch(Tables(spark, base).products(["seed_id", "load_batch", *dirops.SEARCHED_PRODUCT_FIELDS]),
                 dirops.SEARCHED_PRODUCT_FIELDS, index_root, batch)


def search_contacts(spark: SparkSession, base: str, query: str | None = "manager",
                    account: str | None = None, limit: int | None = None, index_root: str | None = None) -> DataFrame:
    contacts = Tables(spark, base).contacts()
    if index_root:
        contacts = search_index.narrowed(contacts, "seed_id", index_root, query)
    return dirops.search_contacts(contacts, query, account, limit)


SEARCH_CONTACTS_SQL = """
WITH c AS (SELECT DISTINCT ON (seed_id) * FROM contact_rows),
m AS (SELECT * FROM c WHERE contains(lower(coalesce(full_name, '')), 'manager')
        OR contains(lower(coalesce(email, '')), 'manager') OR contains(lower(coalesce(job_title, '')), 'manager'))
SELECT seed_id, nullif(full_name, ''), nullif(job_title, ''), nullif(email, ''), nullif(business_phone, ''),
       nullif(mobile_phone, ''),
       nullif(CASE WHEN matched_account IS NOT NULL AND matched_account <> '' THEN matched_account
                   ELSE company_name_raw END, ''),
       nullif(matched_account_seed_id, ''), (SELECT count(*) FROM m) AS count
FROM m ORDER BY seed_id LIMIT 25
"""


def search_products(spark: SparkSession, base: str, query: str | None = "dryer",
                    category: str | None = None, limit: int | None = None, index_root: str | None = None) -> DataFrame:
    products = Tables(spark, base).products()
    if index_root:
        products = search_index.narrowed(products, "seed_id", index_root, query)
    return dirops.search_products(products, query, category, limit)


SEARCH_PRODUCTS_SQL = """
WITH m AS (SELECT * FROM product_rows WHERE contains(lower(coalesce(name, '')), 'dryer')
             OR contains(lower(coalesce(pn, '')), 'dryer') OR contains(lower(coalesce(category, '')), 'dryer'))
SELECT seed_id, nullif(pn, ''), nullif(name, ''), nullif(category, ''), nullif(structure, ''), price,
       nullif(status, ''), (SELECT count(*) FROM m) AS count
FROM m ORDER BY seed_id LIMIT 25
"""


def find_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Resolve every distinct pipeline account string to a directory account."""
    t = Tables(spark, base)
    lookups = (t.opportunities(["acct"]).where(F.col("acct").isNotNull()).distinct()
               .select(F.col("acct").alias("lookup"), F.lit(None).cast("string").alias("seed_id")))
    return dirops.find_accounts(t.accounts(), lookups)


def account_profiles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dirops.account_profiles(t.accounts(), t.contacts(["seed_id", "matched_account_seed_id"]))


def organization_contacts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    org_ids = ing.organization_ids(t.accounts(["seed_id"]), t.crosswalk())
    members = ing.link_memberships(t.contacts(), org_ids, None)
    return dirops.organization_contacts(members, t.contacts(["seed_id", "full_name", "job_title"]))


def product_tree(spark: SparkSession, base: str) -> DataFrame:
    return dirops.product_tree(Tables(spark, base).products(
        ["seed_id", "name", "structure", "category", "parent_seed_id"]))


PRODUCT_TREE_SQL = """
SELECT coalesce(p.category, '') AS category, f.seed_id AS family_seed_id, f.name AS family_name,
       p.seed_id, p.name
FROM product_rows p LEFT JOIN product_rows f
  ON p.parent_seed_id = f.seed_id AND f.structure = 'Product Family'
WHERE p.structure = 'Product'
"""


def match_contacts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dirops.match_contacts(t.contacts(["seed_id", "company_name_raw", "email"]),
                                 t.accounts(["seed_id", "name", "formal_name", "website"]))


def resolve_account_aliases(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dirops.resolve_account_aliases(t.opportunities(["acct"]), t.accounts(["name"]), t.crosswalk())


RESOLVE_ACCOUNT_ALIASES_SQL = """
WITH accts AS (SELECT DISTINCT acct FROM opportunity_docs WHERE acct IS NOT NULL),
aliases AS (SELECT DISTINCT carry.acctMatch AS k FROM crosswalk_rows
            WHERE carry.acctMatch IS NOT NULL AND carry.acctMatch <> ''),
known AS (SELECT name AS k FROM account_rows UNION SELECT name FROM crosswalk_rows WHERE action = 'add'
          UNION SELECT k FROM aliases),
r AS (SELECT a.acct,
        CASE WHEN EXISTS (SELECT 1 FROM known WHERE known.k = a.acct) THEN 'exact'
             WHEN EXISTS (SELECT 1 FROM aliases WHERE starts_with(a.acct, aliases.k)
                                                   OR starts_with(aliases.k, a.acct)) THEN 'prefix' END AS how
      FROM accts a)
SELECT acct, how IS NOT NULL AS resolved, how,
       (SELECT count(*) FROM r WHERE how IS NOT NULL) AS covered, (SELECT count(*) FROM r) AS total
FROM r
"""


def account_hierarchy_roots(spark: SparkSession, base: str) -> DataFrame:
    return dirops.hierarchy_roots(Tables(spark, base).accounts(["seed_id", "parent_seed_id"]))


def duplicate_account_clusters(spark: SparkSession, base: str) -> DataFrame:
    return dirops.duplicate_account_clusters(Tables(spark, base).accounts(["seed_id", "name", "website"]))


# ---------------------------------------------------------------- reference SQL for the jobs above

_FIRST_BATCH_SQL = "(SELECT min(load_batch) FROM account_rows)"
_B_CONTACTS_SQL = f"(SELECT DISTINCT ON (seed_id) * FROM contact_rows WHERE load_batch = {_FIRST_BATCH_SQL})"
_ORG_IDS_SQL = ("(SELECT seed_id FROM account_rows WHERE seed_id IS NOT NULL UNION "
                "SELECT seed_id FROM crosswalk_rows WHERE action = 'add' AND seed_id IS NOT NULL)")

EXTRACT_EMAILS_SQL = f"""
SELECT seed_id AS person_seed_id, 'work' AS label, email AS value, true AS is_primary
FROM {_B_CONTACTS_SQL} WHERE email IS NOT NULL AND email <> ''
"""

UNPIVOT_PHONES_SQL = f"""
SELECT seed_id AS person_seed_id, 'business' AS label, business_phone AS value, true AS is_primary
FROM {_B_CONTACTS_SQL} WHERE business_phone IS NOT NULL AND business_phone <> ''
UNION ALL
SELECT seed_id, 'mobile', mobile_phone, false
FROM {_B_CONTACTS_SQL} WHERE mobile_phone IS NOT NULL AND mobile_phone <> ''
"""

LINK_MEMBERSHIPS_SQL = f"""
SELECT seed_id AS person_seed_id, matched_account_seed_id AS org_seed_id, true AS is_primary
FROM {_B_CONTACTS_SQL} WHERE matched_account_seed_id IN {_ORG_IDS_SQL}
"""

UNION_NEW_ACCOUNTS_SQL = f"""
SELECT seed_id, name, account_type, status, parent_seed_id, load_batch, false AS from_crosswalk
FROM account_rows WHERE load_batch = {_FIRST_BATCH_SQL}
UNION ALL
SELECT seed_id, name, 'unclassified', 'Active', parent_seed_id, {_FIRST_BATCH_SQL}, true
FROM crosswalk_rows WHERE action = 'add'
"""

NET_NEW_ORGANIZATIONS_SQL = f"""
SELECT seed_id, name FROM ({UNION_NEW_ACCOUNTS_SQL}) WHERE seed_id IS NOT NULL AND seed_id >= '{NET_NEW_BOUNDARY}'
"""

BATCH_TAG_COUNTS_SQL = """
SELECT 'accounts' AS "table", load_batch, count(*) AS rows FROM account_rows GROUP BY load_batch
UNION ALL SELECT 'contacts', load_batch, count(*) FROM contact_rows GROUP BY load_batch
UNION ALL SELECT 'products', load_batch, count(*) FROM product_rows GROUP BY load_batch
UNION ALL SELECT 'enrichment', 'enrichment', count(DISTINCT seed_id) FROM crosswalk_rows
"""

PROMOTE_PRODUCTS_SQL = f"""
SELECT seed_id, name, pn AS code, category, structure, unit, parent_seed_id,
       coalesce(status = 'Active', false) AS active_flag, 1::BIGINT AS version, load_batch AS source_batch
FROM product_rows WHERE load_batch = {_FIRST_BATCH_SQL}
"""

ORGANIZATION_CONTACTS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (seed_id) * FROM contact_rows),
m AS (SELECT seed_id AS person, matched_account_seed_id AS org FROM c WHERE matched_account_seed_id IN {_ORG_IDS_SQL}),
r AS (SELECT org, person, row_number() OVER (PARTITION BY org ORDER BY person) AS rk FROM m)
SELECT r.org AS org_seed_id, CAST(r.rk AS INTEGER) AS rank, r.person AS person_seed_id, c.full_name AS name,
       c.job_title
FROM r JOIN c ON c.seed_id = r.person WHERE r.rk <= 5
"""

STAGE_CRM_EXPORT_SQL = """
SELECT 'accounts' AS "table", load_batch, count(*) AS rows, load_batch IS NULL AS quarantined
FROM account_rows GROUP BY load_batch
UNION ALL SELECT 'contacts', load_batch, count(*), load_batch IS NULL FROM contact_rows GROUP BY load_batch
UNION ALL SELECT 'products', load_batch, count(*), load_batch IS NULL FROM product_rows GROUP BY load_batch
UNION ALL SELECT 'crosswalk', 'crosswalk', count(*), false FROM crosswalk_rows
"""

EVOLVE_SCHEMA_SQL = """
SELECT CASE WHEN load_batch = 'crm-2024-11' THEN NULL ELSE load_batch END AS load_batch, count(*) AS rows
FROM account_rows GROUP BY 1
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'account_id_repeated' AS rule, seed_id AS key, count(*) AS n FROM account_rows GROUP BY seed_id HAVING count(*) > 1
UNION ALL SELECT 'account_name_missing', seed_id, count(*) FROM account_rows
  WHERE name IS NULL OR name = '' GROUP BY seed_id
UNION ALL SELECT 'account_type_invalid', seed_id, count(*) FROM account_rows
  WHERE account_type IS NOT NULL
    AND account_type NOT IN ('customer', 'vendor', 'competitor', 'government', 'contact_only', 'unclassified')
  GROUP BY seed_id
UNION ALL SELECT 'dynamics_id_shared', dynamics_id, count(DISTINCT seed_id) FROM account_rows
  WHERE dynamics_id IS NOT NULL GROUP BY dynamics_id HAVING count(DISTINCT seed_id) > 1
UNION ALL SELECT 'contact_id_repeated', seed_id, count(*) FROM contact_rows GROUP BY seed_id HAVING count(*) > 1
UNION ALL SELECT 'contact_name_missing', seed_id, count(*) FROM contact_rows
  WHERE full_name IS NULL OR full_name = '' GROUP BY seed_id
UNION ALL SELECT 'quote_status_invalid', id, count(*) FROM quote_headers
  WHERE status IS NULL OR status NOT IN ('Draft', 'Sent', 'Accepted', 'Declined', 'Expired') GROUP BY id
UNION ALL SELECT 'quote_mode_invalid', id, count(*) FROM quote_headers
  WHERE discount_mode IS NOT NULL AND discount_mode NOT IN ('pct', 'abs') GROUP BY id
UNION ALL SELECT 'line_number_repeated', quote_id || '#' || CAST(line_no AS VARCHAR), count(*) FROM quote_line_rows
  WHERE line_no IS NOT NULL GROUP BY quote_id, line_no HAVING count(*) > 1
"""


def _stamp_sql(c: str) -> str:
    """The two accepted stamp formats, parsed as UTC; other text is NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}Z') "
            f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ') END")


_KEPT_ACCOUNTS_SQL = f"""(
  SELECT UNNEST(a) FROM (
    SELECT seed_id, arg_max(a, {{'m1': {_stamp_sql('modified_on')} IS NOT NULL,
                                 'm2': coalesce({_stamp_sql('modified_on')}, TIMESTAMP '1900-01-01'),
                                 'n1': name IS NOT NULL, 'n2': coalesce(name, ''),
                                 'l': coalesce(loaded_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'),
                                 'b': coalesce(load_batch, '')}}) AS a
    FROM account_rows a WHERE seed_id IS NOT NULL GROUP BY seed_id))"""

SEARCH_ACCOUNTS_SQL = f"""
WITH d AS {_KEPT_ACCOUNTS_SQL},
m AS (SELECT * FROM d WHERE contains(lower(coalesce(name, '')), 'mill') OR contains(lower(coalesce(formal_name, '')), 'mill')
        OR contains(lower(coalesce(city, '')), 'mill') OR contains(lower(coalesce(website, '')), 'mill')
        OR contains(lower(coalesce(parent_account_name, '')), 'mill'))
SELECT seed_id, name, nullif(formal_name, ''), nullif(account_type, ''), nullif(city, ''), nullif(state, ''),
       nullif(country, ''), nullif(website, ''), nullif(parent_account_name, ''), (SELECT count(*) FROM m)
FROM m ORDER BY seed_id LIMIT 25
"""

ACCOUNT_PROFILES_SQL = f"""
WITH d AS {_KEPT_ACCOUNTS_SQL},
kids AS (SELECT parent_seed_id AS seed_id, list(seed_id ORDER BY seed_id) AS children FROM d
         WHERE parent_seed_id IS NOT NULL GROUP BY parent_seed_id),
people AS (SELECT matched_account_seed_id AS seed_id, list(DISTINCT seed_id ORDER BY seed_id) AS contacts
           FROM contact_rows WHERE matched_account_seed_id IS NOT NULL GROUP BY matched_account_seed_id)
SELECT d.seed_id, d.name, coalesce(kids.children, []), coalesce(people.contacts, [])
FROM d LEFT JOIN kids USING (seed_id) LEFT JOIN people USING (seed_id)
"""

PROMOTE_PERSONS_SQL = f"""
SELECT seed_id, full_name AS name, first_name, last_name, job_title, match_type, company_name_raw,
       coalesce(status = 'Active', false) AS active_flag, {_stamp_sql('created_on')} AS add_time,
       {_stamp_sql('modified_on')} AS update_time, 1::BIGINT AS owner_id, 1::BIGINT AS version,
       load_batch AS source_batch
FROM {_B_CONTACTS_SQL}
"""

UPSERT_BY_KEY_SQL = f"""
SELECT seed_id, r.name, r.load_batch, r.modified_on FROM (
  SELECT seed_id, arg_max({{'name': name, 'load_batch': load_batch, 'modified_on': modified_on}},
                          {{'l': loaded_at, 'm1': {_stamp_sql('modified_on')} IS NOT NULL,
                            'm2': coalesce({_stamp_sql('modified_on')}, TIMESTAMP '1900-01-01'),
                            'n1': name IS NOT NULL, 'n2': coalesce(name, ''), 'b': coalesce(load_batch, ''),
                            'mo': coalesce(modified_on, '')}}) AS r
  FROM account_rows GROUP BY seed_id)
"""


_KEY_SQL = f"""{{'m1': {_stamp_sql('modified_on')} IS NOT NULL,
  'm2': coalesce({_stamp_sql('modified_on')}, TIMESTAMP '1900-01-01'), 'n1': name IS NOT NULL,
  'n2': coalesce(name, ''), 'l': coalesce(loaded_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'),
  'b': coalesce(load_batch, '')}}"""

PROMOTE_ORGANIZATIONS_SQL = f"""
WITH s AS (
  SELECT * FROM account_rows WHERE load_batch = {_FIRST_BATCH_SQL}
  UNION ALL BY NAME
  SELECT seed_id, name, parent_seed_id, 'unclassified' AS account_type, 'Active' AS status,
         {_FIRST_BATCH_SQL} AS load_batch FROM crosswalk_rows WHERE action = 'add'),
k AS (SELECT UNNEST(a) FROM (SELECT seed_id, arg_max(s, {_KEY_SQL}) AS a FROM s WHERE seed_id IS NOT NULL
                             GROUP BY seed_id)),
e AS ({MERGE_CROSSWALK_SQL})
SELECT k.seed_id, k.name, k.formal_name, k.account_type, k.parent_seed_id,
  nullif(trim(coalesce(k.street1, '') || CASE WHEN k.street2 IS NOT NULL AND k.street2 <> ''
                                              THEN ', ' || k.street2 ELSE '' END), '') AS address_street,
  k.country AS address_country, coalesce(k.description, k.notes) AS about,
  e.acct_match, e.industry, e.plant_type, e.lat, e.lon, e.geo_source,
  coalesce(k.status = 'Active', false) AS active_flag,
  {_stamp_sql('k.created_on')} AS add_time, {_stamp_sql('k.modified_on')} AS update_time,
  1::BIGINT AS owner_id, 1::BIGINT AS version, {_FIRST_BATCH_SQL} AS source_batch
FROM k LEFT JOIN e ON e.seed_id = k.seed_id
"""

FIND_ACCOUNTS_SQL = f"""
WITH d AS {_KEPT_ACCOUNTS_SQL},
lk AS (SELECT DISTINCT acct AS lookup FROM opportunity_docs WHERE acct IS NOT NULL),
byname AS (SELECT lookup, min(d.seed_id) AS s FROM lk JOIN d ON lower(d.name) = lower(lk.lookup)
           WHERE lookup <> '' GROUP BY lookup),
bysub AS (SELECT lookup, min(d.seed_id) AS s FROM lk JOIN d
            ON contains(lower(coalesce(d.name, '')), lower(lk.lookup))
            OR contains(lower(coalesce(d.formal_name, '')), lower(lk.lookup))
          WHERE lookup <> '' GROUP BY lookup)
SELECT lk.lookup, coalesce(byname.s, bysub.s) AS seed_id,
  CASE WHEN byname.s IS NOT NULL THEN 'name' WHEN bysub.s IS NOT NULL THEN 'contains' END AS tier,
  coalesce(byname.s, bysub.s) IS NOT NULL AS found
FROM lk LEFT JOIN byname USING (lookup) LEFT JOIN bysub USING (lookup)
"""


SPLIT_INDUSTRY_TAGS_SQL = f"""
WITH m AS ({MERGE_CROSSWALK_SQL}),
p AS (SELECT seed_id, list_filter(list_transform(string_split(industry, '/'), lambda x: trim(x)), lambda x: x <> '')
             AS parts FROM m WHERE industry IS NOT NULL),
d AS (SELECT seed_id, list_filter(parts, lambda x, i: list_position(parts, x) = i) AS tags FROM p)
SELECT seed_id, tags, array_to_string(tags, '/') AS industry_tags FROM d
"""
