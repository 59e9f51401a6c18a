"""Loading CRM exports: staging, enrichment, promotion to live tables, checks, rollback.

The exports arrive as flat staging rows tagged with `load_batch`. A batch is
checked (`validate_staging`), promoted into the live tables with every row
tagged `source_batch` (`promote_*`), counted again (`verify_promotion`) and can
be removed again (`rollback`). `direct_load` rebuilds the whole model in one
pass under the direct loader's rules. Every step is a DataFrame expression;
writes go to new folders and become visible only when all tables are written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmworks.functions.columns import (
    canonical_country, numeric_text, parse_stamp, present, strip_space,
)
from crmworks.operators.common import attach_scalar_row, global_row_number

ACCOUNT_TYPES = ["customer", "vendor", "competitor", "government", "contact_only", "unclassified"]

STAGED = "staged"
DIRECT = "direct"


def _rules(rules: str) -> str:
    if rules not in (STAGED, DIRECT):
        raise ValueError(f"rules must be {STAGED!r} or {DIRECT!r}, not {rules!r}")
    return rules


# ---------------------------------------------------------------- enrichment

def merge_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """One enrichment row per seed_id from all crosswalk entries.

    acct_match: distinct non-empty aliases in first-seen order, newline-joined.
    industry, plant_type: first value that is neither NULL nor empty.
    lat, lon: from the entry with the smallest app_id (NULL as '') whose lat
    parses, lower ord on ties; geo_source 'plant' when such an entry exists.
    app_id: non-NULL app ids sorted and comma-joined, repeats kept.
    """
    cw = crosswalk.where(F.col("seed_id").isNotNull()).select(
        "seed_id", "ord", "app_id",
        F.col("carry.acctMatch").alias("alias"),
        F.col("carry.industry").alias("industry"),
        F.col("carry.plantType").alias("plant_type"),
        numeric_text(F.col("carry.lat")).alias("lat"),
        numeric_text(F.col("carry.lon")).alias("lon"),
    )
    aliases = (cw.where(present("alias"))
               .groupBy("seed_id", "alias").agg(F.min("ord").alias("first_ord"))
               .groupBy("seed_id")
               .agg(F.array_join(F.transform(
                   F.array_sort(F.collect_list(F.struct("first_ord", "alias"))),
                   lambda s: s["alias"]), "\n").alias("acct_match")))

    def first_present(c: str) -> Column:
        return F.min(F.when(present(c), F.struct(F.col("ord"), F.col(c))))[c]

    coords = F.min(F.when(F.col("lat").isNotNull(),
                          F.struct(F.coalesce(F.col("app_id"), F.lit("")).alias("k"),
                                   F.col("ord"), F.col("lat"), F.col("lon"))))
    apps = F.collect_list("app_id")
    rest = cw.groupBy("seed_id").agg(
        first_present("industry").alias("industry"),
        first_present("plant_type").alias("plant_type"),
        coords.alias("c"),
        F.when(F.size(apps) > 0, F.array_join(F.array_sort(apps), ",")).alias("app_id"),
    )
    return (rest.join(aliases, "seed_id", "left")
            .select("seed_id", "app_id", "acct_match", "industry",
                    F.col("c.lat").alias("lat"), F.col("c.lon").alias("lon"), "plant_type",
                    F.when(F.col("c").isNotNull(), F.lit("plant")).alias("geo_source")))


def union_new_accounts(accounts: DataFrame, crosswalk: DataFrame, batch: str) -> DataFrame:
    """B's staged accounts plus one active, unclassified row per 'add' entry."""
    staged = accounts.where(F.col("load_batch") == F.lit(batch)).withColumn(
        "from_crosswalk", F.lit(False))
    added = crosswalk.where(F.col("action") == F.lit("add")).select(
        "seed_id", "name", "parent_seed_id",
        F.lit("unclassified").alias("account_type"), F.lit("Active").alias("status"),
        F.lit(batch).alias("load_batch"), F.lit(True).alias("from_crosswalk"))
    return staged.unionByName(added, allowMissingColumns=True)


def account_order_key() -> Column:
    """Ordering under which the greatest row of a seed_id is the one kept.

    Latest parsed modified_on (NULL oldest), then greatest name (NULL lowest),
    then the latest load as a final tiebreak between otherwise equal rows.
    """
    mod = parse_stamp("modified_on")
    return F.struct(mod.isNotNull().alias("a"), F.coalesce(mod, F.lit("1900-01-01").cast("timestamp")).alias("b"),
                    F.col("name").isNotNull().alias("c"), F.coalesce(F.col("name"), F.lit("")).alias("d"),
                    F.coalesce(F.col("loaded_at"), F.lit("1900-01-01").cast("timestamp")).alias("e"),
                    F.coalesce(F.col("load_batch"), F.lit("")).alias("f"))


def keep_latest_account(rows: DataFrame, keys: tuple[str, ...] = ("seed_id",)) -> DataFrame:
    """Collapse rows sharing a seed_id to the kept one (one hash aggregation)."""
    cols = [c for c in rows.columns if c not in keys]
    return (rows.where(F.col("seed_id").isNotNull())
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), account_order_key()).alias("r"))
            .select(*keys, *[F.col("r")[c].alias(c) for c in cols]))


def street(rules: str) -> Column:
    s1, s2 = F.col("street1"), F.col("street2")
    if _rules(rules) == STAGED:
        joined = F.concat(F.coalesce(s1, F.lit("")),
                          F.when(present(s2), F.concat(F.lit(", "), s2)).otherwise(F.lit("")))
        t = F.trim(joined)
        return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)
    parts = F.concat_ws(", ", F.when(present(s1), s1), F.when(present(s2), s2))
    return F.when(parts == F.lit(""), F.lit(None).cast("string")).otherwise(parts)


def about(rules: str) -> Column:
    d, n = F.col("description"), F.col("notes")
    if _rules(rules) == STAGED:
        return F.coalesce(d, n)
    return F.coalesce(F.when(present(d), d), F.when(present(n), n))


def active(rules: str, status: str = "status") -> Column:
    s = F.col(status)
    if _rules(rules) == STAGED:
        return F.coalesce(s == F.lit("Active"), F.lit(False))
    return F.coalesce(F.lower(s) == F.lit("active"), F.lit(False))


def clean_account_fields(accounts: DataFrame, rules: str = STAGED) -> DataFrame:
    return accounts.select("seed_id", street(rules).alias("street"), about(rules).alias("about"),
                           active(rules).alias("active"))


def promote_organizations(accounts: DataFrame, crosswalk: DataFrame, batch: str,
                          enrichment: DataFrame | None = None) -> DataFrame:
    """Staged accounts (with crosswalk adds) of one batch as organization rows."""
    staged = keep_latest_account(union_new_accounts(accounts, crosswalk, batch))
    return organization_rows(staged, merge_crosswalk(crosswalk) if enrichment is None else enrichment, batch)


def organization_rows(staged: DataFrame, enrichment: DataFrame, batch: str) -> DataFrame:
    """Staged accounts, one for each seed_id, as organization rows with their enrichment."""
    joined = staged.join(enrichment.drop("app_id"), "seed_id", "left")
    return joined.select(
        "seed_id", "name", "formal_name", "account_type", "parent_seed_id",
        street(STAGED).alias("address_street"),
        F.col("country").alias("address_country"),
        about(STAGED).alias("about"),
        "acct_match", "industry", "plant_type", "lat", "lon", "geo_source",
        active(STAGED).alias("active_flag"),
        parse_stamp("created_on").alias("add_time"),
        parse_stamp("modified_on").alias("update_time"),
        F.lit(1).cast("long").alias("owner_id"),
        F.lit(1).cast("long").alias("version"),
        F.lit(batch).alias("source_batch"),
    )


def _distinct_contacts(contacts: DataFrame, batch: str | None) -> DataFrame:
    rows = contacts if batch is None else contacts.where(F.col("load_batch") == F.lit(batch))
    # Rows equal in seed_id are copies, so any one of them stands for the contact.
    return rows.dropDuplicates(["seed_id"])


def promote_persons(contacts: DataFrame, batch: str) -> DataFrame:
    c = _distinct_contacts(contacts, batch)
    return c.select(
        "seed_id", F.col("full_name").alias("name"), "first_name", "last_name", "job_title",
        "match_type", "company_name_raw",
        active(STAGED).alias("active_flag"),
        parse_stamp("created_on").alias("add_time"),
        parse_stamp("modified_on").alias("update_time"),
        F.lit(1).cast("long").alias("owner_id"), F.lit(1).cast("long").alias("version"),
        F.lit(batch).alias("source_batch"))


def promote_products(products: DataFrame, batch: str) -> DataFrame:
    return products.where(F.col("load_batch") == F.lit(batch)).select(
        "seed_id", "name", F.col("pn").alias("code"), "category", "structure", "unit",
        "parent_seed_id", active(STAGED).alias("active_flag"),
        F.lit(1).cast("long").alias("version"), F.lit(batch).alias("source_batch"))


def extract_emails(contacts: DataFrame, batch: str | None) -> DataFrame:
    c = _distinct_contacts(contacts, batch)
    return c.where(present("email")).select(
        F.col("seed_id").alias("person_seed_id"), F.lit("work").alias("label"),
        F.col("email").alias("value"), F.lit(True).alias("is_primary"))


def unpivot_phones(contacts: DataFrame, batch: str | None, rules: str = STAGED) -> DataFrame:
    """Business and mobile phones as labelled rows, in one scan."""
    c = _distinct_contacts(contacts, batch)
    b, m = F.col("business_phone"), F.col("mobile_phone")
    if _rules(rules) == STAGED:
        entries = [("business", b, F.lit(True)), ("mobile", m, F.lit(False))]
    else:
        entries = [("work", b, F.lit(True)), ("mobile", m, ~present(b))]
    arr = F.array(*[F.struct(F.lit(label).alias("label"), v.alias("value"), p.alias("is_primary"))
                    for label, v, p in entries])
    return (c.select(F.col("seed_id").alias("person_seed_id"), F.inline(arr))
            .where(present("value")))


def organization_ids(accounts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every account seed_id of any batch plus the seed_ids of 'add' entries."""
    a = accounts.select("seed_id")
    c = crosswalk.where(F.col("action") == F.lit("add")).select("seed_id")
    return a.unionByName(c).where(F.col("seed_id").isNotNull()).distinct()


def link_memberships(contacts: DataFrame, org_ids: DataFrame, batch: str | None) -> DataFrame:
    c = _distinct_contacts(contacts, batch).where(F.col("matched_account_seed_id").isNotNull())
    orgs = org_ids.select(F.col("seed_id").alias("matched_account_seed_id"))
    return (c.join(orgs, "matched_account_seed_id", "left_semi")
            .select(F.col("seed_id").alias("person_seed_id"),
                    F.col("matched_account_seed_id").alias("org_seed_id"),
                    F.lit(True).alias("is_primary")))


def build_owner_dimension(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Owner ids 1..n in first-seen order: accounts by seed_id, then contacts."""
    seen = (accounts.select(F.lit(0).alias("src"), "seed_id", "owner")
            .unionByName(contacts.select(F.lit(1).alias("src"), "seed_id", "owner"))
            .where(present("owner")))
    first = seen.groupBy(F.col("owner").alias("name")).agg(
        F.min(F.struct("src", "seed_id")).alias("k"))
    numbered = global_row_number(first, [F.col("k.src"), F.col("k.seed_id"), F.col("name")],
                                 "owner_id")
    return numbered.select("owner_id", "name")


def canonical_countries(accounts: DataFrame) -> DataFrame:
    return (accounts.groupBy(F.col("country").alias("raw"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw", canonical_country("raw").alias("canonical"), "rows"))


def split_industry_tags(enrichment: DataFrame) -> DataFrame:
    parts = F.transform(F.split(F.col("industry"), "/"), strip_space)
    tags = F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))
    return (enrichment.where(F.col("industry").isNotNull())
            .select("seed_id", tags.alias("tags"))
            .select("seed_id", "tags", F.array_join("tags", "/").alias("industry_tags")))


# ---------------------------------------------------------------- checks

def batch_tag_counts(accounts: DataFrame, contacts: DataFrame, products: DataFrame,
                     enrichment: DataFrame, batch: str) -> DataFrame:
    def per(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("load_batch").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table"), "load_batch", "rows")
    enr = enrichment.select(F.lit(batch).alias("load_batch"))
    return (per(accounts, "accounts").unionByName(per(contacts, "contacts"))
            .unionByName(per(products, "products")).unionByName(per(enr, "enrichment")))


def net_new_organizations(staged: DataFrame, boundary: str) -> DataFrame:
    return (staged.where(F.col("seed_id").isNotNull() & (F.col("seed_id") >= F.lit(boundary)))
            .select("seed_id", "name").orderBy("seed_id"))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check_name"), "n")


def staging_counts(accounts: DataFrame, contacts: DataFrame, products: DataFrame,
                   crosswalk: DataFrame, batch: str, boundary: str) -> DataFrame:
    """The twelve staging counts for one batch, as (check_name, n)."""
    staged = union_new_accounts(accounts, crosswalk, batch).cache()
    staged_ids = staged.select("seed_id").where(F.col("seed_id").isNotNull()).distinct()
    enrichment = merge_crosswalk(crosswalk)
    b_contacts = contacts.where(F.col("load_batch") == F.lit(batch))
    b_products = products.where(F.col("load_batch") == F.lit(batch))
    product_ids = b_products.select("seed_id").distinct()

    acc = staged.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("seed_id").isNotNull() & (F.col("seed_id") >= F.lit(boundary))).alias("net_new_orgs"),
        F.count_if(F.col("account_type").isNotNull() & ~F.col("account_type").isin(ACCOUNT_TYPES))
        .alias("bad_account_type"))
    con = b_contacts.agg(F.count(F.lit(1)).alias("contacts"),
                         F.count_if(F.col("matched_account_seed_id").isNull()).alias("contacts_no_account"))
    prod = b_products.agg(F.count(F.lit(1)).alias("products"),
                          F.count_if(F.col("price").isNull()).alias("products_null_price"))
    parts = [
        acc.select(F.stack(F.lit(3), F.lit("accounts"), "accounts", F.lit("net_new_orgs"), "net_new_orgs",
                           F.lit("bad_account_type"), "bad_account_type").alias("check_name", "n")),
        con.select(F.stack(F.lit(2), F.lit("contacts"), "contacts", F.lit("contacts_no_account"),
                           "contacts_no_account").alias("check_name", "n")),
        prod.select(F.stack(F.lit(2), F.lit("products"), "products", F.lit("products_null_price"),
                            "products_null_price").alias("check_name", "n")),
        _count(enrichment, "enrichment"),
        _count(enrichment.join(staged_ids, "seed_id", "left_anti"), "enrichment_orphans"),
        _count(staged.where(F.col("parent_seed_id").isNotNull())
               .join(staged_ids.select(F.col("seed_id").alias("parent_seed_id")), "parent_seed_id",
                     "left_anti"), "orphan_account_parents"),
        _count(b_products.where(F.col("parent_seed_id").isNotNull())
               .join(product_ids.select(F.col("seed_id").alias("parent_seed_id")), "parent_seed_id",
                     "left_anti"), "orphan_product_parents"),
        _count(b_contacts.where(F.col("matched_account_seed_id").isNotNull())
               .join(staged_ids.select(F.col("seed_id").alias("matched_account_seed_id")),
                     "matched_account_seed_id", "left_anti"), "contacts_bad_account_ref"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("n").cast("long").alias("n"))


def score_checks(counts: DataFrame, expected: Mapping[str, int] | None,
                 with_passed: bool) -> DataFrame:
    """Attach expected counts; ok = n equals expected, NULL without an expectation."""
    spark = counts.sparkSession
    exp_rows = [(k, int(v)) for k, v in (expected or {}).items()]
    exp = spark.createDataFrame(exp_rows, "check_name string, expected long")
    out = counts.join(F.broadcast(exp), "check_name", "left").select(
        "check_name", "n", "expected",
        F.when(F.col("expected").isNotNull(), F.col("n") == F.col("expected")).alias("ok"))
    if with_passed:
        all_ok = out.agg(F.coalesce(F.bool_and(F.coalesce(F.col("ok"), F.lit(False))), F.lit(False))
                         .alias("passed"))
        out = attach_scalar_row(out, all_ok)
    return out


def verify_counts(live: Mapping[str, DataFrame], batch: str, prices: DataFrame | None) -> DataFrame:
    """The fourteen post-promotion counts for one batch, as (check_name, n)."""
    b = F.col("source_batch") == F.lit(batch)
    orgs = live["organizations"].where(b)
    persons = live["persons"].where(b).select(F.col("seed_id").alias("person_seed_id"))
    products = live["products"].where(b)
    o = orgs.agg(
        F.count(F.lit(1)).alias("orgs"),
        F.count_if(F.col("parent_seed_id").isNotNull()).alias("org_parents"),
        F.count_if(F.col("acct_match").isNotNull()).alias("orgs_acct_match"),
        F.count_if(F.col("industry").isNotNull()).alias("orgs_industry"),
        F.count_if(F.col("plant_type").isNotNull()).alias("orgs_plant_type"),
        F.count_if(F.col("lat").isNotNull()).alias("orgs_lat"),
        F.count_if(F.coalesce(F.col("geo_source") == F.lit("plant"), F.lit(False))).alias("orgs_geo_plant"))
    names = ["orgs", "org_parents", "orgs_acct_match", "orgs_industry", "orgs_plant_type", "orgs_lat",
             "orgs_geo_plant"]
    parts = [o.select(F.stack(F.lit(len(names)), *[x for nm in names for x in (F.lit(nm), F.col(nm))])
                      .alias("check_name", "n"))]
    p = products.agg(F.count(F.lit(1)).alias("products"),
                     F.count_if(F.col("parent_seed_id").isNotNull()).alias("product_parents"))
    parts.append(p.select(F.stack(F.lit(2), F.lit("products"), "products", F.lit("product_parents"),
                                  "product_parents").alias("check_name", "n")))
    parts.append(_count(live["persons"].where(b), "persons"))
    for name, table in (("emails", "person_emails"), ("phones", "person_phones"),
                        ("memberships", "person_organizations")):
        parts.append(_count(live[table].join(persons, "person_seed_id", "left_semi"), name))
    if prices is None:
        priced = products.limit(0)
    else:
        priced = products.join(prices.select(F.col("product_seed_id").alias("seed_id")), "seed_id",
                               "left_semi")
    parts.append(_count(priced, "products_priced"))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.select("check_name", F.col("n").cast("long").alias("n"))


# ---------------------------------------------------------------- whole loads

LIVE_TABLES = ["organizations", "persons", "person_emails", "person_phones",
               "person_organizations", "products"]


def promote_tables(accounts: DataFrame, contacts: DataFrame, products: DataFrame,
                   crosswalk: DataFrame, batch: str) -> dict[str, DataFrame]:
    """The six live tables one batch contributes, each row tagged with the batch."""
    org_ids = organization_ids(accounts, crosswalk)
    tag = F.lit(batch).alias("source_batch")
    return {
        "organizations": promote_organizations(accounts, crosswalk, batch),
        "persons": promote_persons(contacts, batch),
        "person_emails": extract_emails(contacts, batch).select("*", tag),
        "person_phones": unpivot_phones(contacts, batch, STAGED).select("*", tag),
        "person_organizations": link_memberships(contacts, org_ids, batch).select("*", tag),
        "products": promote_products(products, batch),
    }


def apply_crosswalk(orgs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Patch organizations with entries in ord order; 'add' entries insert or replace.

    Per seed_id the last 'add' (if any) sets the base row; 'enrich' entries
    after it patch field by field, the last non-NULL value winning. Fields:
    acct_match, industry, plant_type (empty strings overwrite), lat and lon
    (trimmed numeric parse), geo_source 'plant' once a lat parsed.
    """
    cw = crosswalk.where(F.col("seed_id").isNotNull() & F.col("action").isin("enrich", "add")).select(
        "seed_id", "ord", "action", "name", "parent_seed_id",
        F.col("carry.acctMatch").alias("acct_match"), F.col("carry.industry").alias("industry"),
        F.col("carry.plantType").alias("plant_type"),
        numeric_text(F.col("carry.lat")).alias("lat"), numeric_text(F.col("carry.lon")).alias("lon"))
    last_add = (cw.where(F.col("action") == F.lit("add")).groupBy("seed_id")
                .agg(F.max_by(F.struct("ord", "name", "parent_seed_id", "acct_match", "industry",
                                       "plant_type", "lat", "lon"), F.col("ord")).alias("add")))
    fields = ["acct_match", "industry", "plant_type", "lat", "lon"]
    enrich = (cw.where(F.col("action") == F.lit("enrich"))
              .join(last_add.select("seed_id", F.col("add.ord").alias("add_ord")), "seed_id", "left")
              .where(F.col("add_ord").isNull() | (F.col("ord") > F.col("add_ord")))
              .groupBy("seed_id")
              .agg(*[F.max(F.when(F.col(f).isNotNull(), F.struct("ord", f)))[f].alias("p_" + f)
                     for f in fields]))
    base_cols = ["seed_id", "name", "account_type", "active_flag", "parent_seed_id"] + fields + ["geo_source"]
    types = {"lat": "double", "lon": "double", "active_flag": "boolean"}
    base = orgs.select(*[F.col(c) if c in orgs.columns else F.lit(None).cast(types.get(c, "string")).alias(c)
                         for c in base_cols])
    adds = last_add.select(
        "seed_id", F.col("add.name").alias("name"), F.lit("unclassified").alias("account_type"),
        F.lit(True).alias("active_flag"), F.col("add.parent_seed_id").alias("parent_seed_id"),
        *[F.col("add." + f).alias(f) for f in fields],
        F.when(F.col("add.lat").isNotNull(), F.lit("plant")).alias("geo_source"))
    replaced = base.join(adds.select("seed_id"), "seed_id", "left_anti").unionByName(
        adds.select(*[F.col(c).cast(base.schema[c].dataType) if c in base.columns else F.col(c)
                      for c in base_cols]))
    patched = replaced.join(enrich, "seed_id", "left")
    return patched.select(
        "seed_id", "name",
        *[F.coalesce(F.col("p_" + f), F.col(f)).alias(f) for f in ("acct_match", "industry", "plant_type")],
        F.coalesce(F.col("p_lat"), F.col("lat")).alias("lat"),
        F.coalesce(F.col("p_lon"), F.col("lon")).alias("lon"),
        F.when(F.col("p_lat").isNotNull(), F.lit("plant")).otherwise(F.col("geo_source")).alias("geo_source"),
        "account_type", "active_flag", "parent_seed_id")


def direct_tables(accounts: DataFrame, contacts: DataFrame, products: DataFrame,
                  crosswalk: DataFrame) -> dict[str, DataFrame]:
    """The seven live tables rebuilt from every export row under the direct rules."""
    # Users and organizations feed several tables; persist them so each is computed once.
    users = build_owner_dimension(accounts, contacts).persist()
    kept = keep_latest_account(accounts)
    owner_ids = users.select(F.col("name").alias("owner"), "owner_id")
    orgs0 = (kept.join(owner_ids, "owner", "left")
             .select("seed_id", "dynamics_id", "name", "formal_name", "account_type", "parent_seed_id",
                     street(DIRECT).alias("address_street"), F.col("city").alias("address_locality"),
                     F.col("state").alias("address_admin_area"),
                     F.col("postal_code").alias("address_postal_code"),
                     canonical_country("country").alias("address_country"), "phone", "website",
                     about(DIRECT).alias("about"), active(DIRECT).alias("active_flag"),
                     parse_stamp("created_on").alias("add_time"),
                     parse_stamp("modified_on").alias("update_time"), "owner_id",
                     F.lit(None).cast("string").alias("acct_match"),
                     F.lit(None).cast("string").alias("industry"),
                     F.lit(None).cast("string").alias("plant_type"),
                     F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
                     F.lit(None).cast("string").alias("geo_source")))
    patched = apply_crosswalk(orgs0, crosswalk)
    # An 'add' entry replaces the whole account, so nothing of the exported row remains.
    replaced = crosswalk.where((F.col("action") == F.lit("add")) & F.col("seed_id").isNotNull()).select("seed_id")
    extra = orgs0.drop("name", "account_type", "active_flag", "parent_seed_id", "acct_match", "industry",
                       "plant_type", "lat", "lon", "geo_source").join(replaced, "seed_id", "left_anti")
    orgs = (patched.join(extra, "seed_id", "left")
            .withColumn("version", F.lit(1).cast("long"))
            .withColumn("source_batch", F.lit(None).cast("string"))).persist()
    people = _distinct_contacts(contacts, None)
    persons = (people.join(owner_ids, "owner", "left").select(
        "seed_id", "dynamics_id", F.col("full_name").alias("name"), "first_name", "last_name",
        "job_title", "owner_id", "match_type", "company_name_raw", active(DIRECT).alias("active_flag"),
        parse_stamp("created_on").alias("add_time"), parse_stamp("modified_on").alias("update_time"),
        F.lit(1).cast("long").alias("version"), F.lit(None).cast("string").alias("source_batch")))
    prods = products.dropDuplicates(["seed_id"]).select(
        "seed_id", "name", F.col("pn").alias("code"), "category", "structure", "unit",
        "parent_seed_id", active(DIRECT).alias("active_flag"), F.lit(1).cast("long").alias("version"),
        F.lit(None).cast("string").alias("source_batch"))
    return {
        "users": users,
        "organizations": orgs,
        "persons": persons,
        "person_emails": extract_emails(contacts, None),
        "person_phones": unpivot_phones(contacts, None, DIRECT),
        "person_organizations": link_memberships(contacts, orgs.select("seed_id"), None),
        "products": prods,
    }


def load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per table, alias coverage and geographic coverage buckets."""
    parts = [_count(df, name) for name, df in tables.items()]
    orgs = tables["organizations"]
    lat_null = F.col("lat").isNull()
    has_addr = present("address_locality") | present("address_postal_code")
    geo = orgs.agg(
        F.count_if(F.col("acct_match").isNotNull()).alias("orgs_with_alias"),
        F.count_if(F.col("lat").isNotNull() & F.coalesce(F.col("geo_source") == F.lit("plant"), F.lit(False)))
        .alias("geo_plant"),
        F.count_if(lat_null & has_addr).alias("geo_to_geocode"),
        F.count_if(lat_null & ~has_addr).alias("geo_none"))
    names = ["orgs_with_alias", "geo_plant", "geo_to_geocode", "geo_none"]
    parts.append(geo.select(F.stack(F.lit(len(names)), *[x for nm in names for x in (F.lit(nm), F.col(nm))])
                            .alias("check_name", "n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("check_name").alias("metric"), F.col("n").cast("long").alias("n"))


def upsert_by_key(accounts: DataFrame, policy: str = "replace") -> DataFrame:
    """One row per seed_id: the last (replace) or first (keep) in load order."""
    if policy not in ("replace", "keep"):
        raise ValueError("policy must be 'replace' or 'keep'")
    mod = parse_stamp("modified_on")
    key = F.struct(F.col("loaded_at"), mod.isNotNull(), F.coalesce(mod, F.lit("1900-01-01").cast("timestamp")),
                   F.col("name").isNotNull(), F.coalesce(F.col("name"), F.lit("")),
                   F.coalesce(F.col("load_batch"), F.lit("")), F.coalesce(F.col("modified_on"), F.lit("")))
    row = F.struct("name", "load_batch", "modified_on")
    pick = F.max_by(row, key) if policy == "replace" else F.min_by(row, key)
    return (accounts.groupBy("seed_id").agg(pick.alias("r"))
            .select("seed_id", "r.name", "r.load_batch", "r.modified_on"))


def promote_all_batches(accounts: DataFrame, contacts: DataFrame, products: DataFrame,
                        crosswalk: DataFrame, batches: list[str]) -> dict[str, DataFrame]:
    """Live tables after promoting every batch in load_batch order.

    Instead of one pass per batch, every batch is promoted at once with the
    batch as an extra grouping key; a seed_id promoted again keeps the row of
    its latest batch. Child rows come with the person row they belong to.
    """
    batches = sorted(b for b in batches if b is not None)
    if not batches:
        raise ValueError("no staged batches")
    # Every batch promotes the 'add' entries again, so they end up with the last one.
    adds = (crosswalk.where(F.col("action") == F.lit("add"))
            .select("seed_id", "name", "parent_seed_id",
                    F.lit("unclassified").alias("account_type"), F.lit("Active").alias("status"),
                    F.lit(batches[-1]).alias("load_batch")))
    staged = accounts.where(F.col("load_batch").isin(batches)).unionByName(adds, allowMissingColumns=True)
    per_batch = keep_latest_account(staged, ("load_batch", "seed_id"))
    latest = (per_batch.groupBy("seed_id")
              .agg(F.max_by(F.struct(*[c for c in per_batch.columns if c != "seed_id"]),
                            F.col("load_batch")).alias("r"))
              .select("seed_id", "r.*"))
    enrich = merge_crosswalk(crosswalk).drop("app_id")
    orgs = latest.join(enrich, "seed_id", "left").select(
        "seed_id", "name", "formal_name", "account_type", "parent_seed_id",
        street(STAGED).alias("address_street"), F.col("country").alias("address_country"),
        about(STAGED).alias("about"), "acct_match", "industry", "plant_type", "lat", "lon",
        "geo_source", active(STAGED).alias("active_flag"),
        parse_stamp("created_on").alias("add_time"), parse_stamp("modified_on").alias("update_time"),
        F.lit(1).cast("long").alias("owner_id"), F.lit(1).cast("long").alias("version"),
        F.col("load_batch").alias("source_batch"))
    staged_contacts = contacts.where(F.col("load_batch").isin(batches))
    people = (staged_contacts.groupBy("seed_id")
              .agg(F.max_by(F.struct(*[c for c in contacts.columns if c != "seed_id"]),
                            F.col("load_batch")).alias("r"))
              .select("seed_id", "r.*"))
    persons = people.select(
        "seed_id", F.col("full_name").alias("name"), "first_name", "last_name", "job_title",
        "match_type", "company_name_raw", active(STAGED).alias("active_flag"),
        parse_stamp("created_on").alias("add_time"), parse_stamp("modified_on").alias("update_time"),
        F.lit(1).cast("long").alias("owner_id"), F.lit(1).cast("long").alias("version"),
        F.col("load_batch").alias("source_batch"))
    prods = (products.where(F.col("load_batch").isin(batches)).groupBy("seed_id")
             .agg(F.max_by(F.struct(*[c for c in products.columns if c != "seed_id"]),
                           F.col("load_batch")).alias("r"))
             .select("seed_id", "r.*"))
    products_live = prods.select(
        "seed_id", "name", F.col("pn").alias("code"), "category", "structure", "unit",
        "parent_seed_id", active(STAGED).alias("active_flag"), F.lit(1).cast("long").alias("version"),
        F.col("load_batch").alias("source_batch"))
    org_ids = organization_ids(accounts, crosswalk)
    tags = persons.select(F.col("seed_id").alias("person_seed_id"), "source_batch")
    return {
        "organizations": orgs,
        "persons": persons,
        "person_emails": extract_emails(people, None).join(tags, "person_seed_id"),
        "person_phones": unpivot_phones(people, None, STAGED).join(tags, "person_seed_id"),
        "person_organizations": link_memberships(people, org_ids, None).join(tags, "person_seed_id"),
        "products": products_live,
    }


def preview_promotion(accounts: DataFrame, crosswalk: DataFrame, batches: list[str]) -> DataFrame:
    """Organizations of the last of `batches`: new, changed or the same against those of the earlier ones.

    `batches` are in order of loading. `fields` names the columns that differ.
    Rows without a seed_id are left out.
    """
    if not batches:
        raise ValueError("no staged batches")
    enrichment = merge_crosswalk(crosswalk)
    after = promote_organizations(accounts, crosswalk, batches[-1], enrichment).where("seed_id IS NOT NULL")
    # each earlier batch promotes the crosswalk's new accounts again, so they count for the newest of them
    before = after.limit(0)
    if batches[:-1]:
        number = F.create_map(*[F.lit(x) for i, b in enumerate(batches[:-1]) for x in (b, i)])
        earlier = accounts.withColumn("_number", F.try_element_at(number, F.col("load_batch"))).where("_number IS NOT NULL")
        adds = union_new_accounts(accounts.limit(0), crosswalk, batches[-2]).withColumn("_number", F.lit(len(batches) - 2))
        staged = keep_latest_account(earlier.unionByName(adds, allowMissingColumns=True), ("_number", "seed_id"))
        newest = staged.groupBy("seed_id").agg(F.max_by(F.struct(*[c for c in staged.columns if c != "seed_id"]), "_number").alias("r"))
        before = organization_rows(newest.select("seed_id", "r.*"), enrichment, batches[-2])
    columns = sorted(c for c in after.columns if c not in ("seed_id", "source_batch"))
    old = before.select("seed_id", F.struct(*columns).alias("old"))
    fields = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns]))
    none = F.array().cast("array<string>")
    return after.join(old, "seed_id", "left").select("seed_id", F.col("old").isNull().alias("new"), fields.alias("fields")).select(
        "seed_id", F.when(F.col("new"), F.lit("new")).when(F.size("fields") > 0, F.lit("changed")).otherwise(F.lit("same")).alias("change"),
        F.when(F.col("new"), none).otherwise(F.col("fields")).alias("fields"))


CHILD_TABLES = ["person_emails", "person_phones", "person_organizations"]


def replaced_rows(live: Mapping[str, DataFrame], promoted: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Live rows that promoting a batch replaces.

    A promoted seed_id replaces its earlier row, and a promoted person's emails,
    phones and memberships replace the earlier ones.
    """
    people = promoted["persons"].select(F.col("seed_id").alias("person_seed_id"))
    return {name: live[name].join(people, "person_seed_id", "left_semi") if name in CHILD_TABLES else
            live[name].join(new.select("seed_id"), "seed_id", "left_semi") for name, new in promoted.items()}


def next_live_tables(live: Mapping[str, DataFrame], promoted: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The live tables after promoting one batch into them: `replaced_rows` go, every other row stays."""
    people = promoted["persons"].select(F.col("seed_id").alias("person_seed_id"))
    out = {}
    for name, new in promoted.items():
        stays = live[name].join(people, "person_seed_id", "left_anti") if name in CHILD_TABLES else \
            live[name].join(new.select("seed_id"), "seed_id", "left_anti")
        out[name] = stays.unionByName(new)
    return out


def rolled_back_rows(live: Mapping[str, DataFrame], batch: str) -> dict[str, DataFrame]:
    """Live rows that go with one batch: its organizations, persons and products, and these persons' child rows."""
    out = {t: live[t].where(F.col("source_batch").eqNullSafe(F.lit(batch))) for t in ("organizations", "persons", "products")}
    gone = out["persons"].select(F.col("seed_id").alias("person_seed_id"))
    return out | {t: live[t].join(gone, "person_seed_id", "left_semi") for t in CHILD_TABLES}


def rollback(live: Mapping[str, DataFrame], batch: str, persons: DataFrame | None = None) -> dict[str, DataFrame]:
    """Live tables without `rolled_back_rows`. `persons` are the batch's, if `live` may lack them. NULL batches stay."""
    keep = ~F.col("source_batch").eqNullSafe(F.lit(batch))
    gone = (live["persons"].where(~keep) if persons is None else persons).select(F.col("seed_id").alias("person_seed_id"))
    out = {t: live[t].where(keep) for t in ("organizations", "persons", "products")}
    for t in CHILD_TABLES:
        out[t] = live[t].join(gone, "person_seed_id", "left_anti")
    return out


def table_deltas(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """(table, removed, remaining) for each table, from row counts before and after."""
    parts = []
    for name in before:
        b = before[name].agg(F.count(F.lit(1)).alias("b"))
        a = after[name].agg(F.count(F.lit(1)).alias("a"))
        parts.append(attach_scalar_row(b, a).select(
            F.lit(name).alias("table"), (F.col("b") - F.col("a")).alias("removed"),
            F.col("a").alias("remaining")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
