"""Jobs linking opportunities to account sites and acting on account structure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.operators import collections as co
from crmworks.operators import directory as dirops
from crmworks.operators import ingest as ing
from crmworks.operators import quotes as qo
from crmworks.operators import sites as so
from crmworks.sources.tables import Tables


def _links(t: Tables) -> DataFrame:
    return so.link_opportunities_to_sites(t.opportunities(["ord", "id", "acct", "city", "loc", "extra"]),
                                          t.accounts(), ing.merge_crosswalk(t.crosswalk()))


def link_opportunities_to_sites(spark: SparkSession, base: str) -> DataFrame:
    return _links(Tables(spark, base))


def parent_account_rollup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return so.parent_account_rollup(_links(t), t.opportunities(["ord", "val", "prob"]),
                                    t.accounts(["seed_id", "parent_seed_id"]))


def account_grid(spark: SparkSession, base: str, account_type: str | None = None,
                 active: bool | None = None) -> DataFrame:
    t = Tables(spark, base)
    return so.account_grid(t.accounts(), t.contacts(["seed_id", "full_name", "matched_account_seed_id"]),
                           _links(t), account_type, active)


def account_overview(spark: SparkSession, base: str) -> DataFrame:
    """Contacts, opportunities, quotes and visits of every account."""
    t = Tables(spark, base)
    quotes = t.quotes()
    return so.account_overview(
        t.accounts(["seed_id"]), t.contacts(["seed_id", "matched_account_seed_id"]), t.opportunities(["ord", "status", "val"]), _links(t),
        quotes, qo.quote_totals(quotes, t.quote_lines(["quote_id", "qty", "unit_price"])),
        co.import_visits(t.store(), t.accounts(["seed_id", "name"])))


def needs_attention(spark: SparkSession, base: str, day: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Open opportunities that nobody owns, that have no site, or whose site nobody visited in the year before `day`."""
    t = Tables(spark, base)
    links = _links(t)
    current = co.apply_collection_changes(t.store())[0]
    return so.needs_attention(t.opportunities(["ord", "id", "lead", "status", "val"]), links,
                              co.site_familiarity(current, t.accounts(["seed_id"]), [day]))


def merge_accounts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    clusters = dirops.duplicate_account_clusters(t.accounts(["seed_id", "name", "website"]))
    return so.merge_accounts(clusters, t.accounts(["seed_id", "parent_seed_id"]), _links(t))


def delete_accounts(spark: SparkSession, base: str, ids: list[str] | None = None) -> DataFrame:
    """Delete the given accounts (by default every competitor account) with all descendants."""
    t = Tables(spark, base)
    if ids is None:
        wanted = dirops.directory(t.accounts()).where(F.col("account_type") == F.lit("competitor")).select("seed_id")
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "seed_id string")
    return so.delete_accounts(t.accounts(["seed_id", "parent_seed_id"]), _links(t), wanted)


def resolve_addresses(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    roots = dirops.hierarchy_roots(t.accounts(["seed_id", "parent_seed_id"]))
    return so.resolve_addresses(t.accounts(), roots)


def geocode_from_cache(spark: SparkSession, base: str) -> DataFrame:
    """Fill coordinates of organizations without any from the addresses looked up so far."""
    t = Tables(spark, base)
    kept = dirops.directory(t.accounts())
    enrich = ing.merge_crosswalk(t.crosswalk()).select("seed_id", "lat", "lon", "geo_source")
    orgs = kept.select("seed_id", F.col("street1").alias("street"), "city", "state", "postal_code", "country") \
        .join(enrich, "seed_id", "left")
    filled, _misses = so.geocode_from_cache(orgs, so.latest_lookups(t.read("geocode_cache")))
    return filled.select("seed_id", "address_key", "lat", "lon", "geo_source")


def import_placemarks(spark: SparkSession, base: str) -> DataFrame:
    """New top-level accounts from the places of an imported map."""
    t = Tables(spark, base)
    return so.import_placemarks(t.read("placemarks"), t.accounts(["name"]))
