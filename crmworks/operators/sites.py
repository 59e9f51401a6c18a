"""Opportunities and account sites: linking, roll-ups, the account grid, merges and deletes.

Linking tries three tiers of equi-joins on normalised keys (site id, account
name or alias plus city, exact location) and keeps the best tier per record;
no record is compared with every account. Deleting an account with all its
descendants looks up the lines of parents, twice as far in every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmworks.session import cut_lineage

from crmworks.functions.columns import numeric_text, parse_stamp, present, strip_space
from crmworks.operators.common import global_row_number
from crmworks.operators.directory import account_parents, directory


def _norm(c: Column) -> Column:
    return F.lower(strip_space(c))


def link_opportunities_to_sites(docs: DataFrame, accounts: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Each record's site by id, then alias plus city, then location; else 'review'.

    One pass over the accounts emits every (tier, key) an account answers to:
    its id, each of its names and aliases with its city, and its location.
    Each record emits its three keys, and one equi-join on (tier, key) finds
    all candidate sites; the best tier, then the smallest seed_id, wins.
    """
    aliases = enrichment.select("seed_id", F.split(F.col("acct_match"), "\n").alias("aliases"))
    acc = directory(accounts).select("seed_id", "name", "city", "state", "country").join(aliases, "seed_id", "left")
    place = F.when(present("state"), F.trim("state")).otherwise(F.trim("country"))
    city = _norm(F.col("city"))
    names = F.filter(F.concat(F.array(F.col("name")), F.coalesce(F.col("aliases"), F.array().cast("array<string>"))),
                     lambda x: x.isNotNull())
    name_keys = F.transform(names, lambda n: F.struct(F.lit(2).alias("t"),
                                                      F.concat(_norm(n), F.lit("\u0001"), city).alias("key")))
    keys = F.concat(
        F.array(F.struct(F.lit(1).alias("t"), _norm(F.col("seed_id")).alias("key")),
                F.struct(F.lit(3).alias("t"), _norm(F.concat(F.trim("city"), F.lit(", "), place)).alias("key"))),
        F.when(city.isNotNull(), name_keys).otherwise(F.array().cast("array<struct<t:int,key:string>>")))
    # Within a tier the smallest seed_id wins, so each key keeps only its best site:
    # the join below is key-to-one however many accounts share a name or place.
    site_keys = (acc.select("seed_id", F.col("city").alias("site_city"), F.col("country").alias("site_country"),
                            F.inline(keys))
                 .where(F.col("key").isNotNull())
                 .groupBy("t", "key").agg(F.min(F.struct("seed_id", "site_city", "site_country")).alias("s"))
                 .select("t", "key", "s.seed_id", "s.site_city", "s.site_country"))
    doc_keys = docs.select("ord", F.inline(F.array(
        F.struct(F.lit(1).alias("t"), _norm(F.get_json_object("extra", "$.siteId")).alias("key")),
        F.struct(F.lit(2).alias("t"), F.concat(_norm(F.col("acct")), F.lit("\u0001"), _norm(F.col("city"))).alias("key")),
        F.struct(F.lit(3).alias("t"), _norm(F.col("loc")).alias("key"))))).where(F.col("key").isNotNull())
    best = (doc_keys.join(site_keys, ["t", "key"])
            .groupBy("ord").agg(F.min(F.struct("t", "seed_id", "site_city", "site_country")).alias("b")))
    tiers = F.create_map(F.lit(1), F.lit("id"), F.lit(2), F.lit("alias_city"), F.lit(3), F.lit("location"))
    return (docs.select("ord", "id").join(best, "ord", "left")
            .select("ord", "id", F.col("b.seed_id").alias("site_seed_id"),
                    F.coalesce(F.try_element_at(tiers, F.col("b.t")), F.lit("review")).alias("tier"),
                    F.col("b.site_city").alias("site_city"), F.col("b.site_country").alias("site_country")))


def needs_attention(docs: DataFrame, links: DataFrame, familiarity: DataFrame) -> DataFrame:
    """Open opportunities without an owner, without a site, or whose site has no visit that still counts.

    `docs` has ord, id, lead, status and val; `familiarity` has one score for each
    site. Rows are numbered by value, largest first.
    """
    seen = familiarity.where("score > 0").select("site_seed_id", F.lit(True).alias("visited")).distinct()
    rows = docs.where(F.col("status") == F.lit("O")).join(links.select("ord", "site_seed_id"), "ord").join(seen, "site_seed_id", "left")
    site = F.col("site_seed_id")
    reasons = F.array_compact(F.array(
        F.when(F.coalesce(F.length(strip_space("lead")), F.lit(0)) == 0, F.lit("no_owner")), F.when(site.isNull(), F.lit("no_site")),
        F.when(site.isNotNull() & F.col("visited").isNull(), F.lit("not_visited"))))
    listed = rows.select("ord", "id", reasons.alias("reasons"), "site_seed_id", F.coalesce("val", F.lit(0.0)).alias("val")).where(F.size("reasons") > 0)
    return global_row_number(listed, [F.col("val").desc(), F.col("ord")], "position")


def parent_account_rollup(links: DataFrame, docs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Value, weighted value and blended probability per parent account and per site."""
    parents = account_parents(accounts)
    known = parents.select(F.col("seed_id").alias("parent"), F.lit(True).alias("known"))
    p = parents.join(known, "parent", "left").select(
        F.col("seed_id").alias("site_seed_id"),
        F.when(F.col("known"), F.col("parent")).otherwise(F.col("seed_id")).alias("parent_seed_id"))
    linked = (links.where(F.col("site_seed_id").isNotNull()).select("ord", "site_seed_id")
              .join(docs.select("ord", "val", "prob"), "ord").join(p, "site_seed_id"))
    v = F.coalesce(F.col("val"), F.lit(0.0))
    w = v * F.coalesce(F.col("prob"), F.lit(0.0))
    agg = (linked.rollup("parent_seed_id", "site_seed_id")
           .agg(F.count(F.lit(1)).alias("count"), F.sum(v).alias("total_value"), F.sum(w).alias("weighted_value"),
                F.grouping_id().alias("g")))
    return (agg.where(F.col("g") < 3)
            .select("parent_seed_id", F.when(F.col("g") == 0, F.col("site_seed_id")).alias("site_seed_id"),
                    F.when(F.col("g") == 0, F.lit("site")).otherwise(F.lit("parent")).alias("level"),
                    "count", "total_value", "weighted_value",
                    F.when(F.col("total_value") != 0, F.col("weighted_value") / F.col("total_value"))
                    .alias("blended_prob")))


def account_grid(accounts: DataFrame, contacts: DataFrame, links: DataFrame, account_type: str | None = None,
                 active: bool | None = None) -> DataFrame:
    d = directory(accounts)
    parent_names = d.select(F.col("seed_id").alias("parent_seed_id"), F.col("name").alias("parent_name"))
    opps = links.where(F.col("site_seed_id").isNotNull()).groupBy(F.col("site_seed_id").alias("seed_id")) \
        .agg(F.count(F.lit(1)).alias("opp_count"))
    primary = (contacts.where(F.col("matched_account_seed_id").isNotNull())
               .groupBy(F.col("matched_account_seed_id").alias("seed_id"))
               .agg(F.min_by("full_name", "seed_id").alias("primary_contact")))
    last = accounts.groupBy("seed_id").agg(F.max(parse_stamp("modified_on")).alias("last_update"))
    g = d
    if account_type is not None:
        g = g.where(F.col("account_type") == F.lit(account_type))
    if active is not None:
        g = g.where(F.coalesce(F.col("status") == F.lit("Active"), F.lit(False)) == F.lit(active))
    # Most accounts have no parent; they are set aside, so that NULL is no hot join key.
    named = (g.where("parent_seed_id IS NOT NULL").join(parent_names, "parent_seed_id", "left")
             .unionByName(g.where("parent_seed_id IS NULL"), allowMissingColumns=True))
    return (named.join(opps, "seed_id", "left")
            .join(primary, "seed_id", "left").join(last, "seed_id", "left")
            .select("seed_id", "name", "account_type", "parent_name",
                    F.coalesce("opp_count", F.lit(0)).cast("long").alias("opp_count"), "primary_contact",
                    "last_update"))


def account_overview(accounts: DataFrame, contacts: DataFrame, docs: DataFrame, links: DataFrame, quotes: DataFrame,
                     totals: DataFrame, visits: DataFrame) -> DataFrame:
    """One line per account: contacts, opportunities, quotes and visits of its own.

    Every source is summed up per account before it is joined, so repeated
    account or contact rows count nothing twice.
    """
    people = contacts.where("matched_account_seed_id IS NOT NULL").groupBy(F.col("matched_account_seed_id").alias("seed_id")) \
        .agg(F.count_distinct("seed_id").alias("contacts"))
    value = F.coalesce(F.col("val"), F.lit(0.0))
    deals = (docs.select("ord", "status", "val").join(links.where("site_seed_id IS NOT NULL").select("ord", "site_seed_id"), "ord")
             .groupBy(F.col("site_seed_id").alias("seed_id"))
             .agg(F.count_if(F.col("status") == "O").alias("open_count"), F.sum(F.when(F.col("status") == "O", value)).alias("open_value"),
                  F.sum(F.when(F.col("status") == "W", value)).alias("won_value")))
    offers = (quotes.where("customer_org_seed_id IS NOT NULL").select("id", "customer_org_seed_id", "status").join(totals.select("id", "total"), "id")
              .groupBy(F.col("customer_org_seed_id").alias("seed_id"))
              .agg(F.count(F.lit(1)).alias("quotes"), F.sum(F.when(F.col("status") == "Accepted", F.col("total"))).alias("accepted_total")))
    seen = visits.where("site_seed_id IS NOT NULL").groupBy(F.col("site_seed_id").alias("seed_id")) \
        .agg(F.count(F.lit(1)).alias("visits"), F.max("date").alias("last_visit"))
    out = accounts.select("seed_id").distinct()
    for part in (people, deals, offers, seen):
        out = out.join(part, "seed_id", "left")
    none = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return out.select("seed_id", none("contacts", "long"), none("open_count", "long"), none("open_value", "double"), none("won_value", "double"),
                      none("quotes", "long"), none("accepted_total", "decimal(28,4)"), none("visits", "long"), "last_visit")


def merge_accounts(clusters: DataFrame, accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Effects of folding each duplicate into its cluster's survivor: reparent, relink, remove."""
    pairs = (clusters.where(F.col("seed_id") != F.col("cluster_id"))
             .select(F.col("seed_id").alias("dup"), F.col("cluster_id").alias("survivor")))
    dups = pairs.select(F.col("dup").alias("survivor"))
    valid = pairs.join(dups, "survivor", "left_anti")
    parents = account_parents(accounts).where(F.col("parent").isNotNull())
    reparent = parents.join(valid, parents["parent"] == valid["dup"]).select(
        F.lit("reparent").alias("action"), F.col("seed_id").alias("id"), F.col("dup").alias("old_ref"),
        F.col("survivor").alias("new_ref"))
    relink = links.join(valid, links["site_seed_id"] == valid["dup"]).select(
        F.lit("relink").alias("action"), F.col("ord").cast("string").alias("id"), F.col("dup").alias("old_ref"),
        F.col("survivor").alias("new_ref"))
    remove = valid.select(F.lit("remove").alias("action"), F.col("dup").alias("id"),
                          F.col("survivor").alias("old_ref"), F.lit(None).cast("string").alias("new_ref"))
    return reparent.unionByName(relink).unionByName(remove)


def descendants(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """(seed_id, depth): the roots (depth 0) and everything below them, with the fewest steps down to it.

    `edges` has each account once for each of its parents. Every account looks up
    its line of single parents for the first stop, a root or an account with
    several parents, and doubles its reach in each round, so that rounds grow
    with the logarithm of the depth. Once a round finds no new stop, as in a
    cycle without one, no later round does. Depths then pass along the few
    accounts with several parents.
    """
    depths = cut_lineage(roots.select("seed_id", F.lit(0).cast("long").alias("depth")).distinct())
    parents = edges.where("seed_id IS NOT NULL AND parent IS NOT NULL").join(depths, "seed_id", "left_anti") \
        .groupBy("seed_id").agg(F.count_distinct("parent").alias("n"), F.min("parent").alias("up"))
    parents = cut_lineage(parents)
    forks = parents.where("n > 1").select("seed_id")
    found = depths.select("seed_id").unionByName(forks).select("seed_id", F.col("seed_id").alias("stop"), F.lit(0).cast("long").alias("steps"))
    open_lines = parents.where("n = 1").select("seed_id", "up")
    reach = 1
    while True:
        above = found.unionByName(open_lines, allowMissingColumns=True).withColumnsRenamed({"up": "next", "seed_id": "up"})
        moved = cut_lineage(open_lines.join(above, "up").select(
            "seed_id", F.col("next").alias("up"), "stop", (F.col("steps") + reach).alias("steps")))
        new = moved.where("stop IS NOT NULL").drop("up")
        if new.isEmpty():
            break
        found, open_lines, reach = found.unionByName(new), moved.where("stop IS NULL").select("seed_id", "up"), 2 * reach

    stops = found.withColumnRenamed("seed_id", "parent")
    ways = cut_lineage(edges.join(forks, "seed_id", "left_semi").join(stops, "parent")
                       .groupBy("seed_id", "stop").agg((F.min("steps") + 1).alias("steps")))
    newest = depths
    while True:
        offers = ways.join(newest.withColumnRenamed("seed_id", "stop"), "stop").groupBy("seed_id").agg(F.min(F.col("depth") + F.col("steps")).alias("depth"))
        newest = cut_lineage(offers.join(depths.withColumnRenamed("depth", "known"), "seed_id", "left")
                             .where("known IS NULL OR depth < known").select("seed_id", "depth"))
        if newest.isEmpty():
            break
        depths = cut_lineage(depths.unionByName(newest).groupBy("seed_id").agg(F.min("depth").alias("depth")))
    return found.join(depths.withColumnRenamed("seed_id", "stop"), "stop").select("seed_id", (F.col("depth") + F.col("steps")).alias("depth"))


def delete_accounts(accounts: DataFrame, links: DataFrame, ids: DataFrame) -> DataFrame:
    """Deleted accounts with their depth, and the records that lose their site."""
    known = accounts.select("seed_id").where(F.col("seed_id").isNotNull()).distinct()
    roots = ids.select("seed_id").join(known, "seed_id", "left_semi")
    edges = (accounts.where(F.col("parent_seed_id").isNotNull())
             .select("seed_id", F.col("parent_seed_id").alias("parent")).distinct())
    gone = descendants(edges, roots)
    accts = gone.select(F.lit("account").alias("kind"), F.col("seed_id").alias("id"), "depth")
    unlinked = (links.join(gone.select(F.col("seed_id").alias("site_seed_id")), "site_seed_id", "left_semi")
                .select(F.lit("opportunity").alias("kind"), F.col("ord").cast("string").alias("id"),
                        F.lit(None).cast("long").alias("depth")))
    return accts.unionByName(unlinked)


def resolve_addresses(accounts: DataFrame, roots: DataFrame) -> DataFrame:
    """Bill-to is the account's top-level parent (NULL inside a cycle); ship-to is the
    account itself when it has a street, else its bill-to."""
    d = directory(accounts).select("seed_id", "street1", "city", "postal_code", "country")
    own = present("street1")
    r = roots.select("seed_id", "root_seed_id", "cyclic")
    addr = d.select(F.col("seed_id").alias("root_seed_id"), F.col("street1").alias("bill_street"),
                    F.col("city").alias("bill_city"), F.col("country").alias("bill_country"))
    j = d.join(r, "seed_id", "left").join(addr, "root_seed_id", "left")
    bill = F.when(~F.coalesce(F.col("cyclic"), F.lit(False)), F.col("root_seed_id"))
    return j.select(
        "seed_id", bill.alias("bill_to_seed_id"),
        F.when(own, F.col("seed_id")).otherwise(bill).alias("ship_to_seed_id"),
        F.when(own, F.lit("own")).when(bill.isNotNull(), F.lit("bill_to")).alias("ship_rule"),
        F.when(bill.isNotNull(), F.col("bill_street")).alias("bill_street"),
        F.when(own, F.col("street1")).otherwise(F.when(bill.isNotNull(), F.col("bill_street"))).alias("ship_street"))


def address_key(street: Column, city: Column, state: Column, postal: Column, country: Column) -> Column:
    """Normalised address 'street, city, state postal, country' in lower case; NULL without a street."""
    def clean(*parts: Column) -> Column:
        text = F.concat_ws(" ", *[F.when(F.length(strip_space(p)) > 0, p) for p in parts])
        text = strip_space(F.regexp_replace(F.lower(text), r"\s+", " "))
        return F.when(F.length(text) > 0, text)

    return F.when(clean(street).isNotNull(), F.concat_ws(", ", clean(street), clean(city), clean(state, postal), clean(country)))


def latest_lookups(cache: DataFrame) -> DataFrame:
    """The newest lookup of each address that found coordinates: (address_key, lat, lon)."""
    return (cache.where("lat IS NOT NULL AND lon IS NOT NULL").groupBy("address_key")
            .agg(F.max_by(F.struct("lat", "lon"), F.struct("fetched_at", "ord")).alias("found"))
            .select("address_key", "found.lat", "found.lon"))


def geocode_from_cache(orgs: DataFrame, cache: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill missing coordinates from the cache by address key; plant coordinates are never changed.

    Returns the organizations (with geo_source 'geocoded' where filled) and the
    addresses that missed the cache.
    """
    o = orgs.withColumn("address_key", address_key(*[F.col(c) for c in ("street", "city", "state", "postal_code", "country")]))
    c = cache.select("address_key", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    j = o.join(c, "address_key", "left")
    fill = F.col("lat").isNull() & ~F.coalesce(F.col("geo_source") == F.lit("plant"), F.lit(False)) \
        & F.col("c_lat").isNotNull()
    filled = j.select(
        *[c for c in orgs.columns if c not in ("lat", "lon", "geo_source")],
        F.when(fill, F.col("c_lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(fill, F.col("c_lon")).otherwise(F.col("lon")).alias("lon"),
        F.when(fill, F.lit("geocoded")).otherwise(F.col("geo_source")).alias("geo_source"),
        "address_key")
    misses = (j.where(F.col("lat").isNull() & F.col("c_lat").isNull() & F.col("address_key").isNotNull())
              .select("address_key").distinct())
    return filled, misses


def import_placemarks(placemarks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Map placemarks as new top-level accounts, skipping names that already exist.

    `placemarks` has ord, folders (outermost first), name and coordinates
    ('lon,lat[,altitude]'). The innermost folder 'Current Customers' or
    'Potential Customers' gives the customer status, else it is NULL. Names and
    folders compare trimmed and ignoring case, and a name placed twice is
    imported once (its first placemark in file order). Coordinates that are no
    two numbers are NULL.
    """
    existing = accounts.where(F.col("name").isNotNull()).select(_norm(F.col("name")).alias("nk")).distinct()
    p = placemarks.withColumn("nk", _norm(F.col("name"))).where(present("nk"))
    first = (p.groupBy("nk").agg(F.min_by(F.struct("ord", "folders", "name", "coordinates"), "ord").alias("m"))
             .join(existing, "nk", "left_anti"))
    known = F.filter(F.transform("m.folders", _norm), lambda f: f.isin("current customers", "potential customers"))
    numbers = F.split(F.col("m.coordinates"), ",")
    lon, lat = numeric_text(F.get(numbers, F.lit(0))), numeric_text(F.get(numbers, F.lit(1)))
    placed = lon.isNotNull() & lat.isNotNull()
    return first.select(F.col("m.ord").alias("ord"), strip_space(F.col("m.name")).alias("name"),
                        F.split(F.get(known, F.size(known) - 1), " ")[0].alias("customer_status"),
                        F.when(placed, lat).alias("lat"), F.when(placed, lon).alias("lon"),
                        F.lit(None).cast("string").alias("parent_seed_id"))


def read_placemarks(spark, path: str) -> DataFrame:
    """Placemarks of KML files whose folders are not nested: ord, folders, name and coordinates."""
    folders = spark.read.format("xml").option("rowTag", "Folder").load(path)
    marks = folders.select(F.array("name").alias("folders"), F.posexplode("Placemark").alias("ord", "p"))
    return marks.select("ord", "folders", F.col("p.name").alias("name"),
                        F.col("p.Point.coordinates").cast("string").alias("coordinates"))
