"""The account, contact and product directory: search, lookup and structure.

The directory holds one account per seed_id, the row a promotion would keep.
Lookups that a naive version answers with nested loops (substring and prefix
matching, parent chains, duplicate clusters) are rewritten as equi-joins on
exploded keys and as iterative joins that double their reach each round, so
work grows with the data, not with the product of two tables.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmworks.session import cut_lineage

from crmworks.functions.columns import (
    contains_ci, email_domain, empty_to_null, normalized_name, present, strip_space, website_host,
)
from crmworks.operators.common import attach_scalar_row, clamp
from crmworks.operators.ingest import keep_latest_account

SEARCHED_ACCOUNT_FIELDS = ["name", "formal_name", "city", "website", "parent_account_name"]
SEARCHED_CONTACT_FIELDS = ["full_name", "email", "job_title"]
SEARCHED_PRODUCT_FIELDS = ["name", "pn", "category"]


def directory(accounts: DataFrame) -> DataFrame:
    return keep_latest_account(accounts)


def _page(matched: DataFrame, order: str, limit: int | None, cols: list[Column]) -> DataFrame:
    n = clamp(limit, 25, 1, 200)
    page = matched.orderBy(order).limit(n).select(*cols)
    count = matched.agg(F.count(F.lit(1)).alias("count"))
    return attach_scalar_row(page, count)


def search_accounts(accounts: DataFrame, query: str | None = None, account_type: str | None = None,
                    country: str | None = None, state: str | None = None,
                    limit: int | None = None) -> DataFrame:
    d = directory(accounts)
    cond = F.lit(True)
    if query:
        cond = cond & reduce(or_, [contains_ci(f, query) for f in SEARCHED_ACCOUNT_FIELDS])
    if account_type:
        cond = cond & F.coalesce(F.col("account_type") == F.lit(account_type), F.lit(False))
    if country:
        cond = cond & contains_ci("country", country)
    if state:
        cond = cond & contains_ci("state", state)
    cols = [F.col("seed_id"), F.col("name")] + [
        empty_to_null(c).alias(c) for c in ("formal_name", "account_type", "city", "state", "country",
                                             "website")] + [empty_to_null("parent_account_name").alias("parent")]
    return _page(d.where(cond), "seed_id", limit, cols)


def search_contacts(contacts: DataFrame, query: str | None = None, account: str | None = None,
                    limit: int | None = None) -> DataFrame:
    c = contacts.dropDuplicates(["seed_id"])
    cond = F.lit(True)
    if query:
        cond = cond & reduce(or_, [contains_ci(f, query) for f in SEARCHED_CONTACT_FIELDS])
    if account:
        cond = cond & (contains_ci("matched_account", account) | contains_ci("company_name_raw", account))
    company = F.when(present("matched_account"), F.col("matched_account")).otherwise(F.col("company_name_raw"))
    cols = [F.col("seed_id")] + [empty_to_null(x).alias(x) for x in (
        "full_name", "job_title", "email", "business_phone", "mobile_phone")] + [
        empty_to_null(company).alias("company"),
        empty_to_null("matched_account_seed_id").alias("matched_account_seed_id")]
    return _page(c.where(cond), "seed_id", limit, cols)


def search_products(products: DataFrame, query: str | None = None, category: str | None = None,
                    limit: int | None = None) -> DataFrame:
    cond = F.lit(True)
    if query:
        cond = cond & reduce(or_, [contains_ci(f, query) for f in SEARCHED_PRODUCT_FIELDS])
    if category:
        cond = cond & contains_ci("category", category)
    cols = [F.col("seed_id")] + [empty_to_null(x).alias(x) for x in ("pn", "name", "category", "structure")] + [
        F.col("price"), empty_to_null("status").alias("status")]
    return _page(products.where(cond), "seed_id", limit, cols)


def _first_containing(lookups: DataFrame, texts: DataFrame) -> DataFrame:
    """Smallest seed_id with a text that contains the lookup, ignoring case; lookups without one are left out.

    Equal texts are read once. Each is cut into all its windows that are as long
    as some lookup, so that a match is an equality: work grows with the texts,
    however many of them share a fragment with many lookups.
    """
    lk = lookups.select("lookup", F.lower("lookup").alias("l")).where(F.length("l") > 0)
    # few bytes grow into many windows, so the texts are dealt to all tasks
    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = texts.select(F.lower("text").alias("t"), "seed_id").repartition(n, "t").groupBy("t").agg(F.min("seed_id").alias("seed_id")).where(F.length("t") > 0)
    sizes = lk.agg(F.collect_set(F.length("l")).alias("sizes"))
    sized = attach_scalar_row(t, sizes).select("t", "seed_id", F.explode(F.filter("sizes", lambda n: n <= F.length("t"))).alias("n"))
    at = F.explode(F.sequence(F.lit(1), F.length("t") - F.col("n") + 1))
    windows = sized.select("t", "seed_id", "n", at.alias("at")).select(F.substring("t", F.col("at"), F.col("n")).alias("l"), "seed_id")
    # windows are many, though Spark takes them to be few, so they must not be broadcast
    return windows.join(lk.hint("merge"), "l").groupBy("lookup").agg(F.min("seed_id").alias("seed_id"))


def find_accounts(accounts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Resolve lookups (columns lookup, seed_id) by id, exact name, then substring.

    Within a tier the smallest seed_id wins; an empty lookup matches nothing.
    """
    d = directory(accounts).select("seed_id", "name", "formal_name")
    lk = lookups.select("lookup", F.col("seed_id").alias("want_id")).distinct()
    by_id = (lk.join(d.select(F.col("seed_id").alias("want_id"), "seed_id"), "want_id")
             .groupBy("lookup").agg(F.min("seed_id").alias("seed_id"))
             .select("lookup", "seed_id", F.lit(1).alias("tier_no")))
    named = lk.where(F.length("lookup") > 0).select("lookup", F.lower("lookup").alias("k"))
    first_by_name = d.groupBy(F.lower("name").alias("k")).agg(F.min("seed_id").alias("seed_id"))
    by_name = (named.join(first_by_name, "k")
               .groupBy("lookup").agg(F.min("seed_id").alias("seed_id"))
               .select("lookup", "seed_id", F.lit(2).alias("tier_no")))
    texts = d.select("seed_id", F.col("name").alias("text")).unionByName(
        d.select("seed_id", F.col("formal_name").alias("text")))
    # an earlier tier wins, so only lookups without a hit are searched for
    left = lk.select("lookup").distinct().join(by_id.unionByName(by_name), "lookup", "left_anti")
    by_sub = (_first_containing(left, texts)
              .select("lookup", "seed_id", F.lit(3).alias("tier_no")))
    hits = (by_id.unionByName(by_name).unionByName(by_sub)
            .groupBy("lookup").agg(F.min(F.struct("tier_no", "seed_id")).alias("h")))
    tiers = F.create_map(F.lit(1), F.lit("id"), F.lit(2), F.lit("name"), F.lit(3), F.lit("contains"))
    return (lk.select("lookup").distinct().join(hits, "lookup", "left")
            .select("lookup", F.col("h.seed_id").alias("seed_id"),
                    F.try_element_at(tiers, F.col("h.tier_no")).alias("tier"),
                    F.col("h").isNotNull().alias("found")))


def account_profiles(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each account with the sorted seed_ids of its direct children and contacts."""
    d = directory(accounts).select("seed_id", "name", "parent_seed_id")
    kids = (d.where(F.col("parent_seed_id").isNotNull())
            .groupBy(F.col("parent_seed_id").alias("seed_id"))
            .agg(F.array_sort(F.collect_list("seed_id")).alias("children")))
    people = (contacts.where(F.col("matched_account_seed_id").isNotNull())
              .select(F.col("matched_account_seed_id").alias("seed_id"), F.col("seed_id").alias("c"))
              .distinct().groupBy("seed_id").agg(F.array_sort(F.collect_list("c")).alias("contacts")))
    empty = F.array().cast("array<string>")
    return (d.join(kids, "seed_id", "left").join(people, "seed_id", "left")
            .select("seed_id", "name", F.coalesce("children", empty).alias("children"),
                    F.coalesce("contacts", empty).alias("contacts")))


def organization_contacts(memberships: DataFrame, contacts: DataFrame, top: int = 5) -> DataFrame:
    """First `top` members per organization by person seed_id (a per-group top-k)."""
    people = contacts.dropDuplicates(["seed_id"]).select(
        F.col("seed_id").alias("person_seed_id"), F.col("full_name").alias("name"), "job_title")
    w = Window.partitionBy("org_seed_id").orderBy("person_seed_id")
    ranked = (memberships.select("org_seed_id", "person_seed_id").distinct()
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top))
    return ranked.join(people, "person_seed_id", "left").select(
        "org_seed_id", F.col("rank").cast("int").alias("rank"), "person_seed_id", "name", "job_title")


def product_tree(products: DataFrame) -> DataFrame:
    fam = products.where(F.col("structure") == F.lit("Product Family")).select(
        F.col("seed_id").alias("family_seed_id"), F.col("name").alias("family_name"))
    items = products.where(F.col("structure") == F.lit("Product"))
    joined = items.join(fam, items["parent_seed_id"] == fam["family_seed_id"], "left")
    return joined.select(F.coalesce(F.col("category"), F.lit("")).alias("category"),
                         "family_seed_id", "family_name", "seed_id", "name")


def match_contacts(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Link contacts to accounts by exact name, formal name, then email domain."""
    c = contacts.dropDuplicates(["seed_id"]).select(
        "seed_id", F.lower(strip_space("company_name_raw")).alias("company"), email_domain("email").alias("domain"))
    a = accounts.select(F.col("seed_id").alias("account_seed_id"), F.lower(strip_space("name")).alias("n"),
                        F.lower(strip_space("formal_name")).alias("f"), website_host("website").alias("h"))

    def tier(key_c: str, key_a: str, no: int) -> DataFrame:
        left = c.where(F.col(key_c).isNotNull() & (F.col(key_c) != F.lit(""))).select("seed_id", F.col(key_c).alias("k"))
        right = (a.where(F.col(key_a).isNotNull() & (F.col(key_a) != F.lit("")))
                 .groupBy(F.col(key_a).alias("k")).agg(F.min("account_seed_id").alias("account_seed_id")))
        return (left.join(right, "k").groupBy("seed_id").agg(F.min("account_seed_id").alias("account_seed_id"))
                .withColumn("tier_no", F.lit(no)))

    hits = (tier("company", "n", 1).unionByName(tier("company", "f", 2)).unionByName(tier("domain", "h", 3))
            .groupBy("seed_id").agg(F.min(F.struct("tier_no", "account_seed_id")).alias("h")))
    names = F.create_map(F.lit(1), F.lit("exact"), F.lit(2), F.lit("formal_name"), F.lit(3), F.lit("domain_match"))
    return (c.select("seed_id").join(hits, "seed_id", "left")
            .select("seed_id", F.col("h.account_seed_id").alias("account_seed_id"),
                    F.coalesce(F.try_element_at(names, F.col("h.tier_no")), F.lit("no_company")).alias("match_type")))


def _prefixes(df: DataFrame, col: str, min_len: int) -> DataFrame:
    """One row per prefix of `col` with length min_len..len."""
    length = F.length(col)
    return (df.where(length >= F.lit(min_len))
            .select("*", F.explode(F.sequence(F.lit(min_len), length)).alias("_n"))
            .withColumn("prefix", F.expr(f"substring({col}, 1, _n)")).drop("_n"))


def resolve_account_aliases(docs: DataFrame, accounts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Which distinct pipeline account strings equal, or prefix-match, a known name or alias.

    Case-sensitive and untrimmed. Prefix matching explodes every prefix of the
    strings on each side and equi-joins them, so no string is compared with
    every other.
    """
    accts = docs.where(F.col("acct").isNotNull()).select("acct").distinct()
    names = accounts.select(F.col("name").alias("k")).unionByName(
        crosswalk.where(F.col("action") == F.lit("add")).select(F.col("name").alias("k")))
    aliases = crosswalk.where(present(F.col("carry.acctMatch"))).select(F.col("carry.acctMatch").alias("k"))
    known = names.unionByName(aliases).where(F.col("k").isNotNull()).distinct()
    exact = accts.join(known.select(F.col("k").alias("acct")), "acct", "left_semi").withColumn("how_no", F.lit(1))
    alias_set = aliases.distinct()
    # alias is a prefix of the account string
    a1 = (_prefixes(accts, "acct", 1).join(alias_set.select(F.col("k").alias("prefix")), "prefix", "left_semi")
          .select("acct").distinct())
    # the account string is a prefix of an alias (the empty string prefixes every alias)
    a2 = (accts.join(_prefixes(alias_set, "k", 0).select(F.col("prefix").alias("acct")).distinct(), "acct",
                     "left_semi"))
    prefix = a1.unionByName(a2).distinct().withColumn("how_no", F.lit(2))
    hows = exact.unionByName(prefix).groupBy("acct").agg(F.min("how_no").alias("how_no"))
    res = accts.join(hows, "acct", "left").select(
        "acct", F.col("how_no").isNotNull().alias("resolved"),
        F.when(F.col("how_no") == 1, F.lit("exact")).when(F.col("how_no") == 2, F.lit("prefix")).alias("how"))
    stats = res.agg(F.count_if("resolved").alias("covered"), F.count(F.lit(1)).alias("total"))
    return attach_scalar_row(res, stats)


def account_parents(accounts: DataFrame) -> DataFrame:
    """(seed_id, parent) with parent = smallest non-NULL parent_seed_id of its rows."""
    return accounts.where(F.col("seed_id").isNotNull()).groupBy("seed_id").agg(
        F.min("parent_seed_id").alias("parent"))


def hierarchy_roots(accounts: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Top-level parent, depth, broken and cyclic flags for every account.

    Pointer jumping: each node keeps the furthest ancestor found and the steps
    to it; every round replaces it with that ancestor's furthest ancestor, so
    chains of depth D resolve in about log2(D) rounds. Nodes that never reach
    a root lie on, or lead into, a cycle. Each round reads the previous one
    twice, so the state is checkpointed every round to keep the plan flat.
    """
    parents = account_parents(accounts)
    ids = parents.select(F.col("seed_id").alias("parent"), F.lit(True).alias("parent_known"))
    p = parents.join(ids, "parent", "left")
    # A step to a known parent; a node without one (or with an unknown one) is a root.
    state = p.select(
        "seed_id",
        F.when(F.col("parent_known"), F.col("parent")).otherwise(F.col("seed_id")).alias("anc"),
        F.when(F.col("parent_known"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("d"),
        F.coalesce(~F.col("parent_known"), F.lit(True)).alias("done"),
        (F.col("parent").isNotNull() & F.col("parent_known").isNull()).alias("broken_here"),
    )
    roots = state.where("done").select("seed_id", "broken_here")
    done_before = -1
    rnd = 0
    while True:
        rnd += 1
        # Only unresolved accounts look further, so an account with many resolved children is no hot key.
        resolved = state.where("done")
        nxt = state.where(~F.col("done")).join(
            state.select(F.col("seed_id").alias("anc"), F.col("anc").alias("anc2"), F.col("d").alias("d2"),
                         F.col("done").alias("done2")), "anc", "left")
        state = resolved.unionByName(nxt.select(
            "seed_id", F.col("anc2").alias("anc"), (F.col("d") + F.col("d2")).alias("d"), F.col("done2").alias("done"),
            "broken_here"))
        previous = state
        state = cut_lineage(state) if rnd % checkpoint_every == 0 else state.persist()
        done_now = state.where("done").count()
        previous.unpersist()
        if done_now == done_before:
            break
        done_before = done_now
    info = roots.select(F.col("seed_id").alias("anc"), F.col("broken_here").alias("broken"))
    return state.join(info, "anc", "left").select(
        "seed_id",
        F.when(F.col("done"), F.col("anc")).alias("root_seed_id"),
        F.when(F.col("done"), F.col("d")).alias("depth"),
        F.when(F.col("done"), F.coalesce(F.col("broken"), F.lit(False))).otherwise(F.lit(False)).alias("broken"),
        (~F.col("done")).alias("cyclic"))


def connected_clusters(members: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Connected components of a bipartite graph (seed_id, key), labelled by the smallest seed_id.

    Labels flow seed -> key -> seed as minimums until nothing changes; no
    pairs within a key are ever formed. Each round joins the previous labels
    with themselves, so labels are checkpointed every round to keep the plan
    flat.
    """
    edges = members.select("seed_id", "key").distinct().cache()
    labels = edges.select("seed_id").distinct().withColumn("label", F.col("seed_id")).persist()
    rnd = 0
    while True:
        rnd += 1
        key_label = edges.join(labels, "seed_id").groupBy("key").agg(F.min("label").alias("kl"))
        new = (edges.join(key_label, "key").groupBy("seed_id").agg(F.min("kl").alias("nl"))
               .join(labels, "seed_id")
               .select("seed_id", F.least("nl", "label").alias("label"), (F.col("nl") < F.col("label")).alias("chg")))
        # Pointer jump: adopt the label of one's label, which shortens long chains.
        jumped = (new.alias("a").join(new.select(F.col("seed_id").alias("label"), F.col("label").alias("l2")),
                                      "label", "left")
                  .select("seed_id", F.least("label", F.coalesce("l2", "label")).alias("label"), "chg"))
        if rnd % checkpoint_every == 0:
            jumped = cut_lineage(jumped)
        else:
            jumped = jumped.persist()
        changed = jumped.where("chg").limit(1).count()
        labels.unpersist()
        labels = jumped.select("seed_id", "label")
        if changed == 0:
            break
    return labels


def duplicate_account_clusters(accounts: DataFrame) -> DataFrame:
    """Accounts sharing a normalised name or website host, as connected clusters of two or more."""
    a = accounts.where(F.col("seed_id").isNotNull())
    members = (a.select("seed_id", F.concat(F.lit("n:"), normalized_name("name")).alias("key"))
               .unionByName(a.select("seed_id", F.concat(F.lit("h:"), website_host("website")).alias("key")))
               .where(F.col("key").isNotNull()))
    labels = connected_clusters(members)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label").where(F.col("size") >= 2)
            .select("seed_id", F.col("label").alias("cluster_id"), F.col("size").cast("long").alias("size")))


def standalone_persons(contacts: DataFrame, memberships: DataFrame) -> DataFrame:
    c = contacts.dropDuplicates(["seed_id"]).select("seed_id", F.col("full_name").alias("name"))
    return c.join(memberships.select(F.col("person_seed_id").alias("seed_id")), "seed_id", "left_anti")
