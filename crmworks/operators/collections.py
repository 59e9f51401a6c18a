"""The JSON collection store: keyed writes, whole-collection replacements, bug list, visits.

Each (collection, id) ends in the state set by the last event that touched
it: its own last valid put or delete, or the last replacement of its
collection, whichever came later. So the current store is computed with
aggregations and joins on the key, not by replaying writes one by one, and a
collection that is replaced wholesale never gathers its items in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmworks.functions.columns import base36, strip_space
from crmworks.operators.common import global_row_number


def parsed(data: Column) -> Column:
    return F.try_parse_json(data)


def with_id(data: Column, key: Column) -> Column:
    """Compact JSON of the body with its `id` set to the key (a non-object body keeps only the id)."""
    v = parsed(data)
    fields = F.map_filter(F.try_variant_get(v, "$", "map<string,variant>"), lambda k, x: k != F.lit("id"))
    rest = F.to_json(fields)
    idj = F.to_json(F.named_struct(F.lit("id"), key))
    joined = F.when(rest.isNull() | (rest == F.lit("{}")), idj).otherwise(
        F.concat(F.regexp_replace(idj, r"\}$", ""), F.lit(","), F.regexp_replace(rest, r"^\{", "")))
    return F.to_json(F.parse_json(joined))


def store_events(changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split writes into valid keyed events, replacement items, and rejected writes."""
    ok_json = parsed(F.col("data")).isNotNull()
    keyed = changes.where(F.col("op").isin("put", "delete") & F.col("id").isNotNull())
    puts_ok = keyed.where((F.col("op") == F.lit("delete")) | ok_json)
    repl = changes.where(F.col("op") == F.lit("replace"))
    rejected = (changes.where(F.col("op").isin("put", "replace") & F.col("id").isNotNull() & ~ok_json)
                .select("change_seq", "collection", "id", "op", F.lit("invalid_json").alias("reason"))
                .unionByName(changes.where(F.col("op").isin("put", "delete") & F.col("id").isNull())
                             .select("change_seq", "collection", "id", "op", F.lit("missing_id").alias("reason")))
                .unionByName(changes.where(~F.col("op").isin("put", "delete", "replace"))
                             .select("change_seq", "collection", "id", "op", F.lit("bad_op").alias("reason"))))
    return puts_ok, repl, rejected


def apply_collection_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current store (collection, id, data, updated_at, updated_by) and the rejected writes."""
    keyed, repl, rejected = store_events(changes)
    # The last replacement of each collection: one row per collection.
    last_repl = (repl.groupBy("collection", "request_id").agg(F.max("change_seq").alias("at"))
                 .groupBy("collection").agg(F.max_by("request_id", "at").alias("request_id"),
                                            F.max("at").alias("replaced_at")))
    items = (repl.where(F.col("id").isNotNull())
             .join(last_repl.select("request_id", "replaced_at"), "request_id")
             .groupBy("collection", "id")
             .agg(F.max_by(F.struct("change_seq", "data", "updated_at", "updated_by"), F.col("change_seq")).alias("r"),
                  F.first("replaced_at").alias("replaced_at"))
             .where(parsed(F.col("r.data")).isNotNull())
             .select("collection", "id", F.col("r.change_seq").alias("seq"), F.lit("put").alias("op"),
                     F.col("r.data").alias("data"), F.col("r.updated_at").alias("updated_at"),
                     F.col("r.updated_by").alias("updated_by")))
    last_key = (keyed.groupBy("collection", "id")
                .agg(F.max_by(F.struct("change_seq", "op", "data", "updated_at", "updated_by"), F.col("change_seq"))
                     .alias("r"))
                .select("collection", "id", F.col("r.change_seq").alias("seq"), F.col("r.op").alias("op"),
                        F.col("r.data").alias("data"), F.col("r.updated_at").alias("updated_at"),
                        F.col("r.updated_by").alias("updated_by")))
    # A keyed event counts only when it comes after its collection's last replacement.
    after = (last_key.join(last_repl.select("collection", "replaced_at"), "collection", "left")
             .where(F.col("replaced_at").isNull() | (F.col("seq") > F.col("replaced_at"))).drop("replaced_at"))
    survivors = items.join(after.select("collection", "id"), ["collection", "id"], "left_anti")
    final = after.unionByName(survivors).where(F.col("op") == F.lit("put"))
    current = final.select("collection", "id", with_id(F.col("data"), F.col("id")).alias("data"),
                           "updated_at", "updated_by")
    return current, rejected


def replace_reports(changes: DataFrame) -> DataFrame:
    repl = changes.where(F.col("op") == F.lit("replace"))
    per_id = (repl.where(F.col("id").isNotNull()).groupBy("request_id", "id").agg(F.count(F.lit(1)).alias("n")))
    kept = per_id.groupBy("request_id").agg(F.count(F.lit(1)).alias("kept"))
    base = repl.groupBy("request_id").agg(
        F.min("collection").alias("collection"), F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("id").isNull()).alias("skipped"))
    return (base.join(kept, "request_id", "left")
            .select("request_id", "collection", "items", "skipped",
                    F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
                    (F.col("items") - F.col("skipped") - F.coalesce("kept", F.lit(0))).cast("long").alias("overridden"),
                    (F.coalesce("kept", F.lit(0)) == 0).alias("cleared")))


def scan_collection(current: DataFrame, collection: str) -> DataFrame:
    """One collection's objects newest first, without unparsable or empty values."""
    v = parsed(F.col("data"))
    t = F.schema_of_variant(v)
    falsy = (F.is_variant_null(v) | ((t == F.lit("BOOLEAN")) & ~F.try_variant_get(v, "$", "boolean"))
             | ((t.isin("BIGINT", "INT", "TINYINT", "SMALLINT", "DOUBLE") | t.startswith("DECIMAL"))
                & (F.try_variant_get(v, "$", "double") == F.lit(0.0)))
             | ((t == F.lit("STRING")) & (F.try_variant_get(v, "$", "string") == F.lit(""))))
    return (current.where((F.col("collection") == F.lit(collection)) & v.isNotNull() & ~F.coalesce(falsy, F.lit(False)))
            .select("id", "data", "updated_at").orderBy(F.col("updated_at").desc(), "id"))


def merge_bug_reports(changes: DataFrame) -> DataFrame:
    """Bug posts merged by id: replaced in place, new ids in front, missing ids generated."""
    v = parsed(F.col("data"))
    posts = changes.where((F.col("collection") == F.lit("bugs")) & (F.col("op") == F.lit("put"))
                          & F.schema_of_variant(v).startswith("OBJECT"))
    gen = F.concat(F.lit("BUG-"), base36(F.unix_millis("updated_at")), F.lit("-"), F.col("change_seq").cast("string"))
    posts = posts.select("change_seq", F.coalesce(F.col("id"), gen).alias("bug_id"), v.alias("v"))
    per = posts.groupBy("bug_id").agg(F.min("change_seq").alias("first_seq"),
                                      F.max_by("v", "change_seq").alias("v"), F.max("change_seq").alias("last_seq"))
    fresh = F.col("first_seq") == F.col("last_seq")
    sev = F.try_variant_get("v", "$.severity", "string")
    st = F.try_variant_get("v", "$.status", "string")
    shaped = per.select(
        F.col("bug_id").alias("id"), "first_seq",
        F.try_variant_get("v", "$.title", "string").alias("title"),
        F.when(fresh & sev.isNull(), F.lit("medium")).otherwise(sev).alias("severity"),
        F.when(fresh & st.isNull(), F.lit("open")).otherwise(st).alias("status"))
    ranked = global_row_number(shaped, [F.col("first_seq").desc()], "position")
    return ranked.select("id", "position", "title", "severity", "status")


def visits(current: DataFrame) -> DataFrame:
    """Current visit objects with typed fields."""
    v = parsed(F.col("data"))
    date_txt = F.try_variant_get(v, "$.date", "string")
    days_t = F.schema_of_variant(F.try_variant_get(v, "$.days", "variant"))
    return current.where(F.col("collection") == F.lit("visits")).select(
        "id", F.try_variant_get(v, "$.site_id", "string").alias("site_id"),
        F.try_variant_get(v, "$.site_name", "string").alias("site_name"),
        F.when(date_txt.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_txt, "yyyy-MM-dd")).alias("date"),
        F.when(days_t.isin("BIGINT", "INT", "TINYINT", "SMALLINT", "DOUBLE", "FLOAT") | days_t.startswith("DECIMAL"),
               F.try_variant_get(v, "$.days", "double")).alias("days"))


def import_visits(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Visit puts (last per id) with their site resolved by id, else by name."""
    v = parsed(F.col("data"))
    puts = changes.where((F.col("collection") == F.lit("visits")) & (F.col("op") == F.lit("put"))
                         & F.col("id").isNotNull() & F.schema_of_variant(v).startswith("OBJECT"))
    last = (puts.groupBy("id").agg(F.max_by(F.struct("data"), F.col("change_seq")).alias("r"))
            .select("id", F.lit("visits").alias("collection"), F.col("r.data").alias("data")))
    vis = visits(last)
    ids = accounts.select(F.col("seed_id").alias("site_id"), F.lit(True).alias("id_ok")).distinct()
    names = (accounts.where(F.col("name").isNotNull())
             .groupBy(F.lower(strip_space("name")).alias("nk")).agg(F.min("seed_id").alias("by_name")))
    j = (vis.join(ids, "site_id", "left")
         .join(names, F.lower(strip_space("site_name")) == F.col("nk"), "left"))
    site = F.when(F.col("id_ok"), F.col("site_id")).otherwise(F.col("by_name"))
    how = F.when(F.col("id_ok"), F.lit("id")).when(F.col("by_name").isNotNull(), F.lit("name"))
    return j.select("id", site.alias("site_seed_id"), how.alias("resolved_by"), "date", "days")


def site_familiarity(current: DataFrame, sites: DataFrame, as_of: Sequence[dt.date],
                     horizon_days: int = 365) -> DataFrame:
    """Per site and date: sum of days on site, each visit decaying linearly to zero over a year.

    While a visit counts, its share is a straight line over time, so a site's
    score is one too: the sum of intercepts minus the sum of slopes times the
    date. Visits enter these sums on their date and leave them a year later, and
    one sweep over each site's dates reads the score where it is wanted. Visits of
    one day are summed first, so a site has a bounded number of rows.
    """
    day, days, end = F.unix_date("date"), F.col("days"), F.lit(horizon_days)
    vis = visits(current).where(F.col("site_id").isNotNull() & F.col("date").isNotNull() & F.col("days").isNotNull())
    parts = ("visits", "slope", "intercept")
    events = vis.select(F.col("site_id").alias("site_seed_id"), F.inline(F.array(
        F.struct(day.alias("day"), F.lit(1).alias("visits"), days.alias("slope"), (days * (day + end)).alias("intercept")),
        F.struct((day + end).alias("day"), F.lit(-1).alias("visits"), (-days).alias("slope"), (-days * (day + end)).alias("intercept"))))) \
        .groupBy("site_seed_id", "day").agg(*[F.sum(p).alias(p) for p in parts])
    grid = sites.select(F.col("seed_id").alias("site_seed_id")).distinct().select(
        "site_seed_id", F.explode(F.array(*[F.lit(d).cast("date") for d in as_of])).alias("as_of"))
    sums = Window.partitionBy("site_seed_id").orderBy("day")  # includes all rows of the day
    swept = events.unionByName(grid.withColumn("day", F.unix_date("as_of")), allowMissingColumns=True) \
        .select("site_seed_id", "as_of", "day", *[F.coalesce(F.sum(p).over(sums), F.lit(0)).alias(p) for p in parts])
    # without a visit that counts, nothing is left but rounding errors
    score = F.when(F.col("visits") > 0, (F.col("intercept") - F.col("slope") * F.col("day")) / F.lit(float(horizon_days)))
    return swept.where("as_of IS NOT NULL").select("site_seed_id", "as_of", F.coalesce(score, F.lit(0.0)).alias("score"))
