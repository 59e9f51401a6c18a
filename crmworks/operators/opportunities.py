"""Read-side operators over stored opportunities (the sales pipeline).

Each stored record is one row with typed columns (`val`, `prob`, `tags`, ...)
and an `ord` column giving its stored position. The operators filter, search,
summarise and total the records; all are column expressions plus at most one
aggregation, so each runs as a single scan with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmworks.functions.columns import contains_ci, strip_space, weighted_round
from crmworks.operators.common import attach_scalar_row, clamp, global_row_number

# Status codes and their labels.
STATUS_LABELS = {"O": "Open", "W": "Won", "L": "Lost"}

# Pipeline enums checked on writes.
CATEGORIES = ["Torrefaction", "Dryer Island", "Dryer System", "Emissions", "Aftermarket/CO",
              "Finishing/Mods", "Inspection", "Won"]
STAGES = ["Lead", "Qualified", "Proposal", "Negotiation", "PO Received"]
STATUSES = ["O", "W", "L"]

# The board's six stages in order; 'Verbal' sits before the last.
BOARD_STAGES = ["Lead", "Qualified", "Proposal", "Negotiation", "Verbal", "PO Received"]

# Effort weight of an open deal by stage.
STAGE_WEIGHTS = {"Lead": 1, "Qualified": 2, "Proposal": 3, "Negotiation": 4, "Verbal": 5,
                 "PO Received": 6}

# Equipment tag codes and their labels.
TAG_LABELS = {
    "SGF": "Step Grate Furnace", "RB": "Register Burner", "SB": "Suspension Burner",
    "TOH": "Thermal Oil Heater", "DRY": "Dryer", "DRI": "Dryer Island", "FTD": "Flash Tube Dryer",
    "WESP": "WESP", "RTO": "RTO", "RCO": "RCO", "ME": "Mist Eliminator", "CYC": "Cyclones",
    "TOR": "Torreactor", "TRI": "Torreactor Island", "IG": "Isolation Gates",
    "FL": "Finishing Line", "REC": "Recycle System", "COM": "Commissioning",
    "MI": "Mechanical Install", "EI": "Electrical Install", "GEN": "Genset",
    "STG": "Steam Generator",
}

# Fields joined, in this order, into a record's searchable text.
TEXT_FIELDS = ["id", "acct", "type", "cat", "loc", "city", "state", "country", "notes", "source",
               "lead"]

GROUP_FIELDS = ["stage", "cat", "status", "lead", "acct", "country", "source"]
NO_KEY = "—"


def record_text(tags_col: str = "tags") -> Column:
    """Lower-cased text of a record: fields then tags, empty parts dropped."""
    parts = [F.when(F.col(c) != F.lit(""), F.col(c)) for c in TEXT_FIELDS]
    tags = F.array_join(F.coalesce(F.col(tags_col), F.array().cast("array<string>")), " ", "")
    parts.append(F.when(tags != F.lit(""), tags))
    return F.lower(F.concat_ws(" ", *parts))


def _given(criteria: Mapping[str, Any], key: str) -> Any:
    v = criteria.get(key)
    if v is None or (isinstance(v, str) and v == ""):
        return None
    return v


def opportunity_filter(criteria: Mapping[str, Any] | None) -> Column:
    """AND of the given criteria; absent or empty criteria are ignored.

    query: record text contains it; account/country/source/close_contains:
    field contains it; category/lead: equal ignoring case; status/stage: exact;
    tag: some tag equals it upper-cased; starred: NULL reads false;
    min_value/max_value: inclusive bounds on val with NULL as 0.

    The result is meant for `where`, where NULL drops a row just as false
    does, so equalities and bounds are written without `coalesce` and reach
    the Parquet reader as pushed filters.
    """
    criteria = criteria or {}
    cond = F.lit(True)
    q = _given(criteria, "query")
    if q is not None:
        cond = cond & record_text().contains(F.lit(str(q).lower()))
    for key, field in (("account", "acct"), ("country", "country"), ("source", "source"),
                       ("close_contains", "close")):
        v = _given(criteria, key)
        if v is not None:
            cond = cond & contains_ci(field, str(v))
    for key, field in (("category", "cat"), ("lead", "lead")):
        v = _given(criteria, key)
        if v is not None:
            cond = cond & (F.lower(F.col(field)) == F.lit(str(v).lower()))
    for key in ("status", "stage"):
        v = _given(criteria, key)
        if v is not None:
            cond = cond & (F.col(key) == F.lit(v))
    tag = _given(criteria, "tag")
    if tag is not None:
        cond = cond & F.exists(F.col("tags"), lambda t: F.upper(t) == F.lit(str(tag).upper()))
    starred = criteria.get("starred")
    if starred is not None:
        cond = cond & ((F.col("starred") == F.lit(True)) if bool(starred)
                       else ((F.col("starred") == F.lit(False)) | F.col("starred").isNull()))
    val = F.col("val")
    lo = criteria.get("min_value")
    if lo is not None:
        lo = float(lo)
        cond = cond & ((val >= F.lit(lo)) if lo > 0 else ((val >= F.lit(lo)) | val.isNull()))
    hi = criteria.get("max_value")
    if hi is not None:
        hi = float(hi)
        cond = cond & ((val <= F.lit(hi)) if hi < 0 else ((val <= F.lit(hi)) | val.isNull()))
    return cond


def filter_opportunities(docs: DataFrame, criteria: Mapping[str, Any] | None = None) -> DataFrame:
    return docs.where(opportunity_filter(criteria)).select("ord", "id")


def search_opportunities(docs: DataFrame, q: str) -> DataFrame:
    if not q:
        raise ValueError("search text must be non-empty")
    return docs.where(record_text().contains(F.lit(q.lower()))).select("ord", "id")


def status_label(c: Column) -> Column:
    labels = F.create_map(*[F.lit(x) for kv in STATUS_LABELS.items() for x in kv])
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(F.try_element_at(labels, c), c))


def summarize_opportunities(docs: DataFrame) -> DataFrame:
    """Compact 17-field view of each record (plus ord)."""
    return docs.select(
        "ord", "id", "acct", "type", "cat", "val", "prob",
        weighted_round("val", "prob").alias("weighted"),
        "stage", "status", status_label(F.col("status")).alias("status_label"),
        "loc", "country", "close", "lead",
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
        F.coalesce(F.col("starred"), F.lit(False)).alias("starred"),
        "updated_at",
    )


def get_opportunities(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up a table of ids (column `id`); the lower-ord stored row wins."""
    wanted = ids.select("id").where(F.col("id").isNotNull()).distinct()
    first = (docs.groupBy("id")
             .agg(F.min_by(F.struct("ord", weighted_round("val", "prob").alias("w")), F.col("ord"))
                  .alias("r")))
    return (wanted.join(first, "id", "left")
            .select("id", F.col("r").isNotNull().alias("found"),
                    F.col("r.ord").alias("ord"), F.col("r.w").alias("weighted")))


def _totals_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum(F.coalesce(F.col("val"), F.lit(0.0))), F.lit(0.0)).alias("total_value"),
        F.floor(F.coalesce(F.sum(F.coalesce(F.col("val"), F.lit(0.0))
                                 * F.coalesce(F.col("prob"), F.lit(0.0))), F.lit(0.0))
                + F.lit(0.5)).cast("double").alias("weighted_value"),
    ]


def opportunity_totals(docs: DataFrame, criteria: Mapping[str, Any] | None = None) -> DataFrame:
    """Count, total value and weighted value, rounded once after summing."""
    return docs.where(opportunity_filter(criteria)).agg(*_totals_aggs())


def group_key(field: str) -> Column:
    if field not in GROUP_FIELDS:
        raise ValueError(f"cannot group by {field!r}")
    c = F.col(field)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(NO_KEY)).otherwise(c)


def totals_by_group(docs: DataFrame, field: str,
                    criteria: Mapping[str, Any] | None = None) -> DataFrame:
    """Totals per value of `field`, ranked by total value, ties by first position."""
    grouped = (docs.where(opportunity_filter(criteria))
               .groupBy(group_key(field).alias("key"))
               .agg(*_totals_aggs(), F.min("ord").alias("_first")))
    ranked = global_row_number(grouped, [F.col("total_value").desc(), F.col("_first").asc()], "rank")
    return ranked.select("key", "count", "total_value", "weighted_value", "rank")


def opportunity_summary(docs: DataFrame, criteria: Mapping[str, Any] | None = None,
                        field: str | None = None) -> DataFrame:
    """Overall totals (level 'all') and, when `field` is given, one row per group.

    One scan: the overall row adds up the sums of the groups, and exists even
    when nothing matches. Weighted values are rounded once, after summing.
    """
    matched = docs.where(opportunity_filter(criteria))
    if field is None:
        overall = matched.agg(*_totals_aggs())
        return overall.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("key"),
                              "count", "total_value", "weighted_value")
    value = F.coalesce(F.col("val"), F.lit(0.0))
    sums = matched.groupBy(group_key(field).alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("v"),
        F.sum(value * F.coalesce(F.col("prob"), F.lit(0.0))).alias("w"))
    everything = sums.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "v", "w")])

    def level(df: DataFrame, name: str, key: Column) -> DataFrame:
        return df.select(F.lit(name).alias("level"), key.alias("key"), F.col("n").cast("long").alias("count"),
                         F.col("v").cast("double").alias("total_value"), F.floor(F.col("w") + F.lit(0.5)).cast("double").alias("weighted_value"))

    return level(everything, "all", F.lit(None).cast("string")).unionByName(level(sums, "group", F.col("key")))


def list_opportunities(docs: DataFrame, criteria: Mapping[str, Any] | None = None,
                       limit: int | None = None) -> DataFrame:
    """First N matches by stored position, each carrying totals over all matches."""
    n = clamp(limit, 50, 1, 500)
    matched = docs.where(opportunity_filter(criteria))
    page = (matched.select("ord", "id", weighted_round("val", "prob").alias("weighted"))
            .orderBy("ord").limit(n))
    stats = matched.agg(
        F.count(F.lit(1)).alias("matched"),
        F.coalesce(F.sum(F.coalesce(F.col("val"), F.lit(0.0))), F.lit(0.0)).alias("total_value"),
        F.floor(F.coalesce(F.sum(F.coalesce(F.col("val"), F.lit(0.0))
                                 * F.coalesce(F.col("prob"), F.lit(0.0))), F.lit(0.0))
                + F.lit(0.5)).cast("double").alias("weighted_value"),
    ).withColumn("returned", F.least(F.col("matched"), F.lit(n)).cast("long"))
    out = attach_scalar_row(page, stats)
    return out.select("ord", "id", "weighted", "returned", "matched", "total_value",
                      "weighted_value")


def decode_tags(docs: DataFrame) -> DataFrame:
    labels = F.create_map(*[F.lit(x) for kv in TAG_LABELS.items() for x in kv])
    tags = F.transform(F.coalesce(F.col("tags"), F.array().cast("array<string>")), F.upper)
    return (docs.select("ord", tags.alias("tags"))
            .select("ord", "tags", F.array_join("tags", " ", "").alias("tags_text"),
                    F.transform("tags", lambda t: F.coalesce(F.try_element_at(labels, t), t))
                    .alias("labels")))


def extract_capacity(docs: DataFrame) -> DataFrame:
    """Tons per year and unit counts from notes, then type (first hit wins)."""
    tpy_re = r"(?i)(\d[\d,]*)\s*(tpy|t/y|tons per year)"
    units_re = r"(?i)\b(\d+)\s+(units|unit|dryers|dryer|lines|line)\b"

    def first_match(pattern: str) -> Column:
        hits = [F.regexp_extract(F.coalesce(F.col(c), F.lit("")), pattern, 1) for c in ("notes", "type")]
        picked = F.coalesce(*[F.when(h != F.lit(""), h) for h in hits])
        return F.regexp_replace(picked, ",", "").try_cast("long")

    return docs.select("ord", first_match(tpy_re).alias("tpy"), first_match(units_re).alias("units"))


def stage_board(docs: DataFrame, group: str | None = None,
                criteria: Mapping[str, Any] | None = None) -> DataFrame:
    """Count and value per board stage (per group and stage), zeros for empty stages."""
    spark = docs.sparkSession
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"))
                       for i, s in enumerate(BOARD_STAGES)])
    matched = docs.where(opportunity_filter(criteria)).where(F.col("stage").isin(BOARD_STAGES))
    if group is None:
        grp = F.lit(None).cast("string")
    else:
        if group not in ("acct", "cat", "lead"):
            raise ValueError(f"cannot group the board by {group!r}")
        grp = group_key(group)
    agg = (matched.groupBy(grp.alias("grp"), F.col("stage"))
           .agg(F.count(F.lit(1)).alias("count"),
                F.sum(F.coalesce(F.col("val"), F.lit(0.0))).alias("value")))
    groups = agg.select("grp").distinct() if group is not None else \
        spark.createDataFrame([(None,)], "grp string")
    # Every group gets all six stages by exploding a literal list, not by a join.
    frame = groups.select("grp", F.inline(stages))
    found = agg.select(F.col("grp").alias("_grp"), F.col("stage").alias("_stage"),
                       "count", "value")
    out = frame.join(found, on=[frame["grp"].eqNullSafe(found["_grp"]),
                                frame["stage"] == found["_stage"]], how="left")
    return out.select("grp", "stage", "stage_order",
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def owner_workload(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    weights = F.create_map(*[F.lit(x) for kv in STAGE_WEIGHTS.items() for x in kv])
    owner = F.upper(strip_space("lead"))
    owner = F.when(owner.isNull() | (owner == F.lit("")), F.lit("Unassigned")).otherwise(owner)
    agg = (docs.where(F.col("status") == F.lit("O"))
           .groupBy(owner.alias("owner"))
           .agg(F.sum(F.coalesce(F.try_element_at(weights, F.col("stage")), F.lit(0))).cast("long")
                .alias("effort"),
                F.sum(F.coalesce(F.col("val"), F.lit(0.0))).alias("value"),
                F.count(F.lit(1)).alias("count")))
    unassigned = spark.createDataFrame([("Unassigned", 0, 0.0, 0)],
                                       "owner string, effort long, value double, count long")
    missing = unassigned.join(agg.select("owner"), "owner", "left_anti")
    return agg.unionByName(missing)


def value_quantiles(docs: DataFrame, qs=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of val per stage (rank error within 1/accuracy of n)."""
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    per = (docs.where(F.col("val").isNotNull())
           .groupBy("stage")
           .agg(F.percentile_approx("val", qarr, accuracy).alias("vs"), F.count("val").alias("n")))
    return (per.select("stage", "n", F.posexplode(F.arrays_zip(qarr.alias("q"), F.col("vs").alias("v"))))
            .select("stage", F.col("col.q").alias("q"), F.col("col.v").alias("v"), "n"))


def forecast_by_close_period(docs: DataFrame) -> DataFrame:
    """Open pipeline per close period: count, value and weighted value, earliest period first.

    A close of 'YYYY-Qn' or 'YYYY' is its own period (ending on the last day
    of the quarter or year); anything else ('TBD', free text, NULL) is
    'unscheduled'. Weighted value rounds once per period, as the totals do.
    """
    from crmworks.operators.insights import close_period_end

    end = close_period_end(F.col("close"))
    period = F.when(end.isNotNull(), F.col("close")).otherwise(F.lit("unscheduled"))
    return (docs.where(F.col("status") == F.lit("O"))
            .groupBy(period.alias("period"), end.alias("period_end"))
            .agg(*_totals_aggs()))
