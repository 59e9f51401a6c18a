"""Pipeline views for people: saved table views, review sections, and win likelihood.

Saved views filter by value and update date, can keep only followed records
(from the `follows` collection), sort, and choose columns. Review sections
pick deals worth discussing and group them; records placed in a deck are
moved into the deck's section by hand and always shown. The win model learns
from closed deals (won or lost) with per-feature log-odds shrunk by empirical Bayes and scores
the open ones; training and scoring are grouped aggregations and joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmworks.functions.columns import utc_date
from crmworks.operators.collections import parsed
from crmworks.operators.common import attach_scalar_row, global_row_number, keyed_row_number


def followed_items(current_store: DataFrame, owner: str | None = None) -> DataFrame:
    """(owner, id) for every record listed in a `follows` object."""
    v = parsed(F.col("data"))
    f = current_store.where(F.col("collection") == F.lit("follows")).select(
        F.try_variant_get(v, "$.owner", "string").alias("owner"),
        F.explode(F.coalesce(F.try_variant_get(v, "$.items", "array<string>"), F.array().cast("array<string>")))
        .alias("id"))
    if owner is not None:
        f = f.where(F.col("owner") == F.lit(owner))
    return f


def apply_saved_view(docs: DataFrame, view: Mapping[str, Any], follows: DataFrame | None = None) -> DataFrame:
    """Filter, restrict to followed records, sort and project as a saved view says.

    View keys: min_value, max_value (val, NULL as 0, inclusive), updated_after,
    updated_before, updated_between (inclusive dates of updated_at),
    followed_only, sort (list of (column, 'asc'|'desc')), columns.
    """
    d = docs
    val = F.coalesce(F.col("val"), F.lit(0.0))
    if view.get("min_value") is not None:
        d = d.where(val >= F.lit(float(view["min_value"])))
    if view.get("max_value") is not None:
        d = d.where(val <= F.lit(float(view["max_value"])))
    day = utc_date("updated_at")
    if view.get("updated_after") is not None:
        d = d.where(day > F.lit(view["updated_after"]).cast("date"))
    if view.get("updated_before") is not None:
        d = d.where(day < F.lit(view["updated_before"]).cast("date"))
    if view.get("updated_between") is not None:
        lo, hi = view["updated_between"]
        d = d.where(day.between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    if view.get("followed_only"):
        if follows is None:
            raise ValueError("a followed-only view needs the follows list")
        d = d.join(follows.select("id").distinct(), "id", "left_semi")
    order = [F.col(c).desc_nulls_last() if how == "desc" else F.col(c).asc_nulls_first()
             for c, how in view.get("sort", [("ord", "asc")])] + [F.col("ord")]
    cols = list(view.get("columns") or d.columns)
    if "ord" not in cols:
        cols = ["ord"] + cols
    return d.orderBy(*order).select(*cols)


def close_period_end(close: Column) -> Column:
    """Last day of a close period: 'YYYY-Qn' ends its quarter, 'YYYY' its year; other text is NULL."""
    y = F.regexp_extract(close, r"^(\d{4})(-Q([1-4]))?$", 1)
    q = F.regexp_extract(close, r"^(\d{4})(-Q([1-4]))?$", 3)
    year_end = F.make_date(y.try_cast("int"), F.lit(12), F.lit(31))
    quarter_end = F.last_day(F.make_date(y.try_cast("int"), q.try_cast("int") * 3, F.lit(1)))
    return F.when(y == F.lit(""), F.lit(None).cast("date")).when(q == F.lit(""), year_end).otherwise(quarter_end)


def review_sections(docs: DataFrame, as_of: dt.date, moves: DataFrame | None = None, group: str = "cat",
                    recent_days: int = 90, horizon_days: int = 365, min_value: float = 250000.0,
                    stages: Sequence[str] = ("Proposal", "Negotiation", "Verbal", "PO Received")) -> DataFrame:
    """Deals to review, grouped into sections ordered by value; manual moves win.

    A deal is picked when it is open and was updated within `recent_days`, or
    closes within `horizon_days`, or is worth at least `min_value`, or is in
    a late stage. `moves` (id, section) places records by hand; a NULL
    section excludes the record.
    """
    t = F.lit(as_of).cast("date")
    is_open = F.upper(F.trim(F.col("status"))).isin("O", "OPEN")
    recent = F.datediff(t, utc_date("updated_at")).between(0, recent_days)
    end = close_period_end(F.col("close"))
    closing = F.datediff(end, t).between(0, horizon_days)
    picked = is_open & (F.coalesce(recent, F.lit(False)) | F.coalesce(closing, F.lit(False))
                        | (F.coalesce(F.col("val"), F.lit(0.0)) >= F.lit(min_value))
                        | F.coalesce(F.col("stage").isin(*stages), F.lit(False)))
    key = F.col(group)
    auto = docs.where(picked).select("ord", "id", "val", F.when(key.isNull() | (key == F.lit("")), F.lit("—"))
                                     .otherwise(key).alias("section"), F.lit(False).alias("moved"))
    chosen = auto
    if moves is not None:
        m = moves.select("id", F.col("section").alias("to")).groupBy("id").agg(F.max("to").alias("to"),
                                                                                F.count(F.lit(1)).alias("n"))
        placed = (docs.join(m.where(F.col("to").isNotNull()), "id")
                  .select("ord", "id", "val", F.col("to").alias("section"), F.lit(True).alias("moved")))
        chosen = auto.join(m.select("id"), "id", "left_anti").unionByName(placed)
    totals = chosen.groupBy("section").agg(F.sum(F.coalesce(F.col("val"), F.lit(0.0))).alias("section_value"))
    ranked = global_row_number(totals, [F.col("section_value").desc(), F.col("section")], "section_rank")

    # Sections are few and large, so ranks within a section are numbered skew-safely.
    within = keyed_row_number(chosen, ["section"], [F.col("val").desc_nulls_last(), F.col("ord")],
                              "rank_in_section")
    return (within.join(ranked, "section")
            .select("section", "section_rank", "section_value", "rank_in_section", "ord", "id", "val", "moved"))


FEATURES = ["stage", "cat", "source", "lead", "type"]


def _feature_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(f).alias("feature"),
                             F.coalesce(F.upper(F.trim(F.col(f))), F.lit("")).alias("value")) for f in features])
    return df.select("*", F.inline(arr))


def train_win_model(docs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per (feature, value): log-odds of winning relative to the overall rate, shrunk
    by empirical Bayes.

    For each feature the spread of its values' win rates is compared with the
    spread that chance alone gives (p(1-p)/n per value); only the excess
    counts. A feature whose values do not differ beyond chance gets weights
    near zero, so scores fall back to the overall rate instead of chasing noise.
    """
    closed = docs.where(F.col("status").isin("W", "L")).select(
        *features, (F.col("status") == "W").cast("int").alias("won"))
    prior = closed.agg(F.sum("won").alias("pw"), F.count(F.lit(1)).alias("pn"))
    stats = (_feature_rows(closed, features).groupBy("feature", "value")
             .agg(F.sum("won").alias("w"), F.count(F.lit(1)).alias("n")))
    s = attach_scalar_row(stats, prior)
    p0 = (F.col("pw") + 1) / (F.col("pn") + 2)
    s = s.withColumn("p0", p0).withColumn("r", F.col("w") / F.col("n")).withColumn(
        "noise", F.col("p0") * (F.lit(1) - F.col("p0")) / F.col("n"))
    spread = (s.groupBy("feature")
              .agg((F.sum(F.col("n") * (F.col("r") - F.col("p0")) ** 2) / F.sum("n")).alias("observed"),
                   (F.sum(F.col("n") * F.col("noise")) / F.sum("n")).alias("chance"))
              .select("feature", F.greatest(F.col("observed") - F.col("chance"), F.lit(0.0)).alias("tau2")))
    s = s.join(F.broadcast(spread), "feature")
    k = F.col("tau2") / (F.col("tau2") + F.col("noise"))
    pv = F.least(F.greatest(F.col("p0") + k * (F.col("r") - F.col("p0")), F.lit(1e-6)), F.lit(1 - 1e-6))
    logit = lambda p: F.log(p / (F.lit(1) - p))
    return s.select("feature", "value", "n", (logit(pv) - logit(F.col("p0"))).alias("weight"),
                    logit(F.col("p0")).alias("base"))


def score_win(docs: DataFrame, model: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """p_win for each record: base log-odds plus the weights of its feature values."""
    base = model.agg(F.first("base").alias("base"))
    rows = _feature_rows(docs.select("ord", "id", *features), features)
    scored = (rows.join(model.select("feature", "value", "weight"), ["feature", "value"], "left")
              .groupBy("ord", "id").agg(F.sum(F.coalesce("weight", F.lit(0.0))).alias("z")))
    return attach_scalar_row(scored, base).select(
        "ord", "id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("z") + F.col("base"))))).alias("p_win"))


def win_likelihood(docs: DataFrame) -> DataFrame:
    model = train_win_model(docs)
    open_deals = docs.where(~F.col("status").isin("W", "L") | F.col("status").isNull())
    return score_win(open_deals, model)
