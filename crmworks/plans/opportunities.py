"""Jobs over the stored opportunities: each reads the tables under `base` and
returns one DataFrame. Parameters default to a typical report so every job can
be run with just a session and a folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crmworks.functions.columns import utc_date
from crmworks.operators import opportunities as ops
from crmworks.sources.tables import Tables

# A typical screen: open deals of at least 100,000.
OPEN_LARGE = {"status": "O", "min_value": 100000}

DOC_COLUMNS = ["ord", "id", "acct", "type", "cat", "loc", "city", "state", "country", "val",
               "prob", "close", "lead", "source", "status", "stage", "tags", "notes", "starred",
               "updated_at"]


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).opportunities(DOC_COLUMNS)


def filter_opportunities(spark: SparkSession, base: str,
                         criteria: Mapping[str, Any] | None = None) -> DataFrame:
    return ops.filter_opportunities(_docs(spark, base), OPEN_LARGE if criteria is None else criteria)


FILTER_OPPORTUNITIES_SQL = """
SELECT ord, id FROM opportunity_docs
WHERE coalesce(status = 'O', false) AND coalesce(val, 0) >= 100000
"""


def search_opportunities(spark: SparkSession, base: str, q: str = "dryer") -> DataFrame:
    return ops.search_opportunities(_docs(spark, base), q)


_TEXT_SQL = """lower(concat_ws(' ', nullif(id, ''), nullif(acct, ''), nullif(type, ''),
  nullif(cat, ''), nullif(loc, ''), nullif(city, ''), nullif(state, ''), nullif(country, ''),
  nullif(notes, ''), nullif(source, ''), nullif(lead, ''),
  nullif(array_to_string(list_transform(coalesce(tags, []), lambda t: coalesce(t, '')), ' '), '')))"""

SEARCH_OPPORTUNITIES_SQL = f"""
SELECT ord, id FROM opportunity_docs WHERE contains({_TEXT_SQL}, 'dryer')
"""


def summarize_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return ops.summarize_opportunities(_docs(spark, base))


SUMMARIZE_OPPORTUNITIES_SQL = """
SELECT ord, id, acct, type, cat, val, prob,
  CAST(floor(coalesce(val, 0) * coalesce(prob, 0) + 0.5) AS BIGINT) AS weighted,
  stage, status,
  CASE WHEN status IS NULL OR status = '' THEN NULL
       WHEN status = 'O' THEN 'Open' WHEN status = 'W' THEN 'Won' WHEN status = 'L' THEN 'Lost'
       ELSE status END AS status_label,
  loc, country, close, lead, coalesce(tags, []) AS tags, coalesce(starred, false) AS starred,
  updated_at
FROM opportunity_docs
"""


def get_opportunities(spark: SparkSession, base: str) -> DataFrame:
    """Look up every id named in the change feed (known and unknown ones)."""
    t = Tables(spark, base)
    return ops.get_opportunities(t.opportunities(["ord", "id", "val", "prob"]), t.changes(["id"]))


GET_OPPORTUNITIES_SQL = """
WITH wanted AS (SELECT DISTINCT id FROM opportunity_changes WHERE id IS NOT NULL),
first AS (
  SELECT id, arg_min(ord, ord) AS ord,
         arg_min(CAST(floor(coalesce(val, 0) * coalesce(prob, 0) + 0.5) AS BIGINT), ord) AS weighted
  FROM opportunity_docs GROUP BY id)
SELECT w.id, f.id IS NOT NULL AS found, f.ord, f.weighted
FROM wanted w LEFT JOIN first f ON w.id = f.id
"""


def list_opportunities(spark: SparkSession, base: str, criteria: Mapping[str, Any] | None = None,
                       limit: int | None = None) -> DataFrame:
    return ops.list_opportunities(_docs(spark, base), OPEN_LARGE if criteria is None else criteria,
                                  limit)


LIST_OPPORTUNITIES_SQL = """
WITH m AS (SELECT * FROM opportunity_docs
           WHERE coalesce(status = 'O', false) AND coalesce(val, 0) >= 100000),
s AS (SELECT count(*) AS matched, coalesce(sum(coalesce(val, 0)), 0) AS total_value,
             CAST(floor(coalesce(sum(coalesce(val, 0) * coalesce(prob, 0)), 0) + 0.5) AS DOUBLE)
               AS weighted_value FROM m)
SELECT p.ord, p.id, CAST(floor(coalesce(p.val, 0) * coalesce(p.prob, 0) + 0.5) AS BIGINT) AS weighted,
       least(s.matched, 50) AS returned, s.matched, s.total_value, s.weighted_value
FROM (SELECT * FROM m ORDER BY ord LIMIT 50) p, s
"""


def opportunity_totals(spark: SparkSession, base: str,
                       criteria: Mapping[str, Any] | None = None) -> DataFrame:
    return ops.opportunity_totals(_docs(spark, base), criteria)


OPPORTUNITY_TOTALS_SQL = """
SELECT count(*) AS count, coalesce(sum(coalesce(val, 0)), 0) AS total_value,
  CAST(floor(coalesce(sum(coalesce(val, 0) * coalesce(prob, 0)), 0) + 0.5) AS DOUBLE) AS weighted_value
FROM opportunity_docs
"""


def opportunity_totals_by_group(spark: SparkSession, base: str, field: str = "stage",
                                criteria: Mapping[str, Any] | None = None) -> DataFrame:
    return ops.totals_by_group(_docs(spark, base), field, criteria)


OPPORTUNITY_TOTALS_BY_GROUP_SQL = """
WITH g AS (
  SELECT CASE WHEN stage IS NULL OR stage = '' THEN '—' ELSE stage END AS key,
         count(*) AS count, coalesce(sum(coalesce(val, 0)), 0) AS total_value,
         CAST(floor(coalesce(sum(coalesce(val, 0) * coalesce(prob, 0)), 0) + 0.5) AS DOUBLE)
           AS weighted_value, min(ord) AS first_ord
  FROM opportunity_docs GROUP BY 1)
SELECT key, count, total_value, weighted_value,
       row_number() OVER (ORDER BY total_value DESC, first_ord) AS rank FROM g
"""


def opportunity_summary(spark: SparkSession, base: str, criteria: Mapping[str, Any] | None = None,
                        field: str | None = "stage") -> DataFrame:
    return ops.opportunity_summary(_docs(spark, base), {"status": "O"} if criteria is None else criteria,
                                   field)


OPPORTUNITY_SUMMARY_SQL = """
WITH m AS (SELECT * FROM opportunity_docs WHERE coalesce(status = 'O', false))
SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS key, count(*) AS count,
  coalesce(sum(coalesce(val, 0)), 0) AS total_value,
  CAST(floor(coalesce(sum(coalesce(val, 0) * coalesce(prob, 0)), 0) + 0.5) AS DOUBLE) AS weighted_value
FROM m
UNION ALL
SELECT 'group', CASE WHEN stage IS NULL OR stage = '' THEN '—' ELSE stage END, count(*),
  coalesce(sum(coalesce(val, 0)), 0),
  CAST(floor(coalesce(sum(coalesce(val, 0) * coalesce(prob, 0)), 0) + 0.5) AS DOUBLE)
FROM m GROUP BY 2
"""


def decode_tags(spark: SparkSession, base: str) -> DataFrame:
    return ops.decode_tags(Tables(spark, base).opportunities(["ord", "tags"]))


def extract_capacity(spark: SparkSession, base: str) -> DataFrame:
    return ops.extract_capacity(Tables(spark, base).opportunities(["ord", "notes", "type"]))


def stage_board(spark: SparkSession, base: str, group: str | None = "cat",
                criteria: Mapping[str, Any] | None = None) -> DataFrame:
    return ops.stage_board(_docs(spark, base), group, criteria)


STAGE_BOARD_SQL = """
WITH stages(stage, stage_order) AS (VALUES ('Lead', 1), ('Qualified', 2), ('Proposal', 3),
  ('Negotiation', 4), ('Verbal', 5), ('PO Received', 6)),
m AS (SELECT CASE WHEN cat IS NULL OR cat = '' THEN '—' ELSE cat END AS grp, stage, val
      FROM opportunity_docs WHERE stage IN (SELECT stage FROM stages)),
groups AS (SELECT DISTINCT grp FROM m)
SELECT g.grp, s.stage, CAST(s.stage_order AS INTEGER) AS stage_order,
       count(m.stage) AS count, coalesce(sum(coalesce(m.val, 0)), 0) AS value
FROM groups g CROSS JOIN stages s LEFT JOIN m ON m.grp = g.grp AND m.stage = s.stage
GROUP BY 1, 2, 3
"""


def owner_workload(spark: SparkSession, base: str) -> DataFrame:
    return ops.owner_workload(Tables(spark, base).opportunities(["lead", "stage", "status", "val"]))


OWNER_WORKLOAD_SQL = """
WITH w(stage, weight) AS (VALUES ('Lead', 1), ('Qualified', 2), ('Proposal', 3),
  ('Negotiation', 4), ('Verbal', 5), ('PO Received', 6)),
o AS (SELECT CASE WHEN lead IS NULL OR trim(lead) = '' THEN 'Unassigned' ELSE upper(trim(lead)) END
             AS owner, coalesce(w.weight, 0) AS weight, coalesce(val, 0) AS val
      FROM opportunity_docs d LEFT JOIN w ON d.stage = w.stage WHERE d.status = 'O'),
a AS (SELECT owner, CAST(sum(weight) AS BIGINT) AS effort, sum(val) AS value, count(*) AS count
      FROM o GROUP BY owner)
SELECT * FROM a
UNION ALL
SELECT 'Unassigned', 0, 0.0, 0 WHERE NOT EXISTS (SELECT 1 FROM a WHERE owner = 'Unassigned')
"""


def opportunity_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.value_quantiles(Tables(spark, base).opportunities(["stage", "val"]))


# A saved view: large deals touched in 2024-2026 that someone follows, biggest first.
DEFAULT_VIEW = {"min_value": 100000, "updated_between": ("2024-01-01", "2026-12-31"), "followed_only": True,
                "sort": [("val", "desc")], "columns": ["ord", "id", "acct", "val", "stage", "status", "updated_at"]}


def apply_saved_view(spark: SparkSession, base: str, view=None, owner: str | None = None) -> DataFrame:
    from crmworks.operators import collections as co
    from crmworks.operators import insights

    t = Tables(spark, base)
    current = co.apply_collection_changes(t.store())[0]
    follows = insights.followed_items(current, owner)
    return insights.apply_saved_view(t.opportunities(), view or DEFAULT_VIEW, follows)


def review_sections(spark: SparkSession, base: str, as_of=None, group: str = "cat") -> DataFrame:
    """Review sections as of the latest update in the data; deck items are manual moves."""
    from crmworks.operators import collections as co
    from crmworks.operators import insights
    from pyspark.sql import functions as F

    t = Tables(spark, base)
    docs = t.opportunities()
    when = as_of or docs.agg(utc_date(F.max("updated_at"))).first()[0]
    current = co.apply_collection_changes(t.store())[0]
    v = co.parsed(F.col("data"))
    moves = (current.where(F.col("collection") == F.lit("decks"))
             .select(F.explode(F.coalesce(F.try_variant_get(v, "$.items", "array<string>"),
                                          F.array().cast("array<string>"))).alias("id"),
                     F.lit("Deck").alias("section")))
    return insights.review_sections(docs, when, moves, group)


def win_likelihood_model(spark: SparkSession, base: str) -> DataFrame:
    from crmworks.operators import insights

    return insights.win_likelihood(Tables(spark, base).opportunities())


def forecast_by_close_period(spark: SparkSession, base: str) -> DataFrame:
    return ops.forecast_by_close_period(Tables(spark, base).opportunities(["close", "status", "val", "prob"]))


FORECAST_BY_CLOSE_PERIOD_SQL = """
WITH o AS (
  SELECT *, regexp_full_match(coalesce(close, ''), '[0-9]{4}(-Q[1-4])?') AS dated FROM opportunity_docs
  WHERE status = 'O')
SELECT CASE WHEN dated THEN close ELSE 'unscheduled' END AS period,
  CASE WHEN NOT dated THEN NULL
       WHEN length(close) = 4 THEN make_date(CAST(close AS INTEGER), 12, 31)
       ELSE last_day(make_date(CAST(substr(close, 1, 4) AS INTEGER), CAST(substr(close, 7, 1) AS INTEGER) * 3, 1))
  END AS period_end,
  count(*) AS count, coalesce(sum(coalesce(val, 0)), 0) AS total_value,
  CAST(floor(coalesce(sum(coalesce(val, 0) * coalesce(prob, 0)), 0) + 0.5) AS DOUBLE) AS weighted_value
FROM o GROUP BY 1, 2
"""


_TPY = r"(?i)(\d[\d,]*)\s*(tpy|t/y|tons per year)"
_UNITS = r"(?i)\b(\d+)\s+(units|unit|dryers|dryer|lines|line)\b"


def _first_hit_sql(pattern: str) -> str:
    return (f"coalesce(nullif(regexp_extract(coalesce(notes, ''), '{pattern}', 1), ''), "
            f"nullif(regexp_extract(coalesce(type, ''), '{pattern}', 1), ''))")


EXTRACT_CAPACITY_SQL = f"""
SELECT ord, TRY_CAST(replace({_first_hit_sql(_TPY)}, ',', '') AS BIGINT) AS tpy,
       TRY_CAST({_first_hit_sql(_UNITS)} AS BIGINT) AS units
FROM opportunity_docs
"""

_LABEL_CASE = "CASE t " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ops.TAG_LABELS.items()) + " ELSE t END"

DECODE_TAGS_SQL = f"""
WITH u AS (SELECT ord, list_transform(coalesce(tags, []), lambda t: upper(t)) AS tags FROM opportunity_docs)
SELECT ord, tags, array_to_string(tags, ' ') AS tags_text, list_transform(tags, lambda t: {_LABEL_CASE}) AS labels
FROM u
"""
