"""Jobs over quotes, quote lines, products and the price write log.

Jobs that change quotes build "stand-in" requests from the stored quotes (for
example every draft submitted again) so the write paths run over whole
tables; their write steps go through versioned table sets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.operators import ingest as ing
from crmworks.operators import quotes as qo
from crmworks.operators import sites as so
from crmworks.session import shared_dir
from crmworks.sources import store
from crmworks.sources.tables import Tables


def _current(t: Tables) -> DataFrame:
    return qo.upsert_prices(t.prices(), t.products(["seed_id"]))[0]


def upsert_prices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the price write log; publish the current prices and the rejected writes."""
    t = Tables(spark, base)
    current, rejected = qo.upsert_prices(t.prices(), t.products(["seed_id"]))
    folder = store.publish({"product_prices": current, "rejected": rejected}, out or shared_dir(spark, "prices"))
    return spark.read.parquet(f"{folder}/product_prices")


UPSERT_PRICES_SQL = """
WITH w AS (
  SELECT change_seq, product_seed_id,
         CASE WHEN currency IS NULL OR currency = '' THEN 'USD' ELSE currency END AS currency, price, cost
  FROM price_rows WHERE product_seed_id IN (SELECT seed_id FROM product_rows))
SELECT product_seed_id, currency, r.p AS price, r.c AS cost, change_seq FROM (
  SELECT product_seed_id, currency, arg_max({'p': price, 'c': cost}, change_seq) AS r,
         max(change_seq) AS change_seq
  FROM w GROUP BY product_seed_id, currency)
"""


def price_book(spark: SparkSession, base: str, category: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return qo.price_book(_current(t), t.products(), category)


PRICE_BOOK_SQL = f"""
WITH cur AS ({UPSERT_PRICES_SQL})
SELECT c.product_seed_id, p.pn AS code, p.name, p.category, p.unit, c.currency, c.price, c.cost
FROM cur c JOIN product_rows p ON p.seed_id = c.product_seed_id
"""


def search_catalog(spark: SparkSession, base: str, query: str | None = "dry_r",
                   category: str | None = None, limit: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    return qo.search_catalog(t.products(), _current(t), query, category, limit)


def resolve_quote_lines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    lines, quotes = t.quote_lines(), t.quotes()
    r = qo.resolve_lines(lines, qo.quote_currency_of_lines(lines, quotes), t.products(), _current(t))
    return r.select("id", "quote_id", "product_seed_id", "code", "description", "qty", "unit", "unit_price",
                    "line_total", "matched")


def quote_detail(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return qo.quote_lines_sorted(t.quote_lines(["id", "quote_id", "line_no"]), t.quotes())


QUOTE_DETAIL_SQL = """
SELECT q.id, q.status, q.customer_name,
  coalesce((SELECT list(l.id ORDER BY l.line_no ASC NULLS FIRST, l.id) FROM quote_line_rows l
            WHERE l.quote_id = q.id), []) AS lines,
  (SELECT count(*) FROM quote_line_rows l WHERE l.quote_id = q.id) AS n_lines
FROM quote_headers q
"""


def null_dangling_refs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return qo.null_dangling_refs(t.quotes(["id", "customer_org_seed_id"]), t.quote_lines(["id", "product_seed_id"]),
                                 t.accounts(["seed_id"]), t.products(["seed_id"]))


NULL_DANGLING_REFS_SQL = """
SELECT 'quote' AS kind, id,
  CASE WHEN customer_org_seed_id IN (SELECT seed_id FROM account_rows) THEN customer_org_seed_id END AS ref,
  customer_org_seed_id IS NOT NULL AND customer_org_seed_id NOT IN (SELECT seed_id FROM account_rows
                                                                     WHERE seed_id IS NOT NULL) AS nulled
FROM quote_headers
UNION ALL
SELECT 'line', id,
  CASE WHEN product_seed_id IN (SELECT seed_id FROM product_rows) THEN product_seed_id END,
  product_seed_id IS NOT NULL AND product_seed_id NOT IN (SELECT seed_id FROM product_rows)
FROM quote_line_rows
"""


def quote_totals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return qo.quote_totals(t.quotes(), t.quote_lines(["quote_id", "qty", "unit_price"]))


QUOTE_TOTALS_SQL = """
WITH s AS (
  SELECT quote_id, sum(coalesce(qty, 0) * coalesce(unit_price, 0)) AS subtotal
  FROM quote_line_rows GROUP BY quote_id),
b AS (
  SELECT q.id, CAST(coalesce(s.subtotal, 0) AS DECIMAL(25, 7)) AS sub,
    CASE WHEN q.discount_mode IS NULL OR q.discount_mode = 'pct'
         THEN CAST(coalesce(s.subtotal, 0) AS DECIMAL(25, 7)) * CAST(coalesce(q.discount, 0) AS DECIMAL(10, 4)) * 0.01
         ELSE CAST(coalesce(q.discount, 0) AS DECIMAL(38, 13)) END AS raw,
    coalesce(q.freight, 0) AS freight, coalesce(q.tax_pct, 0) AS tax_pct
  FROM quote_headers q LEFT JOIN s ON s.quote_id = q.id),
c AS (SELECT id, sub, least(greatest(raw, 0), sub) AS discount, freight, tax_pct FROM b),
d AS (SELECT id, sub, discount, CAST(sub - discount + freight AS DECIMAL(26, 13)) AS taxable, tax_pct FROM c)
SELECT id, round(sub, 4) AS subtotal, round(discount, 4) AS discount,
       round(taxable * tax_pct * 0.01, 4) AS tax, round(taxable + taxable * tax_pct * 0.01, 4) AS total
FROM d
"""


def quote_line_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return qo.quote_line_counts(t.quotes(), t.quote_lines(["quote_id"]))


QUOTE_LINE_COUNTS_SQL = """
SELECT q.id, q.rev, q.customer_name, q.status, q.created_at,
       (SELECT count(*) FROM quote_line_rows l WHERE l.quote_id = q.id) AS n_lines
FROM quote_headers q
"""


def recent_quotes(spark: SparkSession, base: str, status: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return qo.recent_quotes(t.quotes(), t.quote_lines(["quote_id"]), status)


RECENT_QUOTES_SQL = """
SELECT q.id, q.rev, q.customer_name, q.project, q.status, q.currency, q.quote_date,
       (SELECT count(*) FROM quote_line_rows l WHERE l.quote_id = q.id) AS n_lines
FROM quote_headers q ORDER BY q.created_at DESC NULLS LAST, q.id DESC LIMIT 100
"""


def number_quote_lines(spark: SparkSession, base: str) -> DataFrame:
    return qo.number_quote_lines(Tables(spark, base).quote_lines())


NUMBER_QUOTE_LINES_SQL = """
SELECT id, quote_id,
  row_number() OVER (PARTITION BY quote_id ORDER BY line_no ASC NULLS LAST, id) AS line_no,
  round(coalesce(qty, 0) * coalesce(unit_price, 0), 4) AS line_total
FROM quote_line_rows
"""


def allocate_quote_numbers(spark: SparkSession, base: str) -> DataFrame:
    return qo.allocate_quote_numbers(Tables(spark, base).quotes(["id", "seq", "status", "created_at"]))


def create_quotes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    res = qo.create_quotes(t.quotes(), t.quote_lines(), t.products(), _current(t))
    root = out or shared_dir(spark, "quotes-created")
    store.publish({"quotes": res["quotes"], "quote_lines": res["quote_lines"]}, root)
    return res["result"]


def save_quotes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    res = qo.save_quotes(t.quotes(), t.quote_lines(), t.accounts(["seed_id"]), t.products(["seed_id"]))
    root = out or shared_dir(spark, "quotes-saved")
    lines = res["quote_lines"].unionByName(res["untouched_lines"], allowMissingColumns=True)
    store.publish({"quotes": res["quotes"], "quote_lines": lines}, root)
    return res["result"]


def append_quote_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    res = qo.append_quote_lines(t.quotes(), t.quote_lines(), t.products(), _current(t))
    root = out or shared_dir(spark, "quotes-appended")
    lines = t.quote_lines().unionByName(res["quote_lines"], allowMissingColumns=True)
    store.publish({"quotes": res["quotes"], "quote_lines": lines, "rejected": res["rejected"]}, root)
    return res["result"]


def quote_margins(spark: SparkSession, base: str) -> DataFrame:
    """Margin of every quote at the costs in force when it was created."""
    t = Tables(spark, base)
    return qo.quote_margins(t.quotes(["id", "currency", "created_at"]), t.quote_lines(), t.products(), t.prices())


def draft_quotes_from_opportunities(spark: SparkSession, base: str, out: str | None = None,
                                    on: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                                    prepared_by: str = "system@crm.example") -> DataFrame:
    """Publish a draft quote header for every open, linked opportunity."""
    t = Tables(spark, base)
    docs = t.opportunities()
    links = so.link_opportunities_to_sites(docs, t.accounts(), ing.merge_crosswalk(t.crosswalk()))
    drafts = qo.draft_from_opportunities(docs, links.where(F.col("site_seed_id").isNotNull()), ing.keep_latest_account(t.accounts()),
                                         t.contacts(), t.quotes(["id", "seq"]), on, prepared_by)
    folder = store.publish({"quotes": drafts}, out or shared_dir(spark, "quote-drafts"))
    return spark.read.parquet(f"{folder}/quotes").drop("quote_date", "prepared_by", "created_at", "created_by")


def fill_quote_freight(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the quote headers with the cheapest stored carrier rate as freight; return it with the new totals."""
    t = Tables(spark, base)
    folder = store.publish({"quotes": qo.fill_freight(t.quotes(), t.read("carrier_responses"))}, out or shared_dir(spark, "quote-freight"))
    filled = spark.read.parquet(f"{folder}/quotes")
    totals = qo.quote_totals(filled, t.quote_lines(["quote_id", "qty", "unit_price"])).select("id", "total")
    return filled.select("id", "freight", "carrier", "service", "response_id").join(totals, "id")


FILL_QUOTE_FREIGHT_SQL = f"""
WITH r AS (
  SELECT quote_id, requested_at, response_id, unnest(rates) AS r FROM carrier_responses
  WHERE from_zip <> '' AND to_zip <> '' AND weight_oz <> 0),
u AS (
  SELECT q.id, requested_at, response_id, CAST(trim(r.rate) AS DECIMAL(18, 4)) AS rate, r.carrier, r.service,
         coalesce(r.delivery_days, r.est_delivery_days) AS days
  FROM r JOIN quote_headers q ON q.id = r.quote_id
  WHERE regexp_full_match(trim(r.rate), '[0-9]{{1,9}}(\\.[0-9]{{1,4}})?')
    AND coalesce(nullif(r.currency, ''), 'USD') = coalesce(nullif(q.currency, ''), 'USD')),
b AS (
  SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, response_id DESC, rate,
    days NULLS LAST, carrier NULLS LAST, service NULLS LAST) = 1),
filled AS (
  SELECT q.* REPLACE (coalesce(b.rate, q.freight) AS freight), b.carrier, b.service, b.response_id
  FROM quote_headers q LEFT JOIN b ON b.id = q.id),
t AS ({QUOTE_TOTALS_SQL.replace("quote_headers", "filled")})
SELECT f.id, f.freight, f.carrier, f.service, f.response_id, t.total FROM filled f JOIN t ON t.id = f.id
"""


def requote_open_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Every open quote's total at its own prices and at today's price book."""
    t = Tables(spark, base)
    return qo.requote(t.quotes(["id", "status", "currency", "discount", "discount_mode", "freight", "tax_pct"]), t.quote_lines(),
                      t.products(), _current(t))


def link_quotes_to_opportunities(spark: SparkSession, base: str) -> DataFrame:
    """Every quote with the opportunity that it was written for."""
    t = Tables(spark, base)
    docs = t.opportunities(["ord", "id", "acct", "city", "loc", "extra", "created_at", "val", "currency"])
    links = so.link_opportunities_to_sites(docs, t.accounts(), ing.merge_crosswalk(t.crosswalk()))
    quotes = t.quotes()
    return qo.link_quotes_to_opportunities(quotes, qo.quote_totals(quotes, t.quote_lines(["quote_id", "qty", "unit_price"])), docs, links)


def quote_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Revision label of every publish of a quote."""
    return qo.quote_revisions(Tables(spark, base).read("quote_publishes"))


QUOTE_REVISIONS_SQL = """
SELECT seq, quote_id, published_at, published_by,
  'R' || (row_number() OVER (PARTITION BY quote_id ORDER BY published_at, seq) - 1) AS rev
FROM quote_publishes
"""


def flatten_shipping_rates(spark: SparkSession, base: str) -> DataFrame:
    """Every carrier rate of the stored rate responses."""
    return qo.flatten_shipping_rates(Tables(spark, base).read("carrier_responses"))


FLATTEN_SHIPPING_RATES_SQL = """
WITH r AS (
  SELECT response_id, quote_id, unnest(range(len(rates))) AS position, rates FROM carrier_responses
  WHERE trim(coalesce(from_zip, '')) <> '' AND trim(coalesce(to_zip, '')) <> '' AND coalesce(weight_oz, 0) <> 0)
SELECT response_id, position, quote_id, rates[position + 1].carrier, rates[position + 1].service,
  TRY_CAST(trim(rates[position + 1].rate) AS DOUBLE) AS rate,
  coalesce(nullif(trim(rates[position + 1].currency), ''), 'USD') AS currency,
  coalesce(rates[position + 1].delivery_days, rates[position + 1].est_delivery_days) AS days
FROM r WHERE rates[position + 1] IS NOT NULL
"""


def set_quote_status(spark: SparkSession, base: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    return qo.set_quote_status(Tables(spark, base).quotes(["id", "status", "version", "valid_until"]), as_of)


SET_QUOTE_STATUS_SQL = """
WITH r AS (
  SELECT id, status, version,
    CASE WHEN status = 'Sent' AND valid_until < DATE '2026-01-01' THEN 'Expired'
         WHEN status IS NULL OR status NOT IN ('Draft', 'Sent', 'Accepted', 'Declined', 'Expired')
         THEN coalesce(upper(substr(trim(status), 1, 1)) || lower(substr(trim(status), 2)), '') END AS requested
  FROM quote_headers)
SELECT id, requested,
  CASE WHEN requested IN ('Draft', 'Sent', 'Accepted', 'Declined', 'Expired') THEN 'applied' ELSE 'bad_status' END,
  CASE WHEN requested IN ('Draft', 'Sent', 'Accepted', 'Declined', 'Expired') THEN requested ELSE status END,
  CASE WHEN requested IN ('Draft', 'Sent', 'Accepted', 'Declined', 'Expired') THEN coalesce(version, 0) + 1
       ELSE version END
FROM r WHERE requested IS NOT NULL
"""


def delete_quotes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Delete every declined quote (and one id that matches nothing) with its lines."""
    t = Tables(spark, base)
    quotes, lines = t.quotes(), t.quote_lines()
    ids = quotes.where(F.col("status") == F.lit("Declined")).select("id").unionByName(
        spark.createDataFrame([("QUO-unknown",)], "id string"))
    after = qo.delete_quotes(quotes, lines, ids)
    root = out or shared_dir(spark, "quotes-deleted")
    store.publish(after, root)
    parts = []
    for name, before in (("quotes", quotes), ("quote_lines", lines)):
        b = before.agg(F.count(F.lit(1)).alias("b"))
        a = after[name].agg(F.count(F.lit(1)).alias("a"))
        from crmworks.operators.common import attach_scalar_row
        parts.append(attach_scalar_row(b, a).select(F.lit(name).alias("table"),
                                                    (F.col("b") - F.col("a")).alias("removed"),
                                                    F.col("a").alias("remaining")))
    return parts[0].unionByName(parts[1])


def format_money(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return qo.format_totals(t.quotes(), t.quote_lines(["quote_id", "qty", "unit_price"]))


DELETE_QUOTES_SQL = """
WITH gone AS (SELECT id FROM quote_headers WHERE status = 'Declined')
SELECT 'quotes' AS "table", count(*) FILTER (WHERE id IN (SELECT id FROM gone)) AS removed,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM gone)) AS remaining FROM quote_headers
UNION ALL
SELECT 'quote_lines', count(*) FILTER (WHERE quote_id IN (SELECT id FROM gone)),
       count(*) FILTER (WHERE quote_id NOT IN (SELECT id FROM gone)) FROM quote_line_rows
"""
