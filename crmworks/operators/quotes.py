"""Quotes and prices: the price book, line pricing, totals, numbering and quote writes.

Money is `decimal(18,4)` at rest and is computed in exact decimals; each
output amount is rounded once, halves away from zero. Quote-level work
aggregates lines per quote first (partial aggregation) and then joins the
small per-quote result to the headers, so a quote with very many lines never
gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmworks.functions.columns import (
    MONEY, QTY, format_money, is_blank, line_amount, lower_ascii, money, numeric_text, present, quote_amounts, strip_space,
)
from crmworks.operators.common import attach_scalar_row, carry_forward, clamp, global_row_number, keyed_row_number

QUOTE_STATUSES = ["Draft", "Sent", "Accepted", "Declined", "Expired"]


# ---------------------------------------------------------------- prices

def price_writes(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Every price write with its effective currency and whether its product exists."""
    known = products.select(F.col("seed_id").alias("product_seed_id"), F.lit(True).alias("known")).distinct()
    cur = F.when(is_blank("currency"), F.lit("USD")).otherwise(F.col("currency"))
    return (prices.withColumn("currency", cur)
            .join(known, "product_seed_id", "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))


def upsert_prices(prices: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current (product, currency) rows and the rejected writes.

    The last accepted write per key replaces the row whole, so a NULL cost
    clears an earlier one. One aggregation with map-side combine; a key written
    very often is folded before the shuffle.
    """
    w = price_writes(prices, products)
    current = (w.where("known").groupBy("product_seed_id", "currency")
               .agg(F.max_by(F.struct("price", "cost", "change_seq"), F.col("change_seq")).alias("r"))
               .select("product_seed_id", "currency", F.col("r.price").cast(MONEY).alias("price"),
                       F.col("r.cost").cast(MONEY).alias("cost"), F.col("r.change_seq").alias("change_seq")))
    rejected = w.where(~F.col("known")).select("change_seq", "product_seed_id",
                                               F.lit("unknown_product").alias("reason"))
    return current, rejected


def price_book(current: DataFrame, products: DataFrame, category: str | None = None) -> DataFrame:
    p = products.select(F.col("seed_id").alias("product_seed_id"), F.col("pn").alias("code"), "name",
                        "category", "unit")
    if category is not None:
        p = p.where(F.col("category") == F.lit(category))
    return (current.join(p, "product_seed_id")
            .select("product_seed_id", "code", "name", "category", "unit", "currency", "price", "cost")
            .orderBy(F.col("category").asc_nulls_first(), F.col("code").asc_nulls_first(),
                     "product_seed_id", "currency"))


def search_catalog(products: DataFrame, current: DataFrame, query: str | None = None,
                   category: str | None = None, limit: int | None = None) -> DataFrame:
    """Products with their optional prices; only '%' and '_' in the query are wildcards, and only A to Z ignore case."""
    n = clamp(limit, 40, 1, 200)
    p = products.drop("price")
    if category is not None:
        p = p.where(F.col("category") == F.lit(category))
    if query:
        pattern = lower_ascii(F.lit("%" + query.replace("\\", "\\\\") + "%"))
        p = p.where(F.like(lower_ascii("pn"), pattern) | F.like(lower_ascii("name"), pattern)
                    | F.like(lower_ascii("category"), pattern))
    priced = current.select(F.col("product_seed_id").alias("seed_id"), "price", "currency")
    return (p.join(priced, "seed_id", "left")
            .select("seed_id", F.col("pn").alias("code"), "name", "category", "structure", "price", "currency")
            .orderBy(F.col("category").asc_nulls_first(), F.col("code").asc_nulls_first(), "seed_id",
                     F.col("currency").asc_nulls_first())
            .limit(n))


# ---------------------------------------------------------------- lines

def _text(c: str) -> Column:
    return F.when(present(c), F.col(c))


def resolve_lines(lines: DataFrame, currency_of_line: DataFrame, products: DataFrame,
                  current: DataFrame) -> DataFrame:
    """Resolve lines to catalog products by id, else by code, and apply line defaults.

    `currency_of_line` gives each line id the currency whose book price applies.
    Products are de-duplicated by code (smallest seed_id) before the code join,
    so both joins are key-to-one.
    """
    prod = products.select(F.col("seed_id").alias("p_id"), F.col("pn").alias("p_code"),
                           F.col("name").alias("p_name"), F.col("unit").alias("p_unit"))
    by_code = (products.where(present("pn")).groupBy(F.col("pn").alias("code_key"))
               .agg(F.min("seed_id").alias("code_id")))
    l = (lines.join(currency_of_line, "id", "left")
         .withColumn("want_id", _text("product_seed_id"))
         .withColumn("code_key", F.when(F.col("want_id").isNull(), _text("code"))))
    # Most lines have no code key; they are set aside, so that NULL is no hot join key.
    coded = l.where(F.col("code_key").isNotNull()).join(by_code, "code_key", "left")
    l = coded.unionByName(l.where(F.col("code_key").isNull()), allowMissingColumns=True)
    l = l.withColumn("match_id", F.coalesce("want_id", "code_id"))
    l = l.join(prod, l["match_id"] == prod["p_id"], "left")
    book = current.select(F.col("product_seed_id").alias("b_id"), F.col("currency").alias("book_currency"),
                          F.col("price").alias("book_price"))
    l = l.join(book, (F.col("p_id") == F.col("b_id")) & (F.col("book_currency") == F.col("line_currency")),
               "left")
    hit = F.col("p_id").isNotNull()
    desc = F.when(hit & ~present("description"), F.col("p_name")).otherwise(F.col("description"))
    unit = F.when(hit & ~present("unit"), F.col("p_unit")).otherwise(F.col("unit"))
    price = F.when(hit & F.col("unit_price").isNull(), F.coalesce(F.col("book_price"), F.lit(0)).cast(MONEY)) \
        .otherwise(F.col("unit_price"))
    qty = F.when(F.col("qty").isNull() | (F.col("qty") == F.lit(0)), F.lit(1).cast(QTY)).otherwise(F.col("qty"))
    out = l.select(
        "id", "quote_id",
        F.when(hit, F.col("p_id")).alias("product_seed_id"),
        F.when(hit, F.col("p_code")).otherwise(F.col("code")).alias("code"),
        desc.alias("description"),
        qty.cast(QTY).alias("qty"),
        F.when(present(unit), unit).otherwise(F.lit("ea")).alias("unit"),
        F.coalesce(price, F.lit(0)).cast(MONEY).alias("unit_price"),
        hit.alias("matched"),
        *[c for c in ("line_no",) if c in lines.columns])
    return out.withColumn("line_total", money(line_amount("qty", "unit_price")))


def quote_currency_of_lines(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """Book currency per line: its quote's currency, USD when NULL or the quote is unknown."""
    q = quotes.select(F.col("id").alias("quote_id"), F.col("currency").alias("q_currency"))
    return (lines.select("id", "quote_id").join(q, "quote_id", "left")
            .select("id", F.coalesce("q_currency", F.lit("USD")).alias("line_currency")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines numbered 1..n per quote: stored line_no (NULLs last), then id.

    Numbered with `keyed_row_number`, so a quote with a huge share of all
    lines is still numbered by many tasks.
    """
    return keyed_row_number(lines, ["quote_id"], [F.col("line_no").asc_nulls_last(), F.col("id")], "line_no")


def quote_lines_sorted(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each header with its line ids ordered by line_no (NULL first), then id."""
    per = (lines.groupBy("quote_id")
           .agg(F.sort_array(F.collect_list(F.struct(F.col("line_no").isNotNull().alias("a"),
                                                     F.col("line_no").alias("b"), F.col("id").alias("c"))))
                .alias("ls")))
    q = quotes.select("id", "status", "customer_name")
    return (q.join(per, q["id"] == per["quote_id"], "left")
            .select("id", "status", "customer_name",
                    F.coalesce(F.transform("ls", lambda s: s["c"]), F.array().cast("array<string>")).alias("lines"))
            .withColumn("n_lines", F.size("lines").cast("long")))


def subtotals(lines: DataFrame, amount: Column | None = None) -> DataFrame:
    amt = line_amount("qty", "unit_price") if amount is None else amount
    return lines.groupBy("quote_id").agg(F.sum(amt).alias("subtotal"), F.count(F.lit(1)).alias("n_lines"))


def totals_for(headers: DataFrame, sub: DataFrame, mode_default_pct: bool = True) -> DataFrame:
    """Join per-quote subtotals to headers and compute discount, tax and total."""
    h = headers.join(sub.withColumnRenamed("quote_id", "id"), "id", "left")
    s = F.coalesce(F.col("subtotal"), F.lit(0))
    a = quote_amounts(s, F.col("discount"), F.col("discount_mode"), F.col("freight"), F.col("tax_pct"))
    return h.select("*", money(s).alias("_subtotal"), money(a["discount"]).alias("_discount"),
                    money(a["tax"]).alias("_tax"), money(a["total"]).alias("_total"))


def quote_totals(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    t = totals_for(quotes.select("id", "discount", "discount_mode", "freight", "tax_pct"), subtotals(lines))
    return t.select("id", F.col("_subtotal").alias("subtotal"), F.col("_discount").alias("discount"),
                    F.col("_tax").alias("tax"), F.col("_total").alias("total"))


def line_counts(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy(F.col("quote_id").alias("id")).agg(F.count(F.lit(1)).alias("n_lines"))
    return (quotes.join(counts, "id", "left")
            .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("long")))


def quote_line_counts(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    return (line_counts(quotes.select("id", "rev", "customer_name", "status", "created_at"), lines)
            .select("id", "rev", "customer_name", "status", "created_at", "n_lines")
            .orderBy(F.col("created_at").desc_nulls_last(), "id"))


def recent_quotes(quotes: DataFrame, lines: DataFrame, status: str | None = None, top: int = 100) -> DataFrame:
    q = quotes if status is None else quotes.where(F.col("status") == F.lit(status))
    newest = (q.select("id", "rev", "customer_name", "project", "status", "currency", "quote_date", "created_at")
              .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).limit(top))
    return line_counts(newest, lines).select("id", "rev", "customer_name", "project", "status", "currency",
                                             "quote_date", "n_lines")


def null_dangling_refs(quotes: DataFrame, lines: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    acc = accounts.select(F.col("seed_id").alias("ref"), F.lit(True).alias("ok")).distinct()
    prod = products.select(F.col("seed_id").alias("ref"), F.lit(True).alias("ok")).distinct()

    def check(df: DataFrame, kind: str, keys: DataFrame) -> DataFrame:
        j = df.join(keys, "ref", "left")
        bad = F.col("ref").isNotNull() & F.col("ok").isNull()
        return j.select(F.lit(kind).alias("kind"), "id", F.when(bad, F.lit(None)).otherwise(F.col("ref")).alias("ref"),
                        bad.alias("nulled"))

    return (check(quotes.select("id", F.col("customer_org_seed_id").alias("ref")), "quote", acc)
            .unionByName(check(lines.select("id", F.col("product_seed_id").alias("ref")), "line", prod)))


def number_quote_lines(lines: DataFrame) -> DataFrame:
    n = number_lines(lines.select("id", "quote_id", "line_no", "qty", "unit_price"))
    return n.select("id", "quote_id", "line_no", money(line_amount("qty", "unit_price")).alias("line_total"))


# ---------------------------------------------------------------- numbering

def quote_suffix(key: Column, salt: str = "") -> Column:
    """A 1-6 character lower-case base-36 suffix derived from a hash of the key."""
    h = F.pmod(F.xxhash64(F.concat(key, F.lit(salt))), F.lit(2176782336))
    return F.lower(F.conv(h.cast("string"), 10, 36))


def allocate_numbers(requests: DataFrame, existing: DataFrame, order: list[Column]) -> DataFrame:
    """seq = max existing seq + k for the k-th request; id QUO-<seq padded to 5>-<suffix>.

    The suffix comes from a hash of the source id; an id that would equal an
    existing one takes a second hash instead. New ids never collide with each
    other because their sequence parts differ.
    """
    top = existing.agg(F.coalesce(F.max("seq"), F.lit(0)).cast("long").alias("m"))
    numbered = attach_scalar_row(global_row_number(requests, order, "k"), top)
    stem = F.concat(F.lit("QUO-"), F.format_string("%05d", F.col("m") + F.col("k")), F.lit("-"))
    first = numbered.withColumn("seq", F.col("m") + F.col("k")).withColumn(
        "id", F.concat(stem, quote_suffix(F.col("source_id"))))
    taken = existing.select(F.col("id").alias("id"), F.lit(True).alias("taken"))
    return (first.join(taken, "id", "left")
            .withColumn("id", F.when(F.col("taken"), F.concat(stem, quote_suffix(F.col("source_id"), "#")))
                        .otherwise(F.col("id")))
            .drop("taken", "m", "k"))


def allocate_quote_numbers(quotes: DataFrame) -> DataFrame:
    req = quotes.where(F.col("status") == F.lit("Draft")).select(F.col("id").alias("source_id"), "created_at")
    out = allocate_numbers(req, quotes.select("id", "seq"), [F.col("created_at").asc_nulls_first(),
                                                            F.col("source_id")])
    return out.select("source_id", "seq", "id")


# ---------------------------------------------------------------- writes

def create_quotes(quotes: DataFrame, lines: DataFrame, products: DataFrame,
                  current: DataFrame) -> dict[str, DataFrame]:
    """Create priced quotes from requests (headers with their lines).

    Returns the outcome per request and the new header and line tables.
    """
    n_per = lines.groupBy(F.col("quote_id").alias("source_id")).agg(F.count(F.lit(1)).alias("n_req"))
    req = (quotes.withColumnRenamed("id", "source_id").join(n_per, "source_id", "left")
           .withColumn("n_req", F.coalesce("n_req", F.lit(0))))
    outcome = (F.when(is_blank("customer_name"), F.lit("no_customer"))
               .when(F.col("n_req") == 0, F.lit("no_lines")).otherwise(F.lit("created")))
    req = req.withColumn("outcome", outcome)
    accepted = req.where(F.col("outcome") == F.lit("created"))
    ids = allocate_numbers(accepted.select("source_id", "created_at"), quotes.select("id", "seq"),
                           [F.col("created_at").asc_nulls_first(), F.col("source_id")])
    new_ids = ids.select("source_id", F.col("id").alias("new_id"), "seq")
    cur = accepted.select("source_id", F.coalesce("currency", F.lit("USD")).alias("line_currency"))
    req_lines = number_lines(lines).join(cur.withColumnRenamed("source_id", "quote_id"), "quote_id")
    resolved = resolve_lines(req_lines.drop("line_currency"),
                             req_lines.select("id", "line_currency"), products, current)
    resolved = resolved.join(new_ids.withColumnRenamed("source_id", "quote_id"), "quote_id")
    new_lines = resolved.select(
        F.concat("new_id", F.lit("-L"), F.col("line_no").cast("string")).alias("id"),
        F.col("new_id").alias("quote_id"), "line_no", "product_seed_id", "code", "description", "qty", "unit",
        "unit_price", "line_total")
    sub = subtotals(resolved)
    heads = accepted.drop("seq").join(new_ids, "source_id")
    t = totals_for(heads.withColumnRenamed("source_id", "id"), sub)
    stated = {
        "id": F.col("new_id"), "rev": F.lit("R0"), "status": F.when(present("status"), F.col("status")).otherwise(F.lit("Draft")),
        "currency": F.coalesce("currency", F.lit("USD")), "discount_mode": F.coalesce("discount_mode", F.lit("pct")),
        "version": F.lit(1).cast("long")}
    headers = t.select(
        *[stated.get(c, F.col(c)).alias(c) for c in quotes.columns],
        F.col("_subtotal").alias("subtotal"), F.col("_total").alias("total"), F.col("id").alias("source_id"), "n_lines")
    result = (req.select("source_id", "outcome")
              .join(headers.select("source_id", "seq", F.col("n_lines").cast("long").alias("n_lines"),
                                   "subtotal", "total"), "source_id", "left"))
    return {"result": result, "quotes": headers.drop("source_id", "n_lines"), "quote_lines": new_lines}


def save_quotes(quotes: DataFrame, lines: DataFrame, accounts: DataFrame,
                products: DataFrame) -> dict[str, DataFrame]:
    """Re-save every header with its lines: references repaired, lines renumbered, totals recomputed."""
    acc = accounts.select(F.col("seed_id").alias("customer_org_seed_id"), F.lit(True).alias("acc_ok")).distinct()
    prod = products.select(F.col("seed_id").alias("product_seed_id"), F.lit(True).alias("prod_ok")).distinct()
    q = (quotes.join(acc, "customer_org_seed_id", "left")
         .withColumn("customer_org_seed_id", F.when(F.col("acc_ok"), F.col("customer_org_seed_id")))
         .withColumn("outcome", F.when(is_blank("customer_name"), F.lit("no_customer")).otherwise(F.lit("saved"))))
    ok_ids = q.where(F.col("outcome") == F.lit("saved")).select(F.col("id").alias("quote_id"))
    l = (lines.join(ok_ids, "quote_id", "left_semi").join(prod, "product_seed_id", "left")
         .withColumn("product_seed_id", F.when(F.col("prod_ok"), F.col("product_seed_id"))))
    l = number_lines(l).select(
        F.coalesce(F.col("id"), F.concat("quote_id", F.lit("-L"), F.col("line_no").cast("string"))).alias("id"),
        "quote_id", "line_no", "product_seed_id", "code",
        F.when(present("description"), F.col("description")).otherwise(F.lit("")).alias("description"),
        F.coalesce("qty", F.lit(0)).cast(QTY).alias("qty"),
        F.when(present("unit"), F.col("unit")).otherwise(F.lit("ea")).alias("unit"),
        F.coalesce("unit_price", F.lit(0)).cast(MONEY).alias("unit_price"))
    l = l.withColumn("line_total", money(line_amount("qty", "unit_price")))
    sub = subtotals(l)
    t = totals_for(q, sub)
    saved = t.where(F.col("outcome") == F.lit("saved"))
    headers = saved.select(
        *[c for c in quotes.columns if c not in ("version",)],
        (F.coalesce(F.col("version"), F.lit(0)) + 1).cast("long").alias("version"),
        F.col("_subtotal").alias("subtotal"), F.col("_total").alias("total"))
    # A rejected quote keeps its stored header, as it keeps its lines.
    headers = headers.unionByName(quotes.where(is_blank("customer_name")), allowMissingColumns=True)
    result = t.select("id", "outcome",
                      F.when(F.col("outcome") == F.lit("saved"), F.coalesce(F.col("version"), F.lit(0)) + 1)
                      .cast("long").alias("version"),
                      F.when(F.col("outcome") == F.lit("saved"), F.coalesce(F.col("n_lines"), F.lit(0)))
                      .cast("long").alias("n_lines"),
                      F.when(F.col("outcome") == F.lit("saved"), F.col("_subtotal")).alias("subtotal"),
                      F.when(F.col("outcome") == F.lit("saved"), F.col("_total")).alias("total"))
    kept_lines = lines.join(ok_ids, "quote_id", "left_anti")
    return {"result": result, "quotes": headers, "quote_lines": l, "untouched_lines": kept_lines}


def append_quote_lines(quotes: DataFrame, lines: DataFrame, products: DataFrame,
                       current: DataFrame) -> dict[str, DataFrame]:
    """Append every line with a NULL line_no to its quote again, priced, after the quote's last line."""
    known = quotes.select(F.col("id").alias("quote_id"), "currency", "version", "discount", "discount_mode",
                          "freight", "tax_pct")
    req = lines.where(F.col("line_no").isNull()).drop("line_no")
    accepted = req.join(known.select("quote_id"), "quote_id", "left_semi")
    rejected = req.join(known.select("quote_id"), "quote_id", "left_anti").select(
        "id", "quote_id", F.lit("not_found").alias("reason"))
    top = lines.groupBy("quote_id").agg(F.coalesce(F.max("line_no"), F.lit(0)).alias("top"))
    numbered = (keyed_row_number(accepted.join(top, "quote_id", "left"), ["quote_id"], [F.col("id")], "_k")
                .withColumn("line_no", (F.coalesce("top", F.lit(0)) + F.col("_k")).cast("long"))
                .drop("top", "_k"))
    resolved = resolve_lines(numbered, quote_currency_of_lines(numbered, quotes), products, current)
    new_lines = resolved.select(
        F.concat("quote_id", F.lit("-L"), F.col("line_no").cast("string")).alias("id"), "quote_id", "line_no",
        "product_seed_id", "code", "description", "qty", "unit", "unit_price", "line_total")
    all_lines = lines.select("quote_id", "qty", "unit_price", "line_no").unionByName(
        new_lines.select("quote_id", "qty", "unit_price", "line_no"))
    added = new_lines.groupBy("quote_id").agg(F.count(F.lit(1)).alias("added"))
    sub = all_lines.groupBy("quote_id").agg(F.sum(line_amount("qty", "unit_price")).alias("subtotal"),
                                            F.max("line_no").alias("max_line_no"))
    touched = known.join(added, "quote_id").join(sub, "quote_id", "left").withColumnRenamed("quote_id", "id")
    s = F.coalesce(F.col("subtotal"), F.lit(0))
    a = quote_amounts(s, F.col("discount"), F.col("discount_mode"), F.col("freight"), F.col("tax_pct"))
    result = touched.select("id", F.col("added").cast("long").alias("added"),
                            F.col("max_line_no").cast("long").alias("max_line_no"),
                            (F.coalesce(F.col("version"), F.lit(0)) + F.col("added")).cast("long").alias("version"),
                            money(s).alias("subtotal"), money(a["total"]).alias("total"))
    new = result.select("id", F.col("version").alias("new_version"), "subtotal", "total")
    headers = (quotes.join(new, "id", "left")
               .withColumn("version", F.coalesce("new_version", "version")).drop("new_version"))
    return {"result": result, "quotes": headers, "quote_lines": new_lines, "rejected": rejected}


def set_quote_status(quotes: DataFrame, as_of) -> DataFrame:
    """Expire sent quotes past their validity and repair misspelt statuses."""
    s = F.col("status")
    fixed = F.concat(F.upper(F.substring(F.trim(s), 1, 1)), F.lower(F.expr("substring(trim(status), 2)")))
    requested = (F.when((s == F.lit("Sent")) & (F.col("valid_until") < F.lit(as_of).cast("date")), F.lit("Expired"))
                 .when(s.isNull() | ~s.isin(QUOTE_STATUSES), F.coalesce(fixed, F.lit(""))))
    req = quotes.select("id", "status", "version", requested.alias("requested")).where(F.col("requested").isNotNull())
    good = F.col("requested").isin(QUOTE_STATUSES)
    return req.select(
        "id", "requested", F.when(good, F.lit("applied")).otherwise(F.lit("bad_status")).alias("outcome"),
        F.when(good, F.col("requested")).otherwise(F.col("status")).alias("status"),
        F.when(good, F.coalesce(F.col("version"), F.lit(0)) + 1).otherwise(F.col("version")).cast("long")
        .alias("version"))


def delete_quotes(quotes: DataFrame, lines: DataFrame, ids: DataFrame) -> dict[str, DataFrame]:
    gone = ids.select(F.col("id")).where(F.col("id").isNotNull()).distinct()
    return {"quotes": quotes.join(gone, "id", "left_anti"),
            "quote_lines": lines.join(gone.withColumnRenamed("id", "quote_id"), "quote_id", "left_anti")}


def format_totals(quotes: DataFrame, lines: DataFrame) -> DataFrame:
    t = quote_totals(quotes, lines).join(quotes.select("id", "currency"), "id")
    return t.select("id", format_money(F.col("total"), F.col("currency")).alias("total_text"))


# ---------------------------------------------------------------- margins and drafts

def quote_margins(quotes: DataFrame, lines: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue, cost and margin of every quote at the product costs in force when it was created.

    Lines and price writes of a (product, currency) are put in one order of time,
    and each line takes the last cost before it. Of several writes up to a time,
    the one that arrived last counts. Lines without a known cost are counted, not
    valued.
    """
    resolved = resolve_lines(lines, quote_currency_of_lines(lines, quotes), products, upsert_prices(prices, products)[0])
    writes = price_writes(prices, products).where("known").select(
        F.col("product_seed_id").alias("p_id"), F.col("currency").alias("p_currency"), F.col("changed_at").alias("at"), "change_seq",
        F.struct("change_seq", F.col("cost").cast(MONEY).alias("cost")).alias("write"))
    # a write that arrived before an earlier-dated one is never in force
    newest = Window.partitionBy("p_id", "p_currency").orderBy("at", "change_seq").rowsBetween(Window.unboundedPreceding, 0)
    writes = writes.withColumn("write", F.max("write").over(newest))
    heads = quotes.select(F.col("id").alias("quote_id"), F.col("created_at").alias("at"),
                          F.when(present("currency"), F.col("currency")).otherwise(F.lit("USD")).alias("p_currency"))
    priced = resolved.select("quote_id", "qty", "line_total", F.when(F.col("matched"), F.col("product_seed_id")).alias("p_id")) \
        .join(heads, "quote_id")
    matched = carry_forward(
        priced.where("p_id IS NOT NULL").unionByName(writes, allowMissingColumns=True), ["p_id", "p_currency"],
        [F.col("at"), F.col("change_seq").asc_nulls_last()], "write").where("quote_id IS NOT NULL")
    costed = matched.unionByName(priced.where("p_id IS NULL"), allowMissingColumns=True).withColumn("unit_cost", F.col("write.cost"))
    known = F.col("unit_cost").isNotNull()
    sums = costed.groupBy(F.col("quote_id").alias("id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~known).alias("uncosted"),
        F.sum(F.when(known, F.col("line_total"))).alias("revenue"),
        F.sum(F.when(known, F.col("qty") * F.col("unit_cost"))).alias("cost"))
    wide = lambda c: F.round(c, 4).cast("decimal(28,4)")
    revenue, cost = F.coalesce("revenue", F.lit(0)), F.coalesce("cost", F.lit(0))
    return quotes.select("id").join(sums, "id", "left").select(
        "id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.coalesce("uncosted", F.lit(0)).cast("long").alias("uncosted"),
        wide(revenue).alias("revenue"), wide(cost).alias("cost"), wide(revenue - cost).alias("margin"),
        F.when(revenue != 0, F.lit(100.0) * (revenue - cost).cast("double") / revenue.cast("double")).alias("margin_pct"))


def draft_from_opportunities(docs: DataFrame, links: DataFrame, accounts: DataFrame, contacts: DataFrame, quotes: DataFrame,
                             quote_date, prepared_by: str) -> DataFrame:
    """A draft quote header for every open opportunity that is linked to a named site.

    `accounts` has one row per seed_id. The contact is the site's first by
    seed_id. Numbers follow the highest one in `quotes`, in the order of the
    opportunities.
    """
    phone = F.when(present("business_phone"), F.col("business_phone")).otherwise(_text("mobile_phone"))
    contact = (contacts.where(F.col("matched_account_seed_id").isNotNull())
               .groupBy(F.col("matched_account_seed_id").alias("site"))
               .agg(F.min_by(F.struct(_text("full_name").alias("name"), _text("email").alias("email"), phone.alias("phone")), "seed_id").alias("c")))
    site = accounts.where(present("name")).select(
        F.col("seed_id").alias("site"), F.col("name").alias("customer_name"),
        F.concat_ws(", ", _text("street1"), _text("street2"), _text("city")).alias("customer_address"))
    sources = (docs.where(F.col("status") == F.lit("O")).select("ord", F.col("id").alias("opportunity_id"), "type", "notes", "currency")
               .join(links.select("ord", F.col("site_seed_id").alias("site")), "ord").join(site, "site").join(contact, "site", "left")
               .withColumn("source_id", F.concat(F.col("ord").cast("string"), F.lit(":"), F.col("opportunity_id"))))
    now = F.lit(quote_date).cast("timestamp")
    return allocate_numbers(sources, quotes.select("id", "seq"), [F.col("ord")]).select(
        F.col("ord").alias("opportunity_ord"), "opportunity_id", "id", "seq", F.col("site").alias("customer_org_seed_id"),
        "customer_name", _text("customer_address").alias("customer_address"), F.col("c.name").alias("contact_name"),
        F.col("c.email").alias("contact_email"), F.col("c.phone").alias("contact_phone"), F.col("type").alias("project"),
        F.col("notes").alias("scope"), F.when(present("currency"), F.col("currency")).otherwise(F.lit("USD")).alias("currency"),
        F.lit("R0").alias("rev"), F.lit("Draft").alias("status"), F.lit(1).cast("long").alias("version"),
        now.cast("date").alias("quote_date"), F.lit(prepared_by).alias("prepared_by"), now.alias("created_at"), F.lit(prepared_by).alias("created_by"))


def _currency(c: str) -> Column:
    return F.when(present(c), F.col(c)).otherwise(F.lit("USD"))


def link_quotes_to_opportunities(quotes: DataFrame, totals: DataFrame, docs: DataFrame, links: DataFrame) -> DataFrame:
    """The opportunity that each quote was written for: its customer's latest one when the quote was created.

    `docs` has ord, id, created_at, val and currency, `links` gives the site of
    each ord. Quotes of an opportunity are numbered by time of creation. `gap` is
    the quote's total minus the opportunity's value, if both have one currency.
    """
    offers = links.where("site_seed_id IS NOT NULL").select("ord", F.col("site_seed_id").alias("site")).join(
        docs.select("ord", F.col("created_at").alias("at"), F.struct("ord", "id", "val", _currency("currency").alias("currency")).alias("deal")), "ord")
    asked = quotes.where("customer_org_seed_id IS NOT NULL").select(
        F.col("id").alias("quote_id"), F.col("customer_org_seed_id").alias("site"), F.col("created_at").alias("at"))
    found = carry_forward(offers.unionByName(asked, allowMissingColumns=True), ["site"],
                          [F.col("at"), F.col("ord").asc_nulls_last()], "deal").where("quote_id IS NOT NULL AND deal IS NOT NULL")
    numbered = keyed_row_number(found.select("quote_id", "deal", F.col("deal.ord").alias("deal_ord"), "at"), ["deal_ord"],
                                [F.col("at"), F.col("quote_id")], "quote_no").withColumnRenamed("quote_id", "id")
    same = _currency("currency") == F.col("deal.currency")
    return quotes.select("id", "currency").join(numbered, "id", "left").join(totals.select("id", "total"), "id").select(
        "id", F.col("deal.ord").alias("opportunity_ord"), F.col("deal.id").alias("opportunity_id"), "quote_no", "total",
        F.col("deal.val").alias("val"), F.when(same, F.col("total").cast("double") - F.col("deal.val")).alias("gap"))


def requote(quotes: DataFrame, lines: DataFrame, products: DataFrame, current: DataFrame) -> DataFrame:
    """What every open quote (Draft or Sent) comes to at its own prices and at the current price book."""
    heads = quotes.where(F.col("status").isin("Draft", "Sent"))
    own = lines.join(heads.select(F.col("id").alias("quote_id")), "quote_id", "left_semi")
    currency = quote_currency_of_lines(own, heads)
    book = current.select("product_seed_id", F.col("currency").alias("line_currency"), F.col("price").alias("book_price"))
    priced = resolve_lines(own, currency, products, current).join(currency, "id").join(
        book, ["product_seed_id", "line_currency"], "left")
    new = F.coalesce("book_price", "unit_price").cast(MONEY)
    sums = priced.withColumn("new_price", new).groupBy(F.col("quote_id").alias("id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("new_price") != F.col("unit_price")).alias("repriced"),
        F.sum(line_amount("qty", "unit_price")).alias("old_sum"), F.sum(line_amount("qty", "new_price")).alias("new_sum"))

    def total(c: str) -> Column:
        amounts = quote_amounts(F.coalesce(c, F.lit(0)), F.col("discount"), F.col("discount_mode"), F.col("freight"), F.col("tax_pct"))
        return F.round(amounts["total"], 4).cast("decimal(28,4)")

    none = F.lit(0).cast("long")
    return heads.join(sums, "id", "left").select(
        "id", F.coalesce("lines", none).alias("lines"), F.coalesce("repriced", none).alias("repriced"),
        total("old_sum").alias("old_total"), total("new_sum").alias("new_total")) \
        .withColumn("difference", (F.col("new_total") - F.col("old_total")).cast("decimal(28,4)"))


# ---------------------------------------------------------------- freight and revisions

def fill_freight(quotes: DataFrame, responses: DataFrame) -> DataFrame:
    """Quote headers with the cheapest rate of their latest usable carrier response as freight.

    Adds carrier, service and response_id, NULL where a quote keeps its freight.
    A response needs both zip codes and a weight; a rate must be a plain number in
    the quote's currency. Equal rates go by fewest days, carrier and service.
    """
    asked = present("from_zip") & present("to_zip") & (F.col("weight_oz") != 0)
    text = strip_space("r.rate")
    days = F.coalesce("r.delivery_days", "r.est_delivery_days")
    ranked = F.struct(F.col("rate"), days.isNull(), days, F.col("r.carrier").isNull(), F.col("r.carrier"), F.col("r.service").isNull(), F.col("r.service"))
    rates = (responses.where(asked).select("response_id", "quote_id", "requested_at", F.explode("rates").alias("r"))
             .where(text.rlike(r"^[0-9]{1,9}(\.[0-9]{1,4})?\z")).withColumn("rate", text.cast(MONEY))
             .withColumn("rate_currency", _currency("r.currency")))
    # the best rate of a response, then the latest response: each step folds a quote's rows before they are shuffled
    best = (rates.groupBy("quote_id", "rate_currency", "requested_at", "response_id")
            .agg(F.min_by(F.struct("rate", "r.carrier", "r.service", "response_id"), ranked).alias("best"))
            .groupBy(F.col("quote_id").alias("id"), "rate_currency")
            .agg(F.max_by("best", F.struct("requested_at", "response_id")).alias("best")))
    return (quotes.withColumn("rate_currency", _currency("currency")).join(best, ["id", "rate_currency"], "left")
            .withColumn("freight", F.coalesce("best.rate", "freight").cast(MONEY))
            .select(*quotes.columns, "best.carrier", "best.service", "best.response_id"))


def flatten_shipping_rates(responses: DataFrame) -> DataFrame:
    """One row per carrier rate of the stored answers to rate requests.

    `responses` has response_id, quote_id, from_zip, to_zip, weight_oz and
    rates. An answer counts only when its request had both zip codes and a
    non-zero weight. The rate becomes a number (other text is NULL), the
    currency defaults to USD, and the delivery days fall back to the estimate.
    """
    asked = (F.length(strip_space(F.coalesce("from_zip", F.lit("")))) > 0) \
        & (F.length(strip_space(F.coalesce("to_zip", F.lit("")))) > 0) \
        & (F.coalesce(F.col("weight_oz"), F.lit(0.0)) != F.lit(0.0))
    rates = responses.where(asked).select("response_id", "quote_id", F.posexplode("rates").alias("position", "r")) \
        .where(F.col("r").isNotNull())
    currency = strip_space(F.col("r.currency"))
    return rates.select(
        "response_id", "position", "quote_id", F.col("r.carrier").alias("carrier"), F.col("r.service").alias("service"),
        numeric_text(F.col("r.rate").cast("string")).alias("rate"),
        F.when(F.length(currency) > 0, currency).otherwise(F.lit("USD")).alias("currency"),
        F.coalesce(F.col("r.delivery_days"), F.col("r.est_delivery_days")).alias("days"))


def quote_revisions(publishes: DataFrame) -> DataFrame:
    """Revision labels R0, R1, ... per quote, one for each publish in time order, with the history.

    `publishes` has seq (arrival), quote_id, published_at and published_by.
    Equal stamps are ordered by arrival.
    """
    numbered = keyed_row_number(publishes.select("seq", "quote_id", "published_at", "published_by"),
                                ["quote_id"], [F.col("published_at"), F.col("seq")], "_n")
    return numbered.select("seq", "quote_id", "published_at", "published_by",
                           F.concat(F.lit("R"), (F.col("_n") - 1).cast("string")).alias("rev"))
