"""Quotes, lines and prices."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crmworks.operators import quotes as qo
from crmworks.plans import quotes as plans
from tests.oracle import assert_matches_sql

HEAD = ("id string, discount decimal(18,4), discount_mode string, freight decimal(18,4), "
        "tax_pct decimal(7,4), currency string")
LINE = "id string, quote_id string, line_no long, qty decimal(12,3), unit_price decimal(18,4)"


@pytest.mark.parametrize("name", [
    "upsert_prices", "price_book", "quote_detail", "null_dangling_refs", "quote_totals", "quote_line_counts",
    "recent_quotes", "number_quote_lines", "set_quote_status", "delete_quotes",
])
def test_jobs_match_sql(spark, oracle_base, name):
    assert_matches_sql(getattr(plans, name)(spark, oracle_base), oracle_base, getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("discount,mode,want", [
    (10, "pct", ("250.0000", "25.0000", "20.0000", "270.0000")),
    (400, "abs", ("250.0000", "250.0000", "2.0000", "27.0000")),
    (-5, "pct", ("250.0000", "0.0000", "22.0000", "297.0000")),
    (10, None, ("250.0000", "25.0000", "20.0000", "270.0000")),
])
def test_quote_totals_hand_cases(spark, discount, mode, want):
    h = spark.createDataFrame([("Q", Decimal(discount), mode, Decimal(25), Decimal(8), "USD")], HEAD)
    l = spark.createDataFrame([("L1", "Q", 1, Decimal(2), Decimal(100)), ("L2", "Q", 2, Decimal(1), Decimal(50))], LINE)
    r = qo.quote_totals(h, l).first()
    assert tuple(str(x) for x in (r.subtotal, r.discount, r.tax, r.total)) == want


def test_quote_without_lines(spark):
    h = spark.createDataFrame([("Q", Decimal(0), "pct", Decimal(25), Decimal(8), None)], HEAD)
    r = qo.quote_totals(h, spark.createDataFrame([], LINE)).first()
    assert (str(r.subtotal), str(r.total)) == ("0.0000", "27.0000")


def test_book_price_fills_only_missing_prices(spark):
    products = spark.createDataFrame([("P1", "C1", "Widget", "m"), ("P2", "C1", "Other", None)],
                                     "seed_id string, pn string, name string, unit string")
    current = spark.createDataFrame([("P1", "USD", Decimal(40), None, 1)],
                                    "product_seed_id string, currency string, price decimal(18,4), "
                                    "cost decimal(18,4), change_seq long")
    lines = spark.createDataFrame([
        ("a", "Q", "P1", None, None, None, None, None),
        ("b", "Q", "P1", None, "", Decimal(0), Decimal(0), None),
        ("c", "Q", "nope", "C1", "x", Decimal(2), None, "kg"),
        ("d", "Q", None, "C1", None, Decimal(3), None, None),
    ], "id string, quote_id string, product_seed_id string, code string, description string, "
       "qty decimal(12,3), unit_price decimal(18,4), unit string")
    cur = lines.select("id", F.lit("USD").alias("line_currency"))
    got = {r.id: r for r in qo.resolve_lines(lines, cur, products, current).collect()}
    assert (got["a"].unit_price, got["a"].qty, got["a"].description, got["a"].unit) == (Decimal("40.0000"), Decimal("1.000"), "Widget", "m")
    assert (got["b"].unit_price, got["b"].qty, got["b"].description) == (Decimal("0.0000"), Decimal("1.000"), "Widget")
    # An unknown id is not retried by code: no match, the id is cleared.
    assert (got["c"].matched, got["c"].product_seed_id, got["c"].unit_price, got["c"].unit) == (False, None, Decimal("0.0000"), "kg")
    # By code, the smallest seed_id wins.
    assert (got["d"].product_seed_id, got["d"].unit_price, got["d"].line_total) == ("P1", Decimal("40.0000"), Decimal("120.0000"))


def test_format_money(spark):
    df = spark.createDataFrame([(Decimal("-1234.505"), "EUR"), (Decimal(0), None), (Decimal("5"), "GBP")],
                               "a decimal(18,4), c string")
    got = [r[0] for r in df.select(qo.format_money(F.col("a"), F.col("c"))).collect()]
    assert got == ["€-1,234.51", "$0.00", "£5.00"]


def test_allocated_numbers_are_unique_and_follow_the_max(spark, base):
    got = plans.allocate_quote_numbers(spark, base).collect()
    quotes = spark.read.parquet(f"{base}/quote_headers.parquet")
    top = quotes.agg(F.max("seq")).first()[0]
    existing = {r.id for r in quotes.select("id").collect()}
    assert sorted(r.seq for r in got) == list(range(top + 1, top + 1 + len(got)))
    ids = [r.id for r in got]
    assert len(set(ids)) == len(ids) and not (set(ids) & existing)
    assert all(i.startswith("QUO-") and len(i.split("-")[2]) in range(1, 7) for i in ids)


def test_delete_twice_equals_once(spark, base):
    quotes = spark.read.parquet(f"{base}/quote_headers.parquet")
    lines = spark.read.parquet(f"{base}/quote_line_rows.parquet")
    ids = quotes.where("status = 'Declined'").select("id")
    once = qo.delete_quotes(quotes, lines, ids)
    twice = qo.delete_quotes(once["quotes"], once["quote_lines"], ids)
    assert once["quotes"].count() == twice["quotes"].count()
    assert once["quote_lines"].count() == twice["quote_lines"].count()


def test_price_log_twice_gives_same_rows(spark, base):
    prices = spark.read.parquet(f"{base}/price_rows.parquet")
    products = spark.read.parquet(f"{base}/product_rows.parquet")
    once = qo.upsert_prices(prices, products)[0]
    twice = qo.upsert_prices(prices.unionByName(prices), products)[0]
    assert sorted(once.collect()) == sorted(twice.collect())
