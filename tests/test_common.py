"""Shared building blocks: global numbering, scalar attachment, column helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from crmworks.functions import columns as C
from crmworks.operators.common import attach_scalar_row, global_row_number


def test_global_row_number_matches_sort(spark):
    df = spark.range(20000).select(F.col("id"), (F.xxhash64("id") % 97).alias("k")).repartition(7)
    got = global_row_number(df, [F.col("k"), F.col("id")], "rn").select("id", "k", "rn").collect()
    want = sorted(((r.k, r.id) for r in got))
    by_rn = sorted(got, key=lambda r: r.rn)
    assert [r.rn for r in by_rn] == list(range(1, 20001))
    assert [(r.k, r.id) for r in by_rn] == want


def test_global_row_number_on_empty_input(spark):
    assert global_row_number(spark.range(0), [F.col("id")]).count() == 0


def test_attach_scalar_row(spark):
    df = spark.range(5)
    one = df.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m"))
    assert {(r.id, r.n, r.m) for r in attach_scalar_row(df, one).collect()} == {(i, 5, 4) for i in range(5)}


def test_parse_stamp_formats(spark):
    df = spark.createDataFrame([("2024-05-01 10:00:00",), ("2024-05-01T10:00:00.123Z",), ("05/01/2024",), ("",),
                                (None,), ("2024-05-01T10:00:00Z",)], "s string")
    got = [r[0] for r in df.select(C.parse_stamp("s")).collect()]
    assert got[0] == dt.datetime(2024, 5, 1, 10, 0) and got[1] == dt.datetime(2024, 5, 1, 10, 0, 0, 123000)
    assert got[2:] == [None, None, None, None]


def test_canonical_country_is_idempotent(spark):
    df = spark.createDataFrame([(" usa ",), ("The Netherlands",), ("U.S.A.",), ("",), (None,), ("uk",)], "c string")
    once = df.select(C.canonical_country("c").alias("c"))
    twice = once.select(C.canonical_country("c").alias("c"))
    assert [r.c for r in once.collect()] == ["United States", "Netherlands", "U.S.A.", "", None, "United Kingdom"]
    assert once.collect() == twice.collect()


def test_website_host_and_email_domain(spark):
    df = spark.createDataFrame([(" HTTPS://www.Example.com/path ", "A@B@Mill.COM "), ("", "no-at-sign")], "w string, e string")
    got = [(r[0], r[1]) for r in df.select(C.website_host("w"), C.email_domain("e")).collect()]
    assert got == [("example.com", "mill.com"), (None, None)]


def test_numeric_text(spark):
    df = spark.createDataFrame([(" 57.25 ",), ("n/a",), ("",), ("1e3",), ("NaN",), ("-.5",)], "s string")
    assert [r[0] for r in df.select(C.numeric_text("s")).collect()] == [57.25, None, None, 1000.0, None, -0.5]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00005"),), (Decimal("-1.00005"),)], "x decimal(20,6)")
    assert [r[0] for r in df.select(C.money(F.col("x"))).collect()] == [Decimal("1.0001"), Decimal("-1.0001")]


def test_keyed_row_number_matches_window_with_a_hot_key(spark):
    from pyspark.sql import Window

    from crmworks.operators.common import keyed_row_number

    # A third of the rows share one key.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string")).alias("k"),
        (F.xxhash64("id") % 1000).alias("v"), F.col("id")).repartition(5)
    got = keyed_row_number(df, ["k"], [F.col("v"), F.col("id")], "rn").select("k", "v", "id", "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("k", "v", "id", "rn").collect()))


def test_keyed_row_number_with_null_keys(spark):
    from crmworks.operators.common import keyed_row_number

    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "k string, v long")
    got = {(r.k, r.v): r.rn for r in keyed_row_number(df, ["k"], [F.col("v")]).collect()}
    assert got == {(None, 1): 1, (None, 2): 2, ("a", 5): 1}
