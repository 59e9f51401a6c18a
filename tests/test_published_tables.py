"""Jobs that write: what readers find in the published tables afterwards."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from crmworks.operators import ingest as ing
from crmworks.operators import quotes as qo
from crmworks.plans import load, quotes
from crmworks.sources import store
from crmworks.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_promotions_add_up_and_roll_back(spark, base, tmp_path):
    root = str(tmp_path / "live")
    first, second = load.batches(Tables(spark, base))[:2]
    load.promote_batch(spark, base, first, live_root=root)
    before = {n: _rows(df) for n, df in store.read_tables(spark, root, ing.LIVE_TABLES).items()}
    # Accounts that crosswalk entries add come with every batch, so only the batches' own accounts stay apart.
    written = {r.table: r.rows for r in load.promote_batch(spark, base, second, live_root=root).collect()}
    live = store.read_tables(spark, root, ing.LIVE_TABLES)
    tags = {r.source_batch: r["count"] for r in live["organizations"].groupBy("source_batch").count().collect()}
    assert set(tags) == {first, second}
    assert tags[second] == written["organizations"]
    ids = {r[0] for r in before["organizations"]}
    assert ids <= {r.seed_id for r in live["organizations"].select("seed_id").collect()}
    replaced = {r.seed_id for r in live["organizations"].where(F.col("source_batch") == second).select("seed_id").collect()} & ids
    report = {r.table: r for r in load.rollback_batch(spark, base, second, live_root=root).collect()}
    assert report["organizations"].removed == written["organizations"]
    after = {n: _rows(df) for n, df in store.read_tables(spark, root, ing.LIVE_TABLES).items()}
    assert after["organizations"] == [r for r in before["organizations"] if r[0] not in replaced]
    assert load.promote_batch(spark, base, first, expected={}, live_root=root).where("promoted").count() == 0


def test_rejected_quotes_keep_header_and_lines(spark, base, tmp_path):
    result = quotes.save_quotes(spark, base, str(tmp_path / "q"))
    saved = store.read_tables(spark, str(tmp_path / "q"), ["quotes", "quote_lines"])
    stored = Tables(spark, base).quotes()
    assert saved["quotes"].count() == stored.count()
    assert saved["quote_lines"].count() == Tables(spark, base).quote_lines().count()
    rejected = [r.id for r in result.where("outcome = 'no_customer'").collect()]
    kept = saved["quotes"].where(F.col("id").isin(rejected)).select(*stored.columns)
    assert rejected and _rows(kept) == _rows(stored.where(F.col("id").isin(rejected)))


def test_created_quotes_carry_their_whole_header(spark, base, tmp_path):
    result = quotes.create_quotes(spark, base, str(tmp_path / "q"))
    made = store.read_tables(spark, str(tmp_path / "q"), ["quotes"])["quotes"]
    stored = Tables(spark, base).quotes()
    assert set(stored.columns) <= set(made.columns)
    pairs = result.where("outcome = 'created'").select("seq", F.col("source_id").alias("id")).join(stored.drop("seq"), "id")
    fields = ["seq", "customer_address", "contact_email", "project", "valid_until", "terms", "notes", "created_by"]
    assert _rows(pairs.select(*fields)) == _rows(made.select(*fields))


def test_appended_lines_raise_the_header(spark, base, tmp_path):
    result = {r.id: r for r in quotes.append_quote_lines(spark, base, str(tmp_path / "q")).collect()}
    tables = store.read_tables(spark, str(tmp_path / "q"), ["quotes", "quote_lines"])
    for r in tables["quotes"].collect():
        if r.id in result:
            assert (r.version, r.subtotal, r.total) == (result[r.id].version, result[r.id].subtotal, result[r.id].total)
    assert tables["quote_lines"].count() == Tables(spark, base).quote_lines().count() + sum(r.added for r in result.values())


def test_discount_is_rounded_once(spark):
    heads = spark.createDataFrame([("q", Decimal("0.5"), "pct", None, None), ("r", Decimal("250"), None, None, None)],
                                  "id string, discount decimal(18,4), discount_mode string, freight decimal(18,4), tax_pct decimal(7,4)")
    lines = spark.createDataFrame([(q, Decimal("0.001"), Decimal("9.9999")) for q in "qr"],
                                  "quote_id string, qty decimal(12,3), unit_price decimal(18,4)")
    got = {r.id: (r.subtotal, r.discount, r.total) for r in qo.quote_totals(heads, lines).collect()}
    assert got == {"q": (Decimal("0.0100"), Decimal("0.0000"), Decimal("0.0099")),
                   "r": (Decimal("0.0100"), Decimal("0.0100"), Decimal("0.0000"))}


def test_catalog_search_takes_backslashes_literally(spark):
    products = spark.createDataFrame([("p1", "a\\\\b", "DRYER", "x", "Product", None), ("p2", "ab", "DRŸER", "x", "Product", None)],
                                     "seed_id string, pn string, name string, category string, structure string, price decimal(18,4)")
    current = spark.createDataFrame([], "product_seed_id string, price decimal(18,4), currency string")
    find = lambda q: [r.seed_id for r in qo.search_catalog(products, current, q).collect()]
    assert (find("A\\\\"), find("dr_er"), find("drÿer"), find("%")) == (["p1"], ["p1", "p2"], [], ["p1", "p2"])


def test_staging_keeps_other_batches(spark, base, tmp_path):
    root = str(tmp_path / "staging")
    load.stage_crm_export(spark, base, staging_root=root)
    load.stage_crm_export(spark, base, batch="later", staging_root=root)
    staged = store.read_tables(spark, root, ["accounts", "crosswalk"])
    tables = Tables(spark, base)
    assert staged["accounts"].count() == tables.accounts().where("load_batch IS NOT NULL").count()
    assert {r.load_batch for r in staged["crosswalk"].select("load_batch").distinct().collect()} == {"crosswalk", "later"}
    assert staged["crosswalk"].count() == 2 * tables.crosswalk().count()


def test_new_batches_rewrite_no_other_batch(spark, base, tmp_path):
    """Versions share the folders of batches that they leave as they are."""
    staging, live = str(tmp_path / "staging"), str(tmp_path / "live")
    load.stage_crm_export(spark, base, staging_root=staging)
    before = store.parts(spark, staging)["crosswalk"]
    load.stage_crm_export(spark, base, batch="a/b: *%", staging_root=staging)
    after = store.parts(spark, staging)["crosswalk"]
    assert after["crosswalk"] == before["crosswalk"] and len(after) == len(before) + 1
    assert {r.load_batch for r in store.read_tables(spark, staging, ["crosswalk"])["crosswalk"].select("load_batch").distinct().collect()} \
        == {"crosswalk", "a/b: *%"}
    first, second = load.batches(Tables(spark, base))[:2]
    load.promote_batch(spark, base, first, live_root=live)
    before = store.parts(spark, live)
    shared = store.read_tables(spark, live, ["persons"])["persons"].join(
        ing.promote_persons(Tables(spark, base).contacts(), second).select("seed_id"), "seed_id", "left_semi").count()
    load.promote_batch(spark, base, second, live_root=live)
    after = store.parts(spark, live)
    assert set(after["persons"]) == {"", first, second}
    assert (after["persons"][first] == before["persons"][first]) == (shared == 0)
    load.rollback_batch(spark, base, second, live_root=live)
    left = store.parts(spark, live)
    assert set(left["persons"]) == {"", first} and left["persons"][first] == after["persons"][first]


def test_export_and_direct_load_report_rows(spark, base, tmp_path):
    rows = load.export_tables(spark, base, str(tmp_path / "out")).collect()
    assert all(r.path == f"{tmp_path}/out/{r.table}" and spark.read.parquet(r.path).count() == r.rows for r in rows)
    assert {(r.table, r.rows) for r in rows} == {(r.table, r.rows) for r in load.direct_load(spark, base).collect()}


@pytest.mark.parametrize("spelling", ["\tUSA", "usa\u00a0", " United States\n"])
def test_white_space_around_countries(spark, spelling):
    table = spark.createDataFrame([(spelling,)], "country string")
    assert ing.canonical_countries(table).first().canonical == "United States"
