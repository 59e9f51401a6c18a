"""Export readers, freight rates, placemarks and quote revisions, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from crmworks.operators import quotes as qo
from crmworks.operators import sites as so


def test_flatten_shipping_rates(spark):
    # Carrier responses made up for the test.
    rows = [(1, "10001", "94105", 12.0, [("UPS", "Ground", "15.5", None, None, 4), ("FedEx", "2Day", "x", "CAD", 2, 5)]),
            (2, "10001", "", 12.0, [("UPS", "Ground", "9", None, 1, None)]),
            (3, "10001", "94105", 0.0, [("UPS", "Ground", "9", None, 1, None)])]
    rows = [(r[0], "Q", *r[1:]) for r in rows]
    schema = ("response_id long, quote_id string, from_zip string, to_zip string, weight_oz double, rates array<struct<carrier:string, "
              "service:string, rate:string, currency:string, delivery_days:int, est_delivery_days:int>>")
    got = [tuple(r) for r in qo.flatten_shipping_rates(spark.createDataFrame(rows, schema)).orderBy("carrier").collect()]
    assert got == [(1, 1, "Q", "FedEx", "2Day", None, "CAD", 2), (1, 0, "Q", "UPS", "Ground", 15.5, "USD", 4)]


def test_quote_revisions(spark):
    t = dt.datetime(2024, 1, 1)
    pubs = spark.createDataFrame([("Q1", 2, t + dt.timedelta(days=1), "a"), ("Q1", 5, t, "a"), ("Q1", 4, t, "a"),
                                  ("Q2", 3, t, "b")],
                                 "quote_id string, seq long, published_at timestamp, published_by string")
    got = {r.seq: r.rev for r in qo.quote_revisions(pubs).collect()}
    assert got == {4: "R0", 5: "R1", 2: "R2", 3: "R0"}


def test_import_placemarks(spark):
    # Places made up for the test.
    marks = spark.createDataFrame([
        (0, ["Mills", "Current Customers"], "North Mill", "-122.5,45.1,0"), (1, ["Potential Customers"], " north mill ", "3,4"),
        (2, [], "Existing Co", "5,6"), (3, ["Current Customers", " potential CUSTOMERS ", "East"], "\tNew Site", " \n-7.5,8 "),
        (4, None, "No Folder", "north"), (5, ["Closed"], None, "1,2")],
        "ord long, folders array<string>, name string, coordinates string")
    accounts = spark.createDataFrame([("a1", " EXISTING CO")], "seed_id string, name string")
    got = {r.name: (r.ord, r.customer_status, r.lat, r.lon) for r in so.import_placemarks(marks, accounts).collect()}
    assert got == {"North Mill": (0, "current", 45.1, -122.5), "New Site": (3, "potential", 8.0, -7.5), "No Folder": (4, None, None, None)}


def test_geocoding_fills_only_missing_coordinates(spark):
    # Addresses made up for the test.
    orgs = spark.createDataFrame([
        ("a", "1  Main St", "Hull", "ME", "04101", "USA", None, None, None), ("b", "1 main st", "Hull", "ME", "04101", "USA", 1.0, 2.0, "plant"),
        ("c", None, "Hull", None, None, "USA", None, None, None), ("d", "2 Oak", None, None, "", "France", None, None, None)],
        "seed_id string, street string, city string, state string, postal_code string, country string, lat double, lon double, geo_source string")
    t = dt.datetime(2024, 1, 1)
    cache = spark.createDataFrame([
        (1, "1 main st, hull, me 04101, usa", 5.0, 6.0, t), (2, "1 main st, hull, me 04101, usa", 7.0, 8.0, t + dt.timedelta(days=1)),
        (3, "1 main st, hull, me 04101, usa", None, None, t + dt.timedelta(days=2)), (4, "hull, usa", 9.0, 9.0, t), (5, "2 oak, france", None, None, t)],
        "ord long, address_key string, lat double, lon double, fetched_at timestamp")
    filled, misses = so.geocode_from_cache(orgs, so.latest_lookups(cache))
    assert {r.seed_id: (r.lat, r.lon, r.geo_source) for r in filled.collect()} == {
        "a": (7.0, 8.0, "geocoded"), "b": (1.0, 2.0, "plant"), "c": (None, None, None), "d": (None, None, None)}
    assert [r.address_key for r in misses.collect()] == ["2 oak, france"]


def test_read_placemarks_from_kml(spark, tmp_path):
    # A small map file made up for the test.
    kml = ("<kml><Document><Folder><name>Customers</name>"
           "<Placemark><name>North Mill</name><Point><coordinates>-122.5,45.1,0</coordinates></Point></Placemark>"
           "<Placemark><name>South Mill</name><Point><coordinates>-121.0,44.0,0</coordinates></Point></Placemark>"
           "</Folder></Document></kml>")
    (tmp_path / "map.kml").write_text(kml)
    got = [(r.folders, r.name, r.coordinates) for r in so.read_placemarks(spark, str(tmp_path / "map.kml")).orderBy("ord").collect()]
    assert got == [(["Customers"], "North Mill", "-122.5,45.1,0"), (["Customers"], "South Mill", "-121.0,44.0,0")]
