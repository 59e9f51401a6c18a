"""Lookups of accounts by a part of their name."""

from __future__ import annotations

from crmworks.operators.directory import _first_containing

NAMES = [("a3", "Blue Elm Mill"), ("a1", "Red Elm Mill"), ("a2", "BLUE ELM MILL"), ("a4", None), ("a5", "")]


def test_smallest_account_with_the_text_wins(spark):
    texts = spark.createDataFrame(NAMES, "seed_id string, text string")
    lookups = spark.createDataFrame([(x,) for x in ("Elm Mill", "blue elm", "m", "Oak", "", "Blue Elm Mills")], "lookup string")
    assert {tuple(r) for r in _first_containing(lookups, texts).select("lookup", "seed_id").collect()} == {
        ("Elm Mill", "a1"), ("blue elm", "a2"), ("m", "a1")}
