"""License notices in texts: exact phrases, and an exact set-similarity join with known notices.

A text carries a notice if a window of its words, over line breaks, holds at
least a given share of the notice's distinct words. A window is as long as the
notice, or longer by the same share at most, so one more word tells a short
notice from another: CC BY-NC is not CC BY. The words of a notice are ordered by
how many texts hold them, rarest first. A window that reaches the threshold must
hold one of the first `size - needed + 1` words (prefix filter), so only windows
around places of these are looked at, and only those whose surroundings hold
enough notice words are compared one by one.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmworks.functions.columns import lower_ascii
from crmworks.llm.text import read_documents

#: Runs of digits, lower-case letters and non-ASCII characters.
TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: The same before lower-casing.
ANY_CASE_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever they stand, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Common license notices and their labels.
NOTICES = (
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Licensed under the Apache License, Version 2.0", "apache"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl"),
    ("You can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
)


def _tokens(text: str) -> list[str]:
    return re.findall(TOKEN_PATTERN, re.sub("[A-Z]", lambda m: m[0].lower(), text))


def phrase_places(words: Column, phrase: str) -> Column:
    """Positions, from 0, at which the words of `phrase` stand one after another in `words`."""

    def stands(i):
        found = F.lit(True)
        for n, word in enumerate(phrase.split()):
            found &= F.coalesce(F.get(words, i + n) == word, F.lit(False))
        return found

    return F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), stands)


def notice_matches(texts: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, threshold: float = 0.9) -> DataFrame:
    """Every place of a notice in a text: (text_key, place, label, containment).

    `texts` has text_key and text. `place` is the number, from 0, of a rare word
    of the notice, and `containment` the largest share of the notice's distinct
    words in a window around it, at least `threshold`. NULL texts have no places.
    """
    spark = texts.sparkSession
    sets = [(_tokens(text), label) for text, label in notices]
    known = sorted({word for words, _ in sets for word in words})
    held = F.array_intersect(F.array(*map(F.lit, known)), F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), F.lit(0)))
    counted = texts.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()
    frequency = {r["word"]: r["n"] for r in counted}  # one row for each notice word at most

    entries, prefixes, reach = [], set(), 1
    for tokens, label in sets:
        words = sorted(set(tokens), key=lambda word: (frequency.get(word, 0), word))
        needed = math.ceil(threshold * len(words) - 1e-9)
        width = math.floor(len(tokens) / threshold + 1e-9)
        reach = max(reach, width)
        for word in words[:len(words) - needed + 1]:
            prefixes.add(word)
            entries.append(F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"), F.lit(width).alias("width"),
                                    F.lit(needed).alias("needed"), F.array(*map(F.lit, words)).alias("notice")))
    index = spark.range(1).select(F.explode(F.array(*entries)).alias("e")).select("e.*")

    lowered = F.lower("text")
    may_hold = F.lit(False)
    for word in sorted(prefixes):
        may_hold |= F.contains(lowered, F.lit(word))
    worded = texts.where(may_hold).select("text_key", F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(TOKEN_PATTERN), F.lit(0)).alias("words"))

    def around(i):
        first = F.greatest(i - (reach - 1), F.lit(0))
        return F.struct(i.alias("place"), (i - first).alias("at"), F.slice("words", first + 1, i - first + reach).alias("near"))

    rare = F.filter(F.transform("words", lambda word, i: F.when(word.isin(sorted(prefixes)), i)), lambda i: i.isNotNull())
    probes = (worded.select("text_key", F.explode(F.transform(rare, around)).alias("p")).select("text_key", "p.*")
              .withColumn("word", F.get("near", F.col("at"))))

    first = F.greatest(F.col("at") - F.col("width") + 1, F.lit(0))
    shares = F.transform(F.sequence(first, F.col("at")),
                         lambda i: F.size(F.array_intersect("notice", F.slice("near", i + 1, F.col("width")))))
    return (probes.join(F.broadcast(index), "word")  # a few rows for each notice
            .where(F.size(F.array_intersect("notice", "near")) >= F.col("needed"))
            .withColumn("overlap", F.array_max(shares)).where(F.col("overlap") >= F.col("needed"))
            .select("text_key", "place", "label", (F.col("overlap") / F.size("notice")).alias("containment")))


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, threshold: float = 0.9) -> DataFrame:
    """License phrases and notices of every document.

    `docs` has doc_id and text; other columns are ignored. Returns doc_id,
    n_words, n_base (places of a phrase), first_word and last_word (smallest and
    largest such place, words from 0, else NULL), base_labels, labels (of phrases
    and notices; both distinct, sorted, comma-joined, empty if none) and score
    (1 with a phrase, else the largest containment of a notice, else 0), one row
    per input row. A NULL text counts as empty. Equal texts are matched once.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    worded = texts.select(
        "doc_id", "text_key", F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_TOKEN_PATTERN)), F.lit(0)).cast("long").alias("n_words"),
        F.when(F.contains(F.lower("text"), F.lit("license")),
               F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(TOKEN_PATTERN), F.lit(0))).alias("words"))
    places = worded.select("doc_id", "text_key", "n_words", *[
        F.coalesce(F.when(F.col("words").isNotNull(), phrase_places(F.col("words"), phrase)), F.array().cast("array<int>")).alias(label)
        for phrase, label in PHRASES])
    labels = [label for _, label in PHRASES]
    based = places.select("doc_id", "text_key", "n_words", F.concat(*labels).alias("places"),
                          F.array_compact(F.array(*[F.when(F.size(x) > 0, F.lit(x)) for x in labels])).alias("base"))
    found = notice_matches(texts, notices, threshold).groupBy("text_key").agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    return based.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_documents(spark, base, "doc_id", "text"))
