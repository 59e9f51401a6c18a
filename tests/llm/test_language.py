"""Language identification: held-out accuracy, mixtures and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmworks.llm import language


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_held_out_accuracy(spark, documents):
    got = language.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    right = got.where("held_out").join(documents.where("lang IS NOT NULL"), "doc_id") \
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[1] > 150
    assert right[0] > 0.97
    assert got.count() == documents.count()


def test_mixture_shares_and_odd_texts(spark, documents):
    model = language.train(documents)
    texts = {lang: " ".join(r.text for r in documents.where((F.col("lang") == lang) & (F.length("text") < 3000)).limit(5).collect())
             for lang in ("en", "de", "fr")}
    half = " ".join(texts["de"].split()[:300] + texts["fr"].split()[:200])
    rows = [(1, None, 1), (2, "", 1), (3, "123 $$$ \n", 1), (4, half, 1), (5, texts["en"] * 50, 1), (5, texts["en"], 1), (None, texts["de"], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = {(r.doc_id, i): r for i, r in enumerate(language.identify(docs, model).collect())}
    found = [got[k] for k in sorted(got, key=lambda k: k[1])]
    assert [r.lang_pred for r in found] == ["und", "und", "und", "de", "en", "en", "de"]
    assert found[3].languages["de"] == pytest.approx(0.6, abs=0.08)
    assert found[3].languages["fr"] == pytest.approx(0.4, abs=0.08)
    assert all(0 <= r.score <= 1 for r in found)
    assert language.identify(docs.limit(0), model).collect() == []


def test_without_labels_all_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.train(docs)).first().lang_pred == "und"
    assert language.with_known_language(docs).collect() == []


def test_filter_keeps_columns_and_clean_rows(spark, documents):
    extra = documents.withColumn("lang_pred", F.lit("x"))
    kept = language.with_known_language(extra)
    assert kept.columns == extra.columns
    assert kept.count() >= 0.99 * documents.where("text rlike '[A-Za-z]'").count()


def test_filter_keeps_mixtures_and_drops_other_languages(spark, documents):
    """The odd texts are put together for the test: one in four languages, one in none, one that is very short."""
    texts = {r.lang: r.text for r in documents.where("length(text) > 900").dropDuplicates(["lang"]).collect() if r.lang}
    assert len(texts) >= 4
    four = " ".join(" ".join(t.split()[:100]) for t in list(texts.values())[:4])
    rng = np.random.default_rng(2)
    none = " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(300))
    odd = spark.createDataFrame([(-1, four), (-2, none), (-3, "Okay"), (-4, None), (-5, "12 %")], "doc_id long, text string")
    kept = language.with_known_language(documents.unionByName(odd, allowMissingColumns=True)).where("doc_id < 0")
    assert {r.doc_id for r in kept.collect()} == {-1, -3}


def test_penalty_rejects_a_language_without_own_words():
    rng = np.random.default_rng(1)
    words = np.column_stack([rng.normal(-10, 1, 500), rng.normal(-20, 1, 500), rng.normal(-10.5, 1, 500) - 5])
    assert list(language.language_shares(words)) == [0]
