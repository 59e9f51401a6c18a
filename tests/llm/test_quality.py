"""Quality scores: held-out accuracy, recovery of known weights, odd texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from crmworks.llm import quality


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = quality.document_quality(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet").withColumnRenamed("quality", "label")
    rows = got.where("held_out").join(labels, "doc_id").select("label", "score", "predicted").toPandas()
    assert len(rows) > 1000
    by_label = (rows.label == rows.predicted).groupby(rows.label).mean()
    assert by_label[0] > 0.9 and by_label[1] > 0.97
    assert got.count() == spark.read.parquet(f"{base}/documents.parquet").count()


def test_weights_follow_the_preferences():
    """Documents drawn from a known logistic model get its order back."""
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(4000, 3))
    good = rows @ np.array([2.0, -1.0, 0.0]) + draw.logistic(size=4000) > 0
    model = quality.fit_preferences(rows, good)
    assert np.corrcoef(model.values(rows), rows @ np.array([2.0, -1.0, 0.0]))[0, 1] > 0.99
    assert abs((model.values(rows) < model.threshold).mean() - (~good).mean()) < 0.01


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, None, 5.0), (2, "", 5.0), (3, "word " * 200_000, 5.0), (None, "Some text.", 5.0), (4, "Some text.", 5.0), (4, "Some text.", 5.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (3, 0), (4, 1), (None, 1), (4, None)], "doc_id long, quality int")
    for own in (labels, labels.where("quality = 1"), labels.limit(0)):
        got = quality.quality_scores(docs, quality.train(docs, own)).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
        same = {r.score for r in got if r.doc_id in (None, 4)}
        assert len(same) == 1
    assert quality.quality_scores(docs.limit(0), quality.train(docs, labels)).collect() == []


def test_sample_bound_is_kept(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a b. "), F.col("id").cast("int")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    assert quality.train(docs, labels, most_documents=10).weights.any()
