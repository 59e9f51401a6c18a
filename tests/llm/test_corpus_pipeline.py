"""The corpus pipeline on documents with known copies, junk and odd rows."""

from __future__ import annotations

import hashlib
import os

import pytest

import corpus_pipeline
from crmworks.llm import mixing
from crmworks.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read_table(spark, base, "documents")
    count = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, base).toArrow())
        assert kept.columns == docs.columns
        count[name] = kept.count()
        docs = kept
    assert count["language"] > 0.95 * read_table(spark, base, "documents").where("text rlike '[a-z]'").count()
    assert count["near duplicates"] < count["language"]
    assert docs.select("doc_id").distinct().count() > 0.5 * count["near duplicates"]


def test_copies_and_junk_go(spark, tmp_path):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").where("length(text) > 1000")
    texts = {r.doc_id: r.text for r in docs.collect()}
    first = min(texts)
    # made-up rows: copies of one document, a text without letters and rows without a text
    odd = spark.createDataFrame([(90_000 + i, texts[first] + " end" * i, None, "copies", 1) for i in range(3)]
                                + [(91_000, "123 456 !!", "en", "copies", 1), (91_001, None, None, None, None), (91_002, "", "de", None, 0)], docs.schema)
    docs.unionByName(odd).write.parquet(str(tmp_path / "documents.parquet"))
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not ids & {90_000, 91_000, 91_001, 91_002}
    assert ids < set(texts) | {90_001, 90_002}


def test_texts_with_shared_or_missing_ids_are_judged_apart(spark):
    """Texts made up for the test: one id on two texts, near copies without an id, and exact repeats."""
    words = [f"w{i}" for i in range(400)]
    a, b = " ".join(words[:200]), " ".join(words[200:])
    rows = [(1, a), (2, a), (2, b), (None, b + " end"), (None, "other text " + " ".join(words[50:90])), (5, None), (5, None), (7, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row_key int")
    kept = sorted((tuple(r)[:2] for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()), key=repr)
    assert kept == sorted([(1, a), (2, b), rows[4], (5, None)], key=repr)
    plain = [(None, f"{i} " + "word " * 9, "s") for i in range(400)] + [(3, f"{i} " + "word " * 9, "t") for i in range(400)]
    mixed = mixing.mixed_documents(spark.createDataFrame(plain, "doc_id long, text string, source string"))
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["s"] == pytest.approx(800 / 3, abs=1) and counts["t"] == pytest.approx(1600 / 3, abs=1)


def test_tokens_of_the_mix_match_their_texts(spark, tmp_path):
    """Token counts and digests of the last stage are those of its own input."""
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").limit(30)
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encoded(spark, docs, "").collect()}
    assert got == {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in docs.collect()}


def test_empty_table(spark, tmp_path):
    read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
