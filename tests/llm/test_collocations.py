"""Collocations: equal to a plain count over all phrases, whatever the sample proposes."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crmworks.llm import collocations as co

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, longest=3, least=10, inside=50, top=2000):
    """Count every phrase of every text, then score and drop as the operator does."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i:i + size]] = max(covered[p[i:i + size]], a)
        scored = []
        for p, a in phrases.items():
            if p in covered and 100 * covered[p] >= inside * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows(count, seed=5):
    """Texts made up for the test from a few words, so that phrases repeat; some lie in longer ones."""
    draw = random.Random(seed)
    words = ["Red", "elm", "röst", "a", "\x00", "of", "the", "x" * 300, "l'un", "日本", "b-2"]
    fixed = ["new york city", "of the\tred elm", "one. two", "END of line\x0bnext one", "a a a a"]
    rows = [(None, "en"), ("", None), (" \t", "de"), ("...", "en"), ("solo", "fr")]
    for i in range(count):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randrange(1, 30))]
        rows.append((draw.choice([" ", "  "]).join(parts), draw.choice(["en", "en", "en", "de", None])))
    return rows + rows[-20:]


@pytest.mark.parametrize("options", [{}, {"sample_share": 0.0}, {"sample_share": 1.0, "sample_least": 1}, {"bits": 6}])
def test_equals_plain_count(spark, options):
    rows = made_up_rows(400)
    docs = spark.createDataFrame([(t, g, 1, 2) for t, g in rows], "text string, lang string, n long, words int").repartition(3)
    assert sorted(tuple(r) for r in co.collocations(docs, **options).select(*COLUMNS).collect()) == plain(rows)


@pytest.mark.parametrize("at_once", [1, 1 << 20])
def test_bitmaps_hold_frequent_hashes_only(spark, monkeypatch, at_once):
    """Counts of many chunks add up by hash, however many hashes are summed at once; none takes a row of its own."""
    import numpy as np

    monkeypatch.setattr(co, "HASHES_AT_ONCE", at_once)
    hashes = np.sort(np.random.default_rng(3).integers(0, 1 << 64, 5000, np.uint64))
    docs = spark.createDataFrame([("one", "en")] * 6, "text string, lang string").repartition(6)

    def count(chunk, lang):
        rows = len(chunk.split())
        return [(1, hashes[::2], np.full(2500, 2 * rows)), (3, hashes[1::2], np.full(2500, rows)), (3, hashes[1:2], np.array([500]))]

    whole, parts = co.frequent_bitmaps(docs, count, 12, 3, 24)
    assert co.has_bit(parts, hashes[::2]).all() and co.has_bit(whole, hashes[:3]).all()
    assert np.bitwise_count(parts).sum() == len(np.unique(hashes[::2] >> np.uint64(40)))
    assert np.bitwise_count(whole).sum() == len(np.unique(hashes[[*range(0, 5000, 2), 1]] >> np.uint64(40)))
    rows = co.packed_counts(hashes, np.ones(5000, int), 12)
    assert len(rows[0]) <= 1 << co.RANGE_BITS and sum(map(len, rows[1].to_pylist())) == 4 * 5000


@pytest.mark.parametrize("at_once", [1, 3, 1 << 17])
def test_words_hash_alike_wherever_they_stand(monkeypatch, at_once):
    monkeypatch.setattr(co, "HASHED_WORDS", at_once)
    words = "red elm röst a ab ba aab 日本 elm a red b ab".split()
    data, firsts, ends, lengths = co.phrase_places(("  ".join(words) + "\nelm").encode(), "en", 2)
    assert [data[a:b].tobytes() for a, b in zip(firsts, ends)] == [w.encode() for w in words] + [co.BREAK, b"elm"]
    hashes = lengths[0][1][lengths[0][0]].tolist()
    assert len(set(zip(words + ["elm"], hashes))) == len(set(hashes)) == len(set(words))
    assert len(lengths[1][0]) == len(words) - 1


def test_a_task_sends_each_hash_once(spark, monkeypatch):
    """Counts of all chunks of a task are summed before they are shuffled, and one pass covers all pairs of words."""
    import numpy as np

    sent = []
    monkeypatch.setattr(co, "_over_chunks", lambda docs, found, schema, size: sent.extend(
        found((b"red elm of old", "en") for _ in range(50))) or docs.select(
        F.lit(0).alias("range"), F.lit(True).alias("short"), F.lit(b"").alias("hashes"), F.lit(b"").alias("n")))
    co.frequent_bitmaps(spark.range(1), lambda chunk, lang: co.border_counts(chunk, lang, 3, np.zeros(8, np.uint8)), 60, 3, 24)
    assert sum(len(own) // 4 for batch in sent for own in batch.column("hashes").to_pylist()) == 4 + 3
    assert {n for batch in sent for own in batch.column("n").to_pylist() for n in own} == {50}


def test_a_task_sends_frequent_phrases_packed(spark, monkeypatch):
    """Phrases of all chunks of a task take less room in the shuffle than their text written out once."""
    import numpy as np

    draw, sent = random.Random(4), []
    words = [draw.choice("red elm röst of the old 日本 b-2 city river".split()) + str(draw.randrange(9)) for _ in range(20_000)]
    monkeypatch.setattr(co, "_over_chunks", lambda docs, found, schema, size: sent.extend(
        found((" ".join(words).encode(), "en") for _ in range(20))) or docs.select(
        *(F.lit(None).cast(kind).alias(name) for name, kind in
          {"range": "int", "lang": "string", "words": "int", "phrase": "string", "n": "long"}.items())))
    co.named_phrases(spark.range(1), 3, np.full(8, 255, np.uint8))
    phrases = {" ".join(words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1)}
    assert 0 < sum(batch.nbytes for batch in sent) < sum(len(p.encode()) for p in phrases)


def test_phrases_add_up_in_parts(spark, monkeypatch):
    """Results stay the same when tasks add up and send the phrases of few texts at a time."""
    monkeypatch.setattr(co, "COLLECTED_BYTES", 1)
    monkeypatch.setattr(co, "NAMED_BYTES", 2_000)
    rows = made_up_rows(300, seed=6)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    assert sorted(tuple(r) for r in co.collocations(docs).select(*COLUMNS).collect()) == plain(rows)


def test_longer_phrases_and_top(spark):
    rows = made_up_rows(300, seed=8)
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = co.collocations(docs, longest=5, least=4, inside_percent=70, top=25).select(*COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 5, 4, 70, 25)


@pytest.mark.parametrize("longest", [1, 2])
def test_short_phrases(spark, longest):
    rows = made_up_rows(200, seed=9)
    got = co.collocations(spark.createDataFrame(rows, "text string, lang string"), longest=longest).select(*COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, longest)


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_chunks_never_cut_a_piece():
    text = ("word " * 50 + ". ").encode() * 40 + b"x" * 3000
    chunks = list(co.chunks_of([text, b"", b"last one"], size=1000))
    pieces = [p for c in chunks for p in c.split(b"\n") if p.strip()]
    assert pieces == [p for p in (text.translate(co.CLEANED) + b"\nlast one").split(b"\n") if p.strip()]
    assert len(chunks) > 10


def test_scores_beyond_64_bits(spark):
    """Products of large counts stay exact."""
    assert spark.range(1).selectExpr(
        "cast(3000000001 as decimal(16,0)) * cast(3000000001 as decimal(16,0)) * cast(1000000 as decimal(7,0)) div "
        "(cast(3000000002 as decimal(16,0)) * cast(3000000003 as decimal(16,0))) AS s").first().s \
        == 1_000_000 * 3000000001 ** 2 // (3000000002 * 3000000003)
