"""Hidden Markov scores against plain recursions, and held-out likelihood."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmworks.llm import hidden_markov as hmm


def _words(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()


def _likelihood(model, symbols):
    """Probability of a short sequence, summed over all paths one step at a time."""
    now = model.first * model.emit[:, symbols[0]]
    for s in symbols[1:]:
        now = np.array([sum(now[i] * model.step[i, j] for i in range(len(now))) * model.emit[j, s] for j in range(len(now))])
    return now.sum()


def test_forward_recursion_is_exact_and_training_helps():
    rng = random.Random(1)
    runs = [[rng.choice([1, 2, 3]) if i % 2 else rng.choice([7, 8]) for i in range(rng.randrange(1, 30))] + [hmm.CLASSES] for _ in range(50)]
    model = hmm.StateModel.start(3)
    texts = [np.array(r) for r in runs]
    assert model.log10_likelihoods(texts) == pytest.approx([math.log10(_likelihood(model, r)) for r in runs])
    before = model.log10_likelihoods(texts).sum()
    for _ in range(6):
        counts, fit = model.expected_counts(runs)
        assert fit == pytest.approx(before)
        assert counts[:3].sum() == pytest.approx(len(runs))
        assert counts[12:].sum() == pytest.approx(sum(map(len, runs)))
        assert counts[3:12].sum() == pytest.approx(sum(map(len, runs)) - len(runs))
        model = hmm.StateModel.from_counts(counts, 3)
        after = model.log10_likelihoods(texts).sum()
        assert after > before - 0.5
        before = after
    assert after > hmm.StateModel.start(3).log10_likelihoods(texts).sum() + 100


def _uncut_counts(model, symbols):
    """Expected counts of one sequence by the textbook recursions over all of it."""
    states, n = len(model.first), len(symbols)
    alpha, beta = np.empty((n, states)), np.ones((n, states))
    alpha[0] = model.first * model.emit[:, symbols[0]]
    for t in range(1, n):
        alpha[t] = alpha[t - 1] / alpha[t - 1].sum() @ model.step * model.emit[:, symbols[t]]
    for t in range(n - 2, -1, -1):
        beta[t] = model.step @ (model.emit[:, symbols[t + 1]] * beta[t + 1])
        beta[t] /= beta[t].sum()
    steps, emitted = np.zeros((states, states)), np.zeros((states, hmm.CLASSES + 1))
    for t in range(n):
        here = alpha[t] * beta[t]
        emitted[:, symbols[t]] += here / here.sum()
        if t == 0:
            first = here / here.sum()
        else:
            pair = alpha[t - 1][:, None] * model.step * model.emit[:, symbols[t]] * beta[t]
            steps += pair / pair.sum()
    return np.concatenate([first, steps.ravel(), emitted.ravel()])


@pytest.mark.parametrize("run_words", [1, 7, 250])
def test_cut_texts_count_like_uncut_ones(run_words):
    rng = np.random.default_rng(5)
    texts = [np.append(rng.integers(0, 40, n), hmm.CLASSES) for n in (0, 3, 6, 7, 1_000, 13, 249, 250, 2_345)]
    model = hmm.StateModel.start(3)
    for _ in range(3):
        model = hmm.StateModel.from_counts(model.expected_counts(texts)[0], 3)
    counts, fit = model.expected_counts(texts, run_words)
    assert counts == pytest.approx(sum(_uncut_counts(model, t) for t in texts), rel=1e-6, abs=1e-9)
    assert fit == pytest.approx(model.log10_likelihoods(texts).sum())


def test_training_reads_every_text_and_ends_when_nothing_is_gained(spark):
    docs = spark.createDataFrame([(i, "walking home " * (i % 50)) for i in range(300)] + [(None, None)], "doc_id long, text string")
    sequences = hmm.class_sequences(docs)
    model = hmm.train_states(docs, states=2)
    better, before, symbols = hmm.reestimate(sequences, model)
    assert symbols == pytest.approx(sum(2 * (i % 50) + 1 for i in range(300)) + 1)
    assert hmm.reestimate(sequences, better)[1] - before <= 0.001 * symbols
    same, fit, none = hmm.reestimate(sequences.limit(0), model)
    assert same is model and fit == none == 0


def test_classes_agree_between_spark_and_python(spark):
    words = ["a", "ab", "abc", "abcd", "é", "xé", "日本", "the"]
    got = spark.createDataFrame([(w,) for w in words], "w string").select(hmm.ending_class(F.col("w"))).collect()
    assert [r[0] for r in got] == [hmm.EndingClasses()[w.encode()[-3:]] for w in words]


@pytest.mark.parametrize("memory_words", [0, 5, 200_000])
def test_base_scores_match_counts(spark, memory_words):
    rng = random.Random(6)
    texts = [None, "", " \n", "Unseen WORDS only é", "the " * 30_000] + [" ".join(rng.choices(["The", "the", "cat", "Äpfel", "x\ty"], k=rng.randrange(40))) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [rows[10], rows[10], (None, "the cat", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    training = [r for r in rows if r[0] != 3]
    counts = Counter(w for _, t, _ in training for w in [*_words(t), None])
    n, v = sum(counts.values()), len(counts)
    want = []
    for doc_id, text, _ in rows:
        tokens = [*_words(text), None]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        want.append((doc_id, len(tokens), sum(counts[w] > 0 for w in tokens), n, pytest.approx(base)))
    got = hmm.score_texts(docs, docs.where("doc_id IS NULL OR doc_id != 3"), memory_words=memory_words).collect()
    assert sorted((tuple(r)[:5] for r in got), key=lambda r: (str(r[0]), r[1])) == sorted(want, key=lambda r: (str(r[0]), r[1]))
    assert all(r.score < 0 for r in got)


def test_model_beats_single_counts_on_held_out_texts(spark):
    got = hmm.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert got[2] > 100
    assert got[0] > got[1]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert hmm.score_texts(none, none).collect() == []
    one = hmm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none).first()
    assert (one.n_tokens, one.n_known, one.train_tokens) == (3, 0, 0)
