import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import context_mixing
from reviewlens.llm.context_mixing import score_texts


def test_base_score_equals_plain_python(spark):
    texts = ["The cat sat on the mat"] * 3 + ["a dog sat", "the unseen Cat", "", None, "the\tcat\n"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i != 4 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(docs, F.col("doc_id") != 4).collect():
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.train_tokens) == (len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(
            math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words))
        assert -1000 < r.score < 0


def test_scores_do_not_depend_on_how_many_words_are_sent(spark, monkeypatch):
    texts = ["the cat sat on the mat"] * 3 + ["a dog sat", "the unseen cat met a dog", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def scores():
        return {r.doc_id: (r.n_known, r.base_score, r.score) for r in score_texts(docs, F.col("doc_id") != 4).collect()}

    expected = scores()
    for most in (2, 0):
        monkeypatch.setattr(context_mixing, "FREQUENT_WORDS", most)
        for doc_id, values in scores().items():
            assert values == pytest.approx(expected[doc_id])


def test_weights_are_fitted_on_all_texts(spark, monkeypatch):
    texts = [f"text {i} of many" for i in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fitted, fit = [], context_mixing.fit_weights

    def seen(cells, n):
        fitted.append((n.sum(), code[0]))
        return fit(cells, n)

    code, huffman = [], context_mixing.huffman_code
    monkeypatch.setattr(context_mixing, "huffman_code", lambda counts: code.append(huffman(counts)) or code[0])
    monkeypatch.setattr(context_mixing, "fit_weights", seen)
    score_texts(docs, F.lit(True))
    (decisions, used), = fitted
    assert decisions == sum(used.lengths[b] for t in texts for b in (t + " \n").encode())


def test_weighted_sum_of_predictions_follows_the_gates():
    pick = np.random.default_rng(3)
    tables = pick.integers(-3, 4, (context_mixing.PREDICTORS, 50)).astype(np.int8)
    mixer = context_mixing.Mixer(None, tables, pick.normal(size=(4, context_mixing.PREDICTORS)))
    slots = [pick.integers(0, 50, 400) for _ in tables]
    odds, total = mixer.inputs(slots, mixer.weighted_steps())
    expected = np.stack([t[s] for t, s in zip(tables, slots, strict=True)]) / context_mixing.SCALE
    gate = (expected[2] != 0) + 2 * (expected[3] != 0)
    assert np.array_equal(odds, expected)
    assert np.allclose(total, (mixer.weights[gate].T * expected).sum(axis=0), atol=1e-6)
