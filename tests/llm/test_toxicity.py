import random

from pyspark.sql import functions as F

from reviewlens.llm import toxicity
from reviewlens.llm.toxicity import drop_toxic, fit, fit_on_labels, score_toxicity

INSULTS = ["dunderhead", "nincompoop", "blockhead", "numbskull"]


def made_up_texts(seed, n):
    """Random syllables; those labelled 1 have a few mild insults put in for the test."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(pick.choice(["ba", "do", "ri", "mu", "se", "lan"]) for _ in range(pick.randrange(1, 5)))
                 for _ in range(pick.randrange(20, 120))]
        label = int(i % 4 == 0)
        for _ in range(3 * label):
            words[pick.randrange(len(words))] = pick.choice(INSULTS)
        rows.append((" ".join(words), label))
    return rows


def test_held_out_texts_are_told_apart(spark):
    model = fit(made_up_texts(1, 600))
    rows = made_up_texts(2, 200)
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(rows)], "doc_id long, text string, score int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = sum((scores[i] >= 0.3) == bool(y) for i, (_, y) in enumerate(rows))
    assert right >= 0.97 * len(rows)
    assert abs(drop_toxic(docs, model).count() - sum(1 - y for _, y in rows)) <= 6


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "\n"), (4, "word " * 50_000)], "doc_id long, text string")
    for model in (fit(made_up_texts(1, 200)), fit([])):
        scores = [r.score for r in score_toxicity(docs, model).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert drop_toxic(docs.withColumn("id", F.lit(1)), fit(made_up_texts(1, 200))).count() == 4


def test_sample_is_chosen_by_id(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", {1: 5, 0: 7})
    seen = []
    monkeypatch.setattr(toxicity, "fit", seen.extend)
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)] + [(3, "again"), (None, "x"), (4, None), (50, "y" * 70_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(6, 0), (7, None)], "doc_id long, toxic int")
    fit_on_labels(docs.repartition(5), labels)
    first = list(seen)
    assert len(first) in (11, 12) and all(text == f"text {text[5:]}" and int(text[5:]) % 2 == y for text, y in first)
    assert not {"text 3", "text 4"} & {text for text, _ in first}
    seen.clear()
    fit_on_labels(docs.repartition(2), labels)
    assert seen == first
