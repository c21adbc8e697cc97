"""Themes, copied texts and related tags against plain Python, with hot keys and odd rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import tables_dir
from reviewlens.operators import copies, keywords, tags, themes
from reviewlens.plans import representative

REVIEW = "customer_id string, review_body string"


def check_themes(rows, vectors, k):
    """``rows`` of themes() for the unit ``vectors`` of one class."""
    grouped = defaultdict(list)
    for r in rows:
        grouped[r.theme].append(r)
    assert sorted(vectors) == sorted(r.review_id for r in rows)
    directions = {tuple(np.round(v, 9)) for v in vectors.values()}
    assert set(grouped) <= set(range(1, k + 1))
    assert len(grouped) == k or len(directions) < k
    centres = {t: np.mean([vectors[r.review_id] for r in g], axis=0) for t, g in grouped.items()}
    like = {t: np.array([vectors[r.review_id] for r in rows]) @ c / np.linalg.norm(c) for t, c in centres.items()}
    nearest = np.max(list(like.values()), axis=0)
    own = np.array([like[r.theme][i] for i, r in enumerate(rows)])
    assert np.mean(nearest > own + 1e-6) <= 0.01
    assert np.allclose(1 - own, [r.distance for r in rows], atol=1e-6)
    for group in grouped.values():
        central = [r for r in group if r.is_central]
        assert len(central) == 1 and central[0].distance == min(r.distance for r in group)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_themes_have_settled(spark, folder):
    tables = tables_dir(folder)
    found = spark.read.parquet(f"{tables}/review_vectors.parquet").dropna().collect()
    vectors = {r.review_id: np.array(r.embedding, float) for r in found
               if len(r.embedding) == 64 and None not in r.embedding and any(r.embedding)}
    vectors = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    rows = representative.review_themes(spark, tables).collect()
    for name in {r.sentiment for r in rows}:
        mine = [r for r in rows if r.sentiment == name]
        check_themes(mine, {r.review_id: vectors[r.review_id] for r in mine}, 10)


def test_themes_of_few_directions_and_no_rows(spark):
    schema = "sentiment string, review_id string, embedding array<double>"
    rows = [("few", f"a{i}", [float(i % 3), 1.0, 2.0 * i]) for i in range(3)] + [("few", "zero", [0.0] * 3)]
    rows += [("same", f"b{i}", [1.0 + i, 1.0 + i, 0.0]) for i in range(40)]
    rows += [("many", f"c{i}", [math.cos(i * i), math.sin(i * i), 0.1 * (i % 7)]) for i in range(60)]
    got = themes.themes(spark.createDataFrame(rows, schema), k=10).collect()
    for name in ("few", "same", "many"):
        vectors = {i: np.array(v) / np.linalg.norm(v) for c, i, v in rows if c == name and any(v)}
        check_themes([r for r in got if r.sentiment == name], vectors, 10)
    assert themes.themes(spark.createDataFrame([], schema)).collect() == []


def test_a_long_chain_and_a_text_of_many_customers(spark):
    # Made-up reviews: neighbours in the chain share a text, 2000 others all post another one.
    rows = [(f"c{i:03d}", f"First {i + j}. Second.") for i in range(150) for j in (0, 1)]
    rows += [(f"x{i:04d}", "Great  PRODUCT. Buy it!") for i in range(2000)] + [("x0000", "great product.buy\nit!")]
    rows += [("y", "Alone. Here."), ("z", "one sentence only."), ("w", "one sentence only."), (None, "First 1. Second."),
             ("v", None)]
    reviews = spark.createDataFrame(rows, REVIEW)
    got = {r.customer_id: (r.group_id, r.n_customers, r.n_copied) for r in copies.copied_review_groups(reviews).collect()}
    chain = {f"c{i:03d}": ("c000", 150, 1 if i in (0, 149) else 2) for i in range(150)}
    assert got == chain | {f"x{i:04d}": ("x0000", 2000, 1) for i in range(2000)}
    assert copies.copied_texts(reviews).count() == 2000 + 2 * 149


def test_related_tags_with_a_hot_tag(spark):
    pick = random.Random(8)
    lines = [[*(["hot"] if i % 3 == 0 else []), *(f"t{min(int(pick.expovariate(0.05)), 90)}" for _ in range(pick.randrange(5)))]
             for i in range(1500)] + [["alone"], [], ["hot", "hot"]]
    photos = spark.createDataFrame([(i, "o", t) for i, t in enumerate(lines)], "line_id long, owner string, tags array<string>")
    total, together = Counter(), defaultdict(Counter)
    for line in map(set, lines):
        total.update(line)
        for a in line:
            together[a].update(line - {a})
    want = []
    for a, others in together.items():
        ranked = sorted((-n / (total[a] + total[b] - n), b, n) for b, n in others.items())[:10]
        want += [(a, i + 1, b, n, -s) for i, (s, b, n) in enumerate(ranked)]
    assert sorted(tuple(r) for r in tags.related_tags(photos).collect()) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predicted_sentiment_equals_newtons_method(spark, folder):
    tables = tables_dir(folder)
    found = spark.read.parquet(f"{tables}/review_vectors.parquet").dropna().collect()
    vectors = {r.review_id: np.array(r.embedding, float) for r in found
               if len(r.embedding) == 64 and None not in r.embedding and any(r.embedding)}
    rated = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/reviews.parquet").select("review_id", "star_rating").collect():
        stars = (r.star_rating or "").strip()
        rated[r.review_id] |= {1} if stars in ("4", "5") else {0} if stars in ("1", "2") else set()
    x = {i: np.append(v / np.linalg.norm(v), 1) for i, v in vectors.items() if i in rated}
    examples = [(x[i], y) for i in x for y in rated[i]]
    a, y = np.array([e for e, _ in examples]), np.array([y for _, y in examples])
    penalty, w = np.diag([1.0] * 64 + [0.0]), np.zeros(65)
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + penalty, a.T @ (p - y) + penalty @ w)
    got = {r.review_id: r for r in representative.predicted_sentiment(spark, tables).collect()}
    assert got.keys() == x.keys()
    for i, r in got.items():
        assert r.p_positive == pytest.approx(1 / (1 + math.exp(-x[i] @ w)), rel=1e-3)
        assert r.sentiment == ({1: "positive", 0: "negative"}[min(rated[i])] if len(rated[i]) == 1 else None)


def test_keywords_are_counted_in_more_pieces_when_there_is_more_text(spark, monkeypatch):
    rows = [("p", "5", f"r{i}", f"good word{i % 3} word{i % 7}") for i in range(40)] + [("q", "5", "r0", None)]
    reviews = spark.createDataFrame(rows + rows[:5], "product_id string, star_rating string, review_id string, review_body string")

    def found():
        counts = keywords.word_counts(reviews)
        best = keywords.class_keywords(counts)
        return counts.rdd.getNumPartitions(), sorted(map(tuple, counts.collect())), sorted(map(tuple, best.collect()))

    whole = found()
    assert whole[0] == 1 and ("p", "positive", "good", 40) in whole[1]
    monkeypatch.setattr(keywords, "PIECE_CHARS", 100)
    monkeypatch.setattr(keywords, "PIECE_ROWS", 2)
    pieces = found()
    assert pieces[0] > 5 and pieces[1:] == whole[1:]
