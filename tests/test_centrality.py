import contextlib
import io
import math

import pytest

from reviewlens.operators import centrality as ce
from reviewlens.operators.quality import invalid_vectors


def items_frame(spark, vectors, product="p", sentiment="positive"):
    rows = [(product, sentiment, rid, [float(x) for x in v]) for rid, v in vectors]
    return spark.createDataFrame(
        rows, "product_id string, sentiment string, review_id string, embedding array<double>")


def brute_force(vectors):
    """Mean distance over all ordered pairs, self-pairs included."""
    def cos_d(a, b):
        dot = sum(x * y for x, y in zip(a, b))
        return 1 - dot / (math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(y * y for y in b)))
    return {i: sum(cos_d(a, b) for _, b in vectors) / len(vectors) for i, a in vectors}


THREE = [("a", (1, 0)), ("b", (0, 1)), ("c", (1, 1))]


def test_average_distance_of_three_vectors(spark):
    scored = {r.review_id: r.avg_distance
              for r in ce.average_distance(items_frame(spark, THREE)).collect()}
    assert scored == pytest.approx({"a": 0.430964, "b": 0.430964, "c": 0.195262}, abs=1e-6)
    centre = ce.class_center(ce.average_distance(items_frame(spark, THREE))).first()
    assert centre.review_id == "c" and centre.n_items == 3


def test_centroid_form_equals_all_pairs(spark):
    vectors = [(f"r{i}", (math.sin(i), math.cos(3 * i), (i % 5) - 2.0)) for i in range(40)]
    got = {r.review_id: r.avg_distance
           for r in ce.average_distance(items_frame(spark, vectors)).collect()}
    want = brute_force(vectors)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


def test_small_class_gives_all_items_and_centre_twice(spark):
    scored = ce.average_distance(items_frame(spark, THREE))
    ranks = sorted((r.rank, r.review_id)
                   for r in ce.representative_ranks(scored, by=("product_id", "sentiment"))
                   .collect())
    assert ranks == [(0, "c"), (1, "c"), (2, "a"), (3, "b")]


def test_zero_vectors_are_excluded(spark):
    reviews = spark.createDataFrame(
        [(rid, "p", "5") for rid in ["a", "b", "c", "z", "n"]],
        "review_id string, product_id string, star_rating string")
    vectors = spark.createDataFrame(
        [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [1.0, 1.0]), ("z", [0.0, 0.0]),
         ("n", None), ("o", [1.0, 2.0])], "review_id string, embedding array<float>")
    items = ce.class_items(reviews, vectors, size=2)
    scored = {r.review_id: r.avg_distance for r in ce.average_distance(items).collect()}
    assert scored == pytest.approx({"a": 0.430964, "b": 0.430964, "c": 0.195262}, abs=1e-6)
    reasons = sorted(tuple(r) for r in invalid_vectors(vectors, reviews, size=2).collect())
    assert reasons == [("n", "null"), ("o", "orphan"), ("z", "zero")]


def test_knn_excludes_the_centre_and_orders_by_distance(spark):
    vectors = [("c", (1, 1)), ("a", (1, 0)), ("b", (0, 1)), ("d", (2, 1.9)), ("e", (-1, 0.2))]
    items = items_frame(spark, vectors)
    got = [(r.rank, r.review_id) for r in
           ce.center_knn(items, ce.average_distance(items), k=3).orderBy("rank").collect()]
    centre = ce.class_center(ce.average_distance(items)).first().review_id
    def d(u, v):
        return 1 - sum(x * y for x, y in zip(u, v)) / (math.hypot(*u) * math.hypot(*v))
    cv = dict(vectors)[centre]
    want = sorted(((round(d(v, cv), 12), k) for k, v in vectors if k != centre))[:3]
    assert got == [(i + 1, k) for i, (_, k) in enumerate(want)]


def test_two_item_class_ties_resolve_to_the_smaller_id(spark):
    items = items_frame(spark, [("y", (1, 2)), ("x", (3, 1))])
    centre = ce.class_center(ce.average_distance(items)).first()
    assert centre.review_id == "x"


def test_weighted_average_counts_every_occurrence(spark):
    vectors = [("s1", (1, 0)), ("s2", (0, 1))]
    rows = [("positive", k, [float(x) for x in v], w) for (k, v), w in zip(vectors, [3, 1])]
    df = spark.createDataFrame(rows, "sentiment string, sentence string, vector array<double>, w long")
    got = {r.sentence: r.avg_distance for r in ce.average_distance(
        df, by=("sentiment",), id_col="sentence", vec="vector", weight="w").collect()}
    occurrences = [("s1", (1, 0))] * 3 + [("s2", (0, 1))]
    want = {}
    for k, v in vectors:
        want[k] = sum(1 - (v[0] * u[0] + v[1] * u[1]) for _, u in occurrences) / 4
    assert got == pytest.approx(want)


def test_no_cartesian_product_in_centrality_plans(spark):
    items = items_frame(spark, [(f"r{i}", (i, 1)) for i in range(5)])
    for df in (ce.average_distance(items), ce.center_knn(items, ce.average_distance(items))):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        plan = out.getvalue()
        assert "Cartesian" not in plan and "BatchEvalPython" not in plan
