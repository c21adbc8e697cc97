import random

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import stats
from reviewlens.operators.ranking import global_rank


def reviews_with_counts(spark, product_counts, customers=None):
    rows = []
    for p, n in enumerate(product_counts):
        for i in range(n):
            rows.append((f"r{p}_{i}", customers[len(rows)] if customers else f"c{len(rows)}",
                         f"p{p}"))
    return spark.createDataFrame(rows, "review_id string, customer_id string, product_id string")


def product_figure(df, name):
    return {r.key_name: r[1] for r in df.collect()}["product_id"]


@pytest.mark.parametrize("counts,exact,legacy", [
    ([10, 3, 2, 1], 2.5, 2.0),
    ([10, 3, 1], 3.0, 6.5),
    ([4], 4.0, 4.0),
])
def test_medians(spark, counts, exact, legacy):
    df = reviews_with_counts(spark, counts)
    assert product_figure(stats.median_reviews_per_key(df), "median_reviews") == exact
    assert product_figure(stats.legacy_median_reviews_per_key(df), "legacy_median") == legacy
    approx = product_figure(stats.approx_median_reviews_per_key(df), "approx_median")
    assert approx in counts


def test_empty_input_gives_null_figures(spark):
    df = spark.createDataFrame([], "review_id string, customer_id string, product_id string")
    assert [tuple(r) for r in stats.max_reviews_per_key(df).collect()] == [
        ("customer_id", None), ("product_id", None)]
    assert {r.key_name: r.legacy_median
            for r in stats.legacy_median_reviews_per_key(df).collect()} == {
        "customer_id": None, "product_id": None}
    assert {r.key_name: r.approx_median
            for r in stats.approx_median_reviews_per_key(df).collect()} == {
        "customer_id": None, "product_id": None}
    summary = stats.review_summary(df).first()
    assert (summary.total_reviews, summary.distinct_customers, summary.distinct_products) == (0, 0, 0)
    assert summary.max_reviews_per_customer is None and summary.median_reviews_per_product is None


def test_null_key_is_one_group(spark):
    df = spark.createDataFrame([("1", "a", "p"), ("2", "a", "p"), ("3", None, "p")],
                               "review_id string, customer_id string, product_id string")
    row = stats.distinct_counts(df).first()
    assert (row.distinct_customers, row.distinct_products) == (2, 1)
    summary = stats.review_summary(df).first()
    assert summary.total_reviews == 3 and summary.distinct_customers == 2
    assert summary.max_reviews_per_customer == 2
    per_customer = {r.customer_id: r.n_reviews
                    for r in stats.reviews_per_key(df, "customer_id").collect()}
    assert per_customer == {"a": 2, None: 1}


def test_top_keys_breaks_ties_by_key_with_null_last(spark):
    df = spark.createDataFrame([(str(i), c, "p") for i, c in enumerate(
        ["b", "b", "a", "a", None, None, "c"])],
        "review_id string, customer_id string, product_id string")
    got = [tuple(r) for r in stats.top_keys(df, "customer_id", 3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, None, 2)]


def test_global_rank_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(f"k{i}", rng.randint(1, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, n long")
    ranked = global_rank(df, [F.desc("n"), F.asc("key")], partitions=7)
    got = sorted((r.rank, r.key) for r in ranked.collect())
    want = [(i + 1, k) for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert got == want


def test_histogram_counts_keys_per_count(spark):
    df = reviews_with_counts(spark, [3, 1, 1])
    got = {(r.key_name, r.n_reviews): r.n_keys
           for r in stats.review_count_histogram(df).collect()}
    assert got == {("product_id", 3): 1, ("product_id", 1): 2, ("customer_id", 1): 5}


def test_profiles(spark):
    df = spark.createDataFrame([
        ("1", "a", "p", "5"), ("2", "a", "p", "1"), ("3", "b", "p", "3"),
        ("4", None, "p", "x"), ("5", "a", None, "4")],
        "review_id string, customer_id string, product_id string, star_rating string")
    prod = {r.product_id: tuple(r)[1:] for r in stats.product_review_profile(df).collect()}
    assert prod["p"] == (4, 1, 1, 2, 2)
    cust = {r.customer_id: tuple(r)[1:] for r in stats.customer_review_profile(df).collect()}
    assert cust["a"] == (3, 1, 10 / 3)
    assert cust[None] == (1, 1, None)


def test_approx_distinct_is_exact_for_small_sets_and_close_for_large(spark):
    small = spark.createDataFrame([(str(i % 37), str(i % 91)) for i in range(500)] + [(None, None)],
                                  "customer_id string, product_id string")
    row = stats.approx_distinct_counts(small).first()
    assert (row.approx_customers, row.approx_products) == (37, 91)
    big = spark.range(200000).select(F.col("id").cast("string").alias("customer_id"),
                                     (F.col("id") % 50000).cast("string").alias("product_id"))
    row = stats.approx_distinct_counts(big).first()
    assert abs(row.approx_customers - 200000) / 200000 < 0.05
    assert abs(row.approx_products - 50000) / 50000 < 0.05


@pytest.mark.parametrize("n", [1, 2, 17, 64, 99, 100])
def test_approx_distinct_is_exact_up_to_one_hundred(spark, n):
    df = spark.range(n * 3).select((F.col("id") % n).cast("string").alias("customer_id"),
                                   F.concat(F.lit("B0"), (F.col("id") % n).cast("string"))
                                   .alias("product_id"))
    row = stats.approx_distinct_counts(df).first()
    assert (row.approx_customers, row.approx_products) == (n, n)


def test_approx_median_rank_error_is_bounded(spark):
    rng = random.Random(3)
    counts = [rng.choice([1, 1, 1, 2, 2, 3, 5, 8, 40]) for _ in range(5000)]
    df = reviews_with_counts(spark, counts)
    value = product_figure(stats.approx_median_reviews_per_key(df), "approx_median")
    ordered = sorted(counts)
    n = len(ordered)
    target = -(-n // 2)
    allowed = 0.001 * n + 1
    positions = [p + 1 for p, v in enumerate(ordered) if v == value]
    assert any(abs(p - target) <= allowed for p in positions)
