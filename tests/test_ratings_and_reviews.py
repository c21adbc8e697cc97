
from reviewlens.functions import rating, sentiment
from reviewlens.operators import reviews as rv
from reviewlens.operators import quality as q
from reviewlens.sources.tables import REVIEW_TABLE_COLUMNS


def review_rows(spark, rows):
    """Reviews from partial dicts; other columns are null."""
    full = [tuple(r.get(c) for c in REVIEW_TABLE_COLUMNS) for r in rows]
    schema = ", ".join(f"{c} string" for c in REVIEW_TABLE_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_sentiment_classes(spark):
    df = spark.createDataFrame([("5",), ("4",), ("3",), ("2",), ("abc",), (None,)], "s string")
    got = [r[0] for r in df.select(sentiment("s")).collect()]
    assert got == ["positive", "positive", None, "negative", None, None]


def test_rating_accepts_only_the_digits_one_to_five(spark):
    values = [" 4", "4.5", "five", "", "N/A", "0", "6", "-1", "５", "1"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(rating("s")).collect()]
    assert got == [4, None, None, None, None, None, None, None, None, 1]


def test_positive_and_negative_sets_leave_three_stars_out(spark):
    df = review_rows(spark, [{"review_id": str(i), "star_rating": s}
                             for i, s in enumerate(["1", "2", "3", "4", "5", None])])
    assert sorted(r.star_rating for r in rv.positive_reviews(df).collect()) == ["4", "5"]
    assert sorted(r.star_rating for r in rv.negative_reviews(df).collect()) == ["1", "2"]


def test_filter_min_reviews_drops_null_products_and_singletons(spark):
    df = review_rows(spark, [
        {"review_id": "1", "product_id": "p"}, {"review_id": "1", "product_id": "p"},
        {"review_id": "2", "product_id": "q"}, {"review_id": "3", "product_id": None},
        {"review_id": "4", "product_id": None}])
    got = sorted((r.review_id, r.n_reviews) for r in rv.filter_min_reviews(df).collect())
    assert got == [("1", 2), ("1", 2)]


def test_top_product_ties_go_to_the_smallest_id(spark):
    df = review_rows(spark, [{"review_id": str(i), "product_id": p}
                             for i, p in enumerate(["b", "b", "a", "a", None, None, None])])
    assert {r.product_id for r in rv.top_product_reviews(df).collect()} == {"a"}


def test_invalid_reviews_reports_the_first_failed_check(spark):
    df = review_rows(spark, [
        {"review_id": "1", "product_id": None, "star_rating": "x", "review_body": None},
        {"review_id": "2", "product_id": "p", "star_rating": "4.5", "review_body": None},
        {"review_id": "3", "product_id": "p", "star_rating": "5", "review_body": " 　"},
        {"review_id": "4", "product_id": "p", "star_rating": "5", "review_body": "Fine."}])
    good, bad = q.split_invalid_reviews(df)
    assert sorted((r.review_id, r.reason) for r in bad.collect()) == [
        ("1", "product"), ("2", "rating"), ("3", "body")]
    assert [r.review_id for r in good.collect()] == ["4"]


def test_duplicate_ids_count_rows_and_versions(spark):
    df = review_rows(spark, [
        {"review_id": "1", "review_body": "a"}, {"review_id": "1", "review_body": "a"},
        {"review_id": "1", "review_body": "b"}, {"review_id": "2", "review_body": None},
        {"review_id": "2", "review_body": None}, {"review_id": "3"}])
    got = sorted(tuple(r) for r in q.duplicate_review_ids(df).collect())
    assert got == [("1", 3, 2), ("2", 2, 1)]


def test_typed_columns_null_bad_values_without_dropping_rows(spark):
    df = review_rows(spark, [
        {"review_id": "1", "star_rating": " 5", "helpful_votes": "12", "total_votes": "x",
         "vine": "Y", "verified_purchase": "n", "review_date": "2012-02-29"},
        {"review_id": "2", "star_rating": "4.5", "helpful_votes": " 3 ", "total_votes": "-1",
         "vine": "N", "verified_purchase": "Y", "review_date": "2013-02-29"},
        {"review_id": "3", "review_date": "2013/02/01"}])
    rows = q.typed_review_columns(df).orderBy("review_id").collect()
    assert [r.star_rating for r in rows] == [5, None, None]
    assert [r.helpful_votes for r in rows] == [12, 3, None]
    assert [r.total_votes for r in rows] == [None, None, None]
    assert [r.vine for r in rows] == [True, False, None]
    assert [r.verified_purchase for r in rows] == [None, True, None]
    assert [str(r.review_date) for r in rows] == ["2012-02-29", "None", "None"]


def test_review_columns_renames_the_body(spark):
    df = review_rows(spark, [{"review_id": "1", "review_body": "x"}])
    assert rv.project_reviews(df).columns == [
        "review_id", "customer_id", "product_id", "star_rating", "text"]
    assert rv.project_reviews(df).first().text == "x"
