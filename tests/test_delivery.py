"""Outputs beside the results of jobs, and values at the edge of what is valid."""

import os

from pyspark.sql import functions as F

from reviewlens.operators import stats
from reviewlens.operators.reviews import attach_review_count, top_product
from reviewlens.plans import quality, statistics
from reviewlens.plans.common import current_output
from reviewlens.plans.representative import write_report
from reviewlens.plans.tag_index import read_index_files, write_index
from reviewlens.sources.photos import read_photos
from reviewlens.sources.tables import load_reviews
from reviewlens.streaming.review_counts import review_counts_stream

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_top_lists_are_written_beside_the_summary(spark):
    statistics.review_statistics(spark, TABLES)
    path = current_output(spark, "review_statistics", TABLES)
    for name in ("top_customers", "top_products"):
        written = spark.read.parquet(f"{path}/{name}")
        assert sorted(written.collect()) == sorted(getattr(statistics, name)(spark, TABLES).collect())


def test_usable_reviews_are_written_unchanged(spark):
    rejected = quality.invalid_reviews(spark, TABLES).count()
    usable = spark.read.parquet(current_output(spark, "invalid_reviews", TABLES) + "/usable")
    reviews = load_reviews(spark, TABLES)
    assert rejected + usable.count() == reviews.count()
    assert usable.exceptAll(reviews).count() == 0


def test_edge_values(spark):
    lines = spark.createDataFrame([(i, f"1\towner\tt\t2010-01-01 10:10:{s}\tp\t1") for i, s in enumerate(("59", "60"))],
                                  "line_id long, line string")
    taken = {r.line_id: r.date_taken for r in read_photos(lines).collect()}
    assert taken[0] is not None and taken[1] is None
    keys = spark.createDataFrame([("", ""), ("a", "a"), ("b", "a"), (None, None)], "customer_id string, product_id string")
    assert tuple(stats.approx_distinct_counts(keys).first()) == (3, 2)
    assert top_product(keys, rank=2).count() == 1 and top_product(keys, rank=3).count() == 0


def test_inner_carriage_returns(spark, tmp_path):
    lines = spark.createDataFrame([
        (1, "12\r\tow\rner\tt u\t2010-01-01 10:10:10\r\tp\t1"), (2, "13\tow\rner\tt\t2010-01-01 10:10:10\tp\t1")],
        "line_id long, line string")
    rows = {r.line_id: r for r in read_photos(lines).collect()}
    assert rows[1].photo_id is None and rows[1].date_taken is None
    assert rows[2].photo_id == 13 and rows[2].date_taken is not None
    write_index(lines, str(tmp_path / "index"))
    assert {r.line for r in read_index_files(spark, str(tmp_path / "index")).collect()} == {
        "t\tow\rner=2,", "u\tow\rner=1,"}


def test_report_keeps_each_result_on_its_line(spark, tmp_path):
    lines = spark.createDataFrame([(1, "Positive Reviews"), (2, "R1 : one\n two\r\nthree")], "line_no int, line string")
    write_report(lines, str(tmp_path / "report"))
    assert [r.value for r in spark.read.text(str(tmp_path / "report")).collect()] == [
        "Positive Reviews", "R1 : one two three"]


def test_index_of_one_tag_has_three_files(spark, tmp_path):
    lines = spark.createDataFrame([(1, "1\towner\tonly\t2010-01-01 10:10:10\tp\t1")], "line_id long, line string")
    write_index(lines, str(tmp_path / "index"))
    assert len(list((tmp_path / "index").rglob("part-*.txt"))) == 3


def test_stream_goes_on_from_its_checkpoint(spark, tmp_path):
    def deliver(part, products):
        spark.createDataFrame([(p,) for p in products], "product_id string").coalesce(1).write.parquet(
            str(tmp_path / f"reviews.parquet/part={part}"))
        return {r.product_id: r.n_reviews for r in review_counts_stream(spark, str(tmp_path)).collect()}

    assert deliver(1, "aab") == {"a": 2, "b": 1}
    assert deliver(2, "bc") == {"a": 2, "b": 2, "c": 1}


def test_join_splits_a_hot_product(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(60_000, numPartitions=8).select(
            F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("product_id"),
            F.sha2(F.col("id").cast("string"), 256).alias("review_body"))
        joined = attach_review_count(rows)
        assert joined.where("n_reviews = 20000").count() == 20_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
