"""Review statistics jobs over a folder of tables (the ``reviews`` table).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import stats
from reviewlens.plans import sql_text as sql
from reviewlens.plans.common import mark_current, run_output_dir
from reviewlens.session import shared_dir
from reviewlens.sources.tables import load_reviews
from reviewlens.sources.tsv import read_reviews


@dataclass
class StatisticsReport:
    """The statistics job's outputs: the summary row and the two top-10 lists."""
    summary: DataFrame
    top_customers: DataFrame
    top_products: DataFrame


def statistics_report(reviews: DataFrame, k: int = 10) -> StatisticsReport:
    """Summary row plus top customers and products from one scan of the reviews.

    The per-key counts of both keys are computed once (GROUPING SETS) and
    checkpointed to the session's shared checkpoint folder, cutting the lineage, so
    every figure reads that small table instead of re-reading the reviews.
    """
    shared_dir(reviews.sparkSession)
    counts = stats.key_counts(reviews).checkpoint(eager=True)
    return StatisticsReport(
        summary=stats.summary_from_key_counts(counts),
        top_customers=stats.top_from_key_counts(counts, "customer_id", k),
        top_products=stats.top_from_key_counts(counts, "product_id", k),
    )


def statistics_report_from_tsv(spark: SparkSession, path: str, k: int = 10) -> StatisticsReport:
    """The statistics job over headed tab-separated review files read as strings."""
    return statistics_report(read_reviews(spark, path), k)


def review_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary row. The tables ``summary``, ``top_customers`` and ``top_products`` are
    written to the run's folder, which ``current_output`` names."""
    report = statistics_report(load_reviews(spark, tables_dir))
    path = run_output_dir(spark, "review_statistics", tables_dir)
    report.summary.write.parquet(f"{path}/summary")
    report.top_customers.write.parquet(f"{path}/top_customers")
    report.top_products.write.parquet(f"{path}/top_products")
    mark_current(spark, "review_statistics", tables_dir, path)
    return spark.read.parquet(f"{path}/summary")


def total_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.total_reviews(load_reviews(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.distinct_counts(load_reviews(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_distinct_counts(load_reviews(spark, tables_dir))


def reviews_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.reviews_per_key(load_reviews(spark, tables_dir), "customer_id")


def reviews_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.reviews_per_key(load_reviews(spark, tables_dir), "product_id")


def max_reviews_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.max_reviews_per_key(load_reviews(spark, tables_dir))


def median_reviews_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.median_reviews_per_key(load_reviews(spark, tables_dir))


def legacy_median_reviews_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.legacy_median_reviews_per_key(load_reviews(spark, tables_dir))


def approx_median_reviews_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_median_reviews_per_key(load_reviews(spark, tables_dir))


def review_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.review_count_histogram(load_reviews(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_keys(load_reviews(spark, tables_dir), "customer_id", 10)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_keys(load_reviews(spark, tables_dir), "product_id", 10)


def product_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_keys(load_reviews(spark, tables_dir), "product_id", None)


def product_review_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.product_review_profile(load_reviews(spark, tables_dir))


def customer_review_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.customer_review_profile(load_reviews(spark, tables_dir))


def monthly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_review_counts(load_reviews(spark, tables_dir))


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.

_KEY_COUNTS = """
counts AS (
  SELECT 'customer_id' AS key_name, count(*) AS n FROM reviews GROUP BY customer_id
  UNION ALL
  SELECT 'product_id' AS key_name, count(*) AS n FROM reviews GROUP BY product_id),
names AS (SELECT * FROM (VALUES ('customer_id'), ('product_id')) t(key_name))"""

TOTAL_REVIEWS_SQL = "SELECT count(*) AS n_reviews FROM reviews"

DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM reviews)) AS distinct_customers,
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM reviews)) AS distinct_products"""

REVIEWS_PER_CUSTOMER_SQL = (
    "SELECT customer_id, count(*) AS n_reviews FROM reviews GROUP BY customer_id")

REVIEWS_PER_PRODUCT_SQL = (
    "SELECT product_id, count(*) AS n_reviews FROM reviews GROUP BY product_id")

MAX_REVIEWS_PER_KEY_SQL = f"""
WITH {_KEY_COUNTS}
SELECT key_name, CAST(max(n) AS BIGINT) AS max_reviews
FROM names LEFT JOIN counts USING (key_name) GROUP BY key_name"""

MEDIAN_REVIEWS_PER_KEY_SQL = f"""
WITH {_KEY_COUNTS}
SELECT key_name, CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_reviews
FROM names LEFT JOIN counts USING (key_name) GROUP BY key_name"""

LEGACY_MEDIAN_REVIEWS_PER_KEY_SQL = f"""
WITH {_KEY_COUNTS},
lists AS (SELECT key_name, list(n ORDER BY n DESC) AS v FROM counts GROUP BY key_name)
SELECT key_name,
       CASE WHEN len(v) % 2 = 0 THEN CAST(v[len(v) // 2 + 1] AS DOUBLE)
            ELSE (v[(len(v) - 1) // 2 + 1]
                  + v[CASE WHEN len(v) = 1 THEN 1 ELSE (len(v) - 1) // 2 END]) / 2.0
       END AS legacy_median
FROM names LEFT JOIN lists USING (key_name)"""

REVIEW_COUNT_HISTOGRAM_SQL = f"""
WITH {_KEY_COUNTS}
SELECT key_name, n AS n_reviews, count(*) AS n_keys FROM counts GROUP BY key_name, n"""


def _top_sql(key: str, limit: str) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank,
         {key}, n_reviews
  FROM (SELECT {key}, count(*) AS n_reviews FROM reviews GROUP BY {key})) t
WHERE {limit}"""


TOP_CUSTOMERS_SQL = _top_sql("customer_id", "rank <= 10")

TOP_PRODUCTS_SQL = _top_sql("product_id", "rank <= 10")

PRODUCT_RANKING_SQL = """
SELECT product_id, n_reviews,
       CAST(row_number() OVER (ORDER BY n_reviews DESC, product_id ASC NULLS LAST) AS BIGINT) AS rank
FROM (SELECT product_id, count(*) AS n_reviews FROM reviews GROUP BY product_id)"""

PRODUCT_REVIEW_PROFILE_SQL = f"""
WITH r AS (SELECT product_id, customer_id, {sql.rating()} AS rating FROM reviews)
SELECT product_id, count(*) AS n_reviews,
       count(*) FILTER (WHERE rating >= 4) AS n_positive,
       count(*) FILTER (WHERE rating <= 2) AS n_negative,
       count(*) FILTER (WHERE rating IS NULL OR rating = 3) AS n_other,
       count(DISTINCT customer_id) AS n_customers
FROM r GROUP BY product_id"""

CUSTOMER_REVIEW_PROFILE_SQL = f"""
WITH r AS (SELECT product_id, customer_id, {sql.rating()} AS rating FROM reviews)
SELECT customer_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       CAST(avg(rating) AS DOUBLE) AS avg_rating
FROM r GROUP BY customer_id"""

REVIEW_STATISTICS_SQL = f"""
WITH {_KEY_COUNTS}
SELECT (SELECT count(*) FROM reviews) AS total_reviews,
       (SELECT count(*) FROM counts WHERE key_name = 'customer_id') AS distinct_customers,
       (SELECT count(*) FROM counts WHERE key_name = 'product_id') AS distinct_products,
       (SELECT max(n) FROM counts WHERE key_name = 'customer_id') AS max_reviews_per_customer,
       (SELECT max(n) FROM counts WHERE key_name = 'product_id') AS max_reviews_per_product,
       (SELECT CAST(quantile_cont(n, 0.5) AS DOUBLE) FROM counts WHERE key_name = 'customer_id')
         AS median_reviews_per_customer,
       (SELECT CAST(quantile_cont(n, 0.5) AS DOUBLE) FROM counts WHERE key_name = 'product_id')
         AS median_reviews_per_product"""

MONTHLY_REVIEW_COUNTS_SQL = f"""
WITH d AS (
  SELECT replace(review_date, '/', '-') AS t, product_id, {sql.rating()} AS rating FROM reviews)
SELECT strftime(CASE WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                     THEN TRY_CAST(t AS DATE) END, '%Y-%m') AS month,
       count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       CAST(avg(rating) AS DOUBLE) AS avg_rating
FROM d GROUP BY 1"""
