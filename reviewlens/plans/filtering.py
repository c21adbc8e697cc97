"""Review filtering and sentence jobs over a folder of tables (``reviews``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import reviews as rv
from reviewlens.operators import sentences as sn
from reviewlens.plans import sql_text as sql
from reviewlens.plans.common import mark_current, run_output_dir
from reviewlens.sources.tables import load_reviews


def clean_reviews_frame(reviews: DataFrame, min_reviews: int = 2,
                        min_sentences: int = 2) -> DataFrame:
    """Rows of products with at least ``min_reviews`` rows whose body has at least
    ``min_sentences`` sentences, with n_reviews (taken before the sentence filter) and
    n_sentences."""
    return sn.filter_min_sentences(rv.filter_min_reviews(reviews, n=min_reviews), min_sentences)


def write_clean_reviews(reviews: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the kept reviews as a Parquet table (an existing ``path`` is an error
    unless the caller chooses another ``mode``)."""
    clean_reviews_frame(reviews).write.mode(mode).parquet(path)


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_output_dir(spark, "clean_reviews", tables_dir)
    write_clean_reviews(load_reviews(spark, tables_dir), path)
    mark_current(spark, "clean_reviews", tables_dir, path)
    return spark.read.parquet(path)


def review_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.project_reviews(load_reviews(spark, tables_dir))


def positive_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.positive_reviews(load_reviews(spark, tables_dir))


def negative_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.negative_reviews(load_reviews(spark, tables_dir))


def review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.review_sentiment(load_reviews(spark, tables_dir))


def filter_min_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.filter_min_reviews(load_reviews(spark, tables_dir))


def filter_min_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.filter_min_sentences(load_reviews(spark, tables_dir))


def attach_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.attach_review_count(load_reviews(spark, tables_dir))


def top_product_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.top_product_reviews(load_reviews(spark, tables_dir))


def top_reviews_by_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.top_reviews_by_popularity(load_reviews(spark, tables_dir))


def review_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.review_corpus(load_reviews(spark, tables_dir))


def tokenize_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.tokenize_sentences(load_reviews(spark, tables_dir))


def sentence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.sentence_count(load_reviews(spark, tables_dir))


def explode_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.explode_sentences(load_reviews(spark, tables_dir))


def sentence_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.sentence_tokens(load_reviews(spark, tables_dir))


def sentence_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.sentence_owner(sn.class_sentences(load_reviews(spark, tables_dir)))


def shared_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.shared_sentences(load_reviews(spark, tables_dir))


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.

_PRODUCT_COUNTS = """
counted AS (
  SELECT r.*, c.n_reviews FROM reviews r
  JOIN (SELECT product_id, count(*) AS n_reviews FROM reviews GROUP BY product_id) c
    ON r.product_id = c.product_id)"""

REVIEW_COLUMNS_SQL = (
    "SELECT review_id, customer_id, product_id, star_rating, review_body AS text FROM reviews")

POSITIVE_REVIEWS_SQL = f"SELECT {sql.REVIEW_COLS} FROM reviews WHERE {sql.rating()} >= 4"

NEGATIVE_REVIEWS_SQL = f"SELECT {sql.REVIEW_COLS} FROM reviews WHERE {sql.rating()} <= 2"

REVIEW_SENTIMENT_SQL = f"""
SELECT review_id, product_id, {sql.rating()} AS rating, {sql.sentiment()} AS sentiment
FROM reviews"""

ATTACH_REVIEW_COUNT_SQL = f"""
WITH {_PRODUCT_COUNTS}
SELECT {sql.REVIEW_COLS}, n_reviews FROM counted"""

FILTER_MIN_REVIEWS_SQL = f"""
WITH {_PRODUCT_COUNTS}
SELECT {sql.REVIEW_COLS}, n_reviews FROM counted WHERE n_reviews >= 2"""

FILTER_MIN_SENTENCES_SQL = f"""
SELECT * FROM (
  SELECT {sql.REVIEW_COLS}, {sql.lower_sentence_count()} AS n_sentences
  FROM reviews WHERE review_body IS NOT NULL) t
WHERE n_sentences >= 2"""

CLEAN_REVIEWS_SQL = f"""
WITH {_PRODUCT_COUNTS}
SELECT * FROM (
  SELECT {sql.REVIEW_COLS}, n_reviews, {sql.lower_sentence_count()} AS n_sentences
  FROM counted WHERE review_body IS NOT NULL AND n_reviews >= 2) t
WHERE n_sentences >= 2"""

TOP_PRODUCT_REVIEWS_SQL = f"""
WITH top AS (
  SELECT product_id FROM reviews WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
SELECT {sql.REVIEW_COLS} FROM reviews WHERE product_id IN (SELECT product_id FROM top)"""

TOP_REVIEWS_BY_POPULARITY_SQL = f"""
WITH {_PRODUCT_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, product_id ASC NULLS LAST,
                                review_id ASC NULLS LAST, review_body ASC NULLS LAST)
            AS INTEGER) AS rank,
       review_id, product_id, review_body, n_reviews
FROM counted WHERE n_reviews >= 2
ORDER BY rank LIMIT 10"""

REVIEW_CORPUS_SQL = f"""
SELECT review_id, {sql.ustrip('review_body')} AS text FROM reviews WHERE review_body IS NOT NULL"""

TOKENIZE_SENTENCES_SQL = """
SELECT review_id, list_filter(string_split(lower(review_body), '.'), lambda x: x <> '') AS sentences
FROM reviews WHERE review_body IS NOT NULL"""

SENTENCE_COUNT_SQL = f"""
SELECT review_id, {sql.lower_sentence_count()} AS n_sentences
FROM reviews WHERE review_body IS NOT NULL"""

_PIECES = f"""
pieces AS (
  SELECT review_id, product_id, star_rating,
         string_split({sql.ustrip('review_body')}, '.') AS p
  FROM reviews WHERE review_body IS NOT NULL)"""

EXPLODE_SENTENCES_SQL = f"""
WITH {_PIECES}
SELECT review_id, CAST(unnest(range(len(p))) AS INTEGER) AS pos, unnest(p) AS sentence
FROM pieces"""

SENTENCE_TOKENS_SQL = f"""
WITH {_PIECES},
occ AS (SELECT review_id, CAST(unnest(range(len(p))) AS INTEGER) AS pos, unnest(p) AS sentence
        FROM pieces)
SELECT review_id, pos, [sentence] AS sentence_token, {sql.words('sentence')} AS words FROM occ"""

SENTENCE_OWNER_SQL = f"""
WITH {_PIECES},
occ AS (SELECT product_id, {sql.sentiment()} AS sentiment, review_id, unnest(p) AS sentence
        FROM pieces WHERE product_id IS NOT NULL)
SELECT product_id, sentiment, sentence, max(review_id) AS owner_id,
       count(*) AS n_occurrences, count(DISTINCT review_id) AS n_reviews
FROM occ WHERE sentiment IS NOT NULL
GROUP BY product_id, sentiment, sentence"""

SHARED_SENTENCES_SQL = f"""
WITH {_PIECES},
occ AS (SELECT review_id, unnest(list_filter(p, lambda x: x <> '')) AS piece FROM pieces)
SELECT {sql.ustrip('piece')} AS sentence, count(DISTINCT review_id) AS n_reviews,
       count(*) AS n_occurrences
FROM occ GROUP BY 1 HAVING count(DISTINCT review_id) >= 2"""
