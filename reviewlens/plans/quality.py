"""Data-quality jobs: typing, repeats, quarantines and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import quality as q
from reviewlens.plans import sql_text as sql
from reviewlens.plans.common import mark_current, run_output_dir
from reviewlens.sources.tables import INPUT_TABLES, load_reviews, load_table


def typed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.typed_review_columns(load_reviews(spark, tables_dir))


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct review rows, written as a table that later jobs can read."""
    path = run_output_dir(spark, "dedupe_reviews", tables_dir)
    q.dedupe_reviews(load_reviews(spark, tables_dir)).write.parquet(path)
    mark_current(spark, "dedupe_reviews", tables_dir, path)
    return spark.read.parquet(path)


def duplicate_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_review_ids(load_reviews(spark, tables_dir))


def quarantine_reviews(reviews: DataFrame, quarantine_path: str,
                       mode: str = "errorifexists") -> DataFrame:
    """Write rows that fail a check to ``quarantine_path`` and return the others,
    unchanged, for the next stage."""
    good, bad = q.split_invalid_reviews(reviews)
    bad.write.mode(mode).parquet(quarantine_path)
    return good


def invalid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected rows. The usable ones are written beside them, as table ``usable`` of the
    run's folder, which ``current_output`` names."""
    path = run_output_dir(spark, "invalid_reviews", tables_dir)
    usable = quarantine_reviews(load_reviews(spark, tables_dir), f"{path}/rejected")
    usable.write.parquet(f"{path}/usable")
    mark_current(spark, "invalid_reviews", tables_dir, path)
    return spark.read.parquet(f"{path}/rejected")


def invalid_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.invalid_vectors(load_table(spark, tables_dir, "review_vectors"),
                             load_reviews(spark, tables_dir))


def table_profile_frame(spark: SparkSession, tables_dir: str, tables=INPUT_TABLES) -> DataFrame:
    """table_name, n_rows (every row) and n_columns (top-level columns) per table."""
    frames = []
    for name in tables:
        df = load_table(spark, tables_dir, name)
        frames.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("table_name"), "n_rows",
                              F.lit(len(df.columns)).cast("int").alias("n_columns")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def show_tables(spark: SparkSession, tables_dir: str, tables=INPUT_TABLES,
                preview_rows: int = 5) -> None:
    """Print each table's schema and its first rows (a bounded preview)."""
    for name in tables:
        df = load_table(spark, tables_dir, name)
        print(f"== {name}")
        df.printSchema()
        df.show(preview_rows, truncate=60)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    show_tables(spark, tables_dir)
    return table_profile_frame(spark, tables_dir)


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.

DEDUPE_REVIEWS_SQL = f"SELECT DISTINCT {sql.REVIEW_COLS} FROM reviews"

DUPLICATE_REVIEW_IDS_SQL = f"""
WITH versions AS (SELECT {sql.REVIEW_COLS}, count(*) AS copies FROM reviews GROUP BY ALL)
SELECT review_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM versions GROUP BY review_id HAVING sum(copies) >= 2"""

INVALID_REVIEWS_SQL = f"""
SELECT review_id, product_id, star_rating, reason FROM (
  SELECT review_id, product_id, star_rating,
         CASE WHEN product_id IS NULL THEN 'product'
              WHEN {sql.rating()} IS NULL THEN 'rating'
              WHEN review_body IS NULL OR {sql.ustrip('review_body')} = '' THEN 'body' END AS reason
  FROM reviews) t
WHERE reason IS NOT NULL"""

INVALID_VECTORS_SQL = """
WITH v AS (SELECT DISTINCT review_id, embedding FROM review_vectors),
f AS (
  SELECT review_id,
         CASE WHEN embedding IS NULL THEN 'null'
              WHEN len(embedding) <> 64 THEN 'length'
              WHEN list_max(list_transform(embedding, lambda x: abs(x))) = 0 THEN 'zero'
              WHEN review_id NOT IN (SELECT review_id FROM reviews) THEN 'orphan' END AS reason
  FROM v)
SELECT review_id, reason FROM f WHERE reason IS NOT NULL"""


def _digits(c: str) -> str:
    s = sql.ustrip(c)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


def _typed_select() -> str:
    return f"""
  review_id, marketplace, customer_id, product_id, product_parent, product_title,
  product_category, {sql.rating()} AS star_rating,
  {_digits('helpful_votes')} AS helpful_votes, {_digits('total_votes')} AS total_votes,
  CASE vine WHEN 'Y' THEN true WHEN 'N' THEN false END AS vine,
  CASE verified_purchase WHEN 'Y' THEN true WHEN 'N' THEN false END AS verified_purchase,
  review_headline, review_body,
  CASE WHEN regexp_full_match(review_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN TRY_CAST(review_date AS DATE) END AS review_date"""


TYPED_REVIEWS_SQL = f"SELECT {_typed_select()} FROM reviews"

TABLE_PROFILE_SQL = """
SELECT 'reviews' AS table_name, count(*) AS n_rows, 15 AS n_columns FROM reviews
UNION ALL SELECT 'review_lines', count(*), 4 FROM review_lines
UNION ALL SELECT 'photo_lines', count(*), 2 FROM photo_lines
UNION ALL SELECT 'review_vectors', count(*), 2 FROM review_vectors
UNION ALL SELECT 'text_pairs', count(*), 3 FROM text_pairs"""
