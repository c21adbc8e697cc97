"""Loading the named input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The fifteen columns of a review record, in the order review exports list them.
REVIEW_COLUMNS = (
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes", "total_votes",
    "vine", "verified_purchase", "review_headline", "review_body", "review_date",
)

# The same columns in the order the review table and its derived outputs carry them.
REVIEW_TABLE_COLUMNS = (
    "review_id", "marketplace", "customer_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes", "total_votes",
    "vine", "verified_purchase", "review_headline", "review_body", "review_date",
)

INPUT_TABLES = ("reviews", "review_lines", "photo_lines", "review_vectors", "text_pairs")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table with its fifteen string columns, in a fixed order."""
    return load_table(spark, tables_dir, "reviews").select(*REVIEW_TABLE_COLUMNS)
