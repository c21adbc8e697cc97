"""Review projections, rating filters and per-product joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.ratings import rating, sentiment_of
from reviewlens.functions.text import ustrip
from reviewlens.operators.ranking import rank_small
from reviewlens.operators.stats import reviews_per_key
from reviewlens.plans.common import materialize


def project_reviews(df: DataFrame, cols=("review_id", "customer_id", "product_id",
                                         "star_rating", "review_body"),
                    rename: dict | None = None) -> DataFrame:
    """Select columns and rename some of them."""
    rename = {"review_body": "text"} if rename is None else rename
    return df.select(*cols).withColumnsRenamed(rename)


def with_rating(df: DataFrame, column: str = "star_rating") -> DataFrame:
    return df.withColumn("rating", rating(column))


def positive_reviews(df: DataFrame, min_stars: int = 4) -> DataFrame:
    """Rows rated at least ``min_stars`` (ratings are 1..5 digits after stripping)."""
    return df.where(rating("star_rating") >= min_stars)


def negative_reviews(df: DataFrame, max_stars: int = 2) -> DataFrame:
    """Rows rated at most ``max_stars``; 3-star rows are in neither class."""
    return df.where(rating("star_rating") <= max_stars)


def review_sentiment(df: DataFrame) -> DataFrame:
    """review_id, product_id, rating (null when none) and sentiment for every row."""
    r = rating("star_rating")
    return df.select("review_id", "product_id", r.alias("rating"),
                     sentiment_of(r).alias("sentiment"))


def attach_review_count(df: DataFrame, key: str = "product_id",
                        count_col: str = "n_reviews") -> DataFrame:
    """Every row with a non-null key plus its key's row count.

    An inner equi-join to the per-key counts rather than a count window. The counts are
    checkpointed, so that both sides of the join come straight from a shuffle and adaptive
    execution can split the partitions of a hot key.
    """
    counts = materialize(reviews_per_key(df, key, count_col).where(F.col(key).isNotNull()))
    return df.join(counts, key, "inner").select(*df.columns, count_col)


def filter_min_reviews(df: DataFrame, key: str = "product_id", n: int = 2) -> DataFrame:
    """Rows whose key has at least ``n`` rows, with ``n_reviews`` attached."""
    return attach_review_count(df, key).where(F.col("n_reviews") >= n)


def top_product(df: DataFrame, key: str = "product_id", rank: int = 1) -> DataFrame:
    """One row: the non-null key at position ``rank`` when keys are ordered by row
    count descending, then key ascending; none when there are fewer keys."""
    counts = reviews_per_key(df, key).where(F.col(key).isNotNull())
    return counts.orderBy(F.desc("n_reviews"), F.asc(key)).offset(rank - 1).limit(1).select(key)


def top_product_reviews(df: DataFrame, key: str = "product_id", rank: int = 1) -> DataFrame:
    """All rows of the most-reviewed product. The single chosen key is broadcast
    (one row, a fixed size) into a semi-join, so the product's rows stay spread."""
    return (df.join(F.broadcast(top_product(df, key, rank)), key, "left_semi")
            .select(*df.columns))


def top_reviews_by_popularity(df: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of products with at least two reviews, ordered by the
    product's count descending, then product_id, review_id and body.

    They belong to the ``k`` largest products, so only reviews of those are sorted."""
    largest = (reviews_per_key(df, "product_id").where("product_id is not null and n_reviews >= 2")
               .orderBy(F.desc("n_reviews"), F.asc("product_id")).limit(k))
    ranked = (df.join(F.broadcast(largest), "product_id")
              .select("review_id", "product_id", "review_body", "n_reviews")
              .orderBy(F.desc("n_reviews"), F.asc_nulls_last("product_id"),
                       F.asc_nulls_last("review_id"), F.asc_nulls_last("review_body"))
              .limit(k))
    return rank_small(ranked, [F.desc("n_reviews"), F.asc_nulls_last("product_id"),
                               F.asc_nulls_last("review_id"), F.asc_nulls_last("review_body")]
                      ).select("rank", "review_id", "product_id", "review_body", "n_reviews")


def review_corpus(df: DataFrame) -> DataFrame:
    """review_id and the body stripped of white space at both ends; null bodies drop."""
    return (df.where(F.col("review_body").isNotNull())
            .select("review_id", ustrip("review_body").alias("text")))
