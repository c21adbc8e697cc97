"""Sentence operators: full-stop tokenising, counting, exploding and ownership.

Two splitters exist because the review jobs use two:

* the filtering job lower-cases the body and cuts at full stops, leaving out empty
  pieces (``tokenize_sentences``, ``sentence_count``);
* the sentence job strips the body and cuts at full stops keeping every piece,
  empty ones included, with its position (``explode_sentences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.ratings import sentiment
from reviewlens.functions.text import full_stop_pieces, lower_sentences, split_words, ustrip


def tokenize_sentences(df: DataFrame, col: str = "review_body") -> DataFrame:
    """review_id and the lower-cased full-stop pieces of each non-null body."""
    return (df.where(F.col(col).isNotNull())
            .select("review_id", lower_sentences(col).alias("sentences")))


def sentence_count(df: DataFrame, col: str = "review_body") -> DataFrame:
    """review_id and the number of non-empty full-stop pieces of each non-null body."""
    return (df.where(F.col(col).isNotNull())
            .select("review_id", F.size(lower_sentences(col)).cast("int").alias("n_sentences")))


def with_sentence_count(df: DataFrame, col: str = "review_body") -> DataFrame:
    return (df.where(F.col(col).isNotNull())
            .withColumn("n_sentences", F.size(lower_sentences(col)).cast("int")))


def filter_min_sentences(df: DataFrame, n: int = 2, col: str = "review_body") -> DataFrame:
    """Rows whose body has at least ``n`` sentences, with ``n_sentences``."""
    return with_sentence_count(df, col).where(F.col("n_sentences") >= n)


def explode_sentences(df: DataFrame, col: str = "review_body",
                      keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """One row per sentence occurrence: ``keep`` columns, pos (0-based) and sentence.
    The body is stripped at both ends, then every full-stop piece is kept."""
    return (df.where(F.col(col).isNotNull())
            .select(*keep, F.posexplode(full_stop_pieces(ustrip(col))).alias("pos", "sentence"))
            .withColumn("pos", F.col("pos").cast("int")))


def class_sentences(df: DataFrame, col: str = "review_body") -> DataFrame:
    """Sentence occurrences of rows in a sentiment class with a non-null product:
    product_id, sentiment, review_id, pos, sentence."""
    classed = (df.where(F.col("product_id").isNotNull())
               .withColumn("sentiment", sentiment("star_rating"))
               .where(F.col("sentiment").isNotNull()))
    return explode_sentences(classed, col, keep=("product_id", "sentiment", "review_id"))


def sentence_owner(sentences: DataFrame, by=("product_id", "sentiment"),
                   order_col: str = "review_id") -> DataFrame:
    """One row per distinct sentence of each group: the owning review (greatest
    ``order_col``: the last review containing it wins), its number of occurrences
    (its weight) and the number of distinct reviews containing it."""
    return sentences.groupBy(*by, "sentence").agg(
        F.max(order_col).alias("owner_id"),
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_distinct("review_id").alias("n_reviews"),
    )


def shared_sentences(df: DataFrame, col: str = "review_body") -> DataFrame:
    """Sentences (non-empty, stripped, case kept) found in two or more distinct
    reviews, with n_reviews and n_occurrences over all rows."""
    pieces = (df.where(F.col(col).isNotNull())
              .select("review_id",
                      F.explode(F.filter(full_stop_pieces(ustrip(col)),
                                         lambda s: s != F.lit(""))).alias("piece"))
              .select("review_id", ustrip("piece").alias("sentence")))
    return (pieces.groupBy("sentence")
            .agg(F.count_distinct("review_id").alias("n_reviews"),
                 F.count(F.lit(1)).alias("n_occurrences"))
            .where(F.col("n_reviews") >= 2))


def sentence_tokens(df: DataFrame, col: str = "review_body") -> DataFrame:
    """Training sequences: each sentence occurrence as a one-token sequence
    (sentence_token) and as its white-space separated words (words)."""
    return (explode_sentences(df, col)
            .select("review_id", "pos", F.array("sentence").alias("sentence_token"),
                    split_words("sentence").alias("words")))
