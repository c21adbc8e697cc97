"""Words that are typical of one class of reviews against all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.ratings import sentiment
from reviewlens.plans.common import stored

CLASS = ["product_id", "sentiment"]
# Text, and rows of counts, that one task holds at a time, so that its memory doesn't grow with the input.
PIECE_CHARS = 8_000_000
PIECE_ROWS = 500_000


def body_words(body: Column | str) -> Column:
    """The distinct runs of letters and digits of a text in lower case; line-break tags part words."""
    text = F.replace(F.lower(body), F.lit("<br />"), F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0))


def word_counts(reviews: DataFrame) -> DataFrame:
    """``n_reviews``: how many reviews of each product and sentiment contain a word. A review that
    was delivered several times counts once, with the words of all its versions."""
    size = reviews.agg(F.sum(F.char_length("review_body"))).first()[0] or 0
    pieces = 1 + size // PIECE_CHARS
    # All versions of a review meet as texts; so their words need no shuffle to become distinct.
    words = (reviews.where("product_id is not null")
             .select("product_id", sentiment("star_rating").alias("sentiment"), "review_id", "review_body")
             .where("sentiment is not null").repartition(pieces, *CLASS, "review_id")
             .select(*CLASS, "review_id", F.explode(body_words("review_body")).alias("word")).distinct())
    return words.select(*CLASS, "word").repartition(pieces, *CLASS, "word").groupBy(*CLASS, "word").agg(
        F.count("*").alias("n_reviews"))


def class_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each class with the highest score: the reviews of the class with the word,
    times the logarithm of how few classes have it. Equal scores (to 9 decimals) go by word.

    Only ``k`` words per class and task are shuffled for the ranking, so a product with most of
    the words isn't sorted in one task.
    """
    counts = stored(counts, "class_keywords")
    n_classes = counts.select(*CLASS).distinct().count()
    counts = counts.repartition(1 + counts.count() // PIECE_ROWS, "word")
    spread = counts.groupBy("word").agg(F.count("*").alias("n_classes"))
    scored = counts.join(spread, "word").withColumn(
        "score", F.col("n_reviews") * F.ln(F.lit(float(n_classes)) / F.col("n_classes")))
    order = Window.partitionBy(*CLASS).orderBy(F.round("score", 9).desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select(*CLASS, "rank", "word", "n_reviews", "score"))
