"""Customers who post the same review texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import WHITESPACE_CHARS, full_stop_pieces
from reviewlens.operators.components import connected_components
from reviewlens.plans.common import stored


def bare_text(body: Column | str) -> Column:
    """The text in lower case without any white space."""
    return F.translate(F.lower(body), WHITESPACE_CHARS, "")


def copied_texts(reviews: DataFrame, min_sentences: int = 2) -> DataFrame:
    """(``text_key``, ``customer_id``) of every text that several customers posted, once for each
    of them. Texts are told apart by a 256-bit digest, so that bodies aren't shuffled."""
    posted = (reviews.where("customer_id is not null and review_body is not null")
              .select("customer_id", bare_text("review_body").alias("text"))
              .where(F.size(F.array_remove(full_stop_pieces("text"), "")) >= min_sentences)
              .select(F.unhex(F.sha2("text", 256)).alias("text_key"), "customer_id").distinct())
    several = posted.groupBy("text_key").agg(F.min("customer_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return posted.join(several.select("text_key", "first"), "text_key")


def copied_review_groups(reviews: DataFrame, min_sentences: int = 2) -> DataFrame:
    """One row per customer who shares a text with another one: ``group_id`` is the smallest
    customer of all that are connected by shared texts, ``n_customers`` their number, and
    ``n_copied`` how many of the customer's texts others posted too.

    Every customer of a text is linked to its smallest one, so a text that n customers posted
    makes n links, not n squared.
    """
    posted = stored(copied_texts(reviews, min_sentences), "copied_review_groups")
    groups = stored(connected_components(posted.select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
                    .select(F.col("node").alias("customer_id"), F.col("component").alias("group_id")),
                    "copied_review_groups")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_customers"))
    copied = posted.groupBy("customer_id").agg(F.count("*").alias("n_copied"))
    return (groups.join(sizes, "group_id").join(copied, "customer_id")
            .select("customer_id", "group_id", "n_customers", "n_copied"))
