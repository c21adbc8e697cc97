"""Data-quality operators: exact repeats, re-delivered ids, rows and vectors the jobs
cannot use, and typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.ratings import rating
from reviewlens.functions.text import is_blank, ustrip
from reviewlens.functions.vectors import is_zero
from reviewlens.sources.tables import REVIEW_TABLE_COLUMNS

VECTOR_SIZE = 64


def dedupe_reviews(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns compared, null equal to null)."""
    return df.distinct()


def duplicate_review_ids(df: DataFrame, columns=REVIEW_TABLE_COLUMNS) -> DataFrame:
    """review_ids carried by two or more rows: n_rows and n_versions (distinct rows).

    Rows are told apart by a digest of all their columns, in which a null differs from an
    empty text, so no review body crosses a shuffle.
    """
    digest = F.sha2(F.to_json(F.struct(*columns)), 256).alias("_version")
    versions = df.select("review_id", digest).groupBy("review_id", "_version").agg(
        F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("review_id")
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))


def review_rejection_reason() -> Column:
    """The first failed check: 'product', 'rating' or 'body'; null when usable."""
    return (F.when(F.col("product_id").isNull(), F.lit("product"))
            .when(rating("star_rating").isNull(), F.lit("rating"))
            .when(F.col("review_body").isNull() | is_blank("review_body"), F.lit("body")))


def split_invalid_reviews(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged; rejected rows with review_id, product_id, star_rating
    and reason)."""
    reason = review_rejection_reason()
    good = df.where(reason.isNull())
    bad = (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
           .select("review_id", "product_id", "star_rating", "reason"))
    return good, bad


def vector_rejection_reason(vec: str = "embedding", size: int = VECTOR_SIZE) -> Column:
    v = F.col(vec)
    return (F.when(v.isNull(), F.lit("null"))
            .when(F.size(v) != size, F.lit("length"))
            .when(is_zero(v), F.lit("zero")))


def valid_vectors(vectors: DataFrame, id_col: str = "review_id", vec: str = "embedding",
                  size: int = VECTOR_SIZE) -> DataFrame:
    """One usable vector per id as array<double>: non-null, ``size`` values, not all
    zero. Rows with the same id are copies, so one is kept."""
    return (vectors.where(vector_rejection_reason(vec, size).isNull())
            .dropDuplicates([id_col])
            .select(id_col, F.col(vec).cast("array<double>").alias(vec)))


def invalid_vectors(vectors: DataFrame, reviews: DataFrame, id_col: str = "review_id",
                    vec: str = "embedding", size: int = VECTOR_SIZE) -> DataFrame:
    """Unusable vector rows with the reason: 'null', 'length', 'zero', else 'orphan'
    when no review carries the id. Repeated rows give one row.

    One pass: the distinct vector rows are left-joined to the distinct review ids
    and the first failing check is picked per row.
    """
    known = reviews.select(id_col).distinct().withColumn("_known", F.lit(True))
    checked = vectors.dropDuplicates([id_col]).join(known, id_col, "left")
    reason = F.coalesce(vector_rejection_reason(vec, size),
                        F.when(F.col("_known").isNull(), F.lit("orphan")))
    return checked.select(id_col, reason.alias("reason")).where(F.col("reason").isNotNull())


def _digits_to_long(c: Column) -> Column:
    text = ustrip(c)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def _yes_no(c: Column) -> Column:
    return F.when(c == "Y", F.lit(True)).when(c == "N", F.lit(False))


def _strict_date(c: Column) -> Column:
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def typed_review_columns(df: DataFrame) -> DataFrame:
    """Cast the string review columns to their natural types; bad values become null
    and no row is dropped. Other columns pass through unchanged."""
    casts = {
        "star_rating": rating("star_rating"),
        "helpful_votes": _digits_to_long(F.col("helpful_votes")),
        "total_votes": _digits_to_long(F.col("total_votes")),
        "vine": _yes_no(F.col("vine")),
        "verified_purchase": _yes_no(F.col("verified_purchase")),
        "review_date": _strict_date(F.col("review_date")),
    }
    return df.select(*[casts[c].alias(c) if c in casts else F.col(c) for c in df.columns])
