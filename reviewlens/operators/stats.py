"""Review statistics: per-key counts and the figures built on them.

Keys are compared exactly as stored and a null key is one group of its own, which is
what ``groupBy`` does. Figures for several keys come from one scan: the per-key counts
of all keys are computed together with GROUPING SETS, and each figure is then an
aggregate over those counts (bounded buffers: the exact median keeps one counter per
distinct count value, and N rows have at most about sqrt(2N) distinct counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.ratings import rating
from reviewlens.operators.ranking import global_rank, top_k

STAT_KEYS = ("customer_id", "product_id")


def reviews_per_key(df: DataFrame, key: str, count_col: str = "n_reviews") -> DataFrame:
    """One row per distinct key value (null included) with its number of rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def key_counts(df: DataFrame, keys=STAT_KEYS) -> DataFrame:
    """Per-key counts of several key columns in one pass.

    Columns: key_name, key_value, n_reviews. Partial aggregation runs before the
    shuffle, so a hot key costs one partial row per map task.
    """
    keys = list(keys)
    grouped = df.select(*keys).groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        *[F.grouping(k).alias(f"_g_{k}") for k in keys])
    name = None
    value = None
    for k in keys:
        chosen = F.col(f"_g_{k}") == 0
        name = F.when(chosen, F.lit(k)) if name is None else name.when(chosen, F.lit(k))
        value = F.when(chosen, F.col(k)) if value is None else value.when(chosen, F.col(k))
    return grouped.select(name.alias("key_name"), value.alias("key_value"), "n_reviews")


def _per_key_figure(counts: DataFrame, keys, figure, value_col: str, value_type: str) -> DataFrame:
    """One row per key name with ``figure(n_reviews)`` computed over that key's
    counts; keys with no groups still get a row (with a null figure)."""
    aggregates = [figure(F.when(F.col("key_name") == k, F.col("n_reviews"))).alias(f"v{i}")
                  for i, k in enumerate(keys)]
    one_row = counts.agg(*aggregates)
    pairs = ", ".join(f"'{k}', CAST(v{i} AS {value_type})" for i, k in enumerate(keys))
    return one_row.selectExpr(f"stack({len(keys)}, {pairs}) AS (key_name, {value_col})")


def total_reviews(df: DataFrame) -> DataFrame:
    """One row: the number of rows, nulls and repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n_reviews"))


def distinct_counts(df: DataFrame, keys=STAT_KEYS) -> DataFrame:
    """One row with the exact number of distinct values of each key (null counts)."""
    counts = key_counts(df, keys)
    return counts.agg(*[F.count_if(F.col("key_name") == k).alias(f"distinct_{k.split('_')[0]}s")
                        for k in keys])


def approx_distinct_counts(df: DataFrame, keys=STAT_KEYS, lg_config_k: int = 14) -> DataFrame:
    """One row with HyperLogLog estimates of the distinct non-null values of each key.

    The sketches are mergeable and bounded in size (2^lg_config_k registers), so they
    can also be kept per day or per file and combined later. With lg_config_k = 14
    the relative standard error is under 1%, and small sets are counted exactly. The
    character before each value keeps empty strings, which the sketch would ignore.
    """
    return df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), k), lg_config_k))
                    .alias(f"approx_{k.split('_')[0]}s") for k in keys])


def max_reviews_per_key(df: DataFrame, keys=STAT_KEYS) -> DataFrame:
    """Two rows (one per key): the largest per-key count, null for empty input."""
    return _per_key_figure(key_counts(df, keys), list(keys), F.max, "max_reviews", "BIGINT")


def median_reviews_per_key(df: DataFrame, keys=STAT_KEYS) -> DataFrame:
    """Two rows: the exact median of the per-key counts (mean of the two middle
    values for an even number of groups), null for empty input."""
    return _per_key_figure(key_counts(df, keys), list(keys), F.median,
                           "median_reviews", "DOUBLE")


def approx_median_reviews_per_key(df: DataFrame, keys=STAT_KEYS,
                                  accuracy: int = 10000) -> DataFrame:
    """Two rows: an approximate median of the per-key counts. The sketch's rank error is
    at most n / accuracy and the value is always one of the counts; a key with no groups
    gets null."""
    return _per_key_figure(key_counts(df, keys), list(keys),
                           lambda n: F.percentile_approx(n, 0.5, accuracy), "approx_median", "BIGINT")


def review_count_histogram(df: DataFrame, keys=STAT_KEYS) -> DataFrame:
    """How many key values have each count: key_name, n_reviews, n_keys."""
    return (key_counts(df, keys).groupBy("key_name", "n_reviews")
            .agg(F.count(F.lit(1)).alias("n_keys")))


def legacy_median_reviews_per_key(df: DataFrame, keys=STAT_KEYS) -> DataFrame:
    """The statistics job's historical median, reproduced exactly.

    On the counts in descending order ``v`` with ``n`` elements it reports ``v[n/2]``
    for even ``n`` and ``(v[(n-1)/2] + v[(n-1)/2 - 1]) / 2`` for odd ``n`` (index -1
    meaning the last element, so n = 1 gives v[0]). Computed from the histogram of
    counts, so no list of groups is ever gathered: a running sum over distinct count
    values (at most about sqrt(2N) of them) locates the positions.
    """
    hist = review_count_histogram(df, keys)
    w = Window.partitionBy("key_name").orderBy(F.desc("n_reviews"))
    placed = hist.select(
        "key_name", "n_reviews",
        (F.sum("n_keys").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_keys"))
        .alias("start"),
        F.sum("n_keys").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("stop"),
        F.sum("n_keys").over(Window.partitionBy("key_name")).alias("n"),
    )
    even = F.col("n") % 2 == 0
    first = F.when(even, F.col("n") / 2).otherwise((F.col("n") - 1) / 2).cast("long")
    second = F.when(even, first).otherwise(
        F.when(F.col("n") == 1, F.col("n") - 1).otherwise(first - 1)).cast("long")

    def at(key: str, position: Column) -> Column:
        covers = (F.col("key_name") == key) & (F.col("start") <= position) & (
            position < F.col("stop"))
        return F.max(F.when(covers, F.col("n_reviews")))

    # One row of figures, stacked into one row per key (null for a key with no groups).
    one_row = placed.agg(*[((at(k, first) + at(k, second)) / 2).alias(f"v{i}")
                           for i, k in enumerate(keys)])
    pairs = ", ".join(f"'{k}', CAST(v{i} AS DOUBLE)" for i, k in enumerate(keys))
    return one_row.selectExpr(f"stack({len(keys)}, {pairs}) AS (key_name, legacy_median)")


def top_keys(df: DataFrame, key: str, k: int | None = 10) -> DataFrame:
    """Keys by row count descending, ties by key ascending with null last.

    With ``k`` the first ``k`` rows (a distributed top-k); with ``k=None`` the full
    ranking, numbered without gathering the keys into one partition.
    """
    counts = reviews_per_key(df, key)
    order = [F.desc("n_reviews"), F.asc_nulls_last(key)]
    if k is None:
        return global_rank(counts, order).select(key, "n_reviews", F.col("rank").cast("long"))
    return top_k(counts, order, k).select("rank", key, "n_reviews")


def product_review_profile(df: DataFrame) -> DataFrame:
    """Per product: rows, positive (4-5), negative (1-2) and other rows, and the
    number of distinct non-null customers."""
    r = rating("star_rating")
    return df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(r >= 4).alias("n_positive"),
        F.count_if(r <= 2).alias("n_negative"),
        F.count_if(r.isNull() | (r == 3)).alias("n_other"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def customer_review_profile(df: DataFrame) -> DataFrame:
    """Per customer: rows, distinct non-null products and the mean valid rating."""
    return df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
        F.avg(rating("star_rating").cast("double")).alias("avg_rating"),
    )


def summary_from_key_counts(counts: DataFrame, keys=STAT_KEYS) -> DataFrame:
    """The summary row from per-key counts (see ``key_counts``)."""
    c, p = keys
    is_c = F.col("key_name") == c
    is_p = F.col("key_name") == p
    return counts.agg(
        F.coalesce(F.sum(F.when(is_c, F.col("n_reviews"))), F.lit(0)).cast("long")
        .alias("total_reviews"),
        F.count_if(is_c).alias("distinct_customers"),
        F.count_if(is_p).alias("distinct_products"),
        F.max(F.when(is_c, F.col("n_reviews"))).alias("max_reviews_per_customer"),
        F.max(F.when(is_p, F.col("n_reviews"))).alias("max_reviews_per_product"),
        F.median(F.when(is_c, F.col("n_reviews"))).cast("double")
        .alias("median_reviews_per_customer"),
        F.median(F.when(is_p, F.col("n_reviews"))).cast("double")
        .alias("median_reviews_per_product"),
    )


def top_from_key_counts(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """rank, key, n_reviews: the ``k`` largest counts of one key."""
    per_key = (counts.where(F.col("key_name") == key)
               .select(F.col("key_value").alias(key), "n_reviews"))
    return top_k(per_key, [F.desc("n_reviews"), F.asc_nulls_last(key)], k).select(
        "rank", key, "n_reviews")


def review_summary(df: DataFrame, keys=STAT_KEYS) -> DataFrame:
    """The statistics job's one summary row from a single scan of the reviews.

    total_reviews, distinct counts (null one value), largest and exact median count
    per key. Empty input gives zero counts and null maxima and medians.
    """
    return summary_from_key_counts(key_counts(df, keys), keys)


def review_month(c: str = "review_date") -> Column:
    """'yyyy-MM' of a valid 'yyyy-MM-dd' or 'yyyy/MM/dd' date, else null."""
    text = F.regexp_replace(F.col(c), "/", "-")
    parsed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return F.date_format(parsed, "yyyy-MM")


def monthly_review_counts(df: DataFrame) -> DataFrame:
    """Per review month (null for a missing or invalid date): rows, distinct
    non-null products and the mean valid rating. Late rows count in the month of
    their own date, whatever their position in the files."""
    return (df.select(review_month().alias("month"), "product_id",
                      rating("star_rating").alias("rating"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("n_reviews"),
                                  F.count_distinct("product_id").alias("n_products"),
                                  F.avg(F.col("rating").cast("double")).alias("avg_rating")))
