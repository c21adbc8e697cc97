"""Centrality in embedding space: average distance, class centre, neighbours.

The average cosine distance of an item to all n items of its class, itself included,
needs no pairs. With unit vectors u:

    mean_j (1 - u_i . u_j) = 1 - u_i . mean_j(u_j)

so one aggregation per class (a vector sum with map-side combining) and one dot
product per item give the exact figure in O(n d) instead of O(n^2 d). A class that
holds a third of all rows is summed in parallel partial aggregates, never gathered.

Rankings use the average rounded to 12 decimals, then the item id, so that values
that differ only by floating-point summation order tie deterministically.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.ratings import sentiment
from reviewlens.functions.vectors import as_double_array, cosine_distance, dot, unit
from reviewlens.operators.quality import VECTOR_SIZE, valid_vectors
from reviewlens.plans.common import materialize

CLASS_KEYS = ("product_id", "sentiment")
ROUND_DIGITS = 12


def classed_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct (product_id, sentiment, review_id) of rows in a sentiment class with
    a non-null product. A review whose rows fall in two classes is in both."""
    return (reviews.where(F.col("product_id").isNotNull())
            .select("product_id", sentiment("star_rating").alias("sentiment"), "review_id")
            .where(F.col("sentiment").isNotNull())
            .distinct())


def class_items(reviews: DataFrame, vectors: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """product_id, sentiment, review_id, embedding for every classed review with a
    usable vector (a join on review_id, which is spread evenly)."""
    return classed_reviews(reviews).join(valid_vectors(vectors, size=size), "review_id")


def _unit_frame(items: DataFrame, by: list[str], keep: list[str], vec: str,
                weight: str | None) -> DataFrame:
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return (items.select(*by, *keep, unit(vec).alias("_u"), w.alias("_w"))
            .where(F.col("_u").isNotNull()))


def _centroids_of(units: DataFrame, by: list[str]) -> DataFrame:
    sums = units.groupBy(*by).agg(
        Summarizer.sum(array_to_vector(F.col("_u")), F.col("_w")).alias("_sum"),
        F.sum("_w").alias("_wsum"),
        F.count(F.lit(1)).alias("n_items"))
    mean = F.transform(vector_to_array(F.col("_sum")), lambda x: x / F.col("_wsum"))
    return sums.select(*by, "n_items", mean.alias("centroid"))


def class_centroids(items: DataFrame, by=CLASS_KEYS, vec: str = "embedding",
                    weight: str | None = None) -> DataFrame:
    """Per class: n_items and the (weighted) mean of the items' unit vectors.

    The mean is deliberately not re-normalised: 1 - u . mean is the average distance.
    """
    by = list(by)
    return _centroids_of(_unit_frame(items, by, [], vec, weight), by)


def average_distance(items: DataFrame, by=CLASS_KEYS, id_col: str = "review_id",
                     vec: str = "embedding", weight: str | None = None,
                     broadcast_centroids: bool = False) -> DataFrame:
    """Every item with n_items and avg_distance, its mean cosine distance to all items
    of its class (weighted by ``weight`` occurrences when given).

    The unit vectors are one frame used twice (summed per class, then joined to the
    sums). The centroids have one row per class and are checkpointed, so adaptive
    execution can split the partitions of a class that holds many of the items. Pass ``broadcast_centroids=True`` only
    when the number of classes is known to be small (for example the classes of one
    product); otherwise adaptive execution chooses the join by the measured size.
    """
    by = list(by)
    keep = [c for c in items.columns if c not in by and c != vec]
    units = _unit_frame(items, by, keep, vec, weight)
    centroids = materialize(_centroids_of(units, by))
    if broadcast_centroids:
        centroids = F.broadcast(centroids)
    return (units.join(centroids, by)
            .select(*by, *keep, "n_items",
                    (F.lit(1.0) - dot("_u", "centroid")).alias("avg_distance")))


def class_center(scored: DataFrame, by=CLASS_KEYS, id_col: str = "review_id") -> DataFrame:
    """The medoid of each class: the item with the smallest average distance (ties
    after rounding to the smallest id), with its avg_distance and n_items."""
    by = list(by)
    best = F.min(F.struct(F.round("avg_distance", ROUND_DIGITS).alias("_r"),
                          F.col(id_col).alias("_id"), F.col("avg_distance").alias("_d"),
                          F.col("n_items").alias("_n")))
    return (scored.groupBy(*by).agg(best.alias("_best"))
            .select(*by, F.col("_best._id").alias(id_col),
                    F.col("_best._d").alias("avg_distance"),
                    F.col("_best._n").alias("n_items")))


def center_neighbours(scored: DataFrame, by=CLASS_KEYS, id_col: str = "review_id",
                      k: int = 10) -> DataFrame:
    """The first ``k`` items of each class by rounded average distance, then id; the
    centre is rank 1. A per-group limit, so each task keeps at most k rows per class
    before the shuffle."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.round("avg_distance", ROUND_DIGITS), F.col(id_col))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def center_distances(items: DataFrame, scored: DataFrame, by=CLASS_KEYS,
                     id_col: str = "review_id", vec: str = "embedding") -> DataFrame:
    """Every item's cosine distance to its class centre (the centre itself included):
    by columns, center_id, id and distance. One pair per item, so the output grows
    linearly; the centre vectors (one per class) are joined by class."""
    by = list(by)
    centers = class_center(scored, by, id_col).select(*by, F.col(id_col).alias("center_id"))
    center_vectors = (items.select(*by, F.col(id_col).alias("center_id"),
                                   unit(vec).alias("_cu"))
                      .join(centers, by + ["center_id"], "left_semi"))
    units = items.select(*by, id_col, unit(vec).alias("_u")).where(F.col("_u").isNotNull())
    return (units.join(center_vectors, by)
            .select(*by, "center_id", id_col,
                    (F.lit(1.0) - dot("_u", "_cu")).alias("distance")))


def pair_distances(pairs: DataFrame, vectors: DataFrame, size: int = VECTOR_SIZE,
                   digits: int = ROUND_DIGITS) -> DataFrame:
    """Every row of ``pairs`` (pair_id, id_a, id_b) with the cosine distance of the two reviews'
    vectors; null if an id is null or has no usable vector.

    Both lookups read one shuffle of the vectors, which travel as single precision numbers.
    Adaptive execution splits the pairs of an id that stands in many of them.
    """
    usable = valid_vectors(vectors, size=size).select("review_id", F.col("embedding").cast("array<float>").alias("v"))
    found = pairs.select("pair_id", "id_a", "id_b")
    for side in ("a", "b"):
        found = found.join(usable.select(F.col("review_id").alias(f"id_{side}"), F.col("v").alias(f"v_{side}")),
                           f"id_{side}", "left")
    distance = cosine_distance(as_double_array("v_a"), as_double_array("v_b"))
    return found.select("pair_id", "id_a", "id_b",
                        (F.round(distance, digits) + 0.0).alias("distance"))  # no negative zero


def center_knn(items: DataFrame, scored: DataFrame, by=CLASS_KEYS, id_col: str = "review_id",
               vec: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` items nearest each class centre by cosine distance (centre excluded),
    ranked by the distance rounded to 12 decimals, then id."""
    by = list(by)
    candidates = (center_distances(items, scored, by, id_col, vec)
                  .where(F.col(id_col) != F.col("center_id")))
    w = Window.partitionBy(*by).orderBy(F.round("distance", ROUND_DIGITS), F.col(id_col))
    return (candidates.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(*by, "rank", "center_id", id_col, "distance"))


def representative_ranks(scored: DataFrame, by=("sentiment",), id_col: str = "review_id",
                         k: int = 10) -> DataFrame:
    """Rank 0 is the centre, ranks 1..k the k most central items (so the centre
    repeats at rank 1), the listing the representative jobs print."""
    top = center_neighbours(scored, by, id_col, k)
    # The centre's row is emitted twice (ranks 0 and 1) in the same pass, rather than
    # by a union that would compute the ranking a second time.
    ranks = F.when(F.col("rank") == 1, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.col("rank")))
    return top.withColumn("rank", F.explode(ranks))
