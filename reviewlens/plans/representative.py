"""Representative-text jobs: the most central reviews and sentences of a product's
positive and negative classes in embedding space, and the centrality figures of
every product class.

Nothing here collects a class to the driver: centroids and word vectors are vector sums
with map-side combining and rankings are per-group limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.ratings import NEGATIVE, POSITIVE, sentiment
from reviewlens.functions.text import full_stop_pieces, split_words, ustrip
from reviewlens.operators import centrality as ce
from reviewlens.operators import embedding as em
from reviewlens.operators import reviews as rv
from reviewlens.operators import sentiment_model
from reviewlens.operators import sentences as sn
from reviewlens.operators.quality import valid_vectors
from reviewlens.operators.ranking import rank_small
from reviewlens.operators.themes import themes
from reviewlens.plans import sql_text as sql
from reviewlens.plans.common import mark_current, materialize, run_output_dir
from reviewlens.sources.tables import load_reviews, load_table

CLASSES = (POSITIVE, NEGATIVE)
CLASS_TITLES = {POSITIVE: "Positive Reviews", NEGATIVE: "Negative Reviews"}


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classed reviews with their vectors, computed once: the centrality figures read
    them two to four times (class sums, dot products, centre vectors)."""
    return materialize(ce.class_items(load_reviews(spark, tables_dir),
                                      load_table(spark, tables_dir, "review_vectors")))


def average_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ce.average_distance(_items(spark, tables_dir)).select(
        "product_id", "sentiment", "review_id", "n_items", "avg_distance")


def class_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ce.class_center(ce.average_distance(_items(spark, tables_dir)))


def center_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ce.center_neighbours(ce.average_distance(_items(spark, tables_dir))).select(
        "product_id", "sentiment", "rank", "review_id", "avg_distance")


def center_knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _items(spark, tables_dir)
    return ce.center_knn(items, ce.average_distance(items))


def center_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _items(spark, tables_dir)
    return ce.center_distances(items, ce.average_distance(items))


# Representative reviews of the most-reviewed product --------------------------------

def representative_frame(reviews: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """sentiment, rank (0 the centre, 1..k the most central), review_id, avg_distance
    for the most-reviewed product."""
    items = materialize(ce.class_items(rv.top_product_reviews(reviews), vectors))
    # One product has at most two classes, so its centroids are a fixed-size side.
    scored = ce.average_distance(items, by=("sentiment",), broadcast_centroids=True)
    return ce.representative_ranks(scored, by=("sentiment",), k=k).select(
        "sentiment", "rank", "review_id", "avg_distance")


def representative_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representative_frame(load_reviews(spark, tables_dir),
                                load_table(spark, tables_dir, "review_vectors"))


def attach_review_text(result: DataFrame, reviews: DataFrame) -> DataFrame:
    """The result rows with ``text``, their review's body stripped at both ends (the
    smallest when a review id has several bodies).

    ``result`` is bounded (at most 2 (k + 1) rows), so its ids are broadcast into a
    semi-join that picks just those reviews' bodies.
    """
    ids = F.broadcast(result.select("review_id").distinct())
    bodies = (rv.review_corpus(reviews.join(ids, "review_id", "left_semi"))
              .groupBy("review_id").agg(F.min("text").alias("text")))
    return result.join(bodies, "review_id", "left")


def report_lines(result: DataFrame, reviews: DataFrame) -> DataFrame:
    """line_no, line: a title per class, then 'review_id : text' per rank. The lines
    (a few dozen) are numbered in one task."""
    entries = (attach_review_text(result, reviews)
               .select("sentiment", F.col("rank").cast("int").alias("rank"),
                       F.concat_ws(" : ", "review_id", F.coalesce("text", F.lit("")))
                       .alias("line")))
    titles = result.sparkSession.createDataFrame(
        [(c, -1, CLASS_TITLES[c]) for c in CLASSES], "sentiment string, rank int, line string")
    order = F.when(F.col("sentiment") == POSITIVE, 0).otherwise(1)
    lines = titles.unionByName(entries).withColumn("_class", order)
    return rank_small(lines, [F.col("_class"), F.col("rank")], "line_no").select("line_no", "line")


def write_report(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the report as one text file (it has at most a few dozen lines). A line break inside a
    text becomes a space, so that every result keeps to its line."""
    line = F.regexp_replace("line", r"\s*[\n\r\x0b\x0c\x85\u2028\u2029]\s*", " ")
    lines.coalesce(1).sortWithinPartitions("line_no").select(line.alias("line")).write.mode(mode).text(path)


def representative_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = load_reviews(spark, tables_dir)
    result = representative_frame(reviews, load_table(spark, tables_dir, "review_vectors"))
    # The result's ids pick their bodies straight from the reviews (a broadcast
    # semi-join), without recomputing the top product.
    lines = report_lines(result, reviews)
    path = run_output_dir(spark, "representative_report", tables_dir)
    write_report(lines, path)
    mark_current(spark, "representative_report", tables_dir, path)
    return lines


def pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ce.pair_distances(load_table(spark, tables_dir, "review_pairs"),
                             load_table(spark, tables_dir, "review_vectors"))


def review_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten themes of all positive and ten of all negative reviews with a usable vector."""
    classes = (load_reviews(spark, tables_dir).select(sentiment("star_rating").alias("sentiment"), "review_id")
               .where("sentiment is not null").distinct())
    return themes(classes.join(valid_vectors(load_table(spark, tables_dir, "review_vectors")), "review_id"))


def predicted_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every review with a vector is positive, learned from the rated ones."""
    return sentiment_model.predicted_sentiment(load_reviews(spark, tables_dir),
                                               load_table(spark, tables_dir, "review_vectors"))


# Embeddings ---------------------------------------------------------------------------

def embed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """review_id and one vector per non-null review body (offline hashed encoder)."""
    reviews = load_reviews(spark, tables_dir).where(F.col("review_body").isNotNull())
    return em.embed_texts(reviews.select("review_id", "review_body")).select(
        "review_id", "embedding")


def text_pair_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return em.text_similarity(load_table(spark, tables_dir, "text_pairs"))


# Representative sentences (vectors trained per class) ----------------------------------------

def sentence_vectors(reviews: DataFrame, unit: str = "sentence", chosen: DataFrame | None = None,
                     **params) -> DataFrame:
    """sentiment, sentence, owner_id, n_occurrences, vector for each distinct sentence of the
    ``chosen`` reviews' classes (default: all reviews).

    The vectors are trained per class on all ``reviews``. With ``unit='sentence'`` each
    sentence is one token of its review; with ``unit='word'`` the words of each sentence are
    the tokens and a sentence gets the mean of its words' vectors.
    """
    owners = sn.sentence_owner(sn.class_sentences(reviews if chosen is None else chosen), by=("sentiment",))
    if unit == "sentence":
        bodies = (reviews.where("product_id is not null and review_body is not null")
                  .select(sentiment("star_rating").alias("sentiment"),
                          full_stop_pieces(ustrip("review_body")).alias("tokens"))
                  .where("sentiment is not null"))
        return em.attach_context_vectors(owners, bodies, "sentence", every_token=chosen is None, **params)
    if unit == "word":
        sentences = sn.class_sentences(reviews).select("sentiment", split_words("sentence").alias("tokens"))
        return em.averaged_word_vectors(owners, sentences, every_token=chosen is None, **params)
    raise ValueError(f"unit must be 'sentence' or 'word', not {unit!r}")


def representative_sentences_frame(reviews: DataFrame, unit: str = "sentence", k: int = 10,
                                   **params) -> DataFrame:
    """sentiment, rank (0 the centre, then 1..k), review_id (the sentence's owner),
    sentence, n_occurrences and avg_distance. Repeated sentences weigh by their number
    of occurrences; sentences whose vector is zero are left out."""
    chosen = rv.top_product_reviews(reviews)
    return rank_sentences(materialize(sentence_vectors(reviews, unit, chosen, **params)), k)


def rank_sentences(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ranking stage of the sentence job, for any sentence vectors.

    ``vectors`` has sentiment, sentence, owner_id, n_occurrences and vector (one row
    per distinct sentence of a class); the classes are few, so their centroids are
    broadcast.
    """
    scored = ce.average_distance(vectors, by=("sentiment",), id_col="sentence", vec="vector",
                                 weight="n_occurrences", broadcast_centroids=True)
    return ce.representative_ranks(scored, by=("sentiment",), id_col="sentence", k=k).select(
        "sentiment", "rank", F.col("owner_id").alias("review_id"), "sentence",
        "n_occurrences", "avg_distance")


def representative_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representative_sentences_frame(load_reviews(spark, tables_dir), "sentence")


def representative_sentences_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return representative_sentences_frame(load_reviews(spark, tables_dir), "word")


def word2vec_sentence_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentence_vectors(load_reviews(spark, tables_dir), "sentence").select(
        "sentiment", "sentence", "vector")


def word2vec_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentence_vectors(load_reviews(spark, tables_dir), "word").select(
        "sentiment", "sentence", "vector")


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return. The
# average distance is stated over all ordered pairs of each class, independently of
# the centroid form the jobs use.

_RANKED = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, sentiment
                               ORDER BY round(avg_distance, 12), review_id) AS r
  FROM scored)"""

AVERAGE_DISTANCE_SQL = f"""
WITH {sql.class_items()}, {sql.all_pairs_scored()}
SELECT product_id, sentiment, review_id, n_items, avg_distance FROM scored"""

CLASS_CENTER_SQL = f"""
WITH {sql.class_items()}, {sql.all_pairs_scored()}, {_RANKED}
SELECT product_id, sentiment, review_id, avg_distance, n_items FROM ranked WHERE r = 1"""

CENTER_NEIGHBOURS_SQL = f"""
WITH {sql.class_items()}, {sql.all_pairs_scored()}, {_RANKED}
SELECT product_id, sentiment, CAST(r AS INTEGER) AS rank, review_id, avg_distance
FROM ranked WHERE r <= 10"""

CENTER_KNN_SQL = f"""
WITH {sql.class_items()}, {sql.all_pairs_scored()}, {_RANKED},
centers AS (SELECT product_id, sentiment, review_id AS center_id FROM ranked WHERE r = 1),
dist AS (
  SELECT i.product_id, i.sentiment, c.center_id, i.review_id,
         1 - list_dot_product(i.e, ce.e)
             / (sqrt(list_dot_product(i.e, i.e)) * sqrt(list_dot_product(ce.e, ce.e))) AS distance
  FROM items i
  JOIN centers c ON i.product_id = c.product_id AND i.sentiment = c.sentiment
  JOIN items ce ON ce.product_id = c.product_id AND ce.sentiment = c.sentiment
               AND ce.review_id = c.center_id
  WHERE i.review_id <> c.center_id),
knn AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, sentiment
                               ORDER BY round(distance, 12), review_id) AS r
  FROM dist)
SELECT product_id, sentiment, CAST(r AS INTEGER) AS rank, center_id, review_id, distance
FROM knn WHERE r <= 10"""

CENTER_DISTANCES_SQL = f"""
WITH {sql.class_items()}, {sql.all_pairs_scored()}, {_RANKED},
centers AS (SELECT product_id, sentiment, review_id AS center_id FROM ranked WHERE r = 1)
SELECT i.product_id, i.sentiment, c.center_id, i.review_id,
       1 - list_dot_product(i.e, ce.e)
           / (sqrt(list_dot_product(i.e, i.e)) * sqrt(list_dot_product(ce.e, ce.e))) AS distance
FROM items i
JOIN centers c ON i.product_id = c.product_id AND i.sentiment = c.sentiment
JOIN items ce ON ce.product_id = c.product_id AND ce.sentiment = c.sentiment
             AND ce.review_id = c.center_id"""

_TOP_ITEMS = f"""
top AS (
  SELECT product_id FROM reviews WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1),
{sql.class_items("product_id IN (SELECT product_id FROM top)")}"""

REPRESENTATIVE_REVIEWS_SQL = f"""
WITH {_TOP_ITEMS}, {sql.all_pairs_scored()}, {_RANKED},
listing AS (
  SELECT sentiment, CAST(r AS INTEGER) AS rank, review_id, avg_distance FROM ranked WHERE r <= 10
  UNION ALL
  SELECT sentiment, 0 AS rank, review_id, avg_distance FROM ranked WHERE r = 1)
SELECT * FROM listing"""

PAIR_DISTANCES_SQL = """
WITH vec AS (
  SELECT review_id, CAST(any_value(embedding) AS DOUBLE[]) AS e FROM review_vectors
  WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: x IS NOT NULL)) = 64
    AND list_max(list_transform(embedding, lambda x: abs(x))) > 0
  GROUP BY review_id)
SELECT p.pair_id, p.id_a, p.id_b,
       round(1 - list_dot_product(a.e, b.e)
                 / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))), 12) + 0.0 AS distance
FROM review_pairs p LEFT JOIN vec a ON p.id_a = a.review_id LEFT JOIN vec b ON p.id_b = b.review_id"""
