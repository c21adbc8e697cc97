"""Jobs over the words and sentences of all review bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.functions.text import WHITESPACE_CLASS
from reviewlens.operators import copies, keywords
from reviewlens.plans import sql_text as sql
from reviewlens.sources.tables import load_reviews


def copied_review_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customers who are connected by posting the same texts."""
    return copies.copied_review_groups(load_reviews(spark, tables_dir))


def product_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words most typical of each product's positive and of its negative reviews."""
    return keywords.class_keywords(keywords.word_counts(load_reviews(spark, tables_dir)))


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.

COPIED_REVIEW_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
  SELECT DISTINCT customer_id, regexp_replace(lower(review_body), '{WHITESPACE_CLASS}+', '', 'g') AS text
  FROM reviews WHERE customer_id IS NOT NULL AND review_body IS NOT NULL),
posted AS (SELECT * FROM texts WHERE len(list_filter(string_split(text, '.'), lambda x: x <> '')) >= 2),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
          FROM posted a JOIN posted b ON a.text = b.text AND a.customer_id <> b.customer_id),
reached AS (SELECT a AS customer_id, a AS other FROM links
            UNION SELECT r.customer_id, l.b FROM reached r JOIN links l ON r.other = l.a),
groups AS (SELECT customer_id, min(other) AS group_id, count(*) AS n_customers FROM reached GROUP BY customer_id),
copied AS (SELECT a.customer_id, count(DISTINCT a.text) AS n_copied
           FROM posted a JOIN posted b ON a.text = b.text AND a.customer_id <> b.customer_id GROUP BY a.customer_id)
SELECT customer_id, group_id, n_customers, n_copied FROM groups JOIN copied USING (customer_id)"""

PRODUCT_KEYWORDS_SQL = f"""
WITH words AS (
  SELECT DISTINCT product_id, {sql.sentiment()} AS sentiment, review_id,
         unnest(regexp_extract_all(replace(lower(review_body), '<br />', ' '), '[\\p{{L}}\\p{{Nd}}]+')) AS word
  FROM reviews WHERE product_id IS NOT NULL),
counts AS (SELECT product_id, sentiment, word, count(*) AS n_reviews
           FROM words WHERE sentiment IS NOT NULL GROUP BY ALL),
spread AS (SELECT word, count(*) AS n_classes FROM counts GROUP BY word),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT product_id, sentiment FROM counts)),
scored AS (SELECT c.*, n_reviews * ln(total.n / n_classes) AS score FROM counts c JOIN spread USING (word), total),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id, sentiment
                                        ORDER BY round(score, 9) DESC, word) AS r FROM scored)
SELECT product_id, sentiment, CAST(r AS INTEGER) AS rank, word, n_reviews, score FROM ranked WHERE r <= 10"""
