"""SQL fragments for the reference queries that state, in DuckDB SQL, what the jobs
return. They spell out the same rules as the column expressions in
``reviewlens.functions`` so the two can be compared on the same tables."""

from __future__ import annotations

from reviewlens.functions.text import WHITESPACE_CLASS
from reviewlens.sources.tables import REVIEW_COLUMNS, REVIEW_TABLE_COLUMNS

REVIEW_COLS = ", ".join(REVIEW_TABLE_COLUMNS)


def ustrip(expr: str) -> str:
    """White space removed at both ends, as Python's str.strip()."""
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def words(expr: str) -> str:
    """Pieces between runs of white space, empty pieces removed."""
    return f"list_filter(regexp_split_to_array({expr}, '{WHITESPACE_CLASS}+'), lambda x: x <> '')"


def rating(expr: str = "star_rating") -> str:
    stripped = ustrip(expr)
    return f"(CASE WHEN {stripped} IN ('1', '2', '3', '4', '5') THEN CAST({stripped} AS INTEGER) END)"


def sentiment(expr: str = "star_rating") -> str:
    r = rating(expr)
    return f"(CASE WHEN {r} >= 4 THEN 'positive' WHEN {r} <= 2 THEN 'negative' END)"


def lower_sentence_count(expr: str = "review_body") -> str:
    return f"CAST(len(list_filter(string_split(lower({expr}), '.'), lambda x: x <> '')) AS INTEGER)"


def review_lines_records() -> str:
    """CTEs ``cleaned``, ``headers`` and ``records`` over the raw review lines."""
    return f"""
cleaned AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM review_lines),
headers AS (
  SELECT file_name, regexp_replace(text, '^\\x{{feff}}', '') AS header FROM cleaned WHERE line_no = 1),
records AS (
  SELECT c.file_name, c.line_no, c.text,
         string_split(c.text, chr(9)) AS fields, string_split(h.header, chr(9)) AS hf
  FROM cleaned c JOIN headers h ON c.file_name = h.file_name
  WHERE c.line_no <> 1 AND {ustrip('c.text')} <> ''
    AND regexp_replace(c.text, '^\\x{{feff}}', '') <> h.header)"""


def mapped_columns() -> str:
    """The fifteen header columns of a record, by the position of their name."""
    return ",\n  ".join(
        f"NULLIF(CASE WHEN list_position(hf, '{c}') > 0 THEN fields[list_position(hf, '{c}')] END, '') AS {c}"
        for c in REVIEW_COLUMNS)


def photo_parts() -> str:
    """CTEs ``p`` (fields of stripped lines), ``v`` (valid records) and ``occ``
    (tag occurrences) over the raw photo lines."""
    return f"""
p AS (SELECT line_id, line, string_split({ustrip('line')}, chr(9)) AS f FROM photo_lines),
v AS (SELECT line_id, {ustrip('f[2]')} AS owner, {words('f[3]')} AS tags
      FROM p WHERE len(f) = 6 AND {ustrip('f[2]')} <> ''),
occ AS (SELECT line_id, CAST(unnest(range(len(tags))) AS INTEGER) AS pos,
               unnest(tags) AS tag, owner FROM v)"""


def class_items(products: str = "product_id IS NOT NULL") -> str:
    """CTE ``items``: classed reviews (of the products selected by ``products``) with
    a usable 64-value vector, as DOUBLE[]."""
    return f"""
cls AS (SELECT DISTINCT product_id, {sentiment()} AS sentiment, review_id
        FROM reviews WHERE {products}),
vec AS (SELECT review_id, CAST(any_value(embedding) AS DOUBLE[]) AS e FROM review_vectors
        WHERE embedding IS NOT NULL AND len(embedding) = 64
          AND list_max(list_transform(embedding, lambda x: abs(x))) > 0
        GROUP BY review_id),
items AS (SELECT c.product_id, c.sentiment, c.review_id, v.e
          FROM cls c JOIN vec v ON c.review_id = v.review_id WHERE c.sentiment IS NOT NULL)"""


def all_pairs_scored(items: str = "items") -> str:
    """CTE ``scored``: every item's mean distance over all ordered pairs of its class
    (an independent, quadratic statement of the average distance)."""
    return f"""
scored AS (
  SELECT a.product_id, a.sentiment, a.review_id, count(*) AS n_items,
         avg(1 - list_dot_product(a.e, b.e)
                 / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))))
           AS avg_distance
  FROM {items} a JOIN {items} b ON a.product_id = b.product_id AND a.sentiment = b.sentiment
  GROUP BY a.product_id, a.sentiment, a.review_id)"""
