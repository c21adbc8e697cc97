"""Photo-tag inverted index jobs over a folder of tables (``photo_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import outings, tags
from reviewlens.plans import sql_text as sql
from reviewlens.plans.common import mark_current, materialize, run_output_dir
from reviewlens.sources import photos
from reviewlens.sources.tables import load_table

INDEX_FILES = 3


def _occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_occurrences(load_table(spark, tables_dir, "photo_lines"))


def tag_index_frame(lines: DataFrame) -> DataFrame:
    """tag and its formatted posting text, from raw photo lines."""
    return tags.format_postings(tags.tag_owner_counts(tags.tag_occurrences(lines)))


def write_index(lines: DataFrame, path: str, files: int = INDEX_FILES,
                mode: str = "errorifexists") -> None:
    """Build the index of raw photo ``lines`` and write 'tag<TAB>postings' lines as
    text in ``files`` files: hash-partitioned by tag (so a tag is in exactly one file)
    and sorted by tag within each file. An existing ``path`` is an error unless the
    caller chooses another ``mode``.

    The index is merged and checkpointed in parallel. Each file is then written on its own,
    so that there are ``files`` of them even when no tag falls into one.
    """
    index = materialize(tags.index_lines(tag_index_frame(lines))
                        .withColumn("file", F.pmod(F.hash("tag"), F.lit(files))))
    for number in range(files):
        (index.where(F.col("file") == number).coalesce(1).sortWithinPartitions("tag")
         .select("line").write.mode(mode).text(f"{path}/{number}"))


def read_index_files(spark: SparkSession, path: str) -> DataFrame:
    """The written lines with file_no, the number of the file holding each."""
    # An owner may hold a carriage return, which ends a line unless the end is named.
    return (spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
            .select(F.col("value").alias("line"),
                    F.regexp_extract(F.col("_metadata.file_path"), r"/(\d+)/part-[^/]*$", 1)
                    .cast("int").alias("file_no")))


def tag_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole tag job: builds the index, writes it as three text files and
    returns tag with its posting text."""
    path = run_output_dir(spark, "tag_inverted_index", tables_dir)
    write_index(load_table(spark, tables_dir, "photo_lines"), path)
    mark_current(spark, "tag_inverted_index", tables_dir, path)
    return (read_index_files(spark, path)
            .select(F.split(F.col("line"), "\t", 2).alias("_kv"))
            .select(F.col("_kv")[0].alias("tag"), F.col("_kv")[1].alias("postings")))


def write_tag_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_output_dir(spark, "write_tag_index", tables_dir)
    write_index(load_table(spark, tables_dir, "photo_lines"), path)
    mark_current(spark, "write_tag_index", tables_dir, path)
    return read_index_files(spark, path)


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _occurrences(spark, tables_dir)


def tag_owner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_owner_counts(_occurrences(spark, tables_dir))


def tag_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_postings(tags.tag_owner_counts(_occurrences(spark, tables_dir)))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_frequency(photos.valid_photo_lines(load_table(spark, tables_dir, "photo_lines")))


def top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.top_tags(_occurrences(spark, tables_dir))


def owner_tag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.owner_tag_summary(photos.valid_photo_lines(load_table(spark, tables_dir,
                                                                      "photo_lines")))


def quarantine_photo_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the dropped raw lines (with n_fields and reason) to ``path``."""
    photos.malformed_photo_lines(lines).write.mode(mode).parquet(path)
    return lines.sparkSession.read.parquet(path)


def malformed_photo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_output_dir(spark, "malformed_photo_lines", tables_dir)
    kept = quarantine_photo_lines(load_table(spark, tables_dir, "photo_lines"), path)
    mark_current(spark, "malformed_photo_lines", tables_dir, path)
    return kept.select("line_id", "n_fields", "reason")


def photo_lines_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = photos.read_photos(load_table(spark, tables_dir, "photo_lines"))
    return tags.photo_lines_per_year(records.where(F.col("owner") != F.lit("")))


def owner_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.owner_top_tags(tags.tag_owner_counts(_occurrences(spark, tables_dir)))


def related_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.related_tags(photos.valid_photo_lines(load_table(spark, tables_dir, "photo_lines")))


def photo_outings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every owner's outings, told apart by breaks of over eight hours, as album suggestions."""
    return outings.photo_outings(outings.taken_photos(load_table(spark, tables_dir, "photo_lines")))


# Reference SQL (DuckDB, over the tables as views) stating what the jobs return.

_COUNTS = "counts AS (SELECT tag, owner, count(*) AS n FROM occ GROUP BY tag, owner)"

EXPLODE_TAGS_SQL = f"WITH {sql.photo_parts()} SELECT line_id, pos, tag, owner FROM occ"

TAG_OWNER_COUNTS_SQL = f"WITH {sql.photo_parts()}, {_COUNTS} SELECT tag, owner, n FROM counts"

TAG_POSTINGS_SQL = f"""
WITH {sql.photo_parts()}, {_COUNTS}
SELECT tag, map_from_entries(list({{'k': owner, 'v': n}})) AS postings, count(*) AS n_owners
FROM counts GROUP BY tag"""

TAG_FREQUENCY_SQL = f"""
WITH {sql.photo_parts()}
SELECT tag, count(*) AS n_occurrences, count(DISTINCT owner) AS n_owners,
       count(DISTINCT line_id) AS n_lines
FROM occ GROUP BY tag"""

TOP_TAGS_SQL = f"""
WITH {sql.photo_parts()}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, tag) AS INTEGER) AS rank,
         tag, n_occurrences
  FROM (SELECT tag, count(*) AS n_occurrences FROM occ GROUP BY tag)) t
WHERE rank <= 10"""

OWNER_TAG_SUMMARY_SQL = f"""
WITH {sql.photo_parts()},
lines AS (SELECT owner, count(*) AS n_lines FROM v GROUP BY owner),
uses AS (SELECT owner, count(*) AS n_tag_uses, count(DISTINCT tag) AS n_distinct_tags
         FROM occ GROUP BY owner)
SELECT l.owner, l.n_lines, coalesce(u.n_tag_uses, 0) AS n_tag_uses,
       coalesce(u.n_distinct_tags, 0) AS n_distinct_tags
FROM lines l LEFT JOIN uses u ON l.owner = u.owner"""

MALFORMED_PHOTO_LINES_SQL = f"""
WITH {sql.photo_parts()}
SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields,
       CASE WHEN len(f) <> 6 THEN 'fields' ELSE 'owner' END AS reason
FROM p WHERE len(f) <> 6 OR {sql.ustrip('f[2]')} = ''"""

TAG_INVERTED_INDEX_SQL = f"""
WITH {sql.photo_parts()}, {_COUNTS}
SELECT tag, array_to_string(list(owner || '=' || CAST(n AS VARCHAR) ORDER BY owner), ', ') || ','
         AS postings
FROM counts GROUP BY tag"""

PHOTO_LINES_PER_YEAR_SQL = f"""
WITH p AS (SELECT string_split({sql.ustrip('line')}, chr(9)) AS f FROM photo_lines),
v AS (
  SELECT {sql.ustrip('f[2]')} AS owner, {sql.words('f[3]')} AS tags,
         CASE WHEN regexp_full_match(f[4], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN TRY_CAST(f[4] AS TIMESTAMP) END AS taken
  FROM p WHERE len(f) = 6 AND {sql.ustrip('f[2]')} <> '')
SELECT CAST(year(taken) AS INTEGER) AS year, count(*) AS n_lines,
       count(DISTINCT owner) AS n_owners, CAST(sum(len(tags)) AS BIGINT) AS n_tag_uses
FROM v GROUP BY 1"""

OWNER_TOP_TAGS_SQL = f"""
WITH {sql.photo_parts()}, {_COUNTS},
ranked AS (SELECT owner, tag, n, row_number() OVER (PARTITION BY owner ORDER BY n DESC, tag) AS r
           FROM counts)
SELECT owner, CAST(r AS INTEGER) AS rank, tag, n FROM ranked WHERE r <= 5"""

RELATED_TAGS_SQL = f"""
WITH {sql.photo_parts()},
used AS (SELECT DISTINCT line_id, tag FROM occ),
totals AS (SELECT tag, count(*) AS n FROM used GROUP BY tag),
pairs AS (SELECT a.tag, b.tag AS related_tag, count(*) AS n_together
          FROM used a JOIN used b ON a.line_id = b.line_id AND a.tag <> b.tag GROUP BY a.tag, b.tag),
ranked AS (
  SELECT p.*, n_together / (a.n + b.n - n_together) AS similarity,
         row_number() OVER (PARTITION BY p.tag ORDER BY n_together / (a.n + b.n - n_together) DESC,
                            p.related_tag) AS r
  FROM pairs p JOIN totals a ON p.tag = a.tag JOIN totals b ON p.related_tag = b.tag)
SELECT tag, CAST(r AS INTEGER) AS rank, related_tag, n_together, similarity FROM ranked WHERE r <= 10"""

PHOTO_OUTINGS_SQL = f"""
WITH p AS (SELECT DISTINCT {sql.ustrip('line')} AS line FROM photo_lines),
v AS (SELECT row_number() OVER () AS photo, string_split(line, chr(9)) AS f FROM p),
taken AS (
  SELECT photo, {sql.ustrip('f[2]')} AS owner, {sql.words('f[3]')} AS tags,
         CASE WHEN regexp_full_match(f[4], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN TRY_CAST(f[4] AS TIMESTAMP) END AS taken
  FROM v WHERE len(f) = 6 AND {sql.ustrip('f[2]')} <> ''),
steps AS (SELECT *, lag(taken) OVER (PARTITION BY owner ORDER BY taken, photo) AS before
          FROM taken WHERE taken IS NOT NULL),
placed AS (SELECT *, max(CASE WHEN before IS NULL OR taken > before + INTERVAL 8 HOURS THEN taken END)
                     OVER (PARTITION BY owner ORDER BY taken, photo) AS started FROM steps),
uses AS (SELECT owner, started, tag, count(DISTINCT photo) AS n
         FROM (SELECT owner, started, photo, unnest(tags) AS tag FROM placed) GROUP BY ALL),
best AS (SELECT owner, started, tag FROM uses
         QUALIFY row_number() OVER (PARTITION BY owner, started ORDER BY n DESC, tag) = 1)
SELECT o.owner, o.started, o.ended, o.n_photos, b.tag AS top_tag
FROM (SELECT owner, started, max(taken) AS ended, count(*) AS n_photos FROM placed GROUP BY owner, started) o
LEFT JOIN best b ON o.owner = b.owner AND o.started = b.started"""
