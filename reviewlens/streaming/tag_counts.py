"""The tag inverted index in long form, kept current as photo lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.tags import tag_occurrences
from reviewlens.sources.tables import table_path
from reviewlens.streaming.counting import current_counts, run_counts, stream_dir
from reviewlens.streaming.review_counts import parquet_stream

KEYS = ["tag", "owner"]


def update_tag_counts(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the photo lines available at ``source`` into the running (tag, owner)
    counts under ``out_dir`` and return the current counts."""
    lines = parquet_stream(spark, source, max_files_per_trigger)
    run_counts(tag_occurrences(lines), KEYS, "n", f"{out_dir}/added", f"{out_dir}/added_checkpoint")
    return current_counts(spark, f"{out_dir}/added", KEYS, "n")


def tag_index_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return update_tag_counts(spark, table_path(tables_dir, "photo_lines"),
                             stream_dir(spark, "tag_index_stream", tables_dir))
