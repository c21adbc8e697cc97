"""Reviews per product, kept current as review files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.tables import table_path
from reviewlens.streaming.counting import current_counts, run_counts, stream_dir

KEYS = ["product_id"]


def parquet_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Rows read as a stream from Parquet at ``source``, with the schema taken from
    the data. ``source`` is a folder that new files are added to, or a single file
    (then its folder is watched for that file name only)."""
    batch = spark.read.parquet(source)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(source.rstrip("/")):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def update_review_counts(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the reviews available at ``source`` into the counts table under
    ``out_dir`` (resuming from its checkpoint) and return the current counts."""
    run_counts(parquet_stream(spark, source, max_files_per_trigger), KEYS, "n_reviews",
               f"{out_dir}/added", f"{out_dir}/added_checkpoint")
    return current_counts(spark, f"{out_dir}/added", KEYS, "n_reviews")


def review_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return update_review_counts(spark, table_path(tables_dir, "reviews"),
                                stream_dir(spark, "review_counts_stream", tables_dir))
