"""Reading review TSV files directly from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.sources.tables import REVIEW_COLUMNS


def review_schema(columns=REVIEW_COLUMNS) -> T.StructType:
    """All-string schema: no type inference pass over the files."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_reviews(spark: SparkSession, path: str, columns=REVIEW_COLUMNS) -> DataFrame:
    """Read headed tab-separated review files with every column as a string.

    Quoting is switched off (``quote=''``) so an unmatched opening quote in a body
    cannot swallow the following tab and shift later columns. Malformed rows are
    kept in permissive mode; the line-level readers in ``review_lines`` offer exact
    per-line control when files are dirty.
    """
    return (spark.read
            .option("sep", "\t")
            .option("header", "true")
            .option("quote", "")
            .option("escape", "")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("enforceSchema", "false")
            .schema(review_schema(columns))
            .csv(path))


def write_reviews_tsv(df: DataFrame, path: str, columns=REVIEW_COLUMNS,
                      mode: str = "errorifexists") -> None:
    """Write reviews as headed TSV files (no quoting, values written as they are,
    empty and null both as an empty field). Tabs and line
    breaks inside values are not escaped, so callers collapse them first."""
    (df.select(*columns).write.mode(mode)
     .option("sep", "\t").option("header", "true")
     .option("quote", "").option("escape", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "")
     .csv(path))
