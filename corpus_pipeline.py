"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage is a function of ``(spark, docs, tables_dir)``. It works on all documents that
the stage before it kept, and its result is written and read again before the next one.
All stages but the last return the columns they are given. Null and empty texts pass through;
rows without an id are kept unless their text itself is rejected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, jaccard_join, line_dedup, sentence_pieces, toxicity
from reviewlens.plans.common import run_output_dir
from reviewlens.sources.tables import load_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    model = toxicity.fit_on_labels(docs, load_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line."""
    cleaned = line_dedup.remove_repeated_lines(docs).drop("n_removed_lines")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; equal rows count once."""
    groups = jaccard_join.jaccard_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").union(docs.where("doc_id is null"))
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = decontamination.find_test_items(
        keyed.select(F.col("_text").alias("doc_id"), "text"), load_table(spark, tables_dir, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias("_text")).distinct(), "_text", "left_anti").drop("_text")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and token ids of every document, with the model named by ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode_texts(docs, sentence_pieces.load_pieces(path))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is a Parquet table of this run."""
    folder = run_output_dir(spark, "corpus", tables_dir)
    docs = load_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
