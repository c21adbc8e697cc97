"""Numbering rows by a total order.

``rank_small`` numbers a frame already bounded by a ``limit`` (a single task is fine).
``global_rank`` numbers an unbounded frame without moving it into one partition: it
range-partitions by the sort keys, numbers rows inside each sorted partition, and adds
each partition's offset, a running sum over one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import shared_dir


def rank_small(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add 1-based ``rank_col`` to a frame whose size is bounded by a limit."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank. The limit is planned as a
    distributed top-k (each partition keeps k rows before the final merge)."""
    return rank_small(df.orderBy(*order).limit(k), order, rank_col)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add consecutive 1-based ranks by ``order`` (which must be a total order).

    One range shuffle. The partitioned, numbered rows are checkpointed before the
    per-partition counts are taken, so the counts and the rows come from the same
    evaluation (range bounds are sampled, and a second evaluation could draw other
    bounds); only one count per partition is combined.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    # One row per partition: a size bounded by the partition count.
    ranked = ranged.join(F.broadcast(offsets), "_part", "left")
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ranked.withColumn(rank_col, F.coalesce(F.col("_offset"), F.lit(0)) + local + 1)
            .drop("_part", "_row", "_offset"))
