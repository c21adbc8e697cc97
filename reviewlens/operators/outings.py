"""Split every owner's photos into outings by the time they were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import ustrip
from reviewlens.plans.common import stored
from reviewlens.sources.photos import read_photos


def taken_photos(lines: DataFrame) -> DataFrame:
    """owner, taken and the distinct tags of every photo with an owner and a valid time. Lines that
    are equal but for outer white space are one photo."""
    photos = read_photos(lines.select("line_id", ustrip("line").alias("line")).dropDuplicates(["line"]))
    return photos.where((F.col("owner") != "") & F.col("date_taken").isNotNull()).select(
        "owner", F.col("date_taken").alias("taken"), F.array_distinct("tags").alias("tags"))


def photo_outings(photos: DataFrame, hours: int = 8) -> DataFrame:
    """One row per outing: owner, started, ended, n_photos and top_tag, the tag on most of its photos
    (of equal ones the smallest; null without tags). A photo taken more than ``hours`` after the
    one before starts a new outing.

    Photos are put in order within each day of an owner, and the days of an owner are linked by
    one row each. So no task sorts all photos of a prolific owner.
    """
    gap = F.expr(f"interval {hours} hours")
    photos = photos.withColumn("day", F.to_date("taken"))
    in_day = Window.partitionBy("owner", "day").orderBy("taken")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    days = Window.partitionBy("owner").orderBy("day")

    ends = (photos.groupBy("owner", "day").agg(F.max("taken").alias("last"))
            .select("owner", "day", F.lag("last").over(days).alias("last_before")))
    before = F.coalesce(F.lag("taken").over(in_day), "last_before")
    begins = F.when(F.col("before").isNull() | (F.col("taken") > F.col("before") + gap), F.col("taken"))
    placed = stored(photos.join(ends, ["owner", "day"]).withColumn("before", before)
                    .withColumn("begins", begins).withColumn("started", F.max("begins").over(so_far))
                    .select("owner", "day", "taken", "tags", "started"), "photo_outings")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    open_outings = (placed.groupBy("owner", "day").agg(F.max("started").alias("latest"))
                    .select("owner", "day", F.max("latest").over(earlier).alias("open")))
    placed = (placed.join(open_outings, ["owner", "day"])
              .select("owner", F.coalesce("started", "open").alias("started"), "taken", "tags"))

    outing = ["owner", "started"]
    sizes = placed.groupBy(*outing).agg(F.max("taken").alias("ended"), F.count("*").alias("n_photos"))
    best = (placed.select(*outing, F.explode("tags").alias("tag")).groupBy(*outing, "tag").agg(F.count("*").alias("n"))
            .groupBy(*outing).agg(F.min(F.struct((-F.col("n")).alias("minus_n"), "tag")).alias("best")))
    return sizes.join(best, outing, "left").select(*outing, "ended", "n_photos", F.col("best.tag").alias("top_tag"))
