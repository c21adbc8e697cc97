"""Photo-tag inverted index: tag occurrences, per-owner counts and posting lists.

The long form (tag, owner, n) is the main result: it is small per row however popular
a tag is, and it is computed with map-side combining, so a tag found on a tenth of all
lines costs one partial row per map task. Posting lists gather one entry per distinct
owner of a tag into one row, which is what the formatted index needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.ranking import top_k
from reviewlens.sources.photos import valid_photo_lines


def explode_tags(photos: DataFrame) -> DataFrame:
    """One row per tag occurrence of the valid photo records: line_id, pos, tag, owner."""
    return (photos.select("line_id", "owner", F.posexplode("tags").alias("pos", "tag"))
            .select("line_id", F.col("pos").cast("int").alias("pos"), "tag", "owner"))


def tag_occurrences(lines: DataFrame) -> DataFrame:
    """Tag occurrences straight from raw photo lines."""
    return explode_tags(valid_photo_lines(lines))


def tag_owner_counts(occurrences: DataFrame) -> DataFrame:
    """(tag, owner, n): how many times each owner used each tag."""
    return occurrences.groupBy("tag", "owner").agg(F.count(F.lit(1)).alias("n"))


def tag_postings(counts: DataFrame) -> DataFrame:
    """One row per tag: postings (map owner -> uses) and n_owners."""
    return counts.groupBy("tag").agg(
        F.map_from_entries(F.collect_list(F.struct("owner", "n"))).alias("postings"),
        F.count(F.lit(1)).alias("n_owners"))


def posting_chunks(counts: DataFrame, prefix_chars: int = 3) -> DataFrame:
    """(tag, _prefix, _text): the posting entries of the owners of a tag whose names
    start with the same ``prefix_chars`` characters, sorted and joined. Chunks are
    built in parallel, so no task sorts all owners of a popular tag."""
    entry = F.concat(F.col("owner"), F.lit("="), F.col("n").cast("string"))
    return (counts.select("tag", "owner", entry.alias("_entry"),
                          F.substring("owner", 1, prefix_chars).alias("_prefix"))
            .groupBy("tag", "_prefix")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(
                F.struct("owner", "_entry"))), lambda e: e["_entry"]), ", ").alias("_text")))


def join_chunks(chunks: DataFrame) -> DataFrame:
    """tag and postings: a tag's chunks joined in prefix order, then the final ','.
    Ordering by prefix agrees with ordering by the whole owner name, so the result
    equals one global sort of the owners."""
    ordered = F.array_sort(F.collect_list(F.struct("_prefix", "_text")))
    text = F.concat(F.array_join(F.transform(ordered, lambda e: e["_text"]), ", "), F.lit(","))
    return chunks.groupBy("tag").agg(text.alias("postings"))


def format_postings(counts: DataFrame, prefix_chars: int = 3) -> DataFrame:
    """One row per tag with the posting text 'o1=2, o2=1,': owners in ascending
    code-point order, each entry followed by ', ' and the final space removed."""
    return join_chunks(posting_chunks(counts, prefix_chars))


def index_lines(index: DataFrame) -> DataFrame:
    """tag and the output line 'tag<TAB>postings'."""
    return index.select("tag", F.concat_ws("\t", "tag", "postings").alias("line"))


def tag_frequency(photos: DataFrame) -> DataFrame:
    """Per tag: all occurrences, distinct owners and lines.

    A tag is marked at its first place in each line, and uses are added up per owner first. So
    nothing has to be counted distinct, and the owners of a popular tag are spread over all tasks.
    """
    uses = photos.select("owner", "tags", F.posexplode("tags").alias("pos", "tag")).select(
        "tag", "owner", (F.array_position("tags", F.col("tag")) == F.col("pos") + 1).alias("first"))
    owners = uses.groupBy("tag", "owner").agg(F.count("*").alias("n"), F.count_if("first").alias("lines"))
    return owners.groupBy("tag").agg(F.sum("n").alias("n_occurrences"), F.count("*").alias("n_owners"),
                                     F.sum("lines").alias("n_lines"))


def top_tags(occurrences: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used tags, ties by tag in code-point order."""
    counts = occurrences.groupBy("tag").agg(F.count(F.lit(1)).alias("n_occurrences"))
    return top_k(counts, [F.desc("n_occurrences"), F.asc("tag")], k).select(
        "rank", "tag", "n_occurrences")


def owner_tag_summary(photos: DataFrame) -> DataFrame:
    """Per owner: valid lines, tag uses and distinct tags, in one pass.

    Each line is exploded with its tag positions (a line without tags gives one row
    with a null position), so a line is counted at its first position and every
    non-null tag is a use; only the distinct-tag count needs a distinct aggregate,
    which Spark spreads by (owner, tag) so a prolific owner is not one task.
    """
    exploded = photos.select("owner", F.posexplode_outer("tags").alias("pos", "tag"))
    return exploded.groupBy("owner").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("n_lines"),
        F.count("tag").alias("n_tag_uses"),
        F.count_distinct("tag").alias("n_distinct_tags"))


def photo_lines_per_year(photos: DataFrame) -> DataFrame:
    """Per year taken (null for an unknown or invalid date): valid photo lines,
    distinct owners and tag uses. ``photos`` is the typed frame of ``read_photos``
    restricted to lines with an owner."""
    return (photos.select(F.year("date_taken").alias("year"), "owner",
                          F.size("tags").alias("_uses"))
            .groupBy("year").agg(F.count(F.lit(1)).alias("n_lines"),
                                 F.count_distinct("owner").alias("n_owners"),
                                 F.sum("_uses").cast("long").alias("n_tag_uses")))


def owner_top_tags(counts: DataFrame, k: int = 5) -> DataFrame:
    """Each owner's ``k`` most used tags: owner, rank (1..k), tag, n; ties by tag in
    code-point order. A per-group limit, so each task keeps at most k rows per owner
    before the shuffle, however many tags a prolific owner uses."""
    w = Window.partitionBy("owner").orderBy(F.desc("n"), F.asc("tag"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("owner", "rank", "tag", "n"))


def related_tags(photos: DataFrame, k: int = 10) -> DataFrame:
    """For every tag the ``k`` tags most strongly used with it: tag, rank (1..k), related_tag,
    n_together and similarity, the lines with both over the lines with either.

    Pairs are counted inside the tasks first, and each task keeps at most k rows per tag for the
    ranking, so no task gathers the lines or the partners of a popular tag. The pairs of one line
    grow with the square of its tags.
    """
    lines = photos.select(F.array_sort(F.array_distinct("tags")).alias("tags"))
    totals = lines.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    pairs = (lines.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("i", "a"))
             .select("a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("n_together")))
    shares = (pairs.join(totals.select(F.col("tag").alias("a"), F.col("n").alias("n_a")), "a")
              .join(totals.select(F.col("tag").alias("b"), F.col("n").alias("n_b")), "b")
              .withColumn("similarity", F.col("n_together") / (F.col("n_a") + F.col("n_b") - F.col("n_together"))))
    both = F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related_tag")),
                   F.struct(F.col("b").alias("tag"), F.col("a").alias("related_tag")))
    w = Window.partitionBy("tag").orderBy(F.desc("similarity"), "related_tag")
    return (shares.select(F.inline(both), "n_together", "similarity")
            .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("tag", "rank", "related_tag", "n_together", "similarity"))
