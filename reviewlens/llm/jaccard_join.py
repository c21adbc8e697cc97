"""Exact near-duplicate groups by the Jaccard similarity of word n-grams.

Jaccard distance is a metric, which the join uses to compare few documents:

1. Every document becomes its set of n-gram hashes. The set is cut into more hash classes
   than a similar set can differ in, so two similar sets agree on a whole class. Documents
   that share a class gather around the smallest one, their pivot, into regions; pivots
   drawn at random would lie at distance one from nearly all documents.
2. A region of many documents is cut into rings by the distance to its pivot. Rings are a
   little wider than the largest accepted distance, so by the triangle inequality only documents of
   one ring or of neighbouring rings can be similar. Rings are cut again into blocks of a
   bounded size, and the pairs of blocks are joined in parallel.
3. Links found in the blocks are joined to components.

Texts without words have an empty set and stand alone, as do null texts. Equal sets are one
node of the join, so copies cost no pairs. Rows that repeat an id are judged one by one and
get the smallest id of their group. Rows without an id are grouped with equal sets only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.word_hashes import mix, sequence_hashes, text_slices, word_hashes
from reviewlens.operators.components import connected_components
from reviewlens.plans.common import stored
from reviewlens.sources.tables import load_table

BLOCK_ROWS = 600      # documents of one block of a large region
DEALS = 4             # times that a set is dealt to classes, if it leaves too many empty
LEVEL_GROWTH = 2      # ratio of the set sizes that share one number of classes


def ngram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; shorter texts are one n-gram."""
    hashes, rows = word_hashes(column)
    grams = sequence_hashes(hashes, width)
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if end - start >= width:
            yield np.unique(grams[start:end - width + 1])
        elif end > start:
            yield sequence_hashes(hashes[start:end], end - start)
        else:
            yield np.zeros(0, np.uint64)


def set_keys(sums: np.ndarray, sizes: list[int]) -> np.ndarray:
    """One key for each whole set, from the sum of its mixed members."""
    return mix(sums + np.array(sizes, np.uint64)).view(np.int64)


def _next_level(top: int) -> int:
    return top * LEVEL_GROWTH


@lru_cache(maxsize=None)
def class_count(differing: int, size: int) -> int:
    """Classes of which a set of ``size`` members fills a fifth more than can differ."""
    classes = differing + 1
    while differing and classes < 16 * size and classes * (1 - (1 - 1 / classes) ** size) < 1.2 * (differing + 1):
        classes += 1 + classes // 64
    return classes


def class_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets of at least ``percent`` similarity share one or more.

    Sets of sizes a and b differ in at most ``(a + b) * (100 - percent) / (100 + percent)``
    members, and so in no more classes. Classes are ordered by their size and content, the
    largest first. Before the first one that is equal in both stand only classes that differ,
    so each set needs but one key more than it can have differing classes. A set that fills too few
    classes is dealt out anew; two such sets meet in the next deal, or under the one key of all
    sets that no deal spreads well.
    """
    size, keys = len(grams), []
    top = 2
    while size >= top:
        top = _next_level(top)
    levels = [top, _next_level(top)] if 100 * size >= percent * top else [top]
    for top in levels:
        classes = class_count(2 * (top - 1) * (100 - percent) // (100 + percent), top - 1)
        differing = (size + min(top - 1, 100 * size // percent)) * (100 - percent) // (100 + percent)
        for deal in range(DEALS):
            spread = mix(grams + np.uint64(deal)) >> np.uint64(32)
            member = ((spread * np.uint64(classes)) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(classes, np.uint64)
            np.add.at(sums, member, grams)
            members = np.bincount(member, minlength=classes)
            salt = mix(np.arange(classes, dtype=np.uint64) + np.uint64((top * DEALS + deal) << 24))
            found = mix(sums + salt)
            filled = np.count_nonzero(members)
            keys.append(found[np.lexsort((found, -members))[:min(filled, differing + 1)]])
            if filled > differing:
                break
        else:
            keys.append(mix(np.array([top], np.uint64)))
    return np.concatenate(keys)


def _describe(width: int, percent: int):
    """Per text: id, set size, one key of the whole set, and the class keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sizes, keys = [], []
            sums = np.zeros(batch.num_rows, np.uint64)
            for row, grams in enumerate(ngram_sets(batch["text"], width)):
                sizes.append(len(grams))
                sums[row] = mix(grams).sum()
                keys.append(class_keys(grams, percent).view(np.int64) if len(grams)
                            else np.zeros(0, np.int64))
            nodes = set_keys(sums, sizes)
            ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys), pa.int64())),
            ], names=["doc_id", "n_shingles", "node", "keys"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = list(ngram_sets(batch["text"], width))
            sums = np.array([mix(s).sum() for s in sets], np.uint64)
            own = set_keys(sums, [len(s) for s in sets]) == batch["node"].to_numpy()
            sets = [s.view(np.int64) for s, keep in zip(sets, own, strict=True) if keep]
            batch = batch.filter(pa.array(own))
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["node"], batch["region"], batch["members"],
                pa.ListArray.from_arrays(ends, pa.array(
                    np.concatenate([np.zeros(0, np.int64), *sets]), pa.int64())),
            ], names=["node", "region", "members", "grams"])
    return run


def similar_groups(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """Index of the first member of the linked group of each set, by counting common members
    of all pairs of a bounded block."""
    sizes = np.array([len(s) for s in sets])
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = count[member] > 1
    column = (np.cumsum(count > 1) - 1)[member[common]]
    owner = owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, (first, first + columns))
        part = np.zeros((len(sets), min(columns, int(column[b - 1]) - first + 1)), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    shared = shared.astype(np.int64)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        lowest = np.where(linked, group[None, :], len(sets)).min(axis=1)
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == group).all():
            return group
        group = lowest


def _links(percent: int):
    """Links of one block: every document to the first of its group."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, rows in block.groupby("region", sort=False):
            nodes = rows["node"].to_numpy()
            group = similar_groups(rows["grams"].tolist(), percent)
            moved = group != np.arange(len(group))
            out.append(pd.DataFrame({"a": nodes[moved], "b": nodes[group[moved]]}))
        return pd.concat(out)
    return run


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Deal the sets of all regions to blocks that hold every similar pair of a region."""
    small = sets.where(F.col("members") <= BLOCK_ROWS)
    packed = small.withColumn("block", F.concat(F.lit("p"), F.pmod(
        F.xxhash64("region"), F.lit(small.count() // BLOCK_ROWS + 1)).cast("string")))
    large = sets.where(F.col("members") > BLOCK_ROWS)
    pivots = stored(large.where("node = region").select("region", F.col("grams").alias("pivot")), "near_duplicates")
    common = F.size(F.array_intersect("grams", "pivot"))
    union = F.size("grams") + F.size("pivot") - common
    rings = stored(
        large.join(pivots, "region")
        .withColumn("ring", F.floor(99.9 * (union - common) / (union * (100 - percent))).cast("int"))
        .drop("pivot"), "near_duplicates")
    cuts = (rings.groupBy("region", "ring")
            .agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("n_cuts")))
    around = stored(
        cuts.withColumn("other", F.explode(F.array(F.col("ring") - 1, F.col("ring"), F.col("ring") + 1)))
        .join(cuts.select("region", F.col("ring").alias("other"), F.col("n_cuts").alias("n_other")),
              ["region", "other"])
        .groupBy("region", "ring", "n_cuts").agg(F.collect_list(F.struct("other", "n_other")).alias("near")),
        "near_duplicates")
    mine = F.struct(F.col("ring").alias("ring"), F.col("cut").alias("cut"))
    dealt = (rings.join(around, ["region", "ring"])
             .withColumn("cut", F.pmod(F.xxhash64("node", F.lit(1)), F.col("n_cuts")).cast("int"))
             .withColumn("near", F.explode("near"))
             .withColumn("their_cut", F.explode(F.sequence(F.lit(0), F.col("near.n_other") - 1)))
             .withColumn("theirs", F.struct(F.col("near.other").alias("ring"),
                                            F.col("their_cut").alias("cut")))
             .withColumn("block", F.concat_ws(
                 "-", F.col("region").cast("string"),
                 F.to_json(F.least(mine, F.col("theirs"))), F.to_json(F.greatest(mine, F.col("theirs"))))))
    return packed.select("block", "region", "node", "grams").union(
        dealt.select("block", "region", "node", "grams"))


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents whose sets have at least ``percent`` similarity are linked; a component is
    named by its smallest id.
    """
    if not 67 <= percent <= 100:  # sets of more different sizes share no class keys
        raise ValueError(f"percent must be from 67 to 100, not {percent}")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(
        _describe(width, percent),
        "doc_id long, n_shingles long, node long, keys array<long>"), "near_duplicates")
    # Dealt out once, for the grouping and for the join: the join asks for values that aren't null.
    keys = (described.select("node", F.explode("keys").alias("key"))
            .where("node is not null and key is not null").repartition("key"))
    shared = (keys.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
              .where("pivot <> last").select("key", "pivot"))
    near = keys.join(shared, "key").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    regions = connected_components(near).select("node", F.col("component").alias("region"))
    regions = stored(regions.join(regions.groupBy("region").agg(F.count("*").alias("members")), "region"),
                     "near_duplicate_regions")

    chosen = (described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
              .join(regions, "node"))
    chosen = stored(chosen, "near_duplicate_regions")
    # Read back with its true size, a short list of ids is broadcast and few texts are shuffled.
    ids = stored(chosen.select("doc_id"), "near_duplicate_ids")
    sets = stored(texts.join(ids, "doc_id", "left_semi").join(chosen, "doc_id").dropDuplicates(["doc_id", "node"])
                  .select("text", "node", "region", "members")
                  .mapInArrow(_sets(width), "node long, region long, members long, grams array<long>"),
                  "near_duplicates")
    links = _blocks(sets, percent).groupBy("block").applyInPandas(_links(percent), "a long, b long")
    groups = connected_components(links)

    placed = (described.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
              .withColumn("group", F.coalesce("component", "node")))
    named = (placed.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id")))
    return (placed.join(named, "group", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word sequences."""
    return jaccard_groups(load_table(spark, tables_dir, "documents"), width=4, percent=85)
