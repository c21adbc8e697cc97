"""Find training documents that contain test items, also in edited or paraphrased form.

1. Every three-word sequence of an item is a seed, however many documents hold it.
2. Passages around seeds in documents meet the items that own the seeds. A passage that many
   documents share does so once.
3. Smith-Waterman alignment of the words scores each passage against each such item, from 0
   (nothing in common) to 1 (the whole item, word by word). Passages that hold too few of the
   item's words to reach the least score are not aligned.

Case and ASCII punctuation are ignored. Null and empty texts match nothing, items of fewer
than three words are compared as a whole, and repeated rows are reported once per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.word_hashes import sequence_hashes, text_slices, word_hashes
from reviewlens.plans.common import materialize
from reviewlens.sources.tables import load_table

SEED_WORDS = 3
LEAST_SCORE = 0.4
FILTER_BITS = 22                      # size of the seed filter: always half a megabyte
MATCH, MISMATCH, GAP = 2, -1, -1      # alignment scores of a pair of words
CELLS = 1 << 20                       # alignment cells that are computed at once


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        hashes, rows = word_hashes(batch["text"], punctuation=False)
        out = []
        for item, a, b in zip(batch["item_id"].to_pylist(), rows[:-1], rows[1:], strict=True):
            words = hashes[a:b]
            grams = np.unique(sequence_hashes(words, min(SEED_WORDS, b - a))) if b > a else words
            out.append({"item_id": item, "item": words.view(np.int64).tolist(),
                        "grams": grams.view(np.int64).tolist()})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("item_id", pa.int64()), ("item", pa.list_(pa.int64())), ("grams", pa.list_(pa.int64()))]))


def gram_filter(grams: DataFrame) -> np.ndarray:
    """Bits of the given hashes; its size does not depend on how many there are."""
    slots = grams.select(F.explode(F.array(
        F.expr(f"shiftrightunsigned(gram, {64 - FILTER_BITS})"),
        F.col("gram").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))).alias("slot"))
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[slots.distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    return np.packbits(bits)


def _hits(hashes: np.ndarray, rows: np.ndarray, width: int, packed: np.ndarray):
    """Positions of likely seeds, their hashes and their rows."""
    grams = sequence_hashes(hashes, width)
    at = np.arange(len(grams))
    for slot in (grams >> np.uint64(64 - FILTER_BITS), grams & np.uint64((1 << FILTER_BITS) - 1)):
        slot = slot[at].astype(np.int64)
        at = at[(packed[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1]
    row = np.searchsorted(rows, at, "right") - 1
    inside = at + width <= rows[row + 1]
    return at[inside], grams[at[inside]], row[inside]


def _passages(packed: np.ndarray, widths: list[int], reach: int):
    """Words around the seeds of each document, as far as an alignment can reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, rows = word_hashes(batch["text"], punctuation=False)
            hits = [_hits(hashes, rows, width, packed) for width in widths]
            at, grams, row = (np.concatenate(x) for x in zip(*hits, strict=True))
            order = np.argsort(at, kind="stable")
            at, grams, row = at[order], grams[order], row[order]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(row) != 0) | (np.diff(at) > 2 * reach)
            cuts = np.append(np.flatnonzero(new), len(at))
            out = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                start = max(rows[row[a]], at[a] - reach)
                end = min(rows[row[a] + 1], at[b - 1] + reach)
                out.append({"doc_id": batch["doc_id"][int(row[a])].as_py(), "at": int(start - rows[row[a]]),
                            "words": hashes[start:end].view(np.int64).tolist(),
                            "grams": np.unique(grams[a:b]).view(np.int64).tolist()})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("doc_id", pa.int64()), ("at", pa.int64()), ("words", pa.list_(pa.int64())),
                ("grams", pa.list_(pa.int64()))]))
    return run


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each passage with its item, and where it ends."""
    width, height = max(map(len, passages)), max(map(len, items))
    page = np.zeros((len(passages), width), np.int64)
    there = np.zeros((len(passages), width), bool)
    for i, p in enumerate(passages):
        page[i, :len(p)], there[i, :len(p)] = p, True
    item = np.zeros((len(items), height), np.int64)
    sizes = np.array([len(x) for x in items])
    for i, x in enumerate(items):
        item[i, :len(x)] = x
    slope = (-GAP * np.arange(width + 1)).astype(np.int32)
    above = np.zeros((len(passages), width + 1), np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for row in range(height):
        pair = np.where((page == item[:, row, None]) & there, MATCH, MISMATCH)
        now = np.maximum(above + GAP, 0)
        now[:, 1:] = np.maximum(now[:, 1:], above[:, :-1] + pair)
        now = np.maximum.accumulate(now + slope, axis=1) - slope  # gaps in the item
        now[row >= sizes] = 0
        top = now.argmax(axis=1)
        score = now[np.arange(len(now)), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
        above = now
    return best, end


def _score(least_score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [np.array(x, np.int64) for x in batch["words"].to_pylist()]
            items = [np.array(x, np.int64) for x in batch["item"].to_pylist()]
            order = [i for i, (p, x) in enumerate(zip(passages, items, strict=True))
                     if np.isin(x, p).mean() >= least_score]
            order.sort(key=lambda i: len(passages[i]))
            score, end = np.zeros(len(items)), np.zeros(len(items), np.int64)
            while order:
                some = [order.pop()]
                while order and (len(some) + 1) * len(passages[some[0]]) <= CELLS:
                    some.append(order.pop())
                points, end[some] = align([passages[i] for i in some], [items[i] for i in some])
                score[some] = points / [MATCH * len(items[i]) for i in some]
            yield pa.RecordBatch.from_arrays([batch["passage"], batch["item_id"], pa.array(score), pa.array(end)],
                                             names=["passage", "item_id", "score", "end"])
    return run


def find_test_items(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` of every test item in a document.

    ``end_word`` is the number of words of the document up to the end of the best passage.
    """
    docs = docs.select("doc_id", "text")
    words = materialize(items.select("item_id", "text").mapInArrow(
        _item_words, "item_id long, item array<long>, grams array<long>").where(F.size("item") > 0))
    longest = words.agg(F.max(F.size("item"))).first()[0] or 0
    widths = [r[0] for r in words.select(F.least(F.size("item"), F.lit(SEED_WORDS))).distinct().collect()] or [SEED_WORDS]
    seeds = words.select("item_id", F.explode("grams").alias("gram"))
    places = materialize(docs.mapInArrow(
        _passages(gram_filter(seeds), widths, longest + longest // 4 + SEED_WORDS),
        "doc_id long, at long, words array<long>, grams array<long>")
        .withColumn("passage", F.xxhash64("words")))
    pairs = (places.select("passage", F.explode("grams").alias("gram")).join(seeds, "gram")
             .select("passage", "item_id").distinct())
    scored = (pairs.join(words.select("item_id", "item"), "item_id")
              .join(places.select("passage", "words").dropDuplicates(["passage"]), "passage")
              .select("passage", "item_id", "words", "item")
              .mapInArrow(_score(least_score), "passage long, item_id long, score double, end long")
              .where(F.col("score") >= least_score))
    return (places.select("passage", "doc_id", "at").join(scored, "passage")
            .withColumn("end_word", F.col("at") + F.col("end")).groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score"), F.max_by("end_word", "score").alias("end_word")))


def documents_with_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark table, with the items' scores."""
    return find_test_items(load_table(spark, tables_dir, "documents"),
                           load_table(spark, tables_dir, "benchmark"))
