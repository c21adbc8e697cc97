"""Remove every word of a passage of ``length`` words that occurs more than once in a collection.

A suffix tree over all texts has such passages as its internal nodes ``length`` words below the
root. One tree for a whole collection fits into no memory, so suffixes are dealt out by prefixes:

1. Of all sequences of eight words in a passage, the one with the smallest hash is its prefix.
   Copies of a passage agree on it. Neighbouring passages with the same prefix make up a stretch,
   the unit that is counted and shuffled. Stretches whose prefix occurs once are unique.
2. A stretch that occurs again as a whole is repeated as a whole. This settles copied documents
   and the inside of copied passages without looking at their text.
3. The remaining stretches of a prefix, mostly the borders of copies, get a suffix tree in one
   task. Trees are built for many prefixes at once, down to the depth of a passage. Prefixes of
   over ``LARGE_GROUP`` different stretches are lengthened to whole passages, which are counted.

Words are runs of characters other than ASCII white space. Passages never cross texts. Null and
empty texts have no words; texts of fewer than ``length`` words stay as they are. Copies are judged
on the input: the first one goes too. Rows may share an id, and other columns are not read.
One text must fit into a task with about 100 bytes for each of its words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.word_hashes import RangeHashes, mix, sequence_hashes, text_bytes, text_slices, words
from reviewlens.plans.common import stored
from reviewlens.sources.tables import load_table

PREFIX_WORDS = 8
LARGE_GROUP = 200  # different stretches of a prefix that share a tree
TREE_BYTES = 4 << 20  # text of the prefixes whose trees are built at once
_PLACE_BITS = np.uint64(28)


class Stretches:
    """The stretches of all texts of a column: runs of passages with the same prefix."""

    def __init__(self, column: pa.Array, length: int):
        self.data, bounds = text_bytes(column)
        self.starts, self.ends, self.rows = words(self.data, bounds)
        hashes = RangeHashes(self.data)(self.starts, self.ends)
        self.hashes = RangeHashes(hashes)
        passages = np.concatenate([np.zeros(0, np.int64), *(
            np.arange(a, b - length + 1) for a, b in zip(self.rows[:-1], self.rows[1:], strict=True) if b - a >= length)])
        if not len(passages):
            self.first = self.last = self.row = np.zeros(0, np.int64)
            self.prefix = self.whole = np.zeros(0, np.uint64)
            return
        grams = sequence_hashes(hashes, PREFIX_WORDS)
        keys = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        place = _smallest(keys, length - PREFIX_WORDS + 1)[passages] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
        place = place.astype(np.int64)
        new = np.append(True, (np.diff(passages) != 1) | (np.diff(place) != 0))
        begin = np.flatnonzero(new)
        self.first, self.last = passages[begin], passages[np.append(begin[1:], len(passages)) - 1]
        self.row = np.searchsorted(self.rows, self.first, "right") - 1
        self.prefix = grams[place[begin]]
        shape = ((place[begin] - self.first) << 32) + self.last - self.first
        self.whole = mix(self.hashes(self.first, self.last + length) ^ mix(shape.astype(np.uint64)))

    def all_words(self) -> list[bytes]:
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.starts.tolist(), self.ends.tolist(), strict=True)]

    def digests(self) -> list[str]:
        """Digest of the words of every text, joined by single spaces."""
        sizes = self.ends - self.starts + 1
        ends = np.append(0, np.cumsum(sizes))
        source = np.arange(ends[-1]) + np.repeat(self.starts - ends[:-1], sizes)
        text = np.append(self.data, np.uint8(0))[source]
        text[ends[1:] - 1] = ord(" ")
        flat, rows = memoryview(text), ends[self.rows].tolist()
        return [hashlib.sha256(flat[a:max(a, b - 1)]).hexdigest() for a, b in zip(rows[:-1], rows[1:], strict=True)]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width`` values, from windows half as wide."""
    size, least = 1, values
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return least


def _describe(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = Stretches(batch["text"], length)
            items = pa.StructArray.from_arrays(
                [pa.array(found.prefix.view(np.int64)), pa.array(found.whole.view(np.int64))], ["prefix", "whole"])
            ends = np.searchsorted(found.row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], pa.array(np.diff(found.rows)), pa.array(found.digests()),
                 pa.ListArray.from_arrays(ends, items)], names=["id", "text_key", "n_words", "words_sha256", "stretches"])
    return run


def _pack(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = [pack(x.as_buffer()) if x.as_buffer().size >= 2 * length - 1 else None
                     for x in batch["text"].cast(pa.large_binary())]
            packed = pa.RecordBatch.from_arrays([batch["text_key"], pa.array(texts, pa.binary())],
                                                names=["text_key", "packed"])
            yield packed.filter(packed["packed"].is_valid())
    return run


def _unpacked(packed: pa.Scalar, length: int) -> Stretches:
    text = zstandard.ZstdDecompressor().decompress(packed.as_py())
    return Stretches(pa.array([text], pa.large_binary()), length)


def _open_texts(length: int):
    """The words of the chosen stretches; those of large groups follow passage by passage."""
    names = ["prefix", "whole", "low", "words", "passage", "check"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, chosen in zip(batch["packed"], batch["chosen"].to_pylist(), strict=True):
                found = _unpacked(packed, length)
                all_words, rows = found.all_words(), []
                for stretch in chosen:
                    number, key = stretch["number"], (stretch["prefix"], stretch["whole"])
                    first, last = int(found.first[number]), int(found.last[number])
                    if stretch["large"]:
                        at = np.arange(first, last + 1)
                        hashes = found.hashes(at, at + length)
                        check = sequence_hashes(found.hashes(at[0] + np.arange(len(at) + length - 1),
                                                             at[0] + 1 + np.arange(len(at) + length - 1)), length)
                        rows += [(*key, low, None, a, b) for low, (a, b) in enumerate(zip(
                            hashes.view(np.int64).tolist(), check.view(np.int64).tolist(), strict=True))]
                    else:
                        rows.append((*key, 0, b" ".join(all_words[first:last + length]), None, None))
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    return run


def nodes_at_depth(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The suffix tree's node ``depth`` symbols below the root for every suffix that long.

    Nodes are named from the top down: a node twice as deep is the pair of nodes of its halves.
    """
    size, nodes = 1, symbols.astype(np.int64)
    while size < depth:
        step = min(size, depth - size)
        pairs = nodes[:-step] * (nodes.max(initial=0) + 1) + nodes[step:]
        nodes = np.unique(pairs, return_inverse=True)[1]
        size += step
    return nodes


def repeated_in_trees(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and last place of all runs of passages under an internal node of the trees."""
    split = pc.split_pattern(texts.cast(pa.string()), " ")
    ends = split.offsets.to_numpy().astype(np.int64)
    nodes = nodes_at_depth(split.flatten().dictionary_encode().indices.to_numpy(), length)
    sizes = np.diff(ends) - length + 1
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    leaves = nodes[ends[text] - ends[0] + place]
    shared = np.flatnonzero(np.bincount(leaves)[leaves] > 1)
    new = np.append(True, (np.diff(shared) != 1) | (np.diff(text[shared]) != 0))[:len(shared)]
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(shared))[:len(begin)] - 1
    return text[shared[begin]], place[shared[begin]], place[shared[end]]


def _grow_trees(length: int):
    def grown(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        text, low, high = repeated_in_trees(table["words"].combine_chunks(), length)
        return pa.RecordBatch.from_arrays(
            [pa.array(table[c].to_numpy()[text]) for c in ("prefix", "whole")]
            + [pa.array(x.astype(np.int32)) for x in (low, high)], names=["prefix", "whole", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            borders = np.flatnonzero(np.diff(batch["prefix"].to_numpy())) + 1
            if len(borders) and sum(x.nbytes for x in held) + batch.nbytes > TREE_BYTES:
                yield grown([*held, batch.slice(0, borders[-1])])
                held, batch = [], batch.slice(borders[-1])
            held.append(batch)
        if sum(x.num_rows for x in held):
            yield grown(held)
    return run


def _cut_out(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, packed, spans in zip(batch["text_key"], batch["packed"], batch["spans"].to_pylist(), strict=True):
                found = _unpacked(packed, length)
                change = np.zeros(len(found.starts) + 1, np.int64)
                for span in spans:
                    first = found.first[span["number"]]
                    change[first + span["low"]] += 1
                    change[min(first + span["high"], found.last[span["number"]]) + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept = b" ".join([w for w, g in zip(found.all_words(), gone.tolist(), strict=True) if not g])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()], pa.binary()), pa.array([int(gone.sum())]), pa.array([kept], pa.binary())],
                    names=["text_key", "n_removed", "kept"])
    return run


def remove_repeated_windows(docs: DataFrame, length: int = 35, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``n_words`` and ``n_removed`` of every text, and ``kept_sha256`` of the words that stay, joined
    by single spaces. ``kept`` has these words where any were removed, and is null elsewhere."""
    if length < 2 * PREFIX_WORDS:
        raise ValueError(f"passages need {2 * PREFIX_WORDS} words at least")
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text.cast("binary"))).alias("text_key"),
                       text.alias("text"))
    described = stored(docs.mapInArrow(
        _describe(length), f"id {kind}, text_key binary, n_words long, words_sha256 string,"
        " stretches array<struct<prefix: long, whole: long>>"), "repeated_windows")
    stretches = described.select("text_key", F.posexplode("stretches").alias("number", "s")).select(
        "text_key", "number", "s.*")
    again = stretches.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix")
    key = ["prefix", "whole"]
    stretches = stored(stretches.join(again, "prefix").groupBy(*key, "text_key", "number")
                       .agg(F.count("*").alias("n")), "repeated_windows")

    different = stored(stretches.groupBy(*key).agg(
        F.sum("n").alias("n"), F.min(F.struct("text_key", "number")).alias("at")), "repeated_windows")
    groups = different.groupBy("prefix").agg(F.count("*").alias("size")).where("size > 1")
    chosen = (different.join(groups, "prefix").groupBy("at.text_key").agg(F.collect_list(F.struct(
        "at.number", *key, (F.col("size") > LARGE_GROUP).alias("large"))).alias("chosen")))
    packed = docs.select("text_key", "text").mapInArrow(_pack(length), "text_key binary, packed binary")
    texts = packed.groupBy("text_key").agg(F.first("packed").alias("packed"))
    undecided = stored(texts.join(chosen, "text_key").select("packed", "chosen").mapInArrow(
        _open_texts(length), "prefix long, whole long, low int, words binary, passage long, check long"),
        "repeated_windows")
    in_trees = (undecided.where("words is not null").select(*key, "words").repartition("prefix")
                .sortWithinPartitions("prefix")
                .mapInArrow(_grow_trees(length), "prefix long, whole long, low int, high int"))
    passages = undecided.where("passage is not null")
    counted = (passages.join(passages.groupBy("passage", "check").agg(F.count("*").alias("n")).where("n > 1"),
                             ["passage", "check"]).select(*key, "low", F.col("low").alias("high")))
    as_whole = different.where("n > 1").select(*key, F.lit(0).alias("low"), F.lit(1 << 30).alias("high"))

    spans = (stretches.join(as_whole.union(in_trees).union(counted), key).groupBy("text_key")
             .agg(F.collect_list(F.struct("number", "low", "high")).alias("spans")))
    cut = texts.join(spans, "text_key").mapInArrow(_cut_out(length), "text_key binary, n_removed long, kept binary")
    return described.drop("stretches").join(cut, "text_key", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        "kept", F.coalesce(F.sha2("kept", 256), "words_sha256").alias("kept_sha256"))


def documents_without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without passages of 35 words that occur twice."""
    return remove_repeated_windows(load_table(spark, tables_dir, "documents")).drop("kept")
