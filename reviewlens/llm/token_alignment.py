"""Align the tokens of two tokenizers over the same texts.

Two tokenizers cut a text at different places. Where tokens of both end at the same byte, the
text falls into groups; inside a group, every token is linked with the tokens of the other
side whose bytes it overlaps. How many documents hold a link tells how well two tokens match.

1. Texts are encoded once. Neither tokenizer joins anything across
   a space that follows a visible character, so every distinct part between such spaces is
   encoded once per task.
2. The ends of both sides are merged. Binary searches along evenly spaced diagonals of the
   merge path cut it into pieces of equal work, which advance together and emit overlaps; a
   group that runs over the border of pieces is stitched from their outputs.
3. Links are counted per document, first in the tasks, then in Spark. The most frequent ones,
   a fixed number of them at most, are sent to all tasks; counts of the others are joined.

The first tokenizer sees a space before the text; the second one adds its own. Null and empty
texts, and texts that the tokens of either side do not spell out byte by byte, have no tokens:
all counts are zero and the digest is ''. Rows with equal or null ids are kept apart. Other
columns are not read. One text must fit into a task with about 100 bytes for each of its bytes.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewlens.llm.word_hashes import text_slices
from reviewlens.plans.common import stored
from reviewlens.sources.tables import load_table

FREQUENT_LINKS = 1 << 20  # links whose counts are sent to every task
PIECE_STEPS = 64  # ends that one piece of the merge path holds
CACHED_PARTS = 1 << 19  # distinct parts that a task keeps encoded
COUNTED_LINKS = 1 << 21  # links that a task counts before it hands them on

# How byte-level vocabularies part a text before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PART_BORDER = re.compile(r"(?<=\S) ")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all others for characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Parts(dict):
    """Numbers for distinct parts of texts; ``new`` has those not encoded yet."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self.new.append(part)
        return number


class TokenPair:
    """Both tokenizers, from the contents of their files."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.files = byte_level_json, piece_model
        symbols, spec = byte_symbols(), json.loads(byte_level_json)
        special = {token["id"] for token in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary don't follow the order of its merges")
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items() if i not in special}
        self._a = tiktoken.Encoding("byte level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self._b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self._b.id_to_piece(i) for i in range(len(self._b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("a piece of the model spans a space between words")
        self._space = self._b.piece_to_id("▁")
        self.a_sizes = np.array([len(t) for t in self.a_bytes], np.int64)
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        shown = [str(i).encode() for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        width = len(shown[-1]) + 1
        self.id_text = (np.frombuffer(b"".join(x.ljust(width, b"\0") for x in shown), np.uint8).reshape(-1, width),
                        np.array([len(x) for x in shown]))
        self._forget()

    def __reduce__(self):
        return TokenPair, self.files

    def _forget(self) -> None:
        self._parts = _Parts()
        self._ids = [np.zeros(0, np.uint32), np.zeros(0, np.uint32)]
        self._ends = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self._exact = np.zeros(0, bool)

    def _encode_new(self) -> None:
        new, self._parts.new = self._parts.new, []
        a = [self._a.encode_ordinary(" " + p) for p in new]
        b = [ids or [self._space] for ids in self._b.encode(new, num_threads=1)]
        ids = [np.fromiter(chain.from_iterable(x), np.uint32) for x in (a, b)]
        ends = [np.cumsum(np.fromiter(map(len, x), np.int64)) for x in (a, b)]
        expected = [b" " + p.encode() for p in new]
        spelled = [b"".join(map(t.__getitem__, x.tolist())) for t, x in zip((self.a_bytes, self.b_bytes), ids, strict=True)]
        if spelled[0] == spelled[1] == b"".join(expected):
            exact = np.ones(len(new), bool)
        else:
            exact = np.array([b"".join([self.a_bytes[i] for i in x]) == b"".join([self.b_bytes[i] for i in y]) == text
                              for text, x, y in zip(expected, a, b, strict=True)], bool)
        self._exact = np.append(self._exact, exact)
        for side in (0, 1):
            self._ids[side] = np.append(self._ids[side], ids[side])
            self._ends[side] = np.append(self._ends[side], self._ends[side][-1] + ends[side])

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of both sides for every text; none if either does not spell it out."""
        if len(self._parts) > CACHED_PARTS:
            self._forget()
        coded = [np.fromiter(map(self._parts.__getitem__, _PART_BORDER.split(t)), np.int64) if t else None
                 for t in texts]
        if self._parts.new:
            self._encode_new()
        none = np.zeros(0, np.uint32)
        return [(none, none) if parts is None or not self._exact[parts].all()
                else tuple(_gather(ids, ends, parts) for ids, ends in zip(self._ids, self._ends, strict=True))
                for parts in coded]


def load_tokenizers(byte_level_path: str, piece_path: str) -> TokenPair:
    with open(byte_level_path, encoding="utf-8") as file:
        text = file.read()
    with open(piece_path, "rb") as file:
        return TokenPair(text, file.read())


def _gather(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The values of the given lists, one after another."""
    sizes = ends[which + 1] - ends[which]
    total = np.cumsum(sizes)
    return values[np.arange(total[-1] if len(total) else 0) + np.repeat(ends[which] - total + sizes, sizes)]


def merge_path_cuts(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many values of ``a`` are among the first ``d`` of both sorted lists merged, for every
    diagonal ``d``; of equal values, those of ``a`` come first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        searching = low < high
        inside = searching & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonals - middle - 1, 0)])
        low = np.where(inside, middle + 1, low)
        high = np.where(searching & ~inside, middle, high)
    return low


def overlapping_tokens(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes, in the order of the text.

    ``a`` and ``b`` hold the increasing byte ends of the tokens of each side. All pieces of the
    merge path take one step at a time: the token that ends first gives way to the next one.
    """
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.arange(0, len(a) + len(b), steps)
    i = merge_path_cuts(a, b, cuts)
    j = cuts - i
    last = np.iinfo(np.int64).max
    a_end, b_end = np.append(a, last), np.append(b, last)
    a_start, b_start = np.append(0, a), np.append(0, b)
    left = np.empty((steps, len(cuts)), np.int32)
    right, shared = np.empty_like(left), np.empty(left.shape, bool)
    for step in range(steps):
        a_to, b_to = a_end[i], b_end[j]
        first = a_to <= b_to
        left[step], right[step] = i, j
        shared[step] = (np.maximum(a_start[i], b_start[j]) < np.minimum(a_to, b_to)) & (i < len(a)) & (j < len(b))
        i = np.minimum(i + first, len(a))
        j = np.minimum(j + ~first, len(b))
    shared = shared.T
    return left.T[shared].astype(np.int64), right.T[shared].astype(np.int64)


class _Merged:
    """The tokens of some texts, merged together."""

    def __init__(self, pair: TokenPair, texts: list[str | None]):
        sides = zip(*pair.encode(texts), strict=True)
        self.ids, self.rows = [], []
        for lists in sides:
            self.ids.append(np.concatenate(lists).astype(np.int64))
            self.rows.append(np.append(0, np.cumsum([len(x) for x in lists], dtype=np.int64)))
        self._id_text = pair.id_text
        self._a_ends, self._b_ends = np.cumsum(pair.a_sizes[self.ids[0]]), np.cumsum(pair.b_sizes[self.ids[1]])
        self._left, self._right = overlapping_tokens(self._a_ends, self._b_ends)
        self._links = self.ids[0][self._left] * len(pair.b_sizes) + self.ids[1][self._right]
        self._link_rows = np.searchsorted(self._left, self.rows[0])

    def links(self) -> list[bytes]:
        """Every row's distinct links and how often it has each, packed."""
        row = np.repeat(np.arange(len(self._link_rows) - 1), np.diff(self._link_rows))
        keys, times = np.unique((row << 40) | self._links, return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(self._link_rows)) << 40).tolist()
        table = np.stack([np.diff(keys & ((1 << 40) - 1), prepend=0), times])
        table[0, [x for x in ends[:-1] if x < len(keys)]] = (keys & ((1 << 40) - 1))[[x for x in ends[:-1] if x < len(keys)]]
        pack = zstandard.ZstdCompressor(level=1).compress
        return [pack(table[:, x:y].tobytes()) if y > x else b"" for x, y in zip(ends[:-1], ends[1:], strict=True)]

    def digests(self) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Number of links and of groups of every row, and the digest of its groups."""
        closes = self._a_ends[self._left] == self._b_ends[self._right]
        total = np.append(0, np.cumsum(closes))
        group = total[:-1]
        a_group, b_group = np.zeros(len(self.ids[0]), np.int64), np.zeros(len(self.ids[1]), np.int64)
        a_group[self._left], b_group[self._right] = group, group
        # In the text, the tokens of the second side follow those of the first, group by group.
        a_until, b_until = (np.append(0, np.cumsum(np.bincount(g, minlength=total[-1]))) for g in (a_group, b_group))
        a_at, b_at = np.arange(len(a_group)) + b_until[a_group], np.arange(len(b_group)) + a_until[b_group + 1]
        ids = np.empty(len(a_at) + len(b_at), np.int64)
        ids[a_at], ids[b_at] = self.ids
        after = np.full(len(ids), ord(","), np.uint8)
        after[a_at[a_until[1:] - 1]] = ord("|")
        after[b_at[b_until[1:] - 1]] = ord(";")
        text, size = (x[ids] for x in self._id_text)
        text.ravel()[np.arange(len(ids)) * text.shape[1] + size] = after
        ends = np.append(0, np.cumsum(size + 1))[self.rows[0] + self.rows[1]].tolist()
        flat = memoryview(text[text > 0])
        return np.diff(self._link_rows), np.diff(total[self._link_rows]), [
            hashlib.sha256(flat[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:], strict=True)]


def _align(pair: TokenPair):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            merged = _Merged(pair, batch["text"].to_pylist())
            n_links, n_groups, digests = merged.digests()
            numbers = (*(np.diff(x) for x in merged.rows), n_groups, n_links)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["id"], *(pa.array(x.astype(np.int64)) for x in numbers), pa.array(digests),
                 pa.array(merged.links(), pa.binary())],
                names=["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
    return run


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, link and number of every distinct link of each row."""
    unpack = zstandard.ZstdDecompressor().decompress
    tables = [np.frombuffer(unpack(x), np.int64).reshape(2, -1) if x else np.zeros((2, 0), np.int64)
              for x in column.to_pylist()]
    links = [np.cumsum(t[0]) for t in tables]
    none = np.zeros(0, np.int64)
    return (np.repeat(np.arange(len(tables)), [len(x) for x in links]),
            np.concatenate([none, *links]), np.concatenate([none, *(t[1] for t in tables)]))


def _in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []

    def count_waiting() -> None:
        nonlocal links, counts, waiting
        found, n = np.unique(np.concatenate([links[:0], *waiting]), return_counts=True)
        links, place = np.unique(np.append(links, found), return_inverse=True)
        counts = np.bincount(place, np.append(counts, n), len(links)).astype(np.int64)
        waiting = []

    def out() -> Iterator[pa.RecordBatch]:
        for at in range(0, len(links), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(x[at:at + (1 << 16)]) for x in (links, counts)],
                                             names=["link", "n"])

    for batch in _in_slices(batches):
        waiting.append(_unpacked(batch["links"])[1])
        if sum(map(len, waiting)) > COUNTED_LINKS:
            count_waiting()
            if len(links) > COUNTED_LINKS:
                yield from out()
                links, counts = links[:0], counts[:0]
    count_waiting()
    yield from out()


def _score(known):
    """Sums of every row over the links that ``known`` has; the others follow as a list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, best = known.value
        for batch in _in_slices(batches):
            row, link, times = _unpacked(batch["links"])
            at = np.searchsorted(frequent, link)
            found = np.append(frequent, -1)[at] == link
            n = np.append(counts, 0)[at] * times
            top = np.where(np.append(best, False)[at], times, 0)
            sums = [np.bincount(row[found], x[found], batch.num_rows).astype(np.int64) for x in (top, n)]
            rare = pa.StructArray.from_arrays([pa.array(link[~found]), pa.array(times[~found])], ["link", "times"])
            ends = np.searchsorted(row[~found], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, sums), pa.ListArray.from_arrays(ends, rare)],
                                             names=["row", "best", "total", "rare"])
    return run


def _frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links with the highest counts: as many whole ranks of them as fit into ``limit``."""
    least = None
    taken = 0
    ranks = counts.groupBy("n").agg(F.count("*").alias("links")).orderBy(F.desc("n"))
    for rank in ranks.toLocalIterator():  # one row for each different count
        taken += rank.links
        if taken > limit:
            break
        least = rank.n
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    table = counts.where(F.col("n") >= least).select("link", "n", "best").toArrow()
    links, n, best = (table[c].to_numpy() for c in ("link", "n", "best"))
    order = np.argsort(links)
    return links[order], n[order], best[order]


def align_tokens(docs: DataFrame, pair: TokenPair, id_col: str = "doc_id", text_col: str = "text",
                 frequent_links: int = FREQUENT_LINKS) -> tuple[DataFrame, DataFrame]:
    """What the two tokenizers make of every text, and the table of links.

    The first frame has a row per text: its tokens on both sides (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, how many links are the most common one of their first token (``n_best``), the
    links' counts added up (``count_sum``) and ``groups_sha256``. The second one has the ids
    ``a`` and ``b`` of each link and the number ``n`` of texts that hold it.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    aligned = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                 F.col(text_col).cast("string").alias("text"))
                     .mapInArrow(_align(pair), f"row long, id {kind}, n_a long, n_b long, n_groups long,"
                                 " n_links long, groups_sha256 string, links binary"), "token_alignment")
    n_pieces = len(pair.b_sizes)
    counts = stored(aligned.select("links").mapInArrow(_count_links, "link long, n long")
                    .groupBy("link").agg(F.sum("n").alias("n"))
                    .withColumn("a", F.floor(F.col("link") / n_pieces).cast("int")), "token_alignment")
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("highest")))  # at most the vocabulary
    counts = counts.join(highest, "a").select("a", "link", "n", (F.col("n") == F.col("highest")).alias("best"))

    known = spark.sparkContext.broadcast(_frequent(counts, frequent_links))
    scored = stored(aligned.select("row", "links").mapInArrow(
        _score(known), "row long, best long, total long, rare array<struct<link: long, times: long>>"),
        "token_alignment")
    rare = scored.select("row", F.inline("rare")).join(counts, "link").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("best"),
        (F.col("times") * F.col("n")).alias("total"))
    sums = (scored.select("row", "best", "total").union(rare).groupBy("row")
            .agg(F.sum("best").alias("n_best"), F.sum("total").alias("count_sum")))
    texts = aligned.drop("links").join(sums, "row").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return texts, counts.select("a", (F.col("link") % n_pieces).cast("int").alias("b"), "n")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer agree on every document; their files
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` lie in ``TOKENIZER_DIR`` by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pair = load_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return align_tokens(load_table(spark, tables_dir, "documents"), pair)[0]
