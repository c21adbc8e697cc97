"""Probability of whole texts under a context-mixing language model.

A text is coded as its lower-cased words, each with a space, and an end. Every byte becomes a
few binary decisions of a Huffman code. For each decision several predictors look up what
followed their context in the training texts: the last one, two or four bytes, or the word so
far. Contexts are hashed to tables of a fixed size, counted over all training texts. A logistic
mixer combines the predictors; its weights are gated by how much context was known. They are fitted
on all training texts, each half predicted from the counts of the other, and refined while a text
is read, so that each text adapts the model to itself.

Beside it stands a unigram model of the words with additive smoothing, which also has half a say
in the probability of each word, since it knows whole words better than spellings. Frequent words are sent
to every task, in a table of a fixed largest size; the others are joined, which changes no result.

Null and empty texts consist of the end only. Every row is scored on its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.word_hashes import RangeHashes, lower_ascii, text_bytes, text_slices, words
from reviewlens.plans.common import materialize
from reviewlens.sources.tables import load_table

PREDICTORS = 4
SLOT_BITS = 20                # slots of each predictor's table
CHUNK_BYTES = 1 << 14         # bytes whose decisions are computed at once
COUNTED_BYTES = 1 << 17       # bytes of text that are counted at once, few enough for the processor's cache
BLOCK = 2048                  # decisions after which a text refines the weights
RATE = 0.3
FREQUENT_WORDS = 1 << 20      # most words that are sent to every task
SCALE = 16                    # steps of a stored prediction for each unit of log odds
LEVELS = 17                   # whole log odds from -8 to 8, to which inputs are rounded to fit weights
END, SPACE, MARGIN = 0x0A, 0x20, 4


class Code(NamedTuple):
    """Binary decisions of every byte: how many, where they start in one list of all, at which tree nodes (spread over
    32 bits), and which way."""
    lengths: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


def huffman_code(counts: np.ndarray) -> Code:
    heap = [(int(n) + 1, byte, byte) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    parent, node = {}, 256
    while len(heap) > 1:
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left], parent[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node, node))
        node += 1
    paths = []
    for byte in range(256):
        path, at = [], byte
        while at in parent:
            at, bit = parent[at]
            path.append((at - 256, bit))
        paths.append(path[::-1])
    lengths, table = np.array([len(p) for p in paths]), np.array([step for p in paths for step in p])
    return Code(lengths, np.cumsum(lengths) - lengths, table[:, 0].astype(np.uint32) * np.uint32(0x85EBCA6B),
                table[:, 1].astype(np.int8))


def coded_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coded bytes of all rows, each after a margin, where each row starts behind it, and
    where it ends."""
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, rows = words(data, bounds)
    sizes = ends - starts + 1
    written = np.append(0, np.cumsum(sizes))
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    begin = written[rows[:-1]] + np.arange(len(rows) - 1) * (MARGIN + 1) + MARGIN
    end = begin + written[rows[1:]] - written[rows[:-1]] + 1
    out = np.full(int(end[-1]) if len(end) else 0, END, np.uint8)
    target = written[:-1] + (row + 1) * (MARGIN + 1) - 1
    inner = np.arange(written[-1]) - np.repeat(written[:-1], sizes)
    source = np.minimum(np.repeat(starts, sizes) + inner, len(data) - 1)
    out[np.repeat(target, sizes) + inner] = np.where(inner == np.repeat(sizes, sizes) - 1, SPACE, data[source])
    return out, begin, end


def contexts(coded: np.ndarray) -> np.ndarray:
    """A 32-bit hash of what stands before each byte, for every predictor."""
    wide = coded.astype(np.uint32)
    before = [np.concatenate([np.zeros(k, np.uint32), wide[:-k]]) for k in range(1, 5)]
    two = before[0] | before[1] << np.uint32(8)
    at = np.arange(len(coded))
    word = np.maximum.accumulate(np.where((before[0] == SPACE) | (before[0] == END), at, 0))
    return np.stack([
        before[0], two + np.uint32(1 << 24),
        (two | before[2] << np.uint32(16) | before[3] << np.uint32(24)) * np.uint32(0x9E3779B1) + np.uint32(5),
        (RangeHashes(coded)(word, at) >> np.uint64(32)).astype(np.uint32)])


def decisions(coded: np.ndarray, begin: np.ndarray, end: np.ndarray, code: Code):
    """For chunks of the text: table slots of each predictor, the bits, and where rows and bytes
    end."""
    # No context reaches over a margin, so that of a few rows at a time is the same.
    cuts = begin[np.flatnonzero(np.diff(begin // COUNTED_BYTES, prepend=0))] - MARGIN
    known = np.concatenate([contexts(piece) for piece in np.split(coded, cuts)], axis=1)
    scored = np.zeros(len(coded) + 1, np.int8)
    scored[begin], scored[end] = 1, scored[end] - 1
    at = np.flatnonzero(np.cumsum(scored[:-1]))
    row_ends = np.searchsorted(at, end)
    for first in range(0, len(at), CHUNK_BYTES):
        some = at[first:first + CHUNK_BYTES]
        byte = coded[some]
        count = code.lengths[byte]
        total = np.append(0, np.cumsum(count))
        of_byte = np.repeat(np.arange(len(some)), count)
        step = np.take(code.starts[byte] - total[:-1], of_byte, mode="clip")
        step += np.arange(total[-1])
        node = np.take(code.nodes, step, mode="clip")
        slots = []
        for ctx in known:
            slot = np.take(ctx[some], of_byte, mode="clip")
            slot ^= node
            slot *= np.uint32(0xC2B2AE35)
            slot += node
            slot >>= np.uint32(32 - SLOT_BITS)
            slots.append(slot)
        ends = total[(row_ends - first).clip(0, len(some))]
        yield slots, np.take(code.bits, step, mode="clip"), ends, total


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(256, np.int64)
    for batch in text_slices(batches, "text", COUNTED_BYTES):
        coded, begin, _ = coded_text(batch["text"])
        total += np.bincount(coded, minlength=256)
        total[END] -= MARGIN * len(begin)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], names=["byte", "n"])


def _context_counts(code: Code, parts: int = 64):
    """Counts of one task for each slot and bit, in ``parts`` pieces for each predictor; each piece
    has those of both halves of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PREDICTORS, 2 << SLOT_BITS + 1), np.uint32)
        for batch in text_slices(batches, "text", COUNTED_BYTES):
            half = batch["half"].to_numpy()
            for slots, bits, ends, _ in decisions(*coded_text(batch["text"]), code):
                inner = np.repeat(half.astype(np.int64) << SLOT_BITS + 1, np.diff(ends, prepend=0))
                inner += bits
                for k, slot in enumerate(slots):
                    slot <<= np.uint32(1)
                    np.add.at(total[k], inner + slot, np.uint32(1))
        pieces = total.reshape(PREDICTORS, 2, parts, -1).swapaxes(1, 2).reshape(PREDICTORS * parts, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(pieces))), pa.array([p.tobytes() for p in pieces], pa.binary())],
            names=["piece", "counts"])
    return run


def _predictions(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the pieces, which come sorted; each is a fixed number of counts. Return what the second
    half of the texts predicts, what the first does, and what both do."""
    def batch_of(piece, total):
        halves = total.reshape(2, -1, 2)
        known = np.stack([halves[1], halves[0], halves.sum(axis=0)])
        steps = np.clip(np.rint(SCALE * log_odds(known[..., 0], known[..., 1])), -127, 127).astype(np.int8)
        return pa.RecordBatch.from_arrays([pa.array([piece]), *(pa.array([t.tobytes()]) for t in steps)],
                                          ["piece", "second", "first", "both"])

    piece, total = None, None
    for batch in rows:
        for key, counts in zip(batch["piece"].to_pylist(), batch["counts"], strict=True):
            if key != piece:
                if piece is not None:
                    yield batch_of(piece, total)
                piece, total = key, 0
            total = total + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
    if piece is not None:
        yield batch_of(piece, total)


def _input_counts(code: Code, tables: np.ndarray):
    """How often each combination of gate, rounded inputs and bit occurs in the texts of one task.

    ``tables`` are the predictions for the first half of the texts and for the second.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(4 * LEVELS ** PREDICTORS * 2, np.int64)
        for batch in text_slices(batches, "text", COUNTED_BYTES):
            half = batch["half"].to_numpy()
            for slots, bits, ends, _ in decisions(*coded_text(batch["text"]), code):
                start = np.repeat(half << SLOT_BITS, np.diff(ends, prepend=0))
                cell = bits.astype(np.int64)
                for table, parts, slot in zip(tables.view(np.uint8), _CELLS, slots, strict=True):
                    cell += np.take(parts, np.take(table, start + slot, mode="clip"), mode="clip")
                np.add.at(total, cell, 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])
    return run


def _cells() -> np.ndarray:
    """What each predictor adds to the number of a cell, by its steps as an unsigned byte."""
    steps = np.arange(256, dtype=np.uint8).view(np.int8)
    level = np.rint(steps / SCALE).astype(np.int64) + LEVELS // 2
    parts = np.stack([level * LEVELS ** (PREDICTORS - 1 - k) for k in range(PREDICTORS)])
    parts += gates(np.where(np.eye(PREDICTORS, dtype=bool)[..., None], steps, 0).swapaxes(0, 1)) * LEVELS ** PREDICTORS
    return parts * 2


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.4) / (zeros + 0.4))


def gates(x: np.ndarray) -> np.ndarray:
    """How far the context is known: the two most specific predictors have seen it or not."""
    return (x[2] != 0).astype(np.int64) + 2 * (x[3] != 0)


_CELLS = _cells()


class Mixer(NamedTuple):
    code: Code
    tables: np.ndarray    # predictions as steps of log odds
    weights: np.ndarray   # for each gate and predictor

    def inputs(self, slots: list[np.ndarray], weighted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of each predictor, and their sum by the fitted weights."""
        steps = np.empty((PREDICTORS, len(slots[0])), np.int8)
        for row, table, slot in zip(steps, self.tables, slots, strict=True):
            np.take(table, slot, out=row, mode="clip")
        gate, total = gates(steps) << 8, np.zeros(steps.shape[1], np.float32)
        for row, products in zip(steps.view(np.uint8), weighted, strict=True):
            total += np.take(products, gate + row, mode="clip")
        return steps * np.float32(1 / SCALE), total

    def weighted_steps(self) -> np.ndarray:
        """Each predictor's log odds times its weight, by gate and by its steps as an unsigned byte."""
        odds = np.arange(256, dtype=np.uint8).view(np.int8) * np.float32(1 / SCALE)
        return (self.weights.T.astype(np.float32)[..., None] * odds).reshape(PREDICTORS, -1)

    def score(self, column: pa.Array) -> np.ndarray:
        """Natural logarithm of the probability of every coded byte of all texts."""
        coded, begin, end = coded_text(column)
        out = []
        change, row, weighted = np.zeros(PREDICTORS, np.float32), 0, self.weighted_steps()
        for slots, bits, ends, byte_ends in decisions(coded, begin, end, self.code):
            x, fixed = self.inputs(slots, weighted)
            sign = (1 - 2 * bits).astype(np.float32)
            odds = np.empty(len(bits), np.float32)  # of the bit that did not come
            at = 0
            while at < len(bits):
                while ends[row] <= at:
                    row, change = row + 1, np.zeros(PREDICTORS, np.float32)
                to = min(int(ends[row]), at + BLOCK)
                part = x[:, at:to]
                loss = odds[at:to] = np.exp(sign[at:to] * (fixed[at:to] + change @ part))
                change = change - np.float32(RATE / BLOCK) * (part @ (sign[at:to] * loss / (1 + loss)))
                at = to
            out.append(-np.add.reduceat(np.log1p(odds), byte_ends[:-1], dtype=np.float64))
        return np.concatenate(out or [np.zeros(0)])


def fit_weights(cells: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logistic weights of the predictors for each gate, from the counts of ``_input_counts``."""
    gate, *levels, bits = np.unravel_index(cells, (4, *[LEVELS] * PREDICTORS, 2))
    x, weights = np.stack(levels) - float(LEVELS // 2), np.full((4, PREDICTORS), 0.3)
    for g in range(4):
        a, y, times = x[:, gate == g], bits[gate == g], n[gate == g]
        for _ in range(8):
            p = 1 / (1 + np.exp(-np.clip(weights[g] @ a, -20, 20)))
            weights[g] += np.linalg.solve((a * (times * p * (1 - p))) @ a.T + np.eye(PREDICTORS), a @ (times * (y - p)))
    return weights


def train_mixer(texts: DataFrame) -> Mixer:
    """Count all ``texts(text, half)`` and fit the weights on all of them; ``half`` is 0 or 1."""
    counts = np.zeros(256, np.int64)
    for r in texts.mapInArrow(_byte_counts, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[r.byte] = r.n
    code = huffman_code(counts)
    pieces = (texts.mapInArrow(_context_counts(code), "piece long, counts binary")
              .repartition("piece").sortWithinPartitions("piece")
              .mapInArrow(_predictions, "piece long, second binary, first binary, both binary")).collect()
    pieces.sort(key=lambda r: r.piece)

    def table(name: str) -> np.ndarray:
        steps = np.frombuffer(b"".join(r[name] for r in pieces), np.int8)
        return (steps if len(steps) else np.zeros(PREDICTORS << SLOT_BITS, np.int8)).reshape(PREDICTORS, -1)

    inputs = (texts.mapInArrow(_input_counts(code, np.concatenate([table("second"), table("first")], axis=1)),
                               "cell long, n long")
              .groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow())
    return Mixer(code, table("both"), fit_weights(inputs["cell"].to_numpy(), inputs["n"].to_numpy()))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the texts of one task, in a few parts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged():
        word, which = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return word, np.bincount(which, np.concatenate([n for _, n in held])).astype(np.int64)

    def batch_of(word, n):
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    for batch in text_slices(batches, "text"):
        held.append(np.unique(_words(batch["text"])[0], return_counts=True))
        if len(held) > 16:
            held = [merged()]
            if len(held[0][0]) > 2_000_000:
                yield batch_of(*held.pop())
    if held:
        yield batch_of(*merged())


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, rows = words(data, bounds)
    return RangeHashes(data)(starts, ends), rows, ends - starts


def _score(mixer: Mixer, word: np.ndarray, count: np.ndarray, log_total: float):
    """Score of each text, with the logarithms of its frequent words and a list of the others.

    The others count as unseen in the score; beside each stands its probability by the mixer.
    """
    logs = np.log10(count + 0.5)

    def text_scores(column, rows, sizes, word_logs):
        """Each word is as likely as the mean of the mixer and of the word counts says."""
        spelled = np.append(0, np.cumsum(mixer.score(column) / np.log(10)))
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        written = np.append(0, np.cumsum(sizes + 1))
        begin = written[:-1] + row
        by_mixer = spelled[begin + sizes + 1] - spelled[begin]
        both = np.logaddexp2(by_mixer * np.log2(10),
                             (word_logs - log_total) * np.log2(10)) * np.log10(2) - np.log10(2)
        end = written[rows[1:]] + np.arange(len(rows) - 1)
        return np.diff(np.append(0, np.cumsum(both))[rows]) + spelled[end + 1] - spelled[end], by_mixer

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, rows, sizes = _words(batch["text"])
            at = np.searchsorted(word, hashes).clip(max=max(0, len(word) - 1))
            frequent = word[at] == hashes if len(word) else np.zeros(len(hashes), bool)
            word_logs = np.where(frequent, logs[at] if len(word) else 0, np.log10(0.5))
            before = np.append(0, np.cumsum(np.where(frequent, word_logs, 0)))
            known = np.append(0, np.cumsum(frequent))
            score, by_mixer = text_scores(batch["text"], rows, sizes, word_logs)
            others = pa.ListArray.from_arrays((rows - known[rows]).astype(np.int32), pa.StructArray.from_arrays(
                [pa.array(hashes[~frequent].view(np.int64)), pa.array(by_mixer[~frequent])], ["word", "by_mixer"]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(rows)), pa.array(np.diff(known[rows])), pa.array(np.diff(before[rows])),
                 others, pa.array(score)],
                names=["id", "n_words", "n_frequent", "log_frequent", "others", "score"])
    return run


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Both models' log10 probability of every text; they learn from the rows marked ``training``.

    ``base_score`` sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the words and the end,
    for the count ``c`` of each among the ``N`` training tokens, of which ``V`` are distinct.
    """
    texts = docs.where(training).select(F.col(text_col).alias("text"))
    mixer = train_mixer(docs.where(training).select(
        F.col(text_col).alias("text"), F.pmod(F.xxhash64(F.col(id_col)), F.lit(2)).alias("half")))
    counts = materialize(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    n_texts = texts.count()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + n_texts, distinct + (n_texts > 0)
    # The smallest count of which there are no more words than can be sent.
    least, sent = 1, 0
    steps = counts.groupBy("n").count().orderBy(F.desc("n"))
    for r in steps.toLocalIterator():
        sent += r["count"]
        if sent > FREQUENT_WORDS:
            least = r.n + 1
            break
    frequent = counts.where(F.col("n") >= least).toArrow()
    word = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)

    log_total = float(np.log10(tokens + 0.5 * (distinct + 1)))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_score(mixer, word[order], frequent["n"].to_numpy()[order], log_total),
                    f"id {kind}, n_words long, n_frequent long, log_frequent double, "
                    "others array<struct<word: long, by_mixer: double>>, score double")
        .withColumn("row", F.monotonically_increasing_id()))

    def both(count):
        return F.log10(F.pow(F.lit(10.0), "by_mixer") + (count + 0.5) * 10 ** -log_total)

    rare = (scored.select("row", F.inline("others"))
            .join(counts.where(F.col("n") < least), "word").groupBy("row")
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5)).alias("log_rare"),
                 F.sum(both(F.col("n")) - both(F.lit(0))).alias("gain")))
    unknown = F.col("n_words") - F.col("n_known_words")
    return (scored.join(rare, "row", "left").fillna(0, ["n_rare", "log_rare", "gain"])
            .withColumn("n_known_words", F.col("n_frequent") + F.col("n_rare"))
            .select(F.col("id").alias(id_col), (F.col("n_words") + 1).alias("n_tokens"),
                    (F.col("n_known_words") + int(n_texts > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("log_frequent") + F.col("log_rare") + unknown * float(np.log10(0.5)) + float(np.log10(n_texts + 0.5))
                     - (F.col("n_words") + 1) * log_total).alias("base_score"),
                    (F.col("score") + F.col("gain")).alias("score")))


def held_out(folds: int = 5, fold: int = 1) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; one in five is never learned from."""
    scored = score_texts(load_table(spark, tables_dir, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
