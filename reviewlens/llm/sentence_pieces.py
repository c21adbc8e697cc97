"""Encode texts as SentencePiece ids with the unigram model, and decode them.

The pieces of a model file stand in a double-array trie. Of all ways to cut a text into
pieces, the Viterbi algorithm takes the one with the highest sum of scores; among equal ones
it prefers the longer last piece. Characters that no piece covers become byte pieces. Spaces
are kept as the marker U+2581, one of which is put before the text.

A cut between two bytes that are neighbours in no piece never changes the best way. Texts
are parted there, and each distinct part of a batch is solved once, all parts together.

Null and empty texts have no pieces. Decoding returns the text, in which a marker character
of the input has become a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from reviewlens.llm.word_hashes import RangeHashes, text_bytes, text_slices
from reviewlens.sources.tables import load_table

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
BATCH_BYTES = 4 << 20


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and value of every node of a trie of the given keys.

    The child of node ``n`` for byte ``b`` is ``base[n] + b`` if ``check`` there is ``n``.
    """
    tree: dict = {}
    for key, value in keys.items():
        node = tree
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = value
    base, check, values = [0], [0], [-1]

    def taken(slot: int) -> bool:
        while slot >= len(check):
            base.extend([0] * len(check))
            values.extend([-1] * len(check))
            check.extend([-1] * len(check))
        return check[slot] >= 0

    waiting, free = [(0, tree)], [1, 1]
    while waiting:
        index, node = waiting.pop()
        values[index] = node.get(-1, -1)
        children = [b for b in node if b >= 0]
        if not children:
            continue
        # Nodes of one child fill the gaps that larger ones leave behind.
        kind = len(children) > 1
        slot = max(free[kind], min(children) + 1)
        while any(taken(slot - min(children) + b) for b in children):
            slot += 1
        free[kind] = max(free[kind], slot)
        base[index] = slot - min(children)
        for b in children:
            check[base[index] + b] = index
        waiting += [(base[index] + b, node[b]) for b in children]
    room = [0] * 256  # so that no child lies outside
    return (np.array(base + room, np.int32), np.array(check + [-1] * 256, np.int32),
            np.array(values + room, np.int32))


class Pieces:
    """The pieces of a model with all that encoding and decoding need."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules, kinds = spec.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep all characters and add a leading space are supported")
        plain = [p.score for p in spec.pieces if p.type == kinds.NORMAL]
        texts = [p.piece.replace(MARKER, " ").encode() for p in spec.pieces]
        self.scores = np.array([
            len(p.piece) * max(plain) - 0.1 if p.type == kinds.USER_DEFINED else p.score
            for p in spec.pieces], np.float64)
        self.unknown_score = min(plain) - UNKNOWN_PENALTY
        found = {t: i for i, (t, p) in enumerate(zip(texts, spec.pieces, strict=True))
                 if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.base, self.check, self.ids = double_array(found)
        self.longest = max(map(len, found))
        self.joined = np.zeros(1 << 16, bool)
        for text in found:
            for a, b in zip(text, text[1:], strict=False):
                self.joined[a << 8 | b] = True
        self.byte_ids = np.zeros(256, np.int32)
        for i, p in enumerate(spec.pieces):
            if p.type == kinds.BYTE:
                texts[i] = bytes([int(p.piece[3:5], 16)])
                self.byte_ids[texts[i][0]] = i
            elif p.type in (kinds.CONTROL, kinds.UNKNOWN, kinds.UNUSED):
                texts[i] = b""
        self.ends = np.cumsum([0] + [len(t) for t in texts])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def _matches(self, data: np.ndarray, room: np.ndarray, starts: np.ndarray):
        """Start, length and id of every piece at the given starts, ``room`` bytes at most."""
        out = []
        at, node = starts, np.zeros(len(starts), np.int64)
        for length in range(1, self.longest + 1):
            fits = room[at] >= length
            at, node = at[fits], node[fits]
            child = self.base[node].astype(np.int64) + data[at + length - 1]
            known = self.check[child] == node
            known &= child > 0
            at, node = at[known], child[known]
            if not len(at):
                break
            ids = self.ids[node]
            piece = ids >= 0
            out.append((at[piece], np.full(piece.sum(), length), ids[piece].astype(np.int64)))
        return [np.concatenate([o[i] for o in out] or [np.zeros(0, np.int64)]) for i in range(3)]

    def best_cuts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts between ``bounds``, and where those of each part begin."""
        sizes = np.diff(bounds)
        part = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(data)) - bounds[part]
        room = sizes[part] - place
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.append(chars, len(data)))
        at, length, ids = self._matches(data, room, chars)
        char_width = np.zeros(len(data), np.int64)
        char_width[chars] = width
        alone = np.zeros(len(data), bool)
        alone[at[length == char_width[at]]] = True
        unknown = chars[~alone[chars]]
        at = np.concatenate([at, unknown])
        length = np.concatenate([length, char_width[unknown]])
        score = np.concatenate([self.scores[ids], np.full(len(unknown), self.unknown_score)])
        ids = np.concatenate([ids, np.full(len(unknown), -1)])

        # Each part has one node more than bytes. All parts advance by one start together.
        order = np.argsort(place[at] * (self.longest + 5) + length, kind="stable")
        at, length, ids, score = at[order], length[order], ids[order], score[order]
        step = place[at] * (self.longest + 5) + length
        node = at + part[at]
        best = np.full(len(data) + len(sizes), -np.inf)
        best[bounds[:-1] + np.arange(len(sizes))] = 0
        came = np.full(len(best), -1)
        cuts = np.append(np.flatnonzero(np.diff(step, prepend=-1)), len(step))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            target = node[a:b] + length[a:b]
            total = best[node[a:b]] + score[a:b]
            better = total > best[target]
            target = target[better]
            best[target] = total[better]
            came[target] = a + np.flatnonzero(better)

        taken = []
        now = bounds[1:] + np.arange(len(sizes))
        live = np.flatnonzero(sizes > 0)
        now = now[live]
        while len(live):
            edge = came[now]
            taken.append(edge)
            now = node[edge]
            more = place[at[edge]] > 0
            now = now[more]
            live = live[more]
        taken = np.concatenate(taken or [np.zeros(0, np.int64)])
        taken = taken[np.argsort(at[taken], kind="stable")]
        count = np.where(ids[taken] < 0, length[taken], 1)
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        token = np.repeat(taken, count)
        out = np.where(ids[token] < 0, self.byte_ids[data[at[token] + offset]], ids[token]).astype(np.int32)
        return out, np.searchsorted(part[at[token]], np.arange(len(sizes) + 1))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, rows = text_bytes(texts)
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1].astype(np.int64) << 8 | data[1:]] & ((data[1:] & 0xC0) != 0x80)
        cut[rows[:-1][rows[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, first, which = np.unique(RangeHashes(data)(starts, ends), return_index=True, return_inverse=True)
        sizes = ends[first] - starts[first]
        bounds = np.append(0, np.cumsum(sizes))
        parts = data[np.arange(bounds[-1]) + np.repeat(starts[first] - bounds[:-1], sizes)]
        ids, begins = self.best_cuts(parts, bounds)
        count = np.diff(begins)[which]
        total = np.append(0, np.cumsum(count))
        out = ids[np.arange(total[-1]) + np.repeat(begins[which] - total[:-1], count)]
        return pa.ListArray.from_arrays(
            total[np.searchsorted(starts, rows)].astype(np.int32), pa.array(out))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat = ids.flatten().to_numpy()
        sizes = self.ends[flat + 1] - self.ends[flat]
        total = np.append(0, np.cumsum(sizes))
        data = self.bytes[np.arange(total[-1]) + np.repeat(self.ends[flat] - total[:-1], sizes)].tobytes()
        rows = total[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))].tolist()
        return pa.array([data[a + (data[a:a + 1] == b" "):b].decode(errors="replace")
                         for a, b in zip(rows[:-1], rows[1:], strict=True)], pa.string())


def load_pieces(model_path: str) -> Pieces:
    with open(model_path, "rb") as file:
        return Pieces(file.read())


def encode_texts(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids`` of every text, and whether they decode to it (``exact``), beside its id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BATCH_BYTES):
            ids = pieces.encode(batch["text"])
            exact = pc.equal(pieces.decode(ids), pc.fill_null(batch["text"], ""))
            yield pa.RecordBatch.from_arrays([batch["id"], ids, exact], names=["id", "ids", "exact"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>, exact boolean").withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, pieces: Pieces, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The ``text`` of every list of ids, beside its id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pieces.decode(batch["ids"])], names=["id", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col))


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Ids of every document; the model is ``piece_bpe_32k.model`` of ``TOKENIZER_DIR`` by default."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(load_table(spark, tables_dir, "documents"), load_pieces(model_path))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "exact")
