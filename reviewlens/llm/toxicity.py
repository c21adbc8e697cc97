"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained on labelled text: one from words that mark toxic
documents, one from words of ordinary documents. Each word of a text is a window that is
compressed with both. Windows that the toxic dictionary shortens more than the ordinary one
speak for toxicity; a logistic curve fitted on labelled documents that the dictionaries
have not seen turns the strongest windows of a text into a score.

The model is fitted on at most ``SAMPLE_ROWS`` documents of each label. Every whole text is
scored. Null and empty texts have no windows and get the lowest score; repeated rows get
equal scores.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import nlargest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import load_table

SAMPLE_ROWS = {1: 3_000, 0: 9_000}  # documents of each label that the model is fitted on
SAMPLE_BYTES = 1 << 16              # longest text of the sample
GRAM = 5                            # bytes of the sequences that tell toxic words
LEAST_SHARE = 0.02                  # of toxic documents that hold such a sequence
LEAST_RATIO = 30                    # of its shares in toxic and in ordinary documents
DICTIONARY_BYTES = 4096
STRONGEST = 4                       # windows of a text that count
TOXIC_FROM = 0.3
PUNCTUATION = string.punctuation.encode()
# Ends every window and both dictionaries, so that short windows can be compressed.
TAIL = bytes(range(128, 160))


class Model(NamedTuple):
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def windows(text: str | None) -> set[bytes]:
    """The distinct lower-cased words of a text, without outer punctuation, between spaces."""
    return {b" " + word.strip(PUNCTUATION) + b" " for word in (text or "").lower().encode().split()}


def _grams(window: bytes) -> list[bytes]:
    return [window[i:i + GRAM] for i in range(len(window) - GRAM + 1)]


def _count(texts: list[str | None]) -> tuple[Counter, Counter]:
    """Documents of each window, and of each byte sequence."""
    words = Counter(w for text in texts for w in windows(text))
    grams: Counter = Counter()
    for word, n in words.items():
        for gram in set(_grams(word)):
            grams[gram] += n
    return words, grams


def _dictionary(ranked: list[bytes]) -> bytes:
    """The best windows last, where references to them are shortest."""
    out = b""
    for word in ranked:
        if len(out) + len(word) > DICTIONARY_BYTES:
            break
        out = word[:-1] + out
    return out + b" "


def train_dictionaries(toxic: list[str | None], ordinary: list[str | None]) -> tuple[bytes, bytes]:
    toxic_words, toxic_grams = _count(toxic)
    ordinary_words, ordinary_grams = _count(ordinary)
    least = max(4, LEAST_SHARE * len(toxic))
    ratio = LEAST_RATIO * len(toxic) / max(1, len(ordinary))
    marks = {g for g, n in toxic_grams.items() if n >= least and n > ratio * (ordinary_grams[g] + 0.5)}
    marked = [w for w, n in toxic_words.most_common() if n > 1 and any(g in marks for g in _grams(w))]
    return _dictionary(marked), _dictionary([w for w, _ in ordinary_words.most_common() if len(w) > GRAM + 1])


class Windows:
    """How many bytes the toxic dictionary saves over the ordinary one, for each window."""

    def __init__(self, toxic: bytes, ordinary: bytes, remembered: int = 300_000):
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=16, search_log=6, min_match=4,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False)
        self._compressors = [zstandard.ZstdCompressor(
            compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                words + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for words in (ordinary, toxic)]
        self._saved: dict[bytes, int] = {}
        self._remembered = remembered

    def saved(self, window: bytes) -> int:
        value = self._saved.get(window)
        if value is None:
            if len(self._saved) >= self._remembered:
                self._saved.clear()
            ordinary, toxic = (len(c.compress(window + TAIL)) for c in self._compressors)
            value = self._saved[window] = ordinary - toxic
        return value

    def features(self, text: set[bytes]) -> tuple[float, float, float, float]:
        """The largest saving, that of the largest two and of all strongest ones, and 1."""
        best = nlargest(STRONGEST, map(self.saved, text))
        return max(0, sum(best[:1])), max(0, sum(best[:2])), max(0, sum(best)), 1.0


def fit(texts: list[tuple[str | None, int]]) -> Model:
    """Dictionaries from two thirds of the labelled texts and the curve from the others."""
    split = [[x for i, x in enumerate(texts) if (i % 3 == 0) == last] for last in (False, True)]
    toxic, ordinary = train_dictionaries(*([t for t, y in split[0] if y == label] for label in (1, 0)))
    measure = Windows(toxic, ordinary)
    x = np.array([measure.features(windows(t)) for t, _ in split[1]]).reshape(-1, 4)
    y = np.array([y for _, y in split[1]], float)
    weights = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4)
        weights += np.linalg.solve(bend, x.T @ (y - p) - 0.1 * weights)
    return Model(toxic, ordinary, weights)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents with the smallest hashed ids, at most ``SAMPLE_ROWS``.

    They are chosen by id alone, and the few chosen ids are sent to where the texts are read.
    Ids of several documents and texts of over ``SAMPLE_BYTES`` are not learned from, so the
    sample has a bounded size.
    """
    unique = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n = 1").select("doc_id")
    known = (labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .join(unique, "doc_id").withColumn("place", F.xxhash64("doc_id")))
    chosen = reduce(DataFrame.union, (known.where(F.col("toxic") == label).orderBy("place", "doc_id").limit(rows)
                                      for label, rows in SAMPLE_ROWS.items()))
    texts = (docs.where(F.octet_length("text") <= SAMPLE_BYTES).join(F.broadcast(chosen), "doc_id")
             .select("place", "doc_id", "text", "toxic").toArrow().sort_by([("place", "ascending"), ("doc_id", "ascending")]))
    return fit(list(zip(texts["text"].to_pylist(), texts["toxic"].to_pylist(), strict=True)))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) of every text, beside its id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = Windows(model.toxic, model.ordinary)
        for batch in batches:
            x = np.array([measure.features(windows(t.as_py())) for t in batch["text"]]).reshape(-1, 4)
            score = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score)], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``TOXIC_FROM``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = Windows(model.toxic, model.ordinary)
        limit = np.log(TOXIC_FROM / (1 - TOXIC_FROM))
        for batch in batches:
            yield batch.filter(pa.array([
                bool(np.dot(measure.features(windows(t.as_py())), model.weights) < limit)
                for t in batch[text_col]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one document in four is never learned from."""
    docs = load_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs.where(~held_out()), load_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
