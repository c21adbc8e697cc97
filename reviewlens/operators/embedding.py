"""Text embeddings: a caller's sentence encoder run in Arrow batches, an offline
hashed bag-of-words default, and token vectors trained per class from their contexts.

Encoders are a pluggable stage. ``embed_texts`` accepts ``encoder``, a function
``make_predict_fn() -> predict(texts: numpy.ndarray) -> numpy.ndarray (n, d)``;
it is loaded once per Python worker and fed batches through Arrow by
``pyspark.ml.functions.predict_batch_udf``. Without an encoder the texts are embedded
with feature hashing of their lower-cased words (``HashingTF``, in the JVM): cosine
similarity then measures shared words, not meaning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import split_words
from reviewlens.functions.vectors import cosine_similarity
from reviewlens.plans.common import stored

HASHED_DIMENSIONS = 256
COMMON_WORDS = 1 << 16    # most words whose vectors are sent to every task


def hashed_embedding(df: DataFrame, col: str, out_col: str = "embedding",
                     dim: int = HASHED_DIMENSIONS) -> DataFrame:
    """Append a term-frequency vector of the lower-cased words hashed into ``dim``
    buckets, as array<float>. Null text gives null."""
    tmp_words, tmp_vec = f"_{out_col}_words", f"_{out_col}_tf"
    with_words = df.withColumn(tmp_words, F.coalesce(split_words(F.lower(F.col(col))),
                                                     F.array().cast("array<string>")))
    hashed = HashingTF(inputCol=tmp_words, outputCol=tmp_vec, numFeatures=dim).transform(with_words)
    return (hashed.withColumn(out_col, F.when(F.col(col).isNotNull(),
                                              vector_to_array(F.col(tmp_vec), "float32")))
            .drop(tmp_words, tmp_vec))


def embed_texts(df: DataFrame, col: str = "review_body", out_col: str = "embedding",
                encoder: Callable | None = None, batch_size: int = 64,
                dim: int = HASHED_DIMENSIONS) -> DataFrame:
    """Append one vector per text in ``col``; whole texts are embedded.

    ``encoder`` is a ``make_predict_fn`` for ``predict_batch_udf``; nulls are
    sent to it as empty texts and get a null vector.
    """
    if encoder is None:
        return hashed_embedding(df, col, out_col, dim)
    encode = predict_batch_udf(encoder, return_type=T.ArrayType(T.FloatType()),
                               batch_size=batch_size)
    return df.withColumn(out_col, F.when(F.col(col).isNotNull(), encode(F.coalesce(
        F.col(col), F.lit("")))))


def text_similarity(pairs: DataFrame, left: str = "text_a", right: str = "text_b",
                    id_col: str = "pair_id", encoder: Callable | None = None,
                    dim: int = HASHED_DIMENSIONS) -> DataFrame:
    """id and the cosine similarity of the two texts' embeddings; null when a text is
    null or embeds to a zero vector (an empty text, for example)."""
    a = embed_texts(pairs, left, "_va", encoder=encoder, dim=dim)
    b = embed_texts(a, right, "_vb", encoder=encoder, dim=dim)
    return b.select(id_col, cosine_similarity(F.col("_va").cast("array<double>"),
                                              F.col("_vb").cast("array<double>"))
                    .alias("similarity"))


def directions(seeds: np.ndarray, size: int, rows: int = 256) -> np.ndarray:
    """A random direction for each 64-bit seed: ``size`` values in [-1, 1), made for a few ``rows`` at a time."""
    steps = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    seeds, out = seeds.astype(np.uint64)[:, None], np.empty((len(seeds), size))
    for first in range(0, len(seeds), rows):
        x, part = seeds[first:first + rows] + steps, out[first:first + rows]
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0x94D049BB133111EB)
        x >>= np.uint64(11)
        np.multiply(x, 2.0 ** -52, out=part)
        part -= 1
    return out


def _sum_directions(size: int):
    """One vector for each key of rows that are sorted by key."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, total = None, None
        for frame in frames:
            if frame.empty:
                continue
            keys = frame["key"].to_numpy()
            begin = np.append(0, np.flatnonzero(np.diff(keys)) + 1)
            sums = np.add.reduceat(directions(frame["other"].to_numpy(), size) * frame["weight"].to_numpy()[:, None], begin)
            keys = keys[begin]
            if last == keys[0]:
                sums[0] += total
            elif last is not None:
                yield pd.DataFrame({"key": [last], "vector": [total]})
            if len(keys) > 1:
                yield pd.DataFrame({"key": keys[:-1], "vector": list(sums[:-1])})
            last, total = keys[-1], sums[-1]
        if last is not None:
            yield pd.DataFrame({"key": [last], "vector": [total]})
    return run


def attach_context_vectors(df: DataFrame, sequences: DataFrame, token_col: str = "token", class_col: str = "sentiment",
                           tokens_col: str = "tokens", size: int = 100, window: int = 5, seed: int = 42,
                           every_token: bool = False) -> DataFrame:
    """The rows of ``df`` whose token occurs in ``sequences``, with the token's ``vector``. There
    is one model per class, learned from all sequences.

    A token's vector is the sum of the random directions of the tokens within ``window``
    places, itself included, each weighted by how often they meet and less the more frequent
    it is. Tokens that share contexts get similar vectors.

    Tokens are counted by 64-bit hashes, which also seed their directions. So only counts are
    shuffled, and each vector is made where the counts of its token meet. Contexts are counted for
    the tokens of ``df`` alone, unless ``every_token`` says that it has them all.
    """
    def key(token: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col(class_col), token)

    def around(token: Column, i: Column) -> Column:
        first = F.greatest(i - window, F.lit(0))
        return F.struct(token.alias("key"), F.slice("keys", first + 1, i + window + 1 - first).alias("near"))

    def width(token: Column, i: Column) -> Column:
        return F.struct(token.alias("other"), (F.least(i + window + 1, F.size("keys"))
                                               - F.greatest(i - window, F.lit(0))).alias("places"))

    keys = sequences.select(F.transform(tokens_col, key).alias("keys"))
    places = keys.select(F.inline(F.transform("keys", around)))
    # A token lies in as many windows as its own windows have places.
    totals = keys.select(F.inline(F.transform("keys", width))).groupBy("other").agg(F.sum("places").alias("total"))
    df = df.withColumn("_key", key(F.col(token_col)))
    if not every_token:  # written first, so that Spark knows whether these few keys can be broadcast
        wanted = stored(df.select(F.col("_key").alias("key")).distinct(), "context_vectors")
        places = places.join(wanted, "key", "left_semi")
    pairs = (places.select("key", F.explode("near").alias("other"))
             .groupBy("key", "other").agg(F.count("*").alias("n")))
    vectors = (pairs.join(totals, "other")
               .select("key", "other", (F.col("n") / F.sqrt("total")).alias("weight"))
               .repartition("key").sortWithinPartitions("key")
               .mapInPandas(_sum_directions(size), "key long, vector array<float>"))
    return df.join(vectors.withColumnRenamed("key", "_key"), "_key").drop("_key").withColumn(
        "vector", F.col("vector").cast("array<double>"))


def context_vectors(sequences: DataFrame, class_col: str = "sentiment", tokens_col: str = "tokens",
                    **params) -> DataFrame:
    """class, token and vector of every distinct token of the sequences."""
    tokens = sequences.select(class_col, F.explode(tokens_col).alias("token")).distinct()
    return attach_context_vectors(tokens, sequences, "token", class_col, tokens_col, every_token=True, **params)


def _vector_sums(keys: np.ndarray, vectors: np.ndarray, rows: int = 512):
    """For lists of keys: the sum of their vectors, how many have one, and the other keys."""
    def run(lists: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        flat = lists.flatten().to_numpy()
        ends, row = np.append(0, np.cumsum(sizes)), np.repeat(np.arange(len(sizes)), sizes)
        at = np.searchsorted(keys, flat).clip(max=max(0, len(keys) - 1))
        known = keys[at] == flat if len(keys) else np.zeros(len(flat), bool)
        total = np.zeros((len(sizes), vectors.shape[1]))
        for first in range(0, len(sizes), rows):
            part = slice(ends[first], ends[min(first + rows, len(sizes))])
            own = row[part][known[part]]
            begin = np.flatnonzero(np.diff(own, prepend=-1))
            if len(begin):
                total[own[begin]] = np.add.reduceat(vectors[at[part][known[part]]].astype(np.float64), begin)
        before = np.append(0, np.cumsum(known))[ends]
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * vectors.shape[1], pa.array(total.ravel())),
            pa.array(np.diff(before)), pa.ListArray.from_arrays((ends - before).astype(np.int32), pa.array(flat[~known])),
        ], names=["total", "n", "others"])
    return run


def averaged_word_vectors(sentences: DataFrame, sequences: DataFrame, class_col: str = "sentiment",
                          text_col: str = "sentence", size: int = 100, **params) -> DataFrame:
    """``sentences`` with the mean vector of their words, learned from ``sequences``; zeros for a
    sentence without words.

    The vectors of the ``COMMON_WORDS`` most used words are sent to every task. Only rarer words are
    joined, so few vectors are shuffled.
    """
    def key(token: Column) -> Column:
        return F.xxhash64(class_col, token)

    used = (sentences.select(class_col, F.explode(split_words(F.col(text_col))).alias("token"))
            .groupBy(class_col, "token").agg(F.count("*").alias("n")))
    vectors = stored(attach_context_vectors(used, sequences, "token", class_col, size=size, **params)
                     .select(key(F.col("token")).alias("key"), "n", F.col("vector").cast("array<float>")), "word_vectors")
    common = vectors.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toArrow().combine_chunks()
    keys = common["key"].to_numpy()
    order = np.argsort(keys)
    matrix = common["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)[order]
    sums = F.arrow_udf(_vector_sums(keys[order], matrix), "total array<double>, n long, others array<long>")
    placed = (sentences.withColumn("_text", F.xxhash64(class_col, text_col))
              .withColumn("_sum", sums(F.transform(split_words(F.col(text_col)), key))))
    total, n = F.col("_sum.total"), F.col("_sum.n")
    if len(keys) == COMMON_WORDS:
        n_last, last = common["n"][-1].as_py(), common["key"][-1].as_py()
        rare = vectors.where((F.col("n") < n_last) | (F.col("n") == n_last) & (F.col("key") > last))
        rare = (placed.select("_text", "_sum.others").dropDuplicates(["_text"]).select("_text", F.explode("others").alias("key"))
                .join(rare, "key").groupBy("_text")
                .agg(Summarizer.sum(array_to_vector("vector")).alias("_rare"), F.count("*").alias("_n_rare")))
        placed = placed.join(rare.withColumn("_rare", vector_to_array("_rare")), "_text", "left")
        total = F.when(F.col("_rare").isNull(), total).otherwise(F.zip_with(total, "_rare", lambda a, b: a + b))
        n = n + F.coalesce("_n_rare", F.lit(0))
    placed = placed.withColumn("_mean", F.struct(total.alias("total"), F.greatest(n, F.lit(1)).alias("n")))
    return placed.select(*(F.col(f"`{c}`") for c in sentences.columns),
                         F.transform("_mean.total", lambda x: x / F.col("_mean.n")).alias("vector"))
