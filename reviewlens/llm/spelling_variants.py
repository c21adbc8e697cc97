"""Group the spellings of a vocabulary: words that are one edit apart, and the form they stand for.

An edit inserts, deletes or replaces one code point. Of all words near a word, the most frequent
one is its form if it occurs often enough. Following forms leads to the root of a group.

The pairs come from an index of variable-length grams:

1. Grams of two to five characters are counted over the whole vocabulary. The dictionary keeps
   the frequent ones, at most ``MOST_GRAMS`` of each length.
2. At each of its characters, a word is given the shortest gram that isn't frequent. This
   depends on nothing but the gram's own characters, so an edit changes only the grams over it.
3. The most grams that lie over one character are the most that an edit can affect. If these
   are ``k``, one of the ``k + 1`` rarest grams of both words is the same, at most one place
   apart. Only the lists of these grams are merged; then the pairs are verified.

With words of five characters or more, ``k + 1`` grams always exist. Null words are left out.
Words are compared as they are; equal rows count as occurrences. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.plans.common import stored

LONGEST_GRAM = 5
MOST_GRAMS = 1 << 16  # frequent grams of each length; they are sent to every task
LONG_WORD = 100  # characters up to which Spark's edit distance, quadratic in the length, compares words
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every run of Latin letters of the texts, with A-Z lower-cased: id and ``word``."""
    words = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit("[a-z\\u00C0-\\u00FF]+"), 0)
    return docs.select(id_col, F.explode(words).alias("word"))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marked = [f"^{word}$" for word in batch["word"].to_pylist()]
        counts = Counter(word[start:start + size] for word in marked for size in range(2, LONGEST_GRAM + 1)
                         for start in range(len(word) + 1 - size))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         names=["gram", "n"])


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """How many places of the vocabulary have each frequent gram; words are marked at both ends."""
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    counts = (words.select("word").mapInArrow(_count_grams, "gram string, n long")
              .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > places / MOST_GRAMS).toArrow())
    return dict(zip(counts["gram"].to_pylist(), counts["n"].to_pylist(), strict=True))


def rarest_grams(word: str, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The grams of a word, one of which every word near it shares, with their places."""
    marked = f"^{word}$"
    grams, depth = [], [0] * (len(marked) + 1)
    for start in range(len(word) + 1):
        end = start + 2
        while end < min(start + LONGEST_GRAM, len(marked)) and marked[start:end] in frequent:
            end += 1
        gram = marked[start:end]
        grams.append((frequent.get(gram, 0), gram, start))
        depth[start] += 1
        depth[end] -= 1
    affected = most = 0
    for change in depth[:-2]:
        affected += change
        most = max(most, affected)
    return [(gram, start) for _, gram, start in sorted(grams)[:most + 1]]


def pair_parity(word: str) -> int:
    """A bit for each of 61 classes of neighbouring letters: set if the word has an odd number of
    them. One edit takes away or adds four pairs at most, so it changes four bits at most."""
    marked, parity = f"^{word}$".encode("utf-32-le")[::4], 0
    for first, second in zip(marked[:-1], marked[1:], strict=True):
        parity ^= 1 << (first * 37 + second) % 61
    return parity


def _grams(frequent: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(word, len(word), n, parity, gram, start)
                     for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True)
                     for parity in (pair_parity(word),) for gram, start in rarest_grams(word, frequent)]
            columns = zip(*found, strict=True) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (
                    pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32()), strict=True)],
                names=["word", "size", "n", "parity", "gram", "start"])
    return run


def one_edit_apart(shorter: str, longer: str) -> bool:
    same = next((i for i, (a, b) in enumerate(zip(shorter, longer, strict=False)) if a != b), len(shorter))
    rest = shorter[same + (len(shorter) == len(longer)):]
    return shorter != longer and rest == longer[same + 1:]


def _verify_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["other"].to_pylist(), batch["word"].to_pylist(), strict=True)
        yield batch.filter(pa.array([len(b) <= LONG_WORD or one_edit_apart(a, b) for a, b in pairs], pa.bool_()))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different ``words`` (with their count ``n``) one edit apart, each in both directions:
    ``word``, ``near`` and ``near_n``."""
    index = stored(words.mapInArrow(
        _grams(frequent_grams(words)), "word string, size int, n long, parity long, gram string, start int"),
        "spelling_variants")
    # A longer word has the shared gram at the same place, or one further on after an insertion.
    places = F.array(*(F.struct((F.col("size") + longer).alias("size"), (F.col("start") + further).alias("start"))
                       for longer, further in ((0, 0), (1, 0), (1, 1))))
    probes = index.select("gram", F.inline(places), F.col("word").alias("other"), F.col("n").alias("other_n"),
                          F.col("parity").alias("other_parity"))
    pairs = (index.join(probes, ["gram", "size", "start"])
             .where((F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity"))) <= 4)
                    & ((F.length("other") < F.col("size")) | (F.col("other") < F.col("word")))
                    & ((F.col("size") > LONG_WORD) | (F.levenshtein("word", "other", 1) == 1)))
             .select("word", "n", "other", "other_n").distinct()
             .mapInArrow(_verify_long, "word string, n long, other string, other_n long"))
    both = F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                   F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the last form, ``root``, that its chain of forms leads to.

    Every round doubles the length of the chains that are resolved."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_variants")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", "root", "next"), "spelling_variants")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def group_spellings(occurrences: DataFrame, min_chars: int = LONGEST_GRAM, min_count: int = 3,
                    times: int = 2) -> DataFrame:
    """Every ``word`` of at least ``min_chars`` characters that occurs ``min_count`` times or more.

    ``n`` is how often it occurs and ``n_near`` how many words are near it. ``form`` is its most
    frequent near word (of equal ones, the smallest) if that occurs at least ``times`` as often,
    and ``form_n`` how often it does; ``root`` is the end of the chain of forms, or the word.
    """
    if min_chars < LONGEST_GRAM or times < 2:
        raise ValueError(f"words need {LONGEST_GRAM} characters at least, and forms twice the count")
    words = stored(occurrences.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count), "spelling_variants")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = (near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n")))
    common = F.col("near_n") >= times * F.col("n")
    linked = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")),
        "spelling_variants")
    roots = follow_forms(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
