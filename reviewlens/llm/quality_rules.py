"""Quality rules: a table of thresholds over text ratios, evaluated in one projection.

Every ratio is a native column expression (no user functions), so the whole table is one
narrow pass over the texts. A text that is null or empty has no words and fails.
Repeated rows are judged one by one, other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import load_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "with", "as", "are", "be",
    "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "ein", "eine", "nicht", "sich", "im",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "est", "dans", "pour",
    "el", "los", "las", "y", "en", "por", "con", "una", "del", "se", "para", "no", "al",
)

# Ratio, smallest and largest accepted value (None: unbounded).
THRESHOLDS = (
    ("n_words", 50, None),
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("exclamations_per_word", None, 0.3),
    ("stop_word_ratio", 0.04, None),
    ("repeated_word_ratio", None, 0.5),
    ("duplicate_line_ratio", None, 0.5),
    ("bullet_line_ratio", None, 0.9),
    ("ellipsis_line_ratio", None, 0.3),
)

SYMBOLS = r"[#*$%&|<>]"
_RATIO_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                  "n_stop_words", "n_exclamations", "n_lines", "n_bullet_lines", "n_ellipsis_lines")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the array holds twice or more.

    Windows are sorted by hash with their position, so equal ones become neighbours; the
    covered words are the gaps between the repeated positions, each at most ``width``.
    """
    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(
            F.lit(width), F.coalesce(F.get(starts, i + 1) - p, F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        same = F.filter(windows, lambda w, i: (
            (F.get(windows, i + 1)["h"] == w["h"]) | (F.get(windows, i - 1)["h"] == w["h"])))
        return _let(F.sort_array(F.transform(same, lambda w: w["at"])), covered)

    def positions(hashes: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(at), repeated))

    # The last windows of a text are shorter and equal no other.
    hashes = F.transform(words, lambda w, i: F.xxhash64(
        w, *(F.get(words, i + k) for k in range(1, width))))
    return F.when(F.size(words) > width, _let(hashes, positions)).otherwise(0)


def text_counts(text: Column) -> Column:
    """Struct of the counts that the thresholds read, for one text."""
    text = F.coalesce(text, F.lit(""))

    def counts(x: Column) -> Column:
        words, lines = x["words"], x["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(lines, lambda s: F.substring(F.ltrim(s), 1, 1).isin("-", "*", "•", "‣", "–")))
            .cast("long").alias("n_bullet_lines"),
            F.size(F.filter(lines, lambda s: F.rtrim(s).endswith("...") | F.rtrim(s).endswith("…")))
            .cast("long").alias("n_ellipsis_lines"),
        )

    parts = F.struct(
        F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return _let(parts, counts)


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("n_exclamations") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "repeated_word_ratio": F.col("n_repeat_words") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / lines,
        "bullet_line_ratio": F.col("n_bullet_lines") / lines,
        "ellipsis_line_ratio": F.col("n_ellipsis_lines") / lines,
    }


def failed_rules(thresholds=THRESHOLDS) -> Column:
    """Names of the rules that a row of counts breaks, compiled from the threshold table."""
    ratios = _ratios()
    broken = []
    for name, low, high in thresholds:
        outside = F.lit(False)
        if low is not None:
            outside = outside | (ratios[name] < low)
        if high is not None:
            outside = outside | (ratios[name] > high)
        broken.append(F.when(outside, F.lit(name)))
    return F.filter(F.array(*broken), lambda rule: rule.isNotNull())


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  thresholds=THRESHOLDS) -> DataFrame:
    """Counts, broken rules and verdict of every document.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of their
    words in repeated three-word windows; ``kept`` needs no broken rule at all.
    """
    counted = (docs.select(F.col(id_col), text_counts(F.col(text_col)).alias("counts"))
               .select(id_col, *(F.col("counts")[c].alias(c) for c in _RATIO_COLUMNS)))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("base_failed", base_failed)
            .withColumn("failed_rules", failed_rules(thresholds))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_quality(load_table(spark, tables_dir, "documents"))
