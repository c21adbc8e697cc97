import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reviewlens.llm.quality_rules import score_quality


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
    lines = [s for s in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python(spark):
    pick = random.Random(8)
    texts = ["".join(pick.choice(["a", "b", "the ", " ", "\n", "\t", "é#", "x y ", "\x0b", "|"])
                     for _ in range(pick.randrange(200))) for _ in range(200)] + [None, "", "\n", "a b c a b c", "w " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("x"))
    for r in score_quality(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    assert score_quality(docs.limit(0)).count() == 0


def test_prose_is_kept_and_junk_is_not(spark):
    prose = " ".join(f"The house {i} of street{i} is in town{i}." for i in range(20))
    rows = [(1, prose), (2, re.sub(r"(\w+)", r"\1###", prose)), (3, prose.upper().replace(" ", "!! ")), (4, "word " * 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.kept for r in score_quality(docs).collect()} == {1: True, 2: False, 3: False, 4: False}
