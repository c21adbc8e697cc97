import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.functions import lower_sentences, split_words, ustrip, full_stop_pieces

WHITESPACE = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("v")).first()["v"]


def test_full_stop_tokeniser_lower_cases_and_drops_empty_pieces(spark):
    assert _one(spark, lower_sentences, "A. b..C. ") == ["a", " b", "c", " "]


def test_sentence_split_keeps_every_piece(spark):
    assert _one(spark, lambda c: full_stop_pieces(ustrip(c)), "A. b..C. ") == [
        "A", " b", "", "C", ""]
    assert _one(spark, lambda c: full_stop_pieces(ustrip(c)), "") == [""]


def test_sentence_counts(spark):
    df = spark.createDataFrame([("One.",), ("One. ",), ("",), ("A. b..C. ",)], "s string")
    got = [r[0] for r in df.select(F.size(lower_sentences("s"))).collect()]
    assert got == [1, 2, 0, 4]


def test_strip_covers_every_python_white_space_character(spark):
    rows = [(w + "x" + w + "y" + w,) for w in WHITESPACE]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(ustrip("s")).collect()]
    assert got == [s.strip() for (s,) in rows]


def test_split_words_covers_every_python_white_space_character(spark):
    rows = [("a" + w + "b" + w + w + "c" + w,) for w in WHITESPACE]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(split_words("s")).collect()]
    assert got == [s.split() for (s,) in rows]


text = st.text(alphabet=st.sampled_from(["a", "B", ".", " ", "\t", "　", " ",
                                         "\n", "é", " ", "\x1c"]), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(text, min_size=1, max_size=20))
def test_text_expressions_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(ustrip("s"), split_words("s"), full_stop_pieces(ustrip("s")),
                     lower_sentences("s")).collect()
    for v, (stripped, words, pieces, lowered) in zip(values, rows):
        assert stripped == v.strip()
        assert words == v.split()
        assert pieces == v.strip().split(".")
        assert lowered == [p for p in v.lower().split(".") if p != ""]


def test_white_space_constants_list_exactly_the_python_set():
    from reviewlens.functions.text import WHITESPACE_CHARS
    assert WHITESPACE_CHARS == "".join(WHITESPACE)


def test_carriage_return_and_byte_order_mark(spark):
    from reviewlens.functions import strip_bom, strip_cr
    rows = [("a\r",), ("a\r\r",), ("a\rb",), ("\r",), ("",), (None,), ("\ufeffh\ufeff",), ("x",)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(strip_cr("s"), strip_bom("s")).collect()]
    assert [g[0] for g in got] == ["a", "a\r", "a\rb", "", "", None, "\ufeffh\ufeff", "x"]
    assert [g[1] for g in got] == ["a\r", "a\r\r", "a\rb", "\r", "", None, "h\ufeff", "x"]
