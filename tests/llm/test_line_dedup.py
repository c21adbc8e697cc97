import random

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import line_dedup
from reviewlens.llm.line_dedup import remove_repeated_lines, within_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(pick, line, edits):
    for _ in range(edits):
        at = pick.randrange(len(line))
        line = line[:at] + pick.choice(["", "é", "q", line[at] + "x"]) + line[at + 1:]
    return line


@pytest.mark.parametrize("max_edits", [1, 2])
def test_removed_lines_equal_brute_force(spark, max_edits):
    pick = random.Random(4)
    bases = ["".join(pick.choice("abcdefgh é") for _ in range(pick.randrange(18, 40))) for _ in range(8)]
    rows = []
    for i in range(40):
        rows.append((i, "\n".join(edited(pick, pick.choice(bases), pick.randrange(4))
                                  for _ in range(pick.randrange(5)))))
    rows += [(40, None), (41, ""), (42, "short\nshort"), (43, "\n\n")]
    seen, expected = [], {}
    for doc_id, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            if len(line) < 20 or all(distance(line, s) > max_edits for s in seen):
                kept.append(line)
            if len(line) >= 20:
                seen.append(line)
        expected[doc_id] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"line": F.lit(1), "doc": F.lit(None)})
    got = remove_repeated_lines(docs, max_edits)
    assert got.columns == ["doc_id", "text", "line", "doc", "n_removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == expected


@pytest.mark.parametrize("common", [1, 64])
def test_long_lines_may_differ_by_more_edits(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    pick = random.Random(8)
    allowed = {20: 1, 40: 2, 60: 3, 80: 4}
    bases = ["".join(pick.choice("abcdefgh é") for _ in range(n)) for n in (21, 38, 41, 59, 61, 79, 81, 150)]
    lines = [edited(pick, pick.choice(bases), pick.randrange(7)) for _ in range(300)]
    seen, expected = [], []
    for line in lines:
        if len(line) < 20 or all(
                distance(line, s) > max(k for n, k in allowed.items() if n <= min(len(line), len(s))) for s in seen):
            expected.append(line)
        if len(line) >= 20:
            seen.append(line)
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert remove_repeated_lines(docs).first().text.split("\n") == expected


def test_banded_distance(spark):
    pick = random.Random(9)
    pairs = []
    for _ in range(300):
        a = "".join(pick.choice("abc") for _ in range(pick.randrange(3, 12)))
        pairs.append((a, edited(pick, a, pick.randrange(4)) if pick.random() < 0.8 else a[::-1]))
    frame = spark.createDataFrame([(a, b) for a, b in pairs if b], "a string, b string")
    for k in (1, 2, 3):
        for r in frame.select("a", "b", within_edits(F.col("a"), F.col("b"), k).alias("near")).collect():
            assert r.near == (distance(r.a, r.b) <= k), r


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x" * 30), (1, "x" * 30), (None, "x" * 30)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(docs).collect()) == [
        (0, "x" * 30), (1, ""), (1, "")]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_with_one_opening_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "COMMON", 10)
    pick = random.Random(5)
    opening = "the usual opening of every line in this collection of notes: "
    lines = []
    for _ in range(40):
        line = opening + "".join(pick.choice("abcdefgh ") for _ in range(60))
        lines += [line, edited(pick, line, pick.randrange(7))]
    pick.shuffle(lines)
    expected = [x for i, x in enumerate(lines) if all(distance(x, s) > 4 for s in lines[:i])]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert remove_repeated_lines(docs).first().text.split("\n") == expected


def test_columns_of_any_name_survive(spark):
    docs = spark.createDataFrame([(1, "x" * 30, "a", "b", "c", "d")],
                                 "doc_id long, text string, _doc string, _text string, removed string, `a.b` string")
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed_lines"]
    assert tuple(got.first()) == (1, "x" * 30, "a", "b", "c", "d", 0)


@pytest.mark.parametrize("common", [3, 64])
def test_alike_lines_meet_at_one_of_their_keys(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    met, verified = [], line_dedup._verified
    monkeypatch.setattr(line_dedup, "_verified", lambda pairs, *args: met.append(pairs.collect()) or verified(pairs, *args))
    pick = random.Random(6)
    base = "".join(pick.choice("abcdefgh ") for _ in range(200))
    # Each line has five characters of its own somewhere in the middle.
    lines = [base[:at] + chr(ord("A") + i) * 5 + base[at:] for i, at in enumerate(range(60, 140, 5))]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert remove_repeated_lines(docs).first().text.split("\n") == lines
    assert len(met[1]) == len(set(met[1])) > 50


def test_distance_of_long_texts(spark):
    pick = random.Random(7)
    text = "".join(pick.choice("abcé𝄞") for _ in range(20_000))
    rows = [(text, text[:9] + text[10:15_000] + "xy" + text[15_000:]), (text, text[:7_000] + "xyzx" + text[7_000:]),
            (text[::-1], text), ("", "abc"), ("abcd", ""), (None, "a")]
    frame = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    got = frame.select(within_edits(F.col("a"), F.col("b"), 3).alias("near")).collect()
    assert [r.near for r in got] == [True, False, False, True, False, False]


def test_lines_of_a_large_group_with_other_letters_are_not_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "COMMON", 10)
    met, verified = [], line_dedup._verified
    monkeypatch.setattr(line_dedup, "_verified", lambda pairs, texts, *args: met.append(
        (pairs.collect(), {r.id: r.line for r in texts.collect()})) or verified(pairs, texts, *args))
    pick = random.Random(10)
    syllables = ["th", "he", "er", "on", "an", "re", "in", "nd"]
    words = ["".join(pick.choices(syllables, k=3)) for _ in range(16)]
    lines = []
    for at in [*range(2, 13)] * 3:
        others = ["".join(pick.choices(syllables, k=3)) for _ in range(2)]
        lines.append(" ".join([*words[:at], *others, *words[at + 2:]]))
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    expected = [x for i, x in enumerate(lines) if all(distance(x, s) > 4 for s in lines[:i])]
    assert remove_repeated_lines(docs).first().text.split("\n") == expected
    for pairs, texts in met:
        for a, b in pairs:
            steps = [texts[a].count(x) - texts[b].count(x) for x in "adehinrt "]
            assert sum(min(n % 4, -n % 4) for n in steps) <= 8


def test_an_edit_changes_two_letter_counts_at_most(spark):
    pick = random.Random(11)
    lines = ["".join(pick.choice("abcdefgh é") for _ in range(60)) for _ in range(100)]
    frame = spark.createDataFrame([(x, edited(pick, x, 1)) for x in lines], "a string, b string")
    bits = F.bit_count(line_dedup.letter_counts(F.col("a")).bitwiseXOR(line_dedup.letter_counts(F.col("b"))))
    assert {r.n for r in frame.select(bits.alias("n")).collect()} == {0, 1, 2}
